"""Shared pieces of the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hestia.session import checkpoint_root

# A word is a maximal run of anything but the six ASCII blanks.
WORD = "[^\\x20\\x09-\\x0D]+"

# Byte-level vocabularies write every byte as a letter: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def text_or_empty(text: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of blank-separated words; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda Spark evaluates an outer expression again for every
    element; a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder now.

    Nothing reads the shuffle files of this step again, so Spark is told to
    delete them at its end rather than whenever the driver collects garbage.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpoint_root(spark)
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(cleanup, before)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def list_column(values: list, lengths: list[int], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from the flat values and each row's length."""
    offsets = [0]
    for n in lengths:
        offsets.append(offsets[-1] + n)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
