"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter holds one bit per language.  Looking up an n-gram
reads a few slots and combines them with AND, which gives all languages that
have the n-gram at once.  The hits of each language are counted over the whole text,
corrected for the share of false hits that its filter gives, and the language
with most hits wins.
"""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.llm.common import text_or_empty
from hestia.session import ship_package
from hestia.sources.tables import read_table

LENGTHS = (3, 4)  # characters per n-gram
SAMPLE = 2_000  # training documents per language, on average
GRAMS = 20_000  # most frequent n-grams kept per language
SHARE = 0.4  # an n-gram belongs to a language that uses it at least so often as its main language does
LEAST = 3  # occurrences in the sample
SLOT_BITS = 20
UNKNOWN = "und"


class Filter(NamedTuple):
    languages: list[str]  # by bit
    slots: np.ndarray  # 2 ** SLOT_BITS masks for every 64 languages
    false_rate: np.ndarray  # per language
    usual: int  # bit of the most frequent language, taken where nothing matches


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)


def gram_hashes(text: str) -> np.ndarray:
    """A hash of every n-gram of the lower-cased letters, with single blanks between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint64)
    codes = np.r_[0, np.where(letter, codes, 0), 0].astype(np.uint64)
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    out = []
    for n in LENGTHS:
        if len(codes) >= n:
            h = np.full(len(codes) - n + 1, n, np.uint64)
            for i in range(n):
                h = (h ^ codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(29)
            out.append(h)
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def slots_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << SLOT_BITS) - 1)
    return (hashes & low).astype(np.int64), ((hashes >> np.uint64(32)) & low).astype(np.int64)


def identify(text: str, model: Filter) -> tuple[str, float]:
    """The language and its share of all corrected hits."""
    hashes = gram_hashes(text)
    if not len(hashes) or not model.languages:
        return UNKNOWN, 0.0
    first, second = slots_of(hashes)
    masks = [slots[first] & slots[second] for slots in model.slots]
    hits = np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(model.languages))])
    true = np.maximum(0, (hits - len(hashes) * model.false_rate) / (1 - model.false_rate))
    if not true.any():
        return model.languages[model.usual], 0.0
    best = int(np.argmax(true))
    return model.languages[best], float(true[best] / true.sum())


def fit(labelled: DataFrame, sample: int = SAMPLE, grams: int = GRAMS) -> Filter:
    """Learn the filter from ``text`` and non-null ``lang``.

    At most about ``sample`` documents per language are read, chosen by a hash
    of the text, and copies count once; only ``grams`` n-grams per language reach the driver.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.filter(F.col("lang").isNotNull()).select("lang", text_or_empty("text").alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    slots = np.zeros((-(-len(sizes) // 64), 1 << SLOT_BITS), np.uint64)
    if not sizes:
        return Filter([], slots, np.zeros(0), 0)
    languages = sorted(sizes)
    chance = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))])
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 12) / F.lit(float(2**52))
    chosen = labelled.filter(drawn < chance[F.col("lang")]).distinct()  # copies are drawn together

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                found = [gram_hashes(texts[i]) for i in np.flatnonzero(langs == lang)]
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    # One row per n-gram and language of a bounded sample.
    counts = chosen.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    rated = counts.withColumn("rate", rate).withColumn("main", F.max("rate").over(Window.partitionBy("gram")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    own = rated.filter((F.col("n") >= LEAST) & (F.col("rate") >= SHARE * F.col("main"))).withColumn("place", place).filter(F.col("place") <= grams)
    found = own.select("lang", "gram").toPandas().groupby("lang")["gram"]
    fill = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        bit, masks = np.uint64(1 << i % 64), slots[i // 64]
        if lang in found.groups:
            for where in slots_of(found.get_group(lang).to_numpy(np.int64).view(np.uint64)):
                masks[where] |= bit
        fill[i] = np.count_nonzero(masks & bit) / len(masks)
    return Filter(languages, slots, fill**2, languages.index(max(sizes, key=lambda lang: (sizes[lang], lang))))


def predict(docs: DataFrame, model: Filter) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    ``und`` with score 0 where the text is null or has no letter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # 8 MB for every 64 languages, whatever the corpus

    def label(batches):
        for batch in batches:
            found = [identify(text, shared.value) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    return rows.mapInArrow(label, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = predict(docs, fit(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents written in a known language; columns unchanged.

    Texts without letters, and texts that share no n-gram with any language
    beyond what false hits explain, are dropped.  Where no document has a
    language to learn from, every text with letters is kept.
    """
    model = fit(docs.filter(~held_out()))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        if not shared.value.languages:
            return pd.Series([len(gram_hashes(text)) > 0 for text in texts], dtype=bool)
        found = (identify(text, shared.value) for text in texts)
        return pd.Series([lang != UNKNOWN and score > 0 for lang, score in found], dtype=bool)

    return docs.filter(known(text_or_empty("text")))
