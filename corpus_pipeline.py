"""Prepare a text corpus for training: known languages, no near duplicates, no secrets, weighted sources, tokens.

Each stage takes all documents that the one before it kept, and its result is
written to the shared folder before the next one reads it, so a lost executor
never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hestia.llm import language, mixing, pieces, secret_scan, simhash
from hestia.session import fresh_dir
from hestia.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no known language."""
    return language.keep_known_languages(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first_of_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that the sources reach their target weights."""
    return mixing.repeat_mixed(docs, mixing.label_weights(read_table(spark, sf_dir, "labels")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text."""
    return pieces.tokenize(docs)


STAGES = [
    ("known_languages", known_languages),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("without_secrets", without_secrets),
    ("weighted_sources", weighted_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the finished corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
