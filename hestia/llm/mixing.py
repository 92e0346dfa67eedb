"""Mixing sources to target weights.

Every source gets a word target.  Whole epochs of the source come first; the
rest of the target is a weighted sample without replacement (Efraimidis and
Spirakis): each document draws an exponential key divided by its quality
weight, and documents are taken in key order until the budget is used.
Only built-in functions run here.

The prefix sum over the keys needs no task that holds a whole source: sums
per key bucket locate the bucket in which the budget ends, and only the
documents of that bucket are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.llm.common import word_count, written
from hestia.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)  # by source in code-point order, repeating
SHARE = 1.5  # words in the mix per word in the corpus
MAX_EPOCHS = 2  # a source is repeated at most so often
KEY_BUCKETS = 4096
SPREAD = 64  # join keys per source


def uniform(*cols: str | Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the values and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(2**52))


def with_source_row(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add the columns of ``per_source``, which has one row per source (``_s``).

    Each source is spread over ``SPREAD`` join keys, so that the documents of
    a large one do not meet in one task.
    """
    spread = F.pmod(F.xxhash64("doc_id", "size"), F.lit(SPREAD))
    each = per_source.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    return rows.join(each, F.col("source").eqNullSafe(F.col("_s")) & (spread == F.col("_part")), "left").drop("_s", "_part")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    The targets share ``share`` times all words by weight.  A target stops at
    ``max_epochs`` times its source; what it leaves is shared by weight among
    the others until none is above its limit.  In order of limit per weight
    the limited sources come first, so one running sum finds the level at
    which the rest share.  There is one row per source here, not per document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    level = Window.orderBy(F.col("_limit") / F.col("_weight"), "_turn")
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    onward = level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("_turn", turn)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_turn") % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                    / F.sum("_weight").over(onward))
        .withColumn("_open", F.when(F.col("_limit") / F.col("_weight") >= F.col("_level"), F.col("_level")))
        .withColumn("_level", F.first("_open", ignorenulls=True).over(
            level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    target = F.coalesce(F.least("_limit", F.col("_level") * F.col("_weight")), F.col("_limit"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, seed: int = 7,
                weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id, text, source``; ``quality`` may give a positive
    ``weight`` per ``doc_id`` (1 where absent).  Returns one row per input row:
    ``doc_id, size, source_size, target, copies, taken``.

    A null text has size 0, a null source is a source of its own, an empty
    table gives an empty result, and other columns are ignored.  Rows that
    share a ``doc_id`` share its key and are counted each.  After the
    documents that fit the budget in key order, the one that fills the
    remaining gap best is taken as well, if that brings the source nearer to
    its target.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    if quality is not None:
        known = quality.groupBy(F.col("doc_id").alias("_id")).agg(F.max("weight").alias("_quality"))
        sized = sized.join(known, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    else:
        sized = sized.withColumn("_quality", F.lit(None).cast("double"))
    key = -F.log(uniform("doc_id", seed=seed)) / F.coalesce("_quality", F.lit(1.0))
    keyed = sized.withColumn("key", key).drop("_quality")
    # Without the text this is a small table; it is written once and read by each pass below.
    keyed = written(keyed.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * KEY_BUCKETS)))

    targets = source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("_sum"))
    buckets = buckets.withColumn("_below", F.sum("_sum").over(in_order) - F.col("_sum")).drop("_sum")
    rest = targets.select(F.col("source").alias("_s"), "rest")
    edge = (
        buckets.join(rest, F.col("source").eqNullSafe(F.col("_s"))).filter(F.col("_below") <= F.col("rest"))
        .groupBy("source", "rest").agg(F.max(F.struct("bucket", "_below")).alias("_edge"))
        .select(F.col("source").alias("_s"), "rest", "_edge.*").withColumnRenamed("bucket", "edge")
    )
    # The last key that still fits, and the gap it leaves.
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = (
        keyed.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("edge")))
        .withColumn("_sum", F.col("_below") + F.sum("size").over(by_key))
    )
    fits = F.col("_sum") <= F.col("rest")
    cut = at_edge.groupBy("source").agg(
        F.max(F.when(fits, F.struct("key", "doc_id", "size"))).alias("_last"),
        F.first("edge").alias("edge"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("_sum"))), F.first("_below"))).alias("gap"),
    )
    plan = targets.join(cut.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    plan = plan.withColumnRenamed("source", "_s")
    this = F.struct("key", "doc_id", "size")
    placed = with_source_row(keyed, plan).withColumn(
        "_in", F.coalesce((F.col("bucket") < F.col("edge")) | ((F.col("bucket") == F.col("edge")) & (this <= F.col("_last"))),
                          F.lit(False)))
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = placed.filter(~F.col("_in") & (miss < F.col("gap"))).groupBy("source").agg(
        F.min(F.struct(miss.alias("miss"), "key", "doc_id", "size")).alias("_fill"))
    filler = filler.select(F.col("source").alias("_s"), F.col("_fill.doc_id").alias("_fill"), F.col("_fill.size").alias("_fill_size"))
    out = with_source_row(placed, filler)
    filled = F.coalesce((F.col("doc_id") == F.col("_fill")) & (F.col("size") == F.col("_fill_size")), F.lit(False))
    copies = F.col("epochs") + (F.col("_in") | filled).cast("long")
    return out.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))


def label_weights(labels: DataFrame) -> DataFrame:
    """Quality weight per labelled document: 2 where judged good, 0.5 where judged poor."""
    return labels.filter(F.col("quality").isNotNull()).select(
        "doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document for the training mix."""
    quality = label_weights(read_table(spark, folder, "labels"))
    mixed = mix_sources(read_table(spark, folder, "documents"), quality)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeat_mixed(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken; columns unchanged."""
    copies = mix_sources(docs, quality).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).filter(F.col("_copies") > 0)
    each = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return joined.withColumn("_copy", each).select(*docs.columns)
