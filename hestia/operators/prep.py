"""Profiling and preparation of district records.

* ``distinct_records`` / ``usable_records``: one row per record id, rows with
  a missing or NaN label or feature removed.
* ``global_ordinal``: the 0-based position of every row in a total order,
  computed without an unpartitioned window (range buckets, per-bucket
  counts, offsets, a row number inside each bucket).
* ``blocks_in_order``: rows cut at given positions of an order, without
  moving any row.
* ``train_test_split`` and ``assign_folds``: reproducible assignment from a
  salted content hash, so the result does not depend on partitioning or row
  order; the test split holds exactly ``ceil(0.2 n)`` rows.
* ``fit_scaler`` / ``StandardScaler.transform``: mean and population std
  fitted on one split and applied to any frame.
* ``describe_columns``: count, mean, sample std, min, interpolated
  quartiles and max per numeric column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hestia.functions.columns import is_usable_number

# The eight numeric district features, in table order, and the label.
FEATURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
)
LABEL = "median_house_value"
RECORD_ID = "record_id"

# Salts that make the split hash and the fold hash independent.
SPLIT_SALT = "split-42"
FOLD_SALT = "fold-42"
TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5


def distinct_records(records: DataFrame, columns=None) -> DataFrame:
    """One row per record id.

    Rows sharing an id are delivered copies, so whole-row ``distinct`` over
    the needed columns is the same as keeping one row per id -- and it runs
    as a hash aggregate with map-side combining, where a key-based
    de-duplication with string payloads falls back to sorting.
    """
    if columns is not None:
        records = records.select(*dict.fromkeys([RECORD_ID, *columns]))
    return records.distinct()


def usable_records(records: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Distinct records whose label and features are all present and not NaN."""
    cond = is_usable_number(F.col(label))
    for c in features:
        cond = cond & is_usable_number(F.col(c))
    return distinct_records(records).where(cond)


def portable_hash(key: Column, salt: str) -> Column:
    """A 60-bit non-negative hash of ``salt || key`` from MD5.

    Chosen over Spark's own hashes because any SQL engine with ``md5`` can
    recompute it, which keeps splits checkable outside Spark.
    """
    text = F.concat(F.lit(salt + ":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def range_splits(cuts) -> list[float]:
    """Borders of value ranges that cover every number, from approximate quantiles."""
    finite = sorted({float(v) for v in cuts or () if v is not None and math.isfinite(v)})
    return [-math.inf, *(finite or [0.0]), math.inf]


def value_ranges(df: DataFrame, col: str, name: str, ranges: int = 1024) -> DataFrame:
    """Add ``name``: the range that holds the value, of about ``ranges`` ordered ranges with similar row counts."""
    cuts = df.approxQuantile(col, [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges))
    tmp = "_range_value"
    return Bucketizer(splits=range_splits(cuts), inputCol=tmp, outputCol=name, handleInvalid="keep") \
        .transform(df.withColumn(tmp, F.col(col).cast("double"))).drop(tmp)


def value_counts(df: DataFrame, columns: list[str], splits: list[list[float]], keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys, column, range, value, n``: how often each value of each column occurs.

    Copies of a value are combined before the shuffle, so a value that fills
    a column costs no more than a rare one.
    """
    ranged = Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=[f"_range_{c}" for c in columns],
                        handleInvalid="keep").transform(df.select(*keys, *columns))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_range_{c}").alias("range"), F.col(c).alias("value"))
                      for c in columns])
    return ranged.select(*keys, F.explode(cells).alias("c")).where(F.col("c.value").isNotNull()) \
        .groupBy(*keys, "c.column", "c.range", "c.value").agg(F.count(F.lit(1)).alias("n"))


def global_ordinal(
    df: DataFrame,
    order_cols: list[str],
    name: str = "ordinal",
    bucket: Column | None = None,
    buckets: int = 1024,
    partition_cols: list[str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order_cols``.

    ``order_cols`` must form a total order (break ties with a key).  Rows are
    cut into ordered range buckets -- from ``bucket`` when given (it must be
    monotone in the order), else from approximate quantiles of the first
    order column.  Each bucket is sorted on its own, so no task holds more
    than about ``1/buckets`` of the rows, and only the per-bucket counts
    (at most ``buckets`` rows per partition) are joined back as offsets.
    With ``partition_cols`` the position restarts in every partition.
    ``total`` names an optional column holding the row count (per
    partition), taken from the same bucket counts, so no second pass counts
    the rows.
    """
    parts = list(partition_cols or [])
    if bucket is None:
        bucketed = value_ranges(df, order_cols[0], "_ord_bucket", buckets)
    else:
        bucketed = df.withColumn("_ord_bucket", bucket)
    keys = parts + ["_ord_bucket"]
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ord_n"))
    # ``counts`` has at most ``buckets`` rows per partition value, so the
    # running sum over it is small and the offsets are cheap to join back.
    running = Window.partitionBy(*parts).orderBy("_ord_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(*keys, (F.sum("_ord_n").over(running) - F.col("_ord_n")).alias("_ord_offset"),
                            F.sum("_ord_n").over(Window.partitionBy(*parts)).alias("_ord_total"))
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    out = bucketed.join(offsets, keys).withColumn(name, F.col("_ord_offset") + F.row_number().over(w) - 1)
    if total:
        out = out.withColumnRenamed("_ord_total", total)
    return out.drop("_ord_bucket", "_ord_offset", "_ord_total")


def _hash_bucket(col: str, bits: int = 10) -> Column:
    # The hash is 60 bits wide; its top bits give ordered, even buckets.
    return F.shiftright(F.col(col), 60 - bits)


def train_test_split(usable: DataFrame, test_fraction: float = TEST_FRACTION,
                     salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``split`` ('train'/'test'): the ceil(f n) rows first in hash order are test.

    Only the first train row in that order is looked up; every row is then
    compared with it, so no row moves.
    """
    keyed = usable.withColumn("_hash", portable_hash(F.col(RECORD_ID), salt)).withColumn("_range", _hash_bucket("_hash"))
    blocks = blocks_in_order(keyed, ["_hash", RECORD_ID], "_range", lambda n: [math.ceil(test_fraction * n)])
    return keyed.withColumn("split", F.when(blocks == 0, "test").otherwise("train")).drop("_hash", "_range")


def blocks_in_order(df: DataFrame, order: list[str], range_col: str, positions) -> Column:
    """The block of each row when all rows, in ``order``, are cut at some positions.

    ``positions`` gives the ascending cut positions from the row count, and
    ``range_col`` must follow the order.  Row counts per range tell which
    ranges hold the cuts; only these are sorted.  Every row is then compared
    with the few rows at the cuts, so no row moves.
    """
    slim = df.select(*order, range_col)
    sizes = slim.groupBy(range_col).count().orderBy(range_col).collect()
    places, start = [], 0
    cuts = positions(sum(r["count"] for r in sizes))
    for r in sizes:
        places += [(r[range_col], p - start) for p in cuts if start <= p < start + r["count"]]
        start += r["count"]
    block = F.lit(0)
    if places:
        at = F.row_number().over(Window.partitionBy(range_col).orderBy(*order)) - 1
        wanted = reduce(or_, [(F.col(range_col) == r) & (F.col("_at") == i) for r, i in places])
        found = slim.where(F.col(range_col).isin(sorted({r for r, _ in places}))).withColumn("_at", at).where(wanted).collect()
        for row in found:
            cut = F.struct(*[F.lit(row[c]).cast(df.schema[c].dataType).alias(c) for c in order])
            block = block + (F.struct(*order) >= cut).cast("int")
    return block


def fold_starts(n: int, k: int) -> list[int]:
    """Where folds 1..k-1 start when n rows are cut into k folds, the first n mod k one row larger."""
    return [i * (n // k) + min(i, n % k) for i in range(1, k)]


def assign_folds(train: DataFrame, k: int = DEFAULT_FOLDS, salt: str = FOLD_SALT,
                 name: str = "fold") -> DataFrame:
    """Folds 0..k-1 of near-equal size, larger folds first: blocks of a salted hash order."""
    keyed = train.withColumn("_hash", portable_hash(F.col(RECORD_ID), salt)).withColumn("_range", _hash_bucket("_hash"))
    fold = blocks_in_order(keyed, ["_hash", RECORD_ID], "_range", lambda n: fold_starts(n, k))
    return keyed.withColumn(name, fold).drop("_hash", "_range")


def contiguous_folds(df: DataFrame, order_col: str = RECORD_ID, k: int = DEFAULT_FOLDS,
                     name: str = "fold") -> DataFrame:
    """Cut rows, in the order of the unique ``order_col``, into k contiguous folds.

    The first ``n mod k`` folds hold one row more, as in unshuffled k-fold
    cross-validation.
    """
    ranged = value_ranges(df, order_col, "_range")
    return df.withColumn(name, blocks_in_order(ranged, [order_col], "_range", lambda n: fold_starts(n, k)))


@dataclass(frozen=True)
class StandardScaler:
    """Mean and population standard deviation per feature (0 std becomes 1)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def scaled(self, feature: str) -> Column:
        i = self.features.index(feature)
        return (F.col(feature) - F.lit(self.means[i])) / F.lit(self.stds[i])

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f + suffix: self.scaled(f) for f in self.features})


def fit_scaler(df: DataFrame, features=FEATURES) -> StandardScaler:
    """Fit on ``df`` in one aggregate; only 2 numbers per feature reach the driver."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m_{c}"]) for c in features)
    stds = tuple(1.0 if not row[f"s_{c}"] else float(row[f"s_{c}"]) for c in features)
    return StandardScaler(tuple(features), means, stds)


def describe_columns(df: DataFrame, columns: list[str], buckets: int = 256) -> DataFrame:
    """Per column: count, mean, sample std, min, p25, p50, p75 and max.

    Nulls and NaN are ignored.  Quartiles are exact, interpolated linearly
    between the order statistics at q*(count-1).  One pass gives the plain
    statistics and approximate quantiles; the second counts equal values, and
    running counts inside ranges of values tell where each quartile lies.
    """
    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    numeric = numeric.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in columns])
    probs = [i / buckets for i in range(1, buckets)]
    summary = numeric.agg(*[F.struct(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.min(c).alias("min"),
        F.max(c).alias("max"), F.percentile_approx(c, probs, 4 * buckets).alias("cuts")).alias(c) for c in columns]).first()
    stats = df.sparkSession.createDataFrame(
        [(c, *summary[c][:5]) for c in columns],
        "column string, count bigint, mean double, std double, min double, max double")

    counts = value_counts(numeric, columns, [range_splits(summary[c]["cuts"]) for c in columns])
    before = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy("column", "range").agg(F.sum("n").alias("_n"))
    ranges = ranges.select("column", "range", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    inside = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("_end", F.sum("n").over(inside)).join(ranges, ["column", "range"]).select(
        "column", "value", (F.col("_start") + F.col("_end") - F.col("n")).alias("first"),
        (F.col("_start") + F.col("_end") - 1).alias("last"))

    def quartile(q: float) -> Column:
        at = F.lit(q) * (F.col("count") - 1)
        value = lambda position: F.max(F.when(position.between(F.col("first"), F.col("last")), F.col("value")))
        low, high = value(F.floor(at)), value(F.ceil(at))
        # Equal neighbours need no interpolation, which infinite ones would not survive.
        return F.when(low == high, low).otherwise(low + (high - low) * F.max(at - F.floor(at)))

    quartiles = placed.join(stats.select("column", "count"), "column").groupBy("column").agg(
        *[quartile(q).alias(f"p{int(q * 100)}") for q in (0.25, 0.5, 0.75)])
    return stats.join(quartiles, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
