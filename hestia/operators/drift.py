"""Distance between the distributions of live and baseline values.

The distance of two samples is the largest gap between the shares of values
up to v, over all v (the two-sample Kolmogorov-Smirnov statistic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.operators.prep import range_splits, value_counts

BUCKETS = 256


def distribution_gaps(baseline: DataFrame, live: DataFrame, group: str, measures: list[str],
                      buckets: int = BUCKETS) -> DataFrame:
    """``group, measure, requests, drift_score`` for every group with live rows.

    Equal values are counted before anything is sorted.  Each measure is cut
    into ranges of about equal size; running counts are taken inside a range
    and start from the sums of the ranges before it, so no task sorts a whole
    measure.  Only live values are compared: between two of them the live
    share stands still, so the gap is largest at one of them or just before it.
    Without a baseline the score is null.
    """
    kind = live.schema[group].dataType
    rows = live.select(group, *measures).unionByName(
        baseline.select(F.lit(None).cast(kind).alias(group), *measures))
    probs = [i / buckets for i in range(1, buckets)]
    sketch = rows.agg(*[F.percentile_approx(m, probs, 4 * buckets).alias(m) for m in measures]).first()
    counts = value_counts(rows, measures, [range_splits(sketch[m]) for m in measures], (group,)) \
        .withColumnRenamed("column", "measure")

    is_base = F.col(group).isNull()
    base_n = F.when(is_base, F.col("n")).otherwise(0)
    up_to = Window.partitionBy("measure", "range").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    live_up_to = Window.partitionBy("measure", "range", group).orderBy("value")
    here = counts.select(
        group, "measure", "range", "n",
        F.sum(base_n).over(up_to).alias("base_to"),
        F.sum(base_n).over(Window.partitionBy("measure", "range", "value")).alias("base_at"),
        F.sum("n").over(live_up_to).alias("live_to"),
    ).where(~is_base)

    # At most one row per range, measure and group from here on.
    sums = counts.groupBy(group, "measure", "range").agg(F.sum("n").alias("n"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    base = sums.groupBy("measure", "range").agg(F.sum(base_n).alias("n")).select(
        "measure", "range", (F.sum("n").over(earlier("measure")) - F.col("n")).alias("base_before"),
        F.sum("n").over(Window.partitionBy("measure")).alias("base_total"))
    day = sums.where(~is_base).select(
        group, "measure", "range", (F.sum("n").over(earlier(group, "measure")) - F.col("n")).alias("live_before"),
        F.sum("n").over(Window.partitionBy(group, "measure")).alias("live_total"))
    placed = here.join(day, [group, "measure", "range"]).join(base, ["measure", "range"])

    def gap(base_count, live_count):
        return F.abs(F.try_divide(F.col("base_before") + base_count, F.col("base_total"))
                     - (F.col("live_before") + live_count) / F.col("live_total"))

    at = gap(F.col("base_to"), F.col("live_to"))
    just_before = gap(F.col("base_to") - F.col("base_at"), F.col("live_to") - F.col("n"))
    return placed.groupBy(group, "measure").agg(
        F.first("live_total").alias("requests"), F.max(F.greatest(at, just_before)).alias("drift_score"))
