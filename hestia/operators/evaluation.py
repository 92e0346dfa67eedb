"""Evaluation aggregates, residual diagnostics, grades and release gates.

Every function takes a DataFrame holding a label column and a prediction
column (and optionally segment keys) and returns a small DataFrame.  Each
metric family is one grouped aggregate: partial aggregation runs on the map
side, so a hot segment costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hestia.functions.columns import is_usable_number, normal_quantile_sql
from hestia.operators.prep import global_ordinal
from hestia.session import settled

# Release gate thresholds and the plausible price bounds (dollars).
GATE_MIN_R2 = 0.7
GATE_MAX_MAPE = 25.0
GATE_MIN_COVERAGE = 95.0
PRICE_LOWER = 50_000.0
PRICE_UPPER = 2_000_000.0


def _group(df: DataFrame, keys: list[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def regression_metrics(df: DataFrame, y: str = "y", p: str = "p", keys: list[str] | None = None,
                       also: dict[str, Column] | None = None) -> DataFrame:
    """rows, mse, rmse, mae, r2, mape, zero_labels, max_error, mean_error per group.

    r2 = 1 - mse / var_pop(y); a constant label gives 1 for a perfect fit
    and 0 otherwise.  MAPE skips zero labels, which are counted instead.
    ``also`` names further aggregates to take in the same pass.
    """
    keys, also = list(keys or []), also or {}
    e = F.col(y) - F.col(p)
    agg = _group(df, keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(y).alias("_var_y"),
        (F.avg(F.when(F.col(y) != 0, F.abs(e / F.col(y)))) * 100).alias("mape"),
        F.count_if(F.col(y) == 0).alias("zero_labels"),
        F.max(F.abs(e)).alias("max_error"),
        F.avg(e).alias("mean_error"),
        *[value.alias(name) for name, value in also.items()],
    )
    r2 = (
        F.when(F.col("_var_y") == 0, F.when(F.col("mse") == 0, 1.0).otherwise(0.0))
        .otherwise(1 - F.col("mse") / F.col("_var_y"))
    )
    return agg.select(
        *keys,
        F.col("rows").cast("bigint").alias("rows"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        r2.alias("r2"),
        "mape",
        F.col("zero_labels").cast("bigint").alias("zero_labels"),
        "max_error",
        "mean_error",
        *also,
    )


def coverage(p: str = "p", lower: float = PRICE_LOWER, upper: float = PRICE_UPPER) -> Column:
    """Percent of predictions within the price bounds, as an aggregate."""
    return F.count_if(F.col(p).between(F.lit(lower), F.lit(upper))) * 100.0 / F.count(F.lit(1))


def explained_variance(df: DataFrame, y: str = "y", p: str = "p", keys: list[str] | None = None) -> DataFrame:
    """1 - var_pop(e)/var_pop(y): like r2, but blind to a constant offset."""
    keys = list(keys or [])
    e = F.col(y) - F.col(p)
    agg = _group(df, keys).agg(F.var_pop(e).alias("_ve"), F.var_pop(y).alias("_vy"))
    ev = (
        F.when(F.col("_vy") == 0, F.when(F.col("_ve") == 0, 1.0).otherwise(0.0))
        .otherwise(1 - F.col("_ve") / F.col("_vy"))
    )
    return agg.select(*keys, ev.alias("explained_variance"))


def bounds_coverage(df: DataFrame, p: str = "p", keys: list[str] | None = None,
                    lower: float = PRICE_LOWER, upper: float = PRICE_UPPER) -> DataFrame:
    """rows, inside (lower <= p <= upper) and coverage in percent per group."""
    keys = list(keys or [])
    agg = _group(df, keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(p).between(F.lit(lower), F.lit(upper))).alias("inside"),
        coverage(p, lower, upper).alias("coverage"),
    )
    return agg.select(*keys, F.col("rows").cast("bigint").alias("rows"), F.col("inside").cast("bigint").alias("inside"), "coverage")


def prediction_stats(df: DataFrame, y: str = "y", p: str = "p", keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or [])
    e = F.col(y) - F.col(p)
    return _group(df, keys).agg(
        F.avg(p).alias("pred_mean"),
        F.stddev_pop(p).alias("pred_std"),
        F.min(p).alias("pred_min"),
        F.max(p).alias("pred_max"),
        F.avg(e).alias("resid_mean"),
        F.stddev_pop(e).alias("resid_std"),
    )


def residual_table(df: DataFrame, key: str, y: str = "y", p: str = "p", export_rows: int = 100) -> DataFrame:
    """Per row: actual, predicted, residual; the ``export_rows`` smallest keys are flagged.

    The cut-off key comes from a top-k scalar subquery (a bounded
    ``TakeOrderedAndProject``), so the flag needs no global sort.
    """
    cutoff = df.select(key).orderBy(key).limit(export_rows).agg(F.max(key)).scalar()
    return df.select(
        key,
        F.col(y).alias("actual"),
        F.col(p).alias("predicted"),
        (F.col(y) - F.col(p)).alias("residual"),
        (F.col(key) <= cutoff).alias("exported"),
    )


def residual_histogram(df: DataFrame, e: str = "e", bins: int = 50) -> DataFrame:
    """Equal-width bins between min(e) and max(e), empty bins included.

    Bin i holds lower <= e < upper; the last bin also holds max(e).  When all
    residuals are equal there is one bin holding all of them.
    """
    spark = df.sparkSession
    stats = df.agg(F.min(e).alias("lo"), F.max(e).alias("hi"), F.count(F.lit(1)).alias("total"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    total = stats.select("total").scalar()
    n_bins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    width = (hi - lo) / n_bins
    idx = F.when(hi > lo, F.least(F.floor((F.col(e) - lo) / width), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = df.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(F.col("bin") < n_bins)
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == n_bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.withColumn(
        "density", F.when(width > 0, F.col("count") / (total * width))
    ).where(total > 0)


def residual_qq(df: DataFrame, e: str = "e", tie_key: str = "record_id") -> DataFrame:
    """Sorted residuals against standard normal quantiles, with a fitted line.

    Plotting positions (i - 0.3175)/(n + 0.365), the last 0.5^(1/n) and the
    first one minus that.  The ordinal comes from ``global_ordinal`` so the
    sort runs in parallel range buckets.
    """
    ranked = global_ordinal(df.select(e, tie_key), [e, tie_key], "_pos", total="_n")
    n = F.col("_n")
    i = F.col("_pos") + 1
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (
        F.when(i == n, last)
        .when(i == 1, 1 - last)
        .otherwise((i - F.lit(0.3175)) / (n + F.lit(0.365)))
    )
    points = ranked.select(i.cast("bigint").alias("i"), m.alias("_m"), F.col(e).alias("ordered"))
    points = settled(points.select("i", F.expr(normal_quantile_sql("_m")).alias("theoretical"), "ordered"))
    line = points.agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
    )
    return points.select(
        "i", "theoretical", "ordered",
        line.select("slope").scalar().alias("slope"),
        line.select("intercept").scalar().alias("intercept"),
    )


def error_by_prediction_bin(df: DataFrame, y: str = "y", p: str = "p", bins: int = 10) -> DataFrame:
    """Count, MAE and RMSE in equal-width prediction bins, closed on the right.

    The lowest bin also holds min(p); empty bins are left out.
    """
    lo = df.select(F.min(p)).scalar()
    hi = df.select(F.max(p)).scalar()
    width = (hi - lo) / F.lit(bins)
    idx = F.when(hi > lo, F.least(F.greatest(F.ceil((F.col(p) - lo) / width), F.lit(1)), F.lit(bins))) \
        .otherwise(F.lit(1))
    e = F.col(y) - F.col(p)
    agg = df.groupBy(idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )
    return agg.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.col("count").cast("bigint").alias("count"),
        "mae",
        "rmse",
    )


# ---------------------------------------------------------------- grades --

def r2_grade(r2: Column) -> Column:
    ok = is_usable_number(r2)
    return (
        F.when(ok & (r2 > 0.9), "EXCELLENT")
        .when(ok & (r2 > 0.8), "GOOD")
        .when(ok & (r2 > 0.7), "ACCEPTABLE")
        .otherwise("NEEDS IMPROVEMENT")
    )


def mape_grade(mape: Column) -> Column:
    ok = is_usable_number(mape)
    return (
        F.when(ok & (mape < 10), "EXCELLENT")
        .when(ok & (mape < 20), "GOOD")
        .when(ok & (mape < 30), "ACCEPTABLE")
        .otherwise("POOR")
    )


def gate_checks(r2: Column, mape: Column, coverage: Column) -> list[tuple[str, Column]]:
    """The release checks in order; a null or NaN metric fails its check."""
    return [
        ("r2", is_usable_number(r2) & (r2 >= GATE_MIN_R2)),
        ("mape", is_usable_number(mape) & (mape <= GATE_MAX_MAPE)),
        ("coverage", is_usable_number(coverage) & (coverage >= GATE_MIN_COVERAGE)),
    ]


def gate_columns(r2: Column, mape: Column, coverage: Column) -> dict[str, Column]:
    checks = gate_checks(r2, mape, coverage)
    passed = F.filter(F.array(*[F.when(ok, F.lit(name)) for name, ok in checks]), lambda x: x.isNotNull())
    failed = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]), lambda x: x.isNotNull())
    all_ok = checks[0][1] & checks[1][1] & checks[2][1]
    return {
        "decision": F.when(all_ok, "APPROVE").otherwise("REJECT"),
        "passed": passed,
        "failed": failed,
    }


RISK_LEVELS = ("Very Low", "Low", "Medium", "High", "Critical")
READINESS_LEVELS = (
    "Not Ready",
    "Needs Improvement",
    "Conditional Approval",
    "Ready for Staging",
    "Ready for Production",
    "Excellent - Fast Track",
    "Outstanding - Immediate Deploy",
)


def _worst_case(r2: Column, mape: Column, coverage: Column) -> tuple[Column, Column, Column]:
    """Missing or NaN metrics count as r2 0, mape infinite, coverage 0."""
    return (
        F.when(is_usable_number(r2), r2).otherwise(F.lit(0.0)),
        F.when(is_usable_number(mape), mape).otherwise(F.lit(float("inf"))),
        F.when(is_usable_number(coverage), coverage).otherwise(F.lit(0.0)),
    )


def risk_columns(r2: Column, mape: Column, coverage: Column, in_production: Column) -> dict[str, Column]:
    r2, mape, coverage = _worst_case(r2, mape, coverage)
    risk = (
        (r2 < GATE_MIN_R2).cast("int")
        + (mape > GATE_MAX_MAPE).cast("int")
        + (coverage < GATE_MIN_COVERAGE).cast("int")
        + F.coalesce(in_production, F.lit(False)).cast("int")
    )
    return {"risk": risk, "risk_level": F.element_at(F.array(*map(F.lit, RISK_LEVELS)), risk + 1)}


def readiness_columns(r2: Column, mape: Column, coverage: Column) -> dict[str, Column]:
    no_failed = gate_checks(r2, mape, coverage)
    all_ok = no_failed[0][1] & no_failed[1][1] & no_failed[2][1]
    r2, mape, coverage = _worst_case(r2, mape, coverage)
    points = (
        F.when(r2 >= 0.8, 2).when(r2 >= 0.7, 1).otherwise(0)
        + F.when(mape <= 15, 2).when(mape <= 25, 1).otherwise(0)
        + F.when(coverage >= 95, 1).otherwise(0)
        + F.when(all_ok, 1).otherwise(0)
    )
    return {
        "readiness": points.cast("int"),
        "readiness_level": F.element_at(F.array(*map(F.lit, READINESS_LEVELS)), points + 1),
        "uplift": F.greatest(r2 - 0.5, F.lit(0.0)) * 100,
    }
