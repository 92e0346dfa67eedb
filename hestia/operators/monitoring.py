"""Request-metric building blocks: event-time windows, fixed-bucket latency
histograms, histogram quantiles and chunked predecessor lookups.

All of them are grouped aggregates or bounded windows, so they work the same
on a day of events or a year of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Latency bucket upper bounds in seconds, as exposed by the services, and
# their label text.  The last bucket is +Inf.
LATENCY_BOUNDS = (0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
LATENCY_LABELS = ("0.01", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf")
# Scoring-call histogram of the predict service stops at 5 s.
PREDICTION_BOUNDS = LATENCY_BOUNDS[:8]
PREDICTION_LABELS = LATENCY_LABELS[:8] + ("+Inf",)

MICROS_PER_SECOND = 1_000_000
ALERT_WINDOW = 300  # seconds
# The labels that make up one series of scraped samples.
SERIES = ("metric_name", "instance", "service", "method", "endpoint", "status_code")


def distinct_events(events: DataFrame, columns=None) -> DataFrame:
    """One row per (request_id, service) with the key and ``columns`` (default: all).

    Rows sharing the key are copies, so ``distinct`` over the key and the
    needed columns gives the same rows as a key-based de-duplication, as a
    hash aggregate that shuffles only those columns.
    """
    if columns is not None:
        events = events.select(*dict.fromkeys(["request_id", "service", *columns]))
    return events.distinct()


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def sliding_rate(minutes: DataFrame) -> DataFrame:
    """Requests per second over five-minute windows starting every minute.

    ``minutes`` has the requests ``n`` per (service, ``minute``).  Each
    non-empty minute feeds the five windows that contain it, so the window
    expansion runs over this small table, not over the events.
    """
    expanded = minutes.select("service", "n", "minute", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("k")) \
        .select("service", "n", (F.col("minute") - F.make_dt_interval(mins=F.col("k"))).alias("window_start"))
    agg = expanded.groupBy("service", "window_start").agg(F.sum("n").cast("bigint").alias("requests"))
    return agg.select("service", "window_start", "requests", (F.col("requests") / F.lit(300.0)).alias("rate"))


def cumulative_bucket_counts(duration: Column, bounds=LATENCY_BOUNDS) -> list[Column]:
    """Aggregates: count of non-null durations <= each bound, then the +Inf count."""
    return [F.count_if(duration <= F.lit(b)) for b in bounds] + [F.count(duration)]


def histogram_quantile(q: float, cumulative: Column, bounds=LATENCY_BOUNDS) -> Column:
    """Quantile from cumulative bucket counts, interpolated inside the bucket.

    rank = q * count; the first bucket whose cumulative count reaches the rank
    holds it; the value is interpolated linearly between the bucket's bounds
    (the first bucket starts at 0).  A rank in the +Inf bucket returns the
    largest finite bound.
    """
    upper_bounds = F.array(*[F.lit(float(b)) for b in bounds], F.lit(float("inf")))
    total = F.element_at(cumulative, -1)
    rank = F.lit(q) * total
    idx = F.array_position(F.transform(cumulative, lambda c: c >= rank), True)  # 1-based
    upper = F.element_at(upper_bounds, idx.cast("int"))
    lower = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(upper_bounds, (idx - 1).cast("int")))
    below = F.when(idx == 1, F.lit(0)).otherwise(F.element_at(cumulative, (idx - 1).cast("int")))
    inside = F.element_at(cumulative, idx.cast("int")) - below
    value = lower + (upper - lower) * (rank - below) / inside
    return F.when(total > 0, F.when(upper == F.lit(float("inf")), F.lit(float(bounds[-1]))).otherwise(value))


def alert_statistics() -> list[Column]:
    """Aggregates of a window that ``alerts`` needs."""
    return [F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code").between(400, 599)).alias("errors"),
            F.array(*cumulative_bucket_counts(F.col("duration"))).alias("buckets")]


def alerts(windows: DataFrame, p95_limit: float = 1.0, error_pct_limit: float = 5.0, min_per_minute: float = 0.1) -> DataFrame:
    """``service, window_start, alert`` of every window that is slow, failing or near silence.

    ``windows`` has the ``alert_statistics`` of the windows with requests.
    Between the first and the last of them, every window is checked for every
    service; their number depends on the time span, not on the number of events.
    """
    first, last = (windows.select(of("window_start")).scalar() for of in (F.min, F.max))
    grid = windows.select("service").distinct().select(
        "service", F.explode(F.sequence(first, last, F.make_dt_interval(secs=F.lit(ALERT_WINDOW)))).alias("window_start"))
    found = F.array(
        F.when(histogram_quantile(0.95, F.col("buckets")) > p95_limit, F.lit("latency")),
        F.when(F.col("errors") * 100.0 / F.col("requests") > error_pct_limit, F.lit("errors")),
        F.when(F.coalesce(F.col("requests"), F.lit(0)) * 60 / F.lit(ALERT_WINDOW) < min_per_minute, F.lit("silence")))
    return grid.join(windows, ["service", "window_start"], "left").select("service", "window_start", F.explode(F.array_compact(found)).alias("alert"))


def previous_in_chunks(df: DataFrame, keys: list[str], order_cols: list[str], chunk: Column,
                       carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value on the previous row
    of the same key in ``order_cols`` order.

    The ordering window is partitioned by key *and* chunk (for example a
    day), so one busy key is split over many tasks.  The first row of a chunk
    takes its predecessor from the last row of the key's nearest earlier
    chunk, found on the per-chunk summary (one row per key and chunk).
    Null keys are matched as equal.
    """
    order = [F.col(c) for c in order_cols]
    with_chunk = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    out = with_chunk
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    out = out.withColumn("_first_in_chunk", F.row_number().over(w) == 1)
    last = with_chunk.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*carry), F.struct(*order_cols)).alias("_last"))
    prev_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
                          F.lag("_last").over(prev_chunk).alias("_carry"))
    cond = F.col("_chunk") == F.col("_k_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    out = out.join(carried, cond, "left")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first_in_chunk"), F.col(f"_carry.{c}"))
                             .otherwise(F.col(f"prev_{c}")))
    return out.drop("_first_in_chunk", "_carry", "_k_chunk", "_chunk", *[f"_k_{k}" for k in keys])
