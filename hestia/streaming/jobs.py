"""Structured Streaming forms of the request, log and scoring jobs.

Every stream reads a folder of Parquet files (new files are new data),
keeps its progress in a checkpoint folder, and writes to sinks that are
exactly-once across restarts:

* windowed aggregates run in ``update`` mode into a change log written by
  ``foreachBatch`` -- one folder per batch id, overwritten if a batch is
  replayed -- and the current table is the latest version of every key, read
  from the newest snapshot and the batches after it;
* row outputs use the file sink (its commit log makes it exactly-once) or
  the same per-batch folders.

Repeated rows are removed with ``dropDuplicatesWithinWatermark``; the
watermark bounds that state and the window state.  ``run_available`` processes
everything present and stops, so a stopped stream resumes from its checkpoint.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from hestia.operators import logs as L
from hestia.operators import monitoring as M
from hestia.operators import ratelimit as rl
from hestia.operators import scoring as sc
from hestia.session import settled, ship_package

DEFAULT_LATENESS = "4 days"
SNAPSHOT_EVERY = 16  # batches
MANIFEST = "snapshot string, last_batch long"


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (any depth) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(query_builder) -> None:
    """Start a stream with an available-now trigger and wait until it has consumed its input.

    Every batch commits a file per state partition and operator, so a new
    stream gets no more partitions than there are cores, however many the
    session's shuffles have.  Batches without rows are left out: they would only drop
    expired state, which the next batch does as well.
    """
    spark = SparkSession.active()
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    own = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name) for name in own}
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        q = query_builder.trigger(availableNow=True).start()  # takes a copy of the settings
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_log_writer(out_dir: str):
    """A ``foreachBatch`` function writing each batch to its own folder (idempotent on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def table_writer(out_dir: str, keys: list[str], values: list[str], every: int | None = None):
    """A ``foreachBatch`` function that maintains the last version of every key under ``out_dir``.

    Batches go to ``log``.  After every so many of them the current table is
    written to a new folder, and then a line in ``manifest`` makes it the
    snapshot that readers start from.  If the job dies in between, the last
    snapshot and the batches after it are still complete.
    """
    every = every or SNAPSHOT_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out_dir}/log/batch_id={batch_id}")
        if (batch_id + 1) % every == 0:
            snapshot = f"{out_dir}/snapshots/{uuid.uuid4().hex}"
            latest_versions(spark, out_dir, keys, values, batch_id + 1).write.parquet(snapshot)
            spark.createDataFrame([(snapshot, batch_id)], MANIFEST).coalesce(1).write.mode("append").parquet(f"{out_dir}/manifest")
    return write


def newest_snapshot(spark: SparkSession, out_dir: str, before: int | None = None) -> tuple[str | None, int]:
    """Folder and last batch of the newest snapshot, if there is one (made of batches ``before`` a number)."""
    try:
        manifest = spark.read.schema(MANIFEST).parquet(f"{out_dir}/manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    known = manifest if before is None else manifest.where(F.col("last_batch") < before)
    row = known.orderBy(F.col("last_batch").desc(), "snapshot").first()
    return tuple(row) if row else (None, -1)


def latest_versions(spark: SparkSession, out_dir: str, keys: list[str], values: list[str], before: int | None = None) -> DataFrame:
    """The last version of every key, now or ``before`` a batch, from the newest snapshot and the batches after it."""
    snapshot, last_batch = newest_snapshot(spark, out_dir, before)
    log = spark.read.parquet(f"{out_dir}/log").where(F.col("batch_id") > last_batch)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    rows = log.select(*keys, *values, "batch_id")
    if snapshot:
        rows = rows.union(spark.read.parquet(snapshot).select(*keys, *values, F.lit(last_batch)))
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return agg.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def maintained(changes: DataFrame, out_dir: str, checkpoint: str, keys: list[str], values: list[str]) -> DataFrame:
    """Run a streaming aggregate over the waiting input; the current table of its ``keys`` and ``values``."""
    run_available(changes.writeStream.outputMode("update").foreachBatch(table_writer(out_dir, keys, values))
                  .option("checkpointLocation", checkpoint))
    return latest_versions(changes.sparkSession, out_dir, keys, values)


# ------------------------------------------------------- request metrics --

def request_metrics_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                           lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Per-service five-minute request counts and error percentages, late rows included."""
    ev = read_stream(spark, source, schema, files_per_batch).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id", "service"])
    agg = ev.groupBy("service", F.window("ts", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").between(400, 599)).alias("errors"),
    ).select("service", F.col("w.start").alias("window_start"), "requests", "errors")
    cur = maintained(agg, out_dir, checkpoint, ["service", "window_start"], ["requests", "errors"])
    return cur.select("service", "window_start", "requests", "errors",
                      (F.col("errors") * 100.0 / F.col("requests")).alias("error_pct"))


def latency_quantiles_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                             lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Hourly p50/p95 latency per service from bucket counts kept as streaming state."""
    ev = read_stream(spark, source, schema, files_per_batch).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id", "service"]).where(F.col("duration").isNotNull())
    cum = M.cumulative_bucket_counts(F.col("duration"))
    agg = ev.groupBy("service", F.window("ts", "1 hour").alias("w")).agg(
        *[c.alias(f"b{i}") for i, c in enumerate(cum)]
    ).select("service", F.col("w.start").alias("window_start"), *[f"b{i}" for i in range(len(cum))])
    cur = maintained(agg, out_dir, checkpoint, ["service", "window_start"], [f"b{i}" for i in range(len(cum))])
    c = F.array(*[F.col(f"b{i}") for i in range(len(cum))])
    return cur.select("service", "window_start", M.histogram_quantile(0.5, c).alias("p50"),
                      M.histogram_quantile(0.95, c).alias("p95"))


def request_rate_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Requests per second over sliding five-minute windows, late rows included.

    The stream keeps one count per service and minute; the windows are put
    together from these counts, so an event touches one state row, not five.
    """
    ev = read_stream(spark, source, schema, files_per_batch).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id", "service"])
    agg = ev.groupBy("service", F.window("ts", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("n")) \
        .select("service", F.col("w.start").alias("minute"), "n")
    return M.sliding_rate(maintained(agg, out_dir, checkpoint, ["service", "minute"], ["n"]))


# ------------------------------------------------------------------ logs --

def ingest_logs_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                       lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Append both services' log rows to one log table partitioned by log date.

    Level threshold applied, service and request id recovered from the
    messages, each (source, id) kept once.  The file sink's commit log makes
    a restart neither lose nor repeat rows.
    """
    logs = read_stream(spark, source, schema, files_per_batch).withWatermark("created_at", lateness) \
        .dropDuplicatesWithinWatermark(["source", "id"])
    rows = L.normalize_log_rows(logs)
    run_available(rows.writeStream.format("parquet").outputMode("append").partitionBy("log_date")
                  .option("path", out_dir).option("checkpointLocation", checkpoint))
    return spark.read.parquet(out_dir).select("source", "id", "created_at", "log_date", "level", "service",
                                              "request_id", "message")


def request_traces_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Each logged request's outcome, status and duration, unanswered requests included.

    The stream only appends the small fields of request and response lines;
    a request and its response meet when the table is read.  So no state has
    to wait for an answer, however late it comes or in whatever order.
    """
    lines = L.trace_lines(read_stream(spark, source, schema, files_per_batch))
    run_available(lines.writeStream.outputMode("append").foreachBatch(batch_log_writer(out_dir))
                  .option("checkpointLocation", checkpoint))
    return L.traces(spark.read.parquet(out_dir))


# --------------------------------------------------------------- scoring --

def stream_scoring(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                   lateness: str = "1 day", files_per_batch: int | None = None) -> DataFrame:
    """Validate, normalize, score and answer each arriving request.

    Scored and valid rows (with their response envelope) go to the response
    table, rejected rows with their raw body and errors to the reject table;
    both are written per batch id, so a replayed batch overwrites itself.
    Exact repeats, also across a restart, produce one row.
    """
    reqs = read_stream(spark, source, schema, files_per_batch) \
        .withColumn("row_key", sc.row_key()) \
        .withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["row_key"])

    def write(batch: DataFrame, batch_id: int) -> None:
        v = sc.validate(batch)
        internal = [F.col(f"p_{ext}").alias(name) for ext, name in sc.PREDICT_FIELDS]
        v = v.select("*", *internal, F.col(f"p_{sc.CATEGORY_FIELD}").alias("ocean_proximity"))
        is_predict = F.col("endpoint").isin(*sc.PREDICT_ROUTES)
        price = F.when(F.col("valid") & is_predict, sc.weighted_sum_price())
        out = v.select(
            "row_key", sc.filled_request_id().alias("request_id"), "received_at", "endpoint",
            F.when(~F.col("valid"), "rejected").when(is_predict, "scored").otherwise("valid").alias("status"),
            price.alias("price"), "errors", "client", "content_type", "body",
        ).persist()
        envelope = F.to_json(F.struct(F.struct(F.col("price").alias("housingPrice"),
                                               F.lit(sc.REPORTED_ACCURACY).alias("accuracy")).alias("data")))
        out.where(F.col("status") != "rejected").select(
            "row_key", "request_id", "received_at", "endpoint", "status", "price",
            F.when(F.col("status") == "scored", envelope).alias("response"),
        ).write.mode("overwrite").parquet(f"{out_dir}/responses/batch_id={batch_id}")
        out.where(F.col("status") == "rejected").select(
            "row_key", "request_id", "received_at", "client", "endpoint", "content_type", "body", "errors",
        ).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
        out.unpersist()

    run_available(reqs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    ok = spark.read.parquet(f"{out_dir}/responses").select("row_key", "request_id", "received_at", "endpoint",
                                                            "status", "price")
    bad = spark.read.parquet(f"{out_dir}/rejects").select(
        "row_key", "request_id", "received_at", "endpoint", F.lit("rejected").alias("status"),
        F.lit(None).cast("double").alias("price"))
    return ok.unionByName(bad).drop("row_key")


# ------------------------------------------------------------ rate limit --

def rate_limit_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                      limit: int = rl.DEFAULT_LIMIT, window_seconds: int = rl.DEFAULT_WINDOW_SECONDS,
                      lateness: str = "1 minute", files_per_batch: int | None = None) -> DataFrame:
    """First-hit fixed-window rate limiting of requests arriving in time order.

    The state per (client, route) is its last window's start and count, written
    to ``open`` with every batch; it expires once no request can arrive
    for it any more.  Per-row decisions are written to ``decisions``, also per
    batch id, so a replayed batch starts from the same state and overwrites
    itself.  The result counts the decisions per window.
    """
    keys = ["client", "endpoint"]
    reqs = read_stream(spark, source, schema, files_per_batch) \
        .withColumn("row_key", sc.row_key()) \
        .withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["row_key"]) \
        .select(*keys, "row_key", "received_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = session.read.parquet(f"{out_dir}/open/batch_id={batch_id - 1}") if batch_id else None
        decided = f"{out_dir}/decisions/batch_id={batch_id}"
        rl.rate_limit_next(batch, last, keys, "received_at", "row_key", limit, window_seconds).write.mode("overwrite").parquet(decided)
        rl.last_windows(session.read.parquet(decided), last, keys, lateness, window_seconds) \
            .write.mode("overwrite").parquet(f"{out_dir}/open/batch_id={batch_id}")

    run_available(reqs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    rows = spark.read.parquet(f"{out_dir}/decisions").select(
        *keys, F.timestamp_micros("window_start_us").alias("window_start"), "admitted")
    return rl.window_counts(rows, keys)


# ---------------------------------------------------------- service status --

def service_status_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Latest up/down value per service instance from scraped samples arriving as a stream.

    The state is one (latest time, value) per instance, kept by a streaming
    aggregate in update mode; the current table is the last version per key.
    """
    samples = read_stream(spark, source, schema, files_per_batch).where(F.col("metric_name") == "service_up")
    agg = samples.groupBy("service", "instance").agg(
        F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value"))
    cur = maintained(agg, out_dir, checkpoint, ["service", "instance"], ["last_ts", "last_value"])
    return cur.select("service", "instance", "last_ts", (F.col("last_value") == 1).alias("up"))


# ----------------------------------------------------- counts and histograms --

def request_counts_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                          lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Requests by service, method, endpoint and status code, maintained from a stream of events."""
    ev = read_stream(spark, source, schema, files_per_batch).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id", "service"])
    keys = ["service", "method", "endpoint", "status_code"]
    agg = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
    return maintained(agg, out_dir, checkpoint, keys, ["requests"])


def latency_histogram_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                             lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Cumulative latency buckets per service, method and endpoint, maintained from a stream."""
    ev = read_stream(spark, source, schema, files_per_batch).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id", "service"])
    keys = ["service", "method", "endpoint"]
    cum = M.cumulative_bucket_counts(F.col("duration"))
    agg = ev.groupBy(*keys).agg(*[c.alias(f"b{i}") for i, c in enumerate(cum)],
                                F.sum("duration").alias("duration_sum"), F.count("duration").alias("duration_count"))
    values = [f"b{i}" for i in range(len(cum))] + ["duration_sum", "duration_count"]
    cur = maintained(agg, out_dir, checkpoint, keys, values)
    labels = F.array(*[F.lit(x) for x in M.LATENCY_LABELS])
    c = F.array(*[F.col(f"b{i}") for i in range(len(cum))])
    return cur.select(*keys, F.posexplode(labels).alias("i", "le"), c.alias("c"), "duration_sum", "duration_count") \
        .select(*keys, "le", F.col("c")[F.col("i")].alias("bucket_count"), "duration_sum", "duration_count")


# --------------------------------------------------------------- counters --

HOUR_MICROS = 3600 * M.MICROS_PER_SECOND
SAMPLE = np.dtype([("at", "<i8"), ("value", "<f8")])
SERIES_DAY = ("metric_name string, instance string, service string, method string, endpoint string, status_code string, day long, "
              "first_at long, first_value double, last_value double, hours array<long>, increases array<double>")


def counted_day(key, batches, state):
    """Add samples to a series' day and report its increases again.

    The state holds the day's distinct samples in order, so a late sample splits the interval it falls in.
    """
    held = [np.frombuffer(state.get[0], SAMPLE)] if state.exists else []
    for rows in batches:
        held.append(np.rec.fromarrays([rows["at"], rows["value"]], dtype=SAMPLE))
    samples = np.unique(np.concatenate(held))
    state.update((samples.tobytes(),))
    at, value = samples["at"], samples["value"]
    added = np.where(value[1:] >= value[:-1], value[1:] - value[:-1], value[1:])
    hours, place = np.unique(at[1:] // HOUR_MICROS, return_inverse=True)
    edges = int(at[0]), float(value[0]), float(value[-1])
    yield pd.DataFrame([[*key, *edges, hours.tolist(), np.bincount(place, added, len(hours)).tolist()]],
                       columns=[field.split()[0] for field in SERIES_DAY.split(", ")])


def counter_increase_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Hourly increase of each scraped counter series, from samples that arrive in any order.

    State is kept per series and day.  What a counter adds from one day's last
    sample to the next day's first is worked out when the table is read, so a
    late sample never touches another day.  Repeated samples count once.
    """
    ship_package(spark)
    at = F.unix_micros("ts")
    samples = read_stream(spark, source, schema, files_per_batch).where(F.col("metric_name").endswith("_total")).select(
        *M.SERIES, F.floor(at / (24 * HOUR_MICROS)).alias("day"), at.alias("at"), "value")
    days = samples.groupBy(*M.SERIES, "day").applyInPandasWithState(
        counted_day, SERIES_DAY, "samples binary", "update", GroupStateTimeout.NoTimeout)
    current = maintained(days, out_dir, checkpoint, [*M.SERIES, "day"], ["first_at", "first_value", "last_value", "hours", "increases"])
    before = F.lag("last_value").over(Window.partitionBy(*M.SERIES).orderBy("day"))
    added = F.when(F.col("first_value") >= F.col("_before"), F.col("first_value") - F.col("_before")).otherwise(F.col("first_value"))
    across = current.withColumn("_before", before).where(F.col("_before").isNotNull()).select(
        *M.SERIES, F.floor(F.col("first_at") / HOUR_MICROS).alias("hours"), added.alias("increases"))
    within = current.select(*M.SERIES, F.inline(F.arrays_zip("hours", "increases")))
    return within.union(across).groupBy(*M.SERIES, F.timestamp_micros(F.col("hours") * HOUR_MICROS).alias("hour_start")).agg(
        F.sum("increases").alias("increase"))


# ----------------------------------------------------------------- alerts --

ALERT_KEYS = ["service", "window_start", "alert"]


def threshold_alerts_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                            lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Alerts for slow, failing or silent services, raised and withdrawn as events arrive.

    Silence sends no row, so no state of the silent service can notice it.
    Instead the latest window of any service is the clock: after every batch,
    each service is checked up to there, and the table in ``out_dir/alerts`` gets the
    alerts that begin (``firing``) or, after late rows, no longer hold.
    """
    ev = read_stream(spark, source, schema, files_per_batch).withWatermark("ts", lateness) \
        .dropDuplicatesWithinWatermark(["request_id", "service"])
    windows = ev.groupBy("service", F.window("ts", f"{M.ALERT_WINDOW} seconds").alias("w")).agg(*M.alert_statistics()).select(
        "service", F.col("w.start").alias("window_start"), "requests", "errors", "buckets")

    table = ["service", "window_start"], ["requests", "errors", "buckets"]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table_writer(f"{out_dir}/windows", *table)(batch, batch_id)
        known = latest_versions(session, f"{out_dir}/windows", *table)
        now = M.alerts(settled(known)).withColumn("firing", F.lit(True))
        if batch_id:  # a repeated batch compares with the batches before it, like the first time
            earlier = latest_versions(session, f"{out_dir}/alerts", ALERT_KEYS, ["firing"], batch_id).where("firing")
            raised = now.join(earlier, ALERT_KEYS, "left_anti")
            now = raised.union(earlier.join(now, ALERT_KEYS, "left_anti").withColumn("firing", F.lit(False)))
        table_writer(f"{out_dir}/alerts", ALERT_KEYS, ["firing"])(settled(now), batch_id)

    run_available(windows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    return latest_versions(spark, f"{out_dir}/alerts", ALERT_KEYS, ["firing"]).where("firing").drop("firing")
