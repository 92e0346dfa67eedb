"""Request metrics over event time: counts, rates, error shares, latency
histograms and quantiles, counter increases, service status, connection
balance and alerts.

Inputs are the request events (one row per request handled by a service)
and the scraped metric samples.  Windows are epoch-aligned, start
inclusive, end exclusive, in UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.operators import monitoring as M
from hestia.session import settled
from hestia.sources.tables import read_table

FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400

_EVENTS_CTE = "ev AS (SELECT DISTINCT ON (request_id, service) * FROM request_events)"


def _win_sql(seconds: int, col: str = "ts") -> str:
    return f"to_timestamp(floor(epoch({col}) / {seconds}) * {seconds})"


def _cum_sql(col: str = "duration", bounds=M.LATENCY_BOUNDS) -> str:
    parts = [f"count(*) FILTER (WHERE {col} <= {b!r})" for b in bounds] + [f"count({col})"]
    return "[" + ", ".join(parts) + "]"


def _hq_sql(q: float, c: str, bounds=M.LATENCY_BOUNDS) -> str:
    ub = "[" + ", ".join(f"{float(b)!r}" for b in bounds) + ", 'inf'::DOUBLE]"
    rank = f"({q!r} * {c}[-1])"
    idx = f"list_position(list_transform({c}, lambda x: x >= {rank}), true)"
    lower = f"(CASE WHEN {idx} = 1 THEN 0.0 ELSE {ub}[{idx} - 1] END)"
    below = f"(CASE WHEN {idx} = 1 THEN 0 ELSE {c}[{idx} - 1] END)"
    upper = f"{ub}[{idx}]"
    value = f"({lower} + ({upper} - {lower}) * ({rank} - {below}) / ({c}[{idx}] - {below}))"
    return f"(CASE WHEN {c}[-1] > 0 THEN (CASE WHEN isinf({upper}) THEN {float(bounds[-1])!r} ELSE {value} END) END)"


def _events(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return M.distinct_events(read_table(spark, folder, "request_events"), columns)


# ----------------------------------------------------------------- counts --

def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests by service, method, endpoint and status code."""
    return _events(spark, folder, ["method", "endpoint", "status_code"]).groupBy("service", "method", "endpoint", "status_code") \
        .agg(F.count(F.lit(1)).alias("requests"))


REQUEST_COUNTS_SQL = f"""WITH {_EVENTS_CTE}
SELECT service, method, endpoint, status_code, count(*)::BIGINT AS requests FROM ev
GROUP BY service, method, endpoint, status_code"""


def request_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per second over sliding five-minute windows starting every minute."""
    minutes = _events(spark, folder, ["ts"]).groupBy("service", M.window_start(F.col("ts"), 60).alias("minute")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return M.sliding_rate(minutes)


REQUEST_RATE_SQL = f"""WITH {_EVENTS_CTE},
m AS (SELECT service, floor(epoch(ts) / 60)::BIGINT AS minute, count(*) AS n FROM ev GROUP BY 1, 2),
x AS (SELECT service, minute - k AS start_minute, n FROM m, range(5) AS r(k))
SELECT service, to_timestamp(start_minute * 60) AS window_start, sum(n)::BIGINT AS requests, sum(n) / 300.0 AS rate
FROM x GROUP BY service, start_minute"""


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status code in each hour and each status's share of the hour."""
    hourly = _events(spark, folder, ["ts", "status_code"]).groupBy(M.window_start(F.col("ts"), HOUR).alias("window_start"), "status_code") \
        .agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("window_start"))
    return hourly.select("window_start", "status_code", "requests", (F.col("requests") * 100.0 / total).alias("share"))


STATUS_DISTRIBUTION_SQL = f"""WITH {_EVENTS_CTE},
h AS (SELECT {_win_sql(HOUR)} AS window_start, status_code, count(*) AS requests FROM ev GROUP BY 1, 2)
SELECT window_start, status_code, requests::BIGINT AS requests,
  requests * 100.0 / sum(requests) OVER (PARTITION BY window_start) AS share FROM h"""


def _error_windows(events: DataFrame, seconds: int) -> DataFrame:
    errors = F.count_if(F.col("status_code").between(400, 599))
    return events.groupBy("service", M.window_start(F.col("ts"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), errors.alias("errors"))


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of requests with a 4xx or 5xx status per service and five-minute window."""
    w = _error_windows(_events(spark, folder, ["ts", "status_code"]), FIVE_MINUTES)
    return w.select("service", "window_start", "requests", "errors",
                    (F.col("errors") * 100.0 / F.col("requests")).alias("error_pct"))


ERROR_RATE_SQL = f"""WITH {_EVENTS_CTE}
SELECT service, {_win_sql(FIVE_MINUTES)} AS window_start, count(*)::BIGINT AS requests,
  (count(*) FILTER (WHERE status_code BETWEEN 400 AND 599))::BIGINT AS errors,
  (count(*) FILTER (WHERE status_code BETWEEN 400 AND 599)) * 100.0 / count(*) AS error_pct
FROM ev GROUP BY 1, 2"""


def rate_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-limit rejections (status 429) per service and five-minute window, with their rate."""
    ev = _events(spark, folder, ["ts", "status_code"]).where(F.col("status_code") == 429)
    agg = ev.groupBy("service", M.window_start(F.col("ts"), FIVE_MINUTES).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("rejections"))
    return agg.withColumn("rate", F.col("rejections") / F.lit(float(FIVE_MINUTES)))


RATE_LIMIT_VIOLATIONS_SQL = f"""WITH {_EVENTS_CTE}
SELECT service, {_win_sql(FIVE_MINUTES)} AS window_start, count(*)::BIGINT AS rejections, count(*) / 300.0 AS rate
FROM ev WHERE status_code = 429 GROUP BY 1, 2"""


# -------------------------------------------------------------- latencies --

def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative latency buckets per service, method and endpoint, with sum and count."""
    ev = _events(spark, folder, ["method", "endpoint", "duration"])
    cum = M.cumulative_bucket_counts(F.col("duration"))
    agg = ev.groupBy("service", "method", "endpoint").agg(
        F.array(*cum).alias("c"), F.sum("duration").alias("duration_sum"), F.count("duration").alias("duration_count"))
    labels = F.array(*[F.lit(x) for x in M.LATENCY_LABELS])
    return agg.select("service", "method", "endpoint", F.posexplode(labels).alias("i", "le"), "c",
                      "duration_sum", "duration_count") \
        .select("service", "method", "endpoint", "le", F.col("c")[F.col("i")].alias("bucket_count"),
                "duration_sum", "duration_count")


LATENCY_HISTOGRAM_SQL = f"""WITH {_EVENTS_CTE},
a AS (SELECT service, method, endpoint, {_cum_sql()} AS c, sum(duration) AS duration_sum,
        count(duration)::BIGINT AS duration_count FROM ev GROUP BY 1, 2, 3)
SELECT service, method, endpoint, le, c[i]::BIGINT AS bucket_count, duration_sum, duration_count
FROM a, (SELECT unnest([{', '.join(repr(x) for x in M.LATENCY_LABELS)}]) AS le,
                unnest(range(1, 11)) AS i)"""


def prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring calls on the predict service by outcome, with their latency histogram."""
    ev = _events(spark, folder, ["method", "endpoint", "status_code", "duration"]).where(
        (F.col("service") == "predict") & (F.col("method") == "POST") & (F.col("endpoint") == "/predict"))
    status = F.when(F.col("status_code") == 200, "success").otherwise("error")
    agg = ev.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.array(*M.cumulative_bucket_counts(F.col("duration"), M.PREDICTION_BOUNDS)).alias("c"))
    labels = F.array(*[F.lit(x) for x in M.PREDICTION_LABELS])
    return agg.select("status", "requests", "c", F.posexplode(labels).alias("i", "le")).select(
        "status", "le", "requests", F.col("c")[F.col("i")].alias("bucket_count"))


PREDICTION_OUTCOMES_SQL = f"""WITH {_EVENTS_CTE},
a AS (SELECT CASE WHEN status_code = 200 THEN 'success' ELSE 'error' END AS status, count(*)::BIGINT AS requests,
        {_cum_sql(bounds=M.PREDICTION_BOUNDS)} AS c
      FROM ev WHERE service = 'predict' AND method = 'POST' AND endpoint = '/predict' GROUP BY 1)
SELECT status, le, requests, c[i]::BIGINT AS bucket_count
FROM a, (SELECT unnest([{', '.join(repr(x) for x in M.PREDICTION_LABELS)}]) AS le, unnest(range(1, 10)) AS i)"""


def _hourly_histograms(events: DataFrame, seconds: int = HOUR) -> DataFrame:
    return events.where(F.col("duration").isNotNull()).groupBy(
        "service", M.window_start(F.col("ts"), seconds).alias("window_start")
    ).agg(F.array(*M.cumulative_bucket_counts(F.col("duration"))).alias("c"))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and p95 latency per service and hour, interpolated inside histogram buckets."""
    h = _hourly_histograms(_events(spark, folder, ["ts", "duration"]))
    return h.select("service", "window_start", M.histogram_quantile(0.5, F.col("c")).alias("p50"),
                    M.histogram_quantile(0.95, F.col("c")).alias("p95"))


LATENCY_QUANTILES_SQL = f"""WITH {_EVENTS_CTE},
h AS (SELECT service, {_win_sql(HOUR)} AS window_start, {_cum_sql()} AS c FROM ev WHERE duration IS NOT NULL
      GROUP BY 1, 2)
SELECT service, window_start, {_hq_sql(0.5, 'c')} AS p50, {_hq_sql(0.95, 'c')} AS p95 FROM h"""


def approx_latency_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per service and endpoint.

    ``percentile_approx`` keeps a bounded quantile sketch per group, merged
    across partitions; the rank error is at most 1/accuracy of the count.
    """
    ev = _events(spark, folder, ["endpoint", "duration"]).where(F.col("duration").isNotNull())
    agg = ev.groupBy("service", "endpoint").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select("service", "endpoint", "count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_clients(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Requests and approximate distinct clients per service and UTC day (HyperLogLog++)."""
    ev = _events(spark, folder, ["ts", "client"])
    agg = ev.groupBy("service", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("client", rsd).alias("clients"))
    return agg.select("service", "day", "requests", F.least("clients", "requests").cast("bigint").alias("clients"))


def upstream_overhead(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: time forwarded requests spend in the gateway outside the scoring service."""
    ev = _events(spark, folder, ["ts", "duration"]).where(F.col("duration").isNotNull())
    api = ev.where(F.col("service") == "api").select("request_id", "ts", F.col("duration").alias("api_d"))
    pred = ev.where(F.col("service") == "predict").select("request_id", F.col("duration").alias("pred_d"))
    pairs = api.join(pred, "request_id")
    agg = pairs.groupBy(M.window_start(F.col("ts"), HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("api_d") - F.col("pred_d")).alias("mean_overhead"),
        F.max(F.col("api_d") - F.col("pred_d")).alias("max_overhead"),
        F.count_if(F.col("api_d") >= 30).alias("timeouts"))
    return agg


UPSTREAM_OVERHEAD_SQL = f"""WITH {_EVENTS_CTE},
a AS (SELECT request_id, ts, duration AS api_d FROM ev WHERE service = 'api' AND duration IS NOT NULL),
p AS (SELECT request_id, duration AS pred_d FROM ev WHERE service = 'predict' AND duration IS NOT NULL)
SELECT {_win_sql(HOUR)} AS hour_start, count(*)::BIGINT AS pairs, avg(api_d - pred_d) AS mean_overhead,
  max(api_d - pred_d) AS max_overhead, (count(*) FILTER (WHERE api_d >= 30))::BIGINT AS timeouts
FROM a JOIN p USING (request_id) GROUP BY 1"""


# --------------------------------------------------------------- samples --

def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly increase of each scraped counter series, correcting for resets.

    Each sample after the first adds ``v - previous`` (or ``v`` after a
    reset) to the hour of the later sample.  The predecessor lookup runs per
    series and day, with the previous day's last sample carried in, so a long
    series is spread over many tasks.
    """
    s = read_table(spark, folder, "metric_samples").where(F.col("metric_name").endswith("_total")).dropDuplicates()
    s = s.select(*M.SERIES, "ts", "value")
    with_prev = M.previous_in_chunks(s, list(M.SERIES), ["ts", "value"], F.to_date("ts"), ["value"])
    inc = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    adds = with_prev.where(F.col("prev_value").isNotNull()).select(
        *M.SERIES, M.window_start(F.col("ts"), HOUR).alias("hour_start"), inc.alias("inc"))
    return adds.groupBy(*M.SERIES, "hour_start").agg(F.sum("inc").alias("increase"))


COUNTER_INCREASE_SQL = f"""WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE suffix(metric_name, '_total')),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric_name, instance, service, method, endpoint, status_code
                                 ORDER BY ts, value) AS prev FROM s)
SELECT metric_name, instance, service, method, endpoint, status_code, {_win_sql(HOUR)} AS hour_start,
  sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase
FROM p WHERE prev IS NOT NULL GROUP BY ALL"""


def service_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest up/down value per service instance."""
    s = read_table(spark, folder, "metric_samples").where(F.col("metric_name") == "service_up").dropDuplicates()
    agg = s.groupBy("service", "instance").agg(F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("_v"))
    return agg.select("service", "instance", "last_ts", (F.col("_v") == 1).alias("up"))


SERVICE_STATUS_SQL = """SELECT service, instance, max(ts) AS last_ts, arg_max(value, ts) = 1 AS up
FROM (SELECT DISTINCT * FROM metric_samples WHERE metric_name = 'service_up') GROUP BY service, instance"""


def active_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Opens, closes and the running number of open connections per service and day.

    A request opens a connection at ts and closes it at ts + duration.  Days
    between the first and last active day of a service are all present.
    """
    ev = _events(spark, folder, ["ts", "duration"]).where(F.col("duration").isNotNull())
    us = F.unix_micros("ts").cast("double")
    day_us = float(DAY * M.MICROS_PER_SECOND)
    open_day = F.floor(us / day_us)
    close_day = F.floor((us + F.col("duration") * M.MICROS_PER_SECOND) / day_us)
    moves = ev.select("service", F.explode(F.array(
        F.struct(open_day.alias("d"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(close_day.alias("d"), F.lit(0).alias("o"), F.lit(1).alias("c")))).alias("m"))
    daily = moves.groupBy("service", F.col("m.d").cast("int").alias("d")).agg(
        F.sum("m.o").alias("opens"), F.sum("m.c").alias("closes"))
    span = daily.groupBy("service").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select("service", F.explode(F.sequence("lo", "hi")).alias("d"))
    filled = days.join(daily, ["service", "d"], "left").select(
        "service", "d", F.coalesce("opens", F.lit(0)).cast("bigint").alias("opens"),
        F.coalesce("closes", F.lit(0)).cast("bigint").alias("closes"))
    running = Window.partitionBy("service").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "service", F.date_from_unix_date("d").alias("day"), "opens", "closes",
        (F.col("opens") - F.col("closes")).alias("net"),
        F.sum(F.col("opens") - F.col("closes")).over(running).cast("bigint").alias("open_at_end"))


ACTIVE_CONNECTIONS_SQL = f"""WITH {_EVENTS_CTE},
m AS (SELECT service, floor(epoch_us(ts)::DOUBLE / 86400000000.0)::INTEGER AS d, 1 AS o, 0 AS c FROM ev
      WHERE duration IS NOT NULL
      UNION ALL
      SELECT service, floor((epoch_us(ts)::DOUBLE + duration * 1000000) / 86400000000.0)::INTEGER, 0, 1 FROM ev
      WHERE duration IS NOT NULL),
dd AS (SELECT service, d, sum(o) AS opens, sum(c) AS closes FROM m GROUP BY 1, 2),
sp AS (SELECT service, unnest(range(min(d), max(d) + 1)) AS d FROM dd GROUP BY service),
f AS (SELECT sp.service, sp.d, coalesce(opens, 0)::BIGINT AS opens, coalesce(closes, 0)::BIGINT AS closes
      FROM sp LEFT JOIN dd USING (service, d))
SELECT service, (DATE '1970-01-01' + d::INTEGER) AS day, opens, closes, opens - closes AS net,
  (sum(opens - closes) OVER (PARTITION BY service ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
    AS open_at_end
FROM f"""


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows per service with slow responses, many errors or near silence.

    Every window between the first and last event of the table is checked
    for every service, so silent windows alert too.
    """
    ev = _events(spark, folder, ["ts", "status_code", "duration"])
    window = M.window_start(F.col("ts"), M.ALERT_WINDOW).alias("window_start")
    return M.alerts(settled(ev.groupBy("service", window).agg(*M.alert_statistics())))


THRESHOLD_ALERTS_SQL = f"""WITH {_EVENTS_CTE},
s AS (SELECT service, floor(epoch(ts) / 300)::BIGINT AS w, count(*) AS requests,
        count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS errors, {_cum_sql()} AS c FROM ev GROUP BY 1, 2),
span AS (SELECT min(floor(epoch(ts) / 300))::BIGINT AS lo, max(floor(epoch(ts) / 300))::BIGINT AS hi FROM ev),
g AS (SELECT service, unnest(range(span.lo, span.hi + 1)) AS w FROM (SELECT DISTINCT service FROM ev), span),
j AS (SELECT g.service, g.w, s.requests, s.errors, s.c FROM g LEFT JOIN s USING (service, w)),
a AS (SELECT service, w, 'latency' AS alert FROM j WHERE {_hq_sql(0.95, 'c')} > 1.0
      UNION ALL SELECT service, w, 'errors' FROM j WHERE errors * 100.0 / requests > 5.0
      UNION ALL SELECT service, w, 'silence' FROM j WHERE coalesce(requests, 0) / 5.0 < 0.1)
SELECT service, to_timestamp(w * 300) AS window_start, alert FROM a"""


def request_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every request panel of a monitoring dashboard, for windows that start at each full minute.

    Events are counted once per minute and label combination; each panel adds
    up and spreads those counts over the windows that hold the minute.  Labels that a
    panel does not use are null.
    """
    labels = ["service", "method", "endpoint", "status_code"]
    buckets = [f"b{i}" for i in range(len(M.LATENCY_LABELS))]
    minutes = settled(_events(spark, folder, ["ts", "method", "endpoint", "status_code", "duration"]).groupBy(
        M.window_start(F.col("ts"), 60).alias("minute"), *labels).agg(
        F.count(F.lit(1)).alias("n"), *[c.alias(b) for c, b in zip(M.cumulative_bucket_counts(F.col("duration")), buckets)]))
    is_error = F.col("status_code").between(400, 599)

    def windows(used: list[str], sums: dict[str, Column], width: int = 5, rows: DataFrame = minutes) -> DataFrame:
        per_minute = rows.groupBy("minute", *used).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
        spread = per_minute.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
        start = (F.col("minute") - F.make_dt_interval(mins=F.col("k"))).alias("window_start")
        return spread.groupBy(start, *used).agg(*[F.sum(name).alias(name) for name in sums])

    def panel(name: str, found: DataFrame, value: Column) -> DataFrame:
        kinds = {"status_code": "int"}
        unused = lambda c: F.lit(None).cast(kinds.get(c, "string")).alias(c)
        return found.select(F.lit(name).alias("panel"), "window_start", *[F.col(c) if c in found.columns else unused(c) for c in labels],
                            value.cast("double").alias("value"))

    n, rate = {"n": F.col("n")}, F.col("n") / 300.0
    service = windows(["service"], n | {"errors": F.when(is_error, F.col("n")).otherwise(0)} | {b: F.col(b) for b in buckets})
    timed = service.where(F.col(buckets[-1]) > 0)
    quantile = lambda q: M.histogram_quantile(q, F.array(*buckets))
    panels = [
        panel("rate_by_service", service, rate),
        panel("rate_by_status", windows(["status_code"], n), rate),
        panel("rate_by_endpoint", windows(labels, n), rate),
        panel("status_hour", windows(["status_code"], n, width=60), F.col("n")),
        panel("error_pct", service, 100.0 * F.col("errors") / F.col("n")),
        panel("p50", timed, quantile(0.5)),
        panel("p95", timed, quantile(0.95)),
        panel("rejections", windows(["service"], n, rows=minutes.where("status_code = 429")), rate),
    ]
    return reduce(DataFrame.union, panels)


def _panel_sql(name: str, used: str, value: str, width: int = 5, where: str = "true") -> str:
    columns = ", ".join(c if c in used.split(", ") else f"NULL::{kind} AS {c}" for c, kind in
                        (("service", "VARCHAR"), ("method", "VARCHAR"), ("endpoint", "VARCHAR"), ("status_code", "INTEGER")))
    return f"""SELECT '{name}' AS panel, to_timestamp((minute - k) * 60) AS window_start, {columns}, ({value})::DOUBLE AS value
FROM e, range({width}) AS r(k) WHERE {where} GROUP BY minute - k, {used}"""


REQUEST_DASHBOARD_SQL = f"WITH {_EVENTS_CTE}, e AS (SELECT *, floor(epoch(ts) / 60)::BIGINT AS minute FROM ev)\n" + "\nUNION ALL ".join([
    _panel_sql("rate_by_service", "service", "count(*) / 300.0"),
    _panel_sql("rate_by_status", "status_code", "count(*) / 300.0"),
    _panel_sql("rate_by_endpoint", "service, method, endpoint, status_code", "count(*) / 300.0"),
    _panel_sql("status_hour", "status_code", "count(*)", width=60),
    _panel_sql("error_pct", "service", "100.0 * count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) / count(*)"),
    _panel_sql("p50", "service", _hq_sql(0.5, _cum_sql()), where="duration IS NOT NULL"),
    _panel_sql("p95", "service", _hq_sql(0.95, _cum_sql()), where="duration IS NOT NULL"),
    _panel_sql("rejections", "service", "count(*) / 300.0", where="status_code = 429"),
])
