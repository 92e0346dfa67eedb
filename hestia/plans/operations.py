"""Reports for whoever is on call: failed requests, incidents, and how well live requests are priced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.functions import moments as mo
from hestia.operators import evaluation as ev
from hestia.operators import linear as lin
from hestia.operators import logs as L
from hestia.operators import monitoring as M
from hestia.operators import scoring as sc
from hestia.plans import logs, monitoring, serving
from hestia.plans.training import FEATURES, LABEL, usable
from hestia.session import fresh_dir
from hestia.sources.log_store import write_log_store
from hestia.sources.tables import read_table

SCORING_ROUTES = sc.PREDICT_ROUTES + sc.INFER_ROUTES
_ROUTES_SQL = ", ".join(f"'{r}'" for r in SCORING_ROUTES)


def failed_request_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Log lines of both services, in time order, for each scoring request that failed with a server error.

    ``store`` is a log store that exists already; without it the log table is
    written to one first.  A failed request without any line keeps one row with
    position 0.
    """
    if store is None:
        store = fresh_dir(spark, "log-store")
        write_log_store(logs.ingest_logs_batch(spark, folder), store)
    events = M.distinct_events(read_table(spark, folder, "request_events"), ["ts", "client", "method", "endpoint", "status_code"])
    failed = events.where((F.col("service") == "api") & (F.col("method") == "POST") & F.col("endpoint").isin(*SCORING_ROUTES)
                          & F.col("status_code").between(500, 599)).select("request_id", "ts", "client", "endpoint", "status_code")
    scorer = events.where(F.col("service") == "predict").select("request_id", F.col("status_code").alias("predict_status"))
    lines = spark.read.parquet(store).select("request_id", "created_at", "source", "id", "level", "message")
    found = failed.join(scorer, "request_id", "left").join(lines, "request_id", "left")
    in_time = Window.partitionBy("request_id").orderBy("created_at", "source", "id")
    position = F.when(F.col("source").isNull(), 0).otherwise(F.row_number().over(in_time))
    return found.select("request_id", position.alias("position"), "ts", "client", "endpoint", "status_code", "predict_status",
                        "source", "id", "level", "message")


FAILED_REQUEST_REPORT_SQL = f"""WITH {monitoring._EVENTS_CTE}, lines AS ({logs.INGEST_LOGS_SQL}),
failed AS (SELECT * FROM ev WHERE service = 'api' AND method = 'POST' AND endpoint IN ({_ROUTES_SQL})
           AND status_code BETWEEN 500 AND 599)
SELECT f.request_id, CASE WHEN l.id IS NULL THEN 0 ELSE
    row_number() OVER (PARTITION BY f.request_id ORDER BY l.created_at, l.source, l.id) END::INTEGER AS position,
  f.ts, f.client, f.endpoint, f.status_code, p.status_code AS predict_status, l.source, l.id, l.level, l.message
FROM failed f LEFT JOIN (SELECT * FROM ev WHERE service = 'predict') p ON p.request_id = f.request_id
LEFT JOIN lines l ON l.request_id = f.request_id"""


def service_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Adjoining five-minute windows with alerts or downtime, merged per service, with what happened in them.

    Requests, errors and error logs are counted per window first, so incidents
    are joined with small tables only.
    """
    window = M.window_start(F.col("ts"), M.ALERT_WINDOW).alias("window_start")
    down = read_table(spark, folder, "metric_samples") \
        .where((F.col("metric_name") == "service_up") & ~F.col("value").eqNullSafe(F.lit(1.0))) \
        .select("service", window, F.lit("down").alias("alert")).distinct()
    alerts = monitoring.threshold_alerts(spark, folder).select("service", "window_start", "alert").unionByName(down)
    windows = alerts.groupBy("service", "window_start").agg(F.collect_set("alert").alias("alerts"))
    # Adjoining windows have the same distance to their place in the order.
    place = F.row_number().over(Window.partitionBy("service").orderBy("window_start"))
    windows = windows.withColumn("incident", F.unix_seconds("window_start") - M.ALERT_WINDOW * place)

    events = M.distinct_events(read_table(spark, folder, "request_events"), ["ts", "client", "status_code"])
    is_error = F.col("status_code").between(400, 599)
    per_client = events.groupBy("service", window, F.when(is_error, F.col("client")).alias("client")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
    errors = L.distinct_log_rows(read_table(spark, folder, "service_logs"), ["created_at", "level"]) \
        .where(F.upper(F.regexp_replace("level", r"^\s+|\s+$", "")).isin("ERROR", "CRITICAL")) \
        .groupBy(F.col("source").alias("service"), M.window_start(F.col("created_at"), M.ALERT_WINDOW).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("error_logs"))

    key = ["service", "incident"]
    # Clients are made distinct per incident before they are counted.
    traffic = windows.join(per_client, ["service", "window_start"]).groupBy(*key, "client") \
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")).groupBy(*key) \
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.count("client").alias("clients_affected"))
    spans = windows.join(errors, ["service", "window_start"], "left").groupBy(*key).agg(
        F.min("window_start").alias("started_at"), (F.max("window_start") + F.make_dt_interval(secs=F.lit(M.ALERT_WINDOW))).alias("ended_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("alerts")))).alias("alerts"), F.sum("error_logs").alias("error_logs"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return spans.join(traffic, key, "left").select("service", "started_at", "ended_at", "alerts", count("requests"), count("errors"),
                                                   count("clients_affected"), count("error_logs"))


SERVICE_INCIDENTS_SQL = f"""WITH found AS ({monitoring.THRESHOLD_ALERTS_SQL}), {monitoring._EVENTS_CTE},
a AS (SELECT service, window_start, alert FROM found UNION
      SELECT service, {monitoring._win_sql(300)}, 'down' FROM metric_samples
      WHERE metric_name = 'service_up' AND value IS DISTINCT FROM 1),
w AS (SELECT DISTINCT service, epoch(window_start)::BIGINT AS s FROM a),
i AS (SELECT service, min(s) AS lo, max(s) + 300 AS hi FROM
      (SELECT *, s - 300 * row_number() OVER (PARTITION BY service ORDER BY s) AS g FROM w) GROUP BY service, g),
r AS (SELECT i.service, lo, count(*) AS requests, count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS errors,
        count(DISTINCT client) FILTER (WHERE status_code BETWEEN 400 AND 599) AS clients_affected
      FROM i JOIN ev ON ev.service = i.service AND epoch(ts) >= lo AND epoch(ts) < hi GROUP BY 1, 2),
l AS (SELECT i.service, lo, count(*) AS error_logs FROM i JOIN (SELECT DISTINCT ON (source, id) * FROM service_logs) g
      ON g.source = i.service AND epoch(created_at) >= lo AND epoch(created_at) < hi
      WHERE regexp_full_match(upper(level), '\\s*(ERROR|CRITICAL)\\s*') GROUP BY 1, 2),
n AS (SELECT i.service, lo, list_sort(list(DISTINCT alert)) AS alerts FROM i JOIN a
      ON a.service = i.service AND epoch(window_start) >= lo AND epoch(window_start) < hi GROUP BY 1, 2)
SELECT service, to_timestamp(lo) AS started_at, to_timestamp(hi) AS ended_at, alerts, coalesce(requests, 0)::BIGINT AS requests,
  coalesce(errors, 0)::BIGINT AS errors, coalesce(clients_affected, 0)::BIGINT AS clients_affected,
  coalesce(error_logs, 0)::BIGINT AS error_logs
FROM i JOIN n USING (service, lo) LEFT JOIN r USING (service, lo) LEFT JOIN l USING (service, lo)"""


def live_model_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily error metrics and release decision of the trained model and the scorer in service on live requests.

    Both price every valid request of the day, repeated rows once, and are held against the house value in the request.
    """
    model = mo.fit(mo.collect_moments(usable(spark, folder), FEATURES, LABEL)[()], "ols")
    live = sc.normalize(sc.validate(read_table(spark, folder, "prediction_requests").dropDuplicates()))
    prices = {"trained": lin.prediction(model, FEATURES), "served": sc.weighted_sum_price()}
    priced = live.select(F.to_date("received_at").alias("day"), F.col("median_house_value").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), price.alias("p")) for name, price in prices.items()])).alias("_m")) \
        .select("day", "y", "_m.*")
    daily = ev.regression_metrics(priced, keys=["day", "model"], also={"coverage": ev.coverage()})
    decision = ev.gate_columns(F.col("r2"), F.col("mape"), F.col("coverage"))["decision"]
    return daily.select("day", "model", F.col("rows").alias("requests"), "r2", "rmse", "mape", "coverage", decision.alias("decision"))


SERVED_PERFORMANCE_SQL = f"""WITH prediction_requests AS (SELECT DISTINCT * FROM main.prediction_requests), {serving.NORMALIZED_CTE},
s AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, median_house_value AS y, {serving._PRICE_SQL} AS p FROM normalized),
m AS (SELECT day, count(*) AS requests, CASE WHEN var_pop(y) = 0 THEN (max(abs(y - p)) = 0)::INTEGER::DOUBLE
        ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2, sqrt(avg((y - p) * (y - p))) AS rmse,
        100 * avg(abs((y - p) / y)) FILTER (WHERE y <> 0) AS mape,
        100.0 * count(*) FILTER (WHERE p BETWEEN 50000 AND 2000000) / count(*) AS coverage FROM s GROUP BY day)
SELECT day, 'served' AS model, requests, r2, rmse, mape, coverage,
  CASE WHEN r2 >= 0.7 AND mape <= 25 AND coverage >= 95 THEN 'APPROVE' ELSE 'REJECT' END AS decision FROM m"""
