"""Daily checks of the scoring traffic: completeness of the requests' fields,
agreement of the three places that record a request, and drift of the inputs
and prices away from the training records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.operators import logs as L
from hestia.operators import prep
from hestia.operators import scoring as sc
from hestia.operators.drift import distribution_gaps
from hestia.plans.logs import _OBJ
from hestia.plans.serving import _PRICE_SQL, NORMALIZED_CTE, VALIDATED_CTE
from hestia.plans.training import USABLE_CTE
from hestia.sources.tables import read_table

PREDICT_FIELDS = (*(ext for ext, _ in sc.PREDICT_FIELDS), sc.CATEGORY_FIELD)
DRIFT_LIMIT = 0.3
TOLERANCE = 1e-9
MEASURES = ("price", *(internal for _, internal in sc.PREDICT_FIELDS))


def _texts(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# ----------------------------------------------------------- data quality --

def request_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, route and required field: how often it is absent, null or invalid.

    The field 'body' stands for the whole body with its content type; the
    other fields are judged only where the body can be read.  Repeated rows are
    dropped by a digest after the bodies have been reduced to a few flags.
    """
    route = F.when(F.col("endpoint").isin(*sc.PREDICT_ROUTES), "predict").when(
        F.col("endpoint").isin(*sc.INFER_ROUTES), "infer")
    rows = sc.validate(read_table(spark, folder, "prediction_requests").withColumn("route", route)
                       .where(F.col("route").isNotNull()))
    has = lambda prefix: F.exists("errors", lambda e: e.startswith(prefix))
    empty = F.octet_length("body") == 0
    unreadable = has("content_type: ") | has("body: ")
    given = F.when(~unreadable, F.json_object_keys(F.col("body").cast("string")))

    def cell(name: str):
        missing = F.array_contains("errors", f"{name}: missing")
        state = F.when(missing & ~F.array_contains(given, name), "absent").when(missing, "null").when(
            has(f"{name}: "), "invalid").otherwise("good")
        return F.struct(F.lit(name).alias("field"), F.when(~unreadable, state).alias("state"))

    body = F.struct(F.lit("body").alias("field"), F.when(empty, "absent").when(unreadable, "invalid").otherwise("good").alias("state"))
    cells = F.when(F.col("route") == "predict", F.array(body, *map(cell, PREDICT_FIELDS))).otherwise(
        F.array(body, *map(cell, sc.INFER_FIELDS)))
    judged = rows.select(sc.row_key().alias("row"), F.to_date("received_at").alias("day"), "route", cells.alias("cells"))
    counts = judged.dropDuplicates(["row"]).select("day", "route", F.explode("cells").alias("c")) \
        .groupBy("day", "route", "c.field").agg(
            F.count("c.state").alias("requests"),
            *[F.count_if(F.col("c.state") == state).alias(name)
              for state, name in (("absent", "absent"), ("null", "nulls"), ("invalid", "invalid"))])
    bad = F.col("absent") + F.col("nulls") + F.col("invalid")
    return counts.withColumn("bad_pct", F.coalesce(F.try_divide(bad * 100.0, F.col("requests")), F.lit(0.0)))


def _cell_sql(name: str) -> str:
    return f"""{{'field': '{name}', 'state': CASE WHEN unreadable THEN NULL
      WHEN json_type(obj, '$."{name}"') IS NULL THEN 'absent' WHEN json_type(obj, '$."{name}"') = 'NULL' THEN 'null'
      WHEN len(list_filter(errors, lambda e: starts_with(e, '{name}: '))) > 0 THEN 'invalid' ELSE 'good' END}}"""


_BODY_SQL = """{'field': 'body', 'state': CASE WHEN octet_length(body) = 0 THEN 'absent'
      WHEN unreadable THEN 'invalid' ELSE 'good' END}"""

REQUEST_DATA_QUALITY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM prediction_requests),
{VALIDATED_CTE.replace('FROM prediction_requests', 'FROM d')},
v AS (SELECT *, obj IS NULL OR NOT coalesce(contains(lower(content_type), 'application/json'), false) AS unreadable
      FROM validated),
c AS (SELECT received_at::DATE AS day, 'predict' AS route,
        unnest([{_BODY_SQL}, {', '.join(map(_cell_sql, PREDICT_FIELDS))}]) AS c
      FROM v WHERE endpoint IN ({_texts(sc.PREDICT_ROUTES)})
      UNION ALL SELECT received_at::DATE, 'infer', unnest([{_BODY_SQL}, {', '.join(map(_cell_sql, sc.INFER_FIELDS))}])
      FROM v WHERE endpoint IN ({_texts(sc.INFER_ROUTES)})),
n AS (SELECT day, route, c.field AS field, count(c.state) AS requests, count(*) FILTER (c.state = 'absent') AS absent,
        count(*) FILTER (c.state = 'null') AS nulls, count(*) FILTER (c.state = 'invalid') AS invalid
      FROM c GROUP BY ALL)
SELECT *, CASE WHEN requests = 0 THEN 0.0 ELSE 100.0 * (absent + nulls + invalid) / requests END AS bad_pct FROM n"""


# --------------------------------------------------------- reconciliation --

def reconcile_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring request with what its body, its metrics and its log lines disagree on.

    The three tables are stacked as small flag rows and meet in one
    aggregate over the request id, which repeated rows do not change.
    """
    bodies = read_table(spark, folder, "prediction_requests").select("request_id", F.lit("body").alias("kind"))
    events = read_table(spark, folder, "request_events")
    is_api = (F.col("service") == "api") & (F.col("method") == "POST") & F.col("endpoint").isin(
        *sc.PREDICT_ROUTES, *sc.INFER_ROUTES)
    events = events.where(is_api | (F.col("service") == "predict")).select(
        "request_id", F.col("service").alias("kind"), F.col("status_code").alias("status"))
    lines = L.trace_lines(read_table(spark, folder, "service_logs").where(F.col("source") == "api"))
    lines = lines.select("request_id", F.when(F.col("event") == "request", "request").otherwise("response").alias("kind"),
                         F.col("status_code").alias("status"))
    records = bodies.withColumn("status", F.lit(None).cast("int")).unionByName(events).unionByName(lines)

    of = lambda kind: F.when(F.col("kind") == kind, F.col("status"))
    seen = records.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max(of("api")).alias("api_status"), F.max(of("predict")).alias("predict_status"),
        F.min(of("response")).alias("_lowest"), F.max(of("response")).alias("_highest"),
        *[F.bool_or(F.col("kind") == kind).alias(f"_{kind}") for kind in ("body", "api", "predict", "request", "response")])
    api = F.col("api_status")
    issues = F.array(
        F.when(~F.col("_body"), "no_body"), F.when(~F.col("_api"), "no_event"),
        F.when(~F.col("_request"), "no_request_line"), F.when(~F.col("_response"), "no_response_line"),
        F.when((api == 200) & ~F.col("_predict"), "not_forwarded"),
        F.when((F.col("_lowest") != api) | (F.col("_highest") != api), "status_differs"))
    return seen.where(F.col("_body") | F.col("_api") | F.col("_request")).select(
        "request_id", "api_status", "predict_status", F.array_compact(issues).alias("issues"))


RECONCILE_REQUESTS_SQL = f"""WITH b AS (SELECT DISTINCT request_id FROM prediction_requests),
a AS (SELECT DISTINCT request_id, status_code FROM request_events WHERE service = 'api' AND method = 'POST'
      AND endpoint IN ({_texts(sc.PREDICT_ROUTES + sc.INFER_ROUTES)})),
p AS (SELECT DISTINCT request_id, status_code FROM request_events WHERE service = 'predict'),
o AS (SELECT CASE WHEN {_OBJ} THEN message END AS msg FROM service_logs WHERE source = 'api'),
j AS (SELECT json_extract_string(msg, '$.event') AS event, json_extract_string(msg, '$.request_id') AS request_id,
        TRY_CAST(json_extract(msg, '$.status_code') AS INTEGER) AS status_code FROM o WHERE msg IS NOT NULL),
q AS (SELECT DISTINCT request_id FROM j WHERE event = 'request'),
r AS (SELECT request_id, list(DISTINCT status_code) AS codes FROM j WHERE event IN ('response', 'error') GROUP BY 1),
k AS (SELECT request_id FROM b UNION SELECT request_id FROM a UNION SELECT request_id FROM q)
SELECT k.request_id, a.status_code AS api_status, p.status_code AS predict_status, list_filter([
  CASE WHEN b.request_id IS NULL THEN 'no_body' END, CASE WHEN a.request_id IS NULL THEN 'no_event' END,
  CASE WHEN q.request_id IS NULL THEN 'no_request_line' END, CASE WHEN r.request_id IS NULL THEN 'no_response_line' END,
  CASE WHEN a.status_code = 200 AND p.request_id IS NULL THEN 'not_forwarded' END,
  CASE WHEN len(list_filter(r.codes, lambda c: c <> a.status_code)) > 0 THEN 'status_differs' END],
  lambda x: x IS NOT NULL) AS issues
FROM k LEFT JOIN b USING (request_id) LEFT JOIN a USING (request_id) LEFT JOIN p USING (request_id)
  LEFT JOIN q USING (request_id) LEFT JOIN r USING (request_id) WHERE k.request_id IS NOT NULL"""


# ------------------------------------------------------------------ drift --

def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and measure: how far live requests are from the training records, and whether that is too far."""
    requests = read_table(spark, folder, "prediction_requests")
    checked = sc.validate(requests).withColumn("row", sc.row_key())
    live = sc.normalize(checked, "row").dropDuplicates(["row"])
    records = prep.usable_records(read_table(spark, folder, "housing_records"))
    price = sc.weighted_sum_price().alias("price")
    columns = MEASURES[1:]
    gaps = distribution_gaps(records.select(price, *columns),
                             live.select(F.to_date("received_at").alias("day"), price, *columns), "day", list(MEASURES))
    return gaps.withColumn("drifted", F.col("drift_score") > DRIFT_LIMIT + TOLERANCE)


PREDICTION_DRIFT_SQL = f"""WITH d AS (SELECT DISTINCT * FROM prediction_requests),
{NORMALIZED_CTE.replace('FROM prediction_requests', 'FROM d')},
{USABLE_CTE},
live AS (UNPIVOT (SELECT received_at::DATE AS day, {_PRICE_SQL} AS price, {', '.join(MEASURES[1:])} FROM normalized)
         ON {', '.join(MEASURES)} INTO NAME measure VALUE v),
base AS (UNPIVOT (SELECT {_PRICE_SQL} AS price, {', '.join(MEASURES[1:])} FROM usable)
         ON {', '.join(MEASURES)} INTO NAME measure VALUE v),
both_sides AS (SELECT day, measure, v, 1 AS l, 0 AS b FROM live
         UNION ALL SELECT day, measure, v, 0, 1 FROM base, (SELECT DISTINCT day FROM live)),
shares AS (SELECT day, measure, sum(l) OVER every AS requests,
             sum(l) OVER up_to / sum(l) OVER every - sum(b) OVER up_to / sum(b) OVER every AS gap
           FROM both_sides WINDOW every AS (PARTITION BY day, measure),
             up_to AS (PARTITION BY day, measure ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT day, measure, any_value(requests)::BIGINT AS requests, max(abs(gap)) AS drift_score,
  max(abs(gap)) > {DRIFT_LIMIT + TOLERANCE!r} AS drifted FROM shares GROUP BY day, measure"""
