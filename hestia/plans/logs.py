"""Log analytics over both services' log tables.

Queries over the stacked ``service_logs`` table: newest-row search,
summaries, message parsing, request/response tracing, and the logging
layer's own decisions (which paths it logs, how it records bodies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.operators import logs as L
from hestia.sources.tables import read_table

_LOGS_CTE = "logs AS (SELECT DISTINCT ON (source, id) * FROM service_logs)"
_OBJ = "(regexp_matches(message, '^\\s*\\{') AND json_valid(message))"


def _logs(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return L.distinct_log_rows(read_table(spark, folder, "service_logs"), columns)


def search_logs(spark: SparkSession, folder: str, service: str | None = None, level: str | None = "error",
                request_id: str | None = None, limit: int = 10) -> DataFrame:
    """Newest log rows matching optional service, level and request-id filters.

    The level filter is upper-cased and compared exactly, so rows stored in
    lower case do not match.  ``limit`` 0 returns every match; otherwise the
    limit is a bounded top-k (no global sort).
    """
    rows = read_table(spark, folder, "service_logs")
    if service is not None:
        rows = rows.where(F.col("service") == service)
    if level is not None:
        rows = rows.where(F.col("level") == level.upper())
    if request_id is not None:
        rows = rows.where(F.col("request_id") == request_id)
    # Repeated rows are exact copies, so they are dropped after the filter.
    rows = L.distinct_log_rows(rows, ["created_at", "level", "logger_name", "service", "request_id", "message"]).select(
        "source", "id", "created_at", "level", "logger_name", "service", "request_id", "message")
    ordered = rows.orderBy(F.col("created_at").desc(), F.col("id").desc(), F.col("source"))
    return ordered.limit(limit) if limit else ordered


SEARCH_LOGS_SQL = f"""WITH {_LOGS_CTE}
SELECT source, id, created_at, level, logger_name, service, request_id, message FROM logs
WHERE level = 'ERROR' ORDER BY created_at DESC, id DESC, source LIMIT 10"""


def parse_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-object messages parsed into fields; other messages kept as raw text."""
    return L.parsed_messages(read_table(spark, folder, "service_logs"))


PARSE_LOG_MESSAGES_SQL = f"""WITH {_LOGS_CTE}
SELECT source, id, {_OBJ} AS is_json,
  CASE WHEN {_OBJ} THEN json_extract_string(message, '$.event') END AS event,
  CASE WHEN {_OBJ} THEN json_extract_string(message, '$.request_id') END AS request_id,
  CASE WHEN {_OBJ} THEN TRY_CAST(json_extract(message, '$.status_code') AS INTEGER) END AS status_code,
  CASE WHEN NOT {_OBJ} THEN message END AS raw
FROM logs"""


def log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows and counts by level, service and logger, in one pass.

    Each row contributes to four (dimension, value) cells and a single grouped
    aggregate counts them, so the table is scanned once.
    """
    rows = _logs(spark, folder, ["level", "service", "logger_name"])
    cells = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("level").alias("dimension"), F.col("level").alias("value")),
        F.struct(F.lit("service").alias("dimension"), F.coalesce("service", F.lit("unknown")).alias("value")),
        F.struct(F.lit("logger").alias("dimension"), F.coalesce("logger_name", F.lit("unknown")).alias("value")),
    )
    return rows.select(F.explode(cells).alias("c")).groupBy("c.dimension", "c.value") \
        .agg(F.count(F.lit(1)).alias("rows"))


LOG_COUNTS_SQL = f"""WITH {_LOGS_CTE}
SELECT 'total' AS dimension, NULL::VARCHAR AS value, count(*)::BIGINT AS rows FROM logs
UNION ALL SELECT 'level', level, count(*)::BIGINT FROM logs GROUP BY level
UNION ALL SELECT 'service', coalesce(service, 'unknown'), count(*)::BIGINT FROM logs GROUP BY 2
UNION ALL SELECT 'logger', coalesce(logger_name, 'unknown'), count(*)::BIGINT FROM logs GROUP BY 2"""


def log_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest insert time per source and overall (one rollup)."""
    rows = _logs(spark, folder, ["created_at"])
    agg = rows.rollup("source").agg(
        F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"), F.grouping("source").alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("source")).alias("source"),
                      "rows", "first_created_at", "last_created_at")


LOG_TIME_RANGE_SQL = f"""WITH {_LOGS_CTE}
SELECT source, count(*)::BIGINT AS rows, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM logs GROUP BY source
UNION ALL SELECT 'all', count(*)::BIGINT, min(created_at), max(created_at) FROM logs"""


def combine_service_logs(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` rows of each source's log, stacked with a rank.

    The per-source limit is a ranking window with a filter, which Spark runs
    as a per-partition top-k before the shuffle.  Copies of a row share a rank and are dropped last.
    """
    rows = read_table(spark, folder, "service_logs")
    w = Window.partitionBy("source").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return rows.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= limit) \
        .dropDuplicates(["source", "id"]).select("source", "rank", "id", "created_at", "level", "message")


COMBINE_SERVICE_LOGS_SQL = f"""WITH {_LOGS_CTE}
SELECT source, rank, id, created_at, level, message FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY created_at DESC, id DESC)::INTEGER AS rank FROM logs)
WHERE rank <= 10"""


def request_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request tied to its response or error line by (source, request id)."""
    return L.traces(L.trace_lines(read_table(spark, folder, "service_logs")))


REQUEST_TRACES_SQL = f"""WITH {_LOGS_CTE},
o AS (SELECT source, id, created_at, CASE WHEN {_OBJ} THEN message END AS msg FROM logs),
j AS (SELECT source, id, created_at, json_extract_string(msg, '$.event') AS event,
        json_extract_string(msg, '$.request_id') AS request_id, json_extract_string(msg, '$.path') AS path,
        TRY_CAST(json_extract(msg, '$.status_code') AS INTEGER) AS status_code,
        TRY_CAST(json_extract(msg, '$.duration') AS DOUBLE) AS duration
      FROM o WHERE msg IS NOT NULL),
q AS (SELECT source, request_id, arg_min(path, (created_at, id)) AS path FROM j
      WHERE event = 'request' AND request_id IS NOT NULL GROUP BY source, request_id),
r AS (SELECT source, request_id, arg_max({{'event': event, 'status_code': status_code, 'duration': duration}},
                                         (created_at, id)) AS r
      FROM j WHERE event IN ('response', 'error') AND request_id IS NOT NULL GROUP BY source, request_id)
SELECT q.source, q.request_id, q.path, coalesce(r.r.event, 'missing') AS outcome, r.r.status_code AS status_code,
  round(r.r.duration, 4) AS duration
FROM q LEFT JOIN r ON r.source = q.source AND r.request_id = q.request_id"""


def filter_logged_endpoints(spark: SparkSession, folder: str, log_all: bool = False) -> DataFrame:
    """Request events on the logged scoring paths (every event with ``log_all``)."""
    ev = read_table(spark, folder, "request_events")
    if not log_all:
        ev = ev.where(F.col("endpoint").isin(*L.LOGGED_PATHS))
    return ev.select("ts", "request_id", "service", "endpoint", "status_code")


FILTER_LOGGED_ENDPOINTS_SQL = """SELECT ts, request_id, service, endpoint, status_code FROM request_events
WHERE endpoint IN ('/api/v1/predict', '/v1/predict', '/predict/v1/predict', '/api/v1/infer', '/v1/infer')"""


def classify_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """How the logging layer records each raw request body."""
    req = read_table(spark, folder, "prediction_requests")
    return req.select("request_id", "received_at", F.octet_length("body").cast("bigint").alias("body_bytes"),
                      L.body_class(F.col("content_type"), F.col("body")).alias("body_class"))


CLASSIFY_BODIES_SQL = """SELECT request_id, received_at, octet_length(body)::BIGINT AS body_bytes,
  CASE WHEN octet_length(body) = 0 THEN NULL
       WHEN NOT coalesce(contains(lower(content_type), 'application/json'), false) THEN '_non_json'
       WHEN octet_length(body) > 10000 THEN '_truncated'
       WHEN NOT coalesce(json_valid(try(decode(body))), false) THEN '_parse_error'
       ELSE 'parsed' END AS body_class
FROM prediction_requests"""


def ingest_logs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of log ingestion: distinct rows, level threshold, recovered fields."""
    return L.normalize_log_rows(_logs(spark, folder))


INGEST_LOGS_SQL = f"""WITH {_LOGS_CTE},
n AS (SELECT *, upper(trim(level)) AS lvl,
        CASE WHEN {_OBJ} THEN json_extract_string(message, '$.service') END AS m_service,
        CASE WHEN {_OBJ} THEN json_extract_string(message, '$.request_id') END AS m_request_id FROM logs)
SELECT source, id, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS log_date, lvl AS level,
  CASE WHEN service IS NOT NULL AND service <> 'unknown' THEN service ELSE coalesce(m_service, 'unknown') END AS service,
  CASE WHEN request_id IS NOT NULL AND request_id <> 'unknown' THEN request_id ELSE m_request_id END AS request_id,
  message
FROM n WHERE lvl <> 'DEBUG'"""
