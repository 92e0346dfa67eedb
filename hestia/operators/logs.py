"""Log rows and request bodies as the logging layer sees them.

Messages written by the request middleware are JSON objects; others are
plain text or cut short.  Parsing uses Spark's VARIANT type
(``try_parse_json``), so a malformed message gives null instead of failing
the job, and fields are read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hestia.functions.columns import json_value

# Paths whose requests the middleware logs, exactly as matched.
LOGGED_PATHS = ("/api/v1/predict", "/v1/predict", "/predict/v1/predict", "/api/v1/infer", "/v1/infer")
# Largest request body (bytes) the logging layer parses.
MAX_LOGGED_BODY = 10_000
# Levels below INFO are dropped on ingest.
DROPPED_LEVELS = ("DEBUG",)


def distinct_log_rows(logs: DataFrame, columns=None) -> DataFrame:
    """One row per (source, id) with the key and ``columns`` (default: all).

    Rows sharing the key are copies.  Messages can be kilobytes long, so the
    rows are grouped on the small key alone with the other columns carried
    along, rather than hashing whole rows.
    """
    if columns is not None:
        logs = logs.select(*dict.fromkeys(["source", "id", *columns]))
    return logs.dropDuplicates(["source", "id"])


def message_json(message: Column) -> Column:
    """The message as VARIANT when it is a JSON object, else null."""
    looks_like_object = F.regexp_like(message, F.lit(r"^\s*\{"))
    return F.when(looks_like_object, json_value(message))


def field(v: Column, name: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{name}", type_)


def parsed_messages(logs: DataFrame) -> DataFrame:
    """Distinct log rows with the JSON fields of object messages."""
    rows = distinct_log_rows(logs, ["message"]).withColumn("_v", message_json(F.col("message")))
    return rows.select(
        "source", "id",
        F.col("_v").isNotNull().alias("is_json"),
        field(F.col("_v"), "event").alias("event"),
        field(F.col("_v"), "request_id").alias("request_id"),
        field(F.col("_v"), "status_code", "int").alias("status_code"),
        F.when(F.col("_v").isNull(), F.col("message")).alias("raw"),
    )


def normalize_log_rows(logs: DataFrame) -> DataFrame:
    """Apply the level threshold and recover service and request id from messages.

    Works on batch and streaming frames alike (no aggregation, no ordering).
    """
    level = F.upper(F.trim(F.col("level")))
    v = message_json(F.col("message"))

    def recovered(column: str, default: Column) -> Column:
        stored = F.col(column)
        usable = stored.isNotNull() & (stored != F.lit("unknown"))
        return F.when(usable, stored).otherwise(F.coalesce(field(v, column), default))

    return logs.where(~level.isin(*DROPPED_LEVELS)).select(
        "source", "id", "created_at",
        F.to_date("created_at").alias("log_date"),
        level.alias("level"),
        recovered("service", F.lit("unknown")).alias("service"),
        recovered("request_id", F.lit(None).cast("string")).alias("request_id"),
        "message",
    )


def body_class(content_type: Column, body: Column) -> Column:
    """How the logging layer records a request body.

    In order: empty body -> null; content type without 'application/json' ->
    '_non_json'; over the size limit -> '_truncated'; not UTF-8 or not JSON
    -> '_parse_error'; otherwise 'parsed' (any JSON value).
    """
    text = body.cast("string")
    is_json_type = F.coalesce(F.lower(content_type).contains("application/json"), F.lit(False))
    parses = F.is_valid_utf8(text) & json_value(text).isNotNull()
    return (
        F.when(F.octet_length(body) == 0, F.lit(None).cast("string"))
        .when(~is_json_type, "_non_json")
        .when(F.octet_length(body) > MAX_LOGGED_BODY, "_truncated")
        .when(~parses, "_parse_error")
        .otherwise("parsed")
    )


def trace_lines(logs: DataFrame) -> DataFrame:
    """The request and response lines among the log rows, with the small fields a trace needs.

    Works on batch and streaming frames alike.  Exploding a list of one parsed
    message keeps Spark from parsing again for every field and filter.
    """
    v = F.col("_v")
    parsed = logs.select("source", "id", "created_at", F.explode(F.array(message_json(F.col("message")))).alias("_v"))
    lines = parsed.where(v.isNotNull()).select(
        "source", "id", "created_at",
        field(v, "event").alias("event"),
        field(v, "request_id").alias("request_id"),
        field(v, "path").alias("path"),
        field(v, "status_code", "int").alias("status_code"),
        field(v, "duration", "double").alias("duration"),
    )
    return lines.where(F.col("request_id").isNotNull() & F.col("event").isin("request", "response", "error"))


def traces(lines: DataFrame) -> DataFrame:
    """One row per logged request: its earliest path and its latest response or error.

    The earliest and latest lines are the same with and without repeated rows,
    so nothing is de-duplicated.
    """
    at = F.struct("created_at", "id")
    is_request = F.col("event") == "request"
    found = lines.groupBy("source", "request_id").agg(
        F.count_if(is_request).alias("_requests"),
        F.min_by("path", F.when(is_request, at)).alias("path"),
        F.max_by(F.struct("event", "status_code", "duration"), F.when(~is_request, at)).alias("_r"),
    ).where(F.col("_requests") > 0)
    return found.select(
        "source", "request_id", "path",
        F.coalesce(F.col("_r.event"), F.lit("missing")).alias("outcome"),
        F.col("_r.status_code").alias("status_code"),
        F.round(F.col("_r.duration"), 4).alias("duration"),
    )
