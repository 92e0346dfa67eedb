"""Validation, normalization and scoring of raw scoring requests.

A request is a raw HTTP body (bytes) with its content type and route.  The
body is decoded and parsed once into a VARIANT; every rule is a column
expression, and the failed rules are collected into an ``errors`` array, so
valid and rejected rows are split without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hestia.functions.columns import DECIMAL_TEXT, json_value

PREDICT_ROUTES = ("/v1/predict", "/api/v1/predict")
INFER_ROUTES = ("/v1/infer", "/api/v1/infer")

# Predict-request fields (external camelCase name, internal snake_case name).
PREDICT_FIELDS = (
    ("longitude", "longitude"),
    ("latitude", "latitude"),
    ("housingMedianAge", "housing_median_age"),
    ("totalRooms", "total_rooms"),
    ("totalBedrooms", "total_bedrooms"),
    ("population", "population"),
    ("households", "households"),
    ("medianIncome", "median_income"),
    ("medianHouseValue", "median_house_value"),
)
# Inference-request fields: the eight standardized training features.
INFER_FIELDS = ("MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population", "AveOccup", "Latitude", "Longitude")
CATEGORY_FIELD = "oceanProximity"
# Valid ocean-proximity categories, case and spacing exact.
CATEGORIES = ("<1H OCEAN", "INLAND", "ISLAND", "NEAR BAY", "NEAR OCEAN")
# A string holding a decimal number, white space around allowed.
_EDGE_SPACE = r"^\s+|\s+$"

# Weighted-sum scorer: base price, weights per internal field, category
# offsets and the price floor.
SCORER_BASE = 200_000.0
SCORER_WEIGHTS = (
    ("longitude", -2000.0),
    ("latitude", 1500.0),
    ("housing_median_age", -300.0),
    ("total_rooms", 50.0),
    ("total_bedrooms", -100.0),
    ("population", 5.0),
    ("households", 100.0),
    ("median_income", 40000.0),
    ("median_house_value", 0.8),
)
CATEGORY_OFFSETS = (
    ("<1H OCEAN", 50_000.0),
    ("INLAND", -20_000.0),
    ("ISLAND", 100_000.0),
    ("NEAR BAY", 30_000.0),
    ("NEAR OCEAN", 40_000.0),
)
PRICE_FLOOR = 50_000.0
# Accuracy reported with every predict response (a configured constant).
REPORTED_ACCURACY = 0.85

def numeric_field(fields: Column, name: str) -> tuple[Column, Column]:
    """(value, problem) for a required numeric field.

    ``fields`` maps each top-level key of a valid JSON object to its value's
    JSON text (strings unquoted, JSON null as null).  JSON numbers and strings
    holding a decimal number pass; the problem is null when the field is fine,
    else 'missing' or 'not a number'.
    """
    text = fields[name]
    ok = F.regexp_like(text, F.lit(DECIMAL_TEXT))
    value = F.when(ok, F.regexp_replace(text, _EDGE_SPACE, "").try_cast("double"))
    problem = F.when(text.isNull(), F.lit(f"{name}: missing")).when(~ok, F.lit(f"{name}: not a number"))
    return value, problem


def category_field(fields: Column, name: str = CATEGORY_FIELD) -> tuple[Column, Column]:
    text = fields[name]
    ok = text.isin(*CATEGORIES)
    problem = (
        F.when(text.isNull(), F.lit(f"{name}: missing"))
        .when(~ok, F.lit(f"{name}: not one of {', '.join(CATEGORIES)}"))
    )
    return F.when(ok, text), problem


def validate(requests: DataFrame) -> DataFrame:
    """Add ``valid``, ``errors`` and the parsed fields to raw request rows.

    Rules: the content type contains 'application/json' (any case); the body
    is UTF-8 JSON whose top level is an object; predict routes need the nine
    numeric fields and a known ocean-proximity category; infer routes need
    the eight feature fields.  Extra keys are ignored; there are no range
    checks.  Parsed values are in ``p_<field>`` (predict) and ``i_<field>``
    (infer) columns.

    Validity is decided by the strict JSON parser (VARIANT); the fields of a
    valid object are then read as JSON text, the last one of a repeated key, so
    numbers and strings holding numbers are told apart from everything else
    without a type probe per field.  Exploding a list of one parsed body keeps
    Spark from parsing again for every field and filter.
    """
    text = F.col("body").cast("string")
    is_utf8 = F.is_valid_utf8(text)
    is_object = is_utf8 & F.regexp_like(text, F.lit(r"^\s*\{")) & json_value(text).isNotNull()
    is_predict = F.col("endpoint").isin(*PREDICT_ROUTES)
    is_infer = F.col("endpoint").isin(*INFER_ROUTES)
    read = lambda route, names: F.when(F.col("_obj") & route, F.from_json(text, ", ".join(f"`{n}` string" for n in names)))
    once = lambda parsed: F.explode(F.array(parsed))
    df = requests.select("*", once(is_object).alias("_obj"))
    df = df.select("*", once(F.struct(read(is_predict, [*(ext for ext, _ in PREDICT_FIELDS), CATEGORY_FIELD]).alias("p"),
                                      read(is_infer, INFER_FIELDS).alias("i"))).alias("_read"))
    df = df.withColumns({"_p": F.col("_read.p"), "_i": F.col("_read.i")}).drop("_read")
    has_obj = F.col("_obj")
    ct_ok = F.coalesce(F.lower(F.col("content_type")).contains("application/json"), F.lit(False))
    problems = [
        F.when(~ct_ok, F.lit("content_type: not application/json")),
        F.when(~is_utf8, F.lit("body: not UTF-8")),
        F.when(is_utf8 & ~has_obj, F.lit("body: not a JSON object")),
        F.when(~(is_predict | is_infer), F.lit("endpoint: not a scoring route")),
    ]
    values = {}
    for ext, _ in PREDICT_FIELDS:
        val, prob = numeric_field(F.col("_p"), ext)
        values[f"p_{ext}"] = F.when(is_predict, val)
        problems.append(F.when(is_predict & has_obj, prob))
    cat, cat_prob = category_field(F.col("_p"))
    values[f"p_{CATEGORY_FIELD}"] = F.when(is_predict, cat)
    problems.append(F.when(is_predict & has_obj, cat_prob))
    for name in INFER_FIELDS:
        val, prob = numeric_field(F.col("_i"), name)
        values[f"i_{name}"] = F.when(is_infer, val)
        problems.append(F.when(is_infer & has_obj, prob))
    errors = F.filter(F.array(*problems), lambda x: x.isNotNull())
    return df.withColumns(values).withColumn("errors", errors) \
        .withColumn("valid", F.size("errors") == 0).drop("_obj", "_p", "_i")


def content_id(*cols: str) -> Column:
    """A UUID-shaped id derived only from the row's content (equal rows, equal ids)."""
    parts = []
    for c in cols:
        col = F.col(c)
        if c == "body":
            col = F.hex(col)
        elif c == "received_at":
            col = F.unix_micros(col).cast("string")
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    digest = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))


ID_COLUMNS = ("received_at", "client", "endpoint", "content_type", "body")
# Every column of a raw request: rows equal in all of them are exact repeats.
ROW_COLUMNS = ("request_id",) + ID_COLUMNS


def filled_request_id() -> Column:
    """The request id, or one derived from the request's content when it is missing."""
    return F.coalesce(F.col("request_id"), content_id(*ID_COLUMNS))


def row_key() -> Column:
    """Identity of a raw request row: equal only for exact repeats, null and empty text told apart."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in ROW_COLUMNS])
    return F.concat_ws("-", content_id(*ROW_COLUMNS), nulls)


def normalize(validated: DataFrame, *extra: str) -> DataFrame:
    """Valid predict requests as internal snake_case records with a filled request id, then ``extra`` columns."""
    rows = validated.where(F.col("valid") & F.col("endpoint").isin(*PREDICT_ROUTES))
    return rows.select(
        filled_request_id().alias("request_id"),
        "received_at",
        *[F.col(f"p_{ext}").alias(internal) for ext, internal in PREDICT_FIELDS],
        F.col(f"p_{CATEGORY_FIELD}").alias("ocean_proximity"),
        *extra,
    )


def weighted_sum() -> Column:
    """200,000 plus the weighted internal fields plus the category offset (0 if unknown)."""
    s = F.lit(SCORER_BASE)
    for name, w in SCORER_WEIGHTS:
        s = s + F.lit(w) * F.col(name)
    offset = F.lit(0.0)
    for cat, off in reversed(CATEGORY_OFFSETS):
        offset = F.when(F.col("ocean_proximity") == cat, F.lit(off)).otherwise(offset)
    return s + offset


def weighted_sum_price(noise: Column | None = None) -> Column:
    """The fixed weighted-sum scorer on internal fields, floored at 50,000.

    ``noise`` (optional, see ``seeded_noise``) is added before the floor;
    without it the price is deterministic.
    """
    s = weighted_sum()
    if noise is not None:
        s = s + noise
    return F.when(s.isNull(), s).otherwise(F.greatest(F.lit(PRICE_FLOOR), s))


def seeded_noise(key: Column, relative_scale: float = 0.1, seed: int = 42) -> Column:
    """Normal noise N(0, (relative_scale * |s|)^2) for the weighted-sum scorer, from the row key.

    Two uniforms come from salted 64-bit hashes of the key and are turned
    into a standard normal with the Box-Muller transform, so the same
    request always gets the same noise, on any partitioning.
    """
    def uniform(salt: int) -> Column:
        h = F.xxhash64(key, F.lit(seed), F.lit(salt))
        return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)

    z = F.sqrt(-2.0 * F.log(uniform(1))) * F.cos(2.0 * 3.141592653589793 * uniform(2))
    return z * F.lit(relative_scale) * F.abs(weighted_sum())
