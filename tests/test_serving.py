"""Request validation, scoring and rate limiting."""

import json
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hestia.operators import scoring as sc
from hestia.sources.tables import table_path


def write_requests(folder, rows):
    df = pd.DataFrame(rows, columns=["request_id", "received_at", "client", "endpoint", "content_type", "body"])
    df["received_at"] = pd.to_datetime(df["received_at"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    df.to_parquet(table_path(folder, "prediction_requests"))


CANONICAL = {
    "longitude": -122.23, "latitude": 37.88, "housingMedianAge": 41, "totalRooms": 880, "totalBedrooms": 129,
    "population": 322, "households": 126, "medianIncome": 8.3252, "medianHouseValue": 452600,
    "oceanProximity": "NEAR BAY",
}


def test_bodies_are_parsed_once_per_route(spark):
    none = spark.createDataFrame([], "request_id string, received_at timestamp, client string, endpoint string, content_type string, body binary")
    priced = sc.normalize(sc.validate(none)).withColumn("price", sc.weighted_sum_price())
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        plan = priced._jdf.queryExecution().optimizedPlan().toString()
        analyzed = priced._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert analyzed.count("from_json") == 2 and plan.count("from_json") <= 2


def brute_rate_limit(df, limit=150, window_us=60_000_000):
    out = defaultdict(lambda: [0, 0, 0])
    per_row = {}
    for (c, e), g in df.groupby(["client", "endpoint"]):
        start, count = None, 0
        for t, key in sorted(zip(g["t"], g["row_key"])):
            if start is None or t >= start + window_us:
                start, count = t, 0
            count += 1
            rec = out[(c, e, start)]
            rec[0] += 1
            rec[1 if count <= limit else 2] += 1
            per_row[key] = count <= limit
    return dict(out), per_row


def test_seeded_noise_is_normal_and_reproducible(spark):
    from pyspark.sql import functions as F

    from hestia.operators import scoring as sc

    # Made-up constant requests: only the key varies, so the noise is z * 0.1 * |s|.
    rows = spark.range(20000).select(
        F.col("id").cast("string").alias("request_id"),
        *[F.lit(v).cast("double").alias(c) for c, v in [
            ("longitude", -122.23), ("latitude", 37.88), ("housing_median_age", 41), ("total_rooms", 880),
            ("total_bedrooms", 129), ("population", 322), ("households", 126), ("median_income", 8.3252),
            ("median_house_value", 452600)]],
        F.lit("NEAR BAY").alias("ocean_proximity"))
    noise = sc.seeded_noise(F.col("request_id"))
    a = [r.n for r in rows.select(noise.alias("n")).collect()]
    b = [r.n for r in rows.repartition(7).orderBy("request_id").select(noise.alias("n")).collect()]
    z = np.array(a) / (0.1 * 1259378.0)
    assert abs(z.mean()) < 0.03 and abs(z.std() - 1) < 0.03
    assert sorted(a) == sorted(b)
