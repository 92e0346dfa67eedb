"""Odd values that tables may hold: malformed JSON, numbers with suffixes, nulls beside empty text, blank comments."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from hestia.functions.columns import decimal_text_to_double, json_value
from hestia.operators import logs, scoring
from hestia.plans import registry
from hestia.sources.files import table_fingerprint
from hestia.sources.tables import table_path
from pyspark.sql import functions as F


@pytest.mark.parametrize("text,good", [
    ('{"a":1}', True), (' [1, 2] ', True), ('{"a":1,"a":2}', True), ('{"a":1} trailing', False), ('{"a":1}{"a":2}', False),
    ('{"a":1', False), ("1,2", False), ('1],[2', False), ("", False),
])
def test_json_value_takes_one_whole_value(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(
        json_value(F.col("t")).isNotNull(), logs.body_class(F.lit("application/json"), F.col("t").cast("binary"))).first()
    assert row[0] == good
    assert row[1] == ("parsed" if good else "_parse_error" if text else None)


def test_last_of_a_repeated_key_counts(spark):
    body = ('{"longitude":0,"longitude":-122,"latitude":"37","housingMedianAge":1,"totalRooms":1,"totalBedrooms":1,"population":1,'
            '"households":1,"medianIncome":1,"medianHouseValue":1,"oceanProximity":"INLAND"}')
    rows = [("a", "/v1/predict", "application/json", body.encode()), ("b", "/v1/predict", "application/json", (body + " x").encode())]
    got = {r["request_id"]: r for r in scoring.validate(
        spark.createDataFrame(rows, "request_id string, endpoint string, content_type string, body binary")).collect()}
    assert got["a"]["valid"] and got["a"]["p_longitude"] == -122.0 and not got["b"]["valid"]


def test_numbers_with_suffixes_are_text(spark):
    rows = [("5d",), ("5f",), (" 5.5 ",), ("NaN",), ("-Infinity",), ("x",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(decimal_text_to_double(F.col("t"))).collect()]
    assert got[:3] == [None, None, 5.5] and got[3] != got[3] and got[4:] == [float("-inf"), None, None]


def test_moved_values_change_the_fingerprint(spark):
    one = lambda *row: table_fingerprint(spark.createDataFrame([row], "a string, b string, c array<string>")).first()["fingerprint"]
    assert len({one("x", None, None), one(None, "x", None), one("x", None, []), one("x", None, [None])}) == 4


def test_row_key_tells_null_from_empty(spark):
    rows = [("i", dt.datetime(2026, 3, 2), "c", "/e", t, b"") for t in (None, "", "")]
    schema = "request_id string, received_at timestamp, client string, endpoint string, content_type string, body binary"
    assert spark.createDataFrame(rows, schema).select(scoring.row_key()).distinct().count() == 2


def test_approvals_write_versions_and_audit(spark, tmp_path):
    # Made-up versions and decisions.
    pd.DataFrame({"model_name": ["m", "m"], "version": ["1", "2"], "stage": ["None", "Production"], "creation_timestamp": [1, 2],
                  "run_id": ["r", "s"], "status": ["READY"] * 2, "description": ["", ""],
                  "tags": [[{"key": "metric_test_r2", "value": "0.9"}, {"key": "metric_test_mape", "value": "10"}],
                           [{"key": "metric_test_r2", "value": "9d"}]]}).to_parquet(table_path(tmp_path, "model_versions"))
    pd.DataFrame({"action_id": [1, 2, 3], "model_name": ["m"] * 3, "model_version": ["1", "1", "2"], "action": ["APPROVE", "REJECT", " reject"],
                  "approver": ["a"] * 3, "approval_timestamp": pd.to_datetime(["2026-03-02", "2026-03-03", "2026-03-04"]),
                  "comments": [None, "  ", ""]}).to_parquet(
        table_path(tmp_path, "stage_actions"), coerce_timestamps="us", allow_truncated_timestamps=True)
    out = str(tmp_path / "out")
    got = {r["version"]: r for r in registry.approve_versions(spark, str(tmp_path), out).collect()}
    assert (got["1"]["final_stage"], got["1"]["actions_applied"], got["1"]["risk_level"]) == ("Staging", 2, registry.RISK_LEVELS[1])
    assert (got["2"]["final_stage"], got["2"]["risk_level"]) == ("Production", registry.RISK_LEVELS[4])
    stages = spark.read.parquet(f"{out}/versions")
    assert {r["version"]: r["stage"] for r in stages.collect()} == {"1": "Staging", "2": "Production"} and "tags" in stages.columns
    audit = {r["action_id"]: r["comments"] for r in spark.read.parquet(f"{out}/audit").collect()}
    assert audit == {1: None, 2: "  ", 3: "No reason provided"}
