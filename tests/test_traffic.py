"""Checks of the scoring traffic against their SQL statements and small made-up rows."""

import numpy as np
import pytest
from conftest import assert_same, duck, sf_dir
from pyspark.sql import functions as F

from hestia.operators.drift import distribution_gaps
from hestia.plans import traffic as t

CASES = [
    (t.request_data_quality, t.REQUEST_DATA_QUALITY_SQL),
    (t.reconcile_requests, t.RECONCILE_REQUESTS_SQL),
    (t.prediction_drift, t.PREDICTION_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_gap_of_small_samples(spark):
    base = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    live = spark.createDataFrame([("a", float(v)) for v in (3, 4, 5, 6)] + [("b", 9.0), ("c", 0.0)], "g string, x double")
    got = {r.g: (r.requests, r.drift_score) for r in distribution_gaps(base, live, "g", ["x"]).collect()}
    assert got == {"a": (4, 0.5), "b": (1, 1.0), "c": (1, 1.0)}


def test_gap_equals_brute_force_with_ties_and_few_ranges(spark):
    rng = np.random.default_rng(3)
    base, live = rng.integers(0, 40, 500).astype(float), rng.integers(5, 60, 300).astype(float)
    want = max(abs((base <= v).mean() - (live <= v).mean()) for v in range(60))
    frame = lambda values: spark.createDataFrame([(float(v),) for v in values], "x double")
    got = distribution_gaps(frame(base), frame(live).withColumn("g", F.lit("a")), "g", ["x"], buckets=7).first()
    assert got.drift_score == pytest.approx(want, abs=1e-12)


def test_gap_without_baseline_or_live_rows(spark):
    none = spark.createDataFrame([], "g string, x double")
    some = spark.createDataFrame([("a", 1.0)], "g string, x double")
    assert distribution_gaps(none, some, "g", ["x"]).first().drift_score is None
    assert distribution_gaps(some, none, "g", ["x"]).collect() == []
