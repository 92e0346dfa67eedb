"""Shares of parameters and pairs, on made-up objectives and against all combinations of levels."""

import tracemalloc
from itertools import product

import numpy as np
import pytest
from conftest import sf_dir

from hestia.operators import interactions as it
from hestia.plans.registry import parameter_interactions


def trials(spark, objective, n=100):
    side = int(n ** 0.5)
    points = [(-1 + 2 * i / (side - 1), -1 + 2 * j / (side - 1)) for i, j in product(range(side), repeat=2)]
    rows = [("s", t, objective(x, y), [("x", str(x)), ("y", str(y)), ("kind", "ab"[t % 2])]) for t, (x, y) in enumerate(points)]
    return spark.createDataFrame(rows, "study string, trial int, value double, params array<struct<key:string,value:string>>")


def test_made_up_objectives(spark):
    for objective, expected, least in ((lambda x, y: x * y, ("x", "y"), 0.5), (lambda x, y: x, ("x", None), 0.8)):
        for block_trials in (500, 60):
            found = {(r["target"], r["parameter"], r["other"]): r["importance"]
                     for r in it.trial_shares(trials(spark, objective), block_trials).collect()}
            assert found[("value", *expected)] > least
            assert {target for target, _, _ in found} == {"value", "x", "y"}
            assert len(found) == 6 + 3 + 3


def test_constant_objective_explains_nothing(spark):
    found = it.trial_shares(trials(spark, lambda x, y: 2.0)).where("target = 'value'").collect()
    assert len(found) == 6 and {r["importance"] for r in found} == {0.0}
    assert it.trial_shares(trials(spark, lambda x, y: x).limit(0)).count() == 0


def test_full_blocks_take_little_memory():
    rng = np.random.default_rng(5)
    sizes = np.full(5, 64)
    codes = rng.integers(0, 64, (500, 5))
    tracemalloc.start()
    try:
        shares = it.variance_shares(codes, sizes, codes[:, 0] + rng.normal(size=500))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shares[0,] > 0.8 and sum(shares.values()) <= 1 + 1e-9
    assert peak < 40e6


def test_blocks_are_shared_by_many_tasks(spark):
    plan = it.trial_shares(trials(spark, lambda x, y: x))._jdf.queryExecution().executedPlan().toString()
    assert f", {it.TASKS}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_add_up_to_at_most_one(spark, folder):
    found = parameter_interactions(spark, sf_dir(folder)).toPandas()
    assert len(found) and (found.importance >= 0).all()
    assert (found.groupby(["study", "target"]).importance.sum() <= 1 + 1e-9).all()
    assert not found.duplicated(["study", "target", "parameter", "other"]).any()
