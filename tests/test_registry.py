"""Run, registry and approval jobs against their SQL statements."""

import pytest
from conftest import assert_same, duck, sf_dir

from hestia.plans import registry as r

CASES = [
    (r.leaderboard, r.LEADERBOARD_SQL),
    (r.select_best_model, r.SELECT_BEST_MODEL_SQL),
    (r.metric_correlation, r.METRIC_CORRELATION_SQL),
    (r.complexity_vs_performance, r.COMPLEXITY_VS_PERFORMANCE_SQL),
    (r.flatten_runs, r.FLATTEN_RUNS_SQL),
    (r.top_runs, r.TOP_RUNS_SQL),
    (r.compare_runs, r.COMPARE_RUNS_SQL),
    (r.number_versions, r.NUMBER_VERSIONS_SQL),
    (r.version_metrics, r.VERSION_METRICS_SQL),
    (r.resolve_latest_version, r.RESOLVE_LATEST_VERSION_SQL),
    (r.version_lineage, r.VERSION_LINEAGE_SQL),
    (r.retention_candidates, r.RETENTION_CANDIDATES_SQL),
    (r.retention_cleanup, r.RETENTION_CANDIDATES_SQL),
    (r.deployable_versions, r.DEPLOYABLE_VERSIONS_SQL),
    (r.release_check, r.RELEASE_CHECK_SQL),
    (r.audit_trail, r.AUDIT_TRAIL_SQL),
    (r.best_so_far, r.BEST_SO_FAR_SQL),
    (r.parameter_importance, r.PARAMETER_IMPORTANCE_SQL),
    (r.feature_importance_by_model_type, r.FEATURE_IMPORTANCE_BY_MODEL_TYPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_metric_tags_are_the_shortest_text_and_are_written(spark, tmp_path):
    values = {"a": 0.00005, "b": 0.0005, "c": 12.0, "d": 12_000_000.0, "e": 1e16, "f": 0.0, "test_r2": 0.9, "g": float("nan")}
    run = ("r1", "some-runs", "ridge", 5, "FINISHED", "active", [], [], list(values.items()))
    pair = "array<struct<key:string,value:string>>"
    spark.createDataFrame([run], f"run_id string, experiment_name string, model_type string, start_time long, status string, lifecycle_stage string, "
                                 f"params {pair}, tags {pair}, metrics array<struct<key:string,value:double>>").write.parquet(str(tmp_path / "training_runs.parquet"))
    spark.createDataFrame([], f"model_name string, version string, stage string, creation_timestamp long, run_id string, status string, description string, "
                              f"tags {pair}").write.parquet(str(tmp_path / "model_versions.parquet"))
    want = ["metric_a=5e-05", "metric_b=0.0005", "metric_c=12.0", "metric_d=12000000.0", "metric_e=1e+16", "metric_f=0.0", "metric_test_r2=0.9"]
    got = r.register_best_models(spark, str(tmp_path), str(tmp_path / "out")).first()
    assert (got["model_name"], got["version"], got["metric_tags"]) == ("housing_some_runs", "1", want)
    written = spark.read.parquet(str(tmp_path / "out")).first()
    assert [f"{t['key']}={t['value']}" for t in written["tags"]] == want
