"""Run-history, model-registry and approval jobs.

Every job reads the run, version, action or trial tables and returns an
ordinary DataFrame; jobs that change the registry write new tables into a
fresh folder instead of editing anything in place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.functions.columns import decimal_text_to_double, is_finite
from hestia.operators import runs as R
from hestia.operators.evaluation import RISK_LEVELS
from hestia.operators.interactions import trial_shares
from hestia.session import fresh_dir, settled, ship_package
from hestia.sources.tables import read_table

# ---------------------------------------------------------------- SQL parts --

_M = "CASE WHEN NOT isfinite({v}) AND NOT isinf({v}) THEN NULL ELSE {v} END"


def _metric_sql(key: str) -> str:
    v = f"list_filter(metrics, lambda e: e.key = '{key}')[1].value"
    return _M.format(v=v)


def _entry_sql(col: str, key: str) -> str:
    return f"list_filter({col}, lambda e: e.key = '{key}')[1].value"


_TUNED_SQL = f"coalesce({_entry_sql('params', 'tuned')} = 'True', false)"
_NPARAMS_SQL = (
    f"CASE WHEN {_TUNED_SQL} THEN len(list_distinct(list_transform(list_filter(params, lambda e: e.key IN "
    "('alpha', 'l1_ratio', 'max_depth', 'min_samples_leaf', 'n_estimators', 'learning_rate')), "
    "lambda e: e.key)))::INTEGER END"
)

RUNS_CTE = f"""runs AS (
  SELECT run_id, experiment_name, model_type, start_time, status, params, tags,
    {_metric_sql('test_r2')} AS test_r2, {_metric_sql('test_rmse')} AS test_rmse,
    {_metric_sql('test_mae')} AS test_mae, {_metric_sql('cv_mean')} AS cv_mean,
    {_metric_sql('cv_std')} AS cv_std, {_metric_sql('training_time')} AS training_time,
    {_TUNED_SQL} AS tuned, {_NPARAMS_SQL} AS n_tuned_params
  FROM (SELECT DISTINCT ON (run_id) * FROM training_runs) WHERE lifecycle_stage = 'active'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment_name
                                        ORDER BY test_r2 DESC NULLS LAST, run_id)::INTEGER AS rank FROM runs)"""

VERSIONS_CTE = """versions AS (
  SELECT *, TRY_CAST(trim(version) AS DECIMAL(38,0)) AS version_num
  FROM (SELECT DISTINCT ON (model_name, version) * FROM model_versions))"""


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.run_summary(read_table(spark, folder, "training_runs"))


# ------------------------------------------------------------------ runs --

def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each experiment's active runs by held-out R² with key metrics."""
    return R.with_leaderboard_rank(_summary(spark, folder).select(
        "experiment_name", "run_id", "model_type", "test_r2", "test_rmse", "cv_mean", "cv_std",
        "training_time", "tuned", "n_tuned_params"))


LEADERBOARD_SQL = f"""WITH {RUNS_CTE}
SELECT experiment_name, run_id, model_type, test_r2, test_rmse, cv_mean, cv_std, training_time,
  tuned, n_tuned_params, rank FROM ranked"""


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """One winning run per experiment by weighted R², simplicity and CV stability."""
    return R.best_runs(_summary(spark, folder))


SELECT_BEST_MODEL_SQL = f"""WITH {RUNS_CTE},
c0 AS (SELECT *, max((test_r2 >= 0.6)::INT) OVER (PARTITION BY experiment_name) AS any_pass
       FROM ranked WHERE test_r2 IS NOT NULL),
c AS (SELECT *, max(test_r2) OVER w AS mx_m, max(n_tuned_params::DOUBLE) OVER w AS mx_k,
             max(cv_std) OVER w AS mx_s, count(*) OVER w AS candidates
      FROM c0 WHERE any_pass = 0 OR test_r2 >= 0.6 WINDOW w AS (PARTITION BY experiment_name)),
s AS (SELECT *, CASE WHEN candidates = 1 THEN 1.0 ELSE
        (CASE WHEN mx_m = 0 THEN 0.7 ELSE 0.7 * (test_r2 / mx_m) END)
      + (CASE WHEN n_tuned_params IS NULL THEN 0.0 WHEN mx_k = 0 THEN 0.2 ELSE 0.2 * (1 - n_tuned_params / mx_k) END)
      + (CASE WHEN cv_std IS NULL THEN 0.0 WHEN mx_s = 0 THEN 0.1 ELSE 0.1 * (1 - cv_std / mx_s) END) END AS score
      FROM c)
SELECT experiment_name, run_id, model_type, score::DOUBLE AS score, candidates::BIGINT AS candidates
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY score DESC, rank) AS pick FROM s)
WHERE pick = 1"""

CORRELATED_METRICS = ("test_r2", "test_rmse", "test_mae", "cv_mean")


def metric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each ordered pair of headline metrics across active runs.

    The 16 pairs are emitted per run and reduced by one grouped aggregate, so
    the work is a single scan with partial aggregation.
    """
    s = _summary(spark, folder)
    pairs = F.array(*[
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(a).alias("va"), F.col(b).alias("vb"))
        for a in CORRELATED_METRICS for b in CORRELATED_METRICS
    ])
    long = s.select(F.explode(pairs).alias("p")).select("p.*")
    both = is_finite(F.col("va")) & is_finite(F.col("vb"))
    va = F.when(both, F.col("va"))
    vb = F.when(both, F.col("vb"))
    agg = long.groupBy("metric_a", "metric_b").agg(
        F.count_if(both).alias("n_pairs"),
        F.corr(va, vb).alias("_c"),
        F.var_pop(va).alias("_va"),
        F.var_pop(vb).alias("_vb"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return agg.select("metric_a", "metric_b", F.col("n_pairs").cast("bigint").alias("n_pairs"),
                      F.when(ok, F.col("_c")).alias("correlation"))


def _corr_sql() -> str:
    names = CORRELATED_METRICS
    unions = " UNION ALL ".join(
        f"SELECT '{a}' AS metric_a, '{b}' AS metric_b, {a} AS va, {b} AS vb FROM runs" for a in names for b in names
    )
    return f"""WITH {RUNS_CTE},
p AS ({unions}),
f AS (SELECT metric_a, metric_b, CASE WHEN isfinite(va) AND isfinite(vb) THEN va END AS va,
             CASE WHEN isfinite(va) AND isfinite(vb) THEN vb END AS vb FROM p)
SELECT metric_a, metric_b, count(va)::BIGINT AS n_pairs,
  CASE WHEN count(va) >= 2 AND var_pop(va) > 0 AND var_pop(vb) > 0 THEN corr(va, vb) END AS correlation
FROM f GROUP BY metric_a, metric_b"""


METRIC_CORRELATION_SQL = _corr_sql()


def complexity_vs_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Training time (else tuned-parameter count) against held-out R², with rank."""
    s = _summary(spark, folder)
    complexity = F.coalesce(F.col("training_time"), F.col("n_tuned_params").cast("double"))
    kind = (F.when(F.col("training_time").isNotNull(), "training_time")
            .when(F.col("n_tuned_params").isNotNull(), "parameters"))
    return R.with_leaderboard_rank(s.select(
        "run_id", "experiment_name", complexity.alias("complexity"), kind.alias("complexity_kind"), "test_r2"))


COMPLEXITY_VS_PERFORMANCE_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, experiment_name, coalesce(training_time, n_tuned_params::DOUBLE) AS complexity,
  CASE WHEN training_time IS NOT NULL THEN 'training_time' WHEN n_tuned_params IS NOT NULL THEN 'parameters' END
    AS complexity_kind, test_r2, rank FROM ranked"""


def flatten_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's params, metrics and tags as long key-value records."""
    runs = R.distinct_runs(read_table(spark, folder, "training_runs"))
    entries = F.concat(
        F.transform("params", lambda e: F.struct(F.lit("param").alias("kind"), e["key"].alias("key"),
                                                 e["value"].alias("value_text"),
                                                 F.lit(None).cast("double").alias("value_double"))),
        F.transform("metrics", lambda e: F.struct(F.lit("metric").alias("kind"), e["key"].alias("key"),
                                                  F.lit(None).cast("string").alias("value_text"),
                                                  e["value"].alias("value_double"))),
        F.transform("tags", lambda e: F.struct(F.lit("tag").alias("kind"), e["key"].alias("key"),
                                               e["value"].alias("value_text"),
                                               F.lit(None).cast("double").alias("value_double"))),
    )
    return runs.select("run_id", F.explode(entries).alias("e")).select("run_id", "e.*")


FLATTEN_RUNS_SQL = """WITH r AS (SELECT DISTINCT ON (run_id) * FROM training_runs)
SELECT run_id, 'param' AS kind, e.key AS key, e.value AS value_text, NULL::DOUBLE AS value_double
  FROM (SELECT run_id, unnest(params) AS e FROM r)
UNION ALL SELECT run_id, 'metric', e.key, NULL::VARCHAR, e.value FROM (SELECT run_id, unnest(metrics) AS e FROM r)
UNION ALL SELECT run_id, 'tag', e.key, e.value, NULL::DOUBLE FROM (SELECT run_id, unnest(tags) AS e FROM r)"""

TOP_RUN_EXPERIMENTS = ("housing-price-regression", "housing-segments")


def top_runs(spark: SparkSession, folder: str, experiments=TOP_RUN_EXPERIMENTS, k: int = 10) -> DataFrame:
    """Best k active runs by held-out R² across the chosen experiments (a top-k report)."""
    s = _summary(spark, folder).where(F.col("experiment_name").isin(*experiments) & F.col("test_r2").isNotNull())
    top = s.orderBy(F.col("test_r2").desc(), "run_id").limit(k)
    w = Window.orderBy(F.col("test_r2").desc(), "run_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "run_id", "experiment_name", "model_type", "test_r2",
        F.coalesce(R.tag("segment"), F.lit("Unknown")).alias("segment"),
    )


TOP_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT row_number() OVER (ORDER BY test_r2 DESC, run_id)::INTEGER AS rank, run_id, experiment_name, model_type,
  test_r2, coalesce({_entry_sql('tags', 'segment')}, 'Unknown') AS segment
FROM runs WHERE experiment_name IN ('housing-price-regression', 'housing-segments') AND test_r2 IS NOT NULL
ORDER BY test_r2 DESC, run_id LIMIT 10"""


def compare_runs(spark: SparkSession, folder: str, experiment: str = "housing-price-regression") -> DataFrame:
    """Side-by-side metrics and parameters of the experiment's finished runs."""
    s = _summary(spark, folder).where((F.col("experiment_name") == experiment) & (F.col("status") == "FINISHED"))
    return s.select("run_id", "model_type", "test_r2", "test_rmse", "test_mae",
                    R.param("alpha").alias("alpha"), R.param("max_depth").alias("max_depth"),
                    R.param("n_estimators").alias("n_estimators")).orderBy(F.col("test_r2").desc_nulls_last())


COMPARE_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, model_type, test_r2, test_rmse, test_mae, {_entry_sql('params', 'alpha')} AS alpha,
  {_entry_sql('params', 'max_depth')} AS max_depth, {_entry_sql('params', 'n_estimators')} AS n_estimators
FROM runs WHERE experiment_name = 'housing-price-regression' AND status = 'FINISHED'"""


def metric_tags(metrics):
    """``metric_<key>=<value>`` of the finite metrics, by key.

    Values are the shortest decimal text that reads back as the same number,
    which Spark's own cast does not give.  There is one call per registered model.
    """
    finite = sorted((m["key"], m["value"]) for m in metrics if m["value"] is not None and math.isfinite(m["value"]))
    return [f"metric_{key}={value!r}" for key, value in finite]


def register_best_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Register each experiment's best finished run as the next version of its model.

    The new rows are appended to a copy of the versions table written to
    ``out_dir``; the input table is never changed.
    """
    runs = R.active_runs(read_table(spark, folder, "training_runs")).where(F.col("status") == "FINISHED")
    runs = runs.withColumn("test_r2", R.metric("test_r2")).where(F.col("test_r2").isNotNull())
    w = Window.partitionBy("experiment_name").orderBy(F.col("test_r2").desc(), "run_id")
    winners = runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    winners = winners.withColumn("model_name", F.concat(F.lit("housing_"), F.replace("experiment_name", F.lit("-"), F.lit("_"))))
    versions = R.versions_with_number(read_table(spark, folder, "model_versions"))
    latest = versions.groupBy("model_name").agg(F.max("version_num").alias("_max"))
    ship_package(spark)
    result = settled(winners.join(latest, "model_name", "left").select(
        "model_name",
        (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("decimal(38,0)").cast("string").alias("version"),
        "run_id",
        F.lit("None").alias("stage"),
        F.udf(metric_tags, "array<string>")("metrics").alias("metric_tags"),
    ))
    out_dir = out_dir or fresh_dir(spark, "model-versions")
    raw_versions = read_table(spark, folder, "model_versions")
    new_rows = result.join(runs.select("run_id", "start_time"), "run_id").select(
        "model_name", "version", "stage", F.col("start_time").alias("creation_timestamp"), "run_id",
        F.lit("READY").alias("status"), F.lit("Registered best run of its experiment").alias("description"),
        F.transform("metric_tags", lambda t: F.struct(
            F.get(F.split(t, "=", 2), 0).alias("key"), F.get(F.split(t, "=", 2), 1).alias("value"))
        ).alias("tags"),
    )
    raw_versions.unionByName(new_rows).write.mode("errorifexists").parquet(out_dir)
    return result


def number_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Give each finished, segment-tagged run the next version number of its segment model."""
    runs = R.active_runs(read_table(spark, folder, "training_runs")).where(F.col("status") == "FINISHED")
    seg = R.tag("segment")
    runs = runs.where(seg.isNotNull()).withColumn(
        "model_name",
        F.concat(F.lit("housing_price_"),
                 F.replace(F.replace(F.lower(seg), F.lit("<1h "), F.lit("lt1h_")), F.lit(" "), F.lit("_"))),
    )
    versions = R.versions_with_number(read_table(spark, folder, "model_versions"))
    latest = versions.groupBy("model_name").agg(F.max("version_num").alias("_max"))
    w = Window.partitionBy("model_name").orderBy("start_time", "run_id")
    return runs.join(latest, "model_name", "left").select(
        "run_id", "model_name",
        (F.coalesce(F.col("_max"), F.lit(0)) + F.row_number().over(w)).cast("decimal(38,0)").cast("string").alias("version"),
    )


NUMBER_VERSIONS_SQL = f"""WITH {VERSIONS_CTE},
r AS (SELECT * FROM (SELECT DISTINCT ON (run_id) * FROM training_runs)
      WHERE lifecycle_stage = 'active' AND status = 'FINISHED' AND {_entry_sql('tags', 'segment')} IS NOT NULL),
n AS (SELECT run_id, start_time, 'housing_price_' || replace(replace(lower({_entry_sql('tags', 'segment')}), '<1h ', 'lt1h_'), ' ', '_') AS model_name FROM r),
l AS (SELECT model_name, max(version_num) AS mx FROM versions GROUP BY model_name)
SELECT run_id, n.model_name,
  (coalesce(l.mx, 0) + row_number() OVER (PARTITION BY n.model_name ORDER BY start_time, run_id))::DECIMAL(38,0)::VARCHAR AS version
FROM n LEFT JOIN l ON l.model_name = n.model_name"""


# -------------------------------------------------------------- versions --

def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return R.versions_with_number(read_table(spark, folder, "model_versions"))


def version_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per version: its metric tags as numbers, the raw R² text and its recency."""
    v = _versions(spark, folder)
    w = Window.partitionBy("model_name").orderBy(F.col("version_num").desc_nulls_last(), F.col("version").desc())
    return v.select(
        "model_name", "version",
        R.tag_metric("metric_test_r2").alias("test_r2"),
        R.tag_metric("metric_test_rmse").alias("test_rmse"),
        R.tag_metric("metric_test_mape").alias("test_mape"),
        R.tag_metric("metric_cv_mean").alias("cv_mean"),
        R.tag("metric_test_r2").alias("test_r2_text"),
        F.row_number().over(w).cast("int").alias("recency"),
    )


def _tag_num_sql(key: str) -> str:
    return f"TRY_CAST(trim({_entry_sql('tags', key)}) AS DOUBLE)"


VERSION_METRICS_SQL = f"""WITH {VERSIONS_CTE}
SELECT model_name, version, {_tag_num_sql('metric_test_r2')} AS test_r2, {_tag_num_sql('metric_test_rmse')} AS test_rmse,
  {_tag_num_sql('metric_test_mape')} AS test_mape, {_tag_num_sql('metric_cv_mean')} AS cv_mean,
  {_entry_sql('tags', 'metric_test_r2')} AS test_r2_text,
  row_number() OVER (PARTITION BY model_name ORDER BY version_num DESC NULLS LAST, version DESC)::INTEGER AS recency
FROM versions"""


def resolve_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: the latest non-archived version and the one a deployment would pick."""
    v = _versions(spark, folder)
    agg = v.groupBy("model_name").agg(
        F.max_by("version", F.when(F.col("stage") != "Archived", F.col("version_num"))).alias("latest_version"),
        F.max_by("version", F.when(F.col("stage") == "Production", F.col("version_num"))).alias("_prod"),
    )
    return agg.select("model_name", "latest_version", F.coalesce("_prod", "latest_version").alias("deploy_version"))


RESOLVE_LATEST_VERSION_SQL = f"""WITH {VERSIONS_CTE}
SELECT model_name, arg_max(version, version_num) FILTER (WHERE stage <> 'Archived') AS latest_version,
  coalesce(arg_max(version, version_num) FILTER (WHERE stage = 'Production'),
           arg_max(version, version_num) FILTER (WHERE stage <> 'Archived')) AS deploy_version
FROM versions GROUP BY model_name"""


def version_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each version joined to its training run, with its place in the model's history."""
    v = _versions(spark, folder)
    runs = R.distinct_runs(read_table(spark, folder, "training_runs")).select(
        F.col("run_id").alias("_rid"), "experiment_name", "model_type", R.metric("test_r2").alias("test_r2"))
    w = Window.partitionBy("model_name").orderBy("creation_timestamp", "version_num", "version")
    return v.join(runs, v["run_id"] == runs["_rid"], "left").select(
        "model_name", "version", "stage", "run_id", F.col("_rid").isNotNull().alias("run_found"),
        "experiment_name", "model_type", "test_r2", F.row_number().over(w).cast("int").alias("history"),
    )


VERSION_LINEAGE_SQL = f"""WITH {VERSIONS_CTE},
r AS (SELECT run_id AS rid, experiment_name, model_type, {_metric_sql('test_r2')} AS test_r2
      FROM (SELECT DISTINCT ON (run_id) * FROM training_runs))
SELECT model_name, version, stage, run_id, r.rid IS NOT NULL AS run_found, experiment_name, model_type, test_r2,
  row_number() OVER (PARTITION BY model_name ORDER BY creation_timestamp, version_num, version)::INTEGER AS history
FROM versions LEFT JOIN r ON versions.run_id = r.rid"""


def retention_candidates(spark: SparkSession, folder: str, keep: int = 5) -> DataFrame:
    """Per model, versions outside Production and Staging beyond the ``keep`` newest."""
    v = _versions(spark, folder).where(~F.col("stage").isin("Production", "Staging"))
    w = Window.partitionBy("model_name").orderBy(F.col("version_num").desc_nulls_last(), F.col("version").desc())
    return v.withColumn("_r", F.row_number().over(w)).where(F.col("_r") > keep).select(
        "model_name", "version", "stage", "creation_timestamp")


RETENTION_CANDIDATES_SQL = f"""WITH {VERSIONS_CTE}
SELECT model_name, version, stage, creation_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version_num DESC NULLS LAST, version DESC) AS r
  FROM versions WHERE stage NOT IN ('Production', 'Staging')) WHERE r > 5"""


def retention_cleanup(spark: SparkSession, folder: str, keep: int = 5, out_dir: str | None = None) -> DataFrame:
    """Removal candidates, with the surviving versions written as a new table."""
    cands = retention_candidates(spark, folder, keep)
    raw = read_table(spark, folder, "model_versions")
    survivors = raw.join(cands.select("model_name", "version"), ["model_name", "version"], "left_anti")
    survivors.write.mode("errorifexists").parquet(out_dir or fresh_dir(spark, "retained-versions"))
    return cands


# ------------------------------------------------------------- approvals --

def apply_stage_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Replay approval actions in time order to give every version its resulting stage."""
    out = R.replay_stage_actions(read_table(spark, folder, "model_versions"),
                                 read_table(spark, folder, "stage_actions"))
    return out.select("model_name", "version", "stage_before", "stage_after", "last_action", "reject_reason")


def approve_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replay approvals, assess each version's release risk and write the audit records.

    Writes the updated versions table and one audit record per applied action
    under ``out_dir``.
    """
    versions = read_table(spark, folder, "model_versions")
    actions = read_table(spark, folder, "stage_actions")
    replayed = settled(R.replay_stage_actions(versions, actions))
    r2 = R.tag_metric("metric_test_r2")
    mape = R.tag_metric("metric_test_mape")
    fail_r2 = F.coalesce(~(r2 >= 0.7) | F.isnan(r2), F.lit(True))
    fail_mape = F.coalesce(~(mape <= 25) | F.isnan(mape), F.lit(True))
    risk = fail_r2.cast("int") + fail_mape.cast("int") + F.lit(1) + (F.col("stage_before") == "Production").cast("int")
    result = replayed.select(
        "model_name", "version", F.col("stage_after").alias("final_stage"), "actions_applied",
        F.element_at(F.array(*map(F.lit, RISK_LEVELS)), risk + 1).alias("risk_level"),
    )
    out_dir = out_dir or fresh_dir(spark, "approvals")
    replayed.withColumn("stage", F.col("stage_after")).select(*versions.columns) \
        .write.mode("errorifexists").parquet(f"{out_dir}/versions")
    applied = R.applicable_actions(actions, versions.dropDuplicates(["model_name", "version"]))
    applied.select(
        "action_id", "model_name", "model_version", F.col("act").alias("action"), "approver", "approval_timestamp",
        F.when((F.col("act") == "REJECT") & (F.coalesce("comments", F.lit("")) == ""), F.lit(R.NO_REASON))
        .otherwise(F.col("comments")).alias("comments"),
    ).write.mode("errorifexists").parquet(f"{out_dir}/audit")
    return result


def deployable_versions(spark: SparkSession, folder: str) -> DataFrame:
    """For each (model, version) named by an action: exists, stage, deployable, approved."""
    acts = R.clean_actions(read_table(spark, folder, "stage_actions"))
    requests = acts.groupBy("model_name", "model_version").agg(
        F.max((F.col("act") == "APPROVE").cast("int")).cast("boolean").alias("approved"))
    v = _versions(spark, folder).select(F.col("model_name").alias("_m"), F.col("version").alias("_v"), "stage")
    j = requests.join(v, (F.col("model_name") == F.col("_m")) & (F.col("model_version") == F.col("_v")), "left")
    return j.select("model_name", "model_version", F.col("_v").isNotNull().alias("exists"), "stage",
                    F.coalesce(F.col("stage").isin("Staging", "Production"), F.lit(False)).alias("deployable"),
                    "approved")


DEPLOYABLE_VERSIONS_SQL = f"""WITH {VERSIONS_CTE},
a AS (SELECT DISTINCT ON (action_id) * FROM stage_actions),
q AS (SELECT model_name, model_version, bool_or(upper(trim(action)) = 'APPROVE') AS approved FROM a
      GROUP BY model_name, model_version)
SELECT q.model_name, q.model_version, v.version IS NOT NULL AS exists, v.stage,
  coalesce(v.stage IN ('Staging', 'Production'), false) AS deployable, approved
FROM q LEFT JOIN versions v ON v.model_name = q.model_name AND v.version = q.model_version"""


def release_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: the candidate release version and whether it may be released."""
    v = _versions(spark, folder)
    cand = v.groupBy("model_name").agg(
        F.max_by(F.struct("version", "stage"), F.when(F.col("stage") == "Production", F.col("version_num"))).alias("_p"),
        F.max_by(F.struct("version", "stage"), F.when(F.col("stage") != "Archived", F.col("version_num"))).alias("_l"),
    ).select("model_name", F.coalesce("_p", "_l").alias("c")).where(F.col("c").isNotNull()) \
        .select("model_name", "c.version", "c.stage")
    acts = R.clean_actions(read_table(spark, folder, "stage_actions")).where(F.col("act") == "APPROVE") \
        .select(F.col("model_name").alias("_m"), F.col("model_version").alias("_v")).distinct()
    j = cand.join(acts, (F.col("model_name") == F.col("_m")) & (F.col("version") == F.col("_v")), "left")
    return j.select("model_name", "version", "stage", F.col("stage").isin("Staging", "Production").alias("deployable"),
                    F.col("_v").isNotNull().alias("has_approval"))


RELEASE_CHECK_SQL = f"""WITH {VERSIONS_CTE},
c AS (SELECT model_name, coalesce(arg_max({{'version': version, 'stage': stage}}, version_num) FILTER (WHERE stage = 'Production'),
                                  arg_max({{'version': version, 'stage': stage}}, version_num) FILTER (WHERE stage <> 'Archived')) AS c
      FROM versions GROUP BY model_name),
a AS (SELECT DISTINCT model_name, model_version FROM stage_actions WHERE upper(trim(action)) = 'APPROVE')
SELECT c.model_name, c.c.version AS version, c.c.stage AS stage, c.c.stage IN ('Staging', 'Production') AS deployable,
  a.model_version IS NOT NULL AS has_approval
FROM c LEFT JOIN a ON a.model_name = c.model_name AND a.model_version = c.c.version WHERE c.c IS NOT NULL"""


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """One audit record per approval action with the version's state and compliance flags."""
    acts = R.clean_actions(read_table(spark, folder, "stage_actions"))
    v = _versions(spark, folder).select(
        F.col("model_name").alias("_m"), F.col("version").alias("_v"), "stage", "run_id",
        F.when(~F.isnan(R.tag_metric("metric_test_r2")), R.tag_metric("metric_test_r2")).alias("test_r2"),
        F.exists("tags", lambda e: e["key"].startswith("metric_")).alias("metrics_reviewed"),
    )
    j = acts.join(v, (F.col("model_name") == F.col("_m")) & (F.col("model_version") == F.col("_v")), "left")
    return j.select(
        "action_id", "model_name", "model_version", F.col("act").alias("action"), "approver", "approval_timestamp",
        "stage", "run_id", "test_r2",
        (F.col("approver").isNotNull() & (F.col("approver") != "")).alias("approver_provided"),
        F.col("test_r2").isNotNull().alias("evaluation_completed"),
        F.coalesce(F.col("metrics_reviewed"), F.lit(False)).alias("metrics_reviewed"),
        F.lit(True).alias("impact_assessed"),
        (F.col("act") != "REVIEW").alias("decision_documented"),
    )


AUDIT_TRAIL_SQL = f"""WITH {VERSIONS_CTE},
a AS (SELECT DISTINCT ON (action_id) * FROM stage_actions)
SELECT a.action_id, a.model_name, a.model_version, upper(trim(a.action)) AS action, a.approver, a.approval_timestamp,
  v.stage, v.run_id,
  CASE WHEN NOT isnan({_tag_num_sql('metric_test_r2')}) THEN {_tag_num_sql('metric_test_r2')} END AS test_r2,
  a.approver IS NOT NULL AND a.approver <> '' AS approver_provided,
  {_tag_num_sql('metric_test_r2')} IS NOT NULL AND NOT isnan({_tag_num_sql('metric_test_r2')}) AS evaluation_completed,
  coalesce(len(list_filter(v.tags, lambda e: starts_with(e.key, 'metric_'))) > 0, false) AS metrics_reviewed,
  true AS impact_assessed, upper(trim(a.action)) <> 'REVIEW' AS decision_documented
FROM a LEFT JOIN versions v ON v.model_name = a.model_name AND v.version = a.model_version"""


# ---------------------------------------------------------------- trials --

def best_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Running best objective value over each study's trials in trial order."""
    t = read_table(spark, folder, "tuning_trials").dropDuplicates(["study", "trial"])
    w = Window.partitionBy("study").orderBy("trial").rowsBetween(Window.unboundedPreceding, 0)
    return t.select("study", "trial", "value", F.max("value").over(w).alias("best_so_far"))


BEST_SO_FAR_SQL = """SELECT study, trial, value,
  max(value) OVER (PARTITION BY study ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM (SELECT DISTINCT ON (study, trial) * FROM tuning_trials)"""


def parameter_importance(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Share of each study's objective variation explained by each parameter alone.

    Per (study, parameter), trials are grouped by the parameter's value --
    ten equal-width bins when every value is numeric, else the value text --
    with trials lacking the parameter as one more group.  The between-group
    variance over the study's variance is normalised over the study's
    parameters.  Group sums come from grouped aggregates; the missing group is
    the study total minus the present groups, so no trial is paired with
    every parameter name.
    """
    t = read_table(spark, folder, "tuning_trials").dropDuplicates(["study", "trial"]) \
        .where((F.col("state") == "COMPLETE") & is_finite(F.col("value")))
    study = t.groupBy("study").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"),
                                   F.var_pop("value").alias("var"))
    long = t.select("study", "value", F.explode("params").alias("p")).select(
        "study", "value", F.col("p.key").alias("parameter"), F.col("p.value").alias("text"),
        decimal_text_to_double(F.col("p.value")).alias("num"))
    kinds = long.groupBy("study", "parameter").agg(
        F.min(F.col("num").isNotNull()).alias("numeric"), F.min("num").alias("lo"), F.max("num").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    group = F.when(
        F.col("numeric"),
        F.when(F.col("hi") > F.col("lo"), F.least(F.floor((F.col("num") - F.col("lo")) / width), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("string"),
    ).otherwise(F.col("text"))
    groups = long.join(kinds, ["study", "parameter"]).groupBy("study", "parameter", group.alias("g")).agg(
        F.count(F.lit(1)).alias("gn"), F.sum("value").alias("gs"))
    mean = F.col("s") / F.col("n")
    # Between-group sum of squares of the present groups, then the group of
    # trials lacking the parameter from the study totals.
    present = groups.join(study, "study").groupBy("study", "parameter").agg(
        F.sum("gn").alias("pn"), F.sum("gs").alias("ps"),
        F.sum(F.col("gn") * F.pow(F.col("gs") / F.col("gn") - mean, 2)).alias("bp"),
        F.first("n").alias("n"), F.first("s").alias("s"), F.first("var").alias("var"))
    j = present
    mn = F.col("n") - F.col("pn")
    missing = F.when(mn > 0, mn * F.pow((F.col("s") - F.col("ps")) / mn - mean, 2)).otherwise(F.lit(0.0))
    raw = F.when(F.col("var") > 0, (F.col("bp") + missing) / F.col("n") / F.col("var")).otherwise(F.lit(0.0))
    scored = j.select("study", "parameter", raw.alias("raw"))
    total = Window.partitionBy("study")
    return scored.select("study", "parameter",
                         F.when(F.sum("raw").over(total) > 0, F.col("raw") / F.sum("raw").over(total))
                         .otherwise(F.lit(0.0)).alias("importance"))


PARAMETER_IMPORTANCE_SQL = """WITH t AS (SELECT * FROM (SELECT DISTINCT ON (study, trial) * FROM tuning_trials)
                                  WHERE state = 'COMPLETE' AND isfinite(value)),
st AS (SELECT study, count(*) AS n, sum(value) AS s, var_pop(value) AS var FROM t GROUP BY study),
l AS (SELECT study, value, p.key AS parameter, p.value AS text, TRY_CAST(trim(p.value) AS DOUBLE) AS num
      FROM (SELECT study, value, unnest(params) AS p FROM t)),
k AS (SELECT study, parameter, bool_and(num IS NOT NULL) AS numeric, min(num) AS lo, max(num) AS hi
      FROM l GROUP BY study, parameter),
g AS (SELECT l.study, l.parameter,
        CASE WHEN k.numeric THEN (CASE WHEN k.hi > k.lo THEN least(floor((num - k.lo) / ((k.hi - k.lo) / 10)), 9)
                                      ELSE 0 END)::BIGINT::VARCHAR ELSE text END AS grp,
        count(*) AS gn, sum(value) AS gs
      FROM l JOIN k ON k.study = l.study AND k.parameter = l.parameter GROUP BY 1, 2, 3),
p AS (SELECT g.study, g.parameter, sum(gn) AS pn, sum(gs) AS ps,
        sum(gn * pow(gs / gn - st.s / st.n, 2)) AS bp, any_value(st.n) AS n, any_value(st.s) AS s, any_value(st.var) AS var
      FROM g JOIN st ON st.study = g.study GROUP BY g.study, g.parameter),
r AS (SELECT study, parameter, CASE WHEN var > 0 THEN
        (bp + CASE WHEN n - pn > 0 THEN (n - pn) * pow((s - ps) / (n - pn) - s / n, 2) ELSE 0 END) / n / var
        ELSE 0.0 END AS raw FROM p)
SELECT study, parameter, CASE WHEN sum(raw) OVER (PARTITION BY study) > 0
  THEN raw / sum(raw) OVER (PARTITION BY study) ELSE 0.0 END AS importance FROM r"""


def parameter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Which parameters, alone or in pairs, drive each study's objective or the choice of another parameter."""
    trials = read_table(spark, folder, "tuning_trials").dropDuplicates(["study", "trial"])
    return trial_shares(trials.where((F.col("state") == "COMPLETE") & is_finite(F.col("value"))))


# ------------------------------------------------------ importance history --

IMPORTANCE_PREFIX = "feature_importance_"


def feature_importance_by_model_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean logged feature importance per model type over active finished runs, ranked.

    Training runs log one ``feature_importance_<feature>`` metric per feature;
    this turns them into one row per (model type, feature) with the number of
    runs that logged it, the mean importance (finite values only) and the
    feature's rank within its model type (ties by feature name).
    """
    runs = R.active_runs(read_table(spark, folder, "training_runs")).where(F.col("status") == "FINISHED")
    entries = runs.select("model_type", F.explode("metrics").alias("m")).where(
        F.col("m.key").startswith(IMPORTANCE_PREFIX) & is_finite(F.col("m.value")))
    agg = entries.groupBy("model_type", F.col("m.key").substr(F.lit(len(IMPORTANCE_PREFIX) + 1), F.length("m.key")).alias("feature")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("m.value").alias("mean_importance"))
    w = Window.partitionBy("model_type").orderBy(F.col("mean_importance").desc(), F.col("feature"))
    return agg.select("model_type", "feature", "runs", "mean_importance", F.row_number().over(w).cast("int").alias("rank"))


FEATURE_IMPORTANCE_BY_MODEL_TYPE_SQL = f"""WITH r AS (SELECT * FROM (SELECT DISTINCT ON (run_id) * FROM training_runs)
                                     WHERE lifecycle_stage = 'active' AND status = 'FINISHED'),
e AS (SELECT model_type, m.key AS key, m.value AS value FROM (SELECT model_type, unnest(metrics) AS m FROM r)),
a AS (SELECT model_type, substr(key, {len(IMPORTANCE_PREFIX) + 1}) AS feature, count(*)::BIGINT AS runs,
        avg(value) AS mean_importance FROM e WHERE starts_with(key, '{IMPORTANCE_PREFIX}') AND isfinite(value)
      GROUP BY 1, 2)
SELECT model_type, feature, runs, mean_importance,
  row_number() OVER (PARTITION BY model_type ORDER BY mean_importance DESC, feature)::INTEGER AS rank FROM a"""
