"""Run, version and approval records as DataFrames.

Training runs carry ``params``, ``metrics`` and ``tags`` as arrays of
``{key, value}`` entries; versions carry ``tags`` the same way.  The helpers
here turn them into typed columns and implement the registry rules
(version numbering, stage transitions, retention) as joins, aggregates and
windows over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hestia.functions.columns import decimal_text_to_double, entry_value, nan_to_null, version_number
from hestia.operators.prep import global_ordinal, value_ranges
from hestia.session import settled

# Parameters that count towards a tuned run's parameter count.
TUNED_PARAMS = ("alpha", "l1_ratio", "max_depth", "min_samples_leaf", "n_estimators", "learning_rate")
# Valid approval actions and the stage names.
ACTIONS = ("APPROVE", "REJECT", "REVIEW", "PROMOTE")
NO_REASON = "No reason provided"


def metric(name: str) -> Column:
    """A run's metric value; NaN or a missing entry is null, infinities kept."""
    return nan_to_null(entry_value("metrics", name))


def param(name: str) -> Column:
    return entry_value("params", name)


def tag(name: str, col: str = "tags") -> Column:
    return entry_value(col, name)


def tuned_flag() -> Column:
    return F.coalesce(param("tuned") == F.lit("True"), F.lit(False))


def n_tuned_params() -> Column:
    names = F.array(*[F.lit(n) for n in TUNED_PARAMS])
    keys = F.array_distinct(F.transform(F.col("params"), lambda e: e["key"]))
    count = F.size(F.array_intersect(keys, names))
    return F.when(tuned_flag(), count).cast("int")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id (repeated rows are copies)."""
    return runs.dropDuplicates(["run_id"])


def active_runs(runs: DataFrame) -> DataFrame:
    return distinct_runs(runs).where(F.col("lifecycle_stage") == "active")


def run_summary(runs: DataFrame) -> DataFrame:
    """Active runs with their headline metrics, tuning flag and parameter count."""
    return active_runs(runs).select(
        "run_id", "experiment_name", "model_type", "start_time", "status", "params", "tags",
        metric("test_r2").alias("test_r2"),
        metric("test_rmse").alias("test_rmse"),
        metric("test_mae").alias("test_mae"),
        metric("cv_mean").alias("cv_mean"),
        metric("cv_std").alias("cv_std"),
        metric("training_time").alias("training_time"),
        tuned_flag().alias("tuned"),
        n_tuned_params().alias("n_tuned_params"),
    )


def with_leaderboard_rank(runs: DataFrame) -> DataFrame:
    """Add ``rank``: 1..n per experiment by test_r2 descending, missing last, ties by run id.

    An experiment is ranked in ranges of its scores, and runs without a score
    in ranges of their ids, so no task holds a whole experiment.
    """
    # Structs, because a null experiment or id counts as a value inside them.
    keyed = settled(runs).withColumns({
        "_experiment": F.struct("experiment_name"), "_miss": F.coalesce(-F.col("test_r2"), F.lit(float("nan")))})
    ranged = value_ranges(keyed, "_miss", "_range")
    bucket = F.struct("_range", F.when(F.isnan("_miss"), F.substring("run_id", 1, 2)))
    ranked = global_ordinal(ranged, ["_miss", "run_id"], "_place", bucket, partition_cols=["_experiment"])
    return ranked.select(*runs.columns, (F.col("_place") + 1).cast("int").alias("rank"))


def best_runs(summary: DataFrame, min_r2: float = 0.6) -> DataFrame:
    """The run of each experiment with the best 0.7*m/max(m) + 0.2*(1-k/max(k)) + 0.1*(1-s/max(s)).

    Candidates are runs with test_r2 >= min_r2, or every run with a test_r2
    when none passes.  A missing k or s adds nothing for its term, a zero
    maximum gives the term its full weight, and a lone candidate scores 1.
    Ties go to the better place on the leaderboard.
    """
    runs = summary.where(F.col("test_r2").isNotNull())
    m, k, s = F.col("test_r2"), F.col("n_tuned_params").cast("double"), F.col("cv_std")
    passes = m >= min_r2
    some = F.count_if(passes) > 0

    def over_candidates(of, value: Column) -> Column:
        return F.when(some, of(F.when(passes, value))).otherwise(of(value))

    limits = runs.groupBy(F.col("experiment_name").alias("_experiment")).agg(
        some.alias("_some"), over_candidates(F.count, F.lit(1)).alias("candidates"),
        *[over_candidates(F.max, value).alias(name) for name, value in (("_max_m", m), ("_max_k", k), ("_max_s", s))])
    runs = runs.join(limits, F.col("experiment_name").eqNullSafe(F.col("_experiment"))).where(~F.col("_some") | passes)

    def term(weight: float, value: Column, most: Column, inverse: bool) -> Column:
        ratio = value / most
        part = (1 - ratio) if inverse else ratio
        return F.when(value.isNull(), F.lit(0.0)).when(most == 0, F.lit(weight)).otherwise(F.lit(weight) * part)

    score = term(0.7, m, F.col("_max_m"), False) + term(0.2, k, F.col("_max_k"), True) + term(0.1, s, F.col("_max_s"), True)
    scored = runs.withColumn("score", F.when(F.col("candidates") == 1, F.lit(1.0)).otherwise(score))
    # NaN, from infinite metrics, is above every number here as in any descending order.
    order = F.struct(~F.isnan("score"), -F.col("score"), -m, F.col("run_id"))
    best = F.min_by(F.struct("run_id", "model_type", "score", "candidates"), order)
    return scored.groupBy("experiment_name").agg(best.alias("_best")).select("experiment_name", "_best.*")


# ---------------------------------------------------------------- versions --

def versions_with_number(versions: DataFrame) -> DataFrame:
    """Distinct versions with the integer form of their version text."""
    return versions.dropDuplicates(["model_name", "version"]).withColumn("version_num", version_number("version"))


def clean_actions(actions: DataFrame) -> DataFrame:
    """Distinct action ids with the action text trimmed and upper-cased."""
    return actions.dropDuplicates(["action_id"]).withColumn("act", F.upper(F.trim(F.col("action"))))


def applicable_actions(actions: DataFrame, versions: DataFrame) -> DataFrame:
    """Known actions that name an existing version (exact text match)."""
    known = clean_actions(actions).where(F.col("act").isin(*ACTIONS))
    keys = versions.select(F.col("model_name").alias("_m"), F.col("version").alias("_v")).distinct()
    return known.join(keys, (F.col("model_name") == F.col("_m")) & (F.col("model_version") == F.col("_v")),
                      "left_semi")


def replay_stage_actions(versions: DataFrame, actions: DataFrame) -> DataFrame:
    """Final stage of every version after its model's actions, in time order.

    APPROVE moves None to Staging and Staging to Production; PROMOTE makes the
    version Production and archives the model's other Production versions;
    REJECT and REVIEW change nothing.  Instead of replaying each model's
    actions one by one, the final stage follows from a few per-version facts:
    the moment the version last became Production (its last PROMOTE, or the
    APPROVE that reached Production) and whether a PROMOTE of a sibling
    version came after that moment.  All of them are grouped aggregates and
    bounded top-k windows, so a model with many actions is not one task.

    Returns versions with stage_before, stage_after, last_action,
    reject_reason and actions_applied.
    """
    v = versions.dropDuplicates(["model_name", "version"])
    acts = applicable_actions(actions, v).select(
        "model_name", F.col("model_version").alias("version"), "act", "comments", "approver",
        F.struct(F.col("approval_timestamp").alias("ts"), F.col("action_id").alias("id")).alias("k"),
    )
    per_version = acts.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("actions_applied"),
        F.max(F.when(F.col("act") == "PROMOTE", F.col("k"))).alias("last_promote"),
        F.max_by("act", "k").alias("last_action"),
        F.max_by(F.when(F.col("act") == "REJECT", F.col("comments")),
                 F.when(F.col("act") == "REJECT", F.col("k"))).alias("_reject_comment"),
        F.max(F.when(F.col("act") == "REJECT", F.col("k"))).alias("_last_reject"),
    )
    # First and second APPROVE per version: a bounded top-2 window.
    approvals = acts.where(F.col("act") == "APPROVE").withColumn(
        "_n", F.row_number().over(Window.partitionBy("model_name", "version").orderBy("k"))
    ).where(F.col("_n") <= 2).groupBy("model_name", "version").agg(
        F.max(F.when(F.col("_n") == 1, F.col("k"))).alias("approve1"),
        F.max(F.when(F.col("_n") == 2, F.col("k"))).alias("approve2"),
    )
    # Latest PROMOTE of any other version: the top two per-version maxima of
    # each model are enough to answer it for every version.
    top2 = per_version.where(F.col("last_promote").isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("model_name").orderBy(F.col("last_promote").desc()))
    ).where(F.col("_r") <= 2).groupBy("model_name").agg(
        F.max(F.when(F.col("_r") == 1, F.col("last_promote"))).alias("_p1"),
        F.max(F.when(F.col("_r") == 1, F.col("version"))).alias("_p1_version"),
        F.max(F.when(F.col("_r") == 2, F.col("last_promote"))).alias("_p2"),
    )
    j = (
        v.join(per_version, ["model_name", "version"], "left")
        .join(approvals, ["model_name", "version"], "left")
        .join(top2, "model_name", "left")
    )
    other_promote = F.when(F.col("_p1_version") == F.col("version"), F.col("_p2")).otherwise(F.col("_p1"))
    level0 = (
        F.when(F.col("stage") == "None", 0).when(F.col("stage") == "Staging", 1)
        .when(F.col("stage") == "Production", 2).otherwise(-1)
    )
    # The moment the version (last) became Production, if it ever did.
    prod_moment = (
        F.when(F.col("last_promote").isNotNull(), F.col("last_promote"))
        .when(level0 == 1, F.col("approve1"))
        .when(level0 == 0, F.col("approve2"))
    )
    from_start = F.col("last_promote").isNull() & (level0 == 2)
    became_prod = prod_moment.isNotNull() | from_start
    archived_later = other_promote.isNotNull() & (from_start | (other_promote > prod_moment))
    otherwise = (
        F.when(level0 == -1, F.col("stage"))
        .when((level0 == 0) & F.col("approve1").isNotNull(), "Staging")
        .when(level0 == 0, "None")
        .otherwise("Staging")
    )
    stage_after = F.when(became_prod & archived_later, "Archived").when(became_prod, "Production").otherwise(otherwise)
    reason = F.when(F.col("_last_reject").isNotNull(),
                    F.when(F.coalesce(F.col("_reject_comment"), F.lit("")) == "", F.lit(NO_REASON))
                    .otherwise(F.col("_reject_comment")))
    return j.select(
        *v.columns,
        F.col("stage").alias("stage_before"),
        stage_after.alias("stage_after"),
        "last_action",
        reason.alias("reject_reason"),
        F.coalesce(F.col("actions_applied"), F.lit(0)).cast("bigint").alias("actions_applied"),
    )


def tag_metric(name: str) -> Column:
    """A version's metric tag read as a number (NaN kept, junk null)."""
    return decimal_text_to_double(tag(name))
