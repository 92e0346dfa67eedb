"""Training-data preparation and linear-model jobs on the district table.

Usable records are the distinct records (one per ``record_id``) whose label
and eight numeric features are present and not NaN.  Splits and folds come
from salted MD5 hashes of the record id, so they are reproducible and do not
depend on partitioning or file order.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hestia.functions import moments as mo
from hestia.operators import evaluation as ev
from hestia.operators import linear as lin
from hestia.operators import prep
from hestia.session import fresh_dir
from hestia.sources.tables import read_table

FEATURES = list(prep.FEATURES)
LABEL = prep.LABEL
RIDGE_GRID = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
MIN_SEGMENT_ROWS = 10


def _nan(col: str) -> str:
    return f"(NOT isfinite({col}) AND NOT isinf({col}))"


USABLE_CTE = "usable AS (SELECT * FROM (SELECT DISTINCT * FROM housing_records) WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT {_nan(c)}" for c in FEATURES + [LABEL]) + ")"

SPLIT_CTE = f"""{USABLE_CTE},
hashed AS (SELECT *, ('0x' || substr(md5('{prep.SPLIT_SALT}:' || record_id::VARCHAR), 1, 15))::BIGINT AS h FROM usable),
split AS (SELECT * EXCLUDE (h), CASE WHEN row_number() OVER (ORDER BY h, record_id) <= ceil(0.2 * count(*) OVER ())
                                     THEN 'test' ELSE 'train' END AS split FROM hashed)"""


def usable(spark: SparkSession, folder: str) -> DataFrame:
    return prep.usable_records(read_table(spark, folder, "housing_records"))


def split_records(spark: SparkSession, folder: str) -> DataFrame:
    return prep.train_test_split(usable(spark, folder))


# ------------------------------------------------------------ preparation --

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable records assigned to an exact 80/20 train/test split."""
    return split_records(spark, folder).select("record_id", "split")


TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT record_id, split FROM split"


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Train records assigned to five near-equal folds, larger folds first."""
    train = split_records(spark, folder).where(F.col("split") == "train")
    return prep.assign_folds(train).select("record_id", "fold")


ASSIGN_FOLDS_SQL = f"""WITH {SPLIT_CTE},
f AS (SELECT record_id, ('0x' || substr(md5('{prep.FOLD_SALT}:' || record_id::VARCHAR), 1, 15))::BIGINT AS h
      FROM split WHERE split = 'train')
SELECT record_id, ntile(5) OVER (ORDER BY h, record_id)::INTEGER - 1 AS fold FROM f"""


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature standardized with train-only mean and population std, for both splits."""
    rows = split_records(spark, folder)
    scaler = prep.fit_scaler(rows.where(F.col("split") == "train"), FEATURES)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("raw"), scaler.scaled(f).alias("scaled"))
                      for f in FEATURES])
    return rows.select("record_id", "split", F.explode(cells).alias("c")) \
        .select("record_id", "c.feature", "split", "c.raw", "c.scaled")


def _standard_scale_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
                      for c in FEATURES)
    unions = " UNION ALL ".join(
        f"SELECT record_id, '{c}' AS feature, split, {c} AS raw, ({c} - m_{c}) / s_{c} AS scaled FROM split, st"
        for c in FEATURES)
    return f"""WITH {SPLIT_CTE},
st AS (SELECT {stats} FROM split WHERE split = 'train')
{unions}"""


STANDARD_SCALE_SQL = _standard_scale_sql()


def prepare_training_data(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate, clean, split and scale the raw records; write the prepared table.

    Fails when a required column is missing or not numeric.  Writes, under
    ``out_dir``: the prepared table (record id, split, raw and standardized
    features, label) partitioned by split, and a JSON manifest naming the
    features, the label, the train-only scaler and the dropped-row counts.
    Returns the row count per split plus the dropped rows.
    """
    raw = read_table(spark, folder, "housing_records")
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    types = {f.name: f.dataType for f in raw.schema.fields}
    for c in ["record_id"] + FEATURES + [LABEL]:
        if c not in types:
            raise ValueError(f"required column missing: {c}")
        if not isinstance(types[c], numeric):
            raise ValueError(f"required column is not numeric: {c} ({types[c].simpleString()})")
    rows = prep.train_test_split(prep.usable_records(raw)).persist()
    scaler = prep.fit_scaler(rows.where(F.col("split") == "train"), FEATURES)
    prepared = rows.select("record_id", "split", *FEATURES,
                           *[scaler.scaled(f).alias(f"{f}_scaled") for f in FEATURES], LABEL)
    out_dir = out_dir or fresh_dir(spark, "prepared")
    prepared.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/records")
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    kept = counts.select(F.sum("rows")).scalar()
    dropped = raw.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("dropped").alias("split"), (F.col("n") - kept).cast("bigint").alias("rows"))
    result = counts.select("split", F.col("rows").cast("bigint")).unionByName(dropped)
    summary = {r["split"]: r["rows"] for r in result.collect()}
    manifest = {
        "features": FEATURES,
        "label": LABEL,
        "scaler": {"mean": dict(zip(FEATURES, scaler.means)), "std": dict(zip(FEATURES, scaler.stds))},
        "rows": summary,
    }
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.mode("errorifexists").text(f"{out_dir}/manifest")
    rows.unpersist()
    return result


PREPARE_TRAINING_DATA_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*)::BIGINT AS rows FROM split GROUP BY split
UNION ALL SELECT 'dropped', ((SELECT count(*) FROM housing_records) - (SELECT count(*) FROM split))::BIGINT"""


def write_splits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the train/test splits (label renamed ``target``) partitioned by split, with a manifest."""
    rows = split_records(spark, folder).select("record_id", *FEATURES, F.col(LABEL).alias("target"), "split")
    out_dir = out_dir or fresh_dir(spark, "splits")
    rows.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/data")
    spark.createDataFrame([(json.dumps({"features": FEATURES, "target": "target"}),)], "manifest string") \
        .coalesce(1).write.mode("errorifexists").text(f"{out_dir}/manifest")
    written = spark.read.parquet(f"{out_dir}/data")
    return written.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("target_sum"))


WRITE_SPLITS_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*)::BIGINT AS rows, sum({LABEL}) AS target_sum FROM split GROUP BY split"""


# ------------------------------------------------------------ linear fits --

def _fit_all(spark: SparkSession, folder: str, kind: str, alpha: float = 1.0, l1_ratio: float = 0.5):
    m = mo.collect_moments(usable(spark, folder), FEATURES, LABEL)[()]
    return mo.fit(m, kind, alpha, l1_ratio)


def _terms(spark: SparkSession, model: mo.LinearFit) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [(f, float(w)) for f, w in zip(FEATURES, model.weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares with intercept on standardized features of all usable records."""
    return _terms(spark, _fit_all(spark, folder, "ols"))


def fit_ridge(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression (SSE + alpha*||w||^2) on standardized features."""
    return _terms(spark, _fit_all(spark, folder, "ridge", alpha))


def fit_lasso(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Lasso (SSE/2n + alpha*||w||_1) on standardized features; zeros are exact."""
    return _terms(spark, _fit_all(spark, folder, "lasso", alpha))


def fit_elastic_net(spark: SparkSession, folder: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net with mixing ratio ``l1_ratio`` on standardized features."""
    return _terms(spark, _fit_all(spark, folder, "elastic", alpha, l1_ratio))


def coefficient_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients ranked by absolute size (ties by feature name)."""
    model = _fit_all(spark, folder, "ols")
    order = sorted(zip(FEATURES, model.weights), key=lambda t: (-abs(t[1]), t[0]))
    rows = [(f, float(w), float(abs(w)), i) for i, (f, w) in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_coefficient double, rank int")


# --------------------------------------------------------- cross-validation --

def _contiguous_fold_moments(spark: SparkSession, folder: str) -> dict:
    rows = prep.contiguous_folds(usable(spark, folder))
    return {k[0]: m for k, m in mo.collect_moments(rows, FEATURES, LABEL, ["fold"]).items()}


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five contiguous folds by record id: R² of least squares per fold, plus mean and std."""
    folds = _contiguous_fold_moments(spark, folder)
    scores = lin.fold_scores(folds, "ols")
    mean, std = lin.summarize(scores)
    rows = [(int(k), int(folds[k].n), float(s), None) for k, s in sorted(scores.items())]
    rows.append((-1, int(sum(m.n for m in folds.values())), mean, std))
    return spark.createDataFrame(rows, "fold int, rows bigint, r2 double, r2_std double")


def _ridge_search(spark: SparkSession, folder: str, alphas) -> list[tuple[float, float, float]]:
    folds = _contiguous_fold_moments(spark, folder)
    out = []
    for a in alphas:
        mean, std = lin.summarize(lin.fold_scores(folds, "ridge", a))
        out.append((float(a), mean, std))
    return out


def grid_search(spark: SparkSession, folder: str, alphas=RIDGE_GRID) -> DataFrame:
    """Every ridge alpha of the grid scored by mean cross-validated R², ranked."""
    results = _ridge_search(spark, folder, alphas)
    ranks = lin.rank_candidates(results)
    rows = [(a, m, s, r, r == 1) for (a, m, s), r in zip(results, ranks)]
    return spark.createDataFrame(rows, "alpha double, mean_r2 double, std_r2 double, rank int, is_best boolean")


LINEAR_GRIDS = (
    *(("lasso", a, 1.0) for a in (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)),
    *(("elastic", a, r) for a in (0.001, 0.01, 0.1, 1.0, 10.0) for r in (0.1, 0.3, 0.5, 0.7, 0.9)),
)
LABEL_UNIT = 100_000.0  # the searches' penalties are stated for labels in this unit


def grid_search_linear(spark: SparkSession, folder: str, grid=LINEAR_GRIDS) -> DataFrame:
    """Every lasso and elastic-net candidate scored by mean cross-validated R², ranked per model kind.

    The label is in units of 100,000 dollars.  One scan gives the moments of
    the five folds; every candidate is solved from these.
    """
    rows = usable(spark, folder).withColumn(LABEL, F.col(LABEL) / LABEL_UNIT)
    folds = {k[0]: m for k, m in mo.collect_moments(prep.contiguous_folds(rows), FEATURES, LABEL, ["fold"]).items()}
    scored = [(kind, alpha, ratio, *lin.summarize(lin.fold_scores(folds, "elastic", alpha, ratio)))
              for kind, alpha, ratio in grid]
    out = []
    for kind in dict.fromkeys(c[0] for c in grid):
        ranked = lin.ranked_with_ties([c for c in scored if c[0] == kind], score=lambda c: c[3], tie=lambda c: c[1:3])
        out += [(*c, rank) for rank, c in enumerate(ranked, start=1)]
    return spark.createDataFrame(out, "model_type string, alpha double, l1_ratio double, mean_r2 double, "
                                      "std_r2 double, rank int")


def random_alphas(n: int = 100, low: float = -3.0, high: float = 3.0, seed: int = 42) -> list[float]:
    """n distinct ridge alphas drawn without replacement from a log-spaced space of n points."""
    space = np.logspace(low, high, n)
    picks = np.random.default_rng(seed).choice(len(space), size=n, replace=False)
    return [float(space[i]) for i in picks]


def random_search(spark: SparkSession, folder: str, n_iter: int = 100) -> DataFrame:
    """Ridge alphas drawn from the log-spaced space, scored by mean cross-validated R²."""
    results = _ridge_search(spark, folder, random_alphas(n_iter))
    ranks = lin.rank_candidates(results)
    rows = [(a, m, s, r) for (a, m, s), r in zip(results, ranks)]
    return spark.createDataFrame(rows, "alpha double, mean_r2 double, std_r2 double, rank int")


def tune_refit_evaluate(spark: SparkSession, folder: str, alphas=RIDGE_GRID) -> DataFrame:
    """Best ridge alpha by CV on train, refitted on all train rows, scored on test rows only."""
    rows = split_records(spark, folder)
    train = prep.assign_folds(rows.where(F.col("split") == "train"))
    test = rows.where(F.col("split") == "test").withColumn("fold", F.lit(-1))
    both = train.unionByName(test).persist()
    moments = {k[0]: m for k, m in mo.collect_moments(both, FEATURES, LABEL, ["fold"]).items()}
    folds = {k: m for k, m in moments.items() if k >= 0}
    results = [(float(a), *lin.summarize(lin.fold_scores(folds, "ridge", a))) for a in alphas]
    best = min(range(len(results)), key=lambda i: (-results[i][1], results[i][0]))
    alpha, cv_mean, _ = results[best]
    model = mo.fit(mo.merge_all(folds.values()), "ridge", alpha)
    test_m = moments[-1]
    test_sse = mo.sse(test_m, model)
    p = lin.prediction(model, FEATURES)
    mae = both.where(F.col("fold") == -1).select(F.avg(F.abs(F.col(LABEL) - p))).first()[0]
    both.unpersist()
    out = [(float(alpha), float(cv_mean), float(mo.r2(test_m, model)), math.sqrt(test_sse / test_m.n), float(mae))]
    return spark.createDataFrame(out, "best_alpha double, cv_mean_r2 double, test_r2 double, test_rmse double, "
                                      "test_mae double")


# ------------------------------------------------------- segment models --

def segment_model_quality(spark: SparkSession, folder: str, min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    """Per ocean-proximity segment: least squares fitted in-segment, its error metrics and release decision.

    Segment moments come from one grouped aggregate and are solved on the
    executors; the coefficients (one small row per segment) are joined back to
    score the records, and the metrics are one more grouped aggregate.
    """
    rows = usable(spark, folder).withColumn("segment", F.col("ocean_proximity"))
    models = mo.fit_groups(rows, FEATURES, LABEL, "segment", min_rows).withColumnRenamed("segment", "_segment")
    scored = rows.join(models, rows["segment"].eqNullSafe(models["_segment"]), "left")
    pred = F.col("intercept")
    for i, f in enumerate(FEATURES):
        pred = pred + F.col("coefficients")[i] * F.col(f)
    scored = scored.select("segment", F.col(LABEL).alias("y"), pred.alias("p"))
    j = ev.regression_metrics(scored, keys=["segment"], also={"coverage": ev.coverage()})
    enough = F.col("rows") >= min_rows
    gate = ev.gate_columns(F.col("r2"), F.col("mape"), F.col("coverage"))
    return j.select(
        "segment", "rows",
        F.when(enough, F.col("r2")).alias("r2"),
        F.when(enough, F.col("mape")).alias("mape"),
        F.when(enough, F.col("coverage")).alias("coverage"),
        F.when(enough, gate["decision"]).otherwise(F.lit("REJECT")).alias("decision"),
    )


# ------------------------------------------------------------- model files --

def _literal(x: float) -> str:
    return "%.17e" % x


def linear_pipeline(model: mo.LinearFit, features, output: str = "prediction") -> PipelineModel:
    """Scaler and coefficients as one MLlib pipeline (a SQL transformer), savable and loadable."""
    terms = [_literal(model.intercept)]
    for w, m, s, f in zip(model.weights, model.mu, model.sd, features):
        terms.append(f"{_literal(float(w))} * ((`{f}` - {_literal(float(m))}) / {_literal(float(s))})")
    stmt = f"SELECT *, ({' + '.join(terms)}) AS `{output}` FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=stmt)])


def model_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit least squares with its scaler, save both as one pipeline, load it back and rescore.

    The reloaded pipeline scores the records through a new session that
    shares nothing with the fitting session but the cluster.
    """
    rows = usable(spark, folder)
    model = mo.fit(mo.collect_moments(rows, FEATURES, LABEL)[()], "ols")
    pipeline = linear_pipeline(model, FEATURES)
    path = out_dir or fresh_dir(spark, "linear-model")
    pipeline.write().save(path)
    before = pipeline.transform(rows).select("record_id", F.col("prediction").alias("prediction_before"))
    other = spark.newSession()
    reloaded = PipelineModel.load(path)
    after = reloaded.transform(prep.usable_records(read_table(other, folder, "housing_records")))
    after = after.select("record_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "record_id")

