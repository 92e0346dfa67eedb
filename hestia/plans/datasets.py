"""Dataset jobs: profiling, scans, exports, file inventory and change detection."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.operators import prep
from hestia.plans import registry
from hestia.session import fresh_dir, settled
from hestia.sources import files
from hestia.sources.tables import TABLES, read_table

PROFILED = list(prep.FEATURES) + [prep.LABEL]


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    return prep.describe_columns(read_table(spark, folder, "housing_records"), PROFILED)


def _describe_sql() -> str:
    parts = []
    for c in PROFILED:
        ok = f"{c} IS NOT NULL AND NOT (NOT isfinite({c}) AND NOT isinf({c}))"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({c}) FILTER (WHERE {ok})::BIGINT AS count, "
            f"avg({c}) FILTER (WHERE {ok}) AS mean, stddev_samp({c}) FILTER (WHERE {ok}) AS std, "
            f"min({c}) FILTER (WHERE {ok}) AS min, quantile_cont({c}, 0.25) FILTER (WHERE {ok}) AS p25, "
            f"quantile_cont({c}, 0.5) FILTER (WHERE {ok}) AS p50, "
            f"quantile_cont({c}, 0.75) FILTER (WHERE {ok}) AS p75, max({c}) FILTER (WHERE {ok}) AS max "
            f"FROM housing_records")
    return "\nUNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


def scan_labeled_records(spark: SparkSession, folder: str) -> DataFrame:
    """The labeled district table: id, the numeric features, and the last column as ``target``."""
    return files.labeled_scan(read_table(spark, folder, "housing_records"))


SCAN_LABELED_RECORDS_SQL = ("SELECT record_id, " + ", ".join(prep.FEATURES)
                            + ", median_house_value AS target FROM housing_records")


def export_dataset(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write full, features-only and target-only CSV copies plus a JSON metadata summary."""
    df = read_table(spark, folder, "housing_records")
    out_dir = out_dir or fresh_dir(spark, "dataset-export")
    copies = files.write_csv_copies(df, prep.LABEL, out_dir)
    rows = df.count()
    meta = {
        "rows": rows,
        "columns": [{"name": f.name, "type": f.dataType.simpleString()} for f in df.schema.fields],
        "copies": {name: cols for name, cols in copies},
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1) \
        .write.mode("errorifexists").text(f"{out_dir}/metadata")
    return spark.createDataFrame([(name, rows, len(cols), list(cols)) for name, cols in copies],
                                 "name string, rows bigint, columns int, column_names array<string>")


def _export_dataset_sql() -> str:
    cols = ["record_id", *prep.FEATURES[:8], "ocean_proximity", prep.LABEL]
    feats = [c for c in cols if c != prep.LABEL]

    def arr(xs):
        return "[" + ", ".join(f"'{x}'" for x in xs) + "]"

    return (f"SELECT 'full' AS name, count(*)::BIGINT AS rows, 11 AS columns, {arr(cols)} AS column_names "
            f"FROM housing_records UNION ALL SELECT 'features', count(*)::BIGINT, 10, {arr(feats)} "
            f"FROM housing_records UNION ALL SELECT 'target', count(*)::BIGINT, 1, ['{prep.LABEL}'] "
            f"FROM housing_records")


EXPORT_DATASET_SQL = _export_dataset_sql()


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file under the folder tree: rows, top-level columns, MiB, or the read error.

    Spark lists the folders; row and column counts come from each file's
    Parquet footer, read in parallel on the executors.  Names that begin with
    a dot or an underscore are not data files.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.parquet_footers(found.select("path", F.col("length").alias("bytes")))


def dataset_changes(spark: SparkSession, folder: str, manifest_path: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Order-free fingerprint and size of every table, compared with a previous manifest.

    Each table's fingerprint is one aggregate over its rows.  The new manifest
    is written under ``out_dir``; with no previous manifest every table is new.
    """
    current = None
    for name in TABLES:
        fp = files.table_fingerprint(read_table(spark, folder, name)).select(F.lit(name).alias("table"), "*")
        current = fp if current is None else current.unionByName(fp)
    current = settled(current)
    out_dir = out_dir or fresh_dir(spark, "dataset-manifest")
    current.coalesce(1).write.mode("errorifexists").json(out_dir)
    if manifest_path is None:
        previous = spark.createDataFrame([], "table string, fingerprint string, rows bigint")
    else:
        previous = spark.read.schema("table string, fingerprint string, rows bigint").json(manifest_path)
    prev = previous.select(F.col("table").alias("_pt"), F.col("fingerprint").alias("_pf"), F.col("rows").alias("_pr"))
    j = current.join(prev, current["table"] == prev["_pt"], "full_outer")
    status = (F.when(F.col("table").isNull(), "removed").when(F.col("_pt").isNull(), "new")
              .when(F.col("fingerprint") == F.col("_pf"), "unchanged").otherwise("changed"))
    return j.select(F.coalesce("table", "_pt").alias("table"), F.coalesce("rows", "_pr").alias("rows"),
                    F.coalesce("fingerprint", "_pf").alias("fingerprint"), status.alias("status"))


def file_changes(spark: SparkSession, folder: str, manifest_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Which Parquet files of a folder are new, removed, changed or unchanged since a manifest.

    A file is unchanged if it has the same rows equally often, in any order.
    The new manifest goes to ``out_dir/files``, and the fingerprint of all
    rows, added up from those of the files, to ``out_dir/table``.
    """
    empty = spark.createDataFrame([], files.MANIFEST)
    previous = spark.read.schema(files.MANIFEST).parquet(f"{manifest_path}/files") if manifest_path else empty
    current = settled(files.file_manifest(spark, folder, previous))
    out_dir = out_dir or fresh_dir(spark, "file-manifest")
    current.drop("read_again").write.mode("errorifexists").parquet(f"{out_dir}/files")
    total = current.agg(*[F.sum(c).cast(kind).alias(c) for c, kind in (("rows", "long"), ("h1", "decimal(38,0)"), ("h2", "decimal(38,0)"))])
    total.select("rows", files.fingerprint().alias("fingerprint")).write.mode("errorifexists").json(f"{out_dir}/table")
    now = current.select("file", "rows", "read_again", files.fingerprint().alias("_now"))
    both = now.join(previous.select("file", files.fingerprint().alias("_before")), "file", "full")
    status = (F.when(F.col("_now").isNull(), "removed").when(F.col("_before").isNull(), "new")
              .when(F.col("_now") == F.col("_before"), "unchanged").otherwise("changed"))
    return both.select("file", status.alias("status"), "rows", F.coalesce("read_again", F.lit(False)).alias("read_again"))


def export_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the leaderboard as CSV plus results and winners as JSON; return the re-read CSV."""
    board = registry.leaderboard(spark, folder).select("experiment_name", "run_id", "model_type", "test_r2", "rank")
    out_dir = out_dir or fresh_dir(spark, "results")
    board.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/comparison")
    registry.leaderboard(spark, folder).write.mode("errorifexists").json(f"{out_dir}/results")
    registry.select_best_model(spark, folder).write.mode("errorifexists").json(f"{out_dir}/winners")
    schema = "experiment_name string, run_id string, model_type string, test_r2 double, rank int"
    return spark.read.schema(schema).option("header", True).csv(f"{out_dir}/comparison")


EXPORT_RESULTS_SQL = f"""WITH {registry.RUNS_CTE}
SELECT experiment_name, run_id, model_type, test_r2, rank FROM ranked"""
