"""File sources and sinks for district data and results.

* ``labeled_scan``: label = last column, features = the other numeric
  columns (an id column is kept as is).
* ``read_headerless``: positional CSV with the nine district columns.
* ``zip_by_position``: pair two separately stored files row by row.
* ``write_csv_copies`` / ``parquet_footers`` / ``table_fingerprint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hestia.session import settled, ship_package

# Positional columns of the headerless evaluation files.
HEADERLESS_COLUMNS = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "median_house_value",
)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def labeled_scan(df: DataFrame, id_col: str | None = "record_id", target: str = "target") -> DataFrame:
    """The last column as ``target``; every other numeric column as a feature."""
    label = df.columns[-1]
    features = [f.name for f in df.schema.fields
                if f.name not in (label, id_col) and isinstance(f.dataType, NUMERIC)]
    keep = [id_col] if id_col and id_col in df.columns else []
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("double").alias(target))


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header row; column types are inferred, the last column is the label."""
    return labeled_scan(spark.read.option("header", True).option("inferSchema", True).csv(path), id_col=None)


def headerless_schema(columns=HEADERLESS_COLUMNS) -> T.StructType:
    return T.StructType([T.StructField(c, T.DoubleType()) for c in columns])


def read_headerless(spark: SparkSession, path: str, columns=HEADERLESS_COLUMNS,
                    target: str = "median_house_value") -> DataFrame:
    """Headerless CSV: names assigned by position, all doubles; ``target`` split off."""
    df = spark.read.schema(headerless_schema(columns)).option("header", False).csv(path)
    return df.select(*[c for c in columns if c != target], F.col(target).alias("target"))


def positions(df: DataFrame, name: str = "position") -> DataFrame:
    """Row position across a set of Parquet files, in file-name then row order.

    A row's position is its index in its file plus the rows of the files
    before it, so rows are neither sorted nor moved for it.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row_index"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, 0)
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select("_file", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    return rows.join(files, "_file").withColumn(name, F.col("_start") + F.col("_row_index")) \
        .drop("_file", "_row_index", "_start")


def zip_by_position(spark: SparkSession, features_path: str, target_path: str) -> DataFrame:
    """Pair row i of the features files with row i of the target files.

    The target is the first column of its files.  Unequal row counts are an
    error: nothing is returned.
    """
    feats = spark.read.parquet(features_path)
    target = spark.read.parquet(target_path)
    n_f, n_t = feats.count(), target.count()
    if n_f != n_t:
        raise ValueError(f"features have {n_f} rows but the target has {n_t}")
    label = target.columns[0]
    f = positions(feats)
    t = positions(target.select(F.col(label).alias("target")))
    return f.join(t, "position").select("position", *feats.columns, "target")


def write_csv_copies(df: DataFrame, label: str, out_dir: str) -> list[tuple[str, list[str]]]:
    """Full, features-only and target-only CSV copies with headers."""
    copies = [
        ("full", df.columns),
        ("features", [c for c in df.columns if c != label]),
        ("target", [label]),
    ]
    for name, cols in copies:
        df.select(*cols).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/{name}")
    return copies


def row_sums(df: DataFrame) -> list[Column]:
    """Aggregates ``rows``, ``h1`` and ``h2``: the row count and two exact sums of 64- and 32-bit row hashes.

    They do not depend on row order or partitioning, and those of parts add up
    to those of the whole.
    """
    # Spark's hashes skip nulls, so each column also gives a flag; nested values are hashed as text that keeps nulls.
    nested = {f.name for f in df.schema if f.dataType.typeName() in ("array", "struct", "map")}
    value = lambda c: F.to_json(F.struct(F.col(f"`{c}`")), {"ignoreNullFields": "false"}) if c in nested else F.col(f"`{c}`")
    cols = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), value(c))]
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
            F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2")]


def fingerprint() -> Column:
    """The columns of ``row_sums`` as one text."""
    return F.concat_ws(":", F.col("rows").cast("string"), F.coalesce(F.col("h1").cast("string"), F.lit("0")),
                       F.coalesce(F.col("h2").cast("string"), F.lit("0")))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free fingerprint of the multiset of rows.

    Adding, removing, repeating or editing a row changes the result.
    """
    return df.agg(*row_sums(df)).select("rows", fingerprint().alias("fingerprint"))


MANIFEST = "file string, bytes long, modified timestamp, rows long, h1 decimal(38,0), h2 decimal(38,0)"


def file_manifest(spark: SparkSession, folder: str, previous: DataFrame) -> DataFrame:
    """``MANIFEST`` of the Parquet files in a folder, and whether each was read (``read_again``).

    A file with the size and time that the ``previous`` manifest has for it is
    not opened; its sums are taken over.  Only the names of new and rewritten files pass
    through the driver, which hands them to Spark's reader.
    """
    found = spark.read.format("binaryFile").load(folder).select(
        "path", F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))
    listed = settled(found.join(previous, ["file", "bytes", "modified"], "left"))
    unread = listed.where(F.col("rows").isNull())
    paths = [r["path"] for r in unread.select("path").collect()]
    kept = listed.where(F.col("rows").isNotNull()).select(*previous.columns, F.lit(False).alias("read_again"))
    if not paths:
        return kept
    rows = spark.read.parquet(*paths)
    sums = rows.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file")).agg(*row_sums(rows))
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "h1", "h2")]  # a file may have no rows
    fresh = unread.drop("rows", "h1", "h2").join(sums, "file", "left").select("file", "bytes", "modified", *known, F.lit(True).alias("read_again"))
    return kept.union(fresh)


def parquet_footers(listing: DataFrame) -> DataFrame:
    """Rows, top-level columns and MiB of each file (``path, bytes``), read from its footer on the executors.

    Each task opens its files' footers with Arrow, so the data pages are never
    read.  A file that cannot be read reports its error instead.
    """
    spark = listing.sparkSession
    ship_package(spark)
    return listing.repartition(4 * spark.sparkContext.defaultParallelism, "path").mapInPandas(
        _read_footers, "file string, rows long, columns int, size_mib double, error string")


def _read_footers(batches):
    import os
    from urllib.parse import urlparse

    import pandas as pd
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        out = []
        for path, size in zip(pdf["path"], pdf["bytes"]):
            rows = cols = err = None
            try:
                fs, inner = pafs.FileSystem.from_uri(path if urlparse(path).scheme else "file://" + path)
                with fs.open_input_file(inner) as fh:
                    meta = pq.read_metadata(fh)
                rows, cols = int(meta.num_rows), len(meta.schema.to_arrow_schema().names)
            except Exception as exc:  # an unreadable file is reported, not fatal
                err = f"{type(exc).__name__}: {exc}"
            out.append((os.path.basename(path), rows, cols, round(size / 1048576, 2), err))
        yield pd.DataFrame(out, columns=["file", "rows", "columns", "size_mib", "error"]).astype(
            {"rows": "Int64", "columns": "Int32"})
