"""Reading the service's tables.

Every table lives in one folder as ``<folder>/<name>.parquet`` (a file or a
directory of part files).  Reads are plain Parquet scans, so Catalyst pushes
column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine tables of the house-price service.
TABLES = (
    "housing_records",
    "prediction_requests",
    "request_events",
    "service_logs",
    "metric_samples",
    "training_runs",
    "model_versions",
    "stage_actions",
    "tuning_trials",
)


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).housing_records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
