"""A log table laid out for finding the lines of single requests.

Rows are partitioned by date and clustered by request id, and every file
carries a Bloom filter of its request ids.  A lookup skips the row groups
that cannot hold the id, whatever the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_log_store(rows: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Append normalised log rows to the store.

    The time is the last part of the clustering key, so the many lines without
    a request id are spread over files like all others.
    """
    rows.repartitionByRange("log_date", "request_id", "created_at").sortWithinPartitions("log_date", "request_id", "created_at") \
        .write.mode("append").partitionBy("log_date") \
        .option("parquet.bloom.filter.enabled#request_id", "true") \
        .option("parquet.block.size", str(row_group_bytes)).parquet(path)


def request_lines(spark: SparkSession, path: str, request_id: str) -> DataFrame:
    """The lines of one request in both services, oldest first."""
    return spark.read.parquet(path).where(F.col("request_id") == request_id).orderBy("created_at", "source", "id")
