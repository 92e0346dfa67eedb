"""On-call reports against SQL, and the reads that a lookup in the log store needs."""

import datetime as dt

import numpy as np
import pytest
from conftest import assert_same, duck, sf_dir
from pyspark.sql import functions as F

from hestia.plans import operations as o
from hestia.sources.log_store import request_lines, write_log_store


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(o.failed_request_report, o.FAILED_REQUEST_REPORT_SQL), (o.service_incidents, o.SERVICE_INCIDENTS_SQL)])
def test_reports_equal_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


def test_lookup_reads_a_small_part_of_the_store(spark, tmp_path):
    n = 40_000
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 0)
    rows = spark.range(n).select(F.lit("api").alias("source"), "id", at.alias("created_at"), F.lit(dt.date(2023, 11, 14)).alias("log_date"),
                                 F.when(F.col("id") % 4 > 0, F.sha2((F.col("id") % 9_000).cast("string"), 256)).alias("request_id"),
                                 F.repeat(F.lit("x"), 20).alias("message"))
    store = str(tmp_path / "store")
    write_log_store(rows, store, row_group_bytes=64 * 1024)
    wanted = rows.where("id = 4001").first()["request_id"]
    found = request_lines(spark, store, wanted)
    assert [r["id"] for r in found.collect()] == [i for i in range(n) if i % 4 and i % 9_000 == 4001]
    scan = spark.read.parquet(store).where(F.col("request_id") == wanted)
    scan.collect()
    plan = scan._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    assert 0 < plan.metrics().apply("numOutputRows").value() < n / 4
