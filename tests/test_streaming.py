"""Streams that correct what they reported, on small made-up events."""

import datetime as dt
from hestia.streaming import jobs


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-02T{text}+00:00")


def deliver(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).schema


def test_a_late_sample_splits_a_counted_interval(spark, tmp_path):
    schema = ("ts timestamp, metric_name string, instance string, service string, method string, endpoint string, "
              "status_code string, value double")
    sample = lambda time, value: (at(time), "http_requests_total", "i", "api", None, None, "200", value)
    feed, folders = str(tmp_path / "feed"), (str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    hours = lambda df: {r["hour_start"].hour: r["increase"] for r in df.collect()}
    kinds = deliver(spark, [sample("10:10", 5.0), sample("10:50", 9.0), sample("11:05", 2.0)], schema, feed)
    assert hours(jobs.counter_increase_stream(spark, feed, kinds, *folders)) == {10: 4.0, 11: 2.0}
    deliver(spark, [sample("10:30", 1.0), sample("10:50", 9.0)], schema, feed)
    assert hours(jobs.counter_increase_stream(spark, feed, kinds, *folders)) == {10: 9.0, 11: 2.0}
    assert hours(jobs.counter_increase_stream(spark, feed, kinds, *folders)) == {10: 9.0, 11: 2.0}


def test_silence_is_noticed_through_other_services_and_withdrawn(spark, tmp_path):
    schema = "ts timestamp, request_id string, service string, status_code int, duration double"
    event = lambda time, name, service: (at(time), name, service, 200, 0.02)
    feed, folders = str(tmp_path / "feed"), (str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    silent = lambda df: {(r["service"], r["window_start"].minute) for r in df.collect() if r["alert"] == "silence"}
    kinds = deliver(spark, [event("10:01", "a", "api"), event("10:01", "a", "predict"), event("10:06", "b", "api"), event("10:11", "c", "api")], schema, feed)
    assert silent(jobs.threshold_alerts_stream(spark, feed, kinds, *folders)) == {("predict", 5), ("predict", 10)}
    deliver(spark, [event("10:07", "b", "predict")], schema, feed)
    assert silent(jobs.threshold_alerts_stream(spark, feed, kinds, *folders)) == {("predict", 10)}
    changes = spark.read.parquet(f"{folders[0]}/alerts/log").where("NOT firing").collect()
    assert [(r["service"], r["window_start"].minute) for r in changes] == [("predict", 5)]


def test_tables_are_read_from_the_newest_snapshot(spark, tmp_path):
    out = str(tmp_path / "table")
    write = jobs.table_writer(out, ["k"], ["v"], every=3)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v int")
    table = lambda: {r["k"]: r["v"] for r in jobs.latest_versions(spark, out, ["k"], ["v"]).collect()}
    write(batch(("a", 1), ("b", 1)), 0)
    write(batch(("a", 2)), 1)
    assert jobs.newest_snapshot(spark, out) == (None, -1) and table() == {"a": 2, "b": 1}
    write(batch(("c", 3)), 2)
    write(batch(("c", 3)), 2)  # repeated after a crash
    write(batch(("b", 4)), 3)
    assert table() == {"a": 2, "b": 4, "c": 3}
    snapshot, last_batch = jobs.newest_snapshot(spark, out)
    files = jobs.latest_versions(spark, out, ["k"], ["v"]).inputFiles()
    assert last_batch == 2 and spark.read.parquet(snapshot).count() == 3
    assert jobs.newest_snapshot(spark, out, before=2) == (None, -1)
    # A snapshot without its line in the manifest, as after a crash, is not read.
    batch(("z", 9)).write.parquet(f"{out}/snapshots/unfinished")
    assert table() == {"a": 2, "b": 4, "c": 3}
    scan = jobs.latest_versions(spark, out, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert files and "batch_id#" in scan and "PartitionFilters: [isnotnull(batch_id" in scan


def test_a_stream_has_no_more_state_partitions_than_cores_and_no_empty_batches(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    schema = deliver(spark, [(at("10:00"), "a"), (at("23:00"), "b")], "ts timestamp, k string", feed)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        counts = jobs.read_stream(spark, feed, schema).withWatermark("ts", "1 minute").groupBy("k", "ts").count()
        table = jobs.maintained(counts, out, checkpoint, ["k", "ts"], ["count"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r["k"], r["count"]) for r in table.collect()} == {("a", 1), ("b", 1)}
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == spark.sparkContext.defaultParallelism
    assert [p.name for p in (tmp_path / "out/log").glob("batch_id=*")] == ["batch_id=0"]
