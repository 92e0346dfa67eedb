"""Dataset jobs: profiling and exports against SQL, inventory and fingerprints by their laws."""

import os

import pandas as pd
import pytest
from conftest import assert_same, duck, sf_dir

from hestia.plans import datasets as d
from hestia.sources import files
from hestia.sources.tables import TABLES, table_path

CASES = [
    (d.describe_columns, d.DESCRIBE_COLUMNS_SQL),
    (d.scan_labeled_records, d.SCAN_LABELED_RECORDS_SQL),
    (d.export_dataset, d.EXPORT_DATASET_SQL),
    (d.export_results, d.EXPORT_RESULTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_inventory_lists_every_file(spark):
    rows = {r.file: r for r in d.dataset_inventory(spark, sf_dir("sf0.01")).collect()}
    on_disk = sorted(os.listdir(sf_dir("sf0.01")))
    assert sorted(rows) == on_disk
    for name in on_disk:
        r = rows[name]
        df = pd.read_parquet(os.path.join(sf_dir("sf0.01"), name))
        assert r.rows == len(df) and r.columns == len(df.columns) and r.error is None
        assert r.size_mib == round(os.path.getsize(os.path.join(sf_dir("sf0.01"), name)) / 1048576, 2)


def test_inventory_reports_unreadable_files(spark, tmp_path):
    # A made-up damaged file next to a good one.
    (tmp_path / "broken.parquet").write_bytes(b"not parquet at all")
    pd.DataFrame({"a": [1, 2]}).to_parquet(tmp_path / "good.parquet")
    rows = {r.file: r for r in d.dataset_inventory(spark, str(tmp_path)).collect()}
    assert rows["good.parquet"].rows == 2 and rows["good.parquet"].error is None
    assert rows["broken.parquet"].rows is None and rows["broken.parquet"].error


def test_fingerprint_is_order_free_and_sensitive(spark):
    df = pd.read_parquet(table_path(sf_dir("sf0.01"), "housing_records"))
    base = spark.createDataFrame(df)
    fp = files.table_fingerprint(base).collect()[0].fingerprint
    shuffled = spark.createDataFrame(df.sample(frac=1, random_state=3)).repartition(7)
    assert files.table_fingerprint(shuffled).collect()[0].fingerprint == fp
    edited = df.copy()
    edited.loc[edited.index[5], "total_rooms"] += 1
    assert files.table_fingerprint(spark.createDataFrame(edited)).collect()[0].fingerprint != fp
    repeated = pd.concat([df, df.iloc[[0]]])
    assert files.table_fingerprint(spark.createDataFrame(repeated)).collect()[0].fingerprint != fp


def test_dataset_changes_against_previous_manifest(spark, tmp_path):
    first = d.dataset_changes(spark, sf_dir("sf0.01"), out_dir=str(tmp_path / "m1"))
    rows = {r.table: r for r in first.collect()}
    assert set(rows) == set(TABLES) and all(r.status == "new" for r in rows.values())
    again = {r.table: r.status for r in
             d.dataset_changes(spark, sf_dir("sf0.01"), str(tmp_path / "m1"), str(tmp_path / "m2")).collect()}
    assert set(again.values()) == {"unchanged"}
    other = {r.table: r.status for r in
             d.dataset_changes(spark, sf_dir("odd"), str(tmp_path / "m1"), str(tmp_path / "m3")).collect()}
    assert other["housing_records"] == "changed"


def test_only_new_and_rewritten_files_are_read(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, values in {"a": [1, 2, 2], "b": [3], "c": [4, 5], "empty": []}.items():
        pd.DataFrame({"x": pd.Series(values, dtype="int64")}).to_parquet(folder / name)
    first = d.file_changes(spark, str(folder), out_dir=str(tmp_path / "m1")).collect()
    assert {r.file: (r.status, r.rows, r.read_again) for r in first} == {
        "a": ("new", 3, True), "b": ("new", 1, True), "c": ("new", 2, True), "empty": ("new", 0, True)}
    whole = spark.read.json(str(tmp_path / "m1" / "table")).first()
    assert whole["fingerprint"] == files.table_fingerprint(spark.read.parquet(str(folder))).first()["fingerprint"]
    # Damage a file behind the manifest's back: whoever opened it would fail.
    before = os.stat(folder / "a")
    (folder / "a").write_bytes(b"x" * before.st_size)
    os.utime(folder / "a", ns=(before.st_atime_ns, before.st_mtime_ns))
    pd.DataFrame({"x": [5, 4]}).to_parquet(folder / "c")
    os.utime(folder / "c", (1, 1))
    os.remove(folder / "b")
    second = d.file_changes(spark, str(folder), str(tmp_path / "m1"), str(tmp_path / "m2")).collect()
    assert {r.file: (r.status, r.rows, r.read_again) for r in second} == {
        "a": ("unchanged", 3, False), "b": ("removed", None, False), "c": ("unchanged", 2, True), "empty": ("unchanged", 0, False)}
