"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import pytest

from hestia.session import local_session
from hestia.sources.tables import TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app="hestia-tests")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = table_path(folder, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized_rows(rows, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, digits: int = 6):
    """Same columns and the same multiset of rows; floats equal to about 7 digits."""
    got = spark_df.collect()
    cols = spark_df.columns
    rel = con.sql(sql)
    assert list(rel.columns) == cols, (rel.columns, cols)
    want = rel.fetchall()
    exact_a = [tuple(_norm(x, 17) for x in r) for r in got]
    exact_b = [tuple(_norm(x, 17) for x in r) for r in want]
    assert len(exact_a) == len(exact_b), (len(exact_a), len(exact_b))
    # Sort on coarsely rounded values so that rows pair up, then compare closely.
    def key(r):
        return repr(tuple(_norm(x, digits) if isinstance(x, float) else x for x in r))

    for x, y in zip(sorted(exact_a, key=key), sorted(exact_b, key=key)):
        assert _close(x, y), (x, y)
