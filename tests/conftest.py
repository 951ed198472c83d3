"""Shared fixtures: one local Spark session, the test-data folder, and result comparison.

Test data lives under the folder named by TEST_DATA_DIR (holding sf0.001, sf0.01, sf0.1
and odd); there is deliberately no default location.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from courtsync.session import build_session
from courtsync.sources.tables import SCHEMAS, table_path


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # The test session is its own little cluster: a fresh shared folder per run, so
    # tables written by one run never feed the next.
    scratch = tempfile.mkdtemp(prefix="courtsync-tests-")
    session = build_session("local[4]", "courtsync-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str):
    """A DuckDB connection with every stored table of ``root`` registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(e, tuple) and len(e) == 2 for e in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql, ordered=False):
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    if ordered:
        exp_res = con.execute(sql).fetchall()
        assert got == [tuple(_norm(x) for x in r) for r in exp_res]
    got = sorted(got, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for a, b in zip(got, expected):
        assert a == b, f"{a} != {b}"
