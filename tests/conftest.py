"""Shared fixtures: a local Spark session and a DuckDB runner for SQL checks.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="casebook-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("casebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_rows(sql: str, folder: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple(
        (True, "", 0) if v is None else (False, str(type(v)), round(v, 6) if isinstance(v, float) else v)
        for v in row
    )


def _same(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def assert_same_rows(df: DataFrame, expected: tuple[list[str], list[tuple]],
                     order_by: list[str] | None = None):
    """Compare ``df`` with DuckDB output: same columns, same rows as a bag.

    Doubles compare with a relative tolerance of 1e-9.  With ``order_by`` the sequence of those
    columns must match too (rows tying on them may come in any order).
    """
    columns, rows = expected
    assert df.columns == columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rows]
    if order_by:
        idx = [columns.index(c) for c in order_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (g, w)
