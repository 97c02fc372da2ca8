"""Shared fixtures: one local Spark session, DuckDB over the same extracts, comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from emporium.schemas import RAW_SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of extracts next to the scale-factor folders (sf0.01, odd, ...)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("emporium-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every extract of ``raw_dir`` as a view."""
    if raw_dir not in _DUCK:
        con = duckdb.connect()
        for name in RAW_SCHEMAS:
            path = os.path.join(raw_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[raw_dir] = con
    return _DUCK[raw_dir]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual, expected, ordered: bool, rel: float = 1e-9, label: str = "") -> None:
    """Compare two lists of row tuples, in order or as multisets, with a float tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), (
            f"{label}: row {i} differs:\n  spark  {x}\n  sql    {y}"
        )


def assert_matches_sql(df, sql: str, raw_dir: str, ordered: bool, rel: float = 1e-9, label: str = "") -> None:
    """Run ``df`` in Spark and ``sql`` in DuckDB and compare the rows and column names."""
    con = duck(raw_dir)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(actual, expected, ordered, rel, label)
