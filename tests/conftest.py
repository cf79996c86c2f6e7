"""Shared fixtures: one local Spark session, the test tables folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
from pathlib import Path

import pytest

from countstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4, app="countstar-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


def duckdb_rows(tables_dir: str, sql: str):
    """Run SQL in DuckDB with every Parquet table of ``tables_dir`` as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, tables_dir: str, sql: str):
    """The DataFrame holds exactly the rows the SQL returns (order ignored, floats rounded)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want)
    assert got == want
