"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from eventflow.session import build_session
from eventflow.sources.tables import TOPIC_TABLES, table_path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="eventflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the topic tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for name in TOPIC_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples, whole floats as ints, for order-free comparison."""
    def norm(v):
        return int(v) if isinstance(v, float) and v == int(v) else v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same_as_sql(df, con, sql: str) -> None:
    """``df`` holds exactly the rows of ``sql``, as a multiset, by column name."""
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert sorted(df.columns) == sorted(names)
    got = [tuple(r[c] for c in names) for r in df.collect()]
    assert canonical(got) == canonical(expected)
