"""Shared fixtures: a local Spark session, table folders, DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from rivulet.session import recommended_conf

PLANS_DIR = Path(__file__).resolve().parents[1] / "rivulet" / "plans"
TABLES = ("messages", "file_lines", "socket_lines", "blocked_words", "events", "documents")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    conf = recommended_conf(shuffle_partitions=8)
    builder = SparkSession.builder.master("local[*]").appName("rivulet-tests")
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rivulet-ckpt-"))
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(data_root() / "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_file(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", round((value - dt.datetime(1970, 1, 1)).total_seconds() * 1e6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 6))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def normalized_rows(rows, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns=None) -> list:
    columns = columns or df.columns
    return normalized_rows([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns) -> list:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = [dict(zip(names, r)) for r in rel.fetchall()]
    return normalized_rows(rows, columns)


def assert_same_rows(got: list, want: list) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diffs = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first: {diffs}")
