"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from mailsieve.session import build_session

TABLE_NAMES = ["mail_store", "inbound_mail", "mailbox_log", "mailbox_requests", "spam_corpus",
               "classify_requests", "prediction_log", "prediction_archive", "model_configs", "model_registry", "model_terms"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mailsieve-tests-")
    session = build_session("local[4]", "mailsieve-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{data_dir()}/odd"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, root: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\nspark: {a}\nsql:   {b}"
