"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starloom.plans.hospital import COLLECTION_NAMES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="starloom-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.starloom.warehouse.root", os.path.join(scratch, "warehouses"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(dataset: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every collection of ``dataset`` as a view."""
    if dataset not in _DUCK:
        con = duckdb.connect()
        for t in COLLECTION_NAMES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(dataset)}/{t}.parquet')")
        _DUCK[dataset] = con
    return _DUCK[dataset]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted([tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()], key=_key)


def sql_rows(dataset: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(dataset)
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted([tuple(_norm(x) for x in r) for r in rel], key=_key)


def assert_same_rows(df, dataset: str, sql: str, columns=None):
    columns = list(columns or df.columns)
    got = rows_of(df, columns)
    want = sql_rows(dataset, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
