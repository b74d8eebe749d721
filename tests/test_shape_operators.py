"""Projection, rename, derive and drop operators, and calendar and clock key parts.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.functions.stamps import calendar_parts, clock_hour, format_date_key, format_time_key
from starloom.operators.shape import (
    derive_columns,
    drop_columns,
    project_columns,
    project_nested,
    rename_columns,
    row_count,
)


@pytest.fixture
def records(spark):
    return spark.createDataFrame(
        [("d1", "K1", ("Cardio", "R1")), ("d2", None, None)],
        "doc_id string, code string, stay struct<department_name: string, room_name: string>",
    )


def test_projection_keeps_order_and_rejects_missing(records):
    assert project_columns(records, ["code", "doc_id"]).columns == ["code", "doc_id"]
    with pytest.raises(AnalysisException):
        project_columns(records, ["doc_id", "nope"]).columns


def test_nested_projection_lifts_leaves(records):
    out = project_nested(records, ["stay.room_name", "doc_id"])
    assert out.columns == ["room_name", "doc_id"]
    assert set(map(tuple, out.collect())) == {(None, "d2"), ("R1", "d1")}
    named = project_nested(records, {"room": "stay.room_name"})
    assert named.columns == ["room"]


def test_rename_in_order_ignores_unknown(records):
    out = rename_columns(records, {"code": "department_code", "absent": "x"})
    assert out.columns == ["doc_id", "department_code", "stay"]


def test_derive_and_drop(records):
    out = derive_columns(records, {"code_length": F.length("code"), "doc_id": F.upper("doc_id")})
    assert sorted(r["doc_id"] for r in out.collect()) == ["D1", "D2"]
    assert drop_columns(out, ["stay", "code_length"]).columns == ["doc_id", "code"]
    assert row_count(records).first()["row_count"] == 2


def test_calendar_and_clock_key_parts(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), 8, 5, 9)], "d date, h int, m int, s int")
    row = df.select(
        format_date_key("d").alias("k"), format_time_key(F.col("h"), F.col("m"), F.col("s")).alias("t")
    ).first()
    assert (row["k"], row["t"]) == ("20000229", "080509")
    day, month, year = calendar_parts(F.lit("20000229"))
    parts = spark.range(1).select(day, month, year, clock_hour(F.lit("080509"))).first()
    assert tuple(parts) == ("29", "02", "2000", "08")
