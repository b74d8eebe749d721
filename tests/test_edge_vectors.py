"""Hand-written edge cases: stamps, dedup survivors, lookups, explode, difference, appends.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile


from starloom.functions.stamps import date_id, minute_time, stamp_date, stamp_time, time_id
from starloom.operators.load import append_fact_rows, load_dimension
from starloom.operators.lookup import lookup_key
from starloom.operators.shape import dedup_composite, except_all_rows, except_rows, explode_array, explode_chain
from starloom.sources.warehouse import Warehouse, align_schema
from starloom.specs import DimensionSpec, FactSpec, copy


def test_stamp_cutting_and_minute_rule(spark):
    stamps = ["202304100830", "20230410083015", "20230410", "830", "", None]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = df.select(
        "s", stamp_date("s").alias("d"), stamp_time("s").alias("t"), minute_time("s").alias("m")
    ).collect()
    want = {
        "202304100830": ("20230410", "0830", "083000"),
        "20230410083015": ("20230410", "083015", "301500"),
        "20230410": ("20230410", "", "041000"),
        "830": ("830", "", "0"),
        "": ("", "", "0"),
        None: (None, None, "None00"),
    }
    for r in got:
        assert (r["d"], r["t"], r["m"]) == want[r["s"]]


def test_calendar_and_clock_ids(spark):
    days = {"19000101": 0, "19000301": 59, "20000229": 36583, "20361231": 50038, "20230410": 45024,
            "19000229": None, "20230230": None, "20370101": None, "2023041 ": None, "830": None}
    df = spark.createDataFrame([(k,) for k in days], "k string")
    assert {r["k"]: r["i"] for r in df.select("k", date_id("k").alias("i")).collect()} == days
    times = {"000000": 0, "235959": 86399, "083015": 30615, "083000": 30600, "240000": None,
             "0830": None, "None00": None, "0": None, "301500": None, "126000": None}
    df = spark.createDataFrame([(k,) for k in times], "k string")
    assert {r["k"]: r["i"] for r in df.select("k", time_id("k").alias("i")).collect()} == times


DEPT = DimensionSpec(
    name="dim_dept", source="orders", columns=("code", "name"), key=("name",), id_column="dept_id"
)


def _wh(label: str) -> Warehouse:
    return Warehouse(tempfile.mkdtemp(prefix=f"starloom-{label}-"))


def test_dimension_dedup_ids_and_second_batch(spark):
    wh = _wh("dims")
    first = spark.createDataFrame(
        [("K2", "Cardio"), ("K1", "Cardio"), ("K1", "Neuro"), ("K9", None), ("K1", "Cardio")], "code string, name string"
    )
    assert load_dimension(spark, first, DEPT, wh) == 3
    stored = {(r.code, r.name, r.dept_id) for r in wh.read(spark, "dim_dept").collect()}
    assert stored == {("K9", None, 0), ("K1", "Cardio", 1), ("K1", "Neuro", 2)}
    second = spark.createDataFrame([("K0", "Cardio"), ("K5", "Burns"), ("K9", None)], "code string, name string")
    assert load_dimension(spark, second, DEPT, wh) == 1
    stored = {(r.code, r.name, r.dept_id) for r in wh.read(spark, "dim_dept").collect()}
    assert ("K5", "Burns", 3) in stored and len(stored) == 4
    assert load_dimension(spark, second, DEPT, wh) == 0

    dim = wh.read(spark, "dim_dept")
    facts = spark.createDataFrame([("Cardio", "K1"), ("cardio", "K2"), (None, None)], "name string, code string")
    by_name = lookup_key(facts, "name", dim, "name", "dept_id", "id").collect()
    assert {(r["name"], r["id"]) for r in by_name} == {("Cardio", 1), ("cardio", None), (None, None)}
    fan = lookup_key(facts, "code", dim, "code", "dept_id", "id", unique=False, on_duplicate="fanout").collect()
    assert sorted((r["code"] or "", r["id"] if r["id"] is not None else -1) for r in fan) == [
        ("", -1), ("K1", 1), ("K1", 2), ("K2", -1)]
    low = lookup_key(facts, "code", dim, "code", "dept_id", "id", unique=False).collect()
    assert sorted((r["code"] or "", r["id"] if r["id"] is not None else -1) for r in low) == [
        ("", -1), ("K1", 1), ("K2", -1)]
    roles = spark.createDataFrame([("Cardio", "Neuro")], "ordering string, collecting string")
    roles = lookup_key(roles, "ordering", dim, "name", "dept_id", "ordering_id")
    roles = lookup_key(roles, "collecting", dim, "name", "dept_id", "collecting_id").first()
    assert (roles["ordering_id"], roles["collecting_id"]) == (1, 2)


def test_composite_key_explode_and_difference(spark):
    pairs = spark.createDataFrame([("F1", "North"), ("F1", "North"), ("F1", "Annex")], "c string, n string")
    assert dedup_composite(pairs, ["c", "n"]).count() == 2

    parents = spark.createDataFrame(
        [(1, [("a",), None]), (2, []), (3, None)], "id int, stays array<struct<x: string>>"
    )
    flat = explode_array(parents, "stays", "s").collect()
    assert sorted(r["id"] for r in flat) == [1, 1]
    siblings = spark.createDataFrame([(1, [1, 2], ["a", "b", "c"])], "id int, a array<int>, b array<string>")
    assert explode_chain(siblings, [("a", "x"), ("b", "y")]).count() == 6

    left = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([(1, None)], "k int, v string")
    assert [tuple(r) for r in except_rows(left, right).collect()] == [(2, "b")]
    assert sorted(tuple(r) for r in except_all_rows(left, right).collect()) == [(2, "b"), (2, "b")]


def test_identical_fact_rows_append_once_each(spark):
    wh = _wh("facts")
    spec = FactSpec(name="fact_x", source="x", columns=(copy("v"),), id_column="x_id")
    snapshot = spark.createDataFrame([("a",), ("a",), ("a",)], "v string")
    stored = spark.createDataFrame([("a", 0), ("a", 1)], "v string, x_id bigint")
    wh.append(stored, "fact_x")
    assert append_fact_rows(spark, snapshot, spec, wh) == 1
    assert append_fact_rows(spark, snapshot, spec, wh) == 0
    ids = sorted(r["x_id"] for r in wh.read(spark, "fact_x").collect())
    assert ids == [0, 1, 2]


def test_write_if_absent_and_align(spark):
    wh = _wh("sinks")
    rows = spark.createDataFrame([(i, f"r{i}") for i in range(5)], "i int, s string")
    assert wh.write_if_absent(rows, "t") is True
    assert wh.write_if_absent(rows, "t") is False
    assert wh.read(spark, "t").count() == 5
    wh.append(rows.limit(0), "empty")
    assert wh.write_if_absent(rows, "empty") is False
    assert wh.read(spark, "empty").count() == 0
    reordered = align_schema(wh.read(spark, "t"), ["s", "i"])
    assert reordered.columns == ["s", "i"]
    try:
        align_schema(wh.read(spark, "t"), ["s", "missing"])
        raise AssertionError("a missing column must be an error")
    except ValueError:
        pass
    assert wh.read(spark, "never_written") is None
    assert not os.path.exists(os.path.join(wh.location, "never_written"))


def test_hot_and_null_keys_keep_whole_results(spark):
    # Made-up orders: a third of the rows share one department name, with
    # conflicting codes; a tenth have no name at all.
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            rows.append((f"K{i % 7}", "Hot"))
        elif i % 10 == 1:
            rows.append((f"N{i % 5}", None))
        else:
            rows.append((f"C{i}", f"Dept {i % 50:02d}"))
    orders = spark.createDataFrame(rows, "code string, name string").repartition(6)
    wh = _wh("skew")
    n = load_dimension(spark, orders, DEPT, wh)
    dim = wh.read(spark, "dim_dept")
    names = {r["name"]: (r["code"], r["dept_id"]) for r in dim.collect()}
    expected = {name for _, name in rows}
    assert n == len(names) == len(expected) and set(names) == expected
    assert names[None][0] == "N1" and names["Hot"][0] == "K0"
    assert sorted(i for _, i in names.values()) == list(range(len(expected)))
    assert names[None][1] == 0
    resolved = lookup_key(orders, "name", dim, "name", "dept_id", "id")
    assert resolved.count() == 3000
    assert resolved.where("name IS NULL AND id IS NOT NULL").count() == 0
    assert resolved.where("name = 'Hot'").select("id").distinct().collect()[0]["id"] == names["Hot"][1]


def test_stamp_with_trailing_newline_is_invalid(spark):
    from pyspark.sql import functions as F

    from starloom.plans.corrections import valid_sync_stamp

    rows = spark.createDataFrame([("20230105101500",), ("20230105101500\n",)], "stamp string")
    assert [r[0] for r in rows.select(valid_sync_stamp(F.col("stamp"))).collect()] == [True, False]
