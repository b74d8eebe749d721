"""Warehouse runs: first load, rerun, group loads, fact loads, and load invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans import hospital, jobs
from starloom.plans import reference_sql as ref
from starloom.plans.loads import ALL_TABLES, load_warehouse
from starloom.sources.documents import SourceCatalog
from tests.conftest import data_dir, duck


def expected_counts(dataset: str) -> dict[str, int]:
    con = duck(dataset)
    out = {"dim_date": 50039, "dim_time": 86400}
    for name, spec in hospital.DIMENSIONS.items():
        out[name] = con.execute(f"SELECT count(*) FROM ({ref.dimension_sql(spec)})").fetchone()[0]
    for name, spec in hospital.FACTS.items():
        out[name] = con.execute(f"SELECT count(*) FROM ({ref.fact_sql(spec)})").fetchone()[0]
    return out


def test_load_then_rerun_appends_nothing(spark):
    sources = SourceCatalog(data_dir("sf0.001"))
    wh = jobs.fresh_warehouse(spark, "test_load")
    first = {r.table_name: r.rows_appended for r in load_warehouse(spark, sources, wh).collect()}
    assert list(first) == list(ALL_TABLES)
    assert first == expected_counts("sf0.001")
    snapshot = {t: sorted(map(tuple, wh.read(spark, t).collect()), key=str) for t in hospital.DIMENSIONS}
    second = {r.table_name: r.rows_appended for r in load_warehouse(spark, sources, wh).collect()}
    assert set(second.values()) == {0}
    for t, rows in snapshot.items():
        assert sorted(map(tuple, wh.read(spark, t).collect()), key=str) == rows
    for name, spec in hospital.FACTS.items():
        ids = wh.read(spark, name).agg(F.count("*"), F.countDistinct(spec.id_column), F.max(spec.id_column)).first()
        assert ids[0] == ids[1] == ids[2] + 1


def test_dimension_ids_do_not_depend_on_partitioning(spark):
    first = jobs.patient_dimension(spark, data_dir("sf0.01")).collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = jobs.patient_dimension(spark, data_dir("sf0.01")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(first, key=str) == sorted(again, key=str)


def test_group_loads_write_only_their_dimensions(spark):
    counts = expected_counts("sf0.001")
    for group, names in hospital.DIMENSION_GROUPS.items():
        job = getattr(jobs, f"dimension_group_{group}")
        got = {r.table_name: r.rows_appended for r in job(spark, data_dir("sf0.001")).collect()}
        assert got == {n: counts[n] for n in names}


def test_fact_tables_load(spark):
    counts = expected_counts("sf0.001")
    got = {r.table_name: r.rows_appended for r in jobs.fact_tables(spark, data_dir("sf0.001")).collect()}
    assert got == {n: counts[n] for n in hospital.FACT_LOAD_ORDER}
