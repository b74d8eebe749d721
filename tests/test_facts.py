"""Facts equal their reference SQL row for row (row id aside); ids are dense and distinct."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import hospital, jobs
from starloom.plans import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir

JOBS = {
    "fact_service_order": (jobs.service_order_fact, ref.SERVICE_ORDER_FACT_ROWS_SQL),
    "fact_invoice_line": (jobs.invoice_line_fact, ref.INVOICE_LINE_FACT_ROWS_SQL),
    "fact_lab_test": (jobs.lab_test_fact, ref.LAB_TEST_FACT_ROWS_SQL),
    "fact_treatment_stay": (jobs.treatment_stay_fact, ref.TREATMENT_STAY_FACT_ROWS_SQL),
}


def assert_dense_ids(df, id_col):
    n, lo, hi, distinct = df.agg(
        F.count("*"), F.min(id_col), F.max(id_col), F.countDistinct(id_col)
    ).first()
    assert n == distinct
    assert n == 0 or (lo == 0 and hi == n - 1)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_fact_matches_reference(spark, name, dataset):
    job, sql = JOBS[name]
    spec = hospital.FACTS[name]
    df = job(spark, data_dir(dataset))
    assert tuple(df.columns) == spec.output_columns
    assert_same_rows(df, dataset, sql, [c.name for c in spec.columns])
    assert_dense_ids(df, spec.id_column)


def test_every_match_policy_repeats_orders_per_member(spark):
    spec = hospital.SERVICE_ORDER
    df = jobs.service_order_fact_every_match(spark, data_dir("odd"))
    assert_same_rows(df, "odd", ref.SERVICE_ORDER_EVERY_MATCH_ROWS_SQL, [c.name for c in spec.columns])
    assert_dense_ids(df, spec.id_column)


@pytest.mark.parametrize("name", ["fact_lab_test", "fact_treatment_stay"])
def test_scan_numbering_over_many_splits(spark, name):
    import os
    import tempfile

    from starloom.plans.jobs import fresh_warehouse
    from starloom.plans.loads import load_dimensions, load_facts
    from starloom.sources.documents import SourceCatalog

    spec = hospital.FACTS[name]
    root = tempfile.mkdtemp(prefix="starloom-splits-")
    original = SourceCatalog(data_dir("odd"))
    for collection in {spec.source}:
        original.read(spark, collection).repartition(7).write.parquet(os.path.join(root, collection))
    split = SourceCatalog(root, suffix="")
    wh = fresh_warehouse(spark, "splits")
    load_dimensions(spark, original, wh, sorted({c.dimension for c in spec.lookups}))
    assert split.read(spark, spec.source).rdd.getNumPartitions() >= 7
    load_facts(spark, split, wh, [spec.name])
    df = wh.read(spark, spec.name)
    assert_same_rows(df, "odd", JOBS[name][1], [c.name for c in spec.columns])
    assert_dense_ids(df, spec.id_column)


@pytest.mark.parametrize("before, after", [(4, 64), (64, 4)])
def test_ids_survive_a_change_of_cores(spark, tmp_path, before, after):
    from starloom.operators.keys import number_rows

    setting = "spark.sql.leafNodeDefaultParallelism"
    spark.range(4000).repartition(40).write.parquet(str(tmp_path / "rows"))
    try:
        spark.conf.set(setting, before)
        numbered = number_rows(spark.read.parquet(str(tmp_path / "rows")), "row_id")
        spark.conf.set(setting, after)
        rows = numbered.rows.collect()
    finally:
        spark.conf.unset(setting)
    assert numbered.count == 4000
    assert sorted(r.row_id for r in rows) == list(range(4000))
    assert sorted(r.id for r in rows) == list(range(4000))
