"""Single-operator jobs against reference SQL over the odd tables (nulls, repeats)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import corrections, jobs, operations
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "distinct_payer_names": (operations.distinct_payer_names, operations.DISTINCT_PAYER_NAMES_SQL),
    "doctor_survivors": (operations.doctor_survivors, operations.DOCTOR_SURVIVORS_SQL),
    "payer_code_name_pairs": (operations.payer_code_name_pairs, operations.PAYER_CODE_NAME_PAIRS_SQL),
    "ordered_never_billed": (operations.ordered_never_billed, operations.ORDERED_NEVER_BILLED_SQL),
    "collection_row_counts": (operations.collection_row_counts, operations.COLLECTION_ROW_COUNTS_SQL),
    "stay_rows": (operations.stay_rows, operations.STAY_ROWS_SQL),
    "explode_losses": (operations.explode_losses, operations.EXPLODE_LOSS_SQL),
    "stamp_parts": (operations.service_order_stamp_parts, operations.SERVICE_ORDER_STAMP_PARTS_SQL),
    "minute_times": (operations.invoice_minute_times, operations.INVOICE_MINUTE_TIMES_SQL),
    "row_ids": (operations.service_order_row_ids, operations.SERVICE_ORDER_ROW_IDS_SQL),
    "lab_test_documents": (operations.lab_test_documents, operations.LAB_TEST_DOCUMENTS_SQL),
    "facility_fanout": (operations.facility_fanout, operations.FACILITY_FANOUT_SQL),
    "stored_status": (operations.stored_status_dimension, operations.STORED_STATUS_DIMENSION_SQL),
    "appended_twice": (operations.unit_rows_appended_twice, operations.UNIT_ROWS_TWICE_SQL),
    "written_if_absent": (operations.unit_rows_written_if_absent, operations.UNIT_ROWS_ONCE_SQL),
    "database_append": (operations.unit_rows_appended_to_database, operations.UNIT_ROWS_TWICE_SQL),
    "current_lab_tests": (corrections.current_lab_tests, corrections.CURRENT_LAB_TESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_operation_matches_reference(spark, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("odd")), "odd", sql)


def test_row_ids_do_not_depend_on_partitioning(spark):
    first = operations.service_order_row_ids(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = operations.service_order_row_ids(spark, data_dir("sf0.01"))
        assert sorted(first.collect()) == sorted(second.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_corrections_merged_in_batches_equal_one_merge(spark):
    from pyspark.sql import functions as F

    from starloom.plans.jobs import fresh_warehouse
    from starloom.sources.documents import SourceCatalog

    labs = SourceCatalog(data_dir("odd")).read(spark, "lab_tests")
    wh = fresh_warehouse(spark, "merge_batches")
    years = [r[0] for r in labs.select(F.substring("synced_at", 1, 4).alias("y")).distinct().collect()]
    for year in sorted(years, key=lambda y: (y is None, y or ""), reverse=True):
        batch = labs.where(F.substring("synced_at", 1, 4).eqNullSafe(F.lit(year)))
        corrections.merge_lab_tests(spark, wh, batch)
    corrections.merge_lab_tests(spark, wh, labs)
    merged = wh.read(spark, corrections.LAB_TEST_TABLE).select(*labs.columns)
    assert_same_rows(merged, "odd", corrections.CURRENT_LAB_TESTS_SQL)


def test_small_batch_rewrites_only_its_bucket(spark):
    from pyspark.sql import functions as F

    from starloom.operators.merge import BUCKET
    from starloom.plans.jobs import fresh_warehouse
    from starloom.sources.documents import SourceCatalog

    labs = SourceCatalog(data_dir("odd")).read(spark, "lab_tests")
    wh = fresh_warehouse(spark, "merge_bucket")
    corrections.merge_lab_tests(spark, wh, labs)
    root = wh.table_path(corrections.LAB_TEST_TABLE).removeprefix("file:")

    def files():
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith(BUCKET)}

    before = files()
    one = labs.where(F.col("doc_id").isNotNull()).orderBy("doc_id").limit(1)
    corrections.merge_lab_tests(spark, wh, one)
    after = files()
    changed = [d for d in before if before[d] != after[d]]
    assert len(changed) == 1
    merged = wh.read(spark, corrections.LAB_TEST_TABLE).select(*labs.columns)
    assert_same_rows(merged, "odd", corrections.CURRENT_LAB_TESTS_SQL)


def test_merge_keeps_the_number_of_buckets(spark):
    from starloom.operators.merge import BUCKET, merge_into

    wh = jobs.fresh_warehouse(spark, "bucket_count")
    rows = spark.range(100).select("id", F.lit(1).alias("version"))
    merge_into(spark, wh, "t", rows, ["id"], [F.col("version")], buckets=6)
    with pytest.raises(ValueError, match="6 buckets"):
        merge_into(spark, wh, "t", rows, ["id"], [F.col("version")], buckets=4)
    merge_into(spark, wh, "t", rows.withColumn("version", F.lit(2)), ["id"], [F.col("version")])
    stored = wh.read(spark, "t")
    assert f"{BUCKET}6" in stored.columns
    assert sorted(map(tuple, stored.select("id", "version").collect())) == [(i, 2) for i in range(100)]


def test_explodes_read_only_the_fields_they_use(spark):
    plans = [f(spark, data_dir("odd"))._jdf.queryExecution().toString() for f in (operations.stay_rows, operations.explode_losses)]
    assert all("ReadSchema" in p and "exit_diagnosis" not in p for p in plans)
