"""Reports against reference SQL."""

from __future__ import annotations

import pytest

from starloom.plans import reports
from tests.conftest import assert_same_rows, data_dir

CHEAP = {
    "fanout": (reports.fanout, reports.FANOUT_SQL),
    "stamp_quality": (reports.stamp_quality, reports.STAMP_QUALITY_SQL),
    "dimension_conflicts": (reports.dimension_conflicts, reports.DIMENSION_CONFLICTS_SQL),
    "duplicate_documents": (reports.duplicate_documents, reports.DUPLICATE_DOCUMENTS_SQL),
    "late_sync": (reports.late_sync, reports.LATE_SYNC_SQL),
    "orders_without_treatment": (reports.orders_without_treatment, reports.ORDERS_WITHOUT_TREATMENT_SQL),
    "patient_attribute_drift": (reports.patient_attribute_drift, reports.PATIENT_ATTRIBUTE_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CHEAP))
def test_report_matches_reference(spark, name):
    job, sql = CHEAP[name]
    assert_same_rows(job(spark, data_dir("odd")), "odd", sql)


def test_referential_integrity_after_full_load(spark):
    df = reports.referential_integrity_audit(spark, data_dir("sf0.001"))
    assert df.count() == 49
    assert df.where("dangling != 0").count() == 0
    assert_same_rows(df, "sf0.001", reports.DANGLING_IDS_SQL)


def test_lookup_misses(spark):
    assert_same_rows(reports.lookup_miss_report(spark, data_dir("odd")), "odd", reports.LOOKUP_MISSES_SQL)
