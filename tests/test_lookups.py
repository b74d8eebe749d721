"""One lookup kind per job, against reference SQL."""

from __future__ import annotations

import pytest

from starloom.plans import lookups
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "key": (lookups.service_ids_of_orders, lookups.SERVICE_IDS_OF_ORDERS_SQL),
    "roles": (lookups.department_roles_of_invoice_lines, lookups.DEPARTMENT_ROLES_SQL),
    "replace": (lookups.invoice_lines_with_service_ids, lookups.INVOICE_LINES_WITH_SERVICE_IDS_SQL),
    "attributes": (lookups.lab_tests_with_rooms, lookups.LAB_TESTS_WITH_ROOMS_SQL),
    "date": (lookups.sync_dates_of_orders, lookups.SYNC_DATES_OF_ORDERS_SQL),
    "time": (lookups.sync_times_of_lab_tests, lookups.SYNC_TIMES_OF_LAB_TESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_lookup_matches_reference(spark, name):
    job, sql = CASES[name]
    df = job(spark, data_dir("odd"))
    assert_same_rows(df, "odd", sql)
