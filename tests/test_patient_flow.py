"""Patient versions, census and readmissions against reference SQL and small made-up histories."""

from __future__ import annotations

import pytest

from starloom.operators.history import versions
from starloom.plans import patient_flow as flow
from tests.conftest import assert_same_rows, data_dir, rows_of


@pytest.mark.parametrize("job, sql", [
    (flow.patient_history, flow.PATIENT_HISTORY_SQL),
    (flow.daily_department_census, flow.DAILY_CENSUS_SQL),
    (flow.readmissions, flow.READMISSIONS_SQL),
])
@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_equal_to_reference(spark, job, sql, dataset):
    assert_same_rows(job(spark, data_dir(dataset)), dataset, sql)


def test_value_that_returns_makes_a_new_version(spark):
    rows = [("a", "20220105000000", "x", 1), ("a", "20220301000000", None, 1), ("a", "20220302000000", "y", None), ("a", "20230101000000", "x", 1),
            ("a", None, None, None), ("a", "20230101000000", "z", 1), (None, "20220101000000", "q", 2), (None, "20220101000000", "q", 2)]
    got = rows_of(versions(spark.createDataFrame(rows, "code string, at string, name string, year int"), "code", "at", ["name", "year"]))
    assert got == sorted([
        ("a", 1, None, None, None, "20220105000000"), ("a", 2, "x", 1, "20220105000000", "20220302000000"),
        ("a", 3, "y", 1, "20220302000000", "20230101000000"), ("a", 4, "x", 1, "20230101000000", None), (None, 1, "q", 2, "20220101000000", None),
    ], key=lambda r: [(x is None, "" if x is None else str(x)) for x in r])


def test_census_of_overlapping_and_endless_stays(spark):
    stays = [(1, 7, "20220101", "20220103"), (1, 7, "20220102", "20220105"), (1, 8, "20220103", "20211231"), (1, None, "20220103", None),
             (None, 7, "20220110", "20220110"), (1, 7, "bad", "20220103"), (1, 7, "19000101", "20361231")]
    df = spark.createDataFrame(stays, "department_id long, patient_id long, entry_date string, exit_date string")
    found = flow.census(df, spark.createDataFrame([(1, "one")], "department_id long, department_name string"))
    day = 44560  # 2022-01-01
    got = {(r.department_id, r.date_id - day): r[3:] for r in found.where(f"date_id between {day - 1} and {day + 10}").collect()}
    assert got == {(1, -1): (1, 0, 1), (1, 0): (2, 1, 1), (1, 1): (3, 1, 1), (1, 2): (5, 2, 2), (1, 3): (2, 0, 1), (1, 4): (2, 0, 1),
                   **{(1, d): (1, 0, 1) for d in range(5, 11)}, (None, 9): (1, 1, 1)}
    assert found.where("department_id = 1").count() == 50_039
