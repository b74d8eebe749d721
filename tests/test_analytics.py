"""Analytic queries over the star against reference SQL and exact counts."""

from __future__ import annotations

import pytest

from starloom.plans import analytics
from tests.conftest import assert_same_rows, data_dir, duck, rows_of


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_billing_by_service_year(spark, dataset):
    df = analytics.billing_by_service_year(spark, data_dir(dataset))
    assert df.columns == ["service_id", "order_year", "n_lines", "amount_cents"]
    assert_same_rows(df, dataset, analytics.BILLING_BY_SERVICE_YEAR_SQL)


def test_stays_per_department_month(spark):
    df = analytics.stays_per_department_month(spark, data_dir("odd"))
    assert_same_rows(df, "odd", analytics.STAYS_PER_DEPARTMENT_MONTH_SQL)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_distinct_patients_within_five_percent(spark, dataset):
    got = {r[0]: (r[1], r[2]) for r in rows_of(analytics.approx_distinct_patients_by_facility(spark, data_dir(dataset)))}
    exact = duck(dataset).execute(
        "SELECT facility_name, count(*), count(DISTINCT patient_code) FROM service_orders GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for name, n, d in exact:
        n_orders, est = got[name]
        assert n_orders == n
        assert abs(est - d) <= 0.05 * d


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_quantiles_within_rank_error(spark, dataset):
    df = analytics.approx_service_price_quantiles(spark, data_dir(dataset))
    got = {r[0]: r[1:] for r in rows_of(df)}
    con = duck(dataset)
    groups = con.execute(
        "SELECT service_type_name, list(service_price ORDER BY service_price) FILTER (WHERE service_price IS NOT NULL) "
        "FROM service_orders GROUP BY 1"
    ).fetchall()
    assert len(got) == len(groups)
    for name, prices in groups:
        prices = prices or []
        n, p50, p90 = got[name]
        assert n == len(prices)
        if n == 0:
            assert p50 is None and p90 is None
            continue
        for q, v in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for p in prices if p < v)
            hi = sum(1 for p in prices if p <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_billing_by_payer_month(spark):
    df = analytics.billing_by_payer_month(spark, data_dir("odd"))
    assert_same_rows(df, "odd", analytics.BILLING_BY_PAYER_MONTH_SQL)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_service_turnaround(spark, dataset):
    df = analytics.service_turnaround(spark, data_dir(dataset))
    assert_same_rows(df, dataset, analytics.SERVICE_TURNAROUND_SQL)
