"""Questions answered over the star: billing per service and year, stays per
department and month, and approximate distinct counts and quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.stamps import date_id, stamp_date, stamp_time, time_id
from starloom.operators.keys import SINGLE_TASK_ROWS, number_in_one_task, number_rows
from starloom.operators.load import dimension_members
from starloom.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup_key
from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.plans.loads import load_dimensions, load_facts
from starloom.plans.calendar import load_calendar
from starloom.plans.reference_sql import (
    CALENDAR_SQL,
    sql_date_id,
    sql_time_id,
    DEPARTMENT_DIMENSION_SQL,
    INVOICE_LINE_FACT_ROWS_SQL,
    PAYER_DIMENSION_SQL,
    SERVICE_DIMENSION_SQL,
    TREATMENT_STAY_FACT_ROWS_SQL,
)
from starloom.sources.documents import SourceCatalog

# Relative standard error of the distinct-count sketch: 1%, so the 5% bound a
# report promises is five standard errors away.
DISTINCT_SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000

# Reference statement (DuckDB) for the billing totals.
BILLING_BY_SERVICE_YEAR_SQL = f"""
SELECT d.service_id, substring(l.ordered_at, 1, 4) AS order_year, count(*) AS n_lines,
       CAST(sum(CAST(round(l.amount * 100) AS BIGINT)) AS BIGINT) AS amount_cents
FROM invoice_lines l
LEFT JOIN ({SERVICE_DIMENSION_SQL}) d ON d.service_name = l.service_name
GROUP BY 1, 2
"""

# Reference statement (DuckDB) for stays and patients per department and month.
STAYS_PER_DEPARTMENT_MONTH_SQL = f"""
SELECT f.department_id, d.department_name, substring(f.entry_date, 1, 6) AS entry_month,
       count(*) AS stays, count(DISTINCT f.patient_id) AS patients
FROM ({TREATMENT_STAY_FACT_ROWS_SQL}) f
LEFT JOIN ({DEPARTMENT_DIMENSION_SQL}) d ON d.department_id = f.department_id
GROUP BY 1, 2, 3
"""


def billing_by_service_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much was billed per service per year, in cents.

    Invoice lines resolve to the service dimension built from performed services
    (exact service name); the year is the first four characters of the order
    stamp. Amounts are summed as rounded cents (halves away from zero) so the
    totals are exact integers.
    """
    sources = SourceCatalog(source_dir)
    members = dimension_members(sources.read(spark, "services", hospital.SERVICE.source_paths()), hospital.SERVICE)
    n = members.count()
    if n <= SINGLE_TASK_ROWS:
        services = number_in_one_task(members, "service_id", ["service_name"])
    else:
        services = number_rows(members, "service_id", order_by=["service_name"]).rows
    lines = sources.read(spark, "invoice_lines", ["service_name", "ordered_at", "amount"])
    resolved = lookup_key(
        lines, "service_name", services, "service_name", "service_id", "service_id",
        broadcast=n <= DEFAULT_BROADCAST_ROWS,
    )
    return resolved.groupBy("service_id", F.substring("ordered_at", 1, 4).alias("order_year")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.round(F.col("amount") * 100).cast("bigint")).alias("amount_cents"),
    )


def stays_per_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department stays and distinct patients per department and month of entry.

    Loads the star (the dimensions the stay fact uses, then the fact) and
    aggregates the stored fact joined to the department dimension.
    """
    wh = fresh_warehouse(spark, "stays_per_department_month")
    sources = SourceCatalog(source_dir)
    spec = hospital.TREATMENT_STAY
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups}))
    load_facts(spark, sources, wh, [spec.name])
    return department_month_counts(stored(spark, wh, spec.name), stored(spark, wh, "dim_department"))


def department_month_counts(stays: DataFrame, departments: DataFrame) -> DataFrame:
    """Stays and distinct non-null patients per (department_id, entry month)."""
    counts = stays.groupBy("department_id", F.substring("entry_date", 1, 6).alias("entry_month")).agg(
        F.count(F.lit(1)).alias("stays"), F.countDistinct("patient_id").alias("patients")
    )
    names = departments.select("department_id", "department_name")
    return counts.join(names, "department_id", "left").select(
        "department_id", "department_name", "entry_month", "stays", "patients"
    )


def approx_distinct_patients_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and estimated distinct patients per facility name, with a sketch.

    A HyperLogLog++ sketch merges partially per task, so no task holds a
    group's distinct values, and a hot facility costs no more than a cold one.
    """
    orders = SourceCatalog(source_dir).read(spark, "service_orders")
    return orders.groupBy("facility_name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("patient_code", DISTINCT_SKETCH_RSD).cast("double").alias("patients_estimate"),
    )


def approx_service_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of service price per service type, with a sketch."""
    orders = SourceCatalog(source_dir).read(spark, "service_orders")
    q = F.percentile_approx("service_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return orders.groupBy("service_type_name").agg(
        F.count("service_price").alias("n_priced"), q.alias("_q")
    ).select(
        "service_type_name", "n_priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Reference statement (DuckDB) for billed lines and amounts per payer and month.
BILLING_BY_PAYER_MONTH_SQL = f"""
SELECT f.payer_id, p.payer_name, c.year AS order_year, c.month AS order_month, count(*) AS n_lines,
       CAST(sum(CAST(round(f.line_total * 100) AS BIGINT)) AS BIGINT) AS line_total_cents
FROM ({INVOICE_LINE_FACT_ROWS_SQL}) f
LEFT JOIN ({PAYER_DIMENSION_SQL}) p ON p.payer_id = f.payer_id
LEFT JOIN ({CALENDAR_SQL}) c ON c.date_id = f.order_date_id
GROUP BY 1, 2, 3, 4
"""


def billing_by_payer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed lines and line totals (in cents) per payer and calendar month of the order.

    Loads the calendar, the invoice line star and its fact, then reads the stored
    fact with its payer and calendar members. The calendar has a fixed size
    (one row per day of 1900-2036), so it is broadcast; the payer dimension is
    left to the planner's size check.
    """
    wh = fresh_warehouse(spark, "billing_by_payer_month")
    sources = SourceCatalog(source_dir)
    spec = hospital.INVOICE_LINE
    load_calendar(spark, wh)
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups}))
    load_facts(spark, sources, wh, [spec.name])
    lines = stored(spark, wh, spec.name).select("payer_id", "order_date_id", "line_total")
    payers = stored(spark, wh, "dim_payer").select("payer_id", "payer_name")
    days = stored(spark, wh, "dim_date").select(
        F.col("date_id").alias("order_date_id"), F.col("year").alias("order_year"), F.col("month").alias("order_month")
    )
    dated = lines.join(F.broadcast(days), "order_date_id", "left")
    totals = dated.groupBy("payer_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.round(F.col("line_total") * 100).cast("bigint")).alias("line_total_cents"),
    )
    return totals.join(payers, "payer_id", "left").select(
        "payer_id", "payer_name", "order_year", "order_month", "n_lines", "line_total_cents"
    )


def _stamp_seconds(stamp: str):
    """Seconds since 1900-01-01 00:00:00 of a 14-digit stamp, by the calendar and clock rules."""
    return date_id(stamp_date(stamp)) * 86400 + time_id(stamp_time(stamp))


def service_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from order to result per service type.

    A service order is timed when both its order and result stamps resolve to a
    calendar day and a time of day; elapsed time is measured on those ids, so it
    does not depend on any time zone. Per service type: orders, timed orders,
    average and longest minutes, and results stamped before their order.
    """
    orders = SourceCatalog(source_dir).read(spark, "service_orders", ["service_type_name", "ordered_at", "resulted_at"])
    elapsed = _stamp_seconds("resulted_at") - _stamp_seconds("ordered_at")
    timed = orders.select("service_type_name", elapsed.alias("seconds"))
    return timed.groupBy("service_type_name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("seconds").alias("n_timed"),
        (F.avg("seconds") / 60).alias("avg_minutes"),
        (F.max("seconds") / 60).alias("max_minutes"),
        F.count(F.when(F.col("seconds") < 0, 1)).alias("n_result_before_order"),
    )


def _sql_stamp_seconds(stamp: str) -> str:
    return (f"({sql_date_id(f'substring({stamp}, 1, 8)')} * 86400 + "
            f"{sql_time_id(f'substring({stamp}, 9, 6)')})")


# Reference statement (DuckDB) for turnaround per service type.
SERVICE_TURNAROUND_SQL = f"""
SELECT service_type_name, count(*) AS n_orders, count(seconds) AS n_timed,
       avg(seconds) / 60 AS avg_minutes, max(seconds) / 60 AS max_minutes,
       count(*) FILTER (WHERE seconds < 0) AS n_result_before_order
FROM (SELECT service_type_name, {_sql_stamp_seconds('resulted_at')} - {_sql_stamp_seconds('ordered_at')} AS seconds
      FROM service_orders)
GROUP BY 1
"""
