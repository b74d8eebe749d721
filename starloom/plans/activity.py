"""What facilities do each month, across all facts, and which orders repeat an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.stamps import CALENDAR_FIRST_DAY, date_id, stamp_date
from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.plans.loads import load_dimensions, load_facts
from starloom.plans.reference_sql import (
    FACILITY_DIMENSION_SQL, INVOICE_LINE_FACT_ROWS_SQL, LAB_TEST_FACT_ROWS_SQL, SERVICE_ORDER_FACT_ROWS_SQL, TREATMENT_STAY_FACT_ROWS_SQL, sql_date_id,
)
from starloom.sources.documents import SourceCatalog

REPEAT_DAYS = 7
MEASURES = ("orders", "ordered_cents", "invoice_lines", "billed_cents", "lab_tests", "stays", "deaths")


def _sql_month(day: str) -> str:
    return f"CASE WHEN {sql_date_id(day)} IS NOT NULL THEN substring({day}, 1, 6) END"


def _sql_month_of_id(day: str) -> str:
    return f"strftime(DATE '1900-01-01' + CAST({day} AS INTEGER), '%Y%m')"


def _sql_cents(amount: str) -> str:
    return f"CAST(round(coalesce({amount}, 0) * 100) AS BIGINT)"


# Reference statement (DuckDB) for the scorecard: all facts' rows side by side, then one aggregation.
SCORECARD_SQL = f"""
WITH facilities AS ({FACILITY_DIMENSION_SQL}),
names AS (
  SELECT f.facility_id, coalesce(f.facility_name, (SELECT min(o.facility_name) FROM facilities o WHERE o.facility_code = f.facility_code)) AS facility_name
  FROM facilities f
), rows AS (
  SELECT facility_id, {_sql_month('order_date')} AS month, 1 AS orders, {_sql_cents('line_total')} AS ordered_cents,
         0 AS invoice_lines, 0 AS billed_cents, 0 AS lab_tests, 0 AS stays, 0 AS deaths FROM ({SERVICE_ORDER_FACT_ROWS_SQL}) a
  UNION ALL SELECT facility_id, {_sql_month_of_id('order_date_id')}, 0, 0, 1, {_sql_cents('amount')}, 0, 0, 0 FROM ({INVOICE_LINE_FACT_ROWS_SQL}) b
  UNION ALL SELECT facility_id, {_sql_month_of_id('order_date_id')}, 0, 0, 0, 0, 1, 0, 0 FROM ({LAB_TEST_FACT_ROWS_SQL}) c
  UNION ALL SELECT facility_id, {_sql_month('entry_date')}, 0, 0, 0, 0, 0, 1, CASE WHEN died = 1 THEN 1 ELSE 0 END FROM ({TREATMENT_STAY_FACT_ROWS_SQL}) d
)
SELECT facility_name, month, {', '.join(f'CAST(sum({m}) AS BIGINT) AS {m}' for m in MEASURES)}
FROM rows LEFT JOIN names USING (facility_id) GROUP BY facility_name, month
"""

# Reference statement (DuckDB) for repeated orders: every order beside the one before it.
REPEATED_ORDERS_SQL = f"""
WITH considered AS (
  SELECT doc_id, patient_code, service_name, line_total, {sql_date_id('substring(ordered_at, 1, 8)')} AS day
  FROM service_orders WHERE patient_code IS NOT NULL AND service_name IS NOT NULL
), sequenced AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY patient_code, service_name ORDER BY day, doc_id) <= {REPEAT_DAYS}, false) AS again
  FROM considered WHERE day IS NOT NULL
)
SELECT service_name, count(*) AS orders, count(*) FILTER (again) AS repeats, count(DISTINCT patient_code) FILTER (again) AS patients,
       CAST(coalesce(sum({_sql_cents('line_total')}) FILTER (again), 0) AS BIGINT) AS repeat_cents
FROM sequenced GROUP BY service_name
"""


def _cents(amount: str) -> Column:
    return F.round(F.coalesce(F.col(amount), F.lit(0.0)) * 100).cast("long")


def facility_month_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, bills, lab tests and stays per facility and month, over the loaded star."""
    wh = fresh_warehouse(spark, "facility_month_scorecard")
    sources, names = SourceCatalog(source_dir), ["fact_service_order", "fact_invoice_line", "fact_lab_test", "fact_treatment_stay"]
    load_dimensions(spark, sources, wh, sorted({c.dimension for n in names for c in hospital.FACTS[n].lookups}))
    load_facts(spark, sources, wh, names)
    return scorecard(*(stored(spark, wh, n) for n in [*names, "dim_facility"]))


def scorecard(orders: DataFrame, invoice_lines: DataFrame, lab_tests: DataFrame, stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per facility name and month found in any fact; nulls form groups of their own.

    Each fact is summed up to facilities and months before the facts meet. A member
    without a name takes the smallest name that its code has elsewhere.
    """
    one = F.lit(1).cast("long")

    def month_of(day: str) -> Column:
        return F.when(date_id(day).isNotNull(), F.substring(day, 1, 6))

    def month_of_id(day: str) -> Column:
        return F.date_format(F.date_add(F.lit(CALENDAR_FIRST_DAY), F.col(day).cast("int")), "yyyyMM")

    def summed(fact: DataFrame, month: Column, **measures: Column) -> DataFrame:
        sums = fact.groupBy("facility_id", month.alias("month")).agg(*[F.sum(m).alias(n) for n, m in measures.items()])
        return sums.select("facility_id", "month", *[F.col(n) if n in measures else F.lit(0).cast("long").alias(n) for n in MEASURES])

    parts = summed(orders, month_of("order_date"), orders=one, ordered_cents=_cents("line_total"))
    parts = parts.unionByName(summed(invoice_lines, month_of_id("order_date_id"), invoice_lines=one, billed_cents=_cents("amount")))
    parts = parts.unionByName(summed(lab_tests, month_of_id("order_date_id"), lab_tests=one))
    died = F.when(F.col("died") == 1, 1).otherwise(0).cast("long")
    parts = parts.unionByName(summed(stays, month_of("entry_date"), stays=one, deaths=died))
    by_code = facilities.where("facility_code is not null").groupBy("facility_code").agg(F.min("facility_name").alias("_other"))
    names = facilities.join(by_code, "facility_code", "left").select("facility_id", F.coalesce("facility_name", "_other").alias("facility_name"))
    return parts.join(names, "facility_id", "left").groupBy("facility_name", "month").agg(*[F.sum(m).alias(m) for m in MEASURES])


def repeated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service, orders placed again for the same patient within seven days, and their cost.

    Orders of one patient, service and day are summed up first. Of these only the first
    by ``doc_id`` can be no repeat, and it follows the last order of an earlier day. So a
    patient has at most one row for each day of the calendar to put in order.
    """
    read = SourceCatalog(source_dir).read(spark, "service_orders", ["doc_id", "patient_code", "service_name", "ordered_at", "line_total"])
    considered = read.withColumn("day", date_id(stamp_date("ordered_at"))).where("patient_code is not null and service_name is not null and day is not null")
    cents = _cents("line_total")
    daily = considered.groupBy("service_name", "patient_code", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents).alias("cents"), F.min(F.struct("doc_id", cents.alias("cents"))).alias("first")
    )
    before = F.lag("day").over(Window.partitionBy("service_name", "patient_code").orderBy("day"))
    alone = (~F.coalesce(F.col("day") - before <= REPEAT_DAYS, F.lit(False))).cast("long")
    counted = daily.withColumn("alone", alone).select("service_name", "patient_code", "n", (F.col("n") - F.col("alone")).alias("repeats"), (F.col("cents") - F.col("alone") * F.col("first.cents")).alias("repeat_cents"))
    by_patient = counted.groupBy("service_name", "patient_code").agg(*[F.sum(c).alias(c) for c in ("n", "repeats", "repeat_cents")])
    return by_patient.groupBy("service_name").agg(
        F.sum("n").alias("orders"), F.sum("repeats").alias("repeats"), F.sum((F.col("repeats") > 0).cast("long")).alias("patients"), F.sum("repeat_cents").alias("repeat_cents")
    )
