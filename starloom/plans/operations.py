"""Jobs that apply one load operator to the source collections.

They show each building block on real input: scans with declared schemas,
distinct values, deterministic deduplication, set difference, explode, stamp
cutting, surrogate ids, table reads and writes, fan-out lookups and upserts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.stamps import minute_time, stamp_date, stamp_time, time_id
from starloom.operators.keys import number_rows
from starloom.operators.lookup import lookup_key
from starloom.operators.shape import (
    dedup_by_key,
    dedup_composite,
    distinct_values,
    except_rows,
    explode_array,
    explode_chain,
)
from starloom.plans import hospital
from starloom.plans.jobs import dimension_job, fresh_warehouse, stored
from starloom.plans.loads import load_dimensions
from starloom.plans.reference_sql import (
    FACILITY_DIMENSION_SQL,
    STATUS_DIMENSION_SQL,
    UNIT_DIMENSION_SQL,
    sql_minute_time,
    sql_time_id,
)
from starloom.sources.documents import SourceCatalog, scan_documents
from starloom.sources.schemas import COLLECTIONS, LAB_TESTS
from starloom.sources.warehouse import Warehouse

# -- reference statements (DuckDB) -------------------------------------------
DISTINCT_PAYER_NAMES_SQL = "SELECT DISTINCT payer_name FROM service_orders"

DOCTOR_SURVIVORS_SQL = """
SELECT doc_id, doctor_code, doctor_name, service_code, service_name, service_type_code, service_type_name
FROM (SELECT *, row_number() OVER (PARTITION BY doctor_code ORDER BY doctor_name NULLS FIRST,
        service_code NULLS FIRST, service_name NULLS FIRST, service_type_code NULLS FIRST,
        service_type_name NULLS FIRST, doc_id NULLS FIRST) AS rn FROM services)
WHERE rn = 1
"""

PAYER_CODE_NAME_PAIRS_SQL = "SELECT DISTINCT payer_code, payer_name FROM merged_orders"

ORDERED_NEVER_BILLED_SQL = """
SELECT service_name, unit FROM service_orders
EXCEPT
SELECT service_name, unit FROM invoice_lines
"""

COLLECTION_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in hospital.COLLECTION_NAMES
)

STAY_ROWS_SQL = """
SELECT doc_id, CAST(stay_index AS INTEGER) AS stay_index, patient_code, s.department_name AS department_name,
       s.room_name AS room_name, s.entered_at AS entered_at
FROM (SELECT doc_id, patient_code, unnest(stays) AS s, unnest(range(len(stays))) AS stay_index
      FROM treatments WHERE stays IS NOT NULL)
"""

SERVICE_ORDER_STAMP_PARTS_SQL = """
SELECT doc_id,
       substring(ordered_at, 1, 8) AS ordered_date, substring(ordered_at, 9, 6) AS ordered_time,
       substring(sampled_at, 1, 8) AS sampled_date, substring(sampled_at, 9, 6) AS sampled_time,
       substring(resulted_at, 1, 8) AS resulted_date, substring(resulted_at, 9, 6) AS resulted_time
FROM service_orders
"""

SERVICE_ORDER_ROW_IDS_SQL = """
SELECT doc_id, CAST(row_number() OVER (ORDER BY doc_id) - 1 AS BIGINT) AS row_id FROM service_orders
"""

LAB_TEST_DOCUMENTS_SQL = """
SELECT doc_id, department_code, room_code, service_type_code, service_group_code, record_type,
       facility_name, payer_name, status, service_price, synced_at, ordered_at
FROM lab_tests
"""

INVOICE_MINUTE_TIMES_SQL = f"""
SELECT doc_id, ordered_at, {sql_minute_time('ordered_at')} AS minute_time,
       {sql_time_id(sql_minute_time('ordered_at'))} AS time_id
FROM invoice_lines
"""

STORED_STATUS_DIMENSION_SQL = STATUS_DIMENSION_SQL

UNIT_ROWS_TWICE_SQL = f"SELECT * FROM ({UNIT_DIMENSION_SQL}) UNION ALL SELECT * FROM ({UNIT_DIMENSION_SQL})"

UNIT_ROWS_ONCE_SQL = UNIT_DIMENSION_SQL

FACILITY_FANOUT_SQL = f"""
SELECT o.doc_id, o.facility_name, d.facility_id
FROM service_orders o LEFT JOIN ({FACILITY_DIMENSION_SQL}) d ON d.facility_name = o.facility_name
"""

DISTINCT_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"

EXPLODE_LOSS_SQL = """
SELECT doc_id, patient_code, CASE WHEN stays IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM treatments WHERE stays IS NULL OR len(stays) = 0
"""


# -- scans ----------------------------------------------------------------------
def lab_test_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab test documents read with the declared schema, every row unchanged."""
    return scan_documents(spark, SourceCatalog(source_dir).path("lab_tests"), LAB_TESTS)


def collection_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the nine collections, repeats counted, in one job."""
    sources = SourceCatalog(source_dir)
    parts = [
        sources.read(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in COLLECTIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- distinct, dedup, difference -------------------------------------------------
def distinct_payer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payer names used in service orders; null is one value."""
    return distinct_values(SourceCatalog(source_dir).read(spark, "service_orders"), "payer_name")


def doctor_survivors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole services row per doctor code, the smallest attribute tuple surviving."""
    services = SourceCatalog(source_dir).read(spark, "services")
    attrs = ["doctor_name", "service_code", "service_name", "service_type_code", "service_type_name", "doc_id"]
    best = dedup_by_key(services, ["doctor_code"], attrs)
    return best.select("doc_id", "doctor_code", "doctor_name", "service_code", "service_name",
                       "service_type_code", "service_type_name")


def payer_code_name_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (payer_code, payer_name) pairs of merged orders."""
    return dedup_composite(SourceCatalog(source_dir).read(spark, "merged_orders"), ["payer_code", "payer_name"])


def ordered_never_billed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (service, unit) pairs ordered but never billed (set difference, null equal)."""
    sources = SourceCatalog(source_dir)
    ordered = sources.read(spark, "service_orders").select("service_name", "unit")
    billed = sources.read(spark, "invoice_lines").select("service_name", "unit")
    return except_rows(ordered, billed)


# -- explode -------------------------------------------------------------------
def stay_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per department stay with its 0-based position and the record's keys."""
    fields = ["doc_id", "patient_code", "stays.department_name", "stays.room_name", "stays.entered_at"]
    treatments = SourceCatalog(source_dir).read(spark, "treatments", fields)
    flat = explode_array(treatments, "stays", "s", position="stay_index")
    return flat.select(
        "doc_id", "stay_index", "patient_code",
        F.col("s.department_name").alias("department_name"),
        F.col("s.room_name").alias("room_name"),
        F.col("s.entered_at").alias("entered_at"),
    )


def stay_visit_dates(records: DataFrame) -> DataFrame:
    """Explode stays, then the sibling ``visit_dates`` array: k stays give k x len rows."""
    flat = explode_chain(
        records.select("doc_id", "stays", "visit_dates"),
        [("stays", "s"), ("visit_dates", "visit_date")],
        positions=["stay_index", "date_index"],
    )
    return flat.select("doc_id", "stay_index", "date_index", F.col("s.department_name").alias("department_name"),
                       "visit_date")


def explode_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment records that yield no stay row: stays null (reason null) or empty."""
    # One field of the stays is enough to tell their number.
    t = SourceCatalog(source_dir).read(spark, "treatments", ["doc_id", "patient_code", "stays.record_type"])
    lost = t.where(F.col("stays").isNull() | (F.size("stays") == 0))
    reason = F.when(F.col("stays").isNull(), F.lit("null")).otherwise(F.lit("empty"))
    return lost.select("doc_id", "patient_code", reason.alias("reason"))


# -- stamps ----------------------------------------------------------------------
def service_order_stamp_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order, sample and result stamps cut into date and time text, unvalidated."""
    o = SourceCatalog(source_dir).read(spark, "service_orders")
    cols = [F.col("doc_id")]
    for stamp, prefix in (("ordered_at", "ordered"), ("sampled_at", "sampled"), ("resulted_at", "resulted")):
        cols += [stamp_date(stamp).alias(f"{prefix}_date"), stamp_time(stamp).alias(f"{prefix}_time")]
    return o.select(*cols)


def invoice_minute_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing order time by the minute-stamp rule, and its clock id."""
    lines = SourceCatalog(source_dir).read(spark, "invoice_lines")
    mt = minute_time("ordered_at")
    return lines.select("doc_id", "ordered_at", mt.alias("minute_time"), time_id(mt).alias("time_id"))


# -- surrogate ids -----------------------------------------------------------------
def service_order_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids 0..n-1 for every service order in ascending doc_id, without a single-task window."""
    orders = SourceCatalog(source_dir).read(spark, "service_orders").select("doc_id")
    return number_rows(orders, "row_id", order_by=["doc_id"]).rows


# -- lookups ----------------------------------------------------------------------
def facility_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service orders resolved to facilities by name, one row per matching member.

    Facility members are (code, name) pairs, so a name may match several; this
    keeps every match to expose the multiplication a name lookup causes.
    """
    sources = SourceCatalog(source_dir)
    wh = fresh_warehouse(spark, "facility_fanout")
    load_dimensions(spark, sources, wh, ["dim_facility"])
    facilities = stored(spark, wh, "dim_facility")
    orders = sources.read(spark, "service_orders").select("doc_id", "facility_name")
    return lookup_key(
        orders, "facility_name", facilities, "facility_name", "facility_id", "facility_id",
        unique=False, on_duplicate="fanout",
    )


# -- warehouse reads and writes -----------------------------------------------------
def stored_status_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status dimension as stored by a load, read back fresh from the warehouse."""
    wh = fresh_warehouse(spark, "scan_table")
    load_dimensions(spark, SourceCatalog(source_dir), wh, ["dim_status"])
    return Warehouse(wh.location).read(spark, "dim_status")


def unit_rows_appended_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit dimension appended twice to a new table: every row stored twice."""
    units = dimension_job(spark, source_dir, hospital.UNIT)
    target = fresh_warehouse(spark, "sink_append")
    target.append(units, "dim_unit")
    target.append(units, "dim_unit")
    return stored(spark, target, "dim_unit")


def unit_rows_written_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit dimension written twice with write-if-absent: stored once."""
    units = dimension_job(spark, source_dir, hospital.UNIT)
    target = fresh_warehouse(spark, "sink_if_absent")
    target.write_if_absent(units, "dim_unit")
    target.write_if_absent(units, "dim_unit")
    return stored(spark, target, "dim_unit")


def unit_rows_appended_to_database(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """The unit dimension appended twice over JDBC (transactions off), read back.

    Without ``url`` an embedded in-memory Derby database of this process is used;
    on a cluster pass the URL of the shared warehouse database.
    """
    units = dimension_job(spark, source_dir, hospital.UNIT)
    url = url or f"jdbc:derby:memory:starloom_{uuid.uuid4().hex[:12]};create=true"
    db = Warehouse(url, kind="jdbc")
    db.append(units, "dim_unit")
    db.append(units, "dim_unit")
    return db.read(spark, "dim_unit").select("unit", "unit_id")
