"""Jobs that resolve source rows against one dimension, one lookup kind each.

They load the dimension they need into a fresh warehouse, then look values up
in the stored table: by key, in two roles, in place of the looked-up value, as
attributes, and by the calendar and clock rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.stamps import date_id, stamp_date, stamp_time, time_id
from starloom.operators.lookup import lookup_attributes, lookup_key, lookup_replace
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.plans.loads import load_dimensions
from starloom.plans.reference_sql import (
    DEPARTMENT_DIMENSION_SQL,
    ROOM_DIMENSION_SQL,
    SERVICE_DIMENSION_SQL,
    sql_date_id,
    sql_time_id,
)
from starloom.sources.documents import SourceCatalog


def _dimension(spark: SparkSession, sources: SourceCatalog, name: str) -> DataFrame:
    wh = fresh_warehouse(spark, name)
    load_dimensions(spark, sources, wh, [name])
    return stored(spark, wh, name)


def service_ids_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each service order with the id of its service (exact name), null when unknown."""
    sources = SourceCatalog(source_dir)
    services = _dimension(spark, sources, "dim_service")
    orders = sources.read(spark, "service_orders", ["doc_id", "service_name"])
    return lookup_key(orders, "service_name", services, "service_name", "service_id", "service_id")


def department_roles_of_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice line with its ordering and its collecting department id (one dimension, two roles)."""
    sources = SourceCatalog(source_dir)
    departments = _dimension(spark, sources, "dim_department")
    lines = sources.read(spark, "invoice_lines", ["doc_id", "department_name", "collecting_department_name"])
    lines = lookup_key(lines, "department_name", departments, "department_name", "department_id",
                       "ordering_department_id")
    return lookup_key(lines, "collecting_department_name", departments, "department_name", "department_id",
                      "collecting_department_id")


def invoice_lines_with_service_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines whose service name is replaced, in place, by the service id."""
    sources = SourceCatalog(source_dir)
    services = _dimension(spark, sources, "dim_service")
    lines = sources.read(spark, "invoice_lines", ["doc_id", "service_name", "amount"])
    return lookup_replace(lines, "service_name", services, "service_name", "service_id")


def lab_tests_with_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab tests with the id and name of their ordering room (by room code)."""
    sources = SourceCatalog(source_dir)
    rooms = _dimension(spark, sources, "dim_room")
    labs = sources.read(spark, "lab_tests", ["doc_id", "room_code"])
    return lookup_attributes(labs, "room_code", rooms, "room_code",
                             {"room_id": "ordering_room_id", "room_name": "ordering_room_name"})


def sync_dates_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each service order with the calendar id of its sync stamp's day."""
    orders = SourceCatalog(source_dir).read(spark, "service_orders", ["doc_id", "synced_at"])
    return orders.select("doc_id", "synced_at", date_id(stamp_date("synced_at")).alias("sync_date_id"))


def sync_times_of_lab_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lab test with the clock id of its sync stamp's time of day."""
    labs = SourceCatalog(source_dir).read(spark, "lab_tests", ["doc_id", "synced_at"])
    return labs.select("doc_id", "synced_at", time_id(stamp_time("synced_at")).alias("sync_time_id"))


# Reference statements (DuckDB).
SERVICE_IDS_OF_ORDERS_SQL = f"""
SELECT o.doc_id, o.service_name, d.service_id
FROM service_orders o LEFT JOIN ({SERVICE_DIMENSION_SQL}) d ON d.service_name = o.service_name
"""

DEPARTMENT_ROLES_SQL = f"""
SELECT l.doc_id, l.department_name, l.collecting_department_name,
       o.department_id AS ordering_department_id, c.department_id AS collecting_department_id
FROM invoice_lines l
LEFT JOIN ({DEPARTMENT_DIMENSION_SQL}) o ON o.department_name = l.department_name
LEFT JOIN ({DEPARTMENT_DIMENSION_SQL}) c ON c.department_name = l.collecting_department_name
"""

INVOICE_LINES_WITH_SERVICE_IDS_SQL = f"""
SELECT l.doc_id, d.service_id AS service_name, l.amount
FROM invoice_lines l LEFT JOIN ({SERVICE_DIMENSION_SQL}) d ON d.service_name = l.service_name
"""

LAB_TESTS_WITH_ROOMS_SQL = f"""
SELECT t.doc_id, t.room_code, r.room_id AS ordering_room_id, r.room_name AS ordering_room_name
FROM lab_tests t LEFT JOIN ({ROOM_DIMENSION_SQL}) r ON r.room_code = t.room_code
"""

SYNC_DATES_OF_ORDERS_SQL = f"""
SELECT doc_id, synced_at, {sql_date_id('substring(synced_at, 1, 8)')} AS sync_date_id FROM service_orders
"""

SYNC_TIMES_OF_LAB_TESTS_SQL = f"""
SELECT doc_id, synced_at, {sql_time_id('substring(synced_at, 9, 6)')} AS sync_time_id FROM lab_tests
"""

