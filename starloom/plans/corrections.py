"""Lab test corrections: keep the current version of every lab test document.

A document may arrive several times: exact re-deliveries, and corrections with
a later sync stamp. The current version has the greatest valid sync stamp;
valid stamps rank above invalid or null ones, and among invalid ones greater
text wins, null lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.stamps import date_id, stamp_date, stamp_time, time_id
from starloom.operators.merge import merge_into
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse

LAB_TEST_TABLE = "lab_tests_current"


def valid_sync_stamp(stamp: Column) -> Column:
    """Exactly 14 digits forming a calendar day (1900-2036) and a time of day."""
    return (
        stamp.rlike(r"^[0-9]{14}\z")
        & date_id(stamp_date(stamp)).isNotNull()
        & time_id(stamp_time(stamp)).isNotNull()
    )


def sync_rank() -> list[Column]:
    """Rank of a version: validity first, then the stamp text (null lowest)."""
    s = F.col("synced_at")
    return [F.coalesce(valid_sync_stamp(s), F.lit(False)), s]


def merge_lab_tests(spark: SparkSession, warehouse: Warehouse, batch: DataFrame) -> int:
    """Merge one batch of lab test documents into the current-version table."""
    return merge_into(spark, warehouse, LAB_TEST_TABLE, batch, ["doc_id"], sync_rank())


def current_lab_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every lab test document into an empty table; one current row per doc_id."""
    wh = fresh_warehouse(spark, "merge_lab_test_corrections")
    labs = SourceCatalog(source_dir).read(spark, "lab_tests")
    merge_lab_tests(spark, wh, labs)
    return stored(spark, wh, LAB_TEST_TABLE).select(*labs.columns)


# Reference statement (DuckDB): the current version per document; ties on the
# stamp are broken by the whole row, as the Spark merge does.
CURRENT_LAB_TESTS_SQL = """
WITH ranked AS (
  SELECT *, coalesce(regexp_full_match(synced_at, '[0-9]{14}')
      AND try_strptime(substring(synced_at, 1, 8), '%Y%m%d') IS NOT NULL
      AND CAST(try_strptime(substring(synced_at, 1, 8), '%Y%m%d') AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2036-12-31'
      AND regexp_full_match(substring(synced_at, 9, 6), '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]'), false) AS valid
  FROM lab_tests)
SELECT doc_id, department_code, room_code, service_type_code, service_group_code, record_type, facility_name,
       payer_name, status, service_price, synced_at, ordered_at
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY valid DESC, synced_at DESC NULLS LAST,
        department_code DESC NULLS LAST, room_code DESC NULLS LAST, service_type_code DESC NULLS LAST,
        service_group_code DESC NULLS LAST, record_type DESC NULLS LAST, facility_name DESC NULLS LAST,
        payer_name DESC NULLS LAST, status DESC NULLS LAST, service_price DESC NULLS LAST,
        ordered_at DESC NULLS LAST) AS rn FROM ranked)
WHERE rn = 1
"""
