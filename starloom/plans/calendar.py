"""Generated dimensions: the calendar (one row per day) and the clock (one per second).

Both are built with ``spark.range`` and native expressions, distributed over the
cluster rather than assembled as lists on the driver. Their ids follow from their
keys (days since 1900-01-01, seconds since midnight), so facts resolve date and
time ids by the same rule without joining to these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.stamps import (
    CALENDAR_DAYS,
    CALENDAR_FIRST_DAY,
    CLOCK_SECONDS,
    calendar_parts,
    clock_hour,
    format_date_key,
    format_time_key,
)
from starloom.operators.shape import anti_join_keys
from starloom.sources.warehouse import Warehouse

CALENDAR_COLUMNS = ("date_key", "date_id", "day", "month", "year")
CLOCK_COLUMNS = ("time_key", "time_id", "hour")


def calendar_rows(spark: SparkSession) -> DataFrame:
    """Every day from 1900-01-01 to 2036-12-31: key ``yyyyMMdd``, id, day, month, year."""
    days = spark.range(CALENDAR_DAYS).select(F.col("id").alias("date_id"))
    keyed = days.select(format_date_key(F.date_add(F.lit(CALENDAR_FIRST_DAY), F.col("date_id").cast("int"))).alias("date_key"), "date_id")
    day, month, year = calendar_parts("date_key")
    return keyed.select("date_key", "date_id", day.alias("day"), month.alias("month"), year.alias("year"))


def clock_rows(spark: SparkSession) -> DataFrame:
    """Every second of a day: key ``HHmmss``, id (seconds since midnight), hour."""
    secs = spark.range(CLOCK_SECONDS).select(F.col("id").alias("time_id"))
    h = (F.col("time_id") / 3600).cast("int")
    m = ((F.col("time_id") % 3600) / 60).cast("int")
    s = (F.col("time_id") % 60).cast("int")
    keyed = secs.select(format_time_key(h, m, s).alias("time_key"), "time_id")
    return keyed.select("time_key", "time_id", clock_hour("time_key").alias("hour"))


def load_calendar(spark: SparkSession, warehouse: Warehouse, table: str = "dim_date") -> int:
    """Append the days the stored calendar lacks; return rows appended."""
    rows = calendar_rows(spark)
    stored = warehouse.read(spark, table)
    if stored is not None:
        rows = anti_join_keys(rows, stored.select("date_key"), ["date_key"])
    rows = rows.cache()
    try:
        n = rows.count()
        if n or stored is None:
            warehouse.append(rows, table, stored)
    finally:
        rows.unpersist()
    return n


def load_clock(spark: SparkSession, warehouse: Warehouse, table: str = "dim_time") -> int:
    """Store the clock only where none exists (an existing table, even empty, is kept)."""
    return CLOCK_SECONDS if warehouse.write_if_absent(clock_rows(spark), table) else 0
