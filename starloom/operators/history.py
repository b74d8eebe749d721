"""Versions of a record over time, from observations that may leave attributes out.

An observation that lacks an attribute doesn't end its last known value. Equal
neighbouring states make one version. Values are carried from month to month first, then
within each month, so a key that a third of all rows share is worked on month by month in
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(rows: DataFrame, key: str, stamp: str, attributes: Sequence[str]) -> DataFrame:
    """One row (key, version, attributes, valid_from, valid_to) for each time the attributes changed.

    ``stamp`` is text that sorts by time and starts with ``yyyyMM``; null comes first.
    Null keys form one key. At a stamp an attribute has the smallest value observed then,
    or else its last known one. The last version of a key has a null ``valid_to``.
    """
    observed = rows.groupBy(F.col(key).alias("_key"), F.col(stamp).alias("_at")).agg(*[F.min(a).alias(a) for a in attributes]).withColumn("_month", F.substring(F.coalesce("_at", F.lit("")), 1, 6))
    when = F.coalesce("_at", F.lit(""))
    monthly = observed.groupBy("_key", "_month").agg(*[F.max_by(a, F.when(F.col(a).isNotNull(), when)).alias(a) for a in attributes])
    months = Window.partitionBy("_key").orderBy("_month")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    brought = monthly.select(
        F.col("_key").alias("_of"), F.col("_month").alias("_in"), (F.row_number().over(months) > 1).alias("_known"),
        F.struct(*[F.last(a, ignorenulls=True).over(earlier).alias(a) for a in attributes]).alias("_brought"),
    )
    same_month = F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_month") == F.col("_in"))
    within = Window.partitionBy("_key", "_month").orderBy("_at")

    def value(attribute: str) -> Column:
        return F.coalesce(F.last(attribute, ignorenulls=True).over(within), F.col(f"_brought.{attribute}")).alias(attribute)

    states = observed.join(brought, same_month).select("_key", "_month", "_at", "_known", "_brought", F.struct(*map(value, attributes)).alias("_state"))
    first = F.row_number().over(within) == 1
    before = F.when(first, F.col("_brought")).otherwise(F.lag("_state").over(within))
    changes = states.withColumn("_new", (first & ~F.col("_known")) | ~F.col("_state").eqNullSafe(before)).where("_new")
    counted = changes.groupBy("_key", "_month").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    numbered = counted.select(
        F.col("_key").alias("_of"), F.col("_month").alias("_in"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.lead("_first").over(months).alias("_next"),
    )
    return changes.join(numbered, same_month).select(
        F.col("_key").alias(key), (F.col("_before") + F.row_number().over(within)).cast("int").alias("version"),
        *[F.col(f"_state.{a}").alias(a) for a in attributes],
        F.col("_at").alias("valid_from"), F.coalesce(F.lead("_at").over(within), F.col("_next")).alias("valid_to"),
    )
