"""Stored facts brought in line with dimensions that grew after the facts were loaded.

A fact row whose member was unknown at load time holds a null id. When the member
arrives later, appending the row again would double it. The repair changes the id in
place of the old one: it rewrites only the files that hold such rows, and every row
keeps its row id.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.load import fact_rows, stored_dimensions
from starloom.sources.commits import CommitLog
from starloom.sources.warehouse import Warehouse, align_schema
from starloom.specs import DimensionSpec, FactSpec


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 128-bit digest of some columns; nulls differ from empty text, and -0.0 equals 0.0."""
    doubles = {name for name, kind in df.dtypes if kind in ("double", "float")}
    values = [(F.col(c) + F.lit(0.0) if c in doubles else F.col(c)).alias(c) for c in columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}))) if values else F.lit(b"")


def repair_lookups(
    spark: SparkSession,
    source: DataFrame,
    spec: FactSpec,
    warehouse: Warehouse,
    dimension_specs: Mapping[str, DimensionSpec],
    columns: Sequence[str] | None = None,
    **resolve,
) -> int:
    """Give stored fact rows the ids that a fresh load of ``source`` would give; the rows changed.

    ``columns`` names the lookup columns that may change (all by default). Rows are
    matched by their other columns, counting repeats. Rows of ``source`` that were
    never loaded are left for the next load, and stored rows that it no longer has
    stay as they are. Only digests and ids are shuffled for rows that are right.
    """
    CommitLog(spark, warehouse.table_path(spec.name)).finish_claimed()
    columns = list(columns or [c.name for c in spec.lookups])
    others = [c.name for c in spec.columns if c.name not in columns]
    dims = stored_dimensions(spark, warehouse, sorted({c.dimension for c in spec.lookups}))
    fresh = fact_rows(source, spec, dims, dimension_specs, **resolve)
    table = warehouse.read(spark, spec.name)
    if table is None:
        return 0
    named = align_schema(table, [*fresh.columns, spec.id_column]).select("*", F.col("_metadata.file_name").alias("_file"))

    def keyed(df: DataFrame, *more: str) -> DataFrame:
        return df.select(row_digest(df, others).alias("_row"), row_digest(df, columns).alias("_ids"), F.struct(*columns).alias("_new"), *more)

    both = keyed(fresh).withColumn("_n", F.lit(1)).unionByName(keyed(named).withColumn("_n", F.lit(-1)))
    uneven = both.groupBy("_row", "_ids").agg(F.sum("_n").alias("_n"), F.first("_new").alias("_new")).where("_n <> 0").checkpoint()
    in_row = Window.partitionBy("_row")
    wanted = uneven.where("_n > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    wanted = wanted.select("_row", "_new", F.row_number().over(in_row.orderBy("_ids", "_copy")).alias("_place"))
    surplus = uneven.where("_n < 0").select("_row", "_ids", (-F.col("_n")).alias("_extra")).join(wanted.select("_row").distinct(), "_row", "left_semi")
    same = Window.partitionBy("_row", "_ids").orderBy(F.desc(spec.id_column))
    stale = keyed(named, spec.id_column, "_file").drop("_new").join(surplus, ["_row", "_ids"]).withColumn("_copy", F.row_number().over(same)).where("_copy <= _extra")
    stale = stale.withColumn("_place", F.row_number().over(in_row.orderBy("_ids", spec.id_column)))
    repairs = stale.join(wanted, ["_row", "_place"]).select(F.col(spec.id_column).alias("_id"), "_file", "_new").checkpoint()
    files = sorted(r[0] for r in repairs.select("_file").distinct().collect())  # names of the files to rewrite
    if not files:
        return 0
    old = spark.read.schema(table.schema).parquet(*[f"{warehouse.table_path(spec.name)}/{name}" for name in files])
    joined = old.join(repairs.drop("_file"), old[spec.id_column] == F.col("_id"), "left")
    rows = joined.select(*[F.when(F.col("_id").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])
    CommitLog(spark, warehouse.table_path(spec.name)).commit(rows, f"repair-{uuid.uuid4().hex}", files)
    return repairs.count()
