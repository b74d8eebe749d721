"""Upsert by key: keep one current version per key in a stored table.

The current version of a key is the one with the greatest rank; ranks are a
struct compared field by field, so ``max`` over ``struct(rank..., row...)``
picks it in one aggregation that combines partially before the shuffle (a key
with many versions is reduced on the map side). ``max`` is associative, so
merging batches one after another gives the same table as merging them at once,
in any row order.

Plain Parquet folders have no ``MERGE``: the merged buckets are checkpointed
(cutting their lineage from the files they replace) and then written over the
old versions of those buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir
from starloom.sources.warehouse import Warehouse, align_schema


def latest_per_key(rows: DataFrame, key: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest ``rank``, ties broken by the whole row (deterministic)."""
    key = list(key)
    values = [c for c in rows.columns if c not in key]
    ranked = F.struct(
        *[r.alias(f"_rank{i}") for i, r in enumerate(rank)],
        *[F.col(f"`{c}`").alias(c) for c in values],
    )
    best = rows.groupBy(*key).agg(F.max(ranked).alias("_best"))
    return best.select(*key, *[F.col(f"_best.`{c}`").alias(c) for c in values]).select(*rows.columns)


#: Name of the bucket column up to the number of buckets, which it ends with.
BUCKET = "key_bucket_of_"
DEFAULT_BUCKETS = 32


def _bucket_count(stored: DataFrame | None, table: str, asked: int | None) -> int:
    """Buckets of the stored table, or those asked for when it is new."""
    if stored is None:
        return asked or DEFAULT_BUCKETS
    counts = [int(c.removeprefix(BUCKET)) for c in stored.columns if c.startswith(BUCKET)]
    if len(counts) != 1:
        raise ValueError(f"table {table} was not made by a merge")
    if asked not in (None, counts[0]):
        raise ValueError(f"table {table} has {counts[0]} buckets, not {asked}")
    return counts[0]


def merge_into(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    incoming: DataFrame,
    key: Sequence[str],
    rank: Sequence[Column],
    buckets: int | None = None,
) -> int:
    """Insert unseen keys and replace stored versions that rank lower; return rows rewritten.

    The stored table is partitioned into ``buckets`` by a hash of the key. A
    merge reads and rewrites only the buckets its incoming keys fall into (a
    semi join on the bucket column, which dynamic partition pruning turns into
    skipped folders) with a dynamic partition overwrite; the other buckets stay
    as they are. The first merge fixes the number of buckets, and the table keeps
    it in the name of its bucket column: choose it so that one bucket stays around
    a gigabyte. Later merges use it, and fail when asked for another one. A rerun with the same input changes nothing.
    """
    key = list(key)
    stored = warehouse.read(spark, table)
    buckets = _bucket_count(stored, table, buckets)
    column = f"{BUCKET}{buckets}"
    tagged = incoming.withColumn(column, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int"))
    union = tagged
    if stored is not None:
        touched = F.broadcast(tagged.select(column).distinct())
        previous = stored.join(touched, column, "left_semi")
        union = tagged.unionByName(align_schema(previous, tagged))
    checkpoint_dir(spark)
    merged = latest_per_key(union, [*key, column], rank).checkpoint(eager=True)
    n = merged.count()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(warehouse.table_path(table)))
    return n
