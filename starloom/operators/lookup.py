"""Resolve fact columns to dimension ids with left outer equi-joins.

A value that is null or matches no member gets a null id, never a default, and
the fact row is always kept. Matching is exact text: no trimming or case folding.

Lookups on a column that is not the dimension's whole key may match several
members. ``on_duplicate="min_id"`` (the default) keeps the fact grain by
reducing the dimension to one row per value with its smallest id first;
``"fanout"`` keeps one output row per matching member.

Join strategy: with known dimension row counts, a dimension of at most
``broadcast_rows`` rows is broadcast by hint and larger ones are left to a
shuffled join. Without counts the planner decides from the stored size (file
bytes against ``spark.sql.autoBroadcastJoinThreshold``), a check that costs no
extra job; adaptive execution re-plans from runtime sizes and splits skewed
fact partitions of shuffled joins. Either way a chain of broadcast lookups runs
in one pipelined stage without shuffling the fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class Lookup:
    """Resolve ``value`` (a column expression of the fact) against ``dimension.column``.

    ``output`` names the id column written to the fact; ``unique`` says whether
    ``column`` is the dimension's whole key (one member per value).
    """

    output: str
    dimension: str
    value: str
    column: str
    unique: bool = True


def lookup_table(dim: DataFrame, column: str, id_col: str, unique: bool, on_duplicate: str = "min_id") -> DataFrame:
    """The (value, id) pairs a lookup joins to: non-null values only.

    Null values can never match, so they are dropped before the join.
    """
    pairs = dim.select(F.col(column).alias("_lk_value"), F.col(id_col).alias("_lk_id")).where(
        F.col("_lk_value").isNotNull()
    )
    if unique or on_duplicate == "fanout":
        return pairs
    if on_duplicate != "min_id":
        raise ValueError(f"unknown on_duplicate policy {on_duplicate!r}")
    return pairs.groupBy("_lk_value").agg(F.min("_lk_id").alias("_lk_id"))


def lookup_key(
    df: DataFrame,
    value: Column | str,
    dim: DataFrame,
    column: str,
    id_col: str,
    output: str,
    *,
    unique: bool = True,
    on_duplicate: str = "min_id",
    broadcast: bool = False,
) -> DataFrame:
    """Add ``output``: the id of the member whose ``column`` equals ``value``, else null."""
    value = F.col(value) if isinstance(value, str) else value
    table = lookup_table(dim, column, id_col, unique, on_duplicate)
    table = table.select(F.col("_lk_value").alias(f"_lk_{output}"), F.col("_lk_id").alias(output))
    if broadcast:
        table = F.broadcast(table)
    keyed = df.withColumn(f"_lk_src_{output}", value)
    joined = keyed.join(table, F.col(f"_lk_src_{output}") == F.col(f"_lk_{output}"), "left")
    return joined.drop(f"_lk_src_{output}", f"_lk_{output}")


def lookup_replace(
    df: DataFrame,
    column: str,
    dim: DataFrame,
    dim_column: str,
    id_col: str,
    *,
    unique: bool = True,
    on_duplicate: str = "min_id",
    broadcast: bool = False,
) -> DataFrame:
    """Replace ``column`` by the id of its member, under the same name and position."""
    tmp = f"_lk_id_{column}"
    out = lookup_key(df, column, dim, dim_column, id_col, tmp,
                     unique=unique, on_duplicate=on_duplicate, broadcast=broadcast)
    return out.select(*[F.col(tmp).alias(column) if c == column else F.col(f"`{c}`") for c in df.columns])


def lookup_attributes(
    df: DataFrame,
    value: Column | str,
    dim: DataFrame,
    dim_column: str,
    attributes: dict[str, str],
    *,
    broadcast: bool = False,
) -> DataFrame:
    """Add attributes of the member whose ``dim_column`` equals ``value``, renamed.

    ``attributes`` maps a dimension column to its output name; only those columns
    of the dimension take part in the join. ``dim_column`` must be the
    dimension's key (one member per value).
    """
    value = F.col(value) if isinstance(value, str) else value
    table = dim.where(F.col(dim_column).isNotNull()).select(
        F.col(dim_column).alias("_lk_attr_key"), *[F.col(c).alias(o) for c, o in attributes.items()]
    )
    if broadcast:
        table = F.broadcast(table)
    keyed = df.withColumn("_lk_attr_src", value)
    joined = keyed.join(table, F.col("_lk_attr_src") == F.col("_lk_attr_key"), "left")
    return joined.drop("_lk_attr_src", "_lk_attr_key")


def lookup_star(
    df: DataFrame,
    lookups: Sequence[Lookup],
    dimensions: dict[str, DataFrame],
    id_columns: dict[str, str],
    *,
    dimension_rows: dict[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    on_duplicate: str = "min_id",
) -> DataFrame:
    """Resolve many keys on one fact in a single plan of left joins.

    Lookup values are computed first in one projection, then each dimension is
    joined. Broadcast joins come first and large dimensions last, so the fact is
    shuffled at most once per large dimension and after every small lookup.
    """
    rows = dimension_rows or {}

    def small(lk: Lookup) -> bool:
        n = rows.get(lk.dimension)
        return n is not None and n <= broadcast_rows

    ordered = sorted(lookups, key=lambda lk: 0 if small(lk) else 1)
    out = df.withColumns({f"_lk_src_{lk.output}": F.col(lk.value) for lk in lookups})
    for lk in ordered:
        table = lookup_table(dimensions[lk.dimension], lk.column, id_columns[lk.dimension], lk.unique, on_duplicate)
        table = table.select(F.col("_lk_value").alias(f"_lk_{lk.output}"), F.col("_lk_id").alias(lk.output))
        if small(lk):
            table = F.broadcast(table)
        out = out.join(table, F.col(f"_lk_src_{lk.output}") == F.col(f"_lk_{lk.output}"), "left")
    helpers = {f"_lk_src_{lk.output}" for lk in lookups} | {f"_lk_{lk.output}" for lk in lookups}
    return out.select(*[F.col(f"`{c}`") for c in out.columns if c not in helpers])
