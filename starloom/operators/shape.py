"""Projection, explode, deduplication and set difference.

Each function is a plain DataFrame transform built from native expressions, so
Catalyst prunes columns down to the scan and keeps the work in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered subset of columns; a missing column is an error."""
    return df.select(*[F.col(c) for c in cols])


def project_nested(df: DataFrame, paths: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Lift dotted paths to top-level columns.

    ``paths`` maps output name to path, or lists paths whose leaf name is kept
    (``"s.room_name"`` becomes ``room_name``).
    """
    if not isinstance(paths, Mapping):
        paths = {p.rsplit(".", 1)[-1]: p for p in paths}
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename in order; a name the frame lacks is ignored."""
    return df.withColumnsRenamed(dict(renames))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add (or replace) computed columns in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove helper columns."""
    return df.drop(*cols)


def explode_array(df: DataFrame, array_col: str, alias: str, position: str | None = None) -> DataFrame:
    """One row per element of ``array_col`` as struct column ``alias``, parent columns repeated.

    A null or empty array yields no row; a null element yields a row whose
    ``alias`` is null. ``position`` optionally names a 0-based element index.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != array_col]
    if position:
        return df.select(*others, F.posexplode(array_col).alias(position, alias))
    return df.select(*others, F.explode(array_col).alias(alias))


def explode_chain(
    df: DataFrame, steps: Sequence[tuple[str, str]], positions: Sequence[str | None] | None = None
) -> DataFrame:
    """Explode several arrays in order; sibling arrays multiply.

    ``steps`` is ``[(array_path, alias), ...]``; a later path may use an earlier alias.
    """
    positions = list(positions or [None] * len(steps))
    for (path, alias), pos in zip(steps, positions):
        cols = [F.col(f"`{c}`") for c in df.columns]
        gen = F.posexplode(path).alias(pos, alias) if pos else F.explode(path).alias(alias)
        df = df.select(*cols, gen)
    return df


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct values (or tuples); null is one value."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()


def dedup_composite(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys`` (null equal to null)."""
    return df.select(*keys).dropDuplicates(list(keys))


def dedup_by_key(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key with its other columns, the survivor chosen deterministically.

    The survivor is the row whose ``attrs`` tuple is smallest, compared left to
    right, null lowest, text by code point. ``min`` over a struct aggregates
    partially before the shuffle, so a hot key is reduced on the map side.
    """
    keys, attrs = list(keys), list(attrs)
    if not attrs:
        return df.select(*keys).distinct()
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("_survivor")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_survivor.{a}").alias(a) for a in attrs])


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeats counted, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating ``cols`` of two frames with null equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def anti_join_keys(incoming: DataFrame, stored_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key the stored keys lack, comparing null equal to null."""
    renamed = stored_keys.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [incoming[k].eqNullSafe(renamed[f"_stored_{k}"]) for k in keys])
    return incoming.join(renamed, cond, "left_anti")


def except_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """``EXCEPT DISTINCT`` over all columns, by position; nulls compare equal.

    Spark joins both sides as they are and removes repeats afterwards. Both are
    made distinct first, combining partially before the shuffle, so a value
    repeated in a third of the rows does not land whole in one partition of the join.
    """
    return incoming.distinct().subtract(stored.distinct())


def except_all_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Multiset difference: a row k times incoming and j times stored remains max(k-j, 0) times."""
    return incoming.exceptAll(stored)
