"""Incremental loads: extracted dimensions and facts appended to the warehouse.

Dimensions append members whose natural key is not stored yet (null-safe anti
join on the key only), numbered from the stored maximum id + 1 in key order:
in one sorted task when a count shows at most ``SINGLE_TASK_ROWS`` new members,
otherwise by a range sort over a checkpoint. Facts append the multiset
difference between the rows a full load defines and the rows stored, compared
without the row id, so legitimate identical rows are kept and a rerun or a
resumed run appends exactly what is missing; a first load into an empty fact
numbers its rows where they are read and writes in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.stamps import date_id, minute_time, stamp_date, stamp_time, time_id
from starloom.operators.keys import SINGLE_TASK_ROWS, number_in_one_task, number_rows
from starloom.operators.lookup import DEFAULT_BROADCAST_ROWS, Lookup, lookup_star
from starloom.operators.shape import anti_join_keys, dedup_by_key, explode_chain
from starloom.sources.warehouse import Warehouse, align_schema
from starloom.specs import (
    COPY,
    DATE_ID,
    DATE_TEXT,
    LOOKUP,
    MINUTE_TIME_ID,
    TIME_ID,
    TIME_TEXT,
    DimensionSpec,
    FactColumn,
    FactSpec,
)


def next_id(stored: DataFrame | None, id_col: str) -> int:
    """The id after the greatest one stored; 0 for a missing or empty table."""
    top = None if stored is None else stored.agg(F.max(id_col)).first()[0]
    return 0 if top is None else int(top) + 1


# -- dimensions ---------------------------------------------------------------
def dimension_members(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct members of a dimension (no id): explode, project, deduplicate."""
    df = explode_chain(source, spec.explode) if spec.explode else source
    df = df.select(*[F.col(spec.source_path(c)).alias(c) for c in spec.columns])
    members = dedup_by_key(df, spec.key, spec.attributes)
    return members.select(*spec.columns)


def _path_type(schema: T.StructType, path: str) -> T.DataType:
    head, _, rest = path.partition(".")
    dtype = schema[head].dataType
    if rest:
        dtype = dtype.elementType[rest].dataType if isinstance(dtype, T.ArrayType) else dtype[rest].dataType
    return dtype


def fusable(spec: DimensionSpec, source: DataFrame, with_attributes: bool = False) -> bool:
    """Whether a dimension can share :func:`fused_members`: text columns, at most one explode.

    Text attribute tuples compare like arrays of text, element by element with
    nulls lowest, so dimensions with text attributes can share the aggregation
    when ``with_attributes`` is set; otherwise only one-column dimensions (a
    plain ``distinct``) qualify.
    """
    if len(spec.explode) > 1 or (spec.attributes and not with_attributes):
        return False
    return all(isinstance(_path_type(source.schema, p), T.StringType) for p in spec.source_paths())


_TEXT_ARRAY = T.ArrayType(T.StringType())


def _member_struct(spec: DimensionSpec, value):
    """(dimension, key texts, attribute texts) of one source row or array element."""
    def cols(names):
        if not names:
            return F.array().cast(_TEXT_ARRAY)
        return F.array(*[value(spec.source_path(c)) for c in names])
    return F.struct(F.lit(spec.name).alias("dimension"), cols(spec.key).alias("key"), cols(spec.attributes).alias("attrs"))


def _element_members(spec: DimensionSpec, alias: str):
    def tag(e):
        def value(path):
            head, _, leaf = path.partition(".")
            return e[leaf] if head == alias and leaf else F.col(path)
        return _member_struct(spec, value)
    return tag


def fused_members(source: DataFrame, specs: list[DimensionSpec]) -> DataFrame:
    """Members of several text dimensions of one source, from one pass and one aggregation.

    Every source row yields one ``(dimension, key, attrs)`` value per dimension
    (one per element for dimensions over an array), all through a single
    generator. Grouping by dimension and key with ``min(attrs)`` keeps each
    key's smallest attribute tuple and combines partially before the shuffle.
    Null values are members; a null or empty array yields nothing, a null
    element null values.
    """
    parts = []
    for spec in specs:
        if spec.explode:
            array, alias = spec.explode[0]
            atype = source.schema[array].dataType
            elements = F.coalesce(F.col(array), F.array().cast(atype))
            parts.append(F.transform(elements, _element_members(spec, alias)))
        else:
            parts.append(F.array(_member_struct(spec, F.col)))
    tagged = source.select(F.explode(F.concat(*parts)).alias("m")).select("m.*")
    # Distinct tuples first: a hash aggregation with no buffers, partial before
    # its shuffle; the sort-based min then only sees distinct tuples per key.
    distinct = tagged.distinct()
    if not any(spec.attributes for spec in specs):
        return distinct
    return distinct.groupBy("dimension", "key").agg(F.min("attrs").alias("attrs"))


def members_of(fused: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One dimension's members, in its column order, out of :func:`fused_members`."""
    mine = fused.where(F.col("dimension") == spec.name)
    cols = {k: F.col("key")[i] for i, k in enumerate(spec.key)}
    cols.update({a: F.col("attrs")[i] for i, a in enumerate(spec.attributes)})
    return mine.select(*[cols[c].alias(c) for c in spec.columns])


def new_members(members: DataFrame, stored: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    """Members whose natural key the stored table lacks (null equal to null)."""
    if stored is None:
        return members
    return anti_join_keys(members, stored.select(*spec.key), spec.key)


def load_dimension(
    spark: SparkSession,
    source: DataFrame,
    spec: DimensionSpec,
    warehouse: Warehouse,
    members: DataFrame | None = None,
) -> int:
    """Append members not stored yet, ids continuing in key order; return rows appended.

    Stored members are never rewritten or repeated, even when their attributes
    changed in the source. ``members`` passes members computed beforehand (for
    instance by :func:`fused_members`) instead of deriving them from ``source``.
    """
    stored = warehouse.read(spark, spec.name)
    start = next_id(stored, spec.id_column)
    if members is None:
        members = dimension_members(source, spec)
    fresh = new_members(members, stored, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = fresh.count()
        if n == 0 and stored is not None:
            return 0
        if n <= SINGLE_TASK_ROWS:
            rows = number_in_one_task(fresh, spec.id_column, spec.key, start)
        else:
            rows = number_rows(fresh, spec.id_column, order_by=spec.key, start=start).rows
        warehouse.append(rows.select(*spec.output_columns), spec.name, stored)
    finally:
        fresh.unpersist()
    return n


# -- facts --------------------------------------------------------------------
def fact_column_expr(col: FactColumn) -> Column:
    """Expression of a copied, cut or calendar/clock-resolved fact column."""
    src = F.col(col.source)
    if col.kind == COPY:
        return src
    if col.kind == DATE_TEXT:
        return stamp_date(src)
    if col.kind == TIME_TEXT:
        return stamp_time(src)
    if col.kind == DATE_ID:
        return date_id(stamp_date(src))
    if col.kind == TIME_ID:
        return time_id(stamp_time(src))
    if col.kind == MINUTE_TIME_ID:
        return time_id(minute_time(src))
    raise ValueError(f"not a computed column kind: {col.kind}")


def fact_source_rows(source: DataFrame, spec: FactSpec) -> DataFrame:
    """The fact's source grain: the collection, exploded when the spec says so."""
    if spec.explode is None:
        return source
    array_path, alias = spec.explode
    return explode_chain(source, [(array_path, alias)])


def resolve_fact(
    grain: DataFrame,
    spec: FactSpec,
    dimensions: Mapping[str, DataFrame],
    dimension_specs: Mapping[str, DimensionSpec],
    *,
    dimension_rows: Mapping[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    on_duplicate: str = "min_id",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fact columns computed over the source grain (rows, or exploded elements).

    ``extra`` names further expressions over the grain that are carried through
    the lookups and returned after the fact columns.
    """
    extra = dict(extra or {})
    computed = {c.name: fact_column_expr(c) for c in spec.columns if c.kind != LOOKUP}
    lookup_values = {f"_src_{c.name}": F.col(c.source) for c in spec.lookups}
    staged = grain.select(*[e.alias(n) for n, e in {**computed, **lookup_values, **extra}.items()])
    lookups = [Lookup(c.name, c.dimension, f"_src_{c.name}", c.dim_column, c.unique) for c in spec.lookups]
    ids = {name: dimension_specs[name].id_column for name in {lk.dimension for lk in lookups}}
    resolved = lookup_star(
        staged, lookups, dict(dimensions), ids,
        dimension_rows=dimension_rows, broadcast_rows=broadcast_rows, on_duplicate=on_duplicate,
    )
    return resolved.select(*[c.name for c in spec.columns], *extra)


def fact_rows(source: DataFrame, spec: FactSpec, dimensions, dimension_specs, **kwargs) -> DataFrame:
    """The rows a full load of ``spec`` defines, without the row id."""
    return resolve_fact(fact_source_rows(source, spec), spec, dimensions, dimension_specs, **kwargs)


def append_fact_rows(spark: SparkSession, rows: DataFrame, spec: FactSpec, warehouse: Warehouse) -> int:
    """Append the rows the stored fact lacks, counting repeats; return rows appended.

    A row occurring k times in ``rows`` and j times in storage (row id aside) is
    appended max(k - j, 0) times, with ids above the stored maximum.
    """
    stored = warehouse.read(spark, spec.name)
    fresh = rows
    if stored is not None:
        fresh = rows.exceptAll(align_schema(stored, rows))
    numbered = number_rows(fresh, spec.id_column, start=next_id(stored, spec.id_column))
    if numbered.count == 0 and stored is not None:
        return 0
    warehouse.append(numbered.rows.select(*spec.output_columns), spec.name, stored)
    return numbered.count


def row_counts(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row count of each frame, all in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in frames.items()]
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: int(r["n"]) for r in union.collect()}


def stored_dimensions(spark: SparkSession, warehouse: Warehouse, names: list[str]) -> dict[str, DataFrame]:
    """The named dimensions opened fresh; every one must be stored."""
    dims = {}
    for n in names:
        d = warehouse.read(spark, n)
        if d is None:
            raise ValueError(f"dimension {n} must be stored first")
        dims[n] = d
    return dims


def _spread(df: DataFrame, partitions: int) -> DataFrame:
    """Rows spread over every core when the scan yields fewer partitions than cores.

    A source of a few large row groups reads as a handful of splits; the lookups
    after it would then run in those few tasks. Large sources have more splits
    than cores and are left as they are (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if partitions < cores:
        return df.repartition(cores)
    return df


def load_fact(
    spark: SparkSession,
    source: DataFrame,
    spec: FactSpec,
    warehouse: Warehouse,
    dimension_specs: Mapping[str, DimensionSpec],
    *,
    dimension_rows: Mapping[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    on_duplicate: str = "min_id",
) -> int:
    """Resolve ``spec`` against the stored dimensions (opened fresh) and append.

    Into an empty fact the source rows are numbered before the lookups, from a
    checkpoint that both counting and writing read. Into a stored fact only the
    multiset difference is appended, numbered after it is computed.
    """
    dims = stored_dimensions(spark, warehouse, sorted({c.dimension for c in spec.lookups}))
    opts = dict(dimension_rows=dimension_rows, broadcast_rows=broadcast_rows, on_duplicate=on_duplicate)
    grain = fact_source_rows(source, spec)
    one_row_per_grain = on_duplicate == "min_id" or all(c.unique for c in spec.lookups)
    if one_row_per_grain and warehouse.read(spark, spec.name) is None:
        numbered = number_rows(grain, spec.id_column)
        spread = _spread(numbered.rows, grain.rdd.getNumPartitions())
        rows = resolve_fact(spread, spec, dims, dimension_specs,
                            extra={spec.id_column: F.col(spec.id_column)}, **opts)
        warehouse.append(rows.select(*spec.output_columns), spec.name, None)
        return numbered.count
    rows = resolve_fact(grain, spec, dims, dimension_specs, **opts)
    return append_fact_rows(spark, rows, spec, warehouse)
