"""Warehouse loads: dimension groups, calendar and clock, facts, and the whole run.

Each source collection is scanned once per run with its declared schema, pruned
to the columns and nested fields its dimensions use, and kept (memory, then
disk) only when it is read more than once. Its dimensions whose columns are all
text share a single pass and aggregation that yields all their members at once,
so most sources are read once and never cached; only dimensions with other
column types (patients) aggregate on their own. Facts load only after every dimension is stored, against the
dimensions opened fresh from the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.load import fusable, fused_members, load_dimension, load_fact, members_of
from starloom.operators.lookup import DEFAULT_BROADCAST_ROWS
from starloom.plans import hospital
from starloom.plans.calendar import load_calendar, load_clock
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse
from starloom.specs import DimensionSpec

REPORT_SCHEMA = "table_name string, rows_appended bigint"


def report(spark: SparkSession, rows: Iterable[tuple[str, int]]) -> DataFrame:
    """Rows appended per table as a small frame (one row per table)."""
    return spark.createDataFrame([(t, int(n)) for t, n in rows], REPORT_SCHEMA)


def load_dimensions(
    spark: SparkSession,
    sources: SourceCatalog,
    warehouse: Warehouse,
    names: Sequence[str],
    *,
    parallelism: int = 8,
    extra_tasks: Sequence[Callable[[], list[tuple[str, int]]]] = (),
) -> list[tuple[str, int]]:
    """Load the named extracted dimensions; each source is scanned once.

    Every source feeding two or more dimensions is pruned to the columns they
    read and kept while they load. The dimension loads (and any ``extra_tasks``)
    run as concurrent Spark jobs. Returns ``(name, rows appended)`` in the order
    given, followed by the results of ``extra_tasks``.
    """
    specs = [hospital.DIMENSIONS[n] for n in names]
    by_source: dict[str, list[DimensionSpec]] = {}
    for spec in specs:
        by_source.setdefault(spec.source, []).append(spec)
    shared: dict[str, DataFrame] = {}
    members: dict[str, DataFrame] = {}
    kept: list[DataFrame] = []
    for source_name, group in by_source.items():
        paths = list(dict.fromkeys(p for spec in group for p in spec.source_paths()))
        df = sources.read(spark, source_name, paths)
        text_only = [s for s in group if fusable(s, df, with_attributes=True)]
        passes = len(group) - len(text_only) + (1 if text_only else 0)
        if passes > 1:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(df)
        shared[source_name] = df
        if text_only:
            fused = fused_members(df, text_only).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(fused)
            for s in text_only:
                members[s.name] = members_of(fused, s)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {
                s.name: pool.submit(load_dimension, spark, shared[s.source], s, warehouse, members.get(s.name))
                for s in specs
            }
            extras = [pool.submit(task) for task in extra_tasks]
            out = [(n, futures[n].result()) for n in names]
            for fut in extras:
                out.extend(fut.result())
    finally:
        for df in kept:
            df.unpersist()
    return out


def load_dimension_group(spark: SparkSession, sources: SourceCatalog, warehouse: Warehouse, group: int) -> DataFrame:
    """Load one dimension group into the warehouse; report rows appended."""
    return report(spark, load_dimensions(spark, sources, warehouse, hospital.DIMENSION_GROUPS[group]))


def load_calendar_dimensions(spark: SparkSession, warehouse: Warehouse) -> list[tuple[str, int]]:
    """Calendar (append missing days) and clock (write if absent)."""
    return [(hospital.CALENDAR, load_calendar(spark, warehouse)), (hospital.CLOCK, load_clock(spark, warehouse))]


def load_facts(
    spark: SparkSession,
    sources: SourceCatalog,
    warehouse: Warehouse,
    names: Sequence[str] = hospital.FACT_LOAD_ORDER,
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    on_duplicate: str = "min_id",
    parallelism: int = 4,
) -> list[tuple[str, int]]:
    """Load facts against the stored dimensions; report rows appended per fact.

    The facts are independent, so they are submitted as concurrent Spark jobs.
    """
    def one(name: str) -> int:
        spec = hospital.FACTS[name]
        return load_fact(
            spark, sources.read(spark, spec.source, spec.source_paths()), spec, warehouse, hospital.DIMENSIONS,
            broadcast_rows=broadcast_rows, on_duplicate=on_duplicate,
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {n: pool.submit(one, n) for n in names}
        return [(n, futures[n].result()) for n in names]


ALL_TABLES = (
    hospital.CALENDAR, hospital.CLOCK, *hospital.DIMENSIONS.keys(), *hospital.FACT_LOAD_ORDER,
)


def load_warehouse(
    spark: SparkSession,
    sources: SourceCatalog,
    warehouse: Warehouse,
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The whole run: calendar and clock, all 27 dimensions, then the four facts.

    No fact is read or written before every dimension is stored. Returns rows
    appended per table (33 rows); a rerun over unchanged sources appends nothing.
    """
    done = dict(load_dimensions(
        spark, sources, warehouse, list(hospital.DIMENSIONS),
        extra_tasks=[lambda: load_calendar_dimensions(spark, warehouse)],
    ))
    done.update(load_facts(spark, sources, warehouse, broadcast_rows=broadcast_rows))
    return report(spark, [(t, done[t]) for t in ALL_TABLES])


# -- reference statements (DuckDB): rows each run appends --------------------------------
def _appended_sql(names, zero: bool = False) -> str:
    from starloom.plans.reference_sql import dimension_sql, fact_sql

    parts = []
    for name in names:
        if zero:
            count = "0"
        elif name == hospital.CALENDAR:
            count = "50039"
        elif name == hospital.CLOCK:
            count = "86400"
        elif name in hospital.DIMENSIONS:
            count = f"(SELECT count(*) FROM ({dimension_sql(hospital.DIMENSIONS[name])}))"
        else:
            count = f"(SELECT count(*) FROM ({fact_sql(hospital.FACTS[name])}))"
        parts.append(f"SELECT '{name}' AS table_name, CAST({count} AS BIGINT) AS rows_appended")
    return " UNION ALL ".join(parts)


# First load of every table into an empty warehouse.
WAREHOUSE_LOAD_SQL = _appended_sql(ALL_TABLES)
# A second run over unchanged sources appends nothing.
WAREHOUSE_RERUN_SQL = _appended_sql(ALL_TABLES, zero=True)
# Each dimension group into an empty warehouse.
DIMENSION_GROUP_1_SQL = _appended_sql(hospital.DIMENSION_GROUPS[1])
DIMENSION_GROUP_2_SQL = _appended_sql(hospital.DIMENSION_GROUPS[2])
DIMENSION_GROUP_4_SQL = _appended_sql(hospital.DIMENSION_GROUPS[4])
DIMENSION_GROUP_5_SQL = _appended_sql(hospital.DIMENSION_GROUPS[5])
# The four facts against stored dimensions.
FACT_TABLES_SQL = _appended_sql(hospital.FACT_LOAD_ORDER)
