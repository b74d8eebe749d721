"""Data-quality reports over the sources and the loaded star.

Each report is one distributed aggregation (per table or per fact) whose output
is small: a row per table, column or lookup. Wide inputs are pre-aggregated
before any join, so a hot value costs one partial-aggregate row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.stamps import date_id, minute_time, stamp_date, stamp_time
from starloom.operators.load import fact_rows, fact_source_rows, stored_dimensions
from starloom.operators.shape import explode_chain
from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.plans.reference_sql import dimension_sql, fact_sql, sql_date_id
from starloom.plans.loads import load_dimensions, load_warehouse
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse
from starloom.specs import DATE_ID, LOOKUP, MINUTE_TIME_ID, TIME_ID, FactColumn, FactSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _referenced_dimension(col: FactColumn) -> str:
    if col.kind == LOOKUP:
        return col.dimension
    return hospital.CALENDAR if col.kind == DATE_ID else hospital.CLOCK


def _id_columns(spec: FactSpec) -> list[FactColumn]:
    return [c for c in spec.columns if c.kind in (LOOKUP, DATE_ID, TIME_ID, MINUTE_TIME_ID)]


# -- referential integrity --------------------------------------------------------
def dangling_ids(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per fact and id column: non-null ids that match no id of the referenced dimension.

    Each fact is scanned once: its id columns are unpivoted into (column, id)
    pairs and counted per distinct id before the anti join against the
    dimension ids, so the join sees distinct ids rather than fact rows.
    """
    dims = {}
    for name in [hospital.CALENDAR, hospital.CLOCK, *hospital.DIMENSIONS]:
        d = stored(spark, warehouse, name)
        id_col = "date_id" if name == hospital.CALENDAR else "time_id" if name == hospital.CLOCK \
            else hospital.DIMENSIONS[name].id_column
        dims[name] = d.select(F.lit(name).alias("dimension_name"), F.col(id_col).cast("bigint").alias("id"))
    all_ids = _union(list(dims.values()))
    frames, expected = [], []
    for fact in hospital.FACT_LOAD_ORDER:
        spec = hospital.FACTS[fact]
        cols = _id_columns(spec)
        mapping = spark.createDataFrame(
            [(fact, c.name, _referenced_dimension(c)) for c in cols],
            "fact_name string, id_column string, dimension_name string",
        )
        expected.append(mapping)
        f = stored(spark, warehouse, fact)
        pairs = f.unpivot([], [c.name for c in cols], "id_column", "id").where(F.col("id").isNotNull())
        counted = pairs.groupBy("id_column", "id").agg(F.count(F.lit(1)).alias("n"))
        counted = counted.join(F.broadcast(mapping), "id_column")
        frames.append(counted.join(all_ids, ["dimension_name", "id"], "left_anti"))
    missing = _union(frames).groupBy("fact_name", "id_column").agg(F.sum("n").alias("dangling"))
    return _union(expected).join(missing, ["fact_name", "id_column"], "left").select(
        "fact_name", "id_column", "dimension_name", F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling")
    )


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole warehouse, then count dangling foreign ids per fact column."""
    wh = fresh_warehouse(spark, "referential_integrity_audit")
    load_warehouse(spark, SourceCatalog(source_dir), wh)
    return dangling_ids(spark, wh)


# -- lookup misses -----------------------------------------------------------------
def _id_source_value(col: FactColumn):
    """The text an id column is resolved from, as the fact defines it."""
    src = F.col(col.source)
    if col.kind == LOOKUP:
        return src
    if col.kind == DATE_ID:
        return stamp_date(src)
    if col.kind == TIME_ID:
        return stamp_time(src)
    return minute_time(src)


def _stacked(wide: DataFrame, fact: str, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of ``<column>__<field>`` values into one row per column."""
    parts = ", ".join(", ".join([f"'{c}'"] + [f"`{c}__{f}`" for f in fields]) for c in columns)
    return wide.selectExpr(
        f"'{fact}' AS fact_name", f"stack({len(columns)}, {parts}) AS (id_column, {', '.join(fields)})"
    )


def lookup_misses(spark: SparkSession, sources: SourceCatalog, warehouse: Warehouse) -> DataFrame:
    """Per fact and id column: source values that are null, and non-null values that miss.

    One pass per fact: the fact rows are built against the stored dimensions with
    each id's source value carried alongside, then counted in one aggregation.
    """
    dims = stored_dimensions(spark, warehouse, list(hospital.DIMENSIONS))
    frames = []
    for fact in hospital.FACT_LOAD_ORDER:
        spec = hospital.FACTS[fact]
        cols = _id_columns(spec)
        extra = {f"_value_{c.name}": _id_source_value(c) for c in cols}
        rows = fact_rows(sources.read(spark, spec.source, spec.source_paths()), spec, dims, hospital.DIMENSIONS, extra=extra)
        aggs = []
        for c in cols:
            value = F.col(f"_value_{c.name}")
            aggs += [
                F.count(F.when(value.isNull(), 1)).alias(f"{c.name}__source_nulls"),
                F.count(F.when(value.isNotNull() & F.col(c.name).isNull(), 1)).alias(f"{c.name}__misses"),
            ]
        frames.append(_stacked(rows.agg(*aggs), fact, [c.name for c in cols], ["source_nulls", "misses"]))
    return _union(frames).select(
        "fact_name", "id_column", F.col("source_nulls").cast("bigint"), F.col("misses").cast("bigint")
    )


def lookup_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dimensions a full load stores, then count null and unmatched lookup values.

    Only the dimensions are read by the count, so only they are loaded.
    """
    sources = SourceCatalog(source_dir)
    wh = fresh_warehouse(spark, "lookup_miss_report")
    load_dimensions(spark, sources, wh, list(hospital.DIMENSIONS))
    return lookup_misses(spark, sources, wh)


# -- fan-out ------------------------------------------------------------------------
def fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each lookup on a column that is not its dimension's whole key: ambiguity and row growth.

    ambiguous_values: distinct non-null source values matching two or more
    members. extra_rows: rows a keep-every-match lookup would add. Source values
    are counted per distinct value before joining the per-value match counts.
    """
    sources = SourceCatalog(source_dir)
    wh = fresh_warehouse(spark, "fanout_report")
    ambiguous = [(f, c) for f in hospital.FACT_LOAD_ORDER for c in hospital.FACTS[f].lookups if not c.unique]
    load_dimensions(spark, sources, wh, sorted({c.dimension for _, c in ambiguous}))
    frames = []
    for fact, col in ambiguous:
        spec = hospital.FACTS[fact]
        grain = fact_source_rows(sources.read(spark, spec.source), spec)
        values = grain.select(F.col(col.source).alias("v")).where(F.col("v").isNotNull())
        per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
        dim = stored(spark, wh, col.dimension)
        matches = dim.where(F.col(col.dim_column).isNotNull()).groupBy(F.col(col.dim_column).alias("v")).agg(
            F.count(F.lit(1)).alias("matches")
        ).where(F.col("matches") >= 2)
        joined = per_value.join(matches, "v")
        frames.append(joined.agg(
            F.count(F.lit(1)).alias("ambiguous_values"),
            F.sum((F.col("matches") - 1) * F.col("rows")).alias("extra_rows"),
        ).select(F.lit(fact).alias("fact_name"), F.lit(col.name).alias("id_column"), "ambiguous_values",
                 F.coalesce(F.col("extra_rows"), F.lit(0)).alias("extra_rows")))
    return _union(frames).select("fact_name", "id_column", F.col("ambiguous_values").cast("bigint"),
                                 F.col("extra_rows").cast("bigint"))


# -- stamps ------------------------------------------------------------------------
STAMP_COLUMNS = (
    ("treatments", "synced_at"), ("treatments", "received_at"),
    ("treatments", "stays.entered_at"), ("treatments", "stays.exited_at"),
    ("treatments", "stays.transferred_at"), ("treatments", "stays.died_at"),
    ("service_orders", "ordered_at"), ("service_orders", "sampled_at"),
    ("service_orders", "resulted_at"), ("service_orders", "synced_at"),
    ("invoice_lines", "ordered_at"), ("lab_tests", "synced_at"), ("lab_tests", "ordered_at"),
)


def _stamp_profile(df: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    aggs = []
    for name, path in columns.items():
        v = F.col(path)
        aggs += [
            F.count(F.lit(1)).alias(f"{name}__n_values"),
            F.count(F.when(v.isNull(), 1)).alias(f"{name}__nulls"),
            F.count(F.when(v.rlike(r"^[0-9]{14}\z"), 1)).alias(f"{name}__digits_14"),
            F.count(F.when(v.rlike(r"^[0-9]{12}\z"), 1)).alias(f"{name}__digits_12"),
            F.count(date_id(stamp_date(v))).alias(f"{name}__date_resolved"),
        ]
    fields = ["n_values", "nulls", "digits_14", "digits_12", "date_resolved"]
    parts = ", ".join(", ".join([f"'{c}'"] + [f"`{c}__{f}`" for f in fields]) for c in columns)
    return df.agg(*aggs).selectExpr(
        f"'{table}' AS table_name", f"stack({len(columns)}, {parts}) AS (column_name, {', '.join(fields)})"
    )


def stamp_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per packed stamp column: values, nulls, 14- and 12-digit values, values that resolve to a day."""
    sources = SourceCatalog(source_dir)
    by_table: dict[str, list[str]] = {}
    for table, column in STAMP_COLUMNS:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        df = sources.read(spark, table, columns)
        flat = {c: c for c in columns if not c.startswith("stays.")}
        nested = {c: "s." + c.split(".", 1)[1] for c in columns if c.startswith("stays.")}
        if flat:
            frames.append(_stamp_profile(df, table, flat))
        if nested:
            stays = df.select(F.explode("stays").alias("s"))
            frames.append(_stamp_profile(stays, table, nested))
    out = _union(frames)
    return out.select("table_name", "column_name", *[F.col(c).cast("bigint") for c in
                      ["n_values", "nulls", "digits_14", "digits_12", "date_resolved"]])


# -- dimension conflicts ----------------------------------------------------------------
CONFLICT_DIMENSIONS = (
    "dim_patient", "dim_department", "dim_room", "dim_doctor", "dim_service", "dim_receipt_type",
    "dim_ingredient", "dim_service_type", "dim_procedure_type", "dim_payment_method", "dim_payer",
    "dim_commune", "dim_district", "dim_occupation",
)


def dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension with attributes beside a one-column key: keys, and keys whose rows disagree.

    Distinct (key, attribute tuple) pairs are counted per key; a key with two or
    more distinct tuples is a conflict that a one-row-per-key load resolves
    silently.
    """
    sources = SourceCatalog(source_dir)
    frames = []
    for name in CONFLICT_DIMENSIONS:
        spec = hospital.DIMENSIONS[name]
        src = sources.read(spark, spec.source)
        grain = explode_chain(src, spec.explode) if spec.explode else src
        cols = grain.select(*[F.col(spec.source_path(c)).alias(c) for c in spec.columns])
        tuples = cols.distinct().groupBy(*spec.key).agg(F.count(F.lit(1)).alias("versions"))
        frames.append(tuples.agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count(F.when(F.col("versions") >= 2, 1)).alias("conflicting_keys"),
        ).select(F.lit(name).alias("dimension_name"), F.col("n_keys").cast("bigint"),
                 F.col("conflicting_keys").cast("bigint")))
    return _union(frames)


# -- duplicate documents ----------------------------------------------------------------
def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection: rows, distinct and repeated document ids, and surplus identical rows.

    One scan per collection: whole rows are grouped with their copy counts
    (identical copies combine before the shuffle), and that smaller result is
    grouped again per document id.
    """
    sources = SourceCatalog(source_dir)
    frames = []
    for name in hospital.COLLECTION_NAMES:
        df = sources.read(spark, name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_doc = copies.groupBy("doc_id").agg(
            F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("versions")
        )
        stats = per_doc.agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("distinct_doc_ids"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_doc_ids"),
            F.sum("versions").alias("distinct_rows"),
        )
        n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
        frames.append(stats.select(
            F.lit(name).alias("table_name"),
            n_rows.cast("bigint").alias("n_rows"),
            F.col("distinct_doc_ids").cast("bigint"),
            F.col("repeated_doc_ids").cast("bigint"),
            (n_rows - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("bigint").alias("surplus_identical_rows"),
        ))
    return _union(frames)


# -- late synchronisation ------------------------------------------------------------
LATE_SYNC_DAYS = 30
LATE_SYNC_PAIRS = (("treatments", "received_at"), ("service_orders", "ordered_at"), ("lab_tests", "ordered_at"))


def late_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection: rows whose sync day is more than 30 days after the activity day."""
    sources = SourceCatalog(source_dir)
    frames = []
    for table, activity in LATE_SYNC_PAIRS:
        df = sources.read(spark, table)
        lag = date_id(stamp_date(F.col("synced_at"))) - date_id(stamp_date(F.col(activity)))
        frames.append(df.select(lag.alias("lag")).agg(
            F.count("lag").alias("rows_compared"),
            F.count(F.when(F.col("lag") > LATE_SYNC_DAYS, 1)).alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
        ).select(F.lit(table).alias("table_name"), F.col("rows_compared").cast("bigint"),
                 F.col("late_rows").cast("bigint"), F.col("max_lag_days").cast("bigint")))
    return _union(frames)


# -- reference statements (DuckDB) ------------------------------------------------------
def _dimension_ids_sql(name: str) -> str:
    if name == hospital.CALENDAR:
        return "SELECT CAST(range AS BIGINT) AS id FROM range(50039)"
    if name == hospital.CLOCK:
        return "SELECT CAST(range AS BIGINT) AS id FROM range(86400)"
    spec = hospital.DIMENSIONS[name]
    return f"SELECT {spec.id_column} AS id FROM ({dimension_sql(spec)})"


def _referential_sql() -> str:
    parts = []
    for fact in hospital.FACT_LOAD_ORDER:
        spec = hospital.FACTS[fact]
        rows = fact_sql(spec)
        for c in _id_columns(spec):
            dim = _referenced_dimension(c)
            parts.append(
                f"SELECT '{fact}' AS fact_name, '{c.name}' AS id_column, '{dim}' AS dimension_name, "
                f"CAST(count(*) FILTER (WHERE {c.name} IS NOT NULL AND {c.name} NOT IN ({_dimension_ids_sql(dim)})) AS BIGINT)"
                f" AS dangling FROM ({rows})"
            )
    return " UNION ALL ".join(parts)


def _lookup_miss_sql() -> str:
    parts = []
    for fact in hospital.FACT_LOAD_ORDER:
        spec = hospital.FACTS[fact]
        rows = fact_sql(spec, with_values=True)
        for c in _id_columns(spec):
            parts.append(
                f"SELECT '{fact}' AS fact_name, '{c.name}' AS id_column, "
                f"CAST(count(*) FILTER (WHERE _value_{c.name} IS NULL) AS BIGINT) AS source_nulls, "
                f"CAST(count(*) FILTER (WHERE _value_{c.name} IS NOT NULL AND {c.name} IS NULL) AS BIGINT) AS misses "
                f"FROM ({rows})"
            )
    return " UNION ALL ".join(parts)


def _fanout_sql() -> str:
    parts = []
    for fact in hospital.FACT_LOAD_ORDER:
        spec = hospital.FACTS[fact]
        src = spec.source if spec.explode is None else f"(SELECT *, unnest({spec.explode[0]}) AS {spec.explode[1]} FROM {spec.source})"
        for c in spec.lookups:
            if c.unique:
                continue
            dim = hospital.DIMENSIONS[c.dimension]
            parts.append(
                f"SELECT '{fact}' AS fact_name, '{c.name}' AS id_column, CAST(count(*) AS BIGINT) AS ambiguous_values, "
                f"CAST(coalesce(sum((m.matches - 1) * v.n), 0) AS BIGINT) AS extra_rows "
                f"FROM (SELECT {c.source} AS v, count(*) AS n FROM {src} WHERE {c.source} IS NOT NULL GROUP BY 1) v "
                f"JOIN (SELECT {c.dim_column} AS v, count(*) AS matches FROM ({dimension_sql(dim)}) "
                f"WHERE {c.dim_column} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) m USING (v)"
            )
    return " UNION ALL ".join(parts)


def _stamp_quality_sql() -> str:
    parts = []
    for table, column in STAMP_COLUMNS:
        if column.startswith("stays."):
            leaf = column.split(".", 1)[1]
            src, v = f"(SELECT unnest(stays) AS s FROM {table})", f"s.{leaf}"
        else:
            src, v = table, column
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS n_values, "
            f"CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(*) FILTER (WHERE regexp_full_match({v}, '[0-9]{{14}}')) AS BIGINT) AS digits_14, "
            f"CAST(count(*) FILTER (WHERE regexp_full_match({v}, '[0-9]{{12}}')) AS BIGINT) AS digits_12, "
            f"CAST(count({sql_date_id(f'substring({v}, 1, 8)')}) AS BIGINT) AS date_resolved FROM {src}"
        )
    return " UNION ALL ".join(parts)


def _conflict_sql() -> str:
    parts = []
    for name in CONFLICT_DIMENSIONS:
        spec = hospital.DIMENSIONS[name]
        src = spec.source if not spec.explode else f"(SELECT *, unnest(stays) AS s FROM {spec.source})"
        cols = ", ".join(f"{spec.source_path(c)} AS {c}" for c in spec.columns)
        key = ", ".join(spec.key)
        parts.append(
            f"SELECT '{name}' AS dimension_name, CAST(count(*) AS BIGINT) AS n_keys, "
            f"CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_keys FROM "
            f"(SELECT {key}, count(*) AS versions FROM (SELECT DISTINCT {cols} FROM {src}) GROUP BY {key})"
        )
    return " UNION ALL ".join(parts)


def _duplicate_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows, "
        f"CAST((SELECT count(DISTINCT doc_id) FROM {t}) AS BIGINT) AS distinct_doc_ids, "
        f"CAST((SELECT count(*) FROM (SELECT doc_id FROM {t} GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_doc_ids, "
        f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS surplus_identical_rows"
        for t in hospital.COLLECTION_NAMES
    )


def _late_sync_sql() -> str:
    parts = []
    for table, activity in LATE_SYNC_PAIRS:
        lag = f"({sql_date_id('substring(synced_at, 1, 8)')} - {sql_date_id(f'substring({activity}, 1, 8)')})"
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(count(lag) AS BIGINT) AS rows_compared, "
            f"CAST(count(*) FILTER (WHERE lag > {LATE_SYNC_DAYS}) AS BIGINT) AS late_rows, "
            f"CAST(max(lag) AS BIGINT) AS max_lag_days FROM (SELECT {lag} AS lag FROM {table})"
        )
    return " UNION ALL ".join(parts)


# Dangling foreign ids per fact column after a full load (0 everywhere when correct).
DANGLING_IDS_SQL = _referential_sql()
# Null and unmatched lookup values per fact column.
LOOKUP_MISSES_SQL = _lookup_miss_sql()
# Ambiguous values and extra rows per non-key lookup.
FANOUT_SQL = _fanout_sql()
# Profile of every packed stamp column.
STAMP_QUALITY_SQL = _stamp_quality_sql()
# Keys whose source rows disagree, per dimension with attributes.
DIMENSION_CONFLICTS_SQL = _conflict_sql()
# Repeated document ids and identical rows per collection.
DUPLICATE_DOCUMENTS_SQL = _duplicate_sql()
# Late synchronisation per collection.
LATE_SYNC_SQL = _late_sync_sql()


# -- orders without a treatment record ---------------------------------------------------
def orders_without_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per facility and order month: service orders, and those whose patient code has no treatment record.

    Treatment patient codes are reduced to distinct values (combined before the
    shuffle) and joined to the orders; a null code never matches. The month is
    characters 1-6 of the order stamp.
    """
    sources = SourceCatalog(source_dir)
    orders = sources.read(spark, "service_orders", ["facility_name", "patient_code", "ordered_at"])
    known = (sources.read(spark, "treatments", ["patient_code"]).where(F.col("patient_code").isNotNull())
             .distinct().withColumn("_treated", F.lit(True)))
    joined = orders.join(known, "patient_code", "left")
    return joined.groupBy("facility_name", F.substring("ordered_at", 1, 6).alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("_treated").isNull(), 1)).alias("n_without_treatment"),
    )


# Reference statement (DuckDB) for orders without a treatment record.
ORDERS_WITHOUT_TREATMENT_SQL = """
SELECT o.facility_name, substring(o.ordered_at, 1, 6) AS order_month, count(*) AS n_orders,
       count(*) FILTER (WHERE t.patient_code IS NULL) AS n_without_treatment
FROM service_orders o
LEFT JOIN (SELECT DISTINCT patient_code FROM treatments WHERE patient_code IS NOT NULL) t
  ON t.patient_code = o.patient_code
GROUP BY 1, 2
"""


# -- patient attribute drift ---------------------------------------------------------------
def patient_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient attribute: patient codes, and codes whose records carry two or more values.

    Null is one value and one code. One scan: a generator emits an
    ``(attribute, code, value as text)`` tuple per attribute, distinct tuples
    combine before the shuffle, and a second count per (attribute, code) finds
    the drifting codes. It shows what the patient dimension's smallest-tuple
    rule settles silently, attribute by attribute.
    """
    spec = hospital.PATIENT
    treatments = SourceCatalog(source_dir).read(spark, "treatments", list(spec.columns))
    code = spec.key[0]
    tagged = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in spec.attributes
    ])).alias("t")
    values = treatments.select(F.col(code).alias("code"), tagged).select("t.attribute", "code", "t.value").distinct()
    per_code = values.groupBy("attribute", "code").agg(F.count(F.lit(1)).alias("values"))
    return per_code.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count(F.when(F.col("values") >= 2, 1)).alias("drifting_patients"),
    )


# Reference statement (DuckDB) for patient attribute drift.
PATIENT_ATTRIBUTE_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, count(*) AS n_patients, count(*) FILTER (WHERE n >= 2) AS drifting_patients "
    f"FROM (SELECT patient_code, count(*) AS n FROM (SELECT DISTINCT patient_code, CAST({a} AS VARCHAR) AS v "
    f"FROM treatments) GROUP BY patient_code)"
    for a in hospital.PATIENT.attributes
)
