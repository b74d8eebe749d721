"""Reference SQL (DuckDB dialect) stating what the dimension and fact loads return.

Each constant is a plain SQL statement over the source collections registered as
views under their names. They serve as independent checks of the Spark jobs:
window functions and joins in one engine against distributed operators in the
other. Fact statements omit the row id, whose assignment is open.
"""

from __future__ import annotations

from starloom.plans import hospital
from starloom.specs import (
    COPY,
    DATE_ID,
    DATE_TEXT,
    LOOKUP,
    MINUTE_TIME_ID,
    TIME_ID,
    TIME_TEXT,
    DimensionSpec,
    FactSpec,
)


def sql_date_id(text: str) -> str:
    """Calendar id of ``yyyyMMdd`` text in DuckDB, null unless a real day in 1900-2036."""
    d = f"CAST(try_strptime({text}, '%Y%m%d') AS DATE)"
    n = f"date_diff('day', DATE '1900-01-01', {d})"
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {n} BETWEEN 0 AND 50038 "
            f"THEN CAST({n} AS BIGINT) END)")


def sql_time_id(text: str) -> str:
    """Clock id of ``HHmmss`` text in DuckDB, null unless a valid time of day."""
    return (f"(CASE WHEN regexp_full_match({text}, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') THEN "
            f"CAST(substring({text}, 1, 2) AS BIGINT) * 3600 + CAST(substring({text}, 3, 2) AS BIGINT) * 60 "
            f"+ CAST(substring({text}, 5, 2) AS BIGINT) END)")


def sql_minute_time(text: str) -> str:
    """The minute-stamp clock key rule in DuckDB (``None00`` for null, ``0`` when short)."""
    return (f"(CASE WHEN {text} IS NULL THEN 'None00' WHEN length({text}) < 4 THEN '0' "
            f"ELSE right({text}, 4) || '00' END)")


def _source_sql(spec_source: str, explode: tuple[tuple[str, str], ...] | tuple[str, str] | None) -> str:
    if not explode:
        return spec_source
    steps = explode if isinstance(explode[0], tuple) else (explode,)
    array, alias = steps[0]
    return f"(SELECT *, unnest({array}) AS {alias} FROM {spec_source})"


def dimension_sql(spec: DimensionSpec) -> str:
    """Members of an extracted dimension with ids in key order, null first."""
    src = _source_sql(spec.source, spec.explode)
    proj = ", ".join(f"{spec.source_path(c)} AS {c}" for c in spec.columns)
    keys = ", ".join(spec.key)
    key_order = ", ".join(f"{k} NULLS FIRST" for k in spec.key)
    if spec.attributes:
        attr_order = ", ".join(f"{a} NULLS FIRST" for a in spec.attributes)
        members = (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
                   f"ORDER BY {attr_order}) AS _rn FROM (SELECT {proj} FROM {src})) WHERE _rn = 1")
    else:
        members = f"SELECT DISTINCT {proj} FROM {src}"
    cols = ", ".join(spec.columns)
    return (f"SELECT {cols}, CAST(row_number() OVER (ORDER BY {key_order}) - 1 AS BIGINT) AS {spec.id_column} "
            f"FROM ({members})")


def fact_id_source_sql(c, v: str) -> str:
    """The text an id column is resolved from (lookup value or derived stamp text)."""
    if c.kind == LOOKUP:
        return v
    if c.kind == DATE_ID:
        return f"substring({v}, 1, 8)"
    if c.kind == TIME_ID:
        return f"substring({v}, 9, 6)"
    return sql_minute_time(v)


def fact_sql(spec: FactSpec, with_values: bool = False, every_match: bool = False) -> str:
    """Fact rows without the row id; ambiguous lookups take the smallest id.

    With ``with_values`` each id column ``x`` also gets ``_value_x``, the text it
    was resolved from. With ``every_match`` ambiguous lookups keep one row per
    matching member instead of the smallest id.
    """
    src = _source_sql(spec.source, spec.explode)
    joins, exprs = [], []
    for i, c in enumerate(spec.columns):
        v = f"f.{c.source}"
        if with_values and c.kind in (LOOKUP, DATE_ID, TIME_ID, MINUTE_TIME_ID):
            exprs.append(f"{fact_id_source_sql(c, v)} AS _value_{c.name}")
        if c.kind == COPY:
            exprs.append(f"{v} AS {c.name}")
        elif c.kind == DATE_TEXT:
            exprs.append(f"substring({v}, 1, 8) AS {c.name}")
        elif c.kind == TIME_TEXT:
            exprs.append(f"substring({v}, 9, 6) AS {c.name}")
        elif c.kind == DATE_ID:
            exprs.append(f"{sql_date_id(f'substring({v}, 1, 8)')} AS {c.name}")
        elif c.kind == TIME_ID:
            exprs.append(f"{sql_time_id(f'substring({v}, 9, 6)')} AS {c.name}")
        elif c.kind == MINUTE_TIME_ID:
            exprs.append(f"{sql_time_id(sql_minute_time(v))} AS {c.name}")
        elif c.kind == LOOKUP:
            dim = hospital.DIMENSIONS[c.dimension]
            if every_match and not c.unique:
                table = (f"SELECT {c.dim_column} AS v, {dim.id_column} AS id FROM ({dimension_sql(dim)}) "
                         f"WHERE {c.dim_column} IS NOT NULL")
            else:
                table = (f"SELECT {c.dim_column} AS v, min({dim.id_column}) AS id FROM ({dimension_sql(dim)}) "
                         f"WHERE {c.dim_column} IS NOT NULL GROUP BY 1")
            joins.append(f"LEFT JOIN ({table}) l{i} ON l{i}.v = {v}")
            exprs.append(f"l{i}.id AS {c.name}")
    return f"SELECT {', '.join(exprs)} FROM {src} f {' '.join(joins)}"


# One statement per extracted dimension, named for the dimension it computes.
PATIENT_DIMENSION_SQL = dimension_sql(hospital.PATIENT)
DEPARTMENT_DIMENSION_SQL = dimension_sql(hospital.DEPARTMENT)
ROOM_DIMENSION_SQL = dimension_sql(hospital.ROOM)
DOCTOR_DIMENSION_SQL = dimension_sql(hospital.DOCTOR)
FACILITY_DIMENSION_SQL = dimension_sql(hospital.FACILITY)
SERVICE_DIMENSION_SQL = dimension_sql(hospital.SERVICE)
GENDER_DIMENSION_SQL = dimension_sql(hospital.GENDER)
RECORD_TYPE_DIMENSION_SQL = dimension_sql(hospital.RECORD_TYPE)
RECEIPT_TYPE_DIMENSION_SQL = dimension_sql(hospital.RECEIPT_TYPE)
INGREDIENT_DIMENSION_SQL = dimension_sql(hospital.INGREDIENT)
ETHNICITY_DIMENSION_SQL = dimension_sql(hospital.ETHNICITY)
SERVICE_TYPE_DIMENSION_SQL = dimension_sql(hospital.SERVICE_TYPE)
PROCEDURE_TYPE_DIMENSION_SQL = dimension_sql(hospital.PROCEDURE_TYPE)
PAYMENT_METHOD_DIMENSION_SQL = dimension_sql(hospital.PAYMENT_METHOD)
PAYER_DIMENSION_SQL = dimension_sql(hospital.PAYER)
UNIT_DIMENSION_SQL = dimension_sql(hospital.UNIT)
SERVICE_GROUP_DIMENSION_SQL = dimension_sql(hospital.SERVICE_GROUP)
STATUS_DIMENSION_SQL = dimension_sql(hospital.STATUS)
DISPOSITION_DIMENSION_SQL = dimension_sql(hospital.DISPOSITION)
DISCHARGE_MODE_DIMENSION_SQL = dimension_sql(hospital.DISCHARGE_MODE)
COMMUNE_DIMENSION_SQL = dimension_sql(hospital.COMMUNE)
DISTRICT_DIMENSION_SQL = dimension_sql(hospital.DISTRICT)
OCCUPATION_DIMENSION_SQL = dimension_sql(hospital.OCCUPATION)
ADMISSION_CATEGORY_DIMENSION_SQL = dimension_sql(hospital.ADMISSION_CATEGORY)
EXIT_DIAGNOSIS_DIMENSION_SQL = dimension_sql(hospital.EXIT_DIAGNOSIS)
ENTRY_DIAGNOSIS_DIMENSION_SQL = dimension_sql(hospital.ENTRY_DIAGNOSIS)
DISCHARGE_DIAGNOSIS_DIMENSION_SQL = dimension_sql(hospital.DISCHARGE_DIAGNOSIS)

# Fact rows without their row ids.
SERVICE_ORDER_FACT_ROWS_SQL = fact_sql(hospital.SERVICE_ORDER)
INVOICE_LINE_FACT_ROWS_SQL = fact_sql(hospital.INVOICE_LINE)
LAB_TEST_FACT_ROWS_SQL = fact_sql(hospital.LAB_TEST)
SERVICE_ORDER_EVERY_MATCH_ROWS_SQL = fact_sql(hospital.SERVICE_ORDER, every_match=True)
TREATMENT_STAY_FACT_ROWS_SQL = fact_sql(hospital.TREATMENT_STAY)

# Calendar and clock, generated.
CALENDAR_SQL = """
SELECT strftime(d, '%Y%m%d') AS date_key, CAST(date_diff('day', DATE '1900-01-01', d) AS BIGINT) AS date_id,
       strftime(d, '%d') AS day, strftime(d, '%m') AS month, strftime(d, '%Y') AS year
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '1900-01-01', DATE '2037-01-01', INTERVAL 1 DAY))
"""
CLOCK_SQL = """
SELECT lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0')
       || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS time_key,
       CAST(s AS BIGINT) AS time_id, lpad(CAST(s // 3600 AS VARCHAR), 2, '0') AS hour
FROM (SELECT range AS s FROM range(86400))
"""
