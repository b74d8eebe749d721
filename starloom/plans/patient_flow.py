"""How patients move through the hospitals: what is known of them over time, who is in which
department each day, and who comes back soon.

Rows are reduced to at most one for each day and key before they are put in order. The
calendar has 50,039 days, which bounds what one task must sort for any patient or department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.stamps import date_id, stamp_date, stamp_time, time_id
from starloom.operators.history import versions
from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.plans.loads import load_dimensions, load_facts
from starloom.plans.reference_sql import DEPARTMENT_DIMENSION_SQL, TREATMENT_STAY_FACT_ROWS_SQL, sql_date_id, sql_time_id
from starloom.sources.documents import SourceCatalog

PATIENT_ATTRIBUTES = ("family_name", "middle_name", "given_name", "birth_year", "phone", "house_number", "nationality")
READMISSION_DAYS = 30

_STATE = ", ".join(PATIENT_ATTRIBUTES)
# Reference statement (DuckDB) for the versions of patients.
PATIENT_HISTORY_SQL = f"""
WITH records AS (
  SELECT patient_code, {_STATE},
         CASE WHEN regexp_full_match(synced_at, '[0-9]{{14}}') AND {sql_date_id('substring(synced_at, 1, 8)')} IS NOT NULL
               AND {sql_time_id('substring(synced_at, 9, 6)')} IS NOT NULL THEN synced_at END AS valid_from
  FROM treatments
), stamps AS (
  SELECT patient_code, valid_from, {', '.join(f'min({a}) AS {a}' for a in PATIENT_ATTRIBUTES)} FROM records GROUP BY ALL
), states AS (
  SELECT patient_code, valid_from, {', '.join(f'last_value({a} IGNORE NULLS) OVER so_far AS {a}' for a in PATIENT_ATTRIBUTES)}
  FROM stamps WINDOW so_far AS (PARTITION BY patient_code ORDER BY valid_from NULLS FIRST ROWS UNBOUNDED PRECEDING)
), compared AS (
  SELECT *, row_number() OVER in_time = 1 OR row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER in_time AS changed
  FROM states WINDOW in_time AS (PARTITION BY patient_code ORDER BY valid_from NULLS FIRST)
)
SELECT patient_code, CAST(row_number() OVER in_time AS INTEGER) AS version, {_STATE}, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM compared WHERE changed WINDOW in_time AS (PARTITION BY patient_code ORDER BY valid_from NULLS FIRST)
"""

# Reference statement (DuckDB) for the daily census: every stay joined to each of its days.
DAILY_CENSUS_SQL = f"""
WITH dated AS (
  SELECT department_id, patient_id, {sql_date_id('entry_date')} AS entered, {sql_date_id('exit_date')} AS left_on
  FROM ({TREATMENT_STAY_FACT_ROWS_SQL}) f
), present AS (
  SELECT department_id, patient_id, entered, unnest(range(entered, greatest(entered, coalesce(left_on, entered)) + 1)) AS date_id
  FROM dated WHERE entered IS NOT NULL
)
SELECT p.department_id, d.department_name, p.date_id, count(*) AS stays_present,
       count(*) FILTER (p.entered = p.date_id) AS stays_entered, count(DISTINCT p.patient_id) AS patients_present
FROM present p LEFT JOIN ({DEPARTMENT_DIMENSION_SQL}) d USING (department_id)
GROUP BY ALL
"""

# Reference statement (DuckDB) for readmissions: every visit compared with the patient's others.
READMISSIONS_SQL = f"""
WITH stays AS (
  SELECT doc_id, patient_code, facility_code, unnest(stays) AS s FROM treatments WHERE patient_code IS NOT NULL
), visits AS (
  SELECT doc_id, patient_code, facility_code, min({sql_date_id('substring(s.entered_at, 1, 8)')}) AS first_day,
         max({sql_date_id('substring(s.exited_at, 1, 8)')}) AS last_day
  FROM stays GROUP BY ALL HAVING last_day >= first_day
), followed AS (
  SELECT *, EXISTS (SELECT 1 FROM visits o WHERE o.patient_code = v.patient_code
                    AND o.first_day BETWEEN v.last_day + 1 AND v.last_day + {READMISSION_DAYS}) AS again
  FROM visits v
)
SELECT facility_code, count(*) AS visits, count(*) FILTER (again) AS readmitted, readmitted / visits AS readmission_rate
FROM followed GROUP BY facility_code
"""


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of a patient's details with the time it held, from treatment records.

    The patient dimension keeps one row per patient; this keeps what changed. Records
    are placed by their synchronisation stamp, those without a proper one first.
    """
    records = SourceCatalog(source_dir).read(spark, "treatments", ["patient_code", "synced_at", *PATIENT_ATTRIBUTES])
    stamp = F.col("synced_at")
    proper = stamp.rlike(r"^[0-9]{14}\z") & date_id(stamp_date(stamp)).isNotNull() & time_id(stamp_time(stamp)).isNotNull()
    return versions(records.withColumn("synced_at", F.when(proper, stamp)), "patient_code", "synced_at", PATIENT_ATTRIBUTES)


def daily_department_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and patients present in each department on each day, over the loaded star."""
    wh = fresh_warehouse(spark, "daily_department_census")
    sources, spec = SourceCatalog(source_dir), hospital.TREATMENT_STAY
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups}))
    load_facts(spark, sources, wh, [spec.name])
    return census(stored(spark, wh, spec.name), stored(spark, wh, "dim_department"))


def census(stays: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per department and day with a stay, from entry to exit day.

    A stay without an exit day, or with one before its entry, counts on its entry day.
    Stays are events at their two ends, summed up in the order of days; only the result
    has a row for each day. A patient's overlapping stays are cut first, so that each of
    their days is covered once.
    """
    entry, leaving = date_id("entry_date"), date_id("exit_date")
    dated = stays.select("department_id", "patient_id", entry.alias("first"), F.greatest(entry, F.coalesce(leaving, entry)).alias("last"))
    spans = dated.where("first is not null").groupBy("department_id", "patient_id", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    longest = spans.where("patient_id is not null").groupBy("department_id", "patient_id", "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy("department_id", "patient_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last").over(before), F.lit(-1))
    once = longest.withColumn("covered", covered).where("last > covered").withColumn("first", F.greatest("first", F.col("covered") + 1))

    def events(df: DataFrame, stay: Column, patient: Column) -> DataFrame:
        ends = F.array(
            F.struct(F.col("first").alias("day"), stay.alias("stays"), stay.alias("entered"), patient.alias("patients")),
            F.struct((F.col("last") + 1).alias("day"), (-stay).alias("stays"), F.lit(0).cast("long").alias("entered"), (-patient).alias("patients")),
        )
        return df.select("department_id", F.explode(ends).alias("e")).select("department_id", "e.*")

    none = F.lit(0).cast("long")
    changes = events(spans, F.col("n"), none).unionByName(events(once, none, F.lit(1).cast("long")))
    daily = changes.groupBy("department_id", "day").agg(*[F.sum(c).alias(c) for c in ("stays", "entered", "patients")])
    in_time = Window.partitionBy("department_id").orderBy("day")
    levels = daily.select(
        "department_id", "day", "entered", (F.lead("day").over(in_time) - 1).alias("until"),
        F.sum("stays").over(in_time).alias("stays_present"), F.sum("patients").over(in_time).alias("patients_present"),
    ).where("stays_present > 0")
    days = levels.withColumn("date_id", F.explode(F.sequence("day", "until")))
    return days.join(departments.select("department_id", "department_name"), "department_id", "left").select(
        "department_id", "department_name", "date_id", "stays_present",
        F.when(F.col("date_id") == F.col("day"), F.col("entered")).otherwise(0).alias("stays_entered"), "patients_present",
    )


def readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital visits per facility, and how many the patient followed by another within 30 days.

    A visit lasts from the first entry to the last exit of a treatment record's stays.
    """
    records = SourceCatalog(source_dir).read(spark, "treatments", ["patient_code", "facility_code", "stays.entered_at", "stays.exited_at"])
    first = F.array_min(F.transform("stays", lambda s: date_id(stamp_date(s["entered_at"]))))
    last = F.array_max(F.transform("stays", lambda s: date_id(stamp_date(s["exited_at"]))))
    visits = records.select("patient_code", "facility_code", first.alias("first"), last.alias("last")).where("patient_code is not null and last >= first")
    ended = visits.groupBy("patient_code", "facility_code", "last").agg(F.count(F.lit(1)).alias("visits"))
    marks = F.array(F.struct(F.col("first").alias("day"), F.lit(True).alias("starts")), F.struct(F.col("last").alias("day"), F.lit(False).alias("starts")))
    days = visits.select("patient_code", F.explode(marks).alias("m")).groupBy("patient_code", F.col("m.day").alias("last")).agg(F.max("m.starts").alias("starts"))
    # From the last day back, the start seen last is the next one in time.
    later = Window.partitionBy("patient_code").orderBy(F.desc("last")).rowsBetween(Window.unboundedPreceding, -1)
    following = days.withColumn("next", F.last(F.when(F.col("starts"), F.col("last")), ignorenulls=True).over(later))
    again = F.when(F.col("next") - F.col("last") <= READMISSION_DAYS, F.col("visits")).otherwise(0)
    found = ended.join(following, ["patient_code", "last"]).groupBy("facility_code").agg(F.sum("visits").alias("visits"), F.sum(again).alias("readmitted"))
    return found.withColumn("readmission_rate", F.col("readmitted") / F.col("visits"))
