"""Treatment records released for research without naming patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.pseudonyms import pseudonym, stored_secret
from starloom.sources.documents import SourceCatalog

#: Distinct patients that a group of like records needs to be released.
LEAST_PATIENTS = 5
GROUP = ("birth_decade", "gender", "district_name")
RELEASED = ("record_type", "disposition", "discharge_diagnosis")

# Reference statement (DuckDB) for what is released, without the pseudonyms.
RELEASED_RECORDS_SQL = f"""
WITH records AS (
  SELECT patient_code, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS birth_decade, gender, district_name,
         {', '.join(RELEASED)}, CAST(coalesce(len(stays), 0) AS INTEGER) AS stay_count
  FROM treatments
)
SELECT * EXCLUDE (patients) FROM (
  SELECT *, count(DISTINCT patient_code) OVER (PARTITION BY {', '.join(GROUP)}) AS patients FROM records
) WHERE patients >= {LEAST_PATIENTS}
"""


def release(records: DataFrame, secret: bytes, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """Records with pseudonyms and coarse attributes, less those of groups with too few patients.

    A group shares decade of birth, gender and district (null like any value). Codes of
    one patient give one pseudonym; a null code gives null.
    """
    coarse = records.select(
        "patient_code", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"), "gender", "district_name",
        *RELEASED, F.greatest(F.coalesce(F.size("stays"), F.lit(0)), F.lit(0)).alias("stay_count"),
    )
    patients = coarse.where("patient_code is not null").select("patient_code", *GROUP).distinct()
    large = patients.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_patients)
    named = large.select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    kept = coarse.join(named, same[0] & same[1] & same[2], "left_semi")
    return kept.select(pseudonym(F.col("patient_code"), secret).alias("pseudonym"), *GROUP, *RELEASED, "stay_count")


def deidentified_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    """All treatment records that may be released, under this installation's secret."""
    paths = ["patient_code", "birth_year", "gender", "district_name", *RELEASED, "stays.entered_at"]
    return release(SourceCatalog(source_dir).read(spark, "treatments", paths), stored_secret(spark))
