"""Members of a dimension that are one name in several spellings."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse, stored
from starloom.plans.loads import load_dimensions
from starloom.sources.documents import SourceCatalog

#: Dimensions whose key is a name that people type.
NAMED_DIMENSIONS = (
    "dim_department", "dim_service", "dim_payer", "dim_service_type", "dim_service_group", "dim_unit", "dim_ingredient",
    "dim_occupation", "dim_record_type", "dim_status", "dim_gender", "dim_disposition", "dim_admission_category", "dim_discharge_diagnosis",
)


def plain_name(name: str | None) -> str | None:
    """A name in composed Unicode and lower case, with single spaces; diacritics and punctuation stay."""
    return None if name is None else " ".join(unicodedata.normalize("NFC", name).lower().split())


@F.pandas_udf(StringType())
def _plain_names(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.map(plain_name, na_action="ignore")


def unified(members: DataFrame) -> DataFrame:
    """Adds ``unified_id`` to (dimension_name, member_id, member_name): the smallest id with the same plain name.

    Spark has no function for Unicode composition, so names pass through Python once:
    members are distinct, however many source rows use them.
    """
    same = Window.partitionBy("dimension_name", "_plain")
    return members.withColumn("_plain", _plain_names("member_name")).withColumn("unified_id", F.min("member_id").over(same)).drop("_plain")


def unify_member_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member of the dimensions keyed by a name, with the member that stands for its name."""
    wh = fresh_warehouse(spark, "unify_member_names")
    load_dimensions(spark, SourceCatalog(source_dir), wh, NAMED_DIMENSIONS)
    parts = []
    for name in NAMED_DIMENSIONS:
        spec = hospital.DIMENSIONS[name]
        key = F.col(spec.key[0])
        parts.append(stored(spark, wh, name).select(F.lit(name).alias("dimension_name"), F.col(spec.id_column).alias("member_id"), key.alias("member_name")))
    members = parts[0]
    for part in parts[1:]:
        members = members.unionByName(part)
    return unified(members)
