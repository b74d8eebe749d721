"""Exact duplicate texts, safe against groups that hold a large part of the corpus.

Rows are combined three times: within the task that reads them, within salted
digest groups, and across the salts of a digest. Each stage groups by the digest
and the full normalised text, so two texts are one only when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import table, text_or_empty

#: Parts into which the copies of one text are dealt before they are combined.
SALTS = 256

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` with the row that stays of its equal texts.

    Texts are equal when identical after A-Z is lower-cased; null counts as empty.
    The largest ``doc_id`` of a group stays (``keep_id``; null only if all are
    null). Rows repeating that id and text are all marked ``kept``; rows without
    an id are kept only in groups without any id. ``group_size`` counts rows.
    """
    rows = docs.select(F.col("doc_id"), normalised(text_or_empty()).alias("_text")).select(
        "doc_id",
        F.sha2("_text", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("_salt"),
        "_text",
    )
    salted = rows.groupBy("text_sha256", "_salt", "_text").agg(F.max("doc_id").alias("_id"), F.count(F.lit(1)).alias("_rows"))
    whole = salted.groupBy("text_sha256", "_text").agg(
        F.max("_id").alias("keep_id"), F.sum("_rows").alias("group_size"), F.collect_set("_salt").alias("_salts")  # at most `salts` values
    )
    # One row per digest and salt: copies of a hot text meet their group in many tasks.
    groups = whole.select("text_sha256", F.explode("_salts").alias("_salt"), "keep_id", "group_size")
    return (
        rows.drop("_text")
        .join(groups, ["text_sha256", "_salt"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(table(spark, folder, "documents"))
