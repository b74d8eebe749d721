"""Prepares a document corpus for training, stage by stage.

Each stage reads what the one before it kept and returns documents again; the
last one returns the packed pieces. ``run`` writes every stage to shared storage,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_dedup, near_dedup, packing, personal_data, toxicity
from starloom.llm.corpus import stored, table, text_or_empty
from starloom.llm.tokens import vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, doesn't reject."""
    return _apart(docs, lambda texts: toxicity.scored_documents(texts, table(spark, sf_dir, "labels")).where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat another line of the corpus."""
    return _counted(line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by marks of its kind."""

    def mask(texts: DataFrame) -> DataFrame:
        found = personal_data.find_personal_data(texts)
        return found.withColumn("text", personal_data.masked(F.col("text"), F.col("personal_data")))

    return _counted(_apart(docs, mask))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences, one row per piece."""
    return packing.pack_pieces(stored(packing.token_pieces(docs, vocabulary()), "token-pieces"))


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on ``doc_id`` and ``text``, while other columns keep out of the way of those that it adds."""
    renamed = {name: f"_own_{place}" for place, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    return work(docs.withColumnsRenamed(renamed)).select(*[F.col(renamed.get(name, name)).alias(name) for name in docs.columns])


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where it has that column, as long as the text now is."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length(text_or_empty()).cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
