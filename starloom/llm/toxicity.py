"""Toxicity scores by weak supervision.

Voters look at a labelled sample: a lexicon of insults, word and word-beginning
patterns that lean towards toxic texts, a voter for texts without any of them, and
the annotators themselves. A generative label model estimates, by expectation
maximisation, how often each voter speaks in toxic and in clean texts, discounts
voters that speak together, and gives every sampled text a posterior label. A
logistic classifier over the patterns is fitted to these posteriors and scores the
whole corpus.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, table, text_or_empty

#: Common English insults.
INSULTS = ("clown", "disgusting", "dumb", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic", "retard", "scum", "stupid", "trash", "vermin", "worthless")
#: Texts with a score of at least this count as toxic.
THRESHOLD = 0.3
#: Labelled texts used for training, and patterns taken from them.
SAMPLE_TEXTS = 12_000
MOST_PATTERNS = 400
#: Least log-likelihood ratio (G) of a pattern's lean towards toxic texts; chance reaches it once in 30,000 patterns.
LEAST_LEAN = 16.0
#: Length of the word beginnings that serve as patterns.
BEGINNING = 4
_WORD = re.compile(r"\w+")


def patterns(text: str) -> set[str]:
    """The text's words in lower case, and their beginnings marked with a star."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:BEGINNING] + "*" for w in words if len(w) >= BEGINNING}


def _training_patterns(docs: DataFrame, labels: DataFrame, sample_texts: int) -> DataFrame:
    """Per sampled text: its label and its patterns."""
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(patterns(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "patterns"])

    return texts.select(F.col("toxic").cast("int"), "text").mapInArrow(read, "toxic int, patterns array<string>")


def posterior_labels(votes: np.ndarray, annotated: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from voters (texts x voters, 1 or silent) and annotations.

    A voter's rates in toxic and clean texts are its accuracy. Voters that tend to
    speak in the same texts share one vote's weight by their correlation.
    """
    centred = votes - votes.mean(axis=0)
    spread = np.maximum(np.sqrt((centred**2).sum(axis=0)), 1e-9)
    together = centred.T @ centred / np.outer(spread, spread)
    weight = 1 / np.maximum(1, np.clip(together, 0, 1).sum(axis=0))
    belief = np.clip(annotated.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        prior = (toxic + 1) / (toxic + clean + 2)
        in_toxic, in_clean = (belief @ votes + 0.1) / (toxic + 0.2), ((1 - belief) @ votes + 0.1) / (clean + 0.2)
        right, wrong = (belief @ annotated + 1) / (toxic + 2), ((1 - belief) @ annotated + 1) / (clean + 2)
        says = np.where(annotated == 1, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(in_toxic / in_clean)) + says
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, targets: np.ndarray, steps: int = 400, rate: float = 0.5, decay: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier for soft targets, by gradient descent with per-weight rates."""
    targets = targets.astype(features.dtype)
    weights, bias = np.zeros(features.shape[1], dtype=features.dtype), 0.0
    seen, seen_bias = np.full_like(weights, 1e-8), 1e-8
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(features @ weights + bias))) - targets
        gradient, bias_gradient = error @ features / len(targets) + decay * weights, error.mean()
        seen, seen_bias = seen + gradient**2, seen_bias + bias_gradient**2
        weights -= rate * gradient / np.sqrt(seen)
        bias -= rate * bias_gradient / np.sqrt(seen_bias)
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[dict[str, float], float]:
    """Pattern weights and bias from ``labels`` (doc_id, toxic) over at most ``sample_texts`` texts.

    Repeated labels of a text count as toxic if one does. Unless there are
    labels of both kinds the lexicon alone decides.
    """
    sample = stored(_training_patterns(docs, labels, sample_texts), "toxicity-sample")
    size, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == size:
        return dict.fromkeys(INSULTS, 2.0), -3.0
    rate, texts, hits = toxic / size, F.col("texts"), F.col("toxic")
    misses = texts - hits
    surprise = hits * F.log(hits / (texts * rate)) + F.when(misses > 0, misses * F.log(misses / (texts * (1 - rate)))).otherwise(0.0)
    leaning = (
        sample.select("toxic", F.explode("patterns").alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic"))
        .where(hits > texts * rate)
        .withColumn("lean", 2 * surprise)
        .where(F.col("lean") >= LEAST_LEAN)
        .orderBy(F.desc("lean"), "pattern")
        .limit(MOST_PATTERNS)
    )
    names = sorted({row["pattern"] for row in leaning.collect()} | set(INSULTS))
    listed = F.array(*map(F.lit, names))
    rows = sample.select("toxic", F.array_intersect("patterns", listed).alias("found")).collect()  # at most sample_texts short lists
    place = {name: i for i, name in enumerate(names)}
    votes = np.zeros((len(rows), len(names) + 2), dtype=np.float32)
    for vote, row in zip(votes, rows):
        vote[[place[name] for name in row["found"]]] = 1
    votes[:, -2] = votes[:, [place[name] for name in INSULTS]].max(axis=1)
    votes[:, -1] = votes[:, :-1].max(axis=1) == 0
    posterior = posterior_labels(votes, np.array([row["toxic"] for row in rows]))
    weights, bias = fit_linear(votes[:, :-2], posterior)
    return dict(zip(names, weights.tolist())), bias


def score(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``score`` from 0 to 1; null texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(weights)  # at most MOST_PATTERNS entries and the lexicon

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        known = model.value
        sums = np.array([sum(known[p] for p in known.keys() & patterns(text)) for text in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

    return docs.withColumn("score", scored(text_or_empty()))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from the threshold on)."""
    weights, bias = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score(docs.withColumn("held_out", held_out(F.col("doc_id"))), weights, bias)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` scored by a model learnt from ``labels``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return scored_documents(docs, table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")
