"""Ranked search against scoring every document in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from starloom.llm import bitmaps, lexical_search as search
from pyspark.sql import functions as F
from tests.llm.conftest import prose


def terms(text):
    lower = {i: i + 32 for i in range(65, 91)}
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def by_scoring_all(docs, queries, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for query_id, text in queries:
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        found += [(query_id, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def test_equal_to_scoring_every_document(spark, odd_docs, odd_texts):
    more = [(100 + i, prose(i, 5 + i % 60)) for i in range(300)] + [(500 + i, prose(7, 20)) for i in range(30)]
    docs = odd_docs.select("doc_id", "text", F.lit(1).alias("score")).union(spark.createDataFrame([(*r, 1) for r in more], "doc_id long, text string, score int")).repartition(3)
    queries = [(i, prose(i, 12)) for i in range(20)] + [(30, "Ban1 ban1 BAN1 é😀, x"), (31, None), (32, ""), (33, "unheard-of"), (34, more[0][1]), (34, more[1][1]), (None, more[2][1])]
    got = search.ranked_documents(docs, spark.createDataFrame([(*q, "r") for q in queries], "query_id long, text string, rank string")).collect()
    assert sorted(map(tuple, got), key=str) == by_scoring_all(odd_texts + more, queries)


def test_no_documents_or_queries(odd_docs):
    queries = odd_docs.withColumnRenamed("doc_id", "query_id")
    assert search.ranked_documents(odd_docs.where("false"), queries).collect() == []
    assert search.ranked_documents(odd_docs, queries.where("false")).collect() == []


def test_bounds_hold_and_prune():
    draw = np.random.default_rng(8)
    topics = draw.integers(0, 40, size=2000)
    places = np.concatenate([np.sort(draw.choice(10, 6, replace=False)) + 10 * t for t in topics])
    values, ends = draw.uniform(1, 1000, size=12_000), np.arange(6, 12_001, 6)
    tree = search.BallTree(ends, places, values, 400, ball_docs=16)
    queries = np.zeros((400, 40))
    for t in range(40):
        queries[10 * t : 10 * t + 10, t] = draw.integers(1, 9, size=10)
    exact = np.stack([np.bincount(np.repeat(np.arange(2000), 6), values * q[places]) for q in queries.T])
    bounds = tree.bounds(queries)
    for (first, last, _), bound in zip(tree.balls, bounds):
        assert (exact[:, tree.order[first:last]].max(axis=1) <= bound).all()
    scored = []
    for q in range(40):
        best = search.best_documents(tree, bounds[:, q], lambda docs: scored.append(len(docs)) or exact[q][docs].astype(int), list(range(2000)), 5)
        assert [s for s, _ in best] == sorted(exact[q].astype(int))[:-6:-1]
    assert sum(scored) < 40 * 2000 / 4


def test_bitmap(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, size=1000)
    bitmap = np.frombuffer(bitmaps.bitmap_of(spark.createDataFrame([(int(h),) for h in hashes] + [(None,)], "h long"), F.col("h")), dtype=np.uint8)
    assert bitmaps.perhaps_in(bitmap, hashes.view(np.uint64)).all()
    others = np.random.default_rng(2).integers(0, 2**63, size=10_000).astype(np.uint64)
    assert bitmaps.perhaps_in(bitmap, others).mean() < 0.01
