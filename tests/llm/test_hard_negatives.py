"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives as mining


def by_comparison(rows, anchors, positives=5, negatives=5):
    """What the definition gives when every anchor is compared with every row."""
    whole = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and len(vector) and None not in vector and np.isfinite(vector).all():
            whole[vec_id] = (np.floor(256 * np.array(vector)).astype(int), label)
    found = []
    for anchor in anchors & whole.keys():
        vector, label = whole[anchor]
        scored = sorted((-int(vector @ v), i, other) for i, (v, other) in whole.items() if i != anchor and len(v) == len(vector))
        for positive, of, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            found += [(anchor, of, rank, i, -positive, -s) for rank, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 0.02])  # the small scale gives many ties
def test_equal_to_comparing_all_pairs(spark, scale):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(0.3, 1, size=12) * scale], int(draw.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 3) for i in range(30)]  # one vector many times
    rows += [(500, None, 1), (501, [], 1), (502, [None] * 12, 1), (503, [float("inf")] * 12, 2), (504, rows[1][1], None), (None, rows[1][1], 1), (510, [1.0, 2.0], 1), (511, [1.0, 2.0], 1), (512, [1.0, 1.9], 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, block string, score int").repartition(3)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = by_comparison(rows, {i for i in range(0, 600, 10)})
    assert want and sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []


def test_few_rows_are_read_to_the_end():
    draw = np.random.default_rng(4)
    columns = draw.integers(-60, 60, size=(64, 4000))
    anchor = (columns[:, 7] * np.linspace(2, 0, 64)).astype(np.int64)
    exact = anchor @ columns
    rows, scores = mining.rows_in_windows(anchor, columns, np.arange(4000), np.array([0]), np.array([2**40]), 5)
    assert set(np.argsort(-exact)[:5]) <= set(rows.tolist())
    assert (exact[rows] == scores).all() and len(rows) < 100
