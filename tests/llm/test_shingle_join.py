"""The shingle join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm import set_links, shingle_join as join
from tests.llm.conftest import prose


def by_comparison(rows, percent=85):
    """(doc_id, set size, smallest connected doc_id) when every pair is compared."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest: dict = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return sorted(((i, len(s), smallest.get(g) if s else i) for (i, _), s, g in zip(rows, sets, group)), key=str)


def edited(words: list[str], places, mark: str) -> str:
    return " ".join(f"{mark}{i}" if i in places else w for i, w in enumerate(words))


def test_equal_to_comparing_all_pairs(spark, odd_docs, odd_texts):
    chosen = random.Random(1)
    rows = []
    for size in (4, 9, 10, 11, 12, 14, 20, 31, 60, 200, 900):  # copies with more and more edits, around the limit
        base = prose(size, size).split()
        rows += [(0, edited(base, set(chosen.sample(range(size), min(size, edits))), f"n{edits}x")) for edits in range(0, 2 + size // 40) for _ in range(3)]
        rows += [(0, " ".join(base[: size - cut])) for cut in (1, 2, size // 7)]
    rows = [(1000 + i, text) for i, (_, text) in enumerate(rows)]
    docs = odd_docs.select("doc_id", "text", "item").union(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item string")).repartition(3)
    got = join.linked_documents(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == by_comparison(odd_texts + rows)


def test_family_on_one_template(spark, monkeypatch):
    """Texts that all share most of their words, each with one true partner."""
    monkeypatch.setattr(set_links, "ROWS_TOGETHER", 50)  # so that large groups are cut into parts
    base, rows = prose(3, 150).split(), []
    for pair in range(150):
        chosen = random.Random(pair)
        own = edited(base, set(chosen.sample(range(150), 8)), f"p{pair}x").split()
        rows += [(2 * pair, " ".join(own)), (2 * pair + 1, edited(own, {chosen.randrange(150) for _ in range(2)}, "z"))]
    want = by_comparison(rows)
    assert len({c for _, _, c in want}) > 100
    assert sorted(map(tuple, join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str) == want


def test_similar_sets_share_two_keys():
    draw = np.random.default_rng(6)
    for size in [*range(6, 60), 100, 333, 1000, 5000]:
        for _ in range(8):
            union = size + int(draw.integers(0, 3))
            apart = 15 * union // 100
            left = int(draw.integers(0, apart + 1))
            whole = draw.integers(0, 2**63, size=union).astype(np.uint64)
            a, b = whole[: union - left], np.concatenate([whole[: union - apart], whole[union - left :]])
            assert 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
            assert np.array_equal(np.sort(a), np.sort(b)) or np.intersect1d(join.piece_keys(a), join.piece_keys(b)).size >= 2


def test_no_rows(odd_docs):
    assert join.linked_documents(odd_docs.where("false")).collect() == []
