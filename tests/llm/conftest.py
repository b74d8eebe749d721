"""Small document tables, odd rows included. All their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ra", "se", "ti") for b in ("n", "ro", "sta", "vel", "x", "ming")]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, repeated rows, copies, near copies and one long text."""
    base = prose(1, 120)
    return [
        (1, base),
        (2, base),
        (2, base),
        (3, base.upper()),
        (4, base.replace(" ", "  ", 3)),
        (5, base + " one more"),
        (6, None),
        (7, ""),
        (8, "   \n\n "),
        (None, base),
        (None, "alone"),
        (9, "é😀 <|endoftext|> x\t\ty"),
        (10, prose(2, 9000)),
        (11, prose(3, 80) + "\n" + base + "\n" + prose(4, 80)),
        (12, "a" * 1500),
        (13, "***"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with further columns, some named like columns that operators add."""
    rows = [(i, t, "x", 1, None) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, length int, item string")
