"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a document arrives at the times of a Poisson process whose rate
is its count, each time in a random register; a register keeps its first arrival.
A shingle stops when its next arrival comes after every register's. Two documents
agree in a register with a probability equal to the probability Jaccard
similarity of their shingles. Registers are banded into buckets, and pairs from
one bucket are confirmed on the full shingle sets, however large the bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, table, text_or_empty
from starloom.llm.set_links import digest_of, links_between, mark_of, short_sketch
from starloom.llm.similar import components

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: 10 bands of 3 registers find 99.9 % of the pairs with similarity 0.8.
BANDS, BAND_REGISTERS = 10, 3
#: Documents whose signatures are computed together.
DOCS_AT_ONCE = 200

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word (run of letters and digits, in lower case)."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    edges = np.flatnonzero(np.diff(_word_characters()[codes], prepend=False, append=False))
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(1 << len(codes).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * up[: len(codes)], dtype=np.uint64)])
    return _mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * _ODD + words[i : len(words) - size + 1 + i]
    return _mixed(total)


def signatures_of(sets: list[tuple[np.ndarray, np.ndarray]], registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """For each set of elements and weights, the element that first arrives in each register."""
    first = np.full(len(sets) * registers, np.inf)
    winners = np.zeros(len(first), dtype=np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(elements) for elements, _ in sets])
    elements, weights = (np.concatenate(parts) for parts in zip(*sets))
    times, draws = np.zeros(len(elements)), elements
    while len(elements):
        draws = _mixed(draws + _ODD)
        times = times - np.log1p(-(draws >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weights
        live = times <= first.reshape(-1, registers).max(axis=1)[owners]
        owners, elements, weights, times, draws = (x[live] for x in (owners, elements, weights, times, draws))
        places = owners * registers + (_mixed(draws) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, places, times)
        won = times == first[places]
        winners[places[won]] = elements[won]
    return winners.reshape(-1, registers)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each row of registers."""
    bands = registers.reshape(-1, BANDS, BAND_REGISTERS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_REGISTERS):
        keys = _mixed(keys * _ODD + bands[:, :, i])
    return keys.view(np.int64)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    return np.unique(shingles(word_hashes(text.decode())))


_SIGNED = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.string()), ("size", pa.int64()), ("mark", pa.int64()), ("short", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))]
)


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the ``digest`` of its shingle set with size and sketch, and its bucket ``keys``.

    All but ``doc_id`` is null for a text without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, DOCS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, DOCS_AT_ONCE)):
            sets = [np.unique(shingles(word_hashes(text.as_py())), return_counts=True) for text in part.column(1)]
            rows = []
            for doc_id, (elements, _), keys in zip(part.column(0).to_pylist(), sets, band_keys(signatures_of(sets))):
                digest = digest_of(elements)
                known = (digest.hex(), len(elements), mark_of(digest), short_sketch(elements), keys) if len(elements) else (None,) * 5
                rows.append((doc_id, *known))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SIGNED)], schema=_SIGNED)

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(sign, "doc_id long, digest string, size long, mark long, short array<long>, keys array<long>")


def near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per row of ``docs`` with its group of near duplicates.

    Documents are linked when the sets of their five-word shingles (case and
    punctuation aside) share at least ``percent`` of their union; groups are
    the connected documents. The smallest ``doc_id`` of a group stays (``keep_id``).
    Rows repeating that id within the group share its fate. A text without words
    is a group of its own, as is a row without an id whose group has no other.
    """
    signed = stored(signatures(docs), "signatures")
    distinct = signed.where("digest is not null").drop("doc_id").dropDuplicates(["digest"])
    items = stored(distinct.withColumn("item", F.monotonically_increasing_id()), "signed-items")
    groups = components(links_between(items, docs, shingle_set, percent))
    named = items.select("digest", "item").join(groups, "item").select("digest", F.col("component").cast("string").alias("component"))
    members = stored(signed.select("doc_id", "digest").join(named, "digest", "left").select("doc_id", F.coalesce("component", "digest").alias("group")), "members")
    sizes = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    several = stored(sizes.where("_size > 1"), "group-sizes")
    keep = F.coalesce("_keep", "doc_id")
    return members.join(several, "group", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` less the rows whose group of near duplicates has a smaller ``doc_id``."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and the one that stays."""
    return near_duplicates(table(spark, folder, "documents"))
