"""Documents linked by the Jaccard similarity of their word shingles, found by parity sketches.

A sketch flips one bit for every shingle, so shared shingles cancel out and two
sketches differ in no more bits than the sets differ in shingles. Similar sets may
differ in a known number of shingles at most. Cut into more pieces than that, their
sketches must agree in some piece, whatever the shingles are: documents that share a
piece are the only ones to compare, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, table, text_or_empty
from starloom.llm.near_dedup import _mixed as mixed
from starloom.llm.near_dedup import shingles
from starloom.llm.set_links import digest_of, links_between, mark_of, short_sketch
from starloom.llm.similar import components

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
#: How much larger each size band is than the one before; bits in a piece of a sketch.
BAND_GROWTH, PIECE_BITS = 1.5, 4096

_SIGNED = "doc_id long, item string, size long, mark long, short array<long>, keys array<long>"


@lru_cache(maxsize=4096)
def band(number: int, percent: int = LEAST_PERCENT) -> tuple[int, int, int]:
    """A size band: its smallest set, the pieces of its sketches, and how many may be left out.

    Links of a band join a set of the band with one of the same size or larger. Bands
    start with the smallest sets that can be similar and not equal.
    """
    low = -(-percent // (100 - percent))
    for _ in range(number):
        low = max(low + 1, int(low * BAND_GROWTH))
    largest = max(low + 1, int(low * BAND_GROWTH)) - 1
    apart = (largest + 100 * largest // percent) * (100 - percent) // (100 + percent)
    spare = apart // 5 + 4
    return low, apart + 1 + spare, spare


def bands_of(size: int, percent: int = LEAST_PERCENT) -> list[int]:
    """The band of a set's size, and the one below if its sets can be similar to it."""
    if size < band(0, percent)[0]:
        return []
    own = 0
    while band(own + 1, percent)[0] <= size:
        own += 1
    return [own - 1, own] if own and 100 * (band(own, percent)[0] - 1) >= percent * size else [own]


def piece_keys(elements: np.ndarray, percent: int = LEAST_PERCENT) -> np.ndarray:
    """A key for each piece of a set's parity sketches, equal where the pieces are.

    A piece is told by the exclusive or of its bits' hashes, in which bits flipped twice
    cancel out. Similar sets agree in more pieces than may be left out. Empty pieces say
    little and are left out if there are fewer of them than that, so that similar sets
    always have two keys in common.
    """
    keys = []
    for number in bands_of(len(elements), percent):
        _, pieces, spare = band(number, percent)
        bits = elements % np.uint64(pieces * PIECE_BITS)
        content = np.zeros(pieces, dtype=np.uint64)
        np.bitwise_xor.at(content, (bits // np.uint64(PIECE_BITS)).astype(np.int64), mixed(bits + np.uint64(1)))
        own = mixed(content + mixed(np.arange(pieces, dtype=np.uint64) + np.uint64((number + 1) << 32)))
        keys.append(own[content != 0] if np.count_nonzero(content == 0) < spare else own)
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, A-Z in lower case; words end at ASCII white space."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), dtype=np.uint64)
    return np.unique(shingles(words, SHINGLE_WORDS))


def _signed(docs: DataFrame, percent: int, with_keys: bool) -> DataFrame:
    """Per row: doc_id, a digest of its shingle set (``item``, null without words), its size and sketches."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                digest = digest_of(found)
                sketches = (short_sketch(found), piece_keys(found, percent).view(np.int64)) if with_keys else (None, None)
                rows.append((digest.hex() if len(found) else None, len(found), mark_of(digest), *sketches))
            item, size, mark, short, keys = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(item, pa.string()), pa.array(size, pa.int64()), pa.array(mark, pa.int64()), pa.array(short, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "item", "size", "mark", "short", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.encode(text_or_empty(), "UTF-8")).mapInArrow(sign, _SIGNED)


def linked_documents(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per row of ``docs`` with the size of its shingle set and its component.

    Documents are linked when their sets of four-word shingles share at least
    ``percent`` of their union. A component is all that links connect, named by its
    smallest ``doc_id``. A text with fewer than four words is one shingle. One without
    words (null included) is linked with nothing and keeps its own ``doc_id``. Rows
    without an id link others; their component is null only if no row of it has an id.
    """
    signed = _signed(docs, percent, True).where("item is not null").select(F.col("item").alias("digest"), "size", "mark", "short", "keys")
    items = stored(signed.dropDuplicates(["digest"]).withColumn("item", F.monotonically_increasing_id()), "shingled-items")
    # Similar sets always have two keys in common (see piece_keys).
    links = links_between(items, docs, shingle_set, percent, least_shared=2)
    named = items.select("item", "digest").join(components(links), "item").select(F.col("digest").alias("item"), "component")
    rows = stored(_signed(docs, percent, False).select("doc_id", "item", "size").join(named, "item", "left").withColumn("component", F.coalesce(F.col("component").cast("string"), "item")), "linked-rows")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("rows"))
    return rows.join(smallest.where("rows > 1"), "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def components_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the component that links put it in."""
    return linked_documents(table(spark, folder, "documents"))
