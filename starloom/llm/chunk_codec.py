"""BPE encoding that encodes text shared by documents once.

A rolling hash cuts every text at places that depend on the neighbouring
characters only, so documents that share a passage share its chunks. Each chunk
is encoded once per Python worker and kept in a bounded table. Ids next to a cut
may differ from those of the whole text: every join is re-encoded from the last
place in the left chunk to the first in the right one where the tokenizer always
splits. Beyond those places the ids agree with the whole text's in any context.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import table, text_or_empty
from starloom.llm.tokens import TokenCodec, codec, vocabulary

#: Characters that decide a cut, and the mean number of characters between cuts (a power of two).
HASH_WINDOW = 16
MEAN_CHUNK = 512
#: Characters of chunks kept per Python worker before the table starts anew.
TABLE_CHARS = 16_000_000
#: The tokenizer never joins a blank that precedes a visible character with what stands before it.
_SURE_SPLIT = re.compile(r" (?=\S)")

DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_chunks long, n_reused long"
_DIGEST_ARROW = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("n_chunks", pa.int64()), ("n_reused", pa.int64())])


def chunk_cuts(text: str) -> list[int]:
    """Positions of the cuts inside ``text``, by a polynomial hash of the characters before each."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if len(codes) < HASH_WINDOW:
        return []
    rolling, width, factor = codes, 1, 0x9E3779B1
    while width < HASH_WINDOW:  # the hash of 2n characters from those of n
        rolling = rolling[width:] + rolling[:-width] * np.uint32(factor)
        width, factor = 2 * width, factor * factor & 0xFFFFFFFF
    top = (rolling * np.uint32(0x85EBCA6B)) >> np.uint32(32 - (MEAN_CHUNK.bit_length() - 1))
    cuts = np.flatnonzero(top == 0) + HASH_WINDOW
    return cuts[cuts < len(codes)].tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk with a table of the chunks seen before."""

    def __init__(self, tokens: TokenCodec):
        self.tokens = tokens
        #: From a chunk to its text up to the first sure split, the ids up to the last one, and the rest.
        self.table: dict[str, tuple[str, array, str]] = {}
        self.held = self.chunks = self.reused = 0

    def _parts(self, chunk: str) -> tuple[str, array, str]:
        self.chunks += 1
        known = self.table.get(chunk)
        if known:
            self.reused += 1
            return known
        first = _SURE_SPLIT.search(chunk)
        if not first:
            return chunk, array("I"), ""
        last = chunk.rfind(" ", 0, len(chunk) - 1)
        while chunk[last + 1].isspace():
            last = chunk.rfind(" ", 0, last)
        parts = chunk[: first.start()], array("I", self.tokens.encode(chunk[first.start() : last])), chunk[last:]
        if self.held > TABLE_CHARS:
            self.table.clear()
            self.held = 0
        self.table[chunk] = parts
        self.held += len(chunk)
        return parts

    def encode(self, text: str) -> array:
        """The ids of the whole text."""
        ids, start, join = array("I"), 0, ""
        for end in [*chunk_cuts(text), len(text)]:
            head, core, tail = self._parts(text[start:end])
            join += head
            if tail:  # the chunk holds a sure split, so the join before it is complete
                ids.extend(self.tokens.encode(join))
                ids.extend(core)
                join = tail
            start = end
        ids.extend(self.tokens.encode(join))
        return ids


def round_trip_digests(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Per document, digests of its ids and of the text decoded from them.

    A null text counts as empty. ``n_chunks`` and ``n_reused`` say how many chunks
    the text had and how many of them were in the worker's table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(codec(shared.value))
        decimal = [str(i) for i in range(encoder.tokens.size)]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                chunks, reused = encoder.chunks, encoder.reused
                ids = encoder.encode(text.as_py())
                listed = ",".join(map(decimal.__getitem__, ids))
                decoded = encoder.tokens.decode(ids)
                rows.append((doc_id, len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), encoder.chunks - chunks, encoder.reused - reused))
            columns = zip(*rows) if rows else [[]] * len(_DIGEST_ARROW)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _DIGEST_ARROW.types)], schema=_DIGEST_ARROW)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(digests, DIGEST_SCHEMA)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole text of ``documents`` encoded and decoded again."""
    return round_trip_digests(table(spark, folder, "documents"), vocabulary())
