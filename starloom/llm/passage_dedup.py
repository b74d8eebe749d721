"""Removes passages that occur more than once in a corpus, to the byte.

A passage is a string of ``length`` bytes that starts at two places. Each such
string has an anchor, the place of the least hash within it, which equal strings
share. Strings of neighbouring starts with one anchor form a stretch. Stretches
seen twice as a whole repeat in all their strings. Where unlike stretches share an
anchor, they are cut into parts of a few starts, at the same distances from the
anchor. All strings of a part hold its core, so only parts with one core can have
equal strings: a suffix array of their bytes tells which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, table, text_or_empty
from starloom.llm.suffix_array import common_prefixes, suffix_array

PASSAGE_BYTES = 400
#: Bytes hashed at each place to choose anchors.
GRAM = 64
#: Starts in a part. A part's core is this much shorter than a string, less one byte.
PART_STARTS = 42
#: Bytes put into one suffix array before a task starts the next.
ARRAY_BYTES = 4_000_000
#: Unlike parts of one core that a suffix array takes. Where a core has more, their
#: strings are counted across the cluster instead, with the same result.
PARTS_TOGETHER = 500
#: Longer texts are cut for the choice of anchors, with strings at the cuts read twice.
SEGMENT_BYTES = 1 << 23


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings share an anchor: the anchor's hash and place, first start and last start."""
    hashes = _gram_hashes(data)
    span = length - GRAM + 1
    starts = len(hashes) - span + 1
    # Hash and place in one number: the least is the leftmost place with the least hash.
    ranked = (hashes & ~np.uint64(SEGMENT_BYTES * 2 - 1)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[span - 1 : span - 1 + starts])
    anchors = (least & np.uint64(SEGMENT_BYTES * 2 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return hashes[anchors[first]], anchors[first], first, np.append(first[1:], starts) - 1


def _document_stretches(data: bytes, length: int) -> Iterator[tuple[int, str, int, int, int]]:
    """Anchor hash, digest, first start, last start and bytes before the anchor of all stretches of a text."""
    for at in range(0, max(1, len(data) - length + 1), SEGMENT_BYTES):
        part = np.frombuffer(data, dtype=np.uint8)[at : at + SEGMENT_BYTES + length - 1]
        if len(part) < length:
            return
        anchors, places, first, last = stretches(part, length)
        for anchor, before, a, b in zip(anchors.view(np.int64).tolist(), (places - first).tolist(), (first + at).tolist(), (last + at).tolist()):
            yield anchor, xxhash.xxh3_128_hexdigest(data[a : b + length]), a, b, before


def _scan(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for key, text in zip(batch.column(0)[at : at + 200].to_pylist(), batch.column(1)[at : at + 200]):
                    rows += [(key, *found) for found in _document_stretches(text.as_py().encode(), length)]
                columns = list(zip(*rows)) if rows else [[]] * 6
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["row_key", "anchor", "digest", "first", "last", "before"])

    return docs.select("row_key", "text").mapInArrow(scan, "row_key long, anchor long, digest string, first long, last long, before long")


def _equal_strings(pieces: list[tuple[str, bytes]], length: int) -> Iterator[tuple[str, int, int]]:
    """Runs of starts (digest, from, to) in distinct pieces whose string starts at another place too."""
    text = np.frombuffer(b"".join(data for _, data in pieces), dtype=np.uint8)
    sizes = np.array([len(data) for _, data in pieces])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(text)) - begins[owner] <= sizes[owner] - length  # the string ends within its piece
    array = suffix_array(text, length, inside)
    group = np.cumsum(common_prefixes(text, array, length) < length)
    whole = inside[array]
    starts, group = array[whole], group[whole]
    starts = np.sort(starts[np.bincount(group)[group] > 1])
    breaks = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(owner[starts], prepend=-1) != 0))
    for a, b in zip(starts[breaks].tolist(), starts[np.append(breaks[1:], len(starts)) - 1].tolist() if len(starts) else []):
        yield pieces[owner[a]][0], a - int(begins[owner[a]]), b - int(begins[owner[a]])


def _parts(pieces: DataFrame, length: int, starts: int) -> DataFrame:
    """Parts (piece, once, core, part, at, to) of pieces (piece, once, before, data): digests, first and last start."""
    last = F.octet_length("data") - length
    numbered = pieces.withColumn("_n", F.explode(F.sequence(F.floor((F.col("before") - last) / starts), F.floor(F.col("before") / starts))))
    core_at = F.col("before") - F.col("_n") * starts
    bounds = numbered.select("piece", "once", "data", core_at.alias("_core"), F.greatest(core_at - starts + 1, F.lit(0)).alias("at"), F.least(core_at, last).alias("to"))
    return bounds.select("piece", "once", F.md5(_bytes("_core", length - starts + 1)).alias("core"), F.md5(_bytes("at", F.col("to") - F.col("at") + length)).alias("part"), "at", "to")


def _bytes(start: str, size: int | Column) -> Column:
    """``size`` bytes of ``data`` from the place in the column ``start``."""
    return F.substring("data", (F.col(start) + 1).cast("int"), size.cast("int") if isinstance(size, Column) else size)


def _compared(parts: DataFrame, length: int) -> DataFrame:
    """Runs of starts (part, from, to) of repeated strings among unlike parts (core, part, data), core by core."""

    def runs(held: list[tuple[str, bytes]]) -> pa.RecordBatch:
        columns = list(zip(*_equal_strings(held, length))) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["part", "from", "to"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, core = [], 0, None
        for batch in batches:
            for own, part, data in zip(*(c.to_pylist() for c in batch.columns)):
                if own != core and size > ARRAY_BYTES:
                    yield runs(held)
                    held, size = [], 0
                core = own
                held.append((part, data))
                size += len(data)
        if held:
            yield runs(held)

    return parts.repartition("core").sortWithinPartitions("core").mapInArrow(compare, "part string, from long, to long")


def _counted(parts: DataFrame, length: int) -> DataFrame:
    """The same runs for parts (part, data) of cores that have very many, by counting every string."""
    each = parts.withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("data") - length)))
    strings = stored(each.select("part", F.col("at").cast("long").alias("from"), F.md5(_bytes("at", length)).alias("string")), "strings")
    repeated = stored(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    # Neighbouring starts make one run: their places less their ranks are equal.
    run = F.col("from") - F.dense_rank().over(Window.partitionBy("part").orderBy("from"))
    found = strings.join(repeated, "string").withColumn("run", run)
    return found.groupBy("part", "run").agg(F.min("from").alias("from"), F.max("from").alias("to")).drop("run")


def _repeated_in_pieces(pieces: DataFrame, length: int, together: int) -> DataFrame:
    """Runs of starts (piece, from, to), in pieces seen ``once``, of strings that several of the distinct ``pieces`` hold."""
    parts = stored(_parts(pieces, length, min(PART_STARTS, length - GRAM + 1)), "parts")
    one = F.min(F.struct("piece", "at", "to")).alias("one")
    kinds = stored(parts.groupBy("core", "part").agg(F.count(F.lit(1)).alias("times"), one), "part-kinds")
    whole = kinds.where("times > 1").select("part", F.lit(0).cast("long").alias("from"), (F.col("one.to") - F.col("one.at")).alias("to"))
    cores = stored(kinds.groupBy("core").agg(F.count(F.lit(1)).alias("unlike")).where("unlike > 1"), "shared-cores")
    wanted = kinds.join(cores, "core").select("one.piece", F.struct("core", "part", "unlike", "one.at", "one.to").alias("of"))
    cut = pieces.join(wanted.groupBy("piece").agg(F.collect_list("of").alias("of")), "piece").select("data", F.explode("of").alias("of")).select("data", "of.*")
    cut = stored(cut.select("core", "part", "unlike", _bytes("at", F.col("to") - F.col("at") + length).alias("data")), "unlike-parts")
    few, many = cut.where(F.col("unlike") <= together), cut.where(F.col("unlike") > together)
    runs = whole.union(_compared(few.select("core", "part", "data"), length)).union(_counted(many.select("part", "data"), length))
    found = parts.where("once").select("piece", "part", "at").join(stored(runs, "equal-strings"), "part")
    return found.select("piece", (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"))


def repeated_starts(docs: DataFrame, length: int, together: int = PARTS_TOGETHER) -> DataFrame:
    """Runs of starts (row_key, first, last) of strings that occur at several places of ``docs`` (row_key, text)."""
    found = stored(_scan(docs, length), "stretches")
    kinds = found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("times"), F.min("row_key").alias("row_key"))
    kinds = stored(kinds, "stretch-kinds")
    unlike = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # One occurrence of each stretch that shares its anchor with another one, with its bytes.
    wanted = kinds.join(stored(unlike.select("anchor"), "shared-anchors"), "anchor").select("anchor", "digest", "row_key", (F.col("times") == 1).alias("once"))
    places = found.join(wanted, ["anchor", "digest", "row_key"]).groupBy("digest", "row_key", "once").agg(F.min(F.struct("first", "last", "before")).alias("at"))
    places = stored(places, "stretch-places")
    by_text = places.groupBy("row_key").agg(F.collect_list(F.struct("digest", "once", "at.first", "at.last", "at.before")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, some in zip(batch.column(0), batch.column(1)):
                data, some = text.as_py().encode(), some.as_py()
                yield pa.RecordBatch.from_pydict(
                    {"piece": [p["digest"] for p in some], "once": [p["once"] for p in some], "before": pa.array([p["before"] for p in some], pa.int64()), "data": [data[p["first"] : p["last"] + length] for p in some]}
                )

    pieces = docs.join(by_text, "row_key").select("text", "places").mapInArrow(cut, "piece string, once boolean, before long, data binary")
    partly = stored(_repeated_in_pieces(stored(pieces, "pieces"), length, together), "repeated-in-pieces")
    whole = found.join(kinds.where("times > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi").select("row_key", "first", "last")
    # Stretches seen several times are removed whole, so runs within them add nothing.
    runs = places.where("once").select("row_key", "digest", "at.first").join(partly, F.col("digest") == F.col("piece"))
    return whole.union(runs.select("row_key", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")))


_CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, together: int = PARTS_TOGETHER) -> DataFrame:
    """Every row's bytes less those covered by a string of ``length`` bytes that starts elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the
    remaining bytes. A null text counts as empty. Of copies with ``length`` bytes
    or more nothing is left in any of their rows.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    covered = repeated_starts(rows, length, together).groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    marked = rows.join(stored(covered, "repeated-starts"), "row_key", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*batch.columns):
                data = text.as_py().encode()
                spans = sorted((r["first"], r["last"] + length) for r in runs.as_py() or ())
                kept, end, removed, count = [], 0, 0, 0
                for a, b in spans:
                    if a > end or not count:
                        kept.append(data[end:a])
                        count += 1
                        removed += b - a
                        end = b
                    elif b > end:
                        removed += b - end
                        end = b
                out.append((doc_id.as_py(), len(data), removed, count, b"".join([*kept, data[end:]])))
            kinds = (pa.int64(),) * 4 + (pa.binary(),)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "text"])

    return marked.select(F.col("doc_id").cast("long"), "text", "runs").mapInArrow(remove, _CLEANED)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` less the passages of 400 bytes that occur elsewhere too."""
    return without_repeated_passages(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
