"""Packing documents into as few fixed-length token sequences as possible.

Minimum bin slack: for each sequence, a bitset subset-sum over the lengths still
available finds the fullest combination, which is then taken out. The search
runs on the histogram of piece lengths, which has at most ``capacity`` entries
whatever the corpus holds, and takes a combination as often as the counts allow.
Spark does the rest: it tokenises, counts lengths, numbers the pieces of each
length and looks up every piece's place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, table, text_or_empty
from starloom.llm.tokens import codec, packed, vocabulary

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces of one length are numbered in groups of about this many rows.
ROWS_PER_GROUP = 50_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def token_pieces(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut where they exceed ``capacity``.

    All pieces of a cut document but the first are full. A null text counts as
    empty and gives one piece that holds ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(shared.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py())
                ids.append(end_id)
                data = memoryview(packed(ids)).cast("B")
                start, end, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = zip(*rows) if rows else [[]] * len(_PIECE_ARROW)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECE_ARROW.types)], schema=_PIECE_ARROW)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths (with how often each is used) whose sum comes closest to ``room``.

    Bit ``s`` of ``reach`` says that some combination sums to ``s``; the bitset
    before each length is kept to read the best combination back.
    """
    reach, steps = 1, []
    inside = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, size = min(counts[length], room // length), 1
        while left:  # multiples in powers of two: each count up to the limit can be formed
            size = min(size, left)
            steps.append((length, size, reach))
            reach |= (reach << (length * size)) & inside
            left, size = left - size, size * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, size, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + size
            total -= length * size
    return used


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with the number of sequences that it fills.

    Every sequence starts from the longest piece left, the hardest one to place.
    """
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fullest_combination({n: c for n, c in rest.items() if c}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[n] // k for n, k in used.items())
        plan.append((used, times))
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """For each length, which of its pieces (by rank) go to which sequences and offsets."""
    ranks: dict[int, int] = {}
    slots, sequence = [], 0
    for used, times in plan:
        offset = 0
        for length, k in sorted(used.items(), reverse=True):
            first = ranks.get(length, 0)
            ranks[length] = first + k * times
            slots.append((length, first, ranks[length], k, sequence, offset))
            offset += k * length
        sequence += times
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` must give the same rows each time it is read (a stored table).
    Other columns pass through; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    groups = max(1, sum(counts.values()) // ROWS_PER_GROUP)
    identity = [F.col(c) for c in pieces.columns]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*identity), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_group").orderBy(*identity)
    ranked = (
        grouped.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("_rank", F.col("_start") + F.col("_row"))
    )
    slots = spark.createDataFrame(_slots(plan_sequences(counts, capacity)), _SLOT_SCHEMA).withColumnRenamed("length", "_length")
    k = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(
        F.broadcast(slots),  # its size follows from the capacity, not from the corpus
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank")),
    )
    return placed.select(
        *identity,
        (F.col("first_sequence") + F.floor(k / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + k % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 1,024 tokens, one row per piece."""
    return pack_pieces(stored(token_pieces(table(spark, folder, "documents"), vocabulary()), "token-pieces"))
