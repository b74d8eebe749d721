"""Links between sets that share a bucket, without a cap on the pairs that are found.

All members of a bucket are compared with four of them, which unites most groups of
copies and is all for small buckets. Where members of several groups still share a
bucket, these are compared with one another. In both steps short parity sketches rule
out nearly all pairs, and what is left is compared element by element.

A sketch flips one bit for every element. Shared elements cancel out, so two sketches
differ in no more bits than the sets differ in elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bitmaps import bitmap_of, perhaps_in
from starloom.llm.corpus import stored, text_or_empty
from starloom.llm.similar import components, verified

#: Bits of the shortest sketches.
LEAST_BITS = 512
#: Rows of a bucket that are compared in one go; larger ones are cut into parts that meet in pairs.
ROWS_TOGETHER = 4096
#: Orders of buckets by which a pair finds the one bucket to be named in.
ORDERS = 6

#: Makes the sorted, distinct 64-bit elements of a text in UTF-8.
SetOf = Callable[[bytes], np.ndarray]


def digest_of(elements: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return xxhash.xxh3_128_digest(elements.tobytes())


def mark_of(digest: bytes) -> int:
    """The part of a digest that bitmaps tell sets by."""
    return int.from_bytes(digest[:8], "little", signed=True)


def short_sketch(elements: np.ndarray) -> np.ndarray:
    """The parity of the elements on each of some bits, about as many as there are elements."""
    bits = max(LEAST_BITS, 1 << (len(elements) - 1).bit_length())
    flipped = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(flipped, bitorder="little").view(np.int64)


def _shared_buckets(items: DataFrame) -> DataFrame:
    """(key, item, members) of the buckets that several items are in.

    Members are counted before they are shuffled, so a bucket that very many items share
    costs no task more than others.
    """
    counts = items.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    shared = stored(counts.where("members > 1"), "shared-buckets")
    bitmap = bitmap_of(shared, F.col("key"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.frombuffer(bitmap, dtype=np.uint8)
        for batch in batches:
            lists = batch.column(1)
            keys = lists.flatten().to_numpy()
            owners = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
            kept = perhaps_in(places, keys.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(owners[kept]), pa.array(keys[kept])], ["item", "key"])

    return stored(items.select("item", "keys").mapInArrow(keep, "item long, key long").join(shared, "key"), "bucket-members")


def _first_pairs(members: DataFrame, least_shared: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of each member with up to four of its bucket, and the members of buckets that hold further pairs.

    The four are the first and last by number and by hash. All buckets agree on the order,
    so a large group of copies gives few different pairs. A pair that comes up fewer than
    ``least_shared`` times is either unlike or met again among the further pairs.
    """
    by_hash = F.struct(F.xxhash64("item"), "item")
    ends = F.array(F.min("item"), F.max("item"), F.min(by_hash)["item"], F.max(by_hash)["item"])
    chosen = stored(members.groupBy("key").agg(F.array_distinct(ends).alias("chosen")), "chosen-members")
    met = members.join(chosen, "key")
    once = (F.col("item") > F.col("other")) | ~F.array_contains("chosen", F.col("item"))  # two chosen members meet once
    pairs = met.select("item", "chosen", F.explode("chosen").alias("other")).where("item <> other").where(once).select(F.greatest("item", "other").alias("a"), F.least("item", "other").alias("b"))
    further = met.where(F.col("members") > F.size("chosen") + 1).where(~F.array_contains("chosen", F.col("item")))
    return pairs.groupBy("a", "b").count().where(F.col("count") >= least_shared).drop("count"), further.drop("chosen")


def _alike(percent: int):
    """Not negative where two sets are similar, in whole numbers."""

    def margin(a: Column, b: Column) -> Column:
        shared = F.size(F.array_intersect(a, b)).cast("long")
        return 100 * shared - percent * (F.size(a) + F.size(b) - shared)

    return margin


def _runs(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Neighbouring rows with equal values of ``by``, also across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column(by).to_numpy()
        edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        for start, end in zip(edges, edges[1:]):
            if held and held[0].column(by)[0].as_py() != names[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def folded(sketches: np.ndarray) -> np.ndarray:
    """Short sketches of half as many bits."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def named_here(lows: np.ndarray, own: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether a pair is to be named in this bucket, for the ``lows`` of several items beside one's ``own``.

    ``lows`` are the smallest hashes of an item's buckets in several orders, ``key`` those
    of this bucket. A pair is named in the first one that is the smallest for both; if
    there is none, in every bucket that it shares.
    """
    same = lows == own
    return ~same.any(axis=1) | (own == key)[same.argmax(axis=1)]


def close_pairs(items: np.ndarray, groups: np.ndarray, sizes: np.ndarray, parts: np.ndarray, shorts: list[np.ndarray], lows: np.ndarray, key: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of different groups whose sizes and short sketches allow them to be similar.

    With two ``parts``, only pairs across them. ``lows`` and ``key`` spare repeats (see
    ``named_here``).
    """
    order = np.argsort(sizes, kind="stable")
    items, groups, sizes, parts, lows = (x[order] for x in (items, groups, sizes, parts, lows))
    widths, split = np.array([len(shorts[i]) for i in order]), parts.min() != parts.max()
    for width in np.unique(widths):
        # Larger sets may have sketches twice as wide.
        start, end, last = np.searchsorted(widths, [width, width + 1, 2 * width + 1])
        sketches = np.stack([shorts[i] for i in order[start:end]]).view(np.uint64)
        if last > end:
            sketches = np.concatenate([sketches, folded(np.stack([shorts[i] for i in order[end:last]]).view(np.uint64))])
        for i in range(start, end):
            others = np.arange(i + 1, min(last, np.searchsorted(sizes, 100 * sizes[i] // percent, side="right")))
            others = others[(groups[others] != groups[i]) & ((parts[others] != parts[i]) | (not split))]
            others = others[named_here(lows[others], lows[i], key)]
            apart = np.bitwise_count(sketches[others - start] ^ sketches[i - start]).sum(axis=1, dtype=np.int64)
            for j in others[apart * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)]:
                yield int(items[i]), int(items[j])


def _pairs_across_groups(members: DataFrame, groups: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a bucket and may be similar, but are in different groups so far."""
    placed = members.select("key", "item", "members").join(groups, "item", "left").withColumn("group", F.coalesce("component", "item"))
    mixed_keys = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    parts = F.ceil(F.col("members") / ROWS_TOGETHER).cast("int")
    dealt = placed.join(mixed_keys, "key").withColumn("part", F.pmod(F.xxhash64("item"), parts).cast("int"))
    # Every part of a large group meets every other, and itself.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    run = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    hashes = [F.xxhash64("key", F.lit(order)) for order in range(ORDERS)]
    smallest = dealt.groupBy("item").agg(F.array(*[F.min(h) for h in hashes]).alias("lows"))
    rows = met.select(run.alias("run"), "item", "group", "part", F.array(*hashes).alias("hashes")).join(smallest, "item").join(items.select("item", "size", "short"), "item")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "run"):
            numbers = (run.column(n).to_numpy() for n in ("item", "group", "size", "part"))
            shorts = [sketch.values.to_numpy() for sketch in run.column("short")]
            lows, hashes = (run.column(n).combine_chunks().flatten().to_numpy().reshape(-1, ORDERS) for n in ("lows", "hashes"))
            found = list(close_pairs(*numbers, shorts, lows, hashes[0], percent))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return rows.repartition("run").sortWithinPartitions("run").mapInArrow(compare, "a long, b long")


def _allowed(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes and short sketches allow them to be similar."""
    for end in "ab":
        pairs = pairs.join(items.select(F.col("item").alias(end), F.col("size").alias(f"size_{end}"), F.col("short").alias(f"short_{end}")), end)
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")

    def narrowed(sketch: Column, other: Column) -> Column:
        half = F.floor(F.size(sketch) / 2).cast("int")
        return F.when(F.size(sketch) <= F.size(other), sketch).otherwise(F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y)))

    short_a, short_b = F.col("short_a"), F.col("short_b")
    flipped = F.zip_with(narrowed(short_a, short_b), narrowed(short_b, short_a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(flipped, F.lit(0), lambda total, bits: total + bits)
    return pairs.where(100 * smaller >= percent * larger).where(apart * (100 + percent) <= (smaller + larger) * (100 - percent)).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, items: DataFrame, set_of: SetOf, percent: int) -> DataFrame:
    """The stored ``pairs`` whose whole sets are similar. Sets are made anew for their documents alone."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct().join(items.select("item", "digest", "mark"), "item"), "wanted-sets")
    bitmap = bitmap_of(wanted, F.col("mark"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.frombuffer(bitmap, dtype=np.uint8)
        for batch in batches:
            digests, sets = [], []
            for text in batch.column(0):
                found = set_of(text.as_py())
                digest = digest_of(found)
                if perhaps_in(places, np.frombuffer(digest[:8], dtype=np.uint64))[0]:
                    digests.append(digest.hex())
                    sets.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), pa.array(sets, pa.list_(pa.int64()))], ["digest", "elements"])

    texts = docs.select(F.encode(text_or_empty(), "UTF-8")).mapInArrow(collect, "digest string, elements array<long>")
    sets = stored(texts.join(wanted, "digest").dropDuplicates(["digest"]).select("item", "elements"), "whole-sets")
    return stored(verified(pairs, sets, 0, _alike(percent)), "confirmed-links")


def links_between(items: DataFrame, docs: DataFrame, set_of: SetOf, percent: int, least_shared: int = 1) -> DataFrame:
    """Links (a, b) that connect all stored ``items`` whose sets are similar and that share a bucket.

    An item has a number (``item``), a ``digest`` with its ``mark``, a ``size``, a ``short``
    sketch and the ``keys`` of its buckets. Two sets are similar when they share at least
    ``percent`` of their union. Pairs that other links connect are left out. Similar sets
    must share ``least_shared`` buckets for certain if that is more than one.
    """
    first, further = _first_pairs(_shared_buckets(items), least_shared)
    links = _confirmed(stored(_allowed(first, items, percent), "first-pairs"), docs, items, set_of, percent)
    across = stored(_pairs_across_groups(further, components(links), items, percent).distinct(), "pairs-across")
    return links.union(_confirmed(across, docs, items, set_of, percent))
