"""Hard negatives for contrastive training, by a vertical scan of vector columns.

An anchor's positives are the rows of its own label with the highest inner product.
Its hard negatives are rows of other labels that score almost as high as a positive.

Blocks of vectors are kept column by column. An anchor reads the columns in the order
of its own components, the largest first. What the columns still unread can add at
least and at most is known from their ranges, so that after each few columns the rows
are dropped that can no longer enter any wanted window. Whole columns are seldom read
for more than a few rows, whose scores are then exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.blocks import meetings
from starloom.llm.corpus import stored

#: Components are compared as whole multiples of 1/256.
SCALE = 256
#: Vectors in a block, anchors in a block, and columns read between two looks at the bounds.
BLOCK_ROWS, BLOCK_ANCHORS, COLUMNS_AT_ONCE = 4096, 1024, 8
#: A negative scores from 80 % of the positive's score up to all of it.
LEAST_PERCENT = 80

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROWS = "block string, dims int, ids binary, labels binary, columns binary"
_ANCHORS = "dims int, anchor_ids binary, anchor_labels binary, vectors binary, owners binary, ofs binary, lows binary, highs binary"
_FOUND = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "vec_id", "score")])


def _whole_vectors(batch: pa.RecordBatch, most: int) -> Iterator[tuple[list[int], np.ndarray]]:
    """Places and whole-number vectors of usable rows, at most ``most`` of one length at a time."""
    by_length: dict[int, list] = {}
    for place, vector in enumerate(batch.column("embedding")):
        if vector.is_valid and len(vector) and not vector.values.null_count:
            values = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isfinite(values).all():
                by_length.setdefault(len(values), []).append((place, values))
    for rows in by_length.values():
        for at in range(0, len(rows), most):
            places, vectors = zip(*rows[at : at + most])
            yield list(places), np.stack(vectors).astype(np.int64)


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.string()), ("dims", pa.int32()), *((n, pa.binary()) for n in ("ids", "labels", "columns"))])
    for batch in batches:
        ids, labels = (batch.column(n).to_numpy() for n in ("vec_id", "label"))
        blocks = []
        for places, vectors in _whole_vectors(batch, BLOCK_ROWS):
            own = ids[places].tobytes()
            blocks.append({"block": hashlib.md5(own).hexdigest(), "dims": vectors.shape[1], "ids": own, "labels": labels[places].tobytes(), "columns": vectors.T.tobytes()})
        yield pa.RecordBatch.from_pylist(blocks, schema=schema)


def _anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("anchor_ids", "anchor_labels", "vectors", "owners", "ofs", "lows", "highs")
    schema = pa.schema([("dims", pa.int32()), *((n, pa.binary()) for n in names)])
    for batch in batches:
        ids, labels = (batch.column(n).to_numpy() for n in ("vec_id", "label"))
        windows, blocks = batch.column("windows").to_pylist(), []
        for places, vectors in _whole_vectors(batch, BLOCK_ANCHORS):
            wanted = [(owner, w["of"], w["low"], w["high"]) for owner, place in enumerate(places) for w in windows[place]]
            columns = np.array(wanted, dtype=np.int64).reshape(-1, 4).T
            parts = (ids[places], labels[places], vectors, *columns)
            blocks.append({"dims": vectors.shape[1]} | {n: p.tobytes() for n, p in zip(names, parts)})
        yield pa.RecordBatch.from_pylist(blocks, schema=schema)


def rows_in_windows(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``rows``, those that may be among the ``k`` best of any window, with their exact scores.

    ``columns`` holds one row for each dimension. A window wants the highest inner
    products from its low to its high end, both included.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * np.stack([columns.min(axis=1), columns.max(axis=1)])[:, order]
    # What the columns from each place on add at least and at most.
    least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), dtype=np.int64)
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        read = order[at : at + COLUMNS_AT_ONCE]
        scores = scores + anchor[read] @ columns[read][:, rows]
        after = min(at + COLUMNS_AT_ONCE, len(order))
        lower, upper = scores + least[after], scores + most[after]
        useful = np.zeros(len(rows), dtype=bool)
        for low, high in zip(lows, highs):
            possible = (upper >= low) & (lower <= high)
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) > k:
                possible &= upper >= np.partition(sure, -k)[-k]
            useful |= possible
        rows, scores = rows[useful], scores[useful]
    return rows, scores


def _search(block: dict, same_label: bool, k: int) -> list[tuple[int, int, int, int]]:
    """(anchor, window's positive, vector, score) of the ``k`` best rows of one block in every window."""
    ids, labels, anchor_ids, anchor_labels, owners, ofs, lows, highs = (
        np.frombuffer(block[n], dtype=np.int64) for n in ("ids", "labels", "anchor_ids", "anchor_labels", "owners", "ofs", "lows", "highs")
    )
    columns = np.frombuffer(block["columns"], dtype=np.int64).reshape(block["dims"], -1)
    vectors = np.frombuffer(block["vectors"], dtype=np.int64).reshape(-1, block["dims"])
    found = []
    for number, (anchor_id, label, vector) in enumerate(zip(anchor_ids.tolist(), anchor_labels, vectors)):
        own = slice(*np.searchsorted(owners, [number, number + 1]))
        rows = np.flatnonzero(((labels == label) == same_label) & (ids != anchor_id))
        rows, scores = rows_in_windows(vector, columns, rows, lows[own], highs[own], k)
        for of, low, high in zip(ofs[own].tolist(), lows[own], highs[own]):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
            found += [(anchor_id, of, i, s) for i, s in zip(ids[rows[best]].tolist(), scores[best].tolist())]
    return found


def _best_in_windows(data: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For every anchor and window, its ``k`` best rows with their rank, ties to the smaller id."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = _search(batch.slice(at, 1).to_pylist()[0], same_label, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], schema=_FOUND)

    asked = stored(anchors.select("vec_id", "embedding", "label", "windows").mapInArrow(_anchor_blocks, _ANCHORS), "anchor-blocks")
    found = meetings(data, asked, ["dims"]).mapInArrow(search, "anchor_id long, positive_id long, vec_id long, score long").distinct()
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The hard negatives of every anchor and positive, from rows (vec_id, embedding, label).

    Scores are inner products of the components as whole multiples of 1/256. An
    anchor's positives are its ``positives`` best other rows of its label. A positive's
    negatives are the ``negatives`` best rows of other labels that score at least
    ``least_percent`` of the positive and no more than it; ties go to the smaller id.
    A positive below zero has none.

    Rows without id or label and vectors that are null, empty or hold a null or
    non-finite component take no part; vectors meet those of their own length. A row
    never meets its own id, and rows that repeat an id and score count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long")).where("vec_id is not null and label is not null and embedding is not null")
    data = stored(rows.mapInArrow(_row_blocks, _ROWS), "vector-columns")
    anchors = rows.where(is_anchor)
    anything = F.struct(F.lit(0).cast("long").alias("of"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high"))
    best = _best_in_windows(data, anchors.withColumn("windows", F.array(anything)), True, positives)
    chosen = stored(best.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    windows = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("of"), low.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    wanted = anchors.join(windows, F.col("vec_id") == F.col("anchor_id"))
    found = _best_in_windows(data, wanted, False, negatives)
    return found.join(chosen, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
