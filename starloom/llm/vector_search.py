"""Exact nearest vectors by inner product over vector-approximation blocks.

Vectors are packed into blocks. A block holds a coarse cell number for each
component beside the exact values. The cells bound every score from above; exact
vectors are read in the order of these bounds, and reading stops once the k-th
best score lies above the next bound. Queries meet the data block by block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored, table

#: Components are compared as whole multiples of 1/256.
SCALE = 256
#: Vectors in a block, cells along each component, and exact vectors read at a time.
BLOCK_ROWS = 4096
CELLS = 16
READ_ROWS = 64
#: Tasks over which the data blocks that meet one query block are dealt.
SPREAD = 24

_BLOCK = "block string, dims int, ids binary, low binary, width binary, cells binary, vectors binary"
_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _block(ids: np.ndarray, values: np.ndarray) -> dict:
    low = values.min(axis=0)
    width = (values.max(axis=0) - low) // CELLS + 1
    cells = ((values - low) // width).astype(np.uint8)
    return {"block": uuid.uuid4().hex, "dims": values.shape[1], "ids": ids.tobytes(), "low": low.tobytes(), "width": width.tobytes(), "cells": cells.tobytes(), "vectors": values.tobytes()}


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """Packs (vec_id, embedding) into blocks of vectors of equal length.

    Left out are vectors that are null or empty or hold a null or non-finite
    component, and rows without an id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.string()), ("dims", pa.int32()), *((n, pa.binary()) for n in ("ids", "low", "width", "cells", "vectors"))])
        for batch in batches:
            ids, lists = batch.column(0).to_pylist(), batch.column(1)
            by_length: dict[int, list] = {}
            for vec_id, vector in zip(ids, lists):
                if vec_id is None or not vector.is_valid or not len(vector) or vector.values.null_count:
                    continue
                values = np.floor(SCALE * vector.values.to_numpy().astype(np.float64))
                if np.isfinite(values).all():
                    by_length.setdefault(len(values), []).append((vec_id, values))
            blocks = []
            for rows in by_length.values():
                for at in range(0, len(rows), BLOCK_ROWS):
                    part = rows[at : at + BLOCK_ROWS]
                    blocks.append(_block(np.array([i for i, _ in part], dtype=np.int64), np.stack([v for _, v in part]).astype(np.int64)))
            yield pa.RecordBatch.from_pylist(blocks, schema=schema)

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, _BLOCK)


def _search(query_ids: np.ndarray, queries: np.ndarray, block: dict, k: int) -> list[tuple[int, int, int]]:
    """Each query's k best vectors of one block: (query, vector, score), ties to the smaller id."""
    dims = queries.shape[1]
    ids = np.frombuffer(block["ids"], dtype=np.int64)
    low, width = (np.frombuffer(block[n], dtype=np.int64) for n in ("low", "width"))
    cells = np.frombuffer(block["cells"], dtype=np.uint8).reshape(-1, dims)
    vectors = np.frombuffer(block["vectors"], dtype=np.int64).reshape(-1, dims)
    floor = (low + cells * width).astype(np.float64)
    # The most a component adds: at the cell's lower end, or at its upper end where the query is positive.
    bounds = queries.astype(np.float64) @ floor.T + (np.maximum(queries, 0) @ (width - 1)).astype(np.float64)[:, None]
    bounds[query_ids[:, None] == ids[None, :]] = -np.inf
    found = []
    for query_id, query, bound in zip(query_ids.tolist(), queries, bounds):
        order = np.argsort(-bound, kind="stable")
        best: list[tuple[int, int]] = []  # (-score, id)
        for at in range(0, len(order), READ_ROWS):
            some = order[at : at + READ_ROWS]
            some = some[bound[some] > -np.inf]
            if not len(some) or len(best) == k and -best[-1][0] > bound[some[0]]:
                break
            best = sorted({*best, *zip((-(vectors[some] @ query)).tolist(), ids[some].tolist())})[:k]
        found += [(query_id, vec_id, -score) for score, vec_id in best]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    ``vec_id``. Vectors are compared with those of the same length. A query never
    finds rows of its own id, and of rows repeating an id and score it finds one.
    """
    data = stored(vector_blocks(vectors), "vector-blocks")
    asked = stored(vector_blocks(vectors.where(is_query)), "query-blocks")
    copies = asked.select(F.struct("ids", "vectors").alias("query"), F.col("block").alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    names = F.broadcast(asked.select(F.col("block").alias("query_block"), "dims"))  # a name for some thousand queries
    meetings = data.join(names, "dims").withColumn("part", F.pmod(F.xxhash64("block"), F.lit(SPREAD)).cast("int")).join(copies, ["query_block", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                query_ids = np.frombuffer(row["query"]["ids"], dtype=np.int64)
                queries = np.frombuffer(row["query"]["vectors"], dtype=np.int64).reshape(len(query_ids), -1)
                found = _search(query_ids, queries, row, k)
                columns = zip(*found) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_FOUND_ARROW)

    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long").distinct()
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth vector."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
