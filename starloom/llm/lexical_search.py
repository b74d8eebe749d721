"""Ranked lexical search with exact scores, over ball trees of sparse document vectors.

Documents and queries are sparse vectors over terms, whose inner product is the score.
Blocks of documents are split into ever smaller balls: a centroid and the distance of
its farthest document. A query's score within a ball can't exceed its product with the
centroid plus its length (over terms that the ball has) times that distance. Balls are visited from the highest bound
down until no bound reaches the k-th best score; documents in the last balls are scored
in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.bitmaps import bitmap_of, perhaps_in
from starloom.llm.blocks import meetings
from starloom.llm.corpus import stored, table, text_or_empty

#: A term's weight and its part of a score are whole numbers of these units.
WEIGHT_UNIT, SCORE_UNIT = 1000, 1_000_000_000
#: How much of a document's length counts, in percent.
LENGTH_PERCENT = 75
#: Documents and queries in a block, and documents in a ball that isn't split further.
BLOCK_DOCS, BLOCK_QUERIES, BALL_DOCS = 4096, 128, 64

#: Letters, digits and all bytes beyond ASCII stay, A-Z in lower case; the rest separates terms.
_KEPT = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BLOCK = "block string, texts long, all_terms long, ids array<long>, lengths binary, ends binary, terms binary, times binary"
_BLOCK_ARROW = pa.schema([("block", pa.string()), ("texts", pa.int64()), ("all_terms", pa.int64()), ("ids", pa.list_(pa.int64())), *((n, pa.binary()) for n in ("lengths", "ends", "terms", "times"))])


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_KEPT).split()


def _counted(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct terms and how often each occurs."""
    words = Counter(terms_of(text))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.fromiter(words.values(), np.int64, len(words))


def _query_terms(queries: DataFrame) -> DataFrame:
    """One row (query, query_id, term, times) for every distinct term of every query row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column(2)):
                terms, times = _counted(text.as_py())
                own = batch.slice(at, 1).to_pylist()[0]
                columns = [pa.array([own[n]] * len(terms), pa.int64()) for n in ("query", "query_id")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(terms.view(np.int64)), pa.array(times)], ["query", "query_id", "term", "times"])

    texts = queries.select(F.monotonically_increasing_id().alias("query"), F.col("query_id").cast("long"), F.encode(text_or_empty(), "UTF-8"))
    return texts.mapInArrow(count, "query long, query_id long, term long, times long")


def _document_blocks(docs: DataFrame, wanted: bytes) -> DataFrame:
    """Documents packed into blocks: lengths in terms, and the counts of terms in the bitmap ``wanted``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted, dtype=np.uint8)
        for part in (batch.slice(at, BLOCK_DOCS) for batch in batches for at in range(0, batch.num_rows, BLOCK_DOCS)):
            ids, lengths, terms, times = part.column(0), [], [], []
            for text in part.column(1):
                own, often = _counted(text.as_py())
                kept = perhaps_in(bitmap, own)
                lengths.append(int(often.sum()))
                terms.append(own[kept])
                times.append(often[kept])
            arrays = np.array(lengths), np.cumsum([len(t) for t in terms]), np.concatenate(terms), np.concatenate(times)
            data = [a.tobytes() for a in arrays]
            name = hashlib.md5(repr(ids.to_pylist()).encode() + b"".join(data)).hexdigest()
            row = {"block": name, "texts": int(np.count_nonzero(lengths)), "all_terms": sum(lengths), "ids": ids.to_pylist()}
            yield pa.RecordBatch.from_pylist([row | dict(zip(("lengths", "ends", "terms", "times"), data))], schema=_BLOCK_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.encode(text_or_empty(), "UTF-8")).mapInArrow(pack, _BLOCK)


def _documents_holding(blocks: DataFrame) -> DataFrame:
    """(term, holding): how many documents hold a term, counted within each block first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in batch.column(0):
                found, texts = np.unique(np.frombuffer(terms.as_py(), dtype=np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts)], ["term", "texts"])

    return blocks.select("terms").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("holding"))


class BallTree:
    """Balls of documents given as rows of sparse vectors.

    ``ends`` says where each document's entries end, ``places`` and ``values`` hold them.
    Documents are put in tree order (``order``), so each ball is a run of documents.
    """

    def __init__(self, ends: np.ndarray, places: np.ndarray, values: np.ndarray, width: int, ball_docs: int = BALL_DOCS):
        self.starts, self.ends, self.places, self.values, self.width = np.append(0, ends[:-1]), ends, places, values, width
        self.squares = self._products(np.arange(len(ends)), values=values**2)
        self.order = np.arange(len(ends))
        self.balls: list[tuple[int, int, int]] = []  # first and last document, and the number of the first half
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self._grow(0, len(ends), ball_docs)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every entry of ``docs``, its position and its document's place in ``docs``."""
        sizes = self.ends[docs] - self.starts[docs]
        before = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - before, sizes) + np.arange(sizes.sum()), np.repeat(np.arange(len(docs)), sizes)

    def _products(self, docs: np.ndarray, vector: np.ndarray | None = None, values: np.ndarray | None = None) -> np.ndarray:
        """Each document's inner product with ``vector``, or the sum of its ``values``."""
        entries, owners = self.entries(docs)
        parts = values[entries] if vector is None else self.values[entries] * vector[self.places[entries]]
        return np.bincount(owners, parts, len(docs))

    def _vector(self, docs: np.ndarray) -> np.ndarray:
        entries, _ = self.entries(docs)
        return np.bincount(self.places[entries], self.values[entries], self.width)

    def _grow(self, first: int, last: int, ball_docs: int) -> None:
        docs = self.order[first:last]
        centroid = self._vector(docs) / len(docs)
        apart = self.squares[docs] - 2 * self._products(docs, centroid) + centroid @ centroid
        number = len(self.balls)
        self.balls.append((first, last, 0))
        self.centroids.append(centroid)
        # Squares are rounded to about 1e-13 of the largest of them; the distance must not come out short.
        self.radii.append(float(np.sqrt(max(apart.max(), 0) + 1e-9 * (self.squares[docs].max() + centroid @ centroid))))
        if len(docs) > ball_docs and apart.max() > 1e-9 * self.squares[docs].max():
            one = self._vector(docs[[apart.argmax()]])
            other = self._vector(docs[[(self.squares[docs] - 2 * self._products(docs, one)).argmax()]])
            self.order[first:last] = docs[np.argsort(self._products(docs, other - one), kind="stable")]
            middle = (first + last) // 2
            self._grow(first, middle, ball_docs)
            self.balls[number] = (first, last, len(self.balls))
            self._grow(middle, last, ball_docs)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each ball and query (a column of ``queries``), what no document's product exceeds.

        Only the part of a query that a ball's documents have terms for has a length there.
        """
        centroids = np.stack(self.centroids)
        highest = centroids @ queries + np.array(self.radii)[:, None] * np.sqrt((centroids > 0).astype(np.float64) @ queries**2)
        return highest * (1 + 1e-9) + 1


def best_documents(tree: BallTree, bounds: np.ndarray, score: Callable[[np.ndarray], np.ndarray], ids: list, k: int, least: int = 1) -> list[tuple[int, int]]:
    """The ``k`` best (score, document) of a tree that reach ``least``; visits the ball with the highest bound first."""
    best: list[tuple] = []  # keys in the order of ranks, with the document
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= least:
        number = heappop(heap)[1]
        first, last, second = tree.balls[number]
        if second:
            for half in (number + 1, second):
                heappush(heap, (-bounds[half], half))
            continue
        docs = tree.order[first:last]
        own = [(-int(s), ids[d] is not None, ids[d] or 0, int(d)) for s, d in zip(score(docs), docs) if s >= least]
        best = sorted(best + own)[:k]
        if len(best) == k:
            least = -best[-1][0]
    return [(-key[0], key[-1]) for key in best]


def _search(block: dict, asked: dict[str, np.ndarray], texts: int, all_terms: int, k: int, least: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """(query, document's place, score) of the best documents of one block; raises ``least`` to the k-th scores."""
    lengths, ends, times = (np.frombuffer(block[n], dtype=np.int64) for n in ("lengths", "ends", "times"))
    terms = np.frombuffer(block["terms"], dtype=np.int64)
    known, first, rows = np.unique(asked["term"], return_index=True, return_inverse=True)
    names, columns = np.unique(asked["query"], return_inverse=True)
    weights = asked["weight"][first]
    # Only terms of these queries matter, scaled by the root of their weight on both sides.
    places = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    used = known[places] == terms
    owners = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[used]
    places, times = places[used], times[used]
    longer = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * texts // max(all_terms, 1)
    parts = SCORE_UNIT * times // (1000 * times + 8 * longer[owners])
    roots = np.sqrt(weights.astype(np.float64))
    tree = BallTree(np.cumsum(np.bincount(owners, minlength=len(ends))), places, parts * roots[places], len(known))
    queries = np.zeros((len(known), len(names)), dtype=np.int64)
    queries[rows, columns] = asked["times"]
    bounds = tree.bounds(queries * roots[:, None])
    for column, query in enumerate(names.tolist()):
        products = queries[:, column] * weights

        def score(docs: np.ndarray) -> np.ndarray:
            entries, of = tree.entries(docs)
            scores = np.zeros(len(docs), dtype=np.int64)
            np.add.at(scores, of, products[places[entries]] * parts[entries])
            return scores

        best = best_documents(tree, bounds[:, column], score, block["ids"], k, least.get(query, 1))
        if len(best) == k:
            least[query] = best[-1][0]
        yield from ((query, doc, s) for s, doc in best)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    ``docs`` has (doc_id, text), ``queries`` (query_id, text). A term's weight falls
    with the number of documents that hold it; its part in a score grows with its
    occurrences in the document and falls with the document's length. A term that a
    query repeats counts each time. Returns query_id, rank, doc_id and score; equal
    scores are ranked by doc_id, null first. Null texts have no terms. Rows that
    repeat are ranked one by one, on either side. Terms are told apart by 64-bit
    hashes.
    """
    asked = stored(_query_terms(queries), "query-terms")
    blocks = stored(_document_blocks(docs, bitmap_of(asked, F.col("term"))), "document-terms")
    texts, all_terms = blocks.agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in ("texts", "all_terms"))).first()
    holding = F.coalesce("holding", F.lit(0))
    weight = F.floor(WEIGHT_UNIT * F.log((2 * texts + 2) / (2 * holding + 1))).cast("long")
    entries = asked.join(_documents_holding(blocks), "term", "left").select("query", "query_id", F.struct("query", "term", "times", weight.alias("weight")).alias("entry"))
    packed = stored(entries.groupBy(F.floor(F.col("query") / BLOCK_QUERIES).alias("asked")).agg(F.collect_list("entry").alias("entries")), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, int] = {}  # the k-th score of each query so far in this task
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                entries = row.column("entries").flatten()
                own = {n: entries.field(n).to_numpy() for n in ("query", "term", "times", "weight")}
                block = row.drop_columns(["entries"]).to_pylist()[0]
                found = list(_search(block, own, texts, all_terms, k, least))
                query, doc, score = zip(*found) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query, [block["ids"][d] for d in doc], score)], ["query", "doc_id", "score"])

    found = meetings(blocks, packed).mapInArrow(search, "query long, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    best = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "query_id").distinct(), "query").select("query_id", "rank", "doc_id", "score")


def documents_of_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    items = table(spark, folder, "benchmark").withColumnRenamed("item_id", "query_id")
    return ranked_documents(table(spark, folder, "documents"), items).withColumnRenamed("query_id", "item_id")
