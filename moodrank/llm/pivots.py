"""Exact search for the largest inner products by a pivot-distance index.

Every vector belongs to its nearest pivot and is kept in the order of its
distance from it, so a run of neighbours in that order is an annulus around the
pivot.  The distance of a query from the pivot bounds its distance from all of an
annulus by the triangle inequality, and with the longest vector there its inner
products.  Each query takes the annuli in the order of these bounds and stops at
the first that cannot reach its best vectors so far.  The index is a table
partitioned by ranges of the order; the queries travel to it in parts of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank.llm.storage import stored
from moodrank.llm.words import gathered

PIVOTS = 64
#: Vectors that pivots are chosen from, at most; they also give each query its first bar.
SAMPLE_VECTORS = 4_096
#: Vectors of an annulus.
ANNULUS = 1_024
#: Part of the index, in bytes, that is searched together.
BUFFER_BYTES = 32 << 20
#: Components of the queries sent to the tasks at once; more queries are searched in parts.
PART_CELLS = 2 << 20
#: Hits gathered before only the best of each query are kept.
PENDING = 1 << 20


def scaled(vector: str | Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(plain, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows, in doubles where those hold every inner product exactly."""
    cells = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return cells.astype(np.float64) if np.abs(cells).max(initial=0) < 2.0**26 / max(size, 1) ** 0.5 else cells


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows, pivots = rows.astype(np.float64), pivots.astype(np.float64)
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct rows, each the one farthest from those before it."""
    chosen, near = [0], _distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(sample, sample[chosen[-1:]])[:, 0])
        near[chosen] = 0
    return sample[chosen]


@dataclass
class Search:
    """The best ``k`` vectors found so far for each of some queries of one length."""

    ids: np.ndarray
    queries: np.ndarray
    pivots: np.ndarray
    k: int
    hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    pending: int = 0
    compared: int = 0

    def __post_init__(self) -> None:
        self.bar = np.full(len(self.ids), -np.inf)
        self.squares = (self.queries.astype(np.float64) ** 2).sum(axis=1)
        self.from_pivots = _distances(self.queries, self.pivots)

    def compare(self, of: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Note the inner products of the queries ``of`` with ``rows`` that may be among the best."""
        step = max(1, PENDING // max(len(ids), 1))
        queries = self.queries
        if queries.dtype != rows.dtype:
            queries, rows = queries.astype(np.int64), rows.astype(np.int64)
        for part in (of[a : a + step] for a in range(0, len(of), step)):
            products = queries[part] @ rows.T
            self.compared += products.size
            query, at = np.nonzero((products >= self.bar[part, None]) & (ids != self.ids[part, None]))
            self.hits.append((part[query], products[query, at].astype(np.int64), ids[at]))
            self.pending += len(at)
            if self.pending > PENDING:
                self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best hits of each query, equal ones by the smaller id, and raise its bar to the last."""
        query, score, ids = (np.concatenate([np.empty(0, dtype=np.int64), *x]) for x in zip(*self.hits)) if self.hits else [np.empty(0, dtype=np.int64)] * 3
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.bar[query[last]] = np.maximum(self.bar[query[last]], score[last])
        kept = place < self.k
        self.hits, self.pending = [(query[kept], score[kept], ids[kept])], 0
        return self.hits[0]

    def expand(self, ids: np.ndarray, rows: np.ndarray, pivot: np.ndarray, distance: np.ndarray, annulus: int) -> None:
        """Search vectors that are sorted by pivot and distance."""
        turns = np.flatnonzero(np.diff(pivot)) + 1
        edges = [0, *turns, len(ids)]
        starts = np.concatenate([np.arange(a, b, annulus) for a, b in zip(edges, edges[1:])])
        ends = np.append(starts[1:], len(ids))
        longest = np.maximum.reduceat((rows.astype(np.float64) ** 2).sum(axis=1), starts)
        away = self.from_pivots[:, pivot[starts]]
        gap = np.maximum(0, np.maximum(distance[starts] - away, away - distance[ends - 1]))
        sums = self.squares[:, None] + longest
        bound = (sums * (1 + 1e-6) - gap**2) / 2  # with room for rounding in the distances
        order = np.argsort(-bound, axis=1, kind="stable")
        for nth in range(len(starts)):
            now = order[:, nth]
            live = np.flatnonzero(bound[np.arange(len(now)), now] >= self.bar)
            if len(live) == 0:
                break
            for a in np.unique(now[live]):
                self.compare(live[now[live] == a], ids[starts[a] : ends[a]], rows[starts[a] : ends[a]])
            self.settle()


def top_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, annulus: int = ANNULUS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` vectors with the largest inner product with each query.

    Both tables have vec_id and vector, an array of whole numbers; inner products
    must fit 64 bits.  A vector is no answer to a query of its own vec_id, and equal
    scores go by vec_id.  Rows without a vec_id or with a null or empty vector take no
    part, and vectors of different lengths are not compared.  Rows that repeat a vec_id
    are answers of their own, but one query (the least vector).  An empty table gives
    no rows.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    asked = queries.filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
    asked = stored(spark, asked, "pivots")
    counts = {r["size"]: r["count"] for r in rows.groupBy(F.size("vector").alias("size")).count().collect()}
    samples: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size, n in counts.items():
        draw = F.pmod(F.xxhash64(F.lit("pivot"), "vec_id"), F.lit(n)) < SAMPLE_VECTORS
        sample = rows.filter((F.size("vector") == size) & draw).limit(2 * SAMPLE_VECTORS).toArrow().sort_by("vec_id")
        if sample.num_rows == 0:
            sample = rows.filter(F.size("vector") == size).limit(1).toArrow()
        samples[size] = sample.column("vec_id").to_numpy(), _matrix(sample.column("vector").combine_chunks(), size)
    pivots = spark.sparkContext.broadcast({size: spread_pivots(rows, PIVOTS) for size, (_, rows) in samples.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                away = _distances(_matrix(own.column("vector"), size), pivots.value[int(size)])
                nearest = away.argmin(axis=1)
                columns = [own.column("vec_id"), own.column("vector"), pa.array(np.full(len(nearest), size, dtype=np.int32)), pa.array(nearest.astype(np.int32)), pa.array(away.min(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "size", "pivot", "distance"])

    order = ["size", "pivot", "distance", "vec_id"]
    placed = rows.mapInArrow(place, "vec_id long, vector array<long>, size int, pivot int, distance double")
    index = stored(spark, placed.repartitionByRange(*order).sortWithinPartitions(*order), "pivots")

    cells = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    parts, found = int(cells // PART_CELLS) + 1, None
    for part in range(parts):
        own = asked.filter(F.pmod(F.xxhash64(F.lit("part"), "vec_id"), F.lit(parts)) == part).toArrow()
        sizes = own.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        searches = {}
        for size in np.unique(sizes):
            if int(size) not in samples:
                continue
            mine = own.filter(pa.array(sizes == size))
            first = Search(mine.column("vec_id").to_numpy(), _matrix(mine.column("vector").combine_chunks(), size), pivots.value[int(size)], k)
            first.compare(np.arange(len(first.ids)), *samples[int(size)])
            first.settle()
            searches[int(size)] = first.ids, first.queries, first.bar
        sent = spark.sparkContext.broadcast(searches)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            open_: dict[int, Search] = {}
            for table in gathered(batches, BUFFER_BYTES):
                sizes = table.column("size").to_numpy()
                for size in (int(s) for s in np.unique(sizes) if int(s) in sent.value):
                    if size not in open_:
                        ids, queries, bar = sent.value[size]
                        open_[size] = Search(ids, queries, pivots.value[size], k)
                        open_[size].bar = bar.copy()
                    mine = table.filter(pa.array(sizes == size))
                    rows = _matrix(mine.column("vector").combine_chunks(), size)
                    open_[size].expand(mine.column("vec_id").to_numpy(), rows, mine.column("pivot").to_numpy(), mine.column("distance").to_numpy(), annulus)
            for one in open_.values():
                query, score, ids = one.settle()
                yield pa.RecordBatch.from_arrays([pa.array(one.ids[query]), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])

        hits = index.mapInArrow(search, "query_id long, vec_id long, score long")
        found = hits if found is None else found.union(hits)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
