"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection.  Vectors near a split go to both sides, so a similar pair is rarely
parted, and several trees leave next to nothing unfound.  Vectors that share a
leaf are compared exactly.  A pair that shares several leaves is counted in the
first of them only, so links are counted without ever listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.components import components
from moodrank.llm.storage import stored

#: Vectors that the splits are fitted on, at most; every vector is indexed.
FIT_VECTORS = 20_000
TREES = 5
#: Vectors aimed at in a leaf before the overlap.
LEAF_VECTORS = 1_500
#: Vectors of a leaf compared at once; larger leaves are compared in square blocks.
BLOCK_VECTORS = 3_000
#: Half width of the overlap at a split, in standard deviations of the projected
#: difference of two vectors at the threshold.
OVERLAP = 0.75


@dataclass
class Tree:
    """A direction for each level and a split point for each node."""

    directions: np.ndarray
    splits: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int) -> Tree:
        directions = np.random.default_rng(seed).standard_normal((depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        members, splits = [sample], []
        for level in directions:
            places = [m @ level for m in members]
            splits.append(np.array([np.median(p) for p in places]))
            members = [half if len(half) >= 16 else m for m, p, s in zip(members, places, splits[-1]) for half in (m[p < s], m[p >= s])]
        return cls(directions, splits)

    def leaves(self, units: np.ndarray, overlap: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they reach; a row near a split reaches both sides."""
        rows, node = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
        for level, split in zip(self.directions, self.splits):
            off = (units @ level)[rows] - split[node]
            left, right = off < overlap, off >= -overlap
            rows, node = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return rows, node


def _usable(vector: str = "embedding") -> F.Column:
    value = F.col(vector)
    plain = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(plain & F.exists(value, lambda x: x != 0), F.lit(False))


def _units(vectors: Iterator[np.ndarray]) -> np.ndarray:
    """Vectors as rows of unit length in double precision, scaled first so that squares stay in range."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare(units: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with a cosine of at least ``threshold``."""
    found = [np.nonzero(units[a : a + 500] @ others.T >= threshold) for a in range(0, len(units), 500)]
    return np.concatenate([i + 500 * k for k, (i, _) in enumerate(found)]), np.concatenate([j for _, j in found])


def _first_shared(leaf: int, leaves: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether each pair of rows shares no leaf before ``leaf``."""
    rows, at = np.unique(np.concatenate([i, j]), return_inverse=True)
    earlier = [own[own < leaf] for own in (leaves[r] for r in rows)]
    distinct, columns = np.unique(np.concatenate([*earlier, np.empty(0, dtype=np.int64)]), return_inverse=True)
    member = np.zeros((len(rows), len(distinct)), dtype=np.float32)
    member[np.repeat(np.arange(len(rows)), [len(e) for e in earlier]), columns] = 1
    a, b, out = at[: len(i)], at[len(i) :], np.ones(len(i), dtype=bool)
    shared = (member @ member.T) > 0 if len(distinct) else np.zeros((len(rows), len(rows)), dtype=bool)
    out &= ~shared[a, b]
    return out


def _joined(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least row that each of ``n`` rows is connected with."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, i, label[j])
        np.minimum.at(low, j, label[i])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def link_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, ``n_links`` (other vectors at ``threshold`` or closer) and ``component_id`` of every vector.

    ``vectors`` has vec_id and embedding.  Equal vectors are compared as one and
    counted by their number.  A vector that is null, empty, zero or holds null or
    non-finite components links with nothing, nor do vectors of different lengths.
    """
    rows = stored(spark, vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(_usable(), F.col("embedding").cast("array<double>")).alias("embedding")), "vectors")
    classes = rows.filter("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(spark, classes.withColumn("size", F.size("embedding")), "vectors")
    counts = {r["size"]: r["count"] for r in classes.groupBy("size").count().collect()}
    trees: dict[int, list[Tree]] = {}
    for size, n in counts.items():
        draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 20)) < F.lit(int(FIT_VECTORS / n * (1 << 20)) + 1)
        sample = classes.filter((F.col("size") == size) & (draw if n > FIT_VECTORS else F.lit(True))).select("id", "embedding").toArrow().sort_by("id")
        depth = max(0, int(np.ceil(np.log2(n / LEAF_VECTORS))))
        units = _units(x.values for x in sample.column("embedding")) if depth else np.empty((0, size))
        trees[size] = [Tree.fit(units, depth, seed) for seed in range(TREES if depth else 1)]
    shared = spark.sparkContext.broadcast(trees)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                units, found = _units(x.values for x in own.column("embedding")), []
                overlap = OVERLAP * np.sqrt((2 - 2 * threshold) / size)
                for t, tree in enumerate(shared.value[int(size)]):
                    row, leaf = tree.leaves(units, overlap)
                    found.append((row, (int(size) * TREES + t) * (1 << 32) + leaf))
                row, leaf = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((leaf, row))
                ends = np.searchsorted(row[order], np.arange(len(units) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([own.column("id"), own.column("copies"), own.column("embedding"), pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))], ["id", "copies", "embedding", "leaves"])

    placed = stored(spark, classes.mapInArrow(place, "id long, copies long, embedding array<double>, leaves array<long>"), "vectors")
    each = placed.withColumn("leaf", F.explode("leaves"))
    sides = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks")).filter("blocks > 1")
    each = each.join(sides, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    each = each.withColumn("own", F.pmod(F.xxhash64(F.lit("side"), "id"), F.col("blocks")).cast("int"))
    each = each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    each = each.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = key
        group = group.sort_values("id", ignore_index=True)
        units, ids, copies, own = _units(group["embedding"]), group["id"].to_numpy(), group["copies"].to_numpy(), group["own"].to_numpy()
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        i, j = compare(units[a], units[b], threshold)
        i, j = a[i], b[j]
        apart = i < j if low == high else i != j
        i, j = i[apart], j[apart]
        if len(i) == 0:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        new = _first_shared(leaf, list(group["leaves"]), i, j)
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], minlength=len(ids)) + np.bincount(j, copies[i], minlength=len(ids))
        hit = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[hit], "links": links[hit].astype(np.int64), "root": ids[_joined(len(ids), i, j)][hit]})

    found = stored(spark, each.groupBy("leaf", "low", "high").applyInPandas(link, "id long, links long, root long"), "vectors")
    linked = components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = classes.join(sums, "id", "left").join(linked, "id", "left")
    joined = joined.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(joined, "embedding", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
