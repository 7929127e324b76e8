"""Ranked search for the documents that best match each query, by a document tree.

Each document is reduced to the query terms it holds, the most frequent term
first, so documents with equal leading terms share a path of a tree.  Every node
keeps the largest count of each term and the least length weight below it, which
bound the score of all its documents.  A query walks the tree depth first, the
most promising branch before the others, and leaves out branches that cannot reach
its best documents so far.  Tasks build trees over blocks of documents; the best of
all blocks are ranked at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank.llm.storage import stored
from moodrank.llm.words import ALPHANUMERIC, coded_words, gathered, slices

#: Share of a document's length in its score, in percent.
LENGTH_SHARE = 90
#: Query terms and counts, in bytes, of the documents in one tree.
TREE_BYTES = 24 << 20
#: Documents of a leaf.
LEAF_DOCS = 64
#: Text of the queries searched at once; more queries are searched in parts.
PART_BYTES = 32 << 20

Hits = list[tuple[int, int]]


def _values(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The part of a score that a term brings by its count in a document, before its weight."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * length[:, None])


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())


@dataclass
class Node:
    """Members of a node, branches or documents: their terms' counts by (member, term), and length weights."""

    keys: np.ndarray
    counts: np.ndarray
    length: np.ndarray
    docs: np.ndarray | None
    branches: list[int] = field(default_factory=list)

    def scores(self, terms: np.ndarray, weights: np.ndarray, vocabulary: int) -> np.ndarray:
        """The score of each document, or the most that one of each branch can have."""
        wanted = np.arange(len(self.length))[:, None] * vocabulary + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        counts = np.where(self.keys[at] == wanted, self.counts[at], 0)
        return (weights * _values(counts, self.length)).sum(axis=1)


class DocumentTree:
    """A tree over documents given by ``starts`` into their ascending ``terms`` and ``counts``."""

    def __init__(self, docs: np.ndarray, length: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, vocabulary: int, top: int) -> None:
        self.vocabulary = vocabulary
        path, count = terms.astype(">u4").tobytes(), counts.astype(">u4").tobytes()
        ends = (4 * starts).tolist()
        keys = [(path[a:b], count[a:b], m, d) for a, b, m, d in zip(ends, ends[1:], length.tolist(), docs.tolist())]
        order, last, copies = [], None, 0
        for i in sorted(range(len(keys)), key=keys.__getitem__):
            copies = copies + 1 if keys[i][:3] == last else 0
            last = keys[i][:3]
            if copies < top:  # of equal documents only the first can be among the best
                order.append(i)
        order = np.array(order)
        sizes = np.diff(starts)[order]
        flat = _runs(starts[order], sizes)
        self.docs, self.length = docs[order], length[order]
        self.starts = np.append(0, np.cumsum(sizes))
        self.terms, self.counts = terms[flat], counts[flat]
        self.nodes: list[Node] = []
        self._grow()

    def _branches(self, low: int, high: int) -> list[tuple[int, int]]:
        """Part sorted documents by the first term in which they differ; small neighbours stay together."""
        first, last = (self.terms[self.starts[d] : self.starts[d + 1]] for d in (low, high - 1))
        shared = min(len(first), len(last))
        unlike = np.flatnonzero(first[:shared] != last[:shared])
        depth = int(unlike[0]) if len(unlike) else shared
        at = self.starts[low:high] + depth
        own = np.where(at < self.starts[low + 1 : high + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), high - low]
        if len(cuts) == 2:  # all terms are shared, only counts differ
            cuts = [*range(0, high - low, LEAF_DOCS), high - low]
        out = [(low + cuts[0], low + cuts[1])]
        for a, b in zip(cuts[1:], cuts[2:]):
            if low + b - out[-1][0] <= LEAF_DOCS:
                out[-1] = (out[-1][0], low + b)
            else:
                out.append((low + a, low + b))
        return out

    def _grow(self) -> None:
        spans = [(0, len(self.docs))]
        below: list[list[int]] = []
        for low, high in spans:  # grows while it is read
            parts = self._branches(low, high) if high - low > LEAF_DOCS else []
            below.append(list(range(len(spans), len(spans) + len(parts))))
            spans.extend(parts)
        self.nodes = [None] * len(spans)
        most: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        for n in reversed(range(len(spans))):
            low, high = spans[n]
            if below[n]:
                terms, counts, lengths = zip(*(most.pop(b) for b in below[n]))
                sizes, length, docs = [len(t) for t in terms], np.array(lengths), None
                terms, counts = np.concatenate(terms), np.concatenate(counts)
            else:
                part = slice(self.starts[low], self.starts[high])
                terms, counts, sizes = self.terms[part].astype(np.int64), self.counts[part].astype(np.int64), np.diff(self.starts[low : high + 1])
                length, docs = self.length[low:high], self.docs[low:high]
            self.nodes[n] = Node(np.repeat(np.arange(len(length)), sizes) * self.vocabulary + terms, counts, length, docs, below[n])
            order = np.argsort(terms, kind="stable")
            firsts = np.flatnonzero(np.diff(terms[order], prepend=-1))
            most[n] = terms[order][firsts], np.maximum.reduceat(counts[order], firsts), int(length.min())

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Hits, top: int) -> int:
        """Bring ``best``, a heap of (score, -document), up to date; returns the number of nodes read."""
        todo, read = [(1 << 62, 0)], 0
        while todo:
            bound, n = todo.pop()
            if len(best) == top and bound < best[0][0]:
                continue
            node, read = self.nodes[n], read + 1
            scores = node.scores(terms, weights, self.vocabulary)
            bar = best[0][0] if len(best) == top else 1
            near = np.flatnonzero(scores >= max(bar, 1))
            near = near[np.argsort(scores[near], kind="stable")]
            if node.docs is None:
                todo.extend((int(scores[i]), node.branches[i]) for i in near)
                continue
            for i in reversed(near):
                hit = int(scores[i]), -int(node.docs[i])
                if len(best) < top:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)
        return read


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc_id, ``n_terms`` (all of its words), and the numbers and counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(shared.value), 1)
        for batch in (x for b in batches for x in slices(b)):
            words, starts, distinct = coded_words(batch.column("text"), ALPHANUMERIC)
            number = pc.fill_null(pc.index_in(distinct, value_set=shared.value), -1).to_numpy(zero_copy_only=False)[words]
            own = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            pairs, n = np.unique((own * size + number)[number >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * size).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % size, n)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _query_terms(queries: pa.Table) -> tuple[list[str | None], list[np.ndarray], pa.Array]:
    """Distinct item_ids, the distinct terms of each, and all terms."""
    words, starts, vocabulary = coded_words(pa.array(queries.column("text").to_pylist(), pa.string()), ALPHANUMERIC)
    own: dict[str | None, set[int]] = {}
    for item, a, b in zip(queries.column("item_id").to_pylist(), starts, starts[1:]):
        own.setdefault(item, set()).update(words[a:b].tolist())
    return list(own), [np.array(sorted(x), dtype=np.int64) for x in own.values()], vocabulary


def best_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``top`` best documents for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Terms are runs of
    letters, digits and characters beyond ASCII; A-Z are lower-cased.  A rare term
    weighs more, and a long document gains less from a term.  Only documents with a
    score above 0 are ranked, equal scores by doc_id.  Null and empty texts have no
    terms and documents without a doc_id are not ranked.  Queries of one item_id (null
    included) are one query; repeated documents are ranked one after the other.  Empty
    tables give no rows.
    """
    size, found = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0, None
    parts = int(size // PART_BYTES) + 1
    for part in range(parts):
        own = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text").toArrow()
        items, terms, vocabulary = _query_terms(own)
        vectors = stored(spark, term_counts(docs, vocabulary), "lexical")
        held, total = vectors.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        spread = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        frequency = np.zeros(len(vocabulary), dtype=np.int64)
        frequency[spread.column("term").to_numpy()] = spread.column("count").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in frequency.tolist()], dtype=np.int64)
        place = np.empty(len(vocabulary), dtype=np.int64)
        place[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
        asked = spark.sparkContext.broadcast((place, [(np.sort(place[t]), weights[t][np.argsort(place[t])]) for t in terms]))

        def search(batches: Iterator[pa.RecordBatch], asked=asked, held=held, total=total) -> Iterator[pa.RecordBatch]:
            place, searches = asked.value
            best: list[Hits] = [[] for _ in searches]
            for table in gathered(batches, TREE_BYTES):
                n_terms, at = np.unique(table.column("n_terms").to_numpy(), return_inverse=True)
                length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * int(n) * held // total for n in n_terms])[at]
                lists = table.column("terms").combine_chunks()
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                own = np.repeat(np.arange(len(sizes)), sizes)
                numbers = place[lists.flatten().to_numpy()]
                order = np.lexsort((numbers, own))
                counts = table.column("counts").combine_chunks().flatten().to_numpy()[order]
                tree = DocumentTree(table.column("doc_id").to_numpy(), length, np.append(0, np.cumsum(sizes)), numbers[order], counts, max(len(place), 1), top)
                for (own_terms, own_weights), hits in zip(searches, best):
                    tree.search(own_terms, own_weights, hits, top)
            rows = [(i, -doc, score) for i, hits in enumerate(best) for score, doc in hits]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

        usable = vectors.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
        hits = usable.mapInArrow(search, "item int, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(items)), f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found

