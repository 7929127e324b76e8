"""Find benchmark passages in documents by winnowed word-run hashes.

Of every ``WINDOW`` consecutive hashes of ``RUN`` words the least is a
fingerprint.  A shared passage of ``SPAN`` = ``RUN + WINDOW - 1`` words holds one
whole window, so both texts pick the same fingerprint in it.  Fingerprints of
documents are joined with those of the benchmark, and each hit is extended word by
word, as far as a span around it can reach; overlapping finds make up the whole
shared passage.  What lies around a hit decides what it gives, so equal surroundings
are compared once, however often a text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import stored
from moodrank.llm.words import ALPHANUMERIC, coded_words, slices

#: Words in a shared passage that is always found.
SPAN = 10
#: Words in a hashed run.
RUN = 5
#: Benchmark text sent to the tasks at once; a larger benchmark is matched in parts.
PART_BYTES = 32 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = (out ^ (codes[i : i + n].astype(np.uint64) + np.uint64(1))) * _MIX
        out ^= out >> np.uint64(29)
    return out


def winnow(codes: np.ndarray, usable: np.ndarray, run: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the least run hash, the last of equals, of every usable window.

    ``usable[i]`` says whether the ``run + window - 1`` words from ``i`` on count.
    """
    starts = np.flatnonzero(usable)
    if len(starts) == 0:
        return starts, np.empty(0, dtype=np.uint64)
    hashes = run_hashes(codes, run)
    cells = hashes[starts[:, None] + np.arange(window)]
    places = np.unique(starts + window - 1 - cells[:, ::-1].argmin(axis=1))
    return places, hashes[places]


def _whole(starts: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
    """For every word whether the ``length`` words from it on are known and in one text."""
    n = len(known)
    ends = np.repeat(starts[1:], np.diff(starts))
    bad = np.concatenate([[0], np.cumsum(~known)])
    last = np.minimum(np.arange(n) + length, n)
    return (np.arange(n) + length <= ends) & (bad[last] == bad[:n])


def merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


@dataclass
class BenchmarkPart:
    """Coded words of some items and their fingerprints, by (run, window, item length or 0)."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    prints: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: pa.Array) -> BenchmarkPart:
        codes, starts, vocabulary = coded_words(texts, ALPHANUMERIC)
        part, sizes = cls(vocabulary, codes, starts, {}), np.diff(starts)
        known = np.ones(len(codes), dtype=bool)
        for size in (0, *(int(x) for x in np.unique(sizes[(sizes > 0) & (sizes < SPAN)]))):
            run, window = (size, 1) if size else (RUN, SPAN - RUN + 1)
            mine = np.repeat(sizes == size if size else sizes >= SPAN, sizes)
            places, hashes = winnow(codes, _whole(starts, known, run + window - 1) & mine, run, window)
            order = np.argsort(hashes, kind="stable")
            places, hashes = places[order], hashes[order]
            item = np.searchsorted(starts, places, "right") - 1
            again, seen = np.ones(len(places), dtype=bool), set()
            for i in np.flatnonzero(np.isin(hashes, hashes[1:][hashes[1:] == hashes[:-1]])):
                around = int(item[i]), *_around(codes, places[i], starts[item[i]], starts[item[i] + 1], run, window)
                again[i] = around not in seen
                seen.add(around)
            part.prints[run, window, size] = places[again], hashes[again]
        return part

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[set[tuple[int, int]], set[int]]]]:
        """Words of each text; for texts with hits their shared spans and the items they come from."""
        words, starts, distinct = coded_words(texts, ALPHANUMERIC)
        number = pc.fill_null(pc.index_in(distinct, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False)
        codes = number[words].astype(self.codes.dtype)
        found: dict[int, tuple[set[tuple[int, int]], set[int]]] = {}
        for (run, window, size), (there, hashes) in self.prints.items():
            places, own = winnow(codes, _whole(starts, codes >= 0, run + window - 1), run, window)
            first, after = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            hits = np.flatnonzero(after > first)
            compared: dict[tuple[int, bytes], list[tuple[int, int, int]]] = {}
            for i, text in zip(hits.tolist(), (np.searchsorted(starts, places[hits], "right") - 1).tolist()):
                p, low, high = int(places[i]), int(starts[text]), int(starts[text + 1])
                around = _around(codes, p, low, high, run, window)
                if around not in compared:
                    spans = [self._extend(codes, p, int(q), low, high, run, window) for q in there[first[i] : after[i]]]
                    compared[around] = [(a - p, b - p, item) for a, b, item in spans if b - a >= (size or SPAN)]
                for a, b, item in compared[around]:
                    spans, items = found.setdefault(text, (set(), set()))
                    spans.add((p + a - low, p + b - low))
                    items.add(item)
        return np.diff(starts), found

    def _extend(self, codes: np.ndarray, p: int, q: int, low: int, high: int, run: int, window: int) -> tuple[int, int, int]:
        """The words around document word ``p`` that are as around item word ``q``, and the item."""
        item = int(np.searchsorted(self.starts, q, "right")) - 1
        back = min(p - low, q - int(self.starts[item]), window - 1)
        on = min(high - p, int(self.starts[item + 1]) - q, run + window - 1)
        before = codes[p - back : p][::-1] != self.codes[q - back : q][::-1]
        after = codes[p : p + on] != self.codes[q : q + on]
        return p - (int(before.argmax()) if before.any() else back), p + (int(after.argmax()) if after.any() else on), item


def _around(codes: np.ndarray, place: int, low: int, high: int, run: int, window: int) -> tuple[int, bytes]:
    """All words that a span through the run at ``place`` can hold."""
    start = max(low, place - window + 1)
    return int(place - start), codes[start : min(high, place + run + window - 1)].tobytes()


def covered(spans: Column) -> Column:
    """Number of words inside at least one of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def step(done: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["words"] + fresh).alias("words"))

    return F.aggregate(F.array_sort(spans), start, step, lambda done: done["words"])


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Shared passages of every document with benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A passage counts
    if it is ``SPAN`` words of an item, or all words of a shorter item.  Returns
    doc_id, ``n_words``, ``n_hit`` (words inside passages), ``spans`` (start and end
    word) and ``items`` (distinct item_ids as sorted strings).  Null and empty texts
    have no words; an item without an item_id gives hits but is not listed.  Every row
    of ``docs`` is answered by itself, whatever its doc_id; an empty table gives no rows.
    """
    spans = "array<struct<start:int,end:int>>"
    schema = f"doc_id long, n_words long, spans {spans}, items array<string>, row long"
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    dealt = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    if parts > 1:  # the parts' results are put together by row
        rows = stored(spark, rows, "benchmark")
    results = []
    for k in range(parts):
        items = dealt.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow()
        names = items.column("item_id").to_pylist()
        part = spark.sparkContext.broadcast(BenchmarkPart.of(pa.array(items.column("text").to_pylist(), pa.string())))

        def work(batches: Iterator[pa.RecordBatch], names=names, part=part) -> Iterator[pa.RecordBatch]:
            for batch in (x for b in batches for x in slices(b)):
                words, found = part.value.spans(batch.column(1))
                hits = [found.get(i, ((), ())) for i in range(batch.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(words, pa.int64()),
                        pa.array([[{"start": a, "end": b} for a, b in merged(s)] for s, _ in hits], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array([sorted({names[i] for i in own} - {None}) for _, own in hits], pa.list_(pa.string())),
                        batch.column(2),
                    ],
                    ["doc_id", "n_words", "spans", "items", "row"],
                )

        results.append(rows.mapInArrow(work, schema))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    if parts > 1:
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select("doc_id", "n_words", "spans", "items", covered(F.col("spans")).alias("n_hit"))
