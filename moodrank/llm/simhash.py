"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints have 64 bits.  Up to three differing bits leave one of four 16-bit
quarters untouched, and of two 23-bit segments of the other 48 bits one has at
most one differing bit.  The binary Golay code covers every 23-bit word within
three bits of exactly one codeword, so two segments one bit apart share a
codeword within four bits of both.  A key is therefore a quarter as it is and
the number of a codeword near a segment; each fingerprint has about 42 keys, and
any two within three bits share one.  Fingerprints that meet under a key are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.components import components
from moodrank.llm.storage import stored

#: Differing bits up to which the keys find every pair.
MAX_BITS = 3
#: Remainders of the Golay code's cyclic generator x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
HASH_SEED = 42
#: Words of a text hashed at once.
CHUNK_WORDS = 200_000
#: Key groups up to this size are compared row against row in one pass.
SMALL_GROUP = 8

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if over half its shingles' hashes have it.

    A-Z are lower-cased and words are parted by ASCII white space.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    total = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for a in range(0, total, CHUNK_WORDS):
        part = words[a : a + CHUNK_WORDS + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if total > 1 else [words]
        hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[8 * k : 8 * k + 8] += np.bincount(hashes[:, k], minlength=256) @ _BITS
    return sum(1 << i for i in range(64) if 2 * ones[i] > total)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``fp``, the fingerprint as a signed long, of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fp long")


def _syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator."""
    left = word.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
    return left


@cache
def _near_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the error patterns of up to four bits that leave a codeword, and which are real."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found = _syndrome(patterns)
    order = np.argsort(found, kind="stable")
    patterns, found = patterns[order], found[order]
    place = np.arange(len(found)) - np.searchsorted(found, found)
    table = np.full((1 << 11, place.max() + 1), -1)
    table[found, place] = patterns
    return table, table >= 0


def golay_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, and the number of the fingerprint each belongs to."""
    near, real = _near_patterns()
    keys, owners = [], []
    for quarter in range(4):
        exact = ((fps >> np.uint64(16 * quarter)) & np.uint64(0xFFFF)).astype(np.int64)
        low = fps & np.uint64((1 << 16 * quarter) - 1)
        high = (fps >> np.uint64(16 * quarter + 15)) >> np.uint64(1)
        rest = (low | (high << np.uint64(16 * quarter))).astype(np.int64)
        for side in range(2):
            word = (rest >> (23 * side)) & ((1 << 23) - 1)
            rest_of = _syndrome(word)
            number = (word[:, None] ^ np.where(real[rest_of], near[rest_of], 0)) >> 11
            owner, at = np.nonzero(real[rest_of])
            keys.append(((2 * quarter + side) << 28) | (exact[owner] << 12) | number[owner, at])
            owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(fps: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever fingerprints of a group are within ``bits`` bits, one fewer than it has members."""
    left, queue = fps[1:], [fps[0]]
    while queue:
        at = queue.pop()
        near = np.bitwise_count(left ^ at) <= bits
        for x in left[near]:
            yield int(at), int(x)
        queue.extend(left[near])
        left = left[~near]
        if not queue and len(left):
            queue, left = [left[0]], left[1:]


def compare_groups(keys: np.ndarray, fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among distinct fingerprints that share a key; ``keys`` are sorted."""
    edge = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(keys)]])
    big = ends - starts > SMALL_GROUP
    links = [x for a, b in zip(starts[big], ends[big]) for x in spanning_links(fps[a:b], bits)]
    pairs = np.array(links, dtype=np.uint64).reshape(-1, 2)
    firsts, seconds = [pairs[:, 0]], [pairs[:, 1]]
    small = np.repeat(~big, ends - starts)
    for gap in range(1, SMALL_GROUP):
        at = np.flatnonzero((keys[gap:] == keys[:-gap]) & small[gap:])
        at = at[np.bitwise_count(fps[at] ^ fps[at + gap]) <= bits]
        firsts.append(fps[at])
        seconds.append(fps[at + gap])
    return np.concatenate(firsts), np.concatenate(seconds)


def fingerprint_links(fps: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``bits`` differing bits."""
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for a in range(0, len(own), 10_000):
                keys, owners = golay_keys(own[a : a + 10_000].view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(own[a + owners])], ["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = [], []
        for batch in batches:
            key, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if len(key) == 0:
                continue
            last = int(np.searchsorted(key, key[-1]))
            if last or (keys and keys[-1][-1] != key[-1]):
                yield found(np.concatenate([*keys, key[:last]]), np.concatenate([*fps, fp[:last]]))
                keys, fps = [], []
            keys.append(key[last:])
            fps.append(fp[last:])
        if keys:
            yield found(np.concatenate(keys), np.concatenate(fps))

    def found(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        a, b = compare_groups(keys, fps, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = fps.select("fp").mapInArrow(expand, "key int, fp long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """doc_id, ``fp`` and ``component_id``, the least doc_id reachable by links, of every document.

    Documents with equal fingerprints count as one while links are sought, so
    any number of copies costs no more than one.  Null and empty texts have
    fingerprint 0 and are linked like others.  An empty table gives no rows.
    """
    prints = stored(spark, fingerprints(docs, shingle), "simhash")
    classes = stored(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    joined = components(spark, fingerprint_links(classes, bits)).withColumnRenamed("id", "fp")
    joined = joined.join(classes, "fp")
    least = joined.groupBy("component").agg(F.min("first").alias("least"))
    linked = joined.join(least, "component").select("fp", "least")
    classes = classes.join(linked, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    classes = stored(spark, classes, "simhash")  # a join of two tables, which Spark can split where one fingerprint is common
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
