"""Collocations: phrases whose words keep company more often than their parts suggest.

Counting rests on prefix-free parsing.  A short window of words whose hash is a
multiple of ``CHUNK_WORDS`` ends one chunk and begins the next, so a passage is cut
alike wherever it stands, and repeated passages give the same chunks.  Neighbouring
chunks share the window.  Phrases are counted inside distinct chunks, times the
number of the chunk, and one that begins in the shared window counts for the later
chunk only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank.llm.storage import stored
from moodrank.llm.words import gathered, map_bytes, slices

#: Words of a chunk on average.
CHUNK_WORDS = 16
#: Chunks, in bytes, whose phrases are counted together before they travel.
COUNT_BYTES = 8 << 20
#: Text whose phrases are summed together, unless there are more shuffle partitions than such buckets.
BUCKET_BYTES = 8 << 20
NO_LANGUAGE = "und"

#: Lower-case A-Z; a line feed stands for every sign that ends a piece, a space parts words.
PIECES = np.arange(256, dtype=np.uint8)
PIECES[65:91] += 32
PIECES[9] = 32
PIECES[[*b".,;:!?\n\v\f\r"]] = 10

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], dtype=np.uint64)


def parse(texts: pa.Array, longest: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of all texts: the text of each, its words, and whether the next chunk shares its last ``longest - 1`` words."""
    ended = pc.binary_join_element_wise(pc.replace_substring(map_bytes(texts, PIECES), "\n", " \n "), "\n", " ")
    lists = pc.split_pattern(ended, " ")
    full = pc.greater(pc.binary_length(lists.flatten()), 0)
    coded = lists.flatten().filter(full).dictionary_encode()
    words, names = coded.indices.to_numpy(), coded.dictionary
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[full.to_numpy(zero_copy_only=False)]
    if len(words) == 0:
        return owner, pa.array([], pa.string()), np.empty(0, dtype=bool)
    pause = words == names.index("\n").as_py()
    ends = np.flatnonzero(pause)
    end = ends[np.searchsorted(ends, np.arange(len(words)))]
    shared, hashes = longest - 1, _word_hashes(names)[words]
    window = np.zeros(len(words), dtype=np.uint64)
    for i in range(shared):
        window[: len(words) - i] = (window[: len(words) - i] ^ hashes[i:]) * _FACTOR
    first = ~pause & np.append(True, pause[:-1])
    cut = (window >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0
    starts = np.flatnonzero(first | (cut & ~pause & (np.arange(len(words)) + shared <= end)))
    after = np.append(starts[1:], len(words))
    goes_on = after < end[starts]
    sizes = np.where(goes_on, after + shared, end[starts]) - starts
    offsets = np.append(0, np.cumsum(sizes))
    flat = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    chunks = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), names.take(pa.array(words[flat])))
    return owner[starts], pc.binary_join(chunks, " "), goes_on


def count_phrases(chunks: pa.Array, times: np.ndarray, goes_on: np.ndarray, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Phrases of 1 to ``longest`` words inside chunks, their numbers and hashes."""
    lists = pc.split_pattern(chunks, " ")
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.take(order := pc.sort_indices(coded.dictionary))
    rank = np.empty(len(names), dtype=np.int64)
    rank[order.to_numpy()] = np.arange(len(names))
    words, row = rank[coded.indices.to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
    left = np.cumsum(sizes)[row] - np.arange(len(words))
    left = np.where(left > (longest - 1) * goes_on[row], left, 0)  # what begins in the shared window is the next chunk's
    hashes, number = _word_hashes(names), np.zeros(len(words), dtype=np.int64)
    texts, keys, out = None, None, []
    for size in range(1, longest + 1):
        at = np.flatnonzero(left >= size)
        found, own = np.unique(number[at] * len(names) + words[at + size - 1], return_inverse=True)
        before, last = found // len(names), found % len(names)
        text = names.take(pa.array(last))
        texts = text if texts is None else pc.binary_join_element_wise(texts.take(pa.array(before)), text, " ")
        keys = hashes[last] if keys is None else (keys[before] * _FACTOR) ^ hashes[last]
        number[at] = own
        out.append((texts, np.bincount(own, times[row[at]], minlength=len(found)).astype(np.int64), keys))
    texts, counts, keys = zip(*out)
    return pa.concat_arrays(texts), np.concatenate(counts), np.concatenate(keys)


def phrase_table(spark: SparkSession, docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases found at least ``least`` times.

    Rows without a phrase sum up to the number of all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size // BUCKET_BYTES) + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b)):
            owner, chunks, goes_on = parse(batch.column("text"), longest)
            rows = pa.table({"lang": batch.column("lang").take(pa.array(owner)), "chunk": chunks, "goes_on": goes_on})
            yield from rows.group_by(rows.column_names).aggregate([([], "count_all")]).rename_columns([*rows.column_names, "times"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for table in gathered(batches, COUNT_BYTES):
            for lang in pc.unique(table.column("lang")).to_pylist():
                own = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
                phrases, counts, keys = count_phrases(own.column("chunk").combine_chunks(), own.column("times").to_numpy(), own.column("goes_on").to_numpy(), longest)
                bucket = ((keys * _FACTOR) >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                full, starts = np.unique(bucket[order], return_index=True)
                ends = pa.array(np.append(starts, len(order)).astype(np.int32))
                joined = pc.binary_join(pa.ListArray.from_arrays(ends, phrases.take(pa.array(order))), "\t")
                packed = pa.array([pack.compress(x.as_buffer()) for x in joined], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(full), pa.string()), pa.array(full.astype(np.int32)), packed, pa.ListArray.from_arrays(ends, pa.array(counts[order]))], ["lang", "bucket", "phrases", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        texts = b"\t".join(unpack.decompress(x.as_buffer()) for x in rows.column("phrases"))
        phrases = pc.split_pattern(pa.array([texts], pa.large_string()), "\t").flatten().cast(pa.string())
        sums = pa.table({"phrase": phrases, "n": rows.column("counts").combine_chunks().flatten()}).group_by("phrase").aggregate([("n", "sum")])
        words = pc.sum(sums.filter(pc.invert(pc.match_substring(sums.column("phrase"), " "))).column("n_sum")).as_py() or 0
        often = sums.filter(pc.greater_equal(sums.column("n_sum"), least))
        names, n = [*often.column("phrase").to_pylist(), None], [*often.column("n_sum").to_pylist(), words]
        return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * len(n), pa.string()), "phrase": pa.array(names, pa.string()), "n": pa.array(n, pa.int64())})

    chunks = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(cut, "lang string, chunk string, goes_on boolean, times long")
    chunks = chunks.groupBy("lang", "chunk", "goes_on").agg(F.sum("times").alias("times"))
    packs = chunks.mapInArrow(count, "lang string, bucket int, phrases binary, counts array<long>")
    return packs.groupBy("lang", "bucket").applyInArrow(add, "lang string, phrase string, n long")


def collocations(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` collocations of each language of ``docs``, which has text and lang.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends;
    a phrase is a run of 2 to ``longest`` words of a piece found at least ``least``
    times, ``a``.  Parted after some word, its parts are found ``l`` and ``r`` times,
    and its score is ``a * a / (l * r)`` in millionths, rounded down, for the weakest
    such cut, the first of equals.  A phrase inside a longer one that makes up
    ``covered`` percent of its uses is left out.  Returns lang, ``rank`` from 1, phrase,
    a, l, r, ``n`` (all words of the language) and score; equal scores go by a, then by
    the phrase.  A null lang is ``und``; null and empty texts have no words; repeated
    documents count each time; an empty table gives no rows.
    """
    if longest < 2:
        raise ValueError("a phrase has two words at least")
    table = stored(spark, phrase_table(spark, docs, longest, least), "phrases")
    known = table.filter("phrase is not null")
    split = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    candidates = split.filter("size > 1").withColumnRenamed("n", "a")

    def part(start: F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))  # squares in millionths fit 38 digits
    cuts = cuts.withColumns({"over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "under": (l * r).cast("decimal(38,0)")})
    scored = cuts.withColumn("score", F.expr("cast(over as decimal(38,0)) div under"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select("lang", "phrase", "a", "at.*")

    places = F.explode(F.sequence(F.lit(1), F.lit(longest - 1)))
    inner = candidates.filter("size > 2").select("lang", "words", "a", "size", places.alias("start"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(2), F.greatest(F.col("size") - 1, F.lit(2)))).alias("part"))
    inner = inner.filter("start + part <= size + 1").select("lang", part(F.col("start"), F.col("part")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))

    totals = table.filter("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
