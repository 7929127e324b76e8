"""Score texts with a language model kept as a weighted backoff automaton.

The model reads a text word by word.  Its states are the word before, or the
beginning of a text, and an arc reads the next word or the end.  Witten-Bell
smoothing gives each word pair seen in training an arc and each state a failure arc,
with the probability left for everything unseen there.  The failure arc leads to the
words whatever came before, and from there another one to the spelling of new words,
byte by byte, whose states are the last bytes of the word so far.  A new word is as
likely as its spelling, so the probabilities of all texts sum to one, and a plausible
new word scores above gibberish.

All arcs and states are rows of one table, which grows with the corpus and is never
gathered: documents are dealt into blocks, each block asks for the arcs and states
that its own texts can use, and the answers are shuffled to it.  They also give a
baseline of add-one word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import stored
from moodrank.llm.words import SPACED, coded_words, per_text, slices

#: Bytes in an n-gram: up to five of context and the next one.
ORDER = 6
END = 3
#: Text in a block, unless there are more shuffle partitions than such blocks.
BLOCK_BYTES = 8 << 20
#: Seed of the hash that stands for a word.
KEY_SEED = 42
#: Stands for the end of a text and the beginning of the next; no word is a space.
BREAK = int(np.uint64(xxhash.xxh64_intdigest(b" ", KEY_SEED)).astype(np.int64))
#: Odd factor that tells the first word of a pair from the second.
PAIR_FACTOR = 0x1E3779B97F4A7C15


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each word and its closing space, and where each word's begin."""
    _, offsets, data = words.buffers()
    kind = np.int64 if pa.types.is_large_string(words.type) else np.int32
    ends = np.frombuffer(offsets, dtype=kind)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    sizes = np.diff(ends) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    text = np.full(starts[-1], 32, dtype=np.int64)
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    inner = np.ones(len(text), dtype=bool)
    inner[starts[1:] - 1] = False
    if inner.any():
        text[inner] = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]]
    grams = text.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(text)
        earlier[back:] = text[:-back]
        grams |= np.where(place >= back, earlier, 0) << (8 * back)
    return grams, starts


def _word_keys(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, KEY_SEED) for w in words.to_pylist()], dtype=np.uint64).view(np.int64)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before * np.int64(PAIR_FACTOR) + word


def _arc(gram: np.ndarray, order: int) -> np.ndarray:
    """Key of the arc that reads the last byte of an n-gram of this order."""
    return gram & ((1 << 8 * order) - 1) | order << 48


def _state(gram: np.ndarray, order: int) -> np.ndarray:
    """Key of the state from which that arc leaves."""
    return (gram & ((1 << 8 * order) - 1)) >> 8 | (order + 8) << 48


@dataclass
class Words:
    """The words of some texts, each text followed by its end.

    ``names`` are the distinct words and ``keys`` theirs with ``BREAK`` last;
    ``word`` and ``before`` number them for every place, ``starts`` are the texts'
    first places.
    """

    names: pa.Array
    keys: np.ndarray
    word: np.ndarray
    before: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Words:
        words, starts, names = coded_words(texts, SPACED)
        word = np.insert(words.astype(np.int64), starts[1:], len(names))
        before = np.append(len(names), word[:-1])
        return cls(names, np.append(_word_keys(names), BREAK), word, before, starts + np.arange(len(starts)))

    def pairs(self) -> np.ndarray:
        """The key of each place's word after the one before it."""
        return _pair_keys(self.keys[self.before], self.keys[self.word])


def pair_counts(docs: DataFrame) -> DataFrame:
    """``state``, ``key`` and number ``n`` of every word pair of all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b)):
            words = Words.read(batch.column(0))
            pairs, first, n = np.unique(words.pairs(), return_index=True, return_counts=True)
            state = words.keys[words.before[first]]
            order = np.argsort(state)
            yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (state, pairs, n)], ["state", "key", "n"])

    pairs = docs.select("text").mapInArrow(work, "state long, key long, n long")
    return pairs.groupBy("state", "key").agg(F.sum("n").alias("n"))


def spelling_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of the n-grams in distinct words, each word counted once: it stands for words yet unseen."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b)):
            yield pa.RecordBatch.from_arrays([coded_words(batch.column(0), SPACED)[2]], ["word"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, n = np.unique(spelled(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["key", "n"])

    words = docs.select("text").mapInArrow(names, "word string").distinct()
    return words.mapInArrow(work, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def spelling_arcs(spark: SparkSession, grams: DataFrame) -> DataFrame:
    """Arcs and states of all orders from n-grams of full order; the end sign counts as one more word."""
    every = grams.select("key", "n").union(spark.createDataFrame([(END, 1)], "key long, n long"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, n = batch.column(0).to_numpy(), batch.column(1)
            for order in range(1, ORDER + 1):
                yield pa.RecordBatch.from_arrays([pa.array(_state(gram, order)), pa.array(_arc(gram, order)), n], ["state", "key", "n"])

    return every.mapInArrow(work, "state long, key long, n long").groupBy("state", "key").agg(F.sum("n").alias("n"))


def with_states(arcs: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``kinds`` of all arcs and of their states: how often one was read, and its number of arcs."""
    states = arcs.groupBy(F.col("state").alias("key")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
    return arcs.select("key", "n", F.lit(0).cast("long").alias("kinds")).union(states)


class Automaton:
    """Arcs and states by key: all of them, or those that some texts can use."""

    def __init__(self, table: pa.Table) -> None:
        keys, n, kinds = (table.column(c).to_numpy() for c in ("key", "n", "kinds"))
        order = np.argsort(keys)
        self.keys, self.n, self.kinds = np.append(keys[order], np.iinfo(np.int64).max), np.append(n[order], 0), np.append(kinds[order], 0)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n`` and ``kinds`` of each key, 0 for one that training did not see."""
        at = np.searchsorted(self.keys, keys)
        known = self.keys[at] == keys
        return np.where(known, self.n[at], 0), np.where(known, self.kinds[at], 0)

    def weights(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each n-gram after the bytes before it."""
        chance = np.full(len(grams), 1 / 256)
        for order in range(1, ORDER + 1):
            (seen, kinds), (n, _) = self.find(_state(grams, order)), self.find(_arc(grams, order))
            chance = np.where(seen > 0, (n + kinds * chance) / np.maximum(seen + kinds, 1), chance)
        return np.log10(chance)

    def spell(self, words: pa.Array) -> np.ndarray:
        """Log10 probability of each word with its closing space."""
        grams, starts = spelled(words)
        distinct, at = np.unique(grams, return_inverse=True)
        return per_text(self.weights(distinct)[at], starts)

    def read(self, words: Words, total: int, distinct: int) -> np.ndarray:
        """Log10 probability of the word or end at each place after the word before it."""
        n, kinds = self.find(words.keys)
        with np.errstate(divide="ignore"):
            new = np.append(self.spell(words.names), self.weights(np.array([END]))) * np.log(10)
            alone = np.logaddexp(np.log(n), np.log(max(distinct, 1)) + new) - np.log(total + max(distinct, 1))
            seen, ways = n[words.before], np.maximum(kinds[words.before], 1)
            pair = np.log(self.find(words.pairs())[0])
        return (np.logaddexp(pair, np.log(ways) + alone[words.word]) - np.log(seen + ways)) / np.log(10)


@dataclass
class LanguageModel:
    """``arcs``: key, n and kinds of every arc and state; ``total`` tokens and ``distinct`` ones, ends counted."""

    arcs: DataFrame
    total: int
    distinct: int


def fit(spark: SparkSession, docs: DataFrame) -> LanguageModel:
    """Learn from every whole text of ``docs``; a null text is an empty one."""
    pairs = stored(spark, pair_counts(docs), "lm")
    spelling = stored(spark, spelling_arcs(spark, spelling_counts(docs)), "lm")
    total, distinct = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct("state")).first()
    return LanguageModel(with_states(pairs).union(with_states(spelling)), total, distinct)


def score(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores of every whole text of ``docs``, one row per row.

    doc_id, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    and log10 probabilities of the text: ``base_score`` (add-one word counts) and
    ``score`` (the automaton).  A null text is an empty one: only its end counts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size // BLOCK_BYTES) + 1)
    dealt = docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(blocks)).cast("int").alias("block"))
    dealt = dealt.repartition(blocks, "block")
    total, distinct = model.total, model.distinct

    def ask(texts: pa.Table) -> pa.Table:
        keys = []
        for words in (Words.read(x.column("text")) for b in texts.combine_chunks().to_batches() for x in slices(b)):
            grams = np.unique(np.append(spelled(words.names)[0], END))
            spelling = [f(grams, order) for f in (_arc, _state) for order in range(1, ORDER + 1)]
            keys.append(np.unique(np.concatenate([words.keys, words.pairs(), *spelling])))
        keys = np.unique(np.concatenate(keys))
        return pa.table({"block": pa.array(np.full(len(keys), texts.column("block")[0].as_py(), dtype=np.int32)), "key": keys})

    def answer(texts: pa.Table, arcs: pa.Table) -> pa.Table:
        automaton, out = Automaton(arcs), []
        for batch in (x for b in texts.combine_chunks().to_batches() for x in slices(b)):
            words = Words.read(batch.column("text"))
            seen = automaton.find(words.keys)[0]
            each = np.stack([seen > 0, np.log10((seen + 1) / (total + distinct + 1))], axis=1)[words.word]
            sums = per_text(np.column_stack([each, automaton.read(words, total, distinct)]), words.starts)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(words.starts),
                "n_known": np.rint(sums[:, 0]).astype(np.int64),
                "base_score": sums[:, 1],
                "score": sums[:, 2],
            }))
        return pa.concat_tables(out) if out else answer_schema.empty_table()

    answer_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    asked = dealt.groupBy("block").applyInArrow(ask, "block int, key long").join(model.arcs, "key")
    return dealt.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(answer, "doc_id long, n_tokens long, n_known long, base_score double, score double")
