"""Language identification by unigram pieces summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public
vocabulary.  A word can be cut into pieces in many ways; its probability in a
language is the sum over all of them, which a forward pass over the word's bytes
gives without listing any.  The probabilities are learned by expectation
maximisation over word counts, in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import bounded_sample, free_name, stored
from moodrank.llm.words import LETTERS, byte_matrix, coded_words, per_text, slices

#: Words up to this length are summed together; longer ones need their sums scaled.
WORD_BYTES = 24
#: Long words, in bytes, that are summed together.
LONG_BYTES = 1 << 20
#: Labelled documents of each language that the model is fitted on, at most.
FIT_DOCUMENTS = 2_000
PASSES = 2
#: Words whose segmentations are summed together in a task.
GROUP_WORDS = 20_000
UNKNOWN = "und"


@dataclass
class Pieces:
    """A vocabulary as a byte trie; single bytes are pieces too, so every word has a segmentation.

    ``cells`` are the steps that exist, 256 times the node plus the byte, in ascending
    order; ``to`` is where each leads and ``piece`` the piece that ends at a node, or -1.
    """

    cells: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    count: int
    longest: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts = {model.id_to_piece(i).replace("▁", " ") for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        words = {t.encode() for t in texts if t and t == t.lower()} | {bytes([b]) for b in range(1, 256)}
        steps, piece = {}, [-1, -1]
        for number, word in enumerate(sorted(words)):
            at = 1
            for b in word:
                if (after := steps.get(256 * at + b)) is None:
                    after = steps[256 * at + b] = len(piece)
                    piece.append(-1)
                at = after
            piece[at] = number
        cells = np.array(sorted(steps))
        return cls(cells, np.array([steps[c] for c in cells.tolist()]), np.array(piece), len(words), max(map(len, words)))

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node that each byte leads to, or 0."""
        wanted = 256 * node + byte
        at = np.minimum(np.searchsorted(self.cells, wanted), len(self.cells) - 1)
        return np.where(self.cells[at] == wanted, self.to[at], 0)


def _parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words in rows of at most ``WORD_BYTES``, their sizes, and the word of each row.

    The first row of a word starts with a space, later ones with 0.
    """
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    rows = np.maximum(1, -(-np.diff(ends) // WORD_BYTES))
    owner = np.repeat(np.arange(len(words)), rows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    cuts = np.append(ends[:-1][owner] + nth * WORD_BYTES, ends[-1]).astype(np.int32)
    cells, sizes = byte_matrix(pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(cuts), data]), WORD_BYTES)
    return np.hstack([np.where(nth == 0, 32, 0).astype(np.uint8)[:, None], cells]), sizes, owner


def _long_likelihoods(pieces: Pieces, chances: np.ndarray, words: pa.Array) -> np.ndarray:
    """Like ``word_likelihoods`` for words of any length.

    Only the sums that a piece can still reach are held, and they are scaled up again
    before they leave the range of doubles.
    """
    cells, sizes = byte_matrix(words, pc.max(pc.binary_length(words)).as_py())
    cells, sizes = np.hstack([np.full((len(words), 1), 32, dtype=np.uint8), cells]), sizes + 1
    ahead = np.zeros((pieces.longest + 1, len(words), chances.shape[1]))
    ahead[0] = 1
    scale, total = np.zeros(len(words)), np.zeros((len(words), chances.shape[1]))
    for start in range(cells.shape[1]):
        rows = np.flatnonzero(sizes > start)
        if start % 16 == 0:
            peak = ahead[:, rows].max(axis=(0, 2))
            ahead[:, rows] /= peak[:, None]
            scale[rows] += np.log(peak)
        node, reach = np.ones(len(rows), dtype=np.int64), 0
        while len(rows) and start + reach < cells.shape[1]:
            node = pieces.step(node, cells[rows, start + reach])
            rows, node, reach = rows[node > 0], node[node > 0], reach + 1
            full = pieces.piece[node] >= 0
            ahead[reach, rows[full]] += ahead[0, rows[full]] * chances[pieces.piece[node[full]]]
        ahead[:-1], ahead[-1] = ahead[1:], 0
        done = sizes == start + 1
        total[done] = np.log(ahead[0, done]) + scale[done, None]
    return total


def word_likelihoods(pieces: Pieces, chances: np.ndarray, words: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each word in each language, summed over its segmentations.

    ``chances`` has a row for each piece and a column for each language.  With
    ``weights`` (words by languages) also the expected number of uses of each
    piece; words over ``WORD_BYTES`` are then cut, and no piece spans a cut.
    """
    total = np.zeros((len(words), chances.shape[1]))
    uses = np.zeros(chances.shape)
    if weights is None:
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
        long = np.flatnonzero(sizes > WORD_BYTES)
        long = long[np.argsort(sizes[long], kind="stable")]
        if len(long):
            short = np.flatnonzero(sizes <= WORD_BYTES)
            total[short] = word_likelihoods(pieces, chances, words.take(pa.array(short)))[0]
            group = np.cumsum(sizes[long], dtype=np.int64) // LONG_BYTES
            for part in np.split(long, np.flatnonzero(np.diff(group)) + 1):
                total[part] = _long_likelihoods(pieces, chances, words.take(pa.array(part)))
            return total, uses
    for a in range(0, len(words), GROUP_WORDS):
        cells, sizes, owner = _parts(words.slice(a, GROUP_WORDS))
        n, width = cells.shape
        forward = np.zeros((n, width + 1, chances.shape[1]))
        forward[np.arange(n), np.where(cells[:, 0] == 32, 0, 1)] = 1
        arcs = []
        for start in range(width):
            rows = np.flatnonzero((sizes >= start) & (forward[:, start, 0] > 0))
            node, end = np.ones(len(rows), dtype=np.int64), start
            while len(rows) and end < width:
                node = pieces.step(node, cells[rows, end])
                rows, node, end = rows[node > 0], node[node > 0], end + 1
                full = pieces.piece[node] >= 0
                to, used = rows[full], pieces.piece[node[full]]
                forward[to, end] += forward[to, start] * chances[used]
                if weights is not None:
                    arcs.append((start, end, to, used))
        whole = forward[np.arange(n), sizes + 1]
        np.add.at(total, a + owner, np.log(whole))
        if weights is not None:
            backward = np.zeros_like(forward)
            backward[np.arange(n), sizes + 1] = weights[a + owner] / whole
            for start, end, to, used in reversed(arcs):
                share = chances[used] * backward[to, end]
                backward[to, start] += share
                share *= forward[to, start]
                for k in range(chances.shape[1]):
                    uses[:, k] += np.bincount(used, share[:, k], minlength=len(uses))
    return total, uses


def _word_counts(docs: DataFrame, languages: list[str]) -> DataFrame:
    """``word`` and ``counts``, its number in each language."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b)):
            words, starts, distinct = coded_words(batch.column("text"), LETTERS)
            lang = np.repeat(batch.column("_lang").to_numpy(), np.diff(starts))
            pairs, n = np.unique(words.astype(np.int64) * len(languages) + lang, return_counts=True)
            yield pa.RecordBatch.from_arrays([distinct.take(pa.array(pairs // len(languages))), pa.array((pairs % len(languages)).astype(np.int32)), pa.array(n)], ["word", "lang", "n"])

    number = F.array_position(F.array(*(F.lit(x) for x in languages)), F.col("lang")).cast("int") - 1
    rows = docs.select("text", number.alias("_lang")).mapInArrow(work, "word string, lang int, n long")
    each = [F.coalesce(F.sum(F.when(F.col("lang") == k, F.col("n"))), F.lit(0)).cast("double") for k in range(len(languages))]
    return rows.groupBy("word").agg(F.array(*each).alias("counts"))


@dataclass
class LanguageModel:
    pieces: Pieces
    languages: list[str]
    chances: np.ndarray


def fit(spark: SparkSession, docs: DataFrame, model_file: str) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either are left out.

    At most about ``FIT_DOCUMENTS`` whole documents of each language are used.
    """
    pieces = Pieces.load(model_file)
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    chances = np.full((pieces.count, len(languages)), 1.0 / pieces.count)
    if not languages:
        return LanguageModel(pieces, languages, chances)
    shared = spark.sparkContext.broadcast(pieces)
    words = stored(spark, _word_counts(bounded_sample(known, "doc_id", FIT_DOCUMENTS, "lang"), languages), "language")
    for _ in range(PASSES):
        now = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            uses = 0.0
            for batch in batches:
                weights = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, now.value.shape[1]))
                uses = uses + word_likelihoods(shared.value, now.value, batch.column(0), weights)[1]
            if not np.isscalar(uses):
                piece, lang = np.nonzero(uses)
                yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(uses[piece, lang])], ["piece", "lang", "n"])

        sums = words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        uses = np.full(chances.shape, 0.01)
        uses[sums.column("piece").to_numpy(), sums.column("lang").to_numpy()] += sums.column("n").to_numpy()
        chances = uses / uses.sum(axis=0)
    return LanguageModel(pieces, languages, chances)


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, named: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The language found and its probability among the model's languages, for every row of ``docs``.

    Returns the columns in ``keep`` (doc_id if not given) and the two new ones, called as
    ``named`` says; choose names that ``keep`` does not hold.  A text that is null or has
    no letter is ``und`` with score 0; of equally likely languages the first by name is
    taken.  Repeated rows are answered each; an empty table gives no rows.
    """
    shared, keep = spark.sparkContext.broadcast(model), keep or ["doc_id"]
    fields, source = [docs.schema[c] for c in keep], "text" if "text" in keep else "_text"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in (x for b in batches for x in slices(b, source)):
            words, starts, distinct = coded_words(batch.column(source), LETTERS)
            sums = per_text(word_likelihoods(own.pieces, own.chances, distinct)[0][words], starts)
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            names = [own.languages[k] if seen else UNKNOWN for k, seen in zip(best, letters)]
            columns = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))], [*keep, *named])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields) + f"`{named[0]}` string, `{named[1]}` double"
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias(named[0]), F.lit(0.0).alias(named[1]))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = [] if source in keep else [F.col("text").alias(source)]
    return docs.select(*keep, *texts, letters.alias(free_name(docs, "letters"))).mapInArrow(work, schema)
