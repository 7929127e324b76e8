"""Toxicity from a learned lexicon, found in spite of misspellings, and its context.

Terms that labelled toxic documents use far more often than clean ones form a
lexicon, stored as a trie.  A Levenshtein automaton runs along the trie, so one
walk over a word finds every term within its allowed number of edits.  Around
each hit a window of words is weighed: hits close together speak for abuse, hits
inside quotation marks for a report of it.  A logistic model on these sums gives
the probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import bounded_sample, stored
from moodrank.llm.words import ALPHANUMERIC, coded_words, slices

#: Labelled documents of each label that lexicon and model are fitted on, at most.
FIT_DOCUMENTS = 10_000
#: Size of the lexicon, most telling terms first.
TERMS = 3_000
#: Terms from this length on are also found with one edit.
FUZZY_LETTERS = 5
#: Lengths of the word beginnings that may become terms, matching any ending.
STEMS = (4, 5, 6, 7, 8)
#: Texts coded at once; the lexicon is walked once for each distinct word of a part.
PART_BYTES = 12 << 20
#: Words on either side of a hit that are weighed with it.
WINDOW = 8
#: Least likelihood ratio between a term that is used more in toxic texts and one
#: used alike in both, so that few terms get in by chance.
EVIDENCE = 14.0
#: Least log odds of toxic use of a term.
LEAST_ODDS = 1.5

_TOKEN = re.compile(r"[0-9a-z\x80-\U0010ffff]+|\"")
QUOTES = '"“”„«»'
_QUOTES = str.maketrans(QUOTES, '"' * len(QUOTES))


@dataclass
class Lexicon:
    """Terms with weights; a term that ends in ``*`` matches every word that begins so."""

    terms: dict[str, float]
    nodes: list[dict[str, int]] = field(default_factory=list)
    ends: list[tuple[float, float, bool]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.nodes, self.ends = [{}], [(0.0, 0.0, False)]
        for term, weight in self.terms.items():
            at, stem = 0, term.rstrip("*")
            for c in stem:
                if c not in self.nodes[at]:
                    self.nodes[at][c] = len(self.nodes)
                    self.nodes.append({})
                    self.ends.append((0.0, 0.0, False))
                at = self.nodes[at][c]
            whole, start, fuzzy = self.ends[at]
            whole, start = (whole, max(start, weight)) if term.endswith("*") else (max(whole, weight), start)
            self.ends[at] = whole, start, fuzzy or (not term.endswith("*") and len(stem) >= FUZZY_LETTERS)
        self._moves: dict[tuple[int, str], int] = {}
        self._states: dict[frozenset, int] = {}
        self._values: list[tuple[frozenset, float, float]] = []
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of (trie node, edits so far), closed under letters missing from the word."""
        places = places | {(to, 1) for node, edits in places if edits == 0 for to in self.nodes[node].values()}
        key = frozenset(p for p in places if p[1] == 0 or (p[0], 0) not in places)
        if key not in self._states:
            self._states[key] = len(self._values)
            exact = max((self.ends[n][0] for n, e in key if e == 0), default=0.0)
            near = max((self.ends[n][0] for n, e in key if e == 1 and self.ends[n][2]), default=0.0)
            start = max((self.ends[n][1] for n, e in key if e == 0), default=0.0)
            self._values.append((key, max(exact, near / 2), start))
        return self._states[key]

    def _move(self, state: int, c: str) -> int:
        places = set()
        for node, edits in self._values[state][0]:
            if c in self.nodes[node]:
                places.add((self.nodes[node][c], edits))
            if edits == 0:
                places.add((node, 1))
                places.update((to, 1) for to in self.nodes[node].values())
        return self._state(places)

    def weight(self, word: str) -> float:
        """Weight of the best term that the word is, begins with, or misses by one edit (half)."""
        at, best, moves, values = self._start, 0.0, self._moves, self._values
        for c in word:
            to = moves.get((at, c))
            if to is None:
                to = moves[at, c] = self._move(at, c)
            at = to
            if values[at][2] > best:
                best = values[at][2]
            if not values[at][0]:
                return best
        return max(best, values[at][1])

    def __getstate__(self) -> dict[str, float]:
        return self.terms

    def __setstate__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.__post_init__()


def in_quotes(text: str) -> np.ndarray:
    """Whether each word of a text stands between quotation marks."""
    tokens = _TOKEN.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass").translate(_QUOTES))
    marks = np.array([t == '"' for t in tokens], dtype=bool)
    return (np.cumsum(marks) % 2 == 1)[~marks]


def evidence(places: np.ndarray, weights: np.ndarray, quoted: np.ndarray, terms: int, words: int) -> list[float]:
    """Sums over the hits of one text: open, quoted, the strongest window, the share of words, distinct terms.

    ``places`` are the hits' word numbers, ascending.
    """
    total = np.concatenate([[0.0], np.cumsum(weights)])
    strongest = (total[1:] - total[np.searchsorted(places, places - 2 * WINDOW)]).max()
    return [np.log1p(weights[~quoted].sum()), np.log1p(weights[quoted].sum()), np.log1p(strongest), np.log1p(1000 * total[-1] / (words + 50)), np.log1p(terms)]


SIGNS = 5


def signs(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """A row of :func:`evidence` for each text; zeros where no term is hit."""
    words, starts, distinct = coded_words(texts, ALPHANUMERIC)
    names = [w.strip(QUOTES) for w in distinct.to_pylist()]
    found = np.array([lexicon.weight(w) for w in names])
    out = np.zeros((len(texts), SIGNS))
    if not found.any():
        return out
    weights = found[words]
    hits = np.flatnonzero(weights)
    ends = np.searchsorted(hits, starts)
    for i in np.flatnonzero(np.diff(ends)):
        own = hits[ends[i] : ends[i + 1]]
        places, text = own - starts[i], texts[int(i)].as_py()
        quoted = np.zeros(len(own), dtype=bool)
        if any(q in text for q in QUOTES):
            marked = in_quotes(text)
            quoted = marked[np.minimum(places, len(marked) - 1)]
        out[i] = evidence(places, weights[own], quoted, len(np.unique(words[own])), int(starts[i + 1] - starts[i]))
    return out


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(signs(self.lexicon, texts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _logistic(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights and offset of a logistic model with a small penalty."""
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - toxic) + 0.1 * w)
        w = w - step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return w


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words and word beginnings whose log odds of toxic use stand out; ``labelled`` has text and label."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b, limit=PART_BYTES)):
            words, starts, distinct = coded_words(batch.column("text"), ALPHANUMERIC)
            names, forms, owner = distinct.to_pylist(), [], []
            for i, w in enumerate(names):
                own = [w, *(w[:n] + "*" for n in STEMS if len(w) > n)]
                forms += own
                owner += [i] * len(own)
            coded, owner = pa.array(forms, pa.string()).dictionary_encode(), np.array(owner, dtype=np.int64)
            text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            used = np.unique(text * max(len(names), 1) + words)
            text, word = used // max(len(names), 1), used % max(len(names), 1)
            first, many = np.searchsorted(owner, word), np.bincount(owner, minlength=len(names))[word] if len(names) else word
            at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            pairs = np.unique(np.repeat(text, many) * len(forms) + coded.indices.to_numpy()[at]) if len(forms) else used
            label = batch.column("label").to_numpy()[pairs // max(len(forms), 1)]
            term = pairs % max(len(forms), 1)
            sums = [np.bincount(term[label == y], minlength=len(coded.dictionary)) for y in (1, 0)]
            yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, sums)], ["term", "toxic", "clean"])

    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    bad, good = F.lit(float(totals.get(1, 0)) + 1), F.lit(float(totals.get(0, 0)) + 1)
    terms = labelled.select("text", "label").mapInArrow(work, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (bad - F.col("toxic") + 0.5)) - F.log((F.col("clean") + 0.5) / (good - F.col("clean") + 0.5))
    expected = (F.col("toxic") + F.col("clean")) / (bad + good)
    surprise = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (expected * total))).otherwise(0.0) for c, total in (("toxic", bad), ("clean", good))]
    telling = terms.select("term", odds.alias("odds"), (2 * (surprise[0] + surprise[1])).alias("sure")).filter((F.col("odds") > LEAST_ODDS) & (F.col("sure") > EVIDENCE))
    return Lexicon({r["term"]: r["odds"] for r in telling.orderBy(F.desc("sure"), "term").limit(TERMS).collect()})


def fit(spark: SparkSession, labelled: DataFrame, totals: dict[int, int] | None = None) -> ToxicityModel:
    """Learn from doc_id, text and ``label`` (1 toxic, 0 clean; rows with a null label are left out).

    At most about ``FIT_DOCUMENTS`` whole documents of each label are used.  Half of
    them give the lexicon and the other half the weights of its hits, so that terms
    found by chance are not trusted.  ``totals`` has the number of documents of each
    label where ``labelled`` is a sample that does not show the base rate.
    """
    known = labelled.filter("label is not null").select("doc_id", "text", F.col("label").cast("int"))
    sample = stored(spark, bounded_sample(known, "doc_id", FIT_DOCUMENTS, "label"), "toxicity")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    rows = []
    for side in (0, 1):
        shared = spark.sparkContext.broadcast(learn_lexicon(sample.filter(half == side)))

        def work(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (x for b in batches for x in slices(b, limit=PART_BYTES)):
                found = signs(shared.value, batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(found[:, k]) for k in range(SIGNS))], ["label", *(f"s{k}" for k in range(SIGNS))])

        rows.append(sample.filter(half != side).select("text", "label").mapInArrow(work, "label int, " + ", ".join(f"s{k} double" for k in range(SIGNS))).toArrow())
    table = pa.concat_tables(rows)
    x = np.stack([table.column(k + 1).to_numpy() for k in range(SIGNS)], axis=1)
    toxic = table.column("label").to_numpy().astype(float)
    weights = _logistic(x, toxic) if len(x) else np.zeros(SIGNS + 1)
    counts = totals or {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if 0 < toxic.sum() < len(toxic):
        weights[-1] += np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    return ToxicityModel(learn_lexicon(sample), weights)


def rate(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score``, the probability of toxicity, of every document.

    A null text counts as an empty one; a text without hits has the base rate of
    such texts.
    """
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b, limit=PART_BYTES)):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, score double")
