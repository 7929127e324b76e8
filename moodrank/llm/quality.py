"""Text quality by a support vector machine on Naive Bayes features.

A text is the set of its n-grams.  They are taken over word forms (how a word is
written: letters, capitals, digits and the signs around them, and whether it
repeats the word before), over whole words, and over the text's length.  Each
n-gram's indicator is scaled by the log ratio of its frequency in good and bad
texts; a linear hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import bounded_sample
from moodrank.llm.words import SPACED, coded_words, map_bytes, slices

#: n-grams are hashed to ``2 ** FEATURE_BITS`` features.
FEATURE_BITS = 18
#: Labelled documents of each label that the model is fitted on, at most.
FIT_DOCUMENTS = 8_000
ORDER = 3
FOLDS = 3
EPOCHS = 12

_FORMS = SPACED.copy()
_FORMS[ord("A") : ord("Z") + 1] = ord("A")
_FORMS[ord("a") : ord("z") + 1] = ord("a")
_FORMS[ord("0") : ord("9") + 1] = ord("0")
_FORMS[128:] = ord("a")
_SAME = np.arange(256, dtype=np.uint8)


def _hashes(words: list[str], kind: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, kind) for w in words], dtype=np.uint64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts, one text after the other, and where each text's begin."""
    words, starts, distinct = coded_words(texts, SPACED)
    shapes, _, written = coded_words(map_bytes(texts, _FORMS), _SAME)
    forms = _hashes([re.sub(r"(.)\1+", r"\1", w) for w in written.to_pylist()], 1)[shapes] if len(shapes) else np.empty(0, dtype=np.uint64)
    first = np.zeros(len(words), dtype=bool)
    first[starts[:-1][starts[:-1] < len(words)]] = True
    again = np.append(False, words[1:] == words[:-1]) & ~first
    forms = np.where(again, forms ^ np.uint64(0xABCDEF), forms)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    lengths = np.floor(np.log2(np.diff(starts) + 1) * 2).astype(np.uint64) + np.uint64(1 << 40)
    found, owners = [lengths * np.uint64(0x9E3779B97F4A7C15)], [np.arange(len(texts))]
    run = np.zeros(len(words), dtype=np.uint64)
    for n in range(1, ORDER + 1):
        size = max(0, len(words) - n + 1)
        run = (run[:size] ^ forms[n - 1 : n - 1 + size]) * np.uint64(0x9E3779B97F4A7C15)
        within = text[:size] == text[n - 1 : n - 1 + size]
        found.append(run[within])
        owners.append(text[:size][within])
    if len(words):
        found.append(_hashes(distinct.to_pylist(), 2)[words])
        owners.append(text)
    keys = np.concatenate(owners).astype(np.int64) << FEATURE_BITS | (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    keys = np.unique(keys)
    return keys & ((1 << FEATURE_BITS) - 1), np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each feature's share among good texts over its share among bad ones."""
    sums = np.ones((2, 1 << FEATURE_BITS))
    for row, y in zip(rows, good):
        sums[int(y), row] += 1
    shares = sums / sums.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_descent(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: float = 1.0, seed: int = 0) -> np.ndarray:
    """Weights of a linear hinge-loss model on indicators times ``scale``, each row of unit length.

    One dual variable is changed at a time, its box bound being ``cost`` divided by
    the share of its label so that a rare label counts as much as a common one.
    """
    values = [scale[r] for r in rows]
    values = [v / max(np.sqrt(v @ v), 1e-9) for v in values]
    sign = np.where(good, 1.0, -1.0)
    bound = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    dual, weights = np.zeros(len(rows)), np.zeros(len(scale))
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (values[i] @ weights[rows[i]]) - 1
            new = min(max(dual[i] - slope, 0.0), bound[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of a good text."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    aim, x = np.where(good, high, low), np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.array([1.0, np.log(high / (1 - high)) if not (~good).any() else 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - aim) + 1e-3 * w)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 0.0)), float(w[1])


@dataclass
class QualityModel:
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        norms = [np.sqrt(self.scale[r] @ self.scale[r]) for r in rows]
        return np.array([(self.scale[r] * self.weights[r]).sum() / max(n, 1e-9) for r, n in zip(rows, norms)])

    def score(self, texts: pa.Array) -> np.ndarray:
        found, starts = features(texts)
        total = np.concatenate([[0.0], np.cumsum(self.scale[found] * self.weights[found])])
        square = np.concatenate([[0.0], np.cumsum(self.scale[found] ** 2)])
        margin = (total[starts[1:]] - total[starts[:-1]]) / np.sqrt(np.maximum(square[starts[1:]] - square[starts[:-1]], 1e-18))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit_rows(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on the features of labelled texts; the probabilities come from held-out folds."""
    if good.all() or not good.any():
        flat = np.zeros(1 << FEATURE_BITS)
        rate = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(flat, flat, 0.0, float(np.log(rate / (1 - rate))))
    margins, fold = np.zeros(len(rows)), np.arange(len(rows)) % FOLDS
    for k in range(FOLDS):
        own = [r for r, f in zip(rows, fold) if f != k]
        scale = log_count_ratio(own, good[fold != k])
        part = QualityModel(scale, dual_descent(own, scale, good[fold != k]), 1.0, 0.0)
        margins[fold == k] = part.margins([r for r, f in zip(rows, fold) if f == k])
    scale = log_count_ratio(rows, good)
    return QualityModel(scale, dual_descent(rows, scale, good), *logistic_curve(margins, good))


def fit(spark: SparkSession, labelled: DataFrame, totals: dict[int, int] | None = None) -> QualityModel:
    """Learn from doc_id, text and ``label`` (1 good, 0 bad; rows with a null label are left out).

    At most about ``FIT_DOCUMENTS`` whole documents of each label are used, and only
    their hashed features reach the driver.  ``totals`` has the number of documents
    of each label where ``labelled`` is a sample that does not show the base rate.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b)):
            found, starts = features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], ["doc_id", "label", "found"])

    known = labelled.filter("label is not null").select("doc_id", "text", F.col("label").cast("int"))
    sample = bounded_sample(known, "doc_id", FIT_DOCUMENTS, "label").select(F.col("doc_id").cast("long"), "text", "label")
    table = sample.mapInArrow(work, "doc_id long, label int, found array<int>").toArrow().sort_by("doc_id")
    rows = [np.asarray(r.values) for r in table.column("found")]
    good = table.column("label").to_numpy() == 1
    model = fit_rows(rows, good)
    if totals and 0 < good.sum() < len(good):
        model.offset += float(np.log(totals[1] / totals[0]) - np.log(good.sum() / (~good).sum()))
    return model


def rate(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, the probability of good quality, of every document.

    A null text counts as an empty one, which has a score like any other.
    """
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b)):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, score double")
