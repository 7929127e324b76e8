"""Mix sources along a training run whose source weights change over time.

Each source has a weight at the start and at the end of training, linear between
them.  The integral of its weight over the run is the number of words the source
supplies up to any moment; inverting that cumulative demand gives each document,
from the words of its source before it, the moment at which it is read.
Documents are then sorted by that position.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank.llm.ordering import apportion, cut, order_key, size_class, target_of
from moodrank.llm.storage import stored

#: Steps in which the words before a document are known; between them they are
#: interpolated along the hash order.
STEP_BITS = 8
ADDED = ("size", "source_size", "target", "copies", "positions")


def word_count(text: str | Column = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], repeats: float) -> list[float]:
    """Share all words by weight, at most ``repeats`` times a source's own size.

    What a full source cannot take is shared again by weight among the others.
    """
    target, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= repeats * sizes[i]}
        for i in full or open_:
            target[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        left = left - sum(target[i] for i in full) if full else 0.0
        open_ -= full or open_
    return target


def position_at(share: Column, tilt: Column) -> Column:
    """The moment in [0, 1] by which a source has supplied ``share`` of its words.

    ``tilt`` in [-1, 1] is the change of the weight over the run relative to its
    mean: the weight is ``1 - tilt + 2 * tilt * t``, its integral
    ``(1 - tilt) * t + tilt * t ** 2``.
    """
    root = F.sqrt(F.greatest((1 - tilt) * (1 - tilt) + 4 * tilt * share, F.lit(0.0)))
    return F.least(F.when(F.abs(tilt) < 1e-9, share).otherwise(2 * share / F.greatest(1 - tilt + root, F.lit(1e-12))), F.lit(1.0))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[tuple[float, float], ...], repeats: int = 3) -> DataFrame:
    """Give each document its number of copies and their training positions.

    ``docs`` has doc_id, text, source and possibly more columns; all are kept.
    Sources in order of name (null last) take the (start, end) weights in turn.
    Adds ``size`` in words, ``source_size``, ``target`` in words, ``copies`` and
    ``positions``, ascending moments in [0, 1).  Every document of a source is
    taken as often as its target holds the source whole; the rest of the target
    is made of further copies spread over all sizes of document.  A source
    without any words keeps its documents once.  The order is a hash
    of doc_id, so a rerun gives the same mix.  An input column named like an added
    one is replaced.
    """
    added = {"_src": F.col("source"), "_size": word_count(), "_cls": size_class(word_count()), "_ord": order_key("doc_id")}
    slim = stored(spark, docs.select(*(c.alias(k) for k, c in added.items())), "mixing")
    classes = slim.groupBy("_src", "_cls").agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size")).collect()
    names = sorted({r["_src"] for r in classes}, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in classes if r["_src"] == s) for s in names]
    mean = [(a + b) / 2 for a, b in weights]
    targets = capped_targets(sizes, [mean[i % len(mean)] for i in range(len(names))], repeats)
    plan, sources = [], []
    for i, (name, size, target) in enumerate(zip(names, sizes, targets)):
        whole = min(int(target // size), repeats) if size else 1
        more = target - whole * size if size else 0
        a, b = weights[i % len(weights)]
        sources.append((name, i, size, target, whole, (b - a) / (a + b)))
        own = sorted((r for r in classes if r["_src"] == name), key=lambda r: -r["_cls"])
        split = apportion(np.array([r["n"] for r in own]), np.array([r["size"] / r["n"] for r in own]), np.array([more, size - more]))
        for r, (extra, rest) in zip(own, split):
            plan += [(i, r["_cls"], 0, 1)] * bool(extra) + [(i, r["_cls"], int(extra), 0)] * bool(rest)
    about = spark.createDataFrame(sources, "_name string, grp int, source_size long, target double, _whole int, _tilt double")
    about = F.broadcast(about)
    placed = slim.join(about, F.col("_src").eqNullSafe(F.col("_name")))
    parts = cut(spark, placed.select("grp", F.col("_cls").alias("cls"), F.col("_ord").alias("ord")), plan)
    step = F.shiftright("_ord", 64 - STEP_BITS)
    before = Window.partitionBy("grp").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = placed.groupBy("grp", step.alias("_step")).agg(F.sum("_size").alias("_held"))
    steps = steps.withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0)))
    parts, steps = stored(spark, parts, "mixing"), stored(spark, steps, "mixing")
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), *(c.alias(k) for k, c in added.items())).join(about, F.col("_src").eqNullSafe(F.col("_name")))
    rows = rows.join(F.broadcast(parts), (rows["grp"] == parts["grp"]) & (rows["_cls"] == parts["cls"])).drop(parts["grp"])
    rows = rows.withColumn("_step", step).join(F.broadcast(steps), ["grp", "_step"])
    within = (F.col("_ord") - F.shiftleft(F.col("_step").cast("long"), 64 - STEP_BITS)) / F.lit(2.0 ** (64 - STEP_BITS))
    ahead = F.try_divide(F.col("_before") + within * F.col("_held"), F.col("source_size"))
    copies = F.col("_whole") + target_of("parts", "_ord")
    share = F.try_divide(F.col("target"), F.col("source_size"))

    def moment(k: Column) -> Column:
        last = k >= F.col("_whole")
        words = F.when(last, F.col("_whole") + ahead * (share - F.col("_whole"))).otherwise(k + ahead)
        return position_at(F.coalesce(F.least(F.try_divide(words, share), F.lit(1.0)), F.lit(0.0)), F.col("_tilt"))

    rows = rows.withColumn("copies", copies)
    rows = rows.withColumn("positions", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment)).otherwise(F.array().cast("array<double>")))
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ADDED]
    return rows.select(*own, F.col("_size").alias("size"), *ADDED[1:])


def training_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each copy of a document, range-sorted by its training ``position``."""
    own = [c for c in columns if c != "position"]
    return mixed.select(*own, F.explode("positions").alias("position")).orderBy("position")
