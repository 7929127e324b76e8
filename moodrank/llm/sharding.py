"""Move a stored corpus to new shard capacities with the fewest bytes moved.

The sizes of the old shards and the capacities of the new ones form a small
transport network: bytes that stay in their shard cost nothing, bytes that
change shard cost one each (or what ``cost`` says).  A minimum-cost flow over it
says how many bytes each old shard sends to each new one.  The flow is then cut
into blocks of whole documents, and only shards that send or receive anything
are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.ordering import apportion, cut, cut_by_size, order_key, ranked, size_class, target_of, timed_key
from moodrank.llm.storage import free_name, stored
from moodrank.session import work_dir

#: A shard is written by up to ``2 ** FILE_BITS`` tasks.
FILE_BITS = 6
#: Files whose names, some 10 MB, are sent to every task at most.
BROADCAST_FILES = 100_000


def cheapest_transfers(held: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each holder to each receiver at the least total cost.

    Successive shortest paths in the residual network; ``room`` must sum to at
    least what is held.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    left, free = held.astype(np.int64).copy(), room.astype(np.int64).copy()
    while left.sum() > 0:
        away = np.where(left > 0, 0.0, np.inf)
        there = np.full(len(free), np.inf)
        came, back = np.zeros(len(free), dtype=int), np.full(len(left), -1)
        while True:
            reach = away[:, None] + cost
            closer = reach.min(axis=0) < there - 1e-9
            came[closer], there[closer] = reach.argmin(axis=0)[closer], reach.min(axis=0)[closer]
            undo = np.where(flow > 0, there[None, :] - cost, np.inf)
            nearer = undo.min(axis=1) < away - 1e-9
            back[nearer], away[nearer] = undo.argmin(axis=1)[nearer], undo.min(axis=1)[nearer]
            if not nearer.any():
                break
        end = int(np.argmin(np.where(free > 0, there, np.inf)))
        path, at = [], end
        while True:
            holder = int(came[at])
            path.append((holder, at, int(back[holder])))
            if back[holder] < 0:
                break
            at = int(back[holder])
        amount = min(left[path[-1][0]], free[end], *(flow[h, b] for h, _, b in path if b >= 0))
        for h, to, b in path:
            flow[h, to] += amount
            if b >= 0:
                flow[h, b] -= amount
        left[path[-1][0]] -= amount
        free[end] -= amount
    return flow


def file_shard(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``old_shard``: the files of the table, in order of name, as ``shards`` runs of files.

    With fewer files than shards each file is one shard; a table that is not read
    straight from files, such as a join, is all in shard 0.  The lookup has a short row
    for each file; up to ``BROADCAST_FILES`` it is sent to the texts, beyond they are joined.
    """
    path = free_name(docs, "path")
    try:
        placed = docs.withColumn(path, F.input_file_name())
        placed.schema  # tells whether the plan allows it
    except AnalysisException as error:
        if "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION" not in str(error):
            raise
        return docs.withColumn("old_shard", F.lit(0))
    files = sorted(docs.inputFiles())
    runs = max(1, -(-len(files) // shards))
    file, run = free_name(placed, "file"), free_name(placed, "run")
    known = docs.sparkSession.createDataFrame([(f, i // runs) for i, f in enumerate(files)], f"`{file}` string, `{run}` int")
    known = F.broadcast(known) if len(files) <= BROADCAST_FILES else known
    placed = placed.join(known, F.col(path) == F.col(file), "left")
    return placed.withColumn("old_shard", F.coalesce(run, F.lit(0))).drop(path, file, run)


def byte_size(text: str | Column = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus 1 for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


@dataclass
class Resharded:
    """``placement``: doc_id, size, old_shard, shard and slot of every document.
    ``files``: the rewritten shards, a folder partitioned by ``shard``, or None if
    no shard changed.  ``moved``: bytes sent from each old shard to each new one.
    ``changed``: the rewritten shards."""

    placement: DataFrame
    files: str | None
    moved: np.ndarray
    changed: list[int]


def reshard(spark: SparkSession, docs: DataFrame, shares: list[float], cost: np.ndarray | None = None, keep: list[str] | None = None, order: str | None = None) -> Resharded:
    """Move ``docs`` (doc_id, text, old_shard, more) to shards of the given relative capacities.

    Null texts count as empty.  Without an ``order``, rows that share a doc_id stay
    together and the slots follow a hash.  ``order`` names a column of moments in
    [0, 1]: each old shard is then cut at moments, the earlier part going to the lower
    shard, and slots, files in order of name and rows in them follow the moments.  The
    columns named in ``keep`` are carried into ``placement``; an input column
    ``shard`` is replaced in the files.  An empty table gives
    an empty placement and no files.
    """
    n = len(shares)
    place = {
        "grp": F.col("old_shard").cast("int"),
        "cls": F.lit(0) if order else size_class(byte_size()),
        "ord": timed_key(order, "doc_id") if order else order_key("doc_id"),
    }
    place = [c.alias(k) for k, c in place.items()]
    slim = docs.select("doc_id", byte_size().alias("size"), *place, *(keep or []))
    slim = stored(spark, slim, "sharding")
    counts = slim.groupBy("grp", "cls").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).orderBy("grp", F.desc("cls")).collect()
    old = max([n, *(r["grp"] + 1 for r in counts)])
    held = np.zeros(old, dtype=np.int64)
    for r in counts:
        held[r["grp"]] += r["size"]
    bounds = np.round(np.cumsum([0, *shares]) / sum(shares) * held.sum()).astype(np.int64)
    if cost is None:
        cost = 1.0 - np.eye(old, n)
    moved = cheapest_transfers(held, np.diff(bounds), cost)
    plan: list[tuple[int, int, int, int]] = []
    for g, own in ((g, list(rows)) for g, rows in groupby(counts, key=lambda r: r["grp"])):
        if order:
            first = np.cumsum(moved[g]) - moved[g]
            plan += [(g, 0, int(first[to]), int(to)) for to in np.flatnonzero(moved[g])]
            continue
        taken = apportion(np.array([r["n"] for r in own]), np.array([r["size"] / r["n"] for r in own]), moved[g])
        for r, row in zip(own, taken):
            first = 0
            for to in np.flatnonzero(row):
                plan.append((g, r["cls"], first, int(to)))
                first += int(row[to])
    parts = stored(spark, (cut_by_size if order else cut)(spark, slim, plan), "sharding")
    placement = slim.join(F.broadcast(parts), ["grp", "cls"]).withColumn("shard", target_of("parts", "ord"))
    placement = ranked(placement, ["shard"]).select("doc_id", "size", F.col("grp").alias("old_shard"), "shard", F.col("rank").alias("slot"), *(keep or []))
    stay = np.diag(moved[:n])
    changed = [j for j in range(n) if moved[:, j].sum() != stay[j] or held[j] != stay[j]]
    files = None
    if changed:
        files = work_dir(spark, "shards")
        own = [c for c in docs.columns if c not in ("old_shard", "shard")]
        rows = docs.select(F.struct(*own).alias("doc"), *place)
        rows = rows.join(F.broadcast(parts), ["grp", "cls"]).withColumn("shard", target_of("parts", "ord")).filter(F.col("shard").isin(changed))
        if order:
            rows = rows.repartitionByRange("shard", "ord").sortWithinPartitions("shard", "ord")
        else:
            rows = rows.repartition("shard", F.shiftright("ord", 64 - FILE_BITS))
        rows.select("doc.*", "shard").write.partitionBy("shard").parquet(files)
    return Resharded(placement, files, moved, changed)
