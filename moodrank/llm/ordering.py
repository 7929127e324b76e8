"""Exact ranks and cuts of large groups in a seeded hash order.

A group may hold most of the rows, so its order is split into blocks of the
hash range: rows are numbered within a block, and the counts of the earlier
blocks are added.  Rows are also put in classes of nearly equal size, so a
share of a group's bytes can be stated as so many rows of each class.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The hash range is split into ``2 ** BLOCK_BITS`` blocks.
BLOCK_BITS = 12
#: Size classes per doubling of the size.
CLASSES = 32


def order_key(key: str | Column) -> Column:
    """The place of a row in the seeded order."""
    return F.xxhash64(F.lit("order"), key)


def timed_key(moment: str | Column, key: str | Column) -> Column:
    """The place of a row in the order of its moment in [0, 1]; equal moments follow the seeded order."""
    steps = F.floor((F.col(moment) if isinstance(moment, str) else moment) * F.lit(2.0**48)).cast("long")
    steps = F.least(F.greatest(steps, F.lit(0)), F.lit(2**48 - 1)) - 2**47
    return F.shiftleft(steps, 16) + F.shiftrightunsigned(order_key(key), 48)


def size_class(size: str | Column) -> Column:
    """A class of rows whose sizes differ by about 2%."""
    return F.floor(F.log2(F.greatest(F.col(size) if isinstance(size, str) else size, F.lit(1))) * CLASSES).cast("int")


def ranked(df: DataFrame, group: list[str], order: str = "ord", size: str | None = None) -> DataFrame:
    """Add ``rank``, each row's gapless number from 0 within its group by ``order``, or the sum of ``size`` before it."""
    blocked = df.withColumn("_block", F.shiftright(F.col(order), 64 - BLOCK_BITS))
    counts = blocked.groupBy(*group, "_block").agg((F.sum(size) if size else F.count(F.lit(1))).alias("_rows"))
    ahead = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.withColumn("_ahead", F.coalesce(F.sum("_rows").over(ahead), F.lit(0))).drop("_rows")
    inner = Window.partitionBy(*group, "_block").orderBy(order)
    before = F.sum(size).over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) if size else F.row_number().over(inner) - 1
    numbered = blocked.withColumn("_inner", before)
    return numbered.join(ahead, [*group, "_block"]).withColumn("rank", F.col("_ahead") + F.col("_inner")).drop("_block", "_ahead", "_inner")


def apportion(rows: np.ndarray, sizes: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """How many rows of each class go to each target so that the targets get their amounts.

    Classes are given from the largest rows to the smallest: each class is split
    in proportion to what the targets still lack, and its rounding error is left
    to the smaller rows after it.
    """
    lack = amounts.astype(float)
    out = np.zeros((len(rows), len(amounts)), dtype=np.int64)
    for k, (n, size) in enumerate(zip(rows, sizes)):
        want = np.maximum(lack, 0)
        share = want / want.sum() if want.sum() > 0 else np.eye(len(lack))[np.argmax(amounts)]
        out[k] = np.floor(n * share)
        for _ in range(int(n - out[k].sum())):
            out[k, np.argmax(lack - out[k] * size)] += 1
        lack -= out[k] * size
    return out


def cut(spark: SparkSession, rows: DataFrame, plan: list[tuple[int, int, int, int]]) -> DataFrame:
    """Turn ranks into places in the hash order.

    ``rows`` has ``grp``, ``cls`` and ``ord``; ``plan`` has (group, class, first
    rank, target) for each part of a class.  Returns one row for each group and
    class with ``parts``, its (first place, target) in ascending order.
    """
    starts = spark.createDataFrame(plan, "grp int, cls int, rank long, target int")
    found = ranked(rows.select("grp", "cls", "ord"), ["grp", "cls"]).join(starts, ["grp", "cls", "rank"])
    return found.groupBy("grp", "cls").agg(F.array_sort(F.collect_list(F.struct("ord", "target"))).alias("parts"))


def cut_by_size(spark: SparkSession, rows: DataFrame, plan: list[tuple[int, int, int, int]]) -> DataFrame:
    """Like ``cut``, but ``plan`` has the sum of ``size`` before each part instead of its first rank."""
    starts = spark.createDataFrame(plan, "grp int, cls int, first long, target int")
    starts = starts.groupBy("grp", "cls").agg(F.array_sort(F.collect_list(F.struct(F.col("first").alias("ord"), "target"))).alias("starts"))
    found = ranked(rows.select("grp", "cls", "ord", "size"), ["grp", "cls"], size="size").join(F.broadcast(starts), ["grp", "cls"])
    found = found.groupBy("grp", "cls", target_of("starts", "rank").alias("target")).agg(F.min("ord").alias("ord"))
    return found.groupBy("grp", "cls").agg(F.array_sort(F.collect_list(F.struct("ord", "target"))).alias("parts"))


def target_of(parts: str | Column, order: str | Column) -> Column:
    """The target of the part that holds this place in the order."""
    order = F.col(order) if isinstance(order, str) else order
    return F.element_at(F.filter(parts, lambda p: p["ord"] <= order), -1)["target"]
