"""Whole-group sampling, holdout splits and negative downsampling.

Membership is decided by a seeded hash of the group key, so the same seed
and input give the same sample on any partitioning.  Exact sample sizes
avoid a global ``row_number``: keys are counted per hash prefix (at most
65,536 small counts reach the driver) and only the one prefix that holds the
last chosen key is sorted to find where the sample ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodrank import functions as X

_PREFIX_CHARS = 4


@dataclass
class GroupPick:
    """Which groups a seeded draw chose, as a rule rather than a key list.

    A key is chosen when its hash sorts no later than ``cutoff``, so tagging
    rows is a plain filter: no join, no shuffle and no list of keys.
    """

    key: str
    seed: int | str
    cutoff: str | None

    def tag(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` plus a boolean column ``name``: is the row's group chosen?"""
        if self.cutoff is None:
            return rows.withColumn(name, F.lit(False))
        return rows.withColumn(name, X.seeded_order(self.seed, self.key) <= F.lit(self.cutoff))


def plan_pick(keys: DataFrame, key: str, fraction: float, seed: int | str) -> GroupPick:
    """Choose exactly ``floor(fraction * G)`` of the ``G`` distinct keys by seeded hash.

    ``keys`` may hold repeats.  Only the per-prefix key counts (at most
    65,536 rows) and the hash of the last chosen key are collected.
    """
    hashes = keys.where(F.col(key).isNotNull()).select(X.seeded_order(seed, key).alias("_h")).distinct()
    prefix = F.substring("_h", 1, _PREFIX_CHARS)
    counts = sorted((r["_p"], r["count"]) for r in hashes.groupBy(prefix.alias("_p")).count().collect())
    need = math.floor(fraction * sum(c for _, c in counts))
    if need <= 0:
        return GroupPick(key, seed, None)
    before = 0
    for boundary, c in counts:
        if before + c >= need:
            break
        before += c
    last = hashes.where(prefix == boundary).orderBy("_h").offset(need - before - 1).first()
    return GroupPick(key, seed, last["_h"])


def pick_groups(keys: DataFrame, key: str, fraction: float, seed: int | str) -> DataFrame:
    """The chosen keys of :func:`plan_pick`, one row each."""
    pick = plan_pick(keys, key, fraction, seed)
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return pick.tag(distinct, "_chosen").where(F.col("_chosen")).select(key)


def sample_groups(rows: DataFrame, key: str, fraction: float, seed: int | str) -> DataFrame:
    """All rows of exactly ``floor(fraction * G)`` groups."""
    pick = plan_pick(rows, key, fraction, seed)
    return pick.tag(rows, "_chosen").where(F.col("_chosen")).drop("_chosen")


def _holdout_tags(rows: DataFrame, key: str, test_share: float, sample_share: float, seed: int, keys: DataFrame | None) -> DataFrame:
    """``rows`` with ``_test`` and ``_sample``: is the group held out, or in the sample of the others?"""
    keys = rows if keys is None else keys
    test = plan_pick(keys, key, test_share, seed)
    sample = plan_pick(test.tag(keys, "_test").where(~F.col("_test")), key, sample_share, f"{seed}:sample")
    return sample.tag(test.tag(rows, "_test"), "_sample")


def holdout_split(
    rows: DataFrame, key: str = "srch_id", test_share: float = 0.1, sample_share: float = 0.1, seed: int = 42, keys: DataFrame | None = None
) -> DataFrame:
    """Split whole groups into ``test``, ``train`` and a ``train_sample`` of train.

    ``floor(test_share * G)`` groups go to test and the rest to train;
    ``floor(sample_share * T)`` of the ``T`` train groups also appear as
    ``train_sample`` rows.  No group is on both sides.  Every row is tagged
    in one pass (sampled train rows are emitted twice), so the large table is
    never shuffled; only its key column is, to count keys per hash prefix.
    ``keys`` may name a frame with the same groups that is cheaper to read than ``rows``.
    """
    tagged = _holdout_tags(rows, key, test_share, sample_share, seed, keys)
    splits = (
        F.when(F.col("_test"), F.array(F.lit("test")))
        .when(F.col("_sample"), F.array(F.lit("train"), F.lit("train_sample")))
        .otherwise(F.array(F.lit("train")))
    )
    return tagged.withColumn("split", F.explode(splits)).drop("_test", "_sample")


def holdout_roles(
    rows: DataFrame, key: str = "srch_id", test_share: float = 0.1, valid_share: float = 0.1, seed: int = 42, keys: DataFrame | None = None
) -> DataFrame:
    """``rows`` once each with ``role``: the groups of :func:`holdout_split`, those of its train sample as ``valid``."""
    tagged = _holdout_tags(rows, key, test_share, valid_share, seed, keys)
    return tagged.withColumn("role", F.when(F.col("_test"), "test").when(F.col("_sample"), "valid").otherwise("train")).drop("_test", "_sample")


def downsample_negatives(
    rows: DataFrame,
    ratio: int = 7,
    seed: int = 42,
    key: str = "srch_id",
    item: str = "prop_id",
    label: str = "click_bool",
) -> DataFrame:
    """Per group keep every positive row and up to ``ratio`` negatives per positive.

    A group with ``c > 0`` positives and ``u`` negatives keeps
    ``min(u, ratio * c)`` negatives chosen by seeded hash.  A group without
    positives yields exactly ``ratio`` rows drawn with replacement
    (``draw = 1..ratio``): each row of the group expands to the draws whose
    seeded pick lands on its position, so no join is needed.  Adds ``draw``.
    """
    group = Window.partitionBy(key)
    by_item = Window.partitionBy(key).orderBy(item)
    negatives = Window.partitionBy(key).orderBy(F.col(label) != 0, X.seeded_order(seed, key, item), item)
    r = rows.withColumns(
        {
            "_c": F.sum(F.col(label)).over(group),
            "_n": F.count(F.lit(1)).over(group),
            "_pos": F.row_number().over(by_item) - 1,
        }
    )
    r = r.withColumn("_neg_rank", F.when(F.col(label) == 0, F.row_number().over(negatives)))
    kept = r.where(
        (F.col("_c") > 0) & ((F.col(label) != 0) | (F.col("_neg_rank") <= F.lit(ratio) * F.col("_c")))
    ).withColumn("draw", F.lit(1))
    empty = r.where(F.col("_c") == 0).withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(ratio))))
    pick = F.pmod(X.seeded_int(f"{seed}:draw", key, "draw"), F.col("_n"))
    drawn = empty.where(pick == F.col("_pos"))
    helper = ["_c", "_n", "_pos", "_neg_rank"]
    return kept.unionByName(drawn).drop(*helper).withColumn("draw", F.col("draw").cast("int"))
