"""Seeded whole-group sampling: exact sizes, disjoint sides, same groups on any partitioning."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from moodrank.operators import features as FE
from moodrank.operators import sampling as SA


def _rows(spark):
    # Groups of 1..4 rows, one repeated row and one row without a key.
    data = [(g, i, float(g * 10 + i)) for g in range(1, 301) for i in range(g % 4 + 1)]
    data += [(7, 0, 70.0), (None, 0, 0.0)]
    return spark.createDataFrame(data, "g long, i int, v double")


def _sides(df):
    out = {}
    for r in df.select("g", "split").distinct().collect():
        out.setdefault(r["split"], set()).add(r["g"])
    return out


def test_holdout_sizes_and_disjoint_sides(spark):
    rows = _rows(spark).where(F.col("g").isNotNull())
    split = SA.holdout_split(rows, "g", 0.1, 0.1, seed=5)
    sides = _sides(split)
    assert len(sides["test"]) == math.floor(0.1 * 300)
    assert sides["test"].isdisjoint(sides["train"])
    assert len(sides["train"]) == 300 - len(sides["test"])
    assert sides["train_sample"] <= sides["train"]
    assert len(sides["train_sample"]) == math.floor(0.1 * len(sides["train"]))
    assert split.where(F.col("split") != "train_sample").count() == rows.count()


def test_chosen_groups_are_the_first_by_hash_on_any_partitioning(spark):
    rows = _rows(spark).where(F.col("g").isNotNull())
    first = sorted(range(1, 301), key=lambda g: hashlib.md5(f"9:{g}".encode()).hexdigest())[:75]
    for parts in (1, 7):
        assert _sides(SA.holdout_split(rows.repartition(parts), "g", 0.25, 0.5, seed=9))["test"] == set(first)


def test_tagging_groups_joins_nothing(spark):
    rows = _rows(spark)
    plan = SA.plan_pick(rows, "g", 0.25, 9).tag(rows, "chosen")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_too_many_levels_are_an_error(spark, monkeypatch):
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("c",)], "c string")
    assert FE.fit_levels(rows, "c") == ["a", "b", "c"]
    monkeypatch.setattr(FE, "MOST_LEVELS", 2)
    with pytest.raises(ValueError):
        FE.fit_levels(rows, "c")


def test_sample_groups_keeps_whole_groups(spark):
    rows = _rows(spark)
    kept = SA.sample_groups(rows, "g", 0.2, seed=3)
    groups = {r["g"] for r in kept.select("g").distinct().collect()}
    assert None not in groups and len(groups) == math.floor(0.2 * 300)
    full = rows.join(kept.select("g").distinct(), "g").count()
    assert kept.count() == full


def test_nothing_chosen_for_a_zero_share(spark):
    rows = _rows(spark).where(F.col("g").isNotNull())
    assert SA.pick_groups(rows, "g", 0.0, seed=1).count() == 0


def test_larger_tables_get_more_partitions_with_whole_searches(spark, monkeypatch):
    monkeypatch.setattr(FE, "ROWS_AT_ONCE", 20)
    rows = spark.range(1000).select((F.col("id") % 100).alias("srch_id"), "id")
    placed = FE.by_search(rows).withColumn("part", F.spark_partition_id())
    assert placed.rdd.getNumPartitions() == 50
    assert placed.groupBy("srch_id").agg(F.count_distinct("part").alias("n"), F.count("id").alias("rows")).select("n", "rows").distinct().collect() == [(1, 10)]


def test_roles_follow_the_holdout_split_with_every_row_once(spark):
    rows = spark.range(400).selectExpr("id % 40 as g", "id")
    split = {(r["g"], r["split"]) for r in SA.holdout_split(rows, "g", 0.1, 0.25, seed=5).collect()}
    found = SA.holdout_roles(rows, "g", 0.1, 0.25, seed=5, keys=rows.select("g").distinct()).collect()
    expected = {g: "test" if (g, "test") in split else "valid" if (g, "train_sample") in split else "train" for g in range(40)}
    assert len(found) == 400 and {r["g"]: r["role"] for r in found} == expected
