"""Shards and source mix: their laws on small made-up tables."""

import glob
import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodrank.llm import curriculum, sharding

from .conftest import invented_text


def test_transfers_cost_least(rng):
    for _ in range(20):
        held = np.array([rng.randint(0, 4) for _ in range(3)])
        room = np.array([rng.randint(0, 4) for _ in range(2)] + [12])
        cost = np.array([[rng.randint(0, 5) for _ in range(3)] for _ in range(3)], dtype=float)
        flow = sharding.cheapest_transfers(held, room, cost)
        assert (flow.sum(axis=1) == held).all() and (flow.sum(axis=0) <= room).all() and (flow >= 0).all()
        ways = [[w for w in itertools.product(range(h + 1), repeat=3) if sum(w) == h] for h in held]
        best = min((np.array(w) * cost).sum() for w in itertools.product(*ways) if (np.sum(w, axis=0) <= room).all())
        assert (flow * cost).sum() == best


def test_documents_move_to_equal_shards_and_files_hold_them(spark, rng):
    texts = [invented_text(rng, rng.randint(1, 60)) for _ in range(900)] + [None, "", "é" * 400] + ["same"] * 200
    docs = spark.createDataFrame([(i, t, i % 3, "clash") for i, t in enumerate(texts)], "doc_id long, text string, old_shard int, size string")
    done = sharding.reshard(spark, docs, [1.0] * 4)
    rows = done.placement.collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    moved = sum(r["size"] for r in rows if r["shard"] != r["old_shard"])
    assert moved == pytest.approx(sum(sizes) / 4, rel=0.05)  # only what the new shard needs
    files = spark.read.parquet(done.files)
    assert {(r["doc_id"], r["text"], r["shard"]) for r in files.collect()} == {(r["doc_id"], texts[r["doc_id"]], r["shard"]) for r in rows}


def test_shards_keep_the_order_of_training(spark, rng, tmp_path):
    texts = [(i, invented_text(rng, rng.randint(1, 60)), "ab"[i % 2]) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = curriculum.mix(spark, docs, ((1.9, 0.1), (0.1, 1.9)))
    curriculum.training_order(mixed, docs.columns).coalesce(1).sortWithinPartitions("position").write.parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    n = corpus_pipeline.jobs.SHARDS
    placed = corpus_pipeline.in_shards(spark, stored, "").collect()
    assert len(placed) == stored.count()
    rows = sorted(placed, key=lambda r: (r["shard"], r["slot"]))
    assert [r["position"] for r in rows] == sorted(r["position"] for r in placed)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(n)]
    assert max(sizes) - min(sizes) < 0.2 * sum(sizes) / n

    done = sharding.reshard(spark, stored.withColumn("old_shard", F.lit(0)), [1.0] * 3, order="position")
    for shard in range(3):
        files = sorted(glob.glob(f"{done.files}/shard={shard}/*.parquet"))
        places = [p for f in files for p in pq.read_table(f, partitioning=None)["position"].to_pylist()]
        assert places and places == sorted(places)


def test_shards_within_capacity_are_left_alone(spark):
    docs = spark.createDataFrame([(i, "abc", i % 2) for i in range(100)], "doc_id long, text string, old_shard int")
    done = sharding.reshard(spark, docs, [1.0, 1.0])
    assert done.files is None and done.placement.filter("shard <> old_shard").count() == 0
    assert sharding.reshard(spark, docs.limit(0), [1.0, 1.0]).placement.count() == 0


def test_full_sources_stop_at_their_repeats():
    assert curriculum.capped_targets([100, 100, 100], [1, 2, 3], 3) == pytest.approx([50, 100, 150])
    assert curriculum.capped_targets([10, 1000], [9, 1], 3) == pytest.approx([30, 980])
    assert curriculum.capped_targets([0, 5], [1, 1], 3) == pytest.approx([0, 5])


def test_position_inverts_the_integrated_weight(spark):
    shares = np.linspace(0, 1, 21)
    for tilt in (-1.0, -0.4, 0.0, 0.7, 1.0):
        rows = spark.createDataFrame([(float(s),) for s in shares], "share double").select("share", curriculum.position_at(F.col("share"), F.lit(tilt)).alias("t")).collect()
        assert [(1 - tilt) * r["t"] + tilt * r["t"] ** 2 for r in rows] == pytest.approx([r["share"] for r in rows], abs=1e-6)


def test_mix_meets_targets_and_orders_documents(spark, rng):
    rows = [(i, invented_text(rng, rng.randint(1, 50)), source, 1.5) for i, source in enumerate(["a"] * 2000 + ["b"] * 300 + [None] * 100)] + [(9000, None, "a", None), (9001, "", "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    mixed = curriculum.mix(spark, docs, ((1.5, 0.5), (2.0, 2.0), (1.0, 5.0)))
    found = mixed.withColumn("source", F.col("source")).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in found if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.03)
        assert max(r["copies"] for r in own) <= 3 and all(len(r["positions"]) == r["copies"] for r in own)
    order = curriculum.training_order(mixed, ["doc_id", "source"]).collect()
    places = [r["position"] for r in order]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    early = [r["source"] for r in order[: len(order) // 2]].count("a")
    assert early > 0.55 * sum(r["source"] == "a" for r in order)  # its weight falls during training
    assert curriculum.mix(spark, docs.limit(0), ((1.0, 1.0),)).count() == 0
