"""Forest fills of chosen columns keep what is known and see nothing but their predictors."""

from __future__ import annotations

import random

from moodrank.plans import models

SCHEMA = "srch_id long, prop_id long, a double, b double, c double, empty double"


def made_up_rows():
    rng = random.Random(6)
    rows = []
    for i in range(300):
        a = rng.uniform(0, 10)
        rows.append((i, i % 40, rng.choice([a, a, None]), rng.choice([3 * a, 3 * a, None]), float(i % 3), None))
    return rows


def test_fills_keep_values_and_ignore_everything_else(spark, tmp_path):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    both = {"b": ["a", "c", "empty"], "a": ["b", "c"], "empty": ["a"]}
    found = {r["srch_id"]: r for r in models.fill_by_forests(table, both, str(tmp_path / "1"), trees=8).collect()}
    known = [r[3] for r in rows if r[3] is not None]
    off = []
    for r in rows:
        got = found[r[0]]
        assert got["empty_pred_missing"] is None and got["a_pred_missing"] is not None
        assert r[2] is None or got["a_pred_missing"] == r[2]
        if r[3] is not None:
            assert got["b_pred_missing"] == r[3]
        else:
            assert min(known) <= got["b_pred_missing"] <= max(known)
            off += [] if r[2] is None else [abs(got["b_pred_missing"] - 3 * r[2])]
    assert len(off) > 20 and sum(off) / len(off) < 3

    turned = spark.createDataFrame([(1000 - r[0], *r[1:]) for r in reversed(rows)], SCHEMA).repartition(5)
    alone = models.fill_by_forests(turned, {"b": both["b"]}, str(tmp_path / "2"), trees=8).collect()
    assert {1000 - r["srch_id"]: round(r["b_pred_missing"], 9) for r in alone} == {k: round(r["b_pred_missing"], 9) for k, r in found.items()}


def test_stored_impressions_have_no_gaps_left(spark, sf0001):
    found = models.forest_impute_columns(spark, sf0001, trees=3).toPandas()
    assert len(found) == models.R.impressions(spark, sf0001).count() and not found.isna().any(axis=None)
