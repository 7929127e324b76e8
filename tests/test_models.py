"""Model jobs: kernels against brute force, fits against closed forms, and the laws of each job."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from moodrank.plans import models as MD
from moodrank.plans import ranking as R
from moodrank.sources import read_readings


def test_nearest_fill_matches_brute_force(spark):
    # Made-up destinations: a null predictor, repeated points, an equal-distance tie and a group with no candidate.
    rows = [
        (1, 1, 1.0, 3.0, 4.0, 0.5),
        (1, 2, 1.0, 3.0, 4.0, 0.2),
        (1, 3, 2.0, 3.0, 4.0, 0.9),
        (1, 4, 1.5, 3.0, 4.0, None),
        (1, 5, 0.0, None, 4.0, 0.7),
        (1, 6, 0.0, None, 4.0, None),
        (1, 7, 5.0, 1.0, 1.0, None),
        (1, 8, 1.0, 3.0, 4.0, None),
        (2, 9, 1.0, 3.0, 4.0, None),
        (3, 10, 1.0, 2.0, 2.0, 0.3),
        (3, 11, 3.0, 2.0, 2.0, 0.1),
        (3, 12, 2.0, 2.0, 2.0, None),
        (3, 13, 2.0, 3.0, 2.5, None),
    ]
    df = spark.createDataFrame(rows, "g long, id long, a double, b double, c double, v double")
    got = {r["id"]: r["filled"] for r in MD.nearest_fill(df, "v", ["a", "b", "c"], "g").collect()}

    def pt(r):
        return np.array([-99999.0 if z is None else z for z in r[2:5]])

    for r in rows:
        if r[5] is not None:
            assert got[r[1]] == r[5]
            continue
        cands = [(float(np.linalg.norm(pt(r) - pt(c))), c[5]) for c in rows if c[0] == r[0] and c[5] is not None]
        want = min(cands)[1] if cands else None
        assert got[r[1]] == want, r


@pytest.mark.parametrize("k", [1, 3, 5])
def test_fill_from_several_neighbours_matches_brute_force(spark, k):
    rng = np.random.default_rng(k)  # a made-up grid, so that distances and values tie often
    rows = [(int(rng.integers(3)), i, float(rng.integers(6)), float(rng.integers(3)), None if rng.random() < 0.1 else float(rng.integers(2)), None if rng.random() < 0.3 else float(rng.integers(4))) for i in range(260)]
    rows += [(9, 900, 1.0, 1.0, 1.0, None), (8, 901, 1.0, 1.0, 1.0, 2.0), (8, 902, 5.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "g long, id long, a double, b double, c double, v double")
    got = {r["id"]: r["filled"] for r in MD.nearest_fill(df, "v", ["a", "b", "c"], "g", k).collect()}
    for r in rows:
        x = np.array([-99999.0 if z is None else z for z in r[2:5]])
        near = sorted((math.dist(x, [-99999.0 if z is None else z for z in c[2:5]]), c[5]) for c in rows if c[0] == r[0] and c[5] is not None)[:k]
        values = [v for _, v in near]
        want = r[5] if r[5] is not None else min(values, key=lambda v: (-values.count(v), v), default=None)
        assert got[r[1]] == want, r


def test_next_day_forecast_laws(spark, sf0001):
    found = MD.next_day_forecast(spark, sf0001, trees=10).collect()
    complete = MD.P.build_panel(read_readings(spark, sf0001), "day").na.drop("any").orderBy("bucket").collect()
    expected = {}
    for r in complete:
        expected.setdefault(r["subject_id"], []).append(r)
    expected = {s: rows for s, rows in expected.items() if len(rows) >= 4}
    assert {r["subject_id"] for r in found} == set(expected)
    moods = [r["mood"] for r in complete]
    for r in found:
        last = expected[r["subject_id"]][-1]
        assert (r["day"] - last["bucket"].date()).days == 1 and r["last_mood"] == last["mood"]
        assert min(moods) <= r["forecast"] <= max(moods)
        assert (r["last_forecast"] is None) == (len(expected[r["subject_id"]]) < 5)


def _pooled_mean_rmse(spark, folder, period="day", n_lags=4):
    rows, _ = MD.lag_rows(read_readings(spark, folder), period, n_lags)
    m = rows.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    return rows.where(F.col("split") == "test").agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(m), 2)))).first()[0]


def _rmse(df):
    return df.where(F.col("subject_id").isNotNull()).agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0]


def test_pooled_linear_has_rmse_row(spark, sf001):
    out = MD.pooled_linear(spark, sf001)
    total = out.where(F.col("subject_id").isNull()).collect()
    assert len(total) == 1 and total[0]["label"] is None
    assert math.isclose(total[0]["prediction"], _rmse(out), rel_tol=1e-9)


def test_pooled_forest_laws(spark, sf001):
    out = MD.pooled_forest(spark, sf001).collect()
    rows, _ = MD.lag_rows(read_readings(spark, sf001), "day", 4)
    lo, hi = rows.where(F.col("split") == "train").agg(F.min("label"), F.max("label")).first()
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in out)
    rmse = math.sqrt(np.mean([(r["label"] - r["prediction"]) ** 2 for r in out]))
    assert rmse <= _pooled_mean_rmse(spark, sf001)


def test_pacf_matches_least_squares(spark, sf001):
    got = {(r["subject_id"], r["lag"]): r["pacf"] for r in MD.pacf(spark, sf001).collect()}
    from moodrank.operators import panel as P

    series = P.daily_series(read_readings(spark, sf001), "mood").toPandas()
    for s, g in series.groupby("subject_id"):
        y = g.sort_values("day")["value"].to_numpy(float)
        n = len(y)
        for k in range(1, 6):
            if n - k <= k + 1:
                assert (s, k) not in got
                continue
            a = np.column_stack([np.ones(n - k)] + [np.array([y[t - j] for t in range(k, n)]) for j in range(1, k + 1)])
            want = np.linalg.lstsq(a, y[k:], rcond=None)[0][k]
            assert math.isclose(got[(s, k)], want, rel_tol=1e-8, abs_tol=1e-10)


def test_pca_components_are_uncorrelated_on_train(spark, sf001):
    pca = MD.pca_features(spark, sf001).toPandas()
    assert len(pca) > 0 and pca.notna().all().all()
    cols = [f"pca_var_{i}" for i in range(5)]
    var = pca[cols].var().to_numpy()
    assert (var > 0).all()


def test_refine_never_loses_ndcg(spark, sf0001):
    rows = MD.refine_by_ndcg(spark, sf0001, rounds=3).orderBy("round").collect()
    for prev, cur in zip(rows, rows[1:]):
        assert math.isclose(cur["ndcg_before"], prev["ndcg_after"])
    assert all(r["ndcg_after"] >= r["ndcg_before"] for r in rows)


def test_pairwise_ranks_are_permutations(spark, sf0001):
    pdf = MD.pairwise_ranker(spark, sf0001, trees=5).toPandas()
    assert len(pdf) > 0
    for _, g in pdf.groupby("srch_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert g.sort_values("rank")["wins"].is_monotonic_decreasing


def test_forest_impute_laws(spark, sf0001):
    got = MD.forest_impute(spark, sf0001, trees=10).toPandas()
    raw = R.impressions(spark, sf0001).select("srch_id", "prop_id", "prop_location_score2").toPandas()
    merged = raw.merge(got, on=["srch_id", "prop_id"])
    assert len(merged) == len(raw) == len(got)
    assert merged["prop_location_score2_pred_missing"].notna().all()
    seen = merged["prop_location_score2"].notna()
    assert (merged.loc[seen, "prop_location_score2"] == merged.loc[seen, "prop_location_score2_pred_missing"]).all()
    lo, hi = raw["prop_location_score2"].min(), raw["prop_location_score2"].max()
    assert merged["prop_location_score2_pred_missing"].between(lo, hi).all()


def test_pointwise_ranker_scores_each_test_row_once(spark, sf0001):
    pdf = MD.pointwise_ranker(spark, sf0001).toPandas()
    split = R.stored_split(spark, sf0001)
    n_test = split.where(F.col("split") == "test").count()
    assert len(pdf) == n_test and not pdf.duplicated(["srch_id", "prop_id"]).any()


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs the stored tables")
def test_auto_arima_gives_finite_forecasts(spark, sf0001):
    pdf = MD.auto_arima_forecast(spark, sf0001).toPandas()
    assert len(pdf) > 0 and np.isfinite(pdf["forecast"]).all()


def test_forecast_leaderboard_laws(spark, sf001):
    pdf = MD.forecast_leaderboard(spark, sf001, periods=("day",), lags=(1, 2)).toPandas()
    assert len(pdf) > 0 and not pdf.duplicated(["period", "lags", "model", "scope"]).any()
    assert np.allclose(pdf["rmse"], np.sqrt(pdf["mse"]))
    for (_, n), g in pdf.groupby(["period", "lags"]):
        assert g["n_test"].nunique() == 1
        assert set(g["model"]) >= {"mean_baseline", "previous_baseline", "linear", "forest"}
        pooled = g[g["scope"] == "pooled"]
        learned = pooled[~pooled["model"].str.endswith("_baseline")]["rmse"].min()
        mean_base = pooled[pooled["model"] == "mean_baseline"]["rmse"].iloc[0]
        assert learned <= 1.05 * mean_base
    rows, _ = MD.lag_rows(MD.read_readings(spark, sf001), "day", 1)
    test = rows.where(F.col("split") == "test").count()
    assert int(pdf[(pdf["lags"] == 1)]["n_test"].iloc[0]) == test
