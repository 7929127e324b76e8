"""Panel operators on values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from moodrank.operators import panel as P


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 1, hour) + dt.timedelta(days=n)


@pytest.fixture
def readings(spark):
    """Made-up readings: moods on days 0, 1, 3 and 4, calls on days 1 and 9, one copy and one null."""
    rows = [(1, "a", day(0, 9), "mood", 4.0), (2, "a", day(0, 18), "mood", 6.0), (3, "a", day(1, 9), "mood", 7.0), (4, "a", day(3, 9), "mood", 3.0), (5, "a", day(4, 9), "mood", 8.0)]
    rows += [(6, "a", day(1, 10), "call", 1.0), (7, "a", day(1, 11), "call", 1.0), (8, "a", day(9, 11), "call", 1.0), (9, "a", day(2, 9), "mood", None), (1, "a", day(0, 9), "mood", 4.0)]
    return spark.createDataFrame(rows, "reading_id long, subject_id string, time timestamp_ntz, variable string, value double")


def test_buckets_average_reports_and_sum_sensing(readings):
    found = {(r["variable"], r["bucket"]): (r["value"], r["n"]) for r in P.resample(readings, "day").collect()}
    assert found == {("mood", day(0)): (5, 2), ("mood", day(1)): (7, 1), ("mood", day(3)): (3, 1), ("mood", day(4)): (8, 1), ("call", day(1)): (2, 2), ("call", day(9)): (1, 1)}


def test_panel_covers_the_span_of_moods_and_fills_gaps(readings):
    found = P.build_panel(readings, "day", ["mood", "call"]).orderBy("bucket").collect()
    assert [(r["bucket"], r["mood"], r["call"]) for r in found] == [(day(0), 5, 0), (day(1), 7, 2), (day(2), 5, 0), (day(3), 3, 0), (day(4), 8, 0)]


def test_span_lies_between_long_gaps(spark):
    observed = spark.createDataFrame([("a", day(n)) for n in (0, 3, 4, 6)] + [("b", day(2))], "subject_id string, bucket timestamp_ntz")
    found = {r["subject_id"]: (r["start_idx"], r["end_idx"]) for r in P.core_span(observed, "day", k=2).collect()}
    assert found == {"a": (3, 6), "b": (0, 0)}


def test_lags_count_complete_rows_only(spark):
    rows = spark.createDataFrame([("a", n, m, c) for n, (m, c) in enumerate([(1.0, 10.0), (2.0, None), (3.0, 30.0), (4.0, 40.0)])] + [("b", 0, 9.0, 9.0)], "subject_id string, day int, mood double, call double")
    found = P.lag_matrix(rows, ["mood", "call"], 1).orderBy("day").collect()
    assert [(r["day"], r["label"], r["mood_lag1"], r["call_lag1"]) for r in found] == [(2, 3, 1, 10), (3, 4, 3, 30)]


@pytest.mark.parametrize(("rounding", "sizes"), [("half_even", {45: 31, 55: 38}), ("floor", {45: 31, 44: 30})])
def test_first_seventy_percent_are_train(spark, rounding, sizes):
    rows = spark.createDataFrame([(str(n), d) for n in sizes for d in range(n)], "subject_id string, day int")
    train = P.chronological_split(rows, 0.7, rounding).where("split = 'train'")
    assert {int(r["subject_id"]): (r["n"], r["last"]) for r in train.groupBy("subject_id").agg({"*": "count", "position": "max"}).toDF("subject_id", "n", "last").collect()} == {n: (k, k - 1) for n, k in sizes.items()}


def test_baselines_of_both_scopes(spark):
    rows = [("a", day, "train" if day < 2 else "test", label) for day, label in enumerate([2.0, 4.0, 6.0, 8.0])]
    rows += [("b", day, "train", label) for day, label in enumerate([9.0, 9.0])]
    found = P.baseline_forecasts(spark.createDataFrame(rows, "subject_id string, day int, split string, label double")).orderBy("scope", "subject_id", "day").collect()
    assert [(r["mean_pred"], r["prev_pred"]) for r in found if r["scope"] == "per_subject"] == [(3, 3), (3, 2), (3, 4), (3, 6), (9, 9), (9, 9)]
    assert [(r["mean_pred"], r["prev_pred"]) for r in found if r["scope"] == "pooled"] == [(6, 3), (6, 2), (6, 4), (6, 6), (6, 9), (6, 9)]
