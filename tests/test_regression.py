"""Least squares over running and grouped sums equals least squares on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest

from moodrank.operators import regression as RG
from moodrank.operators import panel
from moodrank.plans import forecasting, models

FEATURES = ["a", "b", "c"]


def made_up_rows():
    numbers, rows = np.random.default_rng(2), []
    for subject in range(4):
        for day in range(25):
            a, b, c = numbers.normal(6, 1), float(numbers.poisson(3)), float(numbers.poisson(40))
            b = 0.0 if subject == 1 and day < 12 else b  # constant at first
            c = 3 * a - 2 if subject == 2 and day < 15 else c  # follows from a at first
            a = 5.0 if subject == 3 else a  # never varies
            rows.append((subject, day, a, b, c, 1 + 0.5 * a - 0.2 * b + numbers.normal(0, 0.3)))
    return rows


def by_lstsq(rows, t, size):
    earlier = np.array([(1.0, *r[2 : 2 + size]) for r in rows[:t]]).reshape(t, size + 1)
    if t == 0 or np.linalg.matrix_rank(earlier) <= size:
        return None
    return float(np.linalg.lstsq(earlier, np.array([r[5] for r in rows[:t]]), rcond=None)[0] @ (1.0, *rows[t][2 : 2 + size]))


@pytest.mark.parametrize("size", [1, 3])
def test_expanding_forecast_equals_least_squares(spark, size):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "subject_id long, day int, a double, b double, c double, label double")
    found = {(r["subject_id"], r["day"]): r["f"] for r in RG.expanding_forecast(table, FEATURES[:size], "f").collect()}
    for subject in range(4):
        own = [r for r in rows if r[0] == subject]
        expected = [by_lstsq(own, t, size) for t in range(25)]
        assert [found[subject, t] for t in range(25)] == [x if x is None else pytest.approx(x, rel=1e-7) for x in expected]
        assert (expected[24] is None) == (subject == 3)
    scaled = RG.expanding_forecast(table.withColumn("b", table["b"] * 1000), FEATURES[:size], "f")
    assert {(r["subject_id"], r["day"]): r["f"] for r in scaled.collect()} == {k: v if v is None else pytest.approx(v, rel=1e-7) for k, v in found.items()}


def test_backtest_of_stored_readings(spark, sf0001):
    rows = forecasting._daily_split(spark, sf0001).collect()
    found = {(r["subject_id"], r["day"]): r for r in forecasting.ar_regressor_backtest(spark, sf0001).collect()}
    assert len(found) == sum(r["split"] == "test" for r in rows) > 0
    for subject in {r["subject_id"] for r in rows}:
        own = sorted((r["subject_id"], r["day"], r["mood_lag1"], r["call_lag1"], r["sms_lag1"], r["label"]) for r in rows if r["subject_id"] == subject)
        for t in range(len(own)):
            if r := found.get(own[t][:2]):
                full = by_lstsq(own, t, 3)
                assert r["with_regressors"] == (full is not None)
                assert r["forecast"] == pytest.approx(by_lstsq(own, t, 1) if full is None else full, rel=1e-6)


def test_effects_within_groups_equal_least_squares_on_deviations(spark):
    numbers = np.random.default_rng(5)
    rows = []
    for person in range(6):
        for _ in range(int(numbers.integers(2, 30))):
            a, b = numbers.normal(person, 1), float(numbers.poisson(30))
            rows.append((person, a, b, 0.1 * person, 3 * person + 0.7 * a - 0.02 * b + numbers.normal(0, 0.5)))
    schema = "subject_id long, a double, b double, c double, label double"
    table = spark.createDataFrame(rows + [(1, None, 1.0, 1.0, 9.0)], schema)
    found = {r["feature"]: r for r in RG.within_group_effects(table, FEATURES).collect()}

    data = np.array(rows)
    for person in range(6):
        data[data[:, 0] == person, 1:] -= data[data[:, 0] == person, 1:].mean(axis=0)
    x, y = data[:, 1:3], data[:, 4]
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    pulls = [x[data[:, 0] == p].T @ (y - x @ coefficients)[data[:, 0] == p] for p in range(6)]
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ sum(np.outer(g, g) for g in pulls) @ inverse))
    for i, c in enumerate("ab"):
        assert (found[c]["effect"], found[c]["std_error"]) == pytest.approx((coefficients[i] * x[:, i].std(), errors[i] * x[:, i].std()))
    assert tuple(found["c"]) == ("c", None, None, 6, len(rows))  # never varies within a person

    scaled = RG.within_group_effects(table.withColumn("b", table["b"] * 1000), FEATURES).collect()
    assert [r["effect"] for r in scaled] == [None if r["effect"] is None else pytest.approx(r["effect"]) for r in found.values()]
    doubled = RG.within_group_effects(table.withColumn("c", table["a"] * 2), FEATURES).collect()
    assert all(r["effect"] is None and r["std_error"] is None for r in doubled)
    alone = RG.within_group_effects(table.where("subject_id = 2"), ["a"]).first()
    assert alone["effect"] is not None and alone["std_error"] is None
    assert [tuple(r) for r in RG.within_group_effects(table.limit(0), ["a"]).collect()] == [("a", None, None, 0, 0)]


def test_mood_drivers_cover_every_panel_column(spark, sf001):
    found = {r["predictor"]: r for r in models.mood_drivers(spark, sf001).collect()}
    assert set(found) == set(panel.PANEL_COLUMNS) and found["mood"]["effect"] > 0
