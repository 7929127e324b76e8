"""The order search recovers known models and never learns from the days it forecasts."""

from __future__ import annotations

import numpy as np
import pytest

from moodrank.models import arima
from moodrank.plans import models


def made_up_series(n=600, seed=3):
    numbers = np.random.default_rng(seed)
    x = numbers.poisson(4, (n, 2)).astype(float)
    y = np.zeros(n)
    for t in range(n):
        y[t] = 2 + 0.6 * (y[t - 1] if t else 5) + 0.3 * x[t, 0] - 0.2 * x[t, 1] + numbers.normal(0, 0.2)
    return y, x


def test_known_coefficients_are_recovered():
    y, x = made_up_series()
    model = arima.fit(y, x)
    assert (model.d, model.with_regressors) == (0, True) and model.p >= 1
    first = arima.fit(y, x, max_p=1, max_q=0)
    assert first.coefficients == pytest.approx([2, 0.6, 0.3, -0.2], abs=0.1)
    c, own, a, b = first.coefficients
    assert arima.one_step(first, y, x)[1:] == pytest.approx(c + own * y[:-1] + a * x[1:, 0] + b * x[1:, 1])


def test_earlier_errors_enter_the_forecast():
    model = arima.Arima(1, 1, 1, 0.0, np.array([0.5, 0.2, 0.4]), False)
    y = np.array([1.0, 2.0, 4.0, 3.0])
    second = 0.5 + 0.2 * 1.0
    third = 0.5 + 0.2 * 2.0 + 0.4 * (2.0 - second)
    assert arima.one_step(model, y, np.zeros((4, 2)))[2:] == pytest.approx([2.0 + second, 4.0 + third])


def test_regressors_that_tell_nothing_are_left_out():
    y, x = made_up_series(200)
    x[:, 1] = 3.0
    assert not arima.fit(y, x).with_regressors
    x[:, 1] = 2 * x[:, 0]
    assert not arima.fit(y, x).with_regressors


def test_wandering_series_are_differenced():
    steps = np.random.default_rng(1).normal(0, 1, 300)
    assert arima.fit(np.cumsum(steps), np.zeros((300, 2))).d == 1
    assert arima.fit(steps, np.zeros((300, 2))).d == 0
    assert arima.fit(np.full(60, 7.0), np.zeros((60, 2))).coefficients == pytest.approx([7.0])


def test_stored_readings_get_one_fixed_model_each(spark, sf0001):
    found = models.auto_arima_forecast(spark, sf0001).toPandas()
    assert len(found) and np.isfinite(found["forecast"]).all()
    assert (found.groupby("subject_id")[["p", "d", "q", "with_regressors"]].nunique() == 1).all(axis=None)
