"""Partial autocorrelation of series with days that have no value."""

from __future__ import annotations

import datetime as dt

import numpy as np

from moodrank.plans import models
from moodrank.sources.tables import READING_SCHEMA


def test_partial_autocorrelation_of_a_span_that_begins_in_a_gap(spark, tmp_path):
    # Invented moods: one early day, then nothing until long after the span has to begin.
    days = [0, *range(115, 130)]
    rows = [(i, "s", dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=d), "mood", float(5 + d * d % 4)) for i, d in enumerate(days)]
    spark.createDataFrame(rows, READING_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    found = {r["lag"]: r for r in models.pacf(spark, str(tmp_path)).collect()}
    y = np.array([r[4] for r in rows[1:]])
    design = np.column_stack([np.ones(14), y[:-1]])
    assert np.isclose(found[1]["pacf"], np.linalg.lstsq(design, y[1:], rcond=None)[0][1])
    assert np.isclose(found[1]["band"], 1.96 / np.sqrt(15))
