"""Forecasting jobs against their reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from moodrank.plans import forecasting as FP
from moodrank.plans import forecasting_sql as FS
from moodrank.plans import profiling as PP
from tests.conftest import assert_matches_sql

CASES = [
    (FP.baseline_forecast_run, FS.BASELINE_FORECAST_RUN_SQL, ["subject_id", "model"]),
    (FP.external_forecast_scoring, FS.EXTERNAL_FORECAST_SCORING_SQL, ["subject_id", "model"]),
    (FP.interpolate_gaps, FS.INTERPOLATE_GAPS_SQL, ["subject_id", "day"]),
    (FP.resample_readings, FS.RESAMPLE_READINGS_SQL, ["subject_id", "variable", "bucket"]),
    (FP.core_span, FS.CORE_SPAN_SQL, ["subject_id"]),
    (PP.moments, FS.MOMENTS_SQL, ["variable"]),
    (PP.reading_histogram, FS.READING_HISTOGRAM_SQL, ["bin"]),
    (PP.circumplex_joint_frequency, FS.CIRCUMPLEX_JOINT_FREQUENCY_SQL, ["arousal", "valence"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql, key):
    assert_matches_sql(job(spark, sf001), duck, sql, key)
