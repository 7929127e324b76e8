"""Stored ingest tables read back as exactly the cleaned input, one folder per day or month."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from moodrank.plans import ingest as I
from moodrank.sources import read_impressions, read_readings


def _same_rows(got, want, keys):
    a = got.toPandas().sort_values(keys).reset_index(drop=True)
    b = want.select(*got.columns).toPandas().sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_ingested_readings_round_trip(spark, sf0001):
    got = I.ingest_readings(spark, sf0001)
    assert got.count() == read_readings(spark, sf0001).select("reading_id").distinct().count()
    _same_rows(got, I.clean_readings(read_readings(spark, sf0001)), ["reading_id"])
    assert got.where(F.col("day") != F.to_date("time")).count() == 0


def test_ingested_impressions_round_trip(spark, sf0001):
    got = I.ingest_impressions(spark, sf0001)
    assert got.groupBy("srch_id", "prop_id").count().where("count > 1").count() == 0
    _same_rows(got, I.clean_impressions(read_impressions(spark, sf0001)), ["srch_id", "prop_id"])


def test_cleaned_impressions_are_moved_once(spark, sf0001):
    plan = I.clean_impressions(read_impressions(spark, sf0001))._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert plan.count("Exchange hashpartitioning") == 1
