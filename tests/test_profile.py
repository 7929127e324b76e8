"""Profiles of missing values, of deliveries and of places on the page against direct computation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodrank.operators import profile as PR
from moodrank.plans import profiling


def test_missing_correlation_equals_direct_pearson(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        a = None if rng.random() < 0.3 else float(i)
        b = None if (a is None and rng.random() < 0.8) or rng.random() < 0.1 else 1.0
        c = None  # always null: its indicator is constant
        d = None if i == 7 else 2.0  # a single null
        rows.append((i, a, b, c, d))
    rows += [rows[3], rows[3]]  # repeated rows count like any other
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    got = PR.missing_correlation(df).toPandas()
    cols = PR.null_columns(df)
    assert cols == ["a", "b", "c", "d"]
    ind = df.select(*[F.col(c).isNull().cast("double").alias(c) for c in cols])
    want = PR.correlation_table(ind, cols).select("a", "b", "r").toPandas()
    m = got.merge(want, on=["a", "b"], suffixes=("_got", "_want"))
    assert len(m) == len(got) == len(want) == 16
    same = (m["r_got"].isna() & m["r_want"].isna()) | np.isclose(m["r_got"], m["r_want"], atol=1e-12)
    assert same.all()
    assert m[(m["a"] == "c") | (m["b"] == "c")]["r_got"].isna().all()


def test_missing_correlation_without_nulls_is_empty(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id long, x double")
    assert PR.missing_correlation(df).count() == 0


def test_shift_between_deliveries(spark):
    rng = random.Random(4)
    stored = [(v, rng.choice([None, rng.gauss(0, 50), 0.0]), None) for v in (1.0, 1.0, 2.0, 4.0)] + [(None, rng.gauss(0, 50), None) for _ in range(40)]
    new = [(v, rng.gauss(20, 50), None) for v in (2.0, 2.0, 4.0, 8.0)] + [(None, stored[9][1], None)]
    schema = "a double, b double, c double"
    found = {r["column"]: tuple(r)[1:] for r in PR.distribution_shift(spark.createDataFrame(stored, schema), spark.createDataFrame(new, schema), ["a", "b", "c"]).collect()}
    assert found["a"] == pytest.approx((40 / 44, 1 / 5, 0.25, 0.5))
    assert found["c"] == (1.0, 1.0, None, None)
    old, fresh = ([r[1] for r in rows if r[1] is not None] for rows in (stored, new))
    gap = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in fresh) / len(fresh)) for v in old + fresh)
    assert found["b"][2:] == pytest.approx((sum(v not in old for v in fresh) / len(fresh), gap))
    nothing = PR.distribution_shift(spark.createDataFrame([], schema), spark.createDataFrame([], schema), ["a"]).collect()
    assert [tuple(r) for r in nothing] == [("a", None, None, None, None)]


def test_drift_of_the_stored_delivery(spark, sf0001):
    found = profiling.delivery_drift(spark, sf0001).toPandas().set_index("column")
    assert len(found) == 52 and found.stack().between(0, 1).all()
    assert found.loc["site_id", "shift"] < 0.5
