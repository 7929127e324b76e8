"""Exact statistics of groups of any size."""

from __future__ import annotations

import random
import statistics

import pytest

from moodrank.operators import features as FE


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = [(k, rng.choice([None, 0.0, -1.5, rng.uniform(-2, 2), rng.lognormvariate(4, 2)]), rng.randint(0, 5)) for k in (1, 1, 1, 2, 3, None) for _ in range(rng.randint(1, 150))]
    return out + [(4, None, None)] * 12 + [(5, 7.0, 1)] * 400 + [(6, 1.0, 1), (6, 2.0, 2)]


def test_medians_equal_sorted_middle(spark, rows):
    found = FE.exact_medians(spark.createDataFrame(rows, "k long, a double, b int"), ["k"], ["a", "b"]).collect()
    expected = {}
    for k in {r[0] for r in rows} - {4}:
        expected[k] = tuple(statistics.median([r[i] for r in rows if r[0] == k and r[i] is not None]) for i in (1, 2))
    assert {r["k"]: (r["a"], r["b"]) for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


def test_group_statistics_need_more_rows_than_the_least(spark, rows):
    found = {r["k"]: tuple(r)[1:] for r in FE.group_stats(spark.createDataFrame(rows, "k long, a double, b int"), ["k"], ["a"], min_length=2).collect()}
    assert found[6] == found[4] == (None, None, None)
    for k in (1, 5, None):
        own = [r[1] for r in rows if r[0] == k and r[1] is not None]
        assert found[k] == pytest.approx((statistics.fmean(own), statistics.pstdev(own), statistics.median(own)))


def test_fill_values(spark, rows):
    table = spark.createDataFrame(rows, "k long, a double, b int")
    own = [r[1] for r in rows if r[1] is not None]
    found = FE.fit_statistics(table, {"m": ("a", "median", False), "z": ("a", "median", True), "o": ("a", "mode", True), "t": ("b", "mode", False), "x": ("a", "max", False)})
    assert found == pytest.approx({"m": statistics.median(own), "z": statistics.median([v for v in own if v]), "o": 7.0, "t": 1.0, "x": max(own)})
    assert FE.fit_statistics(table.limit(0), {"m": ("a", "median", False), "o": ("a", "mode", False), "x": ("a", "max", False)}) == {"m": None, "o": None, "x": None}
    with pytest.raises(ValueError):
        FE.fit_statistic(table, "a", "middle")
