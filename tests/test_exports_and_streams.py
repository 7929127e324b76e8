"""Exports, streams and short histories on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from moodrank import streaming as S
from moodrank.plans import ingest, models, ranking, streaming
from moodrank.sources import read_readings
from moodrank.sources.tables import READING_SCHEMA


def made_up_readings(days: dict[str, int]) -> list[tuple]:
    """Mood readings invented for the test: two a day and subject, every seventh sent twice."""
    rows = []
    for subject, count in days.items():
        for day in range(count):
            for hour in (9, 18):
                time = dt.datetime(2025, 3, 1, hour) + dt.timedelta(days=day)
                rows.append((len(rows), subject, time, "mood", float(5 + (day * 3 + hour) % 4)))
    return rows + [r for r in rows if r[0] % 7 == 0]


def stored(spark, folder, rows, parts=1):
    spark.createDataFrame(rows, READING_SCHEMA).repartition(parts).write.parquet(os.path.join(folder, "readings.parquet"))


def test_decimals_are_shortest_and_read_back(spark):
    rng = random.Random(5)
    values = [0.0002, 5.0, 0.1, 1234567.25, 2.0e-3, 1 / 3, 100.0, 1e7, 12345678.9] + [rng.uniform(0, 2000) for _ in range(500)] + [struct.unpack("d", struct.pack("d", 0.3))[0] / 7]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", ranking.shortest_decimal(F.col("v")).alias("text")).collect()
    assert all(float(r["text"]) == r["v"] and "E" not in r["text"] for r in rows)
    assert [r["text"] for r in rows[:6]] == ["0.0002", "5.0", "0.1", "1234567.25", "0.002", repr(1 / 3)]
    assert all(len(r["text"]) <= len(repr(r["v"])) for r in rows if r["v"] < 1e7)


def test_decimals_of_either_sign_and_any_size(spark):
    texts = {-12.5: "-12.5", 0.0: "0.0", -0.05: "-0.05", 313.54: "313.54", 9999999999.9999: "9999999999.9999", 1e10: "10000000000.0", 0.00001: "0.00001", 1e300: "1.0E300", float("nan"): "NaN"}
    rows = spark.createDataFrame([(v, t) for v, t in texts.items()], "v double, want string")
    found = rows.select("want", ranking.shortest_decimal(F.col("v")).alias("text"))
    assert [r["text"] for r in found.collect()] == list(texts.values())


def test_export_has_one_folder_per_subject(spark, tmp_path, monkeypatch):
    stored(spark, str(tmp_path), made_up_readings({"sub-1": 20, "sub-2": 9}))
    root = str(tmp_path / "export")
    monkeypatch.setattr(ingest, "work_dir", lambda *_: root)
    back = ingest.export_subject_files(spark, str(tmp_path))
    assert sorted(f for f in os.listdir(root) if "=" in f) == ["subject_id=sub-1", "subject_id=sub-2"]
    assert sorted(f for f in os.listdir(f"{root}/subject_id=sub-1") if "=" in f) == ["part=features", "part=labels", "part=test_positions"]
    columns = ["subject_id", "row", "day", "mood_lag1", "label", "is_test"]
    want = ingest.subject_rows(spark, str(tmp_path)).select(columns).collect()
    assert sorted(map(tuple, back.select(columns).collect())) == sorted(map(tuple, want))


@pytest.mark.parametrize("parts", [1, 4])
def test_streams_read_a_table_in_one_or_many_files(spark, tmp_path, parts):
    rows = made_up_readings({"sub-1": 6, "sub-2": 3})
    stored(spark, str(tmp_path), rows, parts)
    ingested = streaming.stream_readings_ingest(spark, str(tmp_path), run_dir=str(tmp_path / "a"), max_files_per_trigger=1)
    assert sorted(r["reading_id"] for r in ingested.collect()) == sorted({r[0] for r in rows})
    moods = streaming.stream_daily_mood(spark, str(tmp_path), run_dir=str(tmp_path / "b"), max_files_per_trigger=1)
    assert moods.count() == 9 and moods.where("n <> 2").count() == 0
    again = streaming.stream_daily_mood(spark, str(tmp_path), run_dir=str(tmp_path / "b"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, moods.collect()))


def test_attempts_cut_short_are_passed_over(spark, tmp_path):
    for batch, attempt, n in ((0, "a", 1), (1, "a", 2), (1, "b", 3)):
        spark.range(n).write.parquet(str(tmp_path / f"batch={batch}" / f"attempt={attempt}"))
    os.rename(tmp_path / "batch=1" / "attempt=a" / "_SUCCESS", tmp_path / "unfinished")
    assert S.latest_result(spark, str(tmp_path)).count() == 3


def test_short_histories_are_forecast_by_their_mean(spark, tmp_path):
    rows = made_up_readings({"sub-1": 6})
    rows += [(1000 + i, "sub-1", r[2], v, 1.0) for i, r in enumerate(rows[:12]) for v in ("call",)]
    stored(spark, str(tmp_path), rows)
    found = models.auto_arima_forecast(spark, str(tmp_path)).orderBy("day").collect()
    assert found and all((r["p"], r["d"], r["q"]) == (0, 0, 0) for r in found)
    daily = [r["m"] for r in read_readings(spark, str(tmp_path)).distinct().where("variable = 'mood'").groupBy(F.to_date("time").alias("d")).agg(F.avg("value").alias("m")).orderBy("d").collect()][1:]
    first = len(daily) - len(found)
    assert [r["forecast"] for r in found] == pytest.approx([sum(daily[:t]) / t for t in range(first, len(daily))])
