"""Tables kept current by streams equal a full rebuild, however the stream is cut or stopped."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from moodrank.operators import panel as P
from moodrank.plans import ranking, streaming
from moodrank.sources.tables import IMPRESSION_SCHEMA, NET_INPUT_SCHEMA, NET_PARAM_SCHEMA, READING_SCHEMA
from moodrank.streaming import store as stores


def made_up_readings(subjects: list[str], days: int, first_id: int, start: int = 0) -> list[tuple]:
    """Readings invented for the test: two moods a day, and one of every other panel variable."""
    rng, rows = random.Random(first_id), []
    for subject in subjects:
        for day in range(start, start + days):
            time = dt.datetime(2025, 3, 1) + dt.timedelta(days=day)
            for variable, hour in [("mood", 9), ("mood", 18), *((v, 12) for v in P.PANEL_VARIABLES[1:])]:
                value = None if rng.random() < 0.05 else float(rng.randint(1, 9))
                rows.append((first_id + len(rows), subject, time + dt.timedelta(hours=hour), variable, value))
    return rows


def write_parts(spark, path, rows, schema, parts):
    """One file a part, in the order in which a stream is to read them."""
    size = -(-len(rows) // parts)
    for k in range(parts):
        spark.createDataFrame(rows[k * size : (k + 1) * size], schema).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def deliveries():
    first = made_up_readings(["steady", "late", "loses", "gains"], 9, 0)
    by_subject = {s: [r for r in first if r[1] == s] for s in ("steady", "late", "loses", "gains")}
    moved = by_subject["loses"][3]
    second = made_up_readings(["new"], 7, 10_000) + made_up_readings(["late"], 2, 20_000, start=-2)
    second += [(moved[0], "gains", *moved[2:4], 3.0), *by_subject["steady"][:40]]  # a reading of another person, and copies
    return first + first[:50], second + second[:20]


def full_rebuild(spark, first, second):
    merged = list(({r[0]: r for r in first} | {r[0]: r for r in second}).values())
    panel = P.with_day(P.build_panel(spark.createDataFrame(merged, READING_SCHEMA), "day"))
    lags = {(r["subject_id"], r["day"]): r for r in P.lag_matrix(panel, P.PANEL_COLUMNS, 4).collect()}
    rows = []
    for r in panel.collect():
        lag = lags.get((r["subject_id"], r["day"]))
        own = [r[c] for c in ("mood", "circumplex_arousal", "circumplex_valence", "activity", "screen", "call", "sms")]
        rows.append((r["subject_id"], r["day"], *own, *(lag and lag[c] for c in ("mood_lag1", "mood_lag2", "mood_lag3", "mood_lag4", "screen_lag1")), r["subject_id"] != "steady"))
    return sorted(rows)


def test_panel_follows_its_stream(spark, tmp_path, monkeypatch, deliveries):
    expected = full_rebuild(spark, *deliveries)
    for name, rows in zip(("a.parquet", "b.parquet"), deliveries):
        write_parts(spark, str(tmp_path / name), rows, READING_SCHEMA, 1)
    tables, run = ("a.parquet", "b.parquet"), str(tmp_path / "run")
    found = streaming.stream_panel_refresh(spark, str(tmp_path), run, tables)
    assert sorted(map(tuple, found.collect())) == expected
    again = streaming.stream_panel_refresh(spark, str(tmp_path), run, tables)
    assert sorted(map(tuple, again.collect())) == expected
    store = stores.BatchStore(spark, os.path.join(run, "tables"), ["subject_id"])
    second = store.rows("groups", again.select("subject_id").schema).where("part = 1")
    assert {r["subject_id"] for r in second.collect()} == {"new", "late", "loses", "gains"}


def test_panel_survives_cuts_stops_and_a_full_rewrite(spark, tmp_path, monkeypatch, deliveries):
    for name, rows in zip(("a.parquet", "b.parquet"), deliveries):
        write_parts(spark, str(tmp_path / name), random.Random(3).sample(rows, len(rows)), READING_SCHEMA, 2)
    monkeypatch.setattr(stores, "MOST_PARTS", 2)
    whole, calls = stores.Batch.replace, []

    def stopped(self, *given):
        whole(self, *given)
        calls.append(self.part)
        if len(calls) == 2:  # the tables are written, but not yet committed
            raise OSError("made-up failure")

    monkeypatch.setattr(stores.Batch, "replace", stopped)
    given = spark, str(tmp_path), str(tmp_path / "run"), ("a.parquet", "b.parquet"), 1
    with pytest.raises(StreamingQueryException):
        streaming.stream_panel_refresh(*given)
    found = streaming.stream_panel_refresh(*given)
    assert calls == [0, 1, 1, 2, 3]
    assert sorted(map(tuple, found.collect())) == full_rebuild(spark, *deliveries)


def test_search_ranking_follows_its_stream(spark, tmp_path):
    rng, names = random.Random(4), IMPRESSION_SCHEMA.fieldNames()
    rows = []
    for search in range(30):
        for item in rng.sample(range(100), 6):
            values = {"srch_id": search, "prop_id": item, "price_usd": rng.choice([None, 10.0, 20.0, 30.0])}
            rows.append(tuple(values.get(n) for n in names))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)  # searches arrive in pieces
    write_parts(spark, str(tmp_path / "impressions.parquet"), rows, IMPRESSION_SCHEMA, 3)
    spark.createDataFrame([(0, "price_usd", 20.0, 5.0)], NET_INPUT_SCHEMA).write.parquet(str(tmp_path / "net_inputs.parquet"))
    params = [("W0", 0, [1, 1], [-1.0]), ("b0", 0, [1], [0.5]), ("y_mean", None, [1], [0.0]), ("y_std", None, [1], [1.0])]
    spark.createDataFrame(params, NET_PARAM_SCHEMA).write.parquet(str(tmp_path / "net_params.parquet"))
    found = streaming.stream_search_ranking(spark, str(tmp_path), str(tmp_path / "run"), max_files_per_trigger=1)
    scores = {(r["srch_id"], r["prop_id"]): r["score"] for r in ranking.score_network(spark, str(tmp_path)).collect()}
    expected = []
    for search in range(30):
        order = sorted((-s, p) for (q, p), s in scores.items() if q == search)
        expected += [(search, p, -s, n + 1) for n, (s, p) in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_feature_tables_follow_their_batches(spark, tmp_path):
    rng, names = random.Random(6), IMPRESSION_SCHEMA.fieldNames()

    def made_up_searches(first, count):
        out = []
        for search in range(first, first + count):
            for place, item in enumerate(rng.sample(range(40 + first // 100), 12)):
                values = {
                    "srch_id": search, "prop_id": item, "srch_destination_id": search % 3, "position": place + 1, "click_bool": int(rng.random() < 0.2), "booking_bool": 0,
                    "price_usd": rng.choice([0.0, 99.0, rng.uniform(10, 500)]), "prop_starrating": float(item % 5), "prop_location_score2": rng.choice([None, rng.random()]),
                }
                out.append(tuple(values.get(n) for n in names))
        return out

    old, new = made_up_searches(0, 60), made_up_searches(900, 4)
    for name, rows in (("old", old + old[:30]), ("new", new + new[:5] + old[40:60]), ("impressions", old + new)):
        spark.createDataFrame(rows, IMPRESSION_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = ranking.feature_table_refresh(spark, str(tmp_path), ("old", "new"), str(tmp_path / "run")).collect()
    whole = {tuple(r)[:5]: r["value"] for r in ranking.build_feature_tables(spark, str(tmp_path)).collect()}
    assert {tuple(r)[:5]: r["value"] for r in found} == {k: pytest.approx(v) for k, v in whole.items()}
    place = {t: [names.index(k) for k in t.split("_and_")] for t in {r["table"] for r in found}}
    gained = {(t, *(r[i] for i in at)) for t, at in place.items() for r in new}
    assert all(r["touched"] == (tuple(x for x in tuple(r)[:3] if x is not None) in gained) for r in found)
    os.rename(tmp_path / "new.parquet", tmp_path / "again.parquet")
    again = ranking.feature_table_refresh(spark, str(tmp_path), ("again",), str(tmp_path / "run")).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in found}
