"""Streaming jobs over the stored readings and impressions files.

Each job streams the table file of ``folder`` to completion (an available-now
trigger), with its checkpoint and output in a fresh run folder, and returns
the final stored result.  Passing the same ``run_dir`` again resumes a
stopped run from its checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank import streaming as S
from moodrank.operators import network as NW
from moodrank.session import work_dir
from moodrank.sources import read_net_inputs, read_net_params
from moodrank.sources.tables import IMPRESSION_SCHEMA, READING_SCHEMA
from moodrank.streaming import refresh as R
from moodrank.streaming.store import BatchStore

#: Lags of the panel columns kept beside the panel.
PANEL_LAGS = 4


def stream_readings_ingest(spark: SparkSession, folder: str, run_dir: str | None = None, file_pattern: str = "readings.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append readings to a store, one row per reading_id however late it arrives."""
    run_dir = run_dir or work_dir(spark, "stream_readings")
    sink = os.path.join(run_dir, "readings")
    rows = S.file_stream(spark, folder, READING_SCHEMA, file_pattern, max_files_per_trigger)
    S.run(S.start_append(rows, ["reading_id"], sink, os.path.join(run_dir, "checkpoint")))
    return spark.read.parquet(sink).select(*[f.name for f in READING_SCHEMA.fields])


def stream_impressions_ingest(spark: SparkSession, folder: str, run_dir: str | None = None, file_pattern: str = "impressions.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append impressions to a store, one row per search and property, late searches kept."""
    run_dir = run_dir or work_dir(spark, "stream_impressions")
    sink = os.path.join(run_dir, "impressions")
    rows = S.file_stream(spark, folder, IMPRESSION_SCHEMA, file_pattern, max_files_per_trigger)
    rows = rows.select("srch_id", "prop_id", "date_time", "position", "click_bool", "booking_bool")
    S.run(S.start_append(rows, ["srch_id", "prop_id"], sink, os.path.join(run_dir, "checkpoint")))
    return spark.read.parquet(sink).select("srch_id", "prop_id", "date_time", "position", "click_bool", "booking_bool")


def stream_daily_mood(spark: SparkSession, folder: str, run_dir: str | None = None, file_pattern: str = "readings.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-subject daily mood count and mean; each batch replaces only the days it changes."""
    run_dir = run_dir or work_dir(spark, "stream_daily_mood")
    store = BatchStore(spark, os.path.join(run_dir, "result"), ["subject_id", "day"])
    moods = S.daily_mood(S.file_stream(spark, folder, READING_SCHEMA, file_pattern, max_files_per_trigger))

    def replace(batch: DataFrame, number: int) -> None:
        def build(part) -> None:
            changed = part.noted("changed", batch)
            part.replace(changed, {"moods": changed})

        store.change(str(number), build)

    S.run(S.start_batches(moods, replace, os.path.join(run_dir, "checkpoint"), "update"))
    return store.current("moods", moods.schema)


def stream_panel_refresh(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    deliveries: Sequence[str] = ("readings.parquet", "readings_update.parquet"),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The daily panel with its lag rows, kept current while readings stream in.

    The deliveries are read one after the other.  Readings are merged by reading_id,
    one of a later delivery replacing that of an earlier one, and only subjects whose
    readings change are computed again.  ``updated`` tells whether a later delivery
    changed the subject.
    """
    run_dir = run_dir or work_dir(spark, "stream_panel")
    store = BatchStore(spark, os.path.join(run_dir, "tables"), ["subject_id"])
    for number, table in enumerate(deliveries):
        rows = S.file_stream(spark, folder, READING_SCHEMA, table, max_files_per_trigger)
        rows = rows.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))

        def refresh(batch: DataFrame, batch_number: int, number: int = number) -> None:
            R.refresh_panel(store, batch, number, f"{number}-{batch_number}", PANEL_LAGS)

        S.run(S.start_batches(rows, refresh, os.path.join(run_dir, f"checkpoint-{number}")))
    lags = [*(f"mood_lag{j}" for j in range(1, PANEL_LAGS + 1)), "screen_lag1"]
    lagged = store.current("lags", R.lag_schema(PANEL_LAGS)).select("subject_id", "day", *lags)
    updated = R.updated_subjects(store).withColumn("updated", F.lit(True))
    panel = store.current("panel", R.PANEL_SCHEMA).join(lagged, ["subject_id", "day"], "left").join(updated, "subject_id", "left")
    return panel.select(
        "subject_id", "day", "mood", "circumplex_arousal", "circumplex_valence", "activity", "screen", "call", "sms",
        *lags, F.coalesce("updated", F.lit(False)).alias("updated"),
    )


def stream_search_ranking(spark: SparkSession, folder: str, run_dir: str | None = None, file_pattern: str = "impressions.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Properties ranked by the stored network within each search, while impressions stream in.

    A search that gains properties, however late, is ranked anew over all it holds.
    """
    run_dir = run_dir or work_dir(spark, "stream_ranking")
    store = BatchStore(spark, os.path.join(run_dir, "tables"), ["srch_id"])
    network = NW.load_network(read_net_params(spark, folder), read_net_inputs(spark, folder))
    rows = S.file_stream(spark, folder, IMPRESSION_SCHEMA, file_pattern, max_files_per_trigger)
    rows = rows.select("srch_id", "prop_id", *(c for c in dict.fromkeys(network.features) if c not in ("srch_id", "prop_id")))

    def refresh(batch: DataFrame, number: int) -> None:
        R.refresh_ranking(store, batch, network, str(number))

    S.run(S.start_batches(rows, refresh, os.path.join(run_dir, "checkpoint")))
    return store.current("ranking", R.RANKING_SCHEMA)


def stream_destination_rates(spark: SparkSession, folder: str, run_dir: str | None = None, file_pattern: str = "impressions.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running searches, rows, clicks, bookings and click rate per destination and day."""
    run_dir = run_dir or work_dir(spark, "stream_destination_rates")
    counts_out, searches_out = os.path.join(run_dir, "counts"), os.path.join(run_dir, "searches")
    rows = S.file_stream(spark, folder, IMPRESSION_SCHEMA, file_pattern, max_files_per_trigger)
    q1 = S.start_complete(S.destination_counts(rows), counts_out, os.path.join(run_dir, "checkpoint_counts"))
    q2 = S.start_complete(S.destination_searches(rows), searches_out, os.path.join(run_dir, "checkpoint_searches"))
    S.run(q1)
    S.run(q2)
    counts = S.latest_result(spark, counts_out)
    searches = S.latest_result(spark, searches_out)
    out = counts.join(searches, ["srch_destination_id", "day"], "left")
    return out.select(
        "srch_destination_id", "day", F.coalesce("searches", F.lit(0)).cast("long").alias("searches"), "rows", "clicks", "bookings",
        F.try_divide(F.col("clicks").cast("double"), F.col("rows")).alias("ctr"),
    )
