"""Ingest jobs: typed, deduplicated stored tables with quarantines, and exports.

Each run writes into a fresh folder under the checkpoint root, so a rerun on
the same input produces an identical table without touching earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank import functions as X
from moodrank.operators import features as FE
from moodrank.operators import panel as P
from moodrank.session import work_dir
from moodrank.sources import read_impressions, read_readings

#: Valid value ranges of the self-reported variables; everything else must be >= 0.
VALUE_RANGES = {"mood": (1.0, 10.0), "circumplex.arousal": (-2.0, 2.0), "circumplex.valence": (-2.0, 2.0)}


def reading_validity(variable: str = "variable", value: str = "value"):
    """True when the value is present and within its variable's range."""
    v, name = F.col(value), F.col(variable)
    check = v >= 0
    for var, (lo, hi) in VALUE_RANGES.items():
        check = F.when(name == var, (v >= lo) & (v <= hi)).otherwise(check)
    return v.isNotNull() & check


def clean_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id with its calendar day and a validity flag; values unchanged."""
    r = P.unique_readings(readings)
    return r.select("reading_id", "subject_id", "time", "variable", "value", F.to_date("time").alias("day"), reading_validity().alias("valid"))


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings partitioned by day, with invalid rows also in a quarantine table."""
    root = work_dir(spark, "readings_store")
    table, quarantine = os.path.join(root, "readings"), os.path.join(root, "quarantine")
    clean = clean_readings(read_readings(spark, folder))
    # Range partitioning on (day, subject) gives every task a contiguous
    # stretch of days, so each writes a few day folders instead of one file
    # per day it happens to hold; a heavy day still splits across tasks.
    ordered = clean.repartitionByRange("day", "subject_id").sortWithinPartitions("day", "subject_id", "time")
    ordered.write.partitionBy("day").parquet(table)
    stored = spark.read.parquet(table)
    stored.where(~F.col("valid")).write.parquet(quarantine)
    return stored.select("reading_id", "subject_id", "time", "variable", "value", "day", "valid")


def clean_impressions(rows: DataFrame) -> DataFrame:
    """One row per search and property with relevance and a validity flag."""
    r = FE.unique_impressions(FE.by_search(rows))
    n = F.count(F.lit(1)).over(Window.partitionBy("srch_id"))
    valid = (
        F.col("position").between(F.lit(1), n)
        & (F.col("booking_bool") <= F.col("click_bool"))
        & (F.col("price_usd") >= 0)
    )
    return r.withColumns({"relevance": X.relevance(), "valid": F.coalesce(valid, F.lit(False))})


def ingest_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Store impressions partitioned by month, with invalid rows also quarantined."""
    root = work_dir(spark, "impressions_store")
    table, quarantine = os.path.join(root, "impressions"), os.path.join(root, "quarantine")
    clean = clean_impressions(read_impressions(spark, folder)).withColumn("month", F.date_format("date_time", "yyyy-MM"))
    # As for readings: contiguous (month, search) ranges per task, few files per month.
    ordered = clean.repartitionByRange("month", "srch_id").sortWithinPartitions("month", "srch_id", "prop_id")
    ordered.write.partitionBy("month").parquet(table)
    stored = spark.read.parquet(table)
    stored.where(~F.col("valid")).write.parquet(quarantine)
    return stored.select("srch_id", "prop_id", "date_time", "srch_destination_id", "position", "price_usd", "click_bool", "booking_bool", "relevance", "valid")


def subject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One-lag mood rows of the daily mood panel with their test membership."""
    panel = P.with_day(P.mood_panel(read_readings(spark, folder), "day"))
    split = P.chronological_split(P.lag_matrix(panel, ["mood"], 1))
    return split.select(
        "subject_id", F.col("position").alias("row"), "day", "mood_lag1", "label", (F.col("split") == "test").alias("is_test")
    )


def export_subject_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write features, labels and test positions as one folder per subject, then read them back."""
    rows = subject_rows(spark, folder)
    root = work_dir(spark, "subject_files")
    lines = F.array(
        F.struct(F.lit("features").alias("part"), F.concat_ws(",", "row", "day", "mood_lag1").alias("line")),
        F.struct(F.lit("labels").alias("part"), F.concat_ws(",", "row", "label").alias("line")),
        F.when(F.col("is_test"), F.struct(F.lit("test_positions").alias("part"), F.col("row").cast("string").alias("line"))),
    )
    parts = rows.repartition("subject_id").sortWithinPartitions("subject_id", "row").select("subject_id", F.explode(F.array_compact(lines)).alias("x"))
    parts.select("subject_id", "x.part", "x.line").write.partitionBy("subject_id", "part").text(root)
    return read_subject_files(spark, root)


def read_subject_files(spark: SparkSession, root: str) -> DataFrame:
    """Read an export back: a folder per subject with its features, labels and test positions."""
    lines = spark.read.schema("line STRING, subject_id STRING, part STRING").text(root)

    def read(name: str, schema: str) -> DataFrame:
        return lines.where(F.col("part") == name).select("subject_id", F.from_csv("line", schema).alias("x")).select("subject_id", "x.*")

    feats = read("features", "row INT, day DATE, mood_lag1 DOUBLE")
    labels = read("labels", "row INT, label DOUBLE")
    tests = read("test_positions", "row INT").withColumn("is_test", F.lit(True))
    out = feats.join(labels, ["subject_id", "row"]).join(tests, ["subject_id", "row"], "left")
    return out.select("subject_id", "row", "day", "mood_lag1", "label", F.coalesce("is_test", F.lit(False)).alias("is_test"))


def merge_by_key(spark: SparkSession, stored: DataFrame, batch: DataFrame, key: str, into: str) -> DataFrame:
    """Merge a batch into a stored table by key and write the result as a new table version.

    An incoming row replaces the stored row with the same key; repeated keys
    in the batch count once.  Merging the same batch again gives the same
    table.
    """
    incoming = batch.dropDuplicates([key])
    kept = stored.join(incoming.select(key), key, "left_anti")
    merged = kept.unionByName(incoming.select(*stored.columns))
    merged.write.parquet(into)
    return spark.read.parquet(into)
