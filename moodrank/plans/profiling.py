"""Profiling jobs over readings, the daily panel and impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.operators import panel as P
from moodrank.operators import profile as R
from moodrank.operators.features import by_search, unique_impressions
from moodrank.sources import IMPRESSION_SCHEMA, read_impressions, read_readings, read_table, table_path

#: Fixed histogram ranges of variables with a known scale.
FIXED_RANGES = {"mood": (0.0, 10.0)}


def moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, skewness and excess kurtosis of every variable's values."""
    return R.moments(P.unique_readings(read_readings(spark, folder)), "variable")


def reading_histogram(spark: SparkSession, folder: str, variable: str = "mood", lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts of one variable's values in 10 equal-width bins."""
    if lo is None and hi is None and variable in FIXED_RANGES:
        lo, hi = FIXED_RANGES[variable]
    values = P.unique_readings(read_readings(spark, folder).where(F.col("variable") == variable))
    return R.histogram(spark, values, lo, hi)


def circumplex_joint_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """5 by 5 counts of arousal against valence levels, paired by subject and time.

    Several readings of one variable at one instant are averaged; a null side
    counts as level 0; all 25 cells are present.
    """
    r = P.unique_readings(read_readings(spark, folder))

    def side(variable: str, name: str) -> DataFrame:
        return r.where(F.col("variable") == variable).groupBy("subject_id", "time").agg(F.avg("value").alias(name))

    pairs = side("circumplex.arousal", "a").join(side("circumplex.valence", "v"), ["subject_id", "time"])

    def level(c: str):
        return F.greatest(F.lit(-2), F.least(F.lit(2), F.round(F.coalesce(F.col(c), F.lit(0.0))).cast("int")))

    counts = pairs.groupBy(level("a").alias("arousal"), level("v").alias("valence")).agg(F.count(F.lit(1)).alias("count"))
    grid = F.explode(F.array(*[F.lit(v) for v in range(-2, 3)])).alias("valence")
    cells = spark.range(-2, 3).select(F.col("id").cast("int").alias("arousal"), grid)
    return cells.join(F.broadcast(counts), ["arousal", "valence"], "left").select(
        "arousal", "valence", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of daily panel variables, pairwise complete."""
    panel = P.build_panel(read_readings(spark, folder), "day")
    return R.correlation_table(panel, P.PANEL_COLUMNS)


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of null and of zero values for every impression column."""
    return R.missing_profile(by_search(read_impressions(spark, folder)).distinct())


def missing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation between the null indicators of impression columns with nulls."""
    return R.missing_correlation(by_search(read_impressions(spark, folder)).distinct())


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far a new delivery of searches departs from the stored ones, column by column.

    Rows of the delivery that are already stored do not count as new.
    """
    stored = unique_impressions(by_search(read_impressions(spark, folder)))
    update = unique_impressions(read_table(spark, table_path(folder, "impressions_update"), IMPRESSION_SCHEMA))
    new = update.join(stored, ["srch_id", "prop_id"], "left_anti")
    return R.distribution_shift(stored, new, [c for c in IMPRESSION_SCHEMA.names if c not in ("srch_id", "date_time")])
