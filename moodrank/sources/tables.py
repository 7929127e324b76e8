"""Schemas and readers of the readings, impressions, forecast and network tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("subject_id", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

#: Competitor column names: rate, availability and price difference of the
#: eight competitors, in the order they are stored.
COMP_COLUMNS = [f"comp{i}_{kind}" for i in range(1, 9) for kind in ("rate", "inv", "rate_percent_diff")]

_IMPRESSION_FIELDS = (
    [
        ("srch_id", T.LongType()),
        ("date_time", T.TimestampNTZType()),
        ("site_id", T.IntegerType()),
        ("visitor_location_country_id", T.LongType()),
        ("visitor_hist_starrating", T.DoubleType()),
        ("visitor_hist_adr_usd", T.DoubleType()),
        ("prop_country_id", T.LongType()),
        ("prop_id", T.LongType()),
        ("prop_starrating", T.DoubleType()),
        ("prop_review_score", T.DoubleType()),
        ("prop_brand_bool", T.IntegerType()),
        ("prop_location_score1", T.DoubleType()),
        ("prop_location_score2", T.DoubleType()),
        ("prop_log_historical_price", T.DoubleType()),
        ("position", T.IntegerType()),
        ("price_usd", T.DoubleType()),
        ("promotion_flag", T.IntegerType()),
        ("srch_destination_id", T.LongType()),
        ("srch_length_of_stay", T.IntegerType()),
        ("srch_booking_window", T.IntegerType()),
        ("srch_adults_count", T.IntegerType()),
        ("srch_children_count", T.IntegerType()),
        ("srch_room_count", T.IntegerType()),
        ("srch_saturday_night_bool", T.IntegerType()),
        ("srch_query_affinity_score", T.DoubleType()),
        ("orig_destination_distance", T.DoubleType()),
        ("random_bool", T.IntegerType()),
    ]
    + [(c, T.DoubleType()) for c in COMP_COLUMNS]
    + [
        ("click_bool", T.IntegerType()),
        ("booking_bool", T.IntegerType()),
        ("gross_bookings_usd", T.DoubleType()),
    ]
)

IMPRESSION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _IMPRESSION_FIELDS])

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
    ]
)

NET_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("x_mean", T.DoubleType()),
        T.StructField("x_std", T.DoubleType()),
    ]
)

NET_PARAM_SCHEMA = T.StructType(
    [
        T.StructField("param", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of the stored table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def _nan_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast("double")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with an explicit schema; CSV files need a header row."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.option("header", "true").option("nullValue", "").csv(path)
    else:
        df = reader.format(fmt).load(path)
    return _nan_to_null(df, schema)


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings log, copies included."""
    return read_table(spark, table_path(folder, "readings"), READING_SCHEMA)


def read_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw impressions table, copies included."""
    return read_table(spark, table_path(folder, "impressions"), IMPRESSION_SCHEMA)


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts delivered by an outside tool."""
    return read_table(spark, table_path(folder, "forecast_files"), FORECAST_SCHEMA)


def read_net_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Input layout and scaling of the stored ranking network."""
    return read_table(spark, table_path(folder, "net_inputs"), NET_INPUT_SCHEMA)


def read_net_params(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the stored ranking network."""
    return read_table(spark, table_path(folder, "net_params"), NET_PARAM_SCHEMA)
