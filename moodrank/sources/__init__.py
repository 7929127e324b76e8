"""Typed readers for the stored tables.

Every reader takes an explicit schema, so a file with drifted types fails at
read time instead of producing silently re-typed columns, and turns NaN into
NULL in double columns (Spark's ``avg`` would otherwise propagate NaN).
"""

from moodrank.sources.tables import (
    FORECAST_SCHEMA,
    IMPRESSION_SCHEMA,
    NET_INPUT_SCHEMA,
    NET_PARAM_SCHEMA,
    READING_SCHEMA,
    read_forecasts,
    read_impressions,
    read_net_inputs,
    read_net_params,
    read_readings,
    read_table,
    table_path,
)

__all__ = [
    "FORECAST_SCHEMA",
    "IMPRESSION_SCHEMA",
    "NET_INPUT_SCHEMA",
    "NET_PARAM_SCHEMA",
    "READING_SCHEMA",
    "read_forecasts",
    "read_impressions",
    "read_net_inputs",
    "read_net_params",
    "read_readings",
    "read_table",
    "table_path",
]
