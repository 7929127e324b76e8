"""The five cleaning presets of the ranking pipeline.

A recipe is fitted once on the training rows (before any downsampling): one
aggregation computes every fill value and a few small level lists are
collected.  The fitted recipe then transforms train and test alike, and can
be stored as a one-row table and read back.

* ``mean`` flags, then mean-fills all nullable and zero-sentinel columns;
* ``standard`` mean-fills joined features and location score 2, flags and
  fills stars, review score and distance, repairs the historical price from
  the current price and totals the competitor columns;
* ``null_count`` is ``standard`` with the three flags replaced by their count;
* ``calendar_price`` is ``standard`` plus one-hot hour and weekday and
  search-relative prices;
* ``worst_case`` fills with pessimistic constants and training extremes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.operators import features as FE
from moodrank.sources.tables import COMP_COLUMNS

RECIPES = ("mean", "standard", "null_count", "calendar_price", "worst_case")
#: Columns never used as model features: keys, time, outcomes and the label.
NON_FEATURES = ["srch_id", "date_time", "click_bool", "booking_bool", "position", "gross_bookings_usd", "split", "draw", "relevance", "label"]
#: Columns the standard recipe leaves out of the features.
STANDARD_EXCLUDED = COMP_COLUMNS + [
    "visitor_hist_starrating", "visitor_hist_adr_usd", "srch_query_affinity_score",
    "visitor_location_country_id", "prop_country_id", "prop_id", "srch_destination_id",
]
#: Columns flagged and mean-filled by the standard recipe, with their missing marker.
FLAGGED = [("prop_starrating", True), ("prop_review_score", True), ("orig_destination_distance", False)]
PRICE_FEATURES = ["price_div_mean", "price_div_median", "price_z", "hist_div_mean", "hist_div_median", "hist_z"]


def _base(rows: DataFrame) -> DataFrame:
    """Null review scores become 0, then the missing flags are added."""
    r = rows.withColumn("prop_review_score", F.coalesce(F.col("prop_review_score"), F.lit(0.0)))
    return FE.missing_flags(r)


@dataclass
class FittedRecipe:
    """Fill values and levels learned from training rows."""

    option: str
    joined: list[str] = field(default_factory=list)
    values: dict[str, float | None] = field(default_factory=dict)
    levels: dict[str, list] = field(default_factory=dict)

    def transform(self, rows: DataFrame) -> DataFrame:
        r = _base(rows)
        v = self.values
        if self.option == "mean":
            fills = {c: FE.fill_nulls(c, v[c]) for c in FE.NULLABLE_COLUMNS}
            fills.update({c: FE.fill_zeros(c, v[c]) for c in FE.ZERO_SENTINEL_COLUMNS})
            return r.withColumns(fills)
        if self.option == "worst_case":
            r = r.withColumns(
                {
                    "prop_starrating": F.when(FE.is_missing("prop_starrating", True), F.lit(1.0)).otherwise(F.col("prop_starrating")),
                    "prop_review_score": F.when(FE.is_missing("prop_review_score", True), F.lit(1.0)).otherwise(F.col("prop_review_score")),
                    "prop_location_score2": FE.fill_nulls("prop_location_score2", v["prop_location_score2"]),
                    "srch_query_affinity_score": FE.fill_nulls("srch_query_affinity_score", v["srch_query_affinity_score"]),
                    "orig_destination_distance": FE.fill_nulls("orig_destination_distance", v["orig_destination_distance"]),
                    "prop_log_historical_price": FE.fill_from_column("prop_log_historical_price", "price_usd"),
                }
            )
            return FE.row_totals(r)
        fills = {c: FE.fill_nulls(c, v[c]) for c in self.joined + ["prop_location_score2"]}
        r = r.withColumn("_hist_raw", F.col("prop_log_historical_price"))
        r = r.withColumns({f"{c}_isnull": FE.is_missing(c, z).cast("int") for c, z in FLAGGED})
        for c, z in FLAGGED:
            fills[c] = F.when(FE.is_missing(c, z), F.lit(v[c]).cast("double")).otherwise(F.col(c))
        fills["prop_log_historical_price"] = FE.fill_from_column("prop_log_historical_price", "price_usd")
        r = FE.row_totals(r.withColumns(fills))
        if self.option == "null_count":
            flags = [f"{c}_isnull" for c, _ in FLAGGED]
            r = r.withColumn("num_nulls", sum((F.col(f) for f in flags), F.lit(0)).cast("int")).drop(*flags)
        if self.option == "calendar_price":
            r = r.withColumns({"hour": F.hour("date_time"), "weekday": F.weekday("date_time")})
            r = r.withColumns({**FE.one_hot("hour", self.levels["hour"], "hour"), **FE.one_hot("weekday", self.levels["weekday"], "weekday")})
            r = FE.group_relative_price(r.drop("hour", "weekday"), hist=F.col("_hist_raw"))
        return r.drop("_hist_raw")

    def features(self, rows: DataFrame) -> list[str]:
        """Feature columns of a transformed frame, in alphabetical order."""
        excluded = set(NON_FEATURES)
        if self.option in ("standard", "null_count", "calendar_price"):
            excluded |= set(STANDARD_EXCLUDED)
        if self.option == "worst_case":
            excluded |= set(STANDARD_EXCLUDED) - {"srch_query_affinity_score"}
        cols = [c for c in rows.columns if c not in excluded and not c.startswith("_missing_idxs_") and c != "pred_rel" and c != "hist_price"]
        return sorted(cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the fitted values as a one-row table."""
        payload = json.dumps({"option": self.option, "joined": self.joined, "values": self.values, "levels": self.levels})
        spark.createDataFrame([(payload,)], "recipe string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedRecipe":
        d = json.loads(spark.read.json(path).first()["recipe"])
        return FittedRecipe(d["option"], d["joined"], d["values"], {k: list(v) for k, v in d["levels"].items()})


def fit_recipe(option: str, train: DataFrame, joined: list[str] | None = None) -> FittedRecipe:
    """Fit a cleaning preset on training rows."""
    if option not in RECIPES:
        raise ValueError(f"recipe must be one of {RECIPES}")
    base = _base(train)
    joined = [] if option in ("mean", "worst_case") else list(joined or [])
    if option == "mean":
        specs = {c: (c, "mean", False) for c in FE.NULLABLE_COLUMNS}
        specs.update({c: (c, "mean", True) for c in FE.ZERO_SENTINEL_COLUMNS})
    elif option == "worst_case":
        specs = {
            "prop_location_score2": ("prop_location_score2", "min", False),
            "srch_query_affinity_score": ("srch_query_affinity_score", "min", False),
            "orig_destination_distance": ("orig_destination_distance", "max", False),
        }
    else:
        specs = {c: (c, "mean", False) for c in joined + ["prop_location_score2"]}
        specs.update({c: (c, "mean", z) for c, z in FLAGGED})
    levels = {}
    if option == "calendar_price":
        levels = {
            "hour": FE.fit_levels(base.select(F.hour("date_time").alias("hour")), "hour"),
            "weekday": FE.fit_levels(base.select(F.weekday("date_time").alias("weekday")), "weekday"),
        }
    return FittedRecipe(option, joined, FE.fit_statistics(base, specs), levels)


def apply_recipe(option: str, train: DataFrame, rows: DataFrame, joined: list[str] | None = None) -> tuple[FittedRecipe, DataFrame]:
    """Fit on ``train`` and transform ``rows``; returns the fitted recipe too."""
    fitted = fit_recipe(option, train, joined)
    return fitted, fitted.transform(rows)
