"""Panel-forecasting jobs over the stored readings and forecast tables.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected except small fitted statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank import functions as X
from moodrank.operators import panel as P
from moodrank.operators import metrics as M
from moodrank.operators import regression as RG
from moodrank.sources import read_forecasts, read_readings

#: Calendar span of the readings log, the default range of aligned series.
SPAN_START = dt.date(2025, 2, 24)
SPAN_END = dt.date(2025, 6, 22)


def _daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    return P.with_day(P.build_panel(read_readings(spark, folder), "day"))


def _daily_split(spark: SparkSession, folder: str, n_lags: int = 1) -> DataFrame:
    """Lag matrix of the full daily panel with the chronological split."""
    lagged = P.lag_matrix(_daily_panel(spark, folder), P.PANEL_COLUMNS, n_lags)
    return P.chronological_split(lagged)


def _mood_split(spark: SparkSession, folder: str) -> DataFrame:
    """One-lag mood rows of the mood-only daily panel, with the split."""
    panel = P.with_day(P.mood_panel(read_readings(spark, folder), "day"))
    return P.chronological_split(P.lag_matrix(panel, ["mood"], 1))


def resample_readings(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Per subject, variable and bucket: mean of self-reports, sum of sensing."""
    return P.resample(read_readings(spark, folder), period)


def core_span(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Each subject's usable stretch of mood buckets between long gaps."""
    buckets = P.bucket_table(read_readings(spark, folder), period, [P.ANCHOR])
    return P.anchor_spans(buckets, period)


def time_grid(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Every bucket of each subject's core span."""
    buckets = P.bucket_table(read_readings(spark, folder), period, [P.ANCHOR])
    return P.time_grid(P.anchor_spans(buckets, period), period)


def build_panel(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Wide gap-filled panel of all variables per subject and bucket."""
    panel = P.build_panel(read_readings(spark, folder), period)
    return panel.select("subject_id", "bucket", *P.PANEL_COLUMNS)


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mood from each subject's first to last mood day, gaps interpolated."""
    daily = P.bucket_table(read_readings(spark, folder), "day", [P.ANCHOR])
    observed = daily.where(F.col("mood").isNotNull())
    ends = observed.groupBy("subject_id").agg(F.min("bucket").alias("start_bucket"), F.max("bucket").alias("end_bucket"))
    grid = P.time_grid(ends, "day")
    rows = grid.join(observed, ["subject_id", "bucket"], "left").withColumn("observed", F.col("mood"))
    filled = P.interpolate(rows.withColumn("filled", F.col("mood")), ["subject_id"], "slot", ["filled"])
    return filled.select("subject_id", F.to_date("bucket").alias("day"), "observed", "filled")


def daily_series(spark: SparkSession, folder: str, variable: str = "mood") -> DataFrame:
    """Gap-free daily series of one variable, cropped on its own gaps."""
    return P.daily_series(read_readings(spark, folder), variable)


def pivot_day_slots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subject and day with every variable in each daytime slot."""
    return P.pivot_day_slots(P.build_panel(read_readings(spark, folder), "3h"))


def lag_matrix(spark: SparkSession, folder: str, n_lags: int = 4) -> DataFrame:
    """Lags 1..N of every daily panel column, labelled with the day's mood."""
    return P.lag_matrix(_daily_panel(spark, folder), P.PANEL_COLUMNS, n_lags)


def mixed_grain_lags(spark: SparkSession, folder: str, n_lags: int = 3) -> DataFrame:
    """Lag 1 at daytime-slot detail and lags 2..N at daily detail, joined on the day."""
    readings = read_readings(spark, folder)
    slots = P.pivot_day_slots(P.build_panel(readings, "3h")).drop("target")
    daily = P.with_day(P.build_panel(readings, "day")).drop("bucket", "slot")
    slot_cols = [c for c in slots.columns if c not in ("subject_id", "day")]
    joined = slots.join(daily, ["subject_id", "day"], "inner").na.drop("any")
    w = Window.partitionBy("subject_id").orderBy("day")
    lag1 = [F.lag(c, 1).over(w).alias(f"{c}_lag1") for c in slot_cols]
    daily_lags = [F.lag(c, j).over(w).alias(f"{c}_lag{j}") for j in range(2, n_lags + 1) for c in P.PANEL_COLUMNS]
    out = joined.select(
        "subject_id", "day", F.col("mood").alias("label"), (F.row_number().over(w) - 1).alias("_row"), *lag1, *daily_lags
    )
    return out.where(F.col("_row") >= n_lags).drop("_row")


def chronological_split(spark: SparkSession, folder: str, rounding: str = "half_even") -> DataFrame:
    """Each subject's first 70% of one-lag rows train, the rest test."""
    lagged = P.lag_matrix(_daily_panel(spark, folder), P.PANEL_COLUMNS, 1)
    return P.chronological_split(lagged, 0.7, rounding).select("subject_id", "day", "position", "split")


def baseline_forecasts(spark: SparkSession, folder: str, n_lags: int = 1) -> DataFrame:
    """Training-mean and previous-row forecasts for every row, both scopes."""
    return P.baseline_forecasts(_daily_split(spark, folder, n_lags))


def baseline_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """Does yesterday's mood predict today's better than the training mean?

    Daily mood panel over the core span, one lag, 70/30 chronological split;
    per subject the test RMSE of the training-mean and previous-day forecasts.
    """
    base = P.baseline_forecasts(_mood_split(spark, folder)).where(F.col("scope") == "per_subject")
    long = M.forecasts_long(base.where(F.col("split") == "test"), {"mean": "mean_pred", "previous": "prev_pred"})
    return long.groupBy("subject_id", "model").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")
    )


def cohort_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the mean of mood, activity, screen and call over complete panel rows."""
    complete = _daily_panel(spark, folder).na.drop("any", subset=P.PANEL_COLUMNS)
    return complete.groupBy("day").agg(
        F.count(F.lit(1)).alias("subjects"), *[F.avg(c).alias(c) for c in ("mood", "activity", "screen", "call")]
    )


def cohort_lead_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each cohort-average variable with the next row's cohort mood.

    The cohort table has one row per calendar day, so its single ordered
    window is bounded by the calendar, not by the data volume.
    """
    cohort = cohort_average(spark, folder)
    led = cohort.withColumn("next_mood", F.lead("mood").over(Window.orderBy("day"))).where(F.col("next_mood").isNotNull())
    preds = ["mood", "activity", "screen", "call"]
    row = led.agg(
        *[F.count(F.when(F.col(p).isNotNull(), 1)).alias(f"n_{p}") for p in preds],
        *[X.safe_corr(p, "next_mood").alias(f"r_{p}") for p in preds],
    )
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(f"n_{p}").alias("n"), F.col(f"r_{p}").alias("r")) for p in preds])).alias("s")
    ).select("s.*")


def complete_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daytime 3-hour panel rows with every column present."""
    panel = P.build_panel(read_readings(spark, folder), "3h")
    daytime = F.hour("bucket").isin(P.DAYTIME_HOURS)
    return panel.where(daytime).na.drop("any", subset=P.PANEL_COLUMNS).select("subject_id", "bucket", "mood")


def align_subjects(
    spark: SparkSession,
    folder: str,
    start: dt.date = SPAN_START,
    end: dt.date = SPAN_END,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Chosen subjects' daily mean mood side by side over a fixed date range.

    Without a subject list, the first three subject ids in sort order are used.
    """
    readings = read_readings(spark, folder)
    if subjects is None:
        chosen = readings.select("subject_id").distinct().orderBy("subject_id").limit(3)
    else:
        chosen = spark.createDataFrame([(s,) for s in subjects], "subject_id string")
    grid = chosen.select("subject_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    daily = P.bucket_table(readings, "day", [P.ANCHOR]).select("subject_id", F.to_date("bucket").alias("day"), "mood")
    return grid.join(daily, ["subject_id", "day"], "left").select("day", "subject_id", "mood")


def _forecast_models(forecasts: DataFrame) -> list[str]:
    """The model names of the forecast table: a small categorical."""
    return sorted(r[0] for r in forecasts.select("model").distinct().collect())


def _unique_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_forecasts(spark, folder).dropDuplicates(["subject_id", "model", "step"])


def align_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Outside forecasts next to each test row by subject and day, never by position."""
    test = _daily_split(spark, folder).where(F.col("split") == "test").select("subject_id", "day", "label")
    forecasts = _unique_forecasts(spark, folder)
    return M.align_by_day(test, forecasts, _forecast_models(forecasts))


def blend_predictions(spark: SparkSession, folder: str, outside_model: str = "ar_xreg") -> DataFrame:
    """Equal-weight blends of the baselines and an outside forecast per test row."""
    base = P.baseline_forecasts(_daily_split(spark, folder)).where((F.col("scope") == "per_subject") & (F.col("split") == "test"))
    forecasts = _unique_forecasts(spark, folder).where(F.col("model") == outside_model)
    outside = forecasts.select("subject_id", "day", F.col("forecast").alias("outside"))
    rows = base.join(outside, ["subject_id", "day"], "left")
    blends = {
        "mean_prev": (F.col("mean_pred") + F.col("prev_pred")) / 2,
        "prev_ar": (F.col("prev_pred") + F.col("outside")) / 2,
        "all3": (F.col("mean_pred") + F.col("prev_pred") + F.col("outside")) / 3,
    }
    return M.forecasts_long(rows.withColumns({k: v for k, v in blends.items()}), {k: k for k in blends}, name="blend").select(
        "subject_id", "day", "blend", "label", "prediction"
    )


def _baseline_test_long(spark: SparkSession, folder: str, n_lags: int = 1, scopes: Sequence[str] = ("per_subject",)) -> DataFrame:
    base = P.baseline_forecasts(_daily_split(spark, folder, n_lags))
    base = base.where((F.col("split") == "test") & F.col("scope").isin(list(scopes)))
    return M.forecasts_long(base, {"mean": "mean_pred", "prev": "prev_pred"})


def regression_error(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MSE and MAE of the baselines per subject and over all test rows."""
    return M.regression_error(_baseline_test_long(spark, folder), ["model"], "subject_id")


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of per-subject RMSE per model and scope."""
    long = _baseline_test_long(spark, folder, scopes=("per_subject", "pooled"))
    return M.score_summary(long)


def rmse_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 95% chi-square interval of each baseline's pooled test RMSE."""
    return M.rmse_interval(_baseline_test_long(spark, folder), ["model"])


def leaderboard(spark: SparkSession, folder: str, lags: Sequence[int] = (1, 2, 4), exclude: Sequence[str] = ()) -> DataFrame:
    """Baseline error table per lag count, model and scope, ranked by RMSE."""
    parts = [
        _baseline_test_long(spark, folder, n, ("per_subject", "pooled")).withColumn("lags", F.lit(n)) for n in lags
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return M.leaderboard(long, ["lags"], exclude)


def external_forecast_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE per subject of outside forecasts and of their blend with the previous day."""
    base = P.baseline_forecasts(_mood_split(spark, folder))
    test = base.where((F.col("scope") == "per_subject") & (F.col("split") == "test"))
    forecasts = _unique_forecasts(spark, folder).select("subject_id", "day", "model", "forecast")
    rows = test.join(forecasts, ["subject_id", "day"], "inner")
    own = rows.select("subject_id", "model", "label", F.col("forecast").alias("prediction"))
    blend = rows.select(
        "subject_id", F.concat(F.lit("blend_"), F.col("model")).alias("model"), "label",
        ((F.col("forecast") + F.col("prev_pred")) / 2).alias("prediction"),
    )
    both = own.unionByName(blend)
    return both.groupBy("subject_id", "model").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")
    )


def ar_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """One-step AR(1) forecasts of each test day, refitted on every earlier row.

    The fit is conditional least squares of ``y_s`` on ``y_{s-1}`` over all
    earlier rows, as running ``regr_slope`` / ``regr_intercept`` windows.
    """
    series = P.daily_series(read_readings(spark, folder), "mood")
    split = P.chronological_split(series.withColumnRenamed("value", "y"))
    w = Window.partitionBy("subject_id").orderBy("day")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    s = split.withColumn("y_prev", F.lag("y").over(w))
    s = s.withColumn("a", F.regr_intercept("y", "y_prev").over(earlier)).withColumn("b", F.regr_slope("y", "y_prev").over(earlier))
    out = s.where(F.col("split") == "test").select(
        "subject_id", "day", F.col("y").alias("label"), (F.col("a") + F.col("b") * F.col("y_prev")).alias("forecast")
    )
    return out


def ar_regressor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """One-step mood forecasts from yesterday's mood, calls and texts, refitted before every test day.

    Where a subject's earlier rows do not determine the coefficients of calls and
    texts, both are left out; ``with_regressors`` tells which model made the forecast.
    """
    rows = _daily_split(spark, folder).select("subject_id", "day", "label", "split", "mood_lag1", "call_lag1", "sms_lag1")
    rows = RG.expanding_forecast(rows, ["mood_lag1", "call_lag1", "sms_lag1"], "full")
    rows = RG.expanding_forecast(rows, ["mood_lag1"], "plain")
    return rows.where(F.col("split") == "test").select(
        "subject_id", "day", "label", F.coalesce("full", "plain").alias("forecast"), F.col("full").isNotNull().alias("with_regressors")
    )


def acf(spark: SparkSession, folder: str, max_lag: int = 5) -> DataFrame:
    """Autocorrelation of each subject's daily mood at lags 1..K with a 95% band."""
    series = P.daily_series(read_readings(spark, folder), "mood")
    return M.autocorrelation(series, max_lag)
