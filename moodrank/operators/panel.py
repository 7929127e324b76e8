"""From an irregular readings log to a regular, gap-filled panel.

The log is long: ``(reading_id, subject_id, time, variable, value)``.  The
panel has one row per subject and bucket (a day, or a daytime 3-hour slot)
and one column per variable.  The steps follow one order: resample, find the
core span of the anchor variable, build the grid, join, fill, pivot, lag,
split.  Filling follows cropping, so readings outside the span never affect
the panel.

Scale notes.  Only the first two steps touch raw rows: dropping re-sent
copies and the bucket aggregation are both hash aggregations with map-side
partial aggregation, so a hot subject or a heavily re-sent reading collapses
before the shuffle.  Every later step works on bucket-level rows, whose count
per subject is bounded by the calendar (at most eight buckets a day), so the
per-subject windows never hold an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: App-usage categories recorded as ``appCat.<category>``.
APP_CATEGORIES = [
    "builtin", "communication", "entertainment", "finance", "game", "office",
    "other", "social", "travel", "unknown", "utilities", "weather",
]
#: Self-reported variables: averaged per bucket and interpolated over gaps.
MEAN_VARIABLES = ["mood", "circumplex.arousal", "circumplex.valence"]
#: Sensed variables: summed per bucket and zero where a bucket is empty.
SUM_VARIABLES = ["activity", "screen", "call", "sms"] + [f"appCat.{c}" for c in APP_CATEGORIES]
PANEL_VARIABLES = MEAN_VARIABLES + SUM_VARIABLES
ANCHOR = "mood"
#: Bucket starts kept on the 3-hour grid.
DAYTIME_HOURS = [9, 12, 15, 18, 21]
#: Long-gap thresholds of the core span, in buckets.
SPAN_GAP = {"day": 5, "3h": 10}
MAX_CROP = 100

_WINDOW = {"day": "1 day", "3h": "3 hours"}
_SLOTS_PER_DAY = {"day": 1, "3h": 8}


def column_name(variable: str) -> str:
    """Panel column of a variable: dots become underscores."""
    return variable.replace(".", "_")


PANEL_COLUMNS = [column_name(v) for v in PANEL_VARIABLES]
MEAN_COLUMNS = [column_name(v) for v in MEAN_VARIABLES]
SUM_COLUMNS = [column_name(v) for v in SUM_VARIABLES]
APP_COLUMNS = [column_name(f"appCat.{c}") for c in APP_CATEGORIES]


def _check_period(period: str) -> None:
    if period not in _WINDOW:
        raise ValueError(f"period must be one of {sorted(_WINDOW)}, got {period!r}")


def unique_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id; re-sent copies are equal in every column.

    Filter the readings first: fewer rows are then shuffled, and the filter
    reaches the scan.
    """
    return readings.distinct()


def bucket_of(ts: str | Column, period: str) -> Column:
    """Start of the bucket holding ``ts``; buckets align to midnight."""
    _check_period(period)
    ts = F.col(ts) if isinstance(ts, str) else ts
    if period == "day":
        return F.to_date(ts).cast("timestamp_ntz")
    return F.window(ts, _WINDOW[period])["start"]


def bucket_index(first: Column, bucket: Column, period: str) -> Column:
    """Number of buckets from ``first`` to ``bucket``."""
    days = F.datediff(F.to_date(bucket), F.to_date(first))
    if period == "day":
        return days
    return days * 8 + F.floor((F.hour(bucket) - F.hour(first)) / 3).cast("int")


def bucket_at(first: Column, index: Column, period: str) -> Column:
    """The bucket ``index`` steps after ``first``."""
    if period == "day":
        return F.timestamp_add("DAY", index, first)
    return F.timestamp_add("HOUR", index * 3, first)


def resample(readings: DataFrame, period: str = "day", mean_variables: Sequence[str] = MEAN_VARIABLES) -> DataFrame:
    """Per subject, variable and bucket: mean of self-reports, sum of the rest.

    Copies are dropped by reading_id and null values ignored.  Returns
    ``subject_id, variable, bucket, value, n`` for buckets with at least one
    value; ``n`` counts the values.
    """
    r = unique_readings(readings.where(F.col("value").isNotNull()))
    agg = r.groupBy("subject_id", "variable", bucket_of("time", period).alias("bucket")).agg(
        F.avg("value").alias("_mean"), F.sum("value").alias("_sum"), F.count("value").alias("n")
    )
    value = F.when(F.col("variable").isin(list(mean_variables)), F.col("_mean")).otherwise(F.col("_sum"))
    return agg.select("subject_id", "variable", "bucket", value.alias("value"), "n")


def bucket_table(readings: DataFrame, period: str = "day", variables: Sequence[str] = PANEL_VARIABLES) -> DataFrame:
    """Wide bucket aggregate: one row per subject and bucket holding any value.

    A single conditional aggregation computes every variable at once (one
    shuffle instead of one per variable).  Columns follow :func:`column_name`;
    a variable without a value in the bucket is NULL.
    """
    r = unique_readings(readings.where(F.col("value").isNotNull() & F.col("variable").isin(list(variables))))
    aggs = []
    for v in variables:
        picked = F.when(F.col("variable") == v, F.col("value"))
        aggs.append((F.avg(picked) if v in MEAN_VARIABLES else F.sum(picked)).alias(column_name(v)))
    return r.groupBy("subject_id", bucket_of("time", period).alias("bucket")).agg(*aggs)


def core_span(observed: DataFrame, period: str = "day", k: int | None = None, max_crop: int = MAX_CROP) -> DataFrame:
    """Each subject's usable stretch between long gaps of the observed buckets.

    ``observed`` holds ``subject_id, bucket`` for buckets with an anchor value.
    Buckets are numbered from 0 at the subject's first observed bucket.  A long
    gap is a maximal run of at least ``k`` empty buckets.  With the first long
    gap covering ``[a1, b1]`` and the second starting at ``a2``: without a long
    gap, or when ``a1 >= max_crop``, the span is ``[0, last]``; otherwise it
    is ``[min(b1 + 1, max_crop - 1 + k), a2 - 1]``, or up to the last observed
    bucket when there is no second gap.

    Returns ``subject_id, start_idx, end_idx, start_bucket, end_bucket``.
    """
    _check_period(period)
    k = SPAN_GAP[period] if k is None else k
    obs = observed.select("subject_id", "bucket").where(F.col("bucket").isNotNull()).distinct()
    per_subject = Window.partitionBy("subject_id")
    ordered = Window.partitionBy("subject_id").orderBy("idx")
    obs = obs.withColumn("first", F.min("bucket").over(per_subject))
    obs = obs.withColumn("idx", bucket_index(F.col("first"), F.col("bucket"), period))
    obs = obs.withColumn("next_idx", F.lead("idx").over(ordered))
    is_long = (F.col("next_idx") - F.col("idx") - 1) >= k
    obs = obs.withColumn("is_long", F.coalesce(is_long, F.lit(False)))
    obs = obs.withColumn(
        "gap_no", F.sum(F.col("is_long").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    first_gap = F.col("is_long") & (F.col("gap_no") == 1)
    second_gap = F.col("is_long") & (F.col("gap_no") == 2)
    spans = obs.groupBy("subject_id").agg(
        F.min("first").alias("first"),
        F.max("idx").alias("last_idx"),
        F.min(F.when(first_gap, F.col("idx") + 1)).alias("a1"),
        F.min(F.when(first_gap, F.col("next_idx") - 1)).alias("b1"),
        F.min(F.when(second_gap, F.col("idx") + 1)).alias("a2"),
    )
    uncropped = F.col("a1").isNull() | (F.col("a1") >= max_crop)
    start = F.when(uncropped, F.lit(0)).otherwise(F.least(F.col("b1") + 1, F.lit(max_crop - 1 + k)))
    end = F.when(uncropped, F.col("last_idx")).otherwise(F.coalesce(F.col("a2") - 1, F.col("last_idx")))
    spans = spans.select("subject_id", "first", start.cast("int").alias("start_idx"), end.cast("int").alias("end_idx"))
    return spans.select(
        "subject_id",
        "start_idx",
        "end_idx",
        bucket_at(F.col("first"), F.col("start_idx"), period).alias("start_bucket"),
        bucket_at(F.col("first"), F.col("end_idx"), period).alias("end_bucket"),
    )


def time_grid(spans: DataFrame, period: str = "day") -> DataFrame:
    """Every bucket of each span, with its 0-based ``slot`` in the subject's grid.

    The daily grid runs from the start day to the end day.  The 3-hour grid
    runs from 09:00 of the start bucket's day to 21:00 of the end bucket's day
    and keeps only daytime buckets.  Subjects with an empty span are absent.
    """
    _check_period(period)
    first_day = F.to_date("start_bucket")
    last_day = F.to_date("end_bucket")
    if period == "day":
        s = spans.where(F.col("start_bucket") <= F.col("end_bucket"))
        g = s.select("subject_id", F.posexplode(F.sequence(first_day, last_day)).alias("slot", "day"))
        return g.select("subject_id", F.col("day").cast("timestamp_ntz").alias("bucket"), F.col("slot").cast("int"))
    s = spans.where(first_day <= last_day)
    g = s.select("subject_id", F.posexplode(F.sequence(first_day, last_day)).alias("day_no", "day"))
    g = g.select(
        "subject_id", "day_no", "day", F.posexplode(F.array(*[F.lit(h) for h in DAYTIME_HOURS])).alias("hour_no", "hour")
    )
    return g.select(
        "subject_id",
        F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("bucket"),
        (F.col("day_no") * len(DAYTIME_HOURS) + F.col("hour_no")).cast("int").alias("slot"),
    )


def interpolate(df: DataFrame, partition: Sequence[str], position: str, columns: Sequence[str]) -> DataFrame:
    """Linear interpolation by row position within each partition.

    Between known rows ``p`` and ``n`` row ``i`` takes
    ``v_p + (v_n - v_p) * (i - p) / (n - p)``; leading gaps stay NULL and
    trailing gaps take the last known value.  The previous and next known
    values come from two running frames (ascending and descending), so no
    frame reaches to the end of the partition.
    """
    asc = Window.partitionBy(*partition).orderBy(F.col(position).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*partition).orderBy(F.col(position).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    pos = F.col(position).cast("double")
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.struct(pos.alias("p"), F.col(c).alias("v")))
        out = out.withColumn(f"_prev_{c}", F.last(known, ignorenulls=True).over(asc))
        out = out.withColumn(f"_next_{c}", F.last(known, ignorenulls=True).over(desc))
    for c in columns:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
        filled = F.coalesce(F.col(c), F.when(prev.isNotNull() & nxt.isNotNull(), between), prev["v"])
        out = out.withColumn(c, filled).drop(f"_prev_{c}", f"_next_{c}")
    return out


def anchor_spans(buckets: DataFrame, period: str, k: int | None = None, max_crop: int = MAX_CROP, anchor: str = "mood") -> DataFrame:
    """Core spans of the anchor column of a wide bucket table."""
    observed = buckets.where(F.col(anchor).isNotNull()).select("subject_id", "bucket")
    return core_span(observed, period, k, max_crop)


def build_panel(
    readings: DataFrame,
    period: str = "day",
    variables: Sequence[str] = PANEL_VARIABLES,
    k: int | None = None,
    max_crop: int = MAX_CROP,
) -> DataFrame:
    """Wide, gap-filled panel over each subject's core span of mood.

    One row per grid bucket: ``subject_id, bucket, slot`` and one column per
    variable.  Self-reports are bucket means interpolated by grid position;
    sensed variables are bucket sums, 0 where empty.
    """
    buckets = bucket_table(readings, period, variables)
    grid = time_grid(anchor_spans(buckets, period, k, max_crop), period)
    panel = grid.join(buckets, ["subject_id", "bucket"], "left")
    cols = [column_name(v) for v in variables]
    sums = [c for c in cols if c in SUM_COLUMNS]
    means = [c for c in cols if c in MEAN_COLUMNS]
    panel = panel.select("subject_id", "bucket", "slot", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in sums else F.col(c) for c in cols])
    return interpolate(panel, ["subject_id"], "slot", means)


def with_day(df: DataFrame, bucket: str = "bucket") -> DataFrame:
    return df.withColumn("day", F.to_date(bucket))


def daily_series(readings: DataFrame, variable: str, k: int = 10, max_crop: int = MAX_CROP) -> DataFrame:
    """Gap-free daily series of one variable, cropped on its own gaps.

    Daily means for self-reports (interpolated over empty days), daily sums
    for sensed variables (0 on empty days).  Returns ``subject_id, day, value``.
    """
    buckets = bucket_table(readings, "day", [variable])
    c = column_name(variable)
    observed = buckets.where(F.col(c).isNotNull()).select("subject_id", "bucket")
    grid = time_grid(core_span(observed, "day", k, max_crop), "day")
    s = grid.join(buckets, ["subject_id", "bucket"], "left").select("subject_id", "bucket", "slot", F.col(c).alias("value"))
    if variable in MEAN_VARIABLES:
        s = interpolate(s, ["subject_id"], "slot", ["value"])
    else:
        s = s.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    return s.select("subject_id", F.to_date("bucket").alias("day"), "value")


def pivot_day_slots(panel_3h: DataFrame, columns: Sequence[str] = PANEL_COLUMNS, anchor: str = "mood") -> DataFrame:
    """One row per subject and day, one column per variable and daytime slot.

    Columns are ``<var>_h<hour>``; ``target`` is the mean of the day's anchor
    slots.  The grouping key extends the panel's subject partitioning, so no
    extra shuffle is needed after the panel windows.
    """
    hour = F.hour("bucket")
    aggs = [
        F.max(F.when(hour == h, F.col(c))).alias(f"{c}_h{h}") for c in columns for h in DAYTIME_HOURS
    ]
    out = panel_3h.groupBy("subject_id", F.to_date("bucket").alias("day")).agg(*aggs)
    slots = [F.col(f"{anchor}_h{h}") for h in DAYTIME_HOURS]
    present = sum((F.when(s.isNotNull(), 1).otherwise(0) for s in slots), F.lit(0))
    total = sum((F.coalesce(s, F.lit(0.0)) for s in slots), F.lit(0.0))
    return out.withColumn("target", F.try_divide(total, present.cast("double")))


def lag_matrix(
    rows: DataFrame,
    columns: Sequence[str],
    n_lags: int,
    label: str = "mood",
    order: str = "day",
    key: str = "subject_id",
) -> DataFrame:
    """Supervised rows: lags 1..N of every column and the current label.

    Rows with a null in any column (or the label) are dropped first, so lags
    count the remaining rows.  Row ``r`` (0-based per subject) with
    ``r >= N`` yields ``label`` and ``<col>_lag<j>`` = column of row ``r - j``.
    """
    needed = list(dict.fromkeys(list(columns) + [label]))
    kept = rows.na.drop("any", subset=needed)
    w = Window.partitionBy(key).orderBy(order)
    lags = [F.lag(F.col(c), j).over(w).alias(f"{c}_lag{j}") for j in range(1, n_lags + 1) for c in columns]
    out = kept.select(
        key, order, F.col(label).alias("label"), (F.row_number().over(w) - 1).alias("_row"), *lags
    )
    return out.where(F.col("_row") >= n_lags).drop("_row")


def feature_names(columns: Sequence[str], n_lags: int) -> list[str]:
    """Names of the lag columns :func:`lag_matrix` creates, in order."""
    return [f"{c}_lag{j}" for j in range(1, n_lags + 1) for c in columns]


def chronological_split(
    rows: DataFrame, fraction: float = 0.7, rounding: str = "half_even", order: str = "day", key: str = "subject_id"
) -> DataFrame:
    """Mark each subject's first ``fraction`` of rows as train, the rest test.

    The train size is ``fraction * n`` in double precision, rounded half to
    even (``rounding='half_even'``) or down (``'floor'``).  Adds 0-based
    ``position`` and ``split``.
    """
    if rounding not in ("half_even", "floor"):
        raise ValueError("rounding must be 'half_even' or 'floor'")
    w = Window.partitionBy(key).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    size = F.rint(F.lit(float(fraction)) * n) if rounding == "half_even" else F.floor(F.lit(float(fraction)) * n)
    out = rows.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn("_size", size)
    return out.withColumn("split", F.when(F.col("position") < F.col("_size"), "train").otherwise("test")).drop("_size")


def baseline_forecasts(split_rows: DataFrame, key: str = "subject_id", order: str = "day", label: str = "label") -> DataFrame:
    """The training-mean and previous-row forecasts, per subject and pooled.

    Per-subject scope: ``mean_pred`` is the subject's training label mean and
    ``prev_pred`` the label of the subject's previous row (the mean on its
    first row).  Pooled scope: the mean is taken over all subjects' training
    labels; ``prev_pred`` is the same as per subject.
    """
    w = Window.partitionBy(key).orderBy(order)
    m = F.avg(F.when(F.col("split") == "train", F.col(label))).over(Window.partitionBy(key))
    base = split_rows.select(key, order, "split", F.col(label).alias("label"), m.alias("_m"), F.lag(label).over(w).alias("_prev"))
    own = base.select(
        F.lit("per_subject").alias("scope"), key, order, "split", "label",
        F.col("_m").alias("mean_pred"), F.coalesce("_prev", "_m").alias("prev_pred"),
    )
    # The pooled training mean stays lazy: a one-row aggregate joined on a
    # constant key.  Reading only the per-subject scope prunes this branch,
    # and the shared upstream shuffle is reused instead of run a second time.
    pooled_mean = split_rows.where(F.col("split") == "train").agg(F.avg(label).cast("double").alias("_pm"), F.lit(1).alias("_one"))
    pm = F.col("_pm")
    pooled = base.withColumn("_one", F.lit(1)).join(F.broadcast(pooled_mean), "_one").select(
        F.lit("pooled").alias("scope"), key, order, "split", "label",
        pm.alias("mean_pred"), F.coalesce("_prev", "_m").alias("prev_pred"),
    )
    return own.unionByName(pooled)


def mood_panel(readings: DataFrame, period: str = "day") -> DataFrame:
    """The anchor-only panel: mood per grid bucket over its core span."""
    return build_panel(readings, period, [ANCHOR])
