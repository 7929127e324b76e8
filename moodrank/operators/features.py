"""Group statistics, target encodings and per-row feature transforms for impressions.

Statistics learned from training rows (fill values, rates, levels, scaling)
are computed by one aggregation and applied to any split, so test rows never
change a fitted value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodrank import functions as X
from moodrank.sources.tables import COMP_COLUMNS

#: Columns whose missing values are NULL.
NULLABLE_COLUMNS = [
    "visitor_hist_starrating", "visitor_hist_adr_usd", "prop_location_score2",
    "srch_query_affinity_score", "orig_destination_distance",
] + COMP_COLUMNS
#: Columns whose missing values are stored as 0.
ZERO_SENTINEL_COLUMNS = ["prop_starrating", "prop_review_score", "prop_log_historical_price"]
#: Average rows of a partition of :func:`by_search`, at most.
ROWS_AT_ONCE = 250_000
#: Named statistics of :func:`attach_group_stats`, whose groups are small.
STATS = {
    "mean": F.avg,
    "std": F.stddev_pop,
    "median": F.median,
}


def by_search(rows: DataFrame) -> DataFrame:
    """``rows`` of a stored table with each search whole in one partition, so later steps by search move nothing.

    A larger table gets more partitions, not larger ones, which bounds the memory of each task.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-rows.count() // ROWS_AT_ONCE)), "srch_id")


def unique_impressions(rows: DataFrame) -> DataFrame:
    """One row per search and property; repeated rows are copies."""
    return rows.dropDuplicates(["srch_id", "prop_id"])


def table_name(keys: Sequence[str]) -> str:
    return "_and_".join(keys)


def stat_column(value: str, stat: str, keys: Sequence[str]) -> str:
    return f"{value}_{stat}_by_{table_name(keys)}"


def exact_medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The exact median of each value column per group: the mean of the middle two, nulls skipped.

    However large a group is, no task holds it.  Values are counted, counts are
    summed over value ranges, and only the range that holds the middle is put in
    order.  A group without a value is absent; without ``keys`` all rows are one group.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(v).cast("double").alias("value")) for i, v in enumerate(values)]))
    long = rows.select(*keys, cells.alias("_cell")).select(*keys, "_cell.*").where("value is not null")
    of = [*keys, "column"]
    counts = long.groupBy(*of, "value").agg(F.count(F.lit(1)).alias("n")).withColumn("range", X.value_range("value"))

    group = Window.partitionBy(*of)
    ahead = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*of, "range").agg(F.sum("n").alias("held"))
    ranges = ranges.withColumns({"before": F.coalesce(F.sum("held").over(ahead), F.lit(0)), "total": F.sum("held").over(group)})
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = ranges.where((F.col("before") + F.col("held") > low) & (F.col("before") <= high)).drop("held")

    at = [*of, "range"]
    found = counts.alias("c").join(middle.alias("m"), [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in at])
    found = found.select("c.*", "m.before", "m.total")
    inner = Window.partitionBy(*at).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("place", F.col("before") + F.coalesce(F.sum("n").over(inner), F.lit(0)))
    found = found.where((F.col("place") + F.col("n") > low) & (F.col("place") <= high))
    return found.groupBy(*keys).agg(*[F.avg(F.when(F.col("column") == i, F.col("value"))).alias(v) for i, v in enumerate(values)])


def group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    stats: Sequence[str] = ("mean", "std", "median"),
    min_length: int = 0,
) -> DataFrame:
    """Null-skipping statistics per group, NULL unless the group has more than ``min_length`` rows.

    The row count includes rows whose value is null.  Output columns are
    ``<value>_<stat>_by_<keys joined by _and_>``.  Means and deviations come from
    one aggregation with map-side partial aggregation, medians from
    :func:`exact_medians`.
    """
    fns = {"mean": F.avg, "std": F.stddev_pop}
    plain = [s for s in stats if s != "median"]
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[fns[s](F.col(v)).alias(stat_column(v, s, keys)) for v in values for s in plain])
    if "median" in stats:
        medians = exact_medians(rows, keys, values).select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(v).alias(stat_column(v, "median", keys)) for v in values])
        out = out.join(medians, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    big = F.col("_rows") > min_length
    return out.select(*keys, *[F.when(big, F.col(name)).alias(name) for name in (stat_column(v, s, keys) for v in values for s in stats)])


def attach_group_stats(rows: DataFrame, keys: Sequence[str], values: Sequence[str], stats=("mean", "std", "median"), min_length: int = 0) -> DataFrame:
    """Add each group's statistics to its rows, computed over windows on the keys."""
    w = Window.partitionBy(*keys)
    big = F.count(F.lit(1)).over(w) > min_length
    cols = {stat_column(v, s, keys): F.when(big, STATS[s](F.col(v)).over(w)) for v in values for s in stats}
    return rows.withColumns(cols)


def approx_group_stats(rows: DataFrame, key: str, value: str, min_length: int = 10, accuracy: int = 10000) -> DataFrame:
    """Group size, exact mean and deviation, and an approximate median.

    The median comes from ``percentile_approx`` whose sketch has a fixed
    size, so a very large group does not buffer its values.
    """
    big = F.count(F.lit(1)) > min_length
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(big, F.avg(value)).alias("mean"),
        F.when(big, F.stddev_pop(value)).alias("std"),
        F.when(big, F.percentile_approx(value, 0.5, accuracy)).alias("median_approx"),
    )


def attach(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join a feature table onto rows by its keys; rows are never dropped or repeated under ``left``."""
    return rows.join(table, list(keys), how)


def target_rates(train: DataFrame, column: str, click: str = "click_bool", booking: str = "booking_bool") -> DataFrame:
    """Training click and booking rate per category: ``<col>_ctr`` and ``<col>_btr``."""
    return train.groupBy(column).agg(F.avg(click).alias(f"{column}_ctr"), F.avg(booking).alias(f"{column}_btr"))


def missing_flags(rows: DataFrame, nullable: Sequence[str] = NULLABLE_COLUMNS, sentinel: Sequence[str] = ZERO_SENTINEL_COLUMNS) -> DataFrame:
    """Add ``_missing_idxs_<col>``: is-null for nullable columns, is-zero for sentinel columns.

    A null in a sentinel column counts as 0.
    """
    flags = {f"_missing_idxs_{c}": F.col(c).isNull().cast("int") for c in nullable}
    flags.update({f"_missing_idxs_{c}": (F.coalesce(F.col(c), F.lit(0.0)) == 0).cast("int") for c in sentinel})
    return rows.withColumns(flags)


def row_totals(rows: DataFrame) -> DataFrame:
    """Fold the 24 competitor columns into rate, availability and price-difference totals.

    Nulls count as 0, so every total is present.
    """
    def total(kind: str) -> Column:
        return sum((F.coalesce(F.col(f"comp{i}_{kind}"), F.lit(0.0)) for i in range(1, 9)), F.lit(0.0))

    return rows.withColumns({"comp_rate_sum": total("rate"), "comp_inv_sum": total("inv"), "comp_diff_sum": total("rate_percent_diff")})


def fill_from_column(target: str, source: str) -> Column:
    """A zero in ``target`` takes the row's ``source`` value."""
    return F.when(F.col(target) == 0, F.col(source)).otherwise(F.col(target))


def fit_statistic(train: DataFrame, column: str, method: str = "mean", constant: float | None = None, zero_missing: bool = False) -> float | None:
    """A fill value from the present training values of ``column``.

    ``method`` is mean, median (exact), mode (ties take the smallest value),
    min, max or constant.  With ``zero_missing`` zeros count as missing.
    """
    if method == "constant":
        return constant
    return fit_statistics(train, {"value": (column, method, zero_missing)})["value"]


def fit_statistics(train: DataFrame, specs: Mapping[str, tuple[str, str, bool]]) -> dict[str, float | None]:
    """Several fill values, the plain ones in one aggregation pass.

    ``specs`` maps an output name to ``(column, method, zero_missing)``.  Medians
    and modes come from counts by value, so no task holds a whole column.
    """
    fns = {"mean": F.avg, "min": F.min, "max": F.max}
    if unknown := {m for _, m, _ in specs.values()} - {*fns, "median", "mode"}:
        raise ValueError(f"unknown fill methods {sorted(unknown)}")
    present = {name: F.when(F.col(c) != 0, F.col(c)) if zero else F.col(c) for name, (c, _, zero) in specs.items()}
    found: dict[str, float | None] = dict.fromkeys(specs)

    def named(method: str) -> list[str]:
        return [name for name, spec in specs.items() if spec[1] == method]

    if plain := [fns[m](present[name]).alias(name) for name, (_, m, _) in specs.items() if m in fns]:
        found |= train.agg(*plain).first().asDict()
    if medians := named("median"):
        found |= exact_medians(train.select(*[present[n].alias(n) for n in medians]), [], medians).first().asDict()
    for name in named("mode"):
        counts = train.select(present[name].alias("value")).where("value is not null").groupBy("value").count()
        top = counts.orderBy(F.desc("count"), "value").first()
        found[name] = top and top["value"]
    return {name: None if value is None else float(value) for name, value in found.items()}


def fill_nulls(column: str, value: float | None) -> Column:
    """Nulls take ``value``; present values never change."""
    return F.coalesce(F.col(column), F.lit(value).cast("double"))


def fill_zeros(column: str, value: float | None) -> Column:
    """Zeros take ``value``; nulls stay null."""
    c = F.col(column)
    return F.when(c == 0, F.lit(value).cast("double")).otherwise(c)


def is_missing(column: str, zero_missing: bool) -> Column:
    c = F.col(column)
    return (c.isNull() | (c == 0)) if zero_missing else c.isNull()


#: Most levels that become columns of their own; encode a wider category by its rates.
MOST_LEVELS = 1000


def fit_levels(train: DataFrame, column: str) -> list:
    """Sorted distinct non-null training levels of a category; more than ``MOST_LEVELS`` are an error."""
    levels = train.select(column).where(F.col(column).isNotNull()).distinct().limit(MOST_LEVELS + 1).collect()
    if len(levels) > MOST_LEVELS:
        raise ValueError(f"{column} has over {MOST_LEVELS} levels, too many for one column each")
    return sorted(r[0] for r in levels)


def one_hot(column: str | Column, levels: Sequence, prefix: str) -> dict[str, Column]:
    """``<prefix>_dum<i>`` for every level but the last; unseen levels give all zeros."""
    c = F.col(column) if isinstance(column, str) else column
    return {f"{prefix}_dum{i}": F.coalesce((c == F.lit(level)).cast("int"), F.lit(0)) for i, level in enumerate(list(levels)[:-1])}


def group_relative_price(rows: DataFrame, key: str = "srch_id", price: str = "price_usd", hist: Column | None = None) -> DataFrame:
    """Price and historical price relative to the group's mean and median price, and as z-scores.

    ``hist`` defaults to the unlogged ``prop_log_historical_price`` (0 kept
    as missing).  Division by zero gives NULL.
    """
    w = Window.partitionBy(key)
    m, d, s = F.avg(price).over(w), F.median(price).over(w), F.stddev_pop(price).over(w)
    hist = X.unlog("prop_log_historical_price") if hist is None else hist
    r = rows.withColumns({"_m": m, "_d": d, "_s": s, "_hist": hist})
    p, h = F.col(price), F.col("_hist")
    return r.withColumns(
        {
            "price_div_mean": F.try_divide(p, F.col("_m")),
            "price_div_median": F.try_divide(p, F.col("_d")),
            "price_z": F.try_divide(p - F.col("_m"), F.col("_s")),
            "hist_div_mean": F.try_divide(h, F.col("_m")),
            "hist_div_median": F.try_divide(h, F.col("_d")),
            "hist_z": F.try_divide(h - F.col("_m"), F.col("_s")),
        }
    ).drop("_m", "_d", "_s", "_hist")


def fit_scaling(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population deviation of each column."""
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)], *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(columns)}


def standardize(column: str, mean: float | None, std: float | None) -> Column:
    """``(x - m) / s``, NULL when x is null or s is 0."""
    return F.try_divide(F.col(column) - F.lit(mean), F.lit(std))


def unstandardize(z: str | Column, mean: float | None, std: float | None) -> Column:
    z = F.col(z) if isinstance(z, str) else z
    return F.lit(mean) + F.lit(std) * z
