"""Distribution and missingness profiles.

Every profile is a single aggregation pass (map-side partial aggregation,
one small final merge), returned as a long table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodrank import functions as X


def moments(values: DataFrame, by: str, value: str = "value") -> DataFrame:
    """n, mean, population skewness and excess kurtosis per group (NULL when constant)."""
    v = values.where(F.col(value).isNotNull())
    agg = v.groupBy(by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("_m2"),
        F.skewness(value).alias("_skew"),
        F.kurtosis(value).alias("_kurt"),
    )
    spread = F.col("_m2") > 0
    return agg.select(by, "n", "mean", F.when(spread, F.col("_skew")).alias("skewness"), F.when(spread, F.col("_kurt")).alias("kurtosis"))


def histogram(spark: SparkSession, values: DataFrame, lo: float | None, hi: float | None, bins: int = 10, value: str = "value") -> DataFrame:
    """Counts in ``bins`` equal-width bins over ``[lo, hi]``; ``x = hi`` falls in the last bin.

    Without a range, the observed minimum and maximum are used.  Values
    outside the range are not counted, and empty bins appear with count 0.
    """
    v = values.where(F.col(value).isNotNull())
    if lo is None or hi is None:
        row = v.agg(F.min(value), F.max(value)).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    lo, hi = float(lo if lo is not None else 0.0), float(hi if hi is not None else 0.0)
    width = (hi - lo) / bins
    x = F.col(value)
    if width > 0:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(bins)
    counted = v.where((x >= lo) & (x <= hi)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"), (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"))
    return edges.join(F.broadcast(counted), "bin", "left").select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows.

    One aggregation pass computes the co-moments of each unordered pair; the
    result is mirrored into ``(a, b, n, r)`` rows.  ``r`` is NULL when either
    side has zero variance or fewer than two rows.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.regr_count(F.col(a), F.col(b)).alias(f"n__{i}__{cols.index(b)}"))
            aggs.append(X.safe_corr(F.col(a), F.col(b)).alias(f"r__{i}__{cols.index(b)}"))
    row = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            r = F.col(f"r__{lo}__{hi}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n__{lo}__{hi}").cast("long").alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def missing_profile(df: DataFrame) -> DataFrame:
    """Share of null and of zero values of every column (nulls are not zero)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        dtype = df.schema[c].dataType.typeName()
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__null{i}"))
        if dtype in ("double", "float", "integer", "long", "short", "byte", "decimal"):
            aggs.append(F.count_if(F.col(c) == 0).alias(f"__zero{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"__zero{i}"))
    row = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            F.col("__rows").alias("rows"),
            F.try_divide(F.col(f"__null{i}").cast("double"), F.col("__rows")).alias("null_share"),
            F.try_divide(F.col(f"__zero{i}").cast("double"), F.col("__rows")).alias("zero_share"),
        )
        for i, c in enumerate(df.columns)
    ]
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def null_columns(df: DataFrame) -> list[str]:
    """Columns holding at least one null (one aggregation pass)."""
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c] == 1]


def missing_correlation(df: DataFrame) -> DataFrame:
    """Correlation of the is-null indicators of the columns that have nulls.

    For 0/1 indicators Pearson's r follows from counts alone:
    ``r = (n*n_ab - n_a*n_b) / sqrt(n_a*(n - n_a) * n_b*(n - n_b))`` with
    ``n_ab`` the rows where both are null.  Rows are therefore reduced to
    their null pattern (a bitmask) and counted per pattern, a cheap
    map-side-combined aggregate; the co-null counts come from the pattern
    table, whose size is bounded by the distinct patterns, not the rows.
    ``r`` is NULL where an indicator is constant.
    """
    cols = null_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "a string, b string, r double")
    if len(cols) > 63:
        ind = df.select(*[F.col(c).isNull().cast("double").alias(c) for c in cols])
        return correlation_table(ind, cols).select("a", "b", "r")
    mask = sum((F.shiftleft(F.col(c).isNull().cast("long"), i) for i, c in enumerate(cols)), F.lit(0).cast("long"))
    patterns = df.select(mask.alias("m")).groupBy("m").agg(F.count(F.lit(1)).alias("w"))
    set_bits = F.array(*[F.when(F.col("m").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.lit(i)) for i in range(len(cols))])
    bits = F.filter(set_bits, lambda i: i.isNotNull())
    cells = patterns.select("m", "w", F.explode(bits).alias("i"))
    both = cells.alias("x").join(cells.alias("y").select("m", F.col("i").alias("j")), "m")
    co = both.groupBy("i", "j").agg(F.sum("w").alias("n_ab"))
    total = patterns.agg(F.sum("w").alias("n"), F.lit(1).alias("_one"))
    singles = co.where(F.col("i") == F.col("j")).select("i", F.col("n_ab").alias("n_i"))
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.createDataFrame([(i, j) for i in range(len(cols)) for j in range(len(cols))], "i int, j int")
    cells_ab = (
        grid.join(co, ["i", "j"], "left")
        .join(F.broadcast(singles), "i")
        .join(F.broadcast(singles.select(F.col("i").alias("j"), F.col("n_i").alias("n_j"))), "j")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
    )
    n, na, nb, nab = (F.col(c).cast("double") for c in ("n", "n_i", "n_j", "n_ab"))
    nab = F.coalesce(nab, F.lit(0.0))
    denom = na * (n - na) * nb * (n - nb)
    r = F.when(denom > 0, (n * nab - na * nb) / F.sqrt(denom))
    return cells_ab.select(F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"), r.alias("r"))


def distribution_shift(stored: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the values of each numeric column in ``new`` depart from those in ``stored``.

    One row per column: the share of nulls on either side, the share of new values that
    ``stored`` never has, and ``shift``, the largest gap between the two shares of values
    at or below any point (0: the same distribution, 1: no overlap).  A share of nothing is
    NULL.  Values are counted exactly; running totals go first over value ranges, then
    within one, so no task holds a whole column.
    """
    def cells(rows: DataFrame, side: str) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]))
        return rows.select(each.alias("_cell")).select("_cell.*", *[F.lit(int(side == s)).alias(s) for s in ("stored", "new")])

    def summed(*sides: str) -> list[Column]:
        return [F.sum(s).alias(s) for s in sides]

    counts = cells(stored, "stored").unionByName(cells(new, "new")).groupBy("at", "value").agg(*summed("stored", "new"))
    counts = counts.withColumn("range", X.value_range("value"))
    present = counts.where("value is not null")
    column = Window.partitionBy("at")
    ahead = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = present.groupBy("at", "range").agg(*summed("stored", "new")).select(
        "at", "range",
        *[F.coalesce(F.sum(s).over(ahead), F.lit(0)).alias(f"{s}_before") for s in ("stored", "new")],
        *[F.sum(s).over(column).alias(f"{s}_values") for s in ("stored", "new")],
    )
    inner = Window.partitionBy("at", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    below = {s: F.try_divide(F.col(f"{s}_before") + F.sum(s).over(inner), F.col(f"{s}_values")) for s in ("stored", "new")}
    gaps = present.join(ranges, ["at", "range"]).select("at", F.abs(below["stored"] - below["new"]).alias("gap"))
    shifts = gaps.groupBy("at").agg(F.max("gap").alias("shift"))

    null = F.col("value").isNull()
    shares = counts.groupBy("at").agg(
        *[F.try_divide(F.sum(F.when(null, F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_null_share") for s in ("stored", "new")],
        F.try_divide(F.sum(F.when(~null & (F.col("stored") == 0), F.col("new")).otherwise(0)), F.sum(F.when(~null, F.col("new")))).alias("unseen_share"),
    )
    every = stored.sparkSession.createDataFrame(list(enumerate(columns)), "at int, column string")
    return every.join(shares, "at", "left").join(shifts, "at", "left").drop("at")
