"""Least squares in grouped sums: over every row's own past, and within groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share of a feature's variation that the features before it must leave unexplained.
LEAST_OWN_SHARE = 1e-9
#: Least eigenvalue of the features' correlations at which coefficients count as determined.
LEAST_EIGENVALUE = 1e-10


def expanding_forecast(rows: DataFrame, features: Sequence[str], name: str, label: str = "label", key: str = "subject_id", order: str = "day") -> DataFrame:
    """Add ``name``, the forecast of each row by ordinary least squares on all earlier rows of its ``key``.

    The fit has an intercept and ``features``; the forecast is NULL where the earlier
    rows do not determine every coefficient.  Cross products are running sums over one
    ordered window, counted from the first row's values so that little is lost to
    rounding, and the equations are solved by elimination in column expressions.
    """
    ordered = Window.partitionBy(key).orderBy(order)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    size, all_ = len(features), [*features, label]
    out = rows.withColumns({f"_x{i}": F.col(c) - F.first(c).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) for i, c in enumerate(all_)})
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    sums = {f"_s{i}": F.sum(f"_x{i}").over(earlier) for i in range(size + 1)} | {f"_s{i}_{j}": F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).over(earlier) for i, j in pairs}
    out = out.withColumns(sums | {"_n": F.count(F.lit(1)).over(earlier)})
    out = out.withColumns({f"_c{i}_{j}": F.col(f"_s{i}_{j}") - F.try_divide(F.col(f"_s{i}") * F.col(f"_s{j}"), F.col("_n")) for i, j in pairs})
    out = out.withColumns({f"_v{i}": F.col(f"_x{i}") - F.try_divide(f"_s{i}", "_n") for i in range(size)} | {f"_own{i}": F.col(f"_c{i}_{i}") * LEAST_OWN_SHARE for i in range(size)})
    out = out.withColumn("_sum", F.try_divide(f"_s{size}", "_n"))
    for k in range(size):
        pivot = F.when(F.col(f"_c{k}_{k}") > F.col(f"_own{k}"), F.col(f"_c{k}_{k}"))
        out = out.withColumns({f"_r{j}": F.col(f"_c{k}_{j}") / pivot for j in range(k + 1, size + 1)})
        left = {f"_c{i}_{j}": F.col(f"_c{i}_{j}") - F.col(f"_r{i}") * F.col(f"_c{k}_{j}") for i, j in pairs if i > k}
        left |= {f"_v{i}": F.col(f"_v{i}") - F.col(f"_r{i}") * F.col(f"_v{k}") for i in range(k + 1, size)}
        out = out.withColumns(left | {"_sum": F.col("_sum") + F.col(f"_r{size}") * F.col(f"_v{k}")})
    first = F.first(label).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return out.select(*rows.columns, (F.col("_sum") + first).alias(name))


def within_group_effects(rows: DataFrame, features: Sequence[str], label: str = "label", key: str = "subject_id") -> DataFrame:
    """Effect of each feature on ``label`` inside the groups of ``key``, by least squares on deviations from group means.

    One row per feature: ``effect`` is the coefficient times the feature's deviation
    within groups, ``std_error`` allows for any dependence inside a group.  A feature that
    never varies within a group is left out of the fit (NULL), as are all where the rest do
    not determine their coefficients; errors need two groups.  Rows with a null are left
    out.  Only sums over all rows reach the caller, so their number does not grow with
    ``rows``, which are read twice.
    """
    own = Window.partitionBy(key)
    varies = {c: F.min(c).over(own) < F.max(c).over(own) for c in (*features, label)}
    x = [f"_x{i}" for i in range(len(features))]
    centred = rows.na.drop("any", subset=[key, *features, label]).select(
        key, *[F.when(varies[c], F.col(c) - F.avg(c).over(own)).otherwise(0.0).alias(name) for c, name in zip((*features, label), (*x, "_y"))]
    )

    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    products = [F.sum(F.col(x[i]) * F.col(x[j])).alias(f"x{i}_{j}") for i, j in pairs] + [F.sum(F.col(c) * F.col("_y")).alias(f"y{i}") for i, c in enumerate(x)]
    sums = centred.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("groups"), *products).first()
    n, groups = sums["rows"], sums["groups"]
    squares = np.array([sums[f"x{i}_{i}"] or 0.0 for i in range(len(x))])
    fitted = np.flatnonzero(squares)
    effect, error = {}, {}
    if len(fitted):
        scale = np.sqrt(squares / n)
        alike = np.array([[sums[f"x{min(i, j)}_{max(i, j)}"] / (n * scale[i] * scale[j]) for j in fitted] for i in fitted])
        if np.linalg.eigvalsh(alike)[0] > LEAST_EIGENVALUE:
            inverse = np.linalg.inv(alike)
            effects = inverse @ [sums[f"y{i}"] / (n * scale[i]) for i in fitted]
            effect = dict(zip(fitted, effects.tolist()))
            if groups > 1:
                scaled = [F.col(x[i]) / float(scale[i]) for i in fitted]
                left = F.col("_y") - sum((c * e for c, e in zip(scaled, effects.tolist())), F.lit(0.0))
                pull = centred.withColumn("_u", left).groupBy(key).agg(*[F.sum(c * F.col("_u")).alias(f"g{i}") for i, c in enumerate(scaled)])
                outer = pull.agg(*[F.sum(F.col(f"g{i}") * F.col(f"g{j}")).alias(f"m{i}_{j}") for i in range(len(fitted)) for j in range(i, len(fitted))]).first()
                middle = np.array([[outer[f"m{min(i, j)}_{max(i, j)}"] for j in range(len(fitted))] for i in range(len(fitted))])
                error = dict(zip(fitted, (np.sqrt(np.diag(inverse @ middle @ inverse).clip(0)) / n).tolist()))
    found = [(c, effect.get(i), error.get(i), groups, n) for i, c in enumerate(features)]
    return rows.sparkSession.createDataFrame(found, "feature string, effect double, std_error double, groups long, rows long")
