"""Model jobs: forecasters of next-day mood and rankers of search results.

Pooled forecasters fit on all subjects' training rows with Spark ML (least
squares, elastic net, boosted trees) or with this package's Spark learners
(random forest, extra-trees, an RBF-approximating kernel regression and a
dense network, both trained data parallel).  Per-subject forecasters fit one small model per subject inside a
grouped Pandas UDF, since every subject's training rows are bounded by the
calendar.  Rankers fit on the cleaned feature matrix of the holdout split and
are scored by NDCG@38 of the held-out searches.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodrank import functions as X
from moodrank.models import arima as AR
from moodrank.models import boosting as BO
from moodrank.models import extra_trees as ET
from moodrank.models import forests as FO
from moodrank.models import networks as NN
from moodrank.models import numeric as N
from moodrank.operators import features as FE
from moodrank.operators import metrics as M
from moodrank.operators import network as NW
from moodrank.operators import panel as P
from moodrank.operators import ranking as RK
from moodrank.operators import recipes as RC
from moodrank.operators import regression as RG
from moodrank.operators import sampling as SA
from moodrank.plans import ranking as R
from moodrank.session import work_dir
from moodrank.sources import read_impressions, read_net_inputs, read_net_params, read_readings

SEED = 42
NDCG_K = 38
FAMILIES = ("linear", "forest", "boosting", "extra_trees", "kernel", "mlp")
KEYS = ["subject_id", "day"]
PREDICTION_SCHEMA = "subject_id string, day date, label double, prediction double"


# --------------------------------------------------------------------------
# supervised lag rows


def period_rows(readings: DataFrame, period: str = "day") -> tuple[DataFrame, list[str], str]:
    """Rows to lag for a period: (rows, columns, label column).

    ``period='day'`` gives the daily panel and every panel column;
    ``period='3h'`` gives the daytime-slot pivot of the 3-hour panel,
    labelled with the day's mean mood.
    """
    if period == "day":
        return P.with_day(P.build_panel(readings, "day")), list(P.PANEL_COLUMNS), "mood"
    if period == "3h":
        rows = P.pivot_day_slots(P.build_panel(readings, "3h"))
        return rows, [c for c in rows.columns if c not in ("subject_id", "day", "target")], "target"
    raise ValueError("period must be 'day' or '3h'")


def lag_split(rows: DataFrame, cols: Sequence[str], label: str, n_lags: int) -> tuple[DataFrame, list[str]]:
    """Lag matrix of ``rows`` with the 70/30 chronological split and the features as one array ``x``."""
    lagged = P.lag_matrix(rows, list(cols), n_lags, label=label)
    names = P.feature_names(list(cols), n_lags)
    split = P.chronological_split(lagged)
    return split.select(*KEYS, "label", "split", F.array(*[F.col(c).cast("double") for c in names]).alias("x")), names


def lag_rows(readings: DataFrame, period: str = "day", n_lags: int = 4) -> tuple[DataFrame, list[str]]:
    """Lag matrix of a period's panel with the chronological split and a feature array ``x``."""
    rows, cols, label = period_rows(readings, period)
    return lag_split(rows, cols, label, n_lags)


def stored_lag_rows(spark: SparkSession, folder: str, job: str, period: str = "day", n_lags: int = 4) -> tuple[DataFrame, list[str]]:
    """:func:`lag_rows` of the stored readings, written once under the job's run folder and read back.

    The lag rows hold one row per subject and period, far fewer than the raw
    readings.  Fitting passes over them several times (statistics, solver
    passes, scoring), so each pass reads this table instead of re-running the
    readings shuffle and panel windows, and a lost executor re-reads a file.
    """
    rows, names = lag_rows(read_readings(spark, folder), period, n_lags)
    path = os.path.join(work_dir(spark, job), "lag_rows")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), names


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("x"))


def _with_pooled_rmse(pred: DataFrame) -> DataFrame:
    """Test predictions plus one row (NULL keys, NULL label) holding the pooled RMSE."""
    rmse = pred.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("prediction"))
    total = rmse.select(F.lit(None).cast("string").alias("subject_id"), F.lit(None).cast("date").alias("day"), F.lit(None).cast("double").alias("label"), "prediction")
    return pred.unionByName(total)


def _scaling(train: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Training mean and population deviation of every feature (deviation 1 where constant)."""
    row = train.agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(n)]).alias("m"), F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(n)]).alias("s")
    ).first()
    m = np.array([0.0 if v is None else v for v in row["m"]])
    s = np.array([1.0 if not v else v for v in row["s"]])
    return m, s


def _pooled_trees(train: DataFrame, n_features: int, trees: int, seed: int = SEED) -> tuple[ET.Ensemble, np.ndarray]:
    """A regression forest of mood that tries every feature at each split, and the importance of each feature."""
    rows = train.select("x", F.col("label").alias("y")).repartition(train.sparkSession.sparkContext.defaultParallelism)
    return FO.fit(rows, n_features, trees, max_depth=8, min_leaf=2, tried=n_features, seed=seed)


def fit_pooled(family: str, rows: DataFrame, n_features: int, run_dir: str | None = None, seed: int = SEED, light: bool = False) -> DataFrame:
    """Fit one pooled family on the train rows of ``rows`` and predict its test rows.

    Returns ``subject_id, day, label, prediction`` for every test row.
    ``light`` trades ensemble size for speed in grid searches.
    """
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    if family == "forest":
        model, _ = _pooled_trees(train, n_features, 60 if light else 300, seed)
        return ET.predict(test.select(*KEYS, "label", "x"), model).select(*KEYS, "label", "prediction")
    if family in ("linear", "penalized", "boosting"):
        if family == "linear":
            est = LinearRegression(regParam=0.0, solver="normal", standardization=False)
        elif family == "penalized":
            raise ValueError("use fit_penalized")
        else:
            est = GBTRegressor(maxDepth=1, stepSize=0.1, maxIter=40 if light else 120, lossType="squared", seed=seed)
        model = est.setLabelCol("label").setFeaturesCol("features").fit(_vectors(train))
        return model.transform(_vectors(test)).select(*KEYS, "label", "prediction")
    if family == "extra_trees":
        ens = ET.fit(train.select("x", F.col("label").alias("y")), n_features, trees=30 if light else 100, max_depth=6 if light else 8, min_leaf=3, seed=seed)
        return ET.predict(test.select(*KEYS, "label", "x"), ens).select(*KEYS, "label", "prediction")
    if family in ("kernel", "mlp"):
        run_dir = run_dir or work_dir(rows.sparkSession, f"pooled_{family}")
        net = _fit_network(family, train, n_features, run_dir, seed, light)
        return NN.score_arrays(test.select(*KEYS, "label", "x"), {"prediction": net}).select(*KEYS, "label", "prediction")
    raise ValueError(f"unknown family {family!r}")


#: Random Fourier features of the kernel family and its epsilon-insensitive fit.
KERNEL_FEATURES = 200
KERNEL_C = 1.0
KERNEL_EPSILON = 0.1


def _rff_rows(rows: DataFrame, omega: np.ndarray, phase: np.ndarray, mean: np.ndarray, std: np.ndarray) -> DataFrame:
    """Replace ``x`` by random Fourier features of the standardised inputs, in Arrow batches."""
    payload = rows.sparkSession.sparkContext.broadcast((omega, phase, mean, std))
    fields = [f for f in rows.schema.fields if f.name != "x"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["x array<double>"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        om, ph, m, s = payload.value
        for pdf in batches:
            if pdf.empty:
                continue
            xv = (np.vstack(pdf["x"].to_numpy()).astype(float) - m) / s
            z = N.random_fourier(xv, om, ph)
            out = pdf.drop(columns=["x"])
            out["x"] = list(z)
            yield out

    return rows.mapInPandas(run, schema)


def _fit_network(family: str, train: DataFrame, n_features: int, run_dir: str, seed: int, light: bool = False, epochs: int | None = None):
    """Kernel (RFF + epsilon-insensitive linear) or MLP regression, trained data parallel."""
    spark = train.sparkSession
    m, s = _scaling(train, n_features)
    stats = train.agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s"), F.count(F.lit(1)).alias("n")).first()
    ym, ys, n = float(stats["m"]), float(stats["s"] or 1.0) or 1.0, int(stats["n"])
    data = train.select("x", F.col("label").alias("y"))
    if family == "kernel":
        omega, phase = N.rff_basis(n_features, KERNEL_FEATURES, 1.0 / n_features, seed)
        data = _rff_rows(data, omega, phase, m, s)
        settings = N.SgdSettings(loss="eps_insensitive", lr=0.05, momentum=0.9, batch=32, l2=1.0 / (KERNEL_C * max(n, 1)), epsilon=KERNEL_EPSILON)
        net = NN.new_network([f"rff_{i}" for i in range(KERNEL_FEATURES)], [], np.zeros(KERNEL_FEATURES), np.ones(KERNEL_FEATURES), seed, ym, 1.0)
        trained = NN.train(spark, data, {"kernel": net}, settings, epochs or (10 if light else 40), run_dir, "rows", seed)["kernel"]
        return NN.FeatureMap(trained, omega, phase, m, s)
    settings = N.SgdSettings(loss="squared", lr=0.01, momentum=0.9, batch=500, drop_in=0.2, drop_hidden=0.5)
    net = NN.new_network([f"x{i}" for i in range(n_features)], [10, 10], m, s, seed, ym, ys)
    return NN.train(spark, data, {"mlp": net}, settings, epochs or 10, run_dir, "rows", seed)["mlp"]


def _pooled_job(spark: SparkSession, folder: str, family: str, period: str = "day", n_lags: int = 4) -> DataFrame:
    rows, names = stored_lag_rows(spark, folder, f"pooled_{family}", period, n_lags)
    return _with_pooled_rmse(fit_pooled(family, rows, len(names)))


def pooled_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary least squares with an intercept on all subjects' one-lag training rows."""
    return _pooled_job(spark, folder, "linear", "day", 1)


def pooled_penalized_linear(spark: SparkSession, folder: str, alpha: float = 0.0001, l1_ratio: float = 0.0, n_lags: int = 4) -> DataFrame:
    """Elastic-net regression of mood on pooled four-lag rows (pure L2 by default).

    Spark's objective ``1/(2n)·RSS + alpha·(l1_ratio·|w|₁ + (1-l1_ratio)/2·|w|²)``
    on unstandardised features is the usual elastic net.
    """
    rows, _ = stored_lag_rows(spark, folder, "pooled_penalized_linear", "day", n_lags)
    est = LinearRegression(regParam=alpha, elasticNetParam=l1_ratio, standardization=False, maxIter=500, tol=1e-9, solver="auto" if l1_ratio else "normal")
    model = est.fit(_vectors(rows.where(F.col("split") == "train")))
    return model.transform(_vectors(rows.where(F.col("split") == "test"))).select(*KEYS, "label", "prediction")


def pooled_forest(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Random forest of mood on pooled four-lag rows, every feature tried at each split."""
    return _pooled_job(spark, folder, "forest", period, 4).where(F.col("subject_id").isNotNull())


def pooled_boosting(spark: SparkSession, folder: str, period: str = "day") -> DataFrame:
    """Gradient-boosted stumps with squared loss on pooled four-lag rows."""
    return _pooled_job(spark, folder, "boosting", period, 4).where(F.col("subject_id").isNotNull())


def pooled_extra_trees(spark: SparkSession, folder: str, period: str = "3h") -> DataFrame:
    """Extremely randomised trees on pooled four-lag rows of the daytime-slot pivot."""
    return _pooled_job(spark, folder, "extra_trees", period, 4).where(F.col("subject_id").isNotNull())


def next_day_forecast(spark: SparkSession, folder: str, n_lags: int = 4, trees: int = 100) -> DataFrame:
    """Every subject's mood on the day after their latest complete one, by extra-trees fitted on all history.

    ``last_forecast`` is what a second model, fitted without anyone's last row, says of
    ``last_mood``.  Both models are stored in the run folder as tables and read back.
    """
    run_dir, cols = work_dir(spark, "next_day_forecast"), list(P.PANEL_COLUMNS)
    panel = P.with_day(P.build_panel(read_readings(spark, folder), "day")).na.drop("any", subset=cols)
    ordered = Window.partitionBy("subject_id").orderBy("day")

    def past(first: int) -> F.Column:
        return F.array(*[F.lag(c, j).over(ordered) for j in range(first, first + n_lags) for c in cols])

    last = F.lead("day").over(ordered).isNull()
    rows = panel.select("subject_id", "day", F.col("mood").alias("label"), F.row_number().over(ordered).alias("row"), last.alias("last"), past(1).alias("x"), past(0).alias("next_x"))
    rows.write.parquet(os.path.join(run_dir, "rows"))
    rows = spark.read.parquet(os.path.join(run_dir, "rows"))
    known = rows.where(F.col("row") > n_lags)
    out = rows.where(F.col("last") & (F.col("row") >= n_lags))
    for name, fit_rows, x in (("forecast", known, F.col("next_x")), ("last_forecast", known.where(~F.col("last")), F.col("x"))):
        if fit_rows.isEmpty():
            out = out.withColumn(name, F.lit(None).cast("double"))
            continue
        path = os.path.join(run_dir, name)
        ET.save(spark, ET.fit(fit_rows.select("x", F.col("label").alias("y")), n_lags * len(cols), trees=trees, max_depth=8, min_leaf=3, seed=SEED), path)
        usable = F.when(F.col("row") > n_lags, x) if name == "last_forecast" else x
        out = ET.predict(out.withColumn("_x", F.coalesce(usable, F.col("next_x"))), ET.load(spark, path), "_x", name).drop("_x")
    last_forecast = F.when(F.col("row") > n_lags, F.col("last_forecast"))
    return out.select("subject_id", F.date_add("day", 1).alias("day"), F.col("label").alias("last_mood"), "forecast", last_forecast.alias("last_forecast"))


def pooled_kernel_regression(spark: SparkSession, folder: str) -> DataFrame:
    """RBF-kernel epsilon-insensitive regression (C = 1, epsilon = 0.1) on one-lag rows.

    The kernel is approximated by random Fourier features; the linear model on
    them is fitted by data-parallel SGD on the primal objective.
    """
    return _pooled_job(spark, folder, "kernel", "day", 1).where(F.col("subject_id").isNotNull())


def mlp_regression(spark: SparkSession, folder: str, run_dir: str | None = None, epochs: int = 10) -> DataFrame:
    """Two leaky-rectifier layers of 10 units with dropout, trained data parallel.

    Weights are stored after each epoch under ``run_dir``; calling again with
    the same ``run_dir`` and more epochs continues from the stored weights.
    """
    rows, names = stored_lag_rows(spark, folder, "mlp_regression", "day", 4)
    run_dir = run_dir or work_dir(spark, "mlp_regression")
    net = _fit_network("mlp", rows.where(F.col("split") == "train"), len(names), run_dir, SEED, epochs=epochs)
    test = rows.where(F.col("split") == "test").select(*KEYS, "label", "x")
    return NN.score_arrays(test, {"prediction": net}).select(*KEYS, "label", "prediction")


# --------------------------------------------------------------------------
# per-subject models


def _fit_predict_family(family: str, x_tr, y_tr, x_te, seed: int, light: bool = False) -> np.ndarray:
    trees = 25 if light else 100
    if family == "linear":
        w, b = N.min_norm_ols(x_tr, y_tr)
        return x_te @ w + b
    if family == "forest":
        return N.predict_forest(N.fit_forest(x_tr, y_tr, seed, trees=trees), x_te)
    if family == "extra_trees":
        return N.predict_forest(N.fit_forest(x_tr, y_tr, seed, trees=trees, extra=True), x_te)
    if family == "boosting":
        return N.predict_boosted(N.fit_boosted_stumps(x_tr, y_tr, rounds=80 if light else 200, lr=0.1 if light else 0.05, seed=seed), x_te)
    m, s = x_tr.mean(axis=0), x_tr.std(axis=0)
    s = np.where(s > 0, s, 1.0)
    rng = np.random.default_rng(seed)
    if family == "kernel":
        omega, phase = N.rff_basis(x_tr.shape[1], KERNEL_FEATURES, 1.0 / x_tr.shape[1], seed)
        z_tr, z_te = N.random_fourier((x_tr - m) / s, omega, phase), N.random_fourier((x_te - m) / s, omega, phase)
        layers = N.init_layers([KERNEL_FEATURES, 1], seed)
        vel = N.zeros_like(layers)
        ym = float(np.mean(y_tr))
        settings = N.SgdSettings(loss="eps_insensitive", lr=0.05, momentum=0.9, batch=16, l2=1.0 / (KERNEL_C * len(y_tr)), epsilon=KERNEL_EPSILON)
        for _ in range(60):
            layers, vel = N.regression_epoch(layers, vel, z_tr, y_tr - ym, settings, rng)
        return ym + N.predict(layers, z_te)
    if family == "mlp":
        ym, ys = float(np.mean(y_tr)), float(np.std(y_tr)) or 1.0
        layers = N.init_layers([x_tr.shape[1], 10, 10, 1], seed)
        vel = N.zeros_like(layers)
        settings = N.SgdSettings(loss="squared", lr=0.01, momentum=0.9, batch=500, drop_in=0.2, drop_hidden=0.5)
        for _ in range(10):
            layers, vel = N.regression_epoch(layers, vel, (x_tr - m) / s, (y_tr - ym) / ys, settings, rng)
        return ym + ys * N.predict(layers, (x_te - m) / s)
    raise ValueError(f"unknown family {family!r}")


def _parallelism(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame) -> DataFrame:
    """Rows of a small stored table dealt round-robin over one partition per core.

    A stored table of a few megabytes reads as a handful of splits; learners
    that pass over it many times would then leave most cores idle.
    """
    return rows.repartition(_parallelism(rows.sparkSession))


def spread_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` into at least one partition per core.

    Per-group model fitting is CPU-bound on small inputs, so adaptive
    execution would merge its few megabytes of shuffle into one or two
    partitions and leave the other cores idle.  A repartition with an
    explicit count is kept as is, and a following ``groupBy(*keys)`` reuses
    it without another shuffle.
    """
    return rows.repartition(_parallelism(rows.sparkSession), *keys)


def per_subject_fits(rows: DataFrame, families: Sequence[str] = FAMILIES, seed: int = SEED, light: bool = False) -> DataFrame:
    """Fit every family on each subject's own train rows and predict its test rows.

    One group per subject and family: a subject's rows are bounded by the
    days of its span, so a heavy subject (more readings) is no bigger here
    than any other, and the slow families of one subject spread over
    several tasks.
    """
    fams = list(families)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        fam = pdf["family"].iloc[0]
        tr, te = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        if te.empty:
            return pd.DataFrame(columns=["subject_id", "family", "day", "label", "prediction"])
        x_te = np.vstack(te["x"].to_numpy()).astype(float)
        if tr.empty:
            pred = np.full(len(te), np.nan)
        else:
            x_tr = np.vstack(tr["x"].to_numpy()).astype(float)
            pred = _fit_predict_family(fam, x_tr, tr["label"].to_numpy(float), x_te, seed, light)
        return pd.DataFrame({"subject_id": te["subject_id"].to_numpy(), "family": fam, "day": te["day"].to_numpy(), "label": te["label"].to_numpy(float), "prediction": pred})

    schema = "subject_id string, family string, day date, label double, prediction double"
    by_family = rows.withColumn("family", F.explode(F.array(*[F.lit(f) for f in fams])))
    return spread_groups(by_family, "subject_id", "family").groupBy("subject_id", "family").applyInPandas(fit, schema)


def per_subject_models(spark: SparkSession, folder: str, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Each model family fitted on each subject's own four-lag training rows."""
    rows, _ = lag_rows(read_readings(spark, folder), "day", 4)
    return per_subject_fits(rows, families)


# --------------------------------------------------------------------------
# the forecast grid


LEADERBOARD_MODELS = ("linear", "forest", "boosting", "extra_trees", "kernel")
#: Pooled models of the grid fitted at the same time; each is a long row of short jobs that leave cores idle.
FITS_AT_ONCE = 6


def forecast_leaderboard(spark: SparkSession, folder: str, periods: Sequence[str] = ("day", "3h"), lags: Sequence[int] = (1, 2, 4)) -> DataFrame:
    """Test RMSE of every period, lag count, model and scope of the forecast grid.

    The panel of each period is cached once and reused by every lag count;
    results are written to the run folder and returned sorted by RMSE within
    period and lag count.
    """
    readings = read_readings(spark, folder)
    run_dir = work_dir(spark, "forecast_leaderboard")
    parts, cached, pooled = [], [], []
    for period in periods:
        panel, cols, label = period_rows(readings, period)
        panel = panel.persist()
        cached.append(panel)
        for n in lags:
            rows, names = lag_split(panel, cols, label, n)
            # Each lag table is written once and read by every model of the
            # grid; the stored copy also cuts the lineage to the readings.
            path = os.path.join(run_dir, "lag_rows", f"{period}_{n}")
            rows.write.mode("overwrite").parquet(path)
            rows = spread(spark.read.parquet(path)).persist()
            cached.append(rows)
            tag = [F.lit(period).alias("period"), F.lit(n).cast("int").alias("lags")]
            base = P.baseline_forecasts(rows.select(*KEYS, "label", "split")).where(F.col("split") == "test")
            for model, col in (("mean_baseline", "mean_pred"), ("previous_baseline", "prev_pred")):
                parts.append(base.select(*tag, F.lit(model).alias("model"), "scope", "label", F.col(col).alias("prediction")))
            own = per_subject_fits(rows, LEADERBOARD_MODELS, light=True)
            parts.append(own.select(*tag, F.col("family").alias("model"), F.lit("per_subject").alias("scope"), "label", "prediction"))
            pooled += [(period, n, model, rows, len(names)) for model in LEADERBOARD_MODELS]

    def fit(cell: tuple[str, int, str, DataFrame, int]) -> DataFrame:
        period, n, model, rows, width = cell
        pred = fit_pooled(model, rows, width, os.path.join(run_dir, f"{period}_{n}_{model}"), light=True)
        scored = pred.select(F.lit(period).alias("period"), F.lit(n).cast("int").alias("lags"), F.lit(model).alias("model"), F.lit("pooled").alias("scope"), "label", "prediction")
        path = os.path.join(run_dir, "predictions", f"{period}_{n}_{model}")
        scored.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        parts += pool.map(fit, reversed(pooled))  # the widest rows take longest and come first
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    table = long.groupBy("period", "lags", "model", "scope").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")
    ).withColumn("rmse", F.sqrt("mse"))
    path = os.path.join(run_dir, "results")
    table.write.mode("overwrite").parquet(path)
    for df in cached:
        df.unpersist()
    return spark.read.parquet(path).orderBy("period", "lags", "rmse", "model", "scope")


def top_features(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The most important lag features of a pooled forest and pooled boosted stumps."""
    rows, names = stored_lag_rows(spark, folder, "top_features", "day", 4)
    train = rows.where(F.col("split") == "train")
    fitted = {
        "forest": _pooled_trees(train, len(names), 300)[1],
        "boosting": GBTRegressor(maxDepth=1, stepSize=0.1, maxIter=120, seed=SEED).fit(_vectors(train)).featureImportances.toArray(),
    }
    records = []
    for model, imp in fitted.items():
        total = imp.sum()
        imp = imp / total if total > 0 else imp
        records += [(model, names[i], float(imp[i])) for i in range(len(names))]
    table = spark.createDataFrame(records, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = table.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)


def pca_features(spark: SparkSession, folder: str, components: int = 5) -> DataFrame:
    """The twelve app-usage columns projected on their first principal components.

    Means and the 12 x 12 covariance come from one aggregation over the
    training rows; the eigen-decomposition of that small matrix runs on the
    driver, and the projection is plain column arithmetic.
    """
    panel = P.with_day(P.build_panel(read_readings(spark, folder), "day"))
    split = P.chronological_split(P.lag_matrix(panel, P.PANEL_COLUMNS, 1)).select(*KEYS, "split")
    rows = panel.join(split, KEYS)
    apps = P.APP_COLUMNS
    train = rows.where(F.col("split") == "train")
    pairs = [(i, j) for i in range(len(apps)) for j in range(i, len(apps))]
    stats = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(apps)], *[F.covar_pop(apps[i], apps[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(len(apps))])
    cov = np.zeros((len(apps), len(apps)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = stats[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:components]
    comps = vecs[:, order]
    for k in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, k])), k] < 0:
            comps[:, k] = -comps[:, k]
    proj = [
        sum(((F.col(c) - F.lit(float(mean[i]))) * F.lit(float(comps[i, k])) for i, c in enumerate(apps)), F.lit(0.0)).alias(f"pca_var_{k}")
        for k in range(comps.shape[1])
    ]
    return rows.select("subject_id", "bucket", *proj)


def pacf(spark: SparkSession, folder: str, max_lag: int = 5) -> DataFrame:
    """Partial autocorrelation of each subject's daily mood by least squares, one subject per group.

    A span that begins within a long gap has days without a value first; the series begins after them.
    """
    series = P.daily_series(read_readings(spark, folder), "mood").where(F.col("value").isNotNull())

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("day")["value"].to_numpy(float)
        n = len(y)
        out = []
        for k in range(1, max_lag + 1):
            if n - k <= k + 1:
                continue
            target = y[k:]
            design = np.column_stack([np.ones(n - k)] + [y[k - j : n - j] for j in range(1, k + 1)])
            value = None
            if np.linalg.matrix_rank(design) == design.shape[1]:
                value = float(np.linalg.lstsq(design, target, rcond=None)[0][k])
            out.append((pdf["subject_id"].iloc[0], k, value, 1.96 / np.sqrt(n)))
        return pd.DataFrame(out, columns=["subject_id", "lag", "pacf", "band"])

    return series.groupBy("subject_id").applyInPandas(fit, "subject_id string, lag int, pacf double, band double")


def auto_arima_forecast(spark: SparkSession, folder: str, max_p: int = 3, max_q: int = 2) -> DataFrame:
    """One-step forecasts of each subject's test days by an ARIMA model with yesterday's calls and texts.

    Order and coefficients come from the training rows alone (:mod:`moodrank.models.arima`)
    and stay fixed; the model then runs over the test days, taking in each day's mood once
    it is past.  A history too short for any order is forecast by its mean so far, with a
    NULL ``aicc``.  One group per subject, whose rows are bounded by the calendar.
    """
    panel = P.with_day(P.build_panel(read_readings(spark, folder), "day")).select("subject_id", "day", "mood", "call", "sms")
    rows = P.chronological_split(P.lag_matrix(panel, ["call", "sms"], 1))

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y, x = pdf["label"].to_numpy(float), pdf[["call_lag1", "sms_lag1"]].to_numpy(float)
        test = (pdf["split"] == "test").to_numpy()
        model = AR.fit(y[~test], x[~test], max_p, max_q)
        if model is None:
            so_far = np.concatenate([[np.nan], np.cumsum(y)[:-1] / np.arange(1, len(y))])
            found = {"forecast": so_far, "p": 0, "d": 0, "q": 0, "aicc": None, "with_regressors": False}
        else:
            found = {"forecast": AR.one_step(model, y, x), "p": model.p, "d": model.d, "q": model.q, "aicc": model.aicc, "with_regressors": model.with_regressors}
        return pdf[["subject_id", "day", "label"]].assign(**found)[test]

    schema = "subject_id string, day date, label double, forecast double, p int, d int, q int, aicc double, with_regressors boolean"
    return spread_groups(rows, "subject_id").groupBy("subject_id").applyInPandas(forecast, schema)


def mood_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What goes before a better or worse mood within the same person, over all subjects.

    ``effect`` is the change in next-day mood for a variable one deviation above the
    person's own mean, all other variables equal; errors allow for dependence between the
    days of one person.
    """
    rows, names = stored_lag_rows(spark, folder, "mood_drivers", "day", 1)
    rows = rows.select("subject_id", "label", *[F.col("x")[i].alias(c) for i, (c, _) in enumerate(zip(P.PANEL_COLUMNS, names, strict=True))])
    found = RG.within_group_effects(rows, P.PANEL_COLUMNS)
    return found.withColumnsRenamed({"feature": "predictor", "groups": "subjects"})


# --------------------------------------------------------------------------
# imputation of location score 2


IMPUTE_PREDICTORS = ["prop_location_score1", "prop_starrating", "prop_review_score", "price_usd", "prop_brand_bool"]


def forest_impute(spark: SparkSession, folder: str, trees: int = 100) -> DataFrame:
    """Missing location score 2 predicted by a 100-tree forest fitted on the observed rows."""
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in IMPUTE_PREDICTORS]
    path = os.path.join(work_dir(spark, "forest_impute"), "rows")
    R.impressions(spark, folder).select("srch_id", "prop_id", "prop_location_score2", F.array(*inputs).alias("x")).write.parquet(path)
    rows = spark.read.parquet(path)
    observed = spread(rows.where(F.col("prop_location_score2").isNotNull()).select("x", F.col("prop_location_score2").alias("y")))
    forest, _ = FO.fit(observed, len(inputs), trees, max_depth=8, seed=SEED)
    return FO.fill(rows, ["srch_id", "prop_id"], {"prop_location_score2": (forest, list(range(len(inputs))))})


#: Columns with many gaps that :func:`forest_impute_columns` fills unless told otherwise.
GAPPY_COLUMNS = ["prop_location_score2", "orig_destination_distance", "visitor_hist_starrating", "visitor_hist_adr_usd", "srch_query_affinity_score"]


def fill_by_forests(rows: DataFrame, predictors: Mapping[str, Sequence[str]], path: str, keys: Sequence[str] = ("srch_id", "prop_id"), trees: int = 100) -> DataFrame:
    """``keys`` and, for each column of ``predictors``, ``<column>_pred_missing``: its value, or a forest's prediction where it has none.

    Each forest learns from all rows that have a value, with nulls among its predictors
    replaced by their means.  Its rows are dealt and ordered by what it may see, so nothing
    else can change its samples.  A column without any value stays NULL.  The prepared
    rows are stored at ``path`` and read once for each column.
    """
    spark = rows.sparkSession
    used = sorted({p for own in predictors.values() for p in own})
    means = rows.agg(*[F.avg(c).alias(c) for c in used]).first()
    # The last digits of a mean depend on the order of the rows.
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(float(f"{means[c] or 0.0:.12g}"))) for c in used]
    rows.select(*keys, *[F.col(c).cast("double") for c in predictors], F.array(*inputs).alias("x")).write.mode("overwrite").parquet(path)
    prepared = spark.read.parquet(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    forests = {}
    for column, own in predictors.items():
        places = [used.index(c) for c in own]
        known = prepared.where(F.col(column).isNotNull()).select(F.array(*[F.col("x")[i] for i in places]).alias("x"), F.col(column).alias("y"))
        if known.isEmpty():
            continue
        known = known.repartition(parts, "x", "y").sortWithinPartitions("x", "y")
        # A split that draws only predictors without variation would end its branch, so each split sees all.
        forests[column] = FO.fit(known, len(own), trees, max_depth=8, tried=len(own), seed=SEED)[0], places
    filled = FO.fill(prepared, list(keys), forests)
    return filled.select(*keys, *[F.col(f"{c}_pred_missing") if c in forests else F.lit(None).cast("double").alias(f"{c}_pred_missing") for c in predictors])


def forest_impute_columns(
    spark: SparkSession, folder: str, columns: Sequence[str] = GAPPY_COLUMNS, predictors: Mapping[str, Sequence[str]] | None = None, trees: int = 100
) -> DataFrame:
    """Fill the gaps of chosen impression columns with forest predictions, by default from all other features."""
    rows = R.impressions(spark, folder)
    features = RC.FittedRecipe("mean").features(rows)
    chosen = {c: (predictors or {}).get(c) or [f for f in features if f != c] for c in columns}
    return fill_by_forests(rows, chosen, work_dir(spark, "forest_impute_columns"), trees=trees)


KNN_PREDICTORS = ["prop_location_score1", "prop_starrating", "prop_review_score"]
KNN_NULL = -99999.0


def nearest_fill(rows: DataFrame, target: str, predictors: Sequence[str], group: str, k: int = 1, null_value: float = KNN_NULL) -> DataFrame:
    """Exact fill of ``target`` from the ``k`` nearest observed rows of the same ``group``.

    Distances are Euclidean over ``predictors`` (nulls as ``null_value``), equal ones go
    by the smaller value.  The most frequent value among the ``k`` is taken, the smallest
    of equals; no candidate gives NULL.  Only the ``k`` smallest values of a point can
    count, so work scales with distinct points, not rows.  The first predictor is the
    sweep dimension: candidates are split into cells by the other predictors' values,
    and within each cell the nearest of a query are among the ``k`` before and the ``k``
    after it, found by ordered windows with no pairing of every query with every candidate.
    """
    p = {c: F.coalesce(F.col(c).cast("double"), F.lit(null_value)) for c in predictors}
    pcols = [f"p_{i}" for i in range(len(predictors))]
    pts = rows.select(group, *[p[c].alias(name) for name, c in zip(pcols, predictors)], F.col(target).alias("v"))
    at_point = Window.partitionBy(group, *pcols).orderBy("v")
    cand = pts.where(F.col("v").isNotNull()).withColumn("_n", F.row_number().over(at_point)).where(F.col("_n") <= k).drop("_n")
    queries = pts.where(F.col("v").isNull()).select(group, *pcols).distinct()
    part = [group, *pcols[1:]]
    up, down = (Window.partitionBy(*part).orderBy(F.col("p_0") if rising else F.col("p_0").desc(), F.col("v").desc()) for rising in (True, False))
    found = F.collect_list(F.struct(F.col("p_0").alias("pos"), "v"))
    cand = cand.withColumns({"lo": found.over(up.rowsBetween(1 - k, 0)), "hi": found.over(down.rowsBetween(1 - k, 0))})

    cells = cand.select(group, *[F.col(c).alias(f"c_{c}") for c in pcols[1:]]).distinct()
    asked = queries.join(cells, group).select(group, *[F.col(f"c_{c}").alias(c) for c in pcols[1:]], "p_0", F.struct(*pcols).alias("q"))
    events = asked.unionByName(cand.drop("v"), allowMissingColumns=True)
    # A candidate at the query's own place counts as one before it, not after it.
    is_query = F.col("q").isNotNull()
    below = Window.partitionBy(*part).orderBy("p_0", is_query, F.size("lo"), F.col("lo")[F.size("lo") - 1]["v"].desc())
    above = Window.partitionBy(*part).orderBy(F.col("p_0").desc(), ~is_query, F.size("hi"), F.col("hi")[F.size("hi") - 1]["v"].desc())
    swept = events.select(*part, "q", *[F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c, w in (("lo", below), ("hi", above))])
    rest = sum((F.pow(F.col(f"q.{c}") - F.col(c), 2) for c in pcols[1:]), F.lit(0.0))
    near = F.concat(*[F.coalesce(c, F.array().cast("array<struct<pos:double,v:double>>")) for c in ("lo", "hi")])
    near = F.transform(near, lambda x: F.struct(F.sqrt(rest + F.pow(F.col("q.p_0") - x["pos"], 2)).alias("d"), x["v"].alias("v")))
    best = swept.where(is_query).withColumn("near", F.slice(F.array_sort(near), 1, k)).select(group, "q.*", "near")
    best = best.groupBy(group, *pcols).agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    values = F.col("near.v")
    votes = F.transform(F.array_distinct(values), lambda v: F.struct((-F.size(F.filter(values, lambda x: x == v))).alias("votes"), v.alias("v")))
    fills = best.select(group, *pcols, F.array_min(votes)["v"].alias("_fill"))
    keyed = rows.select("*", *[p[c].alias(name) for name, c in zip(pcols, predictors)])
    return keyed.join(fills, [group, *pcols], "left").withColumn("filled", F.coalesce(F.col(target), F.col("_fill"))).drop("_fill", *pcols)


def knn_impute(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Missing location score 2 from the ``k`` nearest observed rows of the same destination."""
    filled = nearest_fill(R.impressions(spark, folder), "prop_location_score2", KNN_PREDICTORS, "srch_destination_id", k)
    return filled.select("srch_id", "prop_id", "filled")


# --------------------------------------------------------------------------
# rankers


def ranking_matrix(spark: SparkSession, folder: str, downsample: int | None = 7, split: DataFrame | None = None) -> tuple[RC.FittedRecipe, DataFrame, DataFrame]:
    """Feature matrix of the holdout split: (recipe, train rows, test rows).

    The null-count recipe is fitted on all training rows; train negatives are
    then downsampled to ``downsample`` per click (all rows when ``None``).
    """
    fitted, rows = R.cleaned(spark, folder, "null_count", split=R.stored_split(spark, folder) if split is None else split)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    if downsample:
        train = SA.downsample_negatives(train, downsample, SEED).drop("draw")
    # Tree learners read their input several times (statistics, split
    # candidates, binned rows) and scoring reads the test side again: store
    # both matrices once so every pass reads a table, not the cleaning plan.
    root = work_dir(spark, "ranking_matrix")
    stored = []
    for name, part in (("train", train), ("test", test)):
        path = os.path.join(root, name)
        R.matrix(fitted, part).write.mode("overwrite").parquet(path)
        stored.append(spread(spark.read.parquet(path)))
    return fitted, stored[0], stored[1]


def _ranking_forest(train: DataFrame, label: str, trees: int = 100) -> tuple[ET.Ensemble, np.ndarray]:
    """A regression forest of ``label`` on the feature matrix, and the importance of each feature."""
    width = len(train.select("features").first()[0])
    return FO.fit(train.select(F.col("features").alias("x"), F.col(label).alias("y")), width, trees, max_depth=10, min_leaf=5, seed=SEED)


def _forest_scores(train: DataFrame, test: DataFrame, label: str, out: str, trees: int = 100, run_dir: str | None = None) -> DataFrame:
    model, _ = _ranking_forest(train, label, trees)
    if run_dir:
        ET.save(train.sparkSession, model, os.path.join(run_dir, "model"))
    return ET.predict(test.select("srch_id", "prop_id", "label", "features"), model, "features", out)


def pointwise_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree regression forest of relevance; held-out items ranked by its prediction."""
    _, train, test = ranking_matrix(spark, folder)
    scored = _forest_scores(train, test, "label", "pred_rel")
    return scored.select("srch_id", "prop_id", "label", "pred_rel")


def forest_ranking_run(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: split, feature tables, downsampling, cleaning, forest, held-out scores and NDCG report.

    Stores the split, the feature tables, the fitted recipe, the model, the
    scored held-out rows and a one-row report (mean NDCG@38 beside a random
    order) under one run folder.
    """
    run_dir = work_dir(spark, "forest_ranking_run")
    split = R.stored_split(spark, folder)
    train_rows = split.where(F.col("split") == "train")
    for name, table in R.feature_tables(train_rows, train_rows).items():
        table.write.mode("overwrite").parquet(os.path.join(run_dir, f"features_by_{name}"))
    fitted, train, test = ranking_matrix(spark, folder, split=split)
    fitted.save(spark, os.path.join(run_dir, "recipe"))
    scored = _forest_scores(train, test, "label", "score", run_dir=run_dir).select("srch_id", "prop_id", F.col("label").alias("relevance"), "score")
    path = os.path.join(run_dir, "scored")
    scored.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    RK.mean_ndcg(stored, "score", "relevance", NDCG_K, SEED).write.mode("overwrite").parquet(os.path.join(run_dir, "report"))
    return stored


def lambda_forest_ranker(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """A regression forest fitted to LambdaRank gradients at zero scores (rank weighting, NDCG@10)."""
    _, train, test = ranking_matrix(spark, folder, downsample=None)
    lam = RK.lambda_gradients(train.withColumnRenamed("label", "relevance"), None, "relevance", "rank", k)
    target = train.join(lam, ["srch_id", "prop_id"]).withColumn("target", -F.col("lambdarank"))
    return _forest_scores(target, test, "target", "score").select("srch_id", "prop_id", "score")


def boosted_ranker(spark: SparkSession, folder: str, patience: int = 50, shrinkage: float = 0.1, k: int = NDCG_K) -> tuple[list[BO.Tree], DataFrame, list[str]]:
    """Boosted trees on LambdaRank gradients: (trees up to the best round, search lists, feature names).

    Training searches are the train split minus its sample, validation the
    train sample, whose clicks play no part in the features.  Trees of at most 7 leaves are added until the validation
    NDCG has not risen for ``patience`` rounds.  Every tree and the report of
    all rounds are stored in the run folder.
    """
    run_dir = work_dir(spark, "lambdamart")
    split = R.stored_split(spark, folder)
    sample = split.where(F.col("split") == "train_sample").select("srch_id").distinct().withColumn("_s", F.lit(True))
    held = split.where(F.col("split") != "train_sample").join(sample, "srch_id", "left")
    held = held.withColumn("split", F.when(F.col("_s"), "test").otherwise(F.col("split"))).select(split.columns)
    fitted, rows = R.cleaned(spark, folder, "null_count", split=held)
    names = fitted.features(rows)
    role = F.when(F.col("_s"), "valid").otherwise(F.col("split"))
    matrix = R.matrix(fitted, rows).join(sample, "srch_id", "left").select("srch_id", "prop_id", role.alias("role"), "label", "features")
    matrix.write.parquet(os.path.join(run_dir, "matrix"))
    BO.search_bins(spark.read.parquet(os.path.join(run_dir, "matrix")), len(names)).write.parquet(os.path.join(run_dir, "lists"))
    lists = spark.read.parquet(os.path.join(run_dir, "lists"))
    trees, report = BO.fit(spark, lists, len(names), run_dir, patience, shrinkage, k)
    rounds = spark.createDataFrame(report, "round int, valid_ndcg double")
    rounds.withColumn("best_round", F.lit(len(trees))).write.parquet(os.path.join(run_dir, "report"))
    return trees, lists, names


def lambdamart_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out searches scored by boosted trees on LambdaRank gradients, stopped early by NDCG@38."""
    trees, lists, names = boosted_ranker(spark, folder)
    return BO.score(lists.where(F.col("role") == "test"), trees, len(names))


def ranking_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each feature in the error reduction of the pointwise forest and of the boosted ranker.

    Shares sum to 1 for each model; a feature that no tree splits on has 0.
    """
    trees, _, names = boosted_ranker(spark, folder)
    _, train, _ = ranking_matrix(spark, folder)
    shares = {"pointwise_forest": _ranking_forest(train, "label")[1], "lambdamart": BO.importances(trees, len(names))}
    records = [(model, name, float(v)) for model, values in shares.items() for name, v in zip(names, values)]
    order = Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature")
    table = spark.createDataFrame(records, "model string, feature string, importance double")
    return table.withColumn("rank", F.row_number().over(order))


def pairwise_ranker(spark: SparkSession, folder: str, features: Sequence[str] = ("prop_starrating", "prop_review_score", "prop_location_score1", "price_usd"), trees: int = 50) -> DataFrame:
    """A forest of pairwise sign on feature differences; held-out items ordered by predicted wins.

    The forest (extra-trees, grown on Spark) is fitted on the balanced
    difference rows of the training searches.  Each held-out search is then
    gathered into one list and all its ordered pairs are scored inside the
    task, so no pair row is ever materialised.
    """
    split = R.stored_split(spark, folder)
    rows = R.with_relevance(split)
    feats = list(features)
    diffs = RK.pairwise_differences(rows.where(F.col("split") == "train"), feats)
    ens = ET.fit(diffs.select(F.col("diff").alias("x"), F.col("sign").cast("double").alias("y")), len(feats), trees=trees, max_depth=8, min_leaf=5, seed=SEED)
    vec = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in feats])
    lists = RK.query_lists(rows.where(F.col("split") == "test").select("srch_id", "prop_id", vec.alias("x")), ["x"])
    payload = spark.sparkContext.broadcast(ens.packed())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ET.Ensemble(*payload.value)
        for pdf in batches:
            out = []
            for sid, props, xs in zip(pdf["srch_id"], pdf["prop_ids"], pdf["x"]):
                x = np.vstack(xs).astype(float)
                n = len(props)
                i, j = np.nonzero(~np.eye(n, dtype=bool))
                wins = np.zeros(n, dtype=np.int64)
                if len(i):
                    pred = model.predict(x[i] - x[j])
                    np.add.at(wins, i, (pred > 0).astype(np.int64))
                order = np.lexsort((np.asarray(props), -wins))
                rank = np.empty(n, dtype=np.int32)
                rank[order] = np.arange(1, n + 1)
                out.append(pd.DataFrame({"srch_id": sid, "prop_id": np.asarray(props, dtype=np.int64), "wins": wins, "rank": rank}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return lists.select("srch_id", "prop_ids", "x").mapInPandas(run, "srch_id long, prop_id long, wins long, rank int")


# --------------------------------------------------------------------------
# network rankers


def search_lists(items: DataFrame) -> DataFrame:
    """One row per search of ``items`` (srch_id, prop_id, relevance, x): features and labels in item order (nulls kept as null)."""
    keys = [c for c in ("shard", "srch_id") if c in items.columns]
    packed = F.sort_array(F.collect_list(F.struct("prop_id", "x", F.col("relevance").cast("double").alias("l"))))
    return items.groupBy(*keys).agg(packed.alias("_l")).select(*keys, F.col("_l.x").alias("x"), F.col("_l.l").alias("labels"))


def _stored_lists(rows: DataFrame, features: Sequence[str], run_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Impressions as stored feature arrays ``x``, and their search lists by ``role``, in shards of a few hundred searches.

    The arrays are written once, so what made ``rows`` runs once however often they are read.
    """
    spark, path = rows.sparkSession, os.path.join(run_dir, "items")
    x = F.array(*[F.col(f).cast("double") for f in features])
    rows.select("srch_id", "prop_id", "role", "relevance", x.alias("x")).write.mode("overwrite").parquet(path)
    items, lists = spark.read.parquet(path), {}
    searches = {r["role"]: r["n"] for r in items.groupBy("role").agg(F.count_distinct("srch_id").alias("n")).collect()}
    for role in ("train", "valid", "test"):
        path = os.path.join(run_dir, "lists", role)
        own = NN.placed(items.where(F.col("role") == role).drop("role"), searches.get(role, 0), NN.SHARD_SEARCHES)
        NN.dealt(search_lists(own), searches.get(role, 0), NN.SHARD_SEARCHES).write.mode("overwrite").parquet(path)
        lists[role] = spark.read.parquet(path)
    return items, lists


RANKER_SETTINGS = N.SgdSettings(loss="lambdarank", lr=0.01, momentum=0.9, ndcg_k=NDCG_K)


def _cleaned_lists(spark: SparkSession, folder: str, run_dir: str, role: F.Column | None = None) -> tuple[list[str], np.ndarray, np.ndarray, dict[str, DataFrame]]:
    """Null-count recipe features of all impressions as per-search lists by role, with training scaling.

    ``role`` gives the role of a search; by default 10% of the searches are
    held out as test and 10% of train searches are validation.
    """
    rows = R.impressions(spark, folder).withColumn("prop_log_historical_price", X.unlog("prop_log_historical_price"))
    rows = SA.holdout_roles(rows, seed=SEED, keys=read_impressions(spark, folder)) if role is None else rows.withColumn("role", role)
    # Feature tables, fill values and features are separate passes: store the rows once.
    path = os.path.join(run_dir, "impressions")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).withColumn("split", F.when(F.col("role") == "test", "test").otherwise("train"))
    attached = R._attach_train_tables(rows.where(F.col("role") == "train"), rows, os.path.join(run_dir, "train_tables"))
    fitted, clean = RC.apply_recipe("null_count", attached.where(F.col("role") == "train"), attached, R.JOINED_FEATURES)
    feats = fitted.features(clean.drop("role"))
    items, lists = _stored_lists(R.with_relevance(clean), feats, run_dir)
    mean, std = _scaling(items.where(F.col("role") == "train"), len(feats))
    return feats, mean, std, lists


def neural_ranker_run(spark: SparkSession, folder: str, epochs: int = 10, hidden: Sequence[int] = (40, 20, 5), run_dir: str | None = None) -> DataFrame:
    """A LambdaRank network (hidden widths 40, 20, 5) with validation and held-out NDCG@38 per epoch.

    Per-search lists are stored once; weights and scaling are stored every
    epoch, and a run restarted on the same ``run_dir`` resumes from them.
    """
    run_dir = run_dir or work_dir(spark, "neural_ranker")
    feats, mean, std, lists = _cleaned_lists(spark, folder, run_dir)
    net = NN.new_network(feats, list(hidden), mean, std, SEED)
    report = []

    def on_epoch(e, nets):
        valid = NN.ndcg_by_net(lists["valid"], nets, NDCG_K).get("net", 0.0)
        test = NN.ndcg_by_net(lists["test"], nets, NDCG_K).get("net", 0.0)
        report.append((e, valid, test))

    NN.train(spark, lists["train"], {"net": net}, RANKER_SETTINGS, epochs, run_dir, "lists", SEED, on_epoch)
    return spark.createDataFrame(report, "epoch int, valid_ndcg double, test_ndcg double")


def _tenths(seed: int) -> F.Column:
    """The role of a search: 80/10/10 train, valid and test by a seeded hash."""
    tenth = F.pmod(X.seeded_int(f"{seed}:sweep", "srch_id"), F.lit(10))
    return F.when(tenth == 0, "test").when(tenth == 1, "valid").otherwise("train")


SWEEP_ARCHITECTURES = ([10], [20, 5], [40, 20, 5], [30, 10], [60, 30, 10])


def ranker_sweep(spark: SparkSession, folder: str, checkpoints: int = 15, epochs_per_checkpoint: int = 2, seed: int = SEED) -> DataFrame:
    """Validation NDCG@38 of five network architectures at every checkpoint of joint training.

    Searches are split 80/10/10 into train, validation and test by a seeded
    hash.  All architectures train in the same pass over the data; the test
    searches are scored once at the end (``checkpoint = 0``).
    """
    run_dir = work_dir(spark, "ranker_sweep")
    feats, mean, std, lists = _cleaned_lists(spark, folder, run_dir, _tenths(seed))
    nets = {"-".join(map(str, a)): NN.new_network(feats, a, mean, std, seed + i) for i, a in enumerate(SWEEP_ARCHITECTURES)}
    report = []

    def on_epoch(e, current):
        if e % epochs_per_checkpoint == 0:
            for name, v in NN.ndcg_by_net(lists["valid"], current, NDCG_K).items():
                report.append((name, e // epochs_per_checkpoint, v))

    final = NN.train(spark, lists["train"], nets, RANKER_SETTINGS, checkpoints * epochs_per_checkpoint, run_dir, "lists", seed, on_epoch)
    for name, v in NN.ndcg_by_net(lists["test"], final, NDCG_K).items():
        report.append((name, 0, v))
    return spark.createDataFrame(report, "architecture string, checkpoint int, ndcg double")


#: Losses of a ranking network by the name of the objective.
OBJECTIVES = {"pointwise": "squared", "pairwise": "ranknet", "lambdarank": "lambdarank"}


def network_objectives(
    spark: SparkSession,
    folder: str,
    rates: Sequence[float] = (0.00001, 0.0001, 0.001),
    checkpoints: int = 4,
    epochs_per_checkpoint: int = 2,
    hidden: Sequence[int] = (40, 20, 5),
    seed: int = SEED,
) -> DataFrame:
    """Validation NDCG@38 of a ranking network per objective, learning rate and checkpoint.

    All networks start alike and train in the same passes over the data.  The best
    checkpoint of each objective (equal ones: the smaller rate, then the earlier) is
    marked and scored once on the test searches, from its stored weights.
    """
    run_dir = work_dir(spark, "network_objectives")
    feats, mean, std, lists = _cleaned_lists(spark, folder, run_dir, _tenths(seed))
    runs = {f"{objective}-{rate:g}": (objective, rate) for objective in OBJECTIVES for rate in rates}
    settings = {name: N.SgdSettings(loss=OBJECTIVES[objective], lr=rate, ndcg_k=NDCG_K) for name, (objective, rate) in runs.items()}
    valid: dict[tuple[str, int], float] = {}

    def on_epoch(e, nets):
        if e % epochs_per_checkpoint == 0:
            found = NN.ndcg_by_net(lists["valid"], nets, NDCG_K)
            valid.update({(name, e // epochs_per_checkpoint): found.get(name, 0.0) for name in nets})

    nets = {name: NN.new_network(feats, list(hidden), mean, std, seed) for name in runs}
    NN.train(spark, lists["train"], nets, settings, checkpoints * epochs_per_checkpoint, run_dir, "lists", seed, on_epoch)
    best = {}
    for objective in OBJECTIVES:
        best[objective] = min((at for at in valid if runs[at[0]][0] == objective), key=lambda at: (-valid[at], runs[at[0]][1], at[1]))
    chosen = {name: NN.load(spark, NN.epoch_path(run_dir, name, checkpoint * epochs_per_checkpoint)) for name, checkpoint in best.values()}
    test = NN.ndcg_by_net(lists["test"], chosen, NDCG_K)
    report = [(*runs[name], checkpoint, v, (name, checkpoint) in best.values(), test.get(name, 0.0) if (name, checkpoint) in best.values() else None) for (name, checkpoint), v in valid.items()]
    return spark.createDataFrame(report, "objective string, learning_rate double, checkpoint int, valid_ndcg double, best boolean, test_ndcg double")


def warm_start_ranker(spark: SparkSession, folder: str, epochs: int = 3) -> DataFrame:
    """Resume LambdaRank training of the stored network for a few epochs; held-out NDCG@38 per epoch.

    Epoch 0 is the stored network as read.  The new weights are written in
    the stored network's table layout after every epoch.
    """
    run_dir = work_dir(spark, "warm_start")
    net = NW.load_network(read_net_params(spark, folder), read_net_inputs(spark, folder))
    rows = SA.holdout_roles(R.with_relevance(R.impressions(spark, folder)), valid_share=0.0, seed=SEED, keys=read_impressions(spark, folder))
    _, lists = _stored_lists(rows, net.features, run_dir)
    report = [(0, NN.ndcg_by_net(lists["test"], {"net": net}, NDCG_K).get("net", 0.0))]

    def on_epoch(e, nets):
        report.append((e, NN.ndcg_by_net(lists["test"], nets, NDCG_K).get("net", 0.0)))

    NN.train(spark, lists["train"], {"net": net}, RANKER_SETTINGS, epochs, run_dir, "lists", SEED, on_epoch)
    return spark.createDataFrame(report, "epoch int, ndcg double")


def refine_by_ndcg(spark: SparkSession, folder: str, rounds: int = 10, candidates: int = 6, step: float = 0.001, seed: int = SEED) -> DataFrame:
    """Random search around the stored network's weights, accepting only gains in overall NDCG@38.

    Each round draws ``candidates`` networks whose every weight moves by at
    most ``step``; the best on the validation searches (30% by seeded hash)
    replaces the current one only if mean NDCG@38 over all searches rises.
    One pass per round scores every candidate on every search.
    """
    run_dir = work_dir(spark, "refine")
    net = NW.load_network(read_net_params(spark, folder), read_net_inputs(spark, folder))
    bucket = F.pmod(X.seeded_int(f"{seed}:refine", "srch_id"), F.lit(10))
    rows = R.with_relevance(R.impressions(spark, folder)).withColumn("role", F.when(bucket < 3, "valid").otherwise("train"))
    _, lists = _stored_lists(rows, net.features, run_dir)
    rng = np.random.default_rng(seed)

    def overall(stats_valid: dict, stats_rest: dict, name: str) -> float:
        nv, sv = stats_valid.get(name, (0, 0.0))
        nr, sr = stats_rest.get(name, (0, 0.0))
        return (sv + sr) / max(nv + nr, 1)

    def sums(df: DataFrame, nets) -> dict:
        return {r["net"]: (r["searches"], r["ndcg"] * r["searches"]) for r in NN.lists_ndcg(df, nets, NDCG_K).collect()}

    current = net
    sv, sr = sums(lists["valid"], {"cur": current}), sums(lists["train"], {"cur": current})
    before = overall(sv, sr, "cur")
    report = []
    for rnd in range(1, rounds + 1):
        cands = {}
        for c in range(candidates):
            w = [wi + rng.uniform(-step, step, wi.shape) for wi in current.weights]
            b = [bi + rng.uniform(-step, step, bi.shape) for bi in current.biases]
            cands[f"c{c}"] = NW.Network(current.features, current.x_mean, current.x_std, w, b, current.y_mean, current.y_std)
        sv, sr = sums(lists["valid"], cands), sums(lists["train"], cands)
        best = max(cands, key=lambda n: (sv[n][1] / max(sv[n][0], 1), -int(n[1:])))
        after_best = overall(sv, sr, best)
        after = before
        if after_best > before:
            current, after = cands[best], after_best
        report.append((rnd, before, after))
        before = after
    NN.store(spark, current, os.path.join(run_dir, "refined"))
    return spark.createDataFrame(report, "round int, ndcg_before double, ndcg_after double")
