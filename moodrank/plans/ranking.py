"""Learning-to-rank jobs over the stored impressions and network tables.

The holdout split is written once per run (``split=test|train|train_sample``
folders) and read back, so later fits and scores start from stored data
rather than re-deriving the sample.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank import functions as X
from moodrank.operators import features as FE
from moodrank.operators import ranking as RK
from moodrank.operators import recipes as RC
from moodrank.operators import sampling as SA
from moodrank.operators import network as NW
from moodrank.session import work_dir
from moodrank.sources import read_impressions, read_net_inputs, read_net_params
from moodrank.sources.tables import IMPRESSION_SCHEMA, read_table, table_path
from moodrank.streaming.statistics import ImpressionStatistics

SEED = 42
NDCG_K = 38
#: Features of the text export, in index order 1..6.
SVMLIGHT_FEATURES = ["prop_starrating", "prop_review_score", "prop_location_score1", "prop_location_score2", "price_usd", "promotion_flag"]
#: Feature tables built on training rows: (keys, values, statistics, min_length).
TRAIN_TABLES = [
    (["prop_id"], ["click_bool", "booking_bool"], ["mean"], 5),
    (["srch_destination_id", "prop_id"], ["position"], ["mean", "std", "median"], 5),
]
#: Feature tables built on all rows.
ALL_ROW_TABLES = [
    (["prop_id"], ["prop_location_score2", "price_usd", "prop_starrating"], ["mean", "std", "median"], 10),
    (["srch_id"], ["price_usd"], ["mean", "std", "median"], 10),
]
#: Joined feature columns the recipes fill: every statistic of the training tables.
JOINED_FEATURES = [FE.stat_column(v, s, k) for k, vs, ss, _ in TRAIN_TABLES for v in vs for s in ss]
#: The joined columns reported by the attach job.
ATTACHED_COLUMNS = ["click_bool_mean_by_prop_id", "booking_bool_mean_by_prop_id", "position_mean_by_srch_destination_id_and_prop_id"]


def impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions with repeated rows counted once."""
    return FE.unique_impressions(FE.by_search(read_impressions(spark, folder)))


def with_relevance(rows: DataFrame) -> DataFrame:
    return rows.withColumn("relevance", X.relevance())


def split_view(spark: SparkSession, folder: str, seed: int = SEED, test_share: float = 0.1, sample_share: float = 0.1) -> DataFrame:
    """The holdout split as a lazy plan over the impressions.

    The historical price is unlogged in place (0 stays the missing marker).
    Membership is a rule on the seeded hash of ``srch_id``, so every read
    gives the same rows; jobs that use a few columns once read this view and
    keep column pruning down to the scan.
    """
    rows = impressions(spark, folder).withColumn("prop_log_historical_price", X.unlog("prop_log_historical_price"))
    return SA.holdout_split(rows, "srch_id", test_share, sample_share, seed, read_impressions(spark, folder))


def stored_split(spark: SparkSession, folder: str, seed: int = SEED, test_share: float = 0.1, sample_share: float = 0.1) -> DataFrame:
    """Write the holdout split under the run folder, one folder per split, and read it back.

    Model jobs that pass over the split many times read this stored copy.
    """
    split = split_view(spark, folder, seed, test_share, sample_share)
    path = os.path.join(work_dir(spark, "holdout_split"), "splits")
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    schema_cols = [f.name for f in IMPRESSION_SCHEMA.fields] + ["split"]
    return spark.read.parquet(path).select(*schema_cols)


def _train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _train_and_test(split: DataFrame) -> DataFrame:
    return split.where(F.col("split").isin("train", "test"))


def relevance_label(spark: SparkSession, folder: str) -> DataFrame:
    """Graded relevance per impression: 5 booked, 1 clicked only, else 0."""
    return impressions(spark, folder).select("srch_id", "prop_id", X.relevance().alias("relevance"))


def unlog_price(spark: SparkSession, folder: str) -> DataFrame:
    """The historical price unlogged, 0 kept as the missing marker."""
    return impressions(spark, folder).select("srch_id", "prop_id", X.unlog("prop_log_historical_price").alias("prop_log_historical_price"))


def fill_from_column(spark: SparkSession, folder: str) -> DataFrame:
    """A zero historical price takes the row's current price."""
    r = impressions(spark, folder).withColumn("hist", X.unlog("prop_log_historical_price"))
    return r.select("srch_id", "prop_id", FE.fill_from_column("hist", "price_usd").alias("hist"))


def row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 competitor columns folded into three totals."""
    return FE.row_totals(impressions(spark, folder)).select("srch_id", "prop_id", "comp_rate_sum", "comp_inv_sum", "comp_diff_sum")


def missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Missing indicators of the 29 nullable and 3 zero-sentinel columns."""
    r = FE.missing_flags(impressions(spark, folder))
    return r.select("srch_id", "prop_id", *[c for c in r.columns if c.startswith("_missing_idxs_")])


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, weekday (Monday 0) and date of each search."""
    r = impressions(spark, folder).select("srch_id", "date_time").dropDuplicates(["srch_id"])
    return r.select("srch_id", F.hour("date_time").alias("hour"), F.weekday("date_time").alias("weekday"), F.to_date("date_time").alias("date"))


def group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population deviation and exact median of three values per property."""
    return FE.group_stats(impressions(spark, folder), ["prop_id"], ["prop_location_score2", "price_usd", "prop_starrating"], min_length=10)


def attach_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each search's price statistics on each of its rows."""
    r = FE.attach_group_stats(impressions(spark, folder), ["srch_id"], ["price_usd"], min_length=10)
    return r.select("srch_id", "prop_id", "price_usd", *[FE.stat_column("price_usd", s, ["srch_id"]) for s in ("mean", "std", "median")])


def approx_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-property price statistics with an approximate median."""
    return FE.approx_group_stats(impressions(spark, folder), "prop_id", "price_usd", 10)


def group_relative_price(spark: SparkSession, folder: str) -> DataFrame:
    """Current and historical price relative to the search's price level."""
    r = FE.group_relative_price(impressions(spark, folder))
    return r.select("srch_id", "prop_id", *RC.PRICE_FEATURES)


def sample_searches(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Every row of exactly floor(p * G) searches chosen by seeded hash."""
    return SA.sample_groups(impressions(spark, folder), "srch_id", fraction, seed).select("srch_id", "prop_id")


def holdout_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """10/90 split by whole search into test and train, plus a 10% train sample."""
    return stored_split(spark, folder, seed).select("srch_id", "prop_id", "split", F.col("prop_log_historical_price").alias("hist_price"))


def downsample_negatives(spark: SparkSession, folder: str, ratio: int = 7, seed: int = SEED) -> DataFrame:
    """All clicked rows plus up to ``ratio`` non-clicked rows per click in each search."""
    return SA.downsample_negatives(impressions(spark, folder), ratio, seed).select("srch_id", "prop_id", "draw", "click_bool")


def feature_tables(train: DataFrame, all_rows: DataFrame) -> dict[str, DataFrame]:
    """The four group-statistic tables, with tables sharing keys merged."""
    tables: dict[str, DataFrame] = {}
    for keys, values, stats, minimum in [(k, v, s, m) for k, v, s, m in TRAIN_TABLES]:
        tables.setdefault(FE.table_name(keys), []).append((keys, FE.group_stats(train, keys, values, stats, minimum)))
    for keys, values, stats, minimum in ALL_ROW_TABLES:
        tables.setdefault(FE.table_name(keys), []).append((keys, FE.group_stats(all_rows, keys, values, stats, minimum)))
    merged = {}
    for name, parts in tables.items():
        keys, df = parts[0]
        for _, other in parts[1:]:
            df = df.join(other, keys, "full_outer")
        merged[name] = df
    return merged


def long_statistics(table: DataFrame, keys: Sequence[str], *also: str) -> DataFrame:
    """A feature table as one row per group and statistic: ``table, key1, key2, column, stat, value``."""
    cells = []
    for c in [c for c in table.columns if c not in (*keys, *also)]:
        column, stat = c.split("_by_")[0].rsplit("_", 1)
        cells.append(F.struct(F.lit(column).alias("column"), F.lit(stat).alias("stat"), F.col(c).cast("double").alias("value")))
    key2 = F.col(keys[1]).cast("long") if len(keys) > 1 else F.lit(None).cast("long")
    named = F.lit(FE.table_name(keys)).alias("table"), F.col(keys[0]).cast("long").alias("key1"), key2.alias("key2")
    return table.select(*named, *also, F.explode(F.array(*cells)).alias("c")).select("table", "key1", "key2", "c.column", "c.stat", "c.value", *also)


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, store and list the four group-statistic feature tables.

    Each key set is written as ``features_by_<keys>``; the result lists every
    statistic as ``(table, key1, key2, column, stat, value)``.
    """
    rows = impressions(spark, folder)
    root = work_dir(spark, "feature_tables")
    longs = []
    for name, table in feature_tables(rows, rows).items():
        path = os.path.join(root, f"features_by_{name}")
        table.write.mode("overwrite").parquet(path)
        longs.append(long_statistics(spark.read.parquet(path), name.split("_and_")))
    return reduce(DataFrame.unionByName, longs)


def feature_table_refresh(spark: SparkSession, folder: str, batches: Sequence[str] = ("impressions", "impressions_update"), run_dir: str | None = None) -> DataFrame:
    """Bring the stored feature tables up to date with later batches of impressions.

    Only groups that gain impressions are computed again; ``touched`` marks those that
    a batch after the first has changed.  Impressions that are stored already add nothing.
    """
    tables: dict[tuple[str, ...], dict[str, tuple[Sequence[str], int]]] = {}
    for keys, values, stats, least in [*TRAIN_TABLES, *ALL_ROW_TABLES]:
        tables.setdefault(tuple(keys), {}).update({v: (stats, least) for v in values})
    stored = ImpressionStatistics(spark, run_dir or work_dir(spark, "feature_refresh"), IMPRESSION_SCHEMA, tables)
    for batch in batches:
        stored.add(read_table(spark, table_path(folder, batch), IMPRESSION_SCHEMA), batch)
    longs = []
    for keys, table in stored.tables.items():
        touched = table.changed_since(0).withColumn("touched", F.lit(True))
        rows = table.table().join(touched, list(keys), "left").withColumn("touched", F.coalesce("touched", F.lit(False)))
        longs.append(long_statistics(rows, keys, "touched"))
    return reduce(DataFrame.unionByName, longs)


def _attach_train_tables(train: DataFrame, rows: DataFrame, store_in: str | None = None) -> DataFrame:
    """Left-join the training group-statistic tables onto ``rows``.

    With ``store_in`` each table is written there once and joined from the
    stored copy, so a recipe that is fitted on the joined rows and then
    applied to them does not aggregate the training rows twice.  Groups too
    small for any statistic, which are most, are left out of the join.
    """
    out = rows
    for keys, values, stats, minimum in TRAIN_TABLES:
        table = FE.group_stats(train, keys, values, stats, minimum)
        table = table.na.drop("all", subset=[c for c in table.columns if c not in keys])
        if store_in is not None:
            path = os.path.join(store_in, f"features_by_{FE.table_name(keys)}")
            table.write.mode("overwrite").parquet(path)
            table = rows.sparkSession.read.parquet(path)
        out = FE.attach(out, table, keys)
    return out


def attach_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training feature tables left-joined onto the held-out rows."""
    train, test = _train_test(split_view(spark, folder))
    return _attach_train_tables(train, test).select("srch_id", "prop_id", *ATTACHED_COLUMNS)


def target_rate_encode(spark: SparkSession, folder: str, column: str = "site_id", how: str = "left") -> DataFrame:
    """A category's training click and booking rates on each held-out row."""
    train, test = _train_test(split_view(spark, folder))
    out = FE.attach(test, FE.target_rates(train, column), [column], how)
    return out.select("srch_id", "prop_id", column, f"{column}_ctr", f"{column}_btr")


def fill_nulls(spark: SparkSession, folder: str, column: str = "prop_location_score2", method: str = "mean", constant: float | None = None) -> DataFrame:
    """A column's nulls filled with a statistic of the training rows."""
    split = split_view(spark, folder)
    train, _ = _train_test(split)
    value = FE.fit_statistic(train, column, method, constant)
    return _train_and_test(split).select("srch_id", "prop_id", "split", FE.fill_nulls(column, value).alias("value"))


def fill_zeros(spark: SparkSession, folder: str, column: str = "prop_starrating", method: str = "mean", constant: float | None = None) -> DataFrame:
    """Zero sentinels replaced by a statistic of the non-zero training values."""
    split = split_view(spark, folder)
    train, _ = _train_test(split)
    value = FE.fit_statistic(train, column, method, constant, zero_missing=True)
    return _train_and_test(split).select("srch_id", "prop_id", "split", FE.fill_zeros(column, value).alias("value"))


def flag_and_fill(spark: SparkSession, folder: str, column: str = "orig_destination_distance") -> DataFrame:
    """A column's is-missing flag and its training-mean fill."""
    zero_missing = column in ("prop_starrating", "prop_review_score")
    split = split_view(spark, folder)
    train, _ = _train_test(split)
    value = FE.fit_statistic(train, column, "mean", zero_missing=zero_missing)
    missing = FE.is_missing(column, zero_missing)
    return _train_and_test(split).select(
        "srch_id", "prop_id", "split", missing.cast("int").alias("isnull"), F.when(missing, F.lit(value).cast("double")).otherwise(F.col(column)).alias("value")
    )


def one_hot(spark: SparkSession, folder: str, column: str = "srch_room_count") -> DataFrame:
    """Dummy columns of a category with levels fitted on train, as a long table."""
    split = split_view(spark, folder)
    train, _ = _train_test(split)
    dummies = FE.one_hot(column, FE.fit_levels(train, column), column)
    cells = F.array(*[F.struct(F.lit(i).alias("level_index"), c.alias("value")) for i, c in enumerate(dummies.values())])
    return _train_and_test(split).select("srch_id", "prop_id", "split", F.explode(cells).alias("d")).select(
        "srch_id", "prop_id", "split", F.col("d.level_index").cast("int").alias("level_index"), F.col("d.value").cast("int").alias("value")
    )


def standardize(spark: SparkSession, folder: str, column: str = "price_usd") -> DataFrame:
    """Z-scores with the training mean and population deviation, and their inverse."""
    split = split_view(spark, folder)
    train, _ = _train_test(split)
    m, s = FE.fit_scaling(train, [column])[column]
    z = FE.standardize(column, m, s)
    return _train_and_test(split).select("srch_id", "prop_id", "split", z.alias("z"), FE.unstandardize(z, m, s).alias("back"))


def cleaned(spark: SparkSession, folder: str, option: str, seed: int = SEED, split: DataFrame | None = None) -> tuple[RC.FittedRecipe, DataFrame]:
    """Train and test rows of the split cleaned by a preset fitted on train.

    ``split`` defaults to the stored split for presets with feature tables,
    which read it several times, and to the lazy :func:`split_view` for others.
    """
    if split is None:
        split = (split_view if option in ("mean", "worst_case") else stored_split)(spark, folder, seed)
    train, _ = _train_test(split)
    rows = _train_and_test(split)
    joined = None
    if option in ("standard", "null_count", "calendar_price"):
        rows = _attach_train_tables(train, rows, work_dir(spark, "train_feature_tables"))
        train = rows.where(F.col("split") == "train")
        joined = JOINED_FEATURES
    return RC.apply_recipe(option, train, rows, joined)


def recipe_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning preset 0: flags, then training means for every missing value."""
    fitted, rows = cleaned(spark, folder, "mean")
    feats = fitted.features(rows)
    no_nulls = F.lit(True)
    for c in feats:
        no_nulls = no_nulls & F.col(c).isNotNull()
    return rows.select("srch_id", "prop_id", "split", "prop_location_score2", "prop_starrating", no_nulls.alias("no_nulls"))


def recipe_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning preset 1: fills, flags, price repair and competitor totals."""
    _, rows = cleaned(spark, folder, "standard")
    return rows.select(
        "srch_id", "prop_id", "split", "prop_starrating", "prop_starrating_isnull", "orig_destination_distance_isnull",
        "prop_log_historical_price", "comp_rate_sum", "comp_inv_sum", "comp_diff_sum",
    )


def recipe_null_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning preset 2: preset 1 with the three flags replaced by their count."""
    _, rows = cleaned(spark, folder, "null_count")
    return rows.select("srch_id", "prop_id", "split", "num_nulls", "prop_review_score")


def recipe_calendar_price(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning preset 3: preset 1 plus calendar dummies and relative prices."""
    _, rows = cleaned(spark, folder, "calendar_price")
    return rows.select("srch_id", "prop_id", "split", "hour_dum0", "weekday_dum0", "price_div_mean")


def recipe_worst_case(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning preset 4: pessimistic constants and training extremes."""
    _, rows = cleaned(spark, folder, "worst_case")
    return rows.select("srch_id", "prop_id", "split", "prop_starrating", "prop_review_score", "prop_location_score2", "srch_query_affinity_score", "orig_destination_distance")


def matrix(fitted: RC.FittedRecipe, rows: DataFrame) -> DataFrame:
    """Features as one ordered double array, the relevance label and the query id."""
    feats = fitted.features(rows)
    arr = F.array(*[F.col(c).cast("double") for c in feats])
    return rows.select("srch_id", "prop_id", "split", X.relevance().alias("label"), arr.alias("features"), F.lit(len(feats)).alias("n_features"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The null-count recipe's rows as (label, features, query id) for model fitting."""
    fitted, rows = cleaned(spark, folder, "null_count")
    return matrix(fitted, rows)


def query_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per search with its items, labels and prices in item order."""
    rows = with_relevance(impressions(spark, folder)).select("srch_id", "prop_id", F.col("relevance").alias("labels"), F.col("price_usd").alias("prices"))
    return RK.query_lists(rows, ["labels", "prices"])


def preference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All same-search pairs with the first item more relevant, and the search's ideal DCG."""
    return RK.preference_pairs(with_relevance(impressions(spark, folder))).select("srch_id", "prop_u", "prop_v", "rel_u", "rel_v", "sign", "idcg")


def pairwise_differences(spark: SparkSession, folder: str, features: Sequence[str] = ("prop_starrating", "prop_review_score", "prop_location_score1", "price_usd")) -> DataFrame:
    """Feature differences and signs of same-search pairs with unequal relevance."""
    return RK.pairwise_differences(with_relevance(impressions(spark, folder)), list(features))


def _default_score(rows: DataFrame) -> DataFrame:
    return rows.withColumn("score", F.coalesce(F.col("prop_review_score"), F.lit(0.0)) + F.col("prop_location_score1"))


def rank_within_query(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each search's top k items by descending score."""
    return RK.rank_within_query(_default_score(impressions(spark, folder)), "score", k).select("srch_id", "rank", "prop_id", "score")


def ndcg_per_query(spark: SparkSession, folder: str, k: int = NDCG_K) -> DataFrame:
    """DCG, ideal DCG and NDCG@k of each search under the default score order."""
    return RK.ndcg_per_query(with_relevance(_default_score(impressions(spark, folder))), "score", "relevance", k)


def mean_ndcg(spark: SparkSession, folder: str, k: int = NDCG_K) -> DataFrame:
    """Mean NDCG@38 of the default score order beside a seeded random order."""
    return RK.mean_ndcg(with_relevance(_default_score(impressions(spark, folder))), "score", "relevance", k, SEED)


def lambda_gradients(spark: SparkSession, folder: str, weighting: str = "input") -> DataFrame:
    """Per-item RankNet and LambdaRank gradients at zero scores."""
    return RK.lambda_gradients(with_relevance(impressions(spark, folder)), None, "relevance", weighting)


def click_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@38 of held-out searches ranked by each property's training click rate."""
    train, test = _train_test(split_view(spark, folder))
    rates = FE.group_stats(train, ["prop_id"], ["click_bool"], ["mean"], 5)
    scored = FE.attach(test, rates, ["prop_id"]).withColumn("score", F.coalesce(F.col("click_bool_mean_by_prop_id"), F.lit(0.0)))
    return RK.ndcg_per_query(with_relevance(scored), "score", "relevance", NDCG_K).select("srch_id", "ndcg")


def position_corrected_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each property's clicks and bookings against what its places on the page would bring."""
    return RK.position_corrected_rates(impressions(spark, folder))


def score_network(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression scored by the stored ranking network."""
    net = NW.load_network(read_net_params(spark, folder), read_net_inputs(spark, folder))
    return NW.score(impressions(spark, folder), net).select("srch_id", "prop_id", "score")


def shortest_decimal(v: Column) -> Column:
    """The shortest plain decimal that reads back as the same double, such as ``0.0002`` or ``5.0``.

    Numbers of at most 4 decimals, such as prices, are put together from whole numbers.
    For others, of 15, 16 and 17 significant digits the first that reads back is taken.
    Numbers with more than 19 digits on either side of the point keep Spark's form.
    """
    parts = F.rint(F.abs(v) * 10000)
    short = (F.abs(v) < 1e10) & (parts / 10000 == F.abs(v))
    decimals = F.rtrim(F.lpad((parts.cast("long") % 10000).cast("string"), 4, "0"), F.lit("0"))
    joined = F.concat(F.when(v < 0, "-").otherwise(""), F.abs(v).cast("long").cast("string"), F.lit("."), F.when(decimals == "", "0").otherwise(decimals))
    texts = [F.format_string(f"%.{digits - 1}e", v) for digits in (15, 16, 17)]
    exact = F.coalesce(*(F.when(t.cast("double") == v, t) for t in texts))
    plain = F.regexp_replace(exact.try_cast("decimal(38,19)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(short, joined).when(plain.try_cast("double") == v, plain).otherwise(v.cast("string"))


def svmlight_lines(rows: DataFrame, features: Sequence[str], sparse: bool = True) -> DataFrame:
    """``label qid:Q i:v ...`` text per row; nulls (and zeros when sparse) are left out."""
    parts = []
    for i, f in enumerate(features, start=1):
        v = F.col(f).cast("double")
        keep = v.isNotNull() & (v != 0) if sparse else v.isNotNull()
        parts.append(F.when(keep, F.concat(F.lit(f" {i}:"), shortest_decimal(v))).otherwise(F.lit("")))
    line = F.concat(X.relevance().cast("string"), F.lit(" qid:"), F.col("srch_id").cast("string"), *parts)
    return rows.select("srch_id", "prop_id", line.alias("line"))


def export_svmlight(spark: SparkSession, folder: str, sparse: bool = True) -> DataFrame:
    """Write ranking rows as SVMlight text, each search contiguous in one file."""
    lines = svmlight_lines(impressions(spark, folder), SVMLIGHT_FEATURES, sparse)
    path = os.path.join(work_dir(spark, "svmlight"), "lines")
    # The impressions come with each search whole in one partition.
    lines.sortWithinPartitions("srch_id", "prop_id").select("line").write.mode("overwrite").text(path)
    return lines
