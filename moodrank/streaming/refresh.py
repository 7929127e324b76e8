"""Derived tables that follow their streams: only subjects and searches with news are computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodrank.operators import network as NW
from moodrank.operators import panel as P
from moodrank.operators import ranking as RK
from moodrank.sources.tables import READING_SCHEMA
from moodrank.streaming.store import BatchStore

#: A reading as some delivery holds it; ``gone`` marks one that has moved to another subject.
VERSION_SCHEMA = T.StructType([*READING_SCHEMA.fields, T.StructField("delivery", T.IntegerType()), T.StructField("gone", T.BooleanType())])
PANEL_SCHEMA = T.StructType(
    [T.StructField("subject_id", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in P.PANEL_COLUMNS]
)
RANKING_SCHEMA = T.StructType(
    [T.StructField("srch_id", T.LongType()), T.StructField("prop_id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("rank", T.IntegerType())]
)
_READING = ["subject_id", "time", "variable", "value"]


def lag_schema(n_lags: int) -> T.StructType:
    lags = [T.StructField(c, T.DoubleType()) for c in P.feature_names(P.PANEL_COLUMNS, n_lags)]
    return T.StructType([*PANEL_SCHEMA.fields[:2], T.StructField("label", T.DoubleType()), *lags])


def refresh_panel(store: BatchStore, readings: DataFrame, delivery: int, label: str, n_lags: int) -> None:
    """Merge a batch of readings by reading_id and renew the panel and lag rows of the subjects it changes.

    A reading of a later delivery replaces that of an earlier one, whatever it held
    and whichever comes first.  The stored ids of the whole log are looked up, but
    values are read and panels built for changed subjects only.
    """

    def build(part) -> None:
        row = F.struct(*_READING).alias("row")
        new = readings.select("reading_id", F.lit(delivery).alias("delivery"), row, F.lit(False).alias("known"))
        log = store.rows("readings", VERSION_SCHEMA).where(~F.col("gone"))
        known = log.join(readings.select("reading_id").distinct(), "reading_id", "left_semi")
        known = known.select("reading_id", "delivery", row, F.lit(True).alias("known"))
        versions = new.union(known).groupBy("reading_id", "delivery", "row").agg(F.max("known").alias("known"))
        versions = part.noted("versions", versions)

        held = F.struct("delivery", "row")
        news = versions.groupBy("reading_id").agg(F.max(F.when(F.col("known"), held)).alias("before"), F.max(held).alias("now"), F.collect_set("row.subject_id").alias("subjects"))
        altered = news.where(~F.col("before.row").eqNullSafe(F.col("now.row")))
        subjects = altered.select(F.explode(F.array("before.row.subject_id", "now.row.subject_id")).alias("subject_id"))
        subjects = part.noted("subjects", subjects.where("subject_id is not null").distinct())
        left = news.select("reading_id", F.explode("subjects").alias("subject_id"), "now").where(F.col("subject_id") != F.col("now.row.subject_id"))
        left = left.select("reading_id", "subject_id", "now.row.time", "now.row.variable", "now.row.value", "now.delivery", F.lit(True).alias("gone"))
        fresh = versions.where(~F.col("known")).select("reading_id", "row.*", "delivery", F.lit(False).alias("gone"))
        fresh = fresh.unionByName(left)
        part.add("readings", fresh)

        own = store.rows("readings", VERSION_SCHEMA, store.buckets_of(subjects)).drop("part").unionByName(fresh)
        last = own.join(subjects, "subject_id", "left_semi").groupBy("subject_id", "reading_id").agg(F.max(F.struct("delivery", "gone", "time", "variable", "value")).alias("last"))
        merged = last.where(~F.col("last.gone")).select("reading_id", "subject_id", "last.time", "last.variable", "last.value")
        panel = P.with_day(P.build_panel(merged, "day")).select(PANEL_SCHEMA.fieldNames())
        panel = part.noted("built", panel)
        lags = P.lag_matrix(panel, P.PANEL_COLUMNS, n_lags).select(lag_schema(n_lags).fieldNames())
        part.replace(subjects, {"panel": panel, "lags": lags})

    store.change(label, build)


def updated_subjects(store: BatchStore) -> DataFrame:
    """Subjects that gain, lose or see altered a reading by a later delivery than the first."""
    versions = store.rows("readings", VERSION_SCHEMA).where(~F.col("gone")).select("reading_id", "delivery", F.struct(*_READING).alias("row"))
    first = versions.where("delivery = 0").select("reading_id", F.col("row").alias("first"))
    later = versions.where("delivery > 0").join(first, "reading_id", "left").where(~F.col("row").eqNullSafe(F.col("first")))
    return later.select(F.explode(F.array("row.subject_id", "first.subject_id")).alias("subject_id")).where("subject_id is not null").distinct()


def refresh_ranking(store: BatchStore, impressions: DataFrame, network: NW.Network, label: str) -> None:
    """Score the properties that a batch adds to searches and rank those searches anew over all they hold."""

    def build(part) -> None:
        scored = NW.score(impressions.dropDuplicates(["srch_id", "prop_id"]), network).select("srch_id", "prop_id", "score")
        scored = part.noted("scored", scored)
        ranked = store.current("ranking", RANKING_SCHEMA, store.buckets_of(scored)).drop("rank")
        fresh = part.noted("fresh", scored.join(ranked, ["srch_id", "prop_id"], "left_anti"))
        searches = fresh.select("srch_id").distinct()
        rows = ranked.join(searches, "srch_id", "left_semi").select(fresh.columns).unionByName(fresh)
        part.replace(searches, {"ranking": RK.rank_within_query(rows, "score").select(RANKING_SCHEMA.fieldNames())})

    store.change(label, build)
