"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """Tie the ends ``b`` of each node ``a`` and the node itself to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, for every linked id.

    ``links`` has long columns ``a`` and ``b``.  Stars around the least neighbour
    are drawn until nothing changes; every step is an aggregation and a join, so
    no component is ever gathered in one task.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(spark, links, "components"), None
    while True:
        both = links.union(links.select("b", "a"))
        large = _star(both).filter("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        starred = _star(large)
        small = starred.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.union(starred.select("a", F.col("m").alias("b"))).distinct()
        links = stored(spark, small, "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
