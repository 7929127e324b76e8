"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.session import work_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so a lost executor costs no recomputation."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int, strata: str) -> DataFrame:
    """About ``rows`` rows of each value of ``strata``, chosen by a hash of ``key``.

    All rows are kept where there are fewer.  ``strata`` must be a column of few
    values, such as a label.
    """
    counts = df.groupBy(strata).count()
    share = counts.select(F.col(strata).alias("_stratum"), (F.lit(float(rows)) / F.col("count")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    kept = df.join(F.broadcast(share), F.col(strata) == F.col("_stratum")).filter(draw < F.col("_share"))
    return kept.drop("_stratum", "_share")


def with_labels(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``docs`` of about ``rows`` documents of each ``label``, chosen by a hash of doc_id.

    Only the chosen labels travel to the texts, which stay where they are; their
    number is bounded by ``rows``.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("label is not null")
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", rows, "label")), "doc_id")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
