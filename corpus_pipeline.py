"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, folder of the stored tables) and returns a
DataFrame; ``run`` writes each result as Parquet and rereads it for the next
stage, so a lost executor never repeats an earlier stage.  All stages but the
last return documents with the columns they came with; the source mix adds each
copy's ``position`` in training, which the shards keep to.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm import curriculum, decontaminate, jobs, language, sharding, simhash
from moodrank.llm.storage import free_name, stored

#: Least probability of the found language for a document to stay.
SURE_LANGUAGE = 0.5


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a language that is likelier than all others together."""
    lang, sure = free_name(docs, "lang_pred"), free_name(docs, "score")
    found = language.identify(spark, docs, jobs.language_model(spark, docs), keep=docs.columns, named=(lang, sure))
    return found.filter((F.col(lang) != language.UNKNOWN) & (F.col(sure) >= SURE_LANGUAGE)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    groups = simhash.near_duplicates(spark, docs, shingle=3, bits=3)
    copies = stored(spark, groups.filter("doc_id <> component_id").select("doc_id"), "pipeline")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    hits = decontaminate.benchmark_passages(spark, docs, benchmark).filter("n_hit > 0").select("doc_id")
    return docs.join(stored(spark, hits, "pipeline"), "doc_id", "left_anti").select(docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source in its share, repeating documents where it is small, in the order of training."""
    return curriculum.training_order(curriculum.mix(spark, docs, jobs.SOURCE_WEIGHTS), docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus to shards of equal bytes, one after the other in the order of training, and say where each copy lies.

    ``folder`` is where the shard's files are; it is null for a shard that needed no change
    and stays in the files of the stage before.  Far moves cost more than several near
    ones, so no document overtakes another shard.
    """
    shard = np.arange(jobs.SHARDS)
    cost = (shard[:, None] - shard) ** 2.0
    done = sharding.reshard(spark, sharding.file_shard(docs, jobs.SHARDS), [1.0] * jobs.SHARDS, cost, keep=["position"], order="position")
    path = F.concat(F.lit(f"{done.files}/shard="), F.col("shard").cast("string"))
    return done.placement.withColumn("folder", F.when(F.col("shard").isin(done.changed), path))


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", in_training_order),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
