"""The corpus operators applied to the stored tables.

Every job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm import curriculum, decontaminate, hosts, language, lexical, lm, phrases, pivots, quality, sharding, simhash, toxicity, vectors
from moodrank.llm.storage import with_labels

#: Shards that the corpus is dealt to.
SHARDS = 16
#: Vocabulary of the language identifier, in the folder TOKENIZER_DIR.
PIECES = "piece_bpe_32k.model"
#: Weights of the sources at the start and at the end of training, taken in turn.
SOURCE_WEIGHTS = ((1.5, 0.5), (2.0, 2.0), (1.5, 4.5))
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Scores from which a document counts as good, and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _part(of: int) -> Column:
    """A fixed share of documents by doc_id, for holding some out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def _totals(labels: DataFrame) -> dict[int, int]:
    """Number of documents of each label, from which the models take the base rate."""
    return {r["label"]: r["count"] for r in labels.filter("label is not null").groupBy("label").count().collect()}


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents, stored as files, to shards of near equal bytes, moving as few bytes as possible."""
    docs = sharding.file_shard(_table(spark, folder, "documents"), SHARDS)
    docs = docs.withColumn("text_crc32", F.crc32("text"))
    placed = sharding.reshard(spark, docs, [1.0] * SHARDS, keep=["text_crc32"]).placement
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def language_model(spark: SparkSession, docs: DataFrame) -> language.LanguageModel:
    """Learn the languages of ``docs`` without those held out."""
    return language.fit(spark, docs.filter(_part(4) != 2), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter is held out of training to measure it."""
    docs = _table(spark, folder, "documents")
    found = language.identify(spark, docs, language_model(spark, docs))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and the standing of its host."""
    return hosts.judge(spark, _table(spark, folder, "pages"), URL_RULES)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training run takes from each document, in the order of first use."""
    mixed = curriculum.mix(spark, _table(spark, folder, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS)
    first = F.try_element_at("positions", F.lit(1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), first.alias("first_position")).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(spark, _table(spark, folder, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth is held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labels = labels.select("doc_id", F.col("quality").alias("label")).filter(_part(5) != 0)
    model = quality.fit(spark, with_labels(docs, labels, quality.FIT_DOCUMENTS), _totals(labels))
    found = quality.rate(spark, docs, model)
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding with those at a cosine of 0.95 or more, and the one kept of each group."""
    found = vectors.link_vectors(spark, _table(spark, folder, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words inside them and the items they come from."""
    found = decontaminate.benchmark_passages(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    listed = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a fifth is held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labels = labels.select("doc_id", F.col("toxic").alias("label")).filter(_part(5) != 0)
    model = toxicity.fit(spark, with_labels(docs, labels, toxicity.FIT_DOCUMENTS), _totals(labels))
    found = toxicity.rate(spark, docs, model)
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh is held out of training."""
    docs = _table(spark, folder, "documents")
    model = lm.fit(spark, docs.filter(_part(7) != 2))
    found = lm.score(spark, docs, model)
    return found.select("doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of two and three words in each language."""
    return phrases.collocations(spark, _table(spark, folder, "documents"), longest=3, least=10, covered=50, top=2_000)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical.best_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings with the largest inner product with every twentieth one."""
    rows = _table(spark, folder, "embeddings").select("vec_id", pivots.scaled("embedding", 64).alias("vector"))
    return pivots.top_products(spark, rows, rows.filter(F.col("vec_id") % 20 == 0), k=20)
