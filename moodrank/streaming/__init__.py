"""Structured Streaming ingest and running aggregates.

Sources are file streams with explicit schemas.  Deduplication keeps the seen
keys in the state store with no watermark, because a reading or a search may
arrive arbitrarily late and must still count exactly once; on a cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that this state lives off-heap.  Every query has a checkpoint, so a stopped
job resumes where it left off:

* append ingest writes through the file sink, whose commit log makes each
  micro-batch land exactly once;
* running aggregates use complete output mode; each micro-batch writes the
  full result into its own ``batch=<id>/attempt=<uuid>`` folder (nothing is
  ever overwritten), and the current result is the newest committed batch;
* results that change for a few keys at a time are kept in a ``store``, which
  replaces the groups that a batch touches and leaves the others alone.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodrank.session import is_folder, path_exists


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_pattern`` as a stream, in arrival order.

    If the pattern names a folder, as a table of many part files is, its files
    are the stream.
    """
    reader, table = spark.readStream.schema(schema), os.path.join(folder, file_pattern)
    if "*" not in file_pattern and is_folder(spark, table):
        folder = table
    else:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_append(rows: DataFrame, keys: Sequence[str], sink: str, checkpoint: str) -> StreamingQuery:
    """Append rows deduplicated by ``keys`` across all batches to a parquet table."""
    unique = rows.dropDuplicates(list(keys))
    return (
        unique.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_complete(result: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write the full aggregate of every micro-batch to its own committed folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(os.path.join(out, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}"))

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_batches(rows: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch and its number to ``work`` until the source is drained."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(work)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """The newest full result written by :func:`start_complete`; attempts cut short are passed over."""
    attempts = spark.read.parquet(out).select("batch", "attempt").distinct().orderBy(F.desc("batch"), "attempt")
    for batch, attempt in attempts.toLocalIterator():
        path = os.path.join(out, f"batch={batch}", f"attempt={attempt}")
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"no finished result in {out}")


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its source."""
    query.awaitTermination(timeout_s)


def daily_mood(readings: DataFrame) -> DataFrame:
    """Per subject and calendar day: count and mean of non-null mood readings, copies once."""
    mood = readings.where((F.col("variable") == "mood") & F.col("value").isNotNull()).dropDuplicates(["reading_id"])
    return mood.groupBy("subject_id", F.to_date("time").alias("day")).agg(F.count("value").alias("n"), F.avg("value").alias("mood_mean"))


def destination_counts(impressions: DataFrame) -> DataFrame:
    """Rows, clicks and bookings per destination and day, repeated rows once."""
    unique = impressions.dropDuplicates(["srch_id", "prop_id"])
    return unique.groupBy("srch_destination_id", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click_bool").cast("long").alias("clicks"), F.sum("booking_bool").cast("long").alias("bookings")
    )


def destination_searches(impressions: DataFrame) -> DataFrame:
    """Distinct searches per destination and day (a search shares both across its rows)."""
    unique = impressions.dropDuplicates(["srch_id"])
    return unique.groupBy("srch_destination_id", F.to_date("date_time").alias("day")).agg(F.count(F.lit(1)).alias("searches"))
