"""Tables that stream batches change group by group.

A batch adds a part to each table: its own rows, and the groups whose earlier rows
it replaces.  Readers take each group from the last part that names it.  A part counts
only once the batch is committed, in one small write at its end, and a committed batch
is not run again, so a stop at any moment neither loses nor repeats anything.  Nothing
is overwritten: other readers keep the parts that they began with.

Rows lie in folders by a hash of their group, so a batch reads back only folders that
hold its own groups.  After ``MOST_PARTS`` parts one batch writes all current rows
anew, and later readers start from there.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodrank.session import path_exists

#: Folders that the groups of a part are dealt to.
BUCKETS = 64
#: Parts that are read together before all rows are written anew.
MOST_PARTS = 32


def bucket(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class BatchStore:
    """Tables under ``root`` whose groups are told by the columns ``keys``; the first decides the folder."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]) -> None:
        self.spark, self.root, self.keys = spark, root, list(keys)

    def _commits(self) -> list[T.Row]:
        path = os.path.join(self.root, "commits")
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema("part int, label string, attempt string, whole boolean").parquet(path).orderBy("part").collect()

    def _parts(self) -> list[T.Row]:
        """Committed parts that are still read."""
        parts = self._commits()
        last = max((i for i, p in enumerate(parts) if p["whole"]), default=0)
        return parts[last:]

    def rows(self, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """All rows of the committed parts, with their ``part``; those of some ``buckets`` only, if given."""
        full = T.StructType([*schema.fields, T.StructField("part", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        folder = os.path.join(self.root, table)
        paths = [os.path.join(folder, f"part={p['part']}", f"attempt={p['attempt']}") for p in self._parts()]
        if not paths:
            return self.spark.createDataFrame([], full).drop("bucket")
        found = self.spark.read.schema(full).option("basePath", folder).parquet(*paths)
        return (found if buckets is None else found.where(F.col("bucket").isin(buckets))).drop("bucket", "attempt")

    def current(self, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """The rows of each group from the last part that names the group."""
        groups = self.rows("groups", T.StructType([schema[k] for k in self.keys]), buckets)
        last = groups.groupBy(*self.keys).agg(F.max("part").alias("part"))
        return self.rows(table, schema, buckets).join(last, [*self.keys, "part"]).select(schema.fieldNames())

    def buckets_of(self, groups: DataFrame) -> list[int]:
        """The buckets that hold these groups, at most ``BUCKETS``."""
        return [r[0] for r in groups.select(bucket(self.keys[0])).distinct().collect()]

    def change(self, label: str, build: Callable[[Batch], None]) -> None:
        """Let ``build`` write a part and commit it, unless the batch ``label`` is committed already."""
        commits = self._commits()
        if any(c["label"] == label for c in commits):
            return
        part, whole = len(commits), len(self._parts()) >= MOST_PARTS
        batch = Batch(self, part, uuid.uuid4().hex, whole)
        build(batch)
        done = self.spark.createDataFrame([(label, whole)], "label string, whole boolean").coalesce(1)
        done.write.parquet(os.path.join(self.root, "commits", f"part={part}", f"attempt={batch.attempt}"))


class Batch:
    """One part in the making."""

    def __init__(self, store: BatchStore, part: int, attempt: str, whole: bool) -> None:
        self.store, self.part, self.attempt, self.whole = store, part, attempt, whole

    def _path(self, table: str) -> str:
        return os.path.join(self.store.root, table, f"part={self.part}", f"attempt={self.attempt}")

    def _write(self, table: str, rows: DataFrame) -> None:
        keys = self.store.keys
        dealt = rows.withColumn("bucket", bucket(keys[0])).repartitionByRange("bucket", *keys)
        dealt.sortWithinPartitions("bucket", *keys).write.partitionBy("bucket").parquet(self._path(table))

    def noted(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows that this batch needs several times, written once and read back; later batches do not see them."""
        rows.write.parquet(self._path(name))
        return self.store.spark.read.schema(rows.schema).parquet(self._path(name))

    def add(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table that keeps all it was ever given."""
        self._write(table, self.store.rows(table, rows.schema).drop("part").unionByName(rows) if self.whole else rows)

    def replace(self, groups: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Give the ``groups`` new rows in some tables; a group without rows is gone."""
        keys = self.store.keys
        groups = groups.select(*keys).distinct()
        for table, rows in tables.items():
            if self.whole:
                rows = self.store.current(table, rows.schema).join(groups, keys, "left_anti").unionByName(rows)
            self._write(table, rows)
        if self.whole:
            groups = self.store.rows("groups", groups.schema).select(*keys).union(groups).distinct()
        self._write("groups", groups)
