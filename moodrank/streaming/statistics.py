"""Group statistics brought up to date from new rows instead of computed again.

Counts, means and squared deviations of old and new rows are merged.  A median cannot
be merged, so the values are kept in folders by group, and medians are found again for
the groups that gain rows, from those folders only.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodrank.operators import features as FE
from moodrank.streaming.store import BatchStore

#: Statistics of a value and the number of rows above which a group has them.
Wanted = tuple[Sequence[str], int]


def merged_moments(value: str) -> dict[str, Column]:
    """Count, mean and squared deviation of a value from those of two parts, ``<value>_*`` and ``_old_<value>_*``."""
    n, mean, spread = (F.col(f"{value}_{m}") for m in ("n", "mean", "spread"))
    old_n, old_mean, old_spread = (F.col(f"_old_{value}_{m}") for m in ("n", "mean", "spread"))
    old_n = F.coalesce(old_n, F.lit(0))
    both = (n > 0) & (old_n > 0)
    step = mean - old_mean
    return {
        f"{value}_n": n + old_n,
        f"{value}_mean": F.when(both, old_mean + step * n / (n + old_n)).otherwise(F.coalesce(mean, old_mean)),
        f"{value}_spread": F.when(both, spread + old_spread + step * step * n * old_n / (n + old_n)).otherwise(F.coalesce(spread, old_spread)),
    }


class GroupStatistics:
    """Statistics of ``values`` per group; group keys are never null."""

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, T.DataType], values: Mapping[str, Wanted]) -> None:
        self.keys, self.values = list(keys), dict(values)
        self.store = BatchStore(spark, root, self.keys)
        own = [T.StructField(k, t) for k, t in keys.items()]
        self.value_schema = T.StructType([*own, *[T.StructField(v, T.DoubleType()) for v in values]])
        moments = [T.StructField(f"{v}_{m}", t) for v in values for m, t in (("n", T.LongType()), ("mean", T.DoubleType()), ("spread", T.DoubleType()), ("median", T.DoubleType()))]
        self.schema = T.StructType([*own, T.StructField("rows", T.LongType()), *moments])

    def add(self, rows: DataFrame, label: str) -> None:
        """Count new rows in; those of a ``label`` that was added before are left out."""

        def build(part) -> None:
            given = part.noted("given", rows.select(*self.keys, *[F.col(v).cast("double").alias(v) for v in self.values]))
            groups = given.select(*self.keys).distinct()
            buckets = self.store.buckets_of(groups)
            moments = [(F.count(v).alias(f"{v}_n"), F.avg(v).alias(f"{v}_mean"), (F.var_pop(v) * F.count(v)).alias(f"{v}_spread")) for v in self.values]
            new = given.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("rows"), *[m for each in moments for m in each])
            old = self.store.current("statistics", self.schema, buckets)
            old = old.select(*self.keys, *[F.col(c).alias(f"_old_{c}") for c in old.columns if c not in self.keys])
            merged = {name: column for v in self.values for name, column in merged_moments(v).items()}
            merged["rows"] = F.col("rows") + F.coalesce("_old_rows", F.lit(0))
            new = new.join(old, self.keys, "left").withColumns(merged)

            if sought := [v for v, (stats, _) in self.values.items() if "median" in stats]:
                kept = self.store.rows("values", self.value_schema, buckets).drop("part").join(groups, self.keys, "left_semi")
                medians = FE.exact_medians(kept.select(given.columns).unionByName(given), self.keys, sought)
                new = new.join(medians.select(*self.keys, *[F.col(v).alias(f"{v}_median") for v in sought]), self.keys, "left")
            new = new.withColumns({f"{v}_median": F.lit(None).cast("double") for v in self.values if v not in sought})
            part.replace(groups, {"statistics": new.select(self.schema.fieldNames())})
            part.add("values", given)

        self.store.change(label, build)

    def table(self) -> DataFrame:
        """One row per group with its statistics, named as in :func:`moodrank.operators.features.group_stats`."""
        columns = []
        for v, (stats, least) in self.values.items():
            found = {"mean": F.col(f"{v}_mean"), "std": F.sqrt(F.try_divide(f"{v}_spread", f"{v}_n")), "median": F.col(f"{v}_median")}
            columns += [F.when(F.col("rows") > least, found[s]).alias(FE.stat_column(v, s, self.keys)) for s in stats]
        return self.store.current("statistics", self.schema).select(*self.keys, *columns)

    def changed_since(self, part: int) -> DataFrame:
        """Groups that later parts than ``part`` have changed."""
        groups = self.store.rows("groups", T.StructType(self.schema.fields[: len(self.keys)]))
        return groups.where(F.col("part") > part).select(*self.keys).distinct()


class ImpressionStatistics:
    """Several tables of group statistics over the same impressions, each search and property counted once."""

    def __init__(self, spark: SparkSession, root: str, columns: T.StructType, tables: Mapping[tuple[str, ...], Mapping[str, Wanted]]) -> None:
        self.seen = BatchStore(spark, os.path.join(root, "seen"), ["srch_id"])
        self.ids = T.StructType([columns["srch_id"], columns["prop_id"]])
        self.tables = {keys: GroupStatistics(spark, os.path.join(root, FE.table_name(keys)), {k: columns[k].dataType for k in keys}, values) for keys, values in tables.items()}

    def add(self, rows: DataFrame, label: str) -> None:
        """Count the impressions in that no earlier batch held."""
        wanted = dict.fromkeys(["srch_id", "prop_id", *[c for keys, table in self.tables.items() for c in (*keys, *table.values)]])

        def build(part) -> None:
            given = FE.unique_impressions(rows.select(*wanted))
            known = self.seen.rows("ids", self.ids, self.seen.buckets_of(given)).drop("part")
            new = part.noted("new", given.join(known, ["srch_id", "prop_id"], "left_anti"))
            for table in self.tables.values():
                table.add(new, label)
            part.add("ids", new.select("srch_id", "prop_id"))

        self.seen.change(label, build)
