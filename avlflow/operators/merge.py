"""Keyed tables maintained by merging, stored as an append-only version log.

Each merge appends only the rows that change: inserts and updates carry
their new values, deletes a tombstone.  Versions are folders
(``base=B/version=N``), so a merge never rewrites or removes earlier files, and the
current table is the latest version of every key that is not a tombstone.
A merge that finds no change writes nothing.  ``compact`` starts a new base
from the current table; only the newest base is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class KeyedLog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema

    def _log(self) -> DataFrame | None:
        added = [("__deleted", T.BooleanType()), ("base", T.LongType()), ("version", T.LongType())]
        full = T.StructType(self.schema.fields + [T.StructField(n, t) for n, t in added])
        try:
            return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return None

    def newest(self) -> tuple[int, int]:
        """The newest base and its newest version, both 0 for a table never written."""
        log = self._log()
        # Both are folder names, so no column is read.
        last = log.agg(F.max(F.struct("base", "version"))).first()[0] if log is not None else None
        return (last["base"], last["version"]) if last else (0, 0)

    def current(self) -> DataFrame:
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        log = log.where(F.col("base") == self.newest()[0])
        latest = F.max("version").over(Window.partitionBy(*self.keys))
        return log.withColumn("__latest", latest).where((F.col("version") == F.col("__latest")) & ~F.col("__deleted")).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, base: int, version: int) -> None:
        placed = rows.withColumn("base", F.lit(base).cast("bigint")).withColumn("version", F.lit(version).cast("bigint"))
        placed.write.mode("append").partitionBy("base", "version").parquet(self.path)

    def append(self, changes: DataFrame) -> None:
        base, version = self.newest()
        self._write(changes, base, version + 1)

    def compact(self) -> None:
        """Write the current table as a new base.  Folders of older bases are no longer read and may be deleted."""
        self._write(self.current().withColumn("__deleted", F.lit(False)), self.newest()[0] + 1, 1)


def fingerprints(rows: DataFrame, group: str) -> DataFrame:
    """Row count and sum of row hashes of each group: equal for equal groups, whatever their order."""
    row = F.xxhash64(*[F.col(c) for c in rows.columns]).cast("decimal(38,0)")
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("h"))


def diff_rows(new: DataFrame, cur: DataFrame, keys: list[str]) -> DataFrame:
    """Rows to append so that ``cur`` becomes ``new``: changed or new rows, and tombstones."""
    values = [c for c in new.columns if c not in keys]
    n = new.select(*keys, *[F.col(c).alias(f"n_{c}") for c in values], F.lit(True).alias("__in_new"))
    o = cur.select(*keys, *[F.col(c).alias(f"o_{c}") for c in values], F.lit(True).alias("__in_cur"))
    j = n.join(o, keys, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    upsert = F.col("__in_new").isNotNull() & (F.col("__in_cur").isNull() | ~same)
    delete = F.col("__in_new").isNull()
    return j.where(upsert | delete).select(
        *keys,
        *[F.when(~delete, F.col(f"n_{c}")).alias(c) for c in values],
        delete.alias("__deleted"),
    )


def merge_latest(log: KeyedLog, incoming: DataFrame, order_cols: list[str]) -> int:
    """Keep, per key, the row that comes last by ``order_cols``; append only rows that win.

    Re-applying rows already merged changes nothing.
    """
    cur = log.current()
    key = log.keys
    inc = incoming.select(*key, F.struct(*[F.col(c) for c in order_cols]).alias("__o_new"), *[c for c in incoming.columns if c not in key])
    old = cur.select(*key, F.struct(*[F.col(c) for c in order_cols]).alias("__o_old"))
    wins = inc.join(old, key, "left").where(F.col("__o_old").isNull() | (F.col("__o_new") > F.col("__o_old")))
    changes = wins.select(*log.schema.fieldNames(), F.lit(False).alias("__deleted")).checkpoint()
    n = changes.count()
    if n:
        log.append(changes)
    return n
