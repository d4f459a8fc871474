"""Parquet tables with keyed upserts that a stop at any moment cannot damage.

Parquet has no primary keys or MERGE, so an upsert writes the batch and, beside
it, the other stored rows of the partitions that the batch touches.  Stored files are never replaced:

* ``data/load=<id>/<partition>=<value>/``: the partitions that one load wrote;
* ``log/``: which load holds each partition, one small file per load.

Readers see the newest logged load of each partition.  The log entry of a load
is a single file, put in place by one rename after its data is complete, so a
load takes effect whole or not at all.  A load that stopped leaves an unlogged
folder that no reader opens; running it again gives the same rows.

One writer per table is assumed.  Folders of replaced partitions stay for
``keep_replaced``, which keeps running readers safe.  After that the table that
wrote them deletes them on its next upsert, so a long-running stream holds a
bounded number.  Folders of earlier runs are left to the store's own expiry rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricelens import config
from pricelens.operators.joins import anti_join_null_safe, semi_join_null_safe, sized_broadcast
from pricelens.session import remove_own_folder, scratch

KEEP_REPLACED = dt.timedelta(hours=6)


class KeyedTable:
    """One table under ``path``: at most one row per ``keys``, partitioned by ``partition_col``.

    ``regroup`` shuffles each batch so that a partition gets few files.  Without
    it every task writes its own file per partition, which suits large batches of
    wide rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        partition_col: str,
        keep_replaced: dt.timedelta = KEEP_REPLACED,
        regroup: bool = True,
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.partition_col, self.keep_replaced, self.regroup = keys, partition_col, keep_replaced, regroup
        self.log_schema = StructType(
            [
                StructField("version", LongType()),
                StructField("load", StringType()),
                StructField("partition", schema[partition_col].dataType),
                StructField("basis", LongType()),
            ]
        )
        # Partitions that this object wrote, by load, and those of them that were replaced since, with the time.
        self._own: dict[str, set] = {}
        self._replaced: list[tuple[dt.datetime, str, object]] = []

    def create(self) -> None:
        """Start the table with an empty log if it does not exist."""
        self.spark.createDataFrame([], self.log_schema).write.mode("ignore").parquet(f"{self.path}/log")

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(self.log_schema).parquet(f"{self.path}/log")

    def version(self) -> int:
        """Number of the newest load; 0 for an empty table."""
        return self._entries().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def basis(self) -> int | None:
        """The newest ``basis`` that a load was given, such as the version of the table it was derived from."""
        return self._entries().agg(F.max("basis")).first()[0]

    def _current(self, version: int | None = None) -> dict:
        """The load that holds each partition (a short list: calendar months), now or at an earlier version."""
        log = self._entries() if version is None else self._entries().where(F.col("version") <= version)
        newest = log.groupBy("partition").agg(F.max_by("load", "version").alias("load"))
        return {r["partition"]: r["load"] for r in newest.collect() if r["load"]}

    def _folder(self, load: str, partition: object) -> str:
        return f"{self.path}/data/load={load}/{self.partition_col}={'__HIVE_DEFAULT_PARTITION__' if partition is None else partition}"

    def _scan(self, loads: dict) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        folders = [self._folder(load, partition) for partition, load in loads.items()]
        stored = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*folders)
        return stored.select(*self.schema.names)

    def read(self) -> DataFrame:
        """The rows of the newest load of every partition; filters on the partition column prune folders."""
        return self._scan(self._current())

    def changes(self, since: int, columns: list[str]) -> DataFrame | None:
        """Keys and partitions of the rows that were added, removed or changed in ``columns`` after a version.

        ``removed`` tells the keys that have no row any more.  Only partitions loaded since then are read.  None if the earlier rows have been deleted.
        """
        before, now = self._current(since), self._current()
        moved = [p for p in before.keys() | now.keys() if before.get(p) != now.get(p)]
        try:
            earlier = self._scan({p: before[p] for p in moved if p in before})
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        rows = self._scan({p: now[p] for p in moved if p in now}).withColumn("_sign", F.lit(1))
        rows = rows.unionByName(earlier.withColumn("_sign", F.lit(-1)))
        # An unchanged row counts once for and once against.
        key = [*self.keys, self.partition_col]
        differing = rows.groupBy(*key, *columns).agg(F.sum("_sign").alias("_sign")).where("_sign <> 0")
        return differing.groupBy(*key).agg((F.max("_sign") < 0).alias("removed"))

    def upsert(self, batch: DataFrame, deleted: DataFrame | None = None, basis: int | None = None) -> None:
        """Replace stored rows by key with ``batch`` (one row per key) and remove the keys in ``deleted``.

        Both change nothing when they are empty.  The batch is computed once,
        straight into the new load; its keys are then read back from there.
        """
        load = uuid.uuid4().hex
        folder = f"{self.path}/data/load={load}"
        batch = batch.select(*self.schema.names)
        self._write(batch.hint("rebalance", self.partition_col) if self.regroup else batch, folder)
        changed = self._written(folder).select(*self.keys, self.partition_col)
        with scratch(self.spark) as keep:
            if deleted is not None:
                changed = keep(changed.unionByName(deleted.select(*changed.columns)))
            touched = [r[0] for r in changed.select(self.partition_col).distinct().collect()]
            if not touched:
                remove_own_folder(self.spark, folder)
                return
            loads = self._current()
            replaced = {p: loads[p] for p in touched if p in loads}
            if replaced:
                self._write(self._staying(replaced, changed, keep).hint("rebalance", self.partition_col), folder)
        filled = set(touched)
        if deleted is not None:  # a partition may have lost all its rows
            filled = {r[0] for r in self._written(folder).select(self.partition_col).distinct().collect()}
        self._log([(self.version() + 1, load if p in filled else None, p, basis) for p in touched])
        self._expire(load, filled, replaced)

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("append").partitionBy(self.partition_col).parquet(folder)

    def _written(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _staying(self, loads: dict, changed: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The rows of these partitions whose key is not in ``changed``.

        A long list of keys is compared with the stored keys alone.  Mostly it
        covers whole partitions, so few rows are left to fetch, and the others
        are never moved.
        """
        if changed.count() <= config.BROADCAST_MAX_ROWS:
            return anti_join_null_safe(self._scan(loads), F.broadcast(changed), self.keys)
        stored = self._scan(loads).select(*self.keys, self.partition_col)
        left = keep(anti_join_null_safe(stored, changed.hint("merge"), self.keys))
        mixed = {r[0] for r in left.select(self.partition_col).distinct().collect()}
        return semi_join_null_safe(self._scan({p: load for p, load in loads.items() if p in mixed}), sized_broadcast(left), self.keys)

    def _log(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, self.log_schema).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _expire(self, load: str, filled: set, replaced: dict) -> None:
        """Delete partitions that this object wrote and that were replaced long enough ago."""
        now = dt.datetime.now()
        self._own[load] = filled
        self._replaced += [(now, old, p) for p, old in replaced.items() if old in self._own]
        expired = [r for r in self._replaced if now - r[0] >= self.keep_replaced]
        self._replaced = [r for r in self._replaced if now - r[0] < self.keep_replaced]
        for _, old, partition in expired:
            self._own[old].discard(partition)
            remove_own_folder(self.spark, self._folder(old, partition) if self._own[old] else f"{self.path}/data/load={old}")
