"""Where jobs keep their written tables and checkpoints.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used where one result feeds several branches of a job (scalar subqueries,
    as-of lookups, rankings), so it is not recomputed per branch; it also cuts
    the lineage, so a lost executor does not recompute the whole chain.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of any store that Spark writes to; only for folders that this run made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Storage for the steps of a ``with`` block.

    Gives a function that computes a result once, into the shared checkpoint
    folder, and reads it back.  All of it is deleted when the block ends, so
    nothing that is read later may depend on it.
    """
    path = run_folder(spark, "scratch")

    def keep(df: DataFrame) -> DataFrame:
        part = f"{path}/{uuid.uuid4().hex}"
        df.write.parquet(part)
        return df.sparkSession.read.schema(df.schema).parquet(part)

    try:
        yield keep
    finally:
        remove_own_folder(spark, path)
