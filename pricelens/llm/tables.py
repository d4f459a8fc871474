"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder; the path may lie in any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, from ``folder`` or else from TOKENIZER_DIR.

    It is a few MB at most and travels to the tasks with their code, so
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


def let(value: Column, body: Any) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function a plain column expression would be computed
    again for every element.
    """
    return F.transform(F.array(value), body)[0]


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet in a new folder and read it back, so it is computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finite_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and ``others`` of the rows whose vector holds finite numbers only."""
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), *others)
    # A null or NaN entry, and no finite one, fails the comparison.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter((F.size("embedding") > 0) & finite)


def vector_matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def returning_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, for ``mapInArrow``, with the memory that it freed handed back at its end.

    Python workers outlive their tasks, and what idle ones hold adds up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from task(batches)
        pa.system_memory_pool().release_unused()

    return run


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for tasks that hold several forms of each text at a time."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))
