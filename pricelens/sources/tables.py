"""Read the landed tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import config, schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` against its declared schema (no inference)."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan any Parquet dataset against a declared schema."""
    return spark.read.schema(schema).parquet(path)


def crypto_source(spark: SparkSession, folder: str) -> str:
    """The crypto provider's label: the one that the raw layer holds for the benchmark."""
    benchmark = read_table(spark, folder, "raw_prices").where(F.col("asset_symbol") == config.BENCHMARK)
    return benchmark.agg(F.min("source")).first()[0] or config.CHART_SOURCE
