"""Shuffle documents into shards, in two passes.

The first pass scatters the records with seeded hashes: each shard falls into
buckets small enough for a task's memory.  The second pass puts every bucket
into random order (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it.
A record's shard follows from its id and the number of shards alone, and one
more shard takes records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table
from pricelens.session import run_folder

SHARDS = 8
BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is the largest (rendezvous hashing); null keys have one too."""
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*draws)["shard"]


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all documents to ``path`` in random order, partitioned by shard, and return the written table.

    The table has ``doc_id``, ``text``, ``size`` (bytes of the text in UTF-8
    plus one), ``slot`` (the record's place in its shard, gapless from 0) and
    ``shard``.  A null text has size 1; null ids share a shard and are spread
    over its buckets like repeated rows, by their text.  An empty input writes
    an empty table.  Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    total = source.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    # The text joins the hash only where the id is missing, so that such rows spread as well.
    spread = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed + 1))
    placed = source.select("doc_id", "text", size.alias("size"), shard_of(F.col("doc_id"), shards, seed).alias("shard"), F.pmod(spread, F.lit(buckets)).alias("bucket"))

    # Slots of a bucket start after those of the shard's earlier buckets.
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    record = F.struct("doc_id", "text", "size")
    shuffled = (
        placed.repartition(shards * buckets, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.shuffle(F.sort_array(F.collect_list(record)), seed).alias("records"))
        .join(starts, ["shard", "bucket"])
        .select("shard", "start", F.posexplode("records").alias("at", "record"))
        .select("record.*", (F.col("start") + F.col("at")).alias("slot"), "shard")
    )
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its checksum as read back from the shard files."""
    written = write_shuffled_shards(read_table(spark, tables_dir, "documents"), run_folder(spark, "shards"))
    return written.select(
        "doc_id",
        "size",
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1, 7).alias("grown_shard"),
    )
