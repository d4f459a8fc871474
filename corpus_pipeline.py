"""From raw documents to token ids: the corpus pipeline.

Documents pass the quality rules, lose their near duplicates and those with
benchmark passages, get surrogates for personal data, and are encoded.  Each
stage's result is stored as Parquet and read again by the next, so a restart
or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bpe, decontaminate, near_duplicates, quality, surrogates
from pricelens.llm.tables import read_table, tokenizer_json, write_and_read
from pricelens.session import run_folder


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failed lines from the others."""
    return _recounted(quality.clean_documents(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, run_folder(spark, "near-duplicates"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def hide_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data with surrogates, by the session's secret key."""
    return _recounted(surrogates.replace_personal_data(docs, surrogates.release_key(spark)))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encode_texts(docs, tokenizer_json(bpe.BYTE_BPE))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", hide_people),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder and return the last one's result."""
    root = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), f"{root}/stage-{number}")
    return docs
