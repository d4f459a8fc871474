"""Write web pages as WARC archives and read archives back, in parallel.

A reader that starts in the middle of an archive finds records by their magic
line, which a payload may hold as well.  So tasks only propose records: each
magic line with the offset at which, by its length field, the next record must
start.  Following these links from the start of the file, by pointer jumping,
retains exactly the true records.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, write_and_read
from pricelens.operators.joins import sized_broadcast
from pricelens.session import run_folder

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of a string or binary in upper-case base32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, captured: dt.datetime | None = None) -> None:
    """Write one WARC record per page into the files of a new folder.

    ``captured`` is the time with zone at which the pages were fetched; without it, all count as fetched now.

    Of pages with equal payloads, the one with the smallest ``page_id`` is
    written as a response; the others revisit it and carry no payload again.
    A null html counts as empty; so does a null url.  A row without
    ``page_id`` is a response of its own, as is each repeated row of the
    smallest page.  An empty table gives an archive without records.  Other
    columns are ignored.
    """
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    source = source.withColumn("digest", base32_sha1("html"))
    firsts = source.filter("page_id is not null").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    one_line = F.regexp_replace("url", r"[\r\n]+", " ")
    date = (captured or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Payload-Length", F.octet_length("html").cast("string")),
        ("WARC-Target-URI", one_line),
        ("Content-Length", F.octet_length(payload).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    record = F.concat(F.lit(MAGIC), *lines, F.lit("\r\n"), payload)
    # A record ends with two line ends: those are the text format's separator here.
    source.join(sized_broadcast(write_and_read(firsts, f"{path}-copies")), "digest", "left").select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _keep_reachable(candidates: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one file that the chain of records from its start reaches."""
    candidates = candidates.sort_values("offset", ignore_index=True)
    offsets, n = candidates["offset"].to_numpy(), len(candidates)
    at = np.minimum(np.searchsorted(offsets, candidates["successor"].to_numpy()), n - 1)
    # The last entry, n, stands for the end of the chain.
    jump = np.append(np.where(offsets[at] == candidates["successor"], at, n), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = offsets[0] == 0
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return candidates[reached[:n]][["file", "offset"]]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files in a folder: ``file``, ``headers`` and ``payload``.

    Files are read in splits, so a file of any size is read by many tasks.
    ``headers`` is text with CRLF line ends and ``payload`` binary.  A file
    that doesn't start with a record has none; so has everything after a
    damaged length field.
    """
    magic = len(MAGIC)
    # Splits may differ from one scan to the next, so scans know a chunk by its content only.
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value", F.unhex(F.sha2("value", 256)).alias("content"))
    # A chunk is what follows a magic line, up to the next; the first chunk of a file is what precedes any.
    head = F.substring_index("value", RECORD_END, 1)
    length = F.try_element_at(F.regexp_extract_all(head, F.lit(r"(?im)^Content-Length:\s*(\d{1,18})\s*$"), 1), F.lit(1)).cast("long")
    sized = chunks.select("file", "block", F.monotonically_increasing_id().alias("row"), "content", F.octet_length("value").cast("long").alias("bytes"), (F.octet_length(head) + length + magic + 2 * len(RECORD_END)).alias("span"))
    in_file = Window.partitionBy("file").orderBy("block", "row")
    before = F.sum(F.col("bytes") + magic).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    placed = write_and_read(sized.select("file", "content", (before - magic).alias("offset"), "span"), run_folder(spark, "warc-offsets"))
    records = (
        placed.filter("span is not null and offset is not null")
        .select("file", "offset", (F.col("offset") + F.col("span")).alias("successor"))
        .groupBy("file")
        .applyInPandas(_keep_reachable, "file string, offset long")
        .select("file", "offset", F.lit(True).alias("true_record"))
    )
    # Chunks that start inside a payload belong to the record before them.
    start = F.last(F.when(F.col("true_record"), F.col("offset")), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    owned = placed.join(records, ["file", "offset"], "left").select("file", "content", "offset", start.alias("start"))
    # Most chunks are whole records; only the others meet each other, or are no part of any record.
    pieces = F.count("*").over(Window.partitionBy("file", "start"))
    owned = write_and_read(owned.withColumn("whole", F.col("start").isNotNull() & (pieces == 1)), run_folder(spark, "warc-pieces"))
    special = sized_broadcast(owned.filter("not whole").select("content").distinct())
    # A chunk that is a whole record here and a piece there goes to both places.
    values = chunks.join(special, "content", "left_semi").groupBy("content").agg(F.first("value").alias("value"))
    joined = (
        owned.filter("start is not null")
        .join(special, "content", "left_semi")
        .join(values, "content")
        .groupBy("file", "start")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
    )
    records = chunks.join(special, "content", "left_anti").select("file", "value").unionByName(joined.select("file", "value"))
    body_at = F.octet_length(head) + len(RECORD_END) + 1
    body = F.expr("cast(value as binary)")
    return records.select(
        "file",
        head.alias("headers"),
        F.substring(body, body_at, F.octet_length("value") - (body_at - 1) - len(RECORD_END)).alias("payload"),
    )


def header(name: str) -> Column:
    """The value of one header field, null where a record lacks it."""
    return F.nullif(F.regexp_extract("headers", rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1), F.lit(""))


def _page_id(name: str) -> Column:
    return F.regexp_extract(header(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells: payload, digest, and what a revisit refers to."""
    path = run_folder(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select(
        _page_id("WARC-Record-ID").alias("page_id"),
        header("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.when(header("WARC-Type") == "response", base32_sha1("payload")).otherwise(F.substring(header("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        _page_id("WARC-Refers-To").alias("refers_to"),
    )
