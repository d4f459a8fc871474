"""Find passages of benchmark items in documents (Wu-Manber search over words).

Texts are sequences of words, and every run of ``WINDOW`` words of an item is a
search string.  Blocks of two words index a shift table: a block that ends no
search string tells how many words the search may skip.  Where the shift is
zero, the block selects a bucket of search strings, and comparing the words
confirms or rejects each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, returning_memory, write_and_read
from pricelens.session import run_folder

WINDOW = 10

#: Bytes of benchmark text that one pass over the documents searches for; its tables take about 100 times as much memory.
PASS_BYTES = 2 << 20

# Every ASCII character but letters and digits separates words; A-Z count as a-z.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null text."""
    return (text or "").encode().translate(_AS_WORDS).split()


class PatternTables:
    """Shift table and buckets of search strings that have one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), length - end)
            self.buckets[words[-self.block :]][words] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list]]:
        """Start and item ids of every occurrence."""
        shifts, skip, length, block = self.shifts, self.skip, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            shift = shifts.get(last, skip)
            if shift:
                end += shift
                continue
            if items := self.buckets[last].get(tuple(words[end - length : end])):
                yield end - length, items
            end += 1


def build_tables(items: list[tuple[int, str]]) -> list[PatternTables]:
    """Tables for the search strings of (item_id, text) pairs, one for each length that occurs."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for item_id, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for window in {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else ():
            patterns[length][window].append(item_id)
    return [PatternTables(length, found) for length, found in sorted(patterns.items())]


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping or touching (start, end) runs."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _search_pass(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Add the occurrences of these items' search strings to those already found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = build_tables(items)
        for batch in batches:
            counts, all_runs, all_items = [], [], []
            for text, runs, found in zip(*(batch[c].to_pylist() for c in ("text", "runs", "items")), strict=True):
                words = words_of(text)
                spans, ids = [(r["first"], r["end"]) for r in runs or ()], set(found or ())
                for table in tables:
                    for start, hit in table.search(words):
                        spans.append((start, start + table.length))
                        ids.update(hit)
                counts.append(len(words))
                all_runs.append([{"first": a, "end": b} for a, b in merge_runs(spans)])
                all_items.append(sorted(ids, key=str))
            yield pa.record_batch(
                [batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(all_runs, _RUNS), pa.array(all_items, pa.list_(pa.int64()))],
                ["row", "text", "n_words", "runs", "items"],
            )

    return docs.mapInArrow(returning_memory(search), docs.schema)


def _search(docs: DataFrame, benchmark: DataFrame, pass_bytes: int) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``items`` to a table of ``row`` (anything) and ``text``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // pass_bytes))
    found = docs.select(
        "row",
        "text",
        F.lit(None).cast("long").alias("n_words"),
        F.lit(None).cast("array<struct<first: long, end: long>>").alias("runs"),
        F.lit(None).cast("array<long>").alias("items"),
    )
    folder = run_folder(docs.sparkSession, "benchmark-passes") if parts > 1 else ""
    for part in range(parts):
        if part:  # stored, so that no task holds the tables of two passes
            found = write_and_read(found, f"{folder}/{part}")
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        found = _search_pass(found, [tuple(r) for r in chosen.distinct().collect()])
    return found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where each document repeats a benchmark item.

    Returns one row per input row, repeated rows and null ids included:
    ``doc_id``, ``text``, ``n_words``, ``runs`` (word positions from ``first``
    up to but not including ``end``) and ``items`` (ids sorted as strings).
    Items of fewer than ``WINDOW`` words are searched whole; items without
    words or without an id, and documents without words, match nothing.  The
    benchmark travels to the tasks in parts of about ``pass_bytes``, each
    searched by a pass of its own.  Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("row"), F.col("text").cast("string").alias("text"))
    return _search(source, benchmark, pass_bytes).withColumnRenamed("row", "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    source = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return _search(source, benchmark, pass_bytes).filter(F.size("runs") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words hit by benchmark passages, and the items they come from, for every document."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col("items").cast("array<string>"), ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )
