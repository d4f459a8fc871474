"""Group near-duplicate documents: HyperMinHash candidates, links confirmed on full shingle sets.

Each document is sketched by registers: its shingle hashes fall into buckets,
and a register keeps the leading zeros and the next few bits of the smallest
hash of its bucket.  Documents that agree in all registers of a band are
compared: first by the similarity that their registers suggest, corrected for
chance agreement, then exactly.

Copies collapse before any comparison.  Within a band's group every member is
first compared with the most central one only; other pairs are compared only if
these links have not connected them already.  That happens within blocks that
hold the documents' full sets, so only links leave a block, and no more than it
takes to connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pricelens.llm.tables import in_slices, read_table, returning_memory, write_and_read
from pricelens.operators.joins import sized_broadcast
from pricelens.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

REGISTERS = 512
#: Bands see every four registers as one, and take four of those: 32 bands. A pair at the least similarity shares none with probability 5e-6.
FOLD, BAND = 4, 4
_REST_BITS = 55  # of a 64-bit hash, after the 9 that choose its register
_MANTISSA_BITS = 10

#: Documents of a band's group that one step compares with as many others.
BLOCK = 1000

#: Documents of larger groups bring their full sets, unless these are longer. Other likely pairs, a few for each document, are confirmed later.
SMALL_GROUP = 20
CARRIED_SHINGLES = 4000

#: Odd factors, one for each word of a shingle and one for the length of short texts.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's 5-word shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(len(words), SHINGLE_WORDS)
    if not n:
        return hashes
    windows = len(words) - n + 1
    mixed = np.full(windows, 0 if n == SHINGLE_WORDS else n, np.uint64) * _FACTORS[-1]
    for k in range(n):
        mixed += hashes[k : k + windows] * _FACTORS[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTORS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FACTORS[1]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_REST_BITS)


def registers_of(hashes: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket: leading zeros plus one, then mantissa bits; 0 for an empty bucket.

    The mantissa is inverted, so that a smaller hash always has a larger register.
    """
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    first = hashes[np.minimum(np.searchsorted(hashes, _STARTS), len(hashes) - 1)]
    filled = first >> np.uint64(_REST_BITS) == np.arange(REGISTERS, dtype=np.uint64)
    filled &= first >= _STARTS
    mantissa, exponent = np.frexp((first & np.uint64((1 << _REST_BITS) - 1)).astype(float))
    bits = np.maximum((2 * mantissa - 1) * (1 << _MANTISSA_BITS), 0).astype(np.int64)
    return np.where(filled, (_REST_BITS + 2 - exponent << _MANTISSA_BITS) - 1 - bits, 0).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of pairs (rows of registers) corrected for chance agreement, and its standard error at the threshold."""
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=1), 1)
    equal = ((a == b) & (a != 0)).sum(axis=1)
    edges = 0.5 ** np.arange(_REST_BITS + 1)

    def zeros(n: np.ndarray) -> np.ndarray:
        """Probability of each number of leading zeros for a bucket's smallest hash."""
        return -np.diff(1 - (1 - edges) ** (n[:, None] / REGISTERS), axis=1)

    by_chance = (zeros(n_a) * zeros(n_b)).sum(axis=1) / (1 << _MANTISSA_BITS)
    share = SIMILARITY_PERCENT / 100
    # The registers in use are a sample, without replacement, of the shingles that either text has.
    union = np.maximum((n_a + n_b) / (1 + share), used + 1)
    return (equal / used - by_chance) / (1 - by_chance), np.sqrt(share * (1 - share) / used * (union - used) / (union - 1)) + 1 / used


def _likely_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Pairs whose estimate is at most five standard errors below the threshold, so that no link is lost."""
    similarity, error = estimate_similarity(a, b, n_a, n_b)
    return similarity + 5 * error >= SIMILARITY_PERCENT / 100


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = [shingle_hashes(text) for text in batch["text"].to_pylist()]
        registers = [registers_of(s) for s in sets]
        bands = [r.reshape(-1, FOLD).max(axis=1).view(np.int64) for r in registers]
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in registers], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_digest", "registers", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = [shingle_hashes(text).tobytes() for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = _likely_similar(_registers(batch["registers_a"]), _registers(batch["registers_b"]), batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
        yield batch.filter(pa.array(similar)).select(["a", "b"])


def _is_linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingle hashes are similar enough."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents with different labels within rows of documents that share a band.

    A link gives both documents' labels one value, so each row has fewer links
    than members.  ``sure`` is false for likely pairs whose sets are too long to be here.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            band, members = batch["band"][row].as_py(), batch["members"][row].values
            ids, blocks, sizes = (members.field(c).to_numpy() for c in ("doc_id", "block", "n_shingles"))
            labels, sets = members.field("label").to_numpy().copy(), members.field("shingles")
            # A full set makes its registers again, which are not sent beside it.
            pairs = zip(sets, members.field("registers"), strict=True)
            registers = np.array([registers_of(np.frombuffer(x.as_buffer(), np.uint64)) if x.is_valid else np.frombuffer(r.as_buffer(), np.uint16) for x, r in pairs])
            bands = registers.reshape(len(ids), -1, FOLD).max(axis=2).view(np.int64)
            two_blocks = len(np.unique(blocks)) > 1
            found = []
            for k in range(len(ids)):
                others = np.flatnonzero((labels != labels[k]) & ((blocks > blocks[k]) if two_blocks else (np.arange(len(ids)) > k)))
                shorter, longer = np.minimum(sizes[others], sizes[k]), np.maximum(sizes[others], sizes[k])
                others = others[100 * shorter >= SIMILARITY_PERCENT * longer]
                # A pair counts in the first band that it shares.
                others = others[((bands[others] == bands[k]) & (bands[k] != 0)).argmax(axis=1) == band]
                if not len(others):
                    continue
                others = others[_likely_similar(registers[others], registers[k : k + 1], sizes[others], sizes[k : k + 1])]
                own = sets[k].as_buffer()
                for other in others:
                    its = sets[int(other)].as_buffer()
                    sure = own is not None and its is not None
                    if labels[other] == labels[k] or sure and not _is_linked(np.frombuffer(own, np.uint64), np.frombuffer(its, np.uint64)):
                        continue
                    found.append((*sorted((int(ids[k]), int(ids[other]))), sure))
                    if sure:
                        labels[labels == labels[other]] = labels[k]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], ["a", "b", "sure"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = zip(batch["shingles_a"], batch["shingles_b"], strict=True)
        keep = [_is_linked(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair)) for pair in sets]
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``wanted``; unless those are very many, they go to the texts and not the texts to them."""
    return docs.join(sized_broadcast(wanted.select("doc_id").distinct()), "doc_id", "left_semi")


def _likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that their registers suggest to be similar."""
    a = sketches.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("registers").alias("registers_a"))
    b = sketches.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("registers").alias("registers_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(returning_memory(_likely), "a long, b long")


def _links_across(members: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Links of documents that share a band but not a label; large groups are compared block by block."""
    counts = members.groupBy("band", "value").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(counts, ["band", "value"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    large = F.col("n") > SMALL_GROUP
    carried = _only(docs, placed.filter(large)).mapInArrow(returning_memory(_full_sets), "doc_id long, shingles binary")
    carried = carried.filter(F.octet_length("shingles") <= 8 * CARRIED_SHINGLES).dropDuplicates(["doc_id"])
    # Each block meets every other once; a block meets itself where both numbers are its own.
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    row = F.struct("doc_id", "label", "block", "n_shingles", "registers", "shingles")
    full = placed.join(sketches, "doc_id").join(carried, "doc_id", "left").withColumn("shingles", F.when(large, F.col("shingles")))
    full = full.withColumn("registers", F.when(F.col("shingles").isNull(), F.col("registers")))
    rows = full.groupBy("band", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.collect_list(row).alias("members"))
    return rows.select("band", "members").mapInArrow(returning_memory(_links_in_blocks), "a long, b long, sure boolean")


def _confirm(likely: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    likely = write_and_read(likely, f"{path}/likely")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = write_and_read(_only(docs, wanted).mapInArrow(returning_memory(_full_sets), "doc_id long, shingles binary"), f"{path}/sets")
    both = likely.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    both = both.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
    return write_and_read(both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(returning_memory(_linked), "a long, b long").distinct(), f"{path}/links")


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) of all nodes in a table of links ``a``, ``b``.

    Every step links each node to the smallest node near it; links that do not
    change any more are stars around the smallest node of each component.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    before, step = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        large = both.join(smallest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u <> v").distinct()
        lower = smallest(large)
        small = large.join(lower, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(lower.select("u", F.col("least").alias("v")))
        edges = write_and_read(small.filter("u <> v").distinct(), f"{path}/step-{step}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before, step = now, step + 1


def group_near_duplicates(docs: DataFrame, path: str) -> DataFrame:
    """Near-duplicate group of every document; ``path`` is a new folder for intermediate tables.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links reach, its own included) and ``kept``
    (whether the document is the one of its group that stays).  Documents
    without words link with nothing.  Rows without an id are left out of the
    comparison: they have no component and are kept.  Rows that repeat an id
    share its group.  Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = write_and_read(source.mapInArrow(returning_memory(_sketch), "doc_id long, n_shingles long, set_digest binary, registers binary, bands array<long>"), f"{path}/sketches")
    usable = sketches.filter("doc_id is not null and n_shingles > 0")
    first = usable.groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"))
    # Registers are read from the stored sketches where they are needed, so that they are neither moved nor stored for all documents again.
    unique = write_and_read(first.dropDuplicates(["doc_id"]), f"{path}/unique")

    def of_unique(column: str, rows: DataFrame = usable) -> DataFrame:
        key = ["set_digest", "doc_id"]
        return rows.select(*key, "n_shingles", column).join(unique, key, "left_semi").dropDuplicates(key).select("doc_id", "n_shingles", column)

    bands = of_unique("bands").select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")).filter("value <> 0")
    groups = bands.groupBy("band", "value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = write_and_read(bands.join(groups, ["band", "value"]), f"{path}/shared")
    # The document that shares most bands with others is the likeliest to link with all of a group.
    central = shared.join(shared.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id")
    top = F.max(F.struct("weight", (-F.col("doc_id")).alias("last"), "n_shingles")).alias("top")
    pivots = central.groupBy("band", "value").agg(top).select("band", "value", (-F.col("top.last")).alias("pivot"), F.col("top.n_shingles").alias("n_pivot"))
    members = write_and_read(shared.join(pivots, ["band", "value"]).filter("doc_id <> pivot"), f"{path}/members")
    sized = members.filter(100 * F.least("n_shingles", "n_pivot") >= SIMILARITY_PERCENT * F.greatest("n_shingles", "n_pivot"))
    to_pivots = sized.select(F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")).distinct()
    to_pivots = write_and_read(to_pivots, f"{path}/to-pivots")
    registers = of_unique("registers", _only(usable, to_pivots.select(F.explode(F.array("a", "b")).alias("doc_id"))))
    links = _confirm(_likely_pairs(to_pivots, registers), source, f"{path}/first")

    # Members that their group's central document did not connect are compared with the others.
    joined = connected_components(links, f"{path}/first-components")
    labelled = members.join(joined, members["doc_id"] == joined["node"], "left").select("band", "value", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    open_groups = labelled.groupBy("band", "value").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    rest = labelled.join(open_groups.select("band", "value"), ["band", "value"])
    rest = write_and_read(rest, f"{path}/rest")
    more = write_and_read(_links_across(rest, of_unique("registers", _only(usable, rest)), source), f"{path}/more")
    links = links.union(more.filter("sure").select("a", "b"))
    if not more.filter("not sure").isEmpty():
        links = links.union(_confirm(more.filter("not sure").select("a", "b").distinct(), source, f"{path}/second"))
    joined = connected_components(links, f"{path}/components")

    members = sketches.join(first.withColumnRenamed("doc_id", "copy_of"), "set_digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "copy_of")).otherwise(F.col("doc_id"))
    grouped = members.join(joined, members["copy_of"] == joined["node"], "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, path: str) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    The row with the smallest ``doc_id`` stays; rows without an id come last.
    Rows that repeat an id or have none are compared like all others.
    """
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows == n_ids:
        dropped = group_near_duplicates(docs, path).filter("not kept").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    # Another scan could number the rows differently, so they are stored with their numbers.
    numbered = write_and_read(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), f"{path}/rows")
    groups = group_near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), path).select(F.col("doc_id").alias("row"), "component_id")
    ids = numbered.select("row", F.col("doc.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), run_folder(spark, "near-duplicates"))
