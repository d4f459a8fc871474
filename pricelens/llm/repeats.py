"""Remove passages that repeat earlier text, byte for byte, across all documents.

Every ``WINDOW``-byte string belongs to the smallest hash of the 32-byte
strings inside it, wherever it occurs, so repeats can only lie in stretches of
text that share such a hash.  A stretch that equals an earlier one whole is
removed whole.  The others that share a hash go through a suffix array of the
collection, built column by column: each round adds one symbol in front of
every stretch and places the longer suffixes by the Burrows-Wheeler transform
of the round before.  Neighbours that agree in their first ``WINDOW`` bytes
are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, write_and_read
from pricelens.session import run_folder

WINDOW = 100
ANCHOR = 32
_SPAN = WINDOW - ANCHOR + 1  # 32-byte strings in a window; also the windows of a stretch at most

#: Bytes of text whose stretches one task matches, and stretches that one suffix array takes.
BUCKET_BYTES = 24 << 20
COLLECTION = 4000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * _ODD[5])


def _sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x = best(x[:-reach], x[reach:])
        reach *= 2
    return best(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, digest and place of every stretch of windows with one smallest hash.

    A place is the first window's start times 256, plus the number of windows,
    plus 128 if the stretch may repeat itself.
    """
    if len(data) < WINDOW:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)
    hashes = _BYTE[np.frombuffer(data, np.uint8)]
    for k in range(5):
        hashes = hashes[: -(1 << k)] * _ODD[k] + hashes[1 << k :]
    hashes = _mix(hashes)
    least = _sliding(hashes, _SPAN, np.minimum)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    if counts.max() > _SPAN:  # periodic text: cut its stretches
        parts = -(-counts // _SPAN)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, counts = np.repeat(starts, parts) + part * _SPAN, np.minimum(np.repeat(counts, parts) - part * _SPAN, _SPAN)
    keys = least[starts]
    # Two equal smallest hashes near each other: windows may repeat within the stretch.
    padded = np.concatenate([np.zeros(_SPAN - 1, np.uint64), least, np.zeros(_SPAN - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, _SPAN, np.maximum) == hashes)
    order = at[np.lexsort((at, hashes[at]))]
    near = (hashes[order[1:]] == hashes[order[:-1]]) & (order[1:] - order[:-1] < 2 * _SPAN)
    periodic = np.isin(keys, hashes[order[1:][near]]) if near.any() else np.zeros(len(keys), bool)
    last = starts + counts - 1 + _SPAN - 1
    digest = counts.astype(np.uint64)
    for k in range(0, 2 * WINDOW, ANCHOR):
        digest = _mix(digest + hashes[np.minimum(starts + k, last)])
    return keys, digest, starts * 256 + counts + 128 * periodic


def repeated_windows(segments: list[bytes], owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and start of every window that equals one with a smaller (owner, start), from a suffix array of the segments."""
    m, lengths = len(segments), np.array([len(s) for s in segments])
    # Symbols are bytes plus one; 0 stands before each segment.
    text = np.frombuffer(b"".join(segments), np.uint8)
    begins = np.cumsum(lengths) - lengths
    before = np.frombuffer(b"".join(segments), np.uint8).astype(np.uint16) + 1

    def symbol(active: np.ndarray, length: int) -> np.ndarray:
        """What precedes the suffixes of this length."""
        at = begins[active] + lengths[active] - length - 1
        return np.where(lengths[active] > length, before[np.maximum(at, 0)], 0).astype(np.uint16)

    everyone = np.arange(m)
    bwt, suffixes, places = symbol(everyone, 0), everyone * 256, everyone
    for length in range(1, lengths.max() + 1):
        active = np.flatnonzero(lengths >= length)
        rank = np.empty(len(bwt), np.int64)
        rank[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        places[active] = new = rank[places[active]] - np.count_nonzero(bwt == 0) + m
        old = np.ones(len(bwt) + len(active), bool)
        old[new] = False
        grown, named = np.empty(len(old), np.uint16), np.empty(len(old), np.int64)
        grown[old], grown[new] = bwt, symbol(active, length)
        named[old], named[new] = suffixes, active * 256 + length
        bwt, suffixes = grown, named
    segment, length = np.divmod(suffixes, 256)
    segment, length = segment[length >= WINDOW], length[length >= WINDOW]
    offset = lengths[segment] - length
    at = begins[segment] + offset
    same = np.zeros(len(at), bool)
    windows = np.lib.stride_tricks.sliding_window_view(text, WINDOW)
    for k in range(1, len(at), 50_000):
        stop = min(k + 50_000, len(at))
        same[k:stop] = (windows[at[k:stop]] == windows[at[k - 1 : stop - 1]]).all(axis=1)
    group, owner, start = np.cumsum(~same), owners[segment], starts[segment] + offset
    order = np.lexsort((start, owner, group))
    group, owner, start = group[order], owner[order], start[order]
    # Segments of one owner may overlap, so the same window can appear twice.
    first = np.searchsorted(group, group)
    repeat = (owner != owner[first]) | (start != start[first])
    return owner[repeat], start[repeat]


def _version(data: bytes) -> int:
    """What is added to the starts in a text, so that different texts with one id share no place."""
    return (crc32(data) & 0xFFFFFF) << 31


def _sample(buckets: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                data = text.encode()
                keys, digests, places = stretches(data)
                found.append((i, keys, digests, places + _version(data) * 256))
            if not found:
                continue
            keys, digests, places = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
            owners = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            filled = [b for b in range(buckets) if edges[b] < edges[b + 1]]
            parts = [pa.array([x[order[edges[b] : edges[b + 1]]].tobytes() for b in filled], pa.binary()) for x in (keys, digests, owners, places)]
            yield pa.record_batch([pa.array(filled, pa.int32()), *parts], ["bucket", "keys", "digests", "owners", "places"])

    return sample


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of one bucket that repeat others whole (no key), and those to compare (with their key)."""
    held = [[], [], [], []]
    for batch in batches:
        for column, values in zip(held, batch.columns[1:], strict=True):
            column += values.to_pylist()
    keys, digests, owners, places = (np.frombuffer(b"".join(c), t) for c, t in zip(held, (np.uint64, np.uint64, np.int64, np.int64), strict=True))
    if not len(keys):
        return
    order = np.lexsort((places, owners, digests, keys))
    keys, digests, owners, places = keys[order], digests[order], owners[order], places[order]
    # A row that occurs twice has each stretch twice at one place, which is no repeat.
    once = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]) | (places[1:] != places[:-1])])
    keys, digests, owners, places = keys[once], digests[once], owners[once], places[once]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    first = new_key | np.concatenate([[True], digests[1:] != digests[:-1]])
    different = np.bincount(np.cumsum(new_key) - 1, first)[np.cumsum(new_key) - 1]
    compare = first & ((different > 1) | (places & 128 > 0))
    for chosen, key in ((~first, None), (compare, keys.view(np.int64))):
        at = np.flatnonzero(chosen)
        for k in range(0, len(at), 100_000):
            part = at[k : k + 100_000]
            names = pa.nulls(len(part), pa.int64()) if key is None else pa.array(key[part])
            yield pa.record_batch([pa.array(owners[part]), pa.array(places[part] >> 8), pa.array(places[part] & 127), names], ["doc_id", "start", "windows", "key"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
            data = text.encode()
            version = _version(data)
            wanted = [w for w in wanted if w["start"] >> 31 == version >> 31]
            cut = [data[w["start"] - version : w["start"] - version + w["windows"] + WINDOW - 1] for w in wanted]
            yield pa.record_batch(
                [pa.array([w["key"] for w in wanted], pa.int64()), pa.array([doc_id] * len(cut), pa.int64()), pa.array([w["start"] for w in wanted], pa.int64()), pa.array(cut, pa.binary())],
                ["key", "doc_id", "start", "segment"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among segments sorted by key, a few thousand segments with whole keys at a time."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        owners, starts = repeated_windows(table["segment"].to_pylist(), table["doc_id"].to_numpy(), table["start"].to_numpy())
        order = np.lexsort((starts, owners))
        owners, starts = owners[order], starts[order]
        new = np.flatnonzero(np.concatenate([[True], (owners[1:] != owners[:-1]) | (starts[1:] > starts[:-1] + 1)])) if len(owners) else np.empty(0, int)
        ends = np.append(new[1:], len(owners))[: len(new)] - 1
        return pa.record_batch([pa.array(owners[new]), pa.array(starts[new]), pa.array(starts[ends] - starts[new] + 1)], ["doc_id", "start", "windows"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while held.num_rows > COLLECTION:
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[COLLECTION], "left")) or int(np.searchsorted(keys, keys[0], "right"))
            if cut == held.num_rows:
                break  # the last key may go on in the next batch
            yield solve(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield solve(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, all_spans = [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
            data, spans, parts, done = (text or "").encode(), [], [], 0
            version = _version(data) if runs else 0
            for run in sorted((r for r in runs or () if r["start"] >> 31 == version >> 31), key=lambda r: r["start"]):
                start = run["start"] - version
                end = min(start + run["windows"] + WINDOW - 1, len(data))
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                elif start < end:
                    spans.append({"start": start, "end": end})
            for span in spans:
                parts.append(data[done : span["start"]])
                done = span["end"]
            kept.append(b"".join([*parts, data[done:]]))
            all_spans.append(spans)
        yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(all_spans, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every byte that a ``WINDOW``-byte string covers which starts earlier, too.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same one.  Returns one row per input row: ``doc_id``, ``n_bytes`` (of
    the text in UTF-8; 0 for null), ``spans`` (removed byte ranges) and
    ``kept`` (the remaining bytes; cuts may fall inside a character).  Rows
    without an id stay whole.  A row that occurs twice does not repeat its twin:
    both keep the same bytes.  Different texts with one id are compared like
    documents of their own, in an order that depends on their content.
    ``path`` is a new folder for intermediate tables.  Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    usable = source.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    sampled = usable.mapInArrow(_sample(buckets), "bucket int, keys binary, digests binary, owners binary, places binary")
    matched = write_and_read(sampled.repartition(buckets, "bucket").mapInArrow(_match, "doc_id long, start long, windows long, key long"), f"{path}/matched")

    compare = matched.filter("key is not null").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "windows")).alias("wanted"))
    segments = usable.join(compare, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_cut_out, "key long, doc_id long, start long, segment binary")
    shares = segments.repartition(max(16, buckets), "key").sortWithinPartitions("key")
    windows = shares.mapInArrow(_compare, "doc_id long, start long, windows long")

    removed = matched.filter("key is null").drop("key").union(windows)
    runs = removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return source.join(runs, "doc_id", "left").select("doc_id", "text", n_bytes.alias("n_bytes"), "runs").mapInArrow(
        _remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeats of earlier text are removed."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), run_folder(spark, "repeats"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
