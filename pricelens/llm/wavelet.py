"""Store the token ids of documents as wavelet matrices, one file per shard.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit of an id,
highest first; every plane holds its bits in the order to which a stable
partition by all higher bits has brought them.  With counts of the ones before
each block of bits (rank), the planes answer which id stands at a position, how
often an id occurs, and where its k-th occurrence is, without decoding the rest.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pricelens.llm.tables import read_table, tokenizer_json, write_and_read
from pricelens.session import run_folder

WORD_BPE = "word_bpe_49k.json"
END_ID = 1

#: Bytes of text that a shard takes in the mean, and tokens that one matrix takes at most.
SHARD_BYTES = 8 << 20
MATRIX_TOKENS = 1 << 20

#: Pieces of words whose ids an encoder remembers.
CACHE_ENTRIES = 600_000

_BLOCK = 512  # bits between two stored counts


class WaveletMatrix:
    """A sequence of ids below 2**len(planes) as packed bit-planes with rank counts."""

    def __init__(self, length: int, planes: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [self._counts(p) for p in self.planes]
        self.zeros = [length - int(r[-1]) for r in self.ranks]

    @staticmethod
    def _counts(plane: np.ndarray) -> np.ndarray:
        """Ones before each block, and in all."""
        blocks = np.pad(plane, (0, -len(plane) % (_BLOCK // 8))).reshape(-1, _BLOCK // 8)
        return np.concatenate([[0], np.cumsum(np.bitwise_count(blocks).sum(axis=1, dtype=np.int64))])

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(np.max(ids, initial=0)).bit_length())
        planes, ids = [], np.asarray(ids, np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = ids & ids.dtype.type(1 << bit) != 0
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, bit = divmod(at, _BLOCK)
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8 :][: _BLOCK // 8], count=bit)
        return int(self.ranks[level][block]) + int(bits.sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at >> 3]) >> (7 - (at & 7)) & 1
            ones = self._rank(level, at)
            value, at = 2 * value + one, self.zeros[level] + ones if one else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id among the first ``end`` positions lie below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end``, or in all."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """The position of the k-th occurrence (from 0) of an id, or -1."""
        low, high = 0, self.length
        if k < 0 or k >= self.count(value):
            return -1
        while low < high:  # the shortest beginning that holds k + 1 occurrences
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle) > k else (middle + 1, high)
        return low - 1

    def decode(self) -> np.ndarray:
        """The whole sequence, as unsigned 32-bit integers."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[level]]
            above[ones] = ids[self.zeros[level] :] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids.astype(np.uint32)


def _joined(lists: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """What ``encode`` makes of each list's strings, one after another; each distinct string is encoded once."""
    strings = lists.flatten().dictionary_encode()
    encoded = encode(strings.dictionary).take(strings.indices)
    _, ends, data = encoded.buffers()
    ends = np.frombuffer(ends, np.int64)[lists.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data])


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and lower-cases.

    Such a tokenizer splits a text into runs of letters, single digits and runs
    of marks, each encoded by itself.  Texts in Latin letters are split here, many
    at a time, so that the library meets each of their pieces once; all others go
    to it whole.
    """

    # Neither "<", with which special strings start, nor letters that have more than one form.
    _plain = re.compile(r"[\t\n\r -;=-~À-įı-ž]*").fullmatch
    _piece = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+"

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._ids = lru_cache(CACHE_ENTRIES)(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece if piece.isascii() else self._as_bytes(piece)[0][0]
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, pieces.to_numpy(zero_copy_only=False)), pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return _joined(pc.ascii_split_whitespace(pc.replace_substring_regex(words, self._piece, r"\0 ")), self._encode_pieces)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as ``encode`` gives them."""
        plain = [bool(self._plain(text)) for text in texts]
        known = pa.array([text if p else "" for text, p in zip(texts, plain, strict=True)], pa.large_string())
        encoded = _joined(pc.ascii_split_whitespace(pc.utf8_lower(known)), self._encode_words).to_pylist()
        for at in np.flatnonzero(~np.array(plain, bool)):
            encoded[at] = array("I", self.tokenizer.encode(texts[at], add_special_tokens=False).ids).tobytes()
        return encoded


@lru_cache(1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that pieces stay known."""
    return WordEncoder(spec)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode all documents in ascending ``doc_id`` order and write one file per shard to ``path``.

    A file's rows are wavelet matrices of at most ``MATRIX_TOKENS`` tokens
    (more only if one document has more), each with the ids and token counts of
    its documents.  Every document ends with ``end_id``; a null text is empty
    and has only that.  Null ids come first; repeated ids follow in the order
    of their texts.  An empty input writes no matrix.  Other columns are
    ignored.  Returns the written table.
    """

    def matrix(ids: list, tokens: list[bytes]) -> pa.RecordBatch:
        built = WaveletMatrix.build(np.frombuffer(b"".join(tokens), "<u4"))
        row = {"doc_ids": ids, "lengths": [len(t) // 4 for t in tokens], "n_tokens": built.length, "planes": [p.tobytes() for p in built.planes]}
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), int(end_id).to_bytes(4, "little")
        ids, tokens, held = [], [], 0
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").to_pylist()
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encoder.encode_all(texts), strict=True):
                encoded += end
                if tokens and held + len(encoded) > 4 * MATRIX_TOKENS:
                    yield matrix(ids, tokens)
                    ids, tokens, held = [], [], 0
                ids.append(doc_id)
                tokens.append(encoded)
                held += len(encoded)
        if tokens:
            yield matrix(ids, tokens)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = source.repartitionByRange(max(1, -(-total // shard_bytes)), "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    built = ordered.mapInArrow(build, "doc_ids array<long>, lengths array<long>, n_tokens long, planes array<binary>")
    # Ranges are dealt to partitions in ascending order, so this number orders the matrices.
    return write_and_read(built.select(F.monotonically_increasing_id().alias("matrix"), "*"), path)


def read_documents(matrices: DataFrame) -> DataFrame:
    """Every document of a table of matrices: ``doc_id``, ``start`` (ids of all documents before it), ``token_ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"]).decode().astype("<u4")
                ends = np.cumsum(row["lengths"])
                parts = [ids[end - n : end].tobytes() for end, n in zip(ends.tolist(), row["lengths"], strict=True)]
                starts = pa.array(ends - row["lengths"] + row["start"], pa.int64())
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), starts, pa.array(parts, pa.binary())], ["doc_id", "start", "token_ids"])

    # One row for some million tokens: few enough for a running sum in one place.
    earlier = Window.orderBy("matrix").rowsBetween(Window.unboundedPreceding, -1)
    starts = matrices.select("matrix", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    return matrices.join(starts, "matrix").mapInArrow(decode, "doc_id long, start long, token_ids binary")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the shard files."""
    written = write_token_shards(read_table(spark, tables_dir, "documents"), run_folder(spark, "tokens"), tokenizer_json(WORD_BPE))
    return read_documents(written).select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
