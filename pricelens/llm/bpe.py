"""Byte-level BPE: encode texts to token ids and decode them again.

The merges of a word come off a priority queue ordered by merge rank; the
word's symbols form a doubly linked list, so a merge joins two neighbours in
constant time and queue entries that it made stale are skipped when they
surface.  Decoding concatenates the vocabulary strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.tables import in_slices, read_table, returning_memory, tokenizer_json

BYTE_BPE = "byte_bpe_50k.json"

#: Entries a word cache may hold before it starts afresh.
CACHE_ENTRIES = 400_000


class _Untidy(Exception):
    """A piece of text whose white space reaches beyond the piece."""


class _Cache(dict):
    """A dictionary that computes missing values and starts afresh when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[key] = value
        return value


class BytePairCodec:
    """Encoder and decoder of one byte-level BPE tokenizer file (given as its JSON text)."""

    def __init__(self, spec: str):
        tokenizer, parts = Tokenizer.from_str(spec), json.loads(spec)
        vocab = parts["model"]["vocab"]
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocab = vocab
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        self._special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._strings = self._vocabulary_bytes(vocab)
        self._words = _Cache(self._encode_word)
        self._pieces = _Cache(self._encode_piece)

    def _vocabulary_bytes(self, vocab: dict[str, int]) -> list[bytes]:
        # Byte-level vocabularies write each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        strings = [b""] * (1 + max([*vocab.values(), *self._special.values()]))
        for token, i in vocab.items():
            strings[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self._special.items():
            strings[i] = token.encode()
        return strings

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word, lowest rank first, ties from the left."""
        n, merges = len(symbols), self._merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(found[0], i) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            found = merges.get((symbols[i], symbols[j]))
            if found is None or found[0] != rank:
                continue  # stale: a neighbour was merged meanwhile
            symbols[i], symbols[j] = found[1], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((symbols[i], symbols[k])):
                    heappush(queue, (found[0], i))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], symbols[i]))):
                heappush(queue, (found[0], h))
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: str) -> bytes:
        return np.array(self.merge([self._vocab[c] for c in word]), "<u4").tobytes()

    def _encode_text(self, text: str) -> bytes:
        words = self._words
        return b"".join([words[word] for word, _ in self._split(text)])

    def _encode_piece(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Untidy
        return self._encode_text(" " + piece)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; special strings become their ids."""
        for content, i in self._special.items():
            if content in text:
                return int(i).to_bytes(4, "little").join(self.encode(part) for part in text.split(content))
        # A single space between other characters always starts a new word, so
        # the pieces between spaces can be looked up one by one.
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise _Untidy
            return self._encode_text(first) + b"".join(map(self._pieces.__getitem__, rest))
        except _Untidy:
            return self._encode_text(text)

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _codec(spec: str) -> BytePairCodec:
    """One codec for all tasks of a Python worker, so that words stay known."""
    return BytePairCodec(spec)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each document and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` (packed little-endian
    unsigned 32-bit integers) and ``decoded_text``.  A null text counts as
    empty and has no tokens.  Every input row gives one output row, repeated
    rows and null ids included; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in in_slices(batches):
            ids = [codec.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                ["doc_id", "n_tokens", "token_ids", "decoded_text"],
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(returning_memory(encode), "doc_id long, n_tokens long, token_ids binary, decoded_text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_json(BYTE_BPE))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))
