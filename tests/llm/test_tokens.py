"""Token encoders against the tokenizers library, and wavelet matrices against plain arrays."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm import bpe, wavelet
from pricelens.llm.tables import tokenizer_json

PIECES = ["a", "b", "The", " ", "  ", "\n", "\t", "'s", "'LL", "é", "é", "中", "1", "٣", "!", ".", "<|endoftext|>", "\x1c", " ", "ß", "Σ", "K", "🙂"]


def _texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 12))) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes():
    spec = tokenizer_json(bpe.BYTE_BPE)
    codec, library = bpe.BytePairCodec(spec), Tokenizer.from_str(spec)
    for text in [*_texts(3000, 1), "ab" * 5000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encode_texts_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (2, "", "z"), (2, "", "z")], "doc_id long, text string, n_tokens string")
    found = [tuple(r) for r in bpe.encode_texts(rows, tokenizer_json(bpe.BYTE_BPE)).select("doc_id", "n_tokens", "decoded_text").collect()]
    assert sorted(found, key=str) == sorted([(1, 0, ""), (None, 2, "a b"), (2, 0, ""), (2, 0, "")], key=str)
    assert bpe.encode_texts(rows.limit(0), tokenizer_json(bpe.BYTE_BPE)).count() == 0


def test_word_encoder_equals_the_library():
    spec = tokenizer_json(wavelet.WORD_BPE)
    encoder, library = wavelet.WordEncoder(spec), Tokenizer.from_str(spec)
    for text in _texts(3000, 2):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_encoder_encodes_many_texts_and_each_piece_once(monkeypatch):
    """Texts made up for the test, in Latin letters and others."""
    spec = tokenizer_json(wavelet.WORD_BPE)
    met = []
    encode_piece = wavelet.WordEncoder._encode_piece
    monkeypatch.setattr(wavelet.WordEncoder, "_encode_piece", lambda self, piece: met.append(piece) or encode_piece(self, piece))
    encoder, library = wavelet.WordEncoder(spec), Tokenizer.from_str(spec)
    texts = ["The river, the RIVER's mill; it's 1902!\n", "", " Ärger über\tmills... ", "中 river <|endoftext|>", *_texts(500, 4), "the river" * 50]
    assert encoder.encode_all([]) == []
    for _ in range(2):
        found = encoder.encode_all(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(met) == len(set(met)) and "river" in met


@pytest.mark.parametrize("n,top", [(0, 9), (1, 2), (513, 40), (3000, 40), (700, 100_000)])
def test_wavelet_matrix_equals_its_sequence(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, n, 37)] == ids[::37].tolist()
    for value in (0, 5, top - 1, top + 7):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places)
        assert [matrix.select(value, k) for k in range(len(places))][:20] == places.tolist()[:20]
        assert matrix.select(value, len(places)) == -1


def test_token_files_keep_order_and_ids(spark, scratch_dir):
    spec = tokenizer_json(wavelet.WORD_BPE)
    texts = {5: "Hello there.", 1: None, 3: "", 9: "the end " * 50}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    written = wavelet.write_token_shards(rows, f"{scratch_dir}/tokens", spec, shard_bytes=100)
    start = 0
    library = Tokenizer.from_str(spec)
    found = {r.doc_id: r for r in wavelet.read_documents(written).collect()}
    for doc_id in sorted(texts):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[doc_id].start, zlib.crc32(found[doc_id].token_ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert wavelet.read_documents(wavelet.write_token_shards(rows.limit(0), f"{scratch_dir}/none", spec)).count() == 0
