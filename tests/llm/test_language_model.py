"""The language model against direct counts, on texts made up for the test."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import language_model
from pricelens.llm.language_model import PartModel, Seating, expected_tables

WORDS = "the a old mill river ran past and stood by bridge children watched it from their mother".split()


def _texts(n: int) -> list[str]:
    random = np.random.default_rng(3)
    texts = []
    for _ in range(n):
        at, words = 0, []
        for _ in range(random.integers(1, 60)):  # each word has a few likely successors
            at = (3 * at + int(random.integers(3))) % len(WORDS)
            words.append(WORDS[at])
        texts.append(" ".join(words))
    return texts


def test_scores_of_learned_and_new_texts(spark, scratch_dir):
    texts = [*_texts(300), None, "", "  The\tMILL \n", "unheard words", "river " * 5000, "ÄRGER mill ärger"]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(7, texts[7], "x", 0), (None, texts[8], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, score int")
    learned = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    counts = Counter()
    tokens = [(i, (t or "").encode().lower().split() + [b" "]) for i, t, *_ in rows]
    for i, words in tokens:
        counts.update(words if i is None or i % 3 else [])
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (i or -1, len(w), sum(x in counts for x in w), total, round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w), 6))
        for i, w in tokens
    )
    for part_bytes in (1 << 24, 2000):  # one part, and many with copies
        found = language_model.score_texts(docs, learned, f"{scratch_dir}/{part_bytes}", part_bytes).collect()
        assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
        new = [r for r in found if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 300]
        assert sum(r.score for r in new) > 0.8 * sum(r.base_score for r in new)  # log probabilities are negative
        assert all(r.score < 0 for r in found)


def test_scoring_makes_no_row_for_each_text_and_part(spark, scratch_dir, monkeypatch):
    made = []
    score_parts = language_model._score_parts
    monkeypatch.setattr(language_model, "_score_parts", lambda *given: made.append(score_parts(*given)) or made[0])
    docs = spark.createDataFrame(list(enumerate(_texts(300))), "doc_id long, text string").coalesce(1)
    assert language_model.score_texts(docs, F.lit(True), scratch_dir + "/model", 4000).count() == 300
    assert 1 < made[0].count() <= len(WORDS) + 1  # one chunk of texts, and at most one part for each word


def test_nothing_to_learn_and_no_texts(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    (row,) = language_model.score_texts(docs, F.lit(False), f"{scratch_dir}/a").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == pytest.approx(0)
    assert language_model.score_texts(docs.limit(0), F.lit(True), f"{scratch_dir}/b").count() == 0


def test_chances_add_up_to_one(spark, scratch_dir):
    docs = spark.createDataFrame([(t,) for t in _texts(200)], "text string").withColumn("n_bytes", F.length("text").cast("long") + 1)
    counts = language_model.count_pairs(docs, 1, 0).cache()
    totals = language_model._first_totals(counts)
    seated = language_model._seat(counts, totals, 3, 2, 1 << 20).cache()
    totals = language_model._seated_totals(seated, totals, 3)
    model = PartModel(seated.first().asDict(), totals)
    every = np.arange(len(model.words) + 1)  # all words and one unknown
    for context in [*np.flatnonzero(totals.context_customers), 1]:
        assert model.probability(every, np.full(len(every), context)).sum() == pytest.approx(1)


def test_seats_settle_at_the_expected_number_of_tables():
    """Two customers share a table with a chance that can be worked out; many come close to the expectation used for crowds."""
    random = np.random.default_rng(1)
    opening = 0.4
    two = Seating(np.full(40_000, 2), 0.5, random)
    tables = [two.sweep(np.full(40_000, opening)).mean() for _ in range(5)][-1]
    assert tables == pytest.approx(1 + opening / (opening + 1 - 0.5), abs=0.01)
    ten = np.full(20_000, 10)
    first = expected_tables(ten.astype(float), np.full(20_000, opening), 0.5).mean()
    assert Seating(ten, 0.5, random).sweep(np.full(20_000, opening)).mean() == pytest.approx(first, rel=0.15)
