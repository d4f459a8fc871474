"""Quality counts, benchmark passages, toxicity and the whole pipeline, on documents made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import decontaminate, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _hits(text, items):
    """Positions of hit words and ids of found items, by comparing every window with every other."""
    words, hit, found = decontaminate.words_of(text), set(), []
    for item_id, item in items:
        pattern = decontaminate.words_of(item)
        length = min(decontaminate.WINDOW, len(pattern))
        starts = [
            i
            for i in range(len(words) - length + 1)
            if length and any(words[i : i + length] == pattern[k : k + length] for k in range(len(pattern) - length + 1))
        ]
        hit.update(i + k for i in starts for k in range(length))
        found += [item_id] * bool(starts)
    return sorted(hit), sorted(set(found), key=str)


def test_benchmark_passages_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["a", "b", "C", "ä,", "-"], k=draw.choice([0, 3, 9, 60, 400]))) for _ in range(60)]
    items = [(i, " ".join(draw.choices("ab", k=draw.choice([1, 4, 10, 12])))) for i in range(20)] + [(20, texts[5] + " b a"), (21, "")]
    # The last row occurs twice, and the other columns have names that the search uses itself.
    rows = [(i, t, i, "x") for i, t in enumerate([*texts, None, "b a " * 5000])]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs long, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i, *_hits(t, items)) for i, t, *_ in [*rows, rows[-1]])
    for pass_bytes in (1 << 20, 150):
        found = decontaminate.find_benchmark_passages(docs, benchmark, pass_bytes).collect()
        assert sorted((r.doc_id, [p for x in r.runs for p in range(x.first, x.end)], r["items"]) for r in found) == expected
    clean = decontaminate.drop_contaminated(docs, benchmark, 150)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [i for i, hit, _ in expected if not hit]
    assert decontaminate.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows) + 1


def _counts(text):
    """The counts of the base rules, by going through a text word by word and line by line."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = (text or "").split("\n")
    earlier = [x for i, x in enumerate(lines) if x.strip(" \t\n\v\f\r") and x in lines[:i]]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(earlier), len(repeated), failed


def test_quality_counts_equal_brute_force(spark):
    draw = random.Random(7)
    pieces = ["a", "b", "é", "#", "$x", "\u00a0", "😀", " ", "  ", "\t", "\n", "\n", "\r\n", "\x1c"]
    texts = ["".join(x + draw.choice(["", " "]) for x in draw.choices(pieces, k=draw.choice([0, 5, 40, 300]))) for _ in range(150)]
    texts += [None, "", " \n ", "one two three four five six seven eight " * 2, "a b c d e f g h i j " * 3000]
    # The last row occurs twice, and another column has the name of a count.
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, words string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = sorted(tuple(r) for r in quality.judge_quality(docs).select("doc_id", *columns).collect())
    assert found == sorted((i, *_counts(t)) for i, t, _ in [*rows, rows[-1]])
    assert quality.judge_quality(docs.limit(0)).count() == quality.clean_documents(docs.limit(0)).count() == 0


def test_toxicity_of_held_out_documents(spark, scratch_dir):
    # The insult is a made-up word.
    draw = random.Random(5)
    texts = [" ".join([*draw.choices([f"w{k}" for k in range(200)], k=30), *["zorgle"] * (i % 4 == 0)]) for i in range(800)]
    rows = [(i, t, "score") for i, t in enumerate(texts)] + [(800, None, "a"), (801, "", "a"), (None, "zorgle", "a"), (0, texts[0], "a")]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(800)] + [(3, None), (None, 1), (5000, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = toxicity.toxic_documents(spark, scratch_dir).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 800]
    assert 100 < len(held_out) < 300 and all(r.predicted == (r.doc_id % 4 == 0) for r in held_out)
    model = toxicity.train_model(spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).collect()} == {0.5}


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("aeioubdgklmnprst", k=draw.randint(3, 8))) for _ in range(3000)]
    clean = [" ".join(draw.choices(vocabulary, k=80)) + "." for _ in range(40)]
    item = " ".join(draw.choices(vocabulary, k=15))
    mail = "clara.berg@post.example"  # an invented address
    texts = {i: t for i, t in enumerate(clean)} | {
        100: clean[3],
        101: clean[4] + " Indeed.",
        102: f"{clean[5][:200]} {item} {clean[6][:200]}.",
        103: "too short",
        104: None,
        105: " ".join(draw.choices(vocabulary, k=60)) + f" {mail} wrote this.",
    }
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id", "n_tokens", "decoded_text", F.octet_length("token_ids").alias("n")).collect()}
    assert sorted(found) == [*range(40), 105]
    assert all(found[i].decoded_text == clean[i] and found[i].n == 4 * found[i].n_tokens > 0 for i in range(40))
    assert mail not in found[105].decoded_text and found[105].decoded_text.endswith(" wrote this.")
