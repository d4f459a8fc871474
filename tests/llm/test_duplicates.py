"""Near duplicates and repeated passages against brute force, on texts made up for the test."""

import random

from pricelens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from pricelens.llm.repeats import remove_repeats


def _groups(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_equal_brute_force(spark, scratch_dir):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: "one two", 3: "One  two", 4: " \n "}
    for base in range(12):
        text = [draw.choice(words) for _ in range(draw.choice([6, 30, 120, 400]))]
        for _ in range(12):
            copy = list(text)
            for _ in range(draw.randint(0, len(text) // 25 + 1)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(rows, f"{scratch_dir}/a").collect()}
    assert found == _groups(texts)
    kept = drop_near_duplicates(rows, f"{scratch_dir}/b")
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, g) in found.items() if i == g)


def test_no_documents_and_no_ids(spark, scratch_dir):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    found = [tuple(r) for r in group_near_duplicates(rows, f"{scratch_dir}/a").collect()]
    assert sorted(found, key=str) == sorted([(None, 2, None, True), (None, 2, None, True), (1, 2, 1, True)], key=str)
    assert group_near_duplicates(rows.limit(0), f"{scratch_dir}/b").count() == 0


def test_one_row_of_each_group_stays_without_unique_ids(spark, scratch_dir):
    one, two, three = "a b c d e f", "g h i j k l", "m n o p q r"
    texts = [(None, one), (7, one), (7, one), (9, one), (None, two), (None, two), (7, three), (8, None)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, source string").repartition(3)
    kept = drop_near_duplicates(rows, f"{scratch_dir}/a")
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, one, "x"), (None, two, "x"), (7, three, "x"), (8, None, "x")], key=str)


def test_repeats_equal_brute_force(spark, scratch_dir):
    draw = random.Random(4)
    parts = ["".join(draw.choice("abcdé ") for _ in range(n)) for n in (20, 99, 100, 101, 170, 400)] + ["a" * 150, "ab" * 90, "abc" * 200]
    texts = {i: "".join(draw.choice(parts) + draw.choice(["", "x"]) for _ in range(draw.randint(0, 6))) for i in range(120)} | {200: None, 201: "z" * 3000}
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = remove_repeats(rows, f"{scratch_dir}/a", bucket_bytes=20_000).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert remove_repeats(rows.limit(0), f"{scratch_dir}/b").count() == 0


def test_a_row_that_occurs_twice_does_not_repeat_itself(spark, scratch_dir):
    draw = random.Random(5)
    first, second, third = ("".join(draw.choice("abcdefgh ") for _ in range(400)) for _ in range(3))
    # Id 3 has two different texts.
    texts = [(1, first), (1, first), (2, second + first), (2, second + first), (3, third), (3, "x" * 50 + third[::-1])]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(rows, f"{scratch_dir}/a").collect())
    assert found == sorted([(1, first), (1, first), (2, second), (2, second), *texts[4:]])


def test_different_texts_with_one_id_lose_only_their_own_repeats(spark, scratch_dir):
    draw = random.Random(6)
    shared, own, other = ("".join(draw.choice("abcdefgh ") for _ in range(400)) for _ in range(3))
    rows = spark.createDataFrame([(1, shared), (2, own), (2, other[:200] + shared + other[200:])], "doc_id long, text string")
    assert sorted(bytes(r.kept).decode() for r in remove_repeats(rows, f"{scratch_dir}/a").collect()) == sorted([shared, own, other])
