"""Quality, shards, benchmark passages, surrogates, toxicity and archives, on rows made up for the test."""

import itertools
import re
import time
import zlib

import numpy as np

from pricelens.llm import decontaminate, quality, sharding, surrogates, toxicity, warc

PROSE = "The river ran past the old mill and the children watched it from the bridge while their mother read a book."

MORE = "At noon some of them ran home for bread, cheese and cold tea, but two stayed until the sun went down."


def test_quality_removes_lines_and_rejects_documents(spark):
    menu = "Home | News | Sport | Shop | Contact"
    rows = [(1, f"{PROSE}\n{MORE}\n{menu}", "a"), (2, f"{menu}\n" * 9, "b"), (3, "too short", "c"), (4, None, "d"), (5, "same words " * 30, "e"), (None, PROSE, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, None: True}
    assert found[1].cleaned_text == f"{PROSE}\n{MORE}"
    assert (found[5].n_words, found[5].n_repeat_words, found[2].n_dup_lines, found[2].n_symbols) == (60, 60, 8, 36)
    assert sorted((r.doc_id or 0, r.kept) for r in quality.clean_documents(docs).collect()) == [(0, "f"), (1, "a")]


def test_prose_may_mention_boilerplate_phrases(spark):
    prose = f"{PROSE} She read more books than he did, and the mill was powered by the river. {MORE}"
    furniture = ["Click here", "© 2024 Mill Press. All rights reserved.", "Read more | Privacy policy", "We use cookies. Read our privacy policy and terms of use."]
    words = ["He spread more butter", "They were empowered by it"]
    docs = spark.createDataFrame([(1, prose), (2, "\n".join([PROSE, *furniture, MORE, *words]))], "doc_id long, text string")
    found = {r.doc_id: (r.kept, r.cleaned_text) for r in quality.judge_quality(docs).collect()}
    assert found == {1: (True, prose), 2: (True, "\n".join([PROSE, MORE, *words]))}


def test_shards_are_gapless_and_grow_into_the_new_one(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "x" * i if i % 7 else None) for i in range(500)] + [(None, "a"), (3, "xxx")], "doc_id long, text string")
    found = sharding.write_shuffled_shards(docs, f"{scratch_dir}/a", shards=4, bucket_bytes=5000).withColumn("grown", sharding.shard_of(sharding.F.col("doc_id"), 5, 7)).collect()
    assert len(found) == 502 and all(r.grown in (r.shard, 4) for r in found)
    for _, rows in itertools.groupby(sorted(found, key=lambda r: (r.shard, r.slot)), key=lambda r: r.shard):
        assert [r.slot for r in rows] == list(range(sum(1 for r in found if r.shard == _)))
    assert sharding.write_shuffled_shards(docs.limit(0), f"{scratch_dir}/b").count() == 0


def test_benchmark_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"So: {item.upper()}, done"), (2, item[4:]), (3, "short item"), (4, None), (5, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (9, "Short ITEM!"), (8, "?"), (None, "one two three"), (7, None)], "item_id long, text string")
    for pass_bytes in (1 << 20, 20):
        found = {r.doc_id: ([(x.first, x.end) for x in r.runs], r["items"]) for r in decontaminate.find_benchmark_passages(docs, benchmark, pass_bytes).collect()}
        assert found == {1: ([(1, 12)], [10]), 2: ([(0, 10)], [10]), 3: ([(0, 2)], [9]), 4: ([], []), 5: ([], [])}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [4, 5]


def test_surrogates_permute_within_groups():
    keyed = surrogates.Surrogates("key")
    for sizes, group in itertools.product([(5,), (3, 4), (2, 2, 3)], [lambda x: None, lambda x: sum(x) % 2]):
        every = list(itertools.product(*map(range, sizes)))
        images = [keyed.permute("t", x, sizes, group) for x in every]
        assert len(set(images)) == len(every)
        assert all(x != y and group(x) == group(y) for x, y in zip(every, images, strict=True))


def test_surrogates_keep_form_and_identity(spark):
    # Invented people and numbers.
    text = "Mr. John Smith (john.smith@acme.example) called +1 (476) 555-6291, or 476-555-6291. Smith paid with 4111 1111 1111 1111 from 8.8.8.8."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "In 2024-01-02 nothing happened.")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert found[2] is None and found[3] == "In 2024-01-02 nothing happened."
    new = re.fullmatch(r"Mr\. (\w+) (\w{5}) \((\w{4}\.\w{5}@\w{4}\.example)\) called \+1 \((\d{3})\) (\d{3}-\d{4}), or (\S+)\. (\w+) paid with ((?:\d{4} ?){4}) from (\S+)\.", found[1])
    assert new and new[2] == new[7] != "Smith" and new[6] == f"{new[4]}-{new[5]}" and surrogates.has_valid_checksum(new[8])
    assert not any(x in found[1] for x in ("Smith", "john", "6291", "4111 1111", "8.8.8.8"))


def test_assigned_secrets_get_surrogates():
    # Invented secrets.
    keyed = surrogates.Surrogates("key")
    digits = "9233a8ecf7c5b09fe4b6b82bc439e9329b10c2d7"
    for before, secret, after in [
        ('token = "', digits, '"'),
        ('TOKEN = "', digits.upper(), '"##'),
        ("{'api_key': '", "Zq8-xPlmn_wTr55v", "'}"),
        ("db_password: str = '", "violet-otter-jumps", "'"),
        ("export API_KEY=", "k3J9fQ2mX7bR1tLw8ZpV", "\n"),
    ]:
        new, entities = keyed.rewrite(before + secret + after)
        found = new[len(before) : len(new) - len(after)]
        assert new == before + found + after and [e["kind"] for e in entities] == ["credential"]
        assert len(found) == len(secret) and found != secret and found[:8] != secret[:8]
    assert re.fullmatch("[0-9a-f]{40}", keyed.rewrite(f'token = "{digits}"')[0][9:-1])
    for code in ('token = "<unk>"', "token = read_token(path)", 'secret = "none"', "The secret: nobody knew."):
        assert keyed.rewrite(code) == (code, [])


def test_phone_numbers_of_each_language():
    # Invented numbers, each in several forms.
    keyed = surrogates.Surrogates("key")
    for forms in [
        ("+1 (476) 555-6291", "476-555-6291"),
        ("+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "0044 20 7946 0958"),
        ("+49 30 1234567", "030 1234567", "030/1234567", "(030) 1234567", "+49301234567"),
        ("+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "0123456789"),
        ("+34 612 34 56 78", "612 34 56 78", "612 345 678"),
    ]:
        subscribers = set()
        for form in forms:
            new, entities = keyed.rewrite(f"Tel: {form}, or write.")
            assert [(e["kind"], e["start"]) for e in entities] == [("phone", 5)], form
            found = entities[0]["surrogate"]
            assert new == f"Tel: {found}, or write." and re.sub(r"\d", "0", found) == re.sub(r"\d", "0", form)
            assert found[:3] == form[:3] or form[0] not in "+"
            subscribers.add(re.sub(r"\D", "", found)[-8:])
        assert len(subscribers) == 1 and subscribers != {re.sub(r"\D", "", forms[0])[-8:]}
    for text in ("On 01.02.2024 at 03:04", "2024-01-02 03:04:05", "05/06/2023", "0.12345678", "Jan 02 2024 03:04"):
        assert keyed.rewrite(text) == (text, [])


def test_one_person_keeps_one_surrogate():
    # Invented people.
    new, entities = surrogates.Surrogates("key").rewrite("Mary Smith came. Then Mary left, and Smith's dog with her. Anna stayed.")
    found = re.fullmatch(r"(\w+) (\w+) came\. Then (\w+) left, and (\w+)'s dog with her\. (\w+) stayed\.", new)
    assert found and found[1] == found[3] != "Mary" and found[2] == found[4] != "Smith"
    # Mary may have become Anna, so the other Anna has a new name as well.
    assert found[5] not in ("Anna", found[1])
    assert [e["kind"] for e in entities] == ["given_name", "surname", "given_name", "surname", "given_name"]


def test_toxicity_learns_insults_but_not_group_names():
    # Insults are made-up words, and one group is named more often in abuse.
    draw = np.random.default_rng(0)
    texts, labels = [], []
    for i in range(600):
        words = {f"w{k}".encode() for k in draw.integers(0, 300, 20)}
        toxic = i % 4 == 0
        words |= {b"zorgle"} if toxic else set()
        words |= {b"muslims"} if draw.random() < (0.6 if toxic else 0.02) else set()
        texts.append(words)
        labels.append(int(toxic))
    model = toxicity.ToxicityModel.fit(texts, np.array(labels))
    assert model.score({b"zorgle", b"w1"}, {}) > 0.5
    assert model.score({b"muslims", b"w1"}, {}) < 0.1
    assert abs(model.weights[b"muslims"]) < 0.1 * toxicity.ToxicityModel.fit(texts, np.array(labels), fairness=0).weights[b"muslims"]


def test_archives_round_trip(spark, scratch_dir):
    fake = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\n"
    pages = [(1, "u", fake), (2, None, None), (3, "u\r\nWARC/1.0\r\n", ""), (4, "u", fake), (5, "u", "\r\n\r\n" * 3), (6, "q", "WARC/1.0\r\n" * 999), (None, "x", "é")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch_dir}/a")
    found = {warc_id: (kind, zlib.crc32(data)) for warc_id, kind, data in warc.read_archive(spark, f"{scratch_dir}/a").select(warc.header("WARC-Record-ID"), warc.header("WARC-Type"), "payload").collect()}
    copies = {3, 4}
    assert found == {f"<urn:page:{i or ''}>": ("revisit", 0) if i in copies else ("response", zlib.crc32((html or "").encode())) for i, _, html in pages}
    fields = warc.read_archive(spark, f"{scratch_dir}/a").select(*[warc.header(f"WARC-{name}") for name in ("Date", "Type", "Profile")]).collect()
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", date) and (kind == "revisit") == (profile == warc.REVISIT_PROFILE) for date, kind, profile in fields)


def test_archives_are_read_whole_when_splits_change(spark, scratch_dir):
    record = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = {i: f"{i} {'text ' * 50}" + record * (i % 3) for i in range(40)}
    warc.write_archive(spark.createDataFrame([(i, "u", html) for i, html in pages.items()], "page_id long, url string, html string").repartition(2), f"{scratch_dir}/a")
    # A record that equals one inside a payload.
    with open(f"{scratch_dir}/a/single.warc", "w", newline="") as f:
        f.write(record)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "3000b")
        records = warc.read_archive(spark, f"{scratch_dir}/a")
        spark.conf.set(size, "1100b")
        found = sorted(bytes(r.payload).decode() for r in records.select("payload").collect())
    finally:
        spark.conf.set(size, before)
    assert found == sorted([*pages.values(), "hello"])


def test_surrogates_of_listed_names_keep_people_apart():
    names = [name for group in surrogates.GIVEN_NAMES for name in group.split()]
    for key in range(200):
        keyed = surrogates.Surrogates(str(key))
        assert len({keyed.replace("given_name", n) for n in names}) == len({*names})
        text, _ = keyed.rewrite("Mary Smith came. Anna stayed. John Paul left with Thomas.")
        mary, _, anna, john, paul, thomas = (w.strip(".") for w in text.split() if w[0].isupper())
        assert len({mary, anna, john, paul, thomas}) == 5
        assert all(a != b for a, b in zip((mary, anna, john, paul, thomas), ("Mary", "Anna", "John", "Paul", "Thomas"), strict=True))
    start = time.monotonic()
    for first, second in itertools.product(names[:40], names[:40]):
        keyed.rewrite(f"{first} {second} came.")
    assert time.monotonic() - start < 5


def test_surrogates_of_inflected_surnames_keep_their_gender():
    keyed = surrogates.Surrogates("key")
    woman, man = (keyed.replace("surname", name) for name in ("Иванова", "Иванов"))
    assert woman.endswith("ова") and man.endswith("ов") and "Иван" not in woman + man
