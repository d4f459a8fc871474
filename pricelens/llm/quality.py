"""Quality rules for documents, judged line by line first.

Lines that read like navigation, boilerplate or strings of punctuation are
removed; a document that loses too much of its text this way is rejected.
Everything is computed by Spark's own functions inside the document's row, so
nothing is shuffled and a document may be of any length.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import let, read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Phrases of legal notices, cookie banners and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "enable javascript",
    "click here",
    "read more",
    "sign up for our newsletter",
    "powered by",
    "skip to content",
)
#: A line is boilerplate if phrases make up more than this share of its words; prose may mention them.
MAX_PHRASE_PERCENT = 35

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a WINDOW-word run found at least twice in the text."""

    def covered(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(found: Column) -> Column:
            twice = F.filter(
                found,
                lambda x, k: F.coalesce(x["h"] == F.get(found, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(found, k + 1)["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            let(by_hash, lambda found: let(starts(found), total))
        )

    def doubled(hashes: Column, step: int) -> Column:
        """Hashes of runs twice as long, from hashes of runs of ``step`` words."""
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def runs(hashes: Column) -> Column:
        whole = F.size(hashes) - (WINDOW - 1)
        eight = let(doubled(hashes, 1), lambda two: let(doubled(two, 2), lambda four: F.slice(doubled(four, 4), F.lit(1), whole)))
        return F.when(whole < 1, F.lit(0)).otherwise(let(eight, covered))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _phrase_words(lower: Column) -> Column:
    """How many words of a line in lower case belong to boilerplate phrases."""
    by_length = defaultdict(list)
    for phrase in BOILERPLATE:
        by_length[len(phrase.split())].append(phrase)
    counts = (n * F.regexp_count(lower, F.lit(rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(phrases)})(?![\p{{L}}\p{{N}}_])")) for n, phrases in by_length.items())
    return reduce(add, counts)


def _good_line(line: Column, max_marks: float, min_bars: int) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; lines without words pass."""
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    marked = F.regexp_count(line, F.lit(r"[!-/:-@\[-`{-~]{2,}"))
    bars = _count_of(line, "|»›•")

    def boilerplate(lower: Column) -> Column:
        # Few lines hold a phrase at all, so only those are searched for whole words.
        return reduce(or_, (lower.contains(phrase) for phrase in BOILERPLATE)) & (100 * _phrase_words(lower) > MAX_PHRASE_PERCENT * words)

    punctuation = (marked >= 3) & (marked > max_marks * words)
    navigation = (bars >= min_bars) & (5 * bars >= words)
    return ~(punctuation | navigation | let(F.lower(line), boilerplate))


def _judge(source: DataFrame, max_lost: float = 0.4, max_marks: float = 0.3, min_bars: int = 3) -> DataFrame:
    """Add counts, verdict and cleaned text to a table of ``row`` (anything) and ``text``."""
    text = F.col("text")
    full = F.coalesce(text, F.lit(""))
    counted = source.select(
        "row",
        "text",
        (F.length(full) - _count_of(full, WHITE_SPACE)).cast("long").alias("word_chars"),
        _count_of(full, SYMBOLS).cast("long").alias("n_symbols"),
        let(
            F.filter(_lines(full), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ).cast("long").alias("n_dup_lines"),
        let(_words(full), lambda words: F.struct(F.size(words).cast("long").alias("all"), _repeated_words(words).cast("long").alias("repeated"))).alias("words"),
        F.array_join(F.filter(_lines(text), lambda x: _good_line(x, max_marks, min_bars)), "\n").alias("cleaned_text"),
    )
    n_words, n_repeated = F.col("words.all"), F.col("words.repeated")
    judged = counted.select(
        "row",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeated.alias("n_repeat_words"),
        ((n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)).alias("base_failed"),
        (F.length("cleaned_text") >= (1 - max_lost) * F.length("text")).alias("enough"),
        "cleaned_text",
    )
    kept = ~F.col("base_failed") & F.coalesce(F.col("enough"), F.lit(False))
    return judged.withColumn("kept", kept).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned_text"
    )


def judge_quality(docs: DataFrame, **limits: float) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    The limits are those of the line rules and may be left out (``max_marks``
    0.3, ``min_bars`` 3, ``max_lost`` 0.4).  A line fails if more than ``max_marks`` of its words carry a run of
    punctuation marks (three at least), if it has ``min_bars`` or more menu
    separators, one for every five words, or if boilerplate phrases make up more
    than ``MAX_PHRASE_PERCENT`` per cent of its words.
    A document is kept if it passes the base rules (``MIN_WORDS`` words; at
    most ``MAX_REPEATED_PERCENT`` per cent of them in repeated runs) and loses
    at most ``max_lost`` of its characters with the failed lines.

    Returns one row per input row, repeated rows and null ids included:
    ``doc_id``, the counts, ``base_failed``, ``kept`` and ``cleaned_text``
    (the lines that passed, in order).  A null text has no words, so it is
    rejected; its cleaned text is null.  Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("row"), F.col("text").cast("string"))
    return _judge(source, **limits).withColumnRenamed("row", "doc_id")


def clean_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, with all their columns, and with the cleaned text in ``text``."""
    source = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return _judge(source, **limits).filter("kept").select(F.col("row").withField("text", F.col("cleaned_text")).alias("row")).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents")).drop("cleaned_text")
