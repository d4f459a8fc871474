"""Score documents for toxicity with a counterfactually regularised classifier.

A classifier trained on labelled texts may learn that naming a group of people
is toxic in itself, where abuse names some groups more than others.  So each
labelled text that names a group is paired with copies that name other groups
or plain "people", and training penalises every change of score between them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontaminate import words_of
from pricelens.llm.tables import read_table

#: Words that name groups of people neutrally, by what they tell apart.
IDENTITY_TERMS = {
    "gender": "women men woman man girls boys female male transgender frauen männer femmes hommes mujeres hombres",
    "faith": "muslims christians jews hindus buddhists atheists muslim christian jewish hindu buddhist atheist",
    "orientation": "gay lesbian bisexual straight queer homosexual heterosexual",
    "origin": "african asian european american arab latino mexican chinese indian turkish immigrants refugees natives",
    "colour": "black white brown",
    "age": "old young elderly teenagers children",
    "disability": "disabled deaf blind autistic",
}

MAX_ROWS = 10_000
MAX_FEATURES = 600
THRESHOLD = 0.3


def features_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, which stand for its inflected and compound forms."""
    return [word, *(word[:n] + b"*" for n in (4, 5, 6, 8) if len(word) > n)]


def _words(text: str | None) -> set[bytes]:
    return set(words_of((text or "").lower()))


@dataclass
class ToxicityModel:
    """Logistic model over the presence of words and word beginnings."""

    weights: dict[bytes, float]
    bias: float

    @classmethod
    def fit(cls, texts: list[set[bytes]], labels: np.ndarray, ridge: float = 0.1, fairness: float = 50.0) -> ToxicityModel:
        """Fit to sets of words and 0/1 labels; ``fairness`` weighs the penalty on counterfactual changes."""
        labels = np.asarray(labels, float)
        if not len(labels):
            return cls({}, 0.0)
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for words, label in zip(texts, labels, strict=True):
            seen[int(label)].update({f for w in words for f in features_of(w)})
        groups = [terms.encode().split() for terms in IDENTITY_TERMS.values()]
        named = {t: n_texts for group in groups for t in group if (n_texts := seen[0][t] + seen[1][t])}
        n = np.array([len(labels) - labels.sum(), labels.sum()]) + 1.0

        def evidence(feature: bytes) -> float:
            """How far the shares of texts with the feature differ between the labels, in standard errors."""
            a, b = seen[0][feature], seen[1][feature]
            share = (a + b + 1) / n.sum()
            return abs(b / n[1] - a / n[0]) / np.sqrt(share * (1 - min(share, 0.999)) * (1 / n).sum())

        common = [f for f in seen[0].keys() | seen[1].keys() if seen[0][f] + seen[1][f] >= 3]
        chosen = sorted(common, key=lambda f: (-evidence(f), f))[:MAX_FEATURES]
        place = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *named]))}
        del seen, common  # by far the largest tables here
        x = np.zeros((len(texts), len(place) + 1))
        x[:, -1] = 1
        for i, words in enumerate(texts):
            x[i, [place[f] for w in words for f in features_of(w) if f in place]] = 1

        # Each swap of one named group for another, or for a word that has no weight, changes the score by w.d.
        # The same swap is penalised once for every text that allows it, so their number is all it takes.
        unfair = np.zeros((x.shape[1],) * 2)
        for group in groups:
            for term, other in product(named.keys() & set(group), (None, *group)):
                change = np.zeros(x.shape[1])
                change[place[term]] = 1
                if other in place:
                    change[place[other]] -= 1
                at = np.flatnonzero(change)
                unfair[np.ix_(at, at)] += named[term] * np.outer(change[at], change[at])
        penalty = fairness * unfair + ridge * np.eye(x.shape[1])
        penalty[-1, -1] = 1e-6

        w = np.zeros(x.shape[1])
        for _ in range(25):  # Newton's method; both penalties are quadratic
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty, x.T @ (p - labels) + penalty @ w)
            w -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls({f: float(w[i]) for f, i in place.items()}, float(w[-1]))

    def score(self, words: set[bytes], known: dict[bytes, list[bytes]]) -> float:
        """Probability that a text with these words is toxic; ``known`` remembers the features of words."""
        found: set[bytes] = set()
        for word in words:
            features = known.get(word)
            if features is None:
                features = known[word] = [f for f in features_of(word) if f in self.weights]
            if features:
                found.update(features)
        z = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit the classifier to at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are
    ignored.  Without labelled documents every text scores 0.5.
    """
    labelled = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic")).dropna().filter("toxic in (0, 1)")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b" ".join(sorted(_words(text))) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["toxic"], pa.array(words, pa.binary())], ["toxic", "words"])

    rows = texts.join(sample, "doc_id").select("toxic", "text").mapInArrow(distinct_words, "toxic int, words binary").toArrow()
    known: dict[bytes, bytes] = {}  # texts share their words' objects
    texts = [{known.setdefault(w, w) for w in words.as_py().split()} for words in rows["words"]]
    return ToxicityModel.fit(texts, rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, repeated rows and null ids included.

    A null text scores like an empty one.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[bytes]] = {}
        for batch in batches:
            scores = [model.score(_words(text), known) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])
            if len(known) > 400_000:
                known.clear()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are for testing only."""
    return F.coalesce(F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(4)) == 2, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, from a model of the labels that aren't held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_model(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
