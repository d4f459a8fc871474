"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

Scores are integer inner products, found by Fagin's threshold algorithm.  Each
block of rows has a list for every dimension, sorted by that component.  An
anchor reads all lists at once, from the top where its own component is
positive and from the bottom where it is negative, and scores every row that it
meets.  What the next entries of the lists would score together is a threshold
that no unread row exceeds, so reading stops once the threshold is strictly
below the last row that is wanted.

Anchors and rows meet in blocks of fixed size, and the blocks' best rows are
merged, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import finite_vectors, read_table, vector_matrix, write_and_read
from pricelens.session import run_folder

POSITIVES, NEGATIVES = 5, 3
#: Negatives score at least and at most these percentages of the positive.
WINDOW_PERCENT = (50, 95)
SCALE = 256

BLOCK_ROWS, BLOCK_ANCHORS = 4096, 256
_FIRST_DEPTH = 16


@dataclass
class ScoreWindow:
    """The best ``k`` rows that score at least ``low`` and at most ``high`` percent of ``base``; any score without a base."""

    k: int
    base: int | None = None
    low: int = 0
    high: int = 0
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if self.base is not None:
            inside = (100 * scores >= self.low * self.base) & (100 * scores <= self.high * self.base)
            scores, ids = scores[inside], ids[inside]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]

    def settled(self, threshold: int) -> bool:
        """Whether rows that score at most ``threshold`` can't enter; a row that ties with the last one could."""
        if self.base is not None and 100 * threshold < self.low * self.base:
            return True
        return len(self.ids) == self.k and threshold < self.scores[-1]


class SortedLists:
    """A block of rows with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors.T, self.rising, axis=1)

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, same_label: bool, windows: list[ScoreWindow]) -> None:
        """Fill ``windows`` with the best rows of the block that have the anchor's label, or any other."""
        used = np.flatnonzero(anchor)
        weights, n = anchor[used], len(self.ids)
        # A sorted access reads falling products, whatever the sign of the anchor's component.
        downward = weights > 0
        unread = (self.labels == label) == same_label
        unread &= self.ids != anchor_id
        depth, step = 0, _FIRST_DEPTH
        while depth < n and len(used):
            end = min(n, depth + step)
            top, bottom = self.rising[used[downward], n - end : n - depth], self.rising[used[~downward], depth:end]
            met = np.zeros(n, bool)
            met[top.ravel()] = met[bottom.ravel()] = True
            self._score(np.flatnonzero(met & unread), anchor, windows)
            unread &= ~met
            if end == n:
                return
            following = np.where(downward, self.values[used, n - 1 - end], self.values[used, end])
            threshold = int(following @ weights)
            if all(w.settled(threshold) for w in windows):
                return
            depth, step = end, 2 * step
        self._score(np.flatnonzero(unread), anchor, windows)  # an anchor of zeros has no lists to read

    def _score(self, rows: np.ndarray, anchor: np.ndarray, windows: list[ScoreWindow]) -> None:
        if len(rows):
            scores = self.vectors[rows] @ anchor
            for window in windows:
                window.add(scores, self.ids[rows])


_FOUND = "anchor_id long, positive_id long, positive_score long, row_id long, score long"


def _best_rows(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, same_label: bool, k: int, percent: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` rows for each anchor, or for each of its ``positives``, with their ``rank``."""
    row_blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            left, right = left.combine_chunks(), right.combine_chunks()
            vectors = vector_matrix(left["x"].combine_chunks())
            lists = SortedLists(left["vec_id"].to_numpy(), left["label"].to_numpy(), vectors)
            wanted = right["positives"].to_pylist() if percent else [None] * right.num_rows
            for row, positives in enumerate(wanted):
                anchor_id, label = right["anchor_id"][row].as_py(), right["anchor_label"][row].as_py()
                anchor = np.array(right["anchor"][row].as_py(), np.int64)
                if percent:
                    bases = [(p["row_id"], p["score"]) for p in positives]
                    windows = [ScoreWindow(k, score, *percent) for _, score in bases]
                else:
                    bases, windows = [(None, None)], [ScoreWindow(k)]
                lists.search(anchor_id, label, anchor, same_label, windows)
                for base, window in zip(bases, windows, strict=True):
                    found += [(anchor_id, *base, int(i), int(s)) for i, s in zip(window.ids, window.scores, strict=True)]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    placed = rows.select("*", block("vec_id", row_blocks).alias("rows"), every(anchor_blocks).alias("anchors"))
    asking = anchors.select("*", every(row_blocks).alias("rows"), block("anchor_id", anchor_blocks).alias("anchors"))
    found = placed.groupBy("rows", "anchors").cogroup(asking.groupBy("rows", "anchors")).applyInArrow(search, _FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    path: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of every anchor and positive; ``path`` is a new folder for intermediate tables.

    ``anchors`` tells which rows are anchors.  An anchor's positives are its
    ``positives`` best rows of the same label.  For each of them the best
    ``negatives`` rows of other labels are returned whose score lies within
    ``percent`` of the positive's.  Scores are inner products of
    ``floor(scale * entry)``; ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, label or
    finite vector take no part.  Rows that repeat an id count as one, the
    smallest by label and vector.  Vectors of other lengths than the longest
    are filled up with zeros.  Other columns are ignored.  Entries must stay below a million.
    """
    vectors = finite_vectors(embeddings.withColumn("_anchor", anchors), "label", "_anchor")
    vectors = vectors.filter("vec_id is not null and label is not null")
    x = F.transform("embedding", lambda e: F.floor(e * scale).cast("long"))
    rows = vectors.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), x.alias("x"), F.coalesce("_anchor", F.lit(False)).alias("anchor")).alias("row"))
    rows = write_and_read(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), f"{path}/rows")
    n_rows, n_anchors, shortest, longest = rows.agg(F.count("*"), F.count_if("anchor"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))
    asking = rows.filter("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("x").alias("anchor"))
    rows = rows.drop("anchor")

    near = _best_rows(rows, asking, n_rows, n_anchors, True, positives, None)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("row_id", "score")).alias("positives"))
    asking = write_and_read(asking.join(near, "anchor_id"), f"{path}/positives")
    found = _best_rows(rows, asking, n_rows, n_anchors, False, negatives, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    The labels of every seventh are moved on by one first, as labelling errors
    that good negatives have to survive.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0, run_folder(spark, "hard-negatives"))
