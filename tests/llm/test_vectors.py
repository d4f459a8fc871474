"""Hard negatives and whitening against direct calculations, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row string, anchor string"
NAN, INF = float("nan"), float("inf")
UNUSABLE = [None, [None, 1.0, 1.0, 1.0], [NAN] * 4, [INF, 0.0, 0.0, 0.0], []]


def _rows(n: int, dims: int = 4) -> list[tuple]:
    """Few distinct values, so that many scores tie; columns that clash with the operators' own names."""
    random = np.random.default_rng(5)
    return [(i, [float(v) / 8 for v in random.integers(-3, 5, dims)], int(random.integers(3)), "x", None) for i in range(n)]


def _expected(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    found = set()
    for anchor in np.flatnonzero(ids % every == 0):
        scores = x @ x[anchor]
        best = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in best if labels[i] == labels[anchor]][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            inside = [i for i in best if labels[i] != labels[anchor] and low <= 100 * scores[i] <= high]
            found |= {(ids[anchor], ids[positive], k, ids[i], scores[positive], scores[i]) for k, i in enumerate(inside[:3], 1)}
    return found


def test_hard_negatives_equal_a_full_search(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    rows = _rows(300)
    unusable = [(1000 + 5 * i, v, 1, "x", None) for i, v in enumerate(UNUSABLE)]
    unusable += [(2000, [1.0] * 4, None, "x", None), (None, [1.0] * 4, 1, "x", None)]
    table = spark.createDataFrame(rows + rows[:40] + unusable, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, f"{scratch_dir}/a")
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 5)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True), f"{scratch_dir}/b").count() == 0


def test_search_stops_before_the_end_of_the_lists():
    vectors = np.arange(5000)[:, None] * np.array([[1, -1]])
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, int), vectors)
    scored = []
    lists._score = lambda rows, anchor, windows: (scored.extend(rows), windows[0].add(vectors[rows] @ anchor, rows))
    window = hard_negatives.ScoreWindow(3)
    lists.search(-1, 0, np.array([2, -1]), True, [window])
    assert window.ids.tolist() == [4999, 4998, 4997] and len(scored) < 100


def test_whitening_equals_a_direct_solution(spark, scratch_dir):
    rows = _rows(200, 12)
    # Repeated rows, unusable vectors and another length.
    table = spark.createDataFrame(rows + rows[:9] + [(i, v, 1, "x", None) for i, v in enumerate(UNUSABLE)] + [(1, [1.0], 1, "x", None)], SCHEMA)
    found = whitening.whiten(table, f"{scratch_dir}/a", components=5).collect()
    x = np.floor(np.array([r[1] for r in rows + rows[:9]]) * 1024).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    order = sorted(found, key=lambda r: (r.vec_id, r.deviation))
    expected = sorted(zip([r[0] for r in rows + rows[:9]], deviations, centred @ axes / np.sqrt(values), strict=True), key=lambda r: r[:2])
    assert [(r.vec_id, int(r.deviation), r.n) for r in order] == [(i, d, n) for i, d, _ in expected]
    assert np.allclose(np.abs([r.whitened for r in order]), np.abs([w for *_, w in expected]), atol=1e-9)
    assert found[0].identity_error < 1e-9
    assert found[0].explained == pytest.approx(values / np.trace(centred.T @ centred / n))


def test_whitening_of_flat_and_empty_tables(spark, scratch_dir):
    same = spark.createDataFrame([(i, [0.5, 0.25], 1, "x", None) for i in range(4)], SCHEMA)
    assert {tuple(r.whitened) for r in whitening.whiten(same, f"{scratch_dir}/a").collect()} == {()}
    line = spark.createDataFrame([(i, [i / 4, i / 2], 1, "x", None) for i in range(4)], SCHEMA)
    assert {len(r.whitened) for r in whitening.whiten(line, f"{scratch_dir}/b").collect()} == {1}
    assert whitening.whiten(same.limit(0), f"{scratch_dir}/c").count() == 0


@pytest.mark.parametrize("values", [[9, 9, 9, 4, 4, 1, 0, 0], [5] * 8, [1e8, 3, 2, 1, 0.5, 0.25, 0.1, 0.01]])
def test_components_of_equal_and_far_apart_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((8, 8)))
    matrix = (q * np.array(values)) @ q.T
    found, axes = whitening.leading_components((matrix + matrix.T) / 2, 6)
    assert np.allclose(found.astype(float), sorted(values)[::-1][: len(found)], rtol=1e-3)
    assert np.abs((axes @ axes.T).astype(float) - np.eye(len(found))).max() < 1e-9
