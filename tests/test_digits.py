"""Digit jobs against brute-force NumPy neighbours, eigenvalues and laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tessera.plans import digits as DG


@pytest.fixture(scope="module")
def frame(spark, sf001):
    split = DG.split_images(spark, sf001).toPandas()
    return split


def test_validate_and_grid(spark, odd):
    raw = DG.images(spark, odd).toPandas()
    got = DG.image_validate(spark, odd).toPandas().set_index("row_id")
    ok = raw[raw.label.between(0, 9) & raw.pixels.map(
        lambda p: p is not None and len(p) == 784 and all(x is not None and 0 <= x <= 255 for x in p))]
    assert set(got.index) == set(ok.row_id)
    r = ok.iloc[0]
    grid = got.loc[r.row_id, "grid"]
    assert len(grid) == 28 and all(len(row) == 28 for row in grid)
    assert grid[3][5] == r.pixels[28 * 3 + 5]
    bad = DG.validate(DG.images(spark, odd))[1].toPandas()
    assert len(bad) == len(raw) - len(ok) and bad.reason.notna().all()


def test_ordered_split(frame):
    n = len(frame)
    train = frame[frame.split == "train"]
    assert len(train) == math.floor(6 * n / 7)
    assert train.row_id.max() < frame[frame.split == "test"].row_id.min()


def test_nested_samples(spark, sf001):
    got = DG.nested_samples(spark, sf001, small=30, large=100).toPandas()
    again = DG.nested_samples(spark, sf001, small=30, large=100).toPandas()
    assert len(got) == 100 and got.in_small.sum() == 30
    assert set(got.row_id) == set(again.row_id)


def _brute(frame, k):
    tr = frame[frame.split == "train"]
    te = frame[frame.split == "test"]
    X = np.vstack(tr.pixels.to_numpy()).astype(float)
    out = {}
    for tid, px in zip(te.row_id, te.pixels):
        d = np.sqrt(((X - np.asarray(px, float)) ** 2).sum(1))
        out[tid] = sorted(zip(d, tr.row_id, tr.label))[:k]
    return out


def test_knn_neighbours_and_votes(spark, sf001, frame):
    got = DG.knn_neighbours(spark, sf001).toPandas()
    expect = _brute(frame, 10)
    for tid, rows in expect.items():
        g = got[got.test_id == tid].sort_values("rank")
        assert list(g.train_id) == [r[1] for r in rows]
        assert np.allclose(g.distance, [r[0] for r in rows])
    cls = DG.knn_classify(spark, sf001).toPandas().set_index("test_id")
    for tid, rows in expect.items():
        votes = Counter(r[2] for r in rows)
        top = max(votes.values())
        assert cls.loc[tid, "prediction"] == min(l for l, v in votes.items() if v == top)
        assert cls.loc[tid, "vote_share"] == pytest.approx(top / len(rows))


def test_approx_neighbours_recall(spark, sf001, frame):
    got = DG.approx_neighbours(spark, sf001).toPandas()
    expect = _brute(frame, 10)
    hits = []
    for tid, rows in expect.items():
        tenth = rows[-1][0]
        exact = {r[1] for r in rows}
        g = got[got.test_id == tid].sort_values("rank")
        assert list(g.distance) == sorted(g.distance)
        hits.append(np.mean([t in exact or d <= tenth + 1e-9 for t, d in zip(g.train_id, g.distance)]))
    assert np.mean(hits) >= 0.9


def test_pca_variance_matches_numpy(spark, sf001, frame):
    got = DG.pca_variance(spark, sf001).toPandas()
    X = np.vstack(frame[frame.split == "train"].pixels.to_numpy()).astype(float)
    w = np.sort(np.linalg.eigvalsh(np.cov(X, rowvar=False)))[::-1]
    ratio = w / w.sum()
    m = int(np.searchsorted(np.cumsum(ratio), 0.95 - 1e-12) + 1)
    assert len(got) == m
    assert np.allclose(got.variance_ratio, ratio[:m], rtol=1e-6, atol=1e-9)


def test_mds_preserves_distance_order(spark, sf001, frame):
    got = DG.mds_embedding(spark, sf001, landmarks=100).toPandas().set_index("row_id")
    sub = frame.iloc[:60]
    X = np.vstack(sub.pixels.to_numpy()).astype(float)
    Y = got.loc[sub.row_id, ["x", "y"]].to_numpy()
    dx = np.sqrt(((X[:, None] - X[None]) ** 2).sum(2))[np.triu_indices(60, 1)]
    dy = np.sqrt(((Y[:, None] - Y[None]) ** 2).sum(2))[np.triu_indices(60, 1)]
    assert np.corrcoef(dx, dy)[0, 1] > 0.5


def test_split_leakage(spark, sf001, frame):
    got = DG.split_leakage(spark, sf001).toPandas().set_index("test_id")
    train: dict = {}
    for row in frame[frame.split == "train"].sort_values("row_id").itertuples():
        train.setdefault(tuple(row.pixels), []).append((row.row_id, row.label))
    want = {row.row_id: train[tuple(row.pixels)] for row in frame[frame.split == "test"].itertuples()
            if tuple(row.pixels) in train}
    assert set(got.index) == set(want)
    for test_id, copies in want.items():
        assert (got.copies[test_id], got.train_id[test_id], got.train_label[test_id]) == (len(copies), *copies[0])


def test_forests_on_pixels_and_components(spark, sf001, frame):
    got = DG.pca_forest_comparison(spark, sf001).toPandas().set_index("variant")
    assert got.loc["raw", "features"] == DG.PIXELS
    assert got.loc["reduced", "features"] == DG.pca_variance(spark, sf001).count()
    assert got.accuracy.between(0.8, 1).all() and (got.train_seconds > 0).all()


def test_map_keeps_neighbours(spark, sf001):
    """Kept neighbours counted by sorting all distances in both spaces."""
    rows = DG.lle_embedding_quality(spark, sf001).toPandas().sort_values("row_id")
    pixels = DG.valid_images(spark, sf001).toPandas().sort_values("row_id").pixels

    def nearest(points):
        far = np.array([np.sqrt(((points - own) ** 2).sum(axis=1)) for own in points])
        np.fill_diagonal(far, np.inf)
        return np.argsort(far, axis=1, kind="stable")[:, :5]

    near, on_map = nearest(np.vstack(pixels).astype(float)), nearest(rows[["x", "y"]].to_numpy())
    kept = [len(set(a) & set(b)) for a, b in zip(near, on_map)]
    assert rows.kept.tolist() == kept
    assert rows.mean_share.unique().tolist() == [pytest.approx(np.mean(kept) / 5)] and rows.mean_share.iloc[0] >= 0.3


def test_approx_neighbours_compare_pixels_as_bytes(spark, sf001):
    plan = DG.approx_neighbours(spark, sf001)._jdf.queryExecution().analyzed().toString()
    assert "as tinyint" in plan
