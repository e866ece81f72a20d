"""Whitening against a direct decomposition, and hard negatives against comparing everything."""

import numpy as np
import pytest

from tessera.llm import negatives, whitening
from tessera.llm.spectra import Spectrum


def scatter(x):
    return (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))


@pytest.mark.parametrize("kind", ["plain", "equal columns", "few distinct rows", "one row repeated", "mixed sizes"])
def test_spectrum_grows_to_that_of_all_rows(kind):
    rng = np.random.default_rng(5)
    x = rng.integers(-300, 300, (120, 12)) + 100_000
    if kind == "equal columns":
        x[:, 1] = x[:, 0]
    elif kind == "few distinct rows":
        x = x[rng.integers(0, 5, 120)]
    elif kind == "one row repeated":
        x[:] = x[0]
    elif kind == "mixed sizes":
        x[::2] *= 1000
    one, other = Spectrum.empty(12), Spectrum.empty(12)
    for row in x[:70]:
        one.add(row)
    for row in x[70:]:
        other.add(row)
    one.merge(other)
    want, size = scatter(x), max(1.0, np.abs(scatter(x)).max())
    assert one.rows == 120 and (one.sums == x.sum(axis=0)).all()
    assert np.abs(one.vectors * one.values @ one.vectors.T - want).max() / size < 1e-11
    assert np.abs(one.vectors.T @ one.vectors - np.eye(12)).max() < 1e-12


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(k, rng.normal(size=5).round(2).tolist(), int(rng.integers(0, 3))) for k in range(300)]
    rows += [(1000 + k, rows[k][1], rows[k][2]) for k in range(40)]  # same vectors, other ids
    odd = [None, [], [1.0], [None] * 5, [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5]
    rows += [(2000 + k, v, 1) for k, v in enumerate(odd)] + [(2100, [0.0] * 5, 1), (2101, [0.0] * 5, None), (None, [1.0] * 5, 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)


def test_whitened_rows_have_unit_covariance(odd_vectors):
    vectors = whitening.whole_vectors(odd_vectors)
    rows = vectors.collect()
    assert len(rows) == 343
    x = np.array([r.x for r in rows])
    model = whitening.fit(vectors, components=3)
    want = np.linalg.eigvalsh(scatter(x.astype(float)) / len(x))[::-1]
    assert model.variances == pytest.approx(want[:3], rel=1e-10) and model.total_variance == pytest.approx(want.sum())
    placed = whitening.whiten(vectors, model)
    found = placed.collect()
    assert np.cov(np.array([r.whitened for r in found]).T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)
    assert whitening.identity_error(placed, 3) < 1e-9
    by_id = {r.vec_id: r.deviation for r in found}
    assert all(by_id[r.vec_id] == sum((len(x) * a - int(s)) ** 2 for a, s in zip(r.x, x.sum(axis=0))) for r in rows)


def test_whitening_without_spread_or_rows(spark, odd_vectors):
    assert whitening.fit(whitening.whole_vectors(odd_vectors.limit(0))) is None
    same = whitening.whole_vectors(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<double>"))
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[0.0, 0.0]] * 2


def plain_negatives(rows, anchors, near):
    found = set()
    for a in anchors:
        score = lambda r: int(np.dot(a.x, r.x))
        ranked = sorted((r for r in rows if r.vec_id != a.vec_id), key=lambda r: (-score(r), r.vec_id))
        for p in [r for r in ranked if r.label == a.label][:5]:
            close = [r for r in ranked if r.label != a.label and near * score(p) <= 100 * score(r) <= 100 * score(p)]
            found |= {(a.vec_id, p.vec_id, k, r.vec_id, score(p), score(r)) for k, r in enumerate(close[:5], 1)}
    return found


@pytest.mark.parametrize("at_once", [1000, 8])
def test_hard_negatives_equal_comparing_everything(odd_vectors, at_once, monkeypatch):
    monkeypatch.setattr(negatives, "STEP", 16)
    vectors = negatives.whole_rows(odd_vectors)
    anchors = vectors.where("vec_id % 10 = 0")
    rows = vectors.collect()
    got = negatives.hard_negatives(vectors, anchors.union(anchors), at_once=at_once)
    want = plain_negatives(rows, [r for r in rows if r.vec_id % 10 == 0], negatives.NEAR)
    listed = [tuple(r) for r in got.collect()]
    assert set(listed) == want and len(listed) == len(want)
    assert negatives.hard_negatives(vectors, anchors.limit(0)).count() == 0
