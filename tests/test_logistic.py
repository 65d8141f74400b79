"""The penalised logistic fit: zero gradient at the answer, planted signal found first."""

from __future__ import annotations

import numpy as np

from equiscreen.operators import logistic


def _data(n=600, p=50, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    y = (X[:, 7] + 0.3 * rng.normal(size=n) > 0.5).astype(float)
    return X, y


def test_gradient_vanishes_at_solution():
    X, y = _data()
    theta, converged = logistic.fit_one(X[:, :6], y)
    assert converged
    w = logistic.balanced_weights(y, np.ones(len(y), dtype=bool))
    grad = logistic.gradient(theta, logistic.with_intercept(X[:, :6]), y, w)
    assert np.abs(grad).max() < 1e-6


def test_every_candidate_and_fold_equals_a_fit_of_its_own():
    X, y = _data(n=200, p=8)
    folds = np.arange(200) % 3
    W = np.stack([logistic.balanced_weights(y, folds != f) for f in range(3)])
    shared = logistic.with_intercept(X[:, :3])
    theta, scores, converged = logistic.fit_extended(shared, X[:, 3:], y, W, np.zeros((3, 4)))
    assert converged.all()
    for f in range(3):
        for j in range(5):
            design = np.column_stack([shared, X[:, 3 + j]])
            assert np.abs(logistic.gradient(theta[f, j], design, y, W[f])).max() < 1e-9
            assert np.allclose(scores[f, j], design @ theta[f, j])
            own, _ = logistic.fit_one(np.column_stack([X[folds != f, :3], X[folds != f, 3 + j]]), y[folds != f])
            assert np.allclose(theta[f, j], own, atol=1e-8)


def test_unfinished_fits_are_reported():
    X, y = _data(n=200, p=8)
    w = np.ones((1, 200))
    assert not logistic.fit_extended(logistic.with_intercept(X[:, :3]), X[:, 3:], y, w, np.zeros((1, 4)), max_iter=1)[2].any()


def test_forward_selection_finds_planted_feature():
    X, y = _data()
    chosen, scores = logistic.forward_select(X[:, :40], y, np.arange(len(y)) % 3, 5)
    assert chosen[0] == 7 and len(chosen) == 5 and len(set(chosen)) == 5
    assert scores[0] > 0.8


def test_forward_selection_equals_finished_fits_of_all_candidates():
    rng = np.random.default_rng(4)
    X = np.cumsum(rng.normal(size=(150, 9)), 0)
    X = (X - X.mean(0)) / X.std(0)
    X[:, 6] = X[:, 2]
    y = (X[:, 0] + X[:, 3] + rng.normal(size=150) > 0.6).astype(float)
    folds = rng.permutation(150) % 3
    W = np.stack([logistic.balanced_weights(y, folds != f) for f in range(3)])
    want, scores = [], []
    for _ in range(6):
        rest = [j for j in range(9) if j not in want]
        shared = logistic.with_intercept(X[:, want])
        z = logistic.fit_extended(shared, X[:, rest], y, W, np.zeros((3, shared.shape[1])))[1]
        accuracy = np.mean([((z[f] > 0) == (y > 0))[:, folds == f].mean(-1) for f in range(3)], 0)
        want.append(rest[int(np.argmax(accuracy.round(12)))])
        scores.append(accuracy.max())
    got = logistic.forward_select(X, y, folds, 6)
    assert got[0] == want and np.allclose(got[1], scores)


def test_a_settled_row_keeps_its_class():
    """Counts before the fits are finished enclose those of the finished fits."""
    X, y = _data(n=200, p=8)
    held = np.arange(200) % 3 == 0
    weights = logistic.balanced_weights(y, ~held)
    final = logistic.fit_extended(np.ones((200, 1)), X, y, weights[None], np.zeros((1, 1)))[1][0]
    hits = ((final > 0) == (y > 0))[:, held].sum(-1)
    fits = logistic.FoldFits((X[~held], y[~held], weights[~held]), (X[held], y[held]), [], np.arange(8), np.zeros(1))
    for _ in range(8):
        fits.step()
        low, high = fits.hits()
        assert (low <= hits).all() and (hits <= high).all()
    assert (low == high).all()


def test_folds_refined_together_equal_single_folds():
    """Folds of unequal size are filled up with rows that change neither the fits nor the hits."""
    X, y = _data(n=200, p=8)
    folds = np.minimum(np.arange(200) % 7, 2)
    held = [folds == f for f in range(3)]
    weights = np.stack([logistic.balanced_weights(y, ~rows) for rows in held])
    together = logistic.FoldFits(logistic._padded(X, [(y, 0.0), (weights, 0.0)], [~rows for rows in held]),
                                 logistic._padded(X, [(y, np.nan)], held), [], np.arange(8), np.zeros((3, 1)))
    single = [logistic.FoldFits((X[~rows], y[~rows], w[~rows]), (X[rows], y[rows]), [], np.arange(8), np.zeros(1))
              for rows, w in zip(held, weights)]
    for _ in range(6):
        for fits in (together, *single):
            fits.step()
    assert np.allclose(together.theta, np.stack([fits.theta for fits in single]))
    assert (np.stack(together.hits(), 1) == np.stack([fits.hits() for fits in single])).all()
