"""Per-group logistic regression used inside grouped Spark tasks.

Objective (class-weighted, L2-penalised, intercept penalised too):

    1/2 * (b^2 + |beta|^2) + C * sum_i w_i * logloss(y_i, sigmoid(b + beta . x_i))

with ``C = 1``.  It is strictly convex, so the minimum is unique; damped Newton
steps reach it in a handful of iterations.  Forward selection solves the fits of
all candidates and cross-validation folds at once: they share the columns chosen so
far and differ in one more, so every step is a few matrix products over the shared
columns.  A fold is expressed as zero weights on its held-out rows.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# A gradient of this length is zero but for rounding.
EXACT = 1e-9


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def fit_extended(A: np.ndarray, C: np.ndarray, y: np.ndarray, w: np.ndarray, start: np.ndarray,
                 c: float = 1.0, max_iter: int = 100, tol: float = 1e-7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit every column of ``C`` (n, m) added to the shared columns ``A`` (n, d), for each row of weights ``w`` (f, n).

    ``start`` (f, d) solves the fits without the added column.  Returns ``theta``
    (f, m, d + 1), the scores of all rows (f, m, n) and whether each fit converged
    (f, m).  Steps are halved until the objective doesn't increase.  They
    shrink quadratically, so after one below ``tol`` the error is far below it.
    """
    d, Ct, w = A.shape[1], C.T, w[:, None, :]
    first, second = np.triu_indices(d)
    products = A[:, first] * A[:, second]
    theta = np.zeros((len(w), len(Ct), d + 1))
    theta[:, :, :d] = start[:, None]

    def evaluate(theta):
        z = theta[..., :d] @ A.T + theta[..., d:] * Ct
        e = np.exp(-np.abs(z))
        loss = w * (np.maximum(z, 0.0) + np.log1p(e) - y * z)
        return z, e, 0.5 * (theta * theta).sum(-1) + c * loss.sum(-1)

    z, e, current = evaluate(theta)
    hess = np.empty((len(w), len(Ct), d + 1, d + 1))
    size = np.full(current.shape, np.inf)
    for _ in range(max_iter):
        p = np.where(z >= 0, 1.0, e) / (1.0 + e)
        error, curve = c * w * (p - y), c * w * p * (1.0 - p)
        grad = theta + np.concatenate([error @ A, (error * Ct).sum(-1, keepdims=True)], -1)
        added = curve * Ct
        hess[..., first, second] = hess[..., second, first] = curve @ products
        hess[..., d, :d] = hess[..., :d, d] = added @ A
        hess[..., d, d] = (added * Ct).sum(-1)
        step = np.linalg.solve(hess + np.eye(d + 1), grad[..., None])[..., 0]
        share = np.ones(current.shape)
        for _ in range(30):
            trial = theta - share[..., None] * step
            z, e, value = evaluate(trial)
            worse = value > current + 1e-12 * np.abs(current)
            if not worse.any():
                break
            share = np.where(worse, share * 0.5, share)
        theta, current = trial, value
        size = np.abs(share[..., None] * step).max(-1)
        if size.max() < tol:
            break
    return theta, z, size < tol


def gradient(theta: np.ndarray, X: np.ndarray, y: np.ndarray, w: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Gradient of the objective for one design ``X`` (n, d) at ``theta`` (d,)."""
    p = sigmoid(X @ theta)
    return c * X.T @ (w * (p - y)) + theta


def balanced_weights(y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """``n / (2 n_class)`` on rows in ``mask``, 0 elsewhere."""
    w = np.zeros(len(y))
    n = mask.sum()
    for cls in (0, 1):
        rows = mask & (y == cls)
        k = rows.sum()
        if k:
            w[rows] = n / (2.0 * k)
    return w


def with_intercept(X: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones(X.shape[:-1] + (1,)), X], axis=-1)


def fit_one(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, bool]:
    """Balanced fit on all rows of ``X`` (n, p): ``[b, beta...]`` and whether it converged."""
    w = balanced_weights(y, np.ones(len(y), dtype=bool))
    full = with_intercept(X)
    theta, _, converged = fit_extended(full[:, :-1], full[:, -1:], y.astype(float), w[None], np.zeros((1, X.shape[1])))
    return theta[0, 0], bool(converged[0, 0])


@cache
def _triangle(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size)


def _row_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The scalar product of each pair of rows, as a column."""
    return np.einsum("...n,...n->...", a, b)[..., None]


class FoldFits:
    """The fits of one fold: columns ``X[:, shared]`` and an intercept, plus one candidate column each.

    :meth:`step` refines them all by a Newton step and :meth:`hits` counts the
    held-out rows whose class is already settled.  All arguments but the column numbers may have a
    leading axis of folds, whose fits are then refined together.  Arrays hold one column
    of ``X`` per row, so that every operation runs along memory.
    """

    def __init__(self, fitted: tuple, held: tuple, shared: list[int], candidates: np.ndarray, base: np.ndarray):
        """``fitted`` has the rows, classes and weights to fit, ``held`` the rows left out and their classes;
        ``base`` solves the fit without a candidate.  Rows of weight 0 and held rows of class NaN don't count."""
        X, y, w = fitted
        held_X, held_y = held
        self.w, self.expected = w[..., None, :], (w * y)[..., None, :]
        columns, held_columns = X.swapaxes(-1, -2), held_X.swapaxes(-1, -2)
        self.A, self.held_A = (np.concatenate([np.ones_like(x[..., :1, :]), np.take(x, np.array(shared, int), -2)], -2)
                               for x in (columns, held_columns))
        self.C, self.held_C = (np.take(x, candidates, -2) for x in (columns, held_columns))
        missing = np.isnan(held_y)[..., None, :]
        self.held_class = np.where(missing, -1, held_y[..., None, :] > 0).astype(np.int8)
        self.held_square = np.where(missing, -1.0, (self.held_A ** 2).sum(-2, keepdims=True) + self.held_C ** 2)
        self.first, self.second = _triangle(self.A.shape[-2])
        self.products = np.take(self.A, self.first, -2) * np.take(self.A, self.second, -2)
        # Before the first step all fits have the same scores, so one row of them is enough.
        every = (*base.shape[:-1], len(candidates), base.shape[-1])
        base = base[..., None, :]
        self.share = 1.0 / (1.0 + np.exp(-(base @ self.A)))
        error = self.w * self.share - self.expected
        self.theta = np.concatenate([np.broadcast_to(base, every), np.zeros((*every[:-1], 1))], -1)
        self.grad = np.concatenate([np.broadcast_to(base + error @ self.A.swapaxes(-1, -2), every),
                                    self.C @ error.swapaxes(-1, -2)], -1)
        self.norm = np.sqrt(_row_products(self.grad, self.grad))

    def _slopes(self, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the objective at ``theta``, and the probability of each row."""
        # exp takes a third of the time of tanh; where it overflows, the share is 0.
        share = -theta[..., :-1] @ self.A
        share -= theta[..., -1:] * self.C
        np.exp(share, out=share)
        share += 1.0
        np.reciprocal(share, out=share)
        error = self.w * share
        error -= self.expected
        grad = theta.copy()
        grad[..., :-1] += error @ self.A.swapaxes(-1, -2)
        grad[..., -1:] += _row_products(error, self.C)
        return grad, share

    def _shared_direction(self) -> np.ndarray:
        """The Newton step of fits with the same scores: they share the inverse of all but their own column."""
        weighted = self.A * (self.w * self.share * (1.0 - self.share))
        inverse = np.linalg.inv(weighted @ self.A.swapaxes(-1, -2) + np.eye(self.A.shape[-2]))
        mixed = self.C @ weighted.swapaxes(-1, -2)
        spread = mixed @ inverse
        # The first of the weighted columns belongs to the intercept: it holds the weights themselves.
        own = self.C ** 2 @ weighted[..., :1, :].swapaxes(-1, -2) + 1.0
        last = (self.grad[..., -1:] - _row_products(spread, self.grad[..., :-1])) / (own - _row_products(spread, mixed))
        return np.concatenate([self.grad[..., :-1] @ inverse - spread * last, last], -1)

    def _direction(self) -> np.ndarray:
        """The Newton step of each fit."""
        d = self.A.shape[-2]
        curve = self.w * self.share
        curve -= curve * self.share
        hess = np.empty((*self.theta.shape, d + 1))
        hess[..., self.first, self.second] = hess[..., self.second, self.first] = curve @ self.products.swapaxes(-1, -2)
        curve *= self.C
        hess[..., d, :d] = hess[..., :d, d] = curve @ self.A.swapaxes(-1, -2)
        hess[..., d, d:] = _row_products(curve, self.C)
        hess += np.eye(d + 1)
        return np.linalg.solve(hess, self.grad[..., None])[..., 0]

    def step(self) -> None:
        """One Newton step, halved until the gradient doesn't grow."""
        step = self._shared_direction() if self.share.shape[-2] == 1 else self._direction()
        for _ in range(30):
            theta = self.theta - step
            grad, share = self._slopes(theta)
            norm = np.sqrt(_row_products(grad, grad))
            worse = norm > np.maximum(self.norm, EXACT)
            if not worse.any():
                break
            step = np.where(worse, step * 0.5, step)
        self.theta, self.grad, self.share, self.norm = theta, grad, share, np.where(worse, 0.0, norm)

    def hits(self) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest number of held-out rows that each finished fit classifies correctly.

        The penalty makes the objective curve by at least 1 in every direction, so the
        solution is no further away than the gradient is long.
        """
        z = self.theta[..., :-1] @ self.held_A
        z += self.theta[..., -1:] * self.held_C
        hit = (z > 0) == self.held_class
        unsettled = (z * z <= self.held_square * self.norm ** 2) & (self.norm > EXACT)
        return np.count_nonzero(hit & ~unsettled, -1), np.count_nonzero(hit | unsettled, -1)

    def keep(self, chosen: np.ndarray) -> None:
        """Go on with some of the candidates."""
        for name in ("C", "held_C", "held_square", "theta", "grad", "share", "norm"):
            setattr(self, name, np.compress(chosen, getattr(self, name), -2))


def _padded(X: np.ndarray, values: list[tuple[np.ndarray, float]], parts: list[np.ndarray]) -> tuple:
    """The rows of each part of ``X`` side by side, and of each array of ``values``, up to the largest part.

    ``X`` is filled up with 0 and each array with its own filler.
    """
    size = max(rows.sum() for rows in parts)
    columns = np.zeros((len(parts), X.shape[1], size))
    others = [np.full((len(parts), size), filler) for _, filler in values]
    for k, rows in enumerate(parts):
        n = rows.sum()
        columns[k, :, :n] = X[rows].T
        for other, (value, _) in zip(others, values):
            other[k, :n] = (value[k] if value.ndim > 1 else value)[rows]
    return columns.swapaxes(-1, -2), *others


def forward_select(X: np.ndarray, y: np.ndarray, folds: np.ndarray, n_select: int, max_iter: int = 100):
    """Greedy forward selection by mean cross-validated accuracy at probability 0.5.

    Each step adds the candidate with the best mean accuracy over the folds
    (ties: the lowest column index).  Returns the chosen column indices in
    order and the score of each step.  Fits are refined only until their accuracy is
    certain, or too low to win.
    """
    y = y.astype(float)
    held = [folds == f for f in np.unique(folds)]
    sizes = np.array([rows.sum() for rows in held])[:, None]
    weights = np.stack([balanced_weights(y, ~rows) for rows in held])
    fitted = _padded(X, [(y, 0.0), (weights, 0.0)], [~rows for rows in held])
    left_out = _padded(X, [(y, np.nan)], held)
    chosen: list[int] = []
    scores: list[float] = []
    # Each fold's model of the features chosen so far, where its candidates start.
    base = np.zeros((len(held), 1))
    for _ in range(min(n_select, X.shape[1])):
        candidates = np.setdiff1d(np.arange(X.shape[1]), chosen)
        with np.errstate(over="ignore"):
            fits = FoldFits(fitted, left_out, chosen, candidates, base)
            # The first step is cheap and settles next to nothing.
            fits.step()
            for _ in range(max_iter):
                fits.step()
                low, high = ((hits / sizes).mean(0) for hits in fits.hits())
                able = high >= low.max()
                if not able.all():
                    candidates, low, high = candidates[able], low[able], high[able]
                    fits.keep(able)
                if (low == high).all():
                    break
        best = int(np.argmax(low))
        base = fits.theta[:, best]
        chosen.append(int(candidates[best]))
        scores.append(float(low[best]))
    return chosen, scores
