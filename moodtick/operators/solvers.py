"""Small numpy solvers for one company's direction models.

A company's training rows are one per trading day, so they fit in one task; the
fits run inside grouped ``applyInPandas`` calls, one group per company, so all
companies train in parallel in a single Spark job.

* Logistic regression without intercept or penalty: Newton steps (IRLS) on
  column-scaled features with a backtracking line search; the maximiser is
  reached to machine precision when it exists.
* Linear SVM without intercept: hinge loss with L2 ``reg``, solved by dual
  coordinate descent on standardised features (at most ``max_iter`` passes).
* Decision tree: binary CART with Gini impurity, depth limit, and at most
  ``max_bins`` candidate thresholds per feature; nodes are stored as flat arrays.
"""

from __future__ import annotations

import numpy as np


def _scale(x: np.ndarray) -> np.ndarray:
    s = np.abs(x).max(axis=0)
    s[s == 0] = 1.0
    return s


def fit_logistic(x: np.ndarray, y: np.ndarray, max_iter: int = 100,
                 tol: float = 1e-12, start: np.ndarray | None = None) -> np.ndarray:
    """Coefficients maximising the Bernoulli log-likelihood of ``y`` given ``x @ w``.

    ``start`` is a solution for similar rows, from which fewer steps are needed.
    """
    s = _scale(x)
    z = x / s

    def loglik(v):
        m = z @ v
        return float(np.sum(y * m - np.logaddexp(0.0, m)))

    w = np.zeros(z.shape[1])
    if start is not None:
        # rows that were separable have very large weights, from which no step leads on
        w = max((start * s * t for t in (0.0, *2.0 ** np.arange(-20, 1))), key=loglik)
    ll = loglik(w)
    for _ in range(max_iter):
        m = z @ w
        p = 0.5 * (1.0 + np.tanh(m / 2.0))
        g = z.T @ (y - p)
        h = (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        t = 1.0
        while t > 1e-10:
            cand = w + t * step
            ll_new = loglik(cand)
            if ll_new >= ll:
                break
            t /= 2
        else:
            break
        done = abs(ll_new - ll) <= tol * max(1.0, abs(ll))
        w, ll = cand, ll_new
        if done:
            break
    return w / s


def fit_svm(x: np.ndarray, y: np.ndarray, reg: float = 0.01, max_iter: int = 100) -> np.ndarray:
    """Weights minimising mean hinge loss + reg/2 |w|^2 (labels 0/1 mapped to -1/+1)."""
    return fit_svm_from(x, y, np.zeros(0), reg, max_iter)[0]


def fit_svm_from(x: np.ndarray, y: np.ndarray, alpha: np.ndarray, reg: float = 0.01,
                 max_iter: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Weights as ``fit_svm`` and the dual value of each row.

    ``alpha`` holds the dual values of an earlier fit on the first rows of ``x``, where this one
    begins; rows beyond them begin at 0.
    """
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = x / sd
    n = len(y)
    yy = np.where(y > 0, 1.0, -1.0)
    c = 1.0 / (reg * n)
    q = np.einsum("ij,ij->i", z, z)
    alpha = np.pad(np.minimum(alpha, c), (0, n - len(alpha)))
    w = (alpha * yy) @ z
    for _ in range(max_iter):
        biggest = 0.0
        for i in range(n):
            if q[i] == 0:
                continue
            g = yy[i] * (z[i] @ w) - 1.0
            new = min(max(alpha[i] - g / q[i], 0.0), c)
            delta = new - alpha[i]
            if delta != 0.0:
                w += delta * yy[i] * z[i]
                alpha[i] = new
                biggest = max(biggest, abs(delta))
        if biggest < 1e-9:
            break
    return w / sd, alpha


def _thresholds(col: np.ndarray, max_bins: int) -> np.ndarray:
    values = np.unique(col)
    mids = (values[:-1] + values[1:]) / 2
    if len(mids) <= max_bins - 1:
        return mids
    picks = np.linspace(0, len(mids) - 1, max_bins - 1).round().astype(int)
    return np.unique(mids[picks])


def _gini(pos: float, n: float) -> float:
    if n == 0:
        return 0.0
    p = pos / n
    return 1.0 - p * p - (1 - p) * (1 - p)


def fit_tree(x: np.ndarray, y: np.ndarray, max_depth: int = 5, max_bins: int = 32) -> dict:
    """A Gini CART as flat arrays: feature (-1 for a leaf), threshold, left, right,
    and ``prob``, the share of up rows reaching the node."""
    cuts = [_thresholds(x[:, j], max_bins) for j in range(x.shape[1])]
    nodes = {"feature": [], "threshold": [], "left": [], "right": [], "prob": []}

    def add(idx, depth):
        k = len(nodes["feature"])
        ys = y[idx]
        n, pos = len(ys), float(ys.sum())
        for key, val in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1),
                         ("prob", pos / n if n else 0.0)):
            nodes[key].append(val)
        if depth >= max_depth or pos in (0.0, float(n)):
            return k, depth
        parent = _gini(pos, n)
        best = (0.0, -1, 0.0)
        for j, ts in enumerate(cuts):
            xs = x[idx, j]
            for t in ts:
                left = xs <= t
                nl = int(left.sum())
                if nl == 0 or nl == n:
                    continue
                pl = float(ys[left].sum())
                gain = parent - (nl / n) * _gini(pl, nl) - ((n - nl) / n) * _gini(pos - pl, n - nl)
                if gain > best[0] + 1e-12:
                    best = (gain, j, float(t))
        if best[1] < 0:
            return k, depth
        _, j, t = best
        mask = x[idx, j] <= t
        nodes["feature"][k], nodes["threshold"][k] = j, t
        li, ld = add(idx[mask], depth + 1)
        ri, rd = add(idx[~mask], depth + 1)
        nodes["left"][k], nodes["right"][k] = li, ri
        return k, max(ld, rd)

    _, depth = add(np.arange(len(y)), 0)
    nodes["depth"] = depth
    return nodes


def tree_prob(tree: dict, x: np.ndarray) -> np.ndarray:
    """The share of up rows in the leaf each row of ``x`` reaches."""
    feature, threshold = np.asarray(tree["feature"]), np.asarray(tree["threshold"])
    left, right, prob = np.asarray(tree["left"]), np.asarray(tree["right"]), np.asarray(tree["prob"])
    at = np.zeros(len(x), dtype=int)
    for _ in range(len(feature)):
        f = feature[at]
        inner = f >= 0
        if not inner.any():
            break
        rows = np.nonzero(inner)[0]
        go_left = x[rows, f[inner]] <= threshold[at[inner]]
        at[rows] = np.where(go_left, left[at[inner]], right[at[inner]])
    return prob[at]
