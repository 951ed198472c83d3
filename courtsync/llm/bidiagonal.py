"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal, differential quotient-difference steps
with shifts (dqds) find the squares of its singular values, and twisted factorisations of
the shifted matrix give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Squared singular values closer than this share of their size get vectors that are made orthogonal to each other.
CLUSTER = 1e-3


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``d, f, v`` with ``r = u @ b @ v.T``: the diagonal and upper diagonal of ``b``, and ``v``."""
    a, n = np.array(r, dtype=float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        if not np.any(x[1:]):
            return None
        w = x / np.abs(x).max()
        w[0] += np.copysign(np.linalg.norm(w), w[0])
        return w / np.linalg.norm(w)
    for k in range(n - 1):
        w = reflector(a[k:, k])
        if w is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        w = reflector(a[k, k + 1:])
        if w is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | float:
    """One dqds step; for a shift that is too large, a smaller one instead (zero if it failed early)."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, below in enumerate(e):
        top = d + below
        if d < 0 or top <= 0 and below:
            return 0.0
        ratio = q[i + 1] / top if top > 0 else 1.0
        new_q.append(top)
        new_e.append(below * ratio)
        d = (d * ratio if top > 0 else q[i + 1]) - shift
    return (new_q + [d], new_e) if d >= 0 else max(0.0, (shift + d) * (1 - 8 * EPS))


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A shift that is never above the least eigenvalue: one over the trace of the inverse."""
    if min(q) <= 0:
        return 0.0
    row, trace = 0.0, 0.0
    for i in range(len(q) - 1, -1, -1):
        row = (1 + (e[i] * row if i < len(e) else 0.0)) / q[i]
        trace += row
    return (1 - 8 * len(q) * EPS) / trace


def squared_values(d: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, in falling order."""
    found, blocks = [], [([float(x) ** 2 for x in d], [float(x) ** 2 for x in f], 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while len(q) > 1:
            small = [i for i, x in enumerate(e) if x <= EPS ** 1.5 * (base + min(q[i], q[i + 1])) or x < np.finfo(float).tiny]
            if small:
                blocks.append((q[:small[-1] + 1], e[:small[-1]], base))
                q, e = q[small[-1] + 1:], e[small[-1] + 1:]
                continue
            # The trailing two rows put the shift close to the least value, mostly a little above it.
            a, c, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            shift = max(0.0, (a + c) / 2 - float(np.hypot((a - c) / 2, np.sqrt(b))))
            done = _step(q, e, shift)
            if isinstance(done, float):
                shift = max(done, _safe_shift(q, e))
                done = _step(q, e, shift)
            if isinstance(done, float):
                shift = _safe_shift(q, e)
                done = _step(q, e, shift)
            if isinstance(done, float):
                shift, done = 0.0, _step(q, e, 0.0)
            (q, e), base = done, base + shift
        found += [base + x for x in q]
    return np.sort(np.maximum(found, 0.0))[::-1]


def _twisted(q: np.ndarray, e: np.ndarray, off: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``b.T @ b - value`` from the top and from the bottom, and the size of their meeting at each row."""
    n, tiny = len(q), np.finfo(float).tiny ** 0.5
    down, up = np.empty(n), np.empty(n)
    lower, upper = np.zeros(n), np.zeros(n)
    down[0], up[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = down[i] + q[i] or tiny
        lower[i] = off[i] / pivot
        down[i + 1] = e[i] * (down[i] / pivot) - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + up[i + 1] or tiny
        upper[i] = off[i] / pivot
        up[i] = q[i] * (up[i + 1] / pivot) - value
    return lower, upper, down + up + value


def _solved(lower: np.ndarray, upper: np.ndarray, row: int) -> np.ndarray:
    z = np.zeros(len(lower))
    z[row] = 1.0
    for i in range(row - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(row, len(z) - 1):
        z[i + 1] = -upper[i] * z[i]
    return z


def right_vectors(d: np.ndarray, f: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of ``b.T @ b`` for the given eigenvalues, in falling order."""
    q, e, off = d ** 2, f ** 2, d[:-1] * f
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [vectors[j] for j in range(k) if values[j] - value <= CLUSTER * values[0]]
        lower, upper, meeting = _twisted(q, e, off, value)
        best, most = None, 0.0
        for row in np.argsort(np.abs(meeting), kind="stable"):
            z = _solved(lower, upper, row)
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in near:
                    z -= other * (other @ z)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / left, left
            if most > 0.1:
                break
        vectors.append(best)
    return np.stack(vectors, 1)


def principal(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of ``r.T @ r`` in falling order, and unit eigenvectors (columns) of the first ``count``."""
    scale = np.abs(r).max() or 1.0
    d, f, v = bidiagonalise(r / scale)
    values = squared_values(d, f)
    return values * scale ** 2, v @ right_vectors(d, f, values[:count])
