"""The leading eigenvalues and eigenvectors of a symmetric matrix, by slicing its spectrum.

For a symmetric matrix A and a shift s, the factorisation A - sI = L D Lᵀ has as many negative
entries in D as A has eigenvalues below s. Halving an interval by such counts isolates each
eigenvalue. From there Rayleigh quotient iteration converges cubically, and the counts around its
result prove that it is the eigenvalue with the wanted number. To make counts cheap and stable,
they are taken on a tridiagonal matrix with the same eigenvalues.
"""

from __future__ import annotations

import numpy as np

#: Width, relative to the largest eigenvalue, below which eigenvalues count as equal.
CLOSE = 1e-13


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and secondary diagonal of a tridiagonal matrix with the eigenvalues of `a`, by reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not v.any():
            continue
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(diagonal: np.ndarray, second: np.ndarray, shift: float) -> int:
    """Eigenvalues below `shift`: the negative pivots of the shifted matrix's factorisation."""
    tiny = np.finfo(float).tiny ** 0.5
    squares = np.append(0.0, second**2)
    pivot, count = 1.0, 0
    for a, b in zip((diagonal - shift).tolist(), squares.tolist()):
        pivot = a - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def _rayleigh(a: np.ndarray, shift: float, found: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near `shift` and its vector, at right angles to those in the rows of `found`."""
    x = np.random.default_rng(len(found)).standard_normal(len(a))
    for step in range(12):
        x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        value = float(x @ a @ x)
        if np.linalg.norm(a @ x - value * x) <= 4 * np.finfo(float).eps * size:
            break
        # The first steps stay at the shift, so that the quotient starts near the wanted eigenvalue.
        at = shift if step < 3 else value
        try:
            x = np.linalg.solve(a - at * np.eye(len(a)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(a - (at + CLOSE * size) * np.eye(len(a)), x)
    x -= found.T @ (found @ x)
    x /= np.linalg.norm(x)
    return float(x @ a @ x), x


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the covariance `a` in falling order, and their unit eigenvectors as rows.

    Eigenvalues that are zero to rounding are left out. Of equal ones any orthogonal vectors are
    returned. Each vector's largest entry is positive.
    """
    diagonal, second = tridiagonal(a)
    size = float(np.abs(a).sum(axis=1).max(initial=0.0))
    values, vectors = [], np.zeros((0, len(a)))
    edge = CLOSE * size
    for rank in reversed(range(max(0, len(a) - most), len(a))):  # so many eigenvalues are below this one
        low, high = -edge, size + edge
        below_low, below_high = 0, len(a)
        while True:
            middle = (low + high) / 2
            below = count_below(diagonal, second, middle)
            if below > rank:
                high, below_high = middle, below
            else:
                low, below_low = middle, below
            if high - low > edge and below_high - below_low > 1:
                continue
            value, vector = _rayleigh(a, (low + high) / 2, vectors, size)
            if high - low <= edge or low - edge <= value <= high + edge:
                break
        if value <= len(a) * edge:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors
