"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

The solutions of a few complex shifted systems, summed along a circle around an interval, leave of any block
of vectors only what lies along the eigenvectors with eigenvalues in that interval.  A small Rayleigh-Ritz
problem then separates them.  How many there must be is known beforehand: by Sylvester's law of inertia the
pivots of a shifted matrix count the eigenvalues above the shift, so none can be missed unnoticed.
"""

from __future__ import annotations

import numpy as np

NODES = 12
PER_INTERVAL = 8
ROUNDS = 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1:, :] -= np.outer(v, 2 / size * (v @ a[k + 1:, :]))
            a[:, k + 1:] -= np.outer(2 / size * (a[:, k + 1:] @ v), v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off_diagonal: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    positive, pivot = 0, 1.0
    for entry, beside in zip(diagonal.tolist(), [0.0, *(off_diagonal ** 2).tolist()], strict=True):
        pivot = entry - shift - beside / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        positive += pivot > 0
    return positive


def _intervals(matrix: np.ndarray, wanted: int, floor: float) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``wanted`` greatest eigenvalues above ``floor``, with how many each holds.

    Ends lie in the widest gaps between eigenvalues, whose rough places bisection by counts gives.
    """
    bands = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    available = count_above(*bands, floor)
    places = []
    for number in range(1, min(available, wanted + PER_INTERVAL) + 1):
        low, high = floor, places[-1] if places else top
        for _ in range(30):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(*bands, middle) >= number else (low, middle)
        places.append(high)
    places.append(floor)
    gaps = -np.diff(places)
    out, done, upper = [], 0, top
    while done < min(wanted, available):
        # Eigenvalues closer than bisection can tell stay together, however many they are.
        apart = [i for i in range(done, len(gaps)) if gaps[i] > 1e-7 * top]
        near = [i for i in apart if i < done + PER_INTERVAL] or apart[:1]
        end = max(near, key=lambda i: gaps[i] / places[i]) if near else len(gaps) - 1
        lower = (places[end] + places[end + 1]) / 2 if near and end < len(gaps) - 1 else floor
        inside = count_above(*bands, lower) - done
        out.append((lower, upper, inside))
        done, upper = done + inside, lower
    return out


def _within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    scale = np.abs(matrix).max() * size
    best, best_error = None, np.inf
    for _ in range(ROUNDS):
        filtered = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, block)).real
                       for t, w in zip(turns, weights, strict=True))
        basis = np.linalg.qr(filtered)[0]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        inside = np.flatnonzero((values > low) & (values < high))
        inside = inside[np.argsort(errors[inside])][:count]
        if len(inside) == count:
            error = errors[inside].max(initial=0.0)
            if error >= best_error / 2 and best_error < 1e-12 * scale:
                return best
            best, best_error = block[:, inside], error
    if best is None or best_error > 1e-10 * scale:
        raise ArithmeticError(f"found fewer than the {count} eigenvalues between {low} and {high}")
    return best


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenvalues in falling order, and their unit eigenvectors as columns.

    Only those that differ from 0 by more than rounding count.  The largest entry of a vector is positive.
    """
    size = float(np.abs(matrix).max(initial=0.0)) * len(matrix)
    vectors = [_within(matrix, *interval) for interval in _intervals(matrix, wanted, size * 1e-13)] if size else []
    if not vectors:
        return np.empty(0), np.empty((len(matrix), 0))
    basis = np.linalg.qr(np.hstack(vectors))[0]
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:wanted]
    found = basis @ rotation[:, order]
    return values[order], found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(order))])
