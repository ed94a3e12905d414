"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST).

A circle around an interval of eigenvalues defines a filter: the integral of the
matrix's resolvent along it keeps the eigenvectors inside and removes the
others.  A few quadrature points, each a solve with a complex shift, approximate
it.  Filtering a block of vectors and solving the small problem within their
span (Rayleigh-Ritz) is repeated until the residuals are at rounding level.

How many eigenvalues lie above a shift is known from inertia: the matrix is
brought to tridiagonal form once, whose pivots' signs give the count.  Counts
place the intervals' ends in gaps, and verify that none of their eigenvalues is
missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 8
ROUNDS = 12
# Eigenvalues that one contour encloses, ties aside.
INTERVAL = 16


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        x = a[i + 1 :, i].copy()
        norm = np.linalg.norm(x)
        if not np.any(x[1:]) or norm == 0:
            continue
        x[0] += np.copysign(norm, x[0])
        x /= np.linalg.norm(x)
        a[i + 1 :] -= 2 * np.outer(x, x @ a[i + 1 :])
        a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ x, x)
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed ``shift``."""
    diagonal, beside = form
    count, pivot = 0, 1.0
    tiny = np.finfo(float).eps * max(1.0, float(np.abs(beside).max(initial=0.0)))
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()], strict=True):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def _locate(form: tuple[np.ndarray, np.ndarray], rank: int, low: float, high: float) -> float:
    """The ``rank``-th largest eigenvalue, or the next lower number."""
    while True:
        middle = (low + high) / 2
        if high - low <= 1e-15 or middle in (low, high):
            return low
        low, high = (middle, high) if count_above(form, middle) >= rank else (low, middle)


def _gap_below(form: tuple[np.ndarray, np.ndarray], rank: int, low: float, high: float) -> float:
    """A shift in the gap below the ``rank``-th largest eigenvalue, ties included."""
    # Rounding errors apart counts as a tie.
    own = _locate(form, rank, low, high) - 1e-13
    held = count_above(form, own)
    if held == len(form[0]):
        last = _locate(form, held, low, high)
        return last - 0.1 * (high - last)
    return (own + _locate(form, held + 1, low, own)) / 2


def _inside(matrix: np.ndarray, low: float, high: float, count: int, random: np.random.Generator) -> np.ndarray:
    """The eigenvectors with eigenvalues between ``low`` and ``high``."""
    n, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    angles = (np.arange(POINTS) + 0.5) * np.pi / POINTS
    # The lower half of the circle mirrors the upper one.
    steps = radius * np.exp(1j * angles)
    solvers = [np.linalg.inv((centre + s) * np.eye(n) - matrix) for s in steps]
    size = count + max(8, count)
    while True:
        vectors, best = random.standard_normal((n, min(n, size))), np.inf
        for _ in range(ROUNDS):
            filtered = sum((s * (solver @ vectors)).real for s, solver in zip(steps, solvers, strict=True)) / POINTS
            basis, _ = np.linalg.qr(filtered)
            values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ rotation
            within = (values > low) & (values < high)
            residual = np.abs(matrix @ vectors[:, within] - vectors[:, within] * values[within]).max(initial=0.0)
            # At rounding level the residuals stop falling.
            if within.sum() == count and residual < 1e-12 and residual >= best / 2:
                return vectors[:, within]
            best = min(best, residual) if within.sum() == count else np.inf
        if size >= n:
            raise ArithmeticError(f"found {within.sum()} of {count} eigenvalues between {low} and {high}")
        # Many eigenvalues just outside the circle leave it slowly; a larger
        # block takes them in.
        size *= 2


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors."""
    count, scale = min(count, len(matrix)), float(np.abs(matrix).max(initial=0.0))
    if not scale or not count:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    scaled, random = matrix / scale, np.random.default_rng(7)
    form = tridiagonal(scaled)
    bound = 1.01 * float(np.abs(scaled).sum(axis=1).max())
    found, high = [], bound
    while (held := count_above(form, high)) < count:
        low = _gap_below(form, min(held + INTERVAL, count), -bound, high)
        # A narrow circle parts its eigenvalues from the others in fewer rounds.
        most = _locate(form, held + 1, low, high)
        end = min(high, most + 0.1 * (most - low))
        found.append(_inside(scaled, low, end, count_above(form, low) - held, random))
        high = low
    # Neighbouring intervals may share a near tie; one more small problem parts it.
    basis, _ = np.linalg.qr(np.concatenate(found, axis=1))
    values, rotation = np.linalg.eigh(basis.T @ scaled @ basis)
    return values[::-1][:count] * scale, (basis @ rotation)[:, ::-1][:, :count]
