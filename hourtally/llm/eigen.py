"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The inertia of V - sI, read from its LDL' factors, tells how many eigenvalues lie
above s. Halving an interval by that count isolates each leading eigenvalue;
Rayleigh quotient iteration then converges to its vector within a few steps, and the
counts on both sides of the result prove that it is the k-th one.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17**0.5) / 8  # the ratio of Bunch and Kaufman that keeps the factors small


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` lie above ``shift``: the positive ones of D in LDL'."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0

    def swap(i: int, j: int) -> None:
        if i != j:
            a[[i, j]] = a[[j, i]]
            a[:, [i, j]] = a[:, [j, i]]

    while len(a) > 1:
        column = np.abs(a[1:, 0])
        r = 1 + int(column.argmax())
        most, block = column[r - 1], False
        if most == 0 or abs(a[0, 0]) >= _PIVOT * most:
            pass
        else:
            other = np.delete(np.abs(a[r]), r).max()
            if abs(a[0, 0]) * other >= _PIVOT * most**2:
                pass
            elif abs(a[r, r]) >= _PIVOT * other:
                swap(0, r)
            else:
                swap(1, r)
                block = True
        if block:  # such a 2 x 2 block of D has one eigenvalue of each sign
            above += 1
            side = a[2:, :2].copy()
            a = a[2:, 2:] - side @ np.linalg.solve(a[:2, :2], side.T)
        else:
            above += int(a[0, 0] > 0)
            side = a[1:, 0].copy()
            a = a[1:, 1:] - np.outer(side, side / a[0, 0]) if most else a[1:, 1:]
    return above + int(len(a) == 1 and a[0, 0] > 0)


def _refine(matrix: np.ndarray, start: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors ``found``."""
    n, scale = len(matrix), np.abs(matrix).max()

    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    def solve(shift: float, v: np.ndarray) -> np.ndarray:
        try:
            return clean(np.linalg.solve(matrix - shift * np.eye(n), v))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            return clean(np.linalg.solve(matrix - (shift + 4 * np.finfo(float).eps * scale) * np.eye(n), v))

    v = clean(rng.standard_normal(n))
    for _ in range(3):  # towards the eigenvalue nearest to the start
        v = solve(start, v)
    best, value, vector = np.inf, start, v
    for _ in range(12):
        quotient = float(v @ matrix @ v)
        residual = float(np.linalg.norm(matrix @ v - quotient * v))
        if residual >= best / 2:
            break
        best, value, vector = residual, quotient, v
        v = solve(quotient, v)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order, ``most`` at most, with unit vectors as columns.

    Eigenvalues that are zero to double precision are left out. Equal eigenvalues
    get any vectors at right angles. The largest entry of a vector is positive.
    """
    n = len(matrix)
    matrix = (matrix + matrix.T) / 2
    trace = float(np.trace(matrix)) if n else 0.0
    slack = 4 * max(n, 1) * np.finfo(float).eps * trace
    if trace <= 0:
        return np.zeros(0), np.zeros((n, 0))
    rank = min(most, count_above(matrix, slack))
    rng = np.random.default_rng(5)
    counts = {0.0: n, trace * (1 + 1e-9): 0}  # the eigenvalues of a covariance lie between these

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.zeros((n, 0))
    for k in range(1, rank + 1):
        while True:
            low = max(s for s, c in counts.items() if c >= k)
            high = min(s for s, c in counts.items() if c < k)
            alone = above(low) == k and above(high) == k - 1
            if alone or high - low <= slack:
                value, vector = _refine(matrix, (low + high) / 2, vectors, rng)
                # Counts just beside the value prove its number; equal eigenvalues share a range of numbers.
                if above(value - slack) >= k > above(value + slack):
                    break
                if high - low <= slack:
                    raise ArithmeticError(f"eigenvalue {k} could not be certified")
            above((low + high) / 2)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    order = np.argsort(-np.array(values), kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(rank)]) if rank else np.ones(0)
    return np.array(values)[order], vectors * signs
