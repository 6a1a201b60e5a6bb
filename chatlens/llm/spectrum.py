"""Leading eigenvalues of a symmetric matrix, each isolated and numbered by counting.

The signs of a factorisation L D L^T of the matrix minus a shift tell how many
eigenvalues lie above the shift.  Counts cut the axis until an interval holds
only the wanted eigenvalue; Rayleigh quotient iteration then finds it with its
vector in a few steps, and two more counts confirm its number.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_PIVOT = (1 + 17**0.5) / 8  # balances the growth of single and double pivots


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        single = int(size.diagonal().argmax())
        p, q = divmod(int(size.argmax()), len(rest))
        if size[p, q] == 0:
            break
        if size[single, single] >= _PIVOT * size[p, q]:
            pivot = [single]
            above += bool(rest[single, single] > 0)
        else:  # a double pivot has one eigenvalue on either side
            pivot = [p, q]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return above


def _improve(matrix: np.ndarray, shift: float, known: np.ndarray, steps: int, scale: float, follow: bool) -> tuple[float, np.ndarray]:
    """A vector near an eigenvalue at ``shift``, at right angles to ``known``, and its Rayleigh quotient."""
    vector = np.random.default_rng(len(known)).normal(size=len(matrix))
    for _ in range(steps):
        vector -= known.T @ (known @ vector)
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            vector = np.linalg.solve(matrix - (shift + 4 * _EPS * scale) * np.eye(len(matrix)), vector)
        vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if follow:
            shift = float(vector @ matrix @ vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and their unit vectors as rows.

    There are fewer if the matrix has no more that differ from zero beyond rounding.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    blur = 8 * len(matrix) * _EPS * scale
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(count, count_above(matrix, blur)) + 1):
        low, high = blur, scale + blur
        below, above = count_above(matrix, low), 0
        while True:
            if below - above == 1:
                value, vector = _improve(matrix, (low + high) / 2, vectors, 8, scale, follow=True)
                wrong = np.abs(matrix @ vector - value * vector).max()
                if low < value <= high and wrong <= blur:
                    break
            if high - low <= blur:  # equal eigenvalues: any vectors at right angles will do
                value, vector = _improve(matrix, (low + high) / 2, vectors, 4, scale, follow=False)
                break
            middle = (low + high) / 2
            larger = count_above(matrix, middle)
            if larger >= number:
                low, below = middle, larger
            else:
                high, above = middle, larger
        if not count_above(matrix, value + 2 * blur) < number <= count_above(matrix, value - 2 * blur):
            raise ArithmeticError(f"eigenvalue {number} could not be confirmed")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
