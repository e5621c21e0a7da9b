"""Singular values and right singular vectors of a small square matrix via bidiagonalisation.

Householder reflections reduce the matrix to bidiagonal form. The dqds algorithm (Fernando and
Parlett, 1994) finds all singular values of that form to high relative accuracy, and a twisted
factorisation (Dhillon and Parlett, 2004) computes each singular vector in linear time. Both operate
on the qd array: the squared diagonal `q` and the squared superdiagonal `e`.
"""

from collections.abc import Sequence

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Shifts to try, as fractions of an upper bound on the smallest eigenvalue. Zero always succeeds.
_SHIFT_FRACTIONS = (0.999, 0.9, 0.5, 0.2, 0.05, 0.01, 0.001, 0.0)
_INVERSE_ITERATIONS = 3
_PANEL_SIZE = 32


class Bidiagonal:
    """Factorisation `matrix` = `scale` U B V', storing upper bidiagonal B and V's reflectors."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.scale = float(np.abs(matrix).max(initial=0)) or 1.0
        trailing = matrix / self.scale
        self._panels = []
        entries = []
        while len(trailing):
            trailing, reflectors, panel_entries = _reduce_panel(trailing)
            self._panels.append(reflectors)
            entries += panel_entries
        self.diagonal = np.array(entries[::2])
        self.above = np.array(entries[1::2])

    def singular_values(self) -> np.ndarray:
        """Return all singular values of the matrix in descending order."""
        eigenvalues = dqds(
            np.square(self.diagonal).tolist(), np.square(self.above).tolist()
        )
        return self.scale * np.sqrt(eigenvalues)

    def right_vectors(self, values: Sequence[float]) -> np.ndarray:
        """Return the right singular vectors for `values` as orthonormal columns.

        `values` must be the leading singular values, and all must be positive.
        """
        if not len(values):
            return np.zeros((len(self.diagonal), 0))
        eigenvalues = np.square(np.divide(values, self.scale))
        vectors = (
            _TwistedFactorisation(self.diagonal, self.above, eigenvalues)
            .eigenvector()
            .T.copy()
        )
        for i, eigenvalue in enumerate(eigenvalues):
            vectors[i] = self._next_vector(vectors[i], eigenvalue, vectors[:i].T)
        for reflectors in reversed(self._panels):
            # The product of a panel's reflections is I - N' T^-1 N (Joffrain et al., 2006).
            t_factor = (
                np.triu(reflectors @ reflectors.T, 1) + np.eye(len(reflectors)) / 2
            )
            block = vectors[:, -reflectors.shape[1] :]
            block -= np.linalg.solve(t_factor, reflectors @ block.T).T @ reflectors
        return vectors.T

    def _next_vector(
        self, candidate: np.ndarray, eigenvalue: float, basis: np.ndarray
    ) -> np.ndarray:
        vector = _orthogonalise(candidate, basis)
        if np.linalg.norm(vector) < 0.9:
            # Repeated eigenvalues yield the same candidate. Inverse iteration with a slightly
            # perturbed shift amplifies their whole eigenspace equally, so it finds a direction
            # that is not yet in the basis.
            perturbed = _TwistedFactorisation(
                self.diagonal, self.above, eigenvalue * (1 + 256 * EPSILON)
            )
            vector = np.random.default_rng(basis.shape[1]).standard_normal(len(vector))
            for _ in range(_INVERSE_ITERATIONS):
                vector = _orthogonalise(perturbed.solve(vector), basis)
        return _normalise(_orthogonalise(vector, basis))


def _reduce_panel(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Bidiagonalise the leading panel of rows and columns.

    Returns the trailing submatrix, the Householder vectors of V, and the interleaved diagonal and
    superdiagonal entries of B.

    Each reflection is a rank-one update. The factors are accumulated and applied to the trailing
    submatrix in a single matrix product (Dongarra, Hammarling and Sorensen, 1989).
    """
    n_steps = min(2 * _PANEL_SIZE, 2 * len(matrix) - 1)
    entries = []
    columns, rows = np.zeros((2, n_steps, len(matrix)))
    for step in range(n_steps):
        i, from_right = divmod(step, 2)
        operand, reflectors, updates = (
            (matrix.T, rows, columns) if from_right else (matrix, columns, rows)
        )
        row_slice = slice(i + from_right, None)
        col_slice = slice(i + 1, None)
        column = (
            operand[row_slice, i] - updates[:step, i] @ reflectors[:step, row_slice]
        )
        reflector = reflectors[step, row_slice] = _householder_vector(column)
        correction = (
            reflectors[:step, row_slice] @ reflector @ updates[:step, col_slice]
        )
        updates[step, col_slice] = 2 * (
            reflector @ operand[row_slice, col_slice] - correction
        )
        entries.append(column[0] - 2 * reflector[0] * (reflector @ column))
    trailing = (
        matrix[_PANEL_SIZE:, _PANEL_SIZE:]
        - columns[:, _PANEL_SIZE:].T @ rows[:, _PANEL_SIZE:]
    )
    return trailing, rows[1::2].copy(), entries


def dqds(q: list[float], e: list[float]) -> list[float]:
    """Return a qd array's eigenvalues in descending order. Only the shift is ever subtracted."""
    eigenvalues = []
    stack = [(q, e, 0.0, 0.0)] if q else []
    while stack:
        q, e, total_shift, bound = stack.pop()
        if not e:
            eigenvalues.append(q[0] + total_shift)
        elif e[-1] <= EPSILON**2 * (total_shift + q[-1]):
            eigenvalues.append(q[-1] + total_shift)
            stack.append((q[:-1], e[:-1], total_shift, 0.0))
        elif min(e) <= EPSILON**2 * total_shift:
            split = e.index(min(e)) + 1
            stack += [
                (q[:split], e[: split - 1], total_shift, 0.0),
                (q[split:], e[split:], total_shift, 0.0),
            ]
        else:
            for fraction in _SHIFT_FRACTIONS:
                if result := _dqds_sweep(q, e, fraction * bound):
                    stack.append(
                        (
                            result[0],
                            result[1],
                            total_shift + fraction * bound,
                            result[2],
                        )
                    )
                    break
    return sorted(eigenvalues, reverse=True)


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float] | None:
    """Return the qd array with eigenvalues reduced by `shift`, and an upper bound on the smallest.

    Returns None if the shift would make an eigenvalue negative.
    """
    new_q, new_e = [], []
    pivot = min_pivot = q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:], strict=True):
        if pivot < 0:
            return None
        updated_q = pivot + off_diagonal
        new_q.append(updated_q)
        new_e.append(next_q * (off_diagonal / updated_q))
        pivot = next_q * (pivot / updated_q) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*new_q, pivot], new_e, min_pivot)


class _TwistedFactorisation:
    """Factorisation of B'B - shift * I, eliminating from the top and bottom towards the twist row.

    The twist is the row with the smallest pivot, which is where the eigenvector is largest. An
    array of shifts is factorised in one vectorised pass, with one column per shift.
    """

    def __init__(
        self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float | np.ndarray
    ) -> None:
        q = np.square(diagonal)
        e = np.square(superdiagonal)
        size = len(diagonal)

        def ensure_nonzero(pivot: np.ndarray) -> np.ndarray:
            return pivot + (pivot == 0) * (EPSILON**2 * shift)

        top_aux, bottom_aux, top_pivots, bottom_pivots = np.ones(
            (4, size, *np.shape(shift))
        )
        top_aux[0], bottom_aux[-1] = -shift, q[-1] - shift
        for i in range(size - 1):
            top_pivots[i] = ensure_nonzero(q[i] + top_aux[i])
            top_aux[i + 1] = top_aux[i] / top_pivots[i] * e[i] - shift
        for i in reversed(range(size - 1)):
            bottom_pivots[i + 1] = ensure_nonzero(e[i] + bottom_aux[i + 1])
            bottom_aux[i] = bottom_aux[i + 1] / bottom_pivots[i + 1] * q[i] - shift

        twist_pivots = top_aux + bottom_aux + shift
        offset = np.subtract.outer(np.arange(size), np.abs(twist_pivots).argmin(axis=0))
        is_above = offset < 0
        self._is_twist = offset == 0
        is_below = offset > 0
        self._pivots = np.choose(
            np.sign(offset) + 1,
            [top_pivots, ensure_nonzero(twist_pivots), bottom_pivots],
        )
        off_diagonals = np.multiply.outer(
            diagonal[:-1] * superdiagonal, np.ones_like(shift)
        )
        self._upper = off_diagonals * is_above[:-1] / top_pivots[:-1]
        self._lower = off_diagonals * is_below[1:] / bottom_pivots[1:]

    def eigenvector(self) -> np.ndarray:
        return self.solve(self._is_twist)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Return the normalised solution for the right-hand side `rhs`."""
        solution = rhs.astype(float)
        _forward_back_substitute(solution, self._upper, self._lower)
        solution /= self._pivots
        _forward_back_substitute(solution, self._lower, self._upper)
        return _normalise(solution)


def _forward_back_substitute(
    values: np.ndarray, forward_factors: np.ndarray, back_factors: np.ndarray
) -> None:
    """Apply bidiagonal forward substitution, then back substitution, to `values` in place."""
    for i, factor in enumerate(forward_factors):
        values[i + 1] -= factor * values[i]
    for i in reversed(range(len(back_factors))):
        values[i] -= back_factors[i] * values[i + 1]


def _householder_vector(column: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects `column` onto the first axis.

    A zero column gives a zero vector.
    """
    reflector = _normalise(column)
    if reflector.any():
        reflector[0] += np.copysign(1, reflector[0])
    return _normalise(reflector)


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vector - basis @ (vector @ basis)


def _normalise(vector: np.ndarray) -> np.ndarray:
    """Scale a vector, or each column of a matrix, to unit length. Zero vectors are unchanged."""
    max_abs = np.abs(vector).max(axis=0)
    scaled = vector / (max_abs + (max_abs == 0))
    return scaled / np.maximum(np.linalg.norm(scaled, axis=0), 1)
