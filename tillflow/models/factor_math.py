"""Linear algebra routines for the recommender, run by tasks on one Arrow batch at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block pivoting is fast but may cycle, so fall back to exchanging one variable after this many iterations.
BLOCK_EXCHANGES = 8
SIGN_TOLERANCE = 1e-10
SCORES_PER_STEP = 2_000_000
# Minimum density and maximum cell count for storing rated pairs as a dense matrix.
DENSE_SHARE, DENSE_CELLS = 0.02, 4_000_000
# Gaussian elimination has lost too much precision once a pivot falls below this fraction of its diagonal entry.
PIVOT_TOLERANCE = 1e-6


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def equation_length(rank: int) -> int:
    """Return the length of a packed normal equation: the matrix's upper triangle, right-hand side and rating count."""
    return rank * (rank + 1) // 2 + rank + 1


def normal_equations(
    entity_indices: np.ndarray,
    entity_count: int,
    fixed_factors: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Build one normal equation per entity (customer or product) from rated pairs and the other side's factors.

    Equations are additive across batches.
    """
    entity_indices, factors = entity_indices.astype(np.intp), np.ascontiguousarray(
        fixed_factors.T
    )
    weighted = factors * counts

    def sum_by_entity(values: np.ndarray) -> np.ndarray:
        return np.bincount(entity_indices, values, entity_count)

    upper_triangle = [
        sum_by_entity(weighted[i] * factors[j])
        for i, j in zip(*np.triu_indices(len(factors)))
    ]
    return np.column_stack(
        [*upper_triangle, *map(sum_by_entity, factors * sums), sum_by_entity(counts)]
    )


def indexed_normal_equations(
    entity_indices: np.ndarray,
    entity_count: int,
    factor_indices: np.ndarray,
    factors: np.ndarray,
    *ratings: np.ndarray,
) -> np.ndarray:
    """Compute :func:`normal_equations` from row indices into ``factors`` and the pairs' rating counts and sums.

    For dense ratings, each factor row's outer product is computed once and the sums become two matrix products.
    """
    cell_count = entity_count * len(factors)
    if cell_count > min(len(entity_indices) / DENSE_SHARE, DENSE_CELLS):
        return normal_equations(
            entity_indices, entity_count, factors[factor_indices], *ratings
        )
    flat_indices = entity_indices.astype(np.intp) * len(factors) + factor_indices
    factors_t = np.ascontiguousarray(factors.T)
    counts, sums = (
        np.bincount(flat_indices, values, cell_count)
        .reshape(entity_count, len(factors))
        .T
        for values in ratings
    )
    upper_triangle = np.concatenate(
        [factors_t[i] * factors_t[i:] for i in range(len(factors_t))]
    )
    return np.vstack([upper_triangle @ counts, factors_t @ sums, counts.sum(axis=0)]).T


def _solve_positive_definite(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve positive definite systems stacked along the last axis, using vectorised Gaussian elimination."""
    upper = matrices.copy()
    solutions = rhs.copy()
    rank = len(rhs)
    with np.errstate(all="ignore"):
        for i in range(rank - 1):
            multipliers = upper[i, i + 1 :] / upper[i, i]
            solutions[i + 1 :] -= multipliers * solutions[i]
            for j, multiplier in enumerate(multipliers, i + 1):
                upper[j, j:] -= multiplier * upper[i, j:]
        for i in reversed(range(rank)):
            solutions[i] = (
                solutions[i] - (upper[i, i + 1 :] * solutions[i + 1 :]).sum(axis=0)
            ) / upper[i, i]
    ill_conditioned = ~(upper.diagonal() > PIVOT_TOLERANCE * matrices.diagonal()).all(
        axis=1
    )
    solutions[:, ill_conditioned] = np.linalg.solve(
        matrices[..., ill_conditioned].T, rhs[:, ill_conditioned].T[..., None]
    )[..., 0].T
    return solutions


def solve_non_negative(
    equations: np.ndarray, rank: int, regularisation: float
) -> np.ndarray:
    """Return the non-negative ridge solution of each equation, using block principal pivoting (Kim and Park, 2011).

    Equations are divided by their rating count, so the penalty scales with that count (Zhou et al., 2008).
    """
    normalised = np.ascontiguousarray(equations.T[:-1] / equations.T[-1])
    rows, columns = np.triu_indices(rank)
    matrices, rhs, identity = (
        np.empty((rank, rank, len(equations))),
        normalised[len(rows) :],
        np.eye(rank)[..., None],
    )
    matrices[rows, columns] = matrices[columns, rows] = normalised[: len(rows)]
    matrices[np.diag_indices(rank)] += regularisation

    solutions, pending = np.zeros_like(rhs), np.arange(len(equations))
    free_mask = np.ones(rhs.shape, dtype=bool)
    for iteration in range(BLOCK_EXCHANGES + 2**rank):
        restricted = (
            np.where(free_mask[:, None] & free_mask, matrices, identity)
            if iteration
            else matrices
        )
        solutions[:, pending] = candidate = _solve_positive_definite(
            restricted, rhs * free_mask
        )
        gradient = np.einsum("ijn,jn->in", matrices, candidate) - rhs
        infeasible = np.where(free_mask, candidate, gradient) < -SIGN_TOLERANCE
        if iteration >= BLOCK_EXCHANGES:
            infeasible &= infeasible.cumsum(axis=0) == 1
        unconverged = infeasible.any(axis=0)
        if not unconverged.any():
            break
        pending, matrices, rhs, free_mask = (
            x.compress(unconverged, -1)
            for x in (pending, matrices, rhs, free_mask ^ infeasible)
        )
    return np.maximum(solutions, 0.0).T


def top_k_by_dot_product(
    left: np.ndarray,
    right: np.ndarray,
    count: int,
    barred: tuple[np.ndarray, np.ndarray],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the top ``count`` rows of ``right`` by dot product for each row of ``left``. Ties go to the lowest index.

    ``barred`` lists the index pairs to exclude. Yields arrays of left index, zero-based rank, right index and dot
    product, in batches to bound memory use.
    """
    batch_size = max(SCORES_PER_STEP // len(right), 1)
    for start in range(0, len(left), batch_size):
        scores = np.einsum("ik,jk->ij", left[start : start + batch_size], right)
        in_batch = (barred[0] >= start) & (barred[0] < start + batch_size)
        scores[barred[0][in_batch] - start, barred[1][in_batch]] = -np.inf
        # A few argmax passes are cheaper than sorting, and still break ties by lowest index.
        top_indices = np.zeros((len(scores), count), np.intp)
        top_scores = np.full((len(scores), count), -np.inf)
        for position in range(min(count, len(right))):
            max_indices = np.arange(len(scores)), scores.argmax(axis=1)
            top_indices[:, position], top_scores[:, position], scores[max_indices] = (
                max_indices[1],
                scores[max_indices],
                -np.inf,
            )
        rows, positions = np.nonzero(top_scores > -np.inf)
        yield rows + start, positions, top_indices[rows, positions], top_scores[
            rows, positions
        ]
