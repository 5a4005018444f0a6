"""A pivot permutation index: each vector's signature lists its nearest pivots (reference points), closest first.

Similar vectors share most of their pivots. Pivots are random directions, so the probability of finding a pair
depends only on its angle and not on the data distribution. Pivots sampled from the data would concentrate in
large clusters of near duplicates and scatter their members across lists.

Inverted lists stay short only if the pivot count grows linearly with the vector count, which soon makes a
brute-force pivot search too expensive. At that scale, each pivot is the sum of one direction from each of
several small tables, as in the inverted multi-index (Babenko and Lempitsky, 2012). The sums with the largest
inner products are derived from each table's top matches.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

# The signature length per table, and the maximum number of inverted lists per vector in a single-table index.
_DESCRIBED, _MOST_LISTED = 32, 12
_PIVOTS_PER_ROOT, _VECTORS_PER_PIVOT = 8, 64
# The maximum number of directions per table, and the maximum number of pivots (ids must fit in 32 bits).
_TABLE_SIZE, _MOST_PIVOTS = 1 << 14, 1 << 28
_TRIAL_PAIRS = 2000
# The maximum number of elements in a direction table and in a task's distance matrix.
_PIVOT_CELLS, _DISTANCE_CELLS = 1 << 24, 1 << 21


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, avoiding overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots each row of ``left`` shares with each row of ``right``. Negative entries never match."""
    pivots, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_indices = inverse[: len(left)]
    right_indices = inverse[len(left) :]
    is_shared = pivots >= 0
    for indices in (left_indices, right_indices):
        is_shared &= np.bincount(indices.ravel(), minlength=len(pivots)) > 0
    # Only pivots present on both sides get their own row. The rest map to row 0, which stays all zeros.
    pivot_rows = np.cumsum(is_shared) * is_shared
    incidence = np.zeros((is_shared.sum() + 1, len(right)), np.uint8)
    incidence[pivot_rows[right_indices], np.arange(len(right))[:, None]] = is_shared[
        right_indices
    ]
    return sum(incidence[column] for column in pivot_rows[left_indices].T)


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and search parameters for vectors of a given dimension. Every task generates the same pivots.

    Attributes:
        table_size: The number of directions in each of the ``tables``.
        listed: The number of nearest pivots whose inverted lists contain a vector.
        min_shared: The minimum overlap between the full signatures of two vectors in a list for them to be verified.
    """

    dimension: int
    table_size: int = 1
    tables: int = 1
    listed: int = 1
    min_shared: int = 1

    @property
    def pivots(self) -> int:
        """The number of pivots, which is also the number of inverted lists."""
        return self.table_size**self.tables

    @classmethod
    def calibrated(
        cls, dimension: int, num_vectors: int, threshold: float, recall: float
    ) -> "PivotIndex":
        """Build an index for ``num_vectors`` vectors that reaches ``recall`` on simulated pairs at the threshold.

        The pivot count grows with the square root of the vector count, balancing signature cost against list
        search cost. Once the pivots exceed one table, at about four million vectors, it grows linearly instead.
        The false negative budget is split evenly between list selection and the shared-pivot filter. If no
        pivot count reaches the target recall, the index falls back to a single pivot (exhaustive search).
        """
        num_pivots = _PIVOTS_PER_ROOT * math.isqrt(num_vectors)
        table_size = min(_TABLE_SIZE, _PIVOT_CELLS // dimension + 2)
        if num_pivots > table_size:
            num_pivots = min(
                max(num_vectors // _VECTORS_PER_PIVOT, table_size), _MOST_PIVOTS
            )
        if dimension == 1 or recall >= 1 or num_pivots <= _MOST_LISTED:
            return cls(dimension)
        samples = np.random.default_rng(1).standard_normal(
            (2 * _TRIAL_PAIRS, dimension)
        )
        left, orthogonal = normalize_rows(samples).reshape(2, _TRIAL_PAIRS, -1)
        orthogonal = normalize_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        max_miss_rate = (1 - recall) / 2
        while num_pivots > _MOST_LISTED:
            num_tables = math.ceil(math.log(num_pivots, table_size))
            index = cls(dimension, round(num_pivots ** (1 / num_tables)), num_tables)
            matches = (
                index.describe(left)[:, :, None] == index.describe(right)[:, None, :]
            )
            min_shared = max(
                int(np.quantile(matches.sum(axis=(1, 2)), max_miss_rate)) - 1, 1
            )
            for num_lists in range(
                2, (_MOST_LISTED if num_tables == 1 else _DESCRIBED * num_tables) + 1
            ):
                if (
                    1 - matches[:, :num_lists, :num_lists].any(axis=(1, 2)).mean()
                    <= max_miss_rate
                ):
                    return replace(index, listed=num_lists, min_shared=min_shared)
            num_pivots //= 2
        return cls(dimension)

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature: the ids of its nearest pivots, closest first."""
        step = max(_DISTANCE_CELLS // self.table_size, 1)
        return np.concatenate(
            [
                self._nearest(vectors[start : start + step])
                for start in range(0, len(vectors), step)
            ]
        )

    def candidates(self, pivot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs to verify in the given pivot's inverted list.

        A pair that appears in multiple lists is assigned to the smallest pivot id, so it is verified only once.
        """
        earlier_pivots = (
            np.where(side[:, : self.listed] < pivot, side[:, : self.listed], -1)
            for side in (left, right)
        )
        return (count_shared_pivots(left, right) >= self.min_shared) & (
            count_shared_pivots(*earlier_pivots) == 0
        )

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        count = _DESCRIBED * self.tables
        negated = -vectors.astype(np.float32)
        first_table, *other_tables = np.split(
            _directions(self.table_size * self.tables, self.dimension), self.tables
        )
        pivot_ids, distances = _smallest_k(negated @ first_table.T, count)
        for table in other_tables:
            direction_ids, table_distances = _smallest_k(negated @ table.T, count)
            # Prune combinations: the sum of the i-th and j-th best ranks behind at least i * j - 1 others.
            i, j = np.nonzero(
                np.outer(
                    np.arange(distances.shape[1]) + 1,
                    np.arange(table_distances.shape[1]) + 1,
                )
                <= count
            )
            top_indices, distances = _smallest_k(
                distances[:, i] + table_distances[:, j], count
            )
            pivot_ids = np.take_along_axis(
                pivot_ids[:, i] * self.table_size + direction_ids[:, j], top_indices, 1
            )
        return pivot_ids.astype(np.int32)


def _smallest_k(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``count`` smallest entries in each row, in ascending order."""
    indices = np.argpartition(values, min(count, values.shape[1]) - 1, axis=1)[
        :, :count
    ]
    indices = np.take_along_axis(
        indices, np.take_along_axis(values, indices, 1).argsort(axis=1), 1
    )
    return indices, np.take_along_axis(values, indices, 1)


@lru_cache(maxsize=2)
def _directions(count: int, dimension: int) -> np.ndarray:
    directions = np.random.default_rng(0).standard_normal(
        (count, dimension), np.float32
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return directions
