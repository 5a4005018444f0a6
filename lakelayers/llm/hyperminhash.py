"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored as a compact floating-point number.

The high bits of a hash select a bucket. A 16-bit register encodes each bucket's minimum hash as its
leading-zero count and the mantissa bits that follow. A sketch takes 512 bytes regardless of set size.
"""

import numpy as np

from lakelayers.llm import arrays

_BUCKET_BITS = 8
_ZERO_BITS = 5
_MANTISSA_BITS = 10
BUCKETS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_MAX_LEADING_ZEROS = (1 << _ZERO_BITS) - 1
_DENSIFIED_FLAG = 1 << (_ZERO_BITS + _MANTISSA_BITS)
# The fixed pseudorandom order in which each empty bucket probes for a non-empty bucket to copy.
_DENSIFICATION_PROBE_ORDER = np.argsort(
    arrays.mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
)


def sketch_sets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each sorted set of 64-bit hashes.

    Small sets leave buckets empty, and bands of empty buckets would match across all small sets. Sketches are
    therefore densified: an empty bucket gets a flagged copy of another bucket's register, which gives it the
    same match probability as a non-empty bucket.
    """
    register_indices = arrays.list_parent_indices(offsets) * BUCKETS + (
        hashes >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    min_indices = arrays.run_offsets(register_indices)[:-1]
    fraction, exponent = np.frexp(
        ((hashes[min_indices] << _BUCKET_BITS >> 11) | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(offsets) - 1, BUCKETS), _DENSIFIED_FLAG, REGISTER_DTYPE)
    registers.ravel()[register_indices[min_indices]] = (
        np.minimum(-exponent, _MAX_LEADING_ZEROS) << _MANTISSA_BITS | mantissa
    )

    rows, buckets = np.nonzero(
        (registers == _DENSIFIED_FLAG) & (np.diff(offsets) > 0)[:, None]
    )
    for probe_buckets in _DENSIFICATION_PROBE_ORDER.T:
        if not len(rows):
            break
        probed_registers = registers[rows, probe_buckets[buckets]]
        found = probed_registers < _DENSIFIED_FLAG
        registers[rows[found], buckets[found]] = (
            probed_registers[found] | _DENSIFIED_FLAG
        )
        rows, buckets = rows[~found], buckets[~found]
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of buckets used for each pair of sketches of non-empty sets."""
    matches = ((left == right) & (left < _DENSIFIED_FLAG)).sum(axis=1)
    used_buckets = (np.minimum(left, right) < _DENSIFIED_FLAG).sum(axis=1)
    return (
        matches - expected_collisions(left_sizes, right_sizes)
    ) / used_buckets, used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. For each leading-zero count, this integrates
    the product of the two densities and multiplies it by the width of one mantissa step in that range.
    """
    left = left_sizes[:, None] / BUCKETS
    right = right_sizes[:, None] / BUCKETS
    lower = 0.5 ** np.arange(1, _MAX_LEADING_ZEROS + 2)
    overlap = (
        left
        * right
        / (left + right)
        * (np.exp(-(left + right) * lower) - np.exp(-(left + right) * 2 * lower))
    )
    return BUCKETS * (overlap * lower).sum(axis=1) / (1 << _MANTISSA_BITS)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per LSH band with a false negative rate within ``miss_rate`` at ``similarity``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)
