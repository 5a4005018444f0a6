"""Compute word shingle sets for a batch of texts, as sorted 64-bit hashes."""

import numpy as np

from lakelayers.llm import arrays
from lakelayers.llm.words import Words


def shingle_sets(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets delimiting each set.

    A text shorter than ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    # Pad short texts with a sentinel hash so that all texts can be processed in one pass.
    padded_lengths = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    padded_offsets = arrays.lengths_to_offsets(padded_lengths)
    padded_hashes = np.ones(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.expand_ranges(padded_offsets[:-1], words.counts)] = (
        words.hashes
    )
    shingle_counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    hashes = arrays.window_hashes(padded_hashes, shingle_size)[
        arrays.expand_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.run_offsets(hashes, arrays.list_parent_indices(offsets))[
        :-1
    ]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
