"""Recompression (Jeż, 2015) of word sequences, and anchor symbol selection for sliding word windows.

Each round first replaces every run of a repeated symbol with a new symbol, then does the same for every
left-right pair. A symbol's ``name`` is the hash of its definition, and one bit of that hash makes it a left or
right symbol in each round. All tasks therefore hash and pair symbols consistently without a shared dictionary,
and identical passages compress to identical symbols except near their boundaries.

To handle boundaries exactly, each symbol tracks its context: the range of words that determined it. A symbol
is interior to a window that contains its context, and is then produced wherever that window's words occur.
A window's anchor is its highest-priority interior symbol. It depends only on the window's words, so identical
windows have identical anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lakelayers.llm import arrays

ROUNDS = 10

# Symbols spanning this many words rarely match by chance, so longer symbols are no better as anchors.
_ANCHOR_WORDS = 10
_WINDOWS_PER_BATCH = 1 << 15
# An anchor is a bit-packed priority that sorts by symbol length, then slack (window minus context size), then hash.
_SLACK_BITS, _NAME_BITS = 6, 54


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (``name``), word ranges ``[start, end)`` and context ranges ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the word hashes as initial symbols, then the new symbols created by each compression step."""
    start = np.arange(len(word_hashes))
    sequence = Symbols(word_hashes, start, start + 1, start, start + 1)
    yield sequence
    for round_number in range(ROUNDS):
        sequence, new_indices = _compress_runs(sequence, word_hashes)
        yield sequence.at(new_indices)
        sequence, new_indices = _compress_pairs(sequence, round_number)
        yield sequence.at(new_indices)


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``window`` word hashes. Adjacent windows usually share an anchor."""
    batch_starts = range(0, len(word_hashes) - window + 1, _WINDOWS_PER_BATCH)
    anchor_batches = (
        _compute_anchors(
            word_hashes[start : start + _WINDOWS_PER_BATCH + window - 1], window
        )
        for start in batch_starts
    )
    return np.concatenate([word_hashes[:0], *anchor_batches])


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    bounds = arrays.run_offsets(symbols.name)
    first, last = bounds[:-1], bounds[1:] - 1
    symbol_hashes = symbols.name[first]
    start = symbols.start[first]
    end = symbols.end[last]
    new_indices = np.flatnonzero(last > first)
    symbol_hashes[new_indices] = arrays.combine_hashes(
        symbol_hashes[new_indices], (last - first)[new_indices].astype(np.uint64)
    )
    # The adjacent word is usually enough to determine a run boundary. Otherwise the whole adjacent symbol is needed.
    ambiguous_start = (word_hashes[start - 1] == word_hashes[end - 1]) & (start > 0)
    ambiguous_end = (word_hashes.take(end, mode="clip") == word_hashes[start]) & (
        end < len(word_hashes)
    )
    context_start = np.minimum(symbols.low[first - ambiguous_start], start - 1)
    context_end = np.maximum(symbols.high[last + ambiguous_end], end + 1)
    return Symbols(symbol_hashes, start, end, context_start, context_end), new_indices


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name & (1 << round_number)) != 0
    bounds = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    first, last = bounds[:-1], bounds[1:] - 1
    symbol_hashes = symbols.name[first]
    new_indices = np.flatnonzero(last > first)
    symbol_hashes[new_indices] = arrays.combine_hashes(
        symbol_hashes[new_indices], symbols.name[last[new_indices]]
    )
    # An unpaired right symbol depends on its predecessor, and an unpaired left symbol depends on its successor.
    context_start = np.append(-1, symbols.low)[first + is_left[first]]
    context_end = np.append(symbols.high, symbols.end[-1] + 1)[last + is_left[last]]
    return (
        Symbols(
            symbol_hashes,
            symbols.start[first],
            symbols.end[last],
            context_start,
            context_end,
        ),
        new_indices,
    )


def _compute_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Find each window's highest-priority interior symbol by propagating range-max updates down a sparse table."""
    width = len(word_hashes) + window + 2
    sparse_table = np.zeros((window.bit_length(), width), np.uint64)
    for symbols in recompress(word_hashes):
        symbols = symbols.at(np.flatnonzero(symbols.high - symbols.low <= window))
        slack = window - (symbols.high - symbols.low)
        priority = (
            np.minimum(symbols.end - symbols.start, _ANCHOR_WORDS) << _SLACK_BITS
            | (slack << _SLACK_BITS) // window
        )
        candidates = priority.astype(np.uint64) << _NAME_BITS | symbols.name >> (
            64 - _NAME_BITS
        )
        # Windows are indexed by end position here, which ranges from ``high`` to ``high + slack``.
        level = np.frexp(slack + 1)[1] - 1
        flat_indices = level * width + symbols.high
        np.maximum.at(sparse_table.ravel(), flat_indices, candidates)
        np.maximum.at(
            sparse_table.ravel(), flat_indices + slack + 1 - (1 << level), candidates
        )
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (level - 1)
        np.maximum(
            sparse_table[level - 1], sparse_table[level], out=sparse_table[level - 1]
        )
        np.maximum(
            sparse_table[level - 1, half:],
            sparse_table[level, :-half],
            out=sparse_table[level - 1, half:],
        )
    return sparse_table[0, window : len(word_hashes) + 1]
