"""Compute the per-text counts and per-line features that the quality rules use, for a batch of texts."""

import string
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakelayers.llm import arrays
from lakelayers.llm.words import Words

REPEAT_WINDOW = 5

# Words that are common in navigation and legal notices.
_CUE_WORDS = "advertisement click contact cookie cookies copyright home login menu newsletter privacy share subscribe"


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_UTF8_LEAD_BYTES = ~_byte_mask(range(0x80, 0xC0))
_SYMBOLS = _byte_mask(b"#*$%&|<>")
_CAPITALS = _byte_mask(string.ascii_uppercase.encode())
_DIGITS = _byte_mask(b"0123456789")
_EXCLAMATIONS = _byte_mask(b"!")
# Non-ASCII characters count as letters, except for the symbol blocks with UTF-8 lead bytes C2 and E2.
_LETTERS = _byte_mask(
    [*string.ascii_letters.encode(), *range(0xC3, 0xE2), *range(0xE3, 0xF0)]
)


class LineFeatures:
    """Features of the non-blank lines (those with at least one word) in a batch of texts.

    Attributes:
        offsets: The index of each text's first non-blank line, followed by the total number of non-blank lines.
        numbers: The zero-based line number of each non-blank line among all lines of its text.
        chars: The number of characters in the words of each non-blank line.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        line_offsets = arrays.lengths_to_offsets(lines.value_lengths().to_numpy())
        word_to_line = (
            np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
            + words.owners
        )
        self._word_offsets = arrays.run_offsets(word_to_line)
        nonblank_indices = word_to_line[self._word_offsets[:-1]]
        self._lines = lines.flatten().take(nonblank_indices)
        self._owners = words.owners[self._word_offsets[:-1]]
        self._vocabulary_bytes = arrays.unpack_bytes(words.vocabulary)
        self.offsets = np.searchsorted(self._word_offsets, words.offsets)
        self.numbers = nonblank_indices - line_offsets[self._owners]
        self.chars = self._per_line(self._count(_UTF8_LEAD_BYTES))
        self._symbols = self._per_line(self._count(_SYMBOLS))

    def text_counts(self) -> dict[str, np.ndarray]:
        """Return the word, character, symbol and repetition counts for each text."""
        return {
            "n_words": self._words.counts,
            "word_chars": arrays.list_sums(self.chars, self.offsets),
            "n_symbols": arrays.list_sums(self._symbols, self.offsets),
            "n_dup_lines": arrays.list_sums(self._duplicates, self.offsets),
            "n_repeat_words": arrays.list_sums(self._repeat_words, self.offsets),
        }

    def features(self) -> dict[str, np.ndarray]:
        """Return per-line features in [0, 1]. All except ``cue_words`` are language-independent."""
        words = self._words
        word_counts = np.diff(self._word_offsets)
        letters = self._count(_LETTERS)
        digits = self._count(_DIGITS)
        capitals = self._count(_CAPITALS)
        repeats_previous = np.diff(words.codes, prepend=-1) == 0
        repeats_previous[self._word_offsets[:-1]] = False
        is_cue_word = pc.is_in(
            pc.ascii_lower(words.vocabulary),
            pa.array(_CUE_WORDS.split(), pa.large_string()),
        )
        last_words = words.vocabulary.take(words.codes[self._word_offsets[1:] - 1])
        ends_sentence = pc.match_substring_regex(last_words, "[.!?…。！？][\"')”’»]*$")
        return {
            "bias": np.ones(len(word_counts)),
            "length": word_counts / (word_counts + 10),
            "ends_sentence": ends_sentence.to_numpy(zero_copy_only=False),
            "symbols": self._symbols / self.chars,
            "digits": self._per_line(digits) / self.chars,
            "shouted_words": self._per_line((capitals > 1) & (2 * capitals > letters))
            / word_counts,
            "exclaimed_words": self._per_line(self._count(_EXCLAMATIONS) > 0)
            / word_counts,
            "separators": self._per_line(letters + digits == 0) / word_counts,
            "cue_words": self._per_line(is_cue_word.to_numpy(zero_copy_only=False))
            / word_counts,
            "stutters": arrays.list_sums(repeats_previous, self._word_offsets)
            / word_counts,
            "repeat_words": self._repeat_words / word_counts,
            "duplicate": self._duplicates,
        }

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes matching ``byte_mask`` in each distinct word."""
        data, offsets = self._vocabulary_bytes
        return arrays.list_sums(byte_mask[data], offsets)

    def _per_line(self, vocabulary_values: np.ndarray) -> np.ndarray:
        return arrays.list_sums(
            vocabulary_values[self._words.codes], self._word_offsets
        )

    @cached_property
    def _duplicates(self) -> np.ndarray:
        """A mask of the lines that duplicate an earlier line in the same text."""
        keys = (
            self._owners * len(self._lines)
            + self._lines.dictionary_encode().indices.to_numpy()
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    @cached_property
    def _repeat_words(self) -> np.ndarray:
        """For each line, its words that lie in a window which occurs more than once in its text."""
        words = self._words
        starts = words.window_starts(REPEAT_WINDOW)
        text_word_hashes = arrays.mix64(
            (words.owners * len(words) + words.codes + 1).astype(np.uint64)
        )
        ngram_hashes = arrays.window_hashes(text_word_hashes, REPEAT_WINDOW)[starts]
        ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        return arrays.list_sums(
            arrays.range_coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
            ),
            self._word_offsets,
        )
