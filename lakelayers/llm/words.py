"""Split a batch of texts into words on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from lakelayers.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    pack_bytes,
    unpack_bytes,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Attributes:
        data: The texts' UTF-8 bytes; ``text_offsets`` holds each text's start offset.
        starts: Each word's start byte offset; ``ends`` holds its exclusive end offset.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = unpack_bytes(texts)
        self._inside = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return list_parent_indices(self.offsets)

    @property
    def vocabulary(self) -> pa.Array:
        """The batch's distinct words, so that repeated words are processed only once."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within one text."""
        return np.flatnonzero(
            np.arange(width, len(self) + width)
            <= np.repeat(self.offsets[1:], self.counts)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return pack_bytes(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
