"""Vectorized byte-level BPE, compatible with the tokenizer files of the ``tokenizers`` library."""

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from lakelayers.llm import arrays
from lakelayers.llm.words import is_space

# Words up to this length are merged in batches with matrix operations. Longer words each use a heap.
SHORT_WORD_BYTES = 64

# The set of letters changes with each Unicode version, so split words with the library's own tables.
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)
# Fast path for chunks that are a single word of Latin letters.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Non-ASCII whitespace code points.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES],
)
# Bytes that map to their own code point in a tokenizer file. The others map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def is_plain_byte_bpe(definition: dict[str, Any]) -> bool:
    """Return whether a tokenizer applies only byte-level pre-tokenization and rank-ordered BPE merges."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    )
    pipeline = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return pipeline == ("BPE", "ByteLevel", True) and not any(unsupported_options)


def split_into_chunks(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries so that each distinct chunk is encoded only once.

    A chunk starts at a run of whitespace, or at punctuation that follows an ASCII letter.
    Returns the dictionary-encoded chunks and the offset of each text's first chunk.
    """
    data, text_offsets = arrays.unpack_bytes(texts)
    byte_values = np.arange(256)
    inside_special = np.isin(
        byte_values, [byte for token in special_tokens for byte in token.encode()[1:]]
    )
    can_start_chunk = (
        is_space(byte_values) | np.isin(byte_values, list(b",.;:!?"))
    ) & ~inside_special
    positions = np.flatnonzero(can_start_chunk[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    after_space = (
        is_space(prev_bytes)
        | _MULTIBYTE_SPACE_SUFFIXES[
            data[positions - 2].astype(np.uint16) << 8 | prev_bytes
        ]
    )
    after_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_letter | (is_space(data[positions]) & ~after_space)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.pack_bytes(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ByteBpe:
    """A byte-level BPE tokenizer whose vocabulary and merges are stored in flat arrays that are cheap to broadcast."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        if not is_plain_byte_bpe(definition):
            raise ValueError(
                "only byte-level BPE without normalizer, prefix space, affixes or dropout is supported"
            )
        vocab = definition["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(0x100 + i): byte for i, byte in enumerate(non_printable)
        }
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - self.special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        # The last entry is an empty sentinel for unknown ids.
        self._token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        ]
        self._pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def split(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize each chunk into a list of words. Each special token is a separate word."""
        is_single_word = pc.match_substring_regex(chunks, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for token in self.special_ids:
            is_single_word &= ~pc.match_substring(chunks, token).to_numpy(
                zero_copy_only=False
            )
        single_words = arrays.pack_lists(
            chunks.filter(is_single_word), np.arange(is_single_word.sum() + 1)
        )
        split_words = pa.array(
            list(
                map(
                    self._words,
                    chunks.filter(~is_single_word).to_numpy(zero_copy_only=False),
                )
            ),
            single_words.type,
        )
        return arrays.scatter_parts(
            [
                (np.flatnonzero(is_single_word), single_words),
                (np.flatnonzero(~is_single_word), split_words),
            ]
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids by merging its lowest-ranked, leftmost pair until no merge applies."""
        data, offsets = arrays.unpack_bytes(words)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        is_special = pc.is_in(words, pa.array(self.special_ids, words.type)).to_numpy(
            zero_copy_only=False
        )
        unbatched_indices = np.flatnonzero(
            is_special | (lengths > SHORT_WORD_BYTES) | (lengths == 0)
        )
        merged = [
            (
                [self.special_ids[words[i].as_py()]]
                if is_special[i]
                else self._merge_long(symbols[offsets[i] : offsets[i + 1]])
            )
            for i in unbatched_indices
        ]
        lengths[unbatched_indices] = 0
        parts = [
            (unbatched_indices, pa.array(merged, pa.list_(pa.int32()))),
            *self._merge_short(symbols, offsets, lengths),
        ]
        return arrays.scatter_parts(parts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, byte_offsets = arrays.unpack_bytes(
            self._token_bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        list_offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = arrays.pack_bytes(data, byte_offsets[list_offsets], pa.large_binary())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _words(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._special.split(chunk)):
            words += (
                [part]
                if i % 2
                else [
                    part[start:end]
                    for _, (start, end) in _PRE_TOKENIZER.pre_tokenize_str(part)
                ]
            )
        return words

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Merge equal-length words as rows of one matrix. Each merge moves a row to the next narrower matrix."""
        max_width = lengths.max(initial=0)
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate(
                [rows, symbols[offsets[new_indices, None] + np.arange(width)]]
            )
            pairs = rows[:, :-1].astype(np.int64) << 32 | rows[:, 1:]
            # A pair with no merge rule gets index -1, which ranks last when viewed as unsigned.
            ranks = self._pair_index.get_indexer(pairs.ravel()).reshape(pairs.shape)
            can_merge = (ranks >= 0).any(axis=1)
            yield word_indices[~can_merge], arrays.pack_lists(
                rows[~can_merge].ravel(), width * np.arange((~can_merge).sum() + 1)
            )
            if width > 1:
                word_indices = word_indices[can_merge]
                rows = rows[can_merge]
                ranks = ranks[can_merge]
                row_indices = np.arange(len(rows))
                merge_pos = ranks.view(np.uint64).argmin(axis=1)
                rows = np.where(
                    np.arange(width - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
                )
                rows[row_indices, merge_pos] = self._merged[
                    ranks[row_indices, merge_pos]
                ]

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge one word in O(n log n) time using a linked list of symbols and a heap of adjacent pairs."""
        symbols: list[int | None] = [None, *word.tolist(), None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def rank_at(pos: int) -> int | None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            return (
                None
                if left is None or right is None
                else self._pair_ranks.get(left << 32 | right)
            )

        heap = sorted(
            (rank, pos)
            for pos in range(1, len(word))
            if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol is not None]
