"""Encode Arrow batches with the ``tokenizers`` library, caching results to avoid repeated work."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakelayers.llm import arrays
from lakelayers.llm.byte_bpe import (
    SHORT_WORD_BYTES,
    split_into_chunks,
    is_plain_byte_bpe,
)

# About 130 MB per worker. Frequent chunks appear early, so nothing is evicted once the cache is full.
_MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 256


class LibraryEncoder:
    """Encodes texts without added special tokens, truncation or padding.

    Byte-level BPE encodes each word independently. For these tokenizers, only chunks missing from the
    worker's cache are passed to the library, and they make up a small fraction of any corpus.

    Attributes:
        vocabulary_size: The maximum token id plus one.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._json = tokenizer_json
        self._by_chunks = is_plain_byte_bpe(config)
        self._special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._memo: dict[str, bytes] = {}
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_sizes = np.zeros(self.vocabulary_size, np.int32)
        for token, token_id in vocabulary.items():
            self._token_sizes[token_id] = len(
                token.encode() if token in self._special_tokens else token
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Null texts produce empty lists."""
        if not self._by_chunks:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        chunks, chunk_offsets = split_into_chunks(texts, self._special_tokens)
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._memo.get, unique_chunks)), pa.large_binary()
        )
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        chunk_sizes = np.diff(arrays.unpack_bytes(chunks.dictionary)[1])
        new_ids = self._encode_new(unique_chunks[is_miss], chunk_sizes[is_miss])
        packed = arrays.scatter_parts(
            [
                (np.flatnonzero(~is_miss), cached_ids.drop_null()),
                (np.flatnonzero(is_miss), new_ids),
            ]
        )
        data, offsets = arrays.unpack_bytes(packed)
        return arrays.concat_selected_lists(
            arrays.pack_lists(data.view(np.int32), offsets // 4),
            chunks.indices,
            chunk_offsets,
        )

    def _encode_new(self, chunks: np.ndarray, chunk_sizes: np.ndarray) -> pa.Array:
        """Encode uncached chunks, update the cache and return each chunk's token ids as bytes.

        Tokens concatenate exactly to their chunk, so their byte lengths determine the chunk boundaries.
        """
        batches = [
            chunks[start : start + _CHUNKS_PER_CALL].tolist()
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], np.int32
        )
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_sizes[ids]),
            arrays.lengths_to_offsets(chunk_sizes),
        )
        packed = arrays.pack_bytes(ids.view(np.uint8), 4 * offsets, pa.large_binary())
        indices_to_cache = np.flatnonzero(chunk_sizes <= SHORT_WORD_BYTES)[
            : _MAX_CACHED_CHUNKS - len(self._memo)
        ]
        self._memo.update(
            zip(
                chunks[indices_to_cache],
                packed.take(indices_to_cache).to_numpy(zero_copy_only=False),
            )
        )
        return packed

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
