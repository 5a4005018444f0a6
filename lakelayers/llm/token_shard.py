"""Read and write token shards: Arrow IPC files of fixed-length sequences with zero-copy random access for training.

Each row is a sequence:

- ``input_ids``: a fixed-size list of unsigned token ids. Documents are packed contiguously across rows.
- ``attention_mask``: a fixed-size list of booleans, false for the padding in the file's last row.
- ``doc_ids`` and ``doc_offsets``: the documents that start in the row, and their offsets within it.

All record batches except the last have the same row count, so any row can be located from the file footer.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from lakelayers.llm import arrays

_BATCH_TOKENS = 1 << 20


class ShardWriter:
    """Packs documents into sequences and streams them to a new file, buffering less than one batch."""

    def __init__(
        self, uri: str, sequence_length: int, id_type: np.dtype, padding_id: int
    ):
        self.n_docs = self.n_tokens = self.n_sequences = 0
        self._length = sequence_length
        self._padding_id = padding_id
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_starts = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._stream = filesystem.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._stream, self._schema)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as a flat array of token ids and per-document offsets."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.concatenate(
            [self._doc_starts, len(self._ids) + offsets[:-1]]
        )
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)
        batch_rows = max(_BATCH_TOKENS // self._length, 1)
        while len(self._ids) >= batch_rows * self._length:
            self._write(batch_rows)

    def close(self) -> None:
        """Pad and flush any buffered tokens, then close the file."""
        if len(self._ids):
            self._write(-(-len(self._ids) // self._length))
        self._writer.close()
        self._stream.close()

    def _write(self, n_rows: int) -> None:
        size = n_rows * self._length
        padding = (0, max(size - len(self._ids), 0))
        token_ids = np.pad(self._ids[:size], padding, constant_values=self._padding_id)
        mask = np.pad(np.ones(size - padding[1], bool), padding)
        list_offsets = np.searchsorted(
            self._doc_starts, self._length * np.arange(n_rows + 1)
        )
        n_started = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(token_ids, self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            arrays.pack_lists(self._doc_ids[:n_started], list_offsets),
            arrays.pack_lists(
                (self._doc_starts[:n_started] % self._length).astype(np.int32),
                list_offsets,
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += n_rows
        self._ids = self._ids[size:]
        self._doc_ids, self._doc_starts = (
            self._doc_ids[n_started:],
            self._doc_starts[n_started:] - size,
        )


class TokenShard:
    """Reads a shard. Local files are memory-mapped; from other stores, only the required batch is fetched."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._file = pa.ipc.open_file(source)
        last_index = self._file.num_record_batches - 1
        self._batch_rows = len(self._file.get_batch(0))
        self._rows = last_index * self._batch_rows + len(
            self._file.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        batch_index, row_index = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in order, as batches in the format that ``ShardWriter.add`` accepts."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, np.int64)
        buffer = np.empty(0, np.uint32)
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            doc_offsets, list_offsets = arrays.unpack_lists(batch["doc_offsets"])
            row_starts = (
                arrays.list_parent_indices(list_offsets)
                * batch["input_ids"].type.list_size
            )
            starts = np.concatenate([starts, len(buffer) + row_starts + doc_offsets])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            token_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            buffer = np.concatenate([buffer, token_ids.to_numpy()])
            # Keep the last document buffered because it may continue in the next batch.
            yield doc_ids[:-1], buffer[: starts[-1]], starts
            doc_ids, starts, buffer = (
                doc_ids[-1:],
                np.zeros(1, np.int64),
                buffer[starts[-1] :],
            )
        yield doc_ids, buffer, np.array([0, len(buffer)])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, with s3a or s3n for S3) to an Arrow filesystem and path."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
