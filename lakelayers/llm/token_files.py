"""Write a corpus as Arrow files of fixed-length token sequences, and read the documents back."""

import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.names import column
from lakelayers.llm import arrays
from lakelayers.llm.bpe_coding import ENCODING_SLICE_BYTES
from lakelayers.llm.library_encoder import LibraryEncoder
from lakelayers.llm.tasks import (
    arrow_schema,
    split_batch,
    ship_library,
    valid_utf8_column,
    to_record_batch,
)
from lakelayers.llm.token_shard import ShardWriter, TokenShard
from lakelayers.operators.skew import get_shuffle_partitions
from lakelayers.tables.files import Location

_MANIFEST_SCHEMA = (
    "shard int, file string, n_docs bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SORTED_CHARS = 16


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and write them in document id order.

    Each task encodes one range of document ids and writes one shard in the ``token_shard`` format. Token ids
    use two bytes if the vocabulary fits, and four otherwise. Each task attempt writes its own file, which is
    only read if listed in the manifest that Spark commits last. Executor loss therefore leaves at most orphaned
    files. Fails if ``output_dir`` already contains a manifest. Returns the result of ``read_manifest``.

    Null or empty text is written as just ``end_id``, and long text spans as many sequences as needed. Rows with
    duplicate ids are all written, in an order determined only by their text, and rows with a null id come last.
    Both groups may span multiple files. Other columns are ignored. Empty input gives an empty manifest and no shards.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "sequence_length must be positive, and end_id an unsigned 31-bit number"
        )
    spark = docs.sparkSession
    ship_library(spark)
    output_dir, schema = Location(spark, output_dir).qualified(), arrow_schema(
        _MANIFEST_SCHEMA
    )
    encoder = spark.sparkContext.broadcast(
        LibraryEncoder(Location(spark, tokenizer_path).read_text())
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in split_batch(batch, ENCODING_SLICE_BYTES)
        )
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        token_dtype = np.dtype(
            "<u2" if max(encoder.value.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        )
        with closing(
            ShardWriter(
                f"{output_dir}/{file_name}", sequence_length, token_dtype, end_id
            )
        ) as writer:
            for batch_slice in chain([first_slice], slices):
                token_ids, offsets = arrays.unpack_lists(
                    encoder.value.encode(batch_slice["text"])
                )
                writer.add(
                    batch_slice["doc_id"],
                    np.insert(token_ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
        shard_stats = {
            "n_docs": [writer.n_docs],
            "n_tokens": [writer.n_tokens],
            "n_sequences": [writer.n_sequences],
        }
        yield to_record_batch(
            {"shard": [shard_id], "file": [file_name], **shard_stats}, schema
        )

    texts = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        valid_utf8_column(text).alias("text"),
    )
    # Range partitioning samples the keys, so use a prefix and a hash instead of the full text. Duplicate rows
    # use the input partition id as a tiebreaker, which is stable across retries.
    sort_keys = (
        F.asc_nulls_last("doc_id"),
        F.substring("text", 1, _SORTED_CHARS),
        F.xxhash64("text"),
    )
    partitioned_texts = texts.withColumn(
        "task", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "task")
    sorted_texts = partitioned_texts.drop("task").sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per ``shard`` with its ``file``, counts and ``start`` (the token count of all earlier shards)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    # This unpartitioned window processes only one row per write task.
    return manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all earlier documents, excluding padding. ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers, including the end-of-document token.
    """
    ship_library(spark)
    input_dir, schema = Location(spark, input_dir).qualified(), arrow_schema(
        _DOCUMENT_SCHEMA
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start = shard["start"]
            for doc_ids, token_ids, offsets in TokenShard(
                f"{input_dir}/{shard['file']}"
            ).documents():
                packed_ids = arrays.pack_bytes(
                    token_ids.astype("<u4", copy=False).view(np.uint8),
                    4 * offsets,
                    pa.large_binary(),
                )
                token_ranges = {
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield to_record_batch(
                    {"doc_id": doc_ids, "ids": packed_ids, **token_ranges}, schema
                )
                start += len(token_ids)

    shards = (
        read_manifest(spark, input_dir)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return shards.mapInArrow(read_shards, _DOCUMENT_SCHEMA)
