"""BPE encoding and decoding of documents, using a precomputed lexicon of the corpus's frequent words."""

import os
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.names import column
from lakelayers.llm import arrays
from lakelayers.llm.byte_bpe import SHORT_WORD_BYTES, ByteBpe, split_into_chunks
from lakelayers.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batch_slices,
    write_shared_file,
    valid_utf8_column,
    with_arrow_columns,
)
from lakelayers.llm.transducer import Transducer, compile_transducer
from lakelayers.tables.files import Location
from lakelayers.tables.scratch import materialize_with_metrics

# Most work is done once per distinct word in a batch slice, so larger slices are more efficient.
ENCODING_SLICE_BYTES = 4 * SLICE_BYTES

_CANDIDATES_PER_ENTRY = 50


@dataclass(frozen=True)
class Lexicon:
    """A broadcast tokenizer and the name of its compiled transducer file, distributed to every executor."""

    tokenizer: Broadcast[ByteBpe]
    file_name: str


def resolve_tokenizer_uri(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the URI of a tokenizer file in ``folder``, which defaults to the local path in ``TOKENIZER_DIR``."""
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast[ByteBpe]:
    """Load a byte-level BPE file in the ``tokenizers`` library format and broadcast it to the executors."""
    return spark.sparkContext.broadcast(ByteBpe(Location(spark, path).read_text()))


def count_words(
    docs: DataFrame, tokenizer: Broadcast[ByteBpe], text: str = "text"
) -> DataFrame:
    """Return the ``count`` of each pre-tokenized ``word`` across all documents."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        chunks, _ = split_into_chunks(batch["text"], tokenizer.value.special_ids)
        word_lists = tokenizer.value.split(chunks.dictionary)
        words = word_lists.flatten().dictionary_encode()
        weights = np.repeat(
            np.bincount(chunks.indices.to_numpy()),
            word_lists.value_lengths().to_numpy(),
        )
        return {
            "word": words.dictionary,
            "count": np.bincount(words.indices.to_numpy(), weights).astype(np.int64),
        }

    texts_df = docs.select(valid_utf8_column(text).alias("text"))
    partial_counts_df = map_batch_slices(
        texts_df, count_batch, "word string, count bigint", ENCODING_SLICE_BYTES
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame,
    tokenizer: Broadcast[ByteBpe],
    *,
    max_words: int = 50_000,
    min_count: int = 2,
    text: str = "text",
) -> Lexicon:
    """Compile the most frequent short words in the documents and their token ids into a transducer file.

    Frequency ties are broken alphabetically. The lexicon is only an optimization: a text encodes to the
    same ids with any lexicon, including the empty one built from an empty corpus.

    Args:
        max_words: Maximum lexicon size. Limits the data collected to the driver and sent to the executors.
    """
    spark = docs.sparkSession
    counts_df = count_words(docs, tokenizer, text)
    eligible_df = counts_df.filter(
        (F.col("count") >= min_count) & (F.octet_length("word") <= SHORT_WORD_BYTES)
    )
    eligible_df, metrics = materialize_with_metrics(eligible_df, uses=F.sum("count"))
    # This relative frequency threshold caps the candidate count, bounding the input to the final top-k merge task.
    frequent_df = eligible_df.filter(
        F.col("count")
        >= (metrics["uses"] or 0) / (_CANDIDATES_PER_ENTRY * max_words + 1)
    )
    words = (
        frequent_df.orderBy(F.desc("count"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    entries = zip(
        words.cast(pa.binary()).to_pylist(), tokenizer.value.merge(words).to_pylist()
    )
    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    spark.sparkContext.addFile(
        write_shared_file(spark, file_name, compile_transducer(dict(entries)))
    )
    return Lexicon(tokenizer, file_name)


def encode_texts(
    docs: DataFrame, lexicon: Lexicon, *, decode: bool = False, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, in one pass without a shuffle.

    The ids match the ``tokenizers`` library's output without added special tokens, truncation or padding.
    A special token that appears literally in a text is encoded as its id. Words in the lexicon are looked
    up in the transducer; all others fall back to exact BPE merging.

    A null or empty text yields an empty list, and texts and words of any length are fully encoded.
    Duplicate rows are preserved, and empty input gives empty output. Existing columns are kept
    unless an output column of the same name overwrites them.

    Args:
        decode: Also add the ``decoded`` column of ``decode_ids``, without a second Python worker per task.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        bpe = lexicon.tokenizer.value
        chunks, chunk_offsets = split_into_chunks(texts, bpe.special_ids)
        word_lists = bpe.split(chunks.dictionary)
        words = word_lists.flatten().dictionary_encode()
        is_hit, hit_ids = Transducer(SparkFiles.get(lexicon.file_name)).translate(
            words.dictionary
        )
        miss_ids = bpe.merge(words.dictionary.filter(~is_hit))
        word_ids = arrays.scatter_parts(
            [(np.flatnonzero(is_hit), hit_ids), (np.flatnonzero(~is_hit), miss_ids)]
        )
        chunk_ids = arrays.concat_selected_lists(
            word_ids, words.indices, word_lists.offsets.to_numpy()
        )
        ids = arrays.concat_selected_lists(chunk_ids, chunks.indices, chunk_offsets)
        return {"ids": ids, "decoded": bpe.decode(ids)} if decode else {"ids": ids}

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_arrow_columns(
        docs,
        encode_batch,
        schema,
        valid_utf8_column(text),
        piece_bytes=ENCODING_SLICE_BYTES,
    )


def decode_ids(
    df: DataFrame, tokenizer: Broadcast[ByteBpe], ids: str = "ids"
) -> DataFrame:
    """Decode each list of token ids, including special tokens, into a ``decoded`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. An existing ``decoded`` column is overwritten; all other columns are kept.
    """

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"decoded": tokenizer.value.decode(id_lists)}

    return with_arrow_columns(df, decode_batch, "decoded string", column(ids))
