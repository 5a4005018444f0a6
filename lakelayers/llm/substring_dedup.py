"""Substring deduplication: use shared recompression symbols to remove long passages found in earlier documents.

Consecutive windows with the same anchor symbol form a span, giving roughly one row per twenty words.

1. A span with a unique symbol contains no duplicates and is skipped.
2. A span that occurs in full in an earlier document is removed entirely.
3. Only the first occurrences of distinct spans that share a symbol are compared window by window. These
   occur at the boundaries of duplicated passages.

The result is equivalent to comparing all windows. Each step aggregates before joining, so even a passage shared
by a third of the corpus causes neither a pairwise join explosion nor skew onto a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.names import column, quoted
from lakelayers.llm import arrays
from lakelayers.llm.recompression import window_anchors
from lakelayers.llm.tasks import (
    Columns,
    freeing_shuffles,
    map_batch_slices,
    valid_utf8_column,
    with_arrow_columns,
)
from lakelayers.llm.words import Words
from lakelayers.tables.scratch import materialize

_SPAN_SCHEMA = (
    "doc_id bigint, version int, symbol bigint, content bigint, first int, windows int"
)
_SPAN_KEY_COLUMNS = ["symbol", "content"]
# "version" is a hash of the text that distinguishes rows with the same id.
_TEXT_KEY_COLUMNS = ["doc_id", "version"]
_ADDED_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_ranges": "array<struct<first bigint, n_words bigint>>",
    "kept_text": "string",
}


def remove_repeats(
    docs: DataFrame, window: int = 50, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_ranges`` (ranges of word indices) and ``kept_text`` (the text without
    the removed words and their trailing whitespace). Words are split on ASCII whitespace and compared without
    normalization. Windows are matched against the original input, not the deduplicated text.

    Null text stays null and has no words, and text shorter than a window is unchanged. Duplicates within a
    document or between rows with the same id are preserved. Rows with a null id are excluded from matching.
    Other columns are preserved unless an added column has the same name. Empty input gives empty output.
    """
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMN_TYPES
    )
    return _remove_repeated_spans(docs, window, doc_id, text).select(
        *passthrough_cols, *_ADDED_COLUMN_TYPES
    )


def drop_repeats(
    docs: DataFrame, window: int = 50, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace the text with its ``remove_repeats`` result, dropping documents whose words were all removed."""
    remaining_docs = _remove_repeated_spans(docs, window, doc_id, text).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return remaining_docs.select(
        F.col("row").withField(quoted(text), F.col("kept_text")).alias("row")
    ).select("row.*")


def _remove_repeated_spans(
    docs: DataFrame, window: int, doc_id: str, text: str
) -> DataFrame:
    """Return each original document as a ``row`` struct, along with the deduplication result columns."""
    if window < 1:
        raise ValueError("window must be positive")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        column(doc_id).cast("bigint").alias("doc_id"),
        F.hash(valid_utf8_column(text)).alias("version"),
    )
    source_text = F.make_valid_utf8(F.col("row")[text].cast("string"))
    texts = keyed_docs.select(*_TEXT_KEY_COLUMNS, source_text.alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    with freeing_shuffles(docs.sparkSession):
        repeated_spans = _collect_spans_per_text(
            _find_repeated_spans(texts, window), "first", "windows"
        )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        words = Words(texts)
        starts, window_counts = _locate_spans(words, spans)
        is_removed = arrays.range_coverage_mask(
            starts, starts + window_counts + window - 1, len(words)
        )
        bounds = arrays.run_offsets(is_removed, words.owners)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        text_indices = words.owners[starts]
        range_offsets = np.searchsorted(starts, words.offsets)
        ranges = pa.StructArray.from_arrays(
            [starts - words.offsets[text_indices], ends - starts], ["first", "n_words"]
        )

        next_word_starts = np.append(words.starts, len(words.data))[ends]
        removed_byte_counts = (
            np.minimum(next_word_starts, words.text_offsets[text_indices + 1])
            - words.starts[starts]
        )
        kept_text = np.delete(
            words.data, arrays.expand_ranges(words.starts[starts], removed_byte_counts)
        )
        kept_text = arrays.pack_bytes(
            kept_text,
            words.text_offsets
            - arrays.lengths_to_offsets(removed_byte_counts)[range_offsets],
        )
        return {
            "n_words": words.counts,
            "n_removed": arrays.list_sums(ends - starts, range_offsets),
            "removed_ranges": arrays.pack_lists(ranges, range_offsets),
            "kept_text": pc.if_else(texts.is_valid(), kept_text, None),
        }

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ADDED_COLUMN_TYPES.items()
    )
    return with_arrow_columns(
        keyed_docs.join(repeated_spans, _TEXT_KEY_COLUMNS, "left"),
        remove_spans,
        schema,
        source_text,
        F.col("spans"),
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans that cover exactly the windows that also occur in an earlier document."""
    spans = materialize(_build_anchored_spans(texts, window))
    shared_symbols = materialize(
        spans.groupBy("symbol").count().filter(F.col("count") > 1)
    )
    spans = materialize(spans.join(shared_symbols, "symbol", "left_semi"))

    variants = materialize(
        spans.groupBy(_SPAN_KEY_COLUMNS).agg(F.min("doc_id").alias("earliest"))
    )
    spans_with_earliest = spans.join(variants, _SPAN_KEY_COLUMNS)
    candidate_symbols = (
        variants.groupBy("symbol")
        .agg((F.min("earliest") < F.max("earliest")).alias("open"))
        .filter("open")
    )
    candidate_spans = spans_with_earliest.filter("doc_id = earliest").join(
        materialize(candidate_symbols), "symbol", "left_semi"
    )

    candidate_texts = texts.join(
        _collect_spans_per_text(candidate_spans, "first", "windows", "symbol"),
        _TEXT_KEY_COLUMNS,
    )
    windows = materialize(_split_spans_into_windows(candidate_texts, window))
    doc_id_ranges = windows.groupBy(_SPAN_KEY_COLUMNS).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    repeated_windows = materialize(
        doc_id_ranges.filter("earliest < latest").drop("latest")
    )
    return spans_with_earliest.unionByName(
        windows.join(repeated_windows, _SPAN_KEY_COLUMNS)
    ).filter("doc_id > earliest")


def _build_anchored_spans(texts: DataFrame, window: int) -> DataFrame:
    """Group consecutive windows with the same anchor into spans. ``content`` is the sum of a span's window hashes."""

    def find_spans(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        window_starts = words.window_starts(window)
        anchors = window_anchors(words.hashes, window)[window_starts]
        bounds = arrays.run_offsets(anchors, words.owners[window_starts])
        content_hashes = np.add.reduceat(
            arrays.window_hashes(words.hashes, window)[window_starts], bounds[:-1]
        )
        return _build_span_columns(
            batch, words, window_starts, bounds, anchors[bounds[:-1]], content_hashes
        )

    return map_batch_slices(texts, find_spans, _SPAN_SCHEMA)


def _split_spans_into_windows(texts: DataFrame, window: int) -> DataFrame:
    """Explode each text's ``spans`` into one row per window, collapsing runs of identical windows."""

    def explode_spans(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        span_starts, window_counts = _locate_spans(words, batch["spans"])
        window_starts = arrays.expand_ranges(span_starts, window_counts)
        span_indices = arrays.list_parent_indices(
            arrays.lengths_to_offsets(window_counts)
        )
        content_hashes = arrays.window_hashes(words.hashes, window)[window_starts]
        bounds = arrays.run_offsets(content_hashes, span_indices)
        symbols = (
            batch["spans"]
            .flatten()
            .field("symbol")
            .to_numpy()[span_indices[bounds[:-1]]]
        )
        return _build_span_columns(
            batch, words, window_starts, bounds, symbols, content_hashes[bounds[:-1]]
        )

    return map_batch_slices(texts, explode_spans, _SPAN_SCHEMA)


def _build_span_columns(
    batch: pa.RecordBatch,
    words: Words,
    window_starts: np.ndarray,
    bounds: np.ndarray,
    symbols: np.ndarray,
    content_hashes: np.ndarray,
) -> Columns:
    """Build the span columns, with one row for each slice of ``window_starts`` between consecutive ``bounds``."""
    span_starts = window_starts[bounds[:-1]]
    text_indices = words.owners[span_starts]
    return {
        **{name: batch[name].take(text_indices) for name in _TEXT_KEY_COLUMNS},
        "symbol": symbols.view(np.int64),
        "content": content_hashes.view(np.int64),
        "first": span_starts - words.offsets[text_indices],
        "windows": np.diff(bounds),
    }


def _collect_spans_per_text(spans: DataFrame, *fields: str) -> DataFrame:
    """Aggregate each text's distinct spans into a ``spans`` array, whose size is bounded by the text's word count."""
    return spans.groupBy(_TEXT_KEY_COLUMNS).agg(
        F.collect_set(F.struct(*fields)).alias("spans")
    )


def _locate_spans(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative starting word index and the window count of every span."""
    flat_spans = spans.flatten()
    text_indices = pc.list_parent_indices(spans).to_numpy()
    return (
        words.offsets[text_indices] + flat_spans.field("first").to_numpy(),
        flat_spans.field("windows").to_numpy(),
    )
