"""Filter documents using count-based heuristics and the fraction of text that a line model classifies as content."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm import arrays
from lakelayers.llm.examples import clean_labels, sample_labelled_docs
from lakelayers.llm.line_crf import PRIOR_CRF, LineCrf
from lakelayers.llm.line_features import LineFeatures
from lakelayers.llm.tasks import (
    Columns,
    map_batch_slices,
    valid_utf8_column,
    with_arrow_columns,
)

_RUN_LINES, _CHAIN_LINES = 6, 16
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 2000,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> LineCrf:
    """Train the line model on document-level labels: 1 for high quality and 0 for low quality.

    Each example contributes a short run of consecutive lines, which inherit its label. Runs from both classes
    are concatenated into training sequences to mimic how content and boilerplate alternate on a page. Returns
    the prior model unless the sequences contain lines from both classes.

    Args:
        max_per_class: The maximum number of training documents per label. Limits the data collected to the driver.
    """

    def sample_line_runs(batch: pa.RecordBatch) -> Columns:
        lines = LineFeatures(batch["text"])
        line_counts = np.diff(lines.offsets)
        run_lengths = np.minimum(line_counts, _RUN_LINES)
        run_starts = lines.offsets[:-1] + batch["draw"].to_numpy() % (
            line_counts - run_lengths + 1
        )
        features = PRIOR_CRF.matrix(lines.features())[
            arrays.expand_ranges(run_starts, run_lengths)
        ]
        runs = arrays.pack_lists(
            features.ravel(), arrays.lengths_to_offsets(run_lengths * features.shape[1])
        )
        return {"draw": batch["draw"], "label": batch["label"], "run": runs}

    sample = sample_labelled_docs(
        docs, clean_labels(labels, label, doc_id), max_per_class, doc_id, text
    )
    hashed_sample = sample.select(
        F.xxhash64("doc_id", "label").alias("draw"), "label", "text"
    )
    runs = map_batch_slices(
        hashed_sample, sample_line_runs, "draw bigint, label boolean, run array<double>"
    )
    runs = (
        runs.groupBy("draw", "label")
        .agg(F.max("run").alias("run"))
        .toArrow()
        .sort_by("draw")
    )

    n_features = len(PRIOR_CRF.weights)
    values, offsets = arrays.unpack_lists(runs["run"].combine_chunks())
    is_content = np.repeat(runs["label"].to_numpy(), np.diff(offsets) // n_features)
    is_content = is_content[: len(is_content) - len(is_content) % _CHAIN_LINES].reshape(
        -1, _CHAIN_LINES
    )
    if is_content.all() or not is_content.any():
        return PRIOR_CRF
    return PRIOR_CRF.fitted(
        values[: is_content.size * n_features].reshape(*is_content.shape, n_features),
        is_content,
    )


def assess_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR_CRF,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, in one pass without a shuffle.

    The base counts are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in
    repeated 5-grams). ``base_failed`` flags documents with too few words or too many repeated words. Viterbi
    decoding then labels every line. ``boilerplate_lines`` holds the zero-based indices of non-content lines, and
    ``content_share`` is the fraction of word characters in content lines. A document is kept if it passes the
    base rules and meets ``min_content_share``.

    Null or empty text has no words and a content share of 0, and is rejected. Text is never truncated.
    Rows are evaluated independently, so duplicates are preserved and empty input gives empty output. Other
    columns are preserved unless an added column has the same name.
    """

    def assess_batch(texts: pa.Array) -> Columns:
        lines = LineFeatures(texts)
        counts = lines.text_counts()
        is_content = model.decode(lines.features(), lines.offsets)
        n_words = counts["n_words"]
        base_failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        content_share = arrays.list_sums(
            lines.chars * is_content, lines.offsets
        ) / np.maximum(counts["word_chars"], 1)
        boilerplate_lines = arrays.pack_lists(
            lines.numbers[~is_content],
            arrays.lengths_to_offsets(arrays.list_sums(~is_content, lines.offsets)),
        )
        flags = {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
        }
        return {
            **counts,
            **flags,
            "content_share": content_share,
            "boilerplate_lines": boilerplate_lines,
        }

    return with_arrow_columns(
        docs, assess_batch, _ASSESSMENT_SCHEMA, valid_utf8_column(text)
    )


def drop_low_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR_CRF,
    *,
    text: str = "text",
    **thresholds: float,
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, unchanged."""
    wrapped_docs = docs.select(
        F.struct("*").alias("doc"), valid_utf8_column(text).alias("text")
    )
    return (
        assess_quality(wrapped_docs, model, **thresholds).filter("kept").select("doc.*")
    )
