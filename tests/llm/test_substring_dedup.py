import hashlib
import random

import numpy as np
import pytest

from lakelayers.llm.arrays import mix64, run_offsets
from lakelayers.llm.queries import repeated_passages
from lakelayers.llm.recompression import window_anchors
from lakelayers.llm.substring_dedup import drop_repeats, remove_repeats
from tests.helpers import to_multiset, settings, table
from tests.llm.texts import (
    ODD_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    reference_span_dedup,
    random_words,
    sample_rows,
    words_of,
)


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 10_000])
@pytest.mark.parametrize("window", [1, 2, 7, 50, 64])
def test_window_anchor_is_independent_of_context(alphabet, window):
    rng = np.random.default_rng(alphabet * window)
    word_hashes = mix64(
        np.repeat(
            rng.integers(1, alphabet + 1, 30_000, np.uint64),
            rng.choice([1, 1, 1, 1, 2, 9], 30_000),
        )
    )
    anchors = window_anchors(word_hashes, window)
    assert len(anchors) == len(word_hashes) - window + 1
    for start in rng.integers(0, len(anchors) - 20, 40):
        assert (
            window_anchors(word_hashes[start : start + window + 19], window)
            == anchors[start : start + 20]
        ).all()


def test_adjacent_windows_share_anchor():
    anchors = window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 50_000).astype(np.uint64)), 50
    )
    assert len(run_offsets(anchors)) < len(anchors) / 15


@pytest.mark.parametrize("window", [8, 50])
def test_removed_spans_match_brute_force(spark, window):
    passage = random_words("passage", 120)
    long_text = random_words("long", 60_000)
    rng = random.Random(window)
    texts = [
        *(
            random_words(("head", n), n % 7)
            + passage[n % 11 : n % 11 + 45 + n]
            + random_words(("tail", n), n % 5)
            for n in range(40)
        ),
        *(apply_random_edits(random_words("copied", 400), i, i % 5) for i in range(12)),
        *(
            ["la"] * length + random_words(length, 3)
            for length in (49, 50, 300, 49, 51)
        ),
        *(
            random_words("period", period) * 30 + random_words("own", 60)[period:]
            for period in (2, 3, 17, 3, 2)
        ),
        *(rng.choices("ab", [9, 1], k=150) for _ in range(20)),
        random_words("twice", 60) * 2,
        long_text,
        long_text[40_000:40_049] + ["gap"] + long_text[-50:],
        *ODD_TEXTS * 2,
    ]
    docs_df = documents(spark, texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = remove_repeats(docs_df, window).collect()
    expected = reference_span_dedup({row.doc_id: row.text for row in rows}, window)
    assert len(rows) == len(texts)
    for row in rows:
        assert words_of(row.kept_text) == expected[row.doc_id]
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert row.n_removed == sum(span.n_words for span in row.removed_ranges)
        assert row.n_removed or row.kept_text == row.text


def test_sample_digests_match_brute_force(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in sample_rows(sample_data, "documents")
    }
    expected = {
        doc_id: (
            len(words_of(texts[doc_id])) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words in reference_span_dedup(texts, 50).items()
    }
    assert (
        index_by_id(repeated_passages(spark, sample_data), "n_removed", "kept_sha256")
        == expected
    )


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_documents(spark):
    unchanged_rows = [
        *[(1, "a b c", "x", 1)] * 2,
        (None, "a b c", None, None),
        (2, "A b c", "", 2),
        (5, None, "", 3),
    ]
    rows = [*unchanged_rows, (2, "é\n\na  b\tc d\ne", "y", 4), (3, " a b c ", "z", 5)]
    docs_df = table(spark, "doc_id bigint, text string, n_words string, row int", *rows)
    assert to_multiset(drop_repeats(docs_df, 3)) == to_multiset(
        [*unchanged_rows, (2, "é\n\nd\ne", "y", 4)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
