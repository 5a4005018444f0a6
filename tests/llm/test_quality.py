from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelayers.llm.line_crf import PRIOR_CRF, LineCrf, likelihood_gradient
from lakelayers.llm.line_features import LineFeatures
from lakelayers.llm.quality import assess_quality, drop_low_quality, train_line_model
from lakelayers.llm.queries import quality_verdicts
from tests.helpers import to_multiset, get_physical_plan, table
from tests.llm.texts import (
    ODD_TEXTS,
    index_by_id,
    documents,
    paragraphs,
    random_words,
    sample_rows,
    to_string_array,
    words_of,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_hand(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def path_score(emission_scores, labels, transition_cost) -> float:
    return np.dot(emission_scores, labels) - transition_cost * sum(
        a != b for a, b in pairwise(labels)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a ", "é| ", "\n", "a\n", "\r\n", " "])).map(
            "".join
        )
    )
)
def test_base_counts_match_reference(texts):
    line_features = LineFeatures(to_string_array(texts))
    counts = line_features.text_counts()
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(counts_by_hand, texts)
    )
    assert all(
        ((0 <= values) & (values <= 1)).all()
        for values in line_features.features().values()
    )


@given(st.lists(st.integers(-6, 6), max_size=8), st.integers(0, 5))
def test_viterbi_finds_best_path_and_prefers_content_on_ties(
    emission_scores, transition_cost
):
    best_path = max(
        product([False, True], repeat=len(emission_scores)),
        key=lambda path: (
            path_score(emission_scores, path, transition_cost),
            sum(path),
        ),
    )
    assert LineCrf({}, transition_cost).viterbi(emission_scores) == list(best_path)


def test_forward_backward_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((3, 5, 2))
    labels = rng.random((3, 5)) < 0.5
    weights = np.array([1.5, -2.0, 0.7])

    def log_likelihood(params: np.ndarray) -> float:
        paths = list(product([0, 1], repeat=5))
        total = 0.0
        for emission_scores, true_labels in zip(features @ params[:-1], labels):
            scores = [path_score(emission_scores, path, params[-1]) for path in paths]
            total += path_score(
                emission_scores, true_labels, params[-1]
            ) - np.logaddexp.reduce(scores)
        return total

    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(3)
    ]
    assert likelihood_gradient(weights, features, labels) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_short_lines_inherit_adjacent_labels_and_content_ratio_determines_verdict(
    spark,
):
    def make_menu(seed: int) -> str:
        return "\n".join(
            " | ".join(random_words((seed, line), 12)) for line in range(2)
        )

    mostly_prose = f"{make_menu(1)}\nMore\n{make_menu(2)}\n\n{paragraphs(1, 2)}\nLess\n{paragraphs(2, 2)}"
    texts = [mostly_prose, f"{make_menu(1)}\nFine text it is."]
    actual = index_by_id(
        assess_quality(documents(spark, texts)),
        "boilerplate_lines",
        "base_failed",
        "kept",
    )
    assert actual == {0: ([0, 1, 2, 3, 4], False, True), 1: ([0, 1], False, False)}


def test_trained_model_rejects_low_quality_text_accepted_by_prior(spark):
    def make_low_quality_text(seed: int) -> str:
        return "\n".join(" ".join(random_words((seed, line), 25)) for line in range(5))

    docs_df = documents(
        spark,
        [
            *(paragraphs(n) if n % 2 else make_low_quality_text(n) for n in range(200)),
            *ODD_TEXTS,
        ],
    )
    labels = [(n, n % 2) for n in (*range(150), *range(200, 210), 0)] + [
        (None, 1),
        (160, None),
    ]
    model = train_line_model(
        docs_df, table(spark, "doc_id bigint, quality int", *labels), max_per_class=70
    )
    holdout_df = docs_df.filter("doc_id BETWEEN 150 AND 199")
    assert drop_low_quality(holdout_df).count() == 50
    assert index_by_id(assess_quality(holdout_df, model), "kept") == {
        n: n % 2 == 1 for n in range(150, 200)
    }


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_training_falls_back_to_prior_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [paragraphs(0, 40)])
    assert (
        train_line_model(docs_df, table(spark, "doc_id bigint, quality int", *labels))
        == PRIOR_CRF
    )


def test_drops_edge_case_texts_and_preserves_valid_rows(spark):
    valid_rows = [
        (None, paragraphs(1), "mine", 1),
        *[(1, paragraphs(2, 5000), None, None)] * 2,
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string, kept string, doc int",
        *valid_rows,
        *((2, t, "", 0) for t in ODD_TEXTS),
    )
    filtered_df = drop_low_quality(docs_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert to_multiset(filtered_df) == to_multiset(valid_rows)
    assert assess_quality(docs_df.limit(0)).count() == 0


def test_sample_counts_match_reference_and_verdicts_match_labels(spark, sample_data):
    actual = {row.doc_id: row for row in quality_verdicts(spark, sample_data).collect()}
    for doc in sample_rows(sample_data, "documents"):
        row = actual[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts_by_hand(doc["text"])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_labels = [
        row
        for row in sample_rows(sample_data, "labels")
        if not actual[row["doc_id"]].base_failed
    ]
    assert (
        np.mean([actual[row["doc_id"]].kept == row["quality"] for row in eval_labels])
        > 0.99
    )
