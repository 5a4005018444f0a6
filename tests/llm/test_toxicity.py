import math
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakelayers.llm.queries import toxicity_scores
from lakelayers.llm.segments import Gumbel, find_maximal_segments
from lakelayers.llm.toxic_markers import DirichletPrior
from lakelayers.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import to_multiset, table
from tests.llm.texts import (
    ODD_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    random_words,
    sample_rows,
)

# Synthetic insults used only for testing.
INSULTS = ["zorkish", "zorkface", "zorkling", "zorked", "blarg"]
VOCABULARY = random_words("vocabulary", 300)


def ordinary(seed: int, length: int = 80) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=length)


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    candidates = (
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    )
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_segments(scores, start, a),
        (a, b, score),
        *reference_segments(scores, b, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=30))
def test_maximal_segments_match_brute_force_reference(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, -2) == reference_segments(
        scores, 0, len(scores)
    )


def test_segment_is_less_significant_in_longer_text():
    distribution = Gumbel(rate=0.001, decay=0.5)
    assert distribution.p_value(10, 1000) == pytest.approx(1 - math.exp(-math.exp(-5)))
    assert (
        distribution.p_value(10, 100)
        < distribution.p_value(10, 1000)
        < distribution.p_value(5, 1000)
    )


def test_unseen_token_backs_off_to_stem_but_frequent_token_does_not():
    prior = DirichletPrior(toxic_share=0.1, strength=3)
    assert prior.log_odds([]) == pytest.approx(0)
    assert prior.log_odds([(200, 30)]) > 3 > 1 > prior.log_odds([(200, 30), (3, 28)])


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        ordinary(n) + random.Random(n).sample(INSULTS, 2) + ordinary(-n)
        for n in range(40)
    ]
    near_duplicates = [
        apply_random_edits(random_words("rare words", 200), n, n % 2) + ["blarg"]
        for n in range(60)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *map(ordinary, range(100, 700)),
        *ODD_TEXTS,
    ]
    labels = [(n, int(n < 100)) for n in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 0),
    ]
    return train_toxicity_model(
        documents(spark, texts), table(spark, "doc_id bigint, toxic int", *labels)
    )


def test_detects_toxic_passages_at_start_and_end_of_long_text(spark, model):
    first = "Zorkish, blarg! You zorkbrain blarg blarg"
    second = "BLARG zorked é zorkling blarg zorkface"
    texts = [
        [first, *ordinary(1, 30_000), second],
        ordinary(2, 30_000),
        random_words("rare words", 200),
        *ODD_TEXTS,
    ]
    scored = index_by_id(
        score_toxicity(documents(spark, texts), model), "score", "predicted", "passages"
    )
    score, predicted, passages = scored.pop(0)
    assert score > 0.7 and predicted == 1
    assert [(passage.first_token, passage.text) for passage in passages] == [
        (0, first),
        (30_006, second),
    ]
    assert all(
        0 < score < 0.1 and not predicted and not passages
        for score, predicted, passages in scored.values()
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    row = (None, "blarg zorked blarg", "old", "mine")
    docs = table(
        spark, "doc_id bigint, text string, predicted string, label string", row, row
    )
    assert to_multiset(score_toxicity(docs, model), "predicted", "label") == {
        (1, "mine"): 2
    }
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["blarg", None])
    baseline_model = train_toxicity_model(
        docs, table(spark, "doc_id bigint, toxic int", *labels)
    )
    assert index_by_id(score_toxicity(docs, baseline_model), "score") == pytest.approx(
        {0: score, 1: score}
    )


def test_held_out_f1_score_exceeds_threshold(spark, sample_data):
    scored = index_by_id(toxicity_scores(spark, sample_data), "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _) in scored.items()
    )
    labels = [
        row for row in sample_rows(sample_data, "labels") if scored[row["doc_id"]][0]
    ]
    confusion = to_multiset((row["toxic"], scored[row["doc_id"]][1]) for row in labels)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )
