"""Detect toxic passages as maximal scoring segments and use them to score each document."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm import arrays
from lakelayers.llm.examples import clean_labels, sample_labelled_docs, sigmoid
from lakelayers.llm.segments import Gumbel
from lakelayers.llm.shingles import shingle_sets
from lakelayers.llm.tasks import (
    Columns,
    map_batch_slices,
    valid_utf8_column,
    with_arrow_columns,
)
from lakelayers.llm.toxic_markers import (
    STEM_LENGTHS,
    DirichletPrior,
    MarkerScorer,
    Tokens,
    count_stems,
)
from lakelayers.llm.words import Words
from lakelayers.operators.skew import get_shuffle_partitions, top_n_per_group
from lakelayers.tables.scratch import materialize, materialize_with_metrics

_SCORE_SCHEMA = (
    "score double, predicted int, "
    "passages array<struct<first_token bigint, n_tokens bigint, log_odds double, p_value double, text string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A token scorer, the null distribution of segment scores, and a logistic calibration curve."""

    markers: MarkerScorer
    chance: Gumbel
    intercept: float
    slope: float

    def probability(self, segment_scores: Sequence[float], n_tokens: int) -> float:
        """Return the probability that a text is toxic, given its maximal segment scores and token count."""
        return float(
            sigmoid(
                self.intercept
                + self.slope * _compute_evidence(self.chance, segment_scores, n_tokens)
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 20_000,
    max_stems: int = 50_000,
    prior_strength: float = 3.0,
    min_log_odds: float = 2.5,
    background: float = -0.05,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on documents labelled 1 for toxic and 0 for clean, using only their text.

    Stems are counted in Spark. Each example is then scored with leave-one-out counts to simulate unseen text.
    The extreme-value distribution is fitted to the clean examples' segments, and the logistic curve to all
    examples. Exact and near duplicates are removed; otherwise, ordinary words in a heavily duplicated toxic text
    would appear toxic. If either class has no examples, every text gets the smoothed fraction of toxic labels.

    Args:
        max_per_class: Maximum number of training documents per label.
        max_stems: Maximum number of stems in the model. With ``max_per_class``, bounds what the driver collects.
        prior_strength: Pseudo-counts of each stem's Dirichlet prior.
        min_log_odds: Minimum log-odds for a token to count as a marker.
        background: Score of non-marker tokens, which controls how far apart markers in one passage can be.
    """
    valid_labels = clean_labels(labels, label, doc_id)
    examples, n_words = _deduplicate_examples(
        sample_labelled_docs(docs, valid_labels, max_per_class, doc_id, text)
    )
    prior = DirichletPrior(
        (n_words["toxic"] + 1) / (n_words["toxic"] + n_words["clean"] + 2),
        prior_strength,
    )
    stem_counts = _select_discriminative_stems(examples, prior, min_log_odds, max_stems)
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    return _calibrate_model(
        MarkerScorer(stem_counts, prior, min_log_odds, background),
        examples,
        class_sizes,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.7,
    significance: float = 0.05,
    text: str = "text",
) -> DataFrame:
    """Add each text's toxicity ``score`` from 0 to 1, its ``predicted`` label, and its toxic ``passages``.

    A text is predicted toxic (1) if its score is at least ``threshold``. Passages are the maximal segments with
    a p-value of at most ``significance``. P-values account for text length, so a chance match does not flag a
    long clean text, while a toxic passage is detected regardless of how much clean text surrounds it.

    Runs in one pass without a shuffle. Null and empty texts score the same as any text without markers. Duplicate
    rows are preserved, and empty input gives empty output. Existing columns are kept unless an added one replaces them.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        tokens, scores, passages = Tokens(texts), [], []
        for text_index, segments in enumerate(model_bc.value.markers.segments(tokens)):
            n_tokens = int(
                tokens.words.offsets[text_index + 1] - tokens.words.offsets[text_index]
            )
            scores.append(
                model_bc.value.probability([seg.score for seg in segments], n_tokens)
            )
            passages.append(
                [
                    (
                        seg.first,
                        seg.end - seg.first,
                        seg.score,
                        p_value,
                        tokens.passage(text_index, seg),
                    )
                    for seg in segments
                    if (p_value := model_bc.value.chance.p_value(seg.score, n_tokens))
                    <= significance
                ]
            )
        return {
            "score": scores,
            "predicted": [int(score >= threshold) for score in scores],
            "passages": passages,
        }

    return with_arrow_columns(docs, score_batch, _SCORE_SCHEMA, valid_utf8_column(text))


def _deduplicate_examples(sample: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Remove near duplicates and return the remaining examples with the word count of each class.

    Near duplicates are likely to share their minimum shingle hash, and equally likely to share their maximum.
    """

    def compute_signatures(texts: pa.Array) -> Columns:
        words = Words(texts)
        hashes, offsets = shingle_sets(words, 5)
        padded = np.append(hashes.view(np.int64), 0)
        min_hash, max_hash = (
            np.where(words.counts > 0, padded[idx], 0)
            for idx in (offsets[:-1], offsets[1:] - 1)
        )
        return {"least": min_hash, "most": max_hash, "n_words": words.counts}

    df = with_arrow_columns(
        sample,
        compute_signatures,
        "least bigint, most bigint, n_words bigint",
        F.col("text"),
    )
    for hash_col in ("least", "most"):
        df = top_n_per_group(
            df, [hash_col, "label"], [F.asc("doc_id"), F.asc("text")], 1
        ).drop("place")
    totals = {
        name: F.sum(F.when(F.col("label") == (name == "toxic"), F.col("n_words")))
        for name in ("toxic", "clean")
    }
    examples = df.select("text", "label", "n_words").repartition(
        get_shuffle_partitions(sample.sparkSession)
    )
    return materialize_with_metrics(
        examples,
        **{name: F.coalesce(total, F.lit(0)) for name, total in totals.items()},
    )


def _select_discriminative_stems(
    examples: DataFrame, prior: DirichletPrior, min_log_odds: float, max_stems: int
) -> dict[str, tuple[int, int]]:
    """Return counts for stems that reach the threshold with up to one clean text left out, and their extensions."""
    counts = map_batch_slices(
        examples,
        count_stems,
        "stem string, toxic bigint, clean bigint, most_clean bigint",
    )
    best_case = F.log(
        prior.odds_ratio(F.sum("toxic"), F.sum("clean") - F.max("most_clean"))
    ).alias("best_case")
    totals = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    stems = materialize(counts.groupBy("stem").agg(*totals, best_case))
    top_stems = (
        stems.filter(F.col("best_case") >= min_log_odds)
        .orderBy(F.desc("best_case"), "stem")
        .limit(max_stems)
    )
    prefixes = F.explode(
        F.array("stem", *(F.substring("stem", 1, length) for length in STEM_LENGTHS))
    )
    matched = stems.withColumn("start", prefixes).join(
        F.broadcast(top_stems.select("stem").toDF("start")), "start"
    )
    by_frequency = (
        matched.select("stem", "toxic", "clean")
        .distinct()
        .orderBy(-F.expr("toxic + clean"), "stem")
    )
    return {
        stem: (toxic, clean)
        for stem, toxic, clean in by_frequency.limit(max_stems).collect()
    }


def _calibrate_model(
    scorer: MarkerScorer, examples: DataFrame, class_sizes: dict[bool, int]
) -> ToxicityModel:
    scorer_bc = examples.sparkSession.sparkContext.broadcast(scorer)

    def score_held_out(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["text"])
        segments_per_text = scorer_bc.value.segments(tokens, batch["label"].to_pylist())
        scores = [[seg.score for seg in segments] for segments in segments_per_text]
        return {
            "label": batch["label"],
            "length": tokens.words.counts,
            "scores": scores,
        }

    scored = map_batch_slices(
        examples, score_held_out, "label boolean, length bigint, scores array<double>"
    ).toArrow()
    is_toxic = scored["label"].to_numpy().astype(bool)
    lengths = scored["length"].to_numpy()
    clean_scores, _ = arrays.unpack_lists(
        scored["scores"].filter(~is_toxic).combine_chunks()
    )
    # Add one pseudo-observation to keep both estimates finite when clean texts have no segments.
    n = len(clean_scores) + 1
    null_dist = Gumbel(
        n / (int(lengths[~is_toxic].sum()) + 1),
        n / (math.fsum(clean_scores) + scorer.min_log_odds),
    )

    n_positive = class_sizes.get(True, 0)
    n_negative = class_sizes.get(False, 0)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            scorer, null_dist, math.log((n_positive + 1) / (n_negative + 1)), 0.0
        )
    evidence = np.array(
        [
            _compute_evidence(null_dist, *row)
            for row in zip(scored["scores"].to_pylist(), lengths)
        ]
    )
    intercept, slope = _fit_logistic(evidence, is_toxic)
    # Correct the intercept because the sample's class balance may differ from that of the full label set.
    prior_correction = math.log(n_positive / n_negative) - math.log(
        is_toxic.sum() / (~is_toxic).sum()
    )
    return ToxicityModel(scorer, null_dist, intercept + prior_correction, slope)


def _compute_evidence(
    null_dist: Gumbel, segment_scores: Sequence[float], n_tokens: int
) -> float:
    """Return the log-scaled total surprise of a text's segments. Segments expected by chance add almost nothing."""
    return math.log1p(
        sum(
            np.logaddexp(0, null_dist.surprise(score, n_tokens))
            for score in segment_scores
        )
    )


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A small L2 penalty keeps them finite for separable classes."""
    features = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    penalty = 0.05
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (predicted * (1 - predicted))[:, None]
        ) + penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max() / 2)
    return float(weights[0]), float(weights[1])
