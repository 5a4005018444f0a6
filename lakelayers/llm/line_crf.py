"""A linear-chain conditional random field that labels the lines of a text as content or boilerplate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from lakelayers.llm.examples import sigmoid

_STEPS = 300
_STEP_SIZE = 0.1
_PRIOR_VARIANCE = 4.0


@dataclass(frozen=True)
class LineCrf:
    """Scores a label sequence as the weighted feature sum of its content lines, minus a cost per label change."""

    weights: Mapping[str, float]
    switch_cost: float

    def matrix(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in the order of ``weights``."""
        return np.column_stack([features[name] for name in self.weights]).astype(float)

    def decode(
        self, features: Mapping[str, np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the content lines in each text's highest-scoring label sequence."""
        scores = sum(
            weight * features[name] for name, weight in self.weights.items()
        ).tolist()
        bounds = offsets.tolist()
        return np.array(
            [
                label
                for start, end in zip(bounds, bounds[1:])
                for label in self.viterbi(scores[start:end])
            ],
            bool,
        )

    def viterbi(self, scores: Sequence[float]) -> list[bool]:
        """Return the best label sequence given each line's content score. Ties resolve to content.

        With two labels, only the margin between the best paths ending in content and in boilerplate is needed.
        """
        cost = self.switch_cost
        margins = list(
            accumulate(
                scores, lambda margin, score: score + max(-cost, min(cost, margin))
            )
        )
        labels, transition_bias = [], 0.0
        for margin in reversed(margins):
            labels.append(margin + transition_bias >= 0)
            transition_bias = cost if labels[-1] else -cost
        return labels[::-1]

    def fitted(self, features: np.ndarray, labels: np.ndarray) -> "LineCrf":
        """Return the MAP estimate for labelled line sequences, using this model as the mean of a Gaussian prior.

        ``features`` has shape (sequences, lines per sequence, features), and ``labels`` matches its first two axes.
        """
        prior = np.array([*self.weights.values(), self.switch_cost])
        params = prior.copy()
        first_moment = 0.0
        second_moment = 0.0
        for step in range(1, _STEPS + 1):
            grad = (
                likelihood_gradient(params, features, labels)
                - (params - prior) / _PRIOR_VARIANCE
            )
            # Adam update with the standard decay rates.
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.999 * second_moment + 0.001 * grad**2
            params += (
                _STEP_SIZE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            params[-1] = max(params[-1], 0.0)
        return LineCrf(dict(zip(self.weights, params[:-1].tolist())), float(params[-1]))


def likelihood_gradient(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient (feature weights, then switch cost) using forward-backward."""
    scores, cost = features @ params[:-1], params[-1]

    def propagate_log_odds(scores_by_position: np.ndarray) -> np.ndarray:
        def step(log_odds: np.ndarray, score: np.ndarray) -> np.ndarray:
            return (
                score + np.logaddexp(log_odds, -cost) - np.logaddexp(log_odds - cost, 0)
            )

        return np.column_stack(list(accumulate(scores_by_position, step)))

    forward = propagate_log_odds(scores.T)
    backward = propagate_log_odds(scores.T[::-1])[:, ::-1]
    p_content = sigmoid(forward + backward - scores)
    before, after = forward[:, :-1], backward[:, 1:]
    p_switch = sigmoid(
        np.logaddexp(before, after) - cost - np.logaddexp(before + after, 0)
    )
    return np.append(
        np.tensordot(labels - p_content, features, 2),
        p_switch.sum() - (labels[:, 1:] != labels[:, :-1]).sum(),
    )


# Prior before training: long lines that end a sentence favor content, and each boilerplate signal is penalized.
PRIOR_CRF = LineCrf(
    weights={
        "bias": -1.0,
        "length": 4.0,
        "ends_sentence": 1.5,
        "symbols": -20.0,
        "digits": -6.0,
        "shouted_words": -5.0,
        "exclaimed_words": -4.0,
        "separators": -10.0,
        "cue_words": -8.0,
        "stutters": -6.0,
        "repeat_words": -3.0,
        "duplicate": -2.0,
    },
    switch_cost=1.0,
)
