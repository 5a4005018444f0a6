"""Find all maximal scoring segments of a sequence and compute their statistical significance.

Uses the Ruzzo-Tompa algorithm (1999) and Karlin-Altschul statistics (1990).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range of positions ``[first, end)`` and its total score."""

    first: int
    end: int
    score: float


class _Candidate(NamedTuple):
    first: int
    end: int
    low: float
    high: float
    # Stack index of the nearest preceding candidate that starts at a lower cumulative score.
    # Following these back-pointers keeps the search linear.
    lower: int


def find_maximal_segments(
    peaks: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right.

    Runs in time linear in the number of peaks.

    Args:
        peaks: ``(position, score)`` pairs for the positive-scoring positions, in ascending position order.
        background_score: The negative score assigned to all remaining positions.
    """
    stack: list[_Candidate] = []
    cumulative_score, end = 0.0, 0
    for position, score in peaks:
        start = position
        start_score = cumulative_score + background_score * (position - end)
        cumulative_score = start_score + score
        end = position + 1
        index = len(stack) - 1
        while index >= 0:
            previous = stack[index]
            if previous.low < start_score:
                if previous.high >= cumulative_score:
                    break
                start, start_score = previous.first, previous.low
                del stack[index:]
            index = previous.lower
        stack.append(_Candidate(start, end, start_score, cumulative_score, index))
    return [
        Segment(candidate.first, candidate.end, candidate.high - candidate.low)
        for candidate in stack
    ]


@dataclass(frozen=True)
class Gumbel:
    """Null model in which random segments occur at ``rate`` per position, with exponential score decay ``decay``.

    The maximum segment score then follows a Gumbel distribution whose location increases with sequence length.
    """

    rate: float
    decay: float

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log E-value of ``score`` in a sequence of the given length."""
        return self.decay * score - math.log(self.rate * length)

    def p_value(self, score: float, length: int) -> float:
        """Return the probability that a random sequence of this length has a segment scoring at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, length)))
