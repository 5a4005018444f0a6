"""Tokenization, prefix stemming and log-odds scoring for toxicity detection."""

import math
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakelayers.llm import arrays
from lakelayers.llm.segments import Segment, find_maximal_segments
from lakelayers.llm.tasks import Columns
from lakelayers.llm.words import Words

# A token's stems are its proper prefixes of these lengths, followed by its full form with a trailing space.
# Shared stems let rare inflections and compounds of the same insult pool their counts.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Clip token probabilities away from 0 and 1 so that a single token cannot outweigh several others.
_MIN_UNCERTAINTY = 1e-3
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)
_MULTIBYTE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—"


class Tokens:
    """A batch of texts split on whitespace and ASCII punctuation. ``forms`` holds the lowercased vocabulary."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = arrays.unpack_bytes(texts)
        self.words = Words(
            arrays.pack_bytes(_PUNCTUATION_TO_SPACE[self._data], offsets)
        )
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.words.vocabulary.cast(pa.string())),
            _MULTIBYTE_PUNCTUATION,
        )
        self.forms = pc.binary_join_element_wise(normalized, " ", "")

    def stems(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield vocabulary indices and their stems for each prefix length, then for the full forms."""
        form_lengths = pc.utf8_length(self.forms).to_numpy() - 1
        for length in STEM_LENGTHS:
            codes = np.flatnonzero(form_lengths > length)
            yield codes, pc.utf8_slice_codeunits(self.forms.take(codes), 0, length)
        yield np.arange(len(self.forms)), self.forms

    def passage(self, text_index: int, segment: Segment) -> str:
        """Return the original substring covered by a token segment of the given text."""
        words = self.words
        base = self.words.offsets[text_index]
        return (
            self._data[
                words.starts[base + segment.first] : words.ends[base + segment.end - 1]
            ]
            .tobytes()
            .decode()
        )


def count_stems(examples: pa.RecordBatch) -> Columns:
    """Count each ``stem`` in ``toxic`` and ``clean`` texts; ``most_clean`` is its maximum in one clean text.

    Forms are deduplicated within each text, so repeating a word does not increase its weight.
    """
    tokens = Tokens(examples["text"])
    _, first_codes, forms = np.unique(
        tokens.forms.dictionary_encode().indices, return_index=True, return_inverse=True
    )
    occurrences = pa.table(
        {"text": tokens.words.owners, "code": first_codes[forms][tokens.words.codes]}
    )
    occurrences = occurrences.group_by(["text", "code"], use_threads=False).aggregate(
        []
    )
    stems = pa.concat_tables(
        pa.table({"code": codes, "stem": stems}) for codes, stems in tokens.stems()
    )
    occurrences = occurrences.join(stems, "code", join_type="inner", use_threads=False)
    per_text = occurrences.group_by(["text", "stem"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    toxic = examples["label"].take(per_text["text"])
    counts = per_text["count_all"]
    by_class = {
        "stem": per_text["stem"],
        "toxic": pc.if_else(toxic, counts, 0),
        "clean": pc.if_else(toxic, 0, counts),
    }
    aggregations = {
        "toxic": ("toxic", "sum"),
        "clean": ("clean", "sum"),
        "most_clean": ("clean", "max"),
    }
    totals = (
        pa.table(by_class)
        .group_by("stem", use_threads=False)
        .aggregate(list(aggregations.values()))
    )
    source_columns = {"stem": "stem"} | {
        name: "_".join(agg) for name, agg in aggregations.items()
    }
    return {
        name: totals[source].combine_chunks() for name, source in source_columns.items()
    }


@dataclass(frozen=True)
class DirichletPrior:
    """A prior of ``strength`` pseudo-counts per stem, split between classes by their overall token shares."""

    toxic_share: float
    strength: float

    def odds_ratio(self, toxic_count, clean_count):
        """Return a stem's smoothed toxic-to-clean odds ratio. Counts may be numbers or Spark columns."""
        return (toxic_count / self.toxic_share + self.strength) / (
            clean_count / (1 - self.toxic_share) + self.strength
        )

    def log_odds(self, stem_counts: Sequence[tuple[int, int]]) -> float:
        """Compute a token's log-odds from the (toxic, clean) counts of its stems, shortest first.

        Smoothing is hierarchical: each stem's other extensions supply the prior for the next longer stem. Unseen
        tokens back off to those with a shared prefix, while frequent tokens are dominated by their own counts.
        """
        p_toxic = self.toxic_share
        for (toxic, clean), (next_toxic, next_clean) in pairwise(
            [*stem_counts, (0, 0)]
        ):
            other_toxic = toxic - next_toxic
            other_clean = clean - next_clean
            p_toxic = (other_toxic + self.strength * p_toxic) / (
                other_toxic + other_clean + self.strength
            )
        p_toxic = min(max(p_toxic, _MIN_UNCERTAINTY), 1 - _MIN_UNCERTAINTY)
        return math.log(
            p_toxic / (1 - p_toxic) * (1 - self.toxic_share) / self.toxic_share
        )


@dataclass(frozen=True)
class MarkerScorer:
    """Scores tokens. A token with log-odds of at least ``min_log_odds`` is a marker and is scored by its log-odds.

    Lower log-odds reflect topic, language and noise, so all other tokens are treated as one class
    with the slightly negative log-odds ``background``.

    Attributes:
        counts: The (toxic, clean) counts of the stems that can reach the threshold, and of their extensions.
    """

    counts: Mapping[str, tuple[int, int]]
    prior: DirichletPrior
    min_log_odds: float
    background: float

    def segments(
        self, tokens: Tokens, train_labels: list[bool] | None = None
    ) -> Iterator[list[Segment]]:
        """Yield the maximal scoring segments of each text.

        Args:
            train_labels: The labels, if these are training texts. Each is then scored with leave-one-out counts.
        """
        has_known_stem = np.zeros(len(tokens.forms), bool)
        for codes, stems in tokens.stems():
            has_known_stem[codes] |= pc.is_in(stems, self._stems).to_numpy(
                zero_copy_only=False
            )
        words = tokens.words
        matches = np.flatnonzero(has_known_stem[words.codes])
        forms = tokens.forms.take(words.codes[matches]).to_pylist()
        positions = (matches - words.offsets[words.owners[matches]]).tolist()
        bounds = np.searchsorted(matches, words.offsets).tolist()
        for text_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            scores = self._scores(
                set(forms[start:end]),
                train_labels[text_index] if train_labels else None,
            )
            candidates = zip(positions[start:end], map(scores.get, forms[start:end]))
            yield find_maximal_segments(
                (pair for pair in candidates if pair[1] >= self.min_log_odds),
                self.background,
            )

    def _scores(self, forms: set[str], label: bool | None) -> dict[str, float]:
        stems = {
            form: [
                *(form[:length] for length in STEM_LENGTHS if length < len(form) - 1),
                form,
            ]
            for form in forms
        }
        text_counts = Counter(stem for chain in stems.values() for stem in chain)

        def get_counts(stem: str) -> tuple[int, int]:
            toxic, clean = self.counts[stem]
            return toxic - text_counts[stem] * (label is True), clean - text_counts[
                stem
            ] * (label is False)

        by_form = {
            form: [get_counts(stem) for stem in chain if stem in self.counts]
            for form, chain in stems.items()
        }
        return {
            form: self.prior.log_odds(stem_counts)
            for form, stem_counts in by_form.items()
        }

    @cached_property
    def _stems(self) -> pa.Array:
        return pa.array(list(self.counts), pa.string())
