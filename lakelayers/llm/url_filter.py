"""Allow or block URLs using explicit rules, falling back to a weighted vocabulary when no rule matches."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.tasks import Columns, valid_utf8_column, with_arrow_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICT_SCHEMA = (
    "host string, path string, rule string, verdict string, "
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a lowercase ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms for URL filtering.

    Attributes:
        strict: Terms that block a URL on a single match.
        soft: Terms that also have legitimate uses, mapped to weights. Blocking requires at least
            ``min_soft_terms`` distinct matches with a total weight of at least ``min_soft_weight``.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def terms_in(self, url: str) -> list[str]:
        """Find distinct terms in the percent-decoded URL with no adjacent letter, so "essex" does not match "sex"."""
        if not self.strict and not self.soft:
            return []
        text = f" {unquote(url).lower()} "
        hits = self._automaton.iter(text)
        return sorted(
            {
                term
                for end, term in hits
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            }
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton


# Terms typical of adult, gambling, pharmacy spam, piracy and advertising sites.
SPAM_VOCABULARY = Vocabulary(
    strict=frozenset(
        "camgirl camgirls cialis hentai keygen levitra porn porno pornography viagra warez xxx".split()
    ),
    soft={
        **dict.fromkeys(
            "adult betting bets casino casinos escort escorts jackpot nsfw payday pills spam".split(),
            1.5,
        ),
        **dict.fromkeys(
            "ads adserver bet crack erotic nude poker popup replica roulette sex slots track".split(),
            1.0,
        ),
        **dict.fromkeys(
            "bonus buy cams cash cheap click dating free girls hot loans pharmacy prize win".split(),
            0.5,
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary = SPAM_VOCABULARY,
    url: str = "url",
) -> DataFrame:
    """Add a ``verdict`` and its supporting evidence for each row's URL, in one pass without a shuffle.

    ``host`` follows the first ``://`` and has ASCII letters lowercased; ``path`` runs from there to ``?``
    or ``#``. ``rule`` is the longest matching rule and determines the verdict, with block rules winning ties.
    If no rule matches, it is null and a single Aho-Corasick scan of the full URL determines the verdict.
    The scan's ``strict_terms``, ``soft_terms`` and ``soft_weight`` are always included.

    A URL that is null or has no ``://`` gets an empty host and path; null URLs are allowed. Rows are
    classified independently, so duplicates are preserved and empty input gives empty output. Existing
    columns are kept unless an added one replaces them.
    """
    by_host: dict[str, list[UrlRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in by_host), default=0)

    def find_best_rule(host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", max_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(str(rule)), rule.verdict == BLOCK),
            default=None,
        )

    def classify_url(raw_url: str, host: str, path: str) -> tuple:
        terms = vocabulary.terms_in(raw_url)
        rule = find_best_rule(host, path)
        strict = [term for term in terms if term in vocabulary.strict]
        soft = [term for term in terms if term not in vocabulary.strict]
        weight = float(sum(vocabulary.soft[term] for term in soft))
        blocked_by_terms = strict or (
            len(soft) >= vocabulary.min_soft_terms
            and weight >= vocabulary.min_soft_weight
        )
        decision = (
            (str(rule), rule.verdict)
            if rule
            else (None, BLOCK if blocked_by_terms else ALLOW)
        )
        return *decision, strict, soft, weight

    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> Columns:
        results = map(
            classify_url, urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()
        )
        column_names = ("rule", "verdict", "strict_terms", "soft_terms", "soft_weight")
        return {"host": hosts, "path": paths, **dict(zip(column_names, zip(*results)))}

    return with_arrow_columns(
        pages,
        classify_batch,
        _VERDICT_SCHEMA,
        _url_or_empty(url),
        url_host(url),
        url_path(url),
    )


def url_host(url: str) -> Column:
    """Extract the host from the ``url`` column with ASCII letters lowercased, or an empty string if absent."""
    host = F.regexp_extract(_url_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """Extract the path from the ``url`` column, or an empty string if absent."""
    return F.regexp_extract(_url_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _url_or_empty(url: str) -> Column:
    return F.coalesce(valid_utf8_column(url), F.lit(""))
