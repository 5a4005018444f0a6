import pytest

from lakelayers.llm.queries import URL_RULES, url_verdicts
from lakelayers.llm.url_filter import (
    SPAM_VOCABULARY,
    UrlRule,
    Vocabulary,
    classify_urls,
)
from tests.helpers import to_multiset, count_shuffles, table
from tests.llm.texts import index_by_id

# All URLs are synthetic test data.
URL_CASES = {
    "https://WWW.Example.COM/en/a?x=/es/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/#top": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.net?/es/": ("example.net", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
    "http://É.org/": ("É.org", "/", None, "allow"),
    "http://xxx.example.com/de/": ("xxx.example.com", "/de/", "com/", "allow"),
    "http://example.org/%58xX": ("example.org", "/%58xX", None, "block"),
    "http://casino-win.example.org/": ("casino-win.example.org", "/", None, "block"),
    "http://casino.example.org/casino": (
        "casino.example.org",
        "/casino",
        None,
        "allow",
    ),
    "http://free-prize.example.org/": ("free-prize.example.org", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_applies_with_vocabulary_fallback(spark):
    classified_df = classify_urls(
        table(spark, "url string", *zip(URL_CASES)), URL_RULES
    )
    assert index_by_id(classified_df, "host", "path", "rule", "verdict") == URL_CASES


@pytest.mark.parametrize(
    "url, terms",
    [
        ("essex.org/alphabet/uploads", []),
        ("sex", ["sex"]),
        ("bet365_Poker-bets", ["bet", "bets", "poker"]),
        ("ébet", []),
    ],
)
def test_terms_match_only_at_word_boundaries(url, terms):
    assert SPAM_VOCABULARY.terms_in(url) == terms


def test_tied_rules_block_and_empty_vocabulary_allows(spark):
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "org", "/xx")]
    urls = table(spark, "url string", ["http://a.org/xxx"], ["http://b.org/porn"])
    assert [
        row.verdict
        for row in classify_urls(urls, rules, Vocabulary(frozenset(), {})).collect()
    ] == ["block", "allow"]


def test_handles_long_urls_duplicate_rows_column_collisions_and_empty_input(spark):
    row = ("http://" + "a." * 200_000 + "org/warez", 7, "mine")
    pages = table(spark, "url string, Verdict int, `a.b` string", row, row)
    assert to_multiset(classify_urls(pages, URL_RULES), "verdict", "`a.b`") == {
        ("block", "mine"): 2
    }
    assert classify_urls(pages.limit(0)).count() == 0


def test_classifies_every_page_without_a_shuffle(spark, sample_data):
    verdicts = url_verdicts(spark, sample_data)
    assert count_shuffles(verdicts) == 0
    assert (
        verdicts.count() == spark.read.parquet(f"{sample_data}/pages.parquet").count()
    )
