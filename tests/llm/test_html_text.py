import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelayers.llm.html_outline import Outline
from lakelayers.llm.html_text import extract_main_text, learn_content_paths
from lakelayers.llm.queries import main_texts
from tests.helpers import to_multiset, table
from tests.llm.texts import index_by_id, sample_rows

# All pages are synthetic test data.
ARTICLE_TEXT = "A long enough paragraph of the story itself."
PAGE_WITH_BOILERPLATE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
<main><article><header><h1>Head&shy;line</h1><span>By someone</span></header><script>var p = "</p>";</script>
<p>Fish &amp;amp; <b>ch</b>ips&nbsp;&#x263A;
   &lt;p&gt;<br>again<p title="a > b">{ARTICLE_TEXT}<div class="ad">Buy!</div><aside>More</aside>
<ul><li>One<li><a href="/2">Two</a></ul><form><label>Mail</label></form><p hidden>Unseen</p><!-- <p>old</p> -->
<section id="comments"><article><p>{"First! " * 50}</p></article></section></article></main><footer>Legal</footer>"""


def extract_page_text(page: str) -> str:
    outline = Outline(page)
    return outline.text_at(outline.best_path())


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            PAGE_WITH_BOILERPLATE,
            [
                "Head\xadline",
                "Fish &amp; chips ☺ <p> again",
                ARTICLE_TEXT,
                "One",
                "Two",
            ],
        ),
        ("just text, 1 < 2 &am", ["just text, 1 < 2 &am"]),
        (
            f"<div class=post><h1>Title</h1><div class=body><p>{ARTICLE_TEXT}</div></div><div>End</div>",
            ["Title", ARTICLE_TEXT],
        ),
        (
            f"<form><div class='sidebar-layout'><main><p>{ARTICLE_TEXT}</p></main></div></form>",
            [ARTICLE_TEXT],
        ),
        (
            f"<table><tr><td><a>A</a> <a>B</a><td class=story><P>{ARTICLE_TEXT}</P></table>",
            [ARTICLE_TEXT],
        ),
        (
            f"<div><ul><li><a>A</a><li><a>B</a><li><a>C</a></ul><p>{ARTICLE_TEXT}</p></div>",
            [ARTICLE_TEXT],
        ),
        (
            f"<div class=col-8><p>{ARTICLE_TEXT}</div><div class=col-4>Weather</div>",
            [ARTICLE_TEXT],
        ),
        (
            f"<div>Home</div><div><p>{ARTICLE_TEXT}</div><div>Legal</div>",
            [ARTICLE_TEXT],
        ),
        (
            f"<div class=content-sidebar><h1>Title</h1>{f'<p>{ARTICLE_TEXT}' * 8}<p id=side>More",
            ["Title", *[ARTICLE_TEXT] * 8],
        ),
        (f"<article><p>{ARTICLE_TEXT}</p><p>Cut <a href='/off", [ARTICLE_TEXT, "Cut"]),
        (
            f"<main><div class=cookieBanner>OK?</div><p class=xAdQz>{ARTICLE_TEXT}<div id=UserComments>Hi</div>",
            [ARTICLE_TEXT],
        ),
        (f"<div class=hasSidebar><p>{ARTICLE_TEXT}</div>", [ARTICLE_TEXT]),
        ("<nav>Menu</nav><div class='ad'>Buy!</div><script>open", []),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<div>" * 20_000 + "deep" + "<b" * 50_000, ["deep"]),
    ],
    ids=range(15),
)
def test_extracts_article_from_single_page(page, blocks):
    assert extract_page_text(page) == "\n\n".join(blocks)


TAGS = [
    "p",
    "div",
    "article",
    "main",
    "h1",
    "h2",
    "a",
    "li",
    "td",
    "tr",
    "nav",
    "br",
    "script",
    "body",
    "header",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
                "x",
                " ",
                "<",
                "<!--",
                "&",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_host_consensus_selects_article_over_longer_sidebar(spark):
    def make_page(page_id: int, article: str) -> str:
        return f"<div class='story story-{1000 + page_id}'><p>{article}</div><div class='box'><p>Also on this site</div>"

    articles = [ARTICLE_TEXT, ARTICLE_TEXT, ARTICLE_TEXT, "Brief.", ""]
    rows = [
        (page_id, f"http://News.example.org/{page_id}", make_page(page_id, text))
        for page_id, text in enumerate(articles)
    ]
    rows += [
        (5, "http://news.example.org/5", "<section>Other template"),
        (6, "http://b.org/", make_page(6, "Brief.")),
    ]
    pages_df = table(spark, "page_id bigint, url string, html string", *rows)
    actual = index_by_id(extract_main_text(pages_df), "text", "by_consensus")
    expected = {page_id: (text, True) for page_id, text in enumerate(articles)}
    assert actual == expected | {
        5: ("Other template", False),
        6: ("Also on this site", False),
    }


def test_learns_all_host_templates_and_uses_most_voted_path_per_page(spark):
    def make_page(**articles: str) -> str:
        stories = "".join(
            f"<div class='story-{name}'><p>{text}</div>"
            for name, text in articles.items()
        )
        return f"{stories}<div class='box'><p>Also on this site</div>"

    template_pages = [
        make_page(**{name: ARTICLE_TEXT})
        for name in "abcdefghij" * 5 + "k" * 4 + "l" * 3
    ]
    texts = [make_page(l="Brief."), make_page(l="Fewer.", k="More."), *template_pages]
    pages_df = table(
        spark,
        "page_id bigint, url string, html string",
        *((None, "http://a.org/", text) for text in texts),
    )
    expected = {
        ("Brief.", True): 1,
        ("More.", True): 1,
        (ARTICLE_TEXT, True): len(template_pages),
    }
    assert to_multiset(extract_main_text(pages_df), "text", "by_consensus") == expected
    new_pages_df = table(
        spark,
        "page_id bigint, url string, html string",
        (1, "http://a.org/", make_page(l="New.")),
    )
    assert index_by_id(
        extract_main_text(new_pages_df, learn_content_paths(pages_df)), "text"
    ) == {1: "New."}


def test_handles_nulls_long_pages_duplicates_column_collisions_and_empty_input(spark):
    long_page = (3, "http://a.org/", "<article>" + "<p>😀 é</p>" * 50_000, "old")
    rows = [
        (1, "http://a.org/", None, "old"),
        (None, None, "<p>x", None),
        (2, "", "", "old"),
        long_page,
        long_page,
    ]
    pages_df = table(
        spark, "page_id bigint, url string, html string, host string", *rows
    )
    assert to_multiset(
        extract_main_text(pages_df), "page_id", "n_chars"
    ) == to_multiset([(1, 0), (None, 1), (2, 0), *[(3, 249_998)] * 2])
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_texts_match_article_element_blocks(spark, sample_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in sample_rows(sample_data, "pages")
    }
    assert index_by_id(main_texts(spark, sample_data), "text") == expected
