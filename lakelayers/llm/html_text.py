"""Extract the main text of web pages, using per-host voting to locate each template's content container."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.names import column
from lakelayers.llm.html_outline import Outline
from lakelayers.llm.tasks import Columns, map_batch_slices, valid_utf8_column
from lakelayers.llm.url_filter import url_host
from lakelayers.operators.skew import lookup_join
from lakelayers.tables.scratch import materialize

MIN_VOTES = 2


def learn_content_paths(
    pages: DataFrame,
    *,
    min_votes: int = MIN_VOTES,
    url: str = "url",
    html: str = "html"
) -> DataFrame:
    """Return every consensus container ``path`` for each ``host``, with its ``votes``.

    Each page with a host and some text votes for its highest-scoring container. Votes are partially
    aggregated before the shuffle, so large hosts do not cause skew.

    Args:
        min_votes: Minimum number of votes for a consensus.
    """
    return _select_consensus_paths(_collect_page_votes(pages, url, html), min_votes)


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html"
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and ``by_consensus`` for each page.

    The text comes from the host's most-voted consensus path that is present in the page, so a short article
    is not outscored by a longer container next to it. A page with no consensus path falls back to its own
    best container, and ``by_consensus`` is false. Menus, headers, footers, sidebars, notices, ads, forms,
    scripts and reader comments are removed. Character references are decoded, whitespace within a block
    is collapsed, and blocks are separated by blank lines.

    Null or empty pages give empty text, malformed or truncated pages are parsed on a best-effort basis, and
    pages without a URL use their own best container. Duplicate rows each vote and each produce an output row.
    Other columns are ignored, and empty input gives empty output.

    Args:
        paths: Output of ``learn_content_paths`` from an earlier crawl, used instead of these pages' votes.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts, by_consensus = [], []
        for page, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist()):
            outline = Outline(page or "")
            by_consensus.append(path is not None)
            texts.append(outline.text_at(outline.best_path() if path is None else path))
        extracted = {
            "text": texts,
            "n_chars": list(map(len, texts)),
            "by_consensus": by_consensus,
        }
        return {"page_id": batch["page_id"], "url": batch["url"], **extracted}

    page_votes = materialize(_collect_page_votes(pages, url, html))
    candidates = page_votes.select(
        "host", "page", F.explode("candidates").alias("path")
    )
    candidate_votes = lookup_join(
        candidates,
        _select_consensus_paths(page_votes, MIN_VOTES) if paths is None else paths,
        ["host", "path"],
    )
    top_path = F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path")
    selected_paths = (
        candidate_votes.filter(F.col("votes").isNotNull()).groupBy("page").agg(top_path)
    )
    keyed_pages = pages.select(
        column(page_id).cast("bigint").alias("page_id"),
        valid_utf8_column(url).alias("url"),
        valid_utf8_column(html).alias("html"),
        _page_key(url, html).alias("page"),
    )
    pages_with_paths = lookup_join(keyed_pages, selected_paths, ["page"])
    return map_batch_slices(
        pages_with_paths,
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint, by_consensus boolean",
    )


def _collect_page_votes(pages: DataFrame, url: str, html: str) -> DataFrame:
    """For each ``page`` with a ``host``, return the ``path`` it votes for and all its container paths as ``candidates``."""

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        best_paths, candidates = [], []
        for page in batch["html"].to_pylist():
            outline = Outline(page or "")
            best_paths.append(outline.best_path())
            candidates.append(list(outline.containers()))
        return {
            "host": batch["host"],
            "page": batch["page"],
            "path": best_paths,
            "candidates": candidates,
        }

    keyed_pages = pages.select(
        url_host(url).alias("host"),
        _page_key(url, html).alias("page"),
        valid_utf8_column(html).alias("html"),
    )
    schema = "host string, page binary, path bigint, candidates array<bigint>"
    return map_batch_slices(
        keyed_pages.filter(F.col("host") != ""), compute_votes, schema
    )


def _select_consensus_paths(page_votes: DataFrame, min_votes: int) -> DataFrame:
    # Exclude the root (path 0): every page has it, so it says nothing about the template.
    vote_counts = (
        page_votes.filter(F.col("path") != 0)
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    return vote_counts.filter(F.col("votes") >= min_votes)


def _page_key(url: str, html: str) -> Column:
    """Hash the host and HTML, which determine a page's path, into a join key. Ids and URLs may be null or duplicated."""
    return F.unhex(
        F.sha2(F.concat_ws("/", url_host(url), valid_utf8_column(html)), 256)
    )
