"""Synthetic test texts and pure Python reference implementations of the text operators."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import table

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a\xa0b\u2003c \x1f d",
    "É é ß 漢字 😀\n\n",
    "x" * 200_000,
]


def random_words(seed: object, length: int) -> list[str]:
    """Generate synthetic words with little overlap between seeds."""
    rng = random.Random(str(seed))
    alphabets = ("bdfgklmnprst", "bdfgklmnprst", "aeiou", "aeiou", "lnrs")
    return [
        "".join(rng.choices(alphabet)[0] for alphabet in alphabets)
        for _ in range(length)
    ]


def paragraphs(seed: object, lines: int = 5) -> str:
    return "\n".join(
        " ".join(random_words((seed, line), 25)).capitalize() + "."
        for line in range(lines)
    )


def apply_random_edits(words: list[str], seed: object, num_edits: int) -> list[str]:
    rng = random.Random(str(seed))
    edited_words = list(words)
    for word in random_words(("edit", seed), num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return edited_words


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def documents(spark, texts):
    """Build a multi-partition DataFrame from strings or word lists, with document IDs starting at 0."""
    rows = (
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    )
    return table(spark, "doc_id bigint, text string", *rows).repartition(3)


def sample_rows(data_dir: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def index_by_id(df, *columns) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column."""
    return {
        row[0]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )
        for row in df.collect()
    }


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(
    texts: dict, shingle_size: int, threshold_pct: int = 80
) -> dict:
    """Return each document's shingle count and component ID, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        if not min_size or 100 * min_size < threshold_pct * max_size:
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            min_size + max_size - intersection_size
        )

    components = reference_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles}


def reference_span_dedup(texts: dict, window_size: int) -> dict:
    """Return each document's words after removing every window that also occurs in a document with a lower ID."""
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen.update(windows)
    return retained_words
