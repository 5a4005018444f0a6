"""Tests for the helpers shared by all text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelayers.llm.components import connected_components
from lakelayers.llm.shingles import shingle_sets
from lakelayers.llm.tasks import split_batch, valid_utf8_column, with_arrow_columns
from lakelayers.llm.words import Words
from tests.helpers import table
from tests.llm.texts import reference_components, to_string_array, words_of

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x1f\xa0", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_tokenization_matches_reference_regex(texts):
    words = Words(to_string_array(["sliced off", *texts])[1:])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, shingle_size):
    hashes, offsets = shingle_sets(Words(to_string_array(texts)), shingle_size)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_split_batch_limits_chunk_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["ab", None, "cd", "e" * 20, "f", "g"]})
    assert [chunk["text"].to_pylist() for chunk in split_batch(batch, 4)] == [
        ["ab", None, "cd"],
        ["e" * 20],
        ["f", "g"],
    ]


def test_invalid_utf8_does_not_fail_task(spark):
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    result_df = with_arrow_columns(
        malformed_df,
        lambda texts: {"copy": texts.to_pylist()},
        "copy string",
        valid_utf8_column("text"),
    )
    assert result_df.first().copy == "a\ufffdb"


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = np.random.default_rng(1).permutation(600).tolist()
    random_path = zip(nodes, nodes[1:])
    ascending_path = ((node, node + 1) for node in range(-300, -10))
    edges = [
        *random_path,
        *ascending_path,
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    actual = connected_components(
        table(spark, "a bigint, b bigint", *edges).repartition(12)
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(actual.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
