import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.llm import hyperminhash
from lakelayers.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from lakelayers.llm.prefix_filter import find_cross_component_candidates
from lakelayers.llm.queries import near_duplicate_groups
from tests.helpers import to_multiset, settings, table
from tests.llm.texts import (
    ODD_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    reference_near_duplicates,
    random_words,
    sample_rows,
)


def make_sketch_pairs(n_pairs: int, size: int, common: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, 2 * size - common), np.uint64
    )
    offsets = size * np.arange(n_pairs + 1)
    return [
        hyperminhash.sketch_sets(np.sort(side).ravel(), offsets)
        for side in (hashes[:, :size], hashes[:, -size:])
    ]


@pytest.mark.parametrize("size, common", [(9, 8), (90, 80), (3000, 1000), (3000, 0)])
def test_corrected_jaccard_estimates_are_unbiased(size, common):
    sizes = np.full(500, size)
    estimates, _ = hyperminhash.estimate_jaccard(
        *make_sketch_pairs(500, size, common), sizes, sizes
    )
    assert estimates.mean() == pytest.approx(
        common / (2 * size - common), abs=4 * estimates.std() / 500**0.5
    )


def test_disjoint_sets_collide_at_expected_rate():
    left, right = make_sketch_pairs(4000, 1500, 0)
    collisions = ((left == right) & (left < 2**15)).sum(axis=1).mean()
    [expected] = hyperminhash.expected_collisions(np.array([1500]), np.array([1500]))
    assert collisions == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize("size", [9, 90, 900])
def test_lsh_bands_match_at_threshold_but_not_for_disjoint_sets(size):
    width = hyperminhash.band_width(0.8, 1e-5)

    def shares_band(common: int) -> np.ndarray:
        left, right = make_sketch_pairs(1000, size, common)
        return (
            (left == right)[:, : 256 // width * width]
            .reshape(1000, -1, width)
            .all(axis=2)
            .any(axis=1)
        )

    assert shares_band(size * 8 // 9).all() and not shares_band(0).any()


def test_groups_match_brute_force(spark):
    original = random_words("original", 150)
    passage = random_words("passage", 60)
    stream = random_words("stream", 400)
    texts = [
        *(apply_random_edits(original, i, 1 + i % 9) for i in range(90)),
        *(
            apply_random_edits(apply_random_edits(original, "fork", 6), i, 1)
            for i in range(10)
        ),
        *(passage + random_words(("tail", i), i % 30) for i in range(60)),
        *(stream[start : start + 100] for start in range(0, 300, 10)),
        *(random_words("edge", length) for length in (7, 8, 10, 83, 103, 130)),
        *["A b", "a\tB", "b a", "É", "é", "a a a a", "a a a a a a", "a a a"],
        *ODD_TEXTS * 2,
    ]
    docs_df = documents(spark, texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = index_by_id(
            find_near_duplicates(docs_df, SimilarityConfig(4)),
            "n_shingles",
            "component_id",
            "kept",
        )
    expected = reference_near_duplicates(index_by_id(docs_df, "text"), 4)
    assert actual == {
        doc_id: (size, root, root == doc_id)
        for doc_id, (size, root) in expected.items()
    }


def test_sample_groups_match_brute_force(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in sample_rows(sample_data, "documents")
    }
    actual = index_by_id(
        near_duplicate_groups(spark, sample_data), "n_shingles", "component_id"
    )
    assert actual == reference_near_duplicates(texts, 4)


def test_prefix_filter_skips_same_component_and_common_passage_pairs(spark):
    sets = {doc_id: (0, [*range(50), 1000 + doc_id]) for doc_id in range(100)}
    sets |= {
        doc_id: (doc_id, [*range(100, 150), *range(20 * doc_id, 20 * doc_id + 9)])
        for doc_id in range(100, 200)
    }
    sets |= {200: (200, [*range(200, 240)]), 201: (201, [*range(200, 250)])}
    rows = [
        (doc_id, 0, root, len(elements), element)
        for doc_id, (root, elements) in sets.items()
        for element in elements
    ]
    elements_df = table(
        spark,
        "doc_id bigint, version bigint, component bigint, size bigint, element bigint",
        *rows
    )
    assert to_multiset(find_cross_component_candidates(elements_df, 80)) == {
        (200, 201): 1
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(1, 40))
    rows = [
        (5, text, "a", 1),
        (3, text, "b", 2),
        (3, text, "b", 2),
        (None, text, "c", 3),
        (4, None, None, None),
    ]
    docs_df = table(spark, "doc_id bigint, text string, kept string, doc int", *rows)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(rows[2:])


def test_different_texts_with_same_id_share_component(spark):
    first, second, third = (" ".join(random_words(seed, 40)) for seed in range(3))
    rows = [(1, first), (5, first), (5, second), (7, second), (8, third)]
    result_df = find_near_duplicates(table(spark, "doc_id bigint, text string", *rows))
    assert to_multiset(result_df, "doc_id", "component_id") == {
        (1, 1): 1,
        (5, 1): 2,
        (7, 1): 1,
        (8, 8): 1,
    }


def test_null_ids_do_not_cause_partition_skew(spark):
    docs_df = spark.range(900, numPartitions=6).selectExpr(
        "IF(id % 100 = 0, id, NULL) AS doc_id", "string(id) AS text"
    )
    partition_sizes = to_multiset(
        drop_near_duplicates(docs_df).select(F.spark_partition_id())
    ).values()
    assert sum(partition_sizes) == 900 and max(partition_sizes) <= 150


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
