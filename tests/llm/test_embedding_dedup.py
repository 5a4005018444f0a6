import numpy as np
import pytest

from lakelayers.llm import embedding_dedup, pivot_index
from lakelayers.llm.embedding_dedup import find_near_duplicate_vectors
from lakelayers.llm.pivot_index import PivotIndex, count_shared_pivots, normalize_rows
from lakelayers.llm.queries import embedding_groups
from tests.helpers import to_multiset, settings, table
from tests.llm.texts import index_by_id, reference_components, sample_rows


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, seed: int = 1
) -> np.ndarray:
    orthogonal = np.random.default_rng(seed).standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def random_unit_vectors(count: int, dimension: int = 64) -> np.ndarray:
    return normalize_rows(
        np.random.default_rng(count + 99).standard_normal((count, dimension))
    )


def make_vector_df(spark, vectors: np.ndarray):
    return table(
        spark, "vec_id bigint, embedding array<double>", *enumerate(vectors.tolist())
    ).repartition(3)


def brute_force_dedup(vectors: np.ndarray) -> dict:
    adjacency = np.triu(normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9, 1)
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    degrees = (adjacency | adjacency.T).sum(axis=1)
    return {node: (degrees[node], root, node == root) for node, root in roots.items()}


@pytest.mark.parametrize("dimension", [3, 64])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension):
    above = random_unit_vectors(1000 if dimension > 3 else 150, dimension)
    below = random_unit_vectors(100, dimension)
    vectors = np.concatenate(
        [
            above,
            make_vectors_at_cosine(above, 0.900001),
            below,
            make_vectors_at_cosine(below, 0.899999),
        ]
    )
    actual = index_by_id(
        find_near_duplicate_vectors(make_vector_df(spark, vectors)), "n_links"
    )
    expected = brute_force_dedup(vectors)
    assert all(actual[node] <= n_links for node, (n_links, _, _) in expected.items())
    assert sum(actual.values()) >= 0.96 * sum(
        n_links for n_links, _, _ in expected.values()
    )


def test_index_yields_few_unrelated_candidate_pairs():
    index = PivotIndex.calibrated(64, 100_000, 0.9, 0.98)
    left, right = index.describe(random_unit_vectors(1000)).reshape(2, 500, -1)
    shares_posting_list = (
        count_shared_pivots(left[:, : index.listed], right[:, : index.listed]) > 0
    )
    assert shares_posting_list.mean() < 0.04
    assert (
        shares_posting_list & (count_shared_pivots(left, right) >= index.min_shared)
    ).mean() < 1e-4


@pytest.mark.parametrize("table_size, tables", [(100, 1), (5, 2), (90, 2), (20, 3)])
def test_multi_table_pivot_ranking_matches_brute_force(table_size, tables):
    unit_vectors = random_unit_vectors(200)
    dot_products = np.zeros((200, 1))
    for directions in np.split(
        pivot_index._directions(table_size * tables, 64), tables
    ):
        dot_products = (
            dot_products[:, :, None] + (unit_vectors @ directions.T)[:, None, :]
        ).reshape(200, -1)
    nearest_pivots = PivotIndex(64, table_size, tables).describe(unit_vectors)
    expected = -np.sort(-dot_products)[:, : nearest_pivots.shape[1]]
    assert np.take_along_axis(dot_products, nearest_pivots, 1) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    "dimension, vectors", [(64, 10**6), (64, 10**7), (64, 10**9), (768, 10**10)]
)
def test_calibration_bounds_posting_list_size_and_maintains_recall_at_scale(
    dimension, vectors
):
    index = PivotIndex.calibrated(dimension, vectors, 0.9, 0.98)
    unit_vectors = random_unit_vectors(1000, dimension)
    assert vectors * index.listed / index.pivots < 8192
    left = index.describe(unit_vectors)
    right = index.describe(make_vectors_at_cosine(unit_vectors, 0.9, seed=7))
    shares_posting_list = (
        count_shared_pivots(left[:, : index.listed], right[:, : index.listed]) > 0
    )
    assert (
        shares_posting_list & (count_shared_pivots(left, right) >= index.min_shared)
    ).diagonal().mean() >= 0.96


def test_multi_table_index_finds_links_without_double_counting(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "_TABLE_SIZE", 50)
    monkeypatch.setattr(pivot_index, "_VECTORS_PER_PIVOT", 1)
    vectors = np.concatenate(
        [
            random_unit_vectors(500),
            make_vectors_at_cosine(random_unit_vectors(500), 0.900001),
        ]
    )
    assert PivotIndex.calibrated(64, len(vectors), 0.9, 0.98).tables == 2
    link_counts = index_by_id(
        find_near_duplicate_vectors(make_vector_df(spark, vectors)), "n_links"
    ).values()
    assert max(link_counts) == 1 and sum(link_counts) >= 0.96 * len(vectors)


@pytest.mark.parametrize("block_rows", [700, 8192])
def test_multi_tile_posting_list_counts_each_link_once(spark, block_rows):
    vectors = make_vectors_at_cosine(
        np.repeat(random_unit_vectors(130), 10, axis=0), 0.95
    )
    result_df = find_near_duplicate_vectors(
        make_vector_df(spark, vectors), recall=1, block_rows=block_rows
    )
    assert index_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == brute_force_dedup(vectors)


def test_large_clusters_split_into_blocks_count_each_link_once(spark):
    centroids = random_unit_vectors(30)
    cluster = make_vectors_at_cosine(np.repeat(centroids[:1], 150, axis=0), 0.99)
    vectors = np.concatenate(
        [
            centroids,
            cluster,
            cluster[:5],
            3 * centroids[:10],
            centroids[5:8],
            make_vectors_at_cosine(centroids, 0.98, 2),
        ]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = index_by_id(
            find_near_duplicate_vectors(make_vector_df(spark, vectors), block_rows=40),
            "n_links",
            "component_id",
            "kept",
        )
    assert actual == brute_force_dedup(vectors)


@pytest.mark.parametrize("closeness", [0.96, 0.976])
def test_exhaustive_search_is_exact_for_loose_clusters(spark, closeness):
    vectors = np.concatenate(
        [
            random_unit_vectors(50),
            make_vectors_at_cosine(
                np.repeat(random_unit_vectors(2), 60, axis=0), closeness
            ),
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_vector_df(spark, vectors), recall=1, block_rows=40
    )
    assert index_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == brute_force_dedup(vectors)


def test_shuffle_size_is_linear_in_dense_cluster_size(spark, monkeypatch):
    shuffled_dfs = []
    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda df, *args: shuffled_dfs.append(df) or original_search(df, *args),
    )
    cluster_df = make_vector_df(
        spark,
        make_vectors_at_cosine(np.repeat(random_unit_vectors(1), 2000, axis=0), 0.995),
    )
    assert to_multiset(
        find_near_duplicate_vectors(cluster_df, block_rows=50),
        "n_links",
        "component_id",
    ) == {(1999, 0): 2000}
    assert shuffled_dfs[0].count() <= 12 * 2000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [2.0])] * 2,
        (24, [-1.0]),
    ]
    rows = [
        (*row, "old")
        for row in (*enumerate(invalid_vectors), *valid_rows, (None, [2.0]))
    ]
    vectors_df = table(
        spark, "vec_id bigint, embedding array<double>, n_links string", *rows
    )
    singletons = [
        (node, 0, node, True) for node in (*range(len(invalid_vectors)), 22, 24, None)
    ]
    assert to_multiset(find_near_duplicate_vectors(vectors_df)) == to_multiset(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False), *[(23, 1, 23, True)] * 2]
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).count() == 0


def test_sample_groups_match_brute_force(spark, sample_data):
    vectors = np.array(
        [row["embedding"] for row in sample_rows(sample_data, "embeddings")]
    )
    assert index_by_id(
        embedding_groups(spark, sample_data), "n_links", "component_id", "kept"
    ) == brute_force_dedup(vectors)
