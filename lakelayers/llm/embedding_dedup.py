"""Find near-duplicate embeddings with a pivot-permutation index.

Exact duplicates are indexed once. Each inverted list is searched by one task. Long lists are split into
blocks, and each pair of blocks is one unit of work. A task processes it in tiles, counts the verified links
and emits one edge per vector, so the pairs within a group of near-duplicates are never materialized as rows.

Dense clusters (the ``crowd`` column) skip pairwise comparison. By the triangle inequality, all vectors within
half the threshold angle of a center are linked to each other, so those links are counted directly and the
members are compared only with the rest of their lists.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.names import column
from lakelayers.llm import arrays
from lakelayers.llm.components import connected_components, local_components
from lakelayers.llm.pivot_index import PivotIndex, normalize_rows
from lakelayers.llm.tasks import Columns, freeing_shuffles, with_arrow_columns
from lakelayers.operators.skew import lookup_join
from lakelayers.tables.scratch import materialize

# Dense cluster detection: how many of the longest lists to inspect, and the approximate sample size per list.
_CROWDED_LISTS, _CROWD_SAMPLE = 256, 50
# A task holds _TILE_ROWS**2 pair counts in memory. Any list longer than a tile may contain a dense cluster.
_TILE_ROWS = 512
_LIST = ["dimension", "pivot"]

type _Indexes = dict[int, PivotIndex]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.98,
    block_rows: int = 8192,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Two rows are linked if the index finds the pair and their double-precision cosine similarity meets the
    threshold. A row is kept if it has the smallest id in its component. Identical vectors are always linked,
    including in duplicate rows. Vectors of different dimensions never are. A vector that is null, empty or
    zero, or has a null or non-finite element, has no links. A row with a null id has none either, and is kept
    with a null component. Rows that share an id share their links. Other columns are ignored, and empty input
    gives empty output.

    Args:
        recall: Target recall for pairs exactly at the threshold. More similar pairs have higher recall,
            and 1 makes the search exhaustive.
        block_rows: Vectors per block. A task holds two blocks, and a list of k blocks is shuffled k times.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = vectors.sparkSession
    key = column(vec_id).cast("bigint")
    valid_vector = F.when(
        key.isNotNull() & _is_finite_nonzero(column(embedding)), column(embedding)
    )
    df = vectors.select(key.alias("vec_id"), valid_vector.alias("vector"))
    with freeing_shuffles(spark):
        deduplicated = (
            df.dropna()
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        distinct_vectors = materialize(
            deduplicated.withColumn("dimension", F.size("vector"))
        )
        dimension_counts = distinct_vectors.groupBy("dimension").count().collect()
        indexes = {
            dim: PivotIndex.calibrated(dim, count, threshold, recall)
            for dim, count in dimension_counts
        }
        indexed_vectors = _assign_dense_clusters(
            materialize(_with_nearest_pivots(distinct_vectors, indexes)),
            threshold,
            min(block_rows, _TILE_ROWS),
        )
        verified_links = _search(
            _assign_block_pairs(indexed_vectors, block_rows), indexes, threshold
        )
        all_links = materialize(
            verified_links.union(_count_intra_cluster_links(indexed_vectors))
        )

        link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(all_links.select("node", "root"))
        duplicates = (
            distinct_vectors.join(link_counts, "node", "left")
            .filter("copies > 1 OR links > 0")
            .join(components, "node", "left")
        )
        annotated = lookup_join(df, duplicates, ["vector"], frequency="copies")
    component = F.coalesce("component", "node", "vec_id")
    return annotated.select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )


def _with_nearest_pivots(distinct_vectors: DataFrame, indexes: _Indexes) -> DataFrame:
    """Add each vector's ``nearest`` pivots and ``listed``, the number of those pivots it is indexed under."""

    def find_nearest_pivots(vectors: pa.Array) -> Columns:
        dimensions = vectors.value_lengths().to_numpy()
        parts = []
        posting_counts = np.zeros(len(vectors), np.int32)
        for dimension in np.unique(dimensions).tolist():
            index = indexes[dimension]
            positions = np.flatnonzero(dimensions == dimension)
            nearest = index.describe(
                normalize_rows(_to_matrix(vectors.take(positions)))
            )
            parts.append(
                (
                    positions,
                    arrays.pack_lists(
                        nearest.ravel(),
                        nearest.shape[1] * np.arange(len(positions) + 1),
                    ),
                )
            )
            posting_counts[positions] = index.listed
        return {"nearest": arrays.scatter_parts(parts), "listed": posting_counts}

    return with_arrow_columns(
        distinct_vectors,
        find_nearest_pivots,
        "nearest array<int>, listed int",
        F.col("vector"),
    )


def _build_postings(indexed_vectors: DataFrame) -> DataFrame:
    return indexed_vectors.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, F.col("listed")))
    ).drop("listed")


def _assign_dense_clusters(
    indexed_vectors: DataFrame, threshold: float, length_cutoff: int
) -> DataFrame:
    """Add each vector's dense cluster id as ``crowd``, or -1 if it has none. A missed cluster only affects runtime."""
    postings = _build_postings(indexed_vectors)
    list_lengths = (
        postings.groupBy(_LIST).count().filter(F.col("count") > length_cutoff)
    )
    longest_lists = postings.join(
        F.broadcast(
            list_lengths.orderBy(F.desc("count"), *_LIST).limit(_CROWDED_LISTS)
        ),
        _LIST,
    )
    sample = longest_lists.filter(
        F.pmod(F.xxhash64("node"), F.col("count")) < _CROWD_SAMPLE
    )
    rows = sample.select(-F.col("count"), *_LIST, "vector").take(
        2 * _CROWDED_LISTS * _CROWD_SAMPLE
    )
    by_list = groupby(sorted(rows), lambda row: row[:-1])
    centers = [
        _estimate_cluster_center(np.array([row.vector for row in members]), threshold)
        for _, members in by_list
    ]
    if not centers:
        return indexed_vectors.withColumn("crowd", F.lit(-1))
    # Cosine of half the threshold angle, plus a margin well above floating-point error.
    min_similarity = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_clusters(vectors: pa.Array) -> Columns:
        dimensions = vectors.value_lengths().to_numpy()
        cluster_ids = np.full(len(vectors), -1)
        for dimension in set(map(len, centers)).intersection(dimensions.tolist()):
            positions = np.flatnonzero(dimensions == dimension)
            center_ids = np.flatnonzero(
                [len(center) == dimension for center in centers]
            )
            in_cluster = (
                normalize_rows(_to_matrix(vectors.take(positions)))
                @ np.column_stack([centers[i] for i in center_ids])
                >= min_similarity
            )
            cluster_ids[positions] = np.where(
                in_cluster.any(axis=1), center_ids[in_cluster.argmax(axis=1)], -1
            )
        return {"crowd": cluster_ids}

    return materialize(
        with_arrow_columns(
            indexed_vectors, assign_clusters, "crowd int", F.col("vector")
        )
    )


def _estimate_cluster_center(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the mean direction of the most-linked vector and its neighbours."""
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) | np.eye(
        len(unit_vectors), dtype=bool
    )
    return normalize_rows(
        unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].sum(
            axis=0, keepdims=True
        )
    )[0]


def _count_intra_cluster_links(indexed_vectors: DataFrame) -> DataFrame:
    members = indexed_vectors.filter("crowd >= 0")
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(clusters), "crowd").select(
        "node", F.expr("size - copies").alias("links"), "root"
    )


def _assign_block_pairs(indexed_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign each posting a ``block`` and replicate it for every block pair (``low``, ``high``) it belongs to.

    A list's largest dense cluster takes the last blocks, which are not paired with each other. They need not
    be larger than the rest of the list, which is replicated to each, so a cluster is spread over many tasks.
    """
    postings = _build_postings(indexed_vectors)
    size = F.col("count")
    largest_cluster = F.max(
        F.struct(F.when(F.col("crowd") >= 0, size).otherwise(0).alias("size"), "crowd")
    ).alias("largest")
    list_stats = (
        postings.groupBy(*_LIST, "crowd")
        .count()
        .groupBy(_LIST)
        .agg(F.sum(size).alias("length"), largest_cluster)
    )
    long_lists = list_stats.filter(
        (F.col("length") > block_rows) | (F.col("largest.size") > _TILE_ROWS)
    )
    postings_with_stats = lookup_join(postings, long_lists, _LIST, frequency="length")

    regular_rows = F.expr("length - largest.size")
    regular_blocks = F.greatest(F.ceil(regular_rows / block_rows), F.lit(1))
    cluster_block_rows = F.least(
        F.greatest(regular_rows, F.lit(_TILE_ROWS)), F.lit(block_rows)
    )
    cluster_blocks = F.zeroifnull(F.ceil(F.col("largest.size") / cluster_block_rows))
    in_cluster = F.expr("crowd >= 0 AND crowd = largest.crowd")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_cluster, regular_blocks + F.pmod(node_hash, cluster_blocks)
    ).otherwise(F.pmod(node_hash, regular_blocks))
    num_pairs = F.when(in_cluster, regular_blocks).otherwise(
        regular_blocks + cluster_blocks
    )
    paired = postings_with_stats.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    )
    pair_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return paired.withColumns(pair_keys).drop("length", "largest", "other")


def _search(block_pairs: DataFrame, indexes: _Indexes, threshold: float) -> DataFrame:
    """For each block pair, return every linked ``node`` with its number of linked rows and its local ``root``."""

    def search_block_pair(key: tuple[pa.Scalar, ...], postings: pa.Table) -> pa.Table:
        dimension, pivot, low, high = (part.as_py() for part in key)
        postings = postings.sort_by([("crowd", "ascending"), ("node", "ascending")])
        nodes, copies, blocks, cluster_ids = (
            postings[name].to_numpy() for name in ("node", "copies", "block", "crowd")
        )
        nearest, vectors = (
            _to_matrix(postings[name].combine_chunks())
            for name in ("nearest", "vector")
        )
        link_counts = np.zeros(len(nodes))
        roots = np.arange(len(nodes))
        for left, right in _tile_pairs(blocks, low, high):
            pair_mask = (cluster_ids[left, None] != cluster_ids[right]) | (
                cluster_ids[right] < 0
            )
            pair_mask = np.triu(pair_mask, 1) if left is right else pair_mask
            if pair_mask.any():
                pair_mask &= indexes[dimension].candidates(
                    pivot, nearest[left], nearest[right]
                )
                left, right = _verify_cosine_pairs(
                    vectors, left, right, pair_mask, threshold
                )
                link_counts += np.bincount(
                    left, copies[right], len(nodes)
                ) + np.bincount(right, copies[left], len(nodes))
                roots = local_components(roots[left], roots[right], len(nodes))[roots]
        return pa.table(
            {"node": nodes, "links": link_counts.astype(np.int64), "root": nodes[roots]}
        ).filter(link_counts > 0)

    return block_pairs.groupBy(*_LIST, "low", "high").applyInArrow(
        search_block_pair, "node bigint, links bigint, root bigint"
    )


def _tile_pairs(
    blocks: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return pairs of row-index tiles that cover each row pair between the two blocks exactly once."""

    def split_into_tiles(block: int) -> list[np.ndarray]:
        row_indices = np.flatnonzero(blocks == block)
        return np.array_split(
            row_indices, math.ceil(len(row_indices) / _TILE_ROWS) or 1
        )

    return (
        combinations_with_replacement(split_into_tiles(low), 2)
        if low == high
        else product(split_into_tiles(low), split_into_tiles(high))
    )


def _verify_cosine_pairs(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return both row indices of each pair in ``pair_mask`` whose cosine similarity meets the threshold."""
    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    pair_mask = pair_mask[left_mask][:, right_mask]
    left_matches, right_matches = np.nonzero(
        pair_mask
        & (
            normalize_rows(vectors[left]) @ normalize_rows(vectors[right]).T
            >= threshold
        )
    )
    return left[left_matches], right[right_matches]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
