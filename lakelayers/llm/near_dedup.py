"""Cluster near-duplicate documents by word-shingle similarity, using HyperMinHash LSH and exact verification.

1. Sketch every document in one pass. Documents with identical shingle sets are represented by their smallest id.
2. Bucket the representatives by LSH band and pair each one only with its buckets' leaders. Pairs with a high
   enough collision-corrected Jaccard estimate are verified against the full sets.
3. A bucket is resolved if all its non-leader members are in the same component. Members of unresolved buckets
   go through an exact prefix filter that finds every link between them without an all-pairs comparison.

Bucket sizes are not capped, and the corpus text is shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.functions.names import column
from lakelayers.llm import arrays, hyperminhash
from lakelayers.llm.components import connected_components
from lakelayers.llm.prefix_filter import find_cross_component_candidates
from lakelayers.llm.shingles import shingle_sets
from lakelayers.llm.tasks import (
    Columns,
    freeing_shuffles,
    map_batch_slices,
    valid_utf8_column,
)
from lakelayers.llm.words import Words
from lakelayers.operators.skew import lookup_join, top_n_per_group
from lakelayers.tables.scratch import materialize, materialize_with_metrics

# A pair proceeds to exact verification unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5
_LINKABLE_FILTER = "n_shingles > 0 AND doc_id IS NOT NULL"


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two documents as near duplicates.

    Attributes:
        shingle_words: The number of words per shingle. Text is ASCII-lowercased and split on ASCII whitespace.
        percent: The minimum Jaccard similarity of the shingle sets, as a percentage.
        miss_rate: The maximum probability that a pair exactly at the threshold shares no LSH band.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle hashes of each text and the offset of each set."""
        return shingle_sets(Words(pc.ascii_lower(texts)), self.shingle_words)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept.
    A text shorter than one shingle is treated as a single shingle, and long texts are never truncated. Null
    or blank texts have no shingles and are never linked. Rows with a null id are also never linked, and are
    kept with a null component. Rows with the same id are treated as one document: each produces an output row,
    and all with non-blank text share a component. Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        valid_utf8_column(text).alias("text"),
    )
    with freeing_shuffles(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, similarity))
        sets = sketches.filter(_LINKABLE_FILTER).groupBy("digest")
        sketch = F.first(F.struct("n_shingles", "registers")).alias("sketch")
        sets = materialize(
            sets.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), sketch
            )
        )
        components = _cluster_sets(
            sets, _link_sets_sharing_id(sketches, sets), texts, similarity
        ).toDF("doc_id", "component")
        component_lookup = sets.join(components, "doc_id", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        component_lookup = component_lookup.select(
            "digest", "copies", F.coalesce("component", "doc_id").alias("component")
        )
        clustered = lookup_join(
            sketches.drop("registers"), component_lookup, ["digest"], frequency="copies"
        )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return clustered.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, unchanged.

    Rows are also deduplicated by id, with each task dropping its duplicates before the shuffle. Rows with a
    null id are all kept and bypass the shuffle, so neither duplicate nor null ids cause skew.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity, doc_id=doc_id, text=text)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rows = docs.select(
        F.struct("*").alias("doc"), column(doc_id).cast("bigint").alias("doc_id")
    )
    unique_by_id = top_n_per_group(
        rows.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        [F.xxhash64(F.col("doc")[text])],
        1,
    )
    deduplicated = unique_by_id.join(duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select("doc.*").union(
        rows.filter("doc_id IS NULL").select("doc.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = similarity.sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
            ),
            "registers": list(map(bytes, hyperminhash.sketch_sets(hashes, offsets))),
        }

    return map_batch_slices(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, digest binary, registers binary",
    )


def _link_sets_sharing_id(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Return edges from each id with multiple distinct shingle sets to the representatives of those sets."""
    rows = (
        sketches.filter(_LINKABLE_FILTER)
        .select("doc_id", "digest")
        .toDF("owner", "digest")
    )
    digest_hash = F.xxhash64("digest")
    conflicting_ids = (
        rows.groupBy("owner")
        .agg((F.min(digest_hash) < F.max(digest_hash)).alias("several"))
        .filter("several")
    )
    conflicting_digests = rows.join(conflicting_ids, "owner", "left_semi").distinct()
    return conflicting_digests.join(sets.filter("copies > 1"), "digest").select(
        "owner", "doc_id"
    )


def _cluster_sets(
    sets: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute the connected components of the distinct shingle sets."""
    members = _assign_lsh_buckets(sets, similarity)
    sketches = sets.select("doc_id", "sketch").join(
        members.select("doc_id").distinct(), "doc_id"
    )
    candidates = sketches.join(texts, "doc_id")
    candidates = materialize(
        candidates.withColumn("version", F.xxhash64("text")).dropDuplicates(
            ["doc_id", "version"]
        )
    )
    non_leaders = members.filter("doc_id != leader")
    leader_pairs = non_leaders.select("doc_id", "leader").distinct()
    components = connected_components(
        _verify_candidate_pairs(leader_pairs, candidates, similarity).union(known_edges)
    )

    unresolved = candidates.join(
        _find_unresolved_docs(non_leaders, components), "doc_id"
    )
    pairs = find_cross_component_candidates(
        materialize(_explode_shingles(unresolved, similarity)), similarity.percent
    )
    if pairs is None:
        return components
    edges, metrics = materialize_with_metrics(
        _verify_candidate_pairs(pairs, candidates, similarity), links=F.count("*")
    )
    return (
        connected_components(components.union(edges))
        if metrics["links"]
        else components
    )


def _assign_lsh_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``leader`` for all LSH buckets with multiple members.

    The leader is the member with the most collisions across all its bands. In a group of edited copies, this
    is the one closest to the original, so most of the group can be linked with one comparison per document.
    """
    width = hyperminhash.band_width(similarity.percent / 100, similarity.miss_rate)
    band_bytes = width * hyperminhash.REGISTER_DTYPE.itemsize
    band = F.col("band")
    bands = sets.select(
        "doc_id",
        "sketch",
        F.explode(F.lit(list(range(hyperminhash.BUCKETS // width)))).alias("band"),
    )
    bucket = F.xxhash64(
        band, F.substring("sketch.registers", band * band_bytes + 1, band_bytes)
    )
    doc_buckets = bands.select("doc_id", bucket.alias("bucket"))
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collision_count = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("meetings")
    )
    members = materialize(
        doc_buckets.join(shared_buckets, "bucket").select(
            "doc_id", "bucket", collision_count
        )
    )
    leader = F.min(F.struct(-F.col("meetings"), "doc_id"))["doc_id"].alias("leader")
    return materialize(
        members.join(materialize(members.groupBy("bucket").agg(leader)), "bucket").drop(
            "meetings"
        )
    )


def _find_unresolved_docs(non_leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for non-leaders sharing a bucket with a non-leader in another component."""
    members = non_leaders.join(components.toDF("doc_id", "component"), "doc_id", "left")
    members = members.select(
        "doc_id", "bucket", F.coalesce("component", "doc_id").alias("component")
    )
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        members.join(materialize(unresolved), "bucket")
        .groupBy("doc_id")
        .agg(F.min("component").alias("component"))
    )


def _explode_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def explode_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = similarity.sets(batch["text"])
        doc_indices = arrays.list_parent_indices(offsets)
        doc_columns = {
            name: batch[name].take(doc_indices)
            for name in ("doc_id", "version", "component")
        }
        return {
            **doc_columns,
            "size": np.diff(offsets)[doc_indices],
            "element": hashes.view(np.int64),
        }

    schema = (
        "doc_id bigint, version bigint, component bigint, size bigint, element bigint"
    )
    return map_batch_slices(docs.drop("sketch"), explode_batch, schema)


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs that meet the similarity threshold.

    Sketches are compared first, so texts are only joined for likely matches.
    """
    threshold = similarity.percent / 100
    sides = ("left", "right")

    def filter_pairs(batch: pa.RecordBatch, mask: Sequence[bool]) -> Columns:
        return {side: batch[side].filter(mask) for side in sides}

    def filter_by_estimated_jaccard(batch: pa.RecordBatch) -> Columns:
        sketches = [batch[f"{side}_sketch"] for side in sides]
        registers = (
            arrays.unpack_bytes(sketch.field("registers"))[0] for sketch in sketches
        )
        estimate, used_buckets = hyperminhash.estimate_jaccard(
            *(
                data.view(hyperminhash.REGISTER_DTYPE).reshape(len(batch), -1)
                for data in registers
            ),
            *(sketch.field("n_shingles").to_numpy() for sketch in sketches),
        )
        # Allow one extra bucket for the collision correction, which lowers the estimate even for a perfect match.
        tolerance = (
            _ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / used_buckets)
            + 1 / used_buckets
        )
        return filter_pairs(batch, estimate >= threshold - tolerance)

    def filter_by_exact_jaccard(batch: pa.RecordBatch) -> Columns:
        texts = pa.concat_arrays(
            [batch[f"{side}_text"] for side in sides]
        ).dictionary_encode()
        hashes, offsets = similarity.sets(texts.dictionary)
        sets = np.split(hashes, offsets[1:-1])
        is_match = []
        for left, right in texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            is_match.append(
                100 * overlap
                >= similarity.percent * (len(sets[left]) + len(sets[right]) - overlap)
            )
        return filter_pairs(batch, is_match)

    pairs = pairs.toDF(*sides)
    for compare_col, filter_fn in (
        ("sketch", filter_by_estimated_jaccard),
        ("text", filter_by_exact_jaccard),
    ):
        for side in sides:
            pairs = pairs.join(
                candidates.select("doc_id", compare_col).toDF(
                    side, f"{side}_{compare_col}"
                ),
                side,
            )
        pairs = map_batch_slices(pairs, filter_fn, "left bigint, right bigint")
    return pairs
