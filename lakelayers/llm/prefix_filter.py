"""Generate candidate pairs for an exact set similarity join without comparing all pairs.

Uses prefix filtering with a positional bound (Xiao et al., 2008). Each set is ordered by ascending element
frequency. The overlap of two sets is bounded by the number of elements remaining in each at their first
common element. A set whose rare elements are all unique therefore produces no candidates, even if it
shares a passage or template with millions of other sets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.skew import hub_join
from lakelayers.tables.scratch import materialize, materialize_with_metrics


def find_cross_component_candidates(
    elements: DataFrame, threshold_percent: int
) -> DataFrame | None:
    """Return candidate id pairs, including every cross-component pair that meets the Jaccard threshold.

    Returns None if no such pair is possible.

    Args:
        elements: A materialized DataFrame with one row per ``element`` of each set. ``doc_id`` and ``version``
            identify the set, and ``size`` and ``component`` describe it.
        threshold_percent: The minimum Jaccard similarity, as a percentage.
    """
    shared_elements = materialize(
        elements.groupBy("element").count().filter(F.col("count") > 1)
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy(F.desc("count"), "element")
    )
    # "reach" is the size of the largest set that could meet the threshold if this were the first common element.
    max_match_size = F.floor(
        suffix_length.cast("bigint") * (100 + threshold_percent) / threshold_percent
    ) - F.col("size")
    postings = elements.join(shared_elements, "element").select(
        "element", "doc_id", "component", "size", max_match_size.alias("reach")
    )
    postings = materialize(
        postings.filter(100 * F.col("reach") >= threshold_percent * F.col("size"))
    )

    component_stats = postings.groupBy("element", "component").agg(
        F.count("*").alias("sets"), F.min("size").alias("size")
    )
    element_stats = component_stats.groupBy("element").agg(
        F.max(F.struct("sets", "component"))["component"].alias("majority"),
        F.min("size").alias("smallest"),
        F.count("*").alias("components"),
    )
    candidate_postings = postings.join(
        materialize(element_stats.filter("components > 1")), "element"
    ).filter("reach >= smallest")
    is_minority = F.col("component") != F.col("majority")
    candidate_postings, metrics = materialize_with_metrics(
        candidate_postings, minority=F.count_if(is_minority)
    )
    if not metrics["minority"]:
        return None

    # An element's largest component is never self-joined, so a cluster of near-duplicates adds no pairs here.
    minority_postings = candidate_postings.filter(is_minority).select(*postings.columns)
    size_bounds = materialize(
        minority_postings.groupBy("element").agg(F.max("reach").alias("farthest"))
    )
    size_filtered = candidate_postings.join(size_bounds, "element").filter(
        "size <= farthest"
    )
    other_postings = materialize(
        size_filtered.select(
            "element", F.struct("doc_id", "component", "size", "reach").alias("other")
        )
    )
    pairs = hub_join(minority_postings, other_postings, "element")
    candidate_pairs = pairs.filter(
        "component != other.component AND size <= other.reach AND other.size <= reach"
    )
    return candidate_pairs.select(
        F.least("doc_id", "other.doc_id"), F.greatest("doc_id", "other.doc_id")
    ).distinct()
