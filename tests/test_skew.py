"""Tests that results stay correct and tasks stay balanced when one hot key holds half the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakelayers.operators import skew
from lakelayers.operators.latest import Versioning, latest_per_key
from lakelayers.queries.changes import upsert_outcomes
from lakelayers.queries.keys import orphan_references
from lakelayers.queries.reports import worst_rules_per_day
from lakelayers.streaming.ingest import Redeliveries
from lakelayers.tables.append import AppendTable
from lakelayers.tables.scratch import create_scratch_folder
from tests.helpers import (
    to_multiset,
    largest_task_share,
    get_physical_plan,
    settings,
    count_shuffles,
)


@pytest.fixture
def skewed(spark):
    large_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id % 900 END"
    )
    with settings(spark, large_cluster_conf):
        yield spark.range(6000, numPartitions=8).select(
            "id", key.alias("key"), (F.col("id") % 3).alias("weight")
        )


def test_lookup_too_large_to_broadcast_does_not_shuffle_hot_or_null_keys(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEYS", 5)
    lookup = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    baseline = skewed.join(lookup, "key", "left")
    joined = skew.lookup_join(skewed, lookup, ["key"])
    assert joined.columns == ["id", "key", "weight", "found"]
    assert to_multiset(joined) == to_multiset(baseline, *joined.columns)
    assert (
        get_physical_plan(joined)
        .partition("== Initial Plan ==")[0]
        .count("Range (0, 6000")
        == 1
    )
    assert largest_task_share(baseline) > 0.5
    assert largest_task_share(joined) < 0.15


def test_lookup_join_does_not_shuffle_unmatched_hot_key(spark, skewed):
    lookup = spark.range(100, 600).select(
        F.col("id").alias("key"), F.lit("x").alias("found")
    )
    assert largest_task_share(skew.lookup_join(skewed, lookup, ["key"])) < 0.15


def test_lookup_is_fully_broadcast_only_when_measured_size_is_small(spark, skewed):
    def join_with_lookup(width):
        lookup = spark.range(8).select(
            F.col("id").alias("key"),
            F.array(F.repeat(F.lit("x"), width)).alias("found"),
        )
        return skew.lookup_join(skewed, lookup, ["key"])

    assert count_shuffles(join_with_lookup(1)) == 0
    assert count_shuffles(join_with_lookup(10_000)) == 2


@pytest.mark.parametrize("swapped", [False, True])
def test_hot_key_join_fanout_is_distributed_across_tasks(
    spark, skewed, monkeypatch, swapped
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    other = spark.range(300).select(
        (F.col("id") % 100).alias("key"), F.col("id").alias("other")
    )
    left, right = (other, skewed) if swapped else (skewed, other)
    baseline = left.join(right, "key")
    joined = skew.hub_join(left, right, "key")
    assert to_multiset(joined) == to_multiset(baseline)
    assert largest_task_share(baseline) > 0.9
    assert largest_task_share(joined) < 0.15


def test_ordered_scan_matches_window_functions(skewed):
    ordered_window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*",
        F.sum("weight").over(ordered_window),
        F.sum("weight").over(Window.partitionBy("key")),
        F.lead("id").over(ordered_window),
    )
    actual = skew.ordered_scan(skewed, ["key"], "id", "weight")
    assert to_multiset(actual) == to_multiset(expected)
    assert largest_task_share(actual) < 0.25


def test_latest_per_key_drops_old_versions_before_single_shuffle(skewed):
    latest = latest_per_key(skewed, Versioning(["key"], "id"))
    assert count_shuffles(latest) == 1
    pre_shuffle_plan = get_physical_plan(latest).split("Exchange")[1]
    assert "Partial" in next(
        line for line in pre_shuffle_plan.splitlines() if "WindowGroupLimit" in line
    )


def test_changes_are_deduplicated_before_anti_join_with_stored_rows(spark, skewed):
    duplicates = skewed.select("key", F.lit("a file").alias("file_name"))
    raw = AppendTable(spark, create_scratch_folder(spark))
    raw.append(Redeliveries().unseen(duplicates.filter("key > 7"), raw, "key"), 0)
    new_changes = Redeliveries().unseen(duplicates, raw, "key")
    plan = get_physical_plan(new_changes)
    assert plan.index("LeftAnti") < plan.index("Partial")
    assert to_multiset(new_changes, "key") == to_multiset([(None,), (3,), (7,)])


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        for query in (orphan_references, upsert_outcomes):
            assert "note" not in get_physical_plan(query(spark, sample_data))
        plan = get_physical_plan(worst_rules_per_day(spark, sample_data))
    assert (
        plan.count("FileScan") == plan.count("EqualTo(event_type,flow_progress)") == 2
    )
    assert "message" not in plan
