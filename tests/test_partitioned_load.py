"""Tests for partitioned loads, which rewrite only the partitions that changed."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from lakelayers import Lake, Layer, TableLoad, TableSpec
from lakelayers.tables.partitioned import Partitions
from tests.helpers import to_multiset, land_rows, get_physical_plan, stopping

ORDERS = TableSpec("orders", ["id"], partition_by="id DIV 10")
CHANGE_SCHEMA = "id int, modifiedon int, v string"
DATASETS = ("scd1_orders", "bronze_orders", "silver_orders")


def load(lake, *rows, spec=ORDERS, schema=CHANGE_SCHEMA):
    land_rows(lake, spec.name, schema, *rows)
    return TableLoad(lake, spec).refresh()


def files(lake):
    return {file for name in DATASETS for file in lake.table(name).inputFiles()}


def filter_paths_by_partition(paths, partition):
    return {path for path in paths if f"/key_partition={partition}/" in path}


def test_rewrites_only_changed_partitions_and_checks_entire_layer(lake):
    load(lake, (1, 1, "a"), (11, 1, "b"), (12, 1, "c"), (None, 1, "n"))
    before = files(lake)
    results = load(lake, (11, 2, "new"), (12, 0, "late"), (25, 1, "d"))
    assert before - files(lake) == filter_paths_by_partition(before, 1)
    assert to_multiset(
        lake.table("silver_orders"), "id", "v", "row_count", "key_partition"
    ) == to_multiset(
        [
            (1, "a", 1, 0),
            (11, "new", 1, 1),
            (12, "c", 1, 1),
            (25, "d", 1, 2),
            (None, "n", 1, -1),
        ]
    )
    assert [count[1:] for count in results["silver"].counts] == [(4, 1), (5, 0)]

    before = files(lake)
    assert load(lake) == results
    assert files(lake) == before


@pytest.mark.parametrize(
    "silver",
    [Layer(), Layer(keys=["v"]), Layer(lambda df: df.filter("v = 'a'"))],
    ids=["stock", "another key", "a transform that empties partitions"],
)
def test_rows_and_counts_match_unpartitioned_load(lake, silver):
    choice = random.Random(7).choice
    specs = [replace(ORDERS, silver=silver), TableSpec("plain", ["id"], silver=silver)]
    for modifiedon, size in enumerate((0, 12, 3, 3)):
        rows = [
            (
                choice([None, -15, 1, 2, 11, 25, 38, 40]),
                modifiedon,
                choice(["a", "b", None]),
            )
            for _ in range(size)
        ]
        partitioned, unpartitioned = (
            load(lake, *rows, spec=spec)["silver"] for spec in specs
        )
        assert [count[1:] for count in partitioned.counts] == [
            count[1:] for count in unpartitioned.counts
        ]
        assert to_multiset(
            lake.table("silver_orders").drop("key_partition")
        ) == to_multiset(lake.table("silver_plain"))


def test_schema_evolution_applies_to_all_partitions(lake):
    load(lake, (1, 1, 5), (11, 1, 6), schema="id int, modifiedon int, v int")
    load(
        lake,
        (11, 2, "text", True),
        schema="id bigint, modifiedon int, v string, extra boolean",
    )
    for name in DATASETS:
        assert to_multiset(lake.table(name), "id", "v", "extra") == to_multiset(
            [(1, "5", None), (11, "text", True)]
        )


@pytest.mark.parametrize("folder", ["state/generation-0/scd1/partitions", "bronze"])
def test_restores_partition_emptied_by_failed_overwrite(lake, monkeypatch, folder):
    load(lake, (1, 1, "a"), (11, 1, "b"), (12, 1, "c"))
    unchanged_files = filter_paths_by_partition(files(lake), 0)
    with stopping(
        monkeypatch,
        Partitions,
        "replace",
        after=False,
        when=lambda *args, **kw: folder in str((args, kw)),
    ):
        load(lake, (11, 2, "new"))
    # Simulate an overwrite interrupted between the delete and the rename.
    lake.spark.range(0).write.parquet(
        f"{lake.folder('orders', folder)}/key_partition=1", mode="overwrite"
    )
    TableLoad(lake, ORDERS).refresh()
    for name in DATASETS:
        assert to_multiset(lake.table(name), "id", "v") == to_multiset(
            [(1, "a"), (11, "new"), (12, "c")]
        )
    assert unchanged_files <= files(lake)


def test_partitioning_change_requires_full_refresh(lake):
    load(lake, (1, 1, "a"), (11, 1, "b"), spec=TableSpec("orders", ["id"]))
    for spec, partitions in (
        (ORDERS, {(0,): 1, (1,): 1}),
        (replace(ORDERS, partition_by="id DIV 100"), {(0,): 2}),
    ):
        with pytest.raises(ValueError, match="must be rebuilt"):
            TableLoad(lake, spec).refresh()
        TableLoad(lake, spec).refresh(full=True)
        assert to_multiset(lake.table("silver_orders"), "key_partition") == partitions


def test_partition_expression_must_reference_only_key_columns(lake):
    with pytest.raises(AnalysisException, match="modifiedon"):
        load(
            lake,
            (1, 1, "a"),
            (11, 1, "b"),
            spec=replace(ORDERS, partition_by="modifiedon DIV 10"),
        )


def test_updates_move_rows_between_column_partitions_and_stale_changes_rewrite_nothing(
    lake,
):
    partitioned_by_value = replace(ORDERS, partition_by="v")
    initial_rows = [(1, 5, "007"), (2, 5, "7"), (3, 5, ""), (4, 5, "1/2")]
    load(lake, *initial_rows, spec=partitioned_by_value)
    before = files(lake)
    load(
        lake,
        (1, 4, "7"),
        (2, 5, "7"),
        (3, 6, "8"),
        (4, 6, "8"),
        spec=partitioned_by_value,
    )
    assert {
        path.rpartition("v=")[2].partition("/")[0] for path in before & files(lake)
    } == {"007", "7"}

    before = files(lake)
    load(lake, *initial_rows, spec=partitioned_by_value)
    assert files(lake) == before
    fresh_lake = Lake(lake.spark, lake.root, f"{lake.schema}_again")
    for df in (*map(lake.table, DATASETS), fresh_lake.table("silver_orders")):
        assert to_multiset(df, "id", "v") == to_multiset(
            [(1, "007"), (2, "7"), (3, "8"), (4, "8")]
        )


def test_dynamic_partition_pruning_skips_unchanged_partitions(lake):
    load(lake, (1, 1, "a"), (11, 1, "b"))
    load(lake, (11, 2, "c"))
    current = TableLoad(lake, ORDERS).current
    changed_df = current.partitions.only(current.read(), current.changed_since(1))
    assert "dynamicpruning" in get_physical_plan(changed_df)
    assert to_multiset(changed_df, "v") == {("c",): 1}
