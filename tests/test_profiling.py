"""Tests for exact profiling and the parallelism of its aggregations."""

import pytest
from pyspark.sql import functions as F

from lakelayers.operators import profiling
from tests.helpers import to_multiset, table


def get_stage_task_counts(spark, job_group: str) -> list[int]:
    """Return the number of completed tasks in each stage of a job group."""
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        info.numCompletedTasks
        for stage in stages
        if (info := tracker.getStageInfo(stage))
    ]


@pytest.mark.parametrize("size", [600, 1800])
def test_task_count_of_both_aggregation_stages_scales_with_table_size(
    spark, monkeypatch, size
):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 100, raising=False)
    df = spark.range(size, numPartitions=1).withColumn(
        "third", F.nullif(F.col("id") % 3, F.lit(0))
    )
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := f"profile of {size} rows"
    )
    try:
        profile = to_multiset(profiling.profile_candidate_keys(df, [["id"], ["third"]]))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    group_size = size // 3
    assert profile == to_multiset(
        [
            ("id", 0, size, 0, 0, 1),
            ("third", group_size, 2, 2, 2 * group_size, group_size),
        ]
    )
    assert (
        sum(
            task_count >= 2 * size / 100
            for task_count in get_stage_task_counts(spark, job_group)
        )
        == 2
    )


def test_equal_values_of_any_type_are_grouped_across_partitions(spark):
    numbers = [0.0, -0.0, float("nan"), float("nan"), None] * 4
    maps = [[("a", 1), ("b", 2)], [("b", 2), ("a", 1)]]
    rows = [
        (index, number, maps[index % 2], [index % 2])
        for index, number in enumerate(numbers)
    ]
    df = table(
        spark, "id int, number double, pairs map<string,int>, list array<int>", *rows
    )
    profile = profiling.profile_columns(df, df.columns)
    expected = [
        ("id", 0, 20, 1),
        ("number", 4, 2, 8),
        ("pairs", 0, 1, 20),
        ("list", 0, 2, 10),
    ]
    assert to_multiset(
        profile, "column_name", "null_rows", "distinct_values", "top_value_rows"
    ) == to_multiset(expected)
