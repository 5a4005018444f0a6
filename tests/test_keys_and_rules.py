"""Tests for duplicate detection and data quality rule counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakelayers.operators.duplicates import (
    deduplicate_by_key,
    find_duplicate_keys,
    with_row_count,
)
from lakelayers.operators.integrity import diff_tables
from lakelayers.operators.rules import (
    count_key_rules,
    count_rules,
    build_key_rules,
    split_by_rules,
    write_with_rule_counts,
)
from tests.helpers import (
    to_multiset,
    get_physical_plan,
    settings,
    count_shuffles,
    table,
)

KEYS = ["first_id", "second_id"]
ROWS_WITH_COUNTS = [
    (1, "a", 10, 3),
    (1, "a", 11, 3),
    (1, "a", 11, 3),
    (1, "b", 12, 1),
    (2, "a", None, 1),
    (None, "a", 13, 1),
    (None, "a", 14, 1),
]
EXPECTED_KEY_COUNTS = [
    ("not null first_id,second_id", 5, 2),
    ("unique first_id,second_id", 4, 3),
]


@pytest.fixture
def rows(spark):
    return table(
        spark,
        "first_id bigint, second_id string, v int",
        *(row[:3] for row in ROWS_WITH_COUNTS)
    )


def discard(rows):
    rows.write.save(format="noop", mode="overwrite")


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("expect_unique", [False, True])
def test_duplicates_are_flagged_and_null_keys_count_as_unique(
    spark, rows, threshold, expect_unique
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert to_multiset(
            with_row_count(rows, KEYS, expect_unique=expect_unique)
        ) == to_multiset(ROWS_WITH_COUNTS)


def test_existing_row_count_column_is_replaced(rows):
    assert to_multiset(
        with_row_count(rows.withColumn("row_count", F.lit(9)), KEYS)
    ) == to_multiset(ROWS_WITH_COUNTS)


def test_with_row_count_skips_join_for_unique_keys(spark):
    flagged_df = with_row_count(spark.range(10), ["id"], expect_unique=True)
    assert "Join" not in get_physical_plan(flagged_df)
    assert to_multiset(flagged_df, "row_count") == {(1,): 10}


def test_column_names_with_dots_and_spaces_are_supported(spark):
    df = table(spark, "`a.b` int, `c d` int", (1, 2), (1, 3))
    assert to_multiset(with_row_count(df, ["a.b"])) == to_multiset(
        [(1, 2, 2), (1, 3, 2)]
    )
    assert to_multiset(deduplicate_by_key(df, ["a.b"], ["c d"])) == to_multiset(
        [(1, 2, 2)]
    )


def test_deduplication_groups_null_keys_and_keeps_one_row_per_key(rows):
    deduplicated = deduplicate_by_key(rows, KEYS).collect()
    assert {row[:3] for row in deduplicated} <= {row[:3] for row in ROWS_WITH_COUNTS}
    assert sorted(row.row_count for row in deduplicated) == [1, 1, 2, 3]
    assert to_multiset(find_duplicate_keys(rows, KEYS, order_by=["v"])) == to_multiset(
        [(1, "a", 10, 3), (None, "a", 13, 2)]
    )
    assert to_multiset(find_duplicate_keys(rows.drop("v"), KEYS)) == to_multiset(
        [(1, "a", 3), (None, "a", 2)]
    )


def test_key_rule_counts_match_with_and_without_flagging_rows(rows):
    assert to_multiset(
        count_rules(with_row_count(rows, KEYS), build_key_rules(KEYS))
    ) == to_multiset(EXPECTED_KEY_COUNTS)
    assert to_multiset(count_key_rules(rows, KEYS)) == to_multiset(EXPECTED_KEY_COUNTS)
    assert "Join" not in get_physical_plan(count_key_rules(rows, KEYS))


def test_null_condition_fails_rule_and_empty_input_yields_zero_counts(rows):
    rules = {"big": "v > 11", "any": F.lit(True)}
    for input_df, expected in (
        (rows, [("big", 3, 4), ("any", 7, 0)]),
        (rows.limit(0), [("big", 0, 0), ("any", 0, 0)]),
    ):
        assert count_rules(input_df, rules).collect() == expected
        assert write_with_rule_counts(input_df, rules, discard) == expected
    assert count_shuffles(count_rules(rows, rules, by=["second_id"])) == 1


def test_retried_task_is_counted_once(spark):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if value % 1000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up task failure")
        return value

    df = spark.range(2000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("id")
    )
    assert write_with_rule_counts(df, {"low": "id < 500"}, discard) == [
        ("low", 500, 1500)
    ]


def test_split_by_rules_lists_failed_rules_in_declaration_order(rows):
    valid_df, invalid_df = split_by_rules(
        rows, {"valued": "v > 10", "first": "first_id = 1"}
    )
    assert to_multiset(valid_df, "v") == {(11,): 2, (12,): 1}
    expected = [(10, "valued"), (None, "valued,first"), (13, "first"), (14, "first")]
    assert to_multiset(invalid_df, "v", "failed_rules") == to_multiset(expected)


def test_diff_tables_compares_common_columns_with_null_safe_equality(spark):
    old_df = table(
        spark,
        "id int, a string, b int",
        (None, None, 1),
        (1, None, 1),
        (2, "x", 2),
        (3, None, None),
    )
    new_df = table(
        spark,
        "b int, id int, a string, extra int",
        (1, None, None, 9),
        (2, 1, "", 9),
        (2, 2, "x", 9),
    )
    assert to_multiset(diff_tables(old_df, new_df, ["id"])) == to_multiset(
        [(1, "changed", "a,b"), (3, "only_old", None)]
    )
    assert to_multiset(diff_tables(new_df, old_df, ["id"])) == to_multiset(
        [(1, "changed", "b,a"), (3, "only_new", None)]
    )
