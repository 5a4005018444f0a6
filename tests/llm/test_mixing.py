import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakelayers.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from lakelayers.llm.queries import source_schedule
from tests.helpers import (
    to_multiset,
    largest_task_share,
    get_physical_plan,
    settings,
    table,
)


def make_corpus(spark, sizes: dict):
    return table(
        spark, "doc_id bigint, source string", *enumerate(Counter(sizes).elements())
    )


def reference_schedule(weights: dict, block_counts: dict) -> list[str]:
    """Assign slots by earliest deadline first, stopping when an exhausted source is selected."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    order, scheduled_counts = [], Counter()
    while True:
        eligible = [
            source
            for source in sorted(shares)
            if math.floor(scheduled_counts[source] / shares[source]) <= len(order)
        ]
        source = min(
            eligible,
            key=lambda source: math.ceil(
                (scheduled_counts[source] + 1) / shares[source]
            ),
        )
        if scheduled_counts[source] == block_counts[source]:
            return order
        order.append(source)
        scheduled_counts[source] += 1


def square_root_targets(sizes: dict) -> Counter:
    scale = sum(sizes.values()) / math.fsum(map(math.sqrt, sizes.values()))
    return Counter(
        {
            source: min(size, round(scale * math.sqrt(size)))
            for source, size in sizes.items()
        }
    )


@pytest.mark.parametrize("block_size, epochs", [(1, 1), (4, 3)])
def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(
    spark, block_size, epochs
):
    weights = {"a": 47, "b": 2, "c": 2, "d": 3, "e": 13}
    sizes = {"a": 900, "b": 50, "c": 31, "d": 200, "e": 400}
    scheduled_rows = schedule_sources(
        make_corpus(spark, sizes), weights, block_size=block_size, epochs=epochs
    ).collect()
    selected_rows = sorted(
        (row for row in scheduled_rows if row.selected), key=lambda row: row.position
    )
    expected = reference_schedule(
        weights, {source: size * epochs // block_size for source, size in sizes.items()}
    )

    assert [row.source for row in selected_rows] == [
        source for source in expected for _ in range(block_size)
    ]
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert (
        len({(row.doc_id, row.epoch) for row in scheduled_rows})
        == len(scheduled_rows)
        == epochs * sum(sizes.values())
    )
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)
    scheduled_counts = Counter()
    for n_slots, row in enumerate(selected_rows[::block_size], 1):
        scheduled_counts[row.source] += 1
        assert all(
            abs(scheduled_counts[source] - Fraction(n_slots * weight, 67)) < 1
            for source, weight in weights.items()
        )


def test_large_source_avoids_skew_and_order_is_independent_of_partitioning(spark):
    docs_df = make_corpus(spark, {"hot": 3000, "cold": 100})
    weights = {"hot": 0.7, "cold": 0.3}
    order = [row.doc_id for row in mix_sources(docs_df, weights).collect()]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert largest_task_share(schedule_sources(docs_df, weights)) < 1.3 / 16
        assert [
            row.doc_id for row in mix_sources(docs_df.repartition(5), weights).collect()
        ] == order
    assert sum(doc_id >= 3000 for doc_id in order) == 100 and len(
        order
    ) == pytest.approx(100 / 0.3, abs=4)


@pytest.mark.parametrize("unit", [1 / 7, 0.1, 1_000_000_000])
def test_simple_weight_ratios_yield_exact_shares_at_any_scale(spark, unit):
    schedule_df = schedule_sources(
        make_corpus(spark, dict.fromkeys("abc", 4)),
        {"a": unit, "b": 2 * unit, "c": 4 * unit},
    )
    assert to_multiset(schedule_df, "source", "target_share") == {
        ("a", 1 / 7): 4,
        ("b", 2 / 7): 4,
        ("c", 4 / 7): 4,
    }


def test_null_ids_do_not_cause_partition_skew(spark):
    docs_df = spark.range(3000).selectExpr(
        "IF(id < 2000, NULL, id) AS doc_id", "'a' AS source", "string(id) AS text"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        schedule_df = schedule_sources(docs_df, {"a": 1})
        assert largest_task_share(schedule_df) < 1.3 / 16
        assert to_multiset(schedule_df, "position") == to_multiset(zip(range(3000)))


def test_handles_null_unlisted_zero_weight_and_missing_sources(spark):
    rows = [
        *[(1, "a", None, 1)] * 2,
        (None, None, "", 2),
        (2, "other", "x" * 200_000, 3),
        (3, "off", "", 4),
    ]
    docs_df = table(
        spark, "doc_id bigint, source string, position string, row int", *rows
    )
    mixed_rows = mix_sources(
        docs_df, {"a": 1, None: 1, "off": 0, "absent": 5}
    ).collect()
    assert to_multiset(mixed_rows) == to_multiset(rows[:4]) and [
        row.source == "a" for row in mixed_rows
    ] == [True, False, True, False]
    assert to_multiset(
        schedule_sources(docs_df, {}), "position", "selected", "target_share"
    ) == {(None, False, 0.0): 5}
    assert (
        mix_sources(
            docs_df.limit(0), compute_temperature_weights(docs_df.limit(0))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        schedule_sources(docs_df, {"a": float("nan")})


def test_temperature_weights_downsample_large_sources_and_preserve_small_ones(spark):
    docs_df = make_corpus(
        spark, {"hot": 900, "cold": 81, "tiny": 5, "tinier": 4, None: 7}
    )
    assert dict(compute_temperature_weights(docs_df).collect()) == {
        "hot": 652,
        "cold": 81,
        "tiny": 5,
        "tinier": 4,
        None: 7,
    }


def test_thousands_of_small_sources_each_meet_target_share(spark):
    source_expr = "IF(id < 3000, 'hot', concat('small', id % 2500)) AS source"
    docs_df = spark.range(9000).selectExpr("id AS doc_id", source_expr)
    scheduled_rows = schedule_sources(
        docs_df, compute_temperature_weights(docs_df)
    ).collect()
    expected = square_root_targets(Counter(row.source for row in scheduled_rows))
    selected_rows = sorted(
        (row for row in scheduled_rows if row.selected), key=lambda row: row.position
    )
    total = expected.total()

    assert (
        Counter(row.source for row in selected_rows[:total]) == expected
        and expected["hot"] == 126
    )
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    scheduled_counts = Counter()
    for row in selected_rows:
        share = Fraction(expected[row.source], total)
        assert row.target_share == float(share)
        assert (
            row.position * share - 1
            < scheduled_counts[row.source]
            < (row.position + 1) * share
        )
        scheduled_counts[row.source] += 1


def test_rare_and_null_sources_meet_target_counts(spark):
    sizes = {"hot": 7993, "warm": 2000, "rare": 4, None: 3}
    docs_df = make_corpus(spark, sizes)
    expected = square_root_targets(sizes)
    source_order = [
        row.source
        for row in mix_sources(docs_df, compute_temperature_weights(docs_df)).collect()
    ]
    assert Counter(source_order[: expected.total()]) == expected and (
        expected["rare"],
        expected[None],
    ) == (4, 3)


@pytest.mark.parametrize("weights", [{"a": 99_999, "b": 2}, {"a": math.pi, "b": 1e-4}])
def test_small_weights_are_not_rounded(spark, weights):
    scheduled_rows = schedule_sources(
        make_corpus(spark, {"a": 3, "b": 1}), weights
    ).collect()
    share = weights["b"] / sum(weights.values())
    (low_weight_row,) = (row for row in scheduled_rows if row.source == "b")
    assert low_weight_row.target_share == pytest.approx(
        share, rel=1e-12
    ) and low_weight_row.deadline == math.ceil(1 / share)


def test_schedule_is_earliest_deadline_first_for_many_skewed_sources(spark):
    sizes = {f"s{rank}": 2500 // rank**2 + rank % 7 for rank in range(1, 41)}
    weights_df = table(spark, "source string, weight bigint", *sizes.items())
    mixed_rows = mix_sources(make_corpus(spark, sizes), weights_df).collect()
    assert [row.source for row in mixed_rows] == reference_schedule(sizes, sizes)


def test_schedules_all_sample_documents_without_python_udfs(spark, sample_data):
    schedule_df = source_schedule(spark, sample_data)
    assert not any(
        operator in get_physical_plan(schedule_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    n_docs = spark.read.parquet(f"{sample_data}/documents.parquet").count()
    assert tuple(
        schedule_df.select(F.count("*"), F.count_distinct("position")).first()
    ) == (n_docs, n_docs)
