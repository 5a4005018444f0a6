"""Validate estimates against exact results and models against held-out days."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from lakelayers import Layer, TableLoad, TableSpec, cli
from lakelayers.operators import estimates, key_search, suggestions
from lakelayers.operators.trends import predict_failure_probabilities
from lakelayers.queries import sizing
from lakelayers.queries.inputs import DAILY_CHECKS_SQL, ENTRY_VERDICTS_SQL
from lakelayers.queries.reports import TRAINING_END, rule_failure_prediction
from lakelayers.queries.rules import suggest_quality_rules
from lakelayers.tables.scratch import materialize
from tests.helpers import to_multiset, settings, table
from tests.sql_comparison import connect


def exact(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def test_approx_key_growth_is_close_to_exact_counts(spark, data_dir):
    keys_by_partition = defaultdict(list)
    for row in exact(
        data_dir, "SELECT year, month, day, first_id, second_id FROM landing_entries"
    ):
        keys_by_partition[row[:3]].append(row[3:])
    estimated = sorted(sizing.approx_key_growth(spark, data_dir).collect())
    assert [row[:4] for row in estimated] == sorted(
        (*partition, len(keys)) for partition, keys in keys_by_partition.items()
    )
    cumulative_keys = set()
    for row in estimated:
        cumulative_keys |= set(keys_by_partition[row[:3]])
        assert row.day_keys == pytest.approx(
            len(set(keys_by_partition[row[:3]])), rel=0.03
        )
        assert row.total_keys == pytest.approx(len(cumulative_keys), rel=0.03)


def test_landing_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    lags = defaultdict(list)
    for name in ("entries", "accounts"):
        from_clause = f"landing_{name} JOIN landing_files USING (source_uri)"
        sql = f"SELECT arrival, epoch_us(landed_at) - epoch_us(modifiedon) FROM {from_clause}"
        for arrival, lag in exact(data_dir, sql):
            if lag is not None:
                lags[name, arrival].append(lag / 1e6)
    estimated = sizing.approx_landing_lag(spark, data_dir).collect()
    assert {row[:2]: row.row_total for row in estimated} == {
        group: len(values) for group, values in lags.items()
    }
    for row in estimated:
        values = sorted(lags[row[:2]])
        for quantile, lag in zip((0.5, 0.9, 0.99), row[3:]):
            assert lag in values
            lower_rank = bisect_left(values, lag) / len(values)
            upper_rank = bisect_right(values, lag) / len(values)
            assert lower_rank - 0.002 <= quantile <= upper_rank + 0.002


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    counts = Counter(exact(data_dir, "SELECT first_id, second_id FROM landing_entries"))
    hot_keys = [
        (*key, row_count, counts.total())
        for key, row_count in counts.items()
        if 100 * row_count >= counts.total()
    ]
    assert hot_keys
    assert to_multiset(sizing.approx_hot_keys(spark, data_dir)) == to_multiset(hot_keys)


def test_detects_hot_key_at_threshold_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id < 500 THEN NULL WHEN id < 999 THEN -1 ELSE id END AS key"
    df = spark.range(50_000, numPartitions=7).selectExpr(key_expr)
    assert estimates.find_hot_keys(df, ["key"]).collect() == [(None, 500, 50_000)]


def test_sampled_failure_rates_are_close_to_exact_rates(spark, data_dir):
    from_clause = f"landing_entries, {ENTRY_VERDICTS_SQL}"
    sql = f"SELECT expectation, count(*), avg((NOT passed)::INT) FROM {from_clause} GROUP BY ALL"
    sampled = {
        row.expectation: row
        for row in sizing.sampled_rule_rates(spark, data_dir).collect()
    }
    for name, total, rate in exact(data_dir, sql):
        sample_size = sampled[name].sampled_rows
        assert abs(sample_size - total / 10) <= 4 * math.sqrt(total * 0.09)
        assert abs(sampled[name].failure_rate - rate) <= 4 * math.sqrt(
            rate * (1 - rate) / sample_size
        )


def test_duplicates_are_sampled_independently_and_consistently_across_partitionings(
    spark,
):
    duplicates_df = materialize(
        spark.range(20_000, numPartitions=5).select(F.lit("same").alias("value"))
    )
    sample_size = estimates.sample_stored_rows(duplicates_df, 10).count()
    assert sample_size == pytest.approx(2000, abs=250)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert estimates.sample_stored_rows(duplicates_df, 10).count() == sample_size


def test_predictions_beat_the_base_rate_on_held_out_days(spark, sample_data):
    checks = exact(
        sample_data,
        f"SELECT dataset, expectation, execution_date, failed > 0 FROM {DAILY_CHECKS_SQL}",
    )
    base_rate = fmean(check[3] for check in checks if check[2] < TRAINING_END)
    predictions = rule_failure_prediction(spark, sample_data).collect()
    assert to_multiset(row[:4] for row in predictions) == to_multiset(
        check for check in checks if check[2] >= TRAINING_END
    )
    assert all(0 <= row.failure_chance <= 1 for row in predictions)
    brier_score = fmean((row.failure_chance - row.failed) ** 2 for row in predictions)
    assert brier_score < 0.7 * fmean(
        (base_rate - row.failed) ** 2 for row in predictions
    )


@pytest.mark.parametrize("train_before", [dt.date(2024, 1, 5), dt.date(2023, 1, 1)])
def test_predictions_have_no_same_day_label_leakage(spark, train_before):
    def predict(failure_counts):
        rows = [
            ("d", "rule", dt.date(2024, 1, day), 9, failed)
            for day, failed in enumerate(failure_counts, 1)
        ]
        schema = "dataset string, expectation string, execution_date date, passed_records bigint, failed_records bigint"
        return to_multiset(
            predict_failure_probabilities(table(spark, schema, *rows), train_before),
            "execution_date",
            "failure_chance",
        )

    assert predict([0, 1, 1, 0, 1, 0]) == predict([0, 1, 1, 0, 1, 5])


def test_suggestions_include_ledger_keys_and_have_low_failure_rates(spark, sample_data):
    suggested_rules = suggest_quality_rules(spark, sample_data).collect()
    assert {(row.table_name, row.kind, row.columns) for row in suggested_rules} >= {
        ("entries", "key", "first_id,second_id"),
        ("entries", "tie_break", "rev"),
        ("entries", "accepted_values", "status"),
        ("entries", "range", "amount"),
        ("accounts", "key", "id"),
        ("accounts", "pattern", "address.postcode"),
    }
    assert all(
        row.failed_records < 0.06 * row.passed_records for row in suggested_rules
    )


def test_suggestions_for_edge_case_tables_account_for_every_row(spark, odd_data):
    suggested_rules = suggest_quality_rules(spark, odd_data).collect()
    totals = {
        (row.table_name, row.passed_records + row.failed_records)
        for row in suggested_rules
    }
    assert totals == {("entries", 400), ("accounts", 200)}


def test_load_with_suggested_rules_quarantines_injected_errors(spark, lake):
    changes = spark.range(1000).selectExpr(
        "id % 100 AS shop_id",
        "concat('L', id DIV 100 % 5) AS line_no",
        "id AS modifiedon",
        "CASE WHEN id = 901 THEN 'Open ' WHEN id % 2 = 0 THEN 'open' ELSE 'won\\'t fix' END AS `order status`",
        """CASE id WHEN 902 THEN -5 WHEN 903 THEN 1e9 WHEN 904 THEN NULL WHEN 905 THEN double('nan')
                   ELSE 1 + id % 70 END AS price""",
        "if(id = 906, 'n/a', concat('AB-', id)) AS label",
    )
    key, *rules = suggestions.suggest(changes)
    assert key.columns == ("shop_id", "line_no")
    silver = Layer(rules={rule.name: rule.condition for rule in rules}, quarantine=True)
    spec = TableSpec("t", key.columns, silver=silver)
    load = TableLoad(lake, spec)
    load.backfill(changes)
    load.refresh()
    assert to_multiset(lake.table("quarantine_silver_t"), "modifiedon") == to_multiset(
        zip(range(901, 907))
    )
    assert suggestions.evaluate_suggestions(
        changes.limit(0), suggestions.suggest(changes.limit(0))
    ).isEmpty()


def test_infers_key_preceded_by_unrelated_id_columns(spark, monkeypatch):
    monkeypatch.setattr(key_search, "_SKETCHES_PER_SCAN", 10)
    non_key_exprs = (f"id % 2 AS other_{index}_id" for index in range(3))
    changes = spark.range(1000).selectExpr(
        *non_key_exprs, "id DIV 10 AS order_id", "id % 10 AS line_no"
    )
    assert suggestions.suggest(changes)[0].columns == ("order_id", "line_no")


@pytest.mark.parametrize(
    ("parts", "others", "records"),
    [
        (
            [f"id DIV {10**n} % 10 AS part{n}_id" for n in range(4)],
            ["id AS modifiedon"],
            10_000,
        ),
        ([f"chr(65 + id DIV {10**n} % 10) AS part{n}" for n in range(4)], [], 10_000),
        (
            ["id DIV 5 AS order_id", "id % 5 AS line"],
            ["id AS modifiedon", "hash(id) % 50 AS size"],
            10_000,
        ),
        (
            ["id DIV 10 AS order_id", "1 + id % 5 AS line"],
            ["id AS modifiedon", "hash(id) % 3 AS state"],
            5000,
        ),
        (
            ["id DIV 10 AS order_id", "chr(65 + id % 5) AS size"],
            ["id DIV 5 AS modifiedon"],
            5000,
        ),
    ],
    ids=[
        "four identifiers",
        "four plain texts",
        "a line",
        "a line with versions",
        "rows that change together",
    ],
)
def test_infers_composite_keys_and_counts_for_any_key_length_and_column_names(
    spark, parts, others, records
):
    changes = spark.range(10_000).selectExpr(*parts, *others)
    key = suggestions.suggest(changes)[0]
    assert (key.columns, key.distinct_keys, key.colliding_rows) == (
        tuple(changes.columns[: len(parts)]),
        records,
        0,
    )


def test_suggests_no_key_when_all_candidates_have_collisions(spark):
    changes = spark.range(1000).selectExpr(
        "id DIV 5 AS order_id", "id / 7 AS weight", "1 AS modifiedon"
    )
    suggested_rules = suggestions.suggest(changes)
    assert "key" not in {suggestion.kind for suggestion in suggested_rules}
    assert suggestions.render_table_spec("t", suggested_rules).startswith(
        "# No key fits"
    )


def test_suggests_pattern_rule_for_long_codes(spark):
    changes = spark.range(500).selectExpr(
        "id", "concat(repeat('AB', 50), '-', id) AS label"
    )
    assert "pattern label" in {
        suggestion.name for suggestion in suggestions.suggest(changes)
    }


def test_cli_suggest_prints_loadable_table_spec(spark, lake, capsys):
    changes = spark.range(500).selectExpr(
        "id % 100 AS shop_id", "id AS changed", "'won\\'t fix' AS status"
    )
    changes.write.parquet(lake.landing_folder("shops"))
    cli.main(
        [
            "suggest",
            "shops",
            "--files",
            lake.landing_folder("shops"),
            "--sequence",
            "changed",
        ]
    )
    spec = eval(capsys.readouterr().out, {"TableSpec": TableSpec, "Layer": Layer})
    assert "accepted_values status" in spec.silver.rules
    assert {
        count[1:] for count in TableLoad(lake, spec).refresh()["silver"].counts
    } == {(100, 0)}
