"""Queries that apply data quality rules to the entries table, trace failures and suggest new rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.paths import file_name
from lakelayers.operators import profiling, ranges, suggestions
from lakelayers.operators.rules import (
    count_rules,
    get_latest_failures,
    write_with_rule_counts,
)
from lakelayers.operators.unions import union_with_label
from lakelayers.plans.ledger import ENTRIES, ENTRY_RULES, TABLES
from lakelayers.queries.inputs import (
    CURRENT_ENTRIES_SQL,
    ENTRY_COLUMNS,
    ENTRY_VALUES,
    ENTRY_VERDICTS_SQL,
    FILE_NAME_SQL,
    NEWEST_FIRST_SQL,
    current_rows,
    read_feed,
)
from lakelayers.sources.landing import DELIVERY_COLUMNS
from lakelayers.sources.literals import create_literal_df
from lakelayers.tables.scratch import create_scratch_folder

_PROFILE_COLUMNS = (*ENTRIES.keys, "modifiedon", *ENTRY_VALUES)
_TEXT_COLUMNS = ("second_id", "status", "note")
_DRIFT_COLUMNS = ("second_id", "status", "quantity")


def custom_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current entries, including failing rows, and collect per-rule pass/fail counts during the write."""
    entries_df = current_rows(spark, data_dir, ENTRIES).select(*ENTRY_COLUMNS)
    output_path = f"{create_scratch_folder(spark)}/checked_entries"
    rule_counts = write_with_rule_counts(
        entries_df, ENTRY_RULES, lambda df: df.write.parquet(output_path)
    )
    return create_literal_df(
        spark,
        rule_counts,
        "expectation string, passed_records bigint, failed_records bigint",
    )


CUSTOM_RULE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS expectation, count(*) FILTER ({condition}) AS passed_records,
           count(*) - passed_records AS failed_records
    FROM {CURRENT_ENTRIES_SQL}""" for name, condition in ENTRY_RULES.items())


def failures_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule failures per landing file to identify faulty exports."""
    failed_count = F.col("failed_records")
    total_count = F.col("passed_records") + failed_count
    return (
        count_rules(read_feed(spark, data_dir, ENTRIES), ENTRY_RULES, by=["source_uri"])
        .filter(failed_count > 0)
        .select(
            "source_uri",
            "expectation",
            file_name(F.col("source_uri")).alias("file_name"),
            failed_count,
            total_count.alias("file_rows"),
            (2 * failed_count > total_count).alias("mostly_failed"),
        )
    )


FAILURES_BY_SOURCE_FILE_SQL = f"""
SELECT source_uri, expectation, {FILE_NAME_SQL} AS file_name, count(*) FILTER (NOT passed) AS failed_records,
       count(*) AS file_rows, 2 * failed_records > file_rows AS mostly_failed
FROM landing_entries, {ENTRY_VERDICTS_SQL} GROUP BY source_uri, expectation HAVING failed_records > 0
"""


def newest_failing_rows(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the most recently modified current entries that fail each rule, as examples for the source owner."""
    failures_df = get_latest_failures(
        current_rows(spark, data_dir, ENTRIES),
        ENTRY_RULES,
        ENTRIES.versioning.order,
        top_n,
    )
    detail_columns = (
        "modifiedon",
        "account_id",
        "status",
        "quantity",
        "amount",
        "source_uri",
    )
    return failures_df.select("expectation", "place", *ENTRIES.keys, *detail_columns)


NEWEST_FAILING_ROWS_SQL = f"""
SELECT expectation, (row_number() OVER (PARTITION BY expectation ORDER BY {NEWEST_FIRST_SQL}))::INT AS place,
       first_id, second_id, modifiedon, account_id, status, quantity, amount, source_uri
FROM {CURRENT_ENTRIES_SQL}, {ENTRY_VERDICTS_SQL} WHERE NOT passed QUALIFY place <= 20
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the entry columns before and after the upsert to help choose rules."""
    layer_dfs = {
        "raw": read_feed(spark, data_dir, ENTRIES),
        "bronze": current_rows(spark, data_dir, ENTRIES),
    }
    return union_with_label(
        {
            layer: profiling.profile_columns(df, _PROFILE_COLUMNS)
            for layer, df in layer_dfs.items()
        },
        "layer",
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS column_name, count(*) AS row_total, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows,
           {f"count(*) FILTER ({name} = '')" if name in _TEXT_COLUMNS else "NULL::BIGINT"} AS empty_rows,
           {f"max(length({name}))" if name in _TEXT_COLUMNS else "NULL"}::INT AS max_length
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies FROM {relation})"""
    for layer, relation in (("raw", "landing_entries"), ("bronze", CURRENT_ENTRIES_SQL))
    for name in _PROFILE_COLUMNS
)


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in codes, statuses and quantities between the first batch and each later one."""
    return profiling.measure_value_drift(
        read_feed(spark, data_dir, ENTRIES), _DRIFT_COLUMNS, "arrival"
    )


VALUE_DRIFT_SQL = " UNION ALL ".join(f"""
    SELECT later AS arrival, '{name}' AS column_name, sum(abs(now / now_total - before / before_total)) / 2 AS distance,
           count(*) FILTER (before = 0) AS new_values,
           coalesce(sum(now) FILTER (before = 0), 0)::BIGINT AS new_value_rows
    FROM (
        SELECT later, count(*) FILTER (arrival = later) AS now, count(*) FILTER (arrival < later) AS before,
               sum(now) OVER (PARTITION BY later) AS now_total, sum(before) OVER (PARTITION BY later) AS before_total
        FROM (SELECT DISTINCT arrival AS later, min(arrival) OVER () AS baseline FROM landing_entries)
        JOIN landing_entries ON later > baseline AND arrival IN (later, baseline)
        GROUP BY later, {name}
    )
    GROUP BY later""" for name in _DRIFT_COLUMNS)


def learned_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the expected amount range per status from the first batch and validate later batches against it."""
    entries_df = read_feed(spark, data_dir, ENTRIES)
    is_first_batch = F.col("arrival") == F.lit(
        entries_df.select(F.min("arrival")).first()[0]
    )
    bounds = ranges.learn_ranges(
        entries_df.filter(is_first_batch), "amount", by="status"
    )
    return ranges.check_ranges(
        entries_df.filter(~is_first_batch),
        bounds,
        "amount",
        by="status",
        delivery="arrival",
    )


LEARNED_RANGE_RULES_SQL = """
WITH training AS (
    SELECT status, amount FROM landing_entries
    WHERE arrival = (SELECT min(arrival) FROM landing_entries) AND amount IS NOT NULL
), bounds AS (
    SELECT status, grouping(status) = 1 AS fallback, count(*) AS n,
           list(amount ORDER BY amount)[(n + 99) // 100] AS low,
           list(amount ORDER BY amount)[(99 * n + 99) // 100] AS high
    FROM training GROUP BY ROLLUP (status)
), later AS (
    SELECT arrival, landed.status, amount,
           coalesce(own.low, (SELECT low FROM bounds WHERE fallback)) AS lower_bound,
           coalesce(own.high, (SELECT high FROM bounds WHERE fallback)) AS upper_bound
    FROM landing_entries landed
    LEFT JOIN (SELECT * FROM bounds WHERE NOT fallback AND n >= 20) own ON own.status IS NOT DISTINCT FROM landed.status
    WHERE arrival > (SELECT min(arrival) FROM landing_entries)
)
SELECT arrival, status, lower_bound, upper_bound,
       count(*) FILTER (amount BETWEEN lower_bound AND upper_bound) AS passed_records,
       count(*) - passed_records AS failed_records
FROM later GROUP BY arrival, status, lower_bound, upper_bound
"""


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a key, tie-breaker and rules for each feed from its data alone, with current pass/fail counts."""
    suggestions_by_table = {}
    for spec in TABLES:
        feed_df = read_feed(spark, data_dir, spec).drop(
            *DELIVERY_COLUMNS, "source_uri", "arrival"
        )
        suggestions_by_table[spec.name] = suggestions.evaluate_suggestions(
            feed_df, suggestions.suggest(feed_df)
        )
    return union_with_label(suggestions_by_table, "table_name")
