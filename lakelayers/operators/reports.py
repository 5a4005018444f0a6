"""Data quality reports built from rule results.

Every report pre-aggregates the results to a few rows per rule and day before any shuffle. Windows
then run over one rule's days, so their size scales with the number of days rather than events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.functions.rule_names import (
    CHECKED_LAYERS,
    DATASET_NAME,
    NOT_NULL_RULE,
    RULE_NAME,
    UNIQUE_RULE,
    rule_layer,
    rule_status,
    substring_after,
)
from lakelayers.tables.scratch import materialize

RULE_KEY_COLUMNS = ("dataset", "expectation")
CHECK_KEY_COLUMNS = (*RULE_KEY_COLUMNS, "execution_date")

_RANKING_SHARDS = 1024


def daily_totals(results: DataFrame) -> DataFrame:
    """Sum passed and failed records per check (one rule on one day). The output can be re-aggregated."""
    return results.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.sum("passed_records").alias("passed_records"),
        F.sum("failed_records").alias("failed_records"),
    )


def daily_report(results: DataFrame) -> DataFrame:
    """Report pass/fail status per dataset, rule and day. Same-day runs are summed, and any failure fails the day."""
    rule_name = F.col("expectation")
    return daily_totals(results).select(
        "dataset",
        rule_layer(rule_name).alias("layer"),
        rule_name,
        substring_after(rule_name, "-").alias("expectation_short"),
        "execution_date",
        rule_status(F.col("failed_records")).alias("status"),
        F.col("passed_records").alias("passing_records"),
        F.col("failed_records").alias("failing_records"),
    )


def last_run_report(results: DataFrame) -> DataFrame:
    """Return the latest result per rule and day, with an ``evaluations`` count and a ``recovered`` flag."""
    # Break timestamp ties by keeping the result with the most failures.
    worst_result = F.max(F.struct("failed_records", "passed_records"))
    evaluations_df = results.groupBy(*CHECK_KEY_COLUMNS, "timestamp").agg(
        worst_result.alias("worst")
    )
    daily_df = evaluations_df.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.max_by("worst", "timestamp").alias("last"),
        F.count("*").alias("evaluations"),
        F.max("worst.failed_records").alias("most_failures"),
    )
    latest_failures = F.col("last.failed_records")
    return daily_df.select(
        *CHECK_KEY_COLUMNS,
        rule_status(latest_failures).alias("status"),
        F.col("last.passed_records").alias("passing_records"),
        latest_failures.alias("failing_records"),
        "evaluations",
        ((latest_failures == 0) & (F.col("most_failures") > 0)).alias("recovered"),
    )


def rolling_pass_rate(results: DataFrame, days: int = 7) -> DataFrame:
    """Compute each rule's daily pass rate and its rolling rate over the ``days`` calendar days ending that day."""
    passed = F.col("passed_records")
    total = passed + F.col("failed_records")
    window = (
        Window.partitionBy(*RULE_KEY_COLUMNS)
        .orderBy(F.unix_date("execution_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals(results).select(
        *CHECK_KEY_COLUMNS,
        F.try_divide(passed, total).alias("pass_rate"),
        F.try_divide(F.sum(passed).over(window), F.sum(total).over(window)).alias(
            f"pass_rate_{days}d"
        ),
        F.count("*").over(window).alias("days_reported"),
    )


def failure_streaks(results: DataFrame) -> DataFrame:
    """Find streaks of failing days per rule. A passing day ends a streak; a day without results does not."""
    is_failing = F.col("failed_records") > 0
    rule_window = Window.partitionBy(*RULE_KEY_COLUMNS).orderBy("execution_date")
    streak_cols = {
        "passes_so_far": F.count_if(~is_failing).over(rule_window),
        "next_date": F.lead("execution_date").over(rule_window),
    }
    return (
        daily_totals(results)
        .withColumns(streak_cols)
        .filter(is_failing)
        .groupBy(*RULE_KEY_COLUMNS, "passes_so_far")
        .agg(
            F.min("execution_date").alias("first_date"),
            F.max("execution_date").alias("last_date"),
            F.count("*").alias("failing_days"),
            F.sum("failed_records").alias("failing_records"),
            F.max_by("next_date", "execution_date").alias("recovered_on"),
        )
        .drop("passes_so_far")
    )


def quality_rollup(results: DataFrame) -> DataFrame:
    """Aggregate check and record counts at four grains: ``dataset``, ``day``, ``layer`` and ``all``."""
    layer = F.col("layer")
    dataset = F.col("dataset")
    day = F.col("execution_date")
    grain = (
        F.when(F.grouping(dataset) == 0, "dataset")
        .when(F.grouping(day) == 0, "day")
        .when(F.grouping(layer) == 0, "layer")
        .otherwise("all")
    )
    measures = {
        "checks": F.count("*"),
        "failed_checks": F.count_if(F.col("status") == "failed"),
        "passing_records": F.sum("passing_records"),
        "failing_records": F.sum("failing_records"),
    }
    return (
        daily_report(results)
        .groupingSets(
            [[layer, dataset], [layer, day], [layer], []], layer, dataset, day
        )
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", layer, dataset, day, *measures)
    )


def top_failing_rules(results: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` rules by failed records, with their share of that day's failures.

    Rules are first ranked and summed within shards, so the per-day window only processes the top
    ``n`` rows of each shard. Each shard's total is read from its top-ranked row.
    """
    order_by = (F.desc("failed_records"), *RULE_KEY_COLUMNS)
    shard_window = Window.partitionBy(
        "execution_date", F.pmod(F.xxhash64(*RULE_KEY_COLUMNS), F.lit(_RANKING_SHARDS))
    )
    day_window = Window.partitionBy("execution_date")
    rank = F.col("place")
    shard_cols = {
        "place": F.row_number().over(shard_window.orderBy(*order_by)),
        "shard_total": F.sum("failed_records").over(shard_window),
    }
    candidates_df = (
        daily_totals(results)
        .filter(F.col("failed_records") > 0)
        .withColumns(shard_cols)
        .filter(rank <= n)
    )
    day_total = F.sum(F.when(rank == 1, F.col("shard_total"))).over(day_window)
    return candidates_df.select(
        "execution_date",
        F.row_number().over(day_window.orderBy(*order_by)).alias("place"),
        *RULE_KEY_COLUMNS,
        F.col("passed_records").alias("passing_records"),
        F.col("failed_records").alias("failing_records"),
        (F.col("failed_records") / day_total).alias("share_of_day"),
    ).filter(rank <= n)


def compare_layer_counts(results: DataFrame) -> DataFrame:
    """Find runs where a rule's row or failure counts differ between bronze and silver."""
    dataset = F.col("dataset")
    failed = F.col("failed_records")
    in_layer = {
        layer: dataset.startswith(DATASET_NAME % (layer, ""))
        for layer in CHECKED_LAYERS
    }
    measures = {"rows": F.col("passed_records") + failed, "failed": failed}
    return (
        results.filter(
            F.col("run_id").isNotNull() & (in_layer["bronze"] | in_layer["silver"])
        )
        .groupBy(
            "run_id",
            substring_after(dataset, "_").alias("table_name"),
            substring_after(F.col("expectation"), " - ").alias("rule_text"),
        )
        .agg(
            *(
                F.max(F.when(in_layer[layer], measure)).alias(f"{layer}_{name}")
                for name, measure in measures.items()
                for layer in CHECKED_LAYERS
            )
        )
        .filter("bronze_rows <> silver_rows OR bronze_failed <> silver_failed")
    )


def expected_key_rules(tables: DataFrame) -> DataFrame:
    """The standard rules that the tables (``table_name``, ``primary_key``) should be logging."""
    key = F.array_join("primary_key", ",")
    rules = []
    for layer in CHECKED_LAYERS:
        dataset = F.format_string(DATASET_NAME, F.lit(layer), "table_name")
        for template in (NOT_NULL_RULE, UNIQUE_RULE):
            rule_name = F.format_string(
                RULE_NAME, F.lit(layer), dataset, F.format_string(template, key)
            )
            rules.append(
                F.struct(dataset.alias("dataset"), rule_name.alias("expectation"))
            )
    return tables.select(F.inline(F.array(*rules))).distinct()


def rule_coverage(
    expected_rules: DataFrame, results: DataFrame, stale_after_days: int = 2
) -> DataFrame:
    """Classify each expected rule as ``current``, ``stale`` or ``never`` reported, relative to the latest result."""
    reported_df = materialize(
        results.groupBy(*RULE_KEY_COLUMNS).agg(
            F.max("execution_date").alias("last_reported")
        )
    )
    last_reported = F.col("last_reported")
    age_days = F.date_diff(
        reported_df.select(F.max(last_reported)).scalar(), last_reported
    )
    coverage = (
        F.when(last_reported.isNull(), "never")
        .when(age_days > stale_after_days, "stale")
        .otherwise("current")
    )
    return expected_rules.join(reported_df, list(RULE_KEY_COLUMNS), "left").withColumn(
        "coverage", coverage
    )


def find_failing_datasets(results: DataFrame) -> DataFrame:
    """Return the datasets whose latest results include a failure."""
    latest_df = results.groupBy("dataset").agg(
        F.max(F.struct("timestamp", "failed_records")).alias("newest")
    )
    return latest_df.filter(F.col("newest.failed_records") > 0).select("dataset")
