"""Data quality reports built from the rule results logged by the bronze and silver jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakelayers.operators import reports, trends
from lakelayers.plans.lake import Lake
from lakelayers.plans.monitor import MonitorSpec, sort_report, refresh_report
from lakelayers.queries.inputs import (
    DAILY_CHECKS_SQL,
    LOGGED_RESULTS_SQL,
    RULE_LAYER_SQL,
    RULE_RESULTS_SQL,
    read_logged_results,
)
from lakelayers.sources.stored import read_table, table_path

TRAINING_END = dt.date(2024, 1, 7)


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job on the bronze and silver event logs and return the stored, published report."""
    monitor_spec = MonitorSpec(log_path=table_path(data_dir, "{job_id}_event_log"))
    return sort_report(refresh_report(Lake.temporary(spark), monitor_spec))


DAILY_QUALITY_REPORT_SQL = f"""
WITH totals AS (
    SELECT dataset, expectation, execution_date,
           sum(passed_records)::BIGINT AS passing_records, sum(failed_records)::BIGINT AS failing_records
    FROM {RULE_RESULTS_SQL} GROUP BY ALL
)
SELECT dataset, {RULE_LAYER_SQL} AS layer, expectation, regexp_replace(expectation, '^[^-]*-', '') AS expectation_short,
       execution_date, CASE failing_records WHEN 0 THEN 'passed' ELSE 'failed' END AS status,
       passing_records, failing_records
FROM totals
"""


def daily_report_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's latest evaluation per day, so reruns and duplicate events do not inflate counts."""
    return reports.last_run_report(read_logged_results(spark, data_dir))


DAILY_REPORT_LAST_RUN_SQL = f"""
SELECT dataset, expectation, execution_date, if(failed_records = 0, 'passed', 'failed') AS status,
       passed_records AS passing_records, failed_records AS failing_records,
       count(DISTINCT timestamp) OVER one_day AS evaluations,
       failed_records = 0 AND max(failed_records) OVER one_day > 0 AS recovered
FROM {LOGGED_RESULTS_SQL}
WINDOW one_day AS (PARTITION BY dataset, expectation, execution_date)
QUALIFY row_number() OVER (one_day ORDER BY timestamp DESC, failed_records DESC, passed_records DESC) = 1
"""


def rolling_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day pass rates for each rule."""
    return reports.rolling_pass_rate(read_logged_results(spark, data_dir), days=7)


ROLLING_PASS_RATE_SQL = f"""
WITH checks AS {DAILY_CHECKS_SQL}
SELECT dataset, expectation, today.execution_date,
       any_value(today.passed / nullif(today.passed + today.failed, 0)) AS pass_rate,
       sum(recent.passed) / nullif(sum(recent.passed + recent.failed), 0) AS pass_rate_7d, count(*) AS days_reported
FROM checks today JOIN checks recent USING (dataset, expectation)
WHERE today.execution_date - recent.execution_date BETWEEN 0 AND 6
GROUP BY dataset, expectation, today.execution_date
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily failures into incidents with a start date, duration, failure count and recovery date."""
    return reports.failure_streaks(read_logged_results(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
SELECT dataset, expectation, min(execution_date) AS first_date, max(execution_date) AS last_date,
       count(*) AS failing_days, sum(failed)::BIGINT AS failing_records, recovered_on
FROM (
    SELECT *, min(if(failed > 0, NULL, execution_date))
              OVER (PARTITION BY dataset, expectation ORDER BY execution_date DESC) AS recovered_on
    FROM {DAILY_CHECKS_SQL}
)
WHERE failed > 0 GROUP BY dataset, expectation, recovered_on
"""


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard totals per dataset, per layer and day, per layer, and overall."""
    return reports.quality_rollup(read_logged_results(spark, data_dir))


QUALITY_ROLLUP_SQL = f"""
SELECT CASE grouping(layer, dataset, execution_date)
            WHEN 1 THEN 'dataset' WHEN 2 THEN 'day' WHEN 3 THEN 'layer' ELSE 'all' END AS grain,
       layer, dataset, execution_date, count(*) AS checks, count(*) FILTER (failed <> 0) AS failed_checks,
       sum(passed)::BIGINT AS passing_records, sum(failed)::BIGINT AS failing_records
FROM (SELECT *, {RULE_LAYER_SQL} AS layer FROM {DAILY_CHECKS_SQL})
GROUP BY GROUPING SETS ((layer, dataset), (layer, execution_date), (layer), ()) HAVING count(*) > 0
"""


def worst_rules_per_day(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` rules with the most failing records per day across all datasets."""
    return reports.top_failing_rules(read_logged_results(spark, data_dir), top_n)


WORST_RULES_PER_DAY_SQL = f"""
SELECT execution_date,
       (row_number() OVER (PARTITION BY execution_date ORDER BY failed DESC, dataset, expectation))::INT AS place,
       dataset, expectation, passed AS passing_records, failed AS failing_records,
       failed / sum(failed) OVER (PARTITION BY execution_date) AS share_of_day
FROM {DAILY_CHECKS_SQL} WHERE failed > 0 QUALIFY place <= 10
"""


def bronze_silver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which a rule's row or failure counts differ between bronze and silver."""
    return reports.compare_layer_counts(read_logged_results(spark, data_dir))


BRONZE_SILVER_COMPARISON_SQL = f"""
WITH seen AS (
    SELECT run_id, dataset[:7] AS prefix, dataset[8:] AS table_name,
           regexp_replace(expectation, '(?s)^.*? - ', '') AS rule_text,
           max(passed_records + failed_records) AS checked, max(failed_records) AS failed
    FROM {LOGGED_RESULTS_SQL} GROUP BY ALL
)
SELECT run_id, table_name, rule_text, bronze.checked AS bronze_rows, silver.checked AS silver_rows,
       bronze.failed AS bronze_failed, silver.failed AS silver_failed
FROM seen bronze JOIN seen silver USING (run_id, table_name, rule_text)
WHERE bronze.prefix = 'bronze_' AND silver.prefix = 'silver_'
  AND (bronze.checked <> silver.checked OR bronze.failed <> silver.failed)
"""


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registered table's key rules are still reported, since unreported rules never show as failed."""
    expected_rules_df = reports.expected_key_rules(
        read_table(spark, data_dir, "table_specs")
    )
    return reports.rule_coverage(
        expected_rules_df, read_logged_results(spark, data_dir)
    )


RULE_COVERAGE_SQL = f"""
WITH reported AS (
    SELECT dataset, expectation, max(execution_date) AS last_reported FROM {LOGGED_RESULTS_SQL} GROUP BY ALL
),
expected AS (
    SELECT DISTINCT layer || '_' || table_name AS dataset,
           concat(layer, ' ', dataset, ' - ', rule, ' ', list_aggregate(primary_key, 'string_agg', ',')) AS expectation
    FROM (
        SELECT *, unnest(['bronze', 'bronze', 'silver', 'silver']) AS layer,
               unnest(['not null', 'unique', 'not null', 'unique']) AS rule
        FROM table_specs
    )
)
SELECT dataset, expectation, last_reported,
       CASE WHEN last_reported IS NULL THEN 'never'
            WHEN last_reported + 2 < (SELECT max(last_reported) FROM reported) THEN 'stale'
            ELSE 'current' END AS coverage
FROM expected LEFT JOIN reported USING (dataset, expectation)
"""


def volume_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each dataset's logged row counts and forecast its size one week ahead."""
    return trends.forecast_volume(read_logged_results(spark, data_dir))


VOLUME_TREND_FORECAST_SQL = f"""
SELECT dataset, count(*) AS days_observed, max(execution_date) AS last_date,
       regr_slope(volume, day) AS rows_per_day, regr_intercept(volume, day) AS forecast_rows
FROM (
    SELECT dataset, execution_date, max(passed_records + failed_records) AS volume,
           execution_date - max(execution_date) OVER (PARTITION BY dataset) - 7 AS day
    FROM {LOGGED_RESULTS_SQL} GROUP BY dataset, execution_date
)
GROUP BY dataset HAVING count(*) >= 5
"""


def failure_rate_anomalies(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAINING_END
) -> DataFrame:
    """Flag days when a rule's failure rate is unusually high, to separate new issues from chronic failures."""
    return trends.detect_failure_rate_anomalies(
        read_logged_results(spark, data_dir), train_before
    )


FAILURE_RATE_ANOMALIES_SQL = f"""
WITH rates AS (
    SELECT dataset, expectation, execution_date, failed / (passed + failed) AS failure_rate
    FROM {DAILY_CHECKS_SQL} WHERE passed + failed <> 0
), models AS (
    SELECT dataset, expectation, baseline, median(abs(failure_rate - baseline)) AS spread
    FROM (
        SELECT *, median(failure_rate) OVER (PARTITION BY dataset, expectation) AS baseline
        FROM rates WHERE execution_date < '{TRAINING_END}'
    )
    GROUP BY dataset, expectation, baseline HAVING count(*) >= 7
)
SELECT *, failure_rate > baseline + 5 * spread + 0.001 AS is_anomaly
FROM rates JOIN models USING (dataset, expectation) WHERE execution_date >= '{TRAINING_END}'
"""


def rule_failure_prediction(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAINING_END
) -> DataFrame:
    """Predict each rule's failure probability for each reported day, using only data from earlier days."""
    return trends.predict_failure_probabilities(
        read_logged_results(spark, data_dir), train_before
    )
