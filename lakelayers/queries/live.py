"""Streaming queries that build monitoring tables from the event logs."""

from pyspark.sql import DataFrame, SparkSession

from lakelayers.functions.rule_names import CHECKED_LAYERS
from lakelayers.queries.inputs import LOGGED_RESULTS_SQL
from lakelayers.queries.logs import RUN_EVENTS_SQL
from lakelayers.sources.stored import stream_table
from lakelayers.streaming import monitors
from lakelayers.tables.scratch import create_scratch_folder


def stream_latest_rule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status table with each rule's latest result and last failure time."""
    bronze, silver = _read_log_streams(spark, data_dir)
    return monitors.update_status_board(
        bronze.unionByName(silver), create_scratch_folder(spark)
    )


STREAM_LATEST_RULE_STATUS_SQL = f"""
SELECT dataset, expectation, timestamp AS checked_at, passed_records, failed_records,
       if(failed_records = 0, 'passed', 'failed') AS status,
       max(if(failed_records = 0, NULL, timestamp)) OVER one_rule AS last_failed_at
FROM {LOGGED_RESULTS_SQL}
WINDOW one_rule AS (PARTITION BY dataset, expectation)
QUALIFY row_number() OVER (one_rule ORDER BY timestamp DESC, failed_records DESC, passed_records DESC) = 1
"""


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-hour sliding windows in which a rule's record failure rate exceeded 1%."""
    bronze, silver = _read_log_streams(spark, data_dir)
    return monitors.update_failure_alerts(
        bronze.unionByName(silver), create_scratch_folder(spark)
    )


STREAM_FAILURE_ALERTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end, dataset, expectation,
       sum(failed_records)::BIGINT AS failing_records, sum(passed_records + failed_records)::BIGINT AS checked_records
FROM (
    SELECT *, time_bucket(INTERVAL 3 HOURS, timestamp) - to_hours(unnest([0, 3])) AS window_start
    FROM {LOGGED_RESULTS_SQL}
)
GROUP BY window_start, dataset, expectation HAVING 100 * sum(failed_records) > checked_records
"""


def stream_layer_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each refresh's silver layer completed within an hour of its bronze layer."""
    return monitors.update_layer_handoffs(
        *_read_log_streams(spark, data_dir), create_scratch_folder(spark)
    )


STREAM_LAYER_HANDOFF_SQL = f"""
WITH completions AS (SELECT * FROM {RUN_EVENTS_SQL} WHERE status = 'COMPLETED')
SELECT bronze.run_id, bronze.flow_name, bronze.event_id AS bronze_event_id, bronze.timestamp AS bronze_at,
       silver.event_id AS silver_event_id, silver.timestamp AS silver_at, silver.event_id IS NULL AS overdue
FROM (SELECT * FROM completions WHERE log_name = 'bronze') bronze
LEFT JOIN (SELECT * FROM completions WHERE log_name = 'silver') silver
  ON silver.run_id = bronze.run_id AND silver.timestamp BETWEEN bronze.timestamp AND bronze.timestamp + INTERVAL 1 HOUR
"""


def _read_log_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, f"{job}_event_log") for job in CHECKED_LAYERS]
