"""Event log queries: event audits, run summaries and dataset lineage."""

from pyspark.sql import DataFrame, SparkSession

from lakelayers.functions.rule_names import CHECKED_LAYERS
from lakelayers.operators import events, lineage, timeliness
from lakelayers.operators.reports import find_failing_datasets
from lakelayers.plans.monitor import create_work_table
from lakelayers.queries.inputs import (
    LOGGED_EVENTS_SQL,
    LOGGED_RESULTS_SQL,
    RULE_RESULTS_SQL,
    json_integer_sql,
    read_logged_events,
)
from lakelayers.sources.stored import table_path


def event_log_union(
    spark: SparkSession, data_dir: str, event_type: str = events.FLOW_PROGRESS
) -> DataFrame:
    """Union the bronze and silver events of ``event_type`` into the work table ``wrk_data_quality_log``."""
    return create_work_table(
        spark,
        [table_path(data_dir, f"{job}_event_log") for job in CHECKED_LAYERS],
        event_type,
    )


EVENT_LOG_UNION_SQL = f"SELECT * EXCLUDE (log_name, parsed) FROM {LOGGED_EVENTS_SQL} WHERE event_type = 'flow_progress'"


def rule_results_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged rule results into one typed row each, for drilling down from the daily report."""
    return events.extract_rule_results(read_logged_events(spark, data_dir)).select(
        "event_id",
        "run_id",
        "timestamp",
        "execution_date",
        "dataset",
        "expectation",
        *events.COUNTER_COLUMNS,
    )


RULE_RESULTS_FLATTEN_SQL = f"SELECT * FROM {RULE_RESULTS_SQL}"


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events by parsing outcome, showing how many the daily report silently drops and why."""
    return events.audit_events(read_logged_events(spark, data_dir), by=["log_name"])


EVENT_LOG_AUDIT_SQL = f"""
SELECT log_name, timestamp::DATE AS event_date,
       CASE WHEN event_type <> 'flow_progress' THEN 'other_type'
            WHEN details IS NULL THEN 'no_details'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN len(results) = 0 THEN 'no_results'
            WHEN len(results) = len([
                result FOR result IN results
                IF (result ->> 'dataset') IS NOT NULL AND (result ->> 'name') IS NOT NULL
                   AND {json_integer_sql("result", "passed_records")} IS NOT NULL
                   AND {json_integer_sql("result", "failed_records")} IS NOT NULL
            ]) THEN 'complete'
            ELSE 'incomplete_results' END AS outcome,
       count(*) AS row_total, count(DISTINCT event_id) AS distinct_events
FROM (
    SELECT *, json_extract(parsed, '$.flow_progress.data_quality.expectations[*]') AS results FROM {LOGGED_EVENTS_SQL}
)
GROUP BY 1, 2, 3
"""


def refresh_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each refresh run per job: start and end times, attempt count and outcome."""
    return events.summarize_runs(read_logged_events(spark, data_dir), by=["log_name"])


RUN_EVENTS_SQL = f"""(
    SELECT DISTINCT log_name, run_id, event_id, timestamp, flow_name, message,
           parsed ->> '$.flow_progress.status' AS status
    FROM {LOGGED_EVENTS_SQL} WHERE event_type = 'flow_progress' AND run_id IS NOT NULL
)"""

REFRESH_RUN_SUMMARY_SQL = f"""
SELECT log_name, run_id, min(flow_name) AS flow_name, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) FILTER (status = 'STARTING') AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       coalesce(last(status ORDER BY timestamp, event_id) FILTER (status IN ('COMPLETED', 'FAILED')),
                'UNFINISHED') AS outcome
FROM {RUN_EVENTS_SQL} GROUP BY log_name, run_id
"""


def refresh_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refresh failures by cause, along with the runs that recovered on retry."""
    return events.summarize_failure_causes(
        read_logged_events(spark, data_dir), by=["log_name"]
    )


REFRESH_FAILURE_CAUSES_SQL = f"""
WITH run_events AS {RUN_EVENTS_SQL}
SELECT log_name, coalesce(split_part(message, chr(10), 1), '') AS cause, count(*) AS failures,
       count(DISTINCT run_id) AS runs,
       runs - count(DISTINCT run_id) FILTER (completed_at IS NULL OR completed_at < timestamp) AS recovered_runs,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM run_events LEFT JOIN (
    SELECT log_name, run_id, max(timestamp) AS completed_at FROM run_events WHERE status = 'COMPLETED' GROUP BY ALL
) USING (log_name, run_id)
WHERE status = 'FAILED' GROUP BY 1, 2
"""


def overdue_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's idle days since its last completed refresh, flagging gaps longer than any previous one."""
    return timeliness.find_overdue_datasets(
        read_logged_events(spark, data_dir), by=["log_name"]
    )


OVERDUE_DATASETS_SQL = f"""
WITH days AS (
    SELECT log_name, flow_name, timestamp::DATE AS day, max(timestamp) AS completed_at
    FROM {RUN_EVENTS_SQL} WHERE status = 'COMPLETED' AND flow_name IS NOT NULL GROUP BY ALL
)
SELECT *, idle_days > coalesce(longest_pause_days, 0) AS overdue
FROM (
    SELECT log_name, flow_name, max(completed_at) AS last_completed_at, count(*) AS refresh_days,
           max(pause) AS longest_pause_days,
           greatest((SELECT max(timestamp)::DATE FROM {LOGGED_EVENTS_SQL}) - max(day) - 1, 0) AS idle_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY log_name, flow_name ORDER BY day) - 1 AS pause FROM days)
    GROUP BY log_name, flow_name
)
"""


def dataset_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's direct and transitive dependencies, based on the logged flow definitions."""
    return lineage.find_shortest_paths(
        events.extract_lineage_edges(read_logged_events(spark, data_dir))
    )


DATASET_LINEAGE_CLOSURE_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT unnest(parsed ->> '$.flow_definition.input_datasets[*]') AS upstream,
               parsed ->> '$.flow_definition.output_dataset' AS downstream
        FROM {LOGGED_EVENTS_SQL} WHERE event_type = 'flow_definition'
    )
    WHERE upstream <> downstream
), paths(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT upstream, downstream, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.upstream, links.downstream, paths.hops + 1
    FROM paths JOIN links ON links.upstream = paths.downstream
    ANTI JOIN recurring.paths known ON known.upstream = paths.upstream AND known.downstream = links.downstream
    WHERE paths.upstream <> links.downstream
)
SELECT * FROM paths
"""


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all datasets downstream of one whose latest checks failed, with the nearest failing upstream for each."""
    logged_events = read_logged_events(spark, data_dir)
    return lineage.find_impacted_datasets(
        events.extract_lineage_edges(logged_events),
        find_failing_datasets(events.extract_complete_results(logged_events)),
    )


FAILURE_IMPACT_SQL = f"""
SELECT downstream AS dataset, count(*) AS failing_upstreams,
       first(upstream ORDER BY hops, upstream) AS nearest_failing, min(hops) AS hops
FROM ({DATASET_LINEAGE_CLOSURE_SQL})
WHERE upstream IN (
    SELECT dataset FROM {LOGGED_RESULTS_SQL}
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY dataset) AND failed_records > 0
)
GROUP BY downstream
"""
