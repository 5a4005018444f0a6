"""Parse rule results, run statuses and lineage edges from the JSON ``details`` of job events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.functions.json_text import json_field

# Event types that report refresh progress and dataset inputs.
FLOW_PROGRESS = "flow_progress"
FLOW_DEFINITION = "flow_definition"

COUNTER_COLUMNS = ("passed_records", "failed_records")

# Partial schemas for ``details``. Each payload is nested under the name of its event type.
_RESULT_SCHEMA = (
    "struct<dataset:string,name:string,passed_records:bigint,failed_records:bigint>"
)
_QUALITY_SCHEMA = f"struct<data_quality:struct<expectations:array<{_RESULT_SCHEMA}>>>"
_STATUS_SCHEMA = "struct<status:string>"
_SKIPPED_LINES_SCHEMA = "struct<metrics:struct<num_skipped_lines:bigint>>"
_DEFINITION_SCHEMA = "struct<output_dataset:string,input_datasets:array<string>>"


def filter_by_event_type(
    events: DataFrame, event_type: str = FLOW_PROGRESS
) -> DataFrame:
    """Return the events whose type exactly matches ``event_type``."""
    return events.filter(F.col("event_type") == event_type)


def extract_rule_results(
    events: DataFrame, event_type: str = FLOW_PROGRESS
) -> DataFrame:
    """Explode events into one row per logged rule result, keeping the event columns.

    Appends ``execution_date``, ``dataset``, ``expectation``, ``passed_records`` and ``failed_records``.
    Missing fields and non-integer counters become null. Events without results are dropped.
    """
    candidates = filter_by_event_type(events, event_type).filter(
        _details_may_contain("expectations")
    )
    return candidates.select(
        "*", F.explode(_results(_parse_data_quality())).alias("_result")
    ).select(
        *events.columns,
        F.to_date("timestamp").alias("execution_date"),
        "_result.dataset",
        F.col("_result.name").alias("expectation"),
        "_result.passed_records",
        "_result.failed_records",
    )


def extract_complete_results(events: DataFrame) -> DataFrame:
    """Return the rule results that have a dataset, a name and both counters."""
    return extract_rule_results(events).dropna(
        subset=["dataset", "expectation", *COUNTER_COLUMNS]
    )


def filter_completion_events(events: DataFrame) -> DataFrame:
    """Return the progress events that report a run as completed."""
    candidates = filter_by_event_type(events).filter(
        F.col("run_id").isNotNull() & _details_may_contain("COMPLETED")
    )
    return candidates.filter(_parse_status() == "COMPLETED")


def extract_lineage_edges(events: DataFrame) -> DataFrame:
    """Return an (``upstream``, ``downstream``) edge for each input of each flow definition, keeping duplicates."""
    definition = json_field(F.col("details"), FLOW_DEFINITION, _DEFINITION_SCHEMA)[
        "value"
    ]
    return (
        filter_by_event_type(events, FLOW_DEFINITION)
        .select(F.inline(F.array(definition)))
        .select(
            F.explode("input_datasets").alias("upstream"),
            F.col("output_dataset").alias("downstream"),
        )
        .dropna()
    )


def audit_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per day by ``outcome``: either ``complete`` or the reason the daily report omits data."""
    is_progress = F.col("event_type") == FLOW_PROGRESS
    parsed = events.withColumn(
        "_details",
        F.when(is_progress & _parse_status_fast_path().isNull(), _parse_data_quality()),
    )
    parsed = parsed.withColumn("_results", _results(F.col("_details")))

    def is_incomplete(result: Column) -> Column:
        is_unnamed = result["dataset"].isNull() | result["name"].isNull()
        return (
            is_unnamed
            | result["passed_records"].isNull()
            | result["failed_records"].isNull()
        )

    outcome = (
        F.when(~is_progress, "other_type")
        .when(F.col("details").isNull(), "no_details")
        .when(
            F.col("_details").isNull() & _parse_status_fast_path().isNull(),
            "invalid_json",
        )
        .when(F.coalesce(F.array_size("_results"), F.lit(0)) == 0, "no_results")
        .when(F.exists("_results", is_incomplete), "incomplete_results")
        .otherwise("complete")
    )
    return parsed.groupBy(
        *by, F.to_date("timestamp").alias("event_date"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("row_total"),
        F.count_distinct("event_id").alias("distinct_events"),
    )


def summarize_runs(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize each run's start and end times, attempts, failures and outcome. Duplicate events count once."""
    status = F.col("status")
    terminal_event = F.when(
        status.isin("COMPLETED", "FAILED"), F.struct("timestamp", "event_id", status)
    )
    return (
        filter_by_event_type(events)
        .filter(F.col("run_id").isNotNull())
        .select(
            *by,
            "run_id",
            "event_id",
            "timestamp",
            "flow_name",
            _parse_status().alias("status"),
        )
        .distinct()
        .groupBy(*by, "run_id")
        .agg(
            F.min("flow_name").alias("flow_name"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count_if(status == "STARTING").alias("attempts"),
            F.count_if(status == "FAILED").alias("failures"),
            F.coalesce(F.max(terminal_event)["status"], F.lit("UNFINISHED")).alias(
                "outcome"
            ),
        )
    )


def summarize_failure_causes(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize how often and when runs failed by ``cause``, the first line of the failure message.

    ``recovered_runs`` counts the ``runs`` that completed after their last failure with that cause,
    which distinguishes transient errors from permanent ones. Duplicate events count once.
    """
    status, cause = F.col("status"), F.col("cause")
    first_line = F.coalesce(F.substring_index("message", "\n", 1), F.lit(""))
    # Each run's completion events are grouped under a null cause.
    per_run = (
        filter_by_event_type(events)
        .filter(
            F.col("run_id").isNotNull()
            & (_details_may_contain("FAILED") | _details_may_contain("COMPLETED"))
        )
        .withColumn("status", _parse_status())
        .filter(status.isin("FAILED", "COMPLETED"))
        .groupBy(*by, "run_id", F.when(status == "FAILED", first_line).alias("cause"))
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    completed_at = F.max(F.when(cause.isNull(), F.col("last_seen"))).over(
        Window.partitionBy(*by, "run_id")
    )
    return (
        per_run.withColumn("recovered", completed_at >= F.col("last_seen"))
        .filter(cause.isNotNull())
        .groupBy(*by, cause)
        .agg(
            F.sum("events").alias("failures"),
            F.count("*").alias("runs"),
            F.count_if("recovered").alias("recovered_runs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def skipped_lines(events: DataFrame) -> DataFrame:
    """Count malformed lines skipped by the raw job per ``flow_name`` and ``run_id``. Duplicate events count once."""
    lines = json_field(F.col("details"), FLOW_PROGRESS, _SKIPPED_LINES_SCHEMA)["value"][
        "metrics"
    ]["num_skipped_lines"]
    return (
        filter_by_event_type(events)
        .filter(_details_may_contain("num_skipped_lines"))
        .select("flow_name", "run_id", "event_id", lines.alias("lines"))
        .distinct()
        .groupBy("flow_name", "run_id")
        .agg(F.count("lines").alias("batches"), F.sum("lines").alias("skipped_lines"))
        .filter(F.col("batches") > 0)
    )


def _details_may_contain(substring: str) -> Column:
    """Build a cheap prefilter that avoids JSON parsing for most events.

    Also matches any Unicode escape, since escapes could encode the substring.
    """
    return F.col("details").contains(substring) | F.col("details").contains("\\u")


def _parse_data_quality() -> Column:
    """Parse the data quality payload. Returns null unless ``details`` is a single valid JSON object."""
    return json_field(F.col("details"), FLOW_PROGRESS, _QUALITY_SCHEMA)


def _results(quality: Column) -> Column:
    return quality["value"]["data_quality"]["expectations"]


def _parse_status() -> Column:
    return F.coalesce(
        _parse_status_fast_path(),
        json_field(F.col("details"), FLOW_PROGRESS, _STATUS_SCHEMA)["value"]["status"],
    )


def _parse_status_fast_path() -> Column:
    """Read the status of status-only events, the common case, by string comparison to avoid JSON parsing."""
    payloads = {
        status: f'{{"{FLOW_PROGRESS}":{{"status":"{status}"}}}}'
        for status in ("STARTING", "COMPLETED", "FAILED")
    }
    return F.coalesce(
        *(
            F.when(F.col("details") == payload, status)
            for status, payload in payloads.items()
        )
    )
