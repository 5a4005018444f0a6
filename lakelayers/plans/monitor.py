"""Monitoring jobs that build the daily quality report, alerts and status tables from the event logs."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakelayers.functions.rule_names import CHECKED_LAYERS
from lakelayers.operators.events import FLOW_PROGRESS, extract_rule_results
from lakelayers.operators.reports import RULE_KEY_COLUMNS, daily_report
from lakelayers.plans.lake import Lake
from lakelayers.sources.event_log import read_event_logs, utc_now
from lakelayers.streaming import monitors
from lakelayers.tables.catalog import validate_name
from lakelayers.tables.files import SavedState
from lakelayers.tables.keyed import KeyedTable

REPORT_TABLE = "data_quality_log"


@dataclass(frozen=True)
class MonitorSpec:
    """Configuration for the quality report and its source logs.

    Attributes:
        name: The report table name. Its work table has the same name prefixed with ``wrk_``.
        job_ids: The jobs whose logs are read. Table loads log as ``bronze`` and ``silver``.
        event_type: The event type that contains rule results.
        log_path: A path template with a ``{job_id}`` placeholder. Defaults to the lake's own logs.
        log_format: The Spark data source that reads the logs.
    """

    name: str = REPORT_TABLE
    job_ids: Sequence[str] = CHECKED_LAYERS
    event_type: str = FLOW_PROGRESS
    log_path: str | None = None
    log_format: str = "parquet"

    def __post_init__(self):
        validate_name(self.name, "report")
        if len(set(self.job_ids)) < len(self.job_ids):
            raise ValueError(f"a job in {list(self.job_ids)} would be counted twice")

    def log_paths(self, lake: Lake) -> list[str]:
        """Return one log path per job, skipping lake jobs that have never run and so have no log."""
        if self.log_path:
            return [
                self.log_path.replace("{job_id}", job_id) for job_id in self.job_ids
            ]
        return [log.path for log in map(lake.log, self.job_ids) if log.exists()]


def create_work_table(
    spark: SparkSession,
    log_paths: Sequence[str],
    event_type: str = FLOW_PROGRESS,
    *,
    report: str = REPORT_TABLE,
    log_format: str = "parquet",
) -> DataFrame:
    """Return the logged events of one type and register them as a temporary view, which is never published."""
    events_df = read_event_logs(spark, log_paths, event_type, log_format)
    events_df.createOrReplaceTempView(f"wrk_{report}")
    return events_df


def refresh_report(lake: Lake, spec: MonitorSpec = MonitorSpec()) -> DataFrame:
    """Overwrite and publish the daily report, sorted by dataset, and return the stored table."""
    events_df = create_work_table(
        lake.spark,
        spec.log_paths(lake),
        spec.event_type,
        report=spec.name,
        log_format=spec.log_format,
    )
    report = daily_report(extract_rule_results(events_df, spec.event_type))
    path = lake.report_folder(spec.name)
    lake.replace(path, sort_report(report))
    lake.publish(spec.name, path, report.schema, "bronze")
    return lake.table(spec.name)


def follow_logs(lake: Lake) -> None:
    """Incrementally update and publish the four ``live_`` monitoring tables from new events.

    Unlike ``refresh_report``, which parses the full history, this parses only events logged since the last
    call and avoids listing older date folders, so it can run every few minutes. It is a no-op until
    both jobs have logged events.
    """
    logs = [lake.log(job_id) for job_id in CHECKED_LAYERS]
    if not all(log.exists() for log in logs):
        return
    # A one-day lookback covers writer clock skew and files named just before midnight.
    progress = SavedState(lake.spark, lake.report_folder("_live"))
    yesterday = utc_now().date() - dt.timedelta(days=1)
    bronze_stream, silver_stream = (
        log.stream(progress.load().get("since", "")) for log in logs
    )
    event_stream = bronze_stream.union(silver_stream)
    daily_updaters = {
        "live_quality_log": partial(monitors.update_daily_report, event_stream),
        "live_failure_alerts": partial(monitors.update_failure_alerts, event_stream),
        "live_layer_handoffs": partial(
            monitors.update_layer_handoffs, bronze_stream, silver_stream
        ),
    }
    for name, update in daily_updaters.items():
        path = lake.report_folder(name)
        partitioned_df = lake.spark.read.schema(update(path).schema).parquet(path)
        lake.publish(name, path, partitioned_df.schema, "bronze")

    status_table = KeyedTable(
        lake.spark,
        lake.report_folder("live_rule_status"),
        RULE_KEY_COLUMNS,
        database=lake.schema,
    )
    monitors.update_status_board(event_stream, status_table.path, lake.schema)
    lake.publish(
        "live_rule_status",
        status_table.snapshot_path(),
        status_table.columns(),
        "bronze",
    )
    progress.save(since=yesterday.isoformat())


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by dataset, using the full key so a dataset with many rules can span tasks."""
    return report.orderBy("dataset", "expectation", "execution_date")
