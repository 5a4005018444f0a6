"""Monitoring tables updated incrementally from new log events.

Events are filtered and parsed on the stream itself, where Spark can push that work down into the scan.
Only the steps that depend on earlier batches run inside ``foreachBatch``.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.rule_names import rule_status
from lakelayers.operators.events import (
    COUNTER_COLUMNS,
    extract_complete_results,
    filter_completion_events,
    extract_rule_results,
)
from lakelayers.operators.reports import (
    CHECK_KEY_COLUMNS,
    RULE_KEY_COLUMNS,
    daily_report,
    daily_totals,
)
from lakelayers.operators.skew import SHARD, salt_hot_keys
from lakelayers.sources.literals import no_rows
from lakelayers.streaming.trigger import process_available
from lakelayers.tables.daily import DailyTable
from lakelayers.tables.files import get_checkpoint_path
from lakelayers.tables.keyed import KeyedTable

Transform = Callable[[DataFrame], DataFrame]


def update_by_day(
    stream_df: DataFrame,
    path: str,
    day_col: str,
    summarize: Transform,
    finalize: Transform,
) -> DataFrame:
    """Update a daily table by applying ``finalize`` to the batch summaries, recomputing only the affected days.

    Each batch's summary is stored once under its batch ID. Days are rebuilt from those summaries
    rather than incremented, so a retried batch is never double-counted, and a late event always
    corrects its own day.
    """
    spark = stream_df.sparkSession
    summary_table = DailyTable(spark, f"{path}/_summaries", day_col)
    result_table = DailyTable(spark, path, day_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = summary_table.add_batch(summarize(batch_df), batch_id)
        result_table.replace_days(
            finalize(summary_table.read(affected_days)), affected_days
        )

    process_available(
        stream_df,
        get_checkpoint_path(spark, summary_table.path, has_rows=summary_table.exists()),
        process_batch,
    )
    if not result_table.exists():
        result_table.replace_days(finalize(summarize(_empty_batch(stream_df))), [])
    return result_table.read()


def update_daily_report(events: DataFrame, path: str) -> DataFrame:
    """Merge new events into the daily quality report stored at ``path``, and return it."""
    results_df = extract_rule_results(events).select(
        *CHECK_KEY_COLUMNS, *COUNTER_COLUMNS
    )
    return update_by_day(results_df, path, "execution_date", daily_totals, daily_report)


def update_failure_alerts(
    events: DataFrame,
    path: str,
    *,
    period: dt.timedelta = dt.timedelta(hours=6),
    every: dt.timedelta = dt.timedelta(hours=3),
    one_in: int = 100,
) -> DataFrame:
    """Update the table of sliding windows in which a rule's failure rate exceeds ``1 / one_in``.

    A late event counts towards its event-time windows, so it may raise or clear a past alert. Results
    are pre-aggregated and stored per time slot of length ``every``, and only then exploded into the
    overlapping windows, so more overlap does not increase the shuffle size.
    """
    if period % every:
        raise ValueError(f"a period of {period} is no multiple of {every}")
    slot = F.col("slot")
    window_start = F.col("window_start")
    earliest_start = slot - F.lit(period - every)
    slotted_df = (
        extract_complete_results(events)
        .withColumn(
            "slot", F.window("timestamp", f"{every.total_seconds()} seconds")["start"]
        )
        .select(
            slot,
            *RULE_KEY_COLUMNS,
            *COUNTER_COLUMNS,
            F.explode(F.sequence(F.to_date(earliest_start), F.to_date(slot))).alias(
                "day"
            ),
        )
    )

    def aggregate_by_slot(results_df: DataFrame) -> DataFrame:
        return results_df.groupBy(slot, *RULE_KEY_COLUMNS, "day").agg(
            *(F.sum(counter).alias(counter) for counter in COUNTER_COLUMNS)
        )

    def compute_alerts(slot_totals_df: DataFrame) -> DataFrame:
        return (
            slot_totals_df.repartition(*RULE_KEY_COLUMNS, "day")
            .withColumn(
                "window_start",
                F.explode(F.sequence(earliest_start, slot, F.lit(every))),
            )
            .filter(F.to_date(window_start) == F.col("day"))
            .groupBy(
                window_start,
                (window_start + F.lit(period)).alias("window_end"),
                *RULE_KEY_COLUMNS,
                "day",
            )
            .agg(
                F.sum("failed_records").alias("failing_records"),
                F.sum(F.col("passed_records") + F.col("failed_records")).alias(
                    "checked_records"
                ),
            )
            .filter(
                F.col("failing_records").cast("decimal(20,0)") * one_in
                > F.col("checked_records")
            )
        )

    return update_by_day(
        slotted_df, path, "day", aggregate_by_slot, compute_alerts
    ).drop("day")


def update_status_board(
    events: DataFrame, path: str, database: str | None = None
) -> DataFrame:
    """Upsert each rule's latest result and last failure time. Tolerates out-of-order and duplicate events."""
    status_table = KeyedTable(
        events.sparkSession, path, RULE_KEY_COLUMNS, database=database
    )
    failed_records = F.col("failed_records")
    statuses_df = extract_complete_results(events).select(
        *RULE_KEY_COLUMNS,
        F.col("timestamp").alias("checked_at"),
        *COUNTER_COLUMNS,
        rule_status(failed_records).alias("status"),
        F.when(failed_records != 0, F.col("timestamp")).alias("last_failed_at"),
    )

    def get_latest_status(df: DataFrame) -> DataFrame:
        # Break timestamp ties by the higher failure count.
        latest_result = F.max(
            F.struct("checked_at", failed_records, "passed_records", "status")
        )
        return (
            df.groupBy(*RULE_KEY_COLUMNS)
            .agg(
                latest_result.alias("result"),
                F.max("last_failed_at").alias("last_failed_at"),
            )
            .select(*RULE_KEY_COLUMNS, "result.*", "last_failed_at")
            .select(*df.columns)
        )

    process_available(
        statuses_df,
        status_table.checkpoint,
        lambda df, _: status_table.merge(df, get_latest_status),
    )
    if not status_table.exists():
        status_table.merge(_empty_batch(statuses_df), get_latest_status)
    return status_table.read()


def update_layer_handoffs(
    bronze_events: DataFrame,
    silver_events: DataFrame,
    path: str,
    within: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Update the table matching each bronze completion to its run's silver completions up to ``within`` later.

    An unmatched bronze completion is ``overdue`` until a late silver event matches it. Time is bucketed into
    slots the length of the allowed delay, and each silver completion is assigned to its own slot and the previous
    one. This allows an equi-join on run and slot, and lets each day be rebuilt independently. Hot join keys
    are salted to spread them across tasks.
    """
    slot_seconds = int(within.total_seconds())

    def assign_slots(events: DataFrame, layer: str, num_slots: int) -> DataFrame:
        window = F.window(
            "timestamp",
            f"{num_slots * slot_seconds} seconds",
            f"{slot_seconds} seconds",
        )
        return (
            filter_completion_events(events)
            .withColumn("period", window)
            .select(
                "run_id",
                "flow_name",
                "event_id",
                "timestamp",
                F.col("period.start").alias("slot"),
            )
            .withColumns({"layer": F.lit(layer), "day": F.to_date("slot")})
        )

    def select_layer(
        stored_df: DataFrame, layer: str, *extra_cols: str | Column
    ) -> DataFrame:
        event_cols = (
            F.col("event_id").alias(f"{layer}_event_id"),
            F.col("timestamp").alias(f"{layer}_at"),
        )
        return (
            stored_df.filter(F.col("layer") == layer)
            .select(*extra_cols, *event_cols)
            .distinct()
        )

    def join_completions(stored_df: DataFrame) -> DataFrame:
        join_key = F.struct("run_id", "slot").alias("meeting")
        layer_dfs = select_layer(
            stored_df, "bronze", "day", join_key, "run_id", "flow_name"
        ), select_layer(stored_df, "silver", join_key)
        bronze_df, silver_df = salt_hot_keys(*layer_dfs, "meeting", split_left=True)
        silver_df = silver_df.withColumnsRenamed(
            {"meeting": "silver_meeting", SHARD: "silver_shard"}
        )
        keys_match = (F.col("meeting") == F.col("silver_meeting")) & (
            F.col(SHARD) == F.col("silver_shard")
        )
        is_on_time = F.col("silver_at").between(
            F.col("bronze_at"), F.col("bronze_at") + F.lit(within)
        )
        joined_df = bronze_df.join(silver_df, keys_match & is_on_time, "left")
        joined_df = joined_df.drop("meeting", SHARD, "silver_meeting", "silver_shard")
        return joined_df.withColumn("overdue", F.col("silver_at").isNull())

    completions_df = assign_slots(bronze_events, "bronze", 1).union(
        assign_slots(silver_events, "silver", 2)
    )
    return update_by_day(
        completions_df, path, "day", lambda df: df.distinct(), join_completions
    ).drop("day")


def _empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, used to initialize a table before the first event."""
    return no_rows(stream_df.sparkSession, stream_df.schema)
