"""Freshness checks that compare each dataset against its historical refresh cadence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.operators.events import filter_completion_events


def find_overdue_datasets(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report the idle time and overdue status of each ``flow_name`` that has completed a refresh.

    A stopped job logs no rule failures, so rule reports miss it. ``idle_days`` is the number of full
    days between the flow's last completion and the last day in the log, which is excluded as incomplete.
    ``longest_pause_days`` is the longest such gap between two completions, or null if the flow has completed on
    only one day. A flow is ``overdue`` if it has been idle for longer than that. Duplicate events count once.

    Completions are aggregated to a set of days before the shuffle, so a high-volume dataset does not cause skew.
    """
    epoch_day = F.unix_date(F.to_date("timestamp"))
    latest_day = events.select(F.max(epoch_day)).first()[0]
    completions = filter_completion_events(events).filter(
        F.col("flow_name").isNotNull()
    )
    flows = completions.groupBy(*by, "flow_name").agg(
        F.max("timestamp").alias("last_completed_at"),
        F.sort_array(F.collect_set(epoch_day)).alias("days"),
    )
    next_days = F.slice("days", 2, F.size("days"))
    max_gap_days = F.array_max(
        F.zip_with("days", next_days, lambda day, next_day: next_day - day - 1)
    )
    idle_days = F.greatest(F.lit(latest_day) - F.array_max("days") - 1, F.lit(0))
    return flows.select(
        *by,
        "flow_name",
        "last_completed_at",
        F.size("days").cast("bigint").alias("refresh_days"),
        max_gap_days.cast("bigint").alias("longest_pause_days"),
        idle_days.cast("bigint").alias("idle_days"),
        (idle_days > F.zeroifnull(max_gap_days)).alias("overdue"),
    )
