"""Run data quality checks on each micro-batch and log the counts for the monitoring job."""

import datetime as dt

from pyspark.sql import DataFrame

from lakelayers.functions.rule_names import dataset_name, rule_name
from lakelayers.operators.rules import RuleCount, Rules, count_rules, passes
from lakelayers.sources.event_log import (
    Event,
    EventLog,
    Outbox,
    build_quality_payload,
    utc_now,
)
from lakelayers.streaming.trigger import process_available


def check_stream(
    stream_df: DataFrame,
    rules: Rules,
    event_log: EventLog,
    checkpoint: str,
    *,
    table: str,
    run_id: int,
    layer: str = "raw",
    run_time: dt.datetime | None = None,
) -> None:
    """Evaluate the rules on the stream's new rows and log one event per batch, even if the batch is retried."""
    dataset = dataset_name(layer, table)
    outbox = Outbox(event_log, dataset, f"{checkpoint}/outbox")
    result_cols = {
        rule_name(layer, table, name): f"rule_{index}"
        for index, name in enumerate(rules)
    }
    # Evaluating the rules on the stream lets Spark prune the columns that they do not use.
    results_df = stream_df.select(*map(passes, rules.values())).toDF(
        *result_cols.values()
    )

    def check_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = [
            RuleCount(*row) for row in count_rules(batch_df, result_cols).collect()
        ]
        event = Event(
            run_time or utc_now(),
            "Batch has been checked.",
            build_quality_payload(dataset, counts),
        )
        outbox.put(run_id, [event], step=batch_id)
        Outbox.deliver([outbox])

    process_available(results_df, checkpoint, check_batch)
