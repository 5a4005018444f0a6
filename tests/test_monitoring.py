"""Tests for the daily report and the streaming event log monitors. All events are synthetic."""

import datetime as dt
import json
from itertools import product

import pytest

from lakelayers import MonitorSpec, follow_logs, refresh_report
from lakelayers.operators import skew
from lakelayers.operators.events import summarize_failure_causes, extract_rule_results
from lakelayers.operators.reports import daily_report
from lakelayers.operators.timeliness import find_overdue_datasets
from lakelayers.sources.event_log import EVENT_COLUMNS, EventLog, utc_now
from lakelayers.streaming import monitors
from lakelayers.streaming.checks import check_stream
from lakelayers.tables.daily import DailyTable
from tests.helpers import to_multiset, land_rows, land_text, stopping, table

FIRST = dt.date(2024, 2, 1)
SECOND = dt.date(2024, 2, 2)


def at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 2, 1) + dt.timedelta(hours=hours)


def make_event(hours, details, event_type="flow_progress", event_id=0, run_id=1):
    return (event_id, at(hours), event_type, run_id, "flow", None, details)


def result(
    hours,
    passed,
    failed,
    dataset="bronze_t",
    name="bronze bronze_t - unique id",
    **kwargs,
):
    results = [
        {
            "name": name,
            "dataset": dataset,
            "passed_records": passed,
            "failed_records": failed,
        }
    ]
    return make_event(
        hours,
        json.dumps({"flow_progress": {"data_quality": {"expectations": results}}}),
        **kwargs,
    )


def completed(hours, event_id, run_id):
    return make_event(
        hours,
        '{"flow_progress":{"status":"COMPLETED"}}',
        event_id=event_id,
        run_id=run_id,
    )


def make_event_stream(lake, *events, log="log"):
    land_rows(lake, log, EVENT_COLUMNS, *events)
    return lake.spark.readStream.schema(EVENT_COLUMNS).parquet(lake.landing_folder(log))


def test_daily_report(spark):
    events = [
        result(8, 5, 0),
        result(23.9999, 4, 2),
        result(24, 3_000_000_000, 0),
        result(8, 1, 0, "silver_a-b", "SILVER silver_a-b - unique id"),
        result(8, 3, None, "other", "positive amount"),
        result(8, 1, 0, None, None),
        result(8, 9, 9, event_type="FLOW_PROGRESS"),
        make_event(8, result(8, 9, 9)[-1][:-1]),
        make_event(8, '{"flow_progress":{"data_quality":{"expectations":[]}}}'),
        make_event(8, "{}"),
        make_event(8, None),
    ]
    assert to_multiset(
        daily_report(extract_rule_results(table(spark, EVENT_COLUMNS, *events)))
    ) == to_multiset(
        [
            (
                "bronze_t",
                "bronze",
                "bronze bronze_t - unique id",
                " unique id",
                FIRST,
                "failed",
                9,
                2,
            ),
            (
                "bronze_t",
                "bronze",
                "bronze bronze_t - unique id",
                " unique id",
                SECOND,
                "passed",
                3_000_000_000,
                0,
            ),
            (
                "silver_a-b",
                "silver",
                "SILVER silver_a-b - unique id",
                "b - unique id",
                FIRST,
                "passed",
                1,
                0,
            ),
            (
                "other",
                "n/a",
                "positive amount",
                "positive amount",
                FIRST,
                "failed",
                3,
                None,
            ),
            (None, "n/a", None, None, FIRST, "passed", 1, 0),
        ]
    )


def test_report_supports_custom_jobs_event_type_and_format_and_overwrites_previous_report(
    lake,
):
    events = table(
        lake.spark,
        EVENT_COLUMNS,
        result(1, 1, 0),
        result(1, 10, 0, event_type="flow_preview"),
    )
    events.write.orc(f"{lake.root}/a")
    events.select("details", "event_type", "timestamp").write.orc(f"{lake.root}/b")
    spec = MonitorSpec(
        "preview", ["a", "b"], "flow_preview", f"{lake.root}/{{job_id}}", "orc"
    )
    assert to_multiset(refresh_report(lake, spec), "passing_records") == {(20,): 1}
    assert lake.spark.table("wrk_preview").count() == 2
    assert refresh_report(lake, MonitorSpec("preview", job_ids=[])).isEmpty()


def test_failed_refresh_preserves_previous_report(lake):
    spec = MonitorSpec(job_ids=["log"], log_path=lake.landing_folder("{job_id}"))
    make_event_stream(lake, result(1, 5, 0))
    refresh_report(lake, spec)
    make_event_stream(lake, result(1, 2**63 - 1, 0))
    with pytest.raises(Exception, match="OVERFLOW"):
        refresh_report(lake, spec)
    assert to_multiset(lake.table("data_quality_log"), "passing_records") == {(5,): 1}


def test_run_counts_as_recovered_only_if_completed_after_failure(spark):
    def make_failure_event(hours, event_id, run_id, message):
        return (
            event_id,
            at(hours),
            "flow_progress",
            run_id,
            "flow",
            message,
            '{"flow_progress":{"status":"FAILED"}}',
        )

    events = [
        *[make_failure_event(1, 1, 1, "Disk full\n  in step one")] * 2,
        completed(2, 2, run_id=1),
        completed(3, 3, run_id=2),
        make_failure_event(4, 4, 2, "Disk full\n  in step two"),
        make_failure_event(5, 5, 2, None),
    ]
    causes = summarize_failure_causes(table(spark, EVENT_COLUMNS, *events))
    assert to_multiset(causes) == to_multiset(
        [("Disk full", 2, 2, 1, at(1), at(4)), ("", 1, 1, 0, at(5), at(5))]
    )


def test_retried_batch_does_not_log_duplicate_event(lake, monkeypatch):
    log = lake.log("raw")

    def run_checks(run_id):
        stream = lake.spark.readStream.schema("n int").parquet(lake.landing_folder("t"))
        check_stream(
            stream,
            {"positive": "n > 0"},
            log,
            f"{lake.root}/checks",
            table="t",
            run_id=run_id,
        )

    land_rows(lake, "t", "n int", (1,), (None,))
    with stopping(monkeypatch, EventLog, "write", after=True):
        run_checks(1)
    run_checks(2)
    land_rows(lake, "t", "n int", (1,), (None,))
    run_checks(3)
    details = (
        '{"flow_progress":{"data_quality":{"expectations":['
        '{"name":"raw raw_t - positive","dataset":"raw_t","passed_records":1,"failed_records":1}]}}}'
    )
    assert to_multiset(log.read(), "run_id", "details") == to_multiset(
        [(1, details), (3, details)]
    )


@pytest.mark.parametrize(
    "stop", [(DailyTable, "add_batch"), (DailyTable, "replace_days")]
)
def test_late_event_rewrites_only_its_date_partition_and_is_counted_once(
    lake, monkeypatch, stop
):
    path = lake.report_folder("live")
    before = monitors.update_daily_report(
        make_event_stream(lake, result(1, 5, 0), result(25, 6, 0)), path
    ).inputFiles()
    stream = make_event_stream(lake, result(2, 1, 1), result(2, 1, 1))
    with stopping(monkeypatch, *stop, after=True):
        monitors.update_daily_report(stream, path)
    report = monitors.update_daily_report(stream, path)
    expected = [(FIRST, "failed", 7), (SECOND, "passed", 6)]
    assert to_multiset(
        report, "execution_date", "status", "passing_records"
    ) == to_multiset(expected)
    assert set(before) & set(report.inputFiles()) == {
        file for file in before if str(SECOND) in file
    }


def test_live_tables_skip_listing_old_date_folders_but_apply_late_events(lake):
    def log_result(file_name, passed):
        for job in ("bronze", "silver"):
            event_id, timestamp, *rest = result(1, passed, 0)
            lake.log(job).write(file_name, [(event_id, timestamp.isoformat(), *rest)])

    log_result("2024-02-01/first.parquet", 1)
    follow_logs(lake)
    log_result("2024-02-01/never listed.parquet", 100)
    log_result(f"{utc_now().date()}/late.parquet", 10)
    follow_logs(lake)
    assert to_multiset(
        lake.table("live_quality_log"), "execution_date", "passing_records"
    ) == {(FIRST, 22): 1}


def test_late_event_clears_alert(lake):
    def update_alerts(*events):
        alerts = monitors.update_failure_alerts(
            make_event_stream(lake, *events), lake.report_folder("a")
        )
        return to_multiset(alerts, "window_start", "checked_records")

    assert update_alerts(result(0, 98, 2), result(12, 99, 1)) == to_multiset(
        [(at(-3), 100), (at(0), 100)]
    )
    assert update_alerts(result(-1, 100, 0)) == to_multiset([(at(0), 100)])
    assert not update_alerts(result(5.9, 100, 0))


def test_alert_window_can_span_multiple_days(lake):
    stream = make_event_stream(lake, result(1, 0, 1), result(49, 0, 2))
    window_options = {"period": dt.timedelta(days=3), "every": dt.timedelta(days=1)}
    alerts = monitors.update_failure_alerts(
        stream, lake.report_folder("a"), **window_options
    )
    expected = [(at(-48), 1), (at(-24), 1), (at(0), 3), (at(24), 2), (at(48), 2)]
    assert to_multiset(alerts, "window_start", "failing_records") == to_multiset(
        expected
    )
    with pytest.raises(ValueError, match="no multiple"):
        monitors.update_failure_alerts(
            stream, lake.report_folder("b"), every=dt.timedelta(hours=4)
        )


def test_older_result_does_not_overwrite_newer_status(lake):
    def update_status(*events):
        return monitors.update_status_board(
            make_event_stream(lake, *events), lake.report_folder("b")
        ).first()[2:]

    assert update_status(result(5, 9, 0)) == (at(5), 9, 0, "passed", None)
    assert update_status(result(1, 1, 3), result(2, 1, 0)) == (
        at(5),
        9,
        0,
        "passed",
        at(1),
    )
    assert update_status(result(5, 1, 1)) == (at(5), 1, 1, "failed", at(5))


def test_completion_events_match_across_refreshes_and_date_boundaries(lake):
    def update_handoffs(bronze, silver):
        streams = make_event_stream(lake, *bronze, log="bronze"), make_event_stream(
            lake, *silver, log="silver"
        )
        matches = monitors.update_layer_handoffs(*streams, lake.report_folder("h"))
        return to_multiset(matches, "bronze_event_id", "silver_event_id", "overdue")

    assert update_handoffs(
        [completed(23.5, 1, run_id=1)], [completed(50, 20, run_id=2)]
    ) == to_multiset([(1, None, True)])
    too_early = completed(23.4, 10, 1)
    at_deadline = completed(24.5, 11, 1)
    too_late = completed(24.6, 12, 1)
    assert update_handoffs(
        [], [too_early, at_deadline, at_deadline, too_late]
    ) == to_multiset([(1, 11, False)])
    late_and_duplicate_events = [
        completed(50, 2, run_id=2),
        completed(23.5, 1, run_id=1),
    ]
    assert update_handoffs(late_and_duplicate_events, []) == to_multiset(
        [(1, 11, False), (2, 20, False)]
    )


def test_skewed_run_is_sharded_without_dropping_or_duplicating_matches(
    lake, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 10)
    bronze = make_event_stream(
        lake, *(completed(n / 10, n, run_id=1) for n in range(10)), log="bronze"
    )
    silver = make_event_stream(
        lake, *(completed(0.85, n, run_id=1) for n in range(30)), log="silver"
    )
    matches = monitors.update_layer_handoffs(bronze, silver, lake.report_folder("h"))
    assert to_multiset(matches, "bronze_event_id", "silver_event_id") == to_multiset(
        [*product(range(9), range(30)), (9, None)]
    )


def test_monitors_are_empty_before_first_event(lake):
    land_text(lake, "log", "_nothing_yet")
    stream = lake.spark.readStream.schema(EVENT_COLUMNS).parquet(
        lake.landing_folder("log")
    )
    assert monitors.update_daily_report(stream, lake.report_folder("r")).isEmpty()
    assert monitors.update_status_board(stream, lake.report_folder("b")).isEmpty()


def test_batch_without_rule_results_leaves_report_unchanged(lake):
    path = lake.report_folder("live")
    assert monitors.update_daily_report(
        make_event_stream(lake, make_event(1, "{}")), path
    ).isEmpty()
    report = to_multiset(
        monitors.update_daily_report(make_event_stream(lake, result(1, 5, 0)), path)
    )
    assert len(report) == 1
    assert (
        to_multiset(
            monitors.update_daily_report(
                make_event_stream(lake, completed(2, 1, run_id=1)), path
            )
        )
        == report
    )


def test_dataset_is_overdue_when_idle_time_exceeds_longest_previous_gap(spark):
    run_days = {
        "daily": [7, 8, 9, 9],
        "stopped": [5, 6, 7],
        "weekly": [0, 7],
        "once": [2],
        None: [1],
    }
    runs = [(name, day, "COMPLETED") for name in run_days for day in run_days[name]] + [
        ("stopped", 10, "FAILED")
    ]
    rows = [
        (
            at(24 * day),
            "flow_progress",
            day,
            name,
            json.dumps({"flow_progress": {"status": status}}),
        )
        for name, day, status in runs
    ]
    schema = "timestamp timestamp_ntz, event_type string, run_id bigint, flow_name string, details string"
    events = table(spark, schema, *rows)
    assert to_multiset(
        find_overdue_datasets(events),
        "flow_name",
        "longest_pause_days",
        "idle_days",
        "overdue",
    ) == to_multiset(
        [
            ("daily", 0, 0, False),
            ("stopped", 0, 2, True),
            ("weekly", 6, 2, False),
            ("once", None, 7, True),
        ]
    )
    assert find_overdue_datasets(events.limit(0)).count() == 0
