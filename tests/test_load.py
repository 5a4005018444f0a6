"""End-to-end tests for table loads, the run entry point and the CLI."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakelayers import (
    Lake,
    Landing,
    Layer,
    RawLayer,
    RefreshFailed,
    TableLoad,
    TableSpec,
    cli,
    refresh_report,
    run,
)
from lakelayers.operators.events import (
    extract_lineage_edges,
    extract_rule_results,
    summarize_runs,
)
from lakelayers.plans.run import RefreshSkipped
from lakelayers.sources.event_log import EventLog, Outbox
from lakelayers.sources.landing import RowStream
from lakelayers.streaming.monitors import update_daily_report, update_layer_handoffs
from lakelayers.tables import keyed
from lakelayers.tables.append import AppendTable
from lakelayers.tables.files import Location, SavedState
from lakelayers.tables.schemas import SchemaConflict
from tests.helpers import to_multiset, land_rows, land_text, stopping, table

ORDERS = TableSpec("orders", ["id"])
SHOPS = TableSpec("shops", ["id"])
REGISTERED = (ORDERS, SHOPS)
CHANGE_SCHEMA = "id int, modifiedon int, v string"
RUN_TIME = dt.datetime(2024, 2, 1, 8)


def refresh(lake, spec=ORDERS, *layers, **options):
    return TableLoad(lake, spec).refresh(*layers, run_time=RUN_TIME, **options)


def silver(lake):
    return to_multiset(lake.table("silver_orders"), "id", "v")


def get_report_counts(lake):
    return {
        row.expectation: (row.passing_records, row.failing_records)
        for row in refresh_report(lake).collect()
    }


def expected_key_counts(not_null, unique):
    rules = {"not null id": not_null, "unique id": unique}
    layers = ("bronze", "silver")
    return {
        f"{layer} {layer}_orders - {rule}": counts
        for layer in layers
        for rule, counts in rules.items()
    }


def test_load_publishes_tagged_layers_and_logs_every_refresh(lake):
    assert refresh(lake) == refresh(lake, ORDERS, ["silver"]) == {}
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (1, 2, "b"), (None, 1, "n"))
    refresh(lake)
    land_rows(
        lake, "orders", f"{CHANGE_SCHEMA}, extra int", (1, 0, "late", 1), (2, 1, "c", 2)
    )
    assert refresh(lake)["silver"].rows == 3

    catalog_df = lake.spark.sql(f"SELECT * FROM {lake.schema}.silver_orders")
    assert to_multiset(catalog_df) == to_multiset(
        [(1, 2, "b", None, 1), (None, 1, "n", None, 1), (2, 1, "c", 2, 1)]
    )
    assert to_multiset(
        lake.spark.read.parquet(f"{lake.root}/orders/silver")
    ) == to_multiset(catalog_df)
    assert TableLoad(lake, ORDERS).describe().collect() == [
        ("raw_orders", "raw", False, 5, 1, True, False),
        ("scd1_orders", "bronze", True, 3, 1, True, False),
        ("bronze_orders", "bronze", True, 3, 1, True, True),
        ("silver_orders", "silver", True, 3, 1, False, True),
    ]
    assert get_report_counts(lake) == expected_key_counts((3, 2), (5, 0))
    assert lake.quality("data_quality_log") == "bronze"
    assert not lake.is_published("wrk_data_quality_log")

    streams = [lake.log(job).stream() for job in ("bronze", "silver")]
    live_report = update_daily_report(
        streams[0].union(streams[1]), lake.report_folder("live")
    )
    assert to_multiset(live_report) == to_multiset(refresh_report(lake))
    assert to_multiset(
        update_layer_handoffs(*streams, lake.report_folder("handoffs")), "overdue"
    ) == {(False,): 2}


def test_live_tables_are_published_and_stay_in_sync_with_event_logs(lake):
    run(lake, "live")
    assert not lake.is_published("live_quality_log")
    for day, key in enumerate((1, None)):
        land_rows(lake, "orders", CHANGE_SCHEMA, (key, 1, "a"))
        run(lake, "default", [ORDERS], run_time=RUN_TIME + dt.timedelta(days=day))
        cli.main(["live", "--root", lake.root, "--schema", lake.schema])
        report = refresh_report(lake)
        assert to_multiset(
            lake.table("live_quality_log"), *report.columns
        ) == to_multiset(report)
        assert to_multiset(lake.table("live_layer_handoffs"), "overdue") == {
            (False,): day + 1
        }
        assert (
            lake.table("live_rule_status").filter("status = 'failed'").count()
            == 2 * day
        )
        assert lake.table("live_failure_alerts").count() == 4 * day


def test_refresh_without_new_data_reruns_checks_and_rewrites_only_redefined_layers(
    lake,
):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (2, 1, "a"))
    first_results = refresh(lake)
    files = {
        name: lake.table(name).inputFiles()
        for name in ("scd1_orders", "bronze_orders", "silver_orders")
    }
    assert refresh(lake) == first_results
    assert {name: lake.table(name).inputFiles() for name in files} == files
    assert get_report_counts(lake) == expected_key_counts((4, 0), (4, 0))

    refresh(lake, replace(ORDERS, bronze=Layer(lambda df: df.filter("id = 1"))))
    assert silver(lake) == to_multiset([(1, "a")])
    refresh(lake)
    assert silver(lake) == to_multiset([(1, "a"), (2, "a")])


def test_silver_only_rebuild_with_different_key_from_fresh_catalog(lake):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (2, 1, "a"), (3, 1, None))
    refresh(lake)
    land_rows(lake, "orders", CHANGE_SCHEMA, (4, 1, "not loaded yet"))
    fresh_lake = Lake(lake.spark, lake.root, f"{lake.schema}_again")
    results = refresh(fresh_lake, replace(ORDERS, silver=Layer(keys=["v"])), ["silver"])
    assert results["silver"].counts == [
        ("silver silver_orders - not null v", 2, 1),
        ("silver silver_orders - unique v", 1, 2),
    ]
    assert to_multiset(
        fresh_lake.table("silver_orders"), "id", "row_count"
    ) == to_multiset([(1, 2), (2, 2), (3, 1)])


FAILURE_POINTS = {
    "raw files written": dict(
        owner=SavedState,
        name="save",
        after=False,
        when=lambda _, **state: "spans" in state,
    ),
    "raw batch saved": dict(owner=AppendTable, name="append", after=True),
    "snapshot written": dict(
        owner=SavedState,
        name="save",
        after=False,
        when=lambda _, **state: "version" in state,
    ),
    "buckets written": dict(owner=keyed, name="write_bucketed", after=True),
    "bronze written": dict(
        owner=Lake,
        name="publish",
        after=False,
        when=lambda *args: "bronze_orders" in args,
    ),
    "bronze logged": dict(owner=Outbox, name="put", after=True),
    "silver written": dict(
        owner=Lake,
        name="publish",
        after=False,
        when=lambda *args: "silver_orders" in args,
    ),
    "all logged": dict(
        owner=SavedState,
        name="save",
        after=False,
        when=lambda _, **state: "refreshes" in state,
    ),
}


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_restart_after_failure_matches_uninterrupted_load(lake, monkeypatch, stop):
    spec = replace(ORDERS, buckets=4) if stop == "buckets written" else ORDERS
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"))
    refresh(lake, spec)
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 2, "b"), (None, 1, "n"))
    with stopping(monkeypatch, **FAILURE_POINTS[stop]):
        refresh(lake, spec)
    refresh(lake, spec)
    assert silver(lake) == to_multiset([(1, "b"), (None, "n")])
    assert TableLoad(lake, ORDERS).table("raw").count() == 3
    assert get_report_counts(lake) == expected_key_counts((2, 1), (3, 0))


@pytest.mark.parametrize(
    "stop", [name for name in FAILURE_POINTS if name != "buckets written"]
)
def test_file_landing_before_restart_does_not_cause_double_counting(
    lake, monkeypatch, stop
):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"))
    with stopping(monkeypatch, **FAILURE_POINTS[stop]):
        refresh(lake)
    land_rows(lake, "orders", CHANGE_SCHEMA, (2, 1, "b"))
    assert refresh(lake)["silver"].rows == 2
    results = extract_rule_results(lake.events())
    assert set(to_multiset(results, "run_id", "expectation").values()) == {1}
    assert set(to_multiset(results, "run_id", "passed_records").values()) == {4}


@pytest.mark.parametrize("after", [False, True])
def test_events_are_logged_exactly_once_after_interrupted_delivery(
    lake, monkeypatch, after
):
    for name in ("orders", "shops"):
        land_rows(lake, name, CHANGE_SCHEMA, (1, 1, "a"))
    with stopping(monkeypatch, EventLog, "write", after=after):
        run(lake, "default", REGISTERED)
    run(lake, "default", REGISTERED, layers=["raw"])
    assert (
        list(to_multiset(extract_rule_results(lake.events()), "expectation").values())
        == [1] * 8
    )
    assert len(lake.events().inputFiles()) == 2


DIVISION_RULES = {"ratio": "10 / modifiedon > 0"}


@pytest.mark.parametrize(
    "settings",
    [
        {"bronze": Layer(rules=DIVISION_RULES)},
        {"silver": Layer(rules=DIVISION_RULES), "partition_by": "v"},
        {"silver": Layer(rules=DIVISION_RULES, quarantine=True)},
        {"silver": Layer(lambda df: df.withColumn("ratio", 10 / F.col("modifiedon")))},
    ],
    ids=["bronze rule", "partitioned silver rule", "quarantine", "transform"],
)
def test_rule_or_transform_error_preserves_existing_rows_until_source_is_fixed(
    lake, settings
):
    spec = replace(ORDERS, **settings)
    layer = next(iter(settings))
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (2, -1, "a"))
    refresh(lake, spec)
    before = {
        name: to_multiset(lake.table(name)) for name in spec.datasets if layer in name
    }
    land_rows(lake, "orders", CHANGE_SCHEMA, (3, 0, "a"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        refresh(lake, spec)
    assert (
        all(before.values())
        and {name: to_multiset(lake.table(name)) for name in before} == before
    )
    land_rows(lake, "orders", CHANGE_SCHEMA, (3, 5, "mended"))
    refresh(lake, spec)
    assert (3, "mended") in silver(lake)


def test_replayed_or_stale_changes_do_not_rewrite_files(lake):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 5, "a"), (None, 5, "n"))
    refresh(lake)
    files = [lake.table(name).inputFiles() for name in ORDERS.datasets]
    for rows in (
        [(1, 5, "a"), (None, 5, "n")],
        [(1, 4, "late"), (None, None, "undated")],
    ):
        land_rows(lake, "orders", CHANGE_SCHEMA, *rows, folder="sorts later")
        refresh(lake)
        assert [lake.table(name).inputFiles() for name in ORDERS.datasets] == files
    land_rows(
        lake, "orders", CHANGE_SCHEMA, *[(1, 4, "late")] * 3000, (1, 5, "wins the tie")
    )
    refresh(lake)
    assert silver(lake) == to_multiset([(1, "wins the tie"), (None, "n")])


def test_transform_is_evaluated_once(lake):
    calls = lake.spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: calls.add(1) or key // 2, "int")
    land_rows(lake, "orders", CHANGE_SCHEMA, (2, 1, "a"), (3, 1, "b"), (4, 1, None))
    layer = Layer(
        lambda df: df.withColumn("id", counting_udf("id")),
        rules={"v": "v > ''"},
        quarantine=True,
    )
    refresh(lake, replace(ORDERS, silver=layer))
    assert calls.value == 3
    assert to_multiset(lake.table("silver_orders"), "id", "row_count") == {(1, 2): 2}


@pytest.mark.parametrize(
    ("landing", "first", "second"),
    [
        (
            Landing("json"),
            ['{"id":1,"modifiedon":10,"v":"new"}'],
            [
                '{"id":1,"modifiedon":9,"v":"old"}',
                '{"id":1,"modifiedon":"n/a"}',
                '{"id":1,"modifiedon":9.5}',
            ],
        ),
        (
            Landing("json"),
            [
                '{"id":1,"modifiedon":"2024-01-05T08:30:00","v":"new"}',
                '{"id":1,"modifiedon":"n/a"}',
            ],
            ['{"id":1,"modifiedon":5,"rev":null}'],
        ),
        (
            Landing("csv"),
            ["id,modifiedon,rev,v", "1,2024-01-05,10,new"],
            ["id,rev,modifiedon,v", "1,9,2024-01-05,old"],
        ),
        (
            Landing("csv", options={"header": "true"}),
            ["id,modifiedon,v", "1,10,new"],
            ["id,modifiedon,v", "1,9,old"],
        ),
    ],
    ids=["numbers", "times", "csv", "csv by Spark's reader"],
)
def test_versions_from_text_files_are_ordered_by_parsed_value(
    lake, landing, first, second
):
    for name, lines in (("a", first), ("b", second)):
        land_text(lake, "orders", name, *lines)
        refresh(lake, replace(ORDERS, landing=landing, tie_break=["rev"]))
    assert to_multiset(lake.table("silver_orders"), "v") == {("new",): 1}


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("id double, modifiedon int", (1.0, 1)),
        ("id bigint, modifiedon string", (1, "9")),
    ],
)
def test_unsafe_key_or_version_type_change_is_rejected_before_write(lake, schema, row):
    land_rows(lake, "orders", "id bigint, modifiedon int", (2**53, 1), (2**53 + 1, 1))
    refresh(lake)
    land_rows(lake, "orders", schema, row)
    for load_fn in (
        lambda: refresh(lake),
        lambda: TableLoad(lake, ORDERS).backfill(table(lake.spark, schema, row)),
    ):
        with pytest.raises(SchemaConflict, match="identifies or orders"):
            load_fn()
    assert (
        TableLoad(lake, ORDERS).table("raw").count()
        == lake.table("silver_orders").count()
        == 2
    )


def test_csv_source_accepts_header_only_first_file(lake):
    land_text(lake, "orders", "a", "id,modifiedon")
    assert refresh(lake, replace(ORDERS, landing=Landing("csv"))) == {}
    land_text(lake, "orders", "b", "id,modifiedon", "1,9", "1,10")
    refresh(lake, replace(ORDERS, landing=Landing("csv")))
    assert to_multiset(lake.table("silver_orders"), "modifiedon") == {(10,): 1}


def test_json_key_type_mismatch_fails_load_until_type_hint_is_set(lake):
    land_text(
        lake,
        "orders",
        "a",
        f'{{"id":{2**53},"modifiedon":1}}',
        f'{{"id":{2**53 + 1},"modifiedon":1}}',
    )
    refresh(lake, replace(ORDERS, landing=Landing("json")))
    land_text(lake, "orders", "b", '{"id":1.5,"modifiedon":1}')
    with pytest.raises(SchemaConflict, match="id: "):
        refresh(lake, replace(ORDERS, landing=Landing("json")))
    refresh(lake, replace(ORDERS, landing=Landing("json", type_hints="id bigint")))
    assert to_multiset(lake.table("silver_orders"), "id") == to_multiset(
        zip([2**53, 2**53 + 1, None])
    )


def test_bucketed_load_runs_sql_only_in_its_own_schema(lake, monkeypatch):
    statements, original_sql = [], SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda spark, sql: statements.append(sql) or original_sql(spark, sql),
    )
    for key in (1, 2):
        land_rows(lake, "orders", CHANGE_SCHEMA, (key, 1, "a"))
        refresh(lake, replace(ORDERS, buckets=2))
    assert any("BUCKETS" in sql for sql in statements)
    assert all(f"`{lake.schema}`" in sql for sql in statements)


def test_compaction_keeps_recent_history_and_latest_version_per_key_at_cutoff(lake):
    cli_args = [
        "--root",
        lake.root,
        "--schema",
        lake.schema,
        "--tables",
        f"{__name__}:REGISTERED",
    ]
    retained = [
        (1, 5, "at the cutoff"),
        (1, 6, "recent"),
        (1, 6, "recent"),
        (None, None, "undated"),
    ]
    land_rows(
        lake,
        "orders",
        CHANGE_SCHEMA,
        *retained,
        (1, 4, "old"),
        (1, None, "undated"),
        retained[0],
    )
    refresh(lake)
    cli.main(["compact", *cli_args, "--up-to", "5"])
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "late"))
    refresh(lake)
    raw = TableLoad(lake, ORDERS).table("raw")
    assert to_multiset(raw.dropna(subset="file_name").drop("file_name")) == to_multiset(
        [*retained, (1, 1, "late")]
    )
    assert silver(lake) == to_multiset([(1, "recent"), (None, "undated")])


def test_silver_is_not_built_from_partially_written_bronze(lake):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"))
    refresh(lake)
    failing_layer = Layer(
        lambda df: df.withColumn("v", F.raise_error("v").cast("string"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        refresh(lake, replace(ORDERS, bronze=failing_layer))
    with pytest.raises(RuntimeError, match="half written"):
        refresh(lake, ORDERS, ["silver"])
    land_rows(lake, "shops", CHANGE_SCHEMA, (1, 1, "shop"))
    with pytest.raises(RuntimeError, match="half written"):
        refresh(
            lake,
            replace(
                SHOPS, silver=Layer(lambda _, orders: orders, inputs=["bronze_orders"])
            ),
        )
    assert silver(lake) == to_multiset([(1, "a")])
    assert refresh(lake)["bronze"].rows == 1


def test_silver_reuses_bronze_duplicate_counts_only_when_keys_match(lake):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (2, 1, "a"))
    keyed_by_value = Layer(keys=["v"])
    refresh(lake, replace(ORDERS, bronze=keyed_by_value, silver=keyed_by_value))
    assert to_multiset(lake.table("silver_orders"), "row_count") == {(2,): 2}
    refresh(lake, ORDERS, ["silver"])
    assert to_multiset(lake.table("silver_orders"), "row_count") == {(1,): 2}


def test_raw_layer_can_run_ahead_of_downstream_layers(lake):
    for modifiedon in (1, 2):
        land_rows(lake, "orders", CHANGE_SCHEMA, (1, modifiedon, str(modifiedon)))
        run(lake, "default", [ORDERS], layers=["raw"])
    assert TableLoad(lake, ORDERS).table("raw").count() == 2
    assert not lake.is_published("bronze_orders")
    refresh(lake)
    assert silver(lake) == to_multiset([(1, "2")])
    assert TableLoad(lake, ORDERS).current.version() == 1


def test_run_summary_includes_failed_attempts(lake, monkeypatch):
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"))
    for _ in range(2):
        with stopping(monkeypatch, TableLoad, "upsert", after=False):
            TableLoad(lake, ORDERS).refresh()
    TableLoad(lake, ORDERS).refresh()
    summary = summarize_runs(lake.log("bronze").read())
    assert to_multiset(
        summary, "flow_name", "attempts", "failures", "outcome"
    ) == to_multiset([("bronze_orders", 3, 2, "COMPLETED")])


def test_full_refresh_drops_rows_from_deleted_files_and_incremental_loads_resume(
    spark, lake, tmp_path
):
    lake = Lake(spark, str(tmp_path), lake.schema)
    spec = replace(ORDERS, landing=Landing("json"))
    land_text(lake, "orders", "good.json", '{"id":1,"modifiedon":1,"v":"right"}')
    land_text(
        lake,
        "orders",
        "bad.json",
        '{"id":1,"modifiedon":2,"v":"wrong","junk":1}',
        '{"id":2,"modifiedon":2}',
    )
    refresh(lake, spec)
    (tmp_path / "orders/raw/bad.json").unlink()
    refresh(lake, spec, full=True)
    assert lake.table("silver_orders").collect() == [(1, 1, "right", 1)]

    (tmp_path / "orders/raw/good.json").unlink()
    refresh(lake, spec, full=True)
    assert not silver(lake)
    land_text(lake, "orders", "next.json", '{"id":3,"modifiedon":1,"v":"next"}')
    refresh(lake, spec)
    assert silver(lake) == to_multiset([(3, "next")])
    assert get_report_counts(lake) == expected_key_counts((4, 0), (4, 0))


def test_landing_files_are_upserted_into_backfilled_table(lake):
    TableLoad(lake, ORDERS).backfill(
        table(lake.spark, CHANGE_SCHEMA, (1, 5, "history"), (2, 1, "history"))
    )
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 4, "older"), (2, 2, "newer"))
    refresh(lake)
    assert silver(lake) == to_multiset([(1, "history"), (2, "newer")])


def test_table_spec_supports_custom_source_stream(lake):
    def read_inbox(spark):
        return RowStream(
            spark.readStream.schema(CHANGE_SCHEMA).parquet(lake.landing_folder("inbox"))
        )

    for modifiedon in (2, 1):
        land_rows(lake, "inbox", CHANGE_SCHEMA, (1, modifiedon, str(modifiedon)))
        run(lake, "default", [replace(ORDERS, raw=RawLayer(source=read_inbox))])
    assert TableLoad(lake, ORDERS).table("raw").count() == 2
    assert to_multiset(lake.table("bronze_orders"), "v", "file_name") == to_multiset(
        [("2", None)]
    )


def test_custom_layers_use_default_upsert_and_count_quarantined_rows(lake):
    spec = replace(
        ORDERS,
        raw=RawLayer(lambda df: df.withColumn("id", F.abs("id"))),
        bronze=Layer(
            lambda df: df.withColumn("size", F.length("v")), rules={"short": "size < 3"}
        ),
        silver=Layer(rules={"has_value": "v IS NOT NULL"}, quarantine=True),
    )
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (-1, 2, "long"), (2, 1, None))
    results = refresh(lake, spec)
    assert results["bronze"].counts[2] == ("bronze bronze_orders - short", 0, 2)
    assert results["silver"].counts[1:] == [
        ("silver silver_orders - unique id", 1, 0),
        ("silver silver_orders - has_value", 1, 1),
    ]
    assert silver(lake) == to_multiset([(1, "long")])
    assert to_multiset(
        lake.table("quarantine_silver_orders"), "id", "failed_rules"
    ) == to_multiset([(2, "has_value")])

    land_rows(lake, "orders", CHANGE_SCHEMA, (2, 2, "ok"))
    refresh(lake, spec)
    assert silver(lake) == to_multiset([(1, "long"), (2, "ok")])
    assert lake.table("quarantine_silver_orders").isEmpty()


def test_dependent_table_refreshes_after_upstream_and_logs_lineage(lake):
    shop_filter_layer = Layer(
        lambda df, shops: df.join(shops, "id", "left_semi"), inputs=["bronze_shops"]
    )
    dependent_spec = replace(ORDERS, silver=shop_filter_layer)
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"), (2, 1, "b"))
    land_rows(lake, "shops", CHANGE_SCHEMA, (2, 1, "shop"))
    run(lake, "default", [dependent_spec, SHOPS])
    assert silver(lake) == to_multiset([(2, "b")])
    edges = extract_lineage_edges(lake.events().filter("log_name = 'silver'")).filter(
        "downstream = 'silver_orders'"
    )
    assert to_multiset(edges, "upstream") == to_multiset(
        [("bronze_orders",), ("bronze_shops",)]
    )


@pytest.mark.parametrize("concurrency", [1, 8])
def test_tables_wait_for_transitive_dependencies(lake, concurrency):
    def make_spec(name, source):
        return TableSpec(
            name,
            ["id"],
            silver=Layer(lambda _, upstream: upstream, inputs=[f"silver_{source}"]),
        )

    for name in ("orders", "middle", "shops"):
        land_rows(lake, name, CHANGE_SCHEMA, (1, 1, name))
    run(
        lake,
        "default",
        [make_spec("orders", "middle"), make_spec("middle", "shops"), SHOPS],
        concurrency=concurrency,
    )
    assert silver(lake) == to_multiset([(1, "shops")])
    with pytest.raises(ValueError, match="cycle"):
        run(
            lake,
            "default",
            [make_spec("orders", "middle"), make_spec("middle", "orders")],
        )


def test_table_failure_affects_only_itself_and_its_dependents(lake):
    dependent_spec = TableSpec(
        "reader", ["id"], silver=Layer(lambda df, _: df, inputs=["bronze_shops"])
    )
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"))
    land_rows(lake, "shops", "no_key int", (1,))
    with pytest.raises(RefreshFailed) as exc_info:
        run(lake, "default", [dependent_spec, SHOPS, ORDERS])
    assert exc_info.value.errors.keys() == {"shops", "reader"}
    assert isinstance(exc_info.value.errors["reader"], RefreshSkipped)
    assert silver(lake) == to_multiset([(1, "a")])


@pytest.mark.parametrize(
    ("attempt", "complaint"),
    [
        (lambda lake: run(lake, "gold", [ORDERS]), "mode"),
        (
            lambda lake: run(lake, "default", [ORDERS, TableSpec("Orders", ["v"])]),
            "more than once",
        ),
        (lambda lake: run(lake, "default", [TableSpec("orders", [])]), "one or more"),
        (
            lambda lake: run(lake, "default", [TableSpec("../orders", ["id"])]),
            "table name",
        ),
        (
            lambda lake: TableSpec(
                "orders", ["id"], silver=Layer(rules={"unique id": "true"})
            ),
            "standard rules",
        ),
        (
            lambda lake: run(
                lake,
                "default",
                [SHOPS, replace(ORDERS, silver=Layer(max, ["silver_shop"]))],
            ),
            "unknown",
        ),
        (lambda lake: Layer(quarantine=True), "needs rules"),
        (lambda lake: Lake(lake.spark, lake.root, "my-schema"), "schema name"),
        (lambda lake: refresh(lake, ORDERS, ["silver"], full=True), "bronze"),
    ],
)
def test_invalid_config_is_rejected_before_any_write(lake, attempt, complaint):
    with pytest.raises(ValueError, match=complaint):
        attempt(lake)
    assert Location(lake.spark, lake.root).size() == 0


def test_managed_table_with_same_name_is_not_dropped(lake):
    refresh_report(lake)
    lake.spark.range(3).write.saveAsTable(f"{lake.schema}.scd1_orders")
    land_rows(lake, "orders", CHANGE_SCHEMA, (1, 1, "a"))
    with pytest.raises(ValueError, match="not an external table"):
        refresh(lake)
    assert lake.table("scd1_orders").count() == 3


def test_cli_runs_default_and_monitoring_modes_and_named_queries(
    lake, odd_data, capsys
):
    cli_args = ["--root", lake.root, "--schema", lake.schema]
    for name in ("orders", "shops"):
        land_rows(lake, name, CHANGE_SCHEMA, (1, 1, "a"))
    cli.main(
        ["default", *cli_args, "--tables", f"{__name__}:REGISTERED", "--only", "orders"]
    )
    cli.main(["monitoring", *cli_args])
    assert to_multiset(lake.table("data_quality_log"), "dataset") == {
        ("bronze_orders",): 2,
        ("silver_orders",): 2,
    }
    with pytest.raises(SystemExit, match="not registered"):
        cli.main(["default", *cli_args, "--only", "orders"])

    cli.main(
        ["query", "landing_gaps", "--data", odd_data, "--output", f"{lake.root}/gaps"]
    )
    assert "gap_seconds" in lake.spark.read.parquet(f"{lake.root}/gaps").columns
    cli.main(["list"])
    assert "landing_gaps: The periods" in capsys.readouterr().out
