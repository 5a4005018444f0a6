"""Tests for stored tables: schema evolution, idempotent writes, failure recovery and upserts."""

import datetime as dt
from itertools import count, permutations
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, StructType

from lakelayers.operators.latest import Versioning, latest_per_key
from lakelayers.streaming.upsert import upsert, upsert_stream
from lakelayers.tables import keyed
from lakelayers.tables.append import AppendTable
from lakelayers.tables.daily import DailyTable
from lakelayers.tables.files import Location, SavedState, bulk_listing_conf
from lakelayers.tables.keyed import KeyedTable
from lakelayers.tables.schemas import (
    SchemaConflict,
    conform_to_schema,
    merge_schemas,
    wider_type,
)
from lakelayers.tables.scratch import create_scratch_folder
from tests.helpers import (
    to_multiset,
    get_physical_plan,
    settings,
    count_shuffles,
    stopping,
    table,
)

VERSIONING_BY_ID = Versioning(["id"], tie_break=["rev"])
CHANGE_SCHEMA = "id bigint, modifiedon int, rev int, v string"
CHANGE_BATCHES = (
    [
        (1, 1, 1, "old"),
        (2, 1, 1, "kept"),
        (3, 1, 1, "filled"),
        (4, 5, 2, "high"),
        (None, 1, 1, "n1"),
    ],
    [(1, 3, 1, "new"), (3, 2, 1, None), (4, 5, 1, "low"), (None, 2, 1, "n2")],
    [(1, 2, 1, "late"), (2, None, 1, "undated"), (5, -9, 1, "ancient")],
)
EXPECTED_CURRENT_ROWS = [
    (1, 3, 1, "new"),
    (2, 1, 1, "kept"),
    (3, 2, 1, None),
    (4, 5, 2, "high"),
    (5, -9, 1, "ancient"),
    (None, 2, 1, "n2"),
]


@pytest.fixture
def path(spark):
    return f"{create_scratch_folder(spark)}/it's a table"


@pytest.mark.parametrize(
    ("known", "arriving", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("int", "float", "double"),
        ("int", "decimal(5,2)", "decimal(12,2)"),
        ("boolean", "string", "string"),
        (
            "array<struct<a:int>>",
            "array<struct<b:date,A:bigint>>",
            "array<struct<a:bigint,b:date>>",
        ),
        ("map<string,int>", "map<string,double>", "map<string,double>"),
    ],
)
def test_widens_compatible_types(spark, known, arriving, wider):
    assert (
        wider_type(DataType.fromDDL(known), DataType.fromDDL(arriving)).simpleString()
        == wider
    )


@pytest.mark.parametrize("arriving", ["timestamp", "array<int>", "decimal(38,30)"])
def test_schema_conflict_reports_column_path(spark, arriving):
    with pytest.raises(SchemaConflict, match="outer: inner: "):
        merge_schemas(
            *(
                StructType.fromDDL(f"outer struct<inner:{dtype}>")
                for dtype in ("int", arriving)
            )
        )


@pytest.mark.parametrize("exact", ["bigint", "decimal(20,4)"])
def test_high_precision_types_conflict_with_float(spark, exact):
    with pytest.raises(SchemaConflict, match="exactly"):
        wider_type(DataType.fromDDL(exact), FloatType())


def test_stored_column_widens_to_double_only_if_lossless(spark, path):
    raw_table = AppendTable(spark, path)
    raw_table.append(
        table(spark, "small bigint, large array<bigint>", (2**53, [2**63 - 1])), 0
    )
    raw_table.append(table(spark, "small double", (0.5,)), 1)
    for schema, row in (
        ("large array<double>", ([0.5],)),
        ("small bigint", (2**53 + 1,)),
    ):
        with pytest.raises(SchemaConflict, match=schema.split()[0]):
            raw_table.append(table(spark, schema, row), 2)
    assert to_multiset(raw_table.read(), "small") == to_multiset([(2**53,), (0.5,)])


@pytest.mark.parametrize("stop_after", [None, 1, 2])
def test_compaction_frees_space_and_is_crash_safe(spark, path, monkeypatch, stop_after):
    raw_table = AppendTable(spark, path)
    save_counter = count(1)
    for batch_id in range(2):
        raw_table.append(spark.range(20_000), batch_id)
    initial_size = Location(spark, path).size()
    if stop_after:
        failure_options = {
            "after": stop_after == 1,
            "when": lambda *_, **__: next(save_counter) == stop_after,
        }
        with stopping(monkeypatch, SavedState, "save", **failure_options):
            raw_table.thin(lambda df: df.filter("id = 7"))
    else:
        raw_table.thin(lambda df: df.filter("id = 7"))
        assert Location(spark, path).size() < initial_size / 10
    raw_table.append(spark.range(1), 2)
    assert to_multiset(raw_table.read()) == {(7,): 2, (0,): 1}
    assert raw_table.read(after=1).count() == 1
    raw_table.thin(lambda df: df.limit(0))
    assert raw_table.read().isEmpty()


def test_conform_to_schema_matches_nested_fields_by_name(spark):
    source_schema = "s array<struct<b:int,a:int>>, m map<string,int>, t array<int>"
    df = table(spark, source_schema, ([(1, 2), None], {"k": 1}, [3]))
    target_schema = StructType.fromDDL(
        "t string, new int, m map<string,double>, s array<struct<a:bigint,b:int,c:int>>"
    )
    assert conform_to_schema(df, target_schema).collect() == [
        ("[3]", None, {"k": 1.0}, [(2, 1, None), None])
    ]


def test_interrupted_save_preserves_previous_state(spark, path):
    state = SavedState(spark, path)
    assert state.load() == {}
    state.save(a=1)
    state.save(b=2)
    # Simulate a torn write to the file that the next save would use.
    Location(spark, f"{path}.0.json").write_text('{"number": 2, "sta')
    assert state.load() == {"a": 1, "b": 2}
    state.save(a=3)
    assert SavedState(spark, path).load() == {"a": 3, "b": 2}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_append_is_exactly_once_across_failures_and_retries(spark, path, monkeypatch):
    raw_table = AppendTable(spark, path)
    batch_df = table(spark, "id int", (1,))
    raw_table.append(batch_df, 0)
    with stopping(monkeypatch, SavedState, "save", after=False):
        raw_table.append(batch_df, 1)
    assert raw_table.read().count() == 1
    raw_table.append(batch_df, 1)
    raw_table.append(batch_df, 1)
    assert [raw_table.read(after).count() for after in (-1, 0, 1)] == [2, 1, 0]
    with pytest.raises(ValueError, match="earlier batch"):
        raw_table.append(batch_df, 0)


def test_old_batches_are_read_with_evolved_schema(spark, path):
    raw_table = AppendTable(spark, path)
    raw_table.append(table(spark, "id int, v bigint", (1, 10)), 0)
    raw_table.append(table(spark, "extra string, id bigint", ("x", 2)), 1)
    raw_table.append(table(spark, "v string, ID int", ("n/a", 3)), 5)
    assert raw_table.read().dtypes == [
        ("id", "bigint"),
        ("v", "string"),
        ("extra", "string"),
    ]
    assert to_multiset(raw_table.read()) == to_multiset(
        [(1, "10", None), (2, None, "x"), (3, "n/a", None)]
    )


@pytest.mark.parametrize("buckets", [None, 4])
@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_upsert_is_order_independent_and_idempotent(spark, path, order, buckets):
    target = KeyedTable(spark, path, ["id"], buckets=buckets)
    for batch_index in (*order, order[0]):
        upsert(
            target,
            table(spark, CHANGE_SCHEMA, *CHANGE_BATCHES[batch_index]),
            VERSIONING_BY_ID,
        )
    assert to_multiset(target.read()) == to_multiset(EXPECTED_CURRENT_ROWS)


_nullable_int_strategy = st.none() | st.integers(0, 2)
_change_row_strategy = st.tuples(
    _nullable_int_strategy,
    _nullable_int_strategy,
    _nullable_int_strategy,
    st.none() | st.sampled_from("ab"),
)


@pytest.mark.parametrize("buckets", [None, 4])
@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(_change_row_strategy, max_size=25), min_size=2, max_size=3))
def test_upsert_keeps_max_row_per_key_for_arbitrary_batches(spark, buckets, batches):
    target = KeyedTable(spark, create_scratch_folder(spark), ["id"], buckets=buckets)
    for batch in batches:
        upsert(target, table(spark, CHANGE_SCHEMA, *batch), VERSIONING_BY_ID)
    sorted_rows = sorted(
        sum(batches, []), key=lambda row: [(value is not None, value) for value in row]
    )
    assert to_multiset(target.read()) == to_multiset(
        {row[0]: row for row in sorted_rows}.values()
    )


def test_latest_per_key_breaks_ties_on_non_orderable_columns(spark):
    rows = [(1, 1, {"k": 1}), (1, 1, {"k": 2})]
    for input_rows in (rows, rows[::-1]):
        changes_df = table(
            spark, "id int, modifiedon int, m map<string,int>", *input_rows
        )
        assert latest_per_key(
            changes_df, Versioning(["id"]), settle_ties=True
        ).collect() == [rows[1]]


@pytest.mark.parametrize("buckets", [4, 16])
def test_bucketed_merge_does_not_shuffle_stored_rows(spark, path, buckets):
    def make_changes(start, modifiedon):
        return spark.range(start, start + 1000).selectExpr(
            "id", f"{modifiedon} AS modifiedon", "0 AS rev"
        )

    target = KeyedTable(spark, path, ["id"], buckets=buckets)
    upsert(target, make_changes(0, 1), VERSIONING_BY_ID)
    changes_df = make_changes(500, 2).withColumn("added", F.lit("x"))
    merged_df = target.merged(
        changes_df, lambda df: latest_per_key(df, VERSIONING_BY_ID), buckets
    )
    plan_parts = get_physical_plan(merged_df).split("Bucketed: true")
    assert len(plan_parts) == 2
    assert "Exchange" not in plan_parts[0]
    upsert(target, changes_df, VERSIONING_BY_ID)
    assert to_multiset(target.read(), "modifiedon", "added") == {
        (1, None): 500,
        (2, "x"): 1000,
    }
    assert len(target.read().inputFiles()) == buckets


def test_initial_or_small_merge_uses_one_shuffle(spark, path):
    target = KeyedTable(spark, path, ["id"])
    changes_df = table(spark, CHANGE_SCHEMA, *CHANGE_BATCHES[0])
    for _ in range(2):
        assert (
            count_shuffles(
                target.merged(
                    changes_df, lambda df: latest_per_key(df, VERSIONING_BY_ID)
                )
            )
            == 1
        )
        upsert(target, changes_df, VERSIONING_BY_ID)
    assert len(target.read().inputFiles()) == 1


@pytest.fixture
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(keyed, "BUCKETED_FROM_BYTES", 0)
    monkeypatch.setattr(keyed, "MIN_BUCKET_BYTES", 1)


@pytest.mark.usefixtures("every_table_is_large")
def test_large_table_is_bucketed_unless_micro_batch_is_larger(spark, path):
    target = KeyedTable(spark, path, ["id"])
    source_path = create_scratch_folder(spark)

    def upsert_and_check_bucketed(row_count, modifiedon):
        changes_df = spark.range(row_count, numPartitions=1).selectExpr(
            "id", f"{modifiedon} AS modifiedon", "0 AS rev"
        )
        changes_df.write.parquet(source_path, mode="append")
        upsert_stream(
            target,
            spark.readStream.schema(changes_df.schema).parquet(source_path),
            VERSIONING_BY_ID,
        )
        return count_shuffles(target.read().groupBy("id").count()) == 0

    batch_specs = [(1000, 1), (10, 2), (20_000, 3), (10, 4)]
    assert [upsert_and_check_bucketed(*spec) for spec in batch_specs] == [
        False,
        True,
        False,
        True,
    ]
    assert to_multiset(target.read(), "modifiedon") == {(3,): 19_990, (4,): 10}


@pytest.mark.usefixtures("every_table_is_large")
def test_upsert_skips_bucketing_when_batch_size_is_unknown(spark, path):
    target = KeyedTable(spark, path, ["id"])
    for batch in CHANGE_BATCHES:
        upsert(
            target,
            spark.createDataFrame(
                spark.sparkContext.parallelize(batch, 1), CHANGE_SCHEMA
            ),
            VERSIONING_BY_ID,
        )
    assert count_shuffles(target.read().groupBy("id").count()) == 1
    assert to_multiset(target.read()) == to_multiset(EXPECTED_CURRENT_ROWS)


@pytest.mark.usefixtures("every_table_is_large")
def test_keys_match_after_type_widening_and_rebucketing(spark, path, monkeypatch):
    def make_changes(key_type, modifiedon):
        return spark.range(500).selectExpr(
            f"CAST(id AS {key_type}) AS id", f"{modifiedon} AS modifiedon", "0 AS rev"
        )

    target = KeyedTable(spark, path, ["id"])
    monkeypatch.setattr(keyed, "_planned_bytes", lambda changes_df: 0)
    upsert(target, make_changes("int", 0), VERSIONING_BY_ID)
    upsert(target, make_changes("int", 1), VERSIONING_BY_ID)
    assert len(target.read().inputFiles()) == 4
    upsert(target, make_changes("bigint", 2), VERSIONING_BY_ID)
    assert to_multiset(target.read(), "modifiedon") == {(2,): 500}
    monkeypatch.setattr(
        keyed, "BUCKET_BYTES", Location(spark, target.snapshot_path()).size() / 10
    )
    upsert(target, make_changes("bigint", 3), VERSIONING_BY_ID)
    assert to_multiset(target.read(), "modifiedon") == {(3,): 500}
    assert len(target.read().inputFiles()) == 16


@pytest.mark.parametrize("buckets", [None, 4])
def test_failed_merge_leaves_table_unchanged(spark, path, buckets):
    target = KeyedTable(spark, path, ["id"], buckets=buckets)
    for batch in CHANGE_BATCHES:
        upsert(target, table(spark, CHANGE_SCHEMA, *batch), VERSIONING_BY_ID)
    with pytest.raises(Exception, match="made-up failure"):
        error_expr = F.raise_error("made-up failure").cast("string")
        target.merge(target.read(), lambda df: df.withColumn("v", error_expr))
    assert to_multiset(target.read()) == to_multiset(EXPECTED_CURRENT_ROWS)
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]
    with pytest.raises(ValueError, match="must be rebuilt"):
        KeyedTable(spark, path, ["rev"]).read()


def test_folder_is_replaced_only_on_successful_write(lake, path):
    spark = lake.spark
    for row_count in (3, 0, 2):
        lake.replace(path, spark.range(row_count).toDF("a b"))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            lake.replace(path, spark.range(100).selectExpr("1 / (id - 99) AS other"))
        assert to_multiset(spark.read.parquet(path)) == to_multiset(
            zip(range(row_count))
        )
    assert Location(spark, path.rpartition("/")[0]).names() == ["it's a table"]


def test_replace_days_overwrites_only_specified_partitions(spark, path):
    day1, day2, day3 = (dt.date(2024, 1, day) for day in (1, 2, 3))
    daily_table = DailyTable(spark, path, "day")
    daily_table.replace_days(
        table(spark, "day date, n int", (day1, 1), (day2, 2), (day3, 3)),
        [day1, day2, day3],
    )
    daily_table.replace_days(table(spark, "day date, n int", (day2, 20)), [day2, day3])
    assert to_multiset(daily_table.read()) == to_multiset([(day1, 1), (day2, 20)])
    daily_table.replace_days(table(spark, "day date, n int"), [day1, day2])
    assert daily_table.read().isEmpty()


def test_add_batch_is_idempotent_and_read_prunes_partitions(spark, path):
    day1 = dt.date(2024, 1, 1)
    day2 = dt.date(2024, 1, 2)
    daily_table = DailyTable(spark, path, "day")
    assert sorted(
        daily_table.add_batch(table(spark, "day date, n int", (day1, 1), (day2, 2)), 0)
    ) == [day1, day2]
    for _ in range(2):
        assert daily_table.add_batch(
            table(spark, "day date, n int", (day2, 20)), 1
        ) == [day2]
    assert daily_table.add_batch(table(spark, "day date, n int"), 2) == []
    assert to_multiset(daily_table.read()) == to_multiset(
        [(day1, 1), (day2, 2), (day2, 20)]
    )
    assert to_multiset(daily_table.read([day2]), "n") == to_multiset([(2,), (20,)])
    assert len(daily_table.read([day2]).inputFiles()) == 2
    assert daily_table.read([]).isEmpty()


def test_bulk_listing_limits_parallelism_unless_set_in_session(spark, tmp_path):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tracker = spark.sparkContext.statusTracker()
    for i in range(50):
        (tmp_path / str(i)).mkdir()

    def count_listing_tasks() -> int:
        with bulk_listing_conf(spark), bulk_listing_conf(spark):
            spark.read.text(str(tmp_path), recursiveFileLookup=True)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        (stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
        return tracker.getStageInfo(stage_id).numTasks

    assert count_listing_tasks() == 4 and spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: "7"}):
        assert count_listing_tasks() == 7 and spark.conf.get(conf_key) == "7"
