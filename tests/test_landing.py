"""Tests for raw layer ingestion using real files. All malformed lines are synthetic."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakelayers import Lake, Landing, RawLayer, Redeliveries, TableLoad, TableSpec
from lakelayers.functions.footers import schema_fingerprint
from lakelayers.operators.landing_audit import (
    find_duplicate_files,
    extract_rescued_values,
)
from lakelayers.operators.events import skipped_lines
from lakelayers.sources import inference
from lakelayers.sources.landing import LOSSLESS_READ_OPTIONS, LOSSLESS_WRITE_OPTIONS
from lakelayers.streaming.trigger import process_available
from lakelayers.tables.append import AppendTable
from lakelayers.tables.files import Location
from lakelayers.tables.schemas import SchemaConflict
from tests.helpers import to_multiset, land_rows, land_text, settings, stopping, table


def ingest_raw(lake, landing=Landing(), **spec_kwargs):
    load = TableLoad(lake, TableSpec("t", ["id"], landing=landing, **spec_kwargs))
    load.ingest()
    return load.table("raw")


@pytest.fixture
def local_lake(spark, tmp_path, lake):
    """Return a lake and the local filesystem path of its landing folder."""
    folder = tmp_path / "Data" / "team north" / "t" / "raw"
    folder.mkdir(parents=True)
    return Lake(spark, str(folder.parent.parent), lake.schema), folder


def test_each_file_is_ingested_once_with_file_name_and_without_delivery_columns(
    local_lake,
):
    lake, folder = local_lake
    partition_dir = folder / "year=2024" / "month=1" / "day=5"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [1, 1], "year": [2024, 2024], "_rescued_data": ["{}", None]}),
        partition_dir / "a b.parquet",
    )
    assert ingest_raw(lake).columns == ["id", "file_name"]

    # Corrupt the ingested file so rereading it fails, and backdate the late-arriving file to before all others.
    (partition_dir / "a b.parquet").write_text("no longer Parquet")
    pq.write_table(pa.table({"id": [2]}), partition_dir / "late [1]*.parquet")
    os.utime(partition_dir / "late [1]*.parquet", (1e9, 1e9))
    (partition_dir / "empty.parquet").touch()
    ingest_raw(lake)
    prefix = "Data/team north/t/raw/year=2024/month=1/day=5"
    assert to_multiset(ingest_raw(lake)) == {
        (1, f"{prefix}/a b.parquet"): 2,
        (2, f"{prefix}/late %5B1%5D*.parquet"): 1,
    }


def test_schema_evolution_adds_columns_and_widens_types_without_reload(lake):
    land_rows(lake, "t", "id int, place struct<city:string>", (1, ("A",)))
    ingest_raw(lake)
    land_rows(
        lake,
        "t",
        "note string, place struct<zip:int,city:string>, id bigint",
        ("x", (9, "B"), 2**40),
    )
    land_rows(lake, "t", "id bigint, other int", (3, 7))
    expected = [
        (1, ("A", None), None, None),
        (2**40, ("B", 9), "x", None),
        (3, None, None, 7),
    ]
    assert to_multiset(ingest_raw(lake), "id", "place", "note", "other") == to_multiset(
        expected
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_type_widening_within_single_batch(lake, file_format):
    deliveries = [
        ("id int", (1,)),
        ("id int", (2,)),
        ("id bigint", (2**40,)),
        ("n float, id bigint", (0.5, 4)),
    ]
    for schema, row in deliveries:
        table(lake.spark, schema, row).write.save(
            lake.landing_folder("t"), file_format, mode="append"
        )
    assert to_multiset(
        ingest_raw(lake, Landing(file_format)), "id", "n"
    ) == to_multiset([(1, None), (2, None), (2**40, None), (4, 0.5)])


def test_small_file_schema_differences_are_detected_on_executors(
    local_lake, monkeypatch
):
    lake, folder = local_lake
    driver_reads = []
    parquet_schema = Location.parquet_schema
    monkeypatch.setattr(
        Location,
        "parquet_schema",
        lambda file: driver_reads.append(file) or parquet_schema(file),
    )
    versions = [
        (pa.int32(), 1, pa.decimal128(9, 2), Decimal("1.25")),
        (pa.int32(), 2, pa.decimal128(9, 4), Decimal("1.2345")),
        (pa.int64(), 2**53 + 1, pa.decimal128(9, 2), Decimal("9999999.99")),
    ]
    expected = []
    for num_rows in range(1, 13):
        key_type, key, charge_type, charge = versions[num_rows % 3]
        columns = {
            "id": pa.array([key] * num_rows, key_type),
            "charge": pa.array([charge] * num_rows, charge_type),
        }
        pq.write_table(pa.table(columns), folder / f"{num_rows}.parquet")
        expected += [(key, charge)] * num_rows
    assert to_multiset(ingest_raw(lake), "id", "charge") == to_multiset(expected)
    assert not driver_reads


def test_ingests_large_and_small_files_with_mixed_schemas(local_lake):
    lake, folder = local_lake
    sizes = {1: 10, 2: 2**21, 2**40: 10, 2**41: 2**21}
    for key, size in sizes.items():
        columns = {
            "id": pa.array([key], pa.int32() if key < 2**31 else pa.int64()),
            "blob": [bytes(size)],
        }
        pq.write_table(pa.table(columns), folder / f"{key}.parquet", compression="none")
    # With this limit, reading a large file in full through binaryFile would fail.
    with settings(lake.spark, {"spark.sql.sources.binaryFile.maxLength": str(2**20)}):
        assert to_multiset(ingest_raw(lake), "id", F.length("blob")) == to_multiset(
            sizes.items()
        )


def test_load_resumes_from_native_file_stream_checkpoint(lake):
    land_rows(lake, "t", "id int", (1,))
    raw_table = TableLoad(lake, TableSpec("t", ["id"])).raw
    stream_df = lake.spark.readStream.schema("id int").parquet(lake.landing_folder("t"))
    process_available(stream_df, raw_table.checkpoint, raw_table.append)
    land_rows(lake, "t", "id bigint", (2**40,))
    land_rows(lake, "t", "id int", (3,))
    assert to_multiset(ingest_raw(lake), "id") == to_multiset([(1,), (2**40,), (3,)])


def test_schema_fingerprint_depends_on_schema_not_data(spark):
    def build_parquet(
        num_rows: int, name: str = "id", data_type: pa.DataType = pa.int32()
    ) -> bytes:
        pq.write_table(
            pa.table({name: pa.array(range(num_rows), data_type)}),
            buffer := pa.BufferOutputStream(),
            100,
        )
        return buffer.getvalue().to_pybytes()

    same_schema = [build_parquet(num_rows) for num_rows in (0, 1, 20_000)]
    different_schemas = [
        build_parquet(1, "key"),
        build_parquet(1, data_type=pa.int64()),
    ]
    corrupt = [b"", b"PAR1", b"made up, and not Parquet", b"\xff" * 20, bytes(20)]
    files_df = table(
        spark, "content binary", *zip([*same_schema, *different_schemas, *corrupt])
    )
    digests = [
        digest
        for (digest,) in files_df.select(schema_fingerprint(F.col("content"))).collect()
    ]
    assert (
        len(set(digests[:3])) == 1
        and len(set(digests[:5]) - {None}) == 3
        and set(digests[5:]) == {None}
    )


def test_load_recovers_after_corrupt_file_is_deleted(local_lake):
    lake, folder = local_lake
    pq.write_table(pa.table({"id": [1]}), folder / "good.parquet")
    (folder / "bad.parquet").write_text("made up, and not Parquet")
    with pytest.raises(Exception, match="bad.parquet"):
        ingest_raw(lake)
    (folder / "bad.parquet").unlink()
    assert to_multiset(ingest_raw(lake), "id") == {(1,): 1}


def test_partition_columns_are_discovered_below_landing_folder_unless_in_file_schema(
    lake,
):
    lake = Lake(lake.spark, f"{lake.root}/env=test", lake.schema)
    land_rows(lake, "t", "id int", (1,), folder="region=eu/year=2024/id=9")
    land_rows(lake, "t", "id int", (2,))
    assert ingest_raw(lake).columns == ["id", "region", "file_name"]
    land_rows(lake, "t", "id int", (3,))
    assert to_multiset(ingest_raw(lake), "id", "region") == to_multiset(
        [(1, "eu"), (2, None), (3, None)]
    )


def test_transform_can_reference_column_missing_from_new_files(lake):
    raw_layer = RawLayer(lambda df: df.withColumn("note", F.concat("note", F.lit("!"))))
    land_rows(lake, "t", "id int, note string", (1, "a"))
    ingest_raw(lake, raw=raw_layer)
    land_rows(lake, "t", "id int", (2,))
    assert to_multiset(ingest_raw(lake, raw=raw_layer), "id", "note") == to_multiset(
        [(1, "a!"), (2, None)]
    )


def test_incompatible_type_raises_schema_conflict(lake):
    land_rows(lake, "t", "id int", (1,))
    ingest_raw(lake)
    land_rows(lake, "t", "id date", (dt.date(2024, 1, 1),))
    with pytest.raises(SchemaConflict, match="id: int cannot become date"):
        ingest_raw(lake)


def test_refresh_processes_all_batches_and_populates_partition_columns(lake):
    for i in range(3):
        land_rows(lake, "t", "id int", (i,), folder=f"shop={i}0")
    raw_df = ingest_raw(lake, Landing(files_per_batch=2, folder_columns="shop int"))
    assert to_multiset(raw_df, "id", "shop") == to_multiset([(0, 0), (1, 10), (2, 20)])


def test_ingest_fails_when_raw_table_checkpoint_is_missing(lake):
    land_rows(lake, "t", "id int", (1,))
    TableLoad(lake, TableSpec("t", ["id"])).raw.append(
        table(lake.spark, "id int", (1,)), 0
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        ingest_raw(lake)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_values_round_trip_in_every_format(lake, file_format):
    texts = [None, "", " ", "null", " a ", '"', '""', 'a,"b"', "\\", '\\"']
    texts += ["a\nb", "a\r\nb", "\r", "\n", "\t", "#", "\0", "é📦\u2028"]
    timestamps = [
        None,
        dt.datetime(2024, 3, 10, 2, 30, 0, 123456),
        dt.datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    amounts = [None, Decimal("-9999999999.99"), Decimal("0.10")]
    schema = "text string, id bigint, moment timestamp_ntz, amount decimal(12,2), last string"
    rows = [
        (text, 2**63 - 1 - n, timestamps[n % 3], amounts[n % 3], text)
        for n, text in enumerate(texts)
    ]
    with settings(lake.spark, {"spark.sql.session.timeZone": "America/New_York"}):
        writer = table(lake.spark, schema, *rows).write
        writer.save(
            lake.landing_folder("t"),
            file_format,
            **LOSSLESS_WRITE_OPTIONS.get(file_format, {}),
        )
        raw_df = ingest_raw(
            lake,
            Landing(
                file_format, schema, options=LOSSLESS_READ_OPTIONS.get(file_format, {})
            ),
        )
    assert to_multiset(raw_df.drop("file_name")) == to_multiset(rows)


def test_other_formats_use_native_spark_readers(lake):
    land_text(lake, "t", "a.xml", "<all><row><id>1</id><note>x</note></row></all>")
    assert to_multiset(
        ingest_raw(lake, Landing("xml", options={"rowTag": "row"})), "id", "note"
    ) == to_multiset([(1, "x")])


@pytest.mark.parametrize("schema", [None, "id string, label string"])
def test_native_csv_reader_rejects_mismatched_headers(lake, schema):
    land_text(lake, "t", "a.csv", "id;label", "1;a")
    land_text(lake, "t", "b.csv", "label;id", "b;2")
    with pytest.raises(Exception, match="header does not conform"):
        ingest_raw(lake, Landing("csv", schema, options={"sep": ";", "header": "true"}))


@pytest.mark.parametrize("flagged", [False, True])
def test_malformed_json_does_not_affect_other_lines_or_values(lake, flagged):
    land_text(
        lake,
        "t",
        "a.json",
        '{"id":1,"n":"many"}',
        "",
        "  ",
        '{"id":2,"n"',
        '{"n":5,"ID":3,"x":1}\r',
        "[]",
    )
    raw_df = ingest_raw(
        lake, Landing("json", "id bigint, n bigint", flag_malformed=flagged)
    ).drop("file_name")
    expected_with_flags = {
        (1, None, False): 1,
        (None, 5, False): 1,
        (None, None, True): 2,
    }
    assert to_multiset(raw_df) == (
        expected_with_flags if flagged else to_multiset([(1, None), (None, 5)])
    )


def test_rescued_values_round_trip_to_source_values(lake):
    record = {
        "id": 1,
        "n": 1.5,
        "N": 'a"b',
        "deep": {"list": [1, None, "é"], "nothing": None},
        "absent": None,
    }
    land_text(lake, "t", "a.json", json.dumps(record), '{"id":2,"n":3}', "broken")
    raw_df = ingest_raw(lake, Landing("json", "id bigint, n bigint", rescue=True))
    assert raw_df.columns == ["id", "n", "_rescued_data", "file_name"]
    assert to_multiset(raw_df.filter("_rescued_data IS NULL"), "id") == {(2,): 1}
    rescued_rows = extract_rescued_values(raw_df, ["id", "n"]).collect()
    rescued = {
        row.field_name: (row.reason, json.loads(row.value_json)) for row in rescued_rows
    }
    assert rescued == {
        "n": ("wrong_type", 1.5),
        "N": ("undeclared", 'a"b'),
        "deep": ("undeclared", record["deep"]),
    }


def test_inferred_json_schema_evolves_without_data_loss(lake):
    land_text(lake, "t", "a.json", '{"id":1,"n":1,"v":1,"later":null,"o":{"a":1}}')
    assert ingest_raw(lake, Landing("json")).columns == [
        "id",
        "n",
        "o",
        "v",
        "file_name",
    ]
    evolved_json = '{"id":2,"n":0.5,"v":"x","later":7,"o":{"OBJECT":[true]},"ID":"twin","file_name":"f"}'
    land_text(lake, "t", "b.json", evolved_json)
    raw_df = ingest_raw(lake, Landing("json")).orderBy("id").drop("file_name")
    assert [row.asDict(True) for row in raw_df.collect()] == [
        {
            "id": 1,
            "n": 1.0,
            "v": "1",
            "later": None,
            "o": {"a": 1, "OBJECT": None},
            "ID_2": None,
            "file_name_2": None,
        },
        {
            "id": 2,
            "n": 0.5,
            "v": "x",
            "later": 7,
            "o": {"a": None, "OBJECT": [True]},
            "ID_2": "twin",
            "file_name_2": "f",
        },
    ]


def test_catalog_handles_many_fields_and_high_cardinality_nested_objects_infer_as_string(
    lake,
):
    lines_df = lake.spark.range(25_000).selectExpr(
        """printf('{"f%d":1,"m":{"k%d":1}}', id, id) AS line"""
    )
    catalog = inference.FieldCatalog(lake.spark, lake.report_folder("fields"))
    catalog.extend(lines_df, F.col("line"), 0)
    catalog.extend(
        table(lake.spark, "line string", ('{"f1":1.5,"F1":null,"m":{"a":1,"a":2}}',)),
        F.col("line"),
        1,
    )
    expected_type_counts = {
        ("bigint", 0): 24_999,
        ("double", 0): 1,
        ("struct", 0): 1,
        ("string", 1): 1,
    }
    assert (
        to_multiset(catalog.read(), "data_type", "first_delivery")
        == expected_type_counts
    )

    for num_keys in (1500, 24_000):
        nested_df = lake.spark.range(num_keys).selectExpr(
            """printf('{"m":{"k%d":1},"o":{"a":1}}', id) AS line"""
        )
        types = inference.infer_json_fields(nested_df, F.col("line"))
        assert {
            name: data_type.simpleString() for name, data_type in types.items()
        } == {"m": "string", "o": "struct<a:bigint>"}


@pytest.mark.parametrize("raw", [RawLayer(), RawLayer(redeliveries=Redeliveries())])
def test_skipped_lines_are_counted_in_raw_log(lake, raw):
    landing = Landing("json", "id bigint, modifiedon bigint")
    for name, lines in {
        "a": ['{"id":1}', "{", "text"],
        "b": ["["],
        "c": ['{"id":2}'],
    }.items():
        land_text(lake, "t", name, *lines)
        ingest_raw(lake, landing, raw=raw)
    skipped_count = F.get_json_object(
        "details", "$.flow_progress.metrics.num_skipped_lines"
    )
    assert to_multiset(
        lake.log("raw").read(), "flow_name", skipped_count
    ) == to_multiset([("raw_t", "2"), ("raw_t", "1")])
    duplicated_log_df = lake.log("raw").read().union(lake.log("raw").read())
    assert to_multiset(
        skipped_lines(duplicated_log_df), "flow_name", "batches", "skipped_lines"
    ) == to_multiset([("raw_t", 2, 3)])


def test_csv_columns_are_mapped_using_per_file_headers(lake):
    landing = Landing(
        "csv", "id bigint, label string, unit string", flag_malformed=True
    )
    land_text(
        lake,
        "t",
        "a.csv",
        "\ufeffid,label\r",
        "1,null\r",
        "",
        "id,label",
        '2,"open',
        "3",
        "4,a,b",
    )
    land_text(lake, "t", "header only.csv", "id,label")
    ingest_raw(lake, landing)
    land_text(
        lake, "t", "b.csv", 'unit,"label",extra,id', 'box," a,""b"" ",x,5', '"",,x,P-6'
    )
    assert to_multiset(ingest_raw(lake, landing).drop("file_name")) == {
        (1, "null", None, False): 1,
        (None, "label", None, False): 1,
        (None, None, None, True): 3,
        (5, ' a,"b" ', "box", False): 1,
        (None, None, None, False): 1,
    }


def test_large_csv_file_is_parsed_by_multiple_tasks(lake):
    land_text(lake, "t", "a.csv", "label,id", *(f"x,{i}" for i in range(1000)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(lake.spark, small_partition_conf):
        raw_df = ingest_raw(lake, Landing("csv", type_hints="id int"))
    assert to_multiset(raw_df, "id", "label") == to_multiset(
        (i, "x") for i in range(1000)
    )
    assert len(raw_df.inputFiles()) > 4


def test_small_files_are_coalesced_unless_open_cost_is_configured(local_lake):
    lake, folder = local_lake
    landing = Landing("csv", "id int")
    open_cost_key = "spark.sql.files.openCostInBytes"

    def ingest_and_count_files(ids: range) -> int:
        for i in ids:
            (folder / f"{i}.csv").write_text(f"id\n{i}\n")
        raw_df = ingest_raw(lake, landing)
        assert to_multiset(raw_df) == to_multiset(
            (i, f"Data/team north/t/raw/{i}.csv") for i in range(ids.stop)
        )
        return len(raw_df.inputFiles())

    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            ingest_and_count_files(range(40)) <= 5
            and lake.spark.conf.get(open_cost_key, None) is None
        )
        with settings(lake.spark, {open_cost_key: "4m"}):
            assert (
                ingest_and_count_files(range(40, 60)) > 20
                and lake.spark.conf.get(open_cost_key) == "4m"
            )


@pytest.mark.parametrize("sequence_type", ["timestamp", "timestamp_ntz", "bigint"])
def test_redelivered_change_is_deduplicated_regardless_of_delay(
    lake, monkeypatch, sequence_type
):
    dedup_layer = RawLayer(redeliveries=Redeliveries(ignoring=["batch"], period_days=1))
    schema = f"id int, modifiedon {sequence_type}, batch int"
    old_seq, new_seq = (
        (1, 2)
        if sequence_type == "bigint"
        else (dt.datetime(1960, 1, 1), dt.datetime(2024, 1, 1))
    )
    land_rows(lake, "t", schema, (1, old_seq, 0), (1, old_seq, 0), (None, None, 0))
    ingest_raw(lake, raw=dedup_layer)
    second_batch = [
        (1, old_seq, 1, None),
        (1, old_seq, 1, ""),
        (1, new_seq, 1, None),
        (None, None, 1, None),
    ]
    land_rows(lake, "t", f"{schema}, note string", *second_batch)
    with settings(lake.spark, {"spark.sql.session.timeZone": "America/New_York"}):
        with stopping(monkeypatch, AppendTable, "append", after=True):
            ingest_raw(lake, raw=dedup_layer)
        raw_df = ingest_raw(lake, raw=dedup_layer)
    assert to_multiset(raw_df, "id", "batch", "note") == to_multiset(
        [(1, 0, None), (None, 0, None), (1, 1, ""), (1, 1, None)]
    )


def test_redelivered_change_with_widened_types_is_deduplicated(lake):
    dedup_layer = RawLayer(redeliveries=Redeliveries())
    for columns_ddl in (
        "id int, amount decimal(12,2)",
        "id bigint, amount decimal(14,4)",
    ):
        land_rows(lake, "t", f"modifiedon int, {columns_ddl}", (1, 1, Decimal("12.50")))
        assert ingest_raw(lake, raw=dedup_layer).count() == 1


def test_late_arriving_rows_from_sparse_periods_are_deduplicated(lake):
    dedup_layer = RawLayer(redeliveries=Redeliveries())
    schema = "id int, modifiedon date"
    old_rows = [(i, dt.date(2010 + i, 1, 1)) for i in range(3)]
    recent_rows = [(i, dt.date(2024, 1, 1)) for i in range(100)]
    land_rows(lake, "t", schema, *old_rows[:2], *recent_rows[:10])
    ingest_raw(lake, raw=dedup_layer)
    land_rows(lake, "t", schema, *old_rows[1:], *recent_rows)
    assert to_multiset(
        ingest_raw(lake, raw=dedup_layer), "id", "modifiedon"
    ) == to_multiset(old_rows + recent_rows)


def test_files_are_duplicates_only_when_row_multisets_match(spark):
    files = {
        ("original", 0): [(1, None), (1, None), (2, 2)],
        ("another order", 1): [(2, 2), (1, None), (1, None)],
        ("third copy", 1): [(1, None), (2, 2), (1, None)],
        ("other repeats", 1): [(1, None), (2, 2), (2, 2)],
        ("null elsewhere", 1): [(None, 1), (None, 1), (2, 2)],
    }
    rows = [(*file, *row) for file, content in files.items() for row in content]
    duplicates_df = find_duplicate_files(
        table(spark, "source_uri string, arrival int, a int, b int", *rows), ["a", "b"]
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [("another order", 1, 3, "original"), ("third copy", 1, 3, "original")]
    )


@pytest.mark.parametrize(
    "options",
    [
        {"flag_malformed": True},
        {"file_format": "json", "rescue": True},
        {"file_format": "csv", "schema": "id int", "type_hints": "id int"},
    ],
)
def test_inapplicable_landing_options_are_rejected(options):
    with pytest.raises(ValueError, match="need|apply"):
        Landing(**options)
