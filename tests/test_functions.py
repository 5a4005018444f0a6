"""Tests for column functions. All malformed JSON and CSV inputs are synthetic."""

import csv
import datetime as dt
import io
import json
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from lakelayers.functions.json_text import json_field, json_fields, cast_json_value
from lakelayers.functions.keys import (
    validate_key_columns,
    content_digest,
    key_hash,
    normalized_code,
)
from lakelayers.functions.paths import file_folder, file_name, extract_partition_value
from lakelayers.functions.rule_names import rule_layer, substring_after
from lakelayers.functions.text import csv_fields, try_cast_text
from lakelayers.functions.times import seconds_between, whole_seconds_between
from tests.helpers import evaluate, settings, table

few_examples = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def test_file_name_starts_at_last_anchor_and_decodes_only_spaces(spark):
    cases = {
        "file:/x/Data/t/raw/a%20b.parquet": "Data/t/raw/a b.parquet",
        "file:/x/Data/y/Data/t/p.parquet": "Data/t/p.parquet",
        "file:/x/MetaData/t/p.parquet": "Data/t/p.parquet",
        "file:/x/data/t/p%20q.parquet": "file:/x/data/t/p q.parquet",
        "file:/x/Data/a+b%23c.parquet": "Data/a+b%23c.parquet",
        None: None,
    }
    assert evaluate(spark, file_name, cases) == list(cases.values())


def test_file_folder(spark):
    assert evaluate(spark, file_folder, ["a/b c/d.parquet", "d.parquet", None]) == [
        "a/b c",
        "",
        None,
    ]


def test_extract_partition_value_uses_innermost_directory(spark):
    cases = {
        "s3://b/region=old/t/region=eu/f": "eu",
        "s3://b/region=a%20b+c%252Fd/day=1/f": "a b+c/d",
        "s3://b/subregion=eu/f": None,
        "s3://b/region=__HIVE_DEFAULT_PARTITION__/f": None,
    }
    assert evaluate(
        spark, lambda uri: extract_partition_value(uri, "region"), cases
    ) == list(cases.values())


def test_rule_name_parsing(spark):
    names = [
        "bronze bronze_t - unique id",
        "SILVER silver_a-b - unique id",
        "silver silver_bronze_medals - x",
    ]
    names += ["plain", None]
    assert evaluate(spark, rule_layer, names) == [
        "bronze",
        "silver",
        "bronze",
        "n/a",
        "n/a",
    ]
    short_names = [" unique id", "b - unique id", " x", "plain", None]
    assert (
        evaluate(spark, lambda name: substring_after(name, "-"), names) == short_names
    )


@pytest.mark.parametrize("keys", [[], "id", ["id", "ID"], [""], None])
def test_invalid_key_columns_are_rejected(keys):
    with pytest.raises(ValueError, match="key"):
        validate_key_columns(keys)


def test_normalized_code_changes_only_ascii(spark):
    assert evaluate(spark, normalized_code, [" e1 ", "\te1", "ｅß", "  "]) == [
        "E1",
        "\tE1",
        "ｅß",
        "",
    ]


def test_key_hash_distinguishes_null_positions(spark):
    df = table(spark, "a int, b int", (1, None), (None, 1), (None, None))
    assert df.select(key_hash(["a", "b"])).distinct().count() == 3


def test_content_digest_includes_microseconds_but_ignores_column_order_timezone_and_new_null_columns(
    spark,
):
    timestamp = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    values = [
        (timestamp, "", None),
        (timestamp, None, None),
        (timestamp.replace(microsecond=1), "", None),
    ]
    df = table(spark, "at timestamp, text string, extra int", *values)
    digests = df.select(F.hex(content_digest(df.select("at", "text").schema))).collect()
    assert len(set(digests)) == 3
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            df.select(
                F.hex(content_digest(df.select("text", "extra", "at").schema))
            ).collect()
            == digests
        )


def test_content_digest_ignores_numeric_precision_and_scale(spark):
    def compute_digests(data_type, texts):
        df = table(spark, "n string", *zip(texts)).selectExpr(
            f"array(struct(CAST(n AS {data_type}) AS n)) AS a"
        )
        return df.select(F.hex(content_digest(df.schema))).collect()

    integers = ["0", "1", "10", "-100"]
    fractions = ["1.5", "10.25"]
    for texts, data_types in (
        (integers, ["int", "bigint"]),
        (integers + fractions, ["decimal(14,4)", "decimal(30,9)", "float"]),
    ):
        assert len(set(expected := compute_digests("decimal(12,2)", texts))) == len(
            texts
        )
        assert all(
            compute_digests(data_type, texts) == expected for data_type in data_types
        )
    assert len(set(compute_digests("bigint", [str(2**53), str(2**53 + 1)]))) == 2


def test_seconds_between_ignores_dst_in_session_timezone(spark):
    dst_interval = (dt.datetime(2024, 3, 10, 1), dt.datetime(2024, 3, 10, 4, 0, 0, 1))
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", dst_interval)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        row = df.select(
            seconds_between(df.a, df.b), whole_seconds_between(df.b, df.a)
        ).first()
    assert row == (Decimal("10800.000001"), -10801)


def test_json_parsing_requires_single_well_formed_object(spark):
    malformed = [None, "", "null", "1", "[{}]", '{"a":1']
    malformed += ['{"a":1}}', '{"a":1} x', "{}{}", "{},{}", "{}]", '{},{"_seal":1}]']
    malformed += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"b":"\\q","a":1}',
        '{"a":{"n":1 2},"b":1}',
        "{a:1}",
    ]
    texts = [*malformed, "{}", ' {\n"a" : null }\t', '{"a":1,"a":1}']
    expected = [False] * len(malformed) + [True] * 3
    assert (
        evaluate(spark, lambda text: json_fields(text).isNotNull(), texts) == expected
    )
    assert (
        evaluate(
            spark,
            lambda text: json_field(text, "a", "struct<n:bigint>").isNotNull(),
            texts,
        )
        == expected
    )


def test_json_validity_matches_python_for_truncations_and_single_character_edits(spark):
    valid_json = (
        '{"a":{"items":[{"n":1,"s":"x\\"y"},{"n":-2.5e1,"s":null}],"t":true},"b":[]}'
    )
    texts = [valid_json[:end] for end in range(len(valid_json))]
    edits = product(range(len(valid_json)), ("", *'{}[]",:x'), (0, 1))
    texts += [
        valid_json[:pos] + char + valid_json[pos + skip :] for pos, char, skip in edits
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    expected = list(map(is_json_object, texts))
    schema = "struct<items:array<struct<n:bigint,s:string>>>"
    assert (
        evaluate(spark, lambda text: json_fields(text).isNotNull(), texts) == expected
    )
    assert (
        evaluate(spark, lambda text: json_field(text, "a", schema).isNotNull(), texts)
        == expected
    )


def test_value_unsupported_by_variant_does_not_affect_other_fields(spark):
    duplicate_key_json = '{"a":"\\"s","a":2}'
    texts = [
        f'{{"id":1,"s":"7","x":{value}}}'
        for value in (duplicate_key_json, f"[{duplicate_key_json}]", "9" * 1200)
    ]

    def parse_long_fields(text):
        fields = json_fields(text)
        return F.struct(
            *(cast_json_value(fields[name], LongType()) for name in ("id", "s", "x"))
        )

    assert evaluate(spark, parse_long_fields, texts) == [(1, None, None)] * 3
    assert evaluate(
        spark, lambda text: json_fields(text)["x"].cast("string"), texts[:1]
    ) == [duplicate_key_json]
    nested = f'{{"a":[{{"n":1.5,"s":"x","extra":{duplicate_key_json}}},{{"n":2}}]}}'
    [actual] = evaluate(
        spark,
        lambda text: json_field(text, "a", "array<struct<n:bigint,s:string>>")["value"],
        [nested],
    )
    assert actual == [(None, "x"), (2, None)]


def test_type_mismatch_does_not_affect_sibling_values(spark):
    text = '{"a":[{"n":"1","s":2},5,{"n":{"n":1},"s":"x"},{"n":3000000000}]}'
    [actual] = evaluate(
        spark,
        lambda t: json_field(t, "a", "array<struct<n:bigint,s:string>>")["value"],
        [text],
    )
    assert actual == [(None, "2"), None, (None, "x"), (3_000_000_000, None)]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {
                "12": 12,
                "12.0": None,
                "1e2": None,
                '"12"': None,
                "true": None,
                str(2**63): None,
            },
        ),
        ("int", {"-1": -1, str(2**31): None}),
        ("double", {"12": 12.0, "0.1": 0.1, "1e300": 1e300, '"1"': None}),
        ("boolean", {"false": False, '"true"': None, "1": None}),
        ("string", {'" \\u00e9"': " é", "12": None, "{}": None, "null": None}),
        (
            "timestamp_ntz",
            {
                '"2024-01-05T08:30:00"': dt.datetime(2024, 1, 5, 8, 30),
                '"2024"': None,
                "5": None,
            },
        ),
        ("array<int>", {'[1,"2"]': [1, None], "1": None}),
        ("struct<n:int>", {'{"n":1,"N":2}': Row(n=1), "{}": Row(n=None), "[]": None}),
        ("map<string,int>", {'{"n":1,"m":"x"}': {"n": 1, "m": None}}),
    ],
)
def test_cast_json_value_returns_null_on_type_mismatch(spark, data_type, cases):
    target_type = DataType.fromDDL(data_type)
    texts = [f'{{"v":{text}}}' for text in cases]
    assert evaluate(
        spark, lambda text: cast_json_value(json_fields(text)["v"], target_type), texts
    ) == list(cases.values())


def test_csv_fields(spark):
    long_field = "x," * 200_000
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ' a ,"b\\",5" disk': [" a ", "b\\", '5" disk'],
        '1,"a" ,"b""c"d"': ["1", "a ", 'b"cd"'],
        'a,"open': None,
        'a,"open""': None,
        f'"{long_field}"': [long_field],
    }
    assert evaluate(spark, csv_fields, cases) == list(cases.values())


@few_examples
@given(
    st.lists(
        st.lists(st.text(' a,"\\é\u2028'), min_size=1, max_size=4),
        min_size=50,
        max_size=50,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert evaluate(spark, csv_fields, buffer.getvalue().split("\n")[:-1]) == records


def test_try_cast_text(spark):
    prices = evaluate(
        spark,
        lambda text: try_cast_text(text, DecimalType(4, 2)),
        ["1.005", "-1.005", "100", "n/a"],
    )
    assert prices == [Decimal("1.01"), Decimal("-1.01"), None, None]
    dates = evaluate(
        spark,
        lambda text: try_cast_text(text, DateType()),
        ["2024-02-29", "2023-02-29", "2024"],
    )
    assert dates == [dt.date(2024, 2, 29), None, None]
