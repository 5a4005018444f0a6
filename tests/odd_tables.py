"""Generate a small ledger dataset of edge cases. All data, including malformed text, is synthetic.

Keys and timestamps have low cardinality, so ties, duplicates, nulls and boundary values are frequent.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ARRIVALS = (1, 3, 4)

_TYPES = {
    pa.int32(): "quantity arrival year month day line_no l_linenumber schema_version",
    pa.int64(): "first_id rev account_id id parent_id size_bytes event_id run_id l_orderkey o_orderkey pulses",
    pa.timestamp("us"): "modifiedon landed_at timestamp",
    pa.decimal128(12, 2): "amount credit_limit",
    pa.decimal128(20, 4): "charge",
    pa.float64(): "factor",
    pa.list_(pa.string()): "tags primary_key",
    pa.struct(
        {"street": pa.string(), "city": pa.string(), "postcode": pa.string()}
    ): "address",
}
_NEW_YEAR = dt.datetime(2024, 1, 1)
_MICROSECOND = dt.timedelta(microseconds=1)
_TIMES = (
    None,
    dt.datetime(1969, 12, 31),
    _NEW_YEAR - _MICROSECOND,
    _NEW_YEAR,
    _NEW_YEAR + _MICROSECOND,
    dt.datetime(2030, 1, 1),
)
_TEXTS = (
    None,
    "",
    " ",
    "null",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "é",
    "é",
    "📦",
    "～",
)
_AMOUNTS = (
    None,
    *map(Decimal, ("-0.01", "0", "12.50", "100000", "100000.01", "9999999999.99")),
)
_MESSAGES = (None, "", "Out of space", "Out of space\n  in step one", "\nno headline")
_FOLDERS = (
    "a/Data",
    "team%20north/Data",
    "Data/old/Data",
    "MetaData",
    "data",
    "Data/c+d%23e",
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    pick = random.Random(seed).choice
    entries = _make_feed(pick, "entries", _make_entry, 400)
    accounts = _make_feed(pick, "accounts", _make_account, 200)
    version_key = ("id", "modifiedon", "rev")
    stored_accounts = {
        row["id"]: {**_make_account(pick), **{name: row[name] for name in version_key}}
        for row in accounts[:40]
    }
    stored_accounts[1000] = {**_make_account(pick), "id": 1000}
    tables = {
        "landing_entries": entries,
        "landing_accounts": accounts,
        "stored_accounts": [
            {name: row[name] for name in row if name != "tier"}
            for key, row in stored_accounts.items()
            if key is not None
        ],
        "landing_json": _lines(
            pick, "contacts", lambda: [_make_json_line(pick) for _ in range(25)]
        ),
        "landing_csv": _lines(pick, "prices", lambda: _make_csv_file(pick)),
        "landing_files": _make_file_listing(pick, entries + accounts),
        "table_specs": [
            {"table_name": name, "primary_key": key, "file_format": "parquet"}
            for name in ("t", "a-b", "bronze_medals", "never", "t")
            for key in (["id"], ["id", None], [], ["a", "%s"])
        ],
        "bronze_event_log": _make_event_log(pick),
        "silver_event_log": _make_event_log(pick),
        "lineitem": [
            {"l_orderkey": pick(range(9)), "l_linenumber": pick((None, 1, 2))}
            for _ in range(25)
        ],
        "orders": [{"o_orderkey": key} for key in range(5)],
        "landing_meters": _make_feed(pick, "meters", _make_meter, 40),
    }
    column_types = {
        name: data_type for data_type, names in _TYPES.items() for name in names.split()
    }
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, column_types.get(column, pa.string())) for column in rows[0]]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _make_entry(pick) -> dict:
    return {
        "first_id": pick((None, 0, 0, 0, *range(-1, 9))),
        "second_id": pick((None, "", " ", "E1", "E1", "e1", " E1 ", "Ｅ1", "é", "É")),
        "modifiedon": pick(_TIMES),
        "rev": pick(range(60)),
        "account_id": pick((None, *range(30, 50))),
        "status": pick(
            (
                None,
                None,
                None,
                "",
                "open",
                "open",
                "open",
                "Open",
                "cancelled",
                "posted",
            )
        ),
        "quantity": pick((None, -1, 0, 3, 2**31 - 1)),
        "amount": pick(_AMOUNTS),
        "note": pick(_TEXTS),
    }


def _make_account(pick) -> dict:
    return {
        "id": pick((None, 7, 7, 7, *range(40))),
        "modifiedon": pick(_TIMES),
        "rev": pick(range(60)),
        "parent_id": pick((None, None, None, *range(43))),
        "account_name": pick(_TEXTS),
        "segment": pick((None, "retail")),
        "credit_limit": pick(_AMOUNTS),
        "address": pick((None, {}, {"city": "Venral"}, {"city": "", "street": "Way"})),
        "tags": pick((None, [], [None], ["a", "b"], ["b", "a"])),
        "tier": pick((None, "plus")),
    }


def _make_meter(pick) -> dict:
    return {
        "id": pick((None, 2**32 + 1, 2**53, 2**53 + 1, *range(8))),
        "modifiedon": pick(_TIMES),
        "rev": pick(range(60)),
        "pulses": pick((None, 0, 2**31 - 1, -(2**31), 2**31)),
        "charge": pick((None, *map(Decimal, ("0", "1.5", "9999999.99", "0.0001")))),
        "factor": pick((None, 0.5, 1.0, 1.25, 0.1)),
        "site": pick((None, "", "007", "7", "null", "North end ", "a/b=c+%20", "é📦")),
        "schema_version": pick((1, 1, 2, 3, 9)),
    }


def _make_feed(pick, table_name: str, make_record, num_rows: int) -> list[dict]:
    """Generate a change feed. Rows sharing ``rev`` and ``source_uri`` are exact duplicates; a change may be redelivered in another file."""
    rows, rows_by_rev_and_uri = [], {}
    for _ in range(num_rows):
        record = pick(rows) if rows and pick(range(6)) == 0 else make_record(pick)
        metadata = {
            "source_uri": f"lake://store/{pick(_FOLDERS)}/{table_name}/raw/part%20{pick('ab～📦')}.parquet",
            "arrival": pick(ARRIVALS),
            "year": pick((2023, 2024)),
            "month": 1,
            "day": pick((2, 10)),
            "_rescued_data": pick(
                (
                    None,
                    "{}",
                    '{"a":null,"A":1}',
                    '{"a":{"b":1}}',
                    '{"a":',
                    "[1]",
                    "",
                    '{"a":1} x',
                )
            ),
        }
        rows.append(
            rows_by_rev_and_uri.setdefault(
                (record["rev"], metadata["source_uri"]), record | metadata
            )
        )
    return rows


def _lines(pick, table_name: str, make_file) -> list[dict]:
    rows = []
    for file_index in range(9):
        metadata = {
            "source_uri": f"lake://store/Data/{table_name}/raw/{file_index}",
            "arrival": ARRIVALS[file_index % 3],
        }
        rows += [
            {**metadata, "line_no": line_no, "body": body}
            for line_no, body in enumerate(make_file(), pick((1, 5)))
        ]
    return rows[::-1]


def _make_json_line(pick) -> str:
    values = {
        "id": (None, "7", 1.5, 2**63, *range(12)),
        "modifiedon": (
            None,
            5,
            "soon",
            "2024",
            "2024-02-30T00:00:00",
            "2024-01-05T08:30:00",
            "2024-01-06T00:00:00",
        ),
        "rev": (None, 1, 2, "2", -(2**63)),
        "email": (5, {"a": 1}, *_TEXTS),
        "score": (1, 12.0, "n/a", True),
        "active": (True, False, "true", 1),
        "channel": (None, "web", 3),
        "weight": (None, 1, 0.5, "1"),
        "Email": ("other",),
        "a.b `c`": (1, 2.5),
        "file_name": (1,),
        "": (True,),
        "fax": (None,),
        "labels": ([], ["a"], [1, None]),
        "consent": ({}, {"ok": True}, {"n": 1, "ok": None}),
    }
    fields = {name: pick(choices) for name, choices in values.items() if pick(range(4))}
    text = json.dumps(fields, ensure_ascii=pick((True, False)))
    edge_cases = (
        f"  {text} ",
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        "",
        " ",
        "null",
        "{'id':1}",
    )
    return pick((*[text] * 16, *edge_cases))


def _make_csv_file(pick) -> list[str]:
    values = {
        "id": ("1", '"2"', "", "P-9", "99999999999999999999"),
        "modifiedon": ("2024-01-05 08:30:00", "2024-13-05 08:30:00", "2024", ""),
        "rev": ("-3", "4", "1.5"),
        "label": ("null", '""', " a ", '"a, ""b"""', "c\\", '"d\\"', "ゾ"),
        "price": ("1.005", "-1.005", "n/a", "10000000000", '"1,5"'),
        "unit": ("box", ""),
        "ID": ("5",),
    }
    header = pick((list(values)[:5], list(values)[:6], list(values)[::-1], ["label"]))
    lines = [",".join(header)]
    for _ in range(pick((0, 25, 25, 25))):
        text = ",".join(pick(values[name]) for name in header)
        lines.append(
            pick((*[text] * 10, "", " ", lines[0], text + ",", text + ',"open', "1,2"))
        )
    return lines


def _make_file_listing(pick, rows: list[dict]) -> list[dict]:
    uris = sorted({row["source_uri"] for row in rows})[3:] + ["lake://store/empty"]
    return [
        {
            "source_uri": uri,
            "table_name": pick(("entries", "Entries", "accounts")),
            "file_format": "parquet",
            "size_bytes": pick((0, 100)),
            "landed_at": _NEW_YEAR
            + dt.timedelta(hours=12 * pick(range(24)))
            + pick((0, 0, 1, -1)) * _MICROSECOND,
        }
        for uri in uris
    ]


def _make_event_log(pick) -> list[dict]:
    events = []
    for event_id in range(700):
        event_type = pick((*["flow_progress"] * 20, "FLOW_PROGRESS", "flow_definition"))
        text = json.dumps(_details(pick, event_type), indent=pick((None, 1)))
        escaped = text.replace("expectations", "\\u0065xpectations").replace(
            "COMPLETED", "C\\u004fMPLETED"
        )
        offset = (
            dt.timedelta(days=pick(range(-6, 11)), hours=pick((-1, 0, 1, 3)))
            + pick((0, 0, 1, -1)) * _MICROSECOND
        )
        event = {
            "event_id": event_id,
            "timestamp": _NEW_YEAR + offset,
            "event_type": event_type,
            "run_id": pick((None, *[0] * 20, *range(30))),
            "flow_name": pick((None, "bronze_t", "📦", "～")),
            "message": _MESSAGES[event_id % len(_MESSAGES)],
            "details": pick(
                (
                    *[text] * 20,
                    escaped,
                    text[:-1],
                    text + "]",
                    f"[{text}]",
                    None,
                    "",
                    "{}",
                    "null",
                )
            ),
            "arrival": pick(ARRIVALS),
        }
        events += [event] * pick((1, 1, 1, 2))
    return events


def _details(pick, event_type: str) -> dict:
    datasets = (
        "bronze_t",
        "silver_t",
        "silver_a-b",
        "silver_bronze_medals",
        "other",
        "📦",
        "～",
        None,
    )
    if event_type == "flow_definition":
        inputs = [pick(datasets) for _ in range(pick((0, 0, 1, 2)))]
        return {
            event_type: {
                "output_dataset": pick(datasets),
                "input_datasets": pick((inputs, inputs, None)),
            }
        }

    def make_expectation():
        dataset = pick((*datasets[:2] * 5, *datasets))
        layer = str(dataset).partition("_")[0]
        fields = {
            "name": pick(
                (
                    *[f"{layer} {dataset} - unique id"] * 9,
                    "SILVER a-b",
                    "plain",
                    "x - y - z",
                    None,
                )
            ),
            "dataset": dataset,
            "passed_records": pick(
                (*(0, 99, 100, 5000, 3_000_000_000) * 5, -1, 1.5, "7", None, 2**63)
            ),
            "failed_records": pick((*(0, 0, 0, 1, 2) * 5, -1, 1.0, True, {"n": 1})),
        }
        return pick((*[fields] * 30, {}, None, 5))

    expectations = [make_expectation() for _ in range(pick(range(4)))]
    progress = {
        "status": pick(
            ("STARTING", "COMPLETED", "COMPLETED", "FAILED", "completed", None, 1)
        ),
        "data_quality": {
            "expectations": pick((*[expectations] * 12, make_expectation(), None))
        },
    }
    return {"flow_progress": pick((*[progress] * 20, 3, None))}
