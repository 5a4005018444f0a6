"""Shared inputs for the named queries, as DataFrames and as DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.rule_names import CHECKED_LAYERS
from lakelayers.operators.events import extract_complete_results
from lakelayers.operators.latest import latest_per_key
from lakelayers.operators.unions import union_with_label
from lakelayers.plans.ledger import ENTRY_RULES
from lakelayers.plans.spec import TableSpec
from lakelayers.sources.lines import FILE_URI
from lakelayers.sources.stored import read_table

ENTRY_VALUES = ("account_id", "status", "quantity", "amount", "note")
ENTRY_COLUMNS = ("first_id", "second_id", "modifiedon", "rev", *ENTRY_VALUES)
FLAT_ACCOUNT_COLUMNS = (
    "id",
    "modifiedon",
    "rev",
    "parent_id",
    "account_name",
    "segment",
    "credit_limit",
)
ACCOUNT_COLUMNS = (*FLAT_ACCOUNT_COLUMNS, "address", "tags", "tier")


def read_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's full change feed, including ``source_uri`` and ``arrival``."""
    return read_table(spark, data_dir, f"landing_{spec.name}")


def read_raw_changes(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a change feed and convert it to the raw layer's schema."""
    return spec.landing.raw_rows(
        read_feed(spark, data_dir, spec).withColumn(FILE_URI, F.col("source_uri"))
    )


def current_rows(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Return the latest row per key from a change feed."""
    return latest_per_key(read_feed(spark, data_dir, spec), spec.versioning)


def read_logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bronze and silver event logs, labeling each event with its ``log_name``."""
    return union_with_label(
        {
            job: read_table(spark, data_dir, f"{job}_event_log")
            for job in CHECKED_LAYERS
        },
        "log_name",
    )


def read_logged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rule results from both event logs, excluding incomplete results."""
    return extract_complete_results(read_logged_events(spark, data_dir))


ENTRY_COLUMNS_SQL = ", ".join(ENTRY_COLUMNS)
FLAT_ACCOUNT_COLUMNS_SQL = ", ".join(FLAT_ACCOUNT_COLUMNS)
ACCOUNT_COLUMNS_SQL = ", ".join(ACCOUNT_COLUMNS)
FILE_NAME_SQL = (
    "replace(regexp_replace(source_uri, '(?s)^.*(Data/)', '\\1'), '%20', ' ')"
)
NEWEST_FIRST_SQL = "modifiedon DESC NULLS LAST, rev DESC, source_uri DESC"

CURRENT_ENTRIES_SQL = f"""(
    SELECT * FROM landing_entries
    QUALIFY row_number() OVER (PARTITION BY first_id, second_id ORDER BY {NEWEST_FIRST_SQL}) = 1
)"""

CURRENT_ACCOUNTS_SQL = f"""(
    SELECT * FROM landing_accounts QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST_SQL}) = 1
)"""

ENTRY_VERDICTS_SQL = "LATERAL (VALUES {}) AS verdicts(expectation, passed)".format(
    ", ".join(
        f"('{name}', coalesce({condition}, false))"
        for name, condition in ENTRY_RULES.items()
    )
)

LOGGED_EVENTS_SQL = """(
    SELECT *, CASE WHEN json_valid(details) THEN details::JSON END AS parsed
    FROM (
        SELECT 'bronze' AS log_name, * FROM bronze_event_log
        UNION ALL
        SELECT 'silver', * FROM silver_event_log
    )
)"""


def json_integer_sql(json_expr: str, field: str) -> str:
    """Build SQL that extracts a top-level JSON field, yielding null unless it is a 64-bit integer."""
    is_integer = f"json_type({json_expr}, '$.{field}') LIKE '%BIGINT'"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({json_expr} ->> '{field}' AS BIGINT) END"
    )


RULE_RESULTS_SQL = f"""(
    SELECT event_id, run_id, timestamp, timestamp::DATE AS execution_date,
           result ->> 'dataset' AS dataset, result ->> 'name' AS expectation,
           {json_integer_sql("result", "passed_records")} AS passed_records,
           {json_integer_sql("result", "failed_records")} AS failed_records
    FROM (
        SELECT *, unnest(json_extract(parsed, '$.flow_progress.data_quality.expectations[*]')) AS result
        FROM {LOGGED_EVENTS_SQL} WHERE event_type = 'flow_progress'
    )
)"""

LOGGED_RESULTS_SQL = f"""(
    SELECT * FROM {RULE_RESULTS_SQL}
    WHERE dataset IS NOT NULL AND expectation IS NOT NULL
      AND passed_records IS NOT NULL AND failed_records IS NOT NULL
)"""

DAILY_CHECKS_SQL = f"""(
    SELECT dataset, expectation, execution_date,
           sum(passed_records)::BIGINT AS passed, sum(failed_records)::BIGINT AS failed
    FROM {LOGGED_RESULTS_SQL} GROUP BY ALL
)"""

RULE_LAYER_SQL = """CASE WHEN expectation ILIKE '%bronze%' THEN 'bronze'
                         WHEN expectation ILIKE '%silver%' THEN 'silver' ELSE 'n/a' END"""
