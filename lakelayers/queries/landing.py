"""Landing zone queries: schema inference, rescued data and file delivery audits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators import landing_audit
from lakelayers.operators.unions import union_with_label
from lakelayers.plans.ledger import ACCOUNTS, ENTRIES, TABLES
from lakelayers.queries.inputs import ACCOUNT_COLUMNS, ENTRY_COLUMNS, read_feed
from lakelayers.sources.inference import FieldCatalog
from lakelayers.sources.stored import read_table
from lakelayers.tables.scratch import create_scratch_folder

_FEEDS = ("landing_entries", "landing_accounts", "landing_json", "landing_csv")
_RECORD_COLUMNS = {ENTRIES.name: ENTRY_COLUMNS, ACCOUNTS.name: ACCOUNT_COLUMNS}


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON feed's schema incrementally, evolving the stored schema with each delivery in order."""
    lines = read_table(spark, data_dir, "landing_json")
    field_catalog = FieldCatalog(spark, create_scratch_folder(spark))
    for arrival in sorted(lines.select(F.collect_set("arrival")).first()[0]) or [0]:
        field_catalog.extend(
            lines.filter(F.col("arrival") == arrival), F.col("body"), arrival
        )
    return field_catalog.read().withColumnRenamed("first_delivery", "first_arrival")


INFER_LANDING_SCHEMA_SQL = """
WITH fields AS (
    SELECT key AS field_name, min(arrival) AS first_arrival,
           list_sort(list(DISTINCT CASE WHEN type NOT LIKE '%BIGINT' THEN type
                                        WHEN try_cast(value::VARCHAR AS BIGINT) IS NULL THEN 'DOUBLE'
                                        ELSE 'BIGINT' END) FILTER (type <> 'NULL')) AS kinds
    FROM landing_json, json_each(if(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), body, '{}'))
    GROUP BY key
)
SELECT field_name,
       CASE kinds WHEN ['BIGINT'] THEN 'bigint' WHEN ['DOUBLE'] THEN 'double' WHEN ['BIGINT', 'DOUBLE'] THEN 'double'
                  WHEN ['BOOLEAN'] THEN 'boolean' WHEN ['OBJECT'] THEN 'struct' WHEN ['ARRAY'] THEN 'array'
                  ELSE 'string' END AS data_type,
       first_arrival
FROM fields
"""


def rescued_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source fields lost when the raw layer drops ``_rescued_data``, and when each first appeared."""
    feeds = {
        spec.name: read_feed(spark, data_dir, spec).select(
            "_rescued_data", "source_uri", "arrival"
        )
        for spec in TABLES
    }
    return landing_audit.count_rescued_fields(union_with_label(feeds, "table_name"))


RESCUED_DATA_AUDIT_SQL = """
SELECT table_name, field_name, count(*) AS row_total, count(DISTINCT source_uri) AS file_total,
       min(arrival) AS first_arrival
FROM (
    SELECT *, unnest(CASE WHEN json_valid(rescued) AND regexp_matches(rescued, '^\\s*\\{')
                          THEN list_distinct(json_keys(rescued)) ELSE [NULL] END) AS field_name
    FROM (
        SELECT 'entries' AS table_name, _rescued_data AS rescued, source_uri, arrival FROM landing_entries
        UNION ALL
        SELECT 'accounts', _rescued_data, source_uri, arrival FROM landing_accounts
    )
    WHERE rescued IS NOT NULL
)
GROUP BY ALL
"""


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing with loaded rows, flagging files that produced no rows and missing source files."""
    listing = read_table(spark, data_dir, "landing_files").select(
        "source_uri", "table_name", "size_bytes"
    )
    return landing_audit.reconcile_files(
        listing, [read_table(spark, data_dir, name) for name in _FEEDS]
    )


LANDING_RECONCILIATION_SQL = f"""
SELECT source_uri, table_name, size_bytes, coalesce(n, 0) AS row_total,
       CASE WHEN table_name IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'no_rows' ELSE 'loaded' END AS file_state
FROM landing_files FULL JOIN (
    SELECT source_uri, count(*) AS n
    FROM ({" UNION ALL ".join(f"SELECT source_uri FROM {name}" for name in _FEEDS)}) GROUP BY ALL
) USING (source_uri)
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file's records, so the source can stop resending them."""
    duplicates_by_table = {
        spec.name: landing_audit.find_duplicate_files(
            read_feed(spark, data_dir, spec), _RECORD_COLUMNS[spec.name]
        )
        for spec in TABLES
    }
    return union_with_label(duplicates_by_table, "table_name")


REDELIVERED_FILES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, source_uri, arrival, len(content) AS row_total,
           first(source_uri) OVER (PARTITION BY content ORDER BY arrival, source_uri) AS original_uri
    FROM (
        SELECT source_uri, min(arrival) AS arrival, list_sort(list(row({", ".join(columns)}))) AS content
        FROM landing_{table} GROUP BY source_uri
    )
    QUALIFY source_uri <> original_uri""" for table, columns in _RECORD_COLUMNS.items())


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one day between a source's file deliveries."""
    return landing_audit.landing_gaps(
        read_table(spark, data_dir, "landing_files"), dt.timedelta(days=1)
    )


LANDING_GAPS_SQL = """
SELECT table_name, lag(landed_at) OVER (PARTITION BY table_name ORDER BY landed_at) AS gap_start,
       landed_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM landing_files QUALIFY gap_end > gap_start + INTERVAL 24 HOURS
"""
