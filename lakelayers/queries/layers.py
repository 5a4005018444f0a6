"""Jobs that write one layer of a ledger table to a temporary lake and return the written rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.rule_names import quarantine_name
from lakelayers.operators.deliveries import with_merge_outcome
from lakelayers.operators.latest import Versioning
from lakelayers.plans.lake import Lake
from lakelayers.plans.ledger import (
    ACCOUNTS,
    ENRICHED_ENTRIES,
    ENTRIES,
    QUARANTINED_ENTRIES,
)
from lakelayers.plans.load import TableLoad
from lakelayers.plans.spec import Layer, RawLayer, TableSpec
from lakelayers.queries.inputs import (
    ACCOUNT_COLUMNS,
    ACCOUNT_COLUMNS_SQL,
    CURRENT_ACCOUNTS_SQL,
    CURRENT_ENTRIES_SQL,
    ENTRY_COLUMNS,
    ENTRY_COLUMNS_SQL,
    ENTRY_VERDICTS_SQL,
    FILE_NAME_SQL,
    FLAT_ACCOUNT_COLUMNS,
    FLAT_ACCOUNT_COLUMNS_SQL,
    read_feed,
    read_raw_changes,
)
from lakelayers.sources.landing import RowStream
from lakelayers.sources.stored import read_table, stream_table
from lakelayers.streaming.upsert import upsert, upsert_stream
from lakelayers.tables.keyed import KeyedTable
from lakelayers.tables.scratch import create_scratch_folder


def scd1_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 1 entries table from the full history in one batch, as a baseline for later upserts."""
    load = _run_backfill(Lake.temporary(spark), data_dir, ENTRIES)
    return load.table("scd1").select(*ENTRY_COLUMNS, "source_uri")


SCD1_BACKFILL_SQL = f"SELECT {ENTRY_COLUMNS_SQL}, source_uri FROM {CURRENT_ENTRIES_SQL}"


def scd1_merge_into_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table from existing accounts, merge the change stream into it, and report each row's merge outcome.

    The existing accounts lack ``tier``, which is added by schema evolution. They are flagged as ``adopted``,
    and the flag is part of the tie-breaker, so a redelivered change does not overwrite an existing row.
    """
    stored_accounts = read_table(spark, data_dir, "stored_accounts")
    versioning = Versioning(
        ACCOUNTS.keys, ACCOUNTS.sequence, ("rev", "adopted", "source_uri")
    )
    target = KeyedTable(spark, create_scratch_folder(spark), ACCOUNTS.keys)
    upsert(
        target,
        stored_accounts.withColumn("adopted", F.lit(True)),
        Versioning(ACCOUNTS.keys),
    )
    changes = stream_table(spark, data_dir, "landing_accounts").select(
        *ACCOUNT_COLUMNS, "source_uri"
    )
    upsert_stream(target, changes, versioning)
    is_retained = F.col("adopted").isNotNull()
    outcomes = with_merge_outcome(
        target.read(),
        stored_accounts,
        read_feed(spark, data_dir, ACCOUNTS),
        ACCOUNTS.keys,
        is_retained,
    )
    return outcomes.select(*ACCOUNT_COLUMNS, "outcome")


SCD1_MERGE_INTO_STORED_SQL = f"""
SELECT {ACCOUNT_COLUMNS_SQL},
       CASE WHEN bool_and(landed) OVER account THEN 'inserted' WHEN landed THEN 'updated'
            WHEN bool_or(landed) OVER account THEN 'ignored' ELSE 'untouched' END AS outcome
FROM (SELECT *, false AS landed FROM stored_accounts UNION ALL BY NAME SELECT *, true AS landed FROM landing_accounts)
WINDOW account AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifiedon DESC NULLS LAST, rev DESC, landed, source_uri DESC) = 1
"""


def bronze_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entry changes through the raw and current-state tables into a bronze table with quality checks."""
    raw = RawLayer(
        source=lambda session: RowStream(
            stream_table(session, data_dir, "landing_entries"), "source_uri"
        )
    )
    load = TableLoad(Lake.temporary(spark), replace(ENTRIES, raw=raw))
    load.refresh(["bronze"])
    return load.table("bronze").select(*ENTRY_COLUMNS, "file_name", "row_count")


BRONZE_LAYER_REFRESH_SQL = f"""
SELECT {ENTRY_COLUMNS_SQL}, {FILE_NAME_SQL} AS file_name, 1::BIGINT AS row_count FROM {CURRENT_ENTRIES_SQL}
"""


def silver_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the silver layer from stored bronze accounts, flagging duplicate account names."""
    lake = Lake.temporary(spark)
    _run_backfill(lake, data_dir, ACCOUNTS).refresh(["bronze"])
    load = TableLoad(lake, replace(ACCOUNTS, silver=Layer(keys=["account_name"])))
    load.refresh(["silver"])
    return load.table("silver").select(*FLAT_ACCOUNT_COLUMNS, "tier", "row_count")


SILVER_LAYER_REFRESH_SQL = f"""
SELECT {FLAT_ACCOUNT_COLUMNS_SQL}, tier,
       if(account_name IS NULL, 1, count(*) OVER (PARTITION BY account_name)) AS row_count
FROM {CURRENT_ACCOUNTS_SQL}
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write entries that pass every rule to silver, and quarantine the rest with their failed rules."""
    lake = Lake.temporary(spark)
    load = _run_backfill(lake, data_dir, QUARANTINED_ENTRIES)
    load.refresh()
    valid_entries = load.table("silver").withColumn("destination", F.lit("silver"))
    quarantined_entries = lake.table(
        quarantine_name("silver", ENTRIES.name)
    ).withColumn("destination", F.lit("quarantine"))
    all_entries = valid_entries.unionByName(
        quarantined_entries, allowMissingColumns=True
    )
    return all_entries.select(*ENTRY_COLUMNS, "destination", "failed_rules")


SILVER_QUARANTINE_SQL = f"""
SELECT {ENTRY_COLUMNS_SQL}, if(bool_and(passed), 'silver', 'quarantine') AS destination,
       string_agg(expectation, ',' ORDER BY expectation) FILTER (NOT passed) AS failed_rules
FROM {CURRENT_ENTRIES_SQL}, {ENTRY_VERDICTS_SQL} GROUP BY {ENTRY_COLUMNS_SQL}
"""


def silver_enrichment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver entries table enriched with bronze account details, without dropping or duplicating entries."""
    lake = Lake.temporary(spark)
    _run_backfill(lake, data_dir, ACCOUNTS).refresh(["bronze"])
    load = _run_backfill(lake, data_dir, ENRICHED_ENTRIES)
    load.refresh()
    enrichment_columns = ("account_name", "segment", "tier", "city", "account_found")
    return load.table("silver").select(
        *ENTRIES.keys,
        "modifiedon",
        "account_id",
        "status",
        "amount",
        *enrichment_columns,
    )


SILVER_ENRICHMENT_JOIN_SQL = f"""
SELECT first_id, second_id, entry.modifiedon, account_id, status, amount,
       account_name, segment, tier, address.city AS city, id IS NOT NULL AS account_found
FROM {CURRENT_ENTRIES_SQL} entry LEFT JOIN {CURRENT_ACCOUNTS_SQL} account ON id = account_id
"""


def _run_backfill(lake: Lake, data_dir: str, spec: TableSpec) -> TableLoad:
    load = TableLoad(lake, spec)
    load.backfill(read_raw_changes(lake.spark, data_dir, spec))
    return load
