"""Change data capture (CDC) queries: upsert outcomes and record version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.paths import file_name
from lakelayers.operators import deliveries, history, integrity
from lakelayers.operators.latest import Versioning
from lakelayers.plans.ledger import ACCOUNTS, ENTRIES
from lakelayers.queries.inputs import (
    ACCOUNT_COLUMNS,
    CURRENT_ACCOUNTS_SQL,
    CURRENT_ENTRIES_SQL,
    ENTRY_COLUMNS,
    ENTRY_COLUMNS_SQL,
    ENTRY_VALUES,
    FILE_NAME_SQL,
    NEWEST_FIRST_SQL,
    current_rows,
    read_feed,
)
from lakelayers.sources.stored import read_table

PERIOD_CLOSE = "2024-01-01 00:00:00"

_ACCOUNT_VALUES = (
    "account_name",
    "address",
    "credit_limit",
    "parent_id",
    "segment",
    "tags",
    "tier",
)


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entry keys inserted, updated or ignored per refresh. Redelivered changes do not count as updates."""
    versioning = Versioning(ENTRIES.keys, ENTRIES.sequence, ("rev",))
    return deliveries.summarize_upserts(
        read_feed(spark, data_dir, ENTRIES), versioning, "arrival"
    )


UPSERT_OUTCOMES_SQL = """
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY first_id, second_id ORDER BY modifiedon NULLS FIRST, rev) AS place
    FROM landing_entries
), offers AS (
    SELECT arrival, count(*) AS n, max(place) AS offered,
           max(max(place)) OVER (PARTITION BY first_id, second_id ORDER BY arrival
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM ranked GROUP BY first_id, second_id, arrival
)
SELECT arrival, sum(n)::BIGINT AS landed_rows, count(*) FILTER (held IS NULL) AS inserted_keys,
       count(*) FILTER (offered > held) AS updated_keys, count(*) FILTER (offered <= held) AS ignored_keys,
       (sum(inserted_keys) OVER (ORDER BY arrival))::BIGINT AS state_rows
FROM offers GROUP BY arrival
"""


def state_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a downstream feed of account inserts and updates per refresh, listing changed columns and skipping no-ops."""
    accounts = read_feed(spark, data_dir, ACCOUNTS)
    return deliveries.build_change_feed(
        accounts, ACCOUNTS.versioning, "arrival", _ACCOUNT_VALUES, "rev"
    )


_STEP_CHANGES_SQL = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER previous, '{name}', NULL)"
    for name in _ACCOUNT_VALUES
)

STATE_CHANGE_FEED_SQL = f"""
WITH states AS (
    SELECT refresh, landed.* FROM (SELECT DISTINCT arrival AS refresh FROM landing_accounts)
    JOIN landing_accounts landed ON arrival <= refresh
    QUALIFY row_number() OVER (PARTITION BY refresh, id ORDER BY {NEWEST_FIRST_SQL}) = 1
), steps AS (
    SELECT refresh, id, rev, lag(rev) OVER previous AS old_rev,
           concat_ws(',', {_STEP_CHANGES_SQL}) AS changed
    FROM states WINDOW previous AS (PARTITION BY id ORDER BY refresh)
)
SELECT refresh AS arrival, id, if(old_rev IS NULL, 'insert', 'update') AS change_type, old_rev, rev AS new_rev,
       if(old_rev IS NULL, NULL, changed) AS changed_columns
FROM steps WHERE old_rev IS NULL OR changed <> ''
"""


def state_as_of(
    spark: SparkSession, data_dir: str, cutoff: str = PERIOD_CLOSE
) -> DataFrame:
    """Return a snapshot of the entries as of ``cutoff``, flagging those that have changed since."""
    entries = read_feed(spark, data_dir, ENTRIES).select(*ENTRY_COLUMNS, "source_uri")
    return history.get_snapshot_as_of(
        entries, ENTRIES.versioning, F.lit(cutoff).cast("timestamp_ntz")
    ).drop("source_uri")


STATE_AS_OF_SQL = f"""
SELECT {ENTRY_COLUMNS_SQL}, newest > '{PERIOD_CLOSE}' AS changed_since
FROM (SELECT *, max(modifiedon) OVER (PARTITION BY first_id, second_id) AS newest FROM landing_entries)
WHERE modifiedon <= '{PERIOD_CLOSE}'
QUALIFY row_number() OVER (PARTITION BY first_id, second_id ORDER BY {NEWEST_FIRST_SQL}) = 1
"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account with its validity interval (SCD Type 2)."""
    output_columns = ("rev", "account_name", "segment", "credit_limit", "tier")
    accounts = read_feed(spark, data_dir, ACCOUNTS).select(
        "id", "modifiedon", *output_columns, "source_uri"
    )
    versions = history.build_version_history(accounts, ACCOUNTS.versioning)
    return versions.select(
        "id", "valid_from", "valid_to", "version_no", *output_columns
    )


VERSION_HISTORY_SQL = f"""
SELECT id, modifiedon AS valid_from, lead(modifiedon) OVER timeline AS valid_to,
       row_number() OVER timeline AS version_no,
       rev, account_name, segment, credit_limit, tier
FROM (
    SELECT * FROM landing_accounts WHERE id IS NOT NULL AND modifiedon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, modifiedon ORDER BY {NEWEST_FIRST_SQL}) = 1
)
WINDOW timeline AS (PARTITION BY id ORDER BY modifiedon)
"""


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose latest rows tie on ``modifiedon`` but have conflicting values, requiring the tie-breaker."""
    return history.find_sequence_conflicts(
        read_feed(spark, data_dir, ENTRIES), ENTRIES.versioning, ENTRY_VALUES, "rev"
    )


SEQUENCE_CONFLICTS_SQL = f"""
SELECT first_id, second_id, modifiedon, count(*) AS tied_rows,
       count(DISTINCT row({", ".join(ENTRY_VALUES)})) AS variants, max(rev) AS winning_rev
FROM (
    SELECT * FROM landing_entries
    QUALIFY rank() OVER (PARTITION BY first_id, second_id ORDER BY modifiedon DESC NULLS LAST) = 1
)
GROUP BY ALL HAVING variants > 1
"""


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and redelivered entry changes per refresh and date partition."""
    entries = read_feed(spark, data_dir, ENTRIES)
    return deliveries.count_late_rows(
        entries, ENTRIES.versioning, "arrival", "rev", by=["year", "month", "day"]
    )


LATE_ROW_REPORT_SQL = """
SELECT arrival, year, month, day, count(*) AS landed_rows, count(*) FILTER (held > modifiedon) AS outdated_rows,
       max((epoch_us(held) - epoch_us(modifiedon)) // 1000000) FILTER (held > modifiedon) AS max_seconds_behind,
       count(*) FILTER (modifiedon IS NULL) AS undated_rows,
       count(*) FILTER (first_arrival < arrival) AS redelivered_rows
FROM (
    SELECT *, min(arrival) OVER (PARTITION BY first_id, second_id, rev) AS first_arrival,
           max(modifiedon) OVER (PARTITION BY first_id, second_id ORDER BY arrival
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM landing_entries
)
GROUP BY ALL
"""


def file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current entries sourced from each landing file. A rebuild can skip files with none."""
    files = deliveries.summarize_file_contributions(
        read_feed(spark, data_dir, ENTRIES), ENTRIES.versioning, "source_uri", "rev"
    )
    file_name_col = file_name(F.col("source_uri")).alias("file_name")
    return files.select(
        "source_uri", file_name_col, "landed_rows", "distinct_changes", "current_rows"
    )


FILE_CONTRIBUTION_SQL = f"""
SELECT source_uri, {FILE_NAME_SQL} AS file_name, count(*) AS landed_rows, count(DISTINCT rev) AS distinct_changes,
       coalesce(max(supplied), 0) AS current_rows
FROM landing_entries
LEFT JOIN (SELECT source_uri, count(*) AS supplied FROM {CURRENT_ENTRIES_SQL} GROUP BY ALL) USING (source_uri)
GROUP BY source_uri
"""


def rebuilt_table_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored accounts against a rebuild from the feed alone, reporting removed, added and changed rows."""
    stored_accounts = read_table(spark, data_dir, "stored_accounts")
    return integrity.diff_tables(
        stored_accounts, current_rows(spark, data_dir, ACCOUNTS), ACCOUNTS.keys
    )


_REBUILT_CHANGES_SQL = ", ".join(
    f"if(stored.{name} IS DISTINCT FROM rebuilt.{name}, '{name}', NULL)"
    for name in ACCOUNT_COLUMNS
    if name != "tier"
)

REBUILT_TABLE_DIFFERENCES_SQL = f"""
SELECT coalesce(stored.id, rebuilt.id) AS id,
       CASE WHEN rebuilt.rev IS NULL THEN 'only_old' WHEN stored.rev IS NULL THEN 'only_new'
            ELSE 'changed' END AS difference,
       if(difference = 'changed', concat_ws(',', {_REBUILT_CHANGES_SQL}), NULL) AS changed_columns
FROM stored_accounts stored FULL JOIN {CURRENT_ACCOUNTS_SQL} rebuilt ON stored.id IS NOT DISTINCT FROM rebuilt.id
WHERE changed_columns IS DISTINCT FROM ''
"""
