"""Key quality queries: duplicate keys, null keys, candidate keys and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.keys import key_not_null
from lakelayers.functions.rule_names import RULE_NAME, dataset_name
from lakelayers.operators import duplicates, integrity, profiling
from lakelayers.operators.rules import count_key_rules
from lakelayers.operators.unions import union_all
from lakelayers.plans.ledger import ACCOUNTS, ENTRIES
from lakelayers.queries.inputs import (
    ACCOUNT_COLUMNS,
    ACCOUNT_COLUMNS_SQL,
    CURRENT_ACCOUNTS_SQL,
    CURRENT_ENTRIES_SQL,
    ENTRY_COLUMNS,
    ENTRY_COLUMNS_SQL,
    FILE_NAME_SQL,
    current_rows,
    read_feed,
    read_raw_changes,
)
from lakelayers.sources.stored import read_table


def duplicate_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each landed entry with its key's row count and the uniqueness and not-null check results."""
    entries = read_feed(spark, data_dir, ENTRIES).select(*ENTRY_COLUMNS)
    key_checks = {
        "is_unique": F.col("row_count") == 1,
        "key_not_null": key_not_null(ENTRIES.keys),
    }
    return duplicates.with_row_count(entries, ENTRIES.keys).withColumns(key_checks)


DUPLICATE_ANNOTATION_SQL = f"""
SELECT {ENTRY_COLUMNS_SQL},
       if(first_id IS NULL OR second_id IS NULL, 1, count(*) OVER (PARTITION BY first_id, second_id)) AS row_count,
       row_count = 1 AS is_unique,
       first_id IS NOT NULL AND second_id IS NOT NULL AS key_not_null
FROM landing_entries
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry keys that landed more than once, with the values of their earliest row version."""
    output_columns = (*ENTRIES.keys, "modifiedon", "status", "amount")
    entries = read_feed(spark, data_dir, ENTRIES).select(
        *output_columns, *ENTRIES.tie_break
    )
    return duplicates.find_duplicate_keys(
        entries, ENTRIES.keys, ENTRIES.tie_break
    ).select(*output_columns, "row_count")


DUPLICATE_KEYS_SQL = """
SELECT first_id, second_id, modifiedon, status, amount, count(*) OVER (PARTITION BY first_id, second_id) AS row_count
FROM landing_entries
QUALIFY row_count > 1 AND row_number() OVER (PARTITION BY first_id, second_id ORDER BY rev, source_uri) = 1
"""


def collapse_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts by key, keeping the earliest row version and adding the input row count per key."""
    accounts = read_feed(spark, data_dir, ACCOUNTS).select(
        *ACCOUNT_COLUMNS, "source_uri"
    )
    return duplicates.deduplicate_by_key(
        accounts, ACCOUNTS.keys, ACCOUNTS.tie_break
    ).drop("source_uri")


COLLAPSE_BY_KEY_SQL = f"""
SELECT {ACCOUNT_COLUMNS_SQL}, count(*) OVER (PARTITION BY id) AS row_count
FROM landing_accounts QUALIFY row_number() OVER (PARTITION BY id ORDER BY rev, source_uri) = 1
"""


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed entries with a null key column, and their source files, before the upsert deduplicates them."""
    rows = duplicates.null_key_rows(
        read_raw_changes(spark, data_dir, ENTRIES), ENTRIES.keys
    )
    return rows.select(*ENTRIES.keys, "modifiedon", "rev", "null_parts", "file_name")


NULL_KEY_ROWS_SQL = f"""
SELECT first_id, second_id, modifiedon, rev,
       CASE WHEN second_id IS NOT NULL THEN 'first_id'
            WHEN first_id IS NOT NULL THEN 'second_id' ELSE 'first_id,second_id' END AS null_parts,
       {FILE_NAME_SQL} AS file_name
FROM landing_entries WHERE first_id IS NULL OR second_id IS NULL
"""

# (source table, table name used in rule results, key columns)
_CHECKED_TABLES = (
    ("landing_entries", ENTRIES.name, ENTRIES.keys),
    ("landing_accounts", ACCOUNTS.name, ACCOUNTS.keys),
    ("lineitem", "lineitem", ("l_orderkey", "l_linenumber")),
    ("orders", "orders", ("o_orderkey",)),
)


def key_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and unique rule passes and failures on four source tables, before an upsert can mask duplicates."""

    def check_table_keys(
        source_table: str, table: str, keys: tuple[str, ...]
    ) -> DataFrame:
        dataset = F.lit(dataset_name("bronze", table))
        return count_key_rules(read_table(spark, data_dir, source_table), keys).select(
            dataset.alias("dataset"),
            F.format_string(RULE_NAME, F.lit("bronze"), dataset, "expectation").alias(
                "expectation"
            ),
            "passed_records",
            "failed_records",
        )

    return union_all(
        check_table_keys(*table_config) for table_config in _CHECKED_TABLES
    )


KEY_RULE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT 'bronze_{table}' AS dataset, 'bronze bronze_{table} - {rule} {",".join(keys)}' AS expectation,
           count(*) FILTER ({condition}) AS passed_records, count(*) FILTER (NOT ({condition})) AS failed_records
    FROM (
        SELECT {" AND ".join(f"{key} IS NOT NULL" for key in keys)} AS filled,
               count(*) OVER (PARTITION BY {", ".join(keys)}) AS copies
        FROM {source_table}
    )"""
    for source_table, table, keys in _CHECKED_TABLES
    for rule, condition in (
        ("not null", "filled"),
        ("unique", "NOT filled OR copies = 1"),
    )
)


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry keys that collide once ``second_id`` is trimmed and case-normalized."""
    return duplicates.find_normalized_key_collisions(
        read_feed(spark, data_dir, ENTRIES), ENTRIES.keys, "second_id"
    )


CLEAN_CODE_SQL = "translate(trim(second_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

KEY_SPELLING_COLLISIONS_SQL = f"""
SELECT first_id, {CLEAN_CODE_SQL} AS clean_second_id, count(*) AS spellings, sum(n)::BIGINT AS row_total,
       first(second_id ORDER BY n DESC, second_id) AS usual_spelling
FROM (
    SELECT first_id, second_id, count(*) AS n FROM landing_entries
    WHERE first_id IS NOT NULL AND second_id IS NOT NULL GROUP BY ALL
)
GROUP BY 1, 2 HAVING count(*) > 1
"""

_CANDIDATE_KEYS = (
    ("first_id",),
    ("first_id", "second_id"),
    ("first_id", "second_id", "modifiedon"),
    ("first_id", "second_id", "modifiedon", "rev"),
    ("rev",),
)


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile five candidate entry keys for nulls and duplicates, to help choose the key and sequence columns."""
    return profiling.profile_candidate_keys(
        read_feed(spark, data_dir, ENTRIES), _CANDIDATE_KEYS
    )


CANDIDATE_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{",".join(keys)}' AS candidate, coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS null_rows,
           count(*) FILTER (filled) AS distinct_keys, count(*) FILTER (filled AND n > 1) AS duplicated_keys,
           coalesce(sum(n) FILTER (filled AND n > 1), 0)::BIGINT AS duplicate_rows,
           coalesce(max(n) FILTER (filled), 0) AS max_row_count
    FROM (
        SELECT {" AND ".join(f"{key} IS NOT NULL" for key in keys)} AS filled, count(*) AS n
        FROM landing_entries GROUP BY {", ".join(keys)}
    )""" for keys in _CANDIDATE_KEYS)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs referenced by current entries but missing from the accounts feed, with entry totals for each."""
    return integrity.orphans(
        current_rows(spark, data_dir, ENTRIES),
        "account_id",
        read_feed(spark, data_dir, ACCOUNTS),
        "id",
        F.count("*").alias("entry_total"),
        F.sum("amount").alias("amount_total"),
        F.max("modifiedon").alias("last_modifiedon"),
    )


ORPHAN_REFERENCES_SQL = f"""
SELECT account_id, count(*) AS entry_total, sum(amount)::DECIMAL(22, 2) AS amount_total,
       max(modifiedon) AS last_modifiedon
FROM {CURRENT_ENTRIES_SQL}
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM landing_accounts WHERE id = account_id)
GROUP BY account_id
"""


def parent_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each current account's parent chain as rooted, orphaned (missing parent) or cyclic."""
    return integrity.resolve_parent_chains(
        current_rows(spark, data_dir, ACCOUNTS), "id", "parent_id"
    )


PARENT_KEY_CHECK_SQL = f"""
WITH RECURSIVE accounts AS (SELECT id, parent_id FROM {CURRENT_ACCOUNTS_SQL} WHERE id IS NOT NULL),
descent AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'orphaned') AS chain_state, id AS top_id, 0 AS depth
    FROM accounts WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT child.id, chain_state, top_id, depth + 1 FROM descent JOIN accounts child ON child.parent_id = descent.id
)
SELECT id, coalesce(chain_state, 'cyclic') AS chain_state, top_id, depth FROM accounts LEFT JOIN descent USING (id)
"""
