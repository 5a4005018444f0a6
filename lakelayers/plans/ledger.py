"""Ledger table definitions, used by the named queries and as examples for defining your own."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.keys import normalized_code
from lakelayers.operators.skew import lookup_join
from lakelayers.plans.spec import Layer, RawLayer, TableSpec
from lakelayers.sources.landing import Landing
from lakelayers.streaming.ingest import Redeliveries

# Changes with the same timestamp are ordered by source row version, then by export URI.
ENTRIES = TableSpec(
    "entries", keys=["first_id", "second_id"], tie_break=["rev", "source_uri"]
)
ACCOUNTS = TableSpec("accounts", keys=["id"], tie_break=["rev", "source_uri"])
METERS = TableSpec("meters", keys=["id"], tie_break=["rev", "source_uri"])
METERS_BY_SITE = replace(
    METERS, landing=Landing(folder_columns="site string"), partition_by="site"
)

# Tables that the entry point refreshes by default.
TABLES = (ENTRIES, ACCOUNTS)

ENTRY_RULES = {
    "amount_in_range": "amount BETWEEN 0 AND 100000",
    "has_account": "account_id IS NOT NULL",
    "known_status": "status IN ('open', 'posted', 'settled', 'cancelled')",
    "positive_quantity": "quantity > 0",
}

CONTACTS = TableSpec(
    "contacts",
    keys=["id"],
    tie_break=["rev"],
    landing=Landing(
        "json",
        schema="id bigint, modifiedon timestamp_ntz, rev bigint, email string, score bigint, active boolean",
        flag_malformed=True,
    ),
)

RESCUED_CONTACTS = replace(
    CONTACTS, landing=Landing("json", schema=CONTACTS.landing.schema, rescue=True)
)

# No schema is declared. Type hints prevent a single malformed value from widening a key or
# ordering column to string; all other column types are inferred.
EVOLVING_CONTACTS = TableSpec(
    "contacts",
    keys=["id"],
    tie_break=["rev", "email", "channel", "weight"],
    landing=Landing(
        "json",
        type_hints="id bigint, modifiedon timestamp_ntz, rev bigint, email string, channel string, weight double",
    ),
)

PRICES = TableSpec(
    "prices",
    keys=["id"],
    tie_break=["rev"],
    landing=Landing(
        "csv",
        schema="id bigint, modifiedon timestamp_ntz, rev bigint, label string, price decimal(12,2), unit string",
        flag_malformed=True,
    ),
)


def clean_entry_codes(entries: DataFrame) -> DataFrame:
    """Normalize entry codes so all versions of an entry share an upsert key. Blank codes become null."""
    return entries.withColumn(
        "second_id", F.nullif(normalized_code(F.col("second_id")), F.lit(""))
    )


def billable_entries(entries: DataFrame) -> DataFrame:
    """Filter out cancelled entries and add ``line_total``."""
    billable_df = entries.filter(~F.col("status").eqNullSafe("cancelled"))
    return billable_df.withColumn("line_total", F.col("quantity") * F.col("amount"))


def with_account_details(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich each entry with its account's name, segment, tier and city, plus an ``account_found`` flag."""
    details_df = accounts.select(
        F.col("id").alias("account_id"),
        "account_name",
        "segment",
        "tier",
        "address.city",
        F.lit(True).alias("account_found"),
    )
    return lookup_join(entries, details_df, ["account_id"]).fillna(
        {"account_found": False}
    )


def of_known_accounts(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the entries that have a matching account."""
    account_ids_df = accounts.select(
        F.col("id").alias("account_id"), F.lit(True).alias("account_found")
    ).distinct()
    return (
        lookup_join(entries, account_ids_df, ["account_id"])
        .filter("account_found")
        .drop("account_found")
    )


def with_balances(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each account's total entry ``amount``, which is null for accounts with no entries."""
    balances_df = entries.groupBy(F.col("account_id").alias("id")).agg(
        F.sum("amount").alias("amount")
    )
    return accounts.join(balances_df, "id", "left")


BILLABLE_ENTRIES = replace(
    ENTRIES, raw=RawLayer(clean_entry_codes), silver=Layer(billable_entries)
)
ENRICHED_ENTRIES = replace(
    ENTRIES, silver=Layer(with_account_details, inputs=["bronze_accounts"])
)
QUARANTINED_ENTRIES = replace(ENTRIES, silver=Layer(rules=ENTRY_RULES, quarantine=True))
DEDUPLICATED_ENTRIES = replace(
    ENTRIES, raw=RawLayer(redeliveries=Redeliveries(ignoring=["source_uri", "arrival"]))
)

# Balances depend on entries, which depend on accounts. A refresh resolves this order automatically.
DEPENDENT_TABLES = (
    replace(
        ACCOUNTS,
        name="balances",
        silver=Layer(with_balances, inputs=["silver_entries"]),
    ),
    ACCOUNTS,
    replace(ENTRIES, silver=Layer(of_known_accounts, inputs=["silver_accounts"])),
    METERS,
)
