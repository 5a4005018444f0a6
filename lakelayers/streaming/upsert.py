"""Upsert changes, which may arrive out of order, into a current-state table."""

from functools import partial

from pyspark.sql import DataFrame

from lakelayers.functions.keys import key_hash
from lakelayers.operators.latest import (
    REPLACED_COLUMN,
    Versioning,
    latest_per_key,
    select_changes_to_upsert,
)
from lakelayers.streaming.trigger import process_available
from lakelayers.tables.keyed import KeyedTable, Reducer
from lakelayers.tables.partitioned import PartitionedKeyedTable
from lakelayers.tables.schemas import check_comparable, conform_to_schema, merge_schemas
from lakelayers.tables.scratch import staged

# A sample this size nearly always contains an insert or update, and its keys are small enough to broadcast.
_PROBE_SAMPLE_SIZE = 1000


def upsert(
    table: KeyedTable,
    changes_df: DataFrame,
    versioning: Versioning,
    *,
    batch_id: int | None = None,
) -> None:
    """Insert new keys, replace rows with newer versions, and add any new columns.

    Stored rows and changes are ranked by the same ordering, so a late, older change is ignored. If no change
    applies, nothing is written. A partitioned table rewrites only the partitions that gain or lose a row.
    """
    deduplicate = partial(latest_per_key, versioning=versioning, settle_ties=True)
    table.finish_merge()
    changes_df = table.placed(changes_df)
    if not (table.exists() and _is_schema_compatible(table, changes_df, versioning)):
        table.merge(changes_df, deduplicate, batch_id=batch_id)
    elif isinstance(table, PartitionedKeyedTable):
        _upsert_partitions(
            table,
            conform_to_schema(changes_df, table.columns()),
            versioning,
            deduplicate,
            batch_id,
        )
    elif _has_effective_changes(
        table.read(),
        conform_to_schema(changes_df, table.columns()),
        versioning,
        deduplicate,
    ):
        table.merge(changes_df, deduplicate, batch_id=batch_id)
    else:
        table.skip(batch_id)


def upsert_stream(
    table: KeyedTable, changes_df: DataFrame, versioning: Versioning
) -> None:
    """Upsert the changes that have arrived on the stream since the last call."""
    process_available(
        changes_df, table.checkpoint, lambda df, _: upsert(table, df, versioning)
    )


def _is_schema_compatible(
    table: KeyedTable, changes_df: DataFrame, versioning: Versioning
) -> bool:
    """Return whether the changes fit the table's current schema. If not, all its files must be rewritten."""
    table_schema = table.columns()
    check_comparable(table_schema, changes_df.schema, versioning.compared)
    return (
        merge_schemas(table_schema, changes_df.schema, rounding=True).simpleString()
        == table_schema.simpleString()
    )


def _has_effective_changes(
    stored_df: DataFrame,
    changes_df: DataFrame,
    versioning: Versioning,
    deduplicate: Reducer,
) -> bool:
    """Determine exactly whether any change applies, cheapest check first. Only a replay reads full stored rows."""
    if _probe_has_new_key(stored_df, changes_df, versioning):
        return True
    if not select_changes_to_upsert(
        stored_df, changes_df.limit(_PROBE_SAMPLE_SIZE), versioning, "lose"
    ).isEmpty():
        return True
    if select_changes_to_upsert(
        stored_df, latest_per_key(changes_df, versioning), versioning, "win"
    ).isEmpty():
        return False
    return not select_changes_to_upsert(
        stored_df, deduplicate(changes_df), versioning, "by_content"
    ).isEmpty()


def _probe_has_new_key(
    stored_df: DataFrame, changes_df: DataFrame, versioning: Versioning
) -> bool:
    """Check a sample of the changes for a new key, using one scan of the stored key columns and no shuffle."""
    hashed_key = key_hash(versioning.keys).alias("key")
    sampled_keys = {
        row.key for row in changes_df.select(hashed_key).take(_PROBE_SAMPLE_SIZE)
    }
    matched_df = stored_df.select(hashed_key).filter(
        f"key IN ({', '.join(map(str, sampled_keys)) or 'NULL'})"
    )
    return len(matched_df.collect()) < len(sampled_keys)


def _upsert_partitions(
    table: PartitionedKeyedTable,
    changes_df: DataFrame,
    versioning: Versioning,
    deduplicate: Reducer,
    batch_id: int | None,
) -> None:
    """Upsert into the affected partitions, pruning by key and ordering columns before comparing full rows."""
    partition_col = table.partitions.name

    def get_affected_partitions(df: DataFrame) -> DataFrame:
        replaced_df = df.filter(f"{REPLACED_COLUMN} IS NOT NULL").select(
            f"{REPLACED_COLUMN}.*"
        )
        return table.partitions.holding(df.select(partition_col).union(replaced_df))

    with (
        staged(deduplicate(changes_df)) as latest_df,
        staged(
            select_changes_to_upsert(
                table.around(latest_df), latest_df, versioning, "win", [partition_col]
            )
        ) as candidates_df,
    ):
        stored_df = table.partitions.only(
            table.read(), get_affected_partitions(candidates_df)
        )
        with staged(
            select_changes_to_upsert(
                stored_df,
                candidates_df.drop(REPLACED_COLUMN),
                versioning,
                "by_content",
                [partition_col],
            )
        ) as upserts_df:
            if upserts_df.isEmpty():
                table.skip(batch_id)
            else:
                table.merge(
                    upserts_df.drop(REPLACED_COLUMN),
                    deduplicate,
                    batch_id=batch_id,
                    touched=get_affected_partitions(upserts_df),
                )
