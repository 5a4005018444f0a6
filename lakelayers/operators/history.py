"""Reconstruct the history that upserts discard from raw changes: snapshots, versions and sequence conflicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.keys import key_not_null, key_struct
from lakelayers.functions.names import column, columns
from lakelayers.operators.latest import Versioning, latest_per_key
from lakelayers.operators.skew import lookup_join, ordered_scan, top_n_per_group


def get_snapshot_as_of(
    changes: DataFrame, versioning: Versioning, cutoff: Column
) -> DataFrame:
    """Return the latest row per key as of ``cutoff``, with ``changed_since`` flagging later changes.

    Rows with a null sequence value cannot be ordered in time and are excluded.
    """
    sequence = column(versioning.sequence)
    return (
        changes.filter(sequence.isNotNull())
        .groupBy(*columns(versioning.keys))
        .agg(
            F.max_by(
                F.struct("*"), F.when(sequence <= cutoff, versioning.rank())
            ).alias("_row"),
            F.bool_or(sequence > cutoff).alias("changed_since"),
        )
        .filter(F.col("_row").isNotNull())
        .select("_row.*", "changed_since")
    )


def compact_changes(
    changes: DataFrame, versioning: Versioning, cutoff: object
) -> DataFrame:
    """Keep all changes after the sequence value ``cutoff`` and deduplicate the rest to the latest row per key."""
    sequence = column(versioning.sequence)
    is_recent = F.coalesce(
        sequence > F.lit(str(cutoff)).cast(changes.select(sequence).schema[0].dataType),
        F.lit(False),
    )
    return changes.filter(is_recent).union(
        latest_per_key(changes.filter(~is_recent), versioning, settle_ties=True)
    )


def build_version_history(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Build an SCD type 2 history with ``valid_from``, ``valid_to`` and ``version_no``.

    Returns one row per key and sequence value. Rows with a null in any key column or in the
    sequence column are excluded. Version numbering for hot keys is spread across tasks.
    """
    keys = versioning.keys
    sequence = versioning.sequence
    valid_changes = changes.filter(key_not_null(keys) & column(sequence).isNotNull())
    versions = latest_per_key(
        valid_changes, Versioning((*keys, sequence), sequence, versioning.tie_break)
    )
    numbered = ordered_scan(versions, keys, sequence).drop("key_total")
    return numbered.withColumnsRenamed(
        {
            sequence: "valid_from",
            "next_value": "valid_to",
            "running_total": "version_no",
        }
    )


def find_sequence_conflicts(
    changes: DataFrame,
    versioning: Versioning,
    compare_columns: Sequence[str],
    version_column: str,
) -> DataFrame:
    """Find keys whose latest rows tie on the sequence column but differ in ``compare_columns``.

    Returns the tied sequence value, ``tied_rows``, the number of distinct ``variants`` and the
    maximum ``version_column`` value. Ties are rare and can be detected from each key's top two
    sequence values, so only rows of tied keys are compared. The comparison uses aggregations to
    avoid collecting all of a key's rows in one place.
    """
    tie_key = (*versioning.keys, versioning.sequence)
    newest_first = [column(versioning.sequence).desc_nulls_last()]
    ties = (
        top_n_per_group(
            changes.select(*columns(tie_key)), versioning.keys, newest_first, 2
        )
        .groupBy(*columns(tie_key))
        .agg((F.count("*") > 1).alias("_tied"))
        .filter("_tied")
        .select(key_struct(tie_key).alias("_moment"), "_tied")
    )
    tied_rows = lookup_join(
        changes.withColumn("_moment", key_struct(tie_key)), ties, ["_moment"]
    ).filter("_tied")
    max_alias = f"winning_{version_column}"
    return (
        tied_rows.groupBy(*columns((*tie_key, *compare_columns)))
        .agg(
            F.count("*").alias("_rows"), F.max(column(version_column)).alias(max_alias)
        )
        .groupBy(*columns(tie_key))
        .agg(
            F.sum("_rows").alias("tied_rows"),
            F.count("*").alias("variants"),
            F.max(column(max_alias)).alias(max_alias),
        )
        .filter(F.col("variants") > 1)
    )
