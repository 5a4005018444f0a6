"""Analyze how each delivery of a change feed affected the current state.

``delivery`` names the column holding the refresh number. Refreshes are not replayed individually:
the feed is reduced to one row per key and delivery, and window functions compare the reduced rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakelayers.functions.keys import differing_fields, key_struct
from lakelayers.functions.names import column, columns
from lakelayers.functions.times import whole_seconds_between
from lakelayers.operators.latest import Versioning, latest_per_key
from lakelayers.operators.skew import lookup_join


def summarize_upserts(
    changes: DataFrame, versioning: Versioning, delivery: str
) -> DataFrame:
    """Count the landed rows, the inserted, updated and ignored keys, and the resulting table rows per delivery."""
    incoming = changes.groupBy(*columns((*versioning.keys, delivery))).agg(
        F.count("*").alias("_rows"), F.max(versioning.rank()).alias("_offered")
    )
    prior_rank = F.col("_held")
    outcomes = (
        incoming.withColumn(
            "_held",
            F.max("_offered").over(_prior_deliveries_window(versioning.keys, delivery)),
        )
        .groupBy(column(delivery))
        .agg(
            F.sum("_rows").alias("landed_rows"),
            F.count_if(prior_rank.isNull()).alias("inserted_keys"),
            F.count_if(F.col("_offered") > prior_rank).alias("updated_keys"),
            F.count_if(F.col("_offered") <= prior_rank).alias("ignored_keys"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per delivery.
    return outcomes.withColumn(
        "state_rows", F.sum("inserted_keys").over(Window.orderBy(column(delivery)))
    )


def build_change_feed(
    changes: DataFrame,
    versioning: Versioning,
    delivery: str,
    compare_cols: Sequence[str],
    version: str,
) -> DataFrame:
    """Return the keys that each delivery inserted, or updated with different values in ``compare_cols``.

    The result includes ``change_type``, the old and new ``version``, and ``changed_columns``.
    """
    keys = versioning.keys
    incoming = latest_per_key(
        changes,
        Versioning((*keys, delivery), versioning.sequence, versioning.tie_break),
    )
    incoming = incoming.select(
        *columns((delivery, *keys)),
        F.struct(
            versioning.rank().alias("_rank"),
            *columns(dict.fromkeys((version, *compare_cols))),
        ).alias("_new"),
    )
    old, new = F.col("_old"), F.col("_new")
    changed_cols = differing_fields(old, new, compare_cols)
    return (
        incoming.withColumn(
            "_old",
            F.max_by(new, new["_rank"]).over(_prior_deliveries_window(keys, delivery)),
        )
        .filter(old.isNull() | ((new["_rank"] > old["_rank"]) & (changed_cols != "")))
        .select(
            *columns((delivery, *keys)),
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            old[version].alias(f"old_{version}"),
            new[version].alias(f"new_{version}"),
            F.when(old.isNotNull(), changed_cols).alias("changed_columns"),
        )
    )


def count_late_rows(
    changes: DataFrame,
    versioning: Versioning,
    delivery: str,
    version: str,
    by: Sequence[str],
) -> DataFrame:
    """Count the rows that arrived outdated, undated or redelivered, per delivery and group.

    A row is outdated if an earlier delivery contains its key with a greater sequence value, and
    redelivered if an earlier delivery contains the same key and ``version``.
    """
    keys = versioning.keys
    sequence = column(versioning.sequence)
    group_cols = columns((delivery, *by))

    high_watermarks = (
        changes.groupBy(*columns((*keys, delivery)))
        .agg(F.max(sequence).alias("_newest"), F.min(sequence).alias("_oldest"))
        .withColumn(
            "_held", F.max("_newest").over(_prior_deliveries_window(keys, delivery))
        )
        .filter(F.col("_held") > F.col("_oldest"))
        .select(key_struct((*keys, delivery)).alias("_key"), "_held")
    )
    projected = changes.select(
        key_struct((*keys, delivery)).alias("_key"), sequence, *group_cols
    )
    is_outdated = F.col("_held") > sequence
    lateness = (
        lookup_join(projected, high_watermarks, ["_key"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(is_outdated).alias("outdated_rows"),
            F.max(
                F.when(is_outdated, whole_seconds_between(sequence, F.col("_held")))
            ).alias("max_seconds_behind"),
            F.count_if(sequence.isNull()).alias("undated_rows"),
        )
    )

    change_key = columns((*keys, version))
    redeliveries = (
        changes.groupBy(*change_key, *group_cols)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_first", F.min(column(delivery)).over(Window.partitionBy(*change_key))
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(
                F.when(column(delivery) > F.col("_first"), F.col("_rows")).otherwise(0)
            ).alias("redelivered_rows")
        )
    )
    return _null_safe_left_join(lateness, redeliveries, (delivery, *by))


def summarize_file_contributions(
    changes: DataFrame, versioning: Versioning, file: str, version: str
) -> DataFrame:
    """Count the landed rows, distinct changes and rows that are still current for each ``file``."""
    landed = changes.groupBy(column(file)).agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct(column(version)).alias("distinct_changes"),
    )
    current = (
        latest_per_key(changes, versioning)
        .groupBy(column(file))
        .agg(F.count("*").alias("current_rows"))
    )
    return _null_safe_left_join(landed, current, [file]).fillna({"current_rows": 0})


def with_merge_outcome(
    merged: DataFrame,
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    is_retained: Column,
) -> DataFrame:
    """Add each merged row's ``outcome``. ``is_retained`` is true where the pre-merge ``target`` row was kept.

    The outcome is ``inserted``, ``updated``, ``ignored`` (none of its changes were applied) or ``untouched``.
    """
    key = key_struct(keys).alias("_key")
    tagged_keys = target.select(key, F.lit(1).alias("_side")).union(
        changes.select(key, F.lit(2))
    )
    match_flags = tagged_keys.groupBy("_key").agg(
        (F.min("_side") < F.max("_side")).alias("_contested")
    )
    outcome = F.when(
        F.col("_contested"), F.when(is_retained, "ignored").otherwise("updated")
    ).otherwise(F.when(is_retained, "untouched").otherwise("inserted"))
    return (
        merged.select("*", key)
        .join(match_flags, "_key")
        .select(*columns(merged.columns), outcome.alias("outcome"))
    )


def _prior_deliveries_window(keys: Sequence[str], delivery: str) -> WindowSpec:
    """Return a window over each key's earlier deliveries. Assumes one row per key and delivery."""
    return (
        Window.partitionBy(*columns(keys))
        .orderBy(column(delivery))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two aggregates on their shared grouping keys, treating nulls as equal."""
    join_key = key_struct(keys).alias("_group")
    return (
        left.select("*", join_key)
        .join(right.select("*", join_key).drop(*keys), "_group", "left")
        .drop("_group")
    )
