"""Skew-resistant joins and ordered scans for data where one key holds a large share of the rows.

Aggregations need no special handling, because Spark partially aggregates a hot key before the
shuffle. Joins and windows have no such step and would send all of its rows to a single task.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from lakelayers.functions.keys import key_not_null, key_struct
from lakelayers.functions.names import column, columns
from lakelayers.tables.scratch import materialize, materialize_with_metrics

# Number of most frequent keys treated as hot. Every remaining key has less than 0.1% of the rows.
HOT_KEYS = 1000

# In a many-to-many join, a key that produces more rows than this is split across several tasks.
ROWS_PER_SHARD = 50_000

SHARD = "_shard"
_SHARDS_PER_TASK = 4

# Spark applies its broadcast threshold to compressed file sizes, but lookups are measured uncompressed.
_TYPICAL_COMPRESSION = 6

# A shuffle hash join avoids sorting the large side, but each task must hold its lookup partition in memory.
_HASH_JOIN_BYTES_PER_TASK = 32 * 1024**2
_ROW_OVERHEAD_BYTES = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    stored_bytes: int | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Left join to a lookup table with at most one row per key. Join keys containing a null never match.

    The lookup is materialized and measured first. It is broadcast if it fits within a limit derived
    from the session's broadcast threshold (60 MB by default). Otherwise, both sides are shuffled once:
    the ``HOT_KEYS`` most frequent keys are salted across shards, their lookup rows are replicated to
    each shard, and rows with null keys are distributed across all tasks. Detecting hot keys takes an
    extra scan of the key columns of ``rows``, so it should be a materialized table.

    Args:
        stored_bytes: The lookup's ``estimated_bytes``, if the caller has already materialized it.
        frequency: A lookup column with each key's row count, used to avoid recounting.
    """
    spark, keys = rows.sparkSession, list(keys)
    if stored_bytes is None:
        lookup, metrics = materialize_with_metrics(lookup, size=estimated_bytes(lookup))
        stored_bytes = metrics["size"]
    output_cols = columns(
        [*rows.columns, *(name for name in lookup.columns if name not in keys)]
    )
    if stored_bytes <= _TYPICAL_COMPRESSION * _broadcast_threshold(spark):
        return rows.join(F.broadcast(lookup), keys, "left").select(*output_cols)

    has_key = key_not_null(keys)
    if frequency:
        key_counts = lookup.select(*columns(keys), column(frequency).alias("_rows"))
    else:
        key_counts = (
            rows.filter(has_key)
            .groupBy(*columns(keys))
            .agg(F.count("*").alias("_rows"))
        )
    num_partitions = get_shuffle_partitions(spark)
    top_keys = key_counts.orderBy(F.desc("_rows")).limit(HOT_KEYS)
    num_shards = F.ceil(
        F.col("_rows")
        / F.sum("_rows").over(Window.partitionBy())
        * _SHARDS_PER_TASK
        * num_partitions
    )
    hot_keys = F.broadcast(
        materialize(top_keys.select(*columns(keys), num_shards.alias("_shards")))
    )

    # Include the input partition ID in the salt to distribute duplicate rows. It is stable across task retries.
    salt_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    salt = F.xxhash64(F.spark_partition_id(), *columns(salt_cols))
    shard_id = (
        F.when(~has_key, salt)
        .when(F.col("_shards") > 1, F.pmod(salt, F.col("_shards")))
        .otherwise(0)
    )
    salted_df = (
        rows.join(hot_keys, keys, "left").withColumn(SHARD, shard_id).drop("_shards")
    )
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.greatest("_shards", F.lit(1)) - 1))
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn(SHARD, all_shard_ids)
        .drop("_shards")
    )
    strategy = (
        "shuffle_hash"
        if stored_bytes <= _HASH_JOIN_BYTES_PER_TASK * num_partitions
        else "merge"
    )
    return salted_df.join(
        replicated_lookup.hint(strategy), [*keys, SHARD], "left"
    ).select(*output_cols)


def hub_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized tables of distinct rows on a key that may be skewed on both sides."""
    left, right = salt_hot_keys(left, right, key)
    return left.join(right, [key, SHARD]).drop(SHARD)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, key: str, *, split_left: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SHARD`` salt column to both DataFrames, to be used as an additional join key.

    Adaptive query execution detects skew by input size, so it misses keys with few input rows but
    high fan-out. This function computes each key's output size first. The larger side of a hot key is
    then hashed into shards, and the smaller side is replicated to each. Outer joins require ``split_left``.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(column(key), F.lit(True).alias("_left")).union(
        right.select(column(key), F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    required_shards = F.greatest(
        left_count / ROWS_PER_SHARD * right_count,
        (left_count + right_count) / ROWS_PER_SHARD,
    )
    capped_shards = F.least(
        F.ceil(required_shards), F.lit(_SHARDS_PER_TASK * num_partitions)
    ).alias("_shards")
    hot_keys = tagged_keys.groupBy(column(key)).agg(
        capped_shards, ((left_count > right_count) | split_left).alias("_split_left")
    )
    hot_keys, metrics = materialize_with_metrics(
        hot_keys.filter(F.col("_shards") > 1), size=estimated_bytes(hot_keys)
    )
    if not metrics["size"]:
        return left.withColumn(SHARD, F.lit(0)), right.withColumn(SHARD, F.lit(0))

    def add_salt(rows: DataFrame, is_split: Column) -> DataFrame:
        num_shards = F.coalesce("_shards", F.lit(1))
        hashed_shard = F.array(F.pmod(F.xxhash64(*columns(rows.columns)), num_shards))
        shard_id = F.explode(
            F.when(is_split, hashed_shard).otherwise(
                F.sequence(F.lit(0), num_shards - 1)
            )
        )
        joined_df = lookup_join(rows, hot_keys, [key], stored_bytes=metrics["size"])
        # An explicit partition count stops Spark from coalescing the shards because of their small input size.
        return joined_df.select(
            *columns(rows.columns), shard_id.alias(SHARD)
        ).repartition(num_partitions, column(key), SHARD)

    return add_salt(left, F.col("_split_left")), add_salt(right, ~F.col("_split_left"))


def estimated_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed broadcast size of the rows."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        value = column(field.name)
        if isinstance(field.dataType, StructType | ArrayType | MapType | VariantType):
            value = F.to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            continue
        row_bytes += F.coalesce(F.octet_length(value), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in the column ``name``.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, so a group
    shuffles at most ``n`` rows per input task, regardless of its size.
    """
    rank = F.row_number().over(Window.partitionBy(*columns(keys)).orderBy(*order_by))
    return rows.withColumn(name, rank).filter(column(name) <= n)


def ordered_scan(
    rows: DataFrame, keys: Sequence[str], order_col: str, weight: str | None = None
) -> DataFrame:
    """Compute running totals per key, ordered by ``order_col``, which must be non-null and unique within the key.

    Adds ``running_total`` (the sum of ``weight``, 1 by default, up to and including the row),
    ``key_total`` (that sum over the whole key) and ``next_value`` (the next row's ``order_col``).

    Rows are range-partitioned evenly on (key, order) and scanned per partition, so a hot key spans
    many tasks. At most one key crosses each partition boundary. Those keys are corrected using
    summary rows, of which there are at most two per partition, so they can be broadcast.
    """
    keys = list(keys)
    sort_key = column(order_col)
    row_weight = column(weight) if weight else F.lit(1)
    ranged_df = rows.repartitionByRange(*columns(keys), sort_key)
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    keyed_df = partitioned_df.withColumn("_key", key_struct(keys))
    boundary_keys = (
        keyed_df.groupBy("_slice").agg(F.max("_key").alias("_key")).select("_key")
    )
    key_window = Window.partitionBy("_key").orderBy("_slice")
    corrections = (
        keyed_df.join(F.broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_key", "_slice")
        .agg(F.sum(row_weight).alias("_total"), F.min(sort_key).alias("_first"))
        .select(
            "_key",
            "_slice",
            (F.sum("_total").over(key_window) - F.col("_total")).alias("_before"),
            F.sum("_total")
            .over(key_window.rowsBetween(*unbounded_frame))
            .alias("_whole"),
            F.lead("_first").over(key_window).alias("_following"),
        )
    )
    local_window = Window.partitionBy("_slice", *columns(keys)).orderBy(sort_key)
    scanned_df = partitioned_df.withColumns(
        {
            "_running": F.sum(row_weight).over(
                local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_total": F.sum(row_weight).over(
                local_window.rowsBetween(*unbounded_frame)
            ),
            "_next": F.lead(sort_key).over(local_window),
        }
    ).withColumn("_key", key_struct(keys))
    return scanned_df.join(F.broadcast(corrections), ["_key", "_slice"], "left").select(
        *columns(rows.columns),
        (F.col("_running") + F.coalesce("_before", F.lit(0))).alias("running_total"),
        F.coalesce("_whole", "_total").alias("key_total"),
        F.coalesce("_next", "_following").alias("next_value"),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
