"""Exact profiles of a table's columns and candidate keys, each computed from a row count and a single scan."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakelayers.functions.keys import key_not_null
from lakelayers.functions.names import column, columns

# Approximate limit on values per task, since a task holds a counter for each distinct value.
VALUES_PER_TASK = 1_000_000


def profile_candidate_keys(
    rows: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute null, distinct and duplicate counts for each candidate key."""
    row_count = F.col("_rows")
    is_complete = _select_by_column_set(
        [key_not_null(candidate) for candidate in candidates]
    )
    return _summarize(
        _count_values(rows, candidates),
        {"candidate": [",".join(candidate) for candidate in candidates]},
        null_rows=_total(row_count, ~is_complete),
        distinct_keys=F.count_if(is_complete),
        duplicated_keys=F.count_if(is_complete & (row_count > 1)),
        duplicate_rows=_total(row_count, is_complete & (row_count > 1)),
        max_row_count=F.max(F.when(is_complete, row_count).otherwise(0)),
    )


def profile_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute null, distinct and top-value counts per column, plus the empty count and max length for strings."""
    row_count = F.col("_rows")
    is_not_null = _select_by_column_set([col.isNotNull() for col in columns(names)])
    string_flags = [
        isinstance(rows.schema[name].dataType, StringType) for name in names
    ]
    null_length = F.lit(None).cast("int")
    length = _select_by_column_set(
        [
            F.length(col) if is_string else null_length
            for col, is_string in zip(columns(names), string_flags)
        ]
    )
    return _summarize(
        _count_values(rows, [[name] for name in names]),
        {"column_name": list(names)},
        row_total=F.sum(row_count),
        null_rows=_total(row_count, ~is_not_null),
        distinct_values=F.count_if(is_not_null),
        top_value_rows=F.max(F.when(is_not_null, row_count).otherwise(0)),
        empty_rows=F.when(
            F.lit(string_flags)[F.col("_set")], _total(row_count, length == 0)
        ),
        max_length=F.max(length),
    )


def measure_value_drift(
    rows: DataFrame, names: Sequence[str], delivery: str
) -> DataFrame:
    """Measure each column's distribution drift between the first delivery and each later one.

    ``distance`` is the total variation distance: 0 for identical distributions and 1 for disjoint ones.
    Increases and decreases in relative frequency have the same total, so only increases are summed,
    and values absent from a delivery need no row.
    """
    delivery_id = column(delivery)
    row_count = F.col("_rows")
    delivery_counts = rows.groupBy(delivery_id).agg(F.count("*").alias("_delivered"))
    baseline = delivery_counts.select(
        F.min(F.struct(delivery_id.alias("delivery"), "_delivered"))
    ).scalar()
    value_window = Window.partitionBy("_set", *columns(names))
    value_counts = (
        _count_values(rows, [[name] for name in names], [delivery])
        .withColumn("_baseline", baseline)
        .withColumn(
            "_before",
            F.max(F.when(delivery_id == F.col("_baseline.delivery"), row_count)).over(
                value_window
            ),
        )
        .filter(delivery_id > F.col("_baseline.delivery"))
        # Safe to broadcast: two values per delivery, regardless of the row count.
        .join(F.broadcast(delivery_counts), delivery)
    )
    frequency_delta = row_count / F.col("_delivered") - F.zeroifnull("_before") / F.col(
        "_baseline._delivered"
    )
    is_new_value = F.col("_before").isNull()
    return value_counts.groupBy(
        delivery_id, F.lit(list(names))[F.col("_set")].alias("column_name")
    ).agg(
        F.least(_total(frequency_delta, frequency_delta > 0), F.lit(1.0)).alias(
            "distance"
        ),
        F.count_if(is_new_value).alias("new_values"),
        _total(row_count, is_new_value).alias("new_value_rows"),
    )


def _count_values(
    rows: DataFrame, column_sets: Sequence[Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``_rows`` per distinct value of each column set, indexed by ``_set``. Values keep their types.

    Uses two-stage aggregation: partial counts are computed per partition and then summed by value. The
    parallelism of both stages scales with the row count, regardless of file compression. A hot value
    reaches its final task as just one partial count per partition.
    """
    names = list(
        dict.fromkeys(name for column_set in column_sets for name in column_set)
    )
    projected = rows.select(*columns((*by, *names)))
    min_partitions = math.ceil(rows.count() * len(column_sets) / VALUES_PER_TASK)
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )

    # Salt the hash with the input partition ID to spread duplicate rows. The ID is stable across task retries.
    hashable_columns = [name for name, dtype in projected.dtypes if "map<" not in dtype]
    partition_id = F.pmod(
        F.hash(F.spark_partition_id(), *columns(hashable_columns)),
        F.lit(num_partitions),
    )
    partitioned = projected.withColumn("_slice", partition_id).repartitionById(
        num_partitions, "_slice"
    )
    exploded = partitioned.withColumn(
        "_set", F.explode(F.lit(list(range(len(column_sets)))))
    )

    def mask_column(name: str) -> Column:
        set_indices = [
            index for index, column_set in enumerate(column_sets) if name in column_set
        ]
        return F.when(F.col("_set").isin(set_indices), column(name)).alias(name)

    partial_counts = exploded.groupBy(
        "_slice", *columns(by), "_set", *map(mask_column, names)
    ).agg(F.count("*").alias("_rows"))
    group_keys = columns((*by, "_set", *names))
    return (
        partial_counts.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("_rows").alias("_rows"))
    )


def _summarize(
    counts: DataFrame, label: dict[str, list[str]], **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` into one labelled row per column set, even if the table is empty."""
    [(label_column, labels)] = label.items()
    zero_counts = counts.sparkSession.range(len(labels), numPartitions=1).select(
        F.col("id").cast("int").alias("_set"), F.lit(0).cast("bigint").alias("_rows")
    )
    padded = counts.unionByName(zero_counts, allowMissingColumns=True)
    summary = padded.groupBy("_set").agg(
        *(metric.alias(alias) for alias, metric in metrics.items())
    )
    return summary.select(F.lit(labels)[F.col("_set")].alias(label_column), *metrics)


def _select_by_column_set(expressions: Sequence[Column]) -> Column:
    """Given one expression per column set, select the one at the row's ``_set`` index."""
    return F.coalesce(
        *(
            F.when(F.col("_set") == index, expr)
            for index, expr in enumerate(expressions)
        )
    )


def _total(amount: Column, condition: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))
