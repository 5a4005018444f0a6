"""Range rules learned from one batch and applied to later batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.keys import key_struct
from lakelayers.functions.names import column
from lakelayers.operators.rules import count_rules
from lakelayers.operators.skew import lookup_join, ordered_scan
from lakelayers.tables.scratch import materialize

BOUND_COLUMNS = ("lower_bound", "upper_bound")


def learn_ranges(
    train_df: DataFrame,
    value_col: str,
    by: str,
    *,
    tail_percent: int = 1,
    min_rows: int = 20
) -> DataFrame:
    """Compute exact percentile bounds per ``by`` group, trimming ``tail_percent`` from each tail.

    Groups with fewer than ``min_rows`` non-null values are omitted. An extra row, with ``fallback``
    set to true, holds the global bounds. Percentiles are derived from cumulative counts over the
    distinct values, so no group is sorted in a single task or held in memory.
    """
    value = column(value_col)
    group_cols = ("fallback", by)
    value_counts = (
        train_df.filter(value.isNotNull())
        .select(value, column(by), F.explode(F.lit([False, True])).alias("fallback"))
        .groupBy("fallback", F.when(~F.col("fallback"), column(by)).alias(by), value)
        .agg(F.count("*").alias("_rows"))
    )
    group_size = F.col("key_total")

    def exact_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("running_total") * 100 >= group_size * percent, value)
        )

    return materialize(
        ordered_scan(value_counts, group_cols, value_col, "_rows")
        .filter(F.col("fallback") | (group_size >= min_rows))
        .groupBy("fallback", column(by))
        .agg(
            exact_percentile(tail_percent).alias("lower_bound"),
            exact_percentile(100 - tail_percent).alias("upper_bound"),
        )
    )


def check_ranges(
    df: DataFrame, ranges: DataFrame, value_col: str, by: str, delivery: str
) -> DataFrame:
    """Return the applicable bounds and the in-range and out-of-range row counts per ``delivery`` and ``by`` group."""
    join_key = key_struct([by]).alias("_group")
    group_bounds = ranges.filter(~F.col("fallback")).select(join_key, *BOUND_COLUMNS)
    fallback_bounds = (
        ranges.filter("fallback").select(F.struct(*BOUND_COLUMNS)).scalar()
    )
    joined_df = lookup_join(
        df.select(column(delivery), column(by), column(value_col), join_key),
        group_bounds,
        ["_group"],
    )
    joined_df = joined_df.withColumns(
        {bound: F.coalesce(bound, fallback_bounds[bound]) for bound in BOUND_COLUMNS}
    )
    is_in_range = column(value_col).between(*map(F.col, BOUND_COLUMNS))
    return count_rules(
        joined_df, {"within": is_in_range}, by=[delivery, by, *BOUND_COLUMNS]
    ).drop("expectation")
