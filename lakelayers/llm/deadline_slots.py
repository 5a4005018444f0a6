"""Distributed earliest-deadline-first (EDF) scheduling of blocks, without a sequential pass over the slots.

The slots are recursively halved into spans; a span at level ``n`` has ``2**n`` slots. A block *fits* the
span containing its release if it would be scheduled there given no backlog from earlier spans. For any
backlog, a span schedules the earliest deadlines among the backlog and the blocks that fit it, up to its capacity.

A bottom-up pass therefore needs one running count per level to find the blocks that fit each span, and a
top-down pass needs one per level to assign each block to the first or second half of its span. The result
matches sequential EDF.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.skew import get_shuffle_partitions
from lakelayers.tables.scratch import materialize

# More levels per shuffle mean fewer shuffles but more rows per task. The result is unaffected.
_LEVELS_PER_SHUFFLE = 6


def assign_slots(blocks: DataFrame, horizon: int) -> DataFrame:
    """Add a ``slot`` column, assigning each slot to the released block with the earliest deadline.

    Args:
        blocks: Rows with ``release`` and ``deadline`` columns, which must admit a feasible schedule, and a
            ``stream`` column that breaks ties between equal deadlines.
        horizon: Upper bound on the deadlines.
    """
    df = blocks.withColumns({"weight": F.lit(1).cast("bigint"), "bundled_at": F.lit(0)})
    return _assign_spans(df, 0, max(horizon - 1, 1).bit_length()).select(
        *blocks.columns, "slot"
    )


def _assign_spans(df: DataFrame, start_level: int, max_level: int) -> DataFrame:
    """Add the first ``slot`` of each row's assigned span at ``start_level``. ``fits`` holds one bit per level."""
    end_level = min(start_level + _LEVELS_PER_SHUFFLE, max_level)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("span", _span("release", end_level)).repartition(
        num_partitions, "span"
    )
    if start_level == 0:
        df = df.withColumn(
            "fits", _fits_span_capacity(F.lit(True), F.col("release"), 0).cast("bigint")
        )
    for level in range(start_level, end_level):
        # Candidates for the second half are the blocks that fit it, plus the overflow from the first half.
        fits = F.expr(f"getbit(fits, {level}) = 1")
        is_candidate = fits == F.expr(f"getbit(release, {level}) = 1")
        fits_parent = _fits_span_capacity(
            is_candidate, _span("release", level + 1), level
        ) | (fits & ~is_candidate)
        df = df.withColumn(
            "fits", F.col("fits") + F.shiftleft(fits_parent.cast("bigint"), level + 1)
        )

    df = df.withColumnRenamed("span", "slot")
    if end_level < max_level:
        df = _carry_over_rows(materialize(df), end_level, max_level)

    df = df.withColumn("span", F.col("slot")).repartition(num_partitions, "span")
    for level in reversed(range(start_level, end_level)):
        is_candidate = F.expr(
            f"release < slot OR release < slot + {2**level} AND getbit(fits, {level}) = 1"
        )
        df = df.withColumn(
            "slot",
            F.col("slot")
            + F.when(
                _fits_span_capacity(is_candidate, F.col("slot"), level), 0
            ).otherwise(2**level),
        )
    return df.drop("span")


def _carry_over_rows(df: DataFrame, level: int, max_level: int) -> DataFrame:
    """Move each row's ``slot`` from its release span to the span where it is scheduled.

    Rows due within their release span cannot move, so higher levels see them as one aggregated row with
    their summed ``weight``. That leaves about one row per stream and span.
    """
    due_in_span = F.col("deadline") <= F.col("slot") + 2**level
    min_exprs = (F.min(name).alias(name) for name in ("release", "deadline", "fits"))
    aggregated = (
        df.filter(due_in_span)
        .groupBy("slot")
        .agg(*min_exprs, F.sum("weight").alias("weight"))
    )
    coarse = df.filter(~due_in_span).unionByName(
        aggregated.withColumn("bundled_at", F.lit(level)), allowMissingColumns=True
    )
    reassigned = _assign_spans(coarse.drop("slot"), level, max_level).filter(
        F.col("bundled_at") < level
    )
    return df.filter(due_in_span).unionByName(reassigned)


def _fits_span_capacity(is_candidate: Column, group_key: Column, level: int) -> Column:
    """Return whether a row is a candidate whose group's running weight, in deadline order, fits a span at ``level``."""
    running_window = (
        Window.partitionBy("span", group_key)
        .orderBy("deadline", "stream")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return is_candidate & (
        F.sum(F.when(is_candidate, F.col("weight"))).over(running_window) <= 2**level
    )


def _span(slot_col: str, level: int) -> Column:
    return F.shiftleft(F.shiftright(slot_col, level), level)
