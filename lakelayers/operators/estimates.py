"""Approximate statistics with known error bounds, for cases where an exact result would shuffle every key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.functions.keys import key_hash
from lakelayers.functions.names import columns
from lakelayers.operators.rules import Rules, count_rules

# Sketches of 2**15 registers: about 16 kB each, with a standard error near 0.6%.
_SKETCH_BITS = 15


def estimate_key_growth(
    df: DataFrame, keys: Sequence[str], period_columns: Sequence[str]
) -> DataFrame:
    """Estimate the distinct keys in each period (``day_keys``) and cumulatively (``total_keys``).

    ``landed_rows`` is the period's exact row count. Only HyperLogLog sketches are shuffled, and
    the running total merges one sketch per period.
    """
    sketches = df.groupBy(*columns(period_columns)).agg(
        F.count("*").alias("landed_rows"),
        F.hll_sketch_agg(key_hash(keys), _SKETCH_BITS).alias("_sketch"),
    )
    cumulative_sketch = F.hll_union_agg("_sketch").over(
        Window.orderBy(*columns(period_columns))
    )
    return sketches.select(
        *columns(period_columns),
        "landed_rows",
        F.hll_sketch_estimate("_sketch").alias("day_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_keys"),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], one_in: int = 100) -> DataFrame:
    """Return the keys that account for at least ``1 / one_in`` of the rows, with their ``estimated_rows``.

    The frequent-items algorithm (Karp, Shenker and Papadimitriou) yields at most ``2 * one_in``
    candidates with no false negatives. A second scan counts only those candidates, so the counts
    are exact and the full key set is never shuffled.
    """
    hashed = df.select(*columns(keys), key_hash(keys).alias("_hash"))
    candidates = hashed.freqItems(["_hash"], support=1 / (2 * one_in)).first()[0]
    row_count = df.count()
    return (
        hashed.filter(F.col("_hash").isin(candidates))
        .groupBy(*columns(keys))
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") * one_in >= row_count)
        .withColumn("row_total", F.lit(row_count).cast("bigint"))
    )


def estimate_quantiles(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the named quantiles for each group, with the non-null value count as ``row_total``."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), int(1 / rank_error)
    )
    grouped = df.filter(value.isNotNull()).groupBy(*columns(by))
    summary = grouped.agg(F.count("*").alias("row_total"), estimates.alias("_levels"))
    quantile_columns = (
        F.col("_levels")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select(*columns(by), "row_total", *quantile_columns)


def sample_stored_rows(df: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Sample a Parquet table, selecting each row with probability ``1 / one_in``.

    Sampling hashes each row's position in its file, so duplicate rows are sampled independently
    and, unlike with ``DataFrame.sample``, the result does not depend on cluster size.
    """
    metadata = df.metadataColumn("_metadata")
    position_hash = F.xxhash64(
        F.lit(seed), metadata["file_name"], metadata["file_size"], metadata["row_index"]
    )
    return df.filter(F.shiftrightunsigned(position_hash, 1) <= (2**63 - 1) // one_in)


def estimate_failure_rates(sample: DataFrame, rules: Rules) -> DataFrame:
    """Return ``sampled_rows`` and ``failure_rate`` for each ``expectation``."""
    sample_size = F.col("passed_records") + F.col("failed_records")
    return count_rules(sample, rules).select(
        "expectation",
        sample_size.alias("sampled_rows"),
        F.try_divide("failed_records", sample_size).alias("failure_rate"),
    )
