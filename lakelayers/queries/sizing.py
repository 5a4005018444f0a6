"""Fast estimates for sizing and tuning a load. Results are approximate, with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.times import interval_to_seconds
from lakelayers.operators import estimates
from lakelayers.operators.skew import lookup_join
from lakelayers.operators.unions import union_with_label
from lakelayers.plans.ledger import ENTRIES, ENTRY_RULES, TABLES
from lakelayers.queries.inputs import read_feed
from lakelayers.sources.stored import read_table


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct entry keys per landing day and the size of the current state as of that day."""
    return estimates.estimate_key_growth(
        read_feed(spark, data_dir, ENTRIES), ENTRIES.keys, ["year", "month", "day"]
    )


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 latency in seconds from source change to file landing, per table and batch."""
    feed_dfs = {
        spec.name: read_feed(spark, data_dir, spec).select(
            "arrival", "source_uri", "modifiedon"
        )
        for spec in TABLES
    }
    files_df = read_table(spark, data_dir, "landing_files").select(
        "source_uri", "landed_at"
    )
    joined_df = lookup_join(
        union_with_label(feed_dfs, "table_name"), files_df, ["source_uri"]
    )
    quantiles = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
    lag_df = estimates.estimate_quantiles(
        joined_df,
        F.col("landed_at") - F.col("modifiedon"),
        ["table_name", "arrival"],
        quantiles,
    )
    return lag_df.withColumns(
        {name: interval_to_seconds(F.col(name)).cast("double") for name in quantiles}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry keys that account for at least 1% of the feed and would skew a regular join or window."""
    return estimates.find_hot_keys(
        read_feed(spark, data_dir, ENTRIES), ENTRIES.keys, one_in=100
    )


def sampled_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entry rule failure rates on a deterministic 10% sample, to test rules before enabling them."""
    return estimates.estimate_failure_rates(
        estimates.sample_stored_rows(read_feed(spark, data_dir, ENTRIES), one_in=10),
        ENTRY_RULES,
    )
