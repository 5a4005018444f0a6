"""Lightweight models fitted to historical rule results, per dataset, per rule or across the lake."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.reports import (
    CHECK_KEY_COLUMNS,
    RULE_KEY_COLUMNS,
    daily_totals,
)
from lakelayers.tables.scratch import materialize

# Smoothing pseudo-count: at this sample size, the observed failure rate and the prior have equal weight.
_PRIOR_WEIGHT = 10


def forecast_volume(
    results: DataFrame, days_ahead: int = 7, min_days: int = 5
) -> DataFrame:
    """Fit each dataset's daily growth by least squares and forecast its row count ``days_ahead`` of its last result."""
    volumes = results.groupBy("dataset", "execution_date").agg(
        F.max(F.col("passed_records") + F.col("failed_records"))
        .cast("double")
        .alias("volume")
    )
    epoch_day = F.unix_date("execution_date")
    slope = F.regr_slope("volume", epoch_day)
    return (
        volumes.groupBy("dataset")
        .agg(
            F.count("*").alias("days_observed"),
            F.max("execution_date").alias("last_date"),
            slope.alias("rows_per_day"),
            (
                F.avg("volume")
                + slope * (F.max(epoch_day) + days_ahead - F.avg(epoch_day))
            ).alias("forecast_rows"),
        )
        .filter(F.col("days_observed") >= min_days)
    )


def detect_failure_rate_anomalies(
    results: DataFrame,
    train_before: dt.date,
    *,
    min_days: int = 7,
    mad_multiplier: float = 5,
    margin: float = 0.001,
) -> DataFrame:
    """Flag days on or after ``train_before`` whose failure rate is far above the rule's baseline.

    ``baseline`` is the median rate over the training days and ``spread`` is the median absolute
    deviation (MAD), so both are robust to past incidents. ``margin`` prevents a rule with zero
    variance from alerting on a handful of rows.
    """
    rate = F.col("failure_rate")
    baseline = F.col("baseline")
    is_training = F.col("execution_date") < F.lit(train_before)
    total = F.col("passed_records") + F.col("failed_records")
    rule_window = Window.partitionBy(*RULE_KEY_COLUMNS)
    return (
        daily_totals(results)
        .filter(total != 0)
        .select(
            *CHECK_KEY_COLUMNS, (F.col("failed_records") / total).alias("failure_rate")
        )
        .withColumn("training_days", F.count_if(is_training).over(rule_window))
        .withColumn("baseline", F.median(F.when(is_training, rate)).over(rule_window))
        .withColumn(
            "spread",
            F.median(F.when(is_training, F.abs(rate - baseline))).over(rule_window),
        )
        .filter(~is_training & (F.col("training_days") >= min_days))
        .select(*CHECK_KEY_COLUMNS, rate, baseline, "spread")
        .withColumn(
            "is_anomaly", rate > baseline + mad_multiplier * F.col("spread") + margin
        )
    )


def predict_failure_probabilities(
    results: DataFrame, train_before: dt.date
) -> DataFrame:
    """Return the actual ``failed`` flag and predicted ``failure_chance`` for each check on or after ``train_before``.

    Failures persist for days and some rules fail chronically, so the features are the rule's last
    two outcomes and its historical failure rate in 25% buckets, all computed from earlier days.
    The prediction is the failure rate of training checks with the same features. Rare feature
    combinations are smoothed towards the rate conditioned on the last outcome alone.
    """
    failed = F.col("failed")
    rule_window = Window.partitionBy(*RULE_KEY_COLUMNS).orderBy("execution_date")
    historical_rate = F.avg(failed.cast("int")).over(
        rule_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    feature_exprs = {
        "last": F.lag(failed.cast("int"), 1, -1).over(rule_window),
        "before_last": F.lag(failed.cast("int"), 2, -1).over(rule_window),
        "quarter": F.coalesce(F.ceil(4 * historical_rate), F.lit(-1)),
    }
    outcomes_df = daily_totals(results).select(
        *CHECK_KEY_COLUMNS, (F.col("failed_records") > 0).alias("failed")
    )
    features_df = materialize(outcomes_df.withColumns(feature_exprs))
    train_df = features_df.filter(F.col("execution_date") < F.lit(train_before))

    scored_df = features_df.filter(F.col("execution_date") >= F.lit(train_before))
    # With no training data, the prior assumes the last outcome is likely to repeat.
    probability = (
        F.when(F.col("last") == 1, 0.75).when(F.col("last") == 0, 0.25).otherwise(0.5)
    )
    for level, features in enumerate((["last"], list(feature_exprs))):
        count_col = f"seen_{level}"
        failures_col = f"failures_{level}"
        counts_df = train_df.groupBy(*features).agg(
            F.count("*").alias(count_col), F.count_if(failed).alias(failures_col)
        )
        # Safe to broadcast: there are at most 3 * 3 * 6 feature combinations.
        scored_df = scored_df.join(F.broadcast(counts_df), features, "left")
        probability = _smoothed_rate(
            F.zeroifnull(failures_col), F.zeroifnull(count_col), probability
        )
    return scored_df.select(
        *CHECK_KEY_COLUMNS, failed, probability.alias("failure_chance")
    )


def _smoothed_rate(
    failure_count: Column, sample_count: Column, prior: Column
) -> Column:
    return (failure_count + _PRIOR_WEIGHT * prior) / (sample_count + _PRIOR_WEIGHT)
