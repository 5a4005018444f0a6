"""Data quality rules: named conditions evaluated against each row.

A row passes a rule only if the condition is true, so a null result counts as a failure.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakelayers.functions.keys import key_not_null
from lakelayers.functions.names import columns
from lakelayers.functions.rule_names import key_rule_names
from lakelayers.operators.duplicates import ROW_COUNT, count_rows_per_key
from lakelayers.operators.skew import top_n_per_group

Rules = Mapping[str, str | Column]


class RuleCount(NamedTuple):
    """Passed and failed row counts for one rule."""

    name: str
    passed: int
    failed: int


def passes(condition: str | Column) -> Column:
    """Convert a SQL string or Column condition to a boolean Column, treating null as false."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def build_key_rules(keys: Sequence[str]) -> dict[str, Column]:
    """The two standard rules on a key, for rows that carry their ``row_count``."""
    not_null_name, unique_name = key_rule_names(keys)
    return {not_null_name: key_not_null(keys), unique_name: F.col(ROW_COUNT) == 1}


def failed_rules(rules: Rules) -> Column:
    """Return an array column with the names of the rules each row fails, in rule order."""
    names = (
        F.when(~passes(condition), F.lit(name)) for name, condition in rules.items()
    )
    return F.array_compact(F.array(*names).cast("array<string>"))


def count_rules(
    df: DataFrame, rules: Rules, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``passed_records`` and ``failed_records`` per group and ``expectation`` in a single scan.

    If a ``weight`` column is given, each row contributes its weight instead of 1.
    """
    if not rules:
        raise ValueError("there are no rules to count")
    row_weight = F.col(weight) if weight else F.lit(1)

    def count_matching(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_weight)), F.lit(0))

    result_structs = (
        F.struct(
            F.lit(name).alias("expectation"),
            count_matching(passes(condition)).alias("passed_records"),
            count_matching(~passes(condition)).alias("failed_records"),
        )
        for name, condition in rules.items()
    )
    counts_df = df.groupBy(*columns(by)).agg(F.array(*result_structs).alias("_results"))
    return counts_df.select(*columns(by), F.inline("_results"))


def count_key_rules(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``count_rules`` for the standard key rules, using per-key row counts to avoid a join."""
    key_counts = count_rows_per_key(df, keys).withColumns(
        {
            "_rows": F.col(ROW_COUNT),
            ROW_COUNT: F.when(key_not_null(keys), F.col(ROW_COUNT)).otherwise(1),
        }
    )
    return count_rules(key_counts, build_key_rules(keys), weight="_rows")


def write_with_rule_counts(
    df: DataFrame, rules: Rules, write: Callable[[DataFrame], None]
) -> list[RuleCount]:
    """Pass all rows to ``write`` and collect rule counts as observed metrics, avoiding a second scan.

    Metrics are collected in the write tasks, and Spark counts each task once even if it is retried.
    """
    observation = Observation()
    pass_counts = (
        F.count_if(passes(condition)).alias(str(index))
        for index, condition in enumerate(rules.values())
    )
    write(df.observe(observation, F.count("*").alias("rows"), *pass_counts))
    metrics = observation.get
    return [
        RuleCount(name, metrics[str(i)], metrics["rows"] - metrics[str(i)])
        for i, name in enumerate(rules)
    ]


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid). Rows failing any rule get a comma-separated ``failed_rules`` column."""
    is_valid = F.lit(True)
    for condition in rules.values():
        is_valid &= passes(condition)
    invalid_df = df.filter(~is_valid).withColumn(
        "failed_rules", F.array_join(failed_rules(rules), ",")
    )
    return df.filter(is_valid), invalid_df


def get_latest_failures(
    df: DataFrame, rules: Rules, order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` failing rows per ``expectation`` by descending ``order_by``, ranked in ``place``."""
    failures_df = df.withColumn("expectation", F.explode(failed_rules(rules)))
    return top_n_per_group(
        failures_df,
        ["expectation"],
        [col.desc_nulls_last() for col in columns(order_by)],
        n,
    )
