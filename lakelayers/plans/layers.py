"""Write a bronze or silver layer: transform, flag duplicates, validate, store and publish."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lakelayers.functions.paths import FILE_NAME
from lakelayers.functions.rule_names import dataset_name, quarantine_name, rule_name
from lakelayers.operators.duplicates import ROW_COUNT, with_row_count
from lakelayers.operators.rules import (
    RuleCount,
    Rules,
    count_rules,
    split_by_rules,
    write_with_rule_counts,
)
from lakelayers.plans.lake import Lake
from lakelayers.plans.spec import TableSpec
from lakelayers.tables.partitioned import Partitions
from lakelayers.tables.scratch import staged


@dataclass(frozen=True)
class LayerCheckResult:
    """A stored layer's row count and per-rule pass/fail counts, using the rule names in the event log."""

    rows: int
    counts: list[RuleCount]


def write_layer(
    lake: Lake,
    spec: TableSpec,
    layer: str,
    upstream_df: DataFrame,
    *,
    counted_by: Sequence[str] = (),
    partitions: DataFrame | None = None,
) -> LayerCheckResult:
    """Overwrite a layer from the stored rows in ``upstream_df``, applying its transform and adding ``row_count``.

    Rows that fail a key check are retained, and silver drops ``file_name``. Duplicate counts are
    recomputed unless the rows pass through unchanged and ``counted_by`` matches this layer's key.
    Custom rules are evaluated over all rows, including quarantined ones.

    The transform is computed once. If it or a rule raises, the layer and its quarantine are unchanged.
    If ``partitions`` is given, only those are overwritten, and the whole layer is then checked.
    """
    layer_config = spec.layer(layer)
    keys = spec.checked_keys(layer)
    partitioning = Partitions.of(spec.partition_by) if spec.partition_by else None

    def write_and_publish(
        dataset: str, folder: str, quality: str, output_df: DataFrame, rules: Rules
    ) -> list[RuleCount]:
        path = lake.folder(spec.name, folder)
        if partitioning and partitioning.name in output_df.columns:
            output_df = partitioning.last(output_df)
            counts = write_with_rule_counts(
                output_df,
                rules,
                partial(partitioning.replace, path=path, chosen=partitions),
            )
        else:
            counts = write_with_rule_counts(
                output_df, rules, partial(lake.replace, path)
            )
        lake.publish(dataset, path, output_df.schema, quality)
        return counts

    df = (
        upstream_df
        if partitions is None
        else partitioning.only(upstream_df, partitions)
    )
    df = df.drop(FILE_NAME) if layer == "silver" else df
    quarantine_counts = []
    with ExitStack() as stack:
        if layer_config.transform:
            transformed_df = layer_config.transform(
                df.drop(ROW_COUNT), *map(lake.finished_table, layer_config.inputs)
            )
            df = stack.enter_context(staged(transformed_df))
        if layer_config.quarantine:
            # Evaluate the rules first, so a rule that raises cannot leave an updated quarantine with a stale layer.
            count_rules(df, layer_config.rules).collect()
            df, invalid_df = split_by_rules(df.drop(ROW_COUNT), layer_config.rules)
            quarantine = quarantine_name(layer, spec.name)
            quarantine_counts = write_and_publish(
                quarantine,
                f"{layer}_quarantine",
                "quarantine",
                invalid_df,
                layer_config.rules,
            )
        if layer_config.changes_rows or keys != tuple(counted_by):
            df = with_row_count(df, keys, expect_unique=keys == spec.keys)
        layer_counts = write_and_publish(
            dataset_name(layer, spec.name), layer, layer, df, spec.rules(layer)
        )
    return (
        _build_check_result(spec, layer, layer_counts, quarantine_counts)
        if partitions is None
        else recheck_layer(lake, spec, layer)
    )


def recheck_layer(lake: Lake, spec: TableSpec, layer: str) -> LayerCheckResult:
    """Evaluate the rules on an up-to-date stored layer, reading only the columns they reference."""
    counts_df = count_rules(
        lake.table(dataset_name(layer, spec.name)), spec.rules(layer)
    )
    return _build_check_result(
        spec, layer, [RuleCount(*row) for row in counts_df.collect()], []
    )


def _build_check_result(
    spec: TableSpec,
    layer: str,
    layer_counts: list[RuleCount],
    quarantine_counts: list[RuleCount],
) -> LayerCheckResult:
    def sum_counts(name: str) -> RuleCount:
        counts = [
            count for count in layer_counts + quarantine_counts if count.name == name
        ]
        return RuleCount(
            rule_name(layer, spec.name, name),
            sum(c.passed for c in counts),
            sum(c.failed for c in counts),
        )

    return LayerCheckResult(
        layer_counts[0].passed + layer_counts[0].failed,
        [sum_counts(count.name) for count in layer_counts],
    )
