"""Naming conventions for datasets and data quality rules, shared by the logging and reporting jobs.

For example, the bronze layer of table ``orders`` is the dataset ``bronze_orders``, and a rule on it is
logged as ``bronze bronze_orders - unique id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A table's layers, each derived from the previous one. Key checks run on the last two.
LAYERS = ("raw", "scd1", "bronze", "silver")
CHECKED_LAYERS = ("bronze", "silver")

# Templates for logged names, compatible with both Python's % operator and Spark's format_string.
DATASET_NAME = "%s_%s"
RULE_NAME = "%s %s - %s"
NOT_NULL_RULE = "not null %s"
UNIQUE_RULE = "unique %s"


def dataset_name(layer: str, table: str) -> str:
    """Return the dataset name for a table's layer."""
    return DATASET_NAME % (layer, table)


def quarantine_name(layer: str, table: str) -> str:
    """Return the name of the dataset that holds a layer's quarantined rows."""
    return dataset_name("quarantine", dataset_name(layer, table))


def table_name_from_dataset(dataset: str) -> str:
    """Extract the table name from a layer or quarantine dataset name."""
    return dataset.removeprefix("quarantine_").partition("_")[2]


def rule_name(layer: str, table: str, rule: str) -> str:
    """Return the name used to log a rule on a table's layer."""
    return RULE_NAME % (layer, dataset_name(layer, table), rule)


def key_rule_names(keys: Sequence[str]) -> tuple[str, str]:
    """Return the names of the not-null and uniqueness rules for a key."""
    joined_keys = ",".join(keys)
    return NOT_NULL_RULE % joined_keys, UNIQUE_RULE % joined_keys


def rule_layer(name: Column) -> Column:
    """Return the layer found in a rule name (case-insensitive): ``bronze`` first, then ``silver``, else ``n/a``."""
    layer_matches = (
        F.when(name.rlike(f"(?i){layer}"), layer) for layer in CHECKED_LAYERS
    )
    return F.coalesce(*layer_matches, F.lit("n/a"))


def substring_after(name: Column, separator: str) -> Column:
    """Return the untrimmed substring after the first ``separator``, or the full name if it has no separator."""
    position = F.instr(name, separator)
    return F.when(position > 0, F.substr(name, position + len(separator))).otherwise(
        name
    )


def rule_status(failed_records: Column) -> Column:
    """Return ``passed`` if the failure count is zero, otherwise ``failed`` (including when the count is null)."""
    return F.when(failed_records == 0, "passed").otherwise("failed")
