"""Suggest a key and data quality rules for a change feed by profiling its data.

The data is assumed to be mostly valid, so each rule describes nearly all rows and flags the
outliers. Rules are inferred in two scans: one for approximate distinct counts, and one for the
frequency of each column's features, such as its value, string pattern or magnitude.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lakelayers.functions.names import quoted, sql_text
from lakelayers.operators.key_search import IDENTIFIER, approx_distinct, infer_key
from lakelayers.operators.latest import DEFAULT_SEQUENCE_COLUMN
from lakelayers.operators.rules import count_rules

# Minimum fraction of rows that must satisfy a rule, and minimum fraction for a feature to count as frequent.
MIN_SUPPORT = 0.95
MIN_FEATURE_FREQUENCY = 0.01

# An integer column is a row version candidate if its name matches this pattern or it reaches this distinct ratio.
_VERSION_COLUMN_PATTERN = re.compile(r"(?i)(^|_)(rev|revision|version)$")
_MIN_VERSION_DISTINCT_RATIO = 0.6


@dataclass(frozen=True)
class Suggestion:
    """A suggested ``key``, ``tie_break`` or rule. A rule's ``condition`` is a SQL expression for ``Layer.rules``.

    Key suggestions include ``distinct_keys``, the number of rows an upsert on the key would keep, and
    ``colliding_rows``, the number that differ from another row with the same key and version.
    """

    kind: str
    columns: tuple[str, ...]
    condition: str
    distinct_keys: int | None = None
    colliding_rows: int | None = None

    @property
    def name(self) -> str:
        """The rule name to use in a table spec."""
        return f"{self.kind} {','.join(self.columns)}"


@dataclass(frozen=True)
class _LeafColumn:
    """A top-level column or nested struct field, with its non-null (``filled``) and distinct counts."""

    path: tuple[str, ...]
    data_type: DataType
    filled: int = 0
    distinct: int = 0
    is_category: bool = False

    @property
    def sql(self) -> str:
        return ".".join(map(quoted, self.path))

    def rule(self, kind: str, predicate: str) -> Suggestion:
        """Build a rule for this column. Only the not-null rule checks for nulls; all other rules allow them."""
        condition = (
            f"{self.sql} {predicate}"
            if kind == "not_null"
            else f"{self.sql} IS NULL OR {self.sql} {predicate}"
        )
        return Suggestion(kind, (".".join(self.path),), condition)


def suggest(
    changes: DataFrame,
    sequence_col: str = DEFAULT_SEQUENCE_COLUMN,
    *,
    max_categories: int = 20,
    max_patterns: int = 3,
) -> list[Suggestion]:
    """Suggest not-null, value, pattern and range rules, plus a key and a row version tie-breaker where found.

    Args:
        max_categories: Maximum number of accepted values. String columns with more fall back to pattern inference.
        max_patterns: Maximum number of alternatives in a pattern rule. Columns needing more are treated as free text.
    """
    row_count, leaves = _profile_columns(changes, max_categories)
    if not row_count:
        return []
    suggestions = _keys(changes, leaves, row_count, sequence_col)
    key_paths = {(name,) for suggestion in suggestions for name in suggestion.columns}
    feature_leaves = [
        leaf
        for leaf in leaves
        if leaf.filled and _supports_feature(leaf, leaf.path in key_paths)
    ]
    frequent_features = _count_frequent_features(changes, feature_leaves)
    for leaf in leaves:
        if leaf.filled >= MIN_SUPPORT * row_count and leaf.path not in key_paths:
            suggestions.append(leaf.rule("not_null", "IS NOT NULL"))
        feature_counts = frequent_features.get(leaf, {})
        if feature_counts and sum(feature_counts.values()) >= MIN_SUPPORT * leaf.filled:
            suggestions.extend(
                _suggest_feature_rules(leaf, feature_counts, max_patterns)
            )
    return suggestions


def evaluate_suggestions(
    changes: DataFrame, suggestions: Sequence[Suggestion]
) -> DataFrame:
    """Return one row per suggestion, with exact passed and failed row counts on the current data."""
    rules = {
        str(index): suggestion.condition for index, suggestion in enumerate(suggestions)
    }
    index = F.col("expectation").cast("int")

    def lookup_by_index(name: str, values: list, data_type: str = "string") -> Column:
        return F.get(F.lit(values).cast(f"array<{data_type}>"), index).alias(name)

    return (
        count_rules(changes, rules or {"0": "true"})
        .filter(index < len(suggestions))
        .select(
            lookup_by_index("kind", [suggestion.kind for suggestion in suggestions]),
            lookup_by_index(
                "columns", [",".join(suggestion.columns) for suggestion in suggestions]
            ),
            lookup_by_index(
                "expectation", [suggestion.name for suggestion in suggestions]
            ),
            lookup_by_index(
                "condition", [suggestion.condition for suggestion in suggestions]
            ),
            "passed_records",
            "failed_records",
            lookup_by_index(
                "distinct_keys",
                [suggestion.distinct_keys for suggestion in suggestions],
                "bigint",
            ),
            lookup_by_index(
                "colliding_rows",
                [suggestion.colliding_rows for suggestion in suggestions],
                "bigint",
            ),
        )
    )


def render_table_spec(
    table: str,
    suggestions: Sequence[Suggestion],
    sequence_col: str = DEFAULT_SEQUENCE_COLUMN,
) -> str:
    """Render the suggestions as ``TableSpec`` source code, to be reviewed and then registered."""
    key_cols = {"key": [], "tie_break": []}
    rule_lines = []
    for suggestion in suggestions:
        if suggestion.kind in key_cols:
            key_cols[suggestion.kind] = list(suggestion.columns)
        else:
            rule_lines.append(
                f"        {suggestion.name!r}: {suggestion.condition!r},\n"
            )
    warning = (
        ""
        if key_cols["key"]
        else "# No key fits these rows. Choose one before loading them.\n"
    )
    return warning + (
        f"TableSpec(\n    {table!r},\n    keys={key_cols['key']!r},\n    sequence={sequence_col!r},\n"
        f"    tie_break={key_cols['tie_break']!r},\n    silver=Layer(rules={{\n{''.join(rule_lines)}    }}),\n)"
    )


def _iter_leaf_columns(
    schema: StructType, path: tuple[str, ...] = ()
) -> Iterator[_LeafColumn]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_columns(field.dataType, (*path, field.name))
        elif not isinstance(field.dataType, ArrayType | MapType | VariantType):
            yield _LeafColumn((*path, field.name), field.dataType)


def _profile_columns(
    changes: DataFrame, max_categories: int
) -> tuple[int, list[_LeafColumn]]:
    """Return the row count and profiled leaf columns. Columns with few, often repeated values are categorical."""
    leaves = list(_iter_leaf_columns(changes.schema))
    leaf_cols = [F.col(leaf.sql) for leaf in leaves]
    row_count, *counts = changes.select(
        F.count("*"),
        F.array(*map(F.count, leaf_cols)),
        F.array(
            *(
                approx_distinct(F.when(col.isNotNull(), F.xxhash64(col)))
                for col in leaf_cols
            )
        ),
    ).first()
    return row_count, [
        _LeafColumn(
            leaf.path,
            leaf.data_type,
            non_null,
            distinct,
            distinct <= min(max_categories, non_null / 10),
        )
        for leaf, non_null, distinct in zip(leaves, *counts)
    ]


def _keys(
    changes: DataFrame, leaves: list[_LeafColumn], row_count: int, sequence_col: str
) -> list[Suggestion]:
    """Suggest a key and a tie-breaker.

    Any mostly non-null integer, string, date or ID column can be part of the key, unless it changes with each version.
    """
    eligible = {
        leaf.path[0]: leaf
        for leaf in leaves
        if len(leaf.path) == 1
        and leaf.path[0] != sequence_col
        and leaf.filled >= MIN_SUPPORT * row_count
        if isinstance(leaf.data_type, IntegralType | StringType | DateType)
        or IDENTIFIER.search(leaf.path[0])
    }
    high_cardinality = [
        name
        for name, leaf in eligible.items()
        if leaf.distinct >= _MIN_VERSION_DISTINCT_RATIO * row_count
    ]
    has_identifier = any(map(IDENTIFIER.search, eligible))
    has_sequence = sequence_col in changes.columns
    high_cardinality = [
        name
        for name in high_cardinality
        if has_sequence and has_identifier and not IDENTIFIER.search(name)
    ]
    int_cols = [
        name
        for name, leaf in eligible.items()
        if isinstance(leaf.data_type, IntegralType)
    ]
    version_cols = [
        *filter(_VERSION_COLUMN_PATTERN.search, int_cols),
        *(name for name in int_cols if name in high_cardinality),
    ]
    key_candidates = {
        name: leaf.distinct
        for name, leaf in eligible.items()
        if name not in (*high_cardinality, *version_cols)
    }

    def build_suggestion(kind: str, names: tuple[str, ...], *counts: int) -> Suggestion:
        return Suggestion(
            kind,
            names,
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names),
            *counts,
        )

    key = infer_key(
        changes, key_candidates, [sequence_col] * has_sequence + version_cols[:1]
    )
    return ([build_suggestion("key", *key)] if key else []) + [
        build_suggestion("tie_break", (name,)) for name in version_cols[:1]
    ]


def _supports_feature(leaf: _LeafColumn, is_key: bool) -> bool:
    """Return whether the column supports feature rules. Numeric IDs keep growing, so no fixed range applies."""
    if isinstance(leaf.data_type, NumericType):
        return not (is_key or IDENTIFIER.search(leaf.path[-1]))
    return isinstance(
        leaf.data_type, StringType | DateType | TimestampType | TimestampNTZType
    )


def _feature_expr(leaf: _LeafColumn) -> Column:
    """Build the column's feature expression: a categorical value, string pattern, signed digit count or year."""
    value = F.col(leaf.sql)
    if isinstance(leaf.data_type, NumericType):
        number = value.cast("double")
        digits = (
            F.floor(F.log10(F.greatest(F.abs(number), F.lit(1)))).cast("double") + 1
        )
        return (F.signum(number) * digits).try_cast("int")
    if not isinstance(leaf.data_type, StringType):
        return F.year(value)
    if leaf.is_category:
        return value
    mask = value
    for regex, symbol in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        mask = F.regexp_replace(mask, regex, symbol)
    return F.when(value.rlike(r"\A[A-Za-z0-9_.@/-]++\z"), mask)


def _count_frequent_features(
    changes: DataFrame, leaves: list[_LeafColumn]
) -> dict[_LeafColumn, dict[str, int]]:
    """Count rows per frequent feature. Each column has at most ``1 / MIN_FEATURE_FREQUENCY`` such features."""
    if not leaves:
        return {}
    features = F.array(*(_feature_expr(leaf).cast("string") for leaf in leaves))
    min_count = F.lit([MIN_FEATURE_FREQUENCY * leaf.filled for leaf in leaves])[
        F.col("leaf")
    ]
    counts_df = (
        changes.select(F.posexplode(features).alias("leaf", "trait"))
        .groupBy("leaf", "trait")
        .count()
    )
    frequent_features = {}
    for index, feature, count in counts_df.filter(
        F.col("trait").isNotNull() & (F.col("count") >= min_count)
    ).collect():
        frequent_features.setdefault(leaves[index], {})[feature] = count
    return frequent_features


def _suggest_feature_rules(
    leaf: _LeafColumn, feature_counts: dict[str, int], max_patterns: int
) -> Iterator[Suggestion]:
    """Yield at most one rule, derived from the column's frequent features."""
    if isinstance(leaf.data_type, NumericType):
        min_magnitude = min(map(int, feature_counts))
        max_magnitude = max(map(int, feature_counts))
        # Allow one order of magnitude beyond the frequent values.
        lower_bound = (
            "> 0"
            if min_magnitude > 0
            else f">= {f'-1e{1 - min_magnitude}' if min_magnitude else 0}"
        )
        upper_bound = (
            "< 0"
            if max_magnitude < 0
            else f"<= {f'1e{max_magnitude + 1}' if max_magnitude else 0}"
        )
        yield leaf.rule("range", f"{lower_bound} AND {leaf.sql} {upper_bound}")
    elif not isinstance(leaf.data_type, StringType):
        min_date = f"DATE '{min(map(int, feature_counts)):04d}-01-01'"
        yield leaf.rule(
            "plausible_time", f">= {min_date} AND {leaf.sql} < current_date() + 2"
        )
    elif leaf.is_category:
        # Among values that differ only in case or surrounding whitespace, treat the most frequent as canonical.
        canonical = {
            value.strip().casefold(): value
            for value in sorted(feature_counts, key=lambda v: (feature_counts[v], v))
        }
        if accepted := sorted(value for value in canonical.values() if value.strip()):
            yield leaf.rule(
                "accepted_values", f"IN ({', '.join(map(sql_text, accepted))})"
            )
    elif len(feature_counts) <= max_patterns:
        char_classes = {"A": "[A-Z]+", "a": "[a-z]+", "9": "[0-9]+", ".": "[.]"}
        patterns = (
            "".join(char_classes.get(symbol, symbol) for symbol in mask)
            for mask in sorted(feature_counts)
        )
        yield leaf.rule("pattern", f"RLIKE '^({'|'.join(patterns)})$'")
