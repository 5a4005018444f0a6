"""Declarative table definitions that configure how a source is read, versioned and validated."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakelayers.functions.keys import validate_key_columns
from lakelayers.functions.rule_names import (
    CHECKED_LAYERS,
    dataset_name,
    key_rule_names,
    quarantine_name,
)
from lakelayers.operators.latest import DEFAULT_SEQUENCE_COLUMN, Versioning
from lakelayers.operators.rules import Rules, build_key_rules
from lakelayers.sources.landing import Landing, Source
from lakelayers.streaming.ingest import Redeliveries
from lakelayers.tables.catalog import validate_name


@dataclass(frozen=True)
class RawLayer:
    """Source and preprocessing configuration for rows appended to the raw table.

    Attributes:
        transform: Applied to each batch of new rows, for example to normalize the key.
        redeliveries: If set, deduplicates redelivered changes so each is appended only once.
        source: Opens a custom stream, such as a ``RowStream``, instead of the landing folder.
    """

    transform: Callable[[DataFrame], DataFrame] | None = None
    redeliveries: Redeliveries | None = None
    source: Callable[[SparkSession], Source] | None = None


@dataclass(frozen=True)
class Layer:
    """Configuration for a bronze or silver layer, beyond the standard key checks.

    Attributes:
        transform: Applied to the entire upstream layer, before any checks.
        inputs: Additional datasets, such as ``bronze_accounts``, passed to ``transform`` as extra arguments.
        keys: The key columns to check. Defaults to the table's primary key.
        rules: Additional named data quality rules. Failing rows are counted and retained.
        quarantine: Move rows that fail any of ``rules`` to a separate quarantine table.
    """

    transform: Callable[..., DataFrame] | None = None
    inputs: Sequence[str] = ()
    keys: Sequence[str] | None = None
    rules: Rules = field(default_factory=dict)
    quarantine: bool = False

    def __post_init__(self):
        if self.keys is not None:
            validate_key_columns(self.keys)
        if self.inputs and not self.transform:
            raise ValueError("inputs need a transform that takes them")
        if self.quarantine and not self.rules:
            raise ValueError("a quarantine needs rules")

    @property
    def changes_rows(self) -> bool:
        """Whether the layer's rows may differ from those of its upstream layer."""
        return bool(self.transform or self.quarantine)


@dataclass(frozen=True)
class TableSpec:
    """A source table definition, validated on construction before anything is written.

    Attributes:
        name: The table name, used as its folder under the lake root and as its dataset name suffix.
        keys: The primary key.
        sequence: The ordering column; its highest value identifies the latest row for a key.
        tie_break: Columns that break ties between rows with equal sequence values.
        landing: Configuration for reading landing files.
        raw: Custom processing for the raw layer; likewise ``bronze`` and ``silver``.
        buckets: A fixed number of buckets for the current-state table. By default it is derived from
            the cluster and table size.
        partition_by: A column, such as ``site``, or an integer SQL expression over the key, such as
            ``id DIV 100000000``, which becomes the column ``key_partition``. The current state, bronze
            and silver are partitioned by it, and a refresh rewrites only the partitions that change.
            It replaces bucketing, and works best when changes are concentrated in a few partitions.
    """

    name: str
    keys: Sequence[str]
    sequence: str = DEFAULT_SEQUENCE_COLUMN
    tie_break: Sequence[str] = ()
    landing: Landing = field(default_factory=Landing)
    raw: RawLayer = field(default_factory=RawLayer)
    bronze: Layer = field(default_factory=Layer)
    silver: Layer = field(default_factory=Layer)
    buckets: int | None = None
    partition_by: str | None = None

    def __post_init__(self):
        validate_name(self.name, "table")
        if self.buckets and self.partition_by:
            raise ValueError("a table has either buckets or partition_by")
        object.__setattr__(self, "keys", self.versioning.keys)
        object.__setattr__(self, "tie_break", self.versioning.tie_break)
        for layer in CHECKED_LAYERS:
            if conflicting_names := self.layer(layer).rules.keys() & key_rule_names(
                self.checked_keys(layer)
            ):
                raise ValueError(
                    f"{sorted(conflicting_names)} are the names of standard rules"
                )

    @property
    def versioning(self) -> Versioning:
        """The key and ordering columns used by the upsert."""
        return Versioning(self.keys, self.sequence, self.tie_break)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The additional datasets read by the bronze and silver layers."""
        return (*self.bronze.inputs, *self.silver.inputs)

    @property
    def datasets(self) -> list[str]:
        """The datasets that a refresh publishes."""
        quarantines = [
            quarantine_name(layer, self.name)
            for layer in CHECKED_LAYERS
            if self.layer(layer).quarantine
        ]
        return [
            *(dataset_name(layer, self.name) for layer in ("scd1", *CHECKED_LAYERS)),
            *quarantines,
        ]

    def layer(self, name: str) -> Layer:
        """Return the configuration for ``bronze`` or ``silver``."""
        return {"bronze": self.bronze, "silver": self.silver}[name]

    def checked_keys(self, layer: str) -> tuple[str, ...]:
        """The key that a layer's standard rules check."""
        return tuple(self.layer(layer).keys or self.keys)

    def rules(self, layer: str) -> Rules:
        """Return a layer's standard key rules, followed by its custom rules."""
        return {**build_key_rules(self.checked_keys(layer)), **self.layer(layer).rules}
