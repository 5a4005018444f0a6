"""Deduplicate a change feed to the latest row per key (slowly changing dimension type 1)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakelayers.functions.json_text import to_lossless_json
from lakelayers.functions.keys import validate_key_columns, key_struct
from lakelayers.functions.names import column, columns, quoted
from lakelayers.functions.paths import FILE_NAME
from lakelayers.operators.skew import top_n_per_group

DEFAULT_SEQUENCE_COLUMN = "modifiedon"
REPLACED_COLUMN = "_replaced"

TiePolicy = Literal["win", "lose", "by_content"]


@dataclass(frozen=True)
class Versioning:
    """The key and ordering columns that define record versions in a change feed.

    Attributes:
        keys: The columns that identify a record. Null is treated as a regular key value, so rows
            with null keys still reach the not-null check.
        sequence: The column whose highest value marks the latest version. Nulls sort lowest.
        tie_break: Columns that break ties between equal sequence values, using the same ordering.
    """

    keys: tuple[str, ...]
    sequence: str = DEFAULT_SEQUENCE_COLUMN
    tie_break: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "keys", validate_key_columns(self.keys))
        object.__setattr__(
            self,
            "tie_break",
            validate_key_columns(self.tie_break) if self.tie_break else (),
        )

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that rank versions, most significant first."""
        return (self.sequence, *self.tie_break)

    @property
    def compared(self) -> tuple[str, ...]:
        """The key and ordering columns, which together determine the current row."""
        return (*self.keys, *self.order)

    def rank(self) -> Column:
        """Return a struct of the ordering columns that compares greater for newer versions."""
        return F.struct(*columns(self.order))


def latest_per_key(
    changes: DataFrame, versioning: Versioning, *, settle_ties: bool = False
) -> DataFrame:
    """Return the latest row for each key, without filling nulls from older rows.

    Older versions are dropped before the single shuffle, so hot keys cause no skew.
    With ``settle_ties``, rows that tie on the ordering columns are ranked by their remaining
    columns, so the result is independent of row order and batch boundaries.
    """
    order_by = [
        *map(quoted, versioning.order),
        *(_tiebreak_columns(changes, versioning) if settle_ties else []),
    ]
    newest_first = [F.desc_nulls_last(col) for col in order_by]
    return top_n_per_group(changes, versioning.keys, newest_first, 1, "_version").drop(
        "_version"
    )


def select_changes_to_upsert(
    target: DataFrame,
    changes: DataFrame,
    versioning: Versioning,
    tie_policy: TiePolicy,
    preimage_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the changes that have a new key or are newer than the matching target row.

    ``REPLACED_COLUMN`` holds the ``preimage_columns`` of that target row, or null for a new key. Both inputs
    must have the same columns. Only target rows with changed keys are joined, and unless ``tie_policy`` is
    ``by_content``, the comparison reads only their key and ordering columns. A different file name alone
    does not count as a content change.
    """
    join_key = key_struct(versioning.keys).alias("_key")
    content_columns = (
        _tiebreak_columns(changes.drop(FILE_NAME), versioning)
        if tie_policy == "by_content"
        else []
    )
    rank = F.struct(*columns(versioning.order), *content_columns)
    existing = target.select(
        join_key,
        rank.alias("_rank"),
        F.struct(*columns(preimage_columns)).alias(REPLACED_COLUMN),
    )
    joined = changes.select("*", join_key).join(
        existing.join(changes.select(join_key), "_key", "left_semi"), "_key", "left"
    )
    should_update = (
        rank >= F.col("_rank") if tie_policy == "win" else rank > F.col("_rank")
    )
    return joined.filter(F.col("_rank").isNull() | should_update).drop("_key", "_rank")


def _tiebreak_columns(changes: DataFrame, versioning: Versioning) -> list[str | Column]:
    """Return sort expressions for the non-key, non-ordering columns, in name order.

    The file name comes last because it is metadata rather than record content.
    """
    excluded = {*versioning.keys, *versioning.order}
    fields = sorted(
        (f for f in changes.schema if f.name not in excluded),
        key=lambda f: (f.name == FILE_NAME, f.name),
    )
    return [
        quoted(f.name) if _is_sortable(f.dataType) else to_lossless_json(column(f.name))
        for f in fields
    ]


def _is_sortable(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return all(_is_sortable(field.dataType) for field in data_type)
        case ArrayType():
            return _is_sortable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
