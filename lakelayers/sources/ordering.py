"""Type inference for version ordering columns in text-based sources.

As strings, 9 would sort after 10 and "n/a" after any date, so the wrong row would be selected as the latest.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakelayers.functions.names import column
from lakelayers.functions.text import try_cast_text
from lakelayers.tables.files import SavedState
from lakelayers.tables.schemas import SchemaConflict

logger = logging.getLogger(__name__)

_INTEGER = "bigint"
_FRACTION = "decimal(38,18)"
_TEXT = "string"
_CANDIDATE_TYPES = (_INTEGER, _FRACTION, "date", "timestamp_ntz", "timestamp")


def cast_ordering_columns(
    df: DataFrame, order_cols: Sequence[str], sequence_col: str, chosen: SavedState
) -> DataFrame:
    """Cast string ordering columns to the numeric or temporal type that fits at least half of their initial values.

    The inferred types are persisted in ``chosen`` and only widen from integer to decimal. Values that fail to
    cast become null, which ranks below any other value, and are counted in a warning. Raises ``SchemaConflict`` if
    ``sequence_col`` was stored as a string but is now mostly numeric or temporal, as old rows would outrank new ones.
    """
    string_cols = [
        name for name, dtype in df.dtypes if name in order_cols and dtype == _TEXT
    ]
    if not string_cols:
        return df
    count_exprs = (
        F.array(
            *(
                F.count(_cast_text_column(name, dtype))
                for dtype in (_TEXT, *_CANDIDATE_TYPES)
            )
        )
        for name in string_cols
    )
    types = chosen.load().get("types", {})
    for name, (non_null_count, *cast_counts) in zip(
        string_cols, df.select(*count_exprs).first()
    ):
        counts_by_type = dict(zip(_CANDIDATE_TYPES, cast_counts))
        best_type = max(counts_by_type, key=counts_by_type.get)
        if (
            name == sequence_col
            and types.get(name) == _TEXT
            and 2 * counts_by_type[best_type] > non_null_count
        ):
            raise SchemaConflict(
                f"{name}: stored as text, but now mostly {best_type}; declare its type and refresh in full"
            )
        if non_null_count and name not in types:
            types[name] = (
                best_type if 2 * counts_by_type[best_type] >= non_null_count else _TEXT
            )
        if (
            types.get(name) == _INTEGER
            and counts_by_type[_FRACTION] > counts_by_type[_INTEGER]
        ):
            types[name] = _FRACTION
        if invalid_count := non_null_count - counts_by_type.get(
            types.get(name), non_null_count
        ):
            logger.warning(
                "%d values of %s are no %s and count as null",
                invalid_count,
                name,
                types[name],
            )
    chosen.save(types=types)
    # Drop columns that have been all null so far, so they are not stored as strings.
    cast_exprs = {
        name: _cast_text_column(name, types[name])
        for name in string_cols
        if name in types
    }
    return df.withColumns(cast_exprs).drop(*(set(string_cols) - cast_exprs.keys()))


def _cast_text_column(name: str, dtype: str) -> Column:
    return try_cast_text(column(name), DataType.fromDDL(dtype))
