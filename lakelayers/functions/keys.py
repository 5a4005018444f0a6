"""Column expressions for row keys, hashing and comparison."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from lakelayers.functions.json_text import to_lossless_json
from lakelayers.functions.names import column, columns


def validate_key_columns(keys: Sequence[str]) -> tuple[str, ...]:
    """Validate that ``keys`` lists one or more distinct column names, and return them as a tuple."""
    if isinstance(keys, str) or not keys or not all(keys):
        raise ValueError(f"a key is a list of one or more column names, not {keys!r}")
    if len({key.lower() for key in keys}) < len(keys):
        raise ValueError(f"the key {list(keys)} repeats a column")
    return tuple(keys)


def key_not_null(keys: Sequence[str]) -> Column:
    """Return true when all key columns are non-null."""
    return reduce(
        operator.and_,
        (key_col.isNotNull() for key_col in columns(validate_key_columns(keys))),
    )


def null_key_columns(keys: Sequence[str]) -> Column:
    """Return the comma-separated names of the key columns that are null."""
    return F.concat_ws(
        ",",
        *(
            F.when(column(key).isNull(), F.lit(key))
            for key in validate_key_columns(keys)
        ),
    )


def key_struct(keys: Sequence[str]) -> Column:
    """Combine the key columns into a non-null struct that can be used as a null-safe join key."""
    return F.struct(*columns(validate_key_columns(keys)))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key that distinguishes ``(1, null)`` from ``(null, 1)``."""
    key_cols = columns(validate_key_columns(keys))
    return F.xxhash64(*key_cols, *(key_col.isNull() for key_col in key_cols))


def content_digest(fields: Iterable[StructField]) -> Column:
    """Return the SHA-256 digest of the given columns, truncated to 128 bits.

    The digest is unaffected by column order, added null columns and numeric type widening.
    The probability of any collision among a trillion distinct rows is about 1 in 10**15.
    """
    return F.unhex(
        F.substring(
            F.sha2(to_lossless_json(_normalize_struct(column, fields)), 256), 1, 32
        )
    )


def differing_fields(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Compare two structs on ``names`` (null-safe) and return the comma-separated names of the fields that differ."""
    return F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), F.lit(name)) for name in names)
    )


def normalized_code(code: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    ascii_lowercase = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.trim(code), ascii_lowercase, ascii_lowercase.upper())


def _normalize_struct(
    get_field: Callable[[str], Column], fields: Iterable[StructField]
) -> Column:
    sorted_fields = sorted(fields, key=lambda field: field.name)
    return F.struct(
        *(
            _normalize_value(get_field(field.name), field.dataType).alias(field.name)
            for field in sorted_fields
        )
    )


def _normalize_value(value: Column, data_type: DataType) -> Column:
    """Recursively convert numbers to a canonical string form that is independent of their numeric type."""
    match data_type:
        case StructType():
            return F.when(
                value.isNotNull(), _normalize_struct(value.getField, data_type)
            )
        case ArrayType():
            return F.transform(
                value, lambda item: _normalize_value(item, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, item: _normalize_value(item, data_type.valueType)
            )
        case IntegralType():
            return value.cast("string")
        case DecimalType():
            without_trailing_zeros = F.regexp_replace(
                value.cast("string"), r"(?:\.0*|(\.\d*[1-9])0*)(?=E|$)", "$1"
            )
            return F.when(value == 0, "0").otherwise(without_trailing_zeros)
        case FractionalType():
            number = value.cast("double")
            decimal_type = DecimalType(38, 18)
            is_lossless = number.try_cast(decimal_type).cast("double") == number
            return F.when(
                is_lossless,
                _normalize_value(number.try_cast(decimal_type), decimal_type),
            ).otherwise(number.cast("string"))
    return value
