"""Additive schema evolution: columns can be added and types widened, but nothing is dropped."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from lakelayers.functions.json_text import to_lossless_json
from lakelayers.functions.names import column

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38
_DOUBLE_DIGITS = 15


class SchemaConflict(ValueError):
    """Raised when a column's new type is incompatible with its existing type."""


class _PrecisionLossRisk(SchemaConflict):
    """Raised when widening a numeric type to double could lose precision."""


def merge_schemas(
    existing: StructType, incoming: StructType, *, rounding: bool = False
) -> StructType:
    """Merge two schemas, preserving column order, widening types as needed and appending new columns.

    Names are matched case-insensitively, as in Spark's Parquet tables. A bigint or high-precision decimal
    is widened to double only if ``rounding`` is set, because distinct values could become equal.
    """
    fields = {field.name.lower(): field for field in existing}
    for field in incoming:
        existing_field = fields.get(field.name.lower(), field)
        try:
            data_type = wider_type(
                existing_field.dataType, field.dataType, rounding=rounding
            )
        except SchemaConflict as conflict:
            raise type(conflict)(f"{field.name}: {conflict}") from None
        fields[field.name.lower()] = StructField(existing_field.name, data_type)
    return StructType(list(fields.values()))


def evolve_schema(
    existing: StructType, read_table: Callable[[], DataFrame], incoming_df: DataFrame
) -> StructType:
    """Apply ``merge_schemas`` to a table, allowing widening to double if a scan finds no precision loss."""
    try:
        return merge_schemas(existing, incoming_df.schema)
    except _PrecisionLossRisk:
        schema = merge_schemas(existing, incoming_df.schema, rounding=True)
        if all(
            df.filter(_any_field_loses_precision(column, df.schema, schema)).isEmpty()
            for df in (incoming_df, read_table())
        ):
            return schema
        raise


def check_comparable(
    existing: StructType, incoming: StructType, column_names: Iterable[str]
) -> None:
    """Reject type changes that would alter equality or sort order for the given columns."""
    old_types, new_types = (
        {field.name.lower(): field.dataType for field in schema}
        for schema in (existing, incoming)
    )
    for name in column_names:
        old = old_types.get(name.lower())
        new = new_types.get(name.lower())
        if old is None or new is None:
            continue
        try:
            if old != new and wider_type(old, new) == StringType():
                raise SchemaConflict(
                    f"{old.simpleString()} and {new.simpleString()} could only be kept as text"
                )
        except SchemaConflict as conflict:
            raise SchemaConflict(
                f"{name}: {conflict}, but it identifies or orders rows; declare its type"
            ) from None


def wider_type(
    existing: DataType, incoming: DataType, *, rounding: bool = False
) -> DataType:
    """Return the narrowest nullable type that can represent values of both types."""
    match existing, incoming:
        case StructType(), StructType():
            return merge_schemas(existing, incoming, rounding=rounding)
        case ArrayType(), ArrayType():
            return ArrayType(
                wider_type(
                    existing.elementType, incoming.elementType, rounding=rounding
                )
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                wider_type(existing.valueType, incoming.valueType, rounding=rounding),
            )
        case _ if existing == incoming:
            return existing
        case (StringType(), _) | (_, StringType()):
            return StringType()
        case NumericType(), NumericType():
            return _wider_numeric_type(existing, incoming, rounding)
    raise SchemaConflict(
        f"{existing.simpleString()} cannot become {incoming.simpleString()}"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the DataFrame to an equal or wider schema, filling missing columns with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*_conform_fields(column, df.schema, schema))


def _wider_numeric_type(
    existing: NumericType, incoming: NumericType, rounding: bool
) -> DataType:
    dtypes = (existing, incoming)
    if all(dtype in _INTEGER_DIGITS for dtype in dtypes):
        return max(dtypes, key=_INTEGER_DIGITS.get)
    if any(isinstance(dtype, FloatType | DoubleType) for dtype in dtypes):
        precision = max(
            _INTEGER_DIGITS.get(dtype) or getattr(dtype, "precision", 0)
            for dtype in dtypes
        )
        if precision > _DOUBLE_DIGITS and not rounding:
            raise _PrecisionLossRisk(
                f"no type holds both {existing.simpleString()} and {incoming.simpleString()} exactly"
            )
        return DoubleType()
    scale = max(getattr(dtype, "scale", 0) for dtype in dtypes)
    integer_digits = max(
        _INTEGER_DIGITS.get(dtype) or dtype.precision - dtype.scale for dtype in dtypes
    )
    if integer_digits + scale > _MAX_DECIMAL_DIGITS:
        raise SchemaConflict(
            f"no decimal holds {existing.simpleString()} and {incoming.simpleString()}"
        )
    return DecimalType(integer_digits + scale, scale)


def _any_field_loses_precision(
    get_field, source: StructType, target: StructType
) -> Column:
    target_types = {field.name.lower(): field.dataType for field in target}
    checks = (
        _loses_precision(
            get_field(field.name), field.dataType, target_types[field.name.lower()]
        )
        for field in source
    )
    return F.array_contains(F.array(*checks), True)


def _loses_precision(value: Column, source: DataType, target: DataType) -> Column:
    match source, target:
        case StructType(), StructType():
            return _any_field_loses_precision(value.getField, source, target)
        case ArrayType(), ArrayType():
            return F.exists(
                value,
                lambda item: _loses_precision(
                    item, source.elementType, target.elementType
                ),
            )
        case MapType(), MapType():
            return F.exists(
                F.map_values(value),
                lambda item: _loses_precision(item, source.valueType, target.valueType),
            )
        case (LongType() | DecimalType(), DoubleType()):
            return ~value.eqNullSafe(
                value.cast(target).try_cast(
                    DecimalType(38, getattr(source, "scale", 0))
                )
            )
    return F.lit(False)


def _conform_fields(get_field, source: StructType, target: StructType) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source}
    exprs = []
    for field in target:
        if source_field := source_fields.get(field.name.lower()):
            expr = _widen_column(
                get_field(source_field.name), source_field.dataType, field.dataType
            )
        else:
            expr = F.lit(None).cast(field.dataType)
        exprs.append(expr.alias(field.name))
    return exprs


def _widen_column(value: Column, source: DataType, target: DataType) -> Column:
    match source, target:
        case _ if source.simpleString() == target.simpleString():
            return value
        case StructType(), StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_conform_fields(value.getField, source, target)),
            )
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: _widen_column(
                    item, source.elementType, target.elementType
                ),
            )
        case MapType(), MapType():
            return F.transform_values(
                value,
                lambda _, item: _widen_column(item, source.valueType, target.valueType),
            )
        case (StructType() | ArrayType() | MapType(), StringType()):
            return to_lossless_json(value)
    return value.cast(target)
