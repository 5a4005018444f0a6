"""Strict JSON parsing.

Spark's JSON functions are lenient: they ignore anything after the first value, accept single
quotes and coerce any value to a string. Loading and auditing use these helpers instead to validate
that a line is exactly one object and that each value matches its declared type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lakelayers.functions.text import try_cast_text

_CHECKSUM_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}
# Match the rest of a string literal after its opening quote, and the text through the next string value's opening quote.
_STRING_TAIL_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_VALUE_PREFIX_PATTERN = rf'\G(?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+"'

# Without these formats, Spark writes JSON and CSV timestamps with millisecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_fields(text: Column, *, kinds_only: bool = False) -> Column:
    """Parse the top-level fields as ``map<string,variant>``; null unless the text is exactly one JSON object.

    A variant cannot hold an object with duplicate keys. Such a value is returned as a JSON string or, with
    ``kinds_only``, as an empty object or array. The other fields in the line are unaffected.
    """

    def parse_value(_: Column, tagged: Column) -> Column:
        empty = F.parse_json(F.when(tagged.startswith("["), "[]").otherwise("{}"))
        return F.coalesce(
            _tagged_to_variant(tagged),
            empty if kinds_only else _strip_string_tags(tagged).cast("variant"),
        )

    return F.coalesce(
        _parse_strict_object(text, "variant"),
        F.transform_values(_parse_tagged_fields(text), parse_value),
    )


def json_field(text: Column, name: str, data_type: str) -> Column:
    """Extract a top-level field as the ``value`` of a struct; null unless the text is exactly one JSON object.

    Values that do not match ``data_type`` become null at any depth; string fields accept any value as text.
    Spark's typed parser is fast, but a type mismatch also discards sibling values. It is tried
    first, and only the records it flags as corrupt are reparsed one level at a time.
    """
    target_type = DataType.fromDDL(data_type)
    item_schema = StructType().add(name, target_type).add(_CHECKSUM_FIELD, LongType())
    result_schema = (
        StructType().add("items", ArrayType(item_schema)).add("objection", StringType())
    )
    typed_result = F.from_json(
        F.concat(F.lit('{"items":'), _wrap_with_checksum(text), F.lit("}")),
        result_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "objection"},
    )

    def wrap_value(obj: Column, value: Column) -> Column:
        return F.when(obj.isNotNull(), F.struct(value.alias("value")))

    def extract_with_fallback(parsed: Column) -> Column:
        fast_path = _let(
            _unwrap_if_checksum_valid(parsed["items"], text),
            lambda obj: wrap_value(obj, obj[name]),
        )
        fallback = _let(
            _parse_tagged_fields(text),
            lambda obj: wrap_value(obj, _cast_tagged_value(obj[name], target_type)),
        )
        return F.when(parsed["objection"].isNull(), fast_path).otherwise(fallback)

    return _let(typed_result, extract_with_fallback)


def cast_json_value(
    value: Column, data_type: DataType, *, any_as_text: bool = False
) -> Column:
    """Cast a parsed JSON value to ``data_type``, returning null on a type mismatch or overflow.

    ``12.5`` and ``"12"`` are not valid integers, and ``12`` is not a valid string. With ``any_as_text``,
    a string column accepts any value as its JSON text.
    """

    def cast_nested(item: Column, item_type: DataType) -> Column:
        return cast_json_value(item, item_type, any_as_text=any_as_text)

    def build_struct(fields: Column) -> Column:
        typed_fields = (
            cast_nested(fields[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(fields.isNotNull(), F.struct(*typed_fields))

    source_type = F.schema_of_variant(value)
    match data_type:
        case StructType():
            return _let(value.try_cast("map<string,variant>"), build_struct)
        case ArrayType():
            items = value.try_cast("array<variant>")
            return F.transform(
                items, lambda item: cast_nested(item, data_type.elementType)
            )
        case MapType():
            fields = value.try_cast("map<string,variant>")
            return F.transform_values(
                fields, lambda _, item: cast_nested(item, data_type.valueType)
            )
        case VariantType():
            return value
        case StringType() if any_as_text:
            return value.cast("string")
        case BooleanType():
            return F.when(source_type == "BOOLEAN", value.try_cast(data_type))
        case IntegralType():
            return F.when(source_type == "BIGINT", value.try_cast(data_type))
        case FractionalType():
            return F.when(
                source_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
            )
        case _:
            return F.when(
                source_type == "STRING", try_cast_text(value.cast("string"), data_type)
            )


def to_lossless_json(value: Column) -> Column:
    """Serialize a struct, array or map to JSON with microsecond precision, independent of the session time zone."""
    return F.to_json(
        value,
        {
            **MICROSECOND_TIMESTAMP_OPTIONS,
            "timeZone": "UTC",
            "ignoreNullFields": "true",
        },
    )


def _parse_strict_object(text: Column, value_type: str) -> Column:
    items = F.from_json(
        _wrap_with_checksum(text),
        f"array<map<string,{value_type}>>",
        _STRICT_JSON_OPTIONS,
    )
    return _let(items, lambda parsed: _unwrap_if_checksum_valid(parsed, text))


def _parse_tagged_fields(text: Column) -> Column:
    """Parse the top-level fields as strings, which works for any valid JSON value.

    String values are tagged with an ``s`` prefix to distinguish the string "1" from the number 1.
    """
    tagged = F.regexp_replace(
        text, f"({_STRING_VALUE_PREFIX_PATTERN})({_STRING_TAIL_PATTERN})", "$1s$2"
    )
    return _let(tagged, lambda tagged_json: _parse_strict_object(tagged_json, "string"))


def _cast_tagged_value(tagged: Column, data_type: DataType) -> Column:
    """Cast like ``cast_json_value`` with ``any_as_text``, but parse only what ``data_type`` requires."""

    def build_struct(fields: Column) -> Column:
        typed_fields = (
            _cast_tagged_value(fields[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(fields.isNotNull(), F.struct(*typed_fields))

    def parse_container(opening_bracket: str, schema: str) -> Column:
        return F.from_json(
            F.when(tagged.startswith(opening_bracket), tagged),
            schema,
            _STRICT_JSON_OPTIONS,
        )

    match data_type:
        case StructType():
            return _let(parse_container("{", "map<string,string>"), build_struct)
        case ArrayType():
            return F.transform(
                parse_container("[", "array<string>"),
                lambda item: _cast_tagged_value(item, data_type.elementType),
            )
    return _let(
        _tagged_to_variant(tagged),
        lambda value: cast_json_value(value, data_type, any_as_text=True),
    )


def _tagged_to_variant(tagged: Column) -> Column:
    non_string_value = F.try_parse_json(
        F.coalesce(_strip_string_tags(tagged), F.lit("null"))
    )
    return F.when(
        tagged.startswith("s"), F.substr(tagged, F.lit(2)).cast("variant")
    ).otherwise(non_string_value)


def _strip_string_tags(tagged: Column) -> Column:
    return F.regexp_replace(
        tagged, f"({_STRING_VALUE_PREFIX_PATTERN})s({_STRING_TAIL_PATTERN})", "$1$2"
    )


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text in a JSON array whose second element holds the text's checksum.

    The checksum parses as the second element only if the text is complete and has no trailing content.
    """
    return F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_CHECKSUM_FIELD}":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )


def _unwrap_if_checksum_valid(items: Column, text: Column) -> Column:
    return F.when(
        F.get(items, 1)[_CHECKSUM_FIELD].try_cast("bigint") == F.xxhash64(text),
        F.get(items, 0),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it in each branch using it."""
    return F.transform(F.array(value), func)[0]
