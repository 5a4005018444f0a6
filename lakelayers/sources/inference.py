"""Infer schemas from JSON Lines data and persist a source's fields between runs."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from lakelayers.functions.json_text import json_fields
from lakelayers.tables.keyed import KeyedTable
from lakelayers.tables.scratch import staged

# Objects that exceed these limits on field count or combined length of distinct schemas are assumed to have
# dynamic keys. They are loaded as JSON strings instead of structs with one field per key.
MAX_NESTED_FIELDS = 1000
MAX_SHAPE_CHARS = 250_000

# Maps each data type to the ``schema_of_variant`` type names it can represent.
_OUTER_TYPES = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "struct": ["OBJECT"],
    "array": ["ARRAY"],
}


class FieldCatalog:
    """A table of all top-level fields seen in a JSON source, with no limit on field count.

    Field names are case-sensitive and never dropped. Only each value's top-level type is inspected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["field_name"])

    def extend(self, lines_df: DataFrame, json_col: Column, batch_id: int) -> None:
        """Merge a batch's fields into the catalog, ignoring lines that are not a single complete JSON object."""
        variant_type = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        field_types_df = (
            _values(lines_df, json_col)
            .select(F.col("name").alias("field_name"), variant_type.alias("kind"))
            .distinct()
        )
        updates_df = field_types_df.select(
            "field_name",
            F.array("kind").alias("kinds"),
            F.lit(batch_id).alias("first_delivery"),
        )
        variant_types = F.array_distinct(F.flatten(F.collect_list("kinds"))).alias(
            "kinds"
        )
        first_batch_id = F.min("first_delivery").alias("first_delivery")
        self._table.merge(
            updates_df,
            lambda df: df.groupBy("field_name").agg(variant_types, first_batch_id),
        )

    def read(self) -> DataFrame:
        """Return ``field_name``, ``data_type`` and ``first_delivery``. Mixed-type and all-null fields use ``string``."""
        variant_types = F.array_remove("kinds", "VOID")
        data_type = F.when(F.size(variant_types) == 0, "string")
        for type_name, allowed_types in _OUTER_TYPES.items():
            data_type = data_type.when(
                F.size(F.array_except(variant_types, F.lit(allowed_types))) == 0,
                type_name,
            )
        fields_df = self._table.read().withColumn(
            "data_type", data_type.otherwise("string")
        )
        return fields_df.select("field_name", "data_type", "first_delivery")


def infer_json_fields(lines_df: DataFrame, json_col: Column) -> dict[str, DataType]:
    """Infer each top-level field's data type from all lines that are a single complete JSON object.

    Integers map to ``bigint``, other numbers to ``double`` and mixed types to ``string``. There is no
    sampling, so even a field present on only one line is found. Value schemas are computed in parallel,
    and are merged and collected to the driver only for fields within ``MAX_SHAPE_CHARS``.
    """
    values_df = _values(lines_df, json_col).withColumn(
        "shape", F.schema_of_variant("value")
    )
    with staged(
        values_df.groupBy("name", "shape").agg(F.first("value").alias("example"))
    ) as schemas_df:
        size_check_df = schemas_df.groupBy("name").agg(
            (F.sum(F.length("shape")) <= MAX_SHAPE_CHARS).alias("bounded")
        )
        example_value = F.when(F.col("bounded"), F.col("example")).otherwise(
            F.lit("").cast("variant")
        )
        field_types_df = (
            schemas_df.join(size_check_df, "name")
            .groupBy("name")
            .agg(F.schema_of_variant_agg(example_value))
        )
        return {
            name: _limit_nested_fields(_parse_variant_type(schema))
            for name, schema in sorted(field_types_df.collect())
        }


def extend_schema(
    existing_schema: StructType, incoming_types: Mapping[str, DataType]
) -> StructType:
    """Evolve a text source's schema by widening types as needed and appending new fields. Names are case-sensitive."""
    field_types = {field.name: field.dataType for field in existing_schema}
    for name, data_type in incoming_types.items():
        field_types[name] = _limit_nested_fields(
            _common_type(field_types.get(name, NullType()), data_type)
        )
    return StructType([StructField(*field) for field in field_types.items()])


def to_storable_type(data_type: DataType) -> DataType:
    """Recursively replace types that Parquet cannot store, such as null types and empty structs, with strings."""
    match data_type:
        case NullType():
            return StringType()
        case ArrayType():
            return ArrayType(to_storable_type(data_type.elementType))
        case StructType():
            if (
                not 0
                < len({name.lower() for name in data_type.names})
                == len(data_type)
            ):
                return StringType()
            return StructType(
                [
                    StructField(field.name, to_storable_type(field.dataType))
                    for field in data_type
                ]
            )
    return data_type


def column_names(
    fields: Iterable[str], *, preferred: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map fields to unique column names. Spark is case-insensitive, so ``Id`` after ``id`` becomes ``Id_2``."""
    column_mapping = {name: name for name in preferred}
    used_names = {"", *(name.lower() for name in (*column_mapping, *reserved))}
    for field in fields:
        if field not in column_mapping:
            name, suffix = field, 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{field}_{suffix}"
            column_mapping[field] = name
            used_names.add(name.lower())
    return column_mapping


def _values(lines_df: DataFrame, json_col: Column) -> DataFrame:
    return lines_df.select(
        F.explode(json_fields(json_col, kinds_only=True)).alias("name", "value")
    )


def _limit_nested_fields(data_type: DataType) -> DataType:
    return (
        data_type
        if _count_nested_fields(data_type) <= MAX_NESTED_FIELDS
        else StringType()
    )


def _count_nested_fields(data_type: DataType) -> int:
    match data_type:
        case ArrayType():
            return _count_nested_fields(data_type.elementType)
        case StructType():
            return sum(1 + _count_nested_fields(field.dataType) for field in data_type)
    return 0


def _parse_variant_type(variant_schema: str) -> DataType:
    """Parse ``schema_of_variant`` output into a Spark type. Field names are identified by backticks or a trailing colon."""
    type_mapping = {"OBJECT": "STRUCT", "VARIANT": "STRING", "DECIMAL": "DOUBLE"}
    pattern = r"`(?:[^`]|``)*`|\w+:|(OBJECT|VARIANT|DECIMAL)(?:\(\d+,\d+\))?"
    return DataType.fromDDL(
        re.sub(
            pattern, lambda match: type_mapping.get(match[1], match[0]), variant_schema
        )
    )


def _common_type(existing_type: DataType, incoming_type: DataType) -> DataType:
    """Return the common supertype of two JSON types. Unlike stored column types, conflicts fall back to string."""
    match existing_type, incoming_type:
        case (NullType(), other_type) | (other_type, NullType()):
            return other_type
        case ArrayType(), ArrayType():
            return ArrayType(
                _common_type(existing_type.elementType, incoming_type.elementType)
            )
        case StructType(), StructType():
            return extend_schema(
                existing_type, {field.name: field.dataType for field in incoming_type}
            )
        case (LongType(), DoubleType()) | (DoubleType(), LongType()):
            return DoubleType()
    return existing_type if existing_type == incoming_type else StringType()
