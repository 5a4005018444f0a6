"""Line-by-line JSON and CSV decoding, so a malformed line or value does not affect the others.

Both decoders take a DataFrame of lines, with the columns ``LINE`` and ``FILE_URI``, and return the
typed columns, ``MALFORMED`` and ``FILE_URI``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakelayers.functions.json_text import json_fields, cast_json_value
from lakelayers.functions.names import column
from lakelayers.functions.text import csv_fields, try_cast_text
from lakelayers.operators.skew import lookup_join

FILE_URI = "_file_uri"
LINE = "_line"
POSITION = "_position"
MALFORMED = "malformed"
RESCUED_DATA = "_rescued_data"


@dataclass(frozen=True)
class LineColumn:
    """Maps a source field in each line to an output column."""

    field: str
    name: str
    data_type: DataType
    inferred: bool = False


def declared_columns(schema: StructType) -> list[LineColumn]:
    """Map each column in the schema to the source field with exactly the same name."""
    return [LineColumn(field.name, field.name, field.dataType) for field in schema]


def decode_json(
    lines_df: DataFrame, col_specs: Sequence[LineColumn], *, rescue: bool = False
) -> DataFrame:
    """Parse each non-blank JSON line into a row. Missing fields and fields of the wrong type become null.

    With ``rescue``, ``RESCUED_DATA`` holds a JSON object of the top-level values that were not loaded
    into a column because they are undeclared or of the wrong type.
    """
    fields = F.col("_fields")
    typed_df = (
        lines_df.filter(F.col(LINE).rlike(r"(?U)\S"))
        # A generator prevents Spark from inlining the parse expression into every downstream filter.
        .select(
            F.explode(F.array(json_fields(F.col(LINE)))).alias("_fields"), FILE_URI
        ).select(
            *(
                cast_json_value(
                    fields[c.field], c.data_type, any_as_text=c.inferred
                ).alias(c.name)
                for c in col_specs
            ),
            fields.isNull().alias(MALFORMED),
            fields,
            FILE_URI,
        )
    )
    if rescue:
        typed_df = typed_df.withColumn(
            RESCUED_DATA, _rescued_data_expr(fields, col_specs)
        )
    return typed_df.drop("_fields")


def extract_csv_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column names and position of each file's header, which is its line with the lowest ``POSITION``."""
    first_lines_df = lines_df.groupBy(FILE_URI).agg(
        F.min(POSITION).alias("_header_position"), F.min_by(LINE, POSITION).alias(LINE)
    )
    return first_lines_df.select(
        FILE_URI, "_header_position", csv_fields(F.col(LINE)).alias("names")
    )


def decode_csv(
    lines_df: DataFrame, headers_df: DataFrame, col_specs: Sequence[LineColumn]
) -> DataFrame:
    """Parse each non-empty CSV data line into a row, mapping fields by their own file's header.

    A line is malformed if it has an unclosed quote or a different field count than the header. Missing
    columns, empty fields and values that fail to cast become null. Headers are joined to the lines, so
    a large file is still decoded in parallel.
    """
    layouts_df = headers_df.select(
        FILE_URI,
        "_header_position",
        F.array_size("names").alias("_width"),
        F.array(*(F.array_position("names", c.field) for c in col_specs))
        .cast("array<int>")
        .alias("_places"),
    )
    parsed_df = (
        lookup_join(lines_df, layouts_df, [FILE_URI])
        .filter((F.col(POSITION) != F.col("_header_position")) & (F.col(LINE) != ""))
        .withColumn("_fields", csv_fields(F.col(LINE)))
    )
    is_well_formed = F.coalesce(
        F.array_size("_fields") == F.col("_width"), F.lit(False)
    )

    def cast_field(index: int, data_type: DataType) -> Column:
        text = F.nullif(F.get("_fields", F.col("_places")[index] - 1), F.lit(""))
        return F.when(is_well_formed, try_cast_text(text, data_type))

    typed_cols = (
        cast_field(index, c.data_type).alias(c.name)
        for index, c in enumerate(col_specs)
    )
    return parsed_df.select(*typed_cols, (~is_well_formed).alias(MALFORMED), FILE_URI)


def _rescued_data_expr(fields: Column, col_specs: Sequence[LineColumn]) -> Column:
    loaded = F.array_compact(
        F.array(
            *(F.when(column(c.name).isNotNull(), F.lit(c.field)) for c in col_specs)
        )
    )
    rescued = F.map_filter(
        fields,
        lambda name, value: ~F.is_variant_null(value) & ~F.array_contains(loaded, name),
    )
    return F.nullif(F.to_json(rescued), F.lit("{}"))
