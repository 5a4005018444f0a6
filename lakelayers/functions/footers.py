"""Schema fingerprints computed from the raw footer bytes of Parquet files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Parquet file ends with the footer, a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8
# The footer starts with the schema, followed by the row count and the list of row groups.
_FOOTER_SCHEMA_PATTERN = r"(?s)\A(.*?\x00)\x16[\x80-\xff]*+[\x00-\x7f]\x19"


def schema_fingerprint(content: Column) -> Column:
    """Hash the serialized schema in a Parquet file's footer, or return null if none is found.

    The hash only groups files that can be read together. Schema inference is left to Spark's reader.
    """
    length_bytes = F.concat(
        *(F.substring(content, offset, 1) for offset in (-5, -6, -7, -8))
    )
    footer_length = F.conv(F.hex(length_bytes), 16, 10).try_cast("bigint")
    footer_start = F.length(content) - _TRAILER_BYTES - footer_length + 1
    footer = F.when(
        footer_start > 0,
        F.substring(
            content, footer_start.try_cast("int"), footer_length.try_cast("int")
        ),
    )
    serialized_schema = F.regexp_extract(
        F.decode(footer, "ISO-8859-1"), _FOOTER_SCHEMA_PATTERN, 1
    )
    return F.nullif(
        F.xxhash64(F.coalesce(serialized_schema, F.lit(""))), F.xxhash64(F.lit(""))
    )
