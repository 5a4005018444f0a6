"""CSV line parsing and string casts that return null instead of failing on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'

# A plain cast would accept "2024" or "T8" as a timestamp, so the text must also match its type's pattern.
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,9})?"
_PATTERNS_BY_TYPE = {
    DateType(): _DATE_PATTERN + r"\z",
    TimestampNTZType(): _TIMESTAMP_PATTERN + r"\z",
    TimestampType(): _TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:?\d\d)?\z",
}


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if it has an unclosed quote.

    Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
    Text after a closing quote is part of the same field.
    """
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(tokens, _unquote_csv_field)
    )


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it cannot be converted."""
    value = text.try_cast(data_type)
    pattern = _PATTERNS_BY_TYPE.get(data_type)
    return F.when(text.rlike(pattern), value) if pattern else value


def _unquote_csv_field(token: Column) -> Column:
    content, suffix = (
        F.regexp_extract(token, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        token.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(token)
