"""Quoting helpers for column and table names that may contain special characters."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so dots are not treated as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with the given name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with the given names."""
    return [column(name) for name in names]
