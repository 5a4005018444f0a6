"""File lineage: derive the source file name stored with each row from the landing file's URI."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_NAME = "file_name"

# Stored file names start at this directory, so they stay valid after a move to another storage account.
PATH_ANCHOR = "Data/"


def file_name(uri: Column, anchor: str = PATH_ANCHOR) -> Column:
    """Return the URI starting at the last ``anchor`` (or the full URI if absent), with ``%20`` decoded to a space.

    The anchor is case-sensitive and may match the suffix of a directory name. Other escapes and
    plus signs are preserved because they can be part of the actual file name.
    """
    relative_path = F.concat(F.lit(anchor), F.substring_index(uri, anchor, -1))
    return F.replace(
        F.when(uri.contains(anchor), relative_path).otherwise(uri),
        F.lit("%20"),
        F.lit(" "),
    )


def file_folder(name: Column) -> Column:
    """Return the parent directory, i.e. everything before the last slash."""
    return F.left(name, F.length(name) - F.length(F.substring_index(name, "/", -1)) - 1)


def extract_partition_value(uri: Column, name: str) -> Column:
    """Return the value of the innermost ``name=value`` partition directory in a path, or null if there is none."""
    escaped = F.regexp_extract(uri, f".*/{re.escape(name)}=([^/]*)/", 1)
    # Decode twice: writers escape the value in the directory name, and the URI escapes it again.
    value = _url_decode(_url_decode(escaped))
    return F.when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), value)


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
