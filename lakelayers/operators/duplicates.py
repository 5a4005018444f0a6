"""Find and flag duplicate, null and inconsistently formatted keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.keys import (
    validate_key_columns,
    key_not_null,
    normalized_code,
    null_key_columns,
)
from lakelayers.functions.names import column, columns
from lakelayers.operators.skew import lookup_join

ROW_COUNT = "row_count"


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``. Nulls are grouped together."""
    return df.groupBy(*columns(validate_key_columns(keys))).agg(
        F.count("*").alias(ROW_COUNT)
    )


def with_row_count(
    df: DataFrame, keys: Sequence[str], *, expect_unique: bool = False
) -> DataFrame:
    """Add ``row_count``, the number of rows with the same key, to every row.

    A key containing a null matches no other key, so its count is 1 and it fails only the not-null rule.
    Keys are counted with an aggregation and only duplicates are joined back, because a window
    would put all rows of a hot key into one task. With ``expect_unique``, the keys are checked
    eagerly and the join is skipped if there are no duplicates.
    """
    df = df.drop(ROW_COUNT)
    duplicate_keys = count_rows_per_key(df.filter(key_not_null(keys)), keys).filter(
        F.col(ROW_COUNT) > 1
    )
    if expect_unique and duplicate_keys.count() == 0:
        return df.withColumn(ROW_COUNT, F.lit(1).cast("bigint"))
    joined = lookup_join(df, duplicate_keys, keys, frequency=ROW_COUNT)
    return joined.withColumn(ROW_COUNT, F.coalesce(ROW_COUNT, F.lit(1)))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one complete row per key, with the key's original ``row_count``. Nulls are grouped together.

    Keeps the first row by ``order_by``, or an arbitrary row if no ordering is given.
    """
    value_cols = [
        name
        for name in df.drop(*validate_key_columns(keys)).columns
        if name != ROW_COUNT
    ]
    if not value_cols:
        return count_rows_per_key(df, keys)
    payload = F.struct(*columns(value_cols))
    first_row = (
        F.min_by(payload, F.struct(*columns(order_by)))
        if order_by
        else F.first(payload)
    )
    deduplicated = df.groupBy(*columns(keys)).agg(
        first_row.alias("_row"), F.count("*").alias(ROW_COUNT)
    )
    return deduplicated.select(*columns(keys), "_row.*", ROW_COUNT)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one representative row and the ``row_count`` for each duplicate key."""
    return deduplicate_by_key(df, keys, order_by).filter(F.col(ROW_COUNT) > 1)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column, listing those columns in ``null_parts``."""
    return df.filter(~key_not_null(keys)).withColumn(
        "null_parts", null_key_columns(keys)
    )


def find_normalized_key_collisions(
    df: DataFrame, keys: Sequence[str], code: str
) -> DataFrame:
    """Find keys that collide when the key column ``code`` is trimmed and uppercased.

    Returns one row per colliding normalized key, with the number of ``spellings``, the ``row_total``
    and the ``usual_spelling``: the most frequent variant, with ties broken by the smallest value.
    """
    raw_code = column(code)
    other_keys = columns(key for key in keys if key != code)
    return (
        count_rows_per_key(df.filter(key_not_null(keys)), keys)
        .groupBy(*other_keys, normalized_code(raw_code).alias(f"clean_{code}"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum(ROW_COUNT).alias("row_total"),
            F.min_by(raw_code, F.struct(-F.col(ROW_COUNT), raw_code)).alias(
                "usual_spelling"
            ),
        )
        .filter(F.col("spellings") > 1)
    )
