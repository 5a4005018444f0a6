"""Landing zone audits: rescued fields, file reconciliation, duplicate files and arrival gaps."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.functions.json_text import to_lossless_json, json_fields
from lakelayers.functions.names import columns
from lakelayers.functions.times import (
    interval_to_seconds,
    seconds_between,
    whole_seconds_between,
)
from lakelayers.operators.skew import lookup_join
from lakelayers.operators.unions import union_all
from lakelayers.tables.scratch import materialize


def count_rescued_fields(df: DataFrame) -> DataFrame:
    """Return the row count, file count and first arrival per ``table_name`` and ``_rescued_data`` field.

    Values that are not a single valid JSON object are counted under a null field name.
    """
    field_names = F.coalesce(
        F.map_keys(json_fields(F.col("_rescued_data"))),
        F.array(F.lit(None).cast("string")),
    )
    return (
        df.filter(F.col("_rescued_data").isNotNull())
        .withColumn("field_name", F.explode(F.array_distinct(field_names)))
        .groupBy("table_name", "field_name")
        .agg(
            F.count("*").alias("row_total"),
            F.count_distinct("source_uri").alias("file_total"),
            F.min("arrival").alias("first_arrival"),
        )
    )


def extract_rescued_values(
    raw_df: DataFrame, declared_fields: Iterable[str]
) -> DataFrame:
    """Explode ``_rescued_data`` into one row per value, with ``field_name``, ``reason`` and ``value_json``."""
    rescued = raw_df.filter(F.col("_rescued_data").isNotNull())
    exploded = rescued.select(
        "*",
        F.explode(json_fields(F.col("_rescued_data"))).alias("field_name", "_value"),
    )
    reason = F.when(F.col("field_name").isin(*declared_fields), "wrong_type").otherwise(
        "undeclared"
    )
    return exploded.withColumns(
        {"reason": reason, "value_json": F.to_json("_value")}
    ).drop("_value", "_rescued_data")


def reconcile_files(listing: DataFrame, feeds: Iterable[DataFrame]) -> DataFrame:
    """Reconcile the file listing with the feeds, returning ``row_total`` and ``file_state`` for each file.

    The state is ``loaded``, ``no_rows``, or ``unlisted`` if the file has rows but is missing from the listing.
    """
    uris = union_all(feed.select("source_uri") for feed in feeds)
    row_counts = uris.groupBy("source_uri").agg(F.count("*").alias("row_total"))
    state = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("row_total") == 0, "no_rows")
        .otherwise("loaded")
    )
    return (
        listing.withColumn("_listed", F.lit(True))
        .join(row_counts, "source_uri", "full")
        .fillna({"row_total": 0})
        .withColumn("file_state", state)
        .drop("_listed")
    )


def find_duplicate_files(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Find files that duplicate an earlier file on ``content_columns``, ignoring row order.

    Returns each duplicate's ``source_uri``, ``arrival`` and ``row_total``, plus ``original_uri``, the
    first matching file by arrival and then by name. Each file is reduced to two sums of 64-bit row
    hashes before the shuffle, and is compared only with the original, never with other duplicates.
    """
    row_json = to_lossless_json(F.struct(*columns(content_columns)))
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), "_text").cast("decimal(28,0)")).alias(
            f"_sum_{seed}"
        )
        for seed in (0, 1)
    )
    files = materialize(
        df.select("source_uri", "arrival", row_json.alias("_text"))
        .groupBy("source_uri")
        .agg(
            F.min("arrival").alias("arrival"),
            F.count("*").alias("row_total"),
            *checksums,
        )
    )
    fingerprint = ("row_total", "_sum_0", "_sum_1")
    earliest_uri = F.min_by("source_uri", F.struct("arrival", "source_uri"))
    originals = (
        files.groupBy(*fingerprint)
        .agg(F.when(F.count("*") > 1, earliest_uri).alias("original_uri"))
        .dropna()
    )
    return (
        lookup_join(files, originals, fingerprint)
        .filter(F.col("source_uri") != F.col("original_uri"))
        .select("source_uri", "arrival", "row_total", "original_uri")
    )


def landing_gaps(listing: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive ``landed_at`` times for each ``table_name``.

    Timestamps are grouped into buckets of width ``threshold``. No such gap fits inside one bucket, so
    only each bucket's first and last timestamps are sorted, regardless of how many files a table has.
    """
    landed_at = F.col("landed_at")
    epoch = F.lit("1970-01-01 00:00:00").cast(listing.schema["landed_at"].dataType)
    bucket = F.floor(
        seconds_between(epoch, landed_at) / interval_to_seconds(F.lit(threshold))
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        listing.groupBy("table_name", bucket.alias("_span"))
        .agg(F.min(landed_at).alias("gap_end"), F.max(landed_at).alias("_last"))
        .withColumn(
            "gap_start",
            F.lag("_last").over(Window.partitionBy("table_name").orderBy("_span")),
        )
        .filter(end - start > F.lit(threshold))
        .select(
            "table_name",
            start,
            end,
            whole_seconds_between(start, end).alias("gap_seconds"),
        )
    )
