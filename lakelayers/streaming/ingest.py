"""Raw layer ingestion: append new landing files to a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from lakelayers.functions.keys import content_digest
from lakelayers.functions.names import column, columns
from lakelayers.functions.paths import FILE_NAME
from lakelayers.operators.skew import top_n_per_group
from lakelayers.sources.landing import Source
from lakelayers.streaming.trigger import process_available
from lakelayers.tables.append import AppendTable
from lakelayers.tables.files import bulk_read_conf

CHANGE_DIGEST = "_change_digest"
CHANGE_PERIOD = "_change_period"

# Cap the rows in sparse periods, as a fraction of the batch and in total, so their digests can be broadcast.
_SPARSE_PERIOD_FRACTION = 0.05
_MAX_SPARSE_PERIOD_ROWS = 1_000_000


def ingest(
    source: Source,
    raw_table: AppendTable,
    transform: Callable[[DataFrame], DataFrame],
    report_skipped: Callable[[int], None],
) -> None:
    """Transform the source's new rows, append them to the raw table, and report any skipped lines per batch."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            batch_id != raw_table.last_batch()
            and (decoded_df := source.decode(batch_df)) is not None
        ):
            raw_table.append(transform(decoded_df), batch_id)
            if skipped_count := source.skipped_lines():
                report_skipped(skipped_count)

    if (stream_df := source.stream()) is not None:
        with bulk_read_conf(stream_df.sparkSession):
            process_available(stream_df, raw_table.checkpoint, append_batch)


@dataclass(frozen=True)
class Redeliveries:
    """Deduplicates changes that the source redelivers, with no time limit.

    Each stored change has a digest of its values and a time period derived from its sequence column. A
    duplicate falls in the same period as its original, so only the digests of a batch's dense periods
    are shuffled. Those of its sparse periods are broadcast and matched to stored digests without a shuffle.

    Attributes:
        ignoring: Delivery metadata columns that may differ between duplicates.
        period_days: The length of a period in days. Changing it requires a full refresh.
    """

    ignoring: Sequence[str] = ()
    period_days: int = 14

    def unseen(
        self, df: DataFrame, raw_table: AppendTable, sequence_col: str
    ) -> DataFrame:
        """Deduplicate ``df`` and return the changes that are not already in ``raw_table``."""
        content_schema = df.drop(FILE_NAME, *self.ignoring).schema
        hashed_df = df.withColumns(
            {
                CHANGE_DIGEST: content_digest(content_schema),
                CHANGE_PERIOD: self._period(df, sequence_col),
            }
        )
        deduped_df = top_n_per_group(
            hashed_df, [CHANGE_DIGEST], [F.col(FILE_NAME)], 1, "_copy"
        )
        if raw_table.exists():
            deduped_df = deduped_df.join(
                _get_candidate_digests(hashed_df, raw_table.read()),
                CHANGE_DIGEST,
                "left_anti",
            )
        # In files sorted by period, Parquet's page statistics let later batches skip the other periods.
        return deduped_df.select(*columns(hashed_df.columns)).sortWithinPartitions(
            CHANGE_PERIOD
        )

    def _period(self, df: DataFrame, sequence_col: str) -> Column:
        """Return the period index, independent of the session time zone. Rows without a date or timestamp get 0."""
        match df.select(column(sequence_col)).schema[0].dataType:
            case TimestampType():
                epoch_day = F.unix_seconds(column(sequence_col)) / (24 * 60 * 60)
            case TimestampNTZType() | DateType():
                epoch_day = F.unix_date(column(sequence_col).cast("date"))
            case _:
                epoch_day = F.lit(0)
        return F.zeroifnull(F.floor(epoch_day / self.period_days))


def _get_candidate_digests(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the stored digests the batch could duplicate: all in its dense periods, and matches in its sparse ones."""
    period_counts = sorted(
        batch_df.groupBy(CHANGE_PERIOD).count().select("count", CHANGE_PERIOD).collect()
    )
    row_counts = [count for count, _ in period_counts]
    periods = [period for _, period in period_counts]
    max_sparse_rows = min(
        _MAX_SPARSE_PERIOD_ROWS, _SPARSE_PERIOD_FRACTION * sum(row_counts)
    )
    num_sparse = sum(
        running_total <= max_sparse_rows for running_total in accumulate(row_counts)
    )

    def select_digests(df: DataFrame, target_periods: list[int]) -> DataFrame:
        return df.filter(F.col(CHANGE_PERIOD).isin(target_periods)).select(
            CHANGE_DIGEST
        )

    sparse_df = F.broadcast(select_digests(batch_df, periods[:num_sparse]))
    sparse_matches_df = select_digests(stored_df, periods[:num_sparse]).join(
        sparse_df, CHANGE_DIGEST, "left_semi"
    )
    return select_digests(stored_df, periods[num_sparse:]).union(sparse_matches_df)
