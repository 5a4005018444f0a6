"""Run a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lakelayers.tables.files import bulk_listing_conf


def process_available(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each new micro-batch since the checkpoint and its batch ID, then stop.

    After a failure, the last batch is replayed with the same ID and rows, so ``handler`` must be
    idempotent. Any exception it raises propagates to the caller unwrapped.
    """
    errors = []

    def run_handler(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    # A streaming query retains the session configuration that it starts with.
    with bulk_listing_conf(stream_df.sparkSession):
        query = (
            stream_df.writeStream.foreachBatch(run_handler)
            .trigger(availableNow=True)
            .start(checkpointLocation=checkpoint)
        )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
