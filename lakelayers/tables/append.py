"""Append-only table with exactly-once writes for streaming batches."""

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.tables.files import Location, SavedState, get_checkpoint_path
from lakelayers.tables.schemas import conform_to_schema, evolve_schema

_BATCH_COLUMN = "raw_batch_number"


class AppendTable:
    """Append-only table with one Parquet directory per batch and support for schema evolution.

    A batch is committed by saving its ID after all its files are written. On retry, an uncommitted
    batch is rewritten and a committed batch is skipped. Only ``thin`` rewrites committed files.
    Otherwise they are read with their original schema and conformed to the current one.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, tags: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path
        self._tags = dict(tags or {})
        self._state = SavedState(spark, f"{path}/_table")

    @property
    def checkpoint(self) -> str:
        """Streaming checkpoint path, stored under the table so both are moved or reset together."""
        return get_checkpoint_path(self.spark, self.path, has_rows=self.exists())

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._state.load().get("last_batch", -1)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.last_batch() >= 0

    def tags(self) -> dict[str, str]:
        """Return the tags stored with the table."""
        return self._state.load().get("tags", {})

    def columns(self) -> StructType:
        """Return the current schema, or an empty schema if no batch has been committed."""
        batch_ranges = self._state.load().get("spans")
        return _schema(batch_ranges[-1]) if batch_ranges else StructType()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the DataFrame as batch ``batch_id``, skipping a replay of the last committed batch."""
        state = self._state.load()
        last_batch_id = state.get("last_batch", -1)
        if batch_id == last_batch_id:
            return
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} holds batch {last_batch_id} and cannot take the earlier batch {batch_id}"
            )
        batch_ranges = state.get("spans", [])
        current_schema = _schema(batch_ranges[-1]) if batch_ranges else StructType()
        schema = evolve_schema(current_schema, self.read, df)
        conform_to_schema(df, schema).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

        # Each range covers consecutive batches that share a schema.
        if (
            batch_ranges
            and schema == current_schema
            and batch_id == last_batch_id + 1
            and "folder" not in batch_ranges[-1]
        ):
            batch_ranges[-1]["last"] = batch_id
        else:
            batch_ranges.append(
                {"first": batch_id, "last": batch_id, "schema": schema.jsonValue()}
            )
        self._state.save(last_batch=batch_id, spans=batch_ranges, tags=self._tags)

    def read(self, after: int = -1) -> DataFrame:
        """Read committed batches with IDs greater than ``after``, without listing other directories."""
        batch_ranges = self._state.load().get("spans")
        if not batch_ranges:
            raise FileNotFoundError(f"nothing has been appended to {self.path}")
        schema = _schema(batch_ranges[-1])
        dfs = []
        for batch_range in batch_ranges:
            if paths := self._folders(batch_range, after):
                dfs.append(
                    conform_to_schema(
                        self.spark.read.schema(_schema(batch_range)).parquet(*paths),
                        schema,
                    )
                )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], schema)
        )

    def thin(self, retention_filter: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the table into its latest batch, keeping only the rows ``retention_filter`` returns.

        Reads use a staged copy while the batch directories are overwritten, so the table stays
        consistent if compaction is interrupted. The streaming checkpoint is not modified.
        """
        last_batch_id = self.last_batch()
        schema = self.columns()
        staging_path = f"{self.path}/thinned-{uuid.uuid4().hex}"
        batch_range = {
            "first": last_batch_id,
            "last": last_batch_id,
            "schema": schema.jsonValue(),
        }
        with Location(self.spark, staging_path).working_folder(keep_on_error=True):
            retention_filter(self.read()).write.parquet(staging_path, mode="append")
            self._state.save(spans=[batch_range | {"folder": staging_path}])
            retained_df = self.read()
            writer = retained_df.withColumn(
                _BATCH_COLUMN, F.lit(last_batch_id)
            ).write.option("partitionOverwriteMode", "static")
            writer.parquet(
                f"{self.path}/batches", mode="overwrite", partitionBy=_BATCH_COLUMN
            )
            # An empty partitioned write creates no batch directory, so make sure one exists.
            retained_df.write.parquet(self._folder(last_batch_id), mode="ignore")
            self._state.save(spans=[batch_range])

    def _folders(self, batch_range: dict, after: int) -> list[str]:
        batch_ids = range(max(batch_range["first"], after + 1), batch_range["last"] + 1)
        return [
            batch_range.get("folder") or self._folder(batch_id)
            for batch_id in batch_ids
        ]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batches/{_BATCH_COLUMN}={batch_id}"


def _schema(batch_range: dict) -> StructType:
    return StructType.fromJson(batch_range["schema"])
