"""Table with one row per key that uses bucketing to avoid shuffling existing data on upsert."""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakelayers.functions.keys import validate_key_columns
from lakelayers.functions.names import columns
from lakelayers.tables.catalog import read_bucketed, write_bucketed
from lakelayers.tables.files import Location, SavedState
from lakelayers.tables.schemas import conform_to_schema, evolve_schema

Reducer = Callable[[DataFrame], DataFrame]

# On-disk size above which a table is bucketed, and the target size range for each bucket.
BUCKETED_FROM_BYTES = 64 * 1024**2
MIN_BUCKET_BYTES = 8 * 1024**2
BUCKET_BYTES = 256 * 1024**2

# The largest power of two below Spark's default limit on the number of buckets.
MAX_BUCKETS = 2**16


class KeyedTable:
    """Parquet table that writes a new snapshot on each merge.

    Parquet has no ``MERGE``, and Spark cannot overwrite a directory while reading it. Snapshots
    therefore alternate between two directories and are committed only once fully written, so a
    failed merge leaves the table unchanged.

    If the table is small, or smaller than the incoming changes, both are shuffled together.
    Otherwise it is bucketed by key: only the changes are shuffled, and each task merges one bucket
    with its changes. The bucket count doubles as the table grows, at the cost of one full shuffle.
    Pass ``buckets`` to fix the count from the first merge. Spark supports bucketing only through
    its catalog, so each bucketed read or write registers a temporary table in ``database``.
    """

    partition_by: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = validate_key_columns(keys)
        self._fixed_buckets = buckets
        self._database = database
        self._state = SavedState(spark, f"{path}/_table")

    @property
    def checkpoint(self) -> str:
        """Streaming checkpoint path, stored under the table so both are moved or reset together."""
        return f"{self.path}/_checkpoint"

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._state.load())

    def version(self) -> int:
        """Return the table version, which is the number of committed merges."""
        return self._state.load().get("version", 0)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._state.load().get("last_batch", -1)

    def columns(self) -> StructType:
        """Return the current schema."""
        return StructType.fromJson(self._state.load()["schema"])

    def snapshot_path(self) -> str:
        """Return the path of the current snapshot."""
        return self._folder(self.version())

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid during the next merge, but not beyond it."""
        state = self._state.load()
        if not state:
            raise FileNotFoundError(f"nothing has been merged into {self.path}")
        return self._rows(state)

    def placed(self, changes_df: DataFrame) -> DataFrame:
        """Add partition columns to the changes. This is a no-op for an unpartitioned table."""
        return changes_df

    def skip(self, batch_id: int | None) -> None:
        """Mark a no-op batch as processed without changing the table version or data files."""
        if batch_id is not None:
            self._state.save(last_batch=batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        deduplicate: Reducer,
        *,
        batch_id: int | None = None,
    ) -> None:
        """Upsert the changes by applying ``deduplicate`` to their union with the existing rows.

        ``deduplicate`` must return one row per key and preserve its input columns. It may run on the
        changes alone first, so its result must not depend on how rows are batched or how often they repeat.
        """
        state = self._state.load()
        output_path = self._folder(state.get("version", 0) + 1)
        buckets = self._fixed_buckets or self._next_buckets(state, changes_df)
        merged_df = self.merged(changes_df, deduplicate, buckets)
        if buckets:
            write_bucketed(merged_df, output_path, self.keys, buckets, self._database)
        else:
            merged_df.write.parquet(output_path, mode="overwrite")
        self._save_merge(state, merged_df.schema, batch_id, buckets=buckets)

    def finish_merge(self) -> None:
        """Complete an interrupted merge. This is a no-op here because the snapshot switch is atomic."""

    def merged(
        self, changes_df: DataFrame, deduplicate: Reducer, buckets: int | None = None
    ) -> DataFrame:
        """Return the merge result without writing it, with one partition per bucket if ``buckets`` is set."""
        key_cols = columns(self.keys)
        state = self._state.load()
        if not state:
            return (
                deduplicate(changes_df).repartition(buckets, *key_cols)
                if buckets
                else deduplicate(changes_df)
            )
        existing_df = self._rows(state)
        schema = evolve_schema(existing_df.schema, self.read, changes_df)
        target_df = conform_to_schema(existing_df, schema)
        changes_df = conform_to_schema(changes_df, schema)
        if not buckets:
            return deduplicate(target_df.union(changes_df))
        # A widened key type hashes differently, which invalidates the existing bucket assignments.
        key_types_changed = (
            target_df.select(*key_cols).dtypes != existing_df.select(*key_cols).dtypes
        )
        if key_types_changed or buckets != state["buckets"]:
            target_df = target_df.repartition(buckets, *key_cols)
        return deduplicate(
            target_df.union(deduplicate(changes_df).repartition(buckets, *key_cols))
        )

    def _save_merge(
        self,
        state: dict[str, Any],
        schema: StructType,
        batch_id: int | None,
        **layout: Any,
    ) -> None:
        self._state.save(
            version=state.get("version", 0) + 1,
            last_batch=state.get("last_batch", -1) if batch_id is None else batch_id,
            keys=self.keys,
            partition_by=self.partition_by,
            schema=schema.jsonValue(),
            **layout,
        )

    def _rows(self, state: dict[str, Any]) -> DataFrame:
        for setting, expected in (
            ("keys", list(self.keys)),
            ("partition_by", self.partition_by),
        ):
            if state[setting] != expected:
                raise ValueError(
                    f"{self.path} has {setting}={state[setting]!r}; it must be rebuilt to get {expected!r}"
                )
        path = self._folder(state["version"])
        schema = StructType.fromJson(state["schema"])
        if state.get("buckets"):
            return read_bucketed(
                self.spark, path, schema, self.keys, state["buckets"], self._database
            )
        return self.spark.read.schema(schema).parquet(path)

    def _next_buckets(self, state: dict[str, Any], changes_df: DataFrame) -> int | None:
        """Return the bucket count for the next snapshot, or None if it should not be bucketed.

        Targets one bucket per core within the bucket size limits, and never fewer than the current count.
        """
        table_bytes = (
            Location(self.spark, self._folder(state["version"])).size() if state else 0
        )
        if table_bytes <= BUCKETED_FROM_BYTES or table_bytes < _planned_bytes(
            changes_df
        ):
            return None
        cores = self.spark.sparkContext.defaultParallelism
        min_buckets = max(
            min(cores, table_bytes / MIN_BUCKET_BYTES),
            table_bytes / BUCKET_BYTES,
            state["buckets"] or 1,
        )
        return min(2 ** math.ceil(math.log2(min_buckets)), MAX_BUCKETS)

    def _folder(self, version: int) -> str:
        return f"{self.path}/snapshot-{version % 2}"


def _planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``.

    The estimate is based on input file sizes, and is very large if the size is unknown.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
