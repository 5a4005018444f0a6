"""Partition utilities and a keyed table whose merges rewrite only the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.names import column, columns
from lakelayers.sources.literals import no_rows
from lakelayers.tables.files import Location
from lakelayers.tables.keyed import KeyedTable, Reducer
from lakelayers.tables.schemas import conform_to_schema, evolve_schema

KEY_PARTITION = "key_partition"

_PARTITION_LABEL = "_partition"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitions:
    """Operations on a table partitioned by the column ``name``.

    A set of partitions is represented as a DataFrame of partition values cast to strings.
    """

    name: str

    @classmethod
    def of(cls, partition_by: str) -> "Partitions":
        """Partition by the named column, or by ``key_partition`` if given any other SQL expression."""
        return cls(partition_by if partition_by.isidentifier() else KEY_PARTITION)

    def holding(self, rows: DataFrame) -> DataFrame:
        """Return the distinct partition values in ``rows``."""
        return rows.select(self._label().alias(_PARTITION_LABEL)).distinct()

    def only(self, rows: DataFrame, chosen: DataFrame) -> DataFrame:
        """Filter ``rows`` to the partitions in ``chosen``, which is safe to broadcast at one row per partition."""
        # Dynamic partition pruning requires a filter on the broadcast side, so add one that is always true.
        chosen = F.broadcast(chosen.filter(F.col(_PARTITION_LABEL) >= ""))
        return rows.join(chosen, self._label() == F.col(_PARTITION_LABEL), "left_semi")

    def last(self, rows: DataFrame) -> DataFrame:
        """Move the partition column to the end, matching the column order of a partitioned read."""
        return rows.select(*columns(rows.drop(self.name).columns), column(self.name))

    def replace(
        self, rows: DataFrame, path: str, chosen: DataFrame | None = None
    ) -> None:
        """Overwrite the ``chosen`` partitions (all by default), truncating any that receive no rows.

        Spark writes to a staging directory first, so a failure while computing ``rows`` changes nothing.
        """
        spark = rows.sparkSession
        observation = Observation()
        dir_names = [
            name
            for name in Location(spark, path).names()
            if "=" in name or not name.startswith(("_", "."))
        ]
        same_layout = all(
            dir_name.startswith(f"{self.name}=") for dir_name in dir_names
        )
        observed_df = rows.observe(
            observation, F.collect_set(self._label()).alias("labels")
        )
        writer = observed_df.write.option(
            "partitionOverwriteMode", "dynamic" if same_layout else "static"
        )
        writer.parquet(path, mode="overwrite", partitionBy=self.name)
        if not (same_layout and dir_names):
            return
        dirs_by_value = {
            unquote(dir_name.partition("=")[2].replace(_NULL_FOLDER, "")): dir_name
            for dir_name in dir_names
        }
        target_values = (
            dirs_by_value.keys()
            if chosen is None
            else dirs_by_value.keys()
            & {row[_PARTITION_LABEL] for row in chosen.collect()}
        )
        for value in target_values - set(observation.get["labels"]):
            no_rows(spark, rows.drop(self.name).schema).write.parquet(
                f"{path}/{dirs_by_value[value]}", mode="overwrite"
            )

    def _label(self) -> Column:
        return F.coalesce(column(self.name).cast("string"), F.lit(""))


class PartitionedKeyedTable(KeyedTable):
    """Keyed table partitioned by ``partition_by``: a column, or an integer SQL expression over the key.

    Changes usually affect recent records or a few sites, so a merge reads and writes only a few
    partitions regardless of table size. A row moves to another partition when its partition value
    changes. Empty partition values are stored as null, since directory names cannot distinguish the two.

    Partition overwrites are not atomic, so the merged rows are written to a staging directory
    first. If the overwrite fails, ``finish_merge`` retries it from the staged data.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], partition_by: str
    ):
        super().__init__(spark, path, keys)
        self.partition_by = partition_by
        self.partitions = Partitions.of(partition_by)
        self._pending_path = f"{path}/pending"

    def read(self) -> DataFrame:
        """Read the current rows, with the partition column last."""
        if self._state.load().get("pending"):
            raise RuntimeError(f"a merge into {self.path} is under way or was cut off")
        return super().read()

    def placed(self, changes_df: DataFrame) -> DataFrame:
        """Derive or normalize the partition column of the changes."""
        if self.partitions.name != KEY_PARTITION:
            value = column(self.partition_by)
            return changes_df.withColumn(
                self.partition_by, F.when(value.cast("string") != "", value)
            )
        partition_expr = F.coalesce(F.expr(self.partition_by).cast("bigint"), F.lit(-1))
        # Fail during analysis if the expression references a non-key column.
        changes_df.select(*columns(self.keys)).select(partition_expr)
        return changes_df.withColumn(KEY_PARTITION, partition_expr)

    def around(self, changes_df: DataFrame) -> DataFrame:
        """Read all partitions that could contain the changed keys. Expects the output of ``placed``."""
        if self.partitions.name in (KEY_PARTITION, *self.keys):
            return self.partitions.only(
                self.read(), self.partitions.holding(changes_df)
            )
        return self.read()

    def changed_since(self, version: int) -> DataFrame:
        """Return the partitions rewritten since ``version``, which must precede the current version."""
        return self._touched(*range(version + 1, self.version() + 1)).distinct()

    def merge(
        self,
        changes_df: DataFrame,
        deduplicate: Reducer,
        *,
        batch_id: int | None = None,
        touched: DataFrame | None = None,
    ) -> None:
        """Upsert the output of ``placed`` into the ``touched`` partitions (all by default).

        ``touched`` must cover both the changes and any existing rows with the same keys.
        """
        self.finish_merge()
        state = self._state.load()
        combined_df = changes_df
        if state:
            existing_df = (
                self.read()
                if touched is None
                else self.partitions.only(self.read(), touched)
            )
            schema = evolve_schema(existing_df.schema, self.read, changes_df)
            combined_df = conform_to_schema(existing_df, schema).union(
                conform_to_schema(changes_df, schema)
            )
        touched = self.partitions.holding(combined_df) if touched is None else touched
        touched.write.parquet(
            self._touched_folder(self.version() + 1), mode="overwrite"
        )
        merged_df = self.partitions.last(deduplicate(combined_df))
        merged_df.write.parquet(self._pending_path, mode="overwrite")
        self._save_merge(state, merged_df.schema, batch_id, pending=True)
        self.finish_merge()

    def finish_merge(self) -> None:
        """Write the staged rows to their partitions if a merge is pending."""
        if self._state.load().get("pending"):
            pending_df = self.spark.read.schema(self.columns()).parquet(
                self._pending_path
            )
            rebalanced_df = pending_df.hint("rebalance", self.partitions.name)
            self.partitions.replace(
                rebalanced_df, self.snapshot_path(), self._touched(self.version())
            )
            self._state.save(pending=False)

    def _folder(self, version: int) -> str:
        return f"{self.path}/partitions"

    def _touched(self, *versions: int) -> DataFrame:
        return self.spark.read.schema(f"{_PARTITION_LABEL} string").parquet(
            *map(self._touched_folder, versions)
        )

    def _touched_folder(self, version: int) -> str:
        return f"{self.path}/touched/{version}"
