"""Date-partitioned table that overwrites only the affected partitions."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.functions.names import column, columns
from lakelayers.tables.files import Location, SavedState

_BATCH_COLUMN = "_batch"


class DailyTable:
    """Parquet table partitioned by the date column ``day``.

    Write to a table with either ``replace_days`` or ``add_batch``, not a mix of the two. Both use
    dynamic partition overwrite, so both are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark = spark
        self.path = path
        self.day = day
        self._state = SavedState(spark, f"{path}/_table")

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self._state.load())

    def replace_days(self, df: DataFrame, dates: Collection[dt.date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any that receive no rows."""
        for day in set(dates).difference(self._overwrite(df)):
            if Location(self.spark, self._folder(day)).exists():
                df.drop(self.day).limit(0).write.parquet(
                    self._folder(day), mode="overwrite"
                )
        self._state.save(schema=df.schema.jsonValue())

    def add_batch(self, df: DataFrame, batch_id: int) -> list[dt.date]:
        """Append a batch, overwriting any previous attempt, and return the dates written."""
        dates = self._overwrite(
            df.withColumn(_BATCH_COLUMN, F.lit(batch_id)), _BATCH_COLUMN
        )
        self._state.save(schema=df.schema.jsonValue())
        return dates

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the partitions for ``dates``, which must exist."""
        state = self._state.load()
        if not state:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(state["schema"])
        paths = [self.path] if dates is None else map(self._folder, dates)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*columns(schema.names))

    def _overwrite(self, df: DataFrame, *subpartition_cols: str) -> list[dt.date]:
        """Overwrite the partitions present in ``df`` and return their dates.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        observation = Observation()
        observed_df = df.hint("rebalance", self.day).observe(
            observation, F.collect_set(column(self.day)).alias("days")
        )
        writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=[self.day, *subpartition_cols]
        )
        return observation.get["days"]

    def _folder(self, day: dt.date) -> str:
        return f"{self.path}/{self.day}={day.isoformat()}"
