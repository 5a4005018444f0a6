"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakelayers.tables.files import Location


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until Spark exits."""
    path = _new_scratch_path(spark)
    Location(spark, path).make_temporary_folder()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, for reuse or to truncate its lineage."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame and delete its files when the context exits."""
    path = _new_scratch_path(rows.sparkSession)
    with Location(rows.sparkSession, path).working_folder():
        yield _write_and_read_back(rows, path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/lakelayers-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
