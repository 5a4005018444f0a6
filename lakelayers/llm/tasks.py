"""Helpers for running NumPy and Arrow code inside Spark tasks, on batch slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakelayers.functions.names import column
from lakelayers.llm.arrays import lengths_to_offsets, run_offsets
from lakelayers.tables.files import Location
from lakelayers.tables.scratch import create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so limit how much text a task processes at a time.
SLICE_BYTES = 1024**2

_LIBRARY_ARCHIVE = "lakelayers.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Columns = Mapping[str, Any]


def valid_utf8_column(name: str) -> Column:
    """Return the column as a string, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job, for steps that materialize their results.

    Otherwise shuffle files from all steps accumulate until the application's next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def split_batch(
    batch: pa.RecordBatch, piece_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``piece_bytes`` text bytes or list items. Oversized rows are never split."""
    row_sizes = np.zeros(len(batch), np.int64)
    for values in batch.columns:
        if values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
        elif pa.types.is_list(values.type):
            row_sizes += values.value_lengths().fill_null(0).to_numpy()
    slice_offsets = run_offsets(lengths_to_offsets(row_sizes)[:-1] // piece_bytes)
    for start, end in zip(slice_offsets, slice_offsets[1:]):
        yield batch.slice(start, end - start)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from a mapping of names to lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_batch_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    piece_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice, producing any number of rows with the given schema."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_to_slices(
            lambda batch: to_record_batch(func(batch), output_schema),
            batches,
            piece_bytes,
        )

    return df.mapInArrow(process_batches, schema)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    piece_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from Arrow arrays of the inputs, with one value per row.

    Only the ``inputs`` columns are sent from the JVM to Python. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        results = _apply_to_slices(
            lambda batch: to_record_batch(func(*batch.columns), output_schema),
            record_batches,
            piece_bytes,
        )
        return map(pa.RecordBatch.to_struct_array, results)

    input_struct = F.struct(
        *(input_col.alias(f"_{index}") for index, input_col in enumerate(inputs))
    )
    # Mark the UDF nondeterministic, or Catalyst would inline it into each filter on its result and evaluate it twice.
    udf_result = F.arrow_udf(process_batches, schema).asNondeterministic()(input_struct)
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, udf_result)
        .withColumns({field: F.col(temp_col)[field] for field in output_schema.names})
        .drop(temp_col)
    )


def _apply_to_slices(
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
    piece_bytes: int,
) -> Iterator[pa.RecordBatch]:
    yield from map(
        func, chain.from_iterable(split_batch(batch, piece_bytes) for batch in batches)
    )
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain freed pages while they are idle.
    pa.default_memory_pool().release_unused()


def write_shared_file(spark: SparkSession, file_name: str, content: bytes) -> str:
    """Write a file to a new scratch directory accessible to all executors, and return its URI."""
    location = Location(spark, f"{create_scratch_folder(spark)}/{file_name}")
    location.write_bytes(content)
    return location.qualified()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the session's Python workers so they can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        uri.endswith(f"/{_LIBRARY_ARCHIVE}") for uri in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, _LIBRARY_ARCHIVE, buffer.getvalue())
    )
