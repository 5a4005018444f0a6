"""Named Parquet tables in one folder: ``NAME.parquet``, either a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from lakelayers.tables.files import Location


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table as a stream that processes each file once."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    # A file stream requires a folder or a glob pattern, so use a glob to match a single file.
    return reader.parquet(
        table_path(folder, f"{{{name}}}") if Location(spark, path).is_file() else path
    )
