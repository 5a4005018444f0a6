"""Catalog tables over Parquet directories. All are external, so dropping one deletes no data."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.functions.names import quoted, sql_text
from lakelayers.sources.literals import no_rows
from lakelayers.tables.files import Location


def validate_name(name: str, kind: str) -> None:
    """Reject an invalid table or schema name early; Spark would only reject it after the data is written."""
    if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
        raise ValueError(
            f"{kind} name {name!r} must start with a letter or digit "
            "and hold only ASCII letters, digits and underscores"
        )


def create_schema(spark: SparkSession, name: str, path: str) -> None:
    """Create the schema if it does not exist."""
    if not spark.catalog.databaseExists(quoted(name)):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {sql_text(path)}"
        )


def publish(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    tags: Mapping[str, str],
) -> None:
    """Register ``path`` as an external table. An existing table is recreated only if its schema changed."""
    properties = ", ".join(
        f"{sql_text(tag)} = {sql_text(value)}" for tag, value in tags.items()
    )
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and is not an external table; it will not be replaced"
            )
        if spark.table(table_name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {sql_text(path)}")
            spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ({properties})")
            return
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({_schema_to_ddl(schema)}) USING parquet "
        f"LOCATION {sql_text(path)} TBLPROPERTIES ({properties})"
    )


def get_table_tag(spark: SparkSession, table_name: str, tag: str) -> str | None:
    """Return a property of a published table, or None if it is not set."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(tag)


def replace_folder(df: DataFrame, path: str, database: str) -> None:
    """Overwrite ``path``, keeping the existing data until the new data is fully written.

    A plain overwrite clears the directory first, whereas a dynamic partition overwrite stages the data
    and swaps it in at the end. The directory is therefore registered as a temporary table's only partition.
    """
    spark = df.sparkSession
    observation = Observation()
    partition_col = f"staging_{uuid.uuid4().hex}"
    if not Location(spark, path).exists():
        df.write.parquet(path)
        return
    staging_path = f"{path.rpartition('/')[0]}/_{partition_col}"
    with Location(spark, staging_path).working_folder(), _temp_catalog_table(
        spark, database
    ) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({_schema_to_ddl(df.schema)}) USING parquet PARTITIONED BY ({partition_col} int) "
            f"OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {sql_text(staging_path)}"
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD PARTITION ({partition_col} = 0) LOCATION {sql_text(path)}"
        )
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.withColumn(partition_col, F.lit(0)).write.insertInto(
            table_name, overwrite=True
        )
    if not observation.get["rows"]:
        no_rows(spark, df.schema).write.parquet(path, mode="overwrite")


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    database: str | None,
) -> None:
    """Overwrite ``path`` with the DataFrame, bucketed and sorted by ``keys``."""
    with _temp_catalog_table(df.sparkSession, database) as table_name:
        writer = df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
    database: str | None,
) -> DataFrame:
    """Read the output of ``write_bucketed`` as a bucketed table, so grouping by ``keys`` avoids a shuffle."""
    with _temp_catalog_table(spark, database) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({_schema_to_ddl(schema)}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, keys))}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_text(path)}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession, database: str | None) -> Iterator[str]:
    """Yield a unique table name in ``database`` (or the current database) and drop the table on exit.

    Used for operations that Spark supports only through its catalog.
    """
    table_name = f"{quoted(database or spark.catalog.currentDatabase())}.lakelayers_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _schema_to_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
