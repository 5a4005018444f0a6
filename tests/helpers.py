"""Test helpers for building input data and inspecting results."""

import re
from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakelayers.tables.files import Location


def table(spark, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that the data stays in the JVM."""
    struct_type = StructType.fromDDL(schema)
    data = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(data, struct_type)


def evaluate(spark, expression, texts) -> list:
    """Return the value of ``expression(column)`` for each text."""
    return [
        row[0]
        for row in table(spark, "text string", *zip(texts))
        .select(expression(F.col("text")))
        .collect()
    ]


def to_multiset(rows, *columns) -> Counter:
    """Convert rows, or the given columns of a DataFrame, to a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def land_rows(lake, name: str, schema: str, *rows, folder: str = "") -> None:
    table(lake.spark, schema, *rows).coalesce(1).write.parquet(
        f"{lake.landing_folder(name)}/{folder}", mode="append"
    )


def land_text(lake, name: str, filename: str, *lines: str) -> None:
    Location(lake.spark, f"{lake.landing_folder(name)}/{filename}").write_text(
        "".join(f"{line}\n" for line in lines)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(
        row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def settings(spark, overrides: dict):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class InjectedFailure(RuntimeError):
    """Raised by a test to simulate a failure."""


@contextmanager
def stopping(
    monkeypatch, owner, name: str, *, after: bool, when=lambda *args, **kwargs: True
):
    """Inject a failure just before or after a call to ``owner.name`` and assert that it aborts the block."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure(name)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        try:
            yield
        except InjectedFailure:
            return
    raise AssertionError(f"{name} was never called")
