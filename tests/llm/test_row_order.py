import pytest
from pyspark.sql import functions as F

from lakelayers.llm.row_order import with_position
from tests.helpers import to_multiset, settings, table


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_positions_follow_write_order_when_large_files_are_read_first(
    spark, tmp_path, broadcast_limit
):
    df = spark.range(0, 600, numPartitions=6).withColumn(
        "text", F.expr("array_join(sequence(0, id), ' ')")
    )
    df.write.option("maxRecordsPerFile", 70).parquet(f"{tmp_path}/rows")
    parquet_df = spark.read.parquet(f"{tmp_path}/rows")
    assert [row.id for row in parquet_df.select("id").collect()] != list(range(600))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert to_multiset(with_position(parquet_df), "id", "position") == to_multiset(
            (i, i) for i in range(600)
        )


def test_handles_in_memory_rows_duplicates_column_collisions_and_empty_input(spark):
    df = table(
        spark,
        "_metadata string, position string",
        ("b", "old"),
        ("b", "old"),
        (None, None),
    )
    assert to_multiset(with_position(df)) == to_multiset(
        [("b", 0), ("b", 1), (None, 2)]
    )
    assert with_position(df.limit(0)).count() == 0
