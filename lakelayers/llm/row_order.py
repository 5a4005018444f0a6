"""Recover the order in which a table's rows were written.

Spark packs files into partitions by size, so a sorted table is read back in a different order. The original
order can be reconstructed from the file names and the row index within each file.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.tasks import temp_column_name
from lakelayers.operators.skew import lookup_join
from lakelayers.tables.scratch import materialize


def with_position(df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in its source Parquet table.

    Input without file metadata is materialized first. Only per-file counts are shuffled, and counting reads no
    data columns. Duplicate rows get distinct positions, and empty input gives empty output. An existing
    ``position`` column is replaced, and all other columns are preserved.
    """
    path_col, file_hash_col, row_index_col, offset_col = (
        temp_column_name() for _ in range(4)
    )

    def with_file_metadata(source_df: DataFrame) -> DataFrame:
        metadata = source_df.metadataColumn("_metadata")
        return source_df.withColumns(
            {
                path_col: metadata.file_path,
                file_hash_col: F.xxhash64(metadata.file_path),
                row_index_col: metadata.row_index,
            }
        )

    try:
        df = with_file_metadata(df)
    except AnalysisException:
        df = with_file_metadata(materialize(df))
    file_row_counts = df.groupBy(path_col, file_hash_col).agg(
        (F.max(row_index_col) + 1).alias("size")
    )
    # This unpartitioned window processes only one row per file. Sort by path length first, because task
    # numbers with more than five digits produce longer file names.
    write_order = Window.orderBy(F.length(path_col), path_col)
    file_offsets = file_row_counts.select(
        file_hash_col,
        (F.sum("size").over(write_order) - F.col("size")).alias(offset_col),
    )
    joined_df = lookup_join(df.drop(path_col), file_offsets, [file_hash_col])
    return joined_df.withColumn(
        "position", F.col(offset_col) + F.col(row_index_col)
    ).drop(file_hash_col, row_index_col, offset_col)
