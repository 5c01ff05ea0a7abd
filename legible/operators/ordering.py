"""Assign global row numbers without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, monotonically_increasing_id

from legible.sources.scratch import checkpoint

# monotonically_increasing_id = partition id * this constant + row offset within the partition.
_IDS_PER_PARTITION = 2**33


def add_row_numbers(frame: DataFrame, *sort_columns: str) -> DataFrame:
    """Add a consecutive, 1-based ``position`` column. ``sort_columns`` must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition sizes
    are collected. The checkpoint pins the partition boundaries, which Spark resamples each time
    the sort runs.
    """
    sorted_df = frame.orderBy(*sort_columns).withColumn(
        "position", monotonically_increasing_id()
    )
    sorted_df = checkpoint(sorted_df)
    partition_id = expr(f"CAST(position DIV {_IDS_PER_PARTITION} AS INT)")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=1
    )
    position = (
        get(lit(list(offsets)), partition_id) + col("position") % _IDS_PER_PARTITION
    )
    return sorted_df.withColumn("position", position.cast("int"))
