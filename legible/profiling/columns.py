"""Column-level profiling, for example to inspect the effect of a schema change."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from legible.frames import column_kinds, create_literal_df
from legible.operators.cells import aggregate_fields


def profile_columns(df: DataFrame, earlier_columns: Collection[str] = ()) -> DataFrame:
    """Return ``column_name, position, kind, is_new, non_null_count`` for each top-level column."""
    spark = df.sparkSession
    column_rows = [
        (name, position, kind, name not in earlier_columns)
        for position, (name, kind) in enumerate(column_kinds(df).items(), start=1)
    ]
    schema = "column_name string, position int, kind string, is_new boolean"
    counts_df = aggregate_fields(
        spark,
        {"profiled": df},
        {"profiled": df.columns},
        non_null_count="count({field})",
    ).selectExpr("field AS column_name", "non_null_count")
    return create_literal_df(spark, column_rows, schema).join(counts_df, "column_name")
