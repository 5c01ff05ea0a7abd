"""Train/test splitting and holdout evaluation of suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, try_divide

WEIGHT_SCALE = 1_000_000_000
"""Weights are fixed-point multiples of 1 / WEIGHT_SCALE, so sums don't depend on row order."""


def is_held_out(id_column: str) -> Column:
    """Deterministically assign a quarter of all IDs to the holdout set by their last hex digit."""
    return substring(id_column, -1, 1).isin("0", "1", "2", "3")


def to_fixed_point(value: Column) -> Column:
    return F.round(value * WEIGHT_SCALE).cast("bigint")


def compute_holdout_accuracy(suggestions_df: DataFrame) -> DataFrame:
    """Compute ``tested, correct, accuracy`` from the ``split`` and ``is_correct`` columns."""
    return (
        suggestions_df.where("split = 'test'")
        .selectExpr("count(*) AS tested", "count_if(is_correct) AS correct")
        .withColumn("accuracy", try_divide("correct", "tested"))
    )
