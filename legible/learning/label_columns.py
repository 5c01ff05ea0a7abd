"""Suggest a label column for tables with no display flag in the dictionary.

A naive Bayes model is trained on tables with exactly one flagged column. It learns each feature's
likelihood ratio between flagged and unflagged columns, then picks each table's most likely column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    struct,
    when,
)

from legible.conventions import ID
from legible.functions.text import is_blank
from legible.learning.evaluation import WEIGHT_SCALE, to_fixed_point, is_held_out
from legible.operators.lookups import look_up
from legible.sources.scratch import materialize

# Model features for a candidate column. The display flag itself is excluded.
_FEATURE_EXPRESSIONS = {
    "last_word": "substring_index(regexp_replace(element, '_[0-9]+$', ''), '_', -1)",
    "shape": "concat_ws(' ', internal_type.value, size(split(element, '_')))",
    "length": "concat_ws(' ', internal_type.value, max_length)",
    "mandatory": "mandatory",
    "named_after_table": "contains(element, substring_index(name, '_', -1))",
    "as_old_as_table": "sys_created_on = owner.created",
}


def suggest_label_columns(dictionary_df: DataFrame) -> DataFrame:
    """Suggest label columns from the exported dictionary.

    Returns ``table_name, split, suggested_element, score, is_correct``. The split is 'unflagged'
    for tables that need a suggestion and 'test' for held-out tables with one flagged column;
    ``is_correct`` indicates whether the model predicted that column. The score is the suggested
    column's odds, normalized over all columns of the table.
    """
    candidates_df = materialize(_build_candidates(dictionary_df))
    weights_df = materialize(
        _fit_feature_weights(candidates_df.where("split = 'train'"))
    )
    weighted_df = look_up(
        candidates_df.where("split != 'train'"),
        dict.fromkeys(_FEATURE_EXPRESSIONS, [weights_df]),
    )
    log_odds = sum(coalesce(feature, lit(0)) for feature in _FEATURE_EXPRESSIONS)
    return (
        weighted_df.withColumn("odds", exp(log_odds / WEIGHT_SCALE))
        .groupBy("table_name", "split")
        .agg(
            expr("min_by(element, struct(-odds, element)) AS suggested_element"),
            expr("round(max(odds) / sum(odds), 6) AS score"),
            expr("max(element) FILTER (WHERE is_flagged) AS flagged_element"),
        )
        .withColumn("is_correct", expr("suggested_element = flagged_element"))
        .drop("flagged_element")
    )


def _build_candidates(dictionary_df: DataFrame) -> DataFrame:
    """Return the named columns of tables with at most one flag, with their split and features."""
    columns_df = dictionary_df.where((col("name") != "") & ~is_blank("element"))
    table_stats_df = columns_df.groupBy("name").agg(
        struct(
            count_if("display").alias("flags"),
            F.min(ID).alias("first_id"),
            F.min("sys_created_on").alias("created"),
        )
    )
    split = (
        when(col("owner.flags") == 0, "unflagged")
        .when(is_held_out("owner.first_id"), "test")
        .otherwise("train")
    )
    return (
        look_up(
            columns_df.selectExpr("*", "name AS owner"), {"owner": [table_stats_df]}
        )
        .where("owner.flags <= 1")
        .select(
            col("name").alias("table_name"),
            "element",
            split.alias("split"),
            expr("display IS TRUE AS is_flagged"),
            *map(_build_feature_column, _FEATURE_EXPRESSIONS),
        )
    )


def _build_feature_column(name: str) -> Column:
    return expr(
        f"concat_ws('=', '{name}', CAST({_FEATURE_EXPRESSIONS[name]} AS STRING)) AS {name}"
    )


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Return ``trait, weight``: each feature's log-likelihood ratio for a column being flagged.

    Counts are smoothed with one pseudo-observation at the prior, so rare features weigh near zero.
    """
    flagged_count, total_count = train_df.agg(
        count_if("is_flagged"), count("*")
    ).first()
    prior = (flagged_count + 1) / (total_count + 2)
    counts_df = (
        train_df.select(
            explode(array(*_FEATURE_EXPRESSIONS)).alias("trait"), "is_flagged"
        )
        .groupBy("trait")
        .agg(
            count_if("is_flagged").alias("yes"), expr("count_if(NOT is_flagged) AS no")
        )
    )
    odds = (col("yes") + prior) / (col("no") + 1 - prior)
    return counts_df.select(
        "trait", to_fixed_point(log(odds * (1 - prior) / prior)).alias("weight")
    )
