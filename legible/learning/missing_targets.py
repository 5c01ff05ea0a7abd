"""Predict the target of a missing reference from the words in a text column.

Each word casts a weighted vote for the targets whose probability it raises above the class prior.
Uninformative words such as "please" cast no vote, even when the classes are imbalanced. This also
keeps the model sparse: no word has more than 1 / ``MIN_GAIN`` votes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
)

from legible.conventions import ID
from legible.functions.references import extract_reference_key
from legible.functions.text import column, words
from legible.learning.evaluation import to_fixed_point, is_held_out
from legible.operators.lookups import look_up
from legible.operators.routes import build_label_lookup
from legible.operators.versions import get_current_rows
from legible.sources.scratch import leaves_only_its_result, materialize

MIN_GAIN = 0.05
"""Minimum probability gain over a target's prior for a word to vote for that target."""

SMOOTHING_PSEUDOCOUNT = 2
"""Pseudocount that smooths each word toward the priors, so one occurrence is not conclusive."""


@leaves_only_its_result
def predict_targets(
    table: DataFrame, field: str, text_column: str, target: DataFrame, label_column: str
) -> DataFrame:
    """Predict reference targets for the current records of ``table``.

    Returns ``sys_id, split, target_id, label, is_correct``. Records whose ``field`` matches
    ``target`` are labeled examples. The split is 'test' for held-out examples and 'missing' for
    unmatched records. Text with no informative words falls back to the most frequent target.
    """
    labels_df = build_label_lookup(target, label_column, current=True)
    current_df = get_current_rows(
        table,
        extract_reference_key(field).alias("actual"),
        column(text_column).alias("text"),
    )
    split = (
        when(col("actual").isNull(), "missing")
        .when(is_held_out(ID), "test")
        .otherwise("train")
    )
    records_df = materialize(
        look_up(
            current_df, {"actual": [labels_df.selectExpr("ref_key", "ref_key AS id")]}
        ).select(ID, "actual", split.alias("split"), words(col("text")).alias("words"))
    )
    train_df = records_df.where("split = 'train'")
    class_counts_df = materialize(train_df.groupBy("actual").count())
    majority_class_expr = expr("min_by(actual, struct(-count, actual))")
    total_count, majority_class = class_counts_df.agg(
        F.sum("count"), majority_class_expr
    ).first()
    votes_df = _fit_word_weights(
        train_df, class_counts_df.select("actual", col("count") / lit(total_count))
    )

    inference_df = records_df.where("split != 'train'").withColumn(
        "vote", explode_outer("words")
    )
    scores_df = (
        look_up(inference_df.drop("words"), {"vote": [materialize(votes_df)]})
        .groupBy(ID, "split", "actual", "vote.target_id")
        .agg(coalesce(F.sum("vote.weight"), lit(0)).alias("weight"))
    )
    best_target = expr("min_by(target_id, struct(-weight, target_id))")
    predictions_df = scores_df.groupBy(ID, "split", "actual").agg(
        coalesce(best_target, lit(majority_class)).alias("target_id")
    )
    result_df = predictions_df.selectExpr(
        ID,
        "split",
        "target_id",
        "target_id AS label",
        "target_id = actual AS is_correct",
    )
    return look_up(result_df, {"label": [labels_df]})


def _fit_word_weights(train_df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Fit the model and return ``word, vote``, where a vote is a ``target_id, weight`` struct."""
    occurrences_df = train_df.select(
        explode("words").alias("word"), col("actual").alias("target_id")
    )
    pair_counts_df = materialize(occurrences_df.groupBy("word", "target_id").count())
    stats_df = look_up(
        pair_counts_df.selectExpr("*", "word AS with_word", "target_id AS usual_share"),
        {
            "with_word": [pair_counts_df.groupBy("word").sum("count")],
            "usual_share": [priors_df],
        },
    )
    gain = expr(
        f"(count - with_word * usual_share) / (with_word + {SMOOTHING_PSEUDOCOUNT})"
    )
    vote = struct("target_id", to_fixed_point(gain * gain).alias("weight"))
    return stats_df.where(gain >= MIN_GAIN).select("word", vote.alias("vote"))
