"""Predefined suggestion queries for an export folder. Each writes its result and logs accuracy."""

import logging

from pyspark.sql import DataFrame, SparkSession

from legible.conventions import DICTIONARY
from legible.learning.evaluation import compute_holdout_accuracy
from legible.learning.label_columns import suggest_label_columns
from legible.learning.missing_targets import predict_targets
from legible.ticketing import create_empty_destination, open_export_tables

log = logging.getLogger(__name__)


def suggest_display_column(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a label column for each table without a display flag, training on flagged tables."""
    suggestions_df = suggest_label_columns(
        open_export_tables(spark, folder)[DICTIONARY]
    )
    return _write_with_accuracy("suggested_label_columns", suggestions_df)


def predict_assignment_group(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing assignment groups, training on the short descriptions of other tickets."""
    tables = open_export_tables(spark, folder)
    predictions_df = predict_targets(
        tables["task"],
        "assignment_group",
        "short_description",
        tables["sys_user_group"],
        "name",
    )
    renamed_df = predictions_df.withColumnsRenamed(
        {"target_id": "group_id", "label": "group_name"}
    )
    return _write_with_accuracy("predicted_groups", renamed_df)


def _write_with_accuracy(name: str, suggestions_df: DataFrame) -> DataFrame:
    """Write the suggestions to ``name`` and their holdout accuracy to ``<name>_accuracy``."""
    destination = create_empty_destination(suggestions_df.sparkSession)
    stored_df = destination.write(name, suggestions_df)
    accuracy = destination.write(
        f"{name}_accuracy", compute_holdout_accuracy(stored_df)
    ).first()
    log.info("%s in %s: %s", name, destination.location, accuracy.asDict())
    return stored_df.drop("is_correct")
