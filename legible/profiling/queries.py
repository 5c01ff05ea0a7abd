"""Predefined profiling queries for the references in an export folder."""

from pyspark.sql import DataFrame, SparkSession

from legible.frames import open_tables
from legible.operators import links
from legible.operators.cells import get_struct_fields
from legible.plans.metadata import Metadata
from legible.plans.resolution import plan_routes
from legible.profiling import estimates, keys
from legible.ticketing import (
    SETTINGS,
    build_export_label_index,
    create_empty_destination,
    get_entity_tables,
    open_export_tables,
)


def sample_reference_link(spark: SparkSession, folder: str) -> DataFrame:
    """Return one representative link per reference column and the table it points to."""
    tables = get_entity_tables(spark, open_export_tables(spark, folder))
    return links.get_representative_links(spark, tables, get_struct_fields(tables))


def link_target_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links in each reference column by target table."""
    tables = get_entity_tables(spark, open_export_tables(spark, folder))
    return links.count_links_by_table(spark, tables, get_struct_fields(tables))


def reference_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report why labels are null: a null key, a dangling key, or a target without a label."""
    tables = open_export_tables(spark, folder)
    return keys.reference_outcomes(spark, tables, plan_routes(tables, SETTINGS))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Write the keys of missing referenced records for backfill, partitioned by target table."""
    tables = open_export_tables(spark, folder)
    missing_df = keys.dangling_references(spark, tables, plan_routes(tables, SETTINGS))
    return create_empty_destination(spark).write(
        "missing_records", missing_df, partition_by=["target_table"]
    )


def most_referenced_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 records per target whose renaming or deletion would affect the most rows."""
    tables = open_export_tables(spark, folder)
    return keys.most_referenced(spark, tables, plan_routes(tables, SETTINGS), top=20)


def ambiguous_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels shared by multiple records of the same table."""
    return keys.find_ambiguous_labels(
        build_export_label_index(spark, open_export_tables(spark, folder))
    )


def infer_reference_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each reference column's target from its keys and report whether it is declared."""
    tables = open_export_tables(spark, folder)
    return keys.infer_targets(Metadata.read(tables), get_entity_tables(spark, tables))


def approx_reference_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct keys in each reference column."""
    tables = get_entity_tables(spark, open_export_tables(spark, folder))
    return estimates.estimate_key_cardinality(spark, tables, get_struct_fields(tables))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the hot keys in each reference column of the base tables."""
    tables = open_tables(spark, open_export_tables(spark, folder), SETTINGS.base_tables)
    return estimates.estimate_hot_keys(spark, tables, get_struct_fields(tables))


def approx_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percentage of each field's keys that a refresh would match in the target."""
    tables = open_export_tables(spark, folder)
    return estimates.estimate_match_rates(spark, tables, plan_routes(tables, SETTINGS))
