"""Predefined audit queries for an export folder. Audits of output tables write them first."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from legible.audits.acceptance import Acceptance
from legible.audits.metadata import detect_dictionary_drift, find_metadata_issues
from legible.audits.records import duplicate_keys, diff_inherited_rows, link_consistency
from legible.conventions import ID, VERSION
from legible.frames import open_tables
from legible.jobs.refresh import Refresh
from legible.plans.metadata import Metadata
from legible.plans.resolution import plan_routes
from legible.ticketing import (
    SETTINGS,
    VERSIONED_TABLES,
    create_empty_destination,
    get_entity_tables,
    read_export_metadata,
    build_export_stages,
    open_export_store,
    open_export_tables,
)


def validate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh and return a summary row for each of the five acceptance audits."""
    destination = create_empty_destination(spark)
    Refresh(open_export_store(spark, folder), destination, SETTINGS).run()
    return Acceptance(spark, destination.tables(), SETTINGS).verdicts()


def audit_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion and check that base tables are non-empty and excluded tables are absent."""
    stages = build_export_stages(spark, folder)
    stages.store_manifest()
    stages.copy_listed_tables()
    return Acceptance(spark, stages.destination.tables(), SETTINGS).ingestion()


def audit_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the mapping is non-empty, has its eight columns and covers all base tables."""
    stages = build_export_stages(spark, folder)
    stages.store_manifest()
    stages.store_mapping()
    return Acceptance(spark, stages.destination.tables(), SETTINGS).mapping()


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each stored display table matches its base table's row count."""
    return _build_acceptance_audits(spark, folder).row_counts()


def audit_resolved_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every declared reference in each base table was resolved to a label."""
    return _build_acceptance_audits(spark, folder).resolved_columns()


def audit_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the percentage of each field's keys resolved to labels in the display tables."""
    return _build_acceptance_audits(spark, folder).match_rate()


def audit_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry and dictionary issues that affect discovery or label resolution."""
    return find_metadata_issues(read_export_metadata(spark, folder))


def audit_dictionary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that differ between the stored schemas and the dictionary."""
    tables = open_export_tables(spark, folder)
    return detect_dictionary_drift(
        Metadata.read(tables), get_entity_tables(spark, tables)
    )


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids, which cause join fan-out in display tables."""
    return duplicate_keys(
        open_tables(spark, open_export_tables(spark, folder), VERSIONED_TABLES)
    )


def audit_link_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each resolved reference's link matches its key and declared target."""
    tables = open_export_tables(spark, folder)
    return link_consistency(spark, tables, plan_routes(tables, SETTINGS))


def audit_inherited_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile incidents with the parent task table, reporting missing or mismatched records."""
    tables = open_export_tables(spark, folder)
    compare_columns = ["assigned_to", "assignment_group", "number", "state", VERSION]
    finding = (
        when(col("parent_version").isNull(), "missing_in_task")
        .when(col("child_version").isNull(), "missing_in_incident")
        .otherwise("differs")
    )
    mismatches = diff_inherited_rows(
        tables["incident"], tables["task"], "incident", compare_columns
    )
    return mismatches.select(
        ID,
        finding.alias("finding"),
        "differing",
        col("child_version").alias("incident_version"),
        col("parent_version").alias("task_version"),
    )


def _build_acceptance_audits(spark: SparkSession, folder: str) -> Acceptance:
    stages = build_export_stages(spark, folder)
    stages.store_labels()
    return Acceptance(
        spark, ChainMap(stages.destination.tables(), stages.ingested), SETTINGS
    )
