"""Predefined queries on the metadata of an export folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from legible.conventions import SCOPE_DEPTH
from legible.frames import open_tables
from legible.plans import chains, discovery, labels, mapping, resolution
from legible.plans.metadata import Metadata
from legible.sources.scratch import checkpoint
from legible.ticketing import SETTINGS, read_export_metadata, open_export_tables


def load_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns declared in the data dictionary, each with its table's parent."""
    return read_export_metadata(spark, folder).declared_columns()


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tables in the metadata exist in the export, and their sizes."""
    tables = open_export_tables(spark, folder)
    return mapping.catalog_tables(Metadata.read(tables), tables)


def table_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inheritance chain of every table, up to ten levels."""
    return read_export_metadata(spark, folder).ancestors()


def display_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one or two tables searched for each table's label column."""
    return read_export_metadata(spark, folder).lineage(depth=SCOPE_DEPTH)


def inheritance_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find each table's root and flag inheritance chains that are circular or too deep."""
    return chains.find_inheritance_roots(read_export_metadata(spark, folder))


def declared_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's own and inherited foreign keys, as used in table discovery."""
    return discovery.get_declared_references(read_export_metadata(spark, folder))


def referenced_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the table dependency graph: one row per foreign key with a target."""
    return discovery.get_referenced_tables(read_export_metadata(spark, folder))


def discover_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base tables and the tables they reference, in a deterministic order."""
    return discovery.discover_tables(
        read_export_metadata(spark, folder), SETTINGS.base_tables
    )


def discover_with_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base tables and their targets, followed by the ancestors of both."""
    return discovery.discover_with_parents(
        read_export_metadata(spark, folder), SETTINGS.base_tables
    )


def discover_transitive(spark: SparkSession, folder: str) -> DataFrame:
    """Return all direct and transitive dependencies of the base tables."""
    return discovery.discover_transitive(read_export_metadata(spark, folder), SETTINGS)


def required_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discovered tables minus the excluded ones, preserving order."""
    return discovery.get_required_tables(read_export_metadata(spark, folder), SETTINGS)


def flagged_display_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns flagged as labels for each table and identify conflicts."""
    return labels.get_flagged_fields(read_export_metadata(spark, folder))


def distinct_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct columns declared by each table or its direct parent."""
    return labels.get_distinct_elements(read_export_metadata(spark, folder))


def fallback_display_field(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's fallback label column, used when none is flagged."""
    return labels.get_fallback_fields(read_export_metadata(spark, folder))


def display_mapping_nearest_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Select label columns, giving a child table's flag precedence over its ancestors'."""
    return labels.choose_labels_by_nearest_flag(read_export_metadata(spark, folder))


def mapping_changes(
    spark: SparkSession, folder: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Find tables whose label column changed due to metadata created on or after ``since``."""
    metadata = read_export_metadata(spark, folder)
    return labels.find_label_changes(metadata.before(since), metadata)


def display_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reference hops from each table to its human-readable label."""
    return chains.resolve_label_chains(read_export_metadata(spark, folder))


def classify_column(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each declared column by its stored type: reference, text or other."""
    tables = open_export_tables(spark, folder)
    return mapping.classify_columns(Metadata.read(tables), tables)


def display_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each table in the metadata to its label column, following labels that are references."""
    tables = open_export_tables(spark, folder)
    return mapping.build_display_mapping(Metadata.read(tables), tables)


def chained_display_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label's source table and column for tables whose label is a reference."""
    tables = open_export_tables(spark, folder)
    return mapping.get_chained_targets(Metadata.read(tables), tables)


def resolvable_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's fields that declare a target, as used in reference resolution."""
    return resolution.get_resolvable_references(read_export_metadata(spark, folder))


def resolution_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label source for each reference field of the base tables."""
    tables = open_export_tables(spark, folder)
    metadata = Metadata.read(tables)
    required_df = discovery.get_required_table_names(metadata, SETTINGS)
    return resolution.build_resolution_plan(
        resolution.get_resolvable_references(metadata, SETTINGS.base_tables),
        mapping.build_display_mapping(metadata, tables, required_df),
    )


def skip_unresolvable(spark: SparkSession, folder: str) -> DataFrame:
    """Report which reference fields of the base tables are resolved and why others are skipped."""
    tables = open_export_tables(spark, folder)
    metadata = Metadata.read(tables)
    required_df = checkpoint(discovery.get_required_table_names(metadata, SETTINGS))
    statuses_df = resolution.get_field_statuses(
        resolution.get_resolvable_references(metadata, SETTINGS.base_tables),
        mapping.build_display_mapping(metadata, tables, required_df),
        open_tables(spark, tables, discovery.filter_listed_tables(required_df, tables)),
    )
    return statuses_df.select("table_name", "field", "target_table", "status")
