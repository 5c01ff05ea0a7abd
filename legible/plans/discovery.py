"""Discovery of the tables that must be loaded before the base tables can be labelled."""

from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, when

from legible.frames import create_literal_df
from legible.functions.text import is_blank, is_in
from legible.operators.ordering import add_row_numbers
from legible.plans.metadata import Metadata, TableSet
from legible.settings import Settings
from legible.sources.scratch import checkpoint, materialize

IS_FOREIGN_KEY = "field_type = 'reference'"
"""Predicate matching the column declarations whose target tables must be loaded."""

_HOPS_PER_JOB = 5


def get_declared_references(metadata: Metadata, tables: TableSet = None) -> DataFrame:
    """Return each table's columns of type 'reference', including inherited ones."""
    return (
        metadata.declarations(tables)
        .where(IS_FOREIGN_KEY)
        .selectExpr(
            "table_name",
            "declaration_id",
            "declared_on",
            "level",
            "element AS field",
            "target_table",
            "display",
        )
    )


def get_referenced_tables(metadata: Metadata, tables: TableSet = None) -> DataFrame:
    """Return ``table_name, level, field, target_table`` per declared reference with a target."""
    references_df = get_declared_references(metadata, tables).where(
        ~is_blank("target_table")
    )
    return references_df.select("table_name", "level", "field", "target_table")


def discover_tables(metadata: Metadata, base_tables: Sequence[str]) -> DataFrame:
    """Return ``table_name, position, is_base`` for the base tables, then the tables they reference.

    Targets are ordered by base table, inheritance level and field, so positions do not depend
    on input row order. References are not followed transitively.
    """
    return _add_discovery_positions(_get_first_occurrences(metadata, base_tables))


def discover_with_parents(metadata: Metadata, base_tables: Sequence[str]) -> DataFrame:
    """Extend ``discover_tables`` with ancestors, listed last, as ``table_name, position, origin``."""
    sort_key = "struct(level > 0 AS is_ancestor, mention AS child, table_name, level)"
    first_occurrences_df = (
        metadata.lineage(_get_first_occurrences(metadata, base_tables))
        .groupBy("declared_on")
        .agg(expr(f"min({sort_key}) AS mention"))
    )
    origin = (
        when(col("mention.is_ancestor"), "ancestor")
        .when(col("mention.child.is_target"), "target")
        .otherwise("base")
    )
    return add_row_numbers(first_occurrences_df, "mention").select(
        col("declared_on").alias("table_name"), "position", origin.alias("origin")
    )


def discover_transitive(metadata: Metadata, settings: Settings) -> DataFrame:
    """Return ``table_name, hops, reached_from`` for base tables and their transitive dependencies.

    Runs a breadth-first search with one shuffle per hop, checkpointing every few hops.
    Excluded tables are neither returned nor traversed.
    """
    edges_df = materialize(
        get_referenced_tables(metadata)
        .where(~is_in("target_table", settings.excluded_tables))
        .selectExpr("table_name AS source_table", "target_table")
        .distinct()
    )
    seed_rows = [(name, 0, None) for name in settings.base_tables]
    schema = "table_name string, hops int, reached_from string"
    visited_df = create_literal_df(metadata.spark, seed_rows, schema)
    for distance in count(1):
        on_frontier = expr(f"table_name = source_table AND hops = {distance - 1}")
        visited_df = (
            visited_df.join(edges_df, on_frontier, "left")
            .selectExpr(
                """stack(2, table_name, hops, reached_from, target_table, hops + 1, table_name)
                   AS (table_name, hops, reached_from)"""
            )
            .where("table_name IS NOT NULL")
            .groupBy("table_name")
            .agg(expr("min(struct(hops, reached_from)) AS shortest"))
            .select("table_name", "shortest.*")
        )
        if distance % _HOPS_PER_JOB == 0:
            visited_df = checkpoint(visited_df)
            if visited_df.where(col("hops") == distance).isEmpty():
                return visited_df


def exclude_tables(tables_df: DataFrame, excluded: Collection[str]) -> DataFrame:
    """Filter out tables whose name exactly matches one in ``excluded``."""
    return tables_df.where(~is_in("table_name", excluded))


def get_required_tables(metadata: Metadata, settings: Settings) -> DataFrame:
    """Return ``table_name, position, is_base`` for discovered tables that are not excluded."""
    discovered_df = _get_first_occurrences(metadata, settings.base_tables)
    return _add_discovery_positions(
        exclude_tables(discovered_df, settings.excluded_tables)
    )


def get_required_table_names(metadata: Metadata, settings: Settings) -> DataFrame:
    """Return only the ``table_name`` column of ``get_required_tables``, unordered."""
    discovered_df = _get_first_occurrences(metadata, settings.base_tables).select(
        "table_name"
    )
    return exclude_tables(discovered_df, settings.excluded_tables)


def ingestion_manifest(
    metadata: Metadata, settings: Settings, address: tuple[str, str] | None = None
) -> DataFrame:
    """Build the ingestion manifest, listing each required table with its source and destination."""
    catalog, schema = settings.destination(address)
    return get_required_tables(metadata, settings).select(
        col("table_name").alias("source_table"),
        "position",
        lit(settings.source_schema).alias("source_schema"),
        lit(catalog).alias("destination_catalog"),
        lit(schema).alias("destination_schema"),
    )


def get_manifest_tables(manifest_df: DataFrame) -> DataFrame:
    """Return ``table_name`` for each table in the manifest."""
    return manifest_df.selectExpr("source_table AS table_name")


def find_new_tables(required_df: DataFrame, manifest_df: DataFrame | None) -> DataFrame:
    """Return the required tables missing from the manifest, or all if there is no manifest."""
    if manifest_df is None:
        return required_df
    return required_df.join(get_manifest_tables(manifest_df), "table_name", "left_anti")


def filter_listed_tables(tables_df: DataFrame, names: Collection[str]) -> list[str]:
    """Return the ``names`` present in ``tables_df``. Collects at most ``len(names)`` rows."""
    matched_df = tables_df.select("table_name").where(is_in("table_name", names))
    return sorted(row.table_name for row in matched_df.collect())


def _get_first_occurrences(metadata: Metadata, base_tables: Sequence[str]) -> DataFrame:
    """Return ``table_name`` and the sort key ``mention`` for each discovered table."""
    base_df = create_literal_df(
        metadata.spark, enumerate(base_tables), "place int, table_name string"
    )
    targets_df = get_referenced_tables(metadata, base_tables).select(
        array_position(lit(list(base_tables)), col("table_name")).alias("place"),
        col("target_table").alias("table_name"),
        "level",
        "field",
    )
    return (
        targets_df.unionByName(base_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            expr(
                "min(struct(level IS NOT NULL AS is_target, place, level, field)) AS mention"
            )
        )
    )


def _add_discovery_positions(first_occurrences_df: DataFrame) -> DataFrame:
    return add_row_numbers(first_occurrences_df, "mention", "table_name").selectExpr(
        "table_name", "position", "NOT mention.is_target AS is_base"
    )
