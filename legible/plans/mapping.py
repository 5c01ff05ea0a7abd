"""Display mapping from each table to its label column, validated against the stored tables.

A label column can itself be a reference: for example, a clock is labelled by its ticket. The
mapping then records the referenced table (the *second target*) and that table's label column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from legible.conventions import FALLBACK_LABEL_COLUMNS
from legible.frames import (
    Tables,
    column_kinds,
    create_literal_df,
    literal_map,
    open_tables,
    row_counts,
)
from legible.functions.text import is_in
from legible.operators.links import get_representative_links
from legible.plans.labels import get_distinct_elements, choose_label_columns
from legible.plans.metadata import Metadata, TableSet
from legible.sources.scratch import checkpoint

# The columns of the stored mapping, in order.
MAPPING_COLUMNS = (
    "table",
    "display_flag",
    "element",
    "is_display_from_parent",
    "parent_table",
    "is_display_reference_field",
    "reference_table_for_display_value",
    "display_value",
)

_IS_REFERENCE = "CASE kind WHEN 'struct' THEN true WHEN 'string' THEN false END"


def get_stored_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ``table_name, column_name, kind`` for each top-level column in ``tables``."""
    rows = [
        (table, name, kind)
        for table, df in open_tables(spark, tables, tables).items()
        for name, kind in column_kinds(df).items()
    ]
    return create_literal_df(
        spark, rows, "table_name string, column_name string, kind string"
    )


def catalog_tables(metadata: Metadata, stored_tables: Tables) -> DataFrame:
    """List every known or stored table with its registration status, storage status and size."""
    spark = metadata.spark
    return (
        metadata.known_tables()
        .join(metadata.parents, "table_name", "left")
        .join(
            row_counts(spark, open_tables(spark, stored_tables, stored_tables)),
            "table_name",
            "full",
        )
        .selectExpr(
            "table_name",
            "registrations IS NOT NULL AS is_registered",
            "row_count IS NOT NULL AS is_stored",
            "column_count",
            "row_count",
        )
    )


def classify_columns(metadata: Metadata, stored_tables: Tables) -> DataFrame:
    """Classify each declared column as reference, text or other based on the stored schema.

    Inherited columns are looked up in the child table, where they are stored.
    """
    columns_df = get_stored_columns(metadata.spark, stored_tables).toDF(
        "table_name", "element", "kind"
    )
    missing_kind = when(is_in("table_name", stored_tables), "column_missing").otherwise(
        "table_missing"
    )
    return (
        get_distinct_elements(metadata)
        .join(columns_df, ["table_name", "element"], "left")
        .withColumn("kind", coalesce("kind", missing_kind))
        .selectExpr("table_name", "element", "kind", f"{_IS_REFERENCE} AS is_reference")
    )


def build_display_mapping(
    metadata: Metadata,
    stored_tables: Tables,
    tables: TableSet = None,
    fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS,
) -> DataFrame:
    """Build one row of ``MAPPING_COLUMNS`` for each of ``tables`` with an unambiguous label.

    ``element`` is the label column. ``display_value`` is the column ultimately displayed: either
    ``element`` or the second target's label column. ``is_display_reference_field`` is null if a
    flagged column is not stored, or is neither a reference nor text.
    """
    choices_df = checkpoint(choose_label_columns(metadata, tables, fallback_names))
    return build_mapping_from_choices(
        choices_df, metadata, stored_tables, fallback_names
    )


def build_mapping_from_choices(
    choices_df: DataFrame,
    metadata: Metadata,
    stored_tables: Tables,
    fallback_names: Sequence[str],
) -> DataFrame:
    """Build the display mapping from precomputed ``choose_label_columns`` output."""
    return _check_label_choices(
        choices_df, metadata, stored_tables, fallback_names
    ).selectExpr(
        "table_name AS `table`",
        "is_flagged AS display_flag",
        "element",
        "coalesce(declared_on != table_name, false) AS is_display_from_parent",
        "nullif(declared_on, table_name) AS parent_table",
        f"is_flagged AND {_IS_REFERENCE} AS is_display_reference_field",
        "second_target AS reference_table_for_display_value",
        "if(second_target IS NULL, element, second_element) AS display_value",
    )


def get_chained_targets(
    metadata: Metadata,
    stored_tables: Tables,
    fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS,
) -> DataFrame:
    """Compare the linked and declared targets of each stored table labelled by a reference."""
    choices_df = checkpoint(
        choose_label_columns(metadata, list(stored_tables), fallback_names)
    )
    return (
        _check_label_choices(choices_df, metadata, stored_tables, fallback_names)
        .where("kind = 'struct'")
        .selectExpr(
            "table_name",
            "element",
            "second_target",
            "second_element",
            "target_table AS declared_target",
            "coalesce(second_target = target_table, false) AS agrees",
        )
    )


def _check_label_choices(
    choices_df: DataFrame,
    metadata: Metadata,
    stored_tables: Tables,
    fallback_names: Sequence[str],
) -> DataFrame:
    """Add ``kind, second_target, second_element`` to the flagged label choices of stored tables.

    The choices are collected first (at most one row per stored table) because the flags determine
    which schemas and links to read. This avoids scanning every other reference column.
    """
    spark = metadata.spark
    labels = choices_df.where(is_in("table_name", stored_tables)).collect()
    flagged_cols = {row.table_name: row.element for row in labels if row.is_flagged}
    table_dfs = open_tables(spark, stored_tables, flagged_cols)
    kinds = {
        table: column_kinds(table_dfs[table]).get(name)
        for table, name in flagged_cols.items()
    }

    targets, label_cols = {}, {row.table_name: row.element for row in labels}
    if reference_cols := {
        table: [flagged_cols[table]] for table in kinds if kinds[table] == "struct"
    }:
        links_df = get_representative_links(spark, table_dfs, reference_cols).where(
            "link IS NOT NULL"
        )
        targets = dict(links_df.select("table_name", "linked_table").collect())
    if unstored_targets := set(targets.values()).difference(stored_tables):
        labels = choices_df.where(is_in("table_name", unstored_targets))
        label_cols.update(labels.select("table_name", "element").collect())
    # Resolve a second target's label column even if that table is excluded or was not requested.
    if unresolved_targets := sorted(set(targets.values()) - {"", *label_cols}):
        labels = choose_label_columns(metadata, unresolved_targets, fallback_names)
        label_cols.update(labels.select("table_name", "element").collect())

    target_label_cols = {
        table: label_cols.get(target) for table, target in targets.items()
    }
    lookups = {
        "kind": kinds,
        "second_target": targets,
        "second_element": target_label_cols,
    }
    return choices_df.withColumns(
        {
            name: literal_map(lookup, "string")[choices_df.table_name]
            for name, lookup in lookups.items()
        }
    )
