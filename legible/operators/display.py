"""Display tables: tables whose references are replaced by the labels of the referenced records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from legible.conventions import DOMAIN, display_name
from legible.frames import Tables, column_kinds
from legible.functions.references import (
    extract_json_reference_key,
    extract_reference_key,
)
from legible.functions.text import column, quoted
from legible.operators.routes import Route, follow, resolve_records

LABEL_SOURCE = "label_source"
"""Metadata key that marks a label column and records its lineage. Persisted with the table."""


def display_table(
    base_df: DataFrame,
    routes: Sequence[Route],
    tables: Tables,
    *,
    current: bool = False,
    keep_references: bool = False,
) -> DataFrame:
    """Resolve each route's source field to a label, and extract the key of a JSON-encoded tenant.

    Column names, column order and label types are preserved. Labels are read from ``tables``,
    never from other display tables, so self-references are supported.

    Args:
        current: Deduplicate the base and target tables to the latest version of each record,
            giving exactly one row per record. Otherwise all exported rows are kept, and duplicate
            keys in a target table cause join fan-out.
        keep_references: Leave the references unchanged and add ``<field>_display`` columns.
    """
    labels = get_label_columns(routes, keep_references)
    if keep_references:
        existing_columns = {name.lower() for name in base_df.columns}
        if conflicts := [name for name in labels if name.lower() in existing_columns]:
            raise ValueError(f"the table already has the columns {conflicts}")

    # Check the input schema: a tenant that is a struct reference resolves to a label, not JSON.
    if column_kinds(base_df).get(DOMAIN) == "string":
        base_df = base_df.withColumn(DOMAIN, extract_json_reference_key(DOMAIN))
    if current:
        resolved_df = resolve_records(base_df, labels, tables, wide=True)
    else:
        resolved_df = follow(base_df, labels, tables, wide=True)
    annotated = {
        name: column(name).alias(name, metadata={LABEL_SOURCE: route.describe()})
        for name, route in labels.items()
    }
    return resolved_df.select(
        *(annotated.get(name, quoted(name)) for name in resolved_df.columns)
    )


def get_label_columns(
    routes: Sequence[Route], keep_references: bool = False
) -> dict[str, Route]:
    """Map each output label column name to its route."""
    return {display_name(r.field) if keep_references else r.field: r for r in routes}


def get_label_sources(df: DataFrame) -> dict[str, str]:
    """Map each label column of a display table to a description of its source route."""
    return {
        f.name: f.metadata[LABEL_SOURCE]
        for f in df.schema
        if LABEL_SOURCE in f.metadata
    }


def replace_references_with_labels(df: DataFrame) -> DataFrame:
    """Replace references with their labels in a display table built with ``keep_references``."""
    labels = get_label_sources(df)
    replacements = {
        f: column(display_name(f)) for f in df.columns if display_name(f) in labels
    }
    return df.withColumns(replacements).drop(*labels)


def flatten_display_table(df: DataFrame) -> DataFrame:
    """Convert labels to strings and other references to keys, for tools without nested types."""
    labels = get_label_sources(df)
    flat_columns = {
        name: (
            extract_reference_key(name)
            if kind == "struct"
            else column(name).cast("string")
        )
        for name, kind in column_kinds(df).items()
        if kind == "struct" or name in labels
    }
    return df.withColumns(flat_columns)
