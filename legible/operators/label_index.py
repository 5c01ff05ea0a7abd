"""Label index: a single lookup with the current label of every record across all tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from legible.conventions import ID
from legible.frames import Tables, column_kinds, create_literal_df, union_all
from legible.functions.references import (
    extract_reference_key,
    extract_reference_link,
    linked_table,
)
from legible.functions.text import column, is_in
from legible.operators.lookups import look_up
from legible.operators.routes import Hop, Route, resolve_records
from legible.operators.versions import get_current_rows

LabelHops = Mapping[str, tuple[Hop, ...]]
"""Maps each table name to the hops that resolve a record id to its label."""

_SCHEMA = f"table_name string, {ID} string, label_column string, label string"


def get_label_hops(mapping: DataFrame, tables: Tables) -> LabelHops:
    """Return the label hops for each table that contains the label column given in ``mapping``."""
    hops = {}
    for row in mapping.where(is_in("table", tables)).collect():
        if row.element in tables[row.table].columns:
            first_hop = Hop(row.table, row.element)
            second_hop = Hop(row.reference_table_for_display_value, row.display_value)
            hops[row.table] = (
                (first_hop,) if second_hop.table is None else (first_hop, second_hop)
            )
    return hops


def label_index(spark: SparkSession, tables: Tables, hops: LabelHops) -> DataFrame:
    """Return ``table_name, sys_id, label_column, label`` for each current record.

    Labels are cast to string. A label that is itself a reference is resolved through one more hop.
    If that does not reach a plain value, the record is kept with a null label.
    """
    label_dfs = [
        _labels(tables, *route).select(
            lit(table).alias("table_name"),
            ID,
            lit(route[0].column).alias("label_column"),
            col("label").cast("string"),
        )
        for table, route in hops.items()
    ]
    return union_all(label_dfs or [create_literal_df(spark, [], _SCHEMA)])


def resolve_labels_by_link(table: DataFrame, field: str, index: DataFrame) -> DataFrame:
    """Resolve labels for a polymorphic reference, using each row's link to find its target table.

    Returns ``sys_id, ref_key, linked_table, status, label`` for each current record. The status
    is 'no_key', 'no_table' (the table is not in the index), 'dangling' or 'found'.
    """
    records = get_current_rows(
        table,
        extract_reference_key(field).alias("ref_key"),
        linked_table(extract_reference_link(field)).alias("linked_table"),
    )
    # Table names never contain a slash, so "table/id" is an unambiguous composite key.
    resolved = look_up(
        records.selectExpr("*", "concat(linked_table, '/', ref_key) AS record"),
        {
            "record": [
                index.selectExpr(f"concat(table_name, '/', {ID})", "struct(label)")
            ]
        },
    )
    indexed_tables = [
        row.table_name for row in index.select("table_name").distinct().collect()
    ]
    status = (
        when(col("ref_key").isNull(), "no_key")
        .when(col("record").isNotNull(), "found")
        .when(is_in("linked_table", indexed_tables), "dangling")
        .otherwise("no_table")
    )
    return resolved.select(
        ID, "ref_key", "linked_table", status.alias("status"), "record.label"
    )


def _labels(tables: Tables, first_hop: Hop, second_hop: Hop | None = None) -> DataFrame:
    """Return ``sys_id`` and ``label`` for the current records of one table."""

    def is_plain_column(hop: Hop) -> bool:
        kinds = column_kinds(tables[hop.table]) if hop.table in tables else {}
        return kinds.get(hop.column) in ("string", "other")

    if is_plain_column(first_hop):
        return get_current_rows(
            tables[first_hop.table], column(first_hop.column).alias("label")
        )
    if second_hop is None or not is_plain_column(second_hop):
        return get_current_rows(
            tables[first_hop.table], lit(None).cast("string").alias("label")
        )
    return resolve_records(
        tables[first_hop.table],
        {"label": Route(first_hop.column, (second_hop,))},
        tables,
    )
