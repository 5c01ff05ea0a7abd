"""Resolve labels in self-referencing hierarchies, such as parent tickets and managers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from legible.conventions import ID
from legible.functions.references import extract_reference_key
from legible.functions.text import column
from legible.operators.hierarchy import find_roots, list_ancestors
from legible.operators.lookups import look_up
from legible.operators.versions import get_current_rows
from legible.sources.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def root_labels(table: DataFrame, parent_field: str, label_column: str) -> DataFrame:
    """Return the root of each current record as ``sys_id, status, root_id, root_label, depth``.

    The status is 'rooted' if the root has no parent, 'broken' if its parent is missing from the
    table, and 'cycle' if there is no root. For cycles, the root columns and depth are null.
    """
    records = _records(table, parent_field, label_column)
    roots = find_roots(records.select(ID, "parent"))
    root_lookup = records.selectExpr(ID, "struct(label, parent IS NULL AS is_rooted)")
    status = (
        when(col("root").isNull(), "cycle")
        .when(col("top.is_rooted"), "rooted")
        .otherwise("broken")
    )
    return look_up(roots.selectExpr("*", "root AS top"), {"top": [root_lookup]}).select(
        col("node").alias(ID),
        status.alias("status"),
        col("root").alias("root_id"),
        col("top.label").alias("root_label"),
        "depth",
    )


@leaves_only_its_result
def ancestor_labels(
    table: DataFrame, parent_field: str, label_column: str
) -> DataFrame:
    """Return each record's ancestors as ``sys_id, level, ancestor_id, ancestor_label, is_last``."""
    records = _records(table, parent_field, label_column)
    ancestors = list_ancestors(records.select(ID, "parent")).selectExpr(
        f"node AS {ID}",
        "level",
        "ancestor AS ancestor_id",
        "ancestor AS ancestor_label",
        "is_last",
    )
    return look_up(ancestors, {"ancestor_label": [records.select(ID, "label")]})


def _records(table: DataFrame, parent_field: str, label_column: str) -> DataFrame:
    parent = extract_reference_key(parent_field).alias("parent")
    label = column(label_column).alias("label")
    return materialize(get_current_rows(table, parent, label))
