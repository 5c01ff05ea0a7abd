"""Full traversal of inheritance and label chains, to show what the default limits truncate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from legible.conventions import FALLBACK_LABEL_COLUMNS, MAX_DEPTH
from legible.functions.text import is_blank
from legible.operators.hierarchy import find_roots, nodes_on_loops
from legible.operators.lookups import look_up
from legible.plans.labels import choose_label_columns
from legible.plans.metadata import Metadata
from legible.sources.scratch import materialize


def find_inheritance_roots(metadata: Metadata) -> DataFrame:
    """Return ``table_name, status, root, depth`` for each known table.

    The status is 'ok', 'too_deep' (discovery won't reach all ancestors), 'in_cycle' or
    'below_cycle'. Root and depth are null for the last two.
    """
    tables_df = metadata.known_tables().join(metadata.parents, "table_name", "left")
    roots_df = find_roots(materialize(tables_df.select("table_name", "parent_table")))
    cycle_nodes_df = nodes_on_loops(roots_df).withColumn("on_loop", lit(True))
    status = (
        when(col("depth") <= MAX_DEPTH, "ok")
        .when(col("depth") > MAX_DEPTH, "too_deep")
        .when(col("on_loop"), "in_cycle")
        .otherwise("below_cycle")
    )
    return roots_df.join(cycle_nodes_df, "node", "left").select(
        col("node").alias("table_name"), status.alias("status"), "root", "depth"
    )


def resolve_label_chains(
    metadata: Metadata, fallback_names: Sequence[str] = FALLBACK_LABEL_COLUMNS
) -> DataFrame:
    """Trace each table's label to its final table and column.

    A flagged reference column delegates the label to its target table. Label resolution follows
    only one such hop, so longer chains and cycles never produce a readable label.

    Returns:
        Columns ``table_name, status, hops, final_table, final_element``. The status is
        'labelled', 'no_label' or 'cycle'.
    """
    choices_df = materialize(choose_label_columns(metadata, None, fallback_names))
    edges_df = choices_df.where(~is_blank("target_table")).select(
        "table_name", "target_table"
    )
    known_df = metadata.known_tables()
    # Include unknown targets as terminal nodes.
    nodes_df = (
        known_df.union(edges_df.select("target_table"))
        .distinct()
        .join(edges_df, "table_name", "left")
    )
    roots_df = find_roots(materialize(nodes_df)).selectExpr(
        "node AS table_name",
        "depth AS hops",
        "root AS final_table",
        "root AS final_element",
    )
    status = (
        when(col("hops").isNull(), "cycle")
        .when(col("final_element").isNull(), "no_label")
        .otherwise("labelled")
    )
    return (
        look_up(
            roots_df, {"final_element": [choices_df.select("table_name", "element")]}
        )
        .join(known_df, "table_name", "left_semi")
        .select(
            "table_name", status.alias("status"), "hops", "final_table", "final_element"
        )
    )
