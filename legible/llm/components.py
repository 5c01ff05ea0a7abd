"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from legible.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an edge list with two ID columns.

    Each component is identified by its smallest node, which has no output row. The edge count
    never grows, and even long chains converge in few iterations. Minima are aggregated before each
    shuffle, and adaptive query execution can split the one join that high-degree nodes skew.
    """
    id_columns = edges_df.columns
    edges_df = edges_df.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("parent")
    )
    edges_df = materialize(edges_df.where("node != parent"))
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("parent", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from the parent to the parent's smallest neighbour."""
    min_parents_df = edges_df.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined_df = edges_df.withColumnRenamed("parent", "via").join(
        min_parents_df, "via", "left"
    )
    return joined_df.select("node", coalesce("least", "via").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
    joined_df = edges_df.join(min_parents_df, "node")
    return joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, children)"
    )
    link_counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("parents") + F.max("children")).alias("ties")
    )
    return link_counts_df.where("ties > 1").count() == 0
