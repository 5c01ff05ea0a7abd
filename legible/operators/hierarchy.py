"""Cycle-safe traversal of parent-child hierarchies of any depth.

Both traversals use pointer jumping, so a chain of depth *d* takes about log *d* jobs. Each
iteration processes only the unfinished paths and is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from legible.frames import fits_broadcast, union_all
from legible.operators.lookups import look_up
from legible.sources.scratch import leaves_only_its_result, materialize_with_counts

# With broadcast joins, several jumps per iteration are cheaper than launching another job.
_MAX_JUMPS_WITHOUT_SHUFFLE = 7


@leaves_only_its_result
def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each node by following parent pointers.

    Args:
        nodes: Two string columns: a unique node id and its parent. A node is a root if its parent
            is null or not in ``nodes``. The DataFrame is read more than once.

    Returns:
        ``node, root, depth, stopped_at``. If a path enters a cycle, root and depth are null and
        ``stopped_at`` is the last node reached. All such paths have the same number of steps.
    """
    nodes = nodes.toDF("node", "parent")
    edges = look_up(nodes, {"parent": [nodes.selectExpr("node", "node AS parent")]})
    paths = edges.selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        "if(parent IS NULL, 0L, 1L) AS steps",
        "parent IS NULL AS ended",
    )
    completed = []
    while True:
        paths, counts = materialize_with_counts(
            paths, ended="count_if(ended)", all="count(*)"
        )
        completed.append(paths.where("ended"))
        paths = paths.where("NOT ended")
        # Each iteration completes at least the shortest acyclic path, so stop if none completed.
        if counts["ended"] in (0, counts["all"]):
            break
        jumps = union_all([paths, *completed]).selectExpr(
            "node", "struct(reached, steps, ended)"
        )
        for _ in range(_MAX_JUMPS_WITHOUT_SHUFFLE if fits_broadcast(jumps) else 1):
            paths = look_up(paths, {"reached": [jumps]}).selectExpr(
                "node",
                "reached.reached",
                "steps + reached.steps AS steps",
                "reached.ended",
            )
    return union_all([paths, *completed]).selectExpr(
        "node",
        "if(ended, reached, NULL) AS root",
        "CAST(if(ended, steps, NULL) AS INT) AS depth",
        "if(ended, NULL, reached) AS stopped_at",
    )


@leaves_only_its_result
def nodes_on_loops(roots: DataFrame) -> DataFrame:
    """Return each ``node`` from ``find_roots`` that is on a cycle, not just leading into one.

    Nodes that are not the endpoint of any path are pruned until every path has a unique endpoint.
    """
    paths = roots.where("root IS NULL").select("node", "stopped_at")
    while True:
        endpoints = paths.selectExpr("stopped_at AS node").distinct()
        paths, counts = materialize_with_counts(
            paths.join(endpoints, "node", "left_semi"),
            nodes="count(*)",
            stops="count(DISTINCT stopped_at)",
        )
        if counts["nodes"] == counts["stops"]:
            return paths.select("node")
        paths = look_up(paths, {"stopped_at": [paths]})


@leaves_only_its_result
def list_ancestors(nodes: DataFrame) -> DataFrame:
    """Return ``node, level, ancestor, is_last`` for every ancestor, with the parent at level 1.

    ``nodes`` has the same format as in ``find_roots``. Traversal also stops before revisiting a
    node, including the starting node, so each node-ancestor pair is unique.
    """
    nodes = nodes.toDF("node", "ancestor")
    edges = look_up(nodes, {"ancestor": [nodes.selectExpr("node", "node AS ancestor")]})
    new_pairs = edges.where("ancestor != node").selectExpr(
        "node", "1 AS level", "ancestor"
    )
    layers, max_level = [], 1
    while True:
        new_pairs, counts = materialize_with_counts(
            new_pairs, open=f"count_if(level = {max_level})"
        )
        layers.append(new_pairs)
        ancestors = union_all(layers)
        if not counts["open"]:
            break
        # Extend each path with the known ancestors of its farthest ancestor.
        frontier = new_pairs.where(col("level") == max_level).selectExpr(
            "node", "ancestor AS onward"
        )
        new_pairs = (
            look_up(
                frontier,
                {"onward": [ancestors.selectExpr("node", "struct(level, ancestor)")]},
            )
            .selectExpr(
                "node", f"{max_level} + onward.level AS level", "onward.ancestor"
            )
            .where("ancestor != node")
            .join(ancestors, ["node", "ancestor"], "left_anti")
        )
        max_level *= 2
    depths = ancestors.groupBy("node").agg(F.max("level"))
    return look_up(
        ancestors.selectExpr("*", "node AS height"), {"height": [depths]}
    ).selectExpr("node", "level", "ancestor", "level = height AS is_last")
