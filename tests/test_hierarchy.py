import random
from collections import Counter

import pytest

from legible.operators.hierarchy import find_roots, list_ancestors, nodes_on_loops
from legible.operators.record_chains import root_labels
from tests.examples import REF_TYPE, expect, frame, make_ref, rows


def tangle() -> dict[str, str | None]:
    """Build a graph with random edges, a deep chain, a star and a cycle whose tail is longer than any chain."""
    choice = random.Random(5).choice
    names = [f"n{i}" for i in range(30)]
    parents = {name: choice([*names, None, None, "gone", ""]) for name in names}
    parents |= {f"chain{i}": f"chain{i - 1}" for i in range(18)}
    parents |= {f"star{i}": "chain2" for i in range(10)}
    parents |= {f"tail{i}": f"tail{i + 1}" for i in range(80)} | {"tail80": "tail77"}
    return parents | {"self": "self"}


GRAPHS = {
    "tangle": tangle(),
    "only a loop": {"a": "b", "b": "c", "c": "d", "d": "c"},
    "empty": {},
}


def get_ancestor_path(parents: dict, start: str) -> list[str]:
    path = [start]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def nodes(spark, parents):
    return frame(spark, "id string, up string", *parents.items())


def assert_roots(spark, parents):
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    roots_df = find_roots(nodes(spark, parents))
    assert rows(roots_df, "node", "root", "depth") == Counter(
        (
            (node, None, None)
            if parents[path[-1]] in parents
            else (node, path[-1], len(path) - 1)
        )
        for node, path in paths.items()
    )
    assert rows(nodes_on_loops(roots_df)) == Counter(
        (node,) for node, path in paths.items() if parents[path[-1]] == node
    )


def assert_ancestors(spark, parents):
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    assert rows(list_ancestors(nodes(spark, parents))) == Counter(
        (node, level, path[level], level == len(path) - 1)
        for node, path in paths.items()
        for level in range(1, len(path))
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_roots_and_cycles_match_naive_traversal(spark, graph):
    assert_roots(spark, GRAPHS[graph])


@pytest.mark.parametrize("graph", GRAPHS)
def test_ancestors_match_naive_traversal(spark, graph):
    assert_ancestors(spark, GRAPHS[graph])


def test_traversal_handles_skewed_parent_without_broadcast_joins(spark, at_scale):
    parents = {f"leaf{i}": "hub" for i in range(9)}
    parents |= {"hub": "top", "top": None, "a": "b", "b": "a"}
    assert_roots(spark, parents)
    assert_ancestors(spark, parents)


def test_root_labels_distinguishes_rooted_broken_and_cyclic_chains(spark):
    tickets_df = frame(
        spark,
        f"sys_id string, sys_mod_count int, number string, parent {REF_TYPE}",
        ("top", 0, "T", make_ref("ticket", None)),
        ("child", 0, "C", make_ref("ticket", "loop")),
        ("child", 1, "C", make_ref("ticket", "top")),
        ("orphan", 0, None, make_ref("ticket", "")),
        ("loop", 0, "L", make_ref("ticket", "loop")),
    )
    assert rows(root_labels(tickets_df, "parent", "number")) == expect(
        ("top", "rooted", "top", "T", 0),
        ("child", "rooted", "top", "T", 1),
        ("orphan", "broken", "orphan", None, 0),
        ("loop", "cycle", None, None, None),
    )
