import pytest

from legible.operators.ordering import add_row_numbers
from legible.plans import discovery
from legible.plans.chains import find_inheritance_roots
from legible.plans.metadata import Metadata
from legible.settings import Settings
from tests.examples import (
    DeclaredColumn,
    dictionary,
    expect,
    metadata,
    registry,
    rows,
    session_setting,
)

DEEP_HIERARCHY = {f"t{i}": f"t{i + 1}" for i in range(12)} | {"t12": None}


@pytest.fixture(scope="module")
def shop(spark):
    return metadata(
        spark,
        dict(
            order="document", document="record", record=None, client="party", party=None
        ),
        DeclaredColumn("record", "author", "user"),
        DeclaredColumn("document", "archive", "vault"),
        DeclaredColumn("order", "payer", "client"),
        DeclaredColumn("order", "article", "product"),
        DeclaredColumn("order", None, "nameless"),
        DeclaredColumn("order", "broken", " "),
        DeclaredColumn("order", "tenant", "domain", field_type="domain_id"),
        DeclaredColumn("client", "region", "region"),
        DeclaredColumn("product", "maker", "company"),
        DeclaredColumn("vault", "keeper", "guard"),
    )


def collect_ordered_names(tables_df):
    sorted_rows = sorted(tables_df.select("position", "table_name").collect())
    assert [row.position for row in sorted_rows] == list(range(1, len(sorted_rows) + 1))
    return [row.table_name for row in sorted_rows]


def test_ancestors_stop_at_level_ten(spark):
    ancestors_df = metadata(spark, DEEP_HIERARCHY).ancestors(["t0"])
    assert rows(ancestors_df, "level", "ancestor") == expect(
        *((i, f"t{i}") for i in range(11))
    )


def test_ancestor_traversal_stops_at_invalid_registry_entries(spark):
    entries = [
        ("1", "dangling", "nowhere"),
        ("2", "under_empty", "3"),
        ("3", "", "5"),
        ("4", None, "5"),
        ("5", "twice", None),
        ("6", "twice", "1"),
    ]
    invalid_metadata = Metadata(
        registry(spark, *entries),
        dictionary(spark, DeclaredColumn("unregistered", "x")),
    )
    assert rows(invalid_metadata.ancestors(), "table_name", "level") == expect(
        ("dangling", 0), ("under_empty", 0), ("twice", 0), ("unregistered", 0)
    )


def test_inheritance_cycle_repeats_ancestors_but_deduplicates_references(spark):
    cyclic_metadata = metadata(
        spark, {"a": "b", "b": "a"}, DeclaredColumn("b", "owner", "user")
    )
    assert rows(cyclic_metadata.ancestors(["a"]), "level", "ancestor") == expect(
        *enumerate("abababababa")
    )
    assert rows(
        discovery.get_declared_references(cyclic_metadata), "table_name", "level"
    ) == expect(("a", 1), ("b", 0))


def test_inheritance_roots_flag_excessive_depth_and_cycles(spark):
    roots_df = find_inheritance_roots(
        metadata(spark, DEEP_HIERARCHY | {"own": "own", "below": "own"})
    )
    assert rows(
        roots_df.where("table_name IN ('t1', 't2', 't12', 'own', 'below')")
    ) == expect(
        ("t1", "too_deep", "t12", 11),
        ("t2", "ok", "t12", 10),
        ("t12", "ok", "t12", 0),
        ("own", "in_cycle", None, None),
        ("below", "below_cycle", None, None),
    )


def test_discovery_follows_one_hop_in_deterministic_order(shop):
    tables_df = discovery.discover_tables(shop, ["order", "client"])
    assert collect_ordered_names(tables_df) == [
        "order",
        "client",
        "nameless",
        "product",
        "vault",
        "user",
        "region",
    ]


def test_ancestors_come_after_all_targets(shop):
    tables_df = discovery.discover_with_parents(shop, ["client", "document"])
    assert collect_ordered_names(tables_df) == [
        "client",
        "document",
        "region",
        "vault",
        "user",
        "party",
        "record",
    ]
    assert rows(
        tables_df.where("position IN (2, 3, 6)"), "position", "origin"
    ) == expect((2, "base"), (3, "target"), (6, "ancestor"))


def test_discovery_retains_unknown_base_tables(shop):
    assert collect_ordered_names(discovery.discover_tables(shop, ["z", "party"])) == [
        "z",
        "party",
    ]


def test_exclusion_preserves_order_and_renumbers_positions(shop):
    required_df = discovery.get_required_tables(
        shop, Settings(("order",), ("product", "VAULT"))
    )
    assert collect_ordered_names(required_df) == [
        "order",
        "nameless",
        "client",
        "vault",
        "user",
    ]


def test_finds_new_tables_missing_from_manifest(shop):
    required_df = discovery.get_required_tables(shop, Settings(("document",)))
    manifest_df = discovery.ingestion_manifest(shop, Settings(("record", "client")))
    assert rows(discovery.find_new_tables(required_df, manifest_df)) == expect(
        ("document", 1, True), ("vault", 2, False)
    )
    assert discovery.find_new_tables(required_df, None).count() == 3


def test_transitive_discovery_prunes_excluded_tables(shop):
    assert rows(
        discovery.discover_transitive(shop, Settings(("order",), ("vault",)))
    ) == expect(
        ("order", 0, None),
        *((name, 1, "order") for name in ("client", "product", "nameless", "user")),
        ("region", 2, "client"),
        ("company", 2, "product"),
    )


def test_transitive_discovery_has_no_depth_limit_and_handles_cycles(spark):
    cyclic_metadata = metadata(
        spark,
        {},
        *(DeclaredColumn(f"t{i}", "next", f"t{(i + 1) % 11}") for i in range(11)),
    )
    tables_df = discovery.discover_transitive(cyclic_metadata, Settings(("t0",)))
    assert rows(tables_df, "table_name", "hops") == expect(
        *((f"t{i}", i) for i in range(11))
    )


@pytest.mark.parametrize("size", [0, 3, 1_000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    descending_df = spark.range(size).selectExpr("id", "-id AS turn")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = add_row_numbers(descending_df, "turn")
    assert rows(numbered_df, "id", "position") == expect(
        *((n, size - n) for n in range(size))
    )
