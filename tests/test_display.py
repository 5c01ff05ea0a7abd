import re

import pytest

from legible.operators.display import (
    display_table,
    flatten_display_table,
    get_label_sources,
    replace_references_with_labels,
)
from legible.operators.label_index import label_index, resolve_labels_by_link
from legible.operators.lists import resolve_list
from legible.operators.routes import Hop, Route, resolve_records, build_label_lookup
from legible.operators.versions import (
    get_current_rows,
    get_newer_rows,
    require_unique_ids,
)
from tests.examples import (
    REF_TYPE,
    make_helpdesk_export,
    expect,
    frame,
    get_physical_plan,
    make_ref,
    rows,
)

OWNER_ROUTE = Route.direct("owner", "person", "name")
BADGE_ROUTE = Route("badge", (Hop("badge", "holder"), Hop("person", "name")))
VERSIONED_SCHEMA = "sys_id string, sys_mod_count int, name string"


@pytest.fixture(scope="module")
def tables(spark):
    return make_helpdesk_export(spark)


def test_labels_replace_references_in_place(tables):
    display_df = display_table(tables["ticket"], [BADGE_ROUTE, OWNER_ROUTE], tables)
    assert display_df.columns == tables["ticket"].columns
    assert get_label_sources(display_df) == {
        "owner": "person.name",
        "badge": "badge.holder > person.name",
    }
    assert rows(flatten_display_table(display_df)) == expect(
        ("t1", "T1", "Ash", "Bo", "v1", 0),
        ("t1", "T1", "Bo", "Bo", "v1", 1),
        ("t2", "T2", None, None, None, 0),
    )


def test_versioned_target_causes_join_fanout_unless_current_only(spark, tables):
    notes_df = frame(
        spark, f"sys_id string, about {REF_TYPE}", ("n1", make_ref("ticket", "t1"))
    )
    routes = [Route.direct("about", "ticket", "sys_mod_count")]
    assert rows(display_table(notes_df, routes, tables)) == expect(("n1", 0), ("n1", 1))
    assert rows(display_table(notes_df, routes, tables, current=True)) == expect(
        ("n1", 1)
    )


def test_keep_references_adds_separate_label_columns(tables):
    display_df = display_table(
        tables["ticket"], [OWNER_ROUTE], tables, keep_references=True
    )
    assert display_df.columns == [*tables["ticket"].columns, "owner_display"]
    assert rows(display_df, "owner.value", "owner_display") == expect(
        ("p1", "Ash"), ("p2", "Bo"), ("gone", None)
    )
    assert rows(replace_references_with_labels(display_df)) == rows(
        display_table(tables["ticket"], [OWNER_ROUTE], tables)
    )


def test_existing_display_column_is_never_overwritten(tables):
    base_df = tables["ticket"].withColumnRenamed("number", "owner_display")
    display_df = display_table(base_df, [OWNER_ROUTE], tables)
    assert rows(display_df, "owner_display") == expect(("T1",), ("T1",), ("T2",))
    with pytest.raises(ValueError, match="owner_display"):
        display_table(base_df, [OWNER_ROUTE], tables, keep_references=True)


def test_tenant_column_is_parsed_as_json_only_for_string_type(spark, tables):
    string_df = frame(spark, "sys_domain string", ('{"value":"g1"}',), ("global",))
    assert rows(display_table(string_df, [], tables)) == expect(("g1",), (None,))
    struct_df = frame(spark, f"sys_domain {REF_TYPE}", (make_ref("team", "g1"),))
    route = Route.direct("sys_domain", "team", "name")
    assert rows(display_table(struct_df, [route], tables)) == expect(("Night shift",))


def test_reference_typed_label_remains_a_struct(tables):
    display_df = display_table(
        tables["ticket"], [Route.direct("badge", "badge", "holder")], tables
    )
    assert rows(display_df, "badge.value") == expect(("p2",), ("p2",), (None,))


def test_string_keys_join_to_integer_ids_without_cast_errors(spark):
    base_df = frame(
        spark,
        f"room {REF_TYPE}",
        (make_ref("room", "7"),),
        (make_ref("room", "attic"),),
    )
    lookup_tables = {"room": frame(spark, "sys_id int, name string", (7, "Lab"))}
    display_df = display_table(
        base_df, [Route.direct("room", "room", "name")], lookup_tables
    )
    assert rows(display_df) == expect(("Lab",), (None,))


def test_lookup_scan_is_pruned_to_id_and_label_columns(spark, export):
    sla_df = spark.read.parquet(f"{export}/task_sla.parquet")
    plan = get_physical_plan(build_label_lookup(sla_df, "task", as_key=True))
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert read_schemas == ["struct<sys_id:string,task:struct<value:string>>"]


def test_dotted_paths_resolve_against_current_rows(tables, either_size):
    route = Route.dotted("owner.boss.name", {"owner": "person", "boss": "person"})
    resolved_df = resolve_records(tables["ticket"], {"chief": route}, tables)
    assert rows(resolved_df, "sys_id", "chief") == expect(("t1", "Ash"), ("t2", None))


@pytest.mark.parametrize("path", ["name", "owner.team.name"])
def test_dotted_path_requires_a_target_for_each_reference(path):
    with pytest.raises(ValueError, match=path):
        Route.dotted(path, {"owner": "person"})


def test_deduplicates_to_latest_version_and_preserves_nulls(spark):
    df = frame(
        spark,
        VERSIONED_SCHEMA,
        ("a", 2, None),
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 0, "x"),
    )
    assert rows(get_current_rows(df)) == expect(("a", 2, None), ("b", 0, "x"))
    assert "partial_max_by" in get_physical_plan(get_current_rows(df))
    require_unique_ids(get_current_rows(df))
    with pytest.raises(ValueError, match="'a' comes 3 times"):
        require_unique_ids(df)


def test_get_newer_rows_returns_only_new_records_and_higher_versions(spark):
    existing_df = frame(
        spark, VERSIONED_SCHEMA, ("a", 2, "a2"), ("b", 2, "b2"), ("c", 2, "c2")
    )
    incoming_df = frame(
        spark,
        VERSIONED_SCHEMA,
        ("a", 1, "a1"),
        ("b", 2, "b2"),
        ("c", 3, None),
        ("d", 0, "d0"),
    )
    assert rows(get_newer_rows(incoming_df, existing_df)) == expect(
        ("c", 3, None), ("d", 0, "d0")
    )


def test_resolve_list_preserves_order_duplicates_and_unmatched_entries(spark, tables):
    watchers_df = frame(
        spark,
        "sys_id string, watchers string",
        ("a", " p2,,p1 ,x@example.invalid,p2"),
        ("b", " , "),
        ("c", None),
    )
    assert rows(
        resolve_list(watchers_df, "watchers", tables["person"], "name")
    ) == expect(("a", 4, 3, "Bo, Ash, x@example.invalid, Bo"), ("b", 0, 0, ""))


@pytest.mark.parametrize(
    ("second", "label"),
    [
        ([Hop("person", "name")], "Bo"),
        ([Hop("person", "boss")], None),
        ([Hop("person", None)], None),
        ([Hop("nowhere", "name")], None),
        ([], None),
    ],
)
def test_label_index_follows_one_reference_to_a_scalar_value(
    spark, tables, second, label
):
    index_df = label_index(spark, tables, {"badge": (Hop("badge", "holder"), *second)})
    assert rows(index_df) == expect(("badge", "b1", "holder", label))


def test_polymorphic_references_resolve_target_table_from_link(spark, tables):
    hops = {name: (Hop(name, "name"),) for name in ("person", "team")}
    targets = [
        ("person", "p1"),
        ("team", "g1"),
        ("team", "p1"),
        ("site", "p1"),
        ("team", None),
    ]
    base_df = frame(
        spark,
        f"sys_id int, thing {REF_TYPE}",
        *enumerate(make_ref(*target) for target in targets),
    )
    resolved_df = resolve_labels_by_link(
        base_df, "thing", label_index(spark, tables, hops)
    )
    assert rows(resolved_df, "sys_id", "status", "label") == expect(
        (0, "found", "Ash"),
        (1, "found", "Night shift"),
        (2, "dangling", None),
        (3, "no_table", None),
        (4, "no_key", None),
    )
