import pytest

from legible.operators import links
from legible.operators.cells import get_struct_fields
from legible.operators.routes import Route
from legible.profiling import columns, keys
from tests.examples import (
    REF_TYPE,
    DeclaredColumn,
    expect,
    frame,
    metadata,
    get_physical_plan,
    make_ref,
    rows,
)

PLAN = {name: [Route.direct("owner", "person", "name")] for name in ("ticket", "empty")}


@pytest.fixture(scope="module")
def tables(spark):
    owner_ids = ["p", "p", "nameless", "blank", "P", "", None]
    schema = f"sys_id string, sys_mod_count int, owner {REF_TYPE}"
    tickets = [
        (f"t{i}", 1, make_ref("person", owner_id))
        for i, owner_id in enumerate(owner_ids)
    ]
    people = [("p", "Ash"), ("nameless", None), ("blank", ""), ("unused", "Bo")]
    return {
        "ticket": frame(
            spark,
            schema,
            *tickets,
            tickets[0],
            ("t0", 0, make_ref("person", "outdated")),
        ),
        "empty": frame(spark, schema),
        "person": frame(spark, "sys_id string, name string", *people),
    }


def test_each_current_record_has_exactly_one_outcome(spark, tables):
    assert rows(keys.reference_outcomes(spark, tables, PLAN)) == expect(
        ("ticket", "owner", "person", 1, 2, 1, 3),
        ("empty", "owner", "person", 0, 0, 0, 0),
    )


def test_empty_and_case_mismatched_keys_are_dangling_references(spark, tables):
    dangling_df = keys.dangling_references(spark, tables, PLAN)
    assert rows(dangling_df, "missing_key", "reference_count") == expect(
        ("P", 1), ("", 1)
    )


def test_most_referenced_breaks_ties_by_id_and_limits_before_shuffle(spark, tables):
    ranking_df = keys.most_referenced(spark, tables, PLAN, top=2)
    assert "row_number(), 2, Partial" in get_physical_plan(ranking_df)
    assert rows(ranking_df) == expect(
        ("person", 1, "p", "Ash", 2, 1), ("person", 2, "blank", "", 1, 1)
    )


def test_empty_plan_produces_empty_profiles(spark, tables):
    for profile_fn in (
        keys.reference_outcomes,
        keys.dangling_references,
        keys.most_referenced,
    ):
        assert profile_fn(spark, tables, {"ticket": []}).isEmpty()


def test_ambiguous_label_detection_ignores_case_and_surrounding_spaces(spark):
    labels = ["ÉVA", " éva ", "éva", "éva", "é va", "éva\t", "", " ", None, None]
    records = [("t", str(i), label) for i, label in enumerate(labels)]
    records.append(("other", "0", "éva"))
    label_index_df = frame(
        spark, "table_name string, sys_id string, label string", *records
    )
    assert rows(keys.find_ambiguous_labels(label_index_df)) == expect(
        ("t", "éva", 4, 3, "0")
    )


def test_infer_targets_picks_most_key_matches_and_breaks_ties_by_name(spark, tables):
    table_metadata = metadata(spark, {}, DeclaredColumn("ticket", "owner", "person"))
    inferred_df = keys.infer_targets(
        table_metadata, {**tables, "contact": tables["person"]}
    )
    assert rows(inferred_df) == expect(
        ("ticket", "owner", 6, "contact", 3, 0.5, False),
        ("empty", "owner", 0, None, 0, None, False),
    )


def test_representative_links_include_columns_without_links(spark, tables):
    links_df = links.get_representative_links(spark, tables, get_struct_fields(tables))
    assert rows(links_df, "table_name", "usable_links", "linked_table") == expect(
        ("ticket", 9, "person"), ("empty", 0, None)
    )


def test_column_profile_counts_struct_with_null_field_as_non_null(spark):
    df = frame(
        spark, f"name string, size int, up {REF_TYPE}", (None, 1, make_ref("t", None))
    )
    assert rows(columns.profile_columns(df, earlier_columns=["name"])) == expect(
        ("name", 1, "string", False, 0),
        ("size", 2, "other", True, 1),
        ("up", 3, "struct", True, 1),
    )
