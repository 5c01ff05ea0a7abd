from datetime import date, datetime
from uuid import uuid4

import pytest

from legible.frames import open_tables
from legible.plans import labels
from legible.plans.chains import resolve_label_chains
from legible.plans.mapping import MAPPING_COLUMNS, build_display_mapping
from legible.plans.resolution import (
    get_field_statuses,
    plan_routes,
    get_resolvable_references,
)
from legible.settings import Settings
from legible.ticketing import SETTINGS, open_export_tables
from tests.examples import (
    REF_TYPE,
    DeclaredColumn,
    expect,
    frame,
    metadata,
    make_metadata_tables,
    make_ref,
    rows,
)

# Expected mapping row per table, excluding the table name. None means no row is expected.
EXPECTED = {
    "plain": (True, "title", False, None, False, None, "title"),
    "own_parent": (True, "title", False, None, None, None, "title"),
    "inherits_flag": (True, "title", True, "plain", None, None, "title"),
    "two_flags": None,
    "numeric": (True, "rank", False, None, None, None, "rank"),
    "named": (False, "name", False, None, False, None, "name"),
    "parent_name_wins": (False, "name", True, "named", False, None, "name"),
    "own_name_wins": (False, "name", False, None, False, None, "name"),
    "grandchild": (False, "number", True, "parent_name_wins", False, None, "number"),
    "unlabelled": (False, None, False, None, False, None, None),
    "chained": (True, "to", False, None, True, "named", "name"),
    "chained_twice": (True, "to", False, None, True, "chained", "to"),
    "chained_to_itself": (True, "to", False, None, True, "chained_to_itself", "to"),
    "chained_to_ambiguous": (True, "to", False, None, True, "two_flags", None),
    "never_linked": (True, "to", False, None, True, None, "to"),
}


@pytest.fixture(scope="module")
def zoo(spark):
    return metadata(
        spark,
        {
            "plain": None,
            "own_parent": "own_parent",
            "inherits_flag": "plain",
            "two_flags": "plain",
            "named": None,
            "parent_name_wins": "named",
            "own_name_wins": "named",
            "grandchild": "parent_name_wins",
        },
        DeclaredColumn("plain", "title", flagged=True),
        DeclaredColumn("own_parent", "title", flagged=True),
        DeclaredColumn("inherits_flag", "name"),
        DeclaredColumn("two_flags", "code", flagged=True, created=datetime(2025, 1, 1)),
        DeclaredColumn("numeric", "rank", flagged=True, created=datetime(2025, 1, 1)),
        DeclaredColumn("named", "name", flagged=None),
        DeclaredColumn("parent_name_wins", "number", created=datetime(2025, 1, 1)),
        DeclaredColumn("own_name_wins", "name"),
        DeclaredColumn("unlabelled", "Name"),
        DeclaredColumn("unlabelled", "name "),
        DeclaredColumn("chained", "to", "plain", flagged=True),
        DeclaredColumn("chained_twice", "to", "chained", flagged=True),
        DeclaredColumn("chained_to_itself", "to", "chained_to_itself", flagged=True),
        DeclaredColumn("chained_to_ambiguous", "to", "two_flags", flagged=True),
        DeclaredColumn("never_linked", "to", "unknown", flagged=True),
    )


@pytest.fixture(scope="module")
def stored(spark):
    def make_reference_df(*references):
        return frame(spark, f"to {REF_TYPE}", *zip(references))

    return {
        "plain": frame(spark, "title string"),
        "inherits_flag": frame(spark, "name string"),
        "numeric": frame(spark, "rank int"),
        # The target comes from the minimum valid link, not from the dictionary.
        "chained": make_reference_df(
            make_ref("plain", "1"), {"link": "a", "value": "1"}, make_ref("named", "1")
        ),
        "chained_twice": make_reference_df(make_ref("chained", "1")),
        "chained_to_itself": make_reference_df(make_ref("chained_to_itself", "1")),
        "chained_to_ambiguous": make_reference_df(make_ref("two_flags", "1")),
        "never_linked": make_reference_df(None, {"link": None, "value": "1"}),
    }


def test_mapping_applies_all_label_selection_rules(zoo, stored, either_size):
    mapping_df = build_display_mapping(zoo, stored)
    assert tuple(mapping_df.columns) == MAPPING_COLUMNS
    assert rows(mapping_df) == expect(
        *((name, *row) for name, row in EXPECTED.items() if row)
    )


def test_mapping_handles_unrequested_second_target_and_unknown_table(zoo, stored):
    assert rows(build_display_mapping(zoo, stored, ["chained", "unknown"])) == expect(
        ("chained", *EXPECTED["chained"]), ("unknown", *EXPECTED["unlabelled"])
    )


@pytest.mark.parametrize(
    ("names", "element"), [(["number", "name"], "number"), ([], None)]
)
def test_fallback_fields_are_configurable(zoo, names, element):
    fallback_df = labels.get_fallback_fields(zoo, ["parent_name_wins"], names)
    assert rows(fallback_df, "element") == expect((element,))


def test_nearest_flag_keeps_all_tables_and_searches_all_ancestors(zoo):
    labels_df = labels.choose_labels_by_nearest_flag(
        zoo, ["two_flags", "grandchild", "unlabelled"]
    )
    assert rows(labels_df) == expect(
        ("two_flags", "flag", "code", "two_flags", 0),
        ("grandchild", "fallback", "name", "named", 2),
        ("unlabelled", "none", None, None, None),
    )


def test_finds_label_changes_between_metadata_snapshots(zoo):
    assert rows(labels.find_label_changes(zoo.before(date(2025, 1, 1)), zoo)) == expect(
        ("numeric", "added", None, "rank"),
        ("two_flags", "dropped", "title", None),
        ("grandchild", "changed", None, "number"),
    )


def test_resolves_label_chains_transitively(zoo):
    assert rows(resolve_label_chains(zoo).where("hops IS DISTINCT FROM 0")) == expect(
        ("chained", "labelled", 1, "plain", "title"),
        ("chained_twice", "labelled", 2, "plain", "title"),
        ("chained_to_itself", "cycle", None, None, None),
        ("chained_to_ambiguous", "no_label", 1, "two_flags", None),
        ("never_linked", "no_label", 1, "unknown", None),
    )


def test_field_statuses_report_each_unresolved_reason(spark):
    cases = [
        ("base", "Fine", "good", "field_missing"),
        ("base", None, "good", "field_missing"),
        ("base", "text", "good", "not_struct"),
        ("base", "a", "ambiguous", "target_unmapped"),
        ("base", "a", "unlabelled", "no_label_column"),
        ("base", "a", "unstored", "target_missing"),
        ("base", "a", "chained", "second_target_missing"),
        ("parent", "a", "good", "resolved"),
        ("base", "fine", "good", "resolved"),
        ("base", "fine", "good_too", "shadowed"),
        ("parent", "fine", "also_good", "shadowed"),
    ]
    valid_targets = ["good", "good_too", "also_good"]
    table_metadata = metadata(
        spark,
        {"base": "parent", "parent": None},
        *(DeclaredColumn(*case[:3]) for case in cases),
        *(DeclaredColumn(name, "name") for name in [*valid_targets, "unstored"]),
        *(DeclaredColumn("ambiguous", name, flagged=True) for name in "xy"),
        DeclaredColumn("unlabelled", "x"),
        DeclaredColumn("chained", "to", flagged=True),
    )
    tables = dict.fromkeys(valid_targets, frame(spark, "name string"))
    tables["base"] = frame(spark, f"text string, a {REF_TYPE}, fine {REF_TYPE}")
    tables["chained"] = frame(spark, f"to {REF_TYPE}", (make_ref("unstored", "1"),))
    references_df = get_resolvable_references(table_metadata, ["base"])
    statuses_df = get_field_statuses(
        references_df, build_display_mapping(table_metadata, tables), tables
    )
    assert rows(statuses_df, "field", "target_table", "status") == expect(
        *(case[1:] for case in cases)
    )


@pytest.mark.parametrize(("depth", "fields"), [(1, ["own"]), (10, ["far", "own"])])
def test_routes_respect_depth_exclusions_and_discovery(spark, depth, fields):
    tables = make_metadata_tables(
        spark,
        {"base": "parent", "parent": "root", "root": None},
        DeclaredColumn("root", "far", "user"),
        DeclaredColumn("base", "own", "user"),
        DeclaredColumn("base", "secret", "vault"),
        DeclaredColumn("base", "tenant", "undiscovered", field_type="domain_id"),
        *(DeclaredColumn(name, "name") for name in ("user", "vault", "undiscovered")),
    )
    tables |= dict.fromkeys(
        ["user", "vault", "undiscovered"], frame(spark, "name string")
    )
    tables["base"] = frame(
        spark, f"far {REF_TYPE}, own {REF_TYPE}, secret {REF_TYPE}, tenant {REF_TYPE}"
    )
    plan = plan_routes(tables, Settings(("base",), ("vault",), inherit_depth=depth))
    assert [route.field for route in plan["base"]] == fields


def plan_with_job_count(spark, tables, settings):
    job_group = f"planning {uuid4()}"
    spark.sparkContext.setJobGroup(job_group, job_group)
    plan = plan_routes(tables, settings)
    spark.sparkContext.setJobGroup("", "")
    return plan, len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_planning_job_count_does_not_grow_with_table_count(spark):
    def count_planning_jobs(table_count: int) -> int:
        names = [f"t{i}" for i in range(table_count)]
        columns = (
            DeclaredColumn(name, field, name)
            for name in names
            for field in ("name", "up")
        )
        tables = make_metadata_tables(spark, dict.fromkeys(names, "t0"), *columns)
        tables |= dict.fromkeys(names, frame(spark, f"name string, up {REF_TYPE}"))
        plan, job_count = plan_with_job_count(spark, tables, Settings(tuple(names)))
        assert all(plan[name][0].target == name for name in names)
        return job_count

    # Adaptive execution may plan a stage or two differently from run to run.
    assert 0 < count_planning_jobs(40) <= count_planning_jobs(2) + 3


def test_planning_full_export_runs_at_most_12_jobs(spark, export):
    export_tables = open_export_tables(spark, export)
    assert (
        plan_with_job_count(
            spark, open_tables(spark, export_tables, export_tables), SETTINGS
        )[1]
        <= 12
    )
