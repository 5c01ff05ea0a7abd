import itertools
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from legible.audits.acceptance import Acceptance
from legible.audits.metadata import detect_dictionary_drift, find_metadata_issues
from legible.audits.records import duplicate_keys, diff_inherited_rows, link_consistency
from legible.conventions import MAPPING
from legible.operators.display import display_table
from legible.operators.routes import Route
from legible.plans.metadata import Metadata
from tests.examples import (
    HELPDESK_SETTINGS,
    REF_TYPE,
    DeclaredColumn,
    make_helpdesk_export,
    dictionary,
    expect,
    frame,
    make_ref,
    registry,
    rows,
)

OWNER_ROUTE = Route.direct("owner", "person", "name")


@pytest.fixture(scope="module")
def botched(spark):
    """Return acceptance audits for a deliberately invalid destination.

    It has an empty person table, an excluded table, a mapping with the wrong schema,
    and one partially resolved display table.
    """
    tables = make_helpdesk_export(spark)
    duplicated_lookups = {"person": tables["person"].union(tables["person"])}
    tables["ticket_display"] = display_table(
        tables["ticket"], [OWNER_ROUTE], duplicated_lookups
    )
    tables["person"] = tables["person"].limit(0)
    tables[MAPPING] = frame(spark, "table string", ("ticket",))
    return Acceptance(spark, tables, HELPDESK_SETTINGS)


def test_ingestion_audit_fails_on_empty_and_excluded_tables(botched):
    assert rows(botched.ingestion()) == expect(
        ("ticket", "present", True, 3, True),
        ("person", "present", True, 0, False),
        ("vault", "absent", True, 1, False),
    )


def test_mapping_audit_fails_on_schema_mismatch(botched):
    assert rows(botched.mapping()) == expect(
        ("ticket", True, 1, False, False), ("person", False, 1, False, False)
    )


def test_row_count_audit_fails_on_join_fanout_and_missing_display_tables(botched):
    assert rows(botched.row_counts()) == expect(
        ("ticket", True, 3, 5, 2, False), ("person", False, 0, None, None, False)
    )


def test_reports_unresolved_reference_columns(botched):
    assert rows(botched.resolved_columns()) == expect(
        ("ticket", 3, 1, 3, "badge,vault", False),
        ("person", 2, 0, 2, "boss,team", False),
    )


def test_match_rate_audit_fails_when_label_count_exceeds_key_count(botched):
    assert rows(
        botched.match_rate().where("field IN ('owner', 'badge', 'boss')")
    ) == expect(
        ("ticket", "owner", 3, 4, 4 / 3 * 100, False, False),
        ("ticket", "badge", 2, 4, 200.0, False, False),
        ("person", "boss", 0, 0, 100.0, False, True),
    )


def test_empty_destination_reports_failures_without_raising(spark):
    results_df = Acceptance(spark, {}, HELPDESK_SETTINGS).verdicts()
    assert rows(results_df) == expect(
        ("audit_ingestion", 3, 2, 0, "person,ticket", False),
        ("audit_mapping", 2, 2, 0, "person,ticket", False),
        ("audit_row_counts", 2, 2, 0, "person,ticket", False),
        ("audit_resolved_columns", 2, 2, 0, "person,ticket", False),
        ("audit_match_rate", 0, 0, 0, "", True),
    )


def test_audits_respect_current_rows_only_and_keep_references(spark):
    tables = make_helpdesk_export(spark)
    tables["ticket_display"] = display_table(
        tables["ticket"], [OWNER_ROUTE], tables, current=True, keep_references=True
    )
    settings = replace(
        HELPDESK_SETTINGS,
        base_tables=("ticket",),
        current_rows_only=True,
        keep_references=True,
    )
    audits = Acceptance(spark, tables, settings)
    assert rows(audits.row_counts()) == expect(("ticket", True, 2, 2, 0, True))
    # A match rate of exactly 50% does not trigger a warning.
    assert rows(audits.match_rate().where("field = 'owner'")) == expect(
        ("ticket", "owner", 2, 1, 50.0, False, True)
    )


def test_detects_each_metadata_issue_type(spark):
    tables = [
        ("1", "sound", ""),
        ("2", "twice", None),
        ("3", "twice", "9"),
        ("4", "orphan", "9"),
    ]
    columns = [
        DeclaredColumn("sound", "up", "sound", flagged=True),
        DeclaredColumn("sound", " ", "nowhere"),
        DeclaredColumn(None, "x", "nowhere"),
        DeclaredColumn("stray", "a", flagged=True),
        DeclaredColumn("stray", "a", "nowhere", flagged=True, field_type="list"),
        DeclaredColumn("stray", "b", field_type="reference"),
    ]
    issues_df = find_metadata_issues(
        Metadata(registry(spark, *tables), dictionary(spark, *columns))
    )
    assert rows(issues_df) == expect(
        ("twice", "registered_twice", None),
        ("orphan", "dangling_parent", None),
        ("stray", "unregistered", None),
        ("stray", "several_flags", None),
        ("stray", "declared_twice", "a"),
        ("stray", "unknown_target", "a"),
        ("stray", "missing_target", "b"),
    )


def test_detects_each_schema_drift_type(spark):
    people_df = frame(
        spark,
        f"extra int, boss string, team {REF_TYPE}",
        (1, None, make_ref("team", None)),
    )
    drift_df = detect_dictionary_drift(
        Metadata.read(make_helpdesk_export(spark)), {"person": people_df}
    )
    assert rows(drift_df.drop("table_name")) == expect(
        ("extra", "undeclared", 1),
        ("name", "not_stored", None),
        ("boss", "not_struct", 0),
        ("team", "not_reference", 1),
    )


def test_duplicate_keys_match_brute_force(spark):
    choose = random.Random(3).choice
    versions = [-1, 0, 1, 2, 65_535, 65_536, 2**31 - 1]
    export_times = [datetime(2025, 1, day) for day in (1, 2, 3)]
    ids = [str(number) for number in range(150)]
    input_rows = sorted(
        (choose(ids), choose(versions), choose(export_times)) for _ in range(400)
    )

    expected = Counter()
    for key, group in itertools.groupby(input_rows, lambda row: row[0]):
        records = list(group)
        n_versions = len({version for _, version, _ in records})
        out_of_order = any(
            a[1] < b[1] and a[2] > b[2] for a in records for b in records
        )
        if len(records) > 1:
            expected[
                "t",
                key,
                len(records),
                n_versions,
                len(records) - n_versions,
                out_of_order,
            ] = 1
    export_df = frame(
        spark,
        "sys_id string, sys_mod_count int, exported_at timestamp_ntz",
        *input_rows,
    )
    assert rows(duplicate_keys({"t": export_df})) == expected


def test_link_consistency_returns_first_matching_verdict(spark):
    references = {
        "no_key": {"link": None, "value": ""},
        "no_link": {"link": "h/person/1", "value": "1"},
        "other_table": {"link": "h/table/team/2", "value": "1"},
        "other_id": {"link": "h/table/person/21", "value": "1"},
        "ok": make_ref("person", "1"),
        "not counted": None,
    }
    tickets_df = frame(spark, f"sys_id string, owner {REF_TYPE}", *references.items())
    results_df = link_consistency(
        spark, {"ticket": tickets_df}, {"ticket": [OWNER_ROUTE]}
    )
    assert rows(results_df, "verdict", "example_id") == expect(
        *((name, name) for name, reference in references.items() if reference)
    )


def test_diffs_child_table_against_current_parent_rows_of_same_class(spark):
    schema = f"sys_id string, sys_mod_count int, sys_class_name string, state string, owner {REF_TYPE}"
    matching_row = ("alike", 0, "bug", None, None)
    child_rows = [
        matching_row,
        ("moved", 0, "bug", "new", None),
        ("apart", 1, "bug", "new", make_ref("p", "1")),
    ]
    parent_rows = [
        ("alike", 0, "bug", None, make_ref("p", None)),
        ("moved", 0, "bug", "new", None),
        ("moved", 1, "wish", "new", None),
        ("apart", 0, "bug", None, make_ref("p", "2")),
        ("only here", 3, "bug", None, None),
    ]
    diff_df = diff_inherited_rows(
        frame(spark, schema, *child_rows),
        frame(spark, schema, *parent_rows),
        "bug",
        ["owner", "state"],
    )
    assert rows(diff_df) == expect(
        ("moved", None, 0, None),
        ("apart", "owner,state", 1, 0),
        ("only here", None, None, 3),
    )
