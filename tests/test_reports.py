"""Test reports and user-supplied mappings against manually calculated results."""

from datetime import date, datetime

import pytest

from legible.frames import map_parallel
from legible.operators.display import display_table
from legible.operators.routes import Hop, Route
from legible.plans.resolution import build_routes_from_mapping
from legible.reports import queries
from legible.sources.stores import FolderStore
from tests.examples import REF_TYPE, make_helpdesk_export, expect, frame, make_ref, rows

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15) for month in (1, 2, 3))


def to(key):
    return key and make_ref("any", key)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a sample export and return its path.

    Two groups share a name, as do two companies. Ticket t1 is closed in its second version.
    """
    lookup_schema = "sys_id string, name string"
    tables = {
        "sys_user": frame(spark, lookup_schema, ("u1", "Ash"), ("u2", None)),
        "sys_user_group": frame(
            spark, lookup_schema, ("g1", "Desk"), ("g2", "Desk"), ("g3", None)
        ),
        "core_company": frame(
            spark, lookup_schema, ("c1", "Acme"), ("c2", "Acme"), ("c3", "Former")
        ),
        "asmt_metric": frame(spark, lookup_schema, ("m1", "Speed"), ("m2", "Speed")),
        "task": frame(
            spark,
            f"""sys_id string, sys_mod_count int, state string, sys_class_name string,
                opened_at timestamp_ntz, assignment_group {REF_TYPE}, assigned_to {REF_TYPE},
                company {REF_TYPE}""",
            ("t1", 0, "new", "incident", JANUARY, to("g3"), None, to("c3")),
            ("t1", 1, "closed", "incident", JANUARY, to("g1"), None, to("c1")),
            *[("t2", 0, "new", "incident", MARCH, to("g1"), to("u2"), to("c2"))] * 2,
            ("t3", 0, "on_hold", "incident", FEBRUARY, to("g2"), to("gone"), None),
            ("t4", 0, "in_progress", "problem", MARCH, to("g3"), to("u1"), None),
            ("t5", 0, "new", "problem", None, None, None, None),
        ),
        "task_sla": frame(
            spark,
            f"""sys_id string, sys_mod_count int, stage string, has_breached boolean,
                end_time timestamp_ntz, task {REF_TYPE}""",
            ("s1", 0, "completed", True, JANUARY, to("t1")),
            ("s2", 0, "completed", None, JANUARY, to("t2")),
            ("s3", 0, "completed", True, JANUARY, to("t2")),
            ("s3", 1, "cancelled", True, JANUARY, to("t2")),
            ("s4", 0, "completed", False, MARCH, to("t3")),
            ("s5", 0, "completed", True, None, to("gone")),
        ),
        "asmt_assessment_instance": frame(
            spark,
            f"sys_id string, sys_mod_count int, task_id {REF_TYPE}",
            *[("i1", 0, to("t1")), ("i2", 0, to("t3")), ("i3", 0, None)],
        ),
        "asmt_metric_result": frame(
            spark,
            f"sys_id string, sys_mod_count int, actual_value int, instance {REF_TYPE}, metric {REF_TYPE}",
            ("r1", 0, 5, to("i1"), to("m1")),
            ("r2", 0, 3, to("i1"), to("m2")),
            ("r3", 0, 1, to("i2"), to("m1")),
            ("r4", 0, 5, to("i2"), to("m1")),
            ("r4", 1, -1, to("i2"), to("m1")),
            ("r5", 0, 2, to("i3"), to("gone")),
        ),
    }
    store = FolderStore(spark, str(tmp_path_factory.mktemp("export")))
    map_parallel(spark, lambda name: store.write(name, tables[name]), tables)
    return store.location


def test_backlog_by_group(spark, folder):
    assert rows(queries.backlog_by_group(spark, folder)) == expect(
        ("Desk", "incident", 2, 1, FEBRUARY), (None, "problem", 2, 1, MARCH)
    )


def test_sla_breaches_by_company(spark, folder):
    assert rows(queries.sla_breaches_by_company(spark, folder)) == expect(
        ("Acme", date(2025, 1, 1), 2, 1, 0.5),
        (None, date(2025, 3, 1), 1, 0, 0.0),
        (None, None, 1, 1, 1.0),
    )


def test_survey_scores_by_group(spark, folder):
    assert rows(queries.survey_scores_by_group(spark, folder)) == expect(
        ("Desk", "Speed", 3, 2, 3.0), (None, None, 1, 1, 2.0)
    )


def test_supplied_mapping_falls_back_to_display_value_when_element_is_null(spark):
    tables = make_helpdesk_export(spark)
    mapping_df = frame(
        spark,
        "`table` string, element string, reference_table_for_display_value string, "
        "display_value string",
        ("person", None, None, "sys_id"),
        ("badge", "holder", "person", "name"),
        ("vault", None, None, None),
    )
    target_by_field = {"owner": "person", "badge": "badge", "vault": "vault"}
    routes = build_routes_from_mapping("ticket", target_by_field, mapping_df, tables)
    assert routes == [
        Route("badge", (Hop("badge", "holder"), Hop("person", "name"))),
        Route.direct("owner", "person", "sys_id"),
    ]
    assert rows(
        display_table(tables["ticket"], routes, tables), "owner", "badge"
    ) == expect(("p1", "Bo"), ("p2", "Bo"), (None, None))
