from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from legible.conventions import DELETION_CHANGES
from legible.frames import map_parallel
from legible.jobs.deletions import get_latest_deletions, remove_records
from legible.jobs.stages import Stages
from legible.operators.display import display_table, get_label_sources
from legible.operators.routes import Route
from legible.operators.versions import get_current_rows
from legible.plans.metadata import Metadata
from legible.plans.resolution import plan_routes
from tests.examples import (
    HELPDESK_SETTINGS,
    make_helpdesk_export,
    expect,
    frame,
    metadata,
    rows,
    measure_shuffle_bytes,
)

DELETION_LOG_SCHEMA = "table_name string, sys_id string, deleted_at timestamp_ntz"
EARLIER, UPDATED, LATER = (datetime(2025, month, 1) for month in (1, 2, 3))
ENTITIES = ["ticket", "person", "badge"]


def test_deletion_applies_to_its_table_and_all_ancestors(spark):
    table_metadata = metadata(
        spark, {"server": "device", "device": "thing", "thing": None}
    )
    entries = [
        ("server", "s", EARLIER),
        ("device", "s", LATER),
        ("unknown", "u", LATER),
    ]
    log_df = frame(
        spark,
        DELETION_LOG_SCHEMA,
        *entries * 2,
        (None, "s", LATER),
        ("server", "t", None),
    )
    assert rows(get_latest_deletions(log_df, table_metadata)) == expect(
        *entries, ("thing", "s", LATER)
    )


@pytest.mark.parametrize("keep_references", [False, True])
def test_incremental_delete_matches_full_refresh(spark, destination, keep_references):
    tables = make_helpdesk_export(spark)
    settings = replace(
        HELPDESK_SETTINGS, current_rows_only=True, keep_references=keep_references
    )
    plan = plan_routes(tables, settings)
    updated_on = expr(f"TIMESTAMP_NTZ '{UPDATED}'")

    def write_current_rows(name):
        destination.write(
            name,
            get_current_rows(tables[name]).withColumn("sys_updated_on", updated_on),
        )

    map_parallel(spark, write_current_rows, ENTITIES)
    Stages(destination, settings).store_display_tables(plan)

    log_df = frame(
        spark,
        DELETION_LOG_SCHEMA,
        ("person", "p2", UPDATED),
        ("person", "p1", EARLIER),
        ("ticket", "t2", LATER),
    )
    deletions_df = get_latest_deletions(log_df, Metadata.read(tables))
    expected_changes = expect(
        ("person", "p2", "deleted", None, None),
        ("ticket", "t2", "deleted", None, None),
        ("ticket", "t1", "cleared", "owner", "Bo"),
        ("ticket", "t1", "cleared", "badge", "Bo"),
    )
    assert (
        rows(remove_records(destination, ENTITIES, plan, deletions_df))
        == expected_changes
    )
    assert rows(remove_records(destination, ENTITIES, plan, deletions_df)) == expect()

    stored_tables = destination.tables()
    assert rows(stored_tables[DELETION_CHANGES]) == expected_changes
    assert rows(stored_tables["person"], "sys_id") == expect(("p1",))
    for name, routes in plan.items():
        rebuilt_df = display_table(
            stored_tables[name], routes, stored_tables, keep_references=keep_references
        )
        assert rows(stored_tables[f"{name}_display"]) == rows(rebuilt_df)
        assert get_label_sources(stored_tables[f"{name}_display"]) == get_label_sources(
            rebuilt_df
        )


def test_shuffles_full_rows_only_for_changed_records(spark, at_scale, destination):
    text_expr = " || ".join(f"sha2(string(id + {n}e6), 512)" for n in range(8))
    tickets_df = spark.range(2_000).selectExpr(
        "string(id) AS sys_id",
        "concat('T', id) AS number",
        "named_struct('link', '', 'value', string(id + 1)) AS parent",
        f"{text_expr} AS text",
        f"TIMESTAMP_NTZ '{UPDATED}' AS sys_updated_on",
    )
    destination.write("ticket", tickets_df)
    plan = {"ticket": [Route.direct("parent", "ticket", "number")]}
    Stages(destination, HELPDESK_SETTINGS).store_display_tables(plan)
    deletions_df = frame(spark, DELETION_LOG_SCHEMA, ("ticket", "7", LATER))

    def apply_deletions():
        assert rows(
            remove_records(destination, ["ticket"], plan, deletions_df)
        ) == expect(
            ("ticket", "7", "deleted", None, None),
            ("ticket", "6", "cleared", "parent", "T7"),
        )

    assert measure_shuffle_bytes(spark, apply_deletions) < 2_000 * 1_024 / 4
    assert rows(destination.read("ticket")) == rows(tickets_df.where("sys_id != '7'"))
    expected = (
        (str(n), None if n in (6, 1_999) else f"T{n + 1}")
        for n in range(2_000)
        if n != 7
    )
    assert rows(destination.read("ticket_display"), "sys_id", "parent") == expect(
        *expected
    )
