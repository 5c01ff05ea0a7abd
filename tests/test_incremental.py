from datetime import datetime
from functools import partial

import pytest

from legible.jobs.deliveries import merge_by_period, merge_delivery
from legible.jobs.live_display import LiveDisplay, propagate_labels
from legible.operators.routes import Route
from legible.operators.versions import get_current_rows
from legible.sources import keyed_table
from legible.sources.keyed_table import KeyedTable
from legible.streaming.arrivals import read_parquet_stream
from legible.streaming.display import LateTargetResolver
from legible.ticketing import open_export_tables
from tests.examples import (
    REF_TYPE,
    expect,
    frame,
    make_ref,
    rows,
    session_setting,
    measure_shuffle_bytes,
)

TICKET_SCHEMA = f"sys_id string, sys_mod_count int, number string, parent {REF_TYPE}, owner {REF_TYPE}"
PERSON_SCHEMA = "sys_id string, name string"
ROUTES = [
    Route.direct("parent", "ticket", "number"),
    Route.direct("owner", "person", "name"),
]


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table to simulate a job restart."""
    return lambda: KeyedTable(spark, str(tmp_path / "table"), ["sys_id"])


def ticket(sys_id, version, number, parent=None, owner=None):
    return (
        sys_id,
        version,
        number,
        parent and make_ref("ticket", parent),
        owner and make_ref("person", owner),
    )


def test_upserts_match_dict_updates_across_compactions(spark, open_table, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGE_FOLDERS", 2)
    expected, unused_folder_counts = {}, []
    for step, keys in enumerate(
        [range(900), [1, 2], [2, 3], [3, 999], [1], range(500, 2000)]
    ):
        changes = {str(key): f"{step}:{hash((key, step))}" for key in keys}
        previous_df = open_table().read()
        previous_expected = dict(expected)
        open_table().upsert(frame(spark, PERSON_SCHEMA, *changes.items()).coalesce(1))
        expected |= changes
        assert rows(open_table().read()) == expect(*expected.items())
        assert previous_df is None or rows(previous_df) == expect(
            *previous_expected.items()
        )
        unused_folder_counts.append(len(open_table().unused_folders()))
    # Two small upserts rewrite nothing, a third compacts the changes, and a large one replaces the snapshot.
    assert unused_folder_counts == [0, 0, 0, 3, 3, 7]


def test_failed_upsert_leaves_table_and_progress_unchanged(spark, open_table):
    open_table().upsert(frame(spark, PERSON_SCHEMA, ("a", "Ash")), progress="first")
    failing_df = spark.range(1).selectExpr(
        "'a' AS sys_id", "string(raise_error('made-up')) AS name"
    )
    with pytest.raises(Exception, match="made-up"):
        open_table().upsert(failing_df, progress="second")
    with pytest.raises(ValueError, match="columns"):
        open_table().upsert(frame(spark, "sys_id string, name int", ("a", 1)))
    assert rows(open_table().read()) == expect(("a", "Ash"))
    assert open_table().progress() == "first"


def test_merge_resumes_after_restart_and_ignores_stale_versions(spark, open_table):
    export_df = frame(
        spark,
        "sys_id string, sys_mod_count int, name string, exported_at timestamp_ntz",
        ("a", 2, "a2", datetime(2025, 3, 31, 23, 59, 59, 999999)),
        ("b", 1, "b1", datetime(2025, 1, 1)),
        ("a", 1, "late", datetime(2025, 4, 1)),
        ("b", 2, "b2", datetime(2026, 1, 1)),
        ("b", 3, None, datetime(2026, 1, 2)),
    )
    assert (
        merge_by_period(open_table(), export_df.where("exported_at < '2025-04-01'"))
        == 1
    )
    assert merge_by_period(open_table(), export_df) == 2
    assert merge_by_period(open_table(), export_df) == 0
    merge_delivery(open_table(), export_df)
    assert rows(open_table().read().drop("exported_at")) == expect(
        ("a", 2, "a2"), ("b", 3, None)
    )


def test_merges_rows_added_to_processed_period(spark, open_table):
    exported_at = datetime(2025, 2, 1)
    schema = "sys_id string, sys_mod_count int, exported_at timestamp_ntz"
    export_df = frame(
        spark,
        schema,
        ("a", 0, exported_at),
        ("at that moment", 0, exported_at),
        ("undated", 0, None),
    )
    merge_by_period(open_table(), export_df.where("sys_id = 'a'"))
    assert merge_by_period(open_table(), export_df) == 2
    assert rows(open_table().read()) == rows(export_df)


def test_partial_then_full_export_merges_all_records(spark, export, open_table):
    tickets_df = open_export_tables(spark, export)["task"].select(
        "sys_id", "sys_mod_count", "exported_at"
    )
    merge_by_period(open_table(), tickets_df.where("sys_id < '8'"), "year")
    merge_by_period(open_table(), tickets_df, "year")
    assert rows(open_table().read()) == rows(get_current_rows(tickets_df))


def test_compaction_skips_large_change_folder(spark, open_table, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGE_FOLDERS", 2)
    for row_count in (5000, 1000, 1, 1):
        open_table().upsert(
            spark.range(row_count, numPartitions=1).selectExpr(
                "md5(string(id)) sys_id", "id"
            )
        )
    assert spark.read.parquet(*open_table().unused_folders()).count() == 2


def test_stored_rows_are_relabelled_when_their_target_changes(
    spark, open_table, either_size
):
    lookup_tables = {"person": frame(spark, PERSON_SCHEMA, ("p", "Ash"))}
    first_batch = [
        ticket("a", 0, "A"),
        ticket("b", 0, "B", "a", "p"),
        ticket("c", 1, "C", "late"),
    ]
    second_batch = [
        ticket("a", 1, None),
        ticket("late", 0, "L", "b"),
        ticket("c", 0, "outdated"),
    ]
    LiveDisplay("ticket", open_table(), ROUTES).merge(
        frame(spark, TICKET_SCHEMA, *first_batch), lookup_tables
    )

    live_display = LiveDisplay("ticket", open_table(), ROUTES)
    assert rows(
        live_display.merge(frame(spark, TICKET_SCHEMA, *second_batch), lookup_tables)
    ) == expect(("b", "parent", "a", "A", None), ("c", "parent", "late", None, "L"))
    assert live_display.merge(
        frame(spark, TICKET_SCHEMA, *second_batch), lookup_tables
    ).isEmpty()
    assert rows(live_display.table.read().drop("parent_key", "owner_key")) == expect(
        ("a", 1, None, None, None),
        ("b", 0, "B", None, "Ash"),
        ("c", 1, "C", "L", None),
        ("late", 0, "L", "B", None),
    )


def test_renames_and_deletes_propagate_only_to_referencing_rows(
    spark, open_table, destination
):
    owners = ["renamed", "namesake", "removed", "dangling", None]
    ticket_rows = (
        ticket(str(index), 0, "T", None, owner) for index, owner in enumerate(owners)
    )
    tickets_df = frame(spark, TICKET_SCHEMA, *ticket_rows)
    live_display = LiveDisplay("ticket", open_table(), ROUTES)
    live_display.merge(
        tickets_df,
        {"person": frame(spark, PERSON_SCHEMA, *((key, "Ash") for key in owners[:3]))},
    )

    updated_tables = {
        "person": frame(
            spark, PERSON_SCHEMA, ("renamed", "Ashley"), ("namesake", "Ash")
        )
    }
    propagate_labels(live_display, updated_tables, destination)
    assert rows(destination.read("ticket_label_changes")) == expect(
        ("0", "owner", "renamed", "Ash", "Ashley"),
        ("2", "owner", "removed", "Ash", None),
    )
    assert rows(live_display.table.read(), "sys_id", "owner") == expect(
        *zip("01234", ["Ashley", "Ash", None, None, None])
    )


def make_ticket_chain(spark, count, version):
    """Build a chain of tickets, each the parent of the next, with 50 tickets per owner."""
    return spark.range(count).selectExpr(
        "md5(string(id)) AS sys_id",
        f"{version} AS sys_mod_count",
        "string(id) AS number",
        "struct('' AS link, if(id = 0, 'late', md5(string(id - 1))) AS value) AS parent",
        "struct('' AS link, string(id DIV 50) AS value) AS owner",
    )


def test_small_changes_do_not_shuffle_large_table(spark, open_table, destination):
    people_df = spark.range(1000).selectExpr(
        "string(id) AS sys_id", "md5(string(id)) AS name"
    )
    live_display = LiveDisplay("ticket", open_table(), ROUTES)

    def measure_merge_shuffle(tickets_df):
        return measure_shuffle_bytes(
            spark, lambda: live_display.merge(tickets_df, {"person": people_df})
        )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        assert measure_merge_shuffle(make_ticket_chain(spark, 50_000, 0)) > 1_000_000
        assert (
            measure_merge_shuffle(frame(spark, TICKET_SCHEMA, ticket("late", 0, "K")))
            < 10_000
        )
        # These changes remain uncompacted and far exceed the broadcast threshold.
        measure_merge_shuffle(make_ticket_chain(spark, 10_000, 1))
        assert live_display.table.unused_folders() == []
        assert (
            measure_merge_shuffle(frame(spark, TICKET_SCHEMA, ticket("late", 1, "L")))
            < 10_000
        )

        renamed_df = frame(spark, PERSON_SCHEMA, ("0", "Ashley"))
        updated_tables = {"person": people_df.where("sys_id != '0'").union(renamed_df)}
        propagate_rename = partial(
            propagate_labels,
            live_display,
            updated_tables,
            destination,
            {"person": renamed_df},
        )
        assert measure_shuffle_bytes(spark, propagate_rename) < 50_000
    assert rows(live_display.table.read().where("number = '0'"), "parent") == expect(
        ("L",)
    )
    assert live_display.table.read().where("owner = 'Ashley'").count() == 50


def test_small_batch_of_late_targets_shuffles_neither_table(spark, tmp_path):
    resolver = LateTargetResolver(spark, str(tmp_path / "tables"), "parent", "number")

    def measure_stream_shuffle(tickets_df):
        tickets_df.write.mode("append").parquet(str(tmp_path / "arrivals"))
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "arrivals"), tickets_df.schema
        )
        start_query = partial(
            resolver.start, stream_df, stream_df, str(tmp_path / "state")
        )
        return measure_shuffle_bytes(spark, lambda: start_query().awaitTermination())

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        assert measure_stream_shuffle(make_ticket_chain(spark, 50_000, 0)) > 1_000_000
        measure_stream_shuffle(make_ticket_chain(spark, 10_000, 1))
        assert (
            measure_stream_shuffle(frame(spark, TICKET_SCHEMA, ticket("late", 0, "L")))
            < 10_000
        )
    assert rows(resolver.read().where("ref_key = 'late'"), "label") == expect(("L",))
