"""Test streaming jobs with multiple micro-batches, a restart and a replay of the last batch."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from legible.jobs.live_display import LiveDisplay
from legible.operators.routes import Route
from legible.sources.keyed_table import KeyedTable
from legible.streaming import arrivals, display, match_rate
from tests.examples import REF_TYPE, expect, frame, make_ref, rows

TICKET_SCHEMA = (
    f"sys_id string, sys_mod_count int, owner {REF_TYPE}, sys_updated_on timestamp_ntz"
)
PERSON_SCHEMA = "sys_id string, sys_mod_count int, name string"
OWNER_ROUTES = [Route.direct("owner", "person", "name")]


class LandingFolder:
    """A Parquet landing directory, streamed one file per micro-batch."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, *records: tuple) -> None:
        batch_df = frame(self.spark, self.schema, *records).coalesce(1)
        batch_df.write.mode("append").parquet(self.folder)

    def stream(self):
        schema = StructType.fromDDL(self.schema)
        return arrivals.read_parquet_stream(
            self.spark, self.folder, schema, files_per_batch=1
        )


def ticket(sys_id, version, owner_id, day=1):
    return sys_id, version, make_ref("person", owner_id), datetime(2025, 1, day, 23, 59)


@pytest.fixture
def tickets(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "tickets", TICKET_SCHEMA)


@pytest.fixture
def people(spark):
    return {
        "person": frame(
            spark, PERSON_SCHEMA, ("p", 0, "Ash"), ("q", 0, "Bo"), ("nameless", 0, None)
        )
    }


@pytest.fixture
def crash_then_finish(monkeypatch):
    """Fail a job after it processes a batch but before the checkpoint commit, then restart it."""

    def failing_for_each_batch(stream_df, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        return arrivals.for_each_batch(stream_df, process_then_fail, *args)

    def run_with_restart(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(display, "for_each_batch", failing_for_each_batch)
            patch.setattr(match_rate, "for_each_batch", failing_for_each_batch)
            with pytest.raises(StreamingQueryException, match="made-up"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


def test_each_row_is_appended_exactly_once(
    spark, tmp_path, tickets, people, crash_then_finish
):
    table_path = str(tmp_path / "table")
    checkpoint_path = str(tmp_path / "checkpoint")
    tickets.deliver(ticket("a", 1, "p"), ticket("b", 0, "gone"))
    tickets.deliver(ticket("a", 1, "p"), ticket("a", 0, "q"))
    crash_then_finish(
        lambda: display.append_display(
            tickets.stream(), OWNER_ROUTES, people, table_path, checkpoint_path
        )
    )
    assert rows(
        display.read_appended_rows(spark, table_path), "sys_id", "owner"
    ) == expect(("a", "Ash"), ("a", "Ash"), ("a", "Bo"), ("b", None))


def test_upsert_keeps_latest_version(
    spark, tmp_path, tickets, people, crash_then_finish
):
    live_display = LiveDisplay(
        "ticket", KeyedTable(spark, str(tmp_path / "table"), ["sys_id"]), OWNER_ROUTES
    )
    tickets.deliver(ticket("a", 2, "p"), ticket("b", 0, "p"))
    tickets.deliver(ticket("a", 1, "q"), ticket("b", 1, None), ticket("b", 1, None))
    crash_then_finish(
        lambda: display.upsert_display(
            tickets.stream(), live_display, people, str(tmp_path / "checkpoint")
        )
    )
    assert rows(
        live_display.table.read(), "sys_id", "sys_mod_count", "owner"
    ) == expect(("a", 2, "Ash"), ("b", 1, None))


def test_match_rate_counts_each_version_once_with_late_data(
    spark, tmp_path, tickets, people, crash_then_finish
):
    metrics_table = KeyedTable(spark, str(tmp_path / "table"), match_rate.METRIC_KEYS)
    original_conf = spark.conf.getAll

    def start_query():
        checkpoint_path = str(tmp_path / "checkpoint")
        return match_rate.monitor_match_rate(
            tickets.stream(), OWNER_ROUTES, people, metrics_table, checkpoint_path
        )

    tickets.deliver(ticket("a", 1, "p", day=20), ticket("b", 0, None, day=31))
    start_query().awaitTermination()
    tickets.deliver(ticket("a", 1, "p", day=20), ticket("c", 0, "", day=20))
    tickets.deliver(ticket("a", 0, "nameless", day=1), ticket("c", 0, "", day=20))
    crash_then_finish(start_query)
    assert rows(metrics_table.read().drop("field")) == expect(
        (date(2025, 1, 1), 1, 0, 0.0, True),
        (date(2025, 1, 20), 2, 1, 50.0, False),
        (date(2025, 1, 31), 0, 0, 100.0, False),
    )
    assert spark.conf.getAll == original_conf


def test_pending_rows_resolve_when_lookup_records_arrive(
    spark, tmp_path, tickets, crash_then_finish
):
    people = LandingFolder(spark, tmp_path / "people", PERSON_SCHEMA)
    resolver = display.LateTargetResolver(
        spark, str(tmp_path / "tables"), "owner", "name"
    )

    def start_query():
        return resolver.start(
            tickets.stream(), people.stream(), str(tmp_path / "checkpoint")
        )

    tickets.deliver(ticket("a", 0, "p"), ticket("b", 0, "q"), ticket("c", 0, None))
    start_query().awaitTermination()
    assert rows(resolver.read(), "status") == expect(
        ("waiting",), ("waiting",), ("no_key",)
    )

    people.deliver(("p", 1, "Ash"), ("q", 5, None))
    people.deliver(("p", 2, "Ashley"), ("q", 4, "outdated"))
    tickets.deliver(ticket("c", 1, "never"))
    crash_then_finish(start_query)
    assert rows(resolver.read()) == expect(
        ("a", 0, "p", "resolved", "Ashley"),
        ("b", 0, "q", "resolved", None),
        ("c", 1, "never", "waiting", None),
    )
