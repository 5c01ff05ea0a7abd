"""Track a destination's refresh runs so that an interrupted run can be resumed.

The journal is a regular append-only table in the destination, with one row for the start of each
run and one for each completed stage.
"""

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql.functions import current_timestamp, struct

from legible.conventions import JOURNAL
from legible.frames import create_literal_df
from legible.operators.versions import get_latest_per_key
from legible.settings import Settings
from legible.sources.stores import TableStore

STAGES = ("metadata", "manifest", "ingest", "mapping", "display")

_JOURNAL_SCHEMA = """number int, run int, stage string, finished boolean, tables array<string>,
             settings string, owned array<string>"""


class JournalEntry(NamedTuple):
    """Records that a run started at ``stage``, or completed it and produced ``tables``.

    ``owned`` lists all tables written by any run and not yet retired as of this entry.
    """

    number: int
    run: int
    stage: str
    finished: bool
    tables: list[str]
    settings: str
    owned: list[str]

    def setting(self, name: str) -> object:
        """Return the value of a setting in this entry's run."""
        return json.loads(self.settings)[name]


class Journal:
    """Reads and appends to a destination's journal. Concurrent writers are not supported.

    Attributes:
        owned: Names of the tables written by refreshes. Changes are persisted with the next entry.
    """

    def __init__(self, destination: TableStore) -> None:
        self._destination = destination
        self._last: dict[str, JournalEntry] = {}
        if JOURNAL in destination.names():
            # A killed run's last entry may become visible late, after its number has been reused.
            entries_df = destination.read(JOURNAL).withColumn(
                "turn", struct("run", "number")
            )
            latest_df = get_latest_per_key(entries_df, ["stage"], "turn").select(
                *JournalEntry._fields
            )
            self._last = {row.stage: JournalEntry(*row) for row in latest_df.collect()}
        self._run = max((entry.run for entry in self._last.values()), default=0) + 1
        self.owned = set(max(self._last.values()).owned if self._last else ())

    def finished(self, settings: Settings | None = None) -> list[JournalEntry]:
        """Return the entries of completed stages, stopping at the first invalid stage.

        A stage is valid if it completed after the previous stage last did and, if ``settings`` is
        given, used matching settings. The destination tables are not inspected, because a
        partially written table can look complete.
        """
        valid_entries: list[JournalEntry] = []
        for stage in STAGES:
            entry = self._last.get(stage)
            if entry is None or not entry.finished:
                break
            if valid_entries and entry.number < valid_entries[-1].number:
                break
            if settings is not None and entry.settings != _serialize_stage_settings(
                settings, stage
            ):
                break
            valid_entries.append(entry)
        return valid_entries

    def start(self, stage: str, settings: Settings) -> None:
        """Invalidate this stage and all downstream stages before their tables are modified."""
        self._append(stage, False, [], settings)

    def finish(self, stage: str, tables: list[str], settings: Settings) -> None:
        self._append(stage, True, sorted(tables), settings)

    def _append(
        self, stage: str, finished: bool, tables: list[str], settings: Settings
    ) -> None:
        entry_number = (
            max((entry.number for entry in self._last.values()), default=0) + 1
        )
        settings_json = _serialize_stage_settings(settings, stage)
        entry = JournalEntry(
            entry_number,
            self._run,
            stage,
            finished,
            tables,
            settings_json,
            sorted(self.owned),
        )
        entry_df = create_literal_df(self._destination.spark, [entry], _JOURNAL_SCHEMA)
        self._destination.append(
            JOURNAL, entry_df.withColumn("recorded_at", current_timestamp())
        )
        self._last[stage] = entry


def _serialize_stage_settings(settings: Settings, stage: str) -> str:
    """Serialize only the settings a stage depends on, so label settings don't force reingestion."""
    values = asdict(settings)
    label_settings = [
        "fallback_names",
        "inherit_depth",
        "current_rows_only",
        "keep_references",
    ]
    ingest_settings = [name for name in values if name not in label_settings]
    names = {
        "metadata": [],
        "manifest": ingest_settings,
        "ingest": ingest_settings,
    }.get(stage, values)
    return json.dumps({name: values[name] for name in names})
