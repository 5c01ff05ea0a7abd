"""Merge-on-read upserts on plain Parquet, for deployments whose table format lacks MERGE.

A table consists of a snapshot plus the rows changed since. An upsert writes only the incoming
rows to a new folder and then publishes a small commit file, so its cost scales with the size of
the change, and a failure at any point leaves the previous version readable. Files are immutable.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from legible.frames import union_all
from legible.functions.text import quoted
from legible.operators.versions import get_latest_per_key
from legible.sources.files import SharedPath

CHANGE_FOLDERS = 16
"""Maximum number of change folders before the most recent ones are compacted into one."""

Progress = str | int | dict | None


class _Commit(NamedTuple):
    number: int
    snapshot: str
    changes: list[str]
    schema: dict
    progress: Progress


class KeyedTable:
    """A persisted table with one row per key. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._folder = SharedPath(spark, folder)
        self._commits = self._folder / "commits"
        commit_files = (name for name in self._commits.names() if name.isdigit())
        self._last_seen = max(map(int, commit_files), default=0)

    def read(self, among: DataFrame | None = None) -> DataFrame | None:
        """Return the table as of the latest commit, or None before the first upsert.

        The returned DataFrame stays valid and is not affected by later upserts.

        Args:
            among: Read only the rows that match this DataFrame on the key columns it contains.
                Each folder is filtered before the merge, so if Spark knows ``among`` is small,
                the table is scanned but not shuffled, however many changes are uncompacted.
        """
        commit = self._last_commit()
        return commit and self._rows(commit, among)

    def written_rows(self) -> DataFrame | None:
        """Return the current rows plus any uncompacted superseded rows, without a shuffle."""
        commit = self._last_commit()
        return commit and self._open(commit, [commit.snapshot, *commit.changes])

    def progress(self) -> Progress:
        """Return the latest commit's progress marker, which identifies the input processed."""
        commit = self._last_commit()
        return commit and commit.progress

    def upsert(self, rows: DataFrame, progress: Progress = None) -> None:
        """Insert ``rows``, replacing existing rows by key. Keys must be unique within ``rows``.

        ``progress`` is committed atomically with the rows, so a job knows where to resume.
        """
        previous = self._last_commit()
        if previous is None:
            commit = _Commit(
                1, self._write(rows), [], rows.schema.jsonValue(), progress
            )
        else:
            if dict(rows.dtypes) != dict(
                self._open(previous, [previous.snapshot]).dtypes
            ):
                raise ValueError(
                    f"the rows do not have the columns of the table {self._folder}"
                )
            changes = [*previous.changes, self._write(rows)]
            progress = previous.progress if progress is None else progress
            commit = _Commit(
                previous.number + 1,
                previous.snapshot,
                changes,
                previous.schema,
                progress,
            )
            commit = self._compacted(commit)
        (self._commits / str(commit.number)).publish_text(json.dumps(commit._asdict()))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or failed upserts. Delete only when no job runs."""
        commit = self._last_commit()
        referenced = {commit.snapshot, *commit.changes} if commit else set()
        data_folders = (
            name for name in self._folder.names() if name.startswith("rows-")
        )
        return [
            str(self._folder / name) for name in data_folders if name not in referenced
        ]

    def _last_commit(self) -> _Commit | None:
        while (self._commits / str(self._last_seen + 1)).exists():
            self._last_seen += 1
        if not self._last_seen:
            return None
        return _Commit(**json.loads((self._commits / str(self._last_seen)).read_text()))

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact a folder only once newer ones exceed its size, for O(log n) rewrites per row."""
        sizes = [(self._folder / name).size() for name in commit.changes]
        if sum(sizes) > (self._folder / commit.snapshot).size():
            return commit._replace(snapshot=self._write(self._rows(commit)), changes=[])
        if len(sizes) <= CHANGE_FOLDERS:
            return commit
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = next(candidates, len(sizes) - 2)
        compacted_df = self._changed_rows(
            commit._replace(changes=commit.changes[start:])
        )
        return commit._replace(
            changes=[*commit.changes[:start], self._write(compacted_df)]
        )

    def _rows(self, commit: _Commit, among: DataFrame | None = None) -> DataFrame:
        snapshot_df = self._open(commit, [commit.snapshot], among)
        if not commit.changes:
            return snapshot_df
        changed_keys_df = self._open(commit, commit.changes, among).select(*self.keys)
        unchanged_df = snapshot_df.join(changed_keys_df, self.keys, "left_anti")
        merged_df = unchanged_df.unionByName(self._changed_rows(commit, among))
        return merged_df.select(*map(quoted, StructType.fromJson(commit.schema).names))

    def _changed_rows(
        self, commit: _Commit, among: DataFrame | None = None
    ) -> DataFrame:
        if len(commit.changes) == 1:
            return self._open(commit, commit.changes, among)
        change_dfs = (
            self._open(commit, [name], among).withColumn("__change", lit(index))
            for index, name in enumerate(commit.changes)
        )
        return get_latest_per_key(union_all(change_dfs), self.keys, "__change").drop(
            "__change"
        )

    def _open(
        self, commit: _Commit, names: list[str], among: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        df = reader.parquet(*(f"{self._folder}/{name}" for name in names))
        if among is None:
            return df
        join_keys = [key for key in self.keys if key in among.columns]
        return df.join(among.select(*join_keys), join_keys, "left_semi").select(
            *map(quoted, df.columns)
        )

    def _write(self, rows: DataFrame) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder}/{name}")
        return name
