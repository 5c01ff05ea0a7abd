"""Table namespaces backed by a folder, a catalog database, or existing DataFrames.

Overwrites are staged: the previous table stays readable until the new one is complete, and is
left intact if the write fails. The files of a replaced table are retained and never deleted.
Parquet tables are compressed with Zstandard unless the session configures a codec.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from legible.frames import Tables
from legible.functions.text import quoted
from legible.sources.files import SharedPath, TemporaryFolder

_TEMPORARY_TABLE_PATTERN = re.compile(r".*__(draft|replaced)_[0-9a-f]{32}")
_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


class MissingTableError(KeyError):
    """Raised when a required table does not exist in the namespace."""

    def __init__(self, name: str, location: str) -> None:
        super().__init__(f"there is no finished table {name!r} in {location}")


class TableSource(ABC):
    """A readable namespace of tables."""

    location: str
    """Identifies the namespace: sources with the same location contain the same tables."""

    @abstractmethod
    def names(self) -> list[str]:
        """List the names of the tables that currently exist."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table using its own schema."""

    def tables(self) -> "OpenTables":
        """Return a lazily loaded mapping of the current tables. Call again after a write."""
        return OpenTables(self)


class TableStore(TableSource):
    """A readable and writable namespace of tables."""

    address: tuple[str, str] | None = None
    """The ``(catalog, schema)`` pair, if the store is backed by a catalog."""

    def __init__(self, spark: SparkSession, file_format: str) -> None:
        self.spark = spark
        self.file_format = file_format
        self._failed_drafts: list[TemporaryFolder] = []

    @abstractmethod
    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        comment: str = "",
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the table read back from storage.

        Args:
            comment: The table description, if the store supports one.
        """

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""

    @abstractmethod
    def retire(self, name: str) -> None:
        """Remove a table from the namespace if it exists, keeping its files."""

    @abstractmethod
    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or killed runs. Delete only when no job runs."""

    @contextmanager
    def _draft(self, parent: SharedPath) -> Iterator[TemporaryFolder]:
        """Yield a new staging folder for a table's files, and delete it if the block raises."""
        staging_folder = TemporaryFolder(self.spark, str(parent), "table")
        try:
            yield staging_folder
        except BaseException:
            self._failed_drafts.append(staging_folder)
            raise
        finally:
            # Tasks can briefly outlive a failed job and recreate its folder, so repeat the cleanup.
            for failed_folder in self._failed_drafts:
                failed_folder.discard()

    def _writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        writer = df.write.format(self.file_format)
        # IDs and links make up most of a table, and Spark's default codec compresses hex poorly.
        if (
            self.file_format == "parquet"
            and self.spark.conf.get(_CODEC_CONF_KEY, None) is None
        ):
            writer = writer.option("compression", "zstd")
        return writer.partitionBy(*partition_by) if partition_by else writer


class OpenTables(Mapping):
    """A point-in-time listing of a source's tables. Each is opened once, on first access."""

    def __init__(self, source: TableSource) -> None:
        self._source = source
        self._frames: dict[str, DataFrame | None] = dict.fromkeys(source.names())

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise MissingTableError(name, self._source.location)
        if self._frames[name] is None:
            self._frames[name] = self._source.read(name)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def only(self, names: Collection[str]) -> "OpenTables":
        """Return a subset of the tables, reusing any that are already open."""
        subset = copy(self)
        subset._frames = {
            name: df for name, df in self._frames.items() if name in names
        }
        return subset

    def update(self, tables: Tables) -> None:
        """Register tables that were written after this mapping was created."""
        self._frames.update(tables)


class FrameSource(TableSource):
    """A source backed by caller-supplied DataFrames, for example from JDBC."""

    def __init__(self, tables: Tables) -> None:
        self.location = "the given frames"
        self._frames = tables

    def names(self) -> list[str]:
        return list(self._frames)

    def read(self, name: str) -> DataFrame:
        return self._frames[name]


class FolderStore(TableStore):
    """A store that keeps each table as a file or subfolder named ``<table>.<format>``.

    A table is swapped in with two renames. Prefer a ``CatalogStore`` where a rename copies the
    data, as on some object stores.

    Args:
        file_format: A self-describing format that supports nested schemas: 'parquet' or 'orc'.
        only: The tables to include in the namespace, if the folder also contains others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        only: Collection[str] | None = None,
    ) -> None:
        super().__init__(spark, file_format)
        self._folder = SharedPath(spark, folder)
        self._only = only
        self.location = self._folder.qualified()

    def path(self, name: str) -> str:
        """Return a table's path. Names come from the data, so guard against path traversal."""
        if not name or any(char in name for char in "/\\:*?[]{}"):
            raise ValueError(f"{name!r} cannot be the name of a table in a folder")
        return f"{self._folder}/{name}.{self.file_format}"

    def names(self) -> list[str]:
        suffix = f".{self.file_format}"
        entries = [entry for entry in self._folder.names() if entry.endswith(suffix)]
        names = [entry.removesuffix(suffix) for entry in entries]
        included = (name for name in names if self._only is None or name in self._only)
        return [
            name
            for name in included
            if _is_write_complete(self._folder / f"{name}{suffix}")
        ]

    def read(self, name: str) -> DataFrame:
        return self._reader().load(self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        comment: str = "",
    ) -> DataFrame:
        table_path = SharedPath(self.spark, self.path(name))
        with self._draft(self._folder / "_drafts") as staging_folder:
            self._writer(df, partition_by).save(str(staging_folder))
            backup_path = self._set_aside(name)
            try:
                staging_folder.move_to(table_path)
            except Exception:
                if backup_path is not None:
                    backup_path.move_to(table_path)
                raise
        written_df = self._reader().schema(df.schema).load(self.path(name))
        return (
            written_df.select(*map(quoted, df.columns)) if partition_by else written_df
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.format(self.file_format).mode("append").save(self.path(name))

    def retire(self, name: str) -> None:
        self._set_aside(name)

    def unused_folders(self) -> list[str]:
        parents = (self._folder / "_drafts", self._folder / "_replaced")
        return [str(parent / name) for parent in parents for name in parent.names()]

    def _set_aside(self, name: str) -> SharedPath | None:
        table_path = SharedPath(self.spark, self.path(name))
        if not table_path.exists():
            return None
        backup_path = (
            self._folder / "_replaced" / f"{name}-{uuid.uuid4().hex}.{self.file_format}"
        )
        table_path.move_to(backup_path)
        return backup_path

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format)


class CatalogStore(TableStore):
    """A store backed by one catalog database, given as ``schema`` or ``catalog.schema``.

    Tables are written as external tables under the database's location. Replacing one updates
    only the catalog entry, so in-flight queries keep reading the previous files.
    """

    def __init__(
        self, spark: SparkSession, database: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, file_format)
        self._database = spark.catalog.getDatabase(database)
        self.address = self._database.catalog, self._database.name
        self.location = ".".join(map(quoted, self.address))

    def names(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.location}").where(
            "NOT isTemporary"
        )
        names = (row.tableName for row in tables_df.collect())
        return sorted(
            name for name in names if not _TEMPORARY_TABLE_PATTERN.fullmatch(name)
        )

    def describe(self, name: str) -> Table:
        """Return a table's catalog metadata, such as its namespace and comment (``description``)."""
        return self.spark.catalog.getTable(self._identifier(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.table(self._identifier(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        comment: str = "",
    ) -> DataFrame:
        staging_table = self._identifier(f"{name}__draft_{uuid.uuid4().hex}")
        with self._draft(self._files()) as folder:
            self._writer(df, partition_by).option("path", str(folder)).saveAsTable(
                staging_table
            )
        if comment:
            self.spark.sql(
                f"COMMENT ON TABLE {staging_table} IS :comment", {"comment": comment}
            )
        self.retire(name)
        self._rename(staging_table, name)
        return self.read(name).select(*map(quoted, df.columns))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.format(self.file_format).mode("append").saveAsTable(
            self._identifier(name)
        )

    def retire(self, name: str) -> None:
        identifier = self._identifier(name)
        if not self.spark.catalog.tableExists(identifier):
            return
        # Dropping an external table keeps its files. Dropping a managed table would delete them.
        if self.describe(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {identifier}")
        else:
            self._rename(identifier, f"{name}__replaced_{uuid.uuid4().hex}")

    def unused_folders(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLE EXTENDED IN {self.location} LIKE '*'")
        metadata = "".join(row.information for row in tables_df.collect())
        data_root = self._files()
        return [
            str(data_root / name) for name in data_root.names() if name not in metadata
        ]

    def _files(self) -> SharedPath:
        if not self._database.locationUri:
            raise ValueError(
                f"the database {self.location} has no location for its tables"
            )
        return SharedPath(self.spark, self._database.locationUri) / "_tables"

    def _rename(self, identifier: str, name: str) -> None:
        new_identifier = f"{quoted(self._database.name)}.{quoted(name)}"
        self.spark.sql(f"ALTER TABLE {identifier} RENAME TO {new_identifier}")

    def _identifier(self, name: str) -> str:
        return f"{self.location}.{quoted(name)}"


def _is_write_complete(table_path: SharedPath) -> bool:
    """Return False for a failed or killed write. Other tools may omit the ``_SUCCESS`` marker."""
    if (table_path / "_SUCCESS").exists():
        return True
    return not (table_path.is_empty() or (table_path / "_temporary").exists())
