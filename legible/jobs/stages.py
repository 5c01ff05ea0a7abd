"""The five stages of a refresh.

Stages exchange data only through stored tables, so each can be run or rerun independently.
"""

import logging
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from legible.conventions import (
    ID,
    MANIFEST,
    MAPPING,
    METADATA_TABLES,
    UPDATED_AT,
    display_comment,
    display_name,
)
from legible.frames import (
    Tables,
    map_parallel,
    create_literal_df,
    open_tables,
    union_all,
)
from legible.functions.text import is_in
from legible.operators.display import display_table
from legible.operators.routes import Targets
from legible.plans.discovery import (
    ingestion_manifest,
    get_manifest_tables,
    find_new_tables,
    get_required_tables,
    filter_listed_tables,
)
from legible.plans.mapping import build_display_mapping
from legible.plans.metadata import Metadata
from legible.plans.resolution import (
    Plan,
    get_field_statuses,
    get_resolvable_references,
    collect_routes,
)
from legible.settings import Settings
from legible.sources.scratch import temporary_tables
from legible.sources.stores import TableSource, TableStore

log = logging.getLogger(__name__)


class Stages:
    """The stages of a single run. Each returns its output tables, read back from the destination.

    Each table is opened once per run, so create a new instance after any external write.

    Args:
        source: Source of the raw tables. Required only by the two copy stages.
        landed: Raw tables already ingested by another tool. If provided, the manifest, mapping
            and display tables can be written without copying anything.
    """

    def __init__(
        self,
        destination: TableStore,
        settings: Settings,
        source: TableSource | None = None,
        landed: Tables | None = None,
    ) -> None:
        if source is not None and source.location == destination.location:
            raise ValueError(f"{source.location} cannot be both source and destination")
        self._address = settings.destination(destination.address)
        self.destination = destination
        self.settings = settings
        self.stored = destination.tables()
        self._source = source
        self.ingested = self.stored if landed is None else landed
        self.written: set[str] = set()
        self._opened_metadata: Metadata | None = None

    def rely_on(self, table_names: Collection[str]) -> None:
        """Limit the ingested tables to these and the metadata tables, as others may be stale."""
        self.ingested = self.stored.only({*METADATA_TABLES, *table_names})

    def copy_metadata(self) -> Tables:
        """Copy the dictionary and registry tables needed for discovery. Both must exist."""
        return self._copy(METADATA_TABLES)

    def store_manifest(self) -> Tables:
        """Discover the dependencies of the base tables and overwrite the stored manifest."""
        manifest_df = ingestion_manifest(self._metadata(), self.settings, self._address)
        return self._store({MANIFEST: manifest_df})

    def copy_listed_tables(self, keep: Collection[str] = ()) -> Tables:
        """Make a full, unmodified copy of each table in the stored manifest.

        Dictionaries list many tables that are missing from the source; those are skipped.

        Args:
            keep: Tables whose existing copies must not be overwritten.
        """
        manifest_rows = (
            self.stored[MANIFEST]
            .where(is_in("source_table", self._source.names()))
            .collect()
        )
        addresses = {
            (row.destination_catalog, row.destination_schema) for row in manifest_rows
        }
        if mismatched := addresses - {self._address}:
            raise ValueError(
                f"the manifest sends tables to {mismatched}, not to {self._address}"
            )
        return self._copy(
            sorted({row.source_table for row in manifest_rows}.difference(keep))
        )

    def store_mapping(self) -> Tables:
        """Write the mapping from each table in the stored manifest to its label column."""
        manifest_tables = get_manifest_tables(self.stored[MANIFEST])
        metadata = self._metadata()
        mapping_df = build_display_mapping(
            metadata, self.ingested, manifest_tables, self.settings.fallback_names
        )
        return self._store({MAPPING: mapping_df})

    def store_display_tables(self, plan: Plan | None = None) -> Tables:
        """Write ``<table>_display`` for each table in ``plan`` (all base tables by default)."""
        plan = self.plan() if plan is None else plan
        base_tables = {display_name(table): table for table in plan}
        targets = Targets(self.ingested)

        def write_display_table(name: str) -> DataFrame:
            with temporary_tables(self.destination.spark):
                display_df = display_table(
                    self.ingested[base_tables[name]],
                    plan[base_tables[name]],
                    targets,
                    current=self.settings.current_rows_only,
                    keep_references=self.settings.keep_references,
                )
                return self.destination.write(
                    name, display_df, comment=display_comment(base_tables[name])
                )

        return self._write_all(write_display_table, base_tables)

    def store_labels(self) -> Tables:
        """Write the manifest, mapping and display tables, and return the display tables."""
        self.store_manifest()
        self.store_mapping()
        return self.store_display_tables()

    def plan(self) -> Plan:
        """Build the routes for the base tables from the stored manifest and mapping.

        The mapping is read rather than recomputed so that corrections to it take effect.
        """
        mapping_df = self.stored[MAPPING]
        table_names = self.listed(self.ingested)
        base_tables = [
            name for name in self.settings.base_tables if name in table_names
        ]
        if missing := [
            name for name in self.settings.base_tables if name not in base_tables
        ]:
            log.warning(
                "base tables that were not ingested get no display table: %s", missing
            )
        references_df = get_resolvable_references(
            self._metadata(), base_tables, self.settings.inherit_depth
        )
        ingested = open_tables(self.destination.spark, self.ingested, table_names)
        return collect_routes(
            get_field_statuses(references_df, mapping_df, ingested), base_tables
        )

    def new_tables(self) -> DataFrame:
        """Return the required tables that are not yet in the stored manifest, if one exists."""
        required_tables = get_required_tables(self._metadata(), self.settings)
        return find_new_tables(required_tables, self.stored.get(MANIFEST))

    def listed(self, tables: Collection[str]) -> list[str]:
        """Filter ``tables`` to those listed in the stored manifest."""
        return filter_listed_tables(get_manifest_tables(self.stored[MANIFEST]), tables)

    def _metadata(self) -> Metadata:
        if self._opened_metadata is None:
            self._opened_metadata = Metadata.read(self.ingested)
        return self._opened_metadata

    def _copy(self, names: Iterable[str]) -> Tables:
        spark = self.destination.spark
        source_tables = self._source.tables()
        with temporary_tables(spark):
            # Open all tables first, so a missing table fails before anything is overwritten.
            return self._store(
                map_parallel(spark, lambda name: source_tables[name], names)
            )

    def _store(self, tables: Tables) -> Tables:
        return self._write_all(
            lambda name: self.destination.write(name, tables[name]), tables
        )

    def _write_all(
        self, write_fn: Callable[[str], DataFrame], names: Iterable[str]
    ) -> Tables:
        written = map_parallel(self.destination.spark, write_fn, names)
        self.stored.update(written)
        self.written.update(written)
        if written.keys() & METADATA_TABLES:
            self._opened_metadata = None
        return written


def build_ingestion_report(manifest_df: DataFrame, copied_tables: Tables) -> DataFrame:
    """Report each manifest table's ingestion status: 'copied' (with statistics) or 'absent'."""
    schema = """table_name string, row_count bigint, id_count bigint, column_count int,
                last_updated timestamp_ntz"""
    per_table_stats = [
        df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(ID).alias("id_count"),
            lit(len(df.columns)).alias("column_count"),
            (F.max(UPDATED_AT) if UPDATED_AT in df.columns else lit(None))
            .cast("timestamp_ntz")
            .alias("last_updated"),
        )
        for name, df in copied_tables.items()
    ]
    stats_df = union_all(
        per_table_stats or [create_literal_df(manifest_df.sparkSession, [], schema)]
    )
    return (
        get_manifest_tables(manifest_df)
        .join(stats_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "if(row_count IS NULL, 'absent', 'copied') AS status",
            "* EXCEPT (table_name)",
        )
    )
