"""End-to-end refresh job from source tables to display tables, resumable at any stage."""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from legible.conventions import MANIFEST, MAPPING, METADATA_TABLES, display_name
from legible.frames import (
    collect_as_literal_df,
    create_literal_df,
    open_tables,
    union_all,
)
from legible.functions.text import quoted
from legible.jobs.journal import STAGES, JournalEntry, Journal
from legible.jobs.stages import Stages
from legible.operators.display import get_label_columns, get_label_sources
from legible.operators.routes import Route
from legible.settings import Settings
from legible.sources.stores import CatalogStore, TableSource, TableStore

log = logging.getLogger(__name__)

_Step = Callable[[], Iterable[str]]
"""A callable that runs a stage and returns the table names to record for it in the journal."""


class Refresh:
    """Maintains the display tables of a single destination.

    The stages are, in order: 'metadata', 'manifest', 'ingest', 'mapping' and 'display'. If a stage
    fails, its error propagates and no later stage runs. Labels come only from the tables of the
    latest ingestion. After the display tables are written, tables from earlier refreshes that are
    no longer required are retired. Tables not written by a refresh are never modified.

    Args:
        source: Read-only source of the raw tables. Required only by the 'metadata' and 'ingest'
            stages.
    """

    def __init__(
        self, source: TableSource | None, destination: TableStore, settings: Settings
    ) -> None:
        self.source = source
        self.destination = destination
        self.settings = settings

    def run(self, first: str = STAGES[0], last: str = STAGES[-1]) -> None:
        """Run stages ``first`` through ``last`` (all by default), overwriting their tables."""
        stage_names = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
        if not stage_names:
            raise ValueError(f"the stage {first!r} comes after {last!r}")
        self._run(Journal(self.destination), stage_names, self._stages())

    def run_in_place(self) -> None:
        """Label raw tables that a connector maintains in the destination, without copying them."""
        stages = self._stages()
        self._run(
            Journal(self.destination),
            STAGES,
            stages,
            metadata=lambda: [
                name for name in METADATA_TABLES if name in stages.stored
            ],
            ingest=lambda: stages.listed(stages.stored),
        )

    def resume(self) -> None:
        """Resume from the first stage that has not finished with the current settings."""
        journal = Journal(self.destination)
        pending_stages = STAGES[len(journal.finished(self.settings)) :]
        self._run(journal, pending_stages, self._stages())

    def extend(self) -> None:
        """Incrementally apply changes to the base tables and exclusions since the last refresh.

        Previously ingested tables are not copied again. A display table is written if it is new,
        or if an added or removed target changes which of its fields are resolved.
        """
        journal = Journal(self.destination)
        stages = self._stages()
        finished = journal.finished()
        if len(finished) < len(STAGES):
            raise RuntimeError("the last refresh has not finished; resume it first")
        self._require_source()
        prior_tables = finished[STAGES.index("ingest")].tables

        def copy_new_tables() -> Iterable[str]:
            return stages.listed(
                [*prior_tables, *stages.copy_listed_tables(keep=prior_tables)]
            )

        def write_stale_tables() -> Iterable[str]:
            plan = stages.plan()
            stale = {
                t: r for t, r in plan.items() if _is_stale(t, r, stages, finished[-1])
            }
            stages.store_display_tables(stale)
            return map(display_name, plan)

        self._run(
            journal,
            STAGES[1:],
            stages,
            ingest=copy_new_tables,
            display=write_stale_tables,
        )

    def report(self) -> DataFrame:
        """Return current statistics for the tables of the finished stages, one row per table.

        Columns: ``stage, table_name, row_count``; for display tables, ``resolved_fields`` and
        ``label_count`` (the number of non-null values in those fields); and ``written_in``, the
        number of the run that last finished the stage.
        """
        return collect_table_stats(
            self.destination, Journal(self.destination).finished()
        )

    def _stages(self) -> Stages:
        return Stages(self.destination, self.settings, self.source)

    def _require_source(self) -> None:
        if self.source is None:
            raise ValueError("the metadata and ingest stages need a source")

    def _run(
        self,
        journal: Journal,
        stage_names: Sequence[str],
        stages: Stages,
        **overrides: _Step,
    ) -> None:
        """Run the given stages and record each in the journal. ``overrides`` replace default steps."""
        if {"metadata", "ingest"}.intersection(stage_names).difference(overrides):
            self._require_source()
        default_steps = {
            "metadata": stages.copy_metadata,
            "manifest": stages.store_manifest,
            "ingest": stages.copy_listed_tables,
            "mapping": stages.store_mapping,
            "display": stages.store_display_tables,
        }
        if not stage_names:
            return
        if STAGES.index(stage_names[0]) > STAGES.index("ingest"):
            ingest_entries = [
                entry for entry in journal.finished() if entry.stage == "ingest"
            ]
            if not ingest_entries:
                raise RuntimeError(
                    f"the {stage_names[0]} stage needs a finished ingestion"
                )
            stages.rely_on(ingest_entries[0].tables)
        journal.start(stage_names[0], self.settings)
        for stage in stage_names:
            log.info("running the %s stage", stage)
            tables = list(overrides.get(stage, default_steps[stage])())
            journal.owned.update(stages.written)
            if stage == "ingest":
                stages.rely_on(tables)
            if stage == "display":
                self._retire(
                    journal, keep={MANIFEST, MAPPING, *stages.ingested, *tables}
                )
            journal.finish(stage, tables, self.settings)

    def _retire(self, journal: Journal, keep: set[str]) -> None:
        for name in sorted(journal.owned - keep):
            log.info("retiring %s, which is no longer required", name)
            self.destination.retire(name)
        journal.owned &= keep


def refresh(
    source: TableSource, destination: TableStore, settings: Settings
) -> DataFrame:
    """Run all five stages and return statistics for every table written."""
    job = Refresh(source, destination, settings)
    job.run()
    return job.report().drop("written_in")


def collect_table_stats(
    destination: TableStore, entries: Sequence[JournalEntry]
) -> DataFrame:
    """Compute ``Refresh.report`` rows from the current contents of the tables in ``entries``.

    All tables are counted in a single aggregation, which Spark prunes if no count is selected.
    """
    spark = destination.spark
    entry_tables = [(entry, name) for entry in entries for name in entry.tables]
    tables = open_tables(
        spark, destination.tables(), (name for _, name in entry_tables)
    )
    metadata_rows, label_count_dfs = [], []
    for table_index, (entry, name) in enumerate(entry_tables):
        label_sources = (
            get_label_sources(tables[name]) if entry.stage == "display" else {}
        )
        metadata_rows.append(
            (table_index, entry.stage, name, len(label_sources), entry.run)
        )
        label_count_dfs.append(
            _count_labels_per_row(table_index, tables[name], label_sources)
        )
    counts_df = (
        union_all(
            label_count_dfs or [create_literal_df(spark, [], "place int, labels int")]
        )
        .groupBy("place")
        .agg(count("*").alias("rows"), F.sum("labels").alias("labels"))
    )
    schema = "place int, stage string, table_name string, fields int, written_in int"
    # The counts have one row per table. Empty tables have none, hence the left join.
    stats_df = create_literal_df(spark, metadata_rows, schema).join(
        broadcast(counts_df), "place", "left"
    )
    return stats_df.selectExpr(
        "stage",
        "table_name",
        "coalesce(rows, 0) AS row_count",
        "if(stage = 'display', fields, NULL) AS resolved_fields",
        "if(stage = 'display', coalesce(labels, 0), NULL) AS label_count",
        "written_in",
    )


def publish(
    source: TableSource, destination: CatalogStore, settings: Settings
) -> DataFrame:
    """Refresh a catalog database and return a report with each table's catalog metadata.

    Columns: ``stage, table_name, catalog_name, schema_name, row_count, table_comment``, and
    ``in_manifest``: whether the stored manifest lists the table with the same catalog and schema.
    """
    report_df = collect_as_literal_df(refresh(source, destination, settings))
    catalog_tables = (
        destination.describe(row.table_name) for row in report_df.collect()
    )
    catalog_df = create_literal_df(
        destination.spark,
        (
            (table.name, table.catalog, table.database, table.description)
            for table in catalog_tables
        ),
        "table_name string, catalog_name string, schema_name string, table_comment string",
    )
    join_keys = ["table_name", "catalog_name", "schema_name"]
    manifest_df = destination.read(MANIFEST).select(
        "source_table", "destination_catalog", "destination_schema", lit(True)
    )
    return (
        report_df.join(catalog_df, "table_name")
        .join(manifest_df.toDF(*join_keys, "in_manifest"), join_keys, "left")
        .fillna(False)
        .select("stage", *join_keys, "row_count", "table_comment", "in_manifest")
    )


def _is_stale(
    table: str, routes: Sequence[Route], stages: Stages, last: JournalEntry
) -> bool:
    """Return whether the display table from the ``last`` display stage differs from the plan."""
    name = display_name(table)
    settings = stages.settings
    if name not in last.tables or name not in stages.stored:
        return True
    if last.setting("current_rows_only") != settings.current_rows_only:
        return True
    label_columns = get_label_columns(routes, settings.keep_references)
    expected_sources = {
        label: route.describe() for label, route in label_columns.items()
    }
    return get_label_sources(stages.stored[name]) != expected_sources


def _count_labels_per_row(
    table_index: int, df: DataFrame, label_columns: Iterable[str]
) -> DataFrame:
    """Return the table index (``place``) and non-null label count (``labels``) for each row."""
    count_expr = " + ".join(
        f"int({quoted(label)} IS NOT NULL)" for label in label_columns
    )
    return df.selectExpr(f"{table_index} AS place", f"{count_expr or 0} AS labels")
