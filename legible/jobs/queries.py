"""Predefined jobs that run on an export folder.

Each job writes to a new destination on shared storage and returns results read back from it.
Jobs that run only the later stages treat the export as already ingested tables.
"""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from legible.conventions import (
    EXPORTED_AT,
    DICTIONARY,
    DOMAIN,
    ID,
    MANIFEST,
    MAPPING,
    REGISTRY,
    UPDATED_AT,
    VERSION,
    display_name,
)
from legible.frames import map_parallel
from legible.functions.references import extract_reference_key
from legible.jobs.deletions import get_latest_deletions, remove_records
from legible.jobs.deliveries import merge_by_period
from legible.jobs.history import HistoryMerger
from legible.jobs.live_display import LiveDisplay
from legible.jobs.refresh import publish, refresh
from legible.jobs.stages import Stages, build_ingestion_report
from legible.jobs.tenant_export import PARTITION_COLUMN, QUARANTINE, export_by_tenant
from legible.operators.cells import unpivot_references
from legible.operators.display import (
    display_table,
    flatten_display_table,
    get_label_sources,
)
from legible.operators.routes import Route, build_label_lookup
from legible.operators.versions import deduplicate_table, require_unique_ids
from legible.plans.metadata import Metadata
from legible.plans.resolution import plan_routes
from legible.settings import Settings
from legible.sources.keyed_table import KeyedTable
from legible.sources.scratch import make_scratch_path, temporary_tables
from legible.sources.stores import CatalogStore
from legible.ticketing import (
    FIELD_TARGETS,
    SETTINGS,
    create_empty_destination,
    get_entity_tables,
    read_export_log,
    build_export_stages,
    open_export_store,
    open_export_tables,
)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw to display tables and return one row per table written."""
    return refresh(
        open_export_store(spark, folder), create_empty_destination(spark), SETTINGS
    )


def publish_to_catalog(
    spark: SparkSession, folder: str, database: str | None = None
) -> DataFrame:
    """Run the full pipeline into a catalog database (new by default); return one row per table."""
    if database is None:
        database = f"published_{uuid.uuid4().hex}"
        path = make_scratch_path(spark, "database")
        spark.sql(f"CREATE DATABASE {database} LOCATION :path", {"path": path})
    return publish(
        open_export_store(spark, folder), CatalogStore(spark, database), SETTINGS
    )


def ingest_metadata_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the dictionary and registry, and return each row with its reference target."""
    metadata_tables = build_export_stages(spark, folder).copy_metadata()
    dictionary_df = metadata_tables[DICTIONARY].selectExpr(
        f"'{DICTIONARY}' AS table_name",
        ID,
        "name",
        "element",
        "reference.value AS points_to",
    )
    registry_df = metadata_tables[REGISTRY].selectExpr(
        f"'{REGISTRY}' AS table_name", ID, "name", "super_class.value AS points_to"
    )
    return dictionary_df.unionByName(registry_df, allowMissingColumns=True)


def ingestion_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest of tables required by the base tables."""
    return build_export_stages(spark, folder).store_manifest()[MANIFEST]


def ingest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the tables listed in the manifest and return a per-table ingestion report."""
    stages = build_export_stages(spark, folder)
    manifest_df = stages.store_manifest()[MANIFEST]
    return build_ingestion_report(manifest_df, stages.copy_listed_tables())


def materialize_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mapping from each manifest table to its label column."""
    stages = build_export_stages(spark, folder)
    stages.store_manifest()
    return stages.store_mapping()[MAPPING]


def materialize_display_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write all display tables and return row counts by table, field and label."""
    written_tables = build_export_stages(spark, folder).store_labels()
    display_dfs = {
        table: written_tables[display_name(table)] for table in SETTINGS.base_tables
    }
    fields = {table: list(get_label_sources(df)) for table, df in display_dfs.items()}
    flattened_dfs = {
        table: flatten_display_table(df) for table, df in display_dfs.items()
    }
    labels_df = unpivot_references(spark, flattened_dfs, fields, "{field}", "label")
    return labels_df.groupBy("table_name", "field", "label").agg(
        count("*").alias("row_count")
    )


def incident_display(spark: SparkSession, folder: str) -> DataFrame:
    """Write the incident display table, with every reference resolved to its label."""
    return flatten_display_table(_write_display_table(spark, folder, "incident"))


def task_display(spark: SparkSession, folder: str) -> DataFrame:
    """Write the display table for ``task``, the self-referencing table of all tickets."""
    return flatten_display_table(_write_display_table(spark, folder, "task"))


def task_sla_display(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SLA display table, with ticket references resolved to ticket numbers."""
    return flatten_display_table(_write_display_table(spark, folder, "task_sla"))


def sys_user_display(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user display table, with manager, company and tenant names."""
    return flatten_display_table(_write_display_table(spark, folder, "sys_user"))


def asmt_metric_result_display(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer survey responses with question, respondent and questionnaire labels."""
    return flatten_display_table(
        _write_display_table(spark, folder, "asmt_metric_result")
    )


def resolve_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write a display table with one row per incident and validate that its ids are unique."""
    display_df = _write_display_table(
        spark, folder, "incident", replace(SETTINGS, current_rows_only=True)
    )
    require_unique_ids(display_df)
    return flatten_display_table(display_df).select(
        ID,
        VERSION,
        "number",
        "state",
        "opened_by",
        "assigned_to",
        "assignment_group",
        "cmdb_ci",
        "company",
        "parent",
        "caller_id",
        "resolved_by",
        "u_primary_sla",
        "u_survey_answer",
        DOMAIN,
    )


def export_display_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ticket display table partitioned by tenant and return one row per partition."""
    tables = open_export_tables(spark, folder)
    routes = plan_routes(tables, SETTINGS, ["task"])["task"]
    display_df = display_table(tables["task"], routes, tables)
    exported_df = export_by_tenant(
        display_df, create_empty_destination(spark), "task_by_tenant"
    )
    domain = when(col(PARTITION_COLUMN) != QUARANTINE, col(DOMAIN)).alias("domain")
    partition_stats_df = (
        flatten_display_table(exported_df)
        .groupBy(PARTITION_COLUMN, domain)
        .agg(
            count("*").alias("row_count"),
            count_distinct(ID).alias("ticket_count"),
            count("assigned_to").alias("assigned_count"),
        )
    )
    domain_names_df = build_label_lookup(tables["sys_user_group"], "name").toDF(
        "domain", "domain_name"
    )
    return partition_stats_df.join(domain_names_df, "domain", "left").select(
        "domain", "domain_name", "row_count", "ticket_count", "assigned_count"
    )


def ingest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load tickets by quarter, upserting each delivery into the stored table."""
    tickets = KeyedTable(spark, make_scratch_path(spark, "task"), [ID])
    merge_by_period(tickets, open_export_tables(spark, folder)["task"], "quarter")
    assignee_key = extract_reference_key("assigned_to").alias("assigned_to_key")
    return tickets.read().select(
        ID, VERSION, "number", "state", assignee_key, UPDATED_AT, EXPORTED_AT
    )


def refresh_display_incremental(
    spark: SparkSession, folder: str, since: date = date(2025, 10, 1)
) -> DataFrame:
    """Build the ticket display table from rows exported before ``since``, then merge later rows.

    The ``change`` column holds the merge outcome for each ticket: 'inserted', 'updated',
    'relabelled' (its parent was inserted or renumbered) or 'unchanged'.
    """
    tables = open_export_tables(spark, folder)
    columns = [ID, VERSION, "number", "state", "assigned_to", "parent"]
    routes = [
        Route.dotted(path, FIELD_TARGETS)
        for path in ("assigned_to.name", "parent.number")
    ]
    live_display = LiveDisplay(
        "task",
        KeyedTable(spark, make_scratch_path(spark, "task_display"), [ID]),
        routes,
    )
    is_before_cutoff = col(EXPORTED_AT) < lit(since).cast("timestamp_ntz")

    live_display.merge(tables["task"].where(is_before_cutoff).select(*columns), tables)
    baseline_df = live_display.table.read().select(
        ID, col(VERSION).alias("old_version")
    )
    relabelled_df = live_display.merge(
        tables["task"].where(~is_before_cutoff).select(*columns), tables
    )

    change_type = (
        when(col("old_version").isNull(), "inserted")
        .when(col("old_version") < col(VERSION), "updated")
        .when(col("field").isNotNull(), "relabelled")
        .otherwise("unchanged")
    )
    return (
        live_display.table.read()
        .join(baseline_df, ID, "left")
        .join(relabelled_df.where("field = 'parent'"), ID, "left")
        .select(*columns, change_type.alias("change"))
    )


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all current records and their display tables, then apply source deletions.

    Returns one row per deleted record and one per label cleared as a result.
    """
    export_tables = open_export_tables(spark, folder)
    destination = create_empty_destination(spark)
    settings = replace(SETTINGS, current_rows_only=True)
    plan = plan_routes(export_tables, settings)
    entities = get_entity_tables(spark, export_tables)
    with temporary_tables(spark):
        map_parallel(
            spark,
            lambda name: destination.write(name, deduplicate_table(entities[name])),
            entities,
        )
    Stages(destination, settings).store_display_tables(plan)
    deletions_df = get_latest_deletions(
        read_export_log(spark, folder, "deletion_log"), Metadata.read(export_tables)
    )
    return remove_records(destination, list(entities), plan, deletions_df)


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full ticket version history with resolved labels and validity intervals."""
    tables = open_export_tables(spark, folder)
    paths = ("assigned_to.name", "assignment_group.name", "parent.number")
    routes = [Route.dotted(path, FIELD_TARGETS) for path in paths]
    display_columns = ["number", "state", *(route.field for route in routes)]
    history_table = KeyedTable(
        spark, make_scratch_path(spark, "task_history"), [ID, VERSION]
    )
    export_df = tables["task"].select(
        ID, VERSION, UPDATED_AT, EXPORTED_AT, *display_columns
    )
    merge_by_period(
        history_table, export_df, "quarter", HistoryMerger("task", routes, tables).merge
    )
    return history_table.read().select(
        ID, VERSION, col(UPDATED_AT).alias("valid_from"), "valid_to", *display_columns
    )


def _write_display_table(
    spark: SparkSession, folder: str, table: str, settings: Settings = SETTINGS
) -> DataFrame:
    export_tables = open_export_tables(spark, folder)
    plan = plan_routes(export_tables, settings, [table])
    stages = Stages(create_empty_destination(spark), settings, landed=export_tables)
    return stages.store_display_tables(plan)[display_name(table)]
