"""Built-in streaming jobs. Each processes the available files in an export folder, then stops."""

from pyspark.sql import DataFrame, SparkSession

from legible.conventions import DOMAIN, ID, UPDATED_AT, VERSION
from legible.jobs.live_display import LiveDisplay
from legible.operators.display import flatten_display_table
from legible.operators.routes import Route
from legible.plans.resolution import plan_routes
from legible.sources.keyed_table import KeyedTable
from legible.sources.scratch import make_scratch_path
from legible.streaming.arrivals import read_parquet_stream
from legible.streaming.display import (
    LateTargetResolver,
    append_display,
    read_appended_rows,
    upsert_display,
)
from legible.streaming.match_rate import METRIC_KEYS, monitor_match_rate
from legible.ticketing import (
    FIELD_TARGETS,
    SETTINGS,
    open_export_store,
    open_export_tables,
)


def stream_resolve_table(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve labels for incoming incidents and append them to a display table."""
    tables = open_export_tables(spark, folder)
    job_path = make_scratch_path(spark, "incident_stream")
    routes = plan_routes(tables, SETTINGS, ["incident"])["incident"]
    incidents_df = _read_table_stream(spark, folder, "incident")
    query = append_display(
        incidents_df, routes, tables, f"{job_path}/table", f"{job_path}/checkpoint"
    )
    query.awaitTermination()
    label_columns = [
        "caller_id",
        "assigned_to",
        "assignment_group",
        "cmdb_ci",
        "u_survey_answer",
    ]
    display_df = flatten_display_table(read_appended_rows(spark, f"{job_path}/table"))
    return display_df.select(ID, VERSION, "number", *label_columns, DOMAIN)


def stream_upsert_display(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each ticket's latest version into a display table, handling duplicate and late rows."""
    job_path = make_scratch_path(spark, "task_stream")
    fields = ["opened_by", "assigned_to", "assignment_group"]
    columns = [ID, VERSION, "number", "state", UPDATED_AT, *fields]
    display = LiveDisplay(
        "task", KeyedTable(spark, f"{job_path}/table", [ID]), _build_name_routes(fields)
    )
    tickets_df = _read_table_stream(spark, folder, "task").select(*columns)
    query = upsert_display(
        tickets_df, display, open_export_tables(spark, folder), f"{job_path}/checkpoint"
    )
    query.awaitTermination()
    return display.table.read().select(*columns)


def stream_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily match rate metrics for the references in incoming tickets."""
    tables = open_export_tables(spark, folder)
    job_path = make_scratch_path(spark, "match_rate_stream")
    metrics = KeyedTable(spark, f"{job_path}/table", METRIC_KEYS)
    routes = _build_name_routes(
        ["opened_by", "assigned_to", "assignment_group", "cmdb_ci"]
    )
    tickets_df = _read_table_stream(spark, folder, "task")
    monitor_match_rate(
        tickets_df, routes, tables, metrics, f"{job_path}/checkpoint"
    ).awaitTermination()
    return metrics.read()


def stream_late_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve ticket numbers for incoming SLA records, handling late-arriving tickets."""
    job_path = make_scratch_path(spark, "clock_stream")
    resolver = LateTargetResolver(spark, f"{job_path}/tables", "task", "number")
    sla_df = _read_table_stream(spark, folder, "task_sla")
    tickets_df = _read_table_stream(spark, folder, "task")
    resolver.start(sla_df, tickets_df, f"{job_path}/checkpoint").awaitTermination()
    return resolver.read().withColumnsRenamed(
        {"ref_key": "task_key", "label": "task_number"}
    )


def _read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    store = open_export_store(spark, folder)
    return read_parquet_stream(spark, store.path(table), store.read(table).schema)


def _build_name_routes(fields: list[str]) -> list[Route]:
    return [Route.direct(field, FIELD_TARGETS[field], "name") for field in fields]
