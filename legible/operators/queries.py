"""Predefined queries that resolve labels for the records in an export folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from legible.conventions import DOMAIN, ID, MAX_DEPTH, VERSION, display_name
from legible.frames import open_tables, union_all
from legible.functions.references import (
    extract_json_reference_key,
    extract_reference_key,
)
from legible.operators.cells import get_reference_edges, get_struct_fields
from legible.operators.display import display_table, flatten_display_table
from legible.operators.label_index import resolve_labels_by_link
from legible.operators.lists import resolve_list
from legible.operators.record_chains import ancestor_labels, root_labels
from legible.operators.routes import (
    Hop,
    Route,
    follow,
    resolve_records,
    build_label_lookup,
)
from legible.plans.resolution import plan_routes
from legible.sources.scratch import materialize
from legible.ticketing import (
    FIELD_TARGETS,
    SETTINGS,
    VERSIONED_TABLES,
    build_export_label_index,
    create_empty_destination,
    get_entity_tables,
    open_export_tables,
)


def reference_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return all references between records as an edge list, for lineage and impact analysis."""
    tables = get_entity_tables(spark, open_export_tables(spark, folder))
    return get_reference_edges(spark, tables, get_struct_fields(tables))


def unwrap_json_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the tenant id from every row that stores its tenant as a JSON string."""
    tables = open_tables(spark, open_export_tables(spark, folder), VERSIONED_TABLES)
    tenant_id = extract_json_reference_key(DOMAIN).alias(DOMAIN)
    return union_all(
        table.select(lit(name).alias("table_name"), ID, VERSION, tenant_id)
        for name, table in tables.items()
    )


def ticket_number_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the id-to-number lookup used to resolve ticket references."""
    return build_label_lookup(open_export_tables(spark, folder)["task"], "number")


def resolve_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each ticket's ``opened_by`` to a user name, using an explicit route, not metadata."""
    tables = open_export_tables(spark, folder)
    tickets = tables["task"].select(
        ID,
        VERSION,
        extract_reference_key("opened_by").alias("opened_by_key"),
        "opened_by",
    )
    return follow(
        tickets, {"opened_by": Route.direct("opened_by", "sys_user", "name")}, tables
    )


def resolve_chained_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each incident's primary SLA, which has no label of its own, to its ticket number."""
    tables = open_export_tables(spark, folder)
    field = "u_primary_sla"
    incidents = tables["incident"].select(
        ID, VERSION, extract_reference_key(field).alias("sla_key"), field
    )
    route = Route(field, (Hop("task_sla", "task"), Hop("task", "number")))
    return follow(incidents, {field: route}, tables)


def append_display_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickets with a label column next to each original reference column."""
    tables = open_export_tables(spark, folder)
    routes = plan_routes(tables, SETTINGS, ["task"])["task"]
    display_df = flatten_display_table(
        display_table(tables["task"], routes, tables, keep_references=True)
    )
    columns = [ID, VERSION]
    for field in (
        "opened_by",
        "assigned_to",
        "assignment_group",
        "cmdb_ci",
        "company",
        "parent",
    ):
        label_column = display_name(field)
        null_label = lit(None).cast("string").alias(label_column)
        columns += [
            field,
            label_column if label_column in display_df.columns else null_label,
        ]
    return display_df.select(*columns)


def resolve_inherited_fields(
    spark: SparkSession, folder: str, depth: int = MAX_DEPTH
) -> DataFrame:
    """Resolve assessment instance references, including those inherited up to ``depth`` levels."""
    tables = open_export_tables(spark, folder)
    table_name = "asmt_assessment_instance"
    routes = plan_routes(tables, replace(SETTINGS, inherit_depth=depth), [table_name])[
        table_name
    ]
    return flatten_display_table(display_table(tables[table_name], routes, tables))


def resolve_dotted_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve dotted reference paths, such as ``caller_id.manager.name``, for each incident."""
    paths = {
        "caller_manager": "caller_id.manager.name",
        "caller_company": "caller_id.company.name",
        "ci_group_manager": "cmdb_ci.support_group.manager.name",
        "sla_breached": "u_primary_sla.has_breached",
    }
    routes = {name: Route.dotted(path, FIELD_TARGETS) for name, path in paths.items()}
    tables = open_export_tables(spark, folder)
    return resolve_records(tables["incident"], routes, tables).select(ID, *paths)


def resolve_list_references(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the user ids in each ticket's watch list to names."""
    tables = open_export_tables(spark, folder)
    watchers = resolve_list(tables["task"], "watch_list", tables["sys_user"], "name")
    return watchers.withColumnRenamed("labels", "watchers")


def task_root_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket with the number of the root ticket in its parent hierarchy."""
    roots = root_labels(open_export_tables(spark, folder)["task"], "parent", "number")
    return roots.withColumnRenamed("root_label", "root_number")


def manager_chain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's full management chain, with manager names."""
    chain = ancestor_labels(
        open_export_tables(spark, folder)["sys_user"], "manager", "name"
    )
    return chain.withColumnsRenamed(
        {"ancestor_id": "manager_id", "ancestor_label": "manager_name"}
    )


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current label of every record, partitioned by table name."""
    index = build_export_label_index(spark, open_export_tables(spark, folder))
    return create_empty_destination(spark).write(
        "label_index", index, partition_by=["table_name"]
    )


def resolve_by_link(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the label of each metric result's source record, whose table varies by row."""
    tables = open_export_tables(spark, folder)
    index = materialize(build_export_label_index(spark, tables))
    resolved = resolve_labels_by_link(tables["asmt_metric_result"], "source_id", index)
    return resolved.withColumnsRenamed(
        {"ref_key": "source_key", "linked_table": "source_table"}
    )
