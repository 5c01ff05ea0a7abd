"""Plan which reference fields are resolved to labels and the lookup route for each."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    row_number,
    when,
)

from legible.conventions import SCOPE_DEPTH
from legible.frames import (
    Tables,
    collect_as_literal_df,
    column_kinds,
    create_literal_df,
    literal_map,
    open_tables,
    run_parallel,
)
from legible.functions.text import is_in
from legible.operators.cells import Fields
from legible.operators.routes import Hop, Route
from legible.plans.discovery import IS_FOREIGN_KEY
from legible.plans.labels import choose_label_columns
from legible.plans.mapping import build_mapping_from_choices
from legible.plans.metadata import Metadata, TableSet
from legible.settings import Settings

Plan = Mapping[str, Sequence[Route]]
"""Maps each table name to its routes, one per field to resolve."""


def get_resolvable_references(
    metadata: Metadata, tables: TableSet = None, depth: int = SCOPE_DEPTH
) -> DataFrame:
    """Return ``table_name, field, target_table, level`` for fields that declare a target.

    Unlike table discovery, this filters on the target rather than the declared type, so it
    includes tenant and list fields.
    """
    return (
        metadata.declarations(tables, depth)
        .where("has_target")
        .groupBy("table_name", col("element").alias("field"), "target_table")
        .agg(F.min("level").alias("level"))
    )


def build_resolution_plan(references_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Join each reference to its label's source table and column, dropping unmapped references."""
    return references_df.join(
        _get_target_labels(mapping_df), "target_table"
    ).selectExpr(
        "table_name",
        "field AS sys_name",
        "target_table AS reference_table",
        "element",
        "second_target AS reference_table_for_display_value",
        "display_value",
    )


def get_field_statuses(
    references_df: DataFrame, mapping_df: DataFrame, tables: Tables
) -> DataFrame:
    """Return each reference with its ``status``: 'resolved', or the reason it is skipped.

    The data dictionary can drift from the stored schemas, so mismatches are not errors. If a field
    has several valid targets, the nearest declaration is used and the others are 'shadowed'.

    Args:
        references_df: Output of ``get_resolvable_references``.
        tables: The ingested tables available to read: the referencing tables and their targets.
    """
    table_dfs = open_tables(references_df.sparkSession, tables, tables)
    kinds = literal_map(
        {t: column_kinds(table_dfs[t]) for t in table_dfs}, "map<string, string>"
    )
    joined_df = references_df.join(
        _get_target_labels(mapping_df), "target_table", "left"
    )
    for table_col, field_col, kind_col in [
        ("table_name", "field", "field_kind"),
        ("target_table", "element", "label_kind"),
        ("second_target", "display_value", "second_kind"),
    ]:
        joined_df = joined_df.withColumn(
            kind_col, kinds[col(table_col)][col(field_col)]
        )

    skip_reason_sql = """
        CASE WHEN field_kind IS NULL THEN 'field_missing'
             WHEN field_kind != 'struct' THEN 'not_struct'
             WHEN is_mapped IS NULL THEN 'target_unmapped'
             WHEN element IS NULL THEN 'no_label_column'
             WHEN label_kind IS NULL THEN 'target_missing'
             WHEN second_target IS NOT NULL AND second_kind IS NULL THEN 'second_target_missing'
        END"""
    priority_window = Window.partitionBy("table_name", "field").orderBy(
        asc_nulls_first("obstacle"), "level", "target_table"
    )
    status = when(row_number().over(priority_window) == 1, "resolved").otherwise(
        "shadowed"
    )
    return joined_df.withColumn("obstacle", expr(skip_reason_sql)).select(
        "table_name",
        "field",
        "target_table",
        coalesce("obstacle", status).alias("status"),
        "element",
        "second_target",
        "display_value",
    )


def collect_routes(statuses_df: DataFrame, table_names: Sequence[str]) -> Plan:
    """Collect the resolved fields as routes, which the driver needs to build the display tables.

    A field is resolved at most once and must exist in its table, so the number of collected rows
    is bounded by the total column count.
    """
    plan: dict[str, list[Route]] = {table: [] for table in table_names}
    for row in statuses_df.where("status = 'resolved'").collect():
        hops = [Hop(row.target_table, row.element)]
        if row.second_target is not None:
            hops.append(Hop(row.second_target, row.display_value))
        plan[row.table_name].append(Route(row.field, tuple(hops)))
    return {table: sorted(routes) for table, routes in plan.items()}


def plan_routes(
    tables: Tables, settings: Settings, subset: Sequence[str] | None = None
) -> Plan:
    """Compute the routes a refresh would use, without writing a manifest or a mapping.

    Args:
        subset: The base tables to plan for; defaults to all. Discovery still uses all base tables.
    """
    metadata = Metadata.read(tables)
    spark = metadata.spark
    readable_names = [name for name in tables if name not in settings.excluded_tables]
    selected_names = [name for name in subset or settings.base_tables if name in tables]
    _, base_dfs = run_parallel(
        spark,
        lambda: metadata.remember(
            {*readable_names, *selected_names, *settings.base_tables}
        ),
        lambda: open_tables(spark, tables, selected_names),
    )

    def load_references_and_tables() -> tuple[DataFrame, Tables]:
        references_df, required_names = _get_stored_references(
            metadata, base_dfs, readable_names, settings
        )
        return references_df, open_tables(spark, tables, required_names)

    (references_df, ingested_dfs), label_choices_df = run_parallel(
        spark,
        load_references_and_tables,
        lambda: collect_as_literal_df(
            choose_label_columns(metadata, readable_names, settings.fallback_names)
        ),
    )
    target_names = {
        row.target_table for row in references_df.collect()
    } & ingested_dfs.keys()
    target_dfs = {name: ingested_dfs[name] for name in target_names}
    mapping_df = build_mapping_from_choices(
        label_choices_df, metadata, target_dfs, settings.fallback_names
    )
    # Both inputs are bounded by the stored schemas; with one partition each, they join in one job.
    statuses_df = get_field_statuses(
        references_df.coalesce(1), mapping_df.coalesce(1).hint("merge"), ingested_dfs
    )
    return collect_routes(statuses_df, selected_names)


def build_routes_from_mapping(
    table: str, field_targets: Mapping[str, str], mapping_df: DataFrame, tables: Tables
) -> Sequence[Route]:
    """Build routes from explicit field targets and a user-supplied mapping, without metadata."""
    references_df = create_literal_df(
        mapping_df.sparkSession,
        [(table, field, target, 0) for field, target in field_targets.items()],
        "table_name string, field string, target_table string, level int",
    )
    return collect_routes(
        get_field_statuses(references_df, mapping_df, tables), [table]
    )[table]


def get_planned_fields(plan: Plan) -> Fields:
    """Return the names of each table's planned fields."""
    return {table: [route.field for route in routes] for table, routes in plan.items()}


def get_planned_targets(spark: SparkSession, plan: Plan) -> DataFrame:
    """Return ``table_name, field, target_table`` for each planned field."""
    rows = [
        (table, r.field, r.target) for table, routes in plan.items() for r in routes
    ]
    return create_literal_df(
        spark, rows, "table_name string, field string, target_table string"
    )


def with_targets(cells: DataFrame, plan: Plan) -> DataFrame:
    """Add ``target_table`` by inner joining to the plan on ``table_name`` and ``field``."""
    # Small enough to broadcast: at most one row per base table column.
    targets_df = broadcast(get_planned_targets(cells.sparkSession, plan))
    return cells.join(targets_df, ["table_name", "field"])


def _get_stored_references(
    metadata: Metadata,
    base_dfs: Tables,
    stored_names: Sequence[str],
    settings: Settings,
) -> tuple[DataFrame, set[str]]:
    """Return the resolvable references of ``base_dfs`` and the required table names in one pass.

    Grouping only by stored columns and stored targets bounds the number of rows collected.
    """
    fields = {field for df in base_dfs.values() for field in df.columns}
    is_resolvable = is_in("table_name", base_dfs) & (
        col("level") <= settings.inherit_depth
    )
    field = when(is_resolvable & is_in("element", fields), col("element")).alias(
        "field"
    )
    is_base_foreign_key = is_in("table_name", settings.base_tables) & expr(
        IS_FOREIGN_KEY
    )
    references_df = collect_as_literal_df(
        metadata.declarations(list({*base_dfs, *settings.base_tables}))
        .where(is_in("target_table", stored_names))
        .groupBy("table_name", field, "target_table")
        .agg(
            F.min("level").alias("level"),
            bool_or(is_base_foreign_key).alias("discovers"),
        )
    )
    required_names = {
        *settings.base_tables,
        *(r.target_table for r in references_df.collect() if r.discovers),
    }
    return references_df.where("field IS NOT NULL").drop("discovers"), required_names


def _get_target_labels(mapping_df: DataFrame) -> DataFrame:
    """Select the mapping columns for resolution; ``element`` falls back to ``display_value``."""
    return mapping_df.selectExpr(
        "`table` AS target_table",
        "true AS is_mapped",
        "coalesce(element, display_value) AS element",
        "reference_table_for_display_value AS second_target",
        "display_value",
    )
