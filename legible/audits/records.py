"""Detect data quality issues in exported records that affect display tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    struct,
    when,
)

from legible.conventions import EXPORTED_AT, ID, VERSION
from legible.frames import Tables, struct_columns, union_all
from legible.functions.references import (
    extract_reference_key,
    extract_reference_link,
    linked_table,
    has_table_marker,
)
from legible.functions.text import column
from legible.operators.cells import aggregate_fields
from legible.operators.routes import Route
from legible.operators.versions import get_current_rows
from legible.plans.resolution import Plan, get_planned_fields

_VERSIONS_PER_BLOCK = 65_536


def duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate ids in each table, which cause join fan-out in display tables.

    Returns ``table_name, sys_id, row_count, version_count, repeat_count, out_of_order``.
    ``out_of_order`` is true if a version arrived after a higher one.

    Each table is scanned once. Versions are compared within blocks and then across blocks to
    avoid skew: no single task has to sort every version of a frequently updated record.
    """
    record_keys = ["table_name", ID]
    rows = union_all(
        df.select(lit(name).alias("table_name"), ID, VERSION, EXPORTED_AT)
        for name, df in tables.items()
    )
    version_stats = rows.groupBy(*record_keys, VERSION).agg(
        count("*").alias("row_count"),
        lit(1).alias("version_count"),
        F.min(EXPORTED_AT).alias("first_arrival"),
        F.max(EXPORTED_AT).alias("last_arrival"),
        lit(False).alias("out_of_order"),
    )
    bucketed = version_stats.withColumn(
        "block", floor(col(VERSION) / _VERSIONS_PER_BLOCK)
    )
    record_stats = _merge_version_ranges(
        _merge_version_ranges(bucketed, [*record_keys, "block"], VERSION),
        record_keys,
        "block",
    )
    return record_stats.where("row_count > 1").selectExpr(
        *record_keys,
        "row_count",
        "version_count",
        "row_count - version_count AS repeat_count",
        "out_of_order",
    )


def link_consistency(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    """Check that each planned reference's link matches its key and declared target.

    Returns ``table_name, field, verdict, row_count, example_id`` for each verdict that occurs.
    """
    classified_tables = {
        table: tables[table].select(
            ID, *(_classify_link(r).alias(r.field) for r in routes)
        )
        for table, routes in plan.items()
    }
    # Use conditional aggregates, since grouping by verdict would sort every reference.
    verdict_aggs = {
        verdict: f"""struct(count_if({{field}} = '{verdict}') AS row_count,
                            min(if({{field}} = '{verdict}', {ID}, NULL)) AS example_id)"""
        for verdict in ("no_key", "no_link", "other_table", "other_id", "ok")
    }
    return (
        aggregate_fields(
            spark, classified_tables, get_planned_fields(plan), **verdict_aggs
        )
        .unpivot(["table_name", "field"], None, "verdict", "tally")
        .select("table_name", "field", "verdict", "tally.*")
        .where("row_count > 0")
    )


def diff_inherited_rows(
    child_df: DataFrame, parent_df: DataFrame, class_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the records that differ between a child table and its parent table.

    The parent also stores the child's records, under ``sys_class_name = class_name``. Current rows
    are compared on ``columns``, with references compared by key.

    Returns:
        ``sys_id, differing, child_version, parent_version``. The version is null on the side
        missing the record; otherwise ``differing`` is a comma-separated list of mismatched columns.
    """

    def prepare_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
        references = struct_columns(df)
        values = (
            (extract_reference_key(c) if c in references else column(c)).alias(c)
            for c in columns
        )
        return get_current_rows(df, struct(*values).alias("compared"), *extra_columns)

    child_rows = prepare_rows(child_df).toDF(ID, "child_version", "child")
    parent_rows = prepare_rows(parent_df, "sys_class_name").where(
        col("sys_class_name") == class_name
    )
    parent_rows = parent_rows.drop("sys_class_name").toDF(
        ID, "parent_version", "parent"
    )
    mismatches = (
        when(~col("child")[c].eqNullSafe(col("parent")[c]), c) for c in columns
    )
    in_both_tables = expr("child IS NOT NULL AND parent IS NOT NULL")
    return (
        child_rows.join(parent_rows, ID, "full")
        .withColumn("differing", when(in_both_tables, concat_ws(",", *mismatches)))
        .where("differing IS DISTINCT FROM ''")
        .select(ID, "differing", "child_version", "parent_version")
    )


def _classify_link(route: Route) -> Column:
    key = extract_reference_key(route.field)
    link = extract_reference_link(route.field)
    return (
        when(column(route.field).isNull(), None)
        .when(key.isNull() | (key == ""), "no_key")
        .when(link.isNull() | ~has_table_marker(link), "no_link")
        .when(linked_table(link) != route.target, "other_table")
        .when(~link.endswith(concat(lit("/"), key)), "other_id")
        .otherwise("ok")
    )


def _merge_version_ranges(
    ranges: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Aggregate version ranges by ``keys`` and flag out-of-order arrivals."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = col("first_arrival") < F.max("last_arrival").over(window)
    return (
        ranges.withColumn("overtook", coalesce(is_out_of_order, lit(False)))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("version_count").alias("version_count"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            expr("bool_or(out_of_order OR overtook) AS out_of_order"),
        )
    )
