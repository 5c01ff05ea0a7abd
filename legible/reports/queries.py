"""Predefined reports on an export folder. Each deduplicates records to their latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, trunc

from legible.conventions import ID
from legible.functions.references import extract_reference_key
from legible.operators.routes import Route, resolve_records
from legible.ticketing import FIELD_TARGETS, open_export_tables


def backlog_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count open tickets by assignment group name and class, including how many are unassigned."""
    tables = open_export_tables(spark, folder)
    routes = _build_routes(
        group_name="assignment_group.name", assignee=f"assigned_to.{ID}"
    )
    return (
        resolve_records(
            tables["task"], routes, tables, "state IN ('new', 'in_progress', 'on_hold')"
        )
        .groupBy("group_name", "sys_class_name")
        .agg(
            count("*").alias("open_count"),
            count_if(col("assignee").isNull()).alias("unassigned_count"),
            F.min("opened_at").alias("oldest_opened_at"),
        )
    )


def sla_breaches_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed SLA timers and their breaches by month and the ticket's company."""
    tables = open_export_tables(spark, folder)
    routes = _build_routes(company_name="task.company.name")
    month = trunc(col("end_time").cast("date"), "month").alias("end_month")
    return (
        resolve_records(tables["task_sla"], routes, tables, "stage = 'completed'")
        .groupBy("company_name", month)
        .agg(
            count("*").alias("clock_count"),
            count_if("has_breached").alias("breach_count"),
        )
        .withColumn("breach_rate", col("breach_count") / col("clock_count"))
    )


def survey_scores_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean customer survey scores by question and the ticket's assignment group."""
    tables = open_export_tables(spark, folder)
    answers_df = tables["asmt_metric_result"].withColumn(
        "instance_key", extract_reference_key("instance")
    )
    routes = _build_routes(
        group_name="instance.task_id.assignment_group.name", metric_name="metric.name"
    )
    return (
        resolve_records(answers_df, routes, tables, "actual_value BETWEEN 1 AND 5")
        .groupBy("group_name", "metric_name")
        .agg(
            count("*").alias("answer_count"),
            count_distinct("instance_key").alias("survey_count"),
            avg("actual_value").alias("mean_score"),
        )
    )


def _build_routes(**paths: str) -> dict[str, Route]:
    return {name: Route.dotted(path, FIELD_TARGETS) for name, path in paths.items()}
