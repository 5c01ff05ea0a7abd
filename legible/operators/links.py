"""Infer the target tables of reference columns from their links instead of the data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from legible.frames import Tables
from legible.functions.references import TABLE_MARKER, linked_table
from legible.operators.cells import Fields, aggregate_fields, get_reference_edges


def get_representative_links(
    spark: SparkSession, tables: Tables, fields: Fields
) -> DataFrame:
    """Return ``table_name, field, usable_links, link, linked_table`` for each field.

    The representative link is the lexicographically smallest one that names a table, so the
    result does not depend on row order.
    """
    usable_link_expr = (
        f"if(contains({{field}}.link, '{TABLE_MARKER}'), {{field}}.link, NULL)"
    )
    links = aggregate_fields(
        spark,
        tables,
        fields,
        usable_links=f"count({usable_link_expr})",
        link=f"min({usable_link_expr})",
    )
    return links.withColumn("linked_table", linked_table(col("link")))


def count_links_by_table(
    spark: SparkSession, tables: Tables, fields: Fields
) -> DataFrame:
    """Count each field's links by target table.

    Returns ``table_name, field, linked_table, row_count``. Links that do not name a table are
    counted under a null ``linked_table``.
    """
    return (
        get_reference_edges(spark, tables, fields)
        .groupBy("table_name", "field", linked_table(col("link")).alias("linked_table"))
        .agg(count("*").alias("row_count"))
    )
