"""Detect metadata issues that silently leave references unresolved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from legible.conventions import SCOPE_DEPTH
from legible.frames import Tables, union_all
from legible.functions.text import is_blank
from legible.operators.cells import aggregate_fields
from legible.operators.lookups import look_up
from legible.plans.mapping import get_stored_columns
from legible.plans.metadata import Metadata
from legible.sources.scratch import checkpoint


def find_metadata_issues(metadata: Metadata) -> DataFrame:
    """Return ``table_name, finding, element``. ``element`` is null for table-level findings."""
    null_element = lit(None).cast("string").alias("element")
    registry_findings = (
        metadata.known_tables()
        .join(metadata.parents, "table_name", "left")
        .select(
            "table_name",
            _explode_findings(
                unregistered="registrations IS NULL",
                registered_twice="registrations > 1",
                dangling_parent="parent_dangles",
            ),
            null_element,
        )
    )
    display_flag_findings = (
        metadata.declarations(None, SCOPE_DEPTH)
        .where("display")
        .groupBy("table_name")
        .count()
        .select(
            "table_name", _explode_findings(several_flags="count > 1"), null_element
        )
    )
    named_fields = metadata.dictionary.where(
        (col("declared_on") != "") & ~is_blank("element")
    )
    keyed_fields = named_fields.withColumn("registrations", col("target_table"))
    no_target = is_blank("target_table")
    column_findings = (
        look_up(
            keyed_fields,
            {"registrations": [metadata.registry.groupBy("table_name").count()]},
        )
        .groupBy(col("declared_on").alias("table_name"), "element")
        .agg(
            count("*").alias("declarations"),
            bool_or(no_target & (col("field_type") == "reference")).alias(
                "lacks_target"
            ),
            bool_or(~no_target & col("registrations").isNull()).alias(
                "has_unknown_target"
            ),
        )
        .select(
            "table_name",
            _explode_findings(
                declared_twice="declarations > 1",
                missing_target="lacks_target",
                unknown_target="has_unknown_target",
            ),
            "element",
        )
    )
    return union_all([registry_findings, display_flag_findings, column_findings])


def detect_dictionary_drift(metadata: Metadata, tables: Tables) -> DataFrame:
    """Detect schema drift between the stored tables and the dictionary.

    Returns ``table_name, column_name, finding, non_null_count``. The finding is 'undeclared',
    'not_stored', 'not_struct' (a declared reference not stored as a struct) or 'not_reference'
    (a struct not declared as a reference). The count shows how much data is affected.
    """
    spark = metadata.spark
    join_keys = ["table_name", "column_name"]
    declared_columns = (
        metadata.declarations(list(tables))
        .where(~is_blank("element"))
        .groupBy("table_name", col("element").alias("column_name"))
        .agg(expr("bool_or(field_type <=> 'reference') AS is_reference"))
    )
    finding_sql = """
        CASE WHEN is_reference IS NULL THEN 'undeclared'
             WHEN kind IS NULL THEN 'not_stored'
             WHEN is_reference AND kind != 'struct' THEN 'not_struct'
             WHEN NOT is_reference AND kind = 'struct' THEN 'not_reference'
        END AS finding"""
    joined = declared_columns.join(get_stored_columns(spark, tables), join_keys, "full")
    findings = checkpoint(
        joined.selectExpr(*join_keys, finding_sql).where("finding IS NOT NULL")
    )

    # Scan only stored columns with a finding. The collect is bounded by the total column count.
    affected_columns: dict[str, list[str]] = {}
    for row in findings.where("finding != 'not_stored'").collect():
        affected_columns.setdefault(row.table_name, []).append(row.column_name)
    counts = aggregate_fields(
        spark, tables, affected_columns, non_null_count="count({field})"
    )
    return findings.join(
        counts.withColumnRenamed("field", "column_name"), join_keys, "left"
    )


def _explode_findings(**conditions: str) -> Column:
    """Emit one row for each finding whose SQL condition is true."""
    findings = (when(expr(condition), name) for name, condition in conditions.items())
    return explode(array_compact(array(*findings))).alias("finding")
