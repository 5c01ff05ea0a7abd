"""Reconstruct tables from recorded responses of the source system's paginated API.

A table is fetched in *pulls*, each a slice of its rows read page by page. A page can have multiple
responses, and a response can be an error, truncated or missing a record, even with status 200.
Only responses that parse are used, and a table is complete only if no record is missing.

Each response has ``response_id, table_name, pull_id, page_offset, http_status, body`` and the
``total_count`` header, the number of records in the entire pull.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, expr, size, struct
from pyspark.sql.types import StructType

from legible.frames import map_parallel, create_literal_df
from legible.functions.text import is_in
from legible.sources.json_lines import parse_lines
from legible.sources.scratch import (
    materialize,
    materialize_with_counts,
    temporary_tables,
)
from legible.sources.stores import TableStore

_PULL_KEYS = ["table_name", "pull_id"]
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def deduplicate_pages(responses_df: DataFrame) -> DataFrame:
    """Keep the valid response with the most records for each page, using the latest on ties.

    Returns ``table_name, pull_id, page_offset``, the number of ``records`` and the ``response_id``.
    """
    page_sizes_df = _parse_complete_pages(responses_df).withColumn(
        "records", size("records").cast("long")
    )
    best_response = F.max(struct("records", "response_id")).alias("best")
    return (
        page_sizes_df.groupBy(*_PULL_KEYS, "page_offset")
        .agg(best_response)
        .select(*_PULL_KEYS, "page_offset", "best.*")
    )


def missing_records(responses_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return ``table_name, pull_id, page_offset, missing`` for each pagination gap to refetch.

    ``missing`` is null if no response reported the pull's total count. ``pages_df`` is the output
    of ``deduplicate_pages`` for the same responses.
    """
    pulls_df = responses_df.groupBy(*_PULL_KEYS).agg(
        F.max("total_count").alias("total")
    )
    boundaries_df = pulls_df.selectExpr(
        *_PULL_KEYS, "explode(array(0L, total)) AS page_offset", "0L AS records"
    )
    preceding_window = Window.partitionBy(*_PULL_KEYS).orderBy(
        asc_nulls_last("page_offset"), "records"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages_df.drop("response_id")
        .unionByName(boundaries_df)
        .withColumn(
            "covered", F.max(expr("page_offset + records")).over(preceding_window)
        )
        .where("page_offset IS NULL OR page_offset > covered")
        .selectExpr(
            *_PULL_KEYS, "covered AS page_offset", "page_offset - covered AS missing"
        )
    )


def load_pages(
    responses_df: DataFrame, schemas: Mapping[str, StructType], destination: TableStore
) -> DataFrame:
    """Write the records of each fetched table in ``schemas`` and return a load report.

    If a table has a gap or a record that doesn't match its schema, the existing table is not
    overwritten and the valid records go to ``<table>_partial``. The report has ``table_name,
    stored_as, row_count, unreadable, gaps``.
    """
    spark = destination.spark
    responses_df = responses_df.where(is_in("table_name", schemas))
    with temporary_tables(spark):
        pages_df = materialize(deduplicate_pages(responses_df))
        parsed_pages_df = _parse_complete_pages(
            responses_df.join(pages_df, "response_id", "left_semi")
        )
        records_df = materialize(
            parsed_pages_df.select("table_name", explode("records").alias("line"))
        )
        gap_counts = dict(
            missing_records(responses_df, pages_df)
            .groupBy("table_name")
            .count()
            .collect()
        )

        def load_table(name: str) -> tuple:
            lines_df = records_df.where(col("table_name") == name)
            parsed_df = parse_lines(lines_df, schemas[name], _TIMESTAMP_FORMAT).select(
                "row"
            )
            parsed_df, counts = materialize_with_counts(
                parsed_df, unreadable="count_if(row IS NULL)"
            )
            output_name = (
                f"{name}_partial"
                if name in gap_counts or counts["unreadable"]
                else name
            )
            written_df = destination.write(
                output_name, parsed_df.dropna().select("row.*")
            )
            return (
                name,
                output_name,
                written_df.count(),
                counts["unreadable"],
                gap_counts.get(name, 0),
            )

        table_names = (
            name for (name,) in responses_df.select("table_name").distinct().collect()
        )
        report_rows = map_parallel(spark, load_table, table_names).values()
    schema = "table_name string, stored_as string, row_count long, unreadable long, gaps long"
    return create_literal_df(spark, report_rows, schema)


def _parse_complete_pages(responses_df: DataFrame) -> DataFrame:
    """Parse HTTP 200 responses into pages of JSON string ``records``, dropping malformed bodies."""
    successful_df = responses_df.where("http_status = 200").withColumnRenamed(
        "body", "line"
    )
    parsed_df = parse_lines(successful_df, StructType.fromDDL("result array<string>"))
    pages_df = parsed_df.selectExpr(
        *_PULL_KEYS, "page_offset", "response_id", "row.result AS records"
    )
    return pages_df.where("records IS NOT NULL")
