"""Built-in queries over a raw export folder."""

from pyspark.sql import DataFrame, SparkSession

from legible.frames import open_tables
from legible.operators.display import flatten_display_table
from legible.sources.api_pages import deduplicate_pages, load_pages, missing_records
from legible.ticketing import (
    create_empty_destination,
    read_export_log,
    open_export_tables,
)


def scan_table(spark: SparkSession, folder: str, table: str = "task") -> DataFrame:
    """Return all rows and columns of an exported table, with references flattened to their keys."""
    return flatten_display_table(open_export_tables(spark, folder)[table])


def ingest_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild tables from recorded paginated API responses and report which are complete."""
    export = open_export_tables(spark, folder)
    schemas = {
        name: df.schema for name, df in open_tables(spark, export, export).items()
    }
    return load_pages(
        read_export_log(spark, folder, "api_pages"),
        schemas,
        create_empty_destination(spark),
    )


def api_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record ranges that are missing from a recorded API load and must be refetched."""
    responses_df = read_export_log(spark, folder, "api_pages")
    return missing_records(responses_df, deduplicate_pages(responses_df))
