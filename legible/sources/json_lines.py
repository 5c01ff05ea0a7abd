"""Load tables from JSON Lines files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, from_json, inline, lit
from pyspark.sql.types import ArrayType, StringType, StructType

from legible.frames import map_parallel, row_counts
from legible.sources.stores import TableStore

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "allowSingleQuotes": "false",
}
"""Parser options for strict JSON with microsecond-precision timestamps."""


class JsonLoadResult(NamedTuple):
    """The loaded table, and the ``file`` and ``line`` of each malformed record."""

    loaded: DataFrame
    quarantined: DataFrame


def parse_lines(
    lines_df: DataFrame, schema: StructType, timestamp_format: str = ""
) -> DataFrame:
    """Parse the ``line`` column with ``schema`` into a new ``row`` column, null if malformed.

    A line is valid if it is exactly one JSON object whose values match the schema's types.
    Spark's parser stops after the first JSON value, so each line is wrapped in an array to
    also detect multiple objects on one line and trailing characters.
    """
    wrapper_schema = (
        StructType().add("rows", ArrayType(schema)).add("__broken", StringType())
    )
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "__broken"}
    if timestamp_format:
        options["timestampNTZFormat"] = timestamp_format
    parsed = from_json(
        concat(lit('{"rows":['), "line", lit("]}")), wrapper_schema, options
    )
    # A generator expression stops the optimizer from re-parsing for each filter and column.
    return lines_df.select("*", inline(array(parsed))).selectExpr(
        *lines_df.columns,
        "if(__broken IS NULL AND size(rows) = 1, rows[0], NULL) AS row",
    )


def load_json_lines(
    folder: str, schema: StructType, destination: TableStore, name: str
) -> JsonLoadResult:
    """Overwrite table ``name`` with the records in ``folder``, quarantining malformed lines.

    Malformed lines are written to ``<name>_quarantine``. The load fails unless the row counts
    of the two written tables add up to the number of input lines.
    """
    spark = destination.spark
    lines_df = spark.read.text(folder).selectExpr(
        "_metadata.file_path AS file", "value AS line"
    )
    parsed_df = parse_lines(lines_df, schema)
    tables = {
        name: parsed_df.where("row IS NOT NULL").select("row.*"),
        f"{name}_quarantine": parsed_df.where("row IS NULL").select("file", "line"),
    }
    written = map_parallel(
        spark, lambda table: destination.write(table, tables[table]), tables
    )
    result = JsonLoadResult(*written.values())

    counts_df = row_counts(spark, {"lines": lines_df, **result._asdict()})
    counts = dict(counts_df.select("table_name", "row_count").collect())
    if counts["loaded"] + counts["quarantined"] != counts["lines"]:
        raise RuntimeError(
            f"loaded and quarantined lines do not add up in {folder}: {counts}"
        )
    return result
