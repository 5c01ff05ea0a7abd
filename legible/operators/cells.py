"""Unpivot or aggregate columns across many tables in one job, scanning each table once.

Per-column expressions are SQL templates in which ``{field}`` is the placeholder for the column.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from legible.conventions import ID, UPDATED_AT
from legible.frames import Tables, create_literal_df, struct_columns, union_all
from legible.functions.references import KEY_SQL
from legible.functions.text import quoted
from legible.operators.versions import get_current_rows

Fields = Mapping[str, Sequence[str]]
"""Column names by table."""

_EMPTY_REFERENCE_SCHEMA = (
    f"{ID} string, {UPDATED_AT} timestamp_ntz, none struct<link: string, value: string>"
)


def get_struct_fields(tables: Tables) -> Fields:
    """Return each table's reference (struct) columns, whether declared or not."""
    return {name: struct_columns(df) for name, df in tables.items()}


def build_fields_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return one ``table_name, field`` row per field, so empty tables are represented too."""
    rows = [(table, name) for table, names in fields.items() for name in names]
    return create_literal_df(spark, rows, "table_name string, field string")


def unpivot_references(
    spark: SparkSession,
    tables: Tables,
    fields: Fields,
    value_sql: str = KEY_SQL,
    value_name: str = "ref_key",
    *,
    current: bool = False,
) -> DataFrame:
    """Unpivot fields to ``table_name, sys_id, sys_updated_on, field, <value_name>``.

    Returns one row per input row and field, including null values.

    Args:
        value_sql: SQL template for the value to extract. The rest of the field is not read.
        current: Use only the latest version of each record.
    """

    def unpivot_table(table: str, df: DataFrame, names: Sequence[str]) -> DataFrame:
        updated_at = (
            UPDATED_AT if UPDATED_AT in df.columns else lit(None).alias(UPDATED_AT)
        )
        columns = [
            updated_at,
            *(expr(f"{value_sql.format(field=f)} AS {f}") for f in map(quoted, names)),
        ]
        projected = (
            get_current_rows(df, *columns) if current else df.select(ID, *columns)
        )
        long_df = projected.unpivot(
            [ID, UPDATED_AT], list(map(quoted, names)), "field", value_name
        )
        return long_df.select(lit(table).alias("table_name"), "*")

    return union_all(
        unpivot_table(*entry)
        for entry in _iter_tables_with_fields(spark, tables, fields)
    )


def get_reference_edges(
    spark: SparkSession, tables: Tables, fields: Fields
) -> DataFrame:
    """Return ``table_name, sys_id, field, ref_key, link`` for each non-null reference."""
    value_sql = (
        "if({field} IS NULL, NULL, struct(" + KEY_SQL + " AS ref_key, {field}.link))"
    )
    references = unpivot_references(spark, tables, fields, value_sql, "parts")
    return references.where("parts IS NOT NULL").select(
        "table_name", ID, "field", "parts.*"
    )


def aggregate_fields(
    spark: SparkSession, tables: Tables, fields: Fields, **aggregates: str
) -> DataFrame:
    """Return one row per field, with ``table_name, field`` and the named aggregates.

    Each task reduces its partition to a single row, so no sort or group-by is needed.
    """
    struct_sql = (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
        + ")"
    )

    def aggregate_table(table: str, df: DataFrame, names: Sequence[str]) -> DataFrame:
        columns = list(map(quoted, names))
        wide_df = df.selectExpr(
            *(f"{struct_sql.format(field=c)} AS {c}" for c in columns)
        )
        return wide_df.unpivot(
            [lit(table).alias("table_name")], columns, "field", "summary"
        )

    long_df = union_all(
        aggregate_table(*entry)
        for entry in _iter_tables_with_fields(spark, tables, fields)
    )
    return long_df.where("table_name != ''").select("table_name", "field", "summary.*")


def _iter_tables_with_fields(
    spark: SparkSession, tables: Tables, fields: Fields
) -> Iterator[tuple[str, DataFrame, Sequence[str]]]:
    """Yield the tables with fields or, if none, an empty placeholder that preserves the schema."""
    yield from (
        (table, tables[table], names) for table, names in fields.items() if names
    )
    if not any(fields.values()):
        yield "", create_literal_df(spark, [], _EMPTY_REFERENCE_SCHEMA), ["none"]
