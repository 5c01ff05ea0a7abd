"""Five read-only acceptance audits that validate the output of a refresh."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from legible.conventions import LOW_MATCH_RATE, MAPPING, METADATA_TABLES, display_name
from legible.frames import Tables, create_literal_df, open_tables, row_counts, union_all
from legible.functions.references import KEY_SQL
from legible.functions.text import percentage
from legible.operators.cells import aggregate_fields, get_struct_fields
from legible.operators.display import replace_references_with_labels
from legible.operators.versions import get_current_rows
from legible.plans.mapping import MAPPING_COLUMNS, get_stored_columns
from legible.plans.metadata import Metadata
from legible.settings import Settings


class Acceptance:
    """Audits the destination tables after a refresh. Each result has a ``passed`` column."""

    def __init__(self, spark: SparkSession, stored: Tables, settings: Settings) -> None:
        self.spark = spark
        self.stored = stored
        self.settings = settings

    def ingestion(self) -> DataFrame:
        """Check that every base table exists and is non-empty, and no excluded table exists."""
        expected = [(name, "present") for name in self.settings.base_tables]
        expected += [
            (name, "absent") for name in dict.fromkeys(self.settings.excluded_tables)
        ]
        counts = row_counts(
            self.spark, open_tables(self.spark, self.stored, dict(expected))
        )
        return (
            create_literal_df(
                self.spark, expected, "table_name string, expected string"
            )
            .join(counts, "table_name", "left")
            .selectExpr(
                "table_name",
                "expected",
                "row_count IS NOT NULL AS is_present",
                "row_count",
                "if(expected = 'present', coalesce(row_count, 0) > 0, row_count IS NULL) AS passed",
            )
        )

    def mapping(self) -> DataFrame:
        """Check that the mapping is non-empty, has its eight columns and covers all base tables."""
        columns = self.stored[MAPPING].columns if MAPPING in self.stored else []
        mapping = self.stored[MAPPING] if columns else self.spark.range(0)
        table_col = col("table") if "table" in columns else lit(None)
        coverage = (
            count_if(table_col == name) > 0 for name in self.settings.base_tables
        )
        is_mapped = map_from_arrays(
            lit(list(self.settings.base_tables)), array(*coverage)
        )
        return (
            mapping.agg(is_mapped.alias("coverage"), count("*").alias("mapping_rows"))
            .select(
                explode("coverage").alias("table_name", "is_mapped"), "mapping_rows"
            )
            .withColumn("columns_ok", lit(sorted(columns) == sorted(MAPPING_COLUMNS)))
            .withColumn("passed", expr("is_mapped AND columns_ok AND mapping_rows > 0"))
        )

    def row_counts(self) -> DataFrame:
        """Check that every display table exists and matches its base table's row count.

        Extra rows indicate join fan-out caused by duplicate ids in a target table.
        """
        base_counts = row_counts(self.spark, self._bases)
        display_counts = row_counts(self.spark, self._displays)
        return (
            self._base_names()
            .join(
                base_counts.withColumnRenamed("row_count", "base_rows"),
                "table_name",
                "left",
            )
            .join(
                display_counts.withColumnRenamed("row_count", "display_rows"),
                "table_name",
                "left",
            )
            .selectExpr(
                "table_name",
                "display_rows IS NOT NULL AS display_exists",
                "base_rows",
                "display_rows",
                "display_rows - base_rows AS extra_rows",
                "coalesce(display_rows = base_rows, false) AS passed",
            )
        )

    def resolved_columns(self) -> DataFrame:
        """Check that each base table's declared references, own or inherited, resolve to labels."""
        join_keys = ["table_name", "field"]
        structs = (
            get_stored_columns(self.spark, self._bases)
            .where("kind = 'struct'")
            .drop("kind")
        )
        display_kinds = get_stored_columns(self.spark, self._displays).toDF(
            *join_keys, "shown_as"
        )
        fields = (
            structs.toDF(*join_keys)
            .join(display_kinds, join_keys, "left")
            .join(
                self._declared.withColumn("is_declared", lit(True)), join_keys, "left"
            )
            .withColumn("is_resolved", expr("coalesce(shown_as != 'struct', false)"))
        )
        # collect_list is safe here: its size is bounded by one table's column count.
        unresolved = expr(
            "collect_list(field) FILTER (WHERE is_declared AND NOT is_resolved)"
        )
        return (
            self._base_names()
            .join(fields, "table_name", "left")
            .groupBy("table_name")
            .agg(
                count("field").cast("int").alias("struct_columns"),
                count_if("is_resolved").cast("int").alias("resolved_columns"),
                count_if("is_declared").cast("int").alias("reference_fields"),
                array_join(sort_array(unresolved), ",").alias("unresolved"),
            )
            .withColumn("passed", expr("resolved_columns > 0 AND unresolved = ''"))
        )

    def match_rate(self) -> DataFrame:
        """Compute each declared reference's label count as a percentage of its exported keys.

        Warns below 50% and fails if labels outnumber keys. Values in an unresolved reference
        column also count as labels, so interpret this alongside ``resolved_columns``.
        """
        join_keys = ["table_name", "field"]
        fields = get_struct_fields(self._bases)
        display_fields = {
            table: [name for name in fields.get(table, ()) if name in df.columns]
            for table, df in self._displays.items()
        }
        label_counts = aggregate_fields(
            self.spark, self._displays, display_fields, label_count="count({field})"
        )
        return (
            aggregate_fields(
                self.spark, self._bases, fields, key_count=f"count({KEY_SQL})"
            )
            .join(self._declared, join_keys, "left_semi")
            .join(label_counts, join_keys, "left")
            .fillna({"label_count": 0})
            .withColumn("match_rate", percentage("label_count", "key_count"))
            .withColumn("warned", col("match_rate") < LOW_MATCH_RATE)
            .withColumn("passed", expr("label_count <= key_count"))
        )

    def verdicts(self) -> DataFrame:
        """Return one summary row per audit, with its check counts and failed tables."""
        audits = {
            "audit_ingestion": self.ingestion(),
            "audit_mapping": self.mapping(),
            "audit_row_counts": self.row_counts(),
            "audit_resolved_columns": self.resolved_columns(),
            "audit_match_rate": self.match_rate(),
        }
        return union_all(
            _summarize_checks(name, checks) for name, checks in audits.items()
        )

    def _base_names(self) -> DataFrame:
        return create_literal_df(
            self.spark, zip(self.settings.base_tables), "table_name string"
        )

    @cached_property
    def _bases(self) -> Tables:
        """Base tables, limited to the rows expected in their display tables."""
        base_tables = open_tables(self.spark, self.stored, self.settings.base_tables)
        if self.settings.current_rows_only:
            return {table: get_current_rows(df) for table, df in base_tables.items()}
        return base_tables

    @cached_property
    def _displays(self) -> Tables:
        """Display tables keyed by base table name, with label columns named after their fields."""
        display_to_base = {
            display_name(table): table for table in self.settings.base_tables
        }
        display_tables = open_tables(self.spark, self.stored, display_to_base)
        if self.settings.keep_references:
            display_tables = {
                name: replace_references_with_labels(df)
                for name, df in display_tables.items()
            }
        return {display_to_base[name]: df for name, df in display_tables.items()}

    @cached_property
    def _declared(self) -> DataFrame:
        """``table_name, field`` for base table fields with a declared or inherited target."""
        if not all(name in self.stored for name in METADATA_TABLES):
            return create_literal_df(self.spark, [], "table_name string, field string")
        declarations = Metadata.read(self.stored).declarations(
            self.settings.base_tables
        )
        fields = declarations.where("has_target").selectExpr(
            "table_name", "element AS field"
        )
        return fields.distinct()


def _summarize_checks(audit_name: str, checks: DataFrame) -> DataFrame:
    failed = ~col("passed")
    warned = col("warned") if "warned" in checks.columns else lit(False)
    failed_tables = sort_array(collect_set(when(failed, col("table_name"))))
    return checks.select(
        lit(audit_name).alias("audit"),
        count("*").alias("checked"),
        count_if(failed).alias("failed"),
        count_if(warned).alias("warned"),
        array_join(failed_tables, ",").alias("failed_tables"),
        (count_if(failed) == 0).alias("passed"),
    )
