"""Exact statistics on how reference keys match their target tables.

References are aggregated by key before they are joined to a target. This reduces a hot key to one
row per field that uses it, so none of these joins is skewed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    row_number,
    trim,
    try_divide,
)

from legible.conventions import ID, UPDATED_AT
from legible.frames import Tables, create_literal_df, union_all
from legible.operators.cells import (
    build_fields_df,
    unpivot_references,
    get_struct_fields,
)
from legible.operators.label_index import label_index
from legible.plans.metadata import Metadata
from legible.plans.resolution import (
    Plan,
    get_planned_fields,
    get_planned_targets,
    with_targets,
)

_FIELD_KEYS = ["table_name", "field"]
_RECORD_KEYS = ["target_table", "ref_key"]


def get_record_ids(
    spark: SparkSession, tables: Tables, table_names: Iterable[str]
) -> DataFrame:
    """Return each row's ID in the named tables as ``target_table, ref_key``, keeping duplicates."""
    id_dfs = [
        tables[name].select(lit(name).alias("target_table"), col(ID).alias("ref_key"))
        for name in sorted(set(table_names))
    ]
    return union_all(
        id_dfs or [create_literal_df(spark, [], "target_table string, ref_key string")]
    )


def get_target_ids(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    """Return the record IDs of the tables referenced by the planned fields."""
    return get_record_ids(
        spark, tables, (r.target for routes in plan.values() for r in routes)
    )


def reference_outcomes(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    """Count current records by lookup outcome for each planned field, to explain null labels.

    Each record is counted in exactly one of ``no_key, dangling, no_label, labelled``.
    """
    outcomes = {
        "no_key": "ref_key IS NULL",
        "dangling": "ref_key IS NOT NULL AND label_column IS NULL",
        "no_label": "label_column IS NOT NULL AND label IS NULL",
        "labelled": "label IS NOT NULL",
    }
    counts_df = (
        _get_key_usage(spark, tables, plan)
        .join(_get_target_labels(spark, tables, plan), _RECORD_KEYS, "left")
        .groupBy(*_FIELD_KEYS)
        .agg(
            *(
                expr(f"sum(uses) FILTER (WHERE {predicate}) AS {name}")
                for name, predicate in outcomes.items()
            )
        )
    )
    return (
        get_planned_targets(spark, plan)
        .join(counts_df, _FIELD_KEYS, "left")
        .fillna(0, list(outcomes))
    )


def dangling_references(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    """Find keys in current rows with no target record, with counts and first/last seen times."""
    return (
        _get_key_usage(spark, tables, plan)
        .where("ref_key IS NOT NULL")
        .join(get_target_ids(spark, tables, plan).distinct(), _RECORD_KEYS, "left_anti")
        .groupBy("target_table", col("ref_key").alias("missing_key"))
        .agg(
            F.sum("uses").alias("reference_count"),
            count("*").alias("field_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def most_referenced(
    spark: SparkSession, tables: Tables, plan: Plan, top: int = 20
) -> DataFrame:
    """Return the ``top`` most referenced records per target table, breaking ties by lowest ID.

    Spark applies the limit within each task before shuffling a target's candidates.
    """
    rank_window = Window.partitionBy("target_table").orderBy(
        desc("reference_count"), "ref_key"
    )
    return (
        unpivot_references(spark, tables, get_planned_fields(plan), current=True)
        .transform(with_targets, plan)
        .groupBy(*_RECORD_KEYS)
        .agg(
            count("*").alias("reference_count"),
            count_distinct("table_name").alias("table_count"),
        )
        .join(_get_target_labels(spark, tables, plan), _RECORD_KEYS)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
        .selectExpr(
            "target_table",
            "place",
            f"ref_key AS {ID}",
            "label",
            "reference_count",
            "table_count",
        )
    )


def find_ambiguous_labels(label_index_df: DataFrame) -> DataFrame:
    """Find labels shared by multiple records of a table, ignoring case and surrounding spaces."""
    label_counts_df = label_index_df.groupBy("table_name", "label").agg(
        count("*").alias("records"), F.min(ID).alias("first_id")
    )
    return (
        label_counts_df.groupBy(
            "table_name", lower(trim("label")).alias("folded_label")
        )
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("spelling_count"),
            F.min("first_id").alias("first_id"),
        )
        .where("folded_label != '' AND record_count > 1")
    )


def infer_targets(metadata: Metadata, tables: Tables) -> DataFrame:
    """Infer each reference column's target as the table matching the most keys, declared or not.

    Returns ``table_name, field, distinct_keys, best_target, matched_keys, coverage,
    is_declared``. A single join on the key compares all columns against all tables. Both sides are
    deduplicated, so a key produces at most one row per column and table.
    """
    spark = metadata.spark
    fields = get_struct_fields(tables)
    references_df = unpivot_references(spark, tables, fields).where(
        "ref_key IS NOT NULL"
    )
    keys_df = references_df.select(*_FIELD_KEYS, "ref_key").distinct()
    key_counts_df = keys_df.groupBy(*_FIELD_KEYS).agg(count("*").alias("distinct_keys"))
    best_targets_df = (
        keys_df.join(get_record_ids(spark, tables, tables).distinct(), "ref_key")
        .groupBy(*_FIELD_KEYS, "target_table")
        .count()
        .groupBy(*_FIELD_KEYS)
        .agg(
            expr("min_by(target_table, struct(-count, target_table)) AS best_target"),
            F.max("count").alias("matched_keys"),
        )
    )
    declared_df = metadata.declarations(list(tables)).selectExpr(
        "table_name",
        "element AS field",
        "target_table AS best_target",
        "true AS is_declared",
    )
    return (
        build_fields_df(spark, fields)
        .join(key_counts_df, _FIELD_KEYS, "left")
        .join(best_targets_df, _FIELD_KEYS, "left")
        .join(declared_df.distinct(), [*_FIELD_KEYS, "best_target"], "left")
        .fillna({"distinct_keys": 0, "matched_keys": 0, "is_declared": False})
        .withColumn("coverage", try_divide("matched_keys", "distinct_keys"))
        .select(
            *_FIELD_KEYS,
            "distinct_keys",
            "best_target",
            "matched_keys",
            "coverage",
            "is_declared",
        )
    )


def _get_key_usage(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    """Count current records per planned field and key (null included), with update time ranges."""
    return (
        unpivot_references(spark, tables, get_planned_fields(plan), current=True)
        .groupBy(*_FIELD_KEYS, "ref_key")
        .agg(
            count("*").alias("uses"),
            F.min(UPDATED_AT).alias("first_seen"),
            F.max(UPDATED_AT).alias("last_seen"),
        )
        .transform(with_targets, plan)
    )


def _get_target_labels(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    hops_by_target = {
        route.target: route.hops for routes in plan.values() for route in routes
    }
    return label_index(spark, tables, hops_by_target).toDF(
        *_RECORD_KEYS, "label_column", "label"
    )
