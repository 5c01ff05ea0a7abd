"""Low-cost estimates to run before a refresh. None of them shuffles raw table rows."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from legible.frames import Tables
from legible.functions.text import percentage
from legible.operators.cells import Fields, build_fields_df, unpivot_references
from legible.plans.resolution import (
    Plan,
    get_planned_fields,
    get_planned_targets,
    with_targets,
)
from legible.profiling.keys import get_target_ids
from legible.sources.scratch import materialize

_FIELD_KEYS = ["table_name", "field"]

# Pre-aggregate sketches into this many groups so no single task merges all sketches of a scan.
_MERGE_GROUPS = 64


def estimate_key_cardinality(
    spark: SparkSession, tables: Tables, fields: Fields, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct keys per field with HyperLogLog.

    Returns ``table_name, field, key_count, distinct_keys``; only ``distinct_keys`` is approximate.

    Args:
        precision: The sketch has 2 ** precision buckets; 14 gives a standard error of 0.8%.
    """
    # Hash the keys first: the sketch ignores empty strings, which are valid keys.
    sketch = hll_sketch_agg(xxhash64("ref_key"), precision).alias("sketch")
    estimates_df = (
        _group_reference_keys(spark, tables, fields)
        .agg(count("*").alias("keys"), sketch)
        .groupBy(*_FIELD_KEYS)
        .agg(
            F.sum("keys").alias("key_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )
    return (
        build_fields_df(spark, fields).join(estimates_df, _FIELD_KEYS, "left").fillna(0)
    )


def estimate_hot_keys(
    spark: SparkSession, tables: Tables, fields: Fields, min_share: float = 0.015
) -> DataFrame:
    """Find hot keys that account for at least ``min_share`` of a column's non-null keys.

    Returns ``table_name, field, ref_key, share``. Each partition group reports its top 1,000 keys
    from a frequent-items sketch. The error for an omitted or miscounted key is below 0.3% of that
    group's rows, so the error in the summed shares is below 0.003.
    """
    top_keys_df = _group_reference_keys(spark, tables, fields).agg(
        count("*").alias("keys"), expr("approx_top_k(ref_key, 1000, 3000) AS heaviest")
    )
    top_keys_df = materialize(top_keys_df)
    totals_df = top_keys_df.groupBy(*_FIELD_KEYS).agg(F.sum("keys").alias("keys"))
    return (
        top_keys_df.select(*_FIELD_KEYS, inline("heaviest"))
        .groupBy(*_FIELD_KEYS, col("item").alias("ref_key"))
        .agg(F.sum("count").alias("uses"))
        .join(totals_df, _FIELD_KEYS)
        .selectExpr(*_FIELD_KEYS, "ref_key", "uses / keys AS share")
        .where(col("share") >= min_share)
    )


def estimate_match_rates(spark: SparkSession, tables: Tables, plan: Plan) -> DataFrame:
    """Return ``table_name, field, target_table, key_count, match_rate`` for each planned field.

    ``match_rate`` is the percentage of a field's keys found in its target table. Keys are not
    sampled, but are compared as 64-bit hashes and pre-aggregated before the shuffle. The rate can
    only be overestimated, when a dangling key's hash collides with that of an existing record.
    """
    key_hash = xxhash64("target_table", "ref_key").alias("record")
    keys_df = unpivot_references(spark, tables, get_planned_fields(plan)).where(
        "ref_key IS NOT NULL"
    )
    target_hashes_df = (
        get_target_ids(spark, tables, plan)
        .select(key_hash)
        .distinct()
        .withColumn("held", lit(1))
    )
    counts_df = (
        with_targets(keys_df, plan)
        .groupBy(*_FIELD_KEYS, key_hash)
        .count()
        .join(target_hashes_df, "record", "left")
        .groupBy(*_FIELD_KEYS)
        .agg(F.sum("count").alias("key_count"), expr("sum(count * held) AS matched"))
    )
    return (
        get_planned_targets(spark, plan)
        .join(counts_df, _FIELD_KEYS, "left")
        .fillna(0)
        .withColumn("match_rate", percentage("matched", "key_count"))
        .drop("matched")
    )


def _group_reference_keys(
    spark: SparkSession, tables: Tables, fields: Fields
) -> GroupedData:
    keys_df = unpivot_references(spark, tables, fields).where("ref_key IS NOT NULL")
    salted_df = keys_df.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
    return salted_df.groupBy(*_FIELD_KEYS, "group")
