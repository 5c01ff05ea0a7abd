"""Document and word definitions, and DataFrame helpers shared by all operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
"""ASCII whitespace. Other spaces, such as the no-break space, count as part of a word."""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BITMAP_WORDS = 1 << 20
"""Maximum number of rows in a broadcast key bitmap. Each row holds two longs."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions."""
    return docs_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``fn`` references it inside a loop over an array."""
    return transform(array(value), lambda bound: fn(bound))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(total: int | None, items_per_partition: int) -> int:
    """Return the number of partitions needed for ``total`` items, with a minimum of one."""
    return max(1, math.ceil((total or 0) / items_per_partition))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, salting so that no task processes a whole group.

    Groups are salted by the hash of ``spread_by``, and only the partial aggregates are merged.
    Each aggregation is ``(agg_fn, value)``, where ``agg_fn`` must be able to merge its own partial
    results, like ``min`` or ``sum``. The keys must not be null.
    """
    salted_df = rows.withColumn(
        "__salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    aggregates_df = salted_df.groupBy(*keys, "__salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    aggregates_df = aggregates_df.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(aggregates_df, [*keys, "__salt"]).drop("__salt")


def flag_members(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose keys may be in ``members``, using a single-hash Bloom filter.

    The members are broadcast as a fixed-size bitmap, so the rows are not shuffled. The false
    positive rate grows with the number of members, but there are no false negatives.
    """
    bit_index = pmod(xxhash64(*keys), lit(BITMAP_WORDS * 64))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = members.groupBy(word_index.alias("__word")).agg(
        bit_or(bit_mask).alias("__bits")
    )
    joined_df = rows.withColumn("__word", word_index).join(
        broadcast(bitmap_df), "__word", "left"
    )
    is_set = coalesce("__bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.withColumn(flag_column, is_set).drop("__word", "__bits")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it ends, instead of waiting for the next JVM GC.

    Useful for jobs where each step writes a table, as disk usage does not accumulate across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
