"""Key salting for skewed joins."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from legible.functions.text import column, quoted
from legible.sources.scratch import materialize

HOT_KEY_ROWS = 10_000
"""Minimum number of join output rows for a key to be worth salting."""

HOT_KEY_THRESHOLD = 100
"""Keys with at least this many rows in a lookup table are salted on both sides of the join."""

SALTED_KEYS = 1_000
"""Limit on salted keys per column. Less frequent keys are joined unsalted, with the same result."""

MIN_SALT_BUCKETS = 64
"""Minimum number of salt buckets. Salts are hash-partitioned, so too few distribute unevenly."""

_SALT = "__salt"


@dataclass(frozen=True)
class Salting:
    """Distributes hot keys across ``ways`` salt buckets without changing the join result."""

    hot_hashes: tuple[int, ...]
    ways: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], fanout: int = 1) -> "Salting":
        """Detect hot values in the ``keys`` columns using exact counts of their hashes.

        Null is counted like any other value.

        Args:
            fanout: Maximum number of join output rows per row of ``df``.
        """
        heavy_hitters = _find_heavy_hitters(
            df, keys, HOT_KEY_ROWS / fanout, SALTED_KEYS * len(keys)
        )
        return cls(tuple(heavy_hitters), get_salt_bucket_count(df))

    def join(
        self, skewed_df: DataFrame, other_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Run a salted 'inner' or 'left' join on ``key``, replicating hot-key rows of ``other_df``.

        Hot-key rows are salted by input partition ID. This distributes even identical rows
        and, unlike a random salt, is deterministic across task retries.
        """
        salted_df = self.spread(skewed_df, key)
        replicated_df = self.repeat(other_df, key)
        return salted_df.join(replicated_df, self.on(key), how).drop(_SALT)

    def on(self, key: str) -> list[str]:
        """Return the join keys. An input already grouped by them is not shuffled again."""
        return [key, _SALT] if self.hot_hashes else [key]

    def spread(self, skewed_df: DataFrame, key: str) -> DataFrame:
        """Assign one salt to each row on the skewed side of ``join``."""
        if not self.hot_hashes:
            return skewed_df
        salt = when(has_hash(key, self.hot_hashes), spark_partition_id() % self.ways)
        return skewed_df.withColumn(_SALT, salt.otherwise(0))

    def repeat(self, other_df: DataFrame, key: str) -> DataFrame:
        """Replicate each row on the other side of ``join`` once per possible salt of its key."""
        if not self.hot_hashes:
            return other_df
        max_salt = when(has_hash(key, self.hot_hashes), self.ways - 1).otherwise(0)
        return other_df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))

    def without_hot_copies(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate identical rows that have a hot key. Other rows are not shuffled."""
        if not self.hot_hashes:
            return df
        is_hot = has_hash(key, self.hot_hashes)
        return df.where(~is_hot).unionByName(df.where(is_hot).distinct())


@dataclass(frozen=True)
class Demand:
    """Probe-side statistics for a lookup: the count of non-null ``keys`` and their ``salting``."""

    keys: int
    salting: Salting

    @classmethod
    def measure(
        cls, df: DataFrame, column_groups: Collection[Sequence[str]]
    ) -> list["Demand"]:
        """Compute exact key statistics for each column group in a single pass over ``df``."""

        def hash_with_group(group_index: int, key: Column) -> Column:
            return struct(lit(group_index), when(key.isNotNull(), xxhash64(key)))

        hash_exprs = [
            hash_with_group(i, column(name))
            for i, names in enumerate(column_groups)
            for name in names
        ]
        is_total = col("hash").isNull()
        counts_df = (
            df.select(inline(array(*hash_exprs)).alias("group", "hash"))
            .where("hash IS NOT NULL")
            .groupingSets([["group"], ["group", "hash"]], "group", "hash")
            .count()
            .where(is_total | (col("count") >= HOT_KEY_ROWS))
            .orderBy(is_total.desc(), desc("count"))
            .limit(len(column_groups) + SALTED_KEYS * len(hash_exprs))
        )
        group_counts = [{} for _ in column_groups]
        for group_index, key_hash, row_count in counts_df.collect():
            group_counts[group_index][key_hash] = row_count
        totals = [counts.pop(None, 0) for counts in group_counts]
        num_buckets = get_salt_bucket_count(df)
        return [
            cls(total, Salting(tuple(counts), num_buckets))
            for total, counts in zip(totals, group_counts)
        ]


@dataclass(frozen=True)
class Copies:
    """Key frequency statistics for a lookup table.

    Attributes:
        crowded: Hashes of the hot keys.
        most: Maximum row count of any other key.
        rows: Total row count, including duplicate and null keys.
    """

    crowded: tuple[int, ...]
    most: int
    rows: int

    @classmethod
    def measure(cls, lookup_df: DataFrame) -> "Copies":
        # Hashes are never null, so a null sentinel gives the total row count in the same pass.
        hashes = explode(array(xxhash64(column(lookup_df.columns[0])), lit(None)))
        counts_df = lookup_df.select(hashes.alias("hash")).groupBy("hash").count()
        sorted_counts_df = counts_df.where("hash IS NULL OR count > 1").orderBy(
            desc("count")
        )
        duplicate_counts = dict(sorted_counts_df.limit(SALTED_KEYS + 2).collect())
        total_rows = duplicate_counts.pop(None, 0)
        threshold = min(HOT_KEY_THRESHOLD, HOT_KEY_ROWS)
        hot_hashes = tuple(
            key for key, count in duplicate_counts.items() if count >= threshold
        )[:SALTED_KEYS]
        return cls(
            hot_hashes,
            max(list(duplicate_counts.values())[len(hot_hashes) :], default=1),
            total_rows,
        )


def get_salt_bucket_count(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MIN_SALT_BUCKETS
    )


def has_hash(key: str, hashes: Sequence[int]) -> Column:
    """Return whether the hash of ``key`` is in ``hashes``. The result is never null."""
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return expr(f"xxhash64({quoted(key)}) IN ({hash_literals})")


def join_with_grid_salting(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Inner join two DataFrames that may both be heavily skewed on ``key``.

    One side is salted across the rows of a grid and the other across its columns, so each cell
    produces an equal share of the output. Row IDs are materialized to shared storage to keep
    the salts deterministic across task retries.
    """
    dfs_with_ids = (
        df.withColumn(_SALT, monotonically_increasing_id())
        for df in (left_df, right_df)
    )
    left_df, right_df = map(materialize, dfs_with_ids)
    num_buckets = get_salt_bucket_count(left_df)
    height = min(
        num_buckets,
        math.ceil(
            math.sqrt(num_buckets * (left_df.count() + 1) / (right_df.count() + 1))
        ),
    )
    width = math.ceil(num_buckets / height)

    def add_grid_salts(
        df: DataFrame,
        salt_col: str,
        num_salts: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        salted_df = df.withColumn(salt_col, pmod(F.hash(_SALT), lit(num_salts))).drop(
            _SALT
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    # An explicit partition count stops AQE from coalescing partitions with small inputs.
    join_keys = [key, "__row", "__column"]
    left_df = add_grid_salts(left_df, "__row", height, "__column", width).repartition(
        num_buckets, *map(column, join_keys)
    )
    return left_df.join(
        add_grid_salts(right_df, "__column", width, "__row", height), join_keys
    ).drop(*join_keys[1:])


def _find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_count: float, limit: int
) -> dict[int, int]:
    """Return counts for the top ``limit`` hashes that reach ``min_count``, most frequent first."""
    hashes = explode(array(*(xxhash64(column(key)) for key in keys))).alias("hash")
    counts_df = (
        df.select(hashes).groupBy("hash").count().where(col("count") >= min_count)
    )
    return dict(counts_df.orderBy(desc("count")).limit(limit).collect())
