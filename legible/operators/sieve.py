"""Bitmap pre-filtering to separate rows unaffected by a join or aggregation, without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from legible.functions.text import column, quoted
from legible.sources.scratch import materialize

WORDS = 2**19
"""Maximum number of 64-bit words in a bitmap. Bounds the broadcast size regardless of key count."""


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter on the ``key`` column. Null is treated as a regular value.

    There are no false negatives, but the false positive rate grows as the bitmap fills up,
    so matching rows still need an exact comparison.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Sieve":
        """Build a filter from all keys in ``df``."""
        return cls(key, _build_bitmap(df.select(_hash_key(key).alias("hash"))))

    @classmethod
    def of_repeated(cls, df: DataFrame, key: str) -> "Sieve":
        """Build a filter from the duplicate keys in ``df``."""
        return cls(
            key,
            _build_bitmap(
                df.groupBy(_hash_key(key).alias("hash")).count().where("count > 1")
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and non-matches. Each result scans ``df`` separately."""
        word_index, mask = _get_word_and_mask(_hash_key(self.key))
        is_set = (word_index == col("__word")) & (col("__bits").bitwiseAND(mask) != 0)
        bitmap_df = broadcast(self.words)
        return df.join(bitmap_df, is_set, "left_semi"), df.join(
            bitmap_df, is_set, "left_anti"
        )


def _hash_key(key: str) -> Column:
    return xxhash64(column(key))


def _get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and single-bit mask for a hash."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(WORDS)), mask


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    word_index, mask = _get_word_and_mask(col("hash"))
    return materialize(
        hashes.groupBy(word_index.alias("__word")).agg(bit_or(mask).alias("__bits"))
    )
