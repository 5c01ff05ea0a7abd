"""Corpus vocabulary: exact counts for all words, and ids for the most frequent ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from legible.llm.ragged import Ragged
from legible.llm.tasks import Columns, map_partitions, slice_batches
from legible.llm.words import split_and_hash_words

RARE, END = 0, 1
"""Reserved ids for out-of-vocabulary words (identified by hash) and the end-of-document token."""

_END_HASH = 0
_MAX_BUFFERED_COUNTS = 1 << 21


def hash_tokens(texts: pa.Array) -> Ragged:
    """Return each text's word hashes, followed by the end-of-document hash."""
    words = split_and_hash_words(texts)
    return words.holding(words.values.view(np.int64)).ending_in(_END_HASH)


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for each distinct token, where ``word`` is its 64-bit hash."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        words, counts = [], []
        for batch in slice_batches(batches):
            batch_words, batch_counts = np.unique(
                hash_tokens(batch["text"]).values, return_counts=True
            )
            words.append(batch_words)
            counts.append(batch_counts)
            if sum(map(len, words)) >= _MAX_BUFFERED_COUNTS:
                yield sum_by_key(np.concatenate(words), np.concatenate(counts))
                words, counts = [], []
        if words:
            yield sum_by_key(np.concatenate(words), np.concatenate(counts))

    partial_counts = map_partitions(
        texts.select("text"), count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def build_vocabulary(counts: DataFrame, max_size: int) -> dict[str, np.ndarray]:
    """Assign ids to at most ``max_size`` words, in descending order of frequency.

    Words with equal counts are either all included or all excluded. Returns the arrays from
    ``build_id_table``, plus ``counts`` indexed by id. The count for ``RARE`` is left at 0.
    """
    words = counts.where(col("word") != _END_HASH)
    # The unpartitioned window is small: n tokens have fewer than sqrt(2n) distinct counts.
    running_total = F.sum("words").over(Window.orderBy(desc("count")))
    histogram = (
        words.groupBy("count")
        .agg(count("*").alias("words"))
        .withColumn("so_far", running_total)
    )
    cutoff = (
        histogram.where(col("so_far") > max_size).agg(F.max("count")).first()[0] or 0
    )
    top_words = words.where(col("count") > cutoff).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    num_docs = (
        counts.where(col("word") == _END_HASH).agg(F.sum("count")).first()[0] or 0
    )
    table = build_id_table(np.append(_END_HASH, top_words["word"].to_numpy()))
    return {**table, "counts": np.append([0, num_docs], top_words["count"].to_numpy())}


def get_out_of_vocabulary_counts(
    counts: DataFrame, vocabulary: dict[str, np.ndarray]
) -> DataFrame:
    """Return the counts of the words that ``build_vocabulary`` excluded."""
    min_count = int(vocabulary["counts"][END + 1 :].min(initial=2**63 - 1))
    return counts.where((col("word") != _END_HASH) & (col("count") < min_count))


def build_id_table(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Build a table for ``look_up_ids`` that maps distinct hashes to ids starting at ``END``.

    ``hashes`` is sorted and aligned with ``ids``, and ``slots`` holds the start offset of each
    hash prefix bucket. The maximum hash is appended as a sentinel so every search terminates.
    """
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    prefix_bits = len(hashes).bit_length() + 1
    lower_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << 64 - prefix_bits
    return {
        "hashes": np.append(hashes[order], np.uint64(2**64 - 1)),
        "ids": np.append(order + END, RARE).astype(np.int32),
        "slots": np.searchsorted(hashes[order], lower_bounds).astype(np.int32),
    }


def look_up_ids(table: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Return each hash's id in a table from ``build_id_table``, or ``RARE`` if it is missing."""
    table_hashes = table["hashes"]
    hashes = hashes.view(np.uint64)
    prefix_bits = len(table["slots"]).bit_length() - 1
    indices = table["slots"][(hashes >> 64 - prefix_bits).view(np.int64)].astype(
        np.int64
    )
    pending = np.flatnonzero(table_hashes[indices] < hashes)
    while len(pending):
        indices[pending] += 1
        pending = pending[table_hashes[indices[pending]] < hashes[pending]]
    return np.where(table_hashes[indices] == hashes, table["ids"][indices], RARE)
