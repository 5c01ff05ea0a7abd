"""Pack documents into fixed-capacity sequences using best-two-fit (Friesen and Langston, 1991).

Only documents longer than a sequence are split. Each sequence is filled greedily with the longest
chunk that still fits. Its shortest chunk is then swapped for the two unpacked chunks that best
fill the resulting gap, if that wastes less space. Chunks are hash-partitioned into groups of
bounded size that are packed independently, which costs about one extra sequence per group.

Null text is treated as empty and yields one chunk holding only the end token id. Every row is
packed, including duplicates and rows with a null id. Length ties are broken by ``doc_id`` and
``piece``. ``chunk_documents`` ignores other columns, and empty input produces empty output.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from legible.llm.corpus import select_id_and_text, compute_num_partitions
from legible.llm.ragged import Ragged, ragged_arange
from legible.llm.tasks import Columns, map_groups, map_slices
from legible.llm.tokenizing import DocumentTokenizer
from legible.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_with_counts,
)

CHUNKS_PER_GROUP = 16_000
"""Average number of chunks packed together by one task."""


def chunk_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``start`` is the token offset in the document. ``ids`` is binary: little-endian uint32 values.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer(batch["text"])
        chunk_indices = ragged_arange(0, -(-ids.lengths // capacity))
        doc_indices = chunk_indices.owners()
        starts = chunk_indices.values * capacity
        chunks = Ragged(
            ids.values, np.append(ids.offsets[doc_indices] + starts, len(ids.values))
        )
        doc_ids = batch["doc_id"].take(doc_indices)
        return [
            doc_ids,
            chunk_indices.values,
            starts,
            chunks.lengths,
            chunks.as_binary(),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_id_and_text(docs), chunk_batch, schema)


@leaves_only_its_result
def place_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = CHUNKS_PER_GROUP
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through, so drop ``ids`` first if only the packing plan is needed.
    """
    sort_keys = ["doc_id", "piece", "length"]
    nested_df = pieces.drop("sequence_id", "offset").select(
        *sort_keys, struct("*").alias("row")
    )
    schema = StructType(
        [nested_df.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    materialized_df, counts = materialize_with_counts(nested_df, pieces="count(*)")
    num_groups = compute_num_partitions(counts["pieces"], group_pieces)

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by([(name, "ascending") for name in sort_keys])
        sequence_ids, offsets = best_two_fit(group["length"].to_pylist(), capacity)
        return [
            group["row"],
            sequence_ids * num_groups + group["group"][0].as_py(),
            offsets,
        ]

    bucketed_df = materialized_df.withColumn(
        "group", pmod(xxhash64(*sort_keys), lit(num_groups))
    )
    return map_groups(bucketed_df, "group", pack_group, schema).select(
        "row.*", "sequence_id", "offset"
    )


@leaves_only_its_result
def place_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run ``place_pieces`` and join ``ids`` back afterwards, so no task holds a group's ids."""
    # Duplicate rows share ``doc_id`` and content, so add a surrogate key, stable once materialized.
    materialized_df = materialize(
        pieces.withColumn("__number", monotonically_increasing_id())
    )
    plan_df = place_pieces(materialized_df.drop("ids"), capacity).hint("shuffle_hash")
    return plan_df.join(materialized_df.select("__number", "ids"), "__number").drop(
        "__number"
    )


def pack_sequences(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Build training sequences: ``sequence_id``, ``length``, ``ids`` and their ``pieces``."""
    assigned_df = place_pieces(chunk_documents(docs, tokenizer, capacity), capacity)
    chunk_metadata = struct("offset", "length", "doc_id", "piece").alias("where")
    sorted_chunks = sort_array(collect_list(struct(chunk_metadata, "ids")))
    token_ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        token_ids.alias("ids"),
        sorted_chunks["where"].alias("pieces"),
    )


def best_two_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the items and return each one's zero-based sequence id and offset."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    unpacked = _LengthIndex(lengths, capacity)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_id = 0
    while unpacked.longest_within(capacity):
        items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        shortest = lengths[items[-1]]
        # Don't swap out a chunk that fits with no other: it needs its own sequence anyway.
        if len(items) > 1 and (
            pair := unpacked.best_pair(shortest + 1, shortest + remaining)
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(items.pop(), shortest)
            items += replacements
        offset = 0
        for item in items:
            sequence_ids[item], offsets[item] = sequence_id, offset
            offset += lengths[item]
        sequence_id += 1
    return sequence_ids, offsets


class _LengthIndex:
    """Items indexed by length. Available lengths are tracked in a bitset and its reverse."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self._capacity = capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._stock = self._mirrored = 0
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return ((self._stock & ((2 << max_length) - 1)) >> 1).bit_length()

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two available lengths with the largest sum in the inclusive range.

        Ties go to the most balanced pair, which saves short items for later.
        """
        for total in range(max_total, min_total - 1, -1):
            half = total // 2 if len(self._items[total // 2]) > 1 else (total - 1) // 2
            pair_mask = self._stock & (self._mirrored >> (self._capacity - total))
            if shorter := ((pair_mask & ((2 << half) - 1)) >> 1).bit_length():
                return total - shorter, shorter
        return None

    def _toggle(self, length: int) -> None:
        self._stock ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)
