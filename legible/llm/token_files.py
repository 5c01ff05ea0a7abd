"""Read and write a corpus as a single token id stream in Simple-8b encoded binary shards.

A dataset folder contains ``shards`` (see ``array_files``) and ``index``, a Parquet table that is
written last and records each shard's ``file``, ``n_docs``, ``n_tokens`` and ``start`` offset. Each
shard stores the arrays of ``simple8b.PackedIds``, plus ``doc_ids``, ``has_id`` and ``doc_offsets``.

Documents are sorted by ``doc_id`` ascending, nulls first, and never span shards. Null text is
treated as empty and produces only the end token. Rows with duplicate ids are all written, ordered
by text hash. Other columns are ignored. Empty input produces an empty index.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from legible.llm import simple8b
from legible.llm.array_files import read_arrays, write_arrays
from legible.llm.corpus import select_id_and_text, get_shuffle_partitions
from legible.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from legible.llm.tasks import SLICE_SIZE, Columns, map_partitions, slice_batches
from legible.llm.tokenizing import DocumentTokenizer
from legible.sources.files import SharedPath
from legible.sources.scratch import materialize, temporary_tables

IDS_PER_SHARD = 8 << 20
"""Token count at which the writer rolls over to a new shard. Bounds writer and reader memory."""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize documents and write them to ``folder``, which must not hold a completed stream."""
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    if (root / "index").exists():
        raise FileExistsError(f"{folder} holds a stream of tokens already")
    shard_folder = (root / "shards").qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (s["doc_id"].to_pylist(), tokenizer(s["text"]))
            for s in slice_batches(batches)
        )
        for shard_index, (doc_ids, token_ids) in enumerate(
            _batch_encoded_docs(encoded, shard_ids)
        ):
            stem = f"tokens-{partition_id:08d}-{shard_index:06d}"
            file_name = write_arrays(
                shard_folder, stem, TokenShard.arrays_of(doc_ids, token_ids)
            )
            yield [[file_name], [len(token_ids)], [len(token_ids.values)]]

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(get_shuffle_partitions(docs), "doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    with temporary_tables(spark):
        schema = "file string, n_docs long, n_tokens long"
        shards = materialize(map_partitions(sorted_docs, write_partition, schema))
        start_offset = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
        shards.withColumn("start", start_offset).write.parquet(str(root / "index"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token stream as one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    root = SharedPath(spark, folder)
    shard_folder = (root / "shards").qualified()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for doc_ids, starts, token_ids in TokenShard(
                shard_folder, entry["file"]
            ).documents():
                yield [
                    doc_ids,
                    entry["start"] + starts,
                    token_ids.lengths,
                    token_ids.as_binary(),
                ]

    index = spark.read.parquet(str(root / "index")).select("file", "start")
    repartitioned = index.repartition(get_shuffle_partitions(index))
    return map_partitions(
        repartitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the token ids in one shard. Does not require a Spark session."""

    def __init__(self, folder: str, name: str) -> None:
        arrays = read_arrays(folder, name)
        self.doc_ids = pa.array(arrays.pop("doc_ids"), mask=~arrays.pop("has_id"))
        self.doc_offsets = arrays.pop("doc_offsets")
        self._packed = simple8b.PackedIds(**arrays)

    @staticmethod
    def arrays_of(
        doc_ids: list[int | None], token_ids: Ragged
    ) -> dict[str, np.ndarray]:
        return {
            "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], np.int64),
            "has_id": np.array([doc_id is not None for doc_id in doc_ids]),
            "doc_offsets": token_ids.offsets,
            **simple8b.pack(token_ids.values.view(np.uint32))._asdict(),
        }

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, relative to the start of the shard."""
        return self._packed.unpack(start, stop)

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
        """Yield the document ids, start offsets and token ids of all documents, slice by slice."""
        split_points = np.flatnonzero(
            run_start_mask(self.doc_offsets[:-1] // SLICE_SIZE)
        )
        for start, stop in pairwise([*split_points, len(self.doc_ids)]):
            offsets = self.doc_offsets[start : stop + 1]
            token_ids = Ragged(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])
            yield self.doc_ids[start:stop], offsets[:-1], token_ids


def _batch_encoded_docs(
    encoded: Iterable[tuple[list, Ragged]], min_tokens: int
) -> Iterator[tuple[list, Ragged]]:
    """Concatenate slices into batches of at least ``min_tokens``. The last may be smaller."""
    encoded = iter(encoded)
    while True:
        doc_ids, values, lengths = [], [], []
        for slice_doc_ids, token_ids in encoded:
            doc_ids += slice_doc_ids
            values.append(token_ids.values)
            lengths.append(token_ids.lengths)
            if sum(map(len, values)) >= min_tokens:
                break
        if not doc_ids:
            return
        values = np.concatenate(values)
        yield doc_ids, Ragged(values, lengths_to_offsets(np.concatenate(lengths)))
