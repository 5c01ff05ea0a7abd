"""Helpers for running NumPy code in Spark tasks, with batch slicing to bound worker memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legible.llm.ragged import lengths_to_offsets, run_start_mask

SLICE_SIZE = 2 << 20
"""Target slice size, in bytes of text or list elements. Rows are never split across slices."""

Columns = Sequence[pa.Array | np.ndarray | list]
"""A batch of output rows, with one array per column of the output schema."""

Schema = str | StructType

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice holds about ``SLICE_SIZE`` of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        split_points = np.flatnonzero(run_start_mask(starts // SLICE_SIZE))
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of output rows."""
    build_batch = _prepare_batch_builder(df, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice produced by ``slice_batches``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    build_batch = _prepare_batch_builder(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped on ``key``."""
    build_batch = _prepare_batch_builder(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches(map(build_batch, func(lhs, rhs))), schema
    )


def _prepare_batch_builder(
    df: DataFrame, schema: Schema
) -> Callable[[Columns], pa.RecordBatch]:
    """Configure the session for Python tasks and return a record batch builder for ``schema``."""
    _configure_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def _configure_python_workers(spark: SparkSession) -> None:
    # Lower the 64 MB default: a task holds several copies of each batch, on and off the heap.
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_SIZE)
    # Extend PYTHONPATH so local workers can import the package from a source checkout.
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
