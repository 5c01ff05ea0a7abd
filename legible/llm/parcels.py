"""Batch many small records into a few compressed rows to reduce shuffle cost.

As a Spark row, an n-gram would cost twenty bytes of shuffle and a microsecond in the JVM. Instead,
each task sends one compressed payload (a *parcel*) per destination, at about five bytes per record.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import zstandard

from legible.llm.ragged import group_indices_by_label


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each destination with the indices of its records, in input order."""
    labels, indices = group_indices_by_label(destinations)
    return zip(labels.tolist(), indices)


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns of unsigned 32-bit integers, splitting each into byte planes first."""
    planes = (
        np.array(columns, "<u4")
        .view(np.uint8)
        .reshape(len(columns), -1, 4)
        .transpose(0, 2, 1)
    )
    stream = _get_compressor().compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in np.ascontiguousarray(planes)
        for plane in column
    ]
    return b"".join(blocks) + stream.flush()


def decompress_columns(payload: bytes, num_columns: int) -> np.ndarray:
    """Decompress a payload into a matrix with one row per original column."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        num_columns, 4, -1
    )
    return np.stack([planes[:, byte] for byte in range(4)], axis=-1).view("<u4")[
        :, :, 0
    ]


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    """Return the per-worker compressor, tuned for skewed bytes with few repeated sequences."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    return zstandard.ZstdCompressor(compression_params=params)
