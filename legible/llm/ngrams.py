"""N-grams as a three-row matrix, one row per word position, with rare words kept distinct.

Frequent words are stored as compact ids and all others as 64-bit hashes. A hash is no more likely
to collide with the id range than with the hashes of an equal number of other words.
"""

import numpy as np
from pyspark.sql import Column

from legible.llm import parcels
from legible.llm.vocabulary import RARE, sum_by_key

ID_BITS = 21

NO_WORD = (1 << ID_BITS) - 1
"""Sentinel for the missing third word of a bigram. Greater than every word id."""


def is_hash(words: np.ndarray | Column) -> np.ndarray | Column:
    return (words < 0) | (words > NO_WORD)


def pack_ngram_key(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Pack three word ids into one integer key that preserves their lexicographic order."""
    return (first << ID_BITS | second) << ID_BITS | third


def counted(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their summed counts. Each input count defaults to 1."""
    has_hash = is_hash(ngrams).any(axis=0)
    keys = pack_ngram_key(*ngrams)[~has_hash]
    hashed_indices = np.flatnonzero(has_hash)
    hashed_indices = hashed_indices[np.lexsort(ngrams.take(hashed_indices, axis=1))]
    is_run_start = np.ones(len(hashed_indices), bool)
    is_run_start[1:] = np.diff(ngrams.take(hashed_indices, axis=1)).any(axis=0)
    run_starts = np.flatnonzero(is_run_start)
    if counts is None:
        keys, sums = np.unique(keys, return_counts=True)
        hashed_sums = np.diff(run_starts, append=len(hashed_indices))
    else:
        keys, sums = sum_by_key(keys, counts[~has_hash])
        hashed_sums = np.add.reduceat(
            counts[hashed_indices], run_starts, dtype=np.int64
        )
    distinct = np.empty((3, len(keys) + len(run_starts)), np.int64)
    for position in range(3):
        distinct[position, : len(keys)] = keys >> (2 - position) * ID_BITS & NO_WORD
    distinct[:, len(keys) :] = ngrams.take(hashed_indices[run_starts], axis=1)
    return distinct, np.append(sums, hashed_sums)


def serialize_ngrams(ngrams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize n-grams with one value each. Hashes go in a header and are replaced by ``RARE``."""
    columns = np.vstack([ngrams, values], dtype=np.uint32, casting="unsafe")
    hash_indices = np.flatnonzero(is_hash(ngrams))
    columns.put(hash_indices, RARE)
    hashes = ngrams.take(hash_indices).astype("<i8").tobytes()
    return (
        len(hash_indices).to_bytes(8, "little")
        + hashes
        + parcels.compress_columns(columns)
    )


def deserialize_ngrams(payload: bytes) -> np.ndarray:
    """Deserialize a payload into three rows of n-gram words and a fourth row of values."""
    hashes = np.frombuffer(payload, "<i8", int.from_bytes(payload[:8], "little"), 8)
    columns = parcels.decompress_columns(payload[8 + hashes.nbytes :], 4).astype(
        np.int64
    )
    columns.put(np.flatnonzero(columns[:3] == RARE), hashes)
    return columns


def map_hashes_to_ids(ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map words found in the sorted ``hashes`` to ids above ``NO_WORD``, assigned by rank.

    Any other hash maps to ``RARE``, which never appears in a stored n-gram.
    """
    indices = np.flatnonzero(is_hash(ngrams))
    queries, ids = ngrams.take(indices), ngrams.copy()
    ranks = np.searchsorted(hashes, queries)
    ids.put(
        indices,
        np.where(np.append(hashes, RARE)[ranks] == queries, NO_WORD + 1 + ranks, RARE),
    )
    return ids
