"""Build each document's word shingle set, ordered by ascending frequency, and its adaptive prefix.

Documents are hash-partitioned into blocks. Each block sends its distinct shingles to buckets that
compute corpus-wide document frequencies and send them back. Both shuffles use packed arrays, at
about five bytes per shingle. A shingle unique to one document can never match, so it is counted
and then dropped; most documents end up with no candidate matches at all.

Shingles are 64-bit hashes. Buckets use truncated hashes, so collisions can overestimate a
frequency. This changes the ordering consistently across documents and never affects the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from xxhash import xxh3_128_digest

from legible.llm.corpus import (
    select_id_and_text,
    compute_num_partitions,
    get_shuffle_partitions,
    text_or_empty,
)
from legible.llm.ragged import Ragged, ragged_arange, run_start_mask
from legible.llm.tasks import Columns, map_cogroups, map_groups
from legible.llm.words import hash_words, mix64, split_words

BLOCK_BYTES = 4 << 20
"""Target average bytes of text per block. There are as many buckets as blocks."""

MAX_MATCHES = 4
"""Upper bound on the prefix overlap, in shingles, that can be required of a candidate."""

SIGNATURE_WORDS = 8
"""Bitmap signature size in 64-bit words. Each shingle flips one bit, so the Hamming distance of two
signatures is a lower bound on their sets' symmetric difference (Sandes, Teodoro and Melo, 2020)."""

_SHINGLES_VERIFIED_PER_POSTING = 8
_FREQUENCY_BINS_PER_DOUBLING = 6
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = """node long, doc_id long, text_hash long, size long, unshared long, digest binary,
              shared array<long>, prefix array<long>, frequencies array<long>, matches int,
              signature array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if their sets of ``words``-word shingles reach a Jaccard threshold."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid floating-point errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def probe_length(self, size: int) -> int:
        """Return the prefix length that guarantees an overlap with every similar set."""
        return size - -(-size * self.ratio.numerator // self.ratio.denominator) + 1


def build_shingle_profiles(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one shingle profile per row of ``docs``.

    Every profile has a unique ``node`` id, ``doc_id``, ``text_hash``, the set ``size`` and the
    number of ``unshared`` shingles. Documents that could have a match also get a ``digest`` of the
    set, the ``shared`` shingles by ascending frequency, the shared part of the longest ``prefix``
    with its approximate ``frequencies``, the minimum prefix ``matches`` required of a candidate,
    and a bitmap ``signature``.
    """
    texts = select_id_and_text(docs, xxhash64(text_or_empty()).alias("text_hash"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0]
    num_partitions = max(
        compute_num_partitions(total_bytes, BLOCK_BYTES), get_shuffle_partitions(docs)
    )
    blocks = texts.withColumn(
        "block", pmod(F.hash("doc_id", "text_hash"), lit(num_partitions))
    )
    counts = map_groups(
        blocks,
        "block",
        lambda block: _count_block_shingles(block, config.words, num_partitions),
        "bucket int, block int, keys binary, counts binary",
    )
    freq_bins = map_groups(
        counts,
        "bucket",
        _bin_shingle_frequencies,
        "bucket int, block int, grades binary",
    )
    return map_cogroups(
        blocks,
        freq_bins,
        "block",
        lambda block, block_bins: _profiles(block, block_bins, config),
        _PROFILE_SCHEMA,
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's sorted, distinct shingles. Words too few to fill a shingle form just one."""
    words, indices = split_words(texts)
    padded = indices.holding(hash_words(words)[indices.values])
    for _ in range(shingle_size - 1):
        padded = padded.ending_in(0)
    hashes = np.zeros(
        len(padded.values) - (shingle_size - 1) * bool(len(texts)), np.uint64
    )
    for offset in range(shingle_size):
        hashes *= _ROLLING_HASH_MULTIPLIER
        hashes += padded.values[offset : offset + len(hashes)]
    lengths = indices.lengths
    starts = ragged_arange(
        padded.offsets[:-1], np.maximum(lengths - shingle_size + 1, lengths > 0)
    )
    return starts.holding(mix64(hashes[starts.values])).counted()[0]


def choose_min_prefix_matches(other_doc_counts: np.ndarray, probe_length: int) -> int:
    """Choose how many prefix shingles a candidate must share to minimise the estimated cost.

    ``other_doc_counts`` holds the number of other documents containing each shared shingle, in
    order. Requiring m matches extends the prefix by m - 1 shingles, whose postings must be read.
    In return, each candidate accounts for m postings, so at most one in m needs verification.
    """
    postings = np.cumsum(other_doc_counts[: probe_length + MAX_MATCHES - 1])[
        probe_length - 1 :
    ]
    candidates = np.minimum(postings[0], postings / np.arange(1, len(postings) + 1))
    costs = (
        postings + candidates * len(other_doc_counts) / _SHINGLES_VERIFIED_PER_POSTING
    )
    return int(np.argmin(costs)) + 1


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> Columns:
    sets = build_shingle_sets(block["text"].combine_chunks(), shingle_size)
    shingles, counts = np.unique(sets.values, return_counts=True)
    bucket_ids = (shingles >> 32) * np.uint64(num_buckets) >> 32
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    keys = Ragged(shingles.astype(np.uint32), np.append(starts, len(shingles)))
    counts = keys.holding(np.minimum(counts, 2**16 - 1).astype(np.uint16))
    block_ids = pa.repeat(block["block"][0], len(keys))
    return [bucket_ids[starts], block_ids, keys.as_binary(), counts.as_binary()]


def _bin_shingle_frequencies(bucket: pa.Table) -> Columns:
    """Return log-scale document frequency bins for each block's shingles, in input order."""
    keys = Ragged.of_buffers(bucket["keys"].to_pylist(), np.uint32)
    counts = Ragged.of_buffers(bucket["counts"].to_pylist(), np.uint16)
    _, inverse = np.unique(keys.values, return_inverse=True)
    freq_bins = np.round(
        np.log2(np.bincount(inverse, counts.values)) * _FREQUENCY_BINS_PER_DOUBLING
    )
    freq_bins = keys.holding(np.minimum(freq_bins, 255).astype(np.uint8)[inverse])
    return [bucket["bucket"], bucket["block"], freq_bins.as_binary()]


def _profiles(
    block: pa.Table, block_bins: pa.Table, config: SimilarityConfig
) -> Iterator[Columns]:
    # Sort so that node ids are deterministic across task retries.
    block = block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    sets = build_shingle_sets(block["text"].combine_chunks(), config.words)
    _, inverse = np.unique(sets.values, return_inverse=True)
    freq_bins = Ragged.of_buffers(
        block_bins.sort_by("bucket")["grades"].to_pylist()
    ).values
    freq_bins = sets.holding(freq_bins[inverse])
    sizes = sets.lengths
    unshared_counts = freq_bins.holding(freq_bins.values == 0).sums()
    shared_probes = config.probe_length(sizes) - unshared_counts
    can_match = (shared_probes > 0) & (sizes > 0)
    profile_fields = (
        (
            _compute_profile_fields(sets[row], freq_bins[row], shared_probes[row])
            if can_match[row]
            else [None] * 6
        )
        for row in range(len(sets))
    )
    node_ids = (block["block"][0].as_py() << 32) + np.arange(len(sets))
    yield [
        node_ids,
        block["doc_id"],
        block["text_hash"],
        sizes,
        unshared_counts,
        *map(list, zip(*profile_fields)),
    ]


def _compute_profile_fields(
    shingles: np.ndarray, freq_bins: np.ndarray, shared_probes: int
) -> list:
    """Compute one document's profile fields, from ``digest`` through ``signature``."""
    order = np.argsort(freq_bins, kind="stable")[np.count_nonzero(freq_bins == 0) :]
    shared = shingles[order].view(np.int64)
    frequencies = np.round(
        2 ** (freq_bins[order] / _FREQUENCY_BINS_PER_DOUBLING)
    ).astype(np.int64)
    max_prefix_length = shared_probes + MAX_MATCHES - 1
    num_bits = 64 * SIGNATURE_WORDS
    flip_counts = np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits)
    return [
        xxh3_128_digest(shingles.tobytes()),
        shared,
        shared[:max_prefix_length],
        frequencies[:max_prefix_length],
        choose_min_prefix_matches(frequencies - 1, shared_probes),
        np.packbits(flip_counts % 2).view(np.int64),
    ]
