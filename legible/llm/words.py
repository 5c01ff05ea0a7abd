"""Vectorized word splitting and hashing on UTF-8 bytes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from legible.llm.ragged import Ragged

_LONG_WORD_BYTES = 32
_LENGTH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[list[bytes], Ragged]:
    """Return the distinct ASCII-lowercased words, and each text as indices into that list."""
    utf8 = Ragged.of_texts(texts)
    word_mask = ~is_whitespace(utf8.values)
    starts, lengths = _find_runs(utf8.holding(word_mask))
    lowercased = _lowercase_ascii(utf8.values[word_mask])
    words = Ragged.of_lengths(lowercased, lengths).as_binary().dictionary_encode()
    indices = Ragged(words.indices.to_numpy(), np.searchsorted(starts, utf8.offsets))
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), indices


def split_and_hash_words(texts: pa.Array) -> Ragged:
    """Return each text as unsigned 64-bit hashes of its full, ASCII-lowercased words.

    Hashing is vectorized, eight bytes per pass, so only unusually long words become Python
    objects. The hashes are stable across machines but not compatible with ``hash_words``.
    """
    utf8 = Ragged.of_texts(texts)
    starts, lengths = _find_runs(utf8.holding(~is_whitespace(utf8.values)))
    padded = np.append(_lowercase_ascii(utf8.values), np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def read_uint64(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip")

    hashes = mix64(
        read_uint64(starts, lengths) + lengths.view(np.uint64) * _LENGTH_FACTOR
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_uint64(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    hashes[pending] = hash_words(
        [padded[starts[i] :][: lengths[i]].tobytes() for i in pending]
    )
    return Ragged(hashes, np.searchsorted(starts, utf8.offsets))


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, stable across machines."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _find_runs(mask: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask.values) + 1, bool)
    continues_run[1:-1] = mask.values[1:] & mask.values[:-1]
    continues_run[mask.offsets] = False
    starts = np.flatnonzero(mask.values & ~continues_run[:-1])
    return starts, np.flatnonzero(mask.values & ~continues_run[1:]) + 1 - starts


def _lowercase_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )
