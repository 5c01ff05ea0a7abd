"""Compressed integer sequences that support vectorized lookups without full decompression."""

from collections.abc import Mapping

import numpy as np

from legible.llm.ragged import ragged_arange, run_start_mask

Arrays = Mapping[str, np.ndarray]

# Lookup table for the position of the n-th set bit in each byte value.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()


class PackedInts:
    """Bit-packed integers from 0 to 2**56, stored at the bit width of the largest value."""

    def __init__(self, arrays: Arrays, name: str) -> None:
        data = arrays[f"{name}.bits"]
        self.width = int(arrays[f"{name}.width"][0])
        self._from_byte = np.ndarray(data.nbytes - 7, "<i8", data, strides=1)

    @staticmethod
    def encode(
        values: np.ndarray, name: str, width: int | None = None
    ) -> dict[str, np.ndarray]:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes[:, : -(-width // 8)], axis=1, bitorder="little")[
            :, :width
        ]
        data = np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))
        return {f"{name}.bits": data, f"{name}.width": np.array([width])}

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        values = self._from_byte[bit_offsets >> 3]
        bit_offsets &= 7
        values >>= bit_offsets
        values &= (1 << self.width) - 1
        return values


class EliasFano:
    """Elias-Fano encoding of a sorted sequence, using about 2 + log2(max / length) bits per value.

    The low bits of each value are bit-packed. Value ``i`` also sets bit ``i + high part`` of a bit
    vector, so its high part is the number of zeros before the ``i``-th set bit.
    """

    def __init__(self, arrays: Arrays, name: str) -> None:
        self._low = PackedInts(arrays, f"{name}.low")
        self._high = arrays[f"{name}.high"]
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._high), dtype=np.int64)
        )
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        # Pad with one leading and at least two trailing zeros so every bucket has both boundaries.
        bits = np.zeros((len(values) + (max_value >> width) + 3 + 63) // 64 * 64, bool)
        bits[(values >> width) + np.arange(len(values)) + 1] = True
        return {
            f"{name}.high": np.packbits(bits, bitorder="little").view("<u8"),
            **PackedInts.encode(values & ((1 << width) - 1), f"{name}.low", width),
        }

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, ones=True) - indices - 1
        return high << self._low.width | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Only the buckets matching the targets' high bits are decoded, once each.
        """
        high = np.minimum(targets >> self._low.width, self._zeros_before[-1] - 2)
        is_run_start = run_start_mask(high)
        buckets, bucket_indices = np.unique(high[is_run_start], return_inverse=True)
        starts = self._select(buckets, ones=False) - buckets
        members = ragged_arange(
            starts, self._select(buckets + 1, ones=False) - buckets - 1 - starts
        )
        values = (
            np.repeat(buckets << self._low.width, members.lengths)
            | self._low[members.values]
        )
        local_indices = np.searchsorted(values, targets)
        offsets = (starts - members.offsets[:-1])[bucket_indices][
            np.cumsum(is_run_start) - 1
        ]
        return local_indices + offsets, np.append(values, -1)[local_indices] == targets

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1 bit (0 bit if not ``ones``) with each zero-based rank."""
        cumulative_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(cumulative_counts, ranks, side="right") - 1
        word = self._high[word_index] if ones else ~self._high[word_index]
        ranks = (ranks - cumulative_counts[word_index]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for dtype, bits in ((np.uint32, 32), (np.uint16, 16), (np.uint8, 8)):
            lower_popcount = np.bitwise_count(word.astype(dtype))
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(bits)
            word >>= shift
            bit_offsets += shift
        return (
            64 * word_index
            + bit_offsets
            + _SELECT_IN_BYTE[(word.view(np.int64) & 255) * 8 + ranks]
        )
