"""Simple-8b (Anh and Moffat, 2010): bit-pack as many equal-width ids as fit in each 64-bit word.

The top 4 bits of a word are its selector, and the other 60 hold codes, least significant first.
Each id is encoded as id + 1. Code 0 is an escape that refers to the next entry in an exception
list, so one large id doesn't increase its neighbours' bit width. Words never cross a block of
``IDS_PER_BLOCK`` ids, so the block offsets allow any range to be decoded independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from legible.llm.ragged import lengths_to_offsets

# Codes per word and bit width for each selector. Width 0 encodes a run of code 1.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

IDS_PER_BLOCK = 512

ESCAPE_THRESHOLD = 2**15 - 1
"""The smallest id that is escaped. Smaller ids fit at least four per word."""

_SELECTOR_SHIFT = 60
_IDS_PER_BATCH = 2048 * IDS_PER_BLOCK


class PackedIds(NamedTuple):
    """Encoded ids. Block ``b`` spans the words and escapes between offsets ``b`` and ``b + 1``."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, reading only the blocks that hold them."""
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        ids = _decode_words(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        is_escaped = ids == 0
        ids -= 1
        ids[is_escaped] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids with Simple-8b."""
    words = [np.empty(0, np.uint64)]
    words_per_block = [np.empty(0, np.int64)]
    for batch_start in range(0, len(ids), _IDS_PER_BATCH):
        batch = ids[batch_start : batch_start + _IDS_PER_BATCH]
        codes = np.where(batch < ESCAPE_THRESHOLD, batch + 1, 0).astype(np.uint16)
        selectors = _choose_selectors(codes)
        starts = _find_word_starts(selectors)
        words.append(_encode_words(codes, starts, selectors[starts]))
        words_per_block.append(np.bincount(starts // IDS_PER_BLOCK))
    word_offsets = lengths_to_offsets(np.concatenate(words_per_block))
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    escape_offsets = np.searchsorted(
        escape_indices, np.arange(len(word_offsets)) * IDS_PER_BLOCK
    )
    escapes = ids[escape_indices].astype(np.min_scalar_type(ids.max(initial=0)))
    return PackedIds(word_offsets, escape_offsets, np.concatenate(words), escapes)


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """Choose the selector that packs the most codes from each position, within its block."""
    # Pad the last block with a width too large for any multi-code selector.
    size = len(codes)
    widths = np.full(-(-size // IDS_PER_BLOCK) * IDS_PER_BLOCK, 64, np.uint8)
    widths[:size] = np.where(codes == 1, 0, np.frexp((codes | 1).astype(np.float32))[1])
    max_widths = widths.reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        extra_codes = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_codes], max_widths[:, extra_codes:]
        )
        selectors[:, : max_widths.shape[1]] -= max_widths <= int(WIDTHS[selector])
    return selectors.ravel()[:size]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, scanning all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _encode_words(
    codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            payload |= codes[slot:][word_starts].astype(np.uint64) << (slot * width)
        words[word_indices] = payload
    return words


def _decode_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    codes = np.ones(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            codes[slot:][word_starts] = (payload >> (slot * width)) & ((1 << width) - 1)
    return codes


def _group_by_selector(selectors: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (word indices, code count, bit width) for each selector in use that has a payload."""
    for selector in np.flatnonzero(WIDTHS).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        if len(word_indices):
            yield word_indices, int(COUNTS[selector]), int(WIDTHS[selector])
