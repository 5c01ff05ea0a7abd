"""Document tokenization with a cache that avoids re-encoding repeated words.

Subword tokenizers don't merge across the start of a whitespace run. A text can therefore be split
into segments at those boundaries and encoded by concatenating the segments' token ids. Most
segments in a corpus are repeats, so they only cost a cache lookup.
"""

import os
import re
from collections.abc import Callable
from functools import cache, lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from legible.llm.ragged import Ragged, ragged_arange
from legible.llm.words import is_whitespace, mix64

EncodeFn = Callable[[str], list[int]]

ASCII_WHITESPACE = " \t\n\v\f\r"

REMEMBERED_SEGMENTS = 1 << 21
"""Number of 64-byte cache slots per worker. Oversized segments are encoded once per slice."""

_KEY_BYTES, _SLOT_IDS = 24, 10
_CACHE_SLOT_DTYPE = np.dtype(
    [("key", np.uint64, _KEY_BYTES // 8), ("ids", np.int32, _SLOT_IDS)]
)

_LATIN = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f"( [{_LATIN}]+)([.,;:!?]{{0,2}})")

# Tokenizer edge cases, used to check that an optimization does not change the token ids.
_PROBE_TEXTS = (
    "a",
    "The",
    "it's",
    "12",
    "é",
    "日本",
    ".",
    "?!",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class SegmentEncoder:
    """Encodes texts segment by segment and caches each segment's token ids.

    Args:
        cut_before: Whitespace characters to split before, when they start a whitespace run.
    """

    def __init__(self, encode: EncodeFn, cut_before: str) -> None:
        self._encode = encode
        self._cuts = np.isin(np.arange(256), list(cut_before.encode()))
        self._known = np.zeros(REMEMBERED_SEGMENTS, _CACHE_SLOT_DTYPE)

    def __call__(self, texts: pa.Array) -> Ragged:
        utf8 = Ragged.of_texts(texts)
        bounds = self._bounds(utf8)
        segments = (
            Ragged(utf8.values, bounds)
            .as_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._ids_of(segments.dictionary)
        return ids.take(segments.indices.to_numpy()).joined(
            np.searchsorted(bounds, utf8.offsets)
        )

    def _bounds(self, utf8: Ragged) -> np.ndarray:
        data = utf8.values
        is_space = is_whitespace(data)
        splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        # Non-ASCII whitespace and SentencePiece's space marker have lead byte C2 or E1 to E3.
        lead2 = data.take(splits - 2, mode="clip")
        lead3 = data.take(splits - 3, mode="clip")
        is_ambiguous = (lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits[self._cuts[data[splits]] & ~is_ambiguous]] = True
        is_boundary[utf8.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> Ragged:
        """Look up token ids by hash, comparing keys to detect collisions, and encode any misses."""
        utf8 = Ragged.of_texts(segments)
        keys = _build_cache_keys(utf8)
        hashes = reduce(lambda acc, x: mix64(acc ^ x), keys.T, 0)
        slots = (hashes % len(self._known)).view(np.int64)
        cached = self._known.take(slots)
        misses = np.flatnonzero(reduce(np.bitwise_or, (cached["key"] ^ keys).T))
        uncached = segments.take(misses).to_numpy(zero_copy_only=False)
        encoded = Ragged.of_lists(
            pa.array(map(self._encode, uncached), pa.list_(pa.int32()))
        )
        cacheable = np.flatnonzero(
            (utf8.lengths[misses] < _KEY_BYTES) & (encoded.lengths <= _SLOT_IDS)
        )
        self._known.put(
            slots[misses[cacheable]],
            _build_cache_slots(keys[misses[cacheable]], encoded.take(cacheable)),
        )

        starts = np.arange(len(cached)) * _SLOT_IDS
        lengths = (cached["ids"] >= 0).sum(axis=1)
        starts[misses], lengths[misses] = (
            cached["ids"].size + encoded.offsets[:-1],
            encoded.lengths,
        )
        indices = ragged_arange(starts, lengths)
        return indices.holding(np.append(cached["ids"], encoded.values)[indices.values])


def _build_cache_keys(segments: Ragged) -> np.ndarray:
    """Build keys from each segment's prefix and length. Keys of cacheable segments are unique."""
    padded = np.append(segments.values, np.zeros(_KEY_BYTES, np.uint8))
    keys = sliding_window_view(padded, _KEY_BYTES)[segments.offsets[:-1]]
    lengths = np.minimum(segments.lengths, _KEY_BYTES).astype(np.uint8)
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _build_cache_slots(keys: np.ndarray, ids: Ragged) -> np.ndarray:
    slots = np.empty(len(keys), _CACHE_SLOT_DTYPE)
    slots["key"], slots["ids"] = keys, -1
    slots["ids"][np.arange(_SLOT_IDS) < ids.lengths[:, None]] = ids.values
    return slots


class DocumentTokenizer:
    """Encodes texts with ``tokenizers``, without adding special tokens, and appends ``end_id``.

    The tokenizer file is read on construction and serialized with this object, so executors need
    no copy. Tokenizers that depend on context across whitespace fall back to encoding whole texts,
    which is slower.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    def __call__(self, texts: pa.Array) -> Ragged:
        return _build_segment_encoder(self._definition)(texts).ending_in(self.end_id)


@lru_cache(maxsize=1)
def _build_segment_encoder(definition: str) -> SegmentEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    probes = [
        f"a {_LATIN}.",
        *(a + b + c for a in _PROBE_TEXTS for b in _PROBE_TEXTS for c in _PROBE_TEXTS),
    ]
    expected = list(map(encode_text, probes))
    for encode in (
        (_with_latin_fast_path(tokenizer, encode_text), encode_text)
        if tokenizer.pre_tokenizer
        else ()
    ):
        encoder = SegmentEncoder(encode, ASCII_WHITESPACE)
        if encoder(pa.array(probes)).as_lists().to_pylist() == expected:
            return encoder
    return SegmentEncoder(encode_text, "")


def _with_latin_fast_path(tokenizer: Tokenizer, fallback: EncodeFn) -> EncodeFn:
    """Return an encoder that passes Latin-letter words directly to the tokenizer's model.

    Normalization and pre-tokenization dominate the library's runtime. For these words they reduce
    to a per-character mapping, which is precomputed from the tokenizer.
    """

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(_PLAIN_WORD.fullmatch(f" a{token}") for token in added_tokens):
        return fallback
    space_marker = preprocess(" a").removesuffix(preprocess("a"))
    char_map = str.maketrans(
        {" ": space_marker, **{char: preprocess(char) for char in _LATIN}}
    )
    tokenize = tokenizer.model.tokenize
    encode_punct = cache(fallback)

    def encode(segment: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(segment):
            word, punct = match.groups()
            return [
                token.id for token in tokenize(word.translate(char_map))
            ] + encode_punct(punct)
        return fallback(segment)

    return encode
