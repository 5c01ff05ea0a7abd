"""Candidate segment generation and segment-level feature extraction.

An entity spans up to ``MAX_TOKENS`` tokens on one line, starts and ends with a word, and contains
an *anchor*: a digit, a variant of ``@``, a run of letters long enough to be a secret key, or the
word after a cue such as a title. Cues are case-insensitive. All other tokens are necessarily
outside entities, so feature extraction and dynamic programming skip them.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from legible.llm.pii.patterns import iban_mod97, find_pattern_spans
from legible.llm.words import mix64

MAX_TOKENS = 7

FEATURE_SLOTS = 1 << 16

_NAME_CUES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Dear|Name:|name is"

# Must behave the same in Python and RE2. Each match ends inside the anchor token.
ANCHOR = (
    r"[0-9]+|@|[\[(](?i:at)[\])]"
    rf"|(?:{_NAME_CUES}|\b(?i:{_NAME_CUES}))\.? +[^\x00-\x40\x5B-\x7F]"
    r"|(?i:assword|asswd|ecret|oken|_key)[\"']? *[=:] *[\"']?[A-Za-z]"
    r"|(?:\b|_)(?:[A-Z]{16,}|[A-Za-z]{32,})"
)

_ANCHOR = re.compile(ANCHOR, re.ASCII)
_TOKEN = re.compile(
    r"[\[(]\w{1,5}[\])]|\+?\w++(?:(?:[-./@%+]|::?(?=[0-9a-f]{1,4}\b))\w++)*+|\S"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_CONTEXT_TOKENS = 3
_SEGMENT_BATCH_SIZE = 20_000
_MAX_FEATURE_CHARS = 64


class Segments(NamedTuple):
    """Candidate segments: character and token ranges (end-exclusive) and hashed feature indices."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    features: np.ndarray


class _TokenFeatures(NamedTuple):
    """Token-level features: scalars for one token, or arrays for many. Strings are hashed."""

    word: int
    opening: int
    shape: int
    outline: int
    alphabet: int
    digits: int
    is_word: int


def generate_candidate_segments(text: str) -> Iterator[Segments]:
    """Yield all candidate segments of a text in bounded batches, ordered by start offset."""
    bounds, is_anchor, line_ids = _find_tokens_near_anchors(text)
    if not bounds:
        return
    words = [
        text[start : min(end, start + _MAX_FEATURE_CHARS)] for start, end in bounds
    ]
    padded = [*words, *[""] * MAX_TOKENS]
    token_features = _TokenFeatures(
        *np.array([_extract_token_features(word) for word in padded], np.uint64).T
    )
    starts, ends = np.array(bounds).T
    anchors_before = np.append(0, np.cumsum(is_anchor))
    line_ids = np.array(line_ids)

    tokens_per_batch = _SEGMENT_BATCH_SIZE // MAX_TOKENS
    for offset in range(0, len(bounds), tokens_per_batch):
        first = np.repeat(
            np.arange(offset, min(offset + tokens_per_batch, len(bounds))), MAX_TOKENS
        )
        last = first + np.arange(len(first)) % MAX_TOKENS
        first = first[last < len(bounds)]
        last = last[last < len(bounds)]
        valid = (anchors_before[last + 1] > anchors_before[first]) & (
            line_ids[first] == line_ids[last]
        )
        valid &= (token_features.is_word[first] & token_features.is_word[last]) == 1
        first, last = first[valid], last[valid]
        features = _extract_segment_features(
            text, token_features, first, last, starts[first], ends[last]
        )
        yield Segments(starts[first], ends[last], first, last + 1, features)


def _find_tokens_near_anchors(
    text: str,
) -> tuple[list[tuple[int, int]], list[bool], list[int]]:
    """Return the character bounds, anchor flag and line id of each token near an anchor.

    Lines are separated by empty padding tokens so that context windows never cross a line break.
    """
    bounds, is_anchor, line_ids = [], [], []
    radius, line_end = MAX_TOKENS + _CONTEXT_TOKENS, 0
    while match := _ANCHOR.search(text, line_end):
        line_start = text.rfind("\n", line_end, match.start()) + 1 or line_end
        line_end = text.find("\n", match.end()) + 1 or len(text)
        tokens = [token.span() for token in _TOKEN.finditer(text, line_start, line_end)]
        anchors = {
            bisect_right(tokens, (anchor.end() - 1, line_end)) - 1
            for anchor in _ANCHOR.finditer(text, match.start(), line_end)
        }
        prev_stop = 0
        for anchor in sorted(anchors):
            window = range(
                max(prev_stop, anchor - radius), min(len(tokens), anchor + radius + 1)
            )
            bounds += tokens[window.start : window.stop]
            is_anchor += (index in anchors for index in window)
            prev_stop = window.stop
        bounds += [(line_end, line_end)] * _CONTEXT_TOKENS
        is_anchor += [False] * _CONTEXT_TOKENS
        line_ids += [line_start] * (len(bounds) - len(line_ids))
    return bounds, is_anchor, line_ids


@lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> _TokenFeatures:
    shape = "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in token
    )
    short_shape = "".join(char for char, _ in groupby(shape))
    word = token.lower() if "9" not in shape else shape
    prefix = token[:4] if len(token) > 12 else ""
    values = (
        word,
        prefix,
        shape if "9" in shape else short_shape,
        short_shape,
        "".join(sorted(set(shape))),
    )
    is_word = any(char in shape for char in "9Aa")
    return _TokenFeatures(
        *(xxh3_64_intdigest(value.encode()) for value in values),
        shape.count("9"),
        is_word,
    )


def _extract_segment_features(
    text: str,
    tokens: _TokenFeatures,
    first: np.ndarray,
    last: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    positions = [
        (first + offset, first + offset <= last) for offset in range(MAX_TOKENS)
    ]

    def combine(*parts: np.ndarray) -> np.ndarray:
        combined = np.zeros(len(first), np.uint64)
        for part in parts:
            combined = combined * np.uint64(1_000_003) + part.astype(np.uint64)
        return combined

    def hash_segment(feature: np.ndarray) -> np.ndarray:
        return combine(
            *(feature[index] * in_segment for index, in_segment in positions)
        )

    num_digits = sum(
        tokens.digits[index] * in_segment for index, in_segment in positions
    )
    validated_kinds = np.zeros(len(first), np.uint64)
    for segment in np.flatnonzero(
        (num_digits >= 4) & (num_digits <= 34) | (first == last)
    ):
        validated_kinds[segment] = _match_validated_kind(
            text[start[segment] : end[segment]]
        )
    size = combine(last - first, np.log2(end - start) * 2)
    short_shape = hash_segment(tokens.outline)
    char_classes = hash_segment(tokens.alphabet)
    prev_words = [
        tokens.word[first - distance] for distance in range(1, _CONTEXT_TOKENS + 1)
    ]
    columns = [
        *(last - first, size, validated_kinds, short_shape, hash_segment(tokens.shape)),
        *(combine(char_classes, size), combine(char_classes, num_digits)),
        *(combine(tokens.opening[first], size), tokens.word[first], tokens.word[last]),
        combine(tokens.alphabet[first], tokens.word[last]),
        combine(tokens.alphabet[first], tokens.alphabet[last], last - first),
        *(combine(word, last - first) for word in prev_words),
        *(combine(prev_words[0], short_shape), combine(prev_words[1], short_shape)),
        combine(prev_words[0], prev_words[1], last - first),
        combine(tokens.alphabet[first - 1], tokens.alphabet[first]),
        combine(tokens.alphabet[last], tokens.alphabet[last + 1]),
        combine(tokens.alphabet[last], tokens.word[last + 1]),
    ]
    values = np.column_stack([column.astype(np.uint64) for column in columns])
    return (mix64(values + mix64(np.arange(len(columns)))) % FEATURE_SLOTS).astype(
        np.int32
    )


def _match_validated_kind(segment: str) -> int:
    """Return the hash of the kind whose pattern and validator accept the whole segment, or 0."""
    compact = segment.replace(" ", "")
    if _IBAN.fullmatch(compact) and iban_mod97(compact) == 1:
        return xxh3_64_intdigest(b"iban")
    full_matches = (
        span
        for span in find_pattern_spans(segment)
        if span.end - span.start == len(segment)
    )
    return next((xxh3_64_intdigest(span.kind.encode()) for span in full_matches), 0)
