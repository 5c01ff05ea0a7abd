"""SentencePiece encoding and decoding for BPE models, using a prefix table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text yields the same two tokens. Each prefix of a text therefore
has exactly one possible last token: the one that ends there and is compatible with the last token
of the preceding prefix. An Aho-Corasick automaton finds the tokens ending at each position, a
single pass fills the table, and backtracking recovers the ids. The ``sentencepiece`` library is
used only to load and validate the model.

Each row is processed independently and in full. Null texts and lists are treated as empty, and
null or duplicate document ids pass through. Other columns are ignored. Empty input returns no rows.
"""

import math
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from legible.llm.corpus import select_id_and_text
from legible.llm.ragged import Ragged
from legible.llm.tasks import map_slices
from legible.llm.tokenizing import ASCII_WHITESPACE, SegmentEncoder

SPACE_SYMBOL = "▁"

_PAIR_CACHE_SIZE = 1 << 18
_PROBE_TEXT = (
    " The  ﬁrst\tunmistakable ① of\r\n\U0001d11e 12345 naïve internationalisations "
)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` matching ``sentencepiece``, optionally ending in EOS."""
    model = _read_model(model_path)
    return map_slices(
        select_id_and_text(docs),
        lambda batch: [
            batch["doc_id"],
            _get_codec(model).encode(batch["text"], add_end).as_lists(),
        ],
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and decoded ``text``. Null token ids are skipped; unknown ones raise."""
    model = _read_model(model_path)
    return map_slices(
        encoded_df.select(
            col("doc_id").cast("long"), array_compact("ids").alias("ids")
        ),
        lambda batch: [
            batch["doc_id"],
            _get_codec(model).decode(Ragged.of_lists(batch["ids"])),
        ],
        "doc_id long, text string",
        column="ids",
    )


def round_trip(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and the ``decoded`` text in one pass, without a shuffle."""
    model = _read_model(model_path)

    def encode_and_decode(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _get_codec(model).encode(batch["text"], add_end)
        return [batch["doc_id"], ids.as_lists(), _get_codec(model).decode(ids)]

    return map_slices(
        select_id_and_text(docs),
        encode_and_decode,
        "doc_id long, ids array<int>, decoded string",
    )


class PrefixTable:
    """Splits text into the same pieces as BPE merging by descending score, leftmost first."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._histories = {
            piece: steps for piece in scores if (steps := self._history(piece))
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._histories:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def split(self, text: str) -> list[str]:
        """Split text into pieces. Each out-of-vocabulary character becomes its own piece."""
        last_piece: list[str | None] = [None] * (len(text) + 1)
        is_compatible = self._compatible
        for pos, piece in self._automaton.iter(text):
            if last_piece[pos + 1] is None:
                prev_piece = last_piece[pos + 1 - len(piece)]
                if prev_piece is None or is_compatible(prev_piece, piece):
                    last_piece[pos + 1] = piece
        pieces, end = [], len(text)
        while end:
            pieces.append(last_piece[end] or text[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as (first part, last part, next merge score) tuples.

        The list is empty if the piece is unreachable by merging.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            steps.append((parts[0], parts[-1], best_score))
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*steps, (piece, piece, -math.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories and return True if no cross-boundary merge takes priority."""
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        _, left_edge, left_score = next(left_steps)
        right_edge, _, right_score = next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_edge, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, left_edge, left_score = next(left_steps)
            else:
                return True


class SentencePieceCodec:
    """Encodes and decodes batches for a BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(token_id) for token_id in range(len(processor))]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            p: i
            for i, p in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._end_id = processor.eos_id()
        self._table = PrefixTable(
            {piece: processor.get_score(i) for piece, i in self._ids.items()}
        )
        self._segments = SegmentEncoder(self._ids_of, self._safe_cuts())

        surfaces = [
            processor.decode([token_id]).encode() for token_id in range(len(pieces))
        ]
        for piece, token_id in self._ids.items():
            surfaces[token_id] = piece.replace(SPACE_SYMBOL, " ").encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        self._surfaces = Ragged.of_buffers(surfaces)
        self._opens_word = np.array(
            [piece.startswith(SPACE_SYMBOL) for piece in pieces]
        )

        if self.encode(pa.array([_PROBE_TEXT]), add_end=False)[
            0
        ].tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "the model has to be BPE, with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array, add_end: bool) -> Ragged:
        space_prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        ids = self._segments(pc.if_else(pc.equal(texts, ""), texts, space_prefixed))
        return ids.ending_in(self._end_id) if add_end else ids

    def decode(self, ids: Ragged) -> pa.Array:
        if ((ids.values < 0) | (ids.values >= len(self._surfaces))).any():
            raise ValueError("an id lies outside the vocabulary")
        is_visible = (self._surfaces.lengths > 0)[ids.values]
        # A UTF-8 sequence cannot span a control token, so decode the runs between them separately.
        bounds = np.union1d(ids.offsets, np.flatnonzero(~is_visible))
        runs = _decode_utf8(self._surfaces.take(ids.values).joined(bounds).as_binary())
        texts = pc.binary_join(
            Ragged(runs, np.searchsorted(bounds, ids.offsets)).as_lists(), ""
        )
        visible_ids = ids.where(is_visible)
        has_space_prefix = visible_ids.lengths > 0
        first_ids = visible_ids.values[visible_ids.offsets[:-1][has_space_prefix]]
        has_space_prefix[has_space_prefix.copy()] = self._opens_word[first_ids]
        return pc.if_else(
            has_space_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    def _ids_of(self, segment: str) -> list[int]:
        ids = []
        for piece in self._table.split(segment.replace(" ", SPACE_SYMBOL)):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def _safe_cuts(self) -> str:
        """Return safe split characters: whitespace that never follows non-whitespace in a piece."""
        surfaces = (piece.replace(SPACE_SYMBOL, " ") for piece in self._ids)
        unsafe_chars = {
            b
            for piece in surfaces
            for a, b in pairwise(piece)
            if a not in ASCII_WHITESPACE
        }
        return "".join(char for char in ASCII_WHITESPACE if char not in unsafe_chars)


def _decode_utf8(runs: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with U+FFFD to match ``sentencepiece``."""
    try:
        return runs.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (run.decode(errors="surrogateescape") for run in runs.to_pylist())
        return pa.array([run.translate(_INVALID_BYTE_REPLACEMENTS) for run in escaped])


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


def _read_model(path: str) -> bytes:
    """Read the model bytes to ship with tasks. Unsupported models fail before any job starts."""
    model = Path(path).read_bytes()
    _get_codec(model)
    return model
