"""Detect PII in documents and replace it with a placeholder for its kind.

Patterns match the standard formats. The model adds what they miss: national phone numbers,
obfuscated email addresses, account numbers, secrets, names and street addresses. Pattern spans are
always kept; a model span is added unless it is fully contained in a pattern span.

Each row is scanned independently and in full, without a shuffle. Null text is treated as empty and
stays null in ``redact``. Null and duplicate ids are passed through, other columns may have any
name, and empty input produces empty output.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from legible.llm.corpus import select_id_and_text
from legible.llm.pii.examples import generate_synthetic_examples
from legible.llm.pii.patterns import KINDS, Span, find_pattern_spans
from legible.llm.pii.segments import ANCHOR
from legible.llm.pii.semi_crf import SemiCrf
from legible.llm.tasks import Columns, map_slices

NUM_SYNTHETIC_EXAMPLES = 5000

MAX_ANNOTATED = 20_000
"""Maximum number of annotated sentences ``fit_model`` collects for training, sampled by hash."""

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@cache
def default_model() -> SemiCrf:
    """Return a model trained on synthetic sentences. The first call takes a few seconds."""
    return SemiCrf.fit(generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES))


def fit_model(annotated_df: DataFrame, max_annotated: int = MAX_ANNOTATED) -> SemiCrf:
    """Train on your own sentences: ``text``, and ``spans`` with ``kind``, ``start`` and ``end``."""
    sample_df = (
        annotated_df.select("text", "spans").dropna().orderBy(xxhash64("text", "spans"))
    )
    return SemiCrf.fit(
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans])
        for row in sample_df.limit(max_annotated).collect()
    )


def find_spans(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points, end-exclusive. Spans are sorted by start, then in ``KINDS`` order.
    """
    model = model or default_model()

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        spans_by_row = [[] for _ in range(len(batch))]
        for row, text in _filter_texts_with_anchors(batch["text"]):
            spans_by_row[row] = find_spans_in_text(text, model)
        return [batch["doc_id"], spans_by_row]

    return map_slices(
        select_id_and_text(docs), scan_batch, f"doc_id long, spans {_SPANS_SCHEMA}"
    )


def redact(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``[EMAIL]``, keeping all rows and columns."""
    model = model or default_model()

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        redacted = {
            row: _redact_spans(text, find_spans_in_text(text, model))
            for row, text in _filter_texts_with_anchors(texts)
        }
        is_redacted = np.isin(np.arange(len(batch)), list(redacted))
        texts = pc.replace_with_mask(
            texts, is_redacted, pa.array(redacted.values(), texts.type)
        )
        return batch.set_column(
            batch.schema.get_field_index("text"), "text", texts
        ).columns

    # Rename columns temporarily because tasks don't support arbitrary column names.
    renamed_df = docs.toDF(
        *(name if name == "text" else f"c{n}" for n, name in enumerate(docs.columns))
    )
    return map_slices(renamed_df, redact_batch, renamed_df.schema).toDF(*docs.columns)


def find_spans_in_text(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans of one text, in the same format and order as ``find_spans``."""
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    model_spans = (
        span
        for span in model.spans(text)
        if span.end > max_ends[bisect_right(starts, span.start)]
    )
    spans = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in model_spans),
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _filter_texts_with_anchors(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(row index, text)`` for texts with an anchor, as only those can contain a span."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, ANCHOR)).to_pylist():
        yield row, texts[row].as_py()


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace spans with placeholders. Overlapping spans merge and take the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
