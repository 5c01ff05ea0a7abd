"""Tests for the corpus pipeline. The email address and all passages are synthetic."""

from collections import Counter
from zlib import crc32

import corpus_pipeline
from legible.sources.scratch import materialize
from tests.examples import frame, rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    prose,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose(1, 200)
    other_passage = prose(2, 200)
    texts = {
        1: "too short",
        2: passage,
        3: passage.replace(" ", "  "),
        4: passage.capitalize() + " with a new end",
        5: other_passage + " from ash@example.org",
        6: prose(3, 200) + passage[:400],
        7: None,
    }
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        *((n, t, "en", None, t and len(t)) for n, t in texts.items())
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    doc_ids_by_stage, current_df = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
        assert current_df.dtypes == docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in current_df.collect()))
    assert doc_ids_by_stage == [[2, 3, 4, 5, 6], [2, 4, 5, 6], [2, 5, 6], [2, 5, 6]]
    expected_texts = {2: passage, 5: other_passage + " from [EMAIL]", 6: texts[6]}
    assert rows(current_df) == Counter(
        (n, t, "en", None, len(t)) for n, t in expected_texts.items()
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(packed_df, "doc_id", "ids_crc32", "sequence_id") == Counter(
        (
            n,
            crc32(encode_with_reference_tokenizer("word_bpe_49k.json", text, end_id=1)),
            0,
        )
        for n, text in expected_texts.items()
    )


def test_packing_stage_preserves_all_token_ids(spark, tmp_path):
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    encoded_docs = [
        (n, encode_with_reference_tokenizer("word_bpe_49k.json", text, end_id=1))
        for n, text in EDGE_CASE_ROWS
    ]
    chunks = packed_df.collect()
    assert Counter(
        (row.doc_id, row.start, bytes(row.ids)) for row in chunks
    ) == Counter(
        (n, start, token_ids[start : start + 4096].tobytes())
        for n, token_ids in encoded_docs
        for start in range(0, len(token_ids), 4096)
    )
    assert all(row.ids_crc32 == crc32(row.ids) for row in chunks)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    first_chunks_df = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert rows(first_chunks_df, "doc_id") == Counter(zip([1, 6, 8, 9, 9, None]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
