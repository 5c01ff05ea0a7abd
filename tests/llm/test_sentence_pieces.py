from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from legible.llm import queries, sentence_pieces
from legible.llm.ragged import Ragged
from legible.llm.sentence_pieces import SentencePieceCodec, PrefixTable
from legible.llm.tokenizing import resolve_tokenizer_path
from tests.examples import expect, frame, rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    read_document_rows,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(Path(model).read_bytes())


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=25
    ),
    st.text("aabbc", max_size=30),
)
def test_prefix_table_matches_naive_bpe_including_tied_scores(scores, text):
    pieces = list(text)
    while candidates := [
        n for n, (a, b) in enumerate(pairwise(pieces)) if a + b in scores
    ]:
        merge_index = max(candidates, key=lambda n: scores[pieces[n] + pieces[n + 1]])
        pieces[merge_index : merge_index + 2] = [
            "".join(pieces[merge_index : merge_index + 2])
        ]
    assert PrefixTable({"a": 0, "b": 0, **scores}).split(text) == pieces


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts), add_end=True)
    assert ids.as_lists().to_pylist() == library.encode(texts, add_eos=True)
    assert codec.decode(ids).to_pylist() == [
        library.decode(row.tolist()) for row in ids
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 2) | st.integers(28_700, 28_710),
        max_size=8,
    )
)
def test_decodes_arbitrary_token_sequences(codec, library, ids):
    batch = Ragged.of_lists(pa.array([ids], pa.list_(pa.int32())))
    assert codec.decode(batch).to_pylist() == [library.decode(ids)]


def test_encodes_repeated_spaces_with_tied_merge_scores(codec, library):
    texts = [
        f"{left}{' ' * count}{right}"
        for count in range(70)
        for left, right in ("a.", "  ", " t")
    ]
    assert codec.encode(
        pa.array(texts), add_end=False
    ).as_lists().to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = sentence_pieces.encode(documents(spark, EDGE_CASE_ROWS), model)
    expected = [
        (doc_id, tuple(library.encode(text or "", add_eos=True)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in encoded_df.collect()
    ) == Counter(expected)
    expected_decoded = Counter(
        (doc_id, library.decode(list(ids))) for doc_id, ids in expected
    )
    assert rows(sentence_pieces.decode(encoded_df, model)) == expected_decoded


def test_handles_nulls_and_empty_input(spark, model, library):
    ids_df = frame(
        spark,
        "doc_id long, ids array<int>",
        (1, None),
        (2, [None, *library.encode("a")]),
    )
    assert rows(sentence_pieces.decode(ids_df, model)) == expect((1, ""), (2, "a"))
    assert rows(sentence_pieces.round_trip(documents(spark, []), model)) == {}


def test_query_matches_sentencepiece(spark, export, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in hash_inputs),
        )

    expected = Counter(
        compute_digests(*row) for row in read_document_rows(spark, export)
    )
    assert rows(queries.sentence_piece_digests(spark, export)) == expected
