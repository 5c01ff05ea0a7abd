import json
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from legible.llm import queries, simple8b, tokenizing
from legible.llm.token_files import read_tokens, write_tokens
from legible.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from tests.examples import rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    encode_with_reference_tokenizer,
    read_document_rows,
)

BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(resolve_tokenizer_path(BYTE_BPE), end_id=2)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_segmented_encoding_matches_reference_tokenizer(name):
    doc_tokenizer = DocumentTokenizer(resolve_tokenizer_path(name), end_id=2)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(edge_case_texts, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        expected = [
            encode_with_reference_tokenizer(name, text, end_id=2).tolist()
            for text in texts
        ]
        assert doc_tokenizer(pa.array(texts)).as_lists().to_pylist() == expected

    assert_matches_reference()


@pytest.mark.parametrize("slots", [1, 7, 1_000])
def test_segment_cache_handles_collisions_and_shared_prefixes(monkeypatch, slots):
    def encode(segment):
        return [crc32(segment.encode()) >> 1] * (len(segment) % 13)

    monkeypatch.setattr(tokenizing, "REMEMBERED_SEGMENTS", slots)
    encoder = tokenizing.SegmentEncoder(encode, cut_before="")
    texts = [
        "a" * length + suffix for length in range(40) for suffix in ("", "b", "é", "\0")
    ]
    for batch in (texts, texts[::-1], texts[::3], [""], []):
        ids = encoder(pa.array(batch, pa.string()))
        assert ids.as_lists().to_pylist() == list(map(encode, batch))


def test_skips_segmentation_when_it_would_change_token_ids(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = "one\ntwo three"
    ids = DocumentTokenizer(str(path), end_id=0)(pa.array([text]))
    assert ids[0].tolist() == [*Tokenizer.from_file(str(path)).encode(text).ids, 0]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_simple8b_round_trips_arbitrary_slices(runs, data):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, length) for bits, length in runs]
    ids = np.concatenate([[], *parts]).astype(np.uint32)
    packed = simple8b.pack(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert packed.unpack(0, len(ids)).tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_selectors_and_escapes():
    packed = simple8b.pack(
        np.array([0] * 240 + [2] * 30 + [9, 50_000, 3, 32_766], np.uint32)
    )
    assert (packed.words >> 60).tolist() == [0, 3, 12]
    assert packed.words[2] == 12 << 60 | 32_767 << 45 | 4 << 30 | 0 << 15 | 10
    assert packed.escapes.tolist() == [50_000]


def test_simple8b_packs_large_input_in_under_two_bytes_per_id():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 2_500_001), 50_000).astype(
        np.uint32
    )
    packed = simple8b.pack(ids)
    assert sum(part.nbytes for part in packed) < 2 * len(ids)
    assert np.array_equal(packed.unpack(0, len(ids)), ids)


def test_edge_case_rows_are_stored_contiguously_in_doc_id_order(
    spark, tmp_path, tokenizer
):
    output_dir = str(tmp_path / "a folder")
    write_tokens(documents(spark, EDGE_CASE_ROWS), output_dir, tokenizer, shard_ids=100)
    # Simulate a partial shard left by a task that failed mid-write.
    (tmp_path / "a folder" / "shards" / "tokens-00000000-000000-lost.bin").write_bytes(
        b"LEGI"
    )
    stored = read_tokens(spark, output_dir).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored) == Counter(
        (doc_id, encode_with_reference_tokenizer(BYTE_BPE, text, end_id=2).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in EDGE_CASE_ROWS if n),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, EDGE_CASE_ROWS), output_dir, tokenizer)


def test_empty_input_writes_empty_token_stream(spark, tmp_path, tokenizer):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer)
    assert rows(read_tokens(spark, str(tmp_path))) == {}


def test_query_matches_reference_tokenizer(spark, export):
    expected, offset = Counter(), 0
    for doc_id, text in sorted(read_document_rows(spark, export)):
        ids = encode_with_reference_tokenizer(BYTE_BPE, text, end_id=2)
        expected[doc_id, offset, len(ids), crc32(ids)] += 1
        offset += len(ids)
    assert rows(queries.stored_token_checksums(spark, export)) == expected
