from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legible.llm import queries
from legible.llm.packing import best_two_fit, pack_sequences, place_pieces
from legible.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from tests.examples import frame, rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    read_document_rows,
)

WORD_BPE = "word_bpe_49k.json"


def get_lengths_by_sequence(placements, capacity):
    """Group chunk lengths by sequence, given ``(sequence_id, offset, length)`` tuples.

    Asserts that the chunks in each sequence are contiguous and fit within ``capacity``.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return list(sequences.values())


def iter_document_chunks(input_rows, capacity):
    for doc_id, text in input_rows:
        token_ids = encode_with_reference_tokenizer(WORD_BPE, text, end_id=1)
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, token_ids[start : start + capacity]


def reference_best_two_fit(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        gap = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]
        if pairs and len(current_bin) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, current_bin[-1]]) - Counter(best_pair)).elements()
            )[::-1]
            current_bin[-1:] = best_pair
        yield current_bin


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    assert get_lengths_by_sequence(zip(*best_two_fit(lengths, 10), lengths), 10) == [
        [4, 3, 3],
        [4, 3, 3],
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(5, 14), max_size=30))
def test_matches_reference_implementation(lengths):
    packed = get_lengths_by_sequence(zip(*best_two_fit(lengths, 30), lengths), 30)
    assert packed == list(reference_best_two_fit(lengths, 30))


@pytest.mark.parametrize("length", [0, None, 11])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_two_fit([5, length], 10)


def test_packing_is_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(1, 80, 3000).tolist()
    input_rows = ((n, 0, length, "stale") for n, length in enumerate(lengths))
    chunks_df = frame(
        spark, "doc_id long, piece int, length long, offset string", *input_rows
    )
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["row", "group", "a.b"], chunks_df.length)
    )
    packed_df = place_pieces(chunks_df, 100, group_pieces=500)
    sequences = get_lengths_by_sequence(
        packed_df.select("sequence_id", "offset", "length").collect(), 100
    )
    assert len(sequences) <= 1.01 * sum(lengths) / 100
    assert rows(packed_df) == rows(
        place_pieces(chunks_df.repartition(7), 100, group_pieces=500)
    )


def test_packing_preserves_all_token_ids_for_edge_case_rows(spark):
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(WORD_BPE), end_id=1)
    sequences = pack_sequences(
        documents(spark, EDGE_CASE_ROWS), tokenizer, 512
    ).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 512 for row in sequences)
    assert Counter(
        (
            chunk.doc_id,
            chunk.piece,
            bytes(row.ids[4 * chunk.offset :][: 4 * chunk.length]),
        )
        for row in sequences
        for chunk in row.pieces
    ) == Counter(
        (doc_id, chunk_index, token_ids.tobytes())
        for doc_id, chunk_index, _, token_ids in iter_document_chunks(
            EDGE_CASE_ROWS, 512
        )
    )
    assert pack_sequences(documents(spark, []), tokenizer, 512).collect() == []


def test_query_packs_all_chunks_near_optimally(spark, export):
    placements = queries.packed_pieces(spark, export).collect()
    assert Counter(row[:5] for row in placements) == Counter(
        (doc_id, chunk_index, start, len(token_ids), crc32(token_ids))
        for doc_id, chunk_index, start, token_ids in iter_document_chunks(
            read_document_rows(spark, export), 4096
        )
    )
    sequences = get_lengths_by_sequence(
        [(row.sequence_id, row.offset, row.length) for row in placements], 4096
    )
    assert len(sequences) <= ceil(1.002 * sum(row.length for row in placements) / 4096)
