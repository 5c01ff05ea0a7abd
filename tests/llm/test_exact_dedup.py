import re
from collections import Counter, defaultdict
from random import Random

import pytest

from legible.llm import corpus, exact_dedup, queries
from legible.llm.statements import EXACT_COPIES_SQL
from tests.comparison import assert_matches_sql
from tests.examples import rows, measure_shuffle_bytes
from tests.llm.documents import EDGE_CASE_ROWS, documents, is_native, prose

LONG_TEXT = prose(9, 200)
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT.replace(" ", "\t ") + "a",
            " " + LONG_TEXT + "a",
        ],
        20,
    ),
    *(
        (n, "".join(Random(n).choices("aA \t\n\x0b\xa0", k=n % 5)))
        for n in range(100, 400)
    ),
    *((n, "a third of all rows") for n in range(400, 560)),
]


def group_duplicate_ids(input_rows):
    """Group document IDs by whitespace-normalized text, listing the ID to retain first."""
    groups = defaultdict(list)
    for doc_id, text in input_rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [sorted(ids, key=lambda n: (n is None, n)) for ids in groups.values()]


@pytest.mark.parametrize("bitmap_words", [corpus.BITMAP_WORDS, 1])
def test_matches_brute_force_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(corpus, "BITMAP_WORDS", bitmap_words)
    docs = documents(spark, ROWS)
    assert rows(exact_dedup.mark_copies(docs)) == Counter(
        (doc_id, ids[0], len(ids), i == 0)
        for ids in group_duplicate_ids(ROWS)
        for i, doc_id in enumerate(ids)
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and is_native(deduped_df)
    assert rows(deduped_df, "doc_id", "row") == Counter(
        (ids[0], "extra") for ids in group_duplicate_ids(ROWS)
    )
    assert set(rows(deduped_df, "doc_id", "text")) <= set(ROWS)


def test_texts_without_duplicate_candidates_are_not_shuffled(spark, tmp_path):
    documents(spark, [(n, prose(n, 4000)) for n in range(50)]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert (
        measure_shuffle_bytes(
            spark, lambda: exact_dedup.drop_exact_duplicates(docs).collect()
        )
        < 10_000
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        rows(exact_dedup.mark_copies(empty_df))
        == rows(exact_dedup.drop_exact_duplicates(empty_df))
        == {}
    )


def test_query_matches_reference_sql(spark, export):
    assert_matches_sql(queries.exact_copies(spark, export), export, EXACT_COPIES_SQL)
