"""Tests for key prefiltering with ``Sieve`` and for deduplication. All data is synthetic."""

import pytest

from legible.operators import sieve
from legible.operators.display import display_table
from legible.operators.sieve import Sieve
from legible.operators.versions import get_current_rows, deduplicate_table
from tests.examples import frame, rows, measure_shuffle_bytes


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_split_has_no_false_negatives_or_row_loss_at_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(500).selectExpr("id", "string(nullif(id % 250, 0)) AS key")
    keys_df = df.where("id % 10 = 0")
    matched_rows, unmatched_rows = map(rows, Sieve.of(keys_df, "key").split(df))
    assert matched_rows >= rows(keys_df) and unmatched_rows
    assert matched_rows + unmatched_rows == rows(df)


def test_deduplicate_table_matches_get_current_rows(spark, either_size):
    versions = [
        ("a", 1, "old"),
        ("a", 2, "new"),
        ("a", 2, "new"),
        ("b", 0, None),
        ("c", None, "x"),
    ]
    versions += [(None, 1, "old"), (None, 2, "new"), ("d", None, "x"), ("d", 0, "y")]
    df = frame(spark, "sys_id string, sys_mod_count int, text string", *versions)
    assert rows(deduplicate_table(df)) == rows(get_current_rows(df))


def test_display_table_does_not_shuffle_rows_with_unique_keys(spark, at_scale):
    df = spark.range(10_000).selectExpr(
        "string(id % 9900) AS sys_id",
        "int(id) AS sys_mod_count",
        "sha2(string(id), 512) AS text",
    )

    def assert_display_rows():
        display_df = display_table(df, [], {}, current=True)
        assert rows(display_df) == rows(df.where("sys_mod_count >= 100"))

    assert measure_shuffle_bytes(spark, assert_display_rows) < 10_000 * 128 / 4
