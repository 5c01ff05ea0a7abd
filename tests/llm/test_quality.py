import re
from collections import Counter
from random import Random

import pytest

from legible.llm import quality, queries
from legible.llm.statements import QUALITY_VERDICTS_SQL
from tests.comparison import assert_matches_sql
from tests.examples import expect, frame, get_physical_plan, rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    is_native,
    prose,
    split_on_whitespace,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    parts = [
        "a",
        "A",
        "b",
        "ab",
        "#",
        "<é>",
        "\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\xa0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    input_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a a a", "a a a a", "spam " * 100_000], start=100),
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, input_rows))
    assert rows(metrics_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in input_rows
    )


def test_each_rule_sets_its_failure_bit(spark):
    clean = prose(1, 120)
    samples = {
        "too_few_words": prose(1, 49),
        "repeated_phrases": clean + clean,
        "many_symbols": clean.replace(" ", " #", 20),
        "mostly_repeated_lines": clean.replace("\n", " ") + "\nMenu" * 4,
        "odd_word_length": " ".join(word * 5 for word in clean.split()),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "mostly_capitals": clean.upper(),
        "some_repeated_phrases": clean + clean[:150],
        "some_repeated_lines": clean.replace("\n", " ") + "\nMenu" * 2,
    }
    input_rows = [
        (-1, clean),
        *((rule.bit, samples[rule.name]) for rule in quality.RULES),
    ]
    failure_masks = dict(
        quality.compute_quality_metrics(documents(spark, input_rows))
        .select("doc_id", "failure_bits")
        .collect()
    )
    assert failure_masks.pop(-1) == 0
    assert all(mask >> bit & 1 for bit, mask in failure_masks.items())


def test_policies_and_ablations_use_only_precomputed_metrics(spark):
    metrics_df = frame(
        spark,
        "doc_id long, n_words long, failure_bits long",
        *[
            (1, 100, 0),
            (2, 10, 0b1),
            (3, 20, 0b101),
            (4, 70, 0b100),
            (5, 90, 1 << 7),
            (6, 5, 0b1),
        ],
    )
    expected_ids_by_policy = {
        quality.BASE_POLICY: [1, 4, 5],
        quality.STANDARD_POLICY: [1, 5],
        quality.STRICT_POLICY: [1],
    }
    for policy, doc_ids in expected_ids_by_policy.items():
        passed_df = quality.apply_policy(metrics_df, policy).where("kept")
        assert rows(passed_df, "doc_id", "policy") == expect(
            *((n, policy.version) for n in doc_ids)
        )
    assert rows(
        quality.compute_rule_ablations(metrics_df).where("n_failed > 0")
    ) == expect(
        ("too_few_words", True, 3, 2, 15),
        ("many_symbols", True, 2, 1, 70),
        ("some_repeated_phrases", False, 1, 1, 90),
    )
    with pytest.raises(ValueError, match="no rules called"):
        quality.QualityPolicy("typo-1", ("too_short",))


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "kept") == expect(
        *((doc_id, "extra") for doc_id in (1, 6, 8, 8, 9, 9, None, 2**62))
    )
    assert get_physical_plan(filtered_df).count(r"\p{Lu}") == 1


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert rows(quality.filter_by_quality(empty_df)) == {}
    assert (
        rows(quality.compute_rule_ablations(quality.compute_quality_metrics(empty_df)))
        == {}
    )


def test_query_matches_reference_sql(spark, export):
    assert_matches_sql(
        queries.quality_verdicts(spark, export), export, QUALITY_VERDICTS_SQL
    )
    metrics_df = quality.compute_quality_metrics(
        spark.read.parquet(f"{export}/documents.parquet")
    )
    assert is_native(metrics_df) and "Exchange" not in get_physical_plan(metrics_df)
