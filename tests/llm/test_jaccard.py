from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from legible.llm import jaccard, queries
from legible.llm.components import connected_components
from legible.llm.shingles import (
    MAX_MATCHES,
    SimilarityConfig,
    choose_min_prefix_matches,
    build_shingle_profiles,
)
from legible.llm.statements import NEAR_COPY_GROUPS_SQL
from tests.comparison import assert_matches_sql
from tests.examples import expect, frame, rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, prose, split_on_whitespace


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new"], [words[i].upper(), "more"]])
    return " ".join(words)


def make_near_duplicates(seed):
    """Generate short texts and chains of edited texts, so many pairs fall near any threshold."""
    rng, texts = Random(seed), []
    for group_index in range(12):
        variants = [prose(100 + group_index, rng.randint(30, 150))]
        for _ in range(rng.randint(1, 25)):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 5), rng)
            )
        texts += variants
    texts += (" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(60))
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def get_shingles(text, shingle_size):
    words = split_on_whitespace(text, lower=True)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def deduplicate_brute_force(input_rows, similarity):
    shingles = [get_shingles(text, similarity.words) for _, text in input_rows]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    edges = (
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and overlap
        >= similarity.ratio * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    result = []
    for i, members in find_connected_components(range(len(input_rows)), edges).items():
        ids = [
            input_rows[member][0]
            for member in members
            if input_rows[member][0] is not None
        ]
        result.append(
            (input_rows[i][0], len(shingles[i]), min(ids, default=None), len(members))
        )
    return Counter(result)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(1, 0.5)], ids=str
)
def test_matches_brute_force(spark, similarity):
    input_rows = [*EDGE_CASE_ROWS, *make_near_duplicates(similarity.words)]
    result = jaccard.find_similar_groups(documents(spark, input_rows), similarity)
    assert rows(result) == deduplicate_brute_force(input_rows, similarity)


def test_split_exact_join_matches_brute_force_without_pivot_pairs(spark, monkeypatch):
    empty_pairs_df = frame(spark, "one long, other long")
    monkeypatch.setattr(jaccard._Join, "_pivot_pairs", lambda *_: empty_pairs_df)
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_SPLIT", 3)
    input_rows = make_near_duplicates(7)
    assert rows(
        jaccard.find_similar_groups(documents(spark, input_rows))
    ) == deduplicate_brute_force(input_rows, SimilarityConfig())


def test_each_similar_pair_of_distinct_shingle_sets_is_returned_once(spark):
    input_rows = make_near_duplicates(3)
    canonical_ids = {}
    expected = []
    for doc_id, text in input_rows:
        canonical_id = canonical_ids.setdefault(get_shingles(text, 2), doc_id)
        expected += [(canonical_id, doc_id, 1.0)] * (canonical_id != doc_id)
    for (a, id_a), (b, id_b) in combinations(canonical_ids.items(), 2):
        if 10 * len(a & b) >= 7 * len(a | b):
            expected.append((id_a, id_b, len(a & b) / len(a | b)))
    pairs = jaccard.find_similar_pairs(
        documents(spark, input_rows), SimilarityConfig(2, 0.7)
    ).collect()
    assert sorted((*sorted(pair[:2]), pair.jaccard) for pair in pairs) == sorted(
        expected
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    input_rows = enumerate(
        [
            make_text("a", 20),
            make_text("a", 17),
            make_text("b", 200),
            make_text("b", 169),
        ]
    )
    result = jaccard.find_similar_groups(
        documents(spark, input_rows), SimilarityConfig(1, 0.85)
    )
    assert rows(result, "doc_id", "component_id") == expect(
        (0, 0), (1, 0), (2, 2), (3, 3)
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_extend = jaccard._Join._extend

    def count_and_extend(join, found, pairs):
        pair_counts.append(pairs.count())
        return original_extend(join, found, pairs)

    monkeypatch.setattr(jaccard._Join, "_extend", count_and_extend)
    base_text = prose(1, 200)
    docs = documents(spark, [(n, f"{base_text} copy{n}") for n in range(1500)])
    assert rows(jaccard.find_similar_groups(docs), "component_id") == {(0,): 1500}
    assert sum(pair_counts) < 1500


def test_prefixes_are_extended_only_while_cost_is_low(spark):
    assert choose_min_prefix_matches(np.full(400, 5.0), 10) == MAX_MATCHES
    assert choose_min_prefix_matches(np.array([1.0] * 11 + [1e6] * 389), 10) == 2
    assert choose_min_prefix_matches(np.array([1.0] * 10 + [1e6] * 390), 10) == 1
    profiles_df = build_shingle_profiles(
        documents(spark, make_near_duplicates(1)), SimilarityConfig()
    )
    assert len(rows(profiles_df.where("matches IS NOT NULL"), "matches")) > 1


def test_keeps_one_complete_row_per_duplicate_group(spark):
    near_duplicates = [
        (20, prose(2, 30_000) + " and a new end"),
        (None, prose(4, 70) + " more"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *near_duplicates])
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    dropped_rows = expect((8, prose(3, 60)), (2**62, prose(1, 80)))
    assert rows(deduped_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS) - dropped_rows


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard.drop_near_duplicates(documents(spark, []))) == {}


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(40)] + [(199, n) for n in range(100, 200)] + [(1, 0)]
    )
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    result = connected_components(frame(spark, "a long, b long", *edges))
    roots = {
        node: min(members)
        for node, members in find_connected_components(range(400), edges).items()
    }
    assert rows(result) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_query_matches_reference_sql(spark, export):
    assert_matches_sql(
        queries.near_copy_groups(spark, export), export, NEAR_COPY_GROUPS_SQL
    )
