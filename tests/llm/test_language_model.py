from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legible.llm import parcels, queries
from legible.llm.elias_fano import EliasFano
from legible.llm.language_model import LanguageModel
from legible.llm.ngram_fitting import fit_language_model
from legible.llm.ngram_trie import STEPS_PER_LOG10
from legible.llm.vocabulary import build_id_table, look_up_ids
from legible.llm.words import split_and_hash_words
from tests.examples import rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_document_rows,
    split_on_whitespace,
)

END_TOKEN = " end"
HASHES = st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)

# Each token's score has up to three quantised terms.
ERROR_PER_TOKEN = 1.5 / STEPS_PER_LOG10


class ReferenceModel:
    """Dictionary-based reference trigram model with interpolated absolute discounting."""

    def __init__(self, texts, discount=1.0):
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.counts.total()
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for token, contexts in self.steps(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.sums = {
            context: (
                token_counts.total(),
                sum(min(n, discount) for n in token_counts.values()),
            )
            for context, token_counts in self.after.items()
        }

    def tokens(self, text):
        return [*split_on_whitespace(text, lower=True), END_TOKEN]

    def steps(self, text):
        history = (END_TOKEN,)
        for token in self.tokens(text):
            yield token, sorted({history[-1:], history}, key=len)
            history = (history[-1], token)

    def alone(self, token):
        return (self.counts[token] + 0.5) / (self.total + 0.5 * (len(self.counts) + 1))

    def probabilities(self, text):
        for token, contexts in self.steps(text):
            probability = self.alone(token)
            for context in filter(self.sums.get, contexts):
                total, backoff_mass = self.sums[context]
                discounted_count = max(self.after[context][token] - self.discount, 0)
                probability = (discounted_count + backoff_mass * probability) / total
            yield probability

    def assert_gives(self, scored_rows, input_rows):
        def compute_expected(doc_id, text):
            tokens = self.tokens(text)
            base_score = sum(log10(self.alone(token)) for token in tokens)
            score = sum(map(log10, self.probabilities(text)))
            return (
                str(doc_id),
                len(tokens),
                sum(t in self.counts for t in tokens),
                base_score,
                score,
            )

        actual_rows = [
            (str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score)
            for r in scored_rows
        ]
        for actual, expected in zip(
            sorted(actual_rows),
            sorted(compute_expected(*row) for row in input_rows),
            strict=True,
        ):
            assert actual[:4] == (*expected[:3], pytest.approx(expected[3]))
            assert actual[4] == pytest.approx(
                expected[4], abs=ERROR_PER_TOKEN * expected[1]
            )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 50) | st.integers(1000, 1400) | st.integers(0, 2**45),
        max_size=300,
    ),
    st.lists(st.integers(0, 1500) | st.integers(0, 2**46)),
)
def test_elias_fano_access_and_search_match_sorted_array(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(EliasFano.encode(values, "test"), "test")
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    targets = np.array([*values, *extra_targets], np.int64)
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 256, 100_000))
    bits = 8 * sum(part.nbytes for part in EliasFano.encode(values, "test").values())
    assert bits / len(values) < 2 + 8 + 0.1


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aAbé\0 \n\u00a0") | st.text()))
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    single_byte_variants = (
        "a" * i + "b" + "a" * (n - i) for n in range(40) for i in range(n + 1)
    )
    texts = [" ".join(single_byte_variants), *texts]
    hashes_by_row = split_and_hash_words(pa.array(texts, pa.string()))
    word_hash_pairs = set()
    for row_index, text in enumerate(texts):
        word_hash_pairs.update(
            zip(
                split_on_whitespace(text, lower=True),
                hashes_by_row[row_index].tolist(),
                strict=True,
            )
        )
    words, hashes = zip(*word_hash_pairs)
    assert len(word_hash_pairs) == len(set(words)) == len(set(hashes))


@settings(max_examples=300, deadline=None)
@given(st.lists(HASHES, unique=True), st.lists(HASHES))
def test_id_table_lookup_matches_dict(known_hashes, extra_hashes):
    ids = {value: n for n, value in enumerate(known_hashes, start=1)}
    lookup_keys = [*extra_hashes, *known_hashes]
    actual = look_up_ids(
        build_id_table(np.array(known_hashes, np.int64)),
        np.array(lookup_keys, np.int64),
    )
    assert actual.tolist() == [ids.get(value, 0) for value in lookup_keys]


@pytest.mark.parametrize("records", [1, 1_000, 300_000])
def test_column_compression_round_trips(records):
    columns = np.random.default_rng(0).integers(
        [[1], [300], [2**32]], size=(3, records)
    )
    assert np.array_equal(
        parcels.decompress_columns(parcels.compress_columns(list(columns)), 3), columns
    )


@pytest.mark.parametrize(
    "options", [{}, {"discount": 0.75, "vocabulary_size": 12}], ids=str
)
def test_matches_reference_model_on_edge_case_rows(spark, tmp_path, options):
    train_rows = [
        *EDGE_CASE_ROWS,
        *((n, prose(n, n % 40, vocabulary=8)) for n in range(100, 200)),
    ]
    input_rows = [
        *train_rows,
        *((n, prose(n, 30, vocabulary=10).upper() + " unseen") for n in range(20, 40)),
    ]
    fit_language_model(documents(spark, train_rows), str(tmp_path), **options)
    scored_df = LanguageModel.open(spark, str(tmp_path)).score(
        documents(spark, input_rows)
    )
    reference = ReferenceModel(
        [text for _, text in train_rows], options.get("discount", 1.0)
    )
    reference.assert_gives(scored_df.collect(), input_rows)


@pytest.mark.parametrize("vocabulary_size", [0, 1])
def test_words_without_short_ids_keep_distinct_ngrams(spark, tmp_path, vocabulary_size):
    train_texts = ["the red fox", "the blue whale"] * 5
    input_rows = list(enumerate(["the red fox", "the red whale", "the never seen"]))
    docs = documents(spark, list(enumerate(train_texts)))
    model = fit_language_model(docs, str(tmp_path), vocabulary_size=vocabulary_size)
    seen, recombined, unseen = scored_rows = sorted(
        model.score(documents(spark, input_rows)).collect()
    )
    assert seen.score > recombined.score + 1 and seen.score > unseen.score + 1
    ReferenceModel(train_texts).assert_gives(scored_rows, input_rows)


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel([prose(n, 40, vocabulary=6) for n in range(30)])
    for context in ("", "baba", "baba babe", "unseen", "babe unseen"):
        position = len(context.split())
        next_words = ["", "unseen", *(model.counts.keys() - {END_TOKEN})]
        probabilities = (
            list(model.probabilities(f"{context} {word}"))[position]
            for word in next_words
        )
        assert sum(probabilities) == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    model = fit_language_model(documents(spark, []), str(tmp_path))
    scored_df = model.score(documents(spark, EDGE_CASE_ROWS))
    assert rows(scored_df, "n_known", "base_score", "score") == {
        (0, 0.0, 0.0): len(EDGE_CASE_ROWS)
    }
    assert rows(model.score(documents(spark, []))) == {}


def test_query_matches_reference_model_and_beats_unigram_baseline_on_held_out_texts(
    spark, export
):
    input_rows = read_document_rows(spark, export)
    held_out_ids = {
        doc_id for doc_id, _ in input_rows if crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in input_rows if doc_id not in held_out_ids]
    )
    scored_rows = queries.language_model_scores(spark, export).collect()
    reference.assert_gives(scored_rows, input_rows)
    assert {row.train_tokens for row in scored_rows} == {reference.total}
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
