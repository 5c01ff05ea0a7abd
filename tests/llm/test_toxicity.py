"""Toxicity classifier tests. All insults and group names are made-up nonsense words."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from legible.llm import factorization, queries, toxicity
from legible.llm.ragged import Ragged
from tests.examples import frame, rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, prose

LABEL_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_matches_pairwise_formula():
    parameters = np.random.default_rng(0).normal(size=(7, 4))
    features = [[0, 2, 5], [], [3]]
    logits = [
        parameters[0, 0]
        + sum(parameters[1 + a, 0] for a in row)
        + sum(
            parameters[1 + a, 1:] @ parameters[1 + b, 1:]
            for a in row
            for b in row
            if a < b
        )
        for row in features
    ]
    batch = Ragged.of_lengths(np.array([0, 2, 5, 3]), np.array([3, 0, 1]))
    assert np.allclose(
        factorization.probabilities(parameters, batch),
        1 / (1 + np.exp(-np.array(logits))),
    )


@pytest.mark.parametrize(
    ("factors", "least", "most"), [(toxicity.FACTORS, 0.99, 1), (0, 0, 0.9)]
)
def test_learns_pairwise_interactions_that_a_linear_model_cannot(
    spark, monkeypatch, factors, least, most
):
    monkeypatch.setattr(toxicity, "_EXAMPLES_PER_SHARD", 500)
    # Each word is toxic when paired with one group and harmless with the other.
    insults = ["snarp vorlanders", "glub quennish"]
    harmless = [
        "snarp quennish",
        "glub vorlanders",
        "snarp",
        "quennish",
        "",
        "",
        "",
        "",
    ]
    phrases = Random(1).choices(insults + harmless, k=2000)
    docs_df = documents(
        spark, [(n, f"{prose(n, 20)} {phrase}!") for n, phrase in enumerate(phrases)]
    )
    labels_df = frame(
        spark, LABEL_SCHEMA, *((n, int(phrases[n] in insults)) for n in range(1500))
    )
    model = toxicity.fit_toxicity(docs_df, labels_df, factors=factors)
    held_out = model.score(docs_df.where("doc_id >= 1500")).collect()
    is_correct = [
        (row.score >= 0.7) == (phrases[row.doc_id] in insults) for row in held_out
    ]
    assert least <= np.mean(is_correct) <= most


def test_learns_interactions_for_terms_with_no_marginal_effect(spark):
    # Documents that mention either group have the same toxicity rate as the full dataset.
    insults = ["snarp vorlanders", "glub quennish"]
    harmless = ["snarp quennish", "glub vorlanders", *["vorlanders", "quennish"] * 2]
    phrases = (insults + harmless) * 250
    docs_df = documents(
        spark, [(n, f"{prose(n, 20)} {phrase}!") for n, phrase in enumerate(phrases)]
    )
    labels_df = frame(
        spark, LABEL_SCHEMA, *((n, int(phrases[n] in insults)) for n in range(1600))
    )
    held_out = (
        toxicity.fit_toxicity(docs_df, labels_df)
        .score(docs_df.where("doc_id >= 1600"))
        .collect()
    )
    is_correct = [
        (row.score >= 0.7) == (phrases[row.doc_id] in insults) for row in held_out
    ]
    assert np.mean(is_correct) >= 0.99


def test_feature_selection_does_not_truncate_large_vocabulary(spark):
    examples_df = spark.range(40).selectExpr(
        "int(id % 2) AS toxic", "if(id % 2 = 1, sequence(1, 5000), array(0)) AS terms"
    )
    assert (
        len(
            toxicity._select_informative_terms(
                examples_df, 40, 20, toxicity.MIN_G_STATISTIC
            )
        )
        == 5001
    )


def test_handles_edge_case_rows_and_labels(spark):
    examples = [(n, prose(n, 30) + " Snarp," * (n % 3 == 0)) for n in range(100, 300)]
    labels = [(n, int(n % 3 == 0)) for n, _ in examples]
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 0),
        (8, 0),
        (8, 0),
        (9, 0),
        (102, 0),
        (999, 1),
    ]
    input_rows = [*EDGE_CASE_ROWS, (10, prose(7, 30_000) + "«SNARP»")]
    model = toxicity.fit_toxicity(
        documents(spark, input_rows + examples), frame(spark, LABEL_SCHEMA, *labels)
    )
    scores = model.score(documents(spark, input_rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0.7) == (row.doc_id == 10)
        for row in scores
    )
    assert rows(model.score(documents(spark, []))) == {}


def test_empty_training_set_yields_neutral_scores(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity(docs_df, frame(spark, LABEL_SCHEMA))
    assert set(rows(model.score(docs_df), "score")) == {(0.5,)}


def test_query_precision_and_recall_on_held_out_labels(spark, data_dir):
    export_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{export_dir}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, export_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.toxic for row in held_out if row.predicted]) > 0.95
    assert (
        np.mean([row.predicted for row in held_out if row.toxic and row.quality]) > 0.95
    )
    # Some low-quality documents are labelled toxic but no longer contain any toxic terms.
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.85
