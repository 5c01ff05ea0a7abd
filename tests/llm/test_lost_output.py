"""Test that operators that shuffle packed rows recover from lost executor shuffle output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_json

from legible.llm.ngram_fitting import fit_language_model
from legible.llm.shingles import SimilarityConfig, build_shingle_profiles
from tests.examples import session_setting
from tests.llm.documents import documents, prose


@pytest.fixture
def docs(spark):
    """Return documents with nondeterministic row order, as can occur after a shuffle."""
    input_rows = [
        (n, prose(n % 40, 60, vocabulary=30) + f" end{n % 70}") for n in range(200)
    ]
    random_sort_key = expr("reflect('java.util.UUID', 'randomUUID')")
    return documents(spark, input_rows).sortWithinPartitions(random_sort_key)


def collect_with_shuffle_loss(spark, build_df):
    """Collect half of the partitions, drop all shuffle output, then collect the rest."""
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        rdd = build_df().rdd
    partitions = range(rdd.getNumPartitions())
    rows_before_loss = spark.sparkContext.runJob(rdd, list, partitions[::2])
    rdd.cleanShuffleDependencies(blocking=True)
    return Counter(
        rows_before_loss + spark.sparkContext.runJob(rdd, list, partitions[1::2])
    )


def test_shingle_profiles_are_unchanged_after_shuffle_loss(spark, docs):
    def build_profiles():
        return build_shingle_profiles(docs, SimilarityConfig()).select(
            to_json(struct("*"))
        )

    assert collect_with_shuffle_loss(spark, build_profiles) == Counter(
        build_profiles().collect()
    )


def test_language_model_scores_are_unchanged_after_shuffle_loss(spark, docs, tmp_path):
    model = fit_language_model(docs, str(tmp_path))

    def score_documents():
        return model.score(docs).select("doc_id", F.round("score", 6))

    assert collect_with_shuffle_loss(spark, score_documents) == Counter(
        score_documents().collect()
    )
