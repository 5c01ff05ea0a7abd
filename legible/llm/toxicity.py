"""A toxicity classifier: a factorization machine over hashed terms.

Terms are lowercased words with punctuation removed, plus their stems. A term that is frequent
within a text also emits a separate repeated-term feature. Every term significantly associated with
the label gets its own weight and latent factors, with no cap on their number. The rest are hashed
into shared buckets that have only factors. The model learns pairwise interactions, so an insult
combined with a group mention can affect the score even if the mention alone is neutral. Training
runs on shards of the examples in parallel, followed by parameter averaging.

The text is the only input and is never truncated. Null text is treated as empty and scored as
having no features. Every row is scored, including duplicates and rows with a null id. Rows with a
null id or label are excluded from training, and with no examples all scores are 0.5. An id or text
with multiple labels is toxic if any of them is. Other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from legible.llm import factorization
from legible.llm.corpus import (
    select_id_and_text,
    compute_num_partitions,
    releasing_shuffles,
)
from legible.llm.ragged import Ragged, ragged_arange
from legible.llm.tasks import Columns, map_groups, map_slices
from legible.llm.words import hash_words, split_words
from legible.sources.scratch import (
    materialize,
    materialize_with_counts,
    temporary_tables,
)

MAX_EXAMPLES = 200_000
"""Maximum number of labelled training documents, sampled by hash. Their labels are broadcast."""

FACTOR_SLOTS = 1 << 16
"""Number of hash buckets shared by unweighted terms. Each adds 72 bytes to the task closure."""

MIN_G_STATISTIC = 10.8
"""Minimum G-statistic for a term to get its own weight. Corresponds to p = 0.001."""

FACTORS = 8
STEM_BYTES = (4, 6)

RECURRING_EVERY = 500
"""A term is recurring if it occurs at least twice, and at least once per this many words."""

_EXAMPLES_PER_SHARD = 16_000
_AVERAGING_ROUNDS = 3
_STEPS_PER_ROUND = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of the weighted terms, plus term and hash bucket parameters."""

    terms: np.ndarray
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability. Requires no shuffle."""

        def score_slice(batch: pa.RecordBatch) -> Columns:
            features = _encode_features(
                _extract_text_terms(*_hash_terms_by_word(batch["text"])), self.terms
            )
            scores = factorization.probabilities(
                self.parameters, features, FACTOR_SLOTS
            )
            return [batch["doc_id"], scores]

        return map_slices(
            select_id_and_text(docs), score_slice, "doc_id long, score double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    factors: int = FACTORS,
    min_g_statistic: float = MIN_G_STATISTIC,
) -> ToxicityModel:
    """Train on the documents listed in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1)."""
    spark = docs.sparkSession
    with temporary_tables(spark), releasing_shuffles(spark):
        examples, counts = materialize_with_counts(
            _build_training_examples(docs, labels, max_examples),
            total="count(*)",
            toxic="count_if(toxic = 1)",
        )
        terms = _select_informative_terms(
            examples, counts["total"], counts["toxic"], min_g_statistic
        )
        return ToxicityModel(
            terms, _train_shard(examples, counts["total"], terms, factors)
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``fingerprint, toxic, terms`` for each distinct labelled text."""
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) != 0 AS toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = select_id_and_text(docs).withColumn("fingerprint", xxhash64("text"))
    # Deduplicate, or every word of a heavily duplicated document would appear to predict its label.
    deduplicated = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )

    def hash_terms(batch: pa.RecordBatch) -> Columns:
        terms = _extract_text_terms(*_hash_terms_by_word(batch["text"]))
        return [batch["fingerprint"], batch["toxic"], terms.as_lists()]

    labelled = texts.join(
        broadcast(materialize(deduplicated)), ["doc_id", "fingerprint"]
    )
    return map_slices(
        labelled, hash_terms, "fingerprint long, toxic int, terms array<int>"
    )


def _select_informative_terms(
    examples: DataFrame, total: int, toxic: int, min_g_statistic: float
) -> np.ndarray:
    """Select terms whose presence is significantly associated with the label, using a G-test."""

    def weighted_entropy(*counts: Column) -> Column:
        count_sum = sum(counts)
        return sum(when(n > 0, n * ln(count_sum / n)).otherwise(0.0) for n in counts)

    toxic_with_term = F.sum("toxic")
    clean_with_term = F.sum(1 - col("toxic"))
    g_statistic = 2 * (
        weighted_entropy(lit(toxic), lit(total - toxic))
        - weighted_entropy(toxic_with_term, clean_with_term)
        - weighted_entropy(toxic - toxic_with_term, total - toxic - clean_with_term)
    )
    selected_terms = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.round(g_statistic, 6).alias("evidence"))
        .where(col("evidence") >= min_g_statistic)
    )
    return np.array(sorted(row.term for row in selected_terms.collect()), np.int32)


def _train_shard(
    examples: DataFrame, total: int, terms: np.ndarray, factors: int
) -> np.ndarray:
    def featurize(batch: pa.RecordBatch) -> Columns:
        features = _encode_features(Ragged.of_lists(batch["terms"]), terms)
        return [batch["fingerprint"], batch["toxic"], features.as_lists()]

    schema = "fingerprint long, toxic int, features array<int>"
    shard_id = pmod(
        "fingerprint", lit(compute_num_partitions(total, _EXAMPLES_PER_SHARD))
    )
    shards = materialize(map_slices(examples, featurize, schema, "terms")).withColumn(
        "shard", shard_id
    )
    parameters = factorization.initialize_parameters(len(terms) + FACTOR_SLOTS, factors)
    if not total:
        return np.zeros_like(parameters)
    for seed in range(_AVERAGING_ROUNDS):
        parameters = _train_and_average(shards, parameters, total, seed)
    return parameters


def _train_and_average(
    shards: DataFrame, parameters: np.ndarray, total: int, seed: int
) -> np.ndarray:
    """Run one round of AdaGrad on each shard and average the resulting parameters."""

    def fit_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("fingerprint")
        features = Ragged.of_lists(shard["features"])
        labels = shard["toxic"].to_numpy()
        updated = factorization.run_adagrad(
            parameters, features, labels, total, _STEPS_PER_ROUND, seed, FACTOR_SLOTS
        )
        return [np.arange(updated.size), updated.ravel()]

    shard_parameters = map_groups(
        shards, "shard", fit_shard, "place long, value double"
    )
    means = shard_parameters.groupBy("place").agg(avg("value").alias("value")).toArrow()
    averaged = parameters.copy()
    averaged.flat[means["place"].to_numpy()] = means["value"].to_numpy()
    return averaged


def _hash_terms_by_word(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each distinct word's term hashes (always even) and each text's word indices."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words, indices = split_words(normalized)
    stems = (hash_words([word[:size] + b"-" for word in words]) for size in STEM_BYTES)
    terms = np.column_stack([hash_words(words), *stems]).astype(np.int32) & ~1
    is_term = np.fromiter(map(len, words), np.int64)[:, None] > (0, *STEM_BYTES)
    return Ragged.of_lengths(terms[is_term], is_term.sum(axis=1)), indices


def _extract_text_terms(terms_by_word: Ragged, texts: Ragged) -> Ragged:
    """Return each text's distinct term hashes. A recurring term also emits the odd ``hash + 1``."""
    terms, counts = terms_by_word.take(texts.values).joined(texts.offsets).counted()
    is_recurring = (counts > 1) & (
        counts * RECURRING_EVERY >= texts.lengths[terms.owners()]
    )
    expanded_terms = ragged_arange(terms.values, 1 + is_recurring).joined(terms.offsets)
    return expanded_terms.holding(expanded_terms.values.astype(np.int32))


def _encode_features(term_hashes: Ragged, terms: np.ndarray) -> Ragged:
    """Return each text's distinct feature ids: an index into ``terms``, or a bucket after them."""
    indices = pc.index_in(term_hashes.values, pa.array(terms)).fill_null(-1).to_numpy()
    features = np.where(
        indices >= 0, indices, len(terms) + term_hashes.values % FACTOR_SLOTS
    )
    return term_hashes.holding(features.astype(np.int32)).counted()[0]
