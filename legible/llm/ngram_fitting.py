"""Count and smooth all n-grams in a corpus, and persist them as a ``LanguageModel``.

N-grams are pre-aggregated in each task and then hash-partitioned into buckets for counting,
so frequent words and phrases do not cause skew.
"""

import json
from dataclasses import asdict, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from legible.llm import parcels
from legible.llm.array_files import write_arrays
from legible.llm.corpus import (
    compute_num_partitions,
    releasing_shuffles,
    get_shuffle_partitions,
    text_or_empty,
)
from legible.llm.language_model import LanguageModel, assign_shard
from legible.llm.ngram_trie import NgramTrie
from legible.llm.ngrams import (
    NO_WORD,
    counted,
    is_hash,
    map_hashes_to_ids,
    deserialize_ngrams,
    serialize_ngrams,
)
from legible.llm.tasks import Columns, map_cogroups, map_groups, map_slices
from legible.llm.vocabulary import (
    END,
    count_words,
    build_vocabulary,
    hash_tokens,
    get_out_of_vocabulary_counts,
)
from legible.llm.words import mix64
from legible.sources.files import SharedPath
from legible.sources.scratch import (
    materialize,
    materialize_with_counts,
    temporary_tables,
)

VOCABULARY_SIZE = 1 << 20
"""Maximum number of words encoded as compact ids instead of hashes. Does not affect scores.

Every task memory-maps the vocabulary table, which takes up to 44 bytes per word.
"""

TOKENS_PER_BUCKET = 1 << 20
NGRAMS_PER_SHARD = 1 << 20
MIN_SHARDS = 16

_WORD_COLUMNS = ["first", "second", "third"]
_IS_BIGRAM = f"third = {NO_WORD}"


def fit_language_model(
    docs: DataFrame,
    folder: str,
    discount: float = 1.0,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> LanguageModel:
    """Fit a model on the full text of every row in ``docs`` and save it to a new folder."""
    if discount <= 0 or not 0 <= vocabulary_size < NO_WORD - END:
        raise ValueError(
            f"the discount must be positive, and the words fewer than {NO_WORD - END}"
        )
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    texts = docs.select(text_or_empty().alias("text"))
    with temporary_tables(spark), releasing_shuffles(spark):
        word_counts = materialize(count_words(texts))
        model = _fit_unigrams(word_counts, root.qualified(), vocabulary_size)
        ngrams, metrics = materialize_with_counts(
            _count_ngrams(texts, model, discount), rows="count(*)"
        )
        num_shards = max(
            MIN_SHARDS, compute_num_partitions(metrics["rows"], NGRAMS_PER_SHARD)
        )
        model = replace(
            model, vocabulary=_add_backoff(model, ngrams, discount), shards=num_shards
        )
        _get_oov_words(word_counts, ngrams, model, discount).write.parquet(
            f"{model.folder}/rare_words"
        )
        _build_tries(ngrams, model, discount).write.parquet(f"{model.folder}/shards")
    (root / "model.json").publish_text(json.dumps(asdict(model)))
    return model


def _fit_unigrams(
    word_counts: DataFrame, folder: str, vocabulary_size: int
) -> LanguageModel:
    num_tokens, num_distinct = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    vocab = build_vocabulary(word_counts, vocabulary_size)
    vocab_file = write_arrays(f"{folder}/arrays", "word-ids", vocab)
    return LanguageModel(
        folder, num_tokens, num_distinct, vocabulary=vocab_file, shards=0
    )


def _count_ngrams(texts: DataFrame, model: LanguageModel, discount: float) -> DataFrame:
    """Return the words and ``count`` of each bigram and trigram whose count exceeds the discount."""
    num_buckets = max(
        compute_num_partitions(model.tokens, TOKENS_PER_BUCKET),
        get_shuffle_partitions(texts),
    )

    def emit_partial_counts(batch: pa.RecordBatch) -> Columns:
        windows = model.neighbourhoods(hash_tokens(batch["text"]))
        trigrams = windows.compress(windows[2] != NO_WORD, axis=1)
        windows[2] = NO_WORD
        ngrams, counts = counted(np.hstack([windows, trigrams]))
        hashes = mix64((ngrams[0] * 1_000_003 + ngrams[1]) * 1_000_003 + ngrams[2])
        payloads = {
            bucket: serialize_ngrams(ngrams.take(indices, axis=1), counts[indices])
            for bucket, indices in parcels.group_by_destination(hashes % num_buckets)
        }
        return [list(payloads), list(payloads.values())]

    def merge_counts(bucket: pa.Table) -> Columns:
        decoded = np.hstack(
            [deserialize_ngrams(payload) for payload in bucket["parcel"].to_pylist()]
        )
        ngrams, counts = counted(decoded[:3], decoded[3])
        return [*ngrams.compress(counts > discount, axis=1), counts[counts > discount]]

    partial_counts = map_slices(texts, emit_partial_counts, "bucket int, parcel binary")
    return map_groups(
        partial_counts,
        "bucket",
        merge_counts,
        "first long, second long, third long, count long",
    )


def _sum_retained_bigram_counts(ngrams: DataFrame, discount: float) -> DataFrame:
    """Sum the discounted counts of the bigrams starting with each ``word``, as ``listed``."""
    by_word = ngrams.where(_IS_BIGRAM).groupBy(col("first").alias("word"))
    return by_word.agg(F.sum(col("count") - discount).alias("listed"))


def _add_backoff(model: LanguageModel, ngrams: DataFrame, discount: float) -> str:
    """Write a vocabulary file that includes each word's backoff weight, and return its name."""
    retained = _sum_retained_bigram_counts(
        ngrams.where(~is_hash(col("first"))), discount
    ).toArrow()
    vocab = model.frequent_words()
    ids = retained["word"].to_numpy()
    backoff = np.ones(len(vocab["counts"]))
    backoff[ids] -= retained["listed"].to_numpy() / vocab["counts"][ids]
    return write_arrays(model.array_folder, "vocabulary", {**vocab, "backoff": backoff})


def _get_oov_words(
    word_counts: DataFrame, ngrams: DataFrame, model: LanguageModel, discount: float
) -> DataFrame:
    """Return ``(word, count, backoff)`` for every word that is not in the vocabulary file."""
    retained = _sum_retained_bigram_counts(
        ngrams.where(is_hash(col("first"))), discount
    )
    oov = get_out_of_vocabulary_counts(word_counts, model.frequent_words()).join(
        retained.hint("merge"), "word", "left"
    )
    return oov.selectExpr("word", "count", "1 - coalesce(listed, 0) / count AS backoff")


def _build_tries(ngrams: DataFrame, model: LanguageModel, discount: float) -> DataFrame:
    """Write each shard's trie, and return ``(shard, file)``."""

    def write_trie(shard: pa.Table, rare_words: pa.Table) -> list[Columns]:
        arrays = _build_smoothed_trie(
            shard, rare_words.sort_by("word"), model, discount
        )
        shard_id = shard["shard"][0].as_py()
        return [
            [
                [shard_id],
                [write_arrays(model.array_folder, f"trie-{shard_id:06d}", arrays)],
            ]
        ]

    def with_shard(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shard", assign_shard(col("first"), col("second"), model.shards)
        )

    # Each trigram is interpolated with its suffix bigram. The number of trigrams sharing a suffix
    # cannot exceed the number of distinct words, which bounds the window partition size.
    suffix = (
        expr(f"if({_IS_BIGRAM}, {word}, {next_word})")
        for word, next_word in pairwise(_WORD_COLUMNS)
    )
    with_suffix_counts = ngrams.withColumn(
        "suffix_count", F.max("count").over(Window.partitionBy(*suffix))
    )
    shard_words = with_shard(ngrams).select(
        "shard", explode(array(*_WORD_COLUMNS)).alias("word")
    )
    rare_word_stats = ngrams.sparkSession.read.parquet(f"{model.folder}/rare_words")
    rare_words = (
        shard_words.where(is_hash(col("word")))
        .distinct()
        .join(rare_word_stats.hint("merge"), "word")
    )
    return map_cogroups(
        with_shard(with_suffix_counts),
        rare_words,
        "shard",
        write_trie,
        "shard int, file string",
    )


def _build_smoothed_trie(
    shard: pa.Table, rare_words: pa.Table, model: LanguageModel, discount: float
) -> dict[str, np.ndarray]:
    """Build a shard's trie arrays from its n-grams and their ``rare_words``, which must be sorted by hash."""
    vocab = model.frequent_words()
    hashes = rare_words["word"].to_numpy()
    word_counts = np.append(vocab["counts"], rare_words["count"].to_numpy())
    backoff = np.append(vocab["backoff"], rare_words["backoff"].to_numpy())
    unigram_probs = model.word_probability(word_counts)

    def compute_bigram_terms(pairs: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
        """Return the discounted and backoff terms of each bigram's probability."""
        first, second = pairs - (pairs > NO_WORD) * (NO_WORD + 1 - len(vocab["counts"]))
        return [
            (count - discount) / word_counts[first],
            backoff[first] * unigram_probs[second],
        ]

    ids = map_hashes_to_ids(
        np.stack([shard[name].to_numpy() for name in _WORD_COLUMNS]), hashes
    )
    _, bigram_ranks = np.unique(ids[0] << 32 | ids[1], return_inverse=True)
    order = np.argsort(bigram_ranks << 32 | ids[2])
    is_bigram = ids[2, order] == NO_WORD
    bigrams = order[is_bigram]
    trigrams = order[~is_bigram]
    counts = shard["count"].to_numpy()
    suffix_counts = shard["suffix_count"].to_numpy()
    discounted_probs, backoff_probs = compute_bigram_terms(
        ids[:2, bigrams], counts[bigrams]
    )
    bigram_gains = np.log10(1 + discounted_probs / backoff_probs)

    contexts = bigram_ranks[trigrams]
    discounted_probs = (counts[trigrams] - discount) / counts[bigrams][contexts]
    context_backoff = 1 - np.bincount(
        contexts, discounted_probs, minlength=len(bigrams)
    )
    lower_order_probs = sum(
        compute_bigram_terms(ids[1:, trigrams], suffix_counts[trigrams])
    )
    trigram_gains = np.log10(
        1 + discounted_probs / (context_backoff[contexts] * lower_order_probs)
    )
    bigram_level = ids[:2, bigrams], bigram_gains, -np.log10(context_backoff)
    trie = NgramTrie.encode(*bigram_level, contexts, ids[2, trigrams], trigram_gains)
    return {**trie, "hashes": hashes}
