"""Score texts with a sharded trigram language model.

The model uses interpolated absolute discounting: ``discount`` is subtracted from each n-gram count,
and each context redistributes that mass according to the next lower order. The unigram probability
is ``(count + 0.5) / (tokens + 0.5 * (distinct + 1))``. With the default discount of 1, singleton
n-grams drop to zero and need no storage, and a text gains little from being in the training data.

N-grams are counted for all words. The most frequent words are encoded as compact ids. Rare words
are encoded as hashes, get shard-local ids, and have their counts and backoff weights joined from a
table. A bigram and its continuations are stored in the same shard, an ``NgramTrie`` in a file.
Scoring routes each token's context window to its shard and sums the results, so no machine has to
load the full model, which grows with the corpus.

Text is split on ASCII whitespace, with A to Z lowercased and an end token appended. Null text is
treated as empty. Every row is used in full for training and scoring, even if it is a duplicate or
has a null id. A model trained on empty input scores 0. Other columns are ignored.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    sequence,
    spark_partition_id,
    xxhash64,
)

from legible.llm import parcels
from legible.llm.array_files import read_arrays
from legible.llm.corpus import select_id_and_text, get_shuffle_partitions, text_or_empty
from legible.llm.ngram_trie import STEPS_PER_LOG10, NgramTrie
from legible.llm.ngrams import (
    NO_WORD,
    pack_ngram_key,
    map_hashes_to_ids,
    deserialize_ngrams,
    serialize_ngrams,
)
from legible.llm.ragged import Ragged, run_start_mask
from legible.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from legible.llm.vocabulary import END, RARE, look_up_ids, hash_tokens
from legible.sources.files import SharedPath
from legible.sources.scratch import materialize, materialize_and_clean_up

_ROW_KEYS = ["doc_id", "text_hash"]
_SHARDING_PRIME = 2**31 - 1
_SHARDING_FACTORS = (889_516_853, 1_327_217_885)


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model. Its folder contains ``rare_words`` and ``shards`` as Parquet, plus ``arrays``.

    Attributes:
        tokens: Total number of training tokens.
        distinct: Number of distinct training tokens.
        vocabulary: Name of the file with the ids, counts and backoff weights of the frequent words.
    """

    folder: str
    tokens: int
    distinct: int
    vocabulary: str
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        root = SharedPath(spark, folder)
        return cls(
            **{
                **json.loads((root / "model.json").read_text()),
                "folder": root.qualified(),
            }
        )

    @property
    def array_folder(self) -> str:
        return f"{self.folder}/arrays"

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the text's log10 probability, and ``base_score`` is its unigram log10 probability.
        ``n_known`` counts the tokens that were seen in training.
        """
        texts = select_id_and_text(docs, xxhash64(text_or_empty()).alias("text_hash"))
        return materialize_and_clean_up(docs.sparkSession, lambda: self._score(texts))

    def word_probability(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """Return the smoothed unigram probability of a word with the given count."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def neighbourhoods(self, tokens: Ragged) -> np.ndarray:
        """Return the (previous, current, next) context window of each token in its text."""
        ids = look_up_ids(self.frequent_words(), tokens.values)
        words = np.where(ids == RARE, tokens.values, ids)
        ngrams = np.stack([np.roll(words, 1), words, np.roll(words, -1)])
        ngrams[2, ids == END] = NO_WORD
        return ngrams

    def frequent_words(self) -> dict[str, np.ndarray]:
        return _load_vocabulary(self.array_folder, self.vocabulary)

    def _score(self, texts: DataFrame) -> DataFrame:
        schema = """doc_id long, text_hash long, n_tokens long, n_known long, base_score double,
                    backoff double, rare array<long>"""
        frequent_scores = materialize(
            map_slices(texts, self._score_frequent_words, schema)
        )
        scores = frequent_scores.drop("rare").withColumn("repeats", lit(1))
        for partial_scores in (
            self._score_rare_words(frequent_scores),
            self._score_ngrams(texts),
        ):
            scores = scores.unionByName(partial_scores, allowMissingColumns=True)
        value_cols = [name for name in scores.columns if name not in _ROW_KEYS]
        totals = scores.groupBy(*_ROW_KEYS).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return totals.selectExpr(
            "doc_id",
            "n_tokens DIV repeats AS n_tokens",
            "n_known DIV repeats AS n_known",
            "base_score / repeats AS base_score",
            f"(base_score + backoff + coalesce(steps, 0) / {STEPS_PER_LOG10}) / repeats AS score",
            "explode(sequence(1, repeats)) AS repeat",
        ).drop("repeat")

    def _score_frequent_words(self, batch: pa.RecordBatch) -> Columns:
        vocab = self.frequent_words()
        tokens = hash_tokens(batch["text"])
        ids = look_up_ids(vocab, tokens.values)
        counts = vocab["counts"][ids]
        token_metrics = (
            (ids != RARE) & (counts > 0),
            (ids != RARE) * np.log10(self.word_probability(counts)),
            np.log10(vocab["backoff"][ids]),
        )
        doc_totals = (tokens.holding(values).sums() for values in token_metrics)
        rare_hashes = tokens.where(ids == RARE).as_lists()
        return [
            batch["doc_id"],
            batch["text_hash"],
            tokens.lengths,
            *doc_totals,
            rare_hashes,
        ]

    def _score_rare_words(self, frequent_scores: DataFrame) -> DataFrame:
        counts = frequent_scores.sparkSession.read.parquet(f"{self.folder}/rare_words")
        rare_words = frequent_scores.select(
            *_ROW_KEYS, explode("rare").alias("word")
        ).join(counts, "word", "left")
        return rare_words.select(
            *_ROW_KEYS,
            col("count").isNotNull().cast("long").alias("n_known"),
            log10(self.word_probability(coalesce("count", lit(0)))).alias("base_score"),
            log10(coalesce("backoff", lit(1.0))).alias("backoff"),
        )

    def _score_ngrams(self, texts: DataFrame) -> DataFrame:
        schema = (
            "shard int, doc_ids array<long>, text_hashes array<long>, parcel binary"
        )
        requests = map_slices(texts, self._ask_shards, schema)
        # Salt each shard across several reader tasks so a hot bigram does not cause a straggler.
        # Use the source partition id as the salt, since a retried task may batch its requests differently.
        num_readers = max(4, 4 * get_shuffle_partitions(texts) // self.shards)
        requests = requests.withColumn("reader", spark_partition_id() % num_readers)
        shard_files = texts.sparkSession.read.parquet(f"{self.folder}/shards")
        shard_files = shard_files.withColumn(
            "reader", explode(sequence(lit(0), lit(num_readers - 1)))
        )
        routed = requests.join(shard_files.hint("merge"), ["shard", "reader"])
        return map_partitions(
            routed, self._answer, "doc_id long, text_hash long, steps long"
        )

    def _ask_shards(self, batch: pa.RecordBatch) -> Columns:
        tokens = hash_tokens(batch["text"])
        ngrams = self.neighbourhoods(tokens)
        row_indices = tokens.owners()
        shards, request_rows, payloads = [], [], []
        for shard, indices in parcels.group_by_destination(
            assign_shard(*ngrams[:2], self.shards)
        ):
            is_row_start = run_start_mask(row_indices[indices])
            shards.append(shard)
            request_rows.append(row_indices[indices[is_row_start]].tobytes())
            payloads.append(
                serialize_ngrams(
                    ngrams.take(indices, axis=1), np.cumsum(is_row_start) - 1
                )
            )
        request_rows = Ragged.of_buffers(request_rows, row_indices.dtype)
        key_lists = (
            request_rows.holding(batch[name].take(request_rows.values)).as_lists()
            for name in _ROW_KEYS
        )
        return [shards, *key_lists, payloads]

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "parcel"):
            requests = zip(batch["file"].to_pylist(), batch["parcel"].to_pylist())
            quantized_scores = [
                _score_ngram_requests(
                    *_load_shard(self.array_folder, file),
                    [payload for _, payload in group],
                )
                for file, group in groupby(requests, key=itemgetter(0))
            ]
            yield [
                batch["doc_ids"].flatten(),
                batch["text_hashes"].flatten(),
                np.concatenate(quantized_scores),
            ]


def assign_shard(
    first: np.ndarray | Column, second: np.ndarray | Column, num_shards: int
) -> np.ndarray | Column:
    """Assign each n-gram to a shard by hashing its first two words."""
    first, second = (
        word.bitwiseAND(2**31 - 1) if isinstance(word, Column) else word & 2**31 - 1
        for word in (first, second)
    )
    return (
        (first * _SHARDING_FACTORS[0] + second * _SHARDING_FACTORS[1])
        % _SHARDING_PRIME
        % num_shards
    )


def _score_ngram_requests(
    trie: NgramTrie, hashes: np.ndarray, payloads: list[bytes]
) -> np.ndarray:
    """Sum the quantized scores per document in each payload, merging payloads to traverse the trie once."""
    decoded = [deserialize_ngrams(payload) for payload in payloads]
    row_offset = 0
    for *_, row_indices in decoded:
        row_indices += row_offset
        row_offset = int(row_indices.max()) + 1
    decoded = np.hstack(decoded)
    ids = map_hashes_to_ids(decoded[:3], hashes)
    row_indices = decoded[3]
    # Sorting is only an optimization, so it is harmless if shard-local ids overlap in the packed key.
    order = np.argsort(pack_ngram_key(*ids))
    return np.bincount(row_indices[order], trie.steps(*ids.take(order, axis=1))).astype(
        np.int64
    )


@lru_cache(maxsize=1)
def _load_vocabulary(folder: str, name: str) -> dict[str, np.ndarray]:
    return read_arrays(folder, name)


@lru_cache(maxsize=1)
def _load_shard(folder: str, name: str) -> tuple[NgramTrie, np.ndarray]:
    """Load a shard's trie and the hashes of the words that have shard-local ids."""
    arrays = read_arrays(folder, name)
    return NgramTrie(arrays), arrays["hashes"]
