"""A trigram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Each level stores the children of the previous level's nodes, in order. Its pointers (the start
offset of each node's children) are already sorted. Its word ids are made monotonic by offsetting
each node's children by the last value before them, so a child is found by a successor search
relative to its context.

An n-gram's smoothed probability is stored as its *gain*: the log10 of its ratio to the backoff
probability. Each context stores its backoff *penalty*. Both are quantised. Because they are log
ratios, they can be summed in any order to score a text, which allows the model to be sharded.
"""

import numpy as np

from legible.llm.elias_fano import Arrays, EliasFano, PackedInts
from legible.llm.ragged import lengths_to_offsets, run_start_mask

STEPS_PER_LOG10 = 256
"""Quantisation steps per log10 unit. Gains and penalties are stored as integer step counts."""


class NgramTrie:
    """A compressed trie of bigrams and the trigrams that extend them."""

    def __init__(self, arrays: Arrays) -> None:
        self._firsts = EliasFano(arrays, "firsts")
        self._bigrams = _TrieLevel(arrays, "bigrams")
        self._penalties = PackedInts(arrays, "penalties")
        self._trigrams = _TrieLevel(arrays, "trigrams")

    @staticmethod
    def encode(
        bigrams: np.ndarray,
        bigram_gains: np.ndarray,
        penalties: np.ndarray,
        context_indices: np.ndarray,
        third_ids: np.ndarray,
        trigram_gains: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Encode sorted n-grams and their log10 values as trie arrays.

        ``bigrams`` has two rows of word ids. Each trigram is a bigram index and a third word id.
        """
        first_ids, second_ids = bigrams
        unique_first_ids, bigram_counts = np.unique(first_ids, return_counts=True)
        trigram_counts = np.bincount(context_indices, minlength=len(first_ids))
        return {
            **EliasFano.encode(unique_first_ids, "firsts"),
            **_TrieLevel.encode(bigram_counts, second_ids, bigram_gains, "bigrams"),
            **PackedInts.encode(_quantise(penalties), "penalties"),
            **_TrieLevel.encode(trigram_counts, third_ids, trigram_gains, "trigrams"),
        }

    def steps(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        """Return each leading bigram's quantised contribution to the scores of words 2 and 3."""
        scores = np.zeros(len(first), np.int64)
        is_run_start = run_start_mask(first)
        nodes, is_known = self._firsts.successor(first[is_run_start])
        run_ids = np.cumsum(is_run_start) - 1
        rows = np.flatnonzero(is_known[run_ids])
        matches, nodes = self._bigrams.find(nodes[run_ids[rows]], second[rows])
        rows = rows[matches]
        scores[rows] = self._bigrams.gains[nodes] - self._penalties[nodes]
        matches, nodes = self._trigrams.find(nodes, third[rows])
        scores[rows[matches]] += self._trigrams.gains[nodes]
        return scores


class _TrieLevel:
    def __init__(self, arrays: Arrays, name: str) -> None:
        self._pointers = EliasFano(arrays, f"{name}.pointers")
        self._words = EliasFano(arrays, f"{name}.words")
        self.gains = PackedInts(arrays, f"{name}.gains")

    @staticmethod
    def encode(
        child_counts: np.ndarray, word_ids: np.ndarray, gains: np.ndarray, name: str
    ) -> dict[str, np.ndarray]:
        pointers = lengths_to_offsets(child_counts)
        range_sizes = word_ids[pointers[1:][child_counts > 0] - 1] + 1
        bases = np.repeat(
            lengths_to_offsets(range_sizes)[:-1], child_counts[child_counts > 0]
        )
        return {
            **EliasFano.encode(pointers, f"{name}.pointers"),
            **EliasFano.encode(np.append(0, bases + word_ids + 1), f"{name}.words"),
            **PackedInts.encode(_quantise(gains), f"{name}.gains"),
        }

    def find(
        self, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching query indices and their child nodes. Sorted queries share lookups."""
        is_run_start = run_start_mask(parents)
        run_ids = np.cumsum(is_run_start) - 1
        starts = self._pointers[parents[is_run_start]]
        ends = self._pointers[parents[is_run_start] + 1]
        queries = np.flatnonzero((starts < ends)[run_ids])
        run_ids = run_ids[queries]
        indices, is_equal = self._words.successor(
            self._words[starts][run_ids] + word_ids[queries] + 1
        )
        is_match = is_equal & (indices <= ends[run_ids])
        return queries[is_match], indices[is_match] - 1


def _quantise(log_values: np.ndarray) -> np.ndarray:
    return np.round(log_values * STEPS_PER_LOG10).astype(np.int64)
