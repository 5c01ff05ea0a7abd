"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that labels whole segments.

A segmentation's score is the sum of its entities' feature weights, plus a transition weight for
each pair of adjacent entities. Tokens outside entities score 0. Dynamic programming over
bounded-length segments selects boundaries and kinds jointly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from legible.llm.pii.patterns import KINDS, Span
from legible.llm.pii.segments import (
    FEATURE_SLOTS,
    MAX_TOKENS,
    Segments,
    generate_candidate_segments,
)

Example = tuple[str, Sequence[Span]]
"""A short text, such as a sentence, and all the entities in it."""

_OUTSIDE = len(KINDS)
_BATCH_EXAMPLES = 50
_LEARNING_RATE = 0.25


@dataclass(frozen=True)
class SemiCrf:
    """A model with ``weights`` per feature slot and kind, and ``transitions`` between kinds."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Iterable[Example], epochs: int = 4) -> "SemiCrf":
        """Train with AdaGrad to maximise the likelihood of the annotations.

        An entity that matches no candidate segment is treated as non-entity text.
        """
        examples = list(examples)
        starts = range(0, len(examples), _BATCH_EXAMPLES)
        batches = [
            _Batch.of(examples[start : start + _BATCH_EXAMPLES]) for start in starts
        ]
        num_kinds = len(KINDS)
        model = cls(
            np.zeros((FEATURE_SLOTS, num_kinds), np.float32),
            np.zeros((num_kinds, num_kinds)),
        )
        grad_sq_sums = [
            np.full(param.shape, 0.1) for param in (model.weights, model.transitions)
        ]
        for batch in filter(None, batches * epochs):
            slots, weight_grad, transition_grad = batch.gradients(model)
            grad_sq_sums[0][slots] += weight_grad**2
            grad_sq_sums[1] += transition_grad**2
            model.weights[slots] += (
                _LEARNING_RATE * weight_grad / np.sqrt(grad_sq_sums[0][slots])
            )
            model.transitions[:] += (
                _LEARNING_RATE * transition_grad / np.sqrt(grad_sq_sums[1])
            )
        return model

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment for each kind."""
        return self.weights[segments.features].sum(axis=1, dtype=np.float64)

    def spans(self, text: str) -> list[Span]:
        """Return the entity spans of the highest-scoring segmentation, in text order."""
        # Prune entities that can't score above 0 even with two transitions; omitting them scores 0.
        threshold = -2 * self.transitions.max(initial=0)
        entities = []
        for segments in generate_candidate_segments(text):
            scores = self.scores(segments)
            for row, kind in np.argwhere(scores > threshold).tolist():
                span = Span(
                    KINDS[kind], int(segments.start[row]), int(segments.end[row])
                )
                token_range = int(segments.first[row]), int(segments.stop[row])
                entities.append((*token_range, kind, scores[row, kind], span))
        return self._best_path(entities)

    def _best_path(
        self, entities: list[tuple[int, int, int, float, Span]]
    ) -> list[Span]:
        """Run Viterbi over ``(first token, stop token, kind, score, span)``, sorted by first token.

        Each path is a tuple of its score and a linked list of its spans.
        """
        best_closed, open_paths = (0.0, None), []
        for first, stop, kind, score, span in entities:
            closed_paths = (path for end, _, path in open_paths if end < first)
            best_closed = max([best_closed, *closed_paths], key=lambda path: path[0])
            open_paths = [entry for entry in open_paths if entry[0] >= first]
            adjacent_paths = (
                (path[0] + self.transitions[prev_kind, kind], path[1])
                for end, prev_kind, path in open_paths
                if end == first
            )
            prev_score, spans = max(
                [best_closed, *adjacent_paths], key=lambda path: path[0]
            )
            open_paths.append((stop, kind, (prev_score + score, (span, spans))))
        _, node = max(
            [best_closed, *(path for _, _, path in open_paths)],
            key=lambda path: path[0],
        )
        spans = []
        while node:
            span, node = node
            spans.append(span)
        return spans[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute labelled-segment marginals and expected transition counts using forward-backward.

    ``scores`` is indexed by text, first token, length minus one, and label. The last label is for
    tokens outside entities. Impossible segments score negative infinity.
    """
    num_texts, num_tokens, max_length, num_labels = scores.shape
    potentials = np.exp(np.pad(transitions, (0, 1)))

    def log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        max_log = log_values.max(axis=-1, keepdims=True)
        return np.log(np.exp(log_values - max_log) @ matrix) + max_log

    # Forward (alpha) and backward (beta) log weights at the start and end of a labelled segment.
    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, num_texts, num_tokens + max_length, num_labels), -np.inf
    )
    alpha_end[:, 0, _OUTSIDE], beta_end[:, num_tokens] = 0, 0
    for token in range(num_tokens):
        reachable = slice(token + 1, token + 1 + max_length)
        alpha_start[:, token] = log_matmul(alpha_end[:, token], potentials)
        forward_scores = alpha_start[:, token, None] + scores[:, token]
        alpha_end[:, reachable] = np.logaddexp(alpha_end[:, reachable], forward_scores)
    for token in reversed(range(num_tokens)):
        backward_scores = (
            scores[:, token] + beta_end[:, token + 1 : token + 1 + max_length]
        )
        beta_start[:, token] = np.logaddexp.reduce(backward_scores, axis=1)
        beta_end[:, token] = log_matmul(beta_start[:, token], potentials.T)
    log_z = beta_end[:, 0, _OUTSIDE, None, None, None]
    stops = np.arange(num_tokens)[:, None] + np.arange(1, max_length + 1)
    marginals = np.exp(
        alpha_start[:, :num_tokens, None] + scores + beta_end[:, stops] - log_z
    )
    transition_counts = (
        np.exp(alpha_end[:, :, :, None] + beta_start[:, :, None, :] - log_z).sum(
            axis=(0, 1)
        )
        * potentials
    )
    return marginals, transition_counts[:_OUTSIDE, :_OUTSIDE]


@dataclass(frozen=True)
class _Batch:
    """A training batch of candidate segments, with their lattice indices and gold labels."""

    segments: Segments
    places: tuple[np.ndarray, np.ndarray, np.ndarray]
    truth: np.ndarray
    true_transitions: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Example]) -> "_Batch | None":
        parts = list(
            generate_candidate_segments("\n".join(text for text, _ in examples))
        )
        if not sum(len(part.start) for part in parts):
            return None
        segments = Segments(*map(np.concatenate, zip(*parts)))
        offsets = np.cumsum([0, *(len(text) + 1 for text, _ in examples)])
        text_index = np.searchsorted(offsets, segments.start, side="right") - 1
        token_offsets = segments.first[np.searchsorted(text_index, text_index)]
        indices = (
            text_index,
            segments.first - token_offsets,
            segments.stop - segments.first - 1,
        )

        labels = np.zeros((len(text_index), len(KINDS)))
        for offset, (_, spans) in zip(offsets, examples):
            for kind, start, end in spans:
                is_match = (segments.start == offset + start) & (
                    segments.end == offset + end
                )
                labels[is_match, KINDS.index(kind)] = 1
        gold_rows = np.flatnonzero(labels.any(axis=1))
        is_adjacent = segments.stop[gold_rows, None] == segments.first[gold_rows]
        return cls(
            segments,
            indices,
            labels,
            labels[gold_rows].T @ is_adjacent @ labels[gold_rows],
        )

    def gradients(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active slots and the log-likelihood gradients for them and the transitions."""
        text_index, first, length_index = self.places
        shape = (
            text_index.max() + 1,
            (first + length_index).max() + 1,
            MAX_TOKENS,
            _OUTSIDE + 1,
        )
        lattice = np.full(shape, -np.inf)
        lattice[:, :, 0, _OUTSIDE] = 0
        lattice[text_index, first, length_index, :_OUTSIDE] = model.scores(
            self.segments
        )
        marginals, expected_transitions = compute_marginals(lattice, model.transitions)
        errors = self.truth - marginals[text_index, first, length_index, :_OUTSIDE]
        slots, inverse = np.unique(self.segments.features.ravel(), return_inverse=True)
        num_features = self.segments.features.shape[1]
        weight_grad = np.column_stack(
            [
                np.bincount(inverse, np.repeat(kind_errors, num_features))
                for kind_errors in errors.T
            ]
        )
        return slots, weight_grad, self.true_transitions - expected_transitions
