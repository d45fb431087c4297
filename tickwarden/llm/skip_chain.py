"""A skip-chain conditional random field (Sutton and McCallum 2004) that labels entity tokens.

The variables are the candidate entity tokens: those with an uppercase letter or a digit, and those
after ``=`` or ``:``. A *chain* edge links adjacent tokens of the same type, such as a first and a
last name. A *skip* edge links each later mention of a word to its first, ignoring case, so there
are at most twice as many edges as tokens. All edges of a type share one potential, which rewards
agreement. Repeated phrases create cycles, so marginals are estimated by loopy belief propagation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    hash_pairs,
    concat_ranges,
)
from tickwarden.llm.texts import build_char_class_table, to_code_points

Span = tuple[str, int, int]  # (entity type, start, end), with offsets in code points.

_CHAR_CLASS_PATTERNS = (r"[\p{L}\p{M}]", r"\p{Lu}", r"\p{Nd}", r"[-_]", r"[=:]")
_LOWER, _UPPER, _DIGIT, _JOINER, _ASSIGNMENT = range(1, 6)
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 8, 11, 14, 20)

_CHAIN, _SKIP = range(2)
_PROPAGATION_ITERATIONS = 10
_DAMPING_FACTOR = 0.7

_EPOCHS = 60
_LEARNING_RATE = 1.5
_L1_PENALTY = 3.0


@dataclass(frozen=True)
class SkipChainModel:
    kinds: tuple[str, ...]  # Entity types, labelled from 1. Label 0 means no entity.
    features: np.ndarray  # Hashed features with a non-zero weight.
    weights: np.ndarray  # Shape: (labels, features).
    couplings: (
        np.ndarray
    )  # Log-potentials of label agreement on chain edges and skip edges.
    classes: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> SkipChainModel:
        """Fit the model to labelled texts by maximum likelihood, using AdaGrad and loopy marginals.

        Context features (the words before a mention) can only add evidence for an entity, and the
        L1 penalty zeroes the uninformative ones. Mentions in a neutral context therefore cannot
        outweigh a single mention in an informative one, however many there are.
        """
        entity_types = tuple(
            sorted(
                {
                    entity_type
                    for text_spans in spans
                    for entity_type, _, _ in text_spans
                }
            )
        )
        class_table = build_char_class_table(*_CHAR_CLASS_PATTERNS)
        num_labels = len(entity_types) + 1
        graph = TokenGraph(pa.array([*texts, ""], pa.string()), class_table)
        true_labels = graph.labels(spans, entity_types)
        observed_agreement = np.bincount(
            graph.edge_type, true_labels[graph.ends[0]] == true_labels[graph.ends[1]], 2
        )
        features, columns = np.unique(graph.features, return_inverse=True)
        one_hot_labels = true_labels == np.arange(num_labels)[:, None]
        context_columns = np.unique(columns[graph.cues])

        weights = np.zeros((num_labels, len(features)))
        couplings = np.zeros(2)
        weight_grad_sq_sum = np.ones_like(weights)
        coupling_grad_sq_sum = np.ones(2)
        for _ in range(_EPOCHS):
            marginals, agreement = propagate_beliefs(
                graph.scores(weights, columns), graph.ends, couplings[graph.edge_type]
            )
            gradient = np.array(
                [
                    np.bincount(
                        columns.ravel(), (graph.values * error).ravel(), len(features)
                    )
                    for error in one_hot_labels - marginals
                ]
            )
            weight_grad_sq_sum += gradient**2
            step_size = _LEARNING_RATE / np.sqrt(weight_grad_sq_sum)
            weights += step_size * gradient
            weights = np.sign(weights) * np.maximum(
                np.abs(weights) - step_size * _L1_PENALTY, 0
            )
            weights[:, context_columns] = np.maximum(weights[:, context_columns], 0)
            weights[0, context_columns] = 0

            gradient = observed_agreement - np.bincount(graph.edge_type, agreement, 2)
            coupling_grad_sq_sum += gradient**2
            couplings = np.maximum(
                couplings + _LEARNING_RATE * gradient / np.sqrt(coupling_grad_sq_sum), 0
            )
        has_weight = weights.any(axis=0)
        return cls(
            entity_types,
            features[has_weight],
            weights[:, has_weight],
            couplings,
            class_table,
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the entity spans of each text.

        A span is a run of chained tokens that share an entity label with probability above 0.5.
        """
        graph = TokenGraph(texts, self.classes)
        weights = np.pad(self.weights, ((0, 0), (0, 1)))
        scores = graph.scores(weights, find_sorted(self.features, graph.features))
        marginals, _ = propagate_beliefs(
            scores, graph.ends, self.couplings[graph.edge_type]
        )
        labels = np.where(marginals.max(axis=0) > 0.5, marginals.argmax(axis=0), 0)

        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for node in np.flatnonzero(labels):
            text_spans = spans[graph.text[node]]
            text_offset = graph.bounds[graph.text[node]]
            extends_span = graph.is_chained[node] and labels[node - 1] == labels[node]
            start = (
                text_spans.pop()[1]
                if extends_span
                else int(graph.starts[node] - text_offset)
            )
            text_spans.append(
                (
                    self.kinds[labels[node] - 1],
                    start,
                    int(graph.stops[node] - text_offset),
                )
            )
        return spans


class TokenGraph:
    """The CRF graph of a batch of texts: candidate tokens, their hashed features and edges."""

    def __init__(self, texts: pa.Array, class_table: np.ndarray):
        texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        code_points, self.bounds = to_code_points(texts)
        char_classes = class_table[code_points]
        in_token = (char_classes >= _LOWER) & (char_classes <= _DIGIT)
        in_token[1:-1] |= (char_classes[1:-1] == _JOINER) & in_token[:-2] & in_token[2:]
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
        # Gaps and tokens alternate. Compute a bitmask of the character classes in each.
        class_masks = np.bitwise_or.reduceat(
            np.uint8(1) << char_classes, np.append(0, boundaries)
        )
        gap_masks = class_masks[:-1:2]
        token_masks = class_masks[1::2]
        candidates = np.flatnonzero(
            token_masks & (1 << _UPPER | 1 << _DIGIT) | gap_masks & 1 << _ASSIGNMENT
        )

        starts, stops = boundaries[::2], boundaries[1::2]
        self.starts = starts[candidates]
        self.stops = stops[candidates]
        self.text = np.searchsorted(self.bounds, self.starts, side="right") - 1
        index_in_text = candidates - np.searchsorted(starts, self.bounds)[self.text]
        lowercased = to_code_points(pc.utf8_lower(texts))[0]

        def hash_word_at_lag(lag: int) -> np.ndarray:
            lagged = np.maximum(candidates - lag, 0)
            return _span_hashes(lowercased, starts[lagged], stops[lagged]) * (
                index_in_text >= lag
            )

        word = hash_word_at_lag(0)
        prev_word = hash_word_at_lag(1)
        prev2_word = hash_word_at_lag(2)
        gap_starts = np.where(index_in_text > 0, stops[candidates - 1], self.starts)
        gap = _span_hashes(lowercased, gap_starts, self.starts)
        token_masks = token_masks[candidates]
        # Coarse token type: numeric, alphanumeric, or for a word the class of its first character.
        has_digit = token_masks & 1 << _DIGIT > 0
        has_letter = token_masks & (1 << _LOWER | 1 << _UPPER) > 0
        token_type = np.where(has_digit, _DIGIT + has_letter, char_classes[self.starts])
        shape = hash_pairs(
            token_masks,
            np.searchsorted(
                _LENGTH_BUCKET_BOUNDS, self.stops - self.starts, side="right"
            ),
        )

        self.is_chained = np.zeros(len(candidates), bool)
        self.is_chained[1:] = (self.starts[1:] == self.stops[:-1] + 1) & (
            token_type[1:] == token_type[:-1]
        )
        self.is_chained &= code_points[self.starts - 1] == ord(" ")
        chained = np.flatnonzero(self.is_chained)
        mention_key = hash_pairs(word, self.text)
        _, first_mentions, group_ids = np.unique(
            mention_key, return_index=True, return_inverse=True
        )
        repeat_mentions = np.flatnonzero(
            first_mentions[group_ids] != np.arange(len(candidates))
        )
        self.ends = np.hstack(
            [
                [chained - 1, chained],
                [first_mentions[group_ids[repeat_mentions]], repeat_mentions],
            ]
        )
        self.edge_type = np.repeat(
            [_CHAIN, _SKIP], [len(chained), len(repeat_mentions)]
        )

        surface_features = [token_type, shape, word, hash_pairs(gap, self.is_chained)]
        context_features = [
            prev_word,
            hash_pairs(prev_word, gap),
            hash_pairs(prev2_word, prev_word * ~self.is_chained),
        ]
        self.features = np.array(
            [
                hash_pairs(hash_pairs(values, token_type), slot)
                for slot, values in enumerate(surface_features + context_features)
            ]
        )
        self.cues = slice(len(surface_features), None)
        # Weight by inverse frequency so that repetition adds no evidence. Mentions of a word split
        # its surface features, and those with the same previous word split the context features.
        self.values = np.empty(self.features.shape, np.float32)
        self.values[: len(surface_features)] = _inverse_frequencies(mention_key)
        self.values[self.cues] = _inverse_frequencies(
            hash_pairs(mention_key, prev_word)
        )

    def scores(self, weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return log-potentials by label and variable, given each feature's ``weights`` column."""
        return np.array(
            [
                (label_weights[columns] * self.values).sum(0)
                for label_weights in weights.astype(np.float32)
            ]
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], entity_types: Sequence[str]
    ) -> np.ndarray:
        """Return the label of each variable, taken from the span in which its token starts."""
        labels = np.zeros(len(self.starts), int)
        for text_offset, text_spans in zip(self.bounds, spans):
            for entity_type, start, stop in text_spans:
                low, high = np.searchsorted(
                    self.starts, [text_offset + start, text_offset + stop]
                )
                labels[low:high] = entity_types.index(entity_type) + 1
        return labels


def propagate_beliefs(
    scores: np.ndarray,
    edges: np.ndarray,
    couplings: np.ndarray,
    sweeps: int = _PROPAGATION_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return marginals by label and variable, and the probability that each edge's endpoints agree.

    Each sweep updates the sum-product messages on all edges at once, in both directions. Updates
    are damped, since the labels of the two words of a repeated name would otherwise oscillate.
    """
    num_edges = edges.shape[1]
    senders = edges.ravel()
    receivers = edges[::-1].ravel()
    gain = np.expm1(np.tile(couplings, 2)).astype(scores.dtype)
    beliefs, messages = scores, np.zeros((len(scores), 2 * num_edges), scores.dtype)

    def compute_cavity_beliefs() -> np.ndarray:
        """Return each sender's belief, excluding the message from its receiver."""
        return _softmax(
            beliefs.take(senders, axis=1) - np.roll(messages, num_edges, axis=1)
        )

    for _ in range(sweeps):
        messages += _DAMPING_FACTOR * (
            np.log(1 + gain * compute_cavity_beliefs()) - messages
        )
        incoming = [
            np.bincount(receivers, label_messages, scores.shape[1])
            for label_messages in messages
        ]
        beliefs = scores + np.array(incoming, scores.dtype)
    cavity_beliefs = compute_cavity_beliefs()
    same_label_prob = (
        cavity_beliefs[:, :num_edges] * cavity_beliefs[:, num_edges:]
    ).sum(axis=0)
    return _softmax(beliefs), (1 + gain[:num_edges]) * same_label_prob / (
        1 + gain[:num_edges] * same_label_prob
    )


def _inverse_frequencies(keys: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each key's occurrence count."""
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / counts[group_ids]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -40))
    return exp_scores / exp_scores.sum(axis=0)


def _span_hashes(
    code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash the characters of each span. An empty span hashes to 0."""
    lengths = stops - starts
    positions = concat_ranges(starts, lengths)
    prefix_sums = np.cumsum(
        hash_pairs(positions - np.repeat(starts, lengths), code_points[positions])
    )
    return np.diff(np.append(np.uint64(0), prefix_sums)[lengths_to_offsets(lengths)])
