"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for PII detection.

Text is segmented into entities of up to ``MAX_TOKENS`` tokens and single non-entity tokens. An
entity's score is the sum of its segment-level feature weights for its kind, plus the transition
weight from the previous state. Dynamic programming over all segmentations selects boundaries and
kinds jointly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from viewmeter.llm.pii_features import FEATURE_BITS, MAX_TOKENS, Segments
from viewmeter.llm.pii_rules import KINDS, Span

Example = tuple[str, list[Span]]

# State after a non-entity token. Entity states use their index in KINDS.
_OUTSIDE = len(KINDS)
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_logsumexp = np.logaddexp.reduce


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment probabilities and expected transition counts using forward-backward.

    ``scores[text, start, length - 1, kind]`` is ``-inf`` for invalid segments.
    """
    n_texts, n_tokens, max_length, n_kinds = scores.shape
    alpha = np.full((n_texts, n_tokens + max_length + 1, n_kinds + 1), -np.inf)
    alpha[:, 0, n_kinds] = 0
    beta, incoming, outgoing = np.zeros_like(alpha), *np.zeros(
        (2, n_texts, n_tokens, n_kinds)
    )
    for pos in range(n_tokens):
        incoming[:, pos] = _logsumexp(alpha[:, pos, :, None] + transitions, axis=1)
        alpha[:, pos + 1, n_kinds] = _logsumexp(alpha[:, pos], axis=1)
        end_alpha = alpha[:, pos + 1 : pos + 1 + max_length, :n_kinds]
        np.logaddexp(end_alpha, incoming[:, pos, None] + scores[:, pos], out=end_alpha)
    suffix_scores = scores.copy()
    for pos in reversed(range(n_tokens)):
        suffix_scores[:, pos] += beta[:, pos + 1 : pos + 1 + max_length, :n_kinds]
        outgoing[:, pos] = _logsumexp(suffix_scores[:, pos], axis=1)
        entity_beta = _logsumexp(transitions + outgoing[:, pos, None], axis=2)
        beta[:, pos] = np.logaddexp(entity_beta, beta[:, pos + 1, n_kinds, None])
    log_z = beta[:, 0, n_kinds].reshape(-1, 1, 1, 1)
    transition_probs = np.exp(
        alpha[:, :n_tokens, :, None] + transitions + outgoing[:, :, None] - log_z
    )
    return np.exp(incoming[:, :, None] + suffix_scores - log_z), transition_probs.sum(
        axis=(0, 1)
    )


def viterbi_decode(entities: list[tuple], transitions: np.ndarray) -> list[tuple]:
    """Return the Viterbi path through ``(start, end, kind, score)`` candidates sorted by start."""
    backpointers, active_paths = [], []
    best_completed = (0.0, -1)
    adjacent_paths, position = [], None
    for index, (start, end, kind, score) in enumerate(entities):
        if start != position:
            best_completed, adjacent_paths, position = (
                max([best_completed, *adjacent_paths]),
                [],
                start,
            )
            while active_paths and active_paths[0][0] <= start:
                path_end, path = heappop(active_paths)
                if path_end == start:
                    adjacent_paths.append(path)
                else:
                    best_completed = max(best_completed, path)
        path_score, predecessor = max(
            [(best_completed[0] + transitions[_OUTSIDE, kind], best_completed[1])]
            + [
                (path_score + transitions[entities[last][2], kind], last)
                for path_score, last in adjacent_paths
            ]
        )
        backpointers.append(predecessor)
        heappush(active_paths, (end, (path_score + score, index)))
    best_path, (_, last) = [], max(
        [best_completed, *adjacent_paths, *(path for _, path in active_paths)]
    )
    while last >= 0:
        best_path.append(entities[last])
        last = backpointers[last]
    return best_path[::-1]


class _Batch:
    """A mini-batch of short examples, with features and labels for their candidate segments."""

    def __init__(self, examples: Sequence[Example]):
        offsets = np.cumsum([0, *(len(text) + 1 for text, _ in examples)])[:-1]
        segments = Segments("\n".join(text for text, _ in examples))
        i, j = map(np.concatenate, zip(*segments.candidates()))
        token_offsets = segments.starts.searchsorted(offsets)
        example_ids = token_offsets.searchsorted(i, "right") - 1
        self.features = segments.features(i, j)
        self.cells = (example_ids, i - token_offsets[example_ids], j - i - 1)
        self.shape = (
            len(examples),
            self.cells[1].max(initial=0) + 1,
            MAX_TOKENS,
            len(KINDS),
        )
        self.truth = np.zeros((len(i), len(KINDS)), bool)
        self.steps = np.zeros((len(KINDS) + 1, len(KINDS)))
        for offset, (_, spans) in zip(offsets, examples):
            kind_by_end = {}
            for kind_name, start, end in spans:
                token_start, token_end = segments.tokens_of(
                    Span(kind_name, offset + start, offset + end)
                )
                if (is_match := (i == token_start) & (j == token_end)).any():
                    kind_by_end[token_end] = kind = KINDS.index(kind_name)
                    self.truth[is_match, kind] = True
                    self.steps[kind_by_end.get(token_start, _OUTSIDE), kind] += 1


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF with ``weights[feature, kind]`` and ``transitions[state, kind]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 4) -> "SpanModel":
        """Fit by maximum likelihood using AdaGrad on short texts with sorted, disjoint spans."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, len(KINDS))),
            np.zeros((_OUTSIDE + 1, len(KINDS))),
        )
        weight_sq_grads, transition_sq_grads = (
            np.full_like(param, 0.01) for param in vars(model).values()
        )
        starts = range(0, len(examples), _BATCH_SIZE)
        for batch in [
            _Batch(examples[start : start + _BATCH_SIZE]) for start in starts
        ] * epochs:
            scores = np.full(batch.shape, -np.inf)
            scores[batch.cells] = model._scores(batch.features)
            marginals, expected_counts = compute_marginals(scores, model.transitions)
            errors = batch.truth - marginals[batch.cells]
            has_error = np.abs(errors).max(axis=1) > 1e-5
            feature_ids, inverse = np.unique(
                batch.features[has_error], return_inverse=True
            )
            gradient = np.zeros((len(feature_ids), len(KINDS)))
            np.add.at(gradient, inverse, errors[has_error, None])
            weight_sq_grads[feature_ids] += gradient**2
            model.weights[feature_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[feature_ids])
            )
            transition_sq_grads += (batch.steps - expected_counts) ** 2
            model.transitions[:] += (
                _LEARNING_RATE
                * (batch.steps - expected_counts)
                / np.sqrt(transition_sq_grads)
            )
        return cls(model.weights.astype(np.float32), model.transitions)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def decode(self, text: str, excluded_spans: Sequence[Span] = ()) -> list[Span]:
        """Return the most likely sequence of entities that do not overlap ``excluded_spans``."""
        segments, entities = Segments(text), []
        # Prune entities that score no better than leaving their tokens unlabelled, even with the
        # best transitions on both sides. They cannot improve any path.
        max_outgoing_gain = (
            self.transitions[:_OUTSIDE] - self.transitions[_OUTSIDE]
        ).max(1, initial=0)
        max_transition_gain = self.transitions.max(axis=0) + max_outgoing_gain
        for i, j in segments.candidates(excluded_spans):
            scores = self._scores(segments.features(i, j))
            rows, kinds = np.nonzero(scores + max_transition_gain > 0)
            columns = i[rows], j[rows], kinds, scores[rows, kinds]
            entities += zip(*(column.tolist() for column in columns))
        return [
            Span(
                KINDS[kind],
                int(segments.starts[token_start]),
                int(segments.ends[token_end - 1]),
            )
            for token_start, token_end, kind, _ in viterbi_decode(
                entities, self.transitions
            )
        ]
