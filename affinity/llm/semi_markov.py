"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

It labels segments of tokens instead of single tokens, so a feature can depend on an entire
segment. Label 0 is "outside" and always covers one token; the other labels are entity kinds.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
_IMPOSSIBLE_SCORE = -1e4


class Segment(NamedTuple):
    """A labelled span of tokens from ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    label: int


class Example(NamedTuple):
    """Candidate segments as ``(start, features)``, grouped by end token, and the gold entities."""

    candidates: list[list[tuple[int, list[str]]]]
    entities: list[Segment]


Step = tuple[Sequence[int], np.ndarray]
"""The start indices and per-kind scores of the candidate segments that end at one token."""


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A CRF with a feature-by-kind ``weights`` matrix and label transition scores."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Iterable[Example],
        n_kinds: int,
        n_epochs: int = 2,
        lr: float = 0.25,
    ) -> "SemiMarkovCRF":
        """Maximize the likelihood of the gold segmentations with AdaGrad."""
        features: dict[str, int] = {}
        lattices = [_Lattice.of(example, features, n_kinds) for example in examples]
        model = cls(
            features, np.zeros((len(features), n_kinds)), np.zeros((n_kinds + 1,) * 2)
        )
        weight_grad_sq, transition_grad_sq = (
            np.full_like(array, 0.1) for array in (model.weights, model.transitions)
        )
        rng = np.random.default_rng(0)
        for _ in range(n_epochs):
            for lattice in (lattices[i] for i in rng.permutation(len(lattices))):
                indicators = np.unpackbits(
                    lattice.has, axis=1, count=len(lattice.rows)
                ).view(bool)
                scores = np.split(
                    indicators @ model.weights[lattice.rows], lattice.cuts
                )
                label_probs, transition_counts = model.marginals(
                    list(zip(lattice.starts, scores))
                )
                grad = indicators.T @ (label_probs - lattice.labels)
                weight_grad_sq[lattice.rows] += grad * grad
                model.weights[lattice.rows] -= (
                    lr * grad / np.sqrt(weight_grad_sq[lattice.rows])
                )
                grad = transition_counts - lattice.successions
                transition_grad_sq += grad * grad
                model.transitions[:] -= lr * grad / np.sqrt(transition_grad_sq)
        return model

    def score(self, features: Iterable[str]) -> np.ndarray:
        """Return a segment's score for each kind, ignoring features not seen in training."""
        feature_ids = [
            self.features[name] for name in features if name in self.features
        ]
        return self.weights.take(feature_ids, axis=0).sum(axis=0)

    def decode(self, steps: Iterable[Step], n_tokens: int) -> list[Segment]:
        """Return the entities on the Viterbi path, decoding boundaries and kinds jointly."""
        shape = (n_tokens + 1, len(self.transitions))
        entry_scores = np.zeros(shape)
        end_scores = np.zeros(shape[1])
        entry_scores[0] = self.transitions[OUTSIDE]
        best_start = np.zeros(shape, np.int32)
        prev_label = np.zeros(shape, np.int8)
        for end, step in enumerate(steps, 1):
            starts, scores = _with_outside_label(end, step)
            paths = entry_scores[starts] + scores
            end_scores, best_start[end] = (
                paths.max(axis=0),
                starts[paths.argmax(axis=0)],
            )
            edges = end_scores[:, None] + self.transitions
            entry_scores[end], prev_label[end] = edges.max(axis=0), edges.argmax(axis=0)
        entities = []
        end = n_tokens
        label = int(end_scores.argmax())
        while end:
            start = int(best_start[end, label])
            if label != OUTSIDE:
                entities.append(Segment(start, end, label))
            end, label = start, int(prev_label[start, label])
        return entities[::-1]

    def marginals(self, steps: Sequence[Step]) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's probability per kind and the expected transition counts."""
        entry_scores = np.zeros((len(steps) + 1, len(self.transitions)))
        entry_scores[0] = self.transitions[OUTSIDE]
        forward = []
        for end, step in enumerate(steps, 1):
            starts, scores = _with_outside_label(end, step)
            paths = entry_scores[starts] + scores
            end_scores = np.logaddexp.reduce(paths)
            edges = end_scores[:, None] + self.transitions
            entry_scores[end] = np.logaddexp.reduce(edges)
            forward.append(
                (starts, np.exp(paths - end_scores), np.exp(edges - entry_scores[end]))
            )

        start_probs = np.zeros_like(entry_scores)
        transition_counts = np.zeros_like(self.transitions)
        label_probs = []
        final_probs = np.exp(end_scores - np.logaddexp.reduce(end_scores))
        for end in range(len(steps), 0, -1):
            starts, path_probs, edge_probs = forward[end - 1]
            edge_marginals = edge_probs * start_probs[end]
            transition_counts += edge_marginals
            probs = path_probs * (
                final_probs if end == len(steps) else edge_marginals.sum(axis=1)
            )
            np.add.at(start_probs, starts, probs)
            label_probs.append(probs[1:, 1:])
        transition_counts[OUTSIDE] += start_probs[0]
        return np.vstack(label_probs[::-1]), transition_counts


class _Lattice(NamedTuple):
    """An example encoded as arrays: bit-packed indicators (``has``) of each candidate's features
    (weight ``rows``), the gold ``labels`` and the gold transition counts (``successions``).
    """

    starts: list[list[int]]
    cuts: np.ndarray
    rows: np.ndarray
    has: np.ndarray
    labels: np.ndarray
    successions: np.ndarray

    @classmethod
    def of(cls, example: Example, features: dict[str, int], n_kinds: int) -> "_Lattice":
        """Encode an example, adding new features to ``features``. Skip non-candidate entities."""
        span_to_id = {}
        candidate_ids = []
        feature_ids = []
        for end, candidates in enumerate(example.candidates, 1):
            for start, names in candidates:
                candidate_ids += [len(span_to_id)] * len(names)
                feature_ids += [
                    features.setdefault(name, len(features)) for name in names
                ]
                span_to_id[start, end] = len(span_to_id)
        feature_ids, columns = np.unique(
            np.array(feature_ids, np.intp), return_inverse=True
        )
        indicators = np.zeros((len(span_to_id), len(feature_ids)), bool)
        indicators[candidate_ids, columns] = True
        indicators = np.packbits(indicators, axis=1)

        labels = np.zeros((len(span_to_id), n_kinds), bool)
        sequence = [OUTSIDE]
        prev_end = 0
        for start, end, label in sorted(example.entities):
            if (start, end) in span_to_id:
                labels[span_to_id[start, end], label - 1] = True
                sequence += [*[OUTSIDE] * (start - prev_end), label]
                prev_end = end
        sequence += [OUTSIDE] * (len(example.candidates) - prev_end)
        transition_counts = np.zeros((n_kinds + 1,) * 2)
        np.add.at(transition_counts, (sequence[:-1], sequence[1:]), 1)
        starts = [
            [start for start, _ in candidates] for candidates in example.candidates
        ]
        return cls(
            starts,
            np.cumsum(list(map(len, starts)))[:-1],
            feature_ids,
            indicators,
            labels,
            transition_counts,
        )


def _with_outside_label(end: int, step: Step) -> tuple[np.ndarray, np.ndarray]:
    """Extend a step to all labels, prepending a single-token ``OUTSIDE`` candidate."""
    starts, scores = step
    label_scores = np.full((len(starts) + 1, scores.shape[1] + 1), _IMPOSSIBLE_SCORE)
    label_scores[0, OUTSIDE], label_scores[1:, 1:] = 0, scores
    return np.array([end - 1, *starts]), label_scores
