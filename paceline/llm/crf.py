"""A linear-chain conditional random field (CRF) for BIO tagging.

Each token has one active feature per template. Weights are relative to the ``OUTSIDE`` tag, which
also pads both ends of every sequence. Sequences are concatenated in the arrays.
"""

from dataclasses import dataclass

import numpy as np

from paceline.llm.arrays import iter_ranges_by_offset
from paceline.llm.fitting import minimize_adam

OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF with per-feature begin/inside ``weights`` and ``transitions[tag, next_tag]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        n_features: int,
        steps: int = 100,
        l2_penalty: float = 0.1,
    ) -> "Crf":
        """Fit by regularised maximum likelihood. ``features`` has shape (n_templates, n_tokens)."""
        lengths = lengths[lengths > 0]
        starts = np.cumsum(lengths) - lengths
        padded_tags = np.append(np.insert(tags, starts, OUTSIDE), OUTSIDE)
        observed_counts = np.bincount(
            padded_tags[:-1] * 3 + padded_tags[1:], minlength=9
        )
        one_hot_tags = np.eye(3)[tags]

        def unpack(params: np.ndarray) -> "Crf":
            return cls(params[9:].reshape(-1, 2), params[:9].reshape(3, 3))

        def gradient(params: np.ndarray) -> np.ndarray:
            model = unpack(params)
            marginals, counts = model.expectations(
                model.emissions(features), starts, lengths
            )
            grads = [
                sum(np.bincount(active, errors, n_features) for active in features)
                for errors in (marginals - one_hot_tags).T[1:].copy()
            ]
            return (
                np.append(counts.ravel() - observed_counts, np.transpose(grads))
                + l2_penalty * params
            )

        return unpack(
            minimize_adam(gradient, np.zeros(9 + 2 * n_features), steps, 0.25)
        )

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        scores = np.zeros((features.shape[1], 3))
        scores[:, 1:] = sum(self.weights.take(active, axis=0) for active in features)
        return scores

    def expectations(
        self, emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        unary = np.exp(emissions)
        pairwise = np.exp(self.transitions)
        steps = list(iter_ranges_by_offset(starts, lengths))
        prev_forward = np.empty_like(unary)
        forward = np.empty_like(unary)
        alpha = np.tile(np.eye(3)[OUTSIDE], (len(starts), 1))
        for indices in steps:
            prev_forward[indices] = alpha = alpha[: len(indices)]
            forward[indices] = alpha = _normalize_rows(
                alpha @ pairwise * unary[indices]
            )
        backward = np.tile(pairwise[:, OUTSIDE], (len(unary), 1))
        for indices in reversed(steps[1:]):
            backward[indices - 1] = _normalize_rows(
                unary[indices] * backward[indices] @ pairwise.T
            )

        marginals = _normalize_rows(forward * backward)
        expected_counts = pairwise * (
            prev_forward.T @ (marginals / (prev_forward @ pairwise))
        )
        expected_counts[:, OUTSIDE] += marginals[starts + lengths - 1].sum(axis=0)
        return marginals, expected_counts

    def decode(self, emissions: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
        """Return the most likely tags by Viterbi decoding. ``seq_ids`` maps tokens to sequences.

        Sequences are split at provably ``OUTSIDE`` tokens into short segments, decoded as a batch.
        """
        candidates = np.flatnonzero(self._may_be_tagged(emissions))
        is_segment_start = np.diff(candidates + seq_ids[candidates], prepend=-2) > 1
        starts = candidates[is_segment_start]
        lengths = np.diff(np.flatnonzero(is_segment_start), append=len(candidates))
        steps = list(iter_ranges_by_offset(starts, lengths))

        tags = np.zeros(len(emissions), np.int8)
        backpointers = np.zeros(emissions.shape, np.int8)
        best = np.tile([0, -np.inf, -np.inf], (len(starts), 1))
        for indices in steps:
            paths = best[: len(indices), :, None] + self.transitions
            backpointers[indices], best = (
                paths.argmax(axis=1),
                paths.max(axis=1) + emissions[indices],
            )
            tags[indices] = (best + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for indices in reversed(steps[1:]):
            tags[indices - 1] = backpointers[indices, tags[indices]]
        return tags

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens where a tagged run could outscore ``OUTSIDE``, based on an upper bound."""
        relative = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        continuation = relative[1:].max(axis=0)
        boundary_gain = (relative[OUTSIDE] - continuation)[1:].max() + relative[
            1:, OUTSIDE
        ].max()
        gains = np.maximum(
            *(emissions[:, tag] + continuation[tag] for tag in (BEGIN, INSIDE))
        )
        totals = np.append(0, np.cumsum(gains))
        max_gain = np.maximum.accumulate(totals[:0:-1])[::-1] - np.minimum.accumulate(
            totals[:-1]
        )
        return max_gain + boundary_gain >= 0


def tagged_runs(tags: np.ndarray, seq_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last token index. An orphan ``INSIDE`` tag starts a new run."""
    continues = np.zeros(len(tags) + 1, bool)
    continues[1:-1] = (
        (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE) & (seq_ids[1:] == seq_ids[:-1])
    )
    is_tagged = tags != OUTSIDE
    return np.flatnonzero(is_tagged & ~continues[:-1]), np.flatnonzero(
        is_tagged & ~continues[1:]
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
