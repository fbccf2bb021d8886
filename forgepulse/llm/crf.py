"""A linear-chain conditional random field with two labels and named binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from forgepulse.llm import arrays

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with feature `weights` for label 1 and `transitions` scores by (label, next label)."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        scores = [
            sum([self.weights.get(name, 0.0) for name in names]) for names in sequence
        ]
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        labels = [best_1 > best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Features, Sequence[bool]]],
        steps: int = 150,
        l2_penalty: float = 0.1,
    ) -> Self:
        """Maximize the L2-penalized conditional likelihood of non-empty sequences with RMSProp."""
        position_features = [names for sequence, _ in examples for names in sequence]
        feature_names = sorted({name for names in position_features for name in names})
        feature_index = {name: index for index, name in enumerate(feature_names)}
        columns = np.array(
            [
                feature_index[name]
                for names in position_features
                for name in sorted(names)
            ]
        )
        rows = arrays.segment_ids([len(names) for names in position_features])
        labels = np.concatenate([labels for _, labels in examples]).astype(int)
        lengths = np.array([len(labels) for _, labels in examples])
        successors = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1] + 1, lengths - 1
        )
        observed_pairs = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )

        parameters = np.zeros(len(feature_names) + 4)
        squared_grads = 1e-9
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        for _ in range(steps):
            scores = np.bincount(rows, weights[columns], len(labels))
            marginals, expected_pairs = compute_marginals(scores, lengths, transitions)
            feature_grads = np.bincount(columns, (labels - marginals)[rows])
            gradient = np.append(feature_grads, observed_pairs - expected_pairs.ravel())
            gradient -= l2_penalty * parameters
            squared_grads = 0.9 * squared_grads + gradient**2
            parameters += 0.3 * gradient / np.sqrt(squared_grads)
        return cls(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1 and the expected transition counts.

    The sequences are concatenated, and forward-backward is vectorized across all of them.
    """
    emissions = np.column_stack([np.zeros_like(scores), scores])
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in indices_by_step:
        forward[indices] += np.logaddexp(
            *(forward[indices - 1].T[:, :, None] + transitions[:, None])
        )
    for indices in reversed(indices_by_step):
        suffix_scores = (emissions[indices] + backward[indices]).T[:, :, None]
        backward[indices - 1] = np.logaddexp(*(suffix_scores + transitions.T[:, None]))
    log_z = np.logaddexp(*(forward + backward).T)
    indices = arrays.concat_ranges(starts + 1, lengths - 1)
    suffix_scores = emissions[indices] + backward[indices] - log_z[indices, None]
    pair_marginals = np.exp(
        forward[indices - 1, :, None] + transitions + suffix_scores[:, None, :]
    )
    return np.exp(forward[:, 1] + backward[:, 1] - log_z), pair_marginals.sum(axis=0)
