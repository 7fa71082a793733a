"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

With two labels, every forward or backward message is a scalar: the log-odds of label 1.
"""

from dataclasses import dataclass

import numpy as np

from clickflow.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with labels 0 and 1.

    ``weights`` and ``bias`` give the emission score of label 1. ``transitions[a, b]`` is the score
    of a transition from label a to label b.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        weight_stds: np.ndarray,
        prior_bias: float = 0.0,
    ) -> "ChainCrf":
        """Fit the model by maximum a posteriori estimation with a Gaussian prior.

        The prior's standard deviations are ``weight_stds`` for the weights, and 1 for the
        transitions and the bias. Its mean is ``prior_bias`` for the bias and 0 for everything else.
        """
        prior_stds = np.append(weight_stds, np.ones(5))

        def build_model(params: np.ndarray) -> ChainCrf:
            values = params * prior_stds
            return cls(values[:-5], prior_bias + values[-5], values[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(features, labels, offsets)
            return loss + params @ params / 2, gradient * prior_stds + params

        return build_model(minimize(objective, np.zeros(len(prior_stds))))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole sequence."""
        return sigmoid(sum(self._messages(features, offsets)))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, bias, then transitions)."""
        alpha, emissions, beta = self._messages(features, offsets)
        forward = alpha + emissions
        backward = emissions + beta
        transitions = self.transitions
        is_boundary = np.zeros(len(labels) + 1, bool)
        is_boundary[offsets] = True
        inner = np.flatnonzero(~is_boundary[1:])

        log_partition = np.logaddexp(
            transitions[0, 0], forward[inner] + transitions[1, 0]
        ).sum()
        log_partition += np.logaddexp(0, forward[is_boundary[1:]]).sum()
        observed = np.bincount(2 * labels[inner] + labels[inner + 1], minlength=4)
        loss = log_partition - emissions @ labels - transitions.ravel() @ observed

        pairs = np.outer([0, 0, 1, 1], forward[inner]) + np.outer(
            [0, 1, 0, 1], backward[inner + 1]
        )
        pairs += transitions.reshape(4, 1)
        pairs = np.exp(pairs - pairs.max(axis=0))
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1)
        error = sigmoid(forward + beta) - labels
        grad_weights = error.astype(features.dtype) @ features
        return loss, np.concatenate([grad_weights, [error.sum()], expected - observed])

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the forward messages, emission scores and backward messages, all as log-odds."""
        scores = (features @ self.weights.astype(features.dtype)).astype(
            float
        ) + self.bias
        alpha = _pass_messages(scores, offsets, self.transitions)
        beta = _pass_messages(
            scores[::-1], offsets[-1] - offsets[::-1], self.transitions.T
        )[::-1]
        return alpha, scores, beta


def _pass_messages(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Pass messages along all sequences one step at a time, ordered by descending length."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[order]
    incoming = np.zeros(len(scores))
    n_active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0)))
    for step, count in enumerate(n_active.tolist()):
        idx = starts[:count] + step
        log_odds = incoming[idx] + scores[idx]
        to_one = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
        incoming[idx + 1] = to_one - np.logaddexp(
            transitions[0, 0], log_odds + transitions[1, 0]
        )
    return incoming
