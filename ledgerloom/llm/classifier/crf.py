"""A linear-chain conditional random field (CRF) with two labels, good and bad.

Based on Lafferty, McCallum and Pereira (2001). With two labels, each forward-backward message is a
scalar, the log-odds of "good", and each step is vectorised across all chains.
Chains are passed as a single feature matrix with one row per item, plus the length of each chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from ledgerloom.llm import ragged

# Floor the standard deviation so a feature that is near-constant in training cannot dominate at inference.
_MIN_STD = 0.05


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. `weights` holds, in order, the good-good and bad-bad transition scores, the bias,
    and the feature weights for the current, previous and next item."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_good: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Maximise the L2-regularised log-likelihood. With no training data, every marginal is 0.5."""
        num_features = features.shape[1]
        initial_weights = np.zeros(3 + 3 * num_features)
        if not len(features):
            return cls(np.zeros(num_features), np.ones(num_features), initial_weights)
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), _MIN_STD)
        chains = ChainBatch((features - mean) / std, lengths)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = chains.loss(weights, is_good)
            return (
                loss + l2_penalty * weights @ weights / 2,
                gradient + l2_penalty * weights,
            )

        return cls(mean, std, _minimise_lbfgs(objective, initial_weights))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole chain."""
        return _sigmoid(
            sum(
                ChainBatch((features - self.centre) / self.spread, lengths).evidence(
                    self.weights
                )
            )
        )


class ChainBatch:
    """A batch of chains with standardised features. Boundary items use themselves as the missing neighbour."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray):
        self._features, self._lengths = features, lengths
        indices = np.arange(len(features))
        positions = ragged.positions_in_row(lengths)
        self._goes_on = positions < np.repeat(lengths, lengths) - 1
        self._views = (indices, indices - (positions > 0), indices + self._goes_on)

    def evidence(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's unary score, forward message and backward message, as log-odds of "good"."""
        scores = weights[3:].reshape(3, -1) @ self._features.T
        unary = weights[2] + sum(
            score[view] for score, view in zip(scores, self._views, strict=True)
        )
        backward = _forward_messages(unary[::-1], self._lengths[::-1], *weights[:2])[
            ::-1
        ]
        return unary, _forward_messages(unary, self._lengths, *weights[:2]), backward

    def loss(
        self, weights: np.ndarray, is_good: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient."""
        good_to_good, bad_to_bad = weights[:2]
        unary, forward, backward = self.evidence(weights)
        pair_starts = np.flatnonzero(self._goes_on)
        left = (unary + forward)[pair_starts]
        right = (unary + backward)[pair_starts + 1]
        pair_scores = np.array(
            [
                left + right + good_to_good,
                np.full(len(pair_starts), bad_to_bad),
                left,
                right,
            ]
        )
        expected_pairs = np.exp(pair_scores[:2] - np.logaddexp.reduce(pair_scores)).sum(
            axis=1
        )
        observed_pairs = np.array(
            [
                (mask[pair_starts] & mask[pair_starts + 1]).sum()
                for mask in (is_good, ~is_good)
            ]
        )

        log_partition = np.logaddexp(unary + forward, bad_to_bad * self._goes_on).sum()
        residuals = _sigmoid(unary + forward + backward) - is_good
        view_residuals = np.array(
            [np.bincount(view, residuals, len(residuals)) for view in self._views]
        )
        gradient = [
            expected_pairs - observed_pairs,
            [residuals.sum()],
            (view_residuals @ self._features).ravel(),
        ]
        return log_partition - unary @ is_good - weights[
            :2
        ] @ observed_pairs, np.concatenate(gradient)


def _forward_messages(
    unary: np.ndarray, lengths: np.ndarray, good_to_good: float, bad_to_bad: float
) -> np.ndarray:
    """Compute each item's forward message: the log-odds contributed by all earlier items in its chain."""
    messages = np.zeros(len(unary))
    offsets = ragged.offsets(lengths)
    indices, ends = offsets[:-1] + 1, offsets[1:]
    while (active := indices < ends).any():
        indices, ends = indices[active], ends[active]
        prev_log_odds = unary[indices - 1] + messages[indices - 1]
        messages[indices] = np.logaddexp(
            prev_log_odds + good_to_good, 0
        ) - np.logaddexp(prev_log_odds, bad_to_bad)
        indices = indices + 1
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    Stops once the gradient or the relative improvement is within `tolerance`.
    """
    value, gradient = objective(params)
    history = deque(maxlen=20)
    while np.abs(gradient).max() > tolerance:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        improvement = value - trial[0]
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from `history` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
