"""A second-order factorization machine for binary features (Rendle, 2010)."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np

from fitwright.llm.training import base_log_odds, log_loss, minimize

_BLOCK_ROWS = 512
_L2_PENALTY = 0.03
_SMOOTHING = 0.1
_INIT_SCALE = 0.1
# Log-odds step, applied in both directions, used to evaluate a candidate weight or interaction.
_TRIAL_MARGIN_DELTA = 2.0
_BLOCK_INPUTS = 512


@dataclass(frozen=True)
class FactorizationMachine:
    """Model whose margin sums the bias and active features' weights and pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class log odds for each row of a binary feature matrix."""
        return self._forward(features)[0]

    def shortfalls(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-row loss gradients and gains for screening candidate features.

        Gradients are with respect to a new feature's weight and factors. Gains are the exact loss
        reductions from a positive and a negative trial step in the margin.
        """
        blocks = np.split(features, range(_BLOCK_ROWS, len(features), _BLOCK_ROWS))
        margins, factor_sums = map(
            np.concatenate, zip(*map(self._forward, blocks), strict=True)
        )
        residuals = log_loss(margins, labels)[1][:, None]
        margins = margins[:, None]
        deltas = np.array([_TRIAL_MARGIN_DELTA, -_TRIAL_MARGIN_DELTA])
        gains = np.logaddexp(0, margins) - np.logaddexp(0, margins + deltas)
        return (
            np.hstack([residuals, residuals * factor_sums]),
            gains + labels[:, None] * deltas,
        )

    @classmethod
    def constant(cls, labels: np.ndarray, rank: int) -> Self:
        """Create an intercept-only model from the positive-class base rate."""
        return cls(base_log_odds(labels), np.zeros(0), np.zeros((0, rank)))

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        penalties: np.ndarray,
        is_existing: np.ndarray,
        is_paired: np.ndarray,
        max_steps: int = 200,
        seed: int = 0,
    ) -> Self:
        """Minimize the logistic loss with a small L2 penalty on weights and two lasso penalties.

        ``penalties`` has one row per feature: the penalties on its weight and on its factor norm.
        These suppress a feature's main effect or interactions unless they explain something other
        features do not. Without factors, the model reduces to logistic regression.

        ``is_existing`` marks this model's features, which are warm-started. Features marked by
        ``is_paired`` start with large factors, as the lasso would shrink small ones before they
        align.
        """
        n_features = features.shape[1]
        rank = self.factors.shape[1]
        if not n_features:
            return self
        # Precondition the parameters so rare and frequent features converge at similar rates.
        scales = (1 + features.sum(axis=0)[:, None]) ** -0.25

        def build_model(params: np.ndarray) -> Self:
            coefs = params[1:].reshape(n_features, 1 + rank) * scales
            return type(self)(self.bias + params[0], coefs[:, 0], coefs[:, 1:])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            loss, bias_grad, coef_grad = model._loss(features, labels)
            loss += _L2_PENALTY * (model.weights @ model.weights) / 2
            coef_grad[:, 0] += _L2_PENALTY * model.weights
            groups = ((np.s_[:1], model.weights[:, None]), (np.s_[1:], model.factors))
            for (cols, values), penalty in zip(groups, penalties.T, strict=True):
                norms = np.sqrt(np.square(values).sum(axis=1) + _SMOOTHING**2)
                loss += penalty @ (norms - _SMOOTHING)
                coef_grad[:, cols] += values * (penalty / norms)[:, None]
            return loss, np.append(bias_grad, coef_grad * scales)

        init_coefs = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, (n_features, 1 + rank)
        )
        norms = (
            np.linalg.norm(init_coefs[is_paired, 1:], axis=1, keepdims=True)
            * scales[is_paired]
        )
        init_coefs[is_paired, 1:] /= norms / _TRIAL_MARGIN_DELTA**0.5
        init_coefs[is_existing & ~is_paired] = 0
        init_coefs[is_existing] += (
            np.column_stack([self.weights, self.factors]) / scales[is_existing]
        )
        return build_model(minimize(objective, np.append(0.0, init_coefs), max_steps))

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The pairwise term is (square of the factor sum - sum of the squared factors) / 2.
        linear_coefs = self.weights - np.square(self.factors).sum(axis=1) / 2
        sums = features @ np.column_stack([linear_coefs, self.factors])
        return (
            self.bias + sums[:, 0] + np.square(sums[:, 1:]).sum(axis=1) / 2,
            sums[:, 1:],
        )

    def _loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        loss, bias_grad = 0.0, 0.0
        coef_grad = np.zeros((len(self.weights), 1 + self.factors.shape[1]))
        for start in range(0, len(labels), _BLOCK_ROWS):
            block = features[start : start + _BLOCK_ROWS].astype(float)
            margins, factor_sums = self._forward(block)
            block_loss, residuals = log_loss(
                margins, labels[start : start + _BLOCK_ROWS]
            )
            loss = loss + block_loss
            bias_grad = bias_grad + residuals.sum()
            coef_grad += block.T @ np.column_stack(
                [residuals, residuals[:, None] * factor_sums]
            )
        coef_grad[:, 1:] -= coef_grad[:, :1] * self.factors
        return loss, bias_grad, coef_grad


def weight_l1_cost(penalty: float) -> float:
    """Return the lasso cost of a weight that shifts the margin by the trial step."""
    return penalty * _TRIAL_MARGIN_DELTA


def pair_l1_cost[T: (float, np.ndarray)](penalty: T, other_penalty: T) -> T:
    """Return the lasso cost of two equal-norm factors that shift the margin by the trial step."""
    return (penalty + other_penalty) * _TRIAL_MARGIN_DELTA**0.5


def screen_interactions(
    bitmaps: np.ndarray, gains: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return a mask of features with a pairwise interaction whose gain exceeds its lasso cost.

    Each feature has a packed bitmap with one bit per row of ``gains``, and a factor penalty.
    """
    selected = np.zeros(len(bitmaps), bool)
    blocks = [
        np.s_[start : start + _BLOCK_INPUTS]
        for start in range(0, len(bitmaps), _BLOCK_INPUTS)
    ]
    for block_i, block_j in combinations_with_replacement(blocks, 2):
        left, right = (
            np.unpackbits(bitmaps[b], axis=1, count=len(gains))
            for b in (block_i, block_j)
        )
        costs = pair_l1_cost(penalties[block_i, None], penalties[block_j])
        if block_i == block_j:
            np.fill_diagonal(costs, np.inf)
        for gain in gains.T.astype(np.float32):
            exceeds_cost = (left * gain) @ right.T.astype(np.float32) > costs
            selected[block_i] |= exceeds_cost.any(axis=1)
            selected[block_j] |= exceeds_cost.any(axis=0)
    return selected
