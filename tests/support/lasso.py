"""A small exact reference solver for L1-regularized logistic regression, used to validate fitted models."""

import numpy as np


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return predicted probabilities. `weights` holds the coefficients followed by the intercept."""
    return 1 / (1 + np.exp(-((features * weights[:-1]).sum(axis=1) + weights[-1])))


def objective(
    features: np.ndarray, outcomes: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    log_odds = features @ weights[:-1] + weights[-1]
    return (
        np.mean(np.logaddexp(0, log_odds) - outcomes * log_odds)
        + penalty * np.abs(weights[:-1]).sum()
    )


def dual_lower_bound(
    features: np.ndarray, outcomes: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    """Return a dual lower bound on the objective: the entropy of the residuals, scaled to be dual feasible.

    The bound is tight only very near the minimum, so the weights are first refined with Newton steps.
    """
    active_indices = np.flatnonzero(np.r_[weights[:-1], 1])
    design_matrix = np.column_stack([features, np.ones(len(outcomes))])[
        :, active_indices
    ]
    weights = weights.copy()
    penalty_gradient = penalty * np.r_[np.sign(weights[active_indices[:-1]]), 0]
    for _ in range(3):
        probs = probabilities(features, weights)
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(
            outcomes
        ) + 1e-6 * np.eye(len(active_indices))
        weights[active_indices] -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probs - outcomes) / len(outcomes) + penalty_gradient,
        )
    residuals = probabilities(features, weights) - outcomes
    scaled_residuals = np.abs(residuals) * min(
        1, penalty / np.abs(features.T @ residuals / len(outcomes)).max()
    )
    scaled_residuals = scaled_residuals.clip(1e-300)
    return -np.mean(
        scaled_residuals * np.log(scaled_residuals)
        + (1 - scaled_residuals) * np.log1p(-scaled_residuals)
    )


def fit_coordinate_descent(
    features: np.ndarray, outcomes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by coordinate descent, using 1/4 as an upper bound on the logistic loss curvature."""
    columns = np.column_stack([features, np.ones(len(outcomes))]).T
    weights = np.zeros(len(columns))
    for _ in range(20_000):
        previous_weights = weights.copy()
        for j, column in enumerate(columns):
            curvature = max(np.mean(column**2) / 4, 1e-12)
            unpenalized_weight = (
                weights[j]
                - np.mean((probabilities(features, weights) - outcomes) * column)
                / curvature
            )
            soft_threshold = penalty / curvature if j < len(columns) - 1 else 0
            weights[j] = np.sign(unpenalized_weight) * max(
                abs(unpenalized_weight) - soft_threshold, 0
            )
        if np.abs(weights - previous_weights).max() < 1e-10:
            return weights
    raise AssertionError("The solver did not converge")
