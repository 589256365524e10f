"""Probability calibration and decision threshold selection for raw classifier scores."""

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean negative log-likelihood of the true labels."""
    return float(-np.log(softmax(logits)[np.arange(len(labels)), labels] + 1e-9).mean())


def acceptance_threshold(
    scores: np.ndarray, is_correct: np.ndarray, target_precision: float
) -> float:
    """Return the lowest score threshold that meets ``target_precision`` on held-out predictions, or 1 if none does."""
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= target_precision * np.arange(
        1, len(order) + 1
    )
    return float(scores[order][meets_precision].min(initial=1.0))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method.

    Return the coefficients, intercept first. Targets may be probabilities.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (sample_weights * (probs - targets))
            + ridge * coefficients
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
