"""Utilities for fitting and calibrating small models on a collected sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed binary cross-entropy and its gradient with respect to the logits."""
    return (
        float((np.logaddexp(0, logits) - targets * logits).sum()),
        sigmoid(logits) - targets,
    )


def softmax_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed softmax cross-entropy against target probabilities, and its gradient."""
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    return float(-(targets * log_probs).sum()), np.exp(log_probs) - targets


def minimise(
    objective: Objective, x0: np.ndarray, steps: int, history_size: int = 6
) -> np.ndarray:
    """Minimize ``objective``, which returns its value and gradient, using L-BFGS."""
    x, (loss, grad) = x0, objective(x0)
    history = deque(maxlen=history_size)
    for _ in range(steps):
        step = _lbfgs_direction(grad, history)
        for _backtrack in range(30):
            new_loss, new_grad = objective(x + step)
            if new_loss <= loss + 1e-4 * (grad @ step):
                break
            step /= 2
        else:
            break
        if (grad_diff := new_grad - grad) @ step > 1e-12:
            history.append((step, grad_diff))
        converged = loss - new_loss <= 1e-7 * abs(loss)
        x, loss, grad = x + step, new_loss, new_grad
        if converged:
            break
    return x


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction from recent updates using the L-BFGS two-loop recursion."""
    if not history:
        return -grad / max(np.linalg.norm(grad), 1e-12)
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out logits to calibrated probabilities.

    Follows Platt (1999): targets are smoothed so the slope stays finite on separable data.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = log_loss(params[0] * logits + params[1], targets)
        return loss, np.array([logit_grad @ logits, logit_grad.sum()])

    slope, intercept = minimise(objective, np.array([1.0, 0.0]), steps=50)
    return float(slope), float(intercept)


def fit_inverse_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the inverse temperature that minimizes cross-entropy on held-out logits."""
    n_samples, n_classes = logits.shape
    smoothing = 1 / (n_samples + 2)
    targets = np.full(logits.shape, smoothing / n_classes)
    targets[np.arange(n_samples), labels] += 1 - smoothing
    factors = np.geomspace(1 / 8, 8, 49)
    return float(
        min(factors, key=lambda factor: softmax_loss(factor * logits, targets)[0])
    )


def find_threshold_for_precision(
    probs: np.ndarray, correct: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold in [0.5, 0.99] that achieves ``precision``, or 0.99 if none."""
    for threshold in np.linspace(0.5, 0.99, 50):
        accepted = correct[probs >= threshold]
        if accepted.sum() >= precision * len(accepted):
            break
    return float(threshold)
