"""Shared training utilities for the text classifiers: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000

_LBFGS_HISTORY_SIZE = 12


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the third of ids held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled ids.

    Ids are sampled by hash, so the result is independent of partitioning. Only 0/1 labels with a
    non-null id are used, and 1 takes precedence if an id has both.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = sample_by_hash(labels_by_id, max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, ordered by ``doc_id`` hash."""
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to the margins."""
    return (
        float((np.logaddexp(0, margins) - labels * margins).sum()),
        sigmoid(margins) - labels,
    )


def base_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
        if not value - next_value > 1e-8 * max(value, 1):
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    scaled, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ scaled / (step @ grad_diff))
        scaled -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    scaled *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        scaled += (alpha - grad_diff @ scaled / (step @ grad_diff)) * step
    return scaled
