"""Gradients of linear models, summed over a DataFrame of points.

A point has a ``label`` and an array of ``features``. It may also have ``indicators``, the
active indices of its sparse binary features, and a cross-validation ``fold``. Its vector is
laid out as indicators, then features, then a constant 1 for the intercept.

Both gradient implementations take a matrix with one column of coefficients per model. They return
the sum of ``loss derivative * vector`` in the same shape, and the number of points used per model.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.operators.batches import sum_over_batches, to_matrix
from fitwright.operators.frames import cached
from fitwright.session import tasks_for

GradientSums = Callable[
    [np.ndarray, Sequence["Objective"]], tuple[np.ndarray, np.ndarray]
]

# The derivative of each loss with respect to the margin m, for label y.
LOSS_DERIVATIVES = {
    "logistic": lambda m, y: 1 / (1 + np.exp(np.minimum(-m, 700))) - y,
    "hinge": lambda m, y: np.where((2 * y - 1) * m < 1, 1 - 2 * y, 0.0),
    "squared": lambda m, y: m - y,
}

# Up to this width, least squares is cheaper with one Gram matrix than with repeated passes.
MAX_CROSS_PRODUCT_WIDTH = 512

# As in Spark's linear models, weights are held in memory. Hash higher-cardinality features first.
MAX_WIDTH = 2**22

# Points are much smaller than their raw input lines, so each pass coalesces small partitions.
_POINTS_PER_TASK = (8_192, 500_000)


@dataclass(frozen=True)
class FeatureLayout:
    """The number of dense features and sparse indicator dimensions in a feature vector."""

    n_features: int
    n_indicators: int = 0

    def __post_init__(self) -> None:
        if self.width > MAX_WIDTH:
            raise ValueError(
                f"A linear model takes up to {MAX_WIDTH} inputs, not {self.width}."
            )

    @property
    def width(self) -> int:
        """The number of weights in a model."""
        return self.n_indicators + self.n_features


@dataclass(frozen=True)
class Objective:
    """A loss function and an optional held-out fold to exclude from training."""

    loss: str
    held_out_fold: int | None


@contextmanager
def gradient_source(
    points: DataFrame, layout: FeatureLayout, objectives: Sequence[Objective]
) -> Iterator[GradientSums]:
    """Yield the cheapest function for repeatedly evaluating the gradients of ``objectives``."""
    defaults = {"indicators": F.array().cast("array<int>"), "fold": F.lit(0)}
    points = points.withColumns(
        {k: v for k, v in defaults.items() if k not in points.columns}
    )
    points = points.selectExpr(
        "cast(indicators as array<int>)",
        "cast(features as array<double>)",
        "cast(label as double)",
        "cast(fold as int)",
    )
    if (
        set(objectives) == {Objective("squared", None)}
        and layout.width <= MAX_CROSS_PRODUCT_WIDTH
    ):
        yield _gradients_from_cross_products(points, layout)
    else:
        schema = "indicators binary, features binary, label binary, fold binary"
        with cached(points.mapInArrow(_pack_blocks, schema)) as blocks:
            yield _gradients_from_blocks(blocks, layout)


def _gradients_from_cross_products(
    points: DataFrame, layout: FeatureLayout
) -> GradientSums:
    """Build a squared-loss gradient function from a precomputed Gram matrix.

    The gradient is linear in the weights, so one pass over the data covers all evaluations.
    """
    n_indicators = layout.n_indicators
    size = layout.width + 2

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.zeros((batch.num_rows, size))
        np.put_along_axis(rows, to_matrix(batch["indicators"]), 1.0, axis=1)
        rows[:, n_indicators:-2] = to_matrix(batch["features"])
        rows[:, -2] = 1.0
        rows[:, -1] = batch["label"].to_numpy()
        return rows.T @ rows

    gram = sum_over_batches(points, compute_gram_matrix, (size, size))
    xtx = gram[:-1, :-1]
    xty = gram[:-1, -1:]
    n_points = gram[-2, -2]
    return lambda coefficients, objectives: (
        xtx @ coefficients - xty,
        np.full(len(objectives), n_points),
    )


def _gradients_from_blocks(blocks: DataFrame, layout: FeatureLayout) -> GradientSums:
    """Build a gradient function that scans the cached blocks once per call for all models."""
    n_points = blocks.agg(F.sum(F.length("label")) / 8).first()[0] or 0
    n_tasks = tasks_for(blocks.sparkSession, n_points, *_POINTS_PER_TASK)
    blocks, n_indicators = blocks.coalesce(n_tasks), layout.n_indicators

    def sum_gradients(
        coefficients: np.ndarray, objectives: Sequence[Objective]
    ) -> tuple[np.ndarray, np.ndarray]:
        loss_specs = [
            (LOSS_DERIVATIVES[obj.loss], obj.held_out_fold) for obj in objectives
        ]

        # MAX_WIDTH bounds the coefficient count, and Spark broadcasts closures larger than 1 MB.
        def sum_batch_gradients(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                _block_gradient_sums(block, coefficients, loss_specs, n_indicators)
                for block in zip(*batch.columns, strict=True)
            )

        shape = (len(coefficients) + 1, len(objectives))
        sums = sum_over_batches(blocks, sum_batch_gradients, shape, n_tasks)
        return sums[:-1], sums[-1]

    return sum_gradients


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of raw buffers to avoid decoding on later passes."""
    for batch in batches:
        indicators, features, labels, folds = batch.columns
        flat = [indicators.flatten(), features.flatten(), labels, folds]
        if batch.num_rows:
            yield pa.record_batch(
                [[c.to_numpy().tobytes()] for c in flat], batch.schema.names
            )


def _block_gradient_sums(
    block: Sequence[pa.BinaryScalar],
    coefficients: np.ndarray,
    loss_specs: Sequence[tuple[Callable, int | None]],
    n_indicators: int,
) -> np.ndarray:
    """Compute one block's gradient sums, with the number of points used in the last row."""
    indicators, features, labels, folds = (
        np.frombuffer(cell.as_buffer(), dtype)
        for cell, dtype in zip(
            block, (np.int32, np.float64, np.float64, np.int32), strict=True
        )
    )
    features = features.reshape(len(labels), len(features) // len(labels))
    indicators = indicators.reshape(len(labels), len(indicators) // len(labels))

    sums = np.zeros((len(coefficients) + 1, len(loss_specs)))
    dloss = coefficients[n_indicators:-1].T @ features.T
    for model_idx, (loss_derivative, held_out_fold) in enumerate(loss_specs):
        weights = coefficients[:, model_idx]
        margins = dloss[model_idx] + sum(
            (weights[indices] for indices in indicators.T), weights[-1]
        )
        is_train = (
            np.full(len(labels), True)
            if held_out_fold is None
            else folds != held_out_fold
        )
        dloss[model_idx] = np.where(is_train, loss_derivative(margins, labels), 0.0)
        for indices in indicators.T:
            sums[:n_indicators, model_idx] += np.bincount(
                indices, dloss[model_idx], n_indicators
            )
        sums[-1, model_idx] = np.count_nonzero(is_train)
    sums[n_indicators:-2] = (dloss @ features).T
    sums[-2] = dloss.sum(axis=1)
    return sums
