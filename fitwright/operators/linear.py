"""Logistic regression, linear support vector machines and least squares by gradient descent.

The solvers in ``pyspark.ml`` choose their own step sizes, so they cannot show the effect of a step
size or an iteration limit. This solver exposes both as hyperparameters. It also trains any number
of configs, scalers and folds together, so a sweep needs only as many passes as its longest fit.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.arrays import inline_rows, array_literal
from fitwright.operators.batches import sum_over_batches, to_matrix
from fitwright.operators.gradients import (
    LOSS_DERIVATIVES,
    FeatureLayout,
    Objective,
    gradient_source,
)
from fitwright.operators.lookup import INLINE_CELLS, with_matrix_rows
from fitwright.operators.scaling import Scaler
from fitwright.storage import read_json, write_json


@dataclass(frozen=True)
class DescentConfig:
    """Hyperparameters for one full-batch gradient descent fit, without an intercept.

    Iteration ``t`` uses the learning rate ``step_size / sqrt(t)``. It applies the L2 ``penalty``
    and steps against the mean gradient of the ``loss``, which is ``logistic``, ``hinge`` or
    ``squared``. From the second iteration on, training stops once the norm of the weight update
    is less than ``tolerance * max(norm(weights), 1)``.
    """

    loss: str = "logistic"
    iterations: int = 100
    step_size: float = 1.0
    penalty: float = 0.0
    tolerance: float = 0.001
    scaler: Scaler | None = None
    held_out_fold: int | None = None
    initial_weights: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        if self.loss not in LOSS_DERIVATIVES:
            raise ValueError(
                f"The loss must be one of {sorted(LOSS_DERIVATIVES)}, not {self.loss!r}."
            )
        if self.iterations < 1:
            raise ValueError("A fit needs at least one iteration.")

    def fit(self, points: DataFrame, layout: FeatureLayout) -> "LinearModel | None":
        """Fit one model, or return None if there is no training data.

        To fit several models, :func:`fit_linear` is cheaper.
        """
        return fit_linear(points, layout, {(): self}).get(())


@dataclass(frozen=True)
class LinearModel:
    """Weights for a point's indicators and features, applied after the optional ``scaler``."""

    weights: tuple[float, ...]
    n_indicators: int = 0
    scaler: Scaler | None = None
    iterations_run: int = 0
    last_change: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by :meth:`save`."""
        saved = read_json(spark, f"{path}/linear_model.json")
        scaler = saved["scaler"] and Scaler(
            **{k: tuple(v) for k, v in saved["scaler"].items()}
        )
        return cls(**saved | {"weights": tuple(saved["weights"]), "scaler": scaler})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and scaling statistics to a directory."""
        write_json(spark, f"{path}/linear_model.json", asdict(self))

    def predict(self, points: DataFrame) -> DataFrame:
        """Add a ``margin`` column. The input features must be unscaled."""
        return with_margins(points, {(0,): self}, "_only int").drop("_only")


def with_margins(
    points: DataFrame, models: Mapping[tuple, LinearModel], key_schema: str
) -> DataFrame:
    """Return one row per point and model, with the ``key_schema`` columns and the ``margin``.

    Features are centred before they are multiplied, so a point at the mean scores exactly 0. A
    point with a null input gets a null margin.
    """
    n_indicators, width = next(
        ((m.n_indicators, len(m.weights)) for m in models.values()), (0, 0)
    )
    model_rows, indicator_slopes = [], []
    for model_idx, (key, model) in enumerate(models.items()):
        centres, factors = _scaling_params(model.scaler, width)
        slopes = model.weights * factors
        offset = 0.0 - centres[:n_indicators] @ slopes[:n_indicators]
        model_rows.append(
            (
                *key,
                model_idx,
                offset,
                centres[n_indicators:].tolist(),
                slopes[n_indicators:].tolist(),
            )
        )
        indicator_slopes.append(slopes[:n_indicators])
    schema = f"{key_schema}, _model int, margin double, _centres array<double>, _slopes array<double>"

    # Unroll the sum so that it benefits from codegen; a higher-order aggregate is interpreted.
    terms = [
        f"(get(features, {i}) - get(_centres, {i})) * get(_slopes, {i})"
        for i in range(width - n_indicators)
    ]
    margin = F.expr(_balanced_sum_sql(["margin", *terms]))
    if n_indicators:
        points = _with_indicator_coefficients(points, np.column_stack(indicator_slopes))
        model_col = F.col("_model")
        margin += F.aggregate(
            "_by_indicator", F.lit(0.0), lambda acc, row: acc + row[model_col]
        )
    scored = points.select("*", inline_rows(model_rows, schema)).withColumn(
        "margin", margin
    )
    return scored.drop("_model", "_centres", "_slopes", "_by_indicator")


def _with_indicator_coefficients(points: DataFrame, slopes: np.ndarray) -> DataFrame:
    """Add ``_by_indicator``, holding the per-model coefficients of each active indicator."""
    if slopes.size <= INLINE_CELLS:
        slopes_literal = array_literal(slopes.tolist(), "array<array<double>>")
        coefficients = F.transform("indicators", lambda idx: F.get(slopes_literal, idx))
        return points.withColumn("_by_indicator", coefficients)
    n_slots = points.agg(F.max(F.size("indicators"))).first()[0] or 1
    slots = {f"_slot{slot}": F.get("indicators", slot) for slot in range(n_slots)}
    coefficients = F.slice(F.array(*slots), 1, F.size("indicators"))
    return (
        with_matrix_rows(points, slopes, slots)
        .withColumn("_by_indicator", coefficients)
        .drop(*slots)
    )


def loss_and_accuracy(
    points: DataFrame, models: Sequence[LinearModel]
) -> list[tuple[float | None, float | None]]:
    """Return each model's mean logistic loss and accuracy on dense points.

    Both are None for empty input. Unlike :func:`with_margins`, this does not produce a row per
    point and model, so it scales to hundreds of models, such as the snapshots of a training run.
    """
    model_params = [
        (*_scaling_params(m.scaler, len(m.weights)), np.array(m.weights))
        for m in models
    ]

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        sums = np.zeros((len(model_params), 3))
        for i, (centres, factors, weights) in enumerate(model_params):
            margins = (features - centres) @ (factors * weights)
            losses = np.logaddexp(0, (1 - 2 * labels) * margins)
            sums[i] = (
                losses.sum(),
                np.count_nonzero((margins > 0) == labels),
                len(labels),
            )
        return sums

    sums = sum_over_batches(
        points.select("features", "label"), compute_batch_sums, (len(model_params), 3)
    )
    return [
        (loss / n, n_correct / n) if n else (None, None)
        for loss, n_correct, n in sums.tolist()
    ]


def fit_linear(
    points: DataFrame, layout: FeatureLayout, configs: Mapping[tuple, DescentConfig]
) -> dict[tuple, LinearModel]:
    """Fit one model per entry of ``configs``, omitting those with no training data.

    ``points`` has the columns described in :mod:`fitwright.operators.gradients`. Configs that
    differ only in their iteration limit share one run, which is snapshotted at each limit.
    """
    runs: dict[DescentConfig, _DescentState] = {}
    for key, config in configs.items():
        run_config = replace(config, iterations=1)
        runs.setdefault(run_config, _DescentState(run_config, layout)).limits[
            key
        ] = config.iterations

    models = {}
    with gradient_source(
        points, layout, [run.objective for run in runs.values()]
    ) as compute_gradients:
        while active := [run for run in runs.values() if run.limits]:
            coefficients = np.column_stack([run.coefficients() for run in active])
            sums, counts = compute_gradients(
                coefficients, [run.objective for run in active]
            )
            for run, gradient_sum, n_points in zip(active, sums.T, counts, strict=True):
                models |= run.advance(gradient_sum, n_points)
    return {key: models[key] for key in configs if key in models}


@dataclass
class _DescentState:
    """State of a gradient descent run. ``limits`` holds the iteration limit of each pending fit.

    Scaling is folded into the coefficients, so that all runs read the same unscaled points.
    """

    settings: DescentConfig
    layout: FeatureLayout
    limits: dict[tuple, int] = field(default_factory=dict)
    iteration: int = 0

    def __post_init__(self) -> None:
        self.objective = Objective(self.settings.loss, self.settings.held_out_fold)
        self.centres, self.factors = _scaling_params(
            self.settings.scaler, self.layout.width
        )
        self.weights = np.array(
            self.settings.initial_weights or [0.0] * self.layout.width
        )

    def coefficients(self) -> np.ndarray:
        slopes = self.weights * self.factors
        return np.append(slopes, -self.centres @ slopes)

    def advance(
        self, gradient_sum: np.ndarray, n_points: float
    ) -> dict[tuple, LinearModel]:
        """Apply one gradient step and return the models that converged or reached their limit."""
        if not n_points:
            self.limits = {}
            return {}
        settings = self.settings
        self.iteration += 1
        learning_rate = settings.step_size / math.sqrt(self.iteration)
        gradient = (
            (gradient_sum[:-1] - self.centres * gradient_sum[-1])
            * self.factors
            / n_points
        )
        prev_weights = self.weights
        self.weights = (
            prev_weights * (1 - learning_rate * settings.penalty)
            - learning_rate * gradient
        )

        update_norm = float(np.linalg.norm(self.weights - prev_weights))
        threshold = settings.tolerance * max(np.linalg.norm(self.weights), 1.0)
        converged = self.iteration > 1 and update_norm < threshold
        finished = [
            key
            for key, limit in self.limits.items()
            if converged or limit == self.iteration
        ]
        for key in finished:
            del self.limits[key]
        return {key: self._model(update_norm) for key in finished}

    def _model(self, update_norm: float) -> LinearModel:
        weights = tuple(self.weights.tolist())
        scaler = self.settings.scaler
        return LinearModel(
            weights, self.layout.n_indicators, scaler, self.iteration, update_norm
        )


def _scaling_params(scaler: Scaler | None, width: int) -> Sequence[np.ndarray]:
    """Return the mean to subtract and the scale factor to apply for each feature."""
    if scaler is None:
        return np.zeros(width), np.ones(width)
    deviations = np.array(scaler.deviations)
    return np.array(scaler.means), np.divide(
        1, deviations, np.zeros(width), where=deviations > 0
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, which keeps the expression depth logarithmic."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
