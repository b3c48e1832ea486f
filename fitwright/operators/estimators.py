"""Gradient descent as a ``pyspark.ml`` stage, for use in pipelines and hyperparameter tuning."""

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasLoss,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.errors import predicted_class
from fitwright.operators.gradients import FeatureLayout
from fitwright.operators.linear import DescentConfig, LinearModel, fit_linear


class _GradientDescentParams(
    HasFeaturesCol,
    HasPredictionCol,
    HasLoss,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Params shared by the estimator and its model."""


class GradientDescentModel(Model, _GradientDescentParams):
    """Predicts the margin for squared loss, and the class (0 or 1) for other losses."""

    weights = Param(
        Params._dummy(), "weights", "one per feature", TypeConverters.toListFloat
    )

    @property
    def coefficients(self) -> DenseVector:
        """The model weights, named to match Spark's linear models."""
        return DenseVector(self.getOrDefault(self.weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(F.col(self.getFeaturesCol())).alias("features")
        points = dataset.select(F.struct("*").alias("row"), features)
        scored = LinearModel(tuple(self.coefficients.tolist())).predict(points)
        margin = scored.margin
        prediction = margin if self.getLoss() == "squared" else predicted_class(margin)
        return scored.select("row.*", prediction.alias(self.getPredictionCol()))


class GradientDescent(
    Estimator,
    _GradientDescentParams,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    HasRegParam,
    HasTol,
):
    """Fits a model on a vector column using :class:`~fitwright.operators.linear.DescentConfig`.

    All combinations in a parameter grid share the same passes over the data, so
    ``CrossValidator`` and ``TrainValidationSplit`` run one fit per fold regardless of grid size.
    """

    def __init__(self, **params: object) -> None:
        super().__init__()
        defaults = DescentConfig()
        self._setDefault(
            loss=defaults.loss,
            maxIter=defaults.iterations,
            stepSize=defaults.step_size,
            regParam=defaults.penalty,
            tol=defaults.tolerance,
        )
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, GradientDescentModel]]:
        estimators = [self.copy(param_map) for param_map in paramMaps]
        input_cols = {(est.getFeaturesCol(), est.getLabelCol()) for est in estimators}
        if len(input_cols) != 1:
            return super().fitMultiple(dataset, paramMaps)
        features, label = input_cols.pop()
        points = dataset.select(vector_to_array(F.col(features)), label).toDF(
            "features", "label"
        )
        first_row = points.first()
        if first_row is None:
            raise ValueError("There are no rows to learn from.")

        configs = {(i,): est._descent() for i, est in enumerate(estimators)}
        fitted = fit_linear(points, FeatureLayout(len(first_row.features)), configs)
        models = [
            GradientDescentModel()._set(weights=m.weights) for m in fitted.values()
        ]
        return enumerate(
            [est._copyValues(m) for est, m in zip(estimators, models, strict=True)]
        )

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _descent(self) -> DescentConfig:
        return DescentConfig(
            self.getLoss(),
            self.getMaxIter(),
            self.getStepSize(),
            self.getRegParam(),
            self.getTol(),
        )
