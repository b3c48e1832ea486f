import warnings
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.mllib.classification import LogisticRegressionWithSGD, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pyspark.sql import functions as F

from fitwright.operators import gradients
from fitwright.operators.estimators import GradientDescent
from fitwright.operators.frames import create_local_df
from fitwright.operators.gradients import FeatureLayout
from fitwright.operators.linear import (
    DescentConfig,
    LinearModel,
    fit_linear,
    loss_and_accuracy,
    with_margins,
)
from fitwright.operators.scaling import Scaler, merge_summaries, summarize_features
from tests.support import assert_same_rows, simulate_executor_loss, collect_sorted_rows

SCHEMA = "id int, label double, features array<double>, indicators array<int>, fold int"

_rng = np.random.default_rng(7)
FEATURES = _rng.normal([0, 5, -1], [1, 3, 0.1], (300, 3))
INDICATORS = _rng.integers([0, 2], [2, 5], (300, 2))
LABELS = (FEATURES[:, 0] + INDICATORS[:, 0] + _rng.normal(size=300) > 0.5).astype(float)
FOLDS = np.arange(300) % 3
DENSE = np.hstack([np.eye(5)[INDICATORS].sum(axis=1), FEATURES])


@pytest.fixture(scope="module")
def points(spark):
    columns = (np.arange(300), LABELS, FEATURES, INDICATORS, FOLDS)
    rows = zip(*(column.tolist() for column in columns), strict=True)
    return create_local_df(spark, rows, SCHEMA).repartition(3).checkpoint()


def reference_gradient_descent(x, y, config):
    """Run gradient descent in NumPy and return the weights and iteration count."""
    w = np.zeros(x.shape[1])
    for t in range(1, config.iterations + 1):
        m = x @ w
        sign = 2 * y - 1
        rate = config.step_size / t**0.5
        derivatives = {
            "logistic": 1 / (1 + np.exp(-m)) - y,
            "hinge": -sign * (sign * m < 1),
        }
        derivative = derivatives.get(config.loss, m - y)
        prev_w = w
        w = w * (1 - rate * config.penalty) - rate * (derivative @ x) / len(y)
        if t > 1 and np.linalg.norm(w - prev_w) < config.tolerance * max(
            np.linalg.norm(w), 1
        ):
            break
    return w, t


@pytest.mark.parametrize(
    ("settings", "labels", "weights"),
    [
        (DescentConfig("logistic"), [1, 0, 1, 0], [0.5910, -0.0164]),
        (DescentConfig("hinge", penalty=0.01), [1, 0, 1, 0], [1.2750, 0]),
        (DescentConfig("squared", step_size=0.01), [2, 1, 3, -2], [0.0298, 0.0170]),
    ],
)
def test_two_iterations_match_hand_computed_weights(spark, settings, labels, weights):
    rows = zip(labels, [[1, 0], [0, 1], [1, 1], [-1, 0]], strict=True)
    points = create_local_df(spark, rows, "label int, features array<int>")
    model = replace(settings, iterations=2).fit(points, FeatureLayout(2))
    assert model.weights == pytest.approx(weights, abs=1e-4)


def test_weights_match_mllib_trainers(spark, points):
    configs = {
        (LogisticRegressionWithSGD,): DescentConfig("logistic", 15, 0.5, 0.0),
        (SVMWithSGD,): DescentConfig("hinge", 15, 1.0, 0.01),
        (LinearRegressionWithSGD,): DescentConfig("squared", 15, 0.001, 0.1),
    }
    models = fit_linear(points.drop("indicators"), FeatureLayout(3), configs)
    labeled_rdd = spark.sparkContext.parallelize(map(LabeledPoint, LABELS, FEATURES), 2)
    for (trainer,), config in configs.items():
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            mllib_model = trainer.train(
                labeled_rdd,
                config.iterations,
                config.step_size,
                regParam=config.penalty,
                regType="l2",
            )
        assert models[trainer,].weights == pytest.approx(
            list(mllib_model.weights), rel=1e-10
        )


def test_shared_pass_fits_match_separate_fits(points, either_way):
    scaler = Scaler.fit_indicators(points, 5).followed_by(Scaler.fit(points, 3))
    base_config = DescentConfig(iterations=12, tolerance=0.05, scaler=scaler)
    configs = [
        *[replace(base_config, iterations=max_iter) for max_iter in (1, 3, 12, 500)],
        replace(base_config, loss="hinge", penalty=0.1, held_out_fold=1),
        replace(
            base_config, loss="squared", step_size=0.01, tolerance=0.0, scaler=None
        ),
    ]
    models = fit_linear(
        points, FeatureLayout(3, 5), {(i,): config for i, config in enumerate(configs)}
    )
    margins = (
        with_margins(points, models, "model int")
        .orderBy("model", "id")
        .toPandas()
        .margin
    )
    scaled = (DENSE - DENSE.mean(axis=0)) / DENSE.std(axis=0, ddof=1)
    for i, config in enumerate(configs):
        x = scaled if config.scaler else DENSE
        train_mask = config.held_out_fold != FOLDS
        weights, iterations_run = reference_gradient_descent(
            x[train_mask], LABELS[train_mask], config
        )
        assert models[i,].weights == pytest.approx(weights, rel=1e-9)
        assert models[i,].iterations_run == iterations_run
        assert list(margins[300 * i : 300 * (i + 1)]) == pytest.approx(
            x @ weights, rel=1e-9
        )


def test_least_squares_fits_in_single_pass(points, monkeypatch):
    calls = []
    original_sum = gradients.sum_over_batches

    def spy_sum(*args):
        calls.append(args)
        return original_sum(*args)

    monkeypatch.setattr(gradients, "sum_over_batches", spy_sum)
    config = DescentConfig("squared", iterations=400, step_size=0.02, tolerance=0.0)
    model = config.fit(points, FeatureLayout(3, 5))
    assert model.weights == pytest.approx(
        reference_gradient_descent(DENSE, LABELS, config)[0], rel=1e-9
    )
    assert len(calls) == 1


def test_fit_recovers_from_executor_loss_before_every_pass(spark, points, monkeypatch):
    original_sum = gradients.sum_over_batches

    def sum_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_sum(*args)

    monkeypatch.setattr(gradients, "sum_over_batches", sum_after_executor_loss)
    config = DescentConfig(iterations=3)
    assert config.fit(points, FeatureLayout(3, 5)).weights == pytest.approx(
        reference_gradient_descent(DENSE, LABELS, config)[0]
    )


def test_skips_fits_without_training_data_and_leaks_no_cached_rdds(spark, points):
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    configs = {
        (fold,): DescentConfig(iterations=2, held_out_fold=fold) for fold in (0, 1)
    }
    assert list(fit_linear(points.where("fold = 0"), FeatureLayout(3, 5), configs)) == [
        (1,)
    ]
    assert fit_linear(points.where("fold = 9"), FeatureLayout(3, 5), configs) == {}
    assert (
        DescentConfig("squared").fit(points.where("fold = 9"), FeatureLayout(3, 5))
        is None
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


def test_loss_is_finite_for_extreme_margins(spark):
    points = create_local_df(spark, [(1, [1])], "label double, features array<double>")
    models = [LinearModel((weight,)) for weight in (-1e9, 0.0, 1e9)]
    assert loss_and_accuracy(points, models) == [(1e9, 0), (np.log(2), 0), (0, 1)]
    assert loss_and_accuracy(points.where("label = 0"), models) == [(None, None)] * 3


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel((0.1 + 0.2, -3.0), 0, Scaler((1.5, 7.0), (2.0, 0.0)), 9, 0.25)
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model


def test_mean_valued_and_constant_features_give_exactly_zero_margin(spark):
    model = LinearModel((0.3, 5.0), scaler=Scaler((0.7, 7.0), (0.1, 0.0)))
    points = create_local_df(spark, [([0.7, 1e9],)], "features array<double>")
    assert model.predict(points).first().margin == 0.0


def test_estimator_supports_spark_ml_tuning_and_persistence(points, tmp_path):
    vectors_df = points.select(
        "id", "label", array_to_vector(points.features).alias("x")
    )
    estimator = GradientDescent(loss="squared", featuresCol="x")
    grid = ParamGridBuilder().addGrid(estimator.stepSize, [1e-5, 0.05]).build()
    tuner = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    Pipeline(stages=[tuner.fit(vectors_df).bestModel]).fit(vectors_df).save(
        str(tmp_path / "model")
    )
    predictions_df = (
        PipelineModel.load(str(tmp_path / "model")).transform(vectors_df).orderBy("id")
    )
    weights, _ = reference_gradient_descent(
        FEATURES, LABELS, DescentConfig("squared", step_size=0.05)
    )
    assert predictions_df.columns == [*vectors_df.columns, "prediction"]
    assert [row.prediction for row in predictions_df.collect()] == pytest.approx(
        FEATURES @ weights
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="loss"):
        DescentConfig("absolute")
    with pytest.raises(ValueError, match="iteration"):
        DescentConfig(iterations=0)


def test_feature_summary_matches_hand_computed_values(spark):
    rows = [([1, 0.1, 0],), ([2, 0.1, 0],), ([3, 0.1, 3],)]
    summary = collect_sorted_rows(
        summarize_features(create_local_df(spark, rows, "features array<double>"))
    )
    assert summary == [
        (0, 3, 2, 1, 1, 3, 3),
        (1, 3, 0.1, 0, 0.1, 0.1, 3),
        (2, 3, 1, 3, 0, 3, 1),
    ]


def test_merge_summaries_is_numerically_stable_with_large_offset(points):
    shifted_df = points.withColumn(
        "features", F.transform("features", lambda value: value + 1e6)
    )
    partial_summaries = summarize_features(
        shifted_df.withColumn("part", F.least("id", F.lit(4))), ["part"]
    )
    assert_same_rows(
        collect_sorted_rows(merge_summaries(partial_summaries)),
        collect_sorted_rows(summarize_features(shifted_df)),
    )


def test_fold_scalers_exclude_held_out_fold(points):
    for fold, scaler in enumerate(Scaler.fit_without_each_fold(points, 3, 3)):
        assert scaler.means == pytest.approx(FEATURES[fold != FOLDS].mean(axis=0))
        assert scaler.deviations == pytest.approx(
            FEATURES[fold != FOLDS].std(axis=0, ddof=1)
        )
