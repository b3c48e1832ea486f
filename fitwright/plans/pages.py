"""Classify pages as long-lived or short-lived from their 22 numeric features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitwright.functions.draws import N_FOLDS, assign_fold, in_training_split
from fitwright.functions.errors import predicted_class, probability
from fitwright.operators.categories import CategoryIndex
from fitwright.operators.curves import (
    curve_areas,
    feature_curve_areas,
    score_counts,
    threshold_curve,
)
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
from fitwright.operators.metrics import binary_report, fill_missing_settings
from fitwright.operators.scaling import Scaler, summarize_features
from fitwright.session import run_concurrently
from fitwright.sources.files import (
    read_text_lines,
    repartition_small_input,
    write_text_lines,
)
from fitwright.sources.pages import N_FEATURES, validate_pages, parse_page_records
from fitwright.sources.quarantine import filter_valid, quarantine, filter_rejected
from fitwright.sources.tables import read_table, scan_lines
from fitwright.storage import materialize, new_output_path, write_and_reload

LOGISTIC = DescentConfig("logistic", iterations=100, step_size=1.0, penalty=0.0)
SVM = DescentConfig("hinge", iterations=100, step_size=1.0, penalty=0.01)

# Hyperparameter values for the sweeps.
ITERATION_LIMITS = (10, 50, 100, 200, 500, 800, 1000)
STEP_SIZES = (0.001, 0.01, 0.1, 1.0, 10.0, 20.0)
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)

_LAYOUT = FeatureLayout(N_FEATURES)
_METRICS = ("accuracy", "area_pr", "area_roc")
_QUARANTINE_COLUMNS = ("line_id", "line", "n_fields", "bad_field")


@dataclass(frozen=True)
class PageHoldout:
    """Train/test split of labelled pages by page key, parsed once and reused across fits."""

    points: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read and materialize the labelled pages from the ``page_lines`` table."""
        return cls(materialize(_read_points(spark, folder).select(*cls.columns())))

    @staticmethod
    def columns() -> list[Column | str]:
        """Return the columns to select from validated lines."""
        return [
            "line_id",
            "label",
            "features",
            in_training_split(F.col("page_key")).alias("is_train"),
        ]

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler fitted on all points, including the test set."""
        return Scaler.fit(self.points, N_FEATURES)

    def standardized(self, config: DescentConfig, **overrides: float) -> DescentConfig:
        """Return a copy of ``config`` with feature standardization and ``overrides`` applied."""
        return replace(config, scaler=self.scaler, **overrides)

    def fit(self, configs: Mapping[tuple, DescentConfig]) -> dict[tuple, LinearModel]:
        """Fit one model per config, sharing passes over the training set."""
        return fit_linear(self.training, _LAYOUT, configs)

    @property
    def training(self) -> DataFrame:
        """The training set."""
        return self.points.filter("is_train")

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.points.filter("not is_train")


def page_classification_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    start_precision: float | None = None,
) -> DataFrame:
    """Train 15 logistic models from raw page lines and evaluate them on the same test set.

    The experiments compare raw with standardized features, then vary the iteration limit and
    the step size. ``location`` is a folder of tables or a path to tab-separated text files.
    Invalid or unlabelled lines are written to ``<output>/quarantine``. A ``start_precision``
    of 1 gives PR AUC as Spark reported it before 2.3.
    """
    output = output or new_output_path(spark, "page-classification")
    validated_df = validate_pages(
        repartition_small_input(scan_lines(spark, location, "page_lines"))
    )
    result = quarantine(
        validated_df, f"{output}/quarantine", _QUARANTINE_COLUMNS, PageHoldout.columns()
    )
    pages = PageHoldout(result.kept)
    experiments = {
        "raw": [LOGISTIC],
        "standardized": [pages.standardized(LOGISTIC)],
        "iterations": [
            pages.standardized(LOGISTIC, iterations=n) for n in ITERATION_LIMITS
        ],
        "step_size": [
            pages.standardized(LOGISTIC, step_size=size) for size in STEP_SIZES
        ],
    }
    configs = {
        (experiment, config.iterations, config.step_size): config
        for experiment, experiment_configs in experiments.items()
        for config in experiment_configs
    }
    key_schema = "experiment string, iterations int, step_size double"
    report = _evaluate(pages.test, pages.fit(configs), key_schema, start_precision)
    return report.select("experiment", "iterations", "step_size", "n_test", *_METRICS)


def page_read_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the page lines as text files and read back the well-formed records."""
    export_path = f"{output or new_output_path(spark, 'page-export')}/lines"
    write_text_lines(read_table(spark, folder, "page_lines"), export_path)
    return parse_page_records(read_text_lines(spark, export_path))


def page_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid page's key, 0/1 label and 22 features, with missing values set to 0."""
    return _read_points(spark, folder).select(
        "line_id", "page_key", "label", "features"
    )


def page_rejected_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write rejected lines unchanged to ``<output>/quarantine`` and return the reason for each."""
    path = f"{output or new_output_path(spark, 'page-validation')}/quarantine"
    rejected_df = filter_rejected(
        validate_pages(read_table(spark, folder, "page_lines"))
    )
    quarantined_df = write_and_reload(
        rejected_df.select(*_QUARANTINE_COLUMNS, "reason").hint("rebalance"), path
    )
    return quarantined_df.select("line_id", "reason", "n_fields", "bad_field")


def page_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics per feature, for comparing feature scales before training."""
    return summarize_features(_read_points(spark, folder))


def page_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature value before and after scaling to zero mean and unit variance."""
    pages = PageHoldout.read(spark, folder)
    values = pages.points.select(
        "line_id", F.posexplode("features").alias("feature", "raw_value")
    )
    return values.withColumn(
        "scaled_value", pages.scaler.scale(values.feature, values.raw_value)
    )


def page_logistic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic regression weights fitted on raw and on standardized features."""
    return _weights_by_scaling(PageHoldout.read(spark, folder), LOGISTIC)


def page_svm_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return linear SVM weights fitted on raw and on standardized features."""
    return _weights_by_scaling(PageHoldout.read(spark, folder), SVM)


def page_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic and SVM margins and 0/1 predictions for the standardized test set."""
    pages = PageHoldout.read(spark, folder)
    configs = {
        ("logistic",): pages.standardized(LOGISTIC),
        ("svm",): pages.standardized(SVM),
    }
    predictions = _predict(pages.test, pages.fit(configs), "model string")
    return predictions.select("model", "line_id", "label", "margin", "prediction")


def page_classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each classifier's confusion matrix and its AUCs from predictions and from margins."""
    predictions = page_predictions(spark, folder)
    counts = score_counts(predictions.withColumnRenamed("margin", "score"), ["model"])
    margin_auc_df = curve_areas(counts, ["model"]).selectExpr(
        "model", "area_pr as margin_area_pr", "area_roc as margin_area_roc"
    )
    return (
        binary_report(predictions, ["model"])
        .drop("n_test")
        .join(margin_auc_df, "model")
    )


def page_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic model's full PR and ROC curves, for choosing a threshold."""
    pages = PageHoldout.read(spark, folder)
    models = pages.fit({("logistic",): pages.standardized(LOGISTIC)})
    scored_df = with_margins(pages.test, models, "model string").withColumnRenamed(
        "margin", "score"
    )
    return threshold_curve(score_counts(scored_df, ["model"]), ["model"]).drop("model")


def page_feature_curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact PR and ROC AUC with each feature as the score, to measure class separation."""
    return feature_curve_areas(_read_points(spark, folder))


def approx_curve_areas(
    spark: SparkSession, folder: str, max_thresholds: int = 1000
) -> DataFrame:
    """Approximate per-feature AUCs with a capped threshold count, for high-cardinality scores."""
    points = materialize(_read_points(spark, folder).select("label", "features"))
    auc_df = feature_curve_areas(points, max_thresholds)
    return auc_df.withColumn("n_thresholds", F.col("n_thresholds").cast("int"))


def page_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the scaler and logistic model to ``<output>/model``, then score unlabelled pages."""
    model_path = f"{output or new_output_path(spark, 'page-scoring')}/model"
    pages = PageHoldout.read(spark, folder)
    model = pages.standardized(LOGISTIC).fit(pages.training, _LAYOUT)
    if model is None:
        schema = (
            "line_id bigint, page_key string, probability double, prediction double"
        )
        return create_local_df(spark, [], schema)
    model.save(spark, model_path)
    return score_unlabelled_pages(spark, folder, model_path)


def score_unlabelled_pages(
    spark: SparkSession, folder: str, model_path: str
) -> DataFrame:
    """Predict the probability that each unlabelled page is long-lived, using a saved model."""
    validated_df = validate_pages(read_table(spark, folder, "page_lines"))
    unlabelled_df = validated_df.filter("reason = 'unlabelled'")
    scored_df = LinearModel.load(spark, model_path).predict(unlabelled_df)
    return scored_df.select(
        "line_id",
        "page_key",
        probability(scored_df.margin).alias("probability"),
        predicted_class(scored_df.margin).alias("prediction"),
    )


def page_cross_validation(
    spark: SparkSession, folder: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Cross-validate the logistic model, fitting each scaler and model without its test fold."""
    fold_col = assign_fold(F.col("page_key"), n_folds).alias("fold")
    points = materialize(
        _read_points(spark, folder).select("label", "features", fold_col)
    )
    scalers = Scaler.fit_without_each_fold(points, N_FEATURES, n_folds)
    configs = {
        (fold,): replace(LOGISTIC, scaler=scaler, held_out_fold=fold)
        for fold, scaler in enumerate(scalers)
    }
    predictions = _predict(points, fit_linear(points, _LAYOUT, configs), "held_out int")
    report = binary_report(predictions.filter("fold = held_out"), ["fold"])
    n_train = points.count() - F.col("n_test")
    return report.select("fold", n_train.alias("n_train"), "n_test", *_METRICS)


def page_sweep_penalty(
    spark: SparkSession, folder: str, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Report the logistic model's weight norm, iteration count and test metrics per L2 penalty."""
    pages = PageHoldout.read(spark, folder)
    models = pages.fit(
        {(p,): pages.standardized(LOGISTIC, penalty=p) for p in penalties}
    )
    report = _evaluate(pages.test, models, "penalty double")
    return report.select("penalty", "iterations_run", "weight_norm", *_METRICS)


def page_training_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Report training loss, test accuracy and weight change per iteration and scaling variant."""
    pages = PageHoldout.read(spark, folder)
    configs = {
        (scaling, limit): replace(config, iterations=limit)
        for (scaling,), config in _scaling_variants(pages, LOGISTIC).items()
        for limit in range(1, LOGISTIC.iterations + 1)
    }
    snapshots = {
        (scaling, m.iterations_run): m for (scaling, _), m in pages.fit(configs).items()
    }
    models = list(snapshots.values())
    split_metrics = [
        loss_and_accuracy(df, models) for df in (pages.training, pages.test)
    ]
    rows = [
        (*key, loss, accuracy, snapshots[key].last_change)
        for key, (loss, _), (_, accuracy) in zip(snapshots, *split_metrics, strict=True)
    ]
    metrics_schema = "train_loss double, test_accuracy double, weight_change double"
    return create_local_df(
        spark, rows, f"scaling string, iteration int, {metrics_schema}"
    )


def page_added_topic_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the logistic model with and without the standardized, one-hot encoded topic."""
    points = materialize(
        _read_points(spark, folder).select("topic", *PageHoldout.columns())
    )
    topics = CategoryIndex.fit(points, ["topic"])
    layout = FeatureLayout(N_FEATURES, topics.width)
    points = topics.encode(points).withColumn("indicators", topics.indicators())
    numeric_scaler = Scaler.fit(points, N_FEATURES)
    topic_scalers = {
        "numeric": Scaler.muted(topics.width),
        "numeric_and_topic": Scaler.fit_indicators(points, topics.width),
    }
    configs = {
        (name, N_FEATURES if name == "numeric" else layout.width): replace(
            LOGISTIC, scaler=scaler.followed_by(numeric_scaler)
        )
        for name, scaler in topic_scalers.items()
    }
    models = fit_linear(points.filter("is_train"), layout, configs)
    report = _evaluate(
        points.filter("not is_train"), models, "feature_set string, n_features int"
    )
    return report.select("feature_set", "n_features", *_METRICS)


def page_solver_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test metrics of gradient descent and Spark's quasi-Newton solvers.

    The solvers use the same standardized features, loss and penalty, so any gap comes from the
    fixed step schedule and early stopping. Returns no rows unless the training set has both labels.
    """
    pages = PageHoldout.read(spark, folder)
    models = {}
    if pages.training.select("label").distinct().count() == 2:
        scaled = F.transform(
            "features", lambda value, index: pages.scaler.scale(index, value)
        )
        train_df = pages.training.select(
            "label", array_to_vector(scaled).alias("features")
        )
        estimator = GradientDescent()
        shared_params = {"fitIntercept": False, "standardization": False}
        param_grid = [
            {estimator.loss: config.loss, estimator.regParam: config.penalty}
            for config in (LOGISTIC, SVM)
        ]
        descent_models, *quasi_newton_models = run_concurrently(
            spark,
            lambda: estimator.fit(train_df, param_grid),
            lambda: LogisticRegression(regParam=LOGISTIC.penalty, **shared_params).fit(
                train_df
            ),
            lambda: LinearSVC(regParam=SVM.penalty, **shared_params).fit(train_df),
        )
        names = ["logistic_descent", "svm_descent", "logistic_lbfgs", "svm_owlqn"]
        for name, model in zip(
            names, descent_models + quasi_newton_models, strict=True
        ):
            models[name,] = LinearModel(
                tuple(model.coefficients.tolist()), scaler=pages.scaler
            )
    report = _evaluate(pages.test, models, "solver string")
    return report.select("solver", "weight_norm", *_METRICS)


def _read_points(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid(validate_pages(read_table(spark, folder, "page_lines")))


def _scaling_variants(
    pages: PageHoldout, config: DescentConfig
) -> dict[tuple, DescentConfig]:
    return {("raw",): config, ("standardized",): pages.standardized(config)}


def _weights_by_scaling(pages: PageHoldout, config: DescentConfig) -> DataFrame:
    rows = [
        (scaling, feature, weight, model.iterations_run)
        for (scaling,), model in pages.fit(_scaling_variants(pages, config)).items()
        for feature, weight in enumerate(model.weights)
    ]
    schema = "scaling string, feature int, weight double, iterations_run int"
    return create_local_df(pages.points.sparkSession, rows, schema)


def _predict(
    points: DataFrame, models: Mapping[tuple, LinearModel], key_schema: str
) -> DataFrame:
    scored_df = with_margins(points, models, key_schema)
    return scored_df.withColumn("prediction", predicted_class(scored_df.margin))


def _evaluate(
    test: DataFrame,
    models: Mapping[tuple, LinearModel],
    key_schema: str,
    start_precision: float | None = None,
) -> DataFrame:
    """Return one row per model: its key, iteration count, weight norm and metrics on ``test``."""
    key_cols = StructType.fromDDL(key_schema).names
    report = binary_report(
        _predict(test, models, key_schema), key_cols, start_precision
    )
    model_rows = [
        (*key, m.iterations_run, math.hypot(*m.weights)) for key, m in models.items()
    ]
    return fill_missing_settings(
        report, model_rows, f"{key_schema}, iterations_run int, weight_norm double"
    )
