"""Predict hourly bicycle rentals from calendar and weather features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.draws import SEED, in_training_split
from fitwright.functions.errors import absolute_error, squared_error, squared_log_error
from fitwright.operators.binning import quantile_thresholds
from fitwright.operators.categories import CategoryIndex
from fitwright.operators.frames import preview, create_local_df, union_all
from fitwright.operators.gradients import FeatureLayout
from fitwright.operators.linear import (
    DescentConfig,
    LinearModel,
    fit_linear,
    with_margins,
)
from fitwright.operators.lookup import with_matrix_rows
from fitwright.operators.metrics import fill_missing_settings, regression_report
from fitwright.operators.sampling import sample_with_replacement
from fitwright.operators.trees import (
    NODE_SCHEMA,
    RegressionTree,
    TreeSettings,
    fit_trees,
)
from fitwright.sources.files import repartition_small_input, write_header_csv
from fitwright.sources.quarantine import filter_valid, quarantine
from fitwright.sources.rentals import (
    CATEGORIES,
    LABEL,
    MEASURES,
    validate_rentals,
    validate_requests,
    first_records,
)
from fitwright.sources.tables import read_table, scan_rentals, scan_table
from fitwright.storage import materialize, new_output_path, record_findings

LEAST_SQUARES = DescentConfig("squared", iterations=100, step_size=0.01, penalty=0.0)
TREES = {
    "tree_raw": TreeSettings("raw_features", max_depth=10, max_bins=8),
    "tree_one_hot": TreeSettings("one_hot_features", max_depth=10, max_bins=8),
}

# Hyperparameter values for the sweeps.
STEP_SIZES = (0.001, 0.01, 0.1, 1.0)
TREE_DEPTHS = (5, 8, 10, 12)
TREE_BINS = (8, 16, 32)

_ERROR_METRICS = ("mse", "rmse", "mae", "rmsle", "n_invalid")


@dataclass(frozen=True)
class DemandModel:
    """A linear model and the category index used to encode its features."""

    categories: CategoryIndex
    linear: LinearModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            CategoryIndex.load(spark, f"{path}/categories"),
            LinearModel.load(spark, path),
        )

    def save(self, path: str) -> None:
        """Save the category index and linear model to a new folder."""
        self.categories.save(f"{path}/categories")
        self.linear.save(self.categories.table.sparkSession, path)

    @property
    def is_trained(self) -> bool:
        """False if there were no training rows, which leaves all weights at 0."""
        return self.linear.iterations_run > 0

    def score(self, validated_df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add ``status``, ``actual`` and the prediction to the output of ``validate_requests``.

        The status is the rejection reason, ``unseen_category`` or ``ok``. Both ``actual`` and
        the prediction are null unless the status is ``ok``.
        """
        points = self.linear.predict(to_points(validated_df, self.categories))
        unseen_status = F.when(F.exists("indicators", F.isnull), "unseen_category")
        scored_df = points.withColumn(
            "status", F.coalesce("reason", unseen_status, F.lit("ok"))
        )
        is_ok = scored_df.status == "ok"
        output_cols = {
            "actual": F.when(is_ok, scored_df.label),
            name: F.when(is_ok, scored_df.margin),
        }
        return scored_df.withColumns(output_cols).drop("margin")


@dataclass(frozen=True)
class RentalHoldout:
    """Train/test split of rentals by record number, validated once and reused across fits."""

    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read and materialize the valid records from the ``rental_hours`` table."""
        return cls(materialize(_read_records(spark, folder).select(*cls.columns())))

    @staticmethod
    def columns() -> list[Column | str]:
        """Return the columns to select from validated records."""
        is_train = in_training_split(F.col("instant")).alias("is_train")
        return ["instant", *CATEGORIES, "raw_features", "measures", "label", is_train]

    @cached_property
    def categories(self) -> CategoryIndex:
        """The category index fitted on all records, including the test set."""
        return CategoryIndex.fit(self.records, CATEGORIES)

    @cached_property
    def points(self) -> DataFrame:
        """The records with every model's feature columns and the label copied to ``actual``."""
        one_hot = F.concat(self.categories.one_hot(), "measures")
        points = to_points(self.records, self.categories)
        return points.withColumns({"one_hot_features": one_hot, "actual": points.label})

    @property
    def training(self) -> DataFrame:
        """The training set."""
        return self.points.filter("is_train")

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.points.filter("not is_train")

    def fit_demand_model(self) -> DemandModel:
        """Fit the least-squares model with the default hyperparameters."""
        layout = build_feature_layout(self.categories)
        untrained_model = LinearModel((0.0,) * layout.width, layout.n_indicators)
        return DemandModel(
            self.categories, LEAST_SQUARES.fit(self.training, layout) or untrained_model
        )

    def fit_trees(self) -> dict[str, RegressionTree]:
        """Fit one regression tree on the raw features and one on the one-hot features."""
        return fit_trees(self.training, TREES)


def to_points(records: DataFrame, categories: CategoryIndex) -> DataFrame:
    """Add the sparse ``indicators`` and dense ``features`` columns used by linear models."""
    vector_cols = {"indicators": categories.indicators(), "features": F.col("measures")}
    unencoded_df = records.drop(*[f"{name}_idx" for name in CATEGORIES])
    return categories.encode(unencoded_df).withColumns(vector_cols)


def build_feature_layout(categories: CategoryIndex) -> FeatureLayout:
    """Build the feature vector layout: a one-hot block per category, then the numeric features."""
    return FeatureLayout(len(MEASURES), categories.width)


def compare_demand_models(records: DataFrame, output: str) -> DataFrame:
    """Run the :func:`rental_demand_job` pipeline on a DataFrame of raw records."""
    validated_df = validate_rentals(repartition_small_input(records))
    result = quarantine(
        validated_df, f"{output}/quarantine", records.columns, RentalHoldout.columns()
    )
    rentals = RentalHoldout(result.kept)
    linear_predictions = _linear_predictions(rentals)
    preview_df = linear_predictions.select("instant", "actual", "prediction").orderBy(
        "instant"
    )
    findings = {
        "n_records": result.count(),
        "first_records": preview(first_records(records, 5), 5),
        "predictions": preview(preview_df, 10),
    }
    record_findings(records.sparkSession, output, findings)

    trees = rentals.fit_trees()
    predictions = _stack_predictions(
        linear_predictions.withColumnRenamed("prediction", "linear_one_hot"), trees
    )
    n_train = max((tree.nodes[1].n_rows for tree in trees.values()), default=0)
    model_rows = [(name, n_train) for name in ["linear_one_hot", *trees] if n_train]
    report = regression_report(predictions, ["model"])
    return fill_missing_settings(report, model_rows, "model string, n_train bigint")


def rental_demand_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Train one linear and two tree regressors and evaluate them on the same test set.

    ``location`` is a folder of tables or a path to CSV files with a header; set ``multi_line`` if
    fields may contain line breaks. Invalid records are written to ``<output>/quarantine``.
    The row count, the first five records and ten linear predictions are logged and written to
    ``<output>/findings.json``.
    """
    records = scan_rentals(spark, location, multi_line)
    return compare_demand_models(
        records, output or new_output_path(spark, "rental-demand")
    )


def rental_scoring_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the linear model to ``<output>/model`` and score requests before and after reloading.

    ``prediction`` comes from the in-memory model and ``loaded_prediction`` from the reloaded one,
    to show that the saved model contains everything needed for serving.
    """
    model_path = f"{output or new_output_path(spark, 'rental-scoring')}/model"
    fitted_model = train_demand_model(spark, folder, model_path)
    scored_df = fitted_model.score(_read_requests(spark, folder))
    scored_df = DemandModel.load(spark, model_path).score(
        scored_df, "loaded_prediction"
    )
    return scored_df.select(
        "request_id", "status", "actual", "prediction", "loaded_prediction"
    )


def train_demand_model(
    spark: SparkSession, folder: str, model_path: str
) -> DemandModel:
    """Fit the linear model to ``rental_hours`` and save it."""
    model = RentalHoldout.read(spark, folder).fit_demand_model()
    model.save(model_path)
    return model


def score_requests(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Validate and score each distinct request with a saved model. No training data is read."""
    scored_df = DemandModel.load(spark, model_path).score(_read_requests(spark, folder))
    return scored_df.select("request_id", "status", "actual", "prediction")


def rental_read_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export ``rental_hours`` to CSV, read it back and return valid records with typed columns.

    Invalid records are written to ``<output>/quarantine``.
    """
    output = output or new_output_path(spark, "rental-export")
    write_header_csv(read_table(spark, folder, "rental_hours"), f"{output}/records")
    records = scan_rentals(spark, f"{output}/records", multi_line=True)
    measure_cols = [
        F.col("measures")[index].alias(name) for index, name in enumerate(MEASURES)
    ]
    output_cols = ["instant", *CATEGORIES, *measure_cols, F.col("label").alias(LABEL)]
    return quarantine(
        validate_rentals(records), f"{output}/quarantine", records.columns, output_cols
    ).kept


def rental_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Sample the raw records deterministically, with replacement, for data exploration."""
    records = scan_table(spark, folder, "rental_hours")
    return sample_with_replacement(records, "instant", fraction, seed)


def rental_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the eight categorical features. Values sort as strings, so '10' comes before '2'."""
    return CategoryIndex.fit(_read_records(spark, folder), CATEGORIES).table


def rental_category_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each categorical feature's cardinality and one-hot offset, plus the vector width."""
    categories = CategoryIndex.fit(_read_records(spark, folder), CATEGORIES)
    widths = {
        "category_width": categories.width,
        "vector_width": build_feature_layout(categories).width,
    }
    return categories.layout().withColumns(
        {name: F.lit(n) for name, n in widths.items()}
    )


def request_category_lookup(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Look up the index of each categorical value in each well-formed request.

    A value not seen in the rental records gets a null index, or fails the job if ``strict``.
    """
    categories = CategoryIndex.fit(_read_records(spark, folder), CATEGORIES)
    requests = _read_requests(spark, folder).filter(
        "reason is distinct from 'malformed'"
    )
    struct_exprs = [
        f"named_struct('feature', '{name}', 'value', {name}, 'idx', {name}_idx)"
        for name in CATEGORIES
    ]
    encoded_df = categories.encode(requests, strict)
    return encoded_df.select(
        "request_id", F.inline(F.array(*map(F.expr, struct_exprs)))
    )


def rental_one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each record as eight full one-hot blocks followed by its four numeric features."""
    points = RentalHoldout.read(spark, folder).points
    return points.selectExpr("instant", "label", "one_hot_features as features")


def rental_raw_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's twelve raw feature values, which trees can use without encoding."""
    return _read_records(spark, folder).selectExpr(
        "instant", "label", "raw_features as features"
    )


def approx_bin_thresholds(
    spark: SparkSession, folder: str, n_bins: int = 8
) -> DataFrame:
    """Compute equal-frequency bin thresholds for each raw feature of the training set."""
    train_df = _read_records(spark, folder).filter(in_training_split(F.col("instant")))
    points = train_df.selectExpr("raw_features as features")
    return quantile_thresholds(points, len(CATEGORIES) + len(MEASURES), n_bins)


def rental_linear_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the least-squares weight of each category value and numeric feature."""
    model = RentalHoldout.read(spark, folder).fit_demand_model()
    measure_rows = [
        (index, name, None)
        for index, name in enumerate(MEASURES, model.categories.width)
    ]
    positions = model.categories.positions().unionByName(
        create_local_df(
            spark, measure_rows, "position int, feature string, value string"
        )
    )
    weights = np.array(model.linear.weights)[:, None]
    weights_df = with_matrix_rows(positions, weights, {"weight": F.col("position")})
    return weights_df.filter(F.lit(model.is_trained)).withColumns(
        {
            "weight": F.col("weight")[0],
            "iterations_run": F.lit(model.linear.iterations_run),
        }
    )


def rental_linear_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's unclamped prediction and errors for each test record."""
    actual = F.col("actual")
    prediction = F.col("prediction")
    return _linear_predictions(RentalHoldout.read(spark, folder)).select(
        "instant",
        actual,
        prediction,
        absolute_error(actual, prediction).alias("absolute_error"),
        squared_error(actual, prediction).alias("squared_error"),
        squared_log_error(actual, prediction).alias("squared_log_error"),
    )


def rental_linear_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Report the linear model's test errors overall (``all``) and per category value."""
    predictions = _linear_predictions(RentalHoldout.read(spark, folder))
    unpivoted_df = predictions.unpivot(
        ["actual", "prediction"], list(CATEGORIES), "feature", "value"
    )
    overall_report = regression_report(predictions).selectExpr(
        "'all' feature", "'all' value", "*"
    )
    return overall_report.unionByName(
        regression_report(unpivoted_df, ["feature", "value"])
    )


def rental_sweep_step_size(
    spark: SparkSession, folder: str, step_sizes: Sequence[float] = STEP_SIZES
) -> DataFrame:
    """Report the linear model's iteration count and test errors per step size."""
    rentals = RentalHoldout.read(spark, folder)
    configs = {(size,): replace(LEAST_SQUARES, step_size=size) for size in step_sizes}
    models = fit_linear(
        rentals.training, build_feature_layout(rentals.categories), configs
    )
    scored_df = with_margins(rentals.test, models, "step_size double")
    report = regression_report(
        scored_df.withColumnRenamed("margin", "prediction"), ["step_size"]
    )
    model_rows = [(*key, model.iterations_run) for key, model in models.items()]
    return fill_missing_settings(
        report, model_rows, "step_size double, iterations_run int"
    )


def rental_tree_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return both trees' nodes. Node n has children 2n and 2n + 1; leaves have no feature."""
    trees = RentalHoldout.read(spark, folder).fit_trees()
    nodes = [
        (name, *node) for name, tree in trees.items() for node in tree.nodes.values()
    ]
    return create_local_df(spark, nodes, f"model string, {NODE_SCHEMA}")


def rental_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return both trees' predictions and the actual count for each test record."""
    rentals = RentalHoldout.read(spark, folder)
    if trees := rentals.fit_trees():
        return _stack_predictions(rentals.test, trees).select(
            "model", "instant", "actual", "prediction"
        )
    return create_local_df(
        spark, [], "model string, instant bigint, actual double, prediction double"
    )


def rental_sweep_tree_params(
    spark: SparkSession,
    folder: str,
    depths: Sequence[int] = TREE_DEPTHS,
    bin_counts: Sequence[int] = TREE_BINS,
) -> DataFrame:
    """Report the raw-feature tree's leaf count and train/test errors per depth and bin count.

    Only the deepest tree is trained for each bin count; shallower trees are truncations of it.
    """
    records = RentalHoldout.read(spark, folder).records.withColumn(
        "actual", F.col("label")
    )
    configs = {
        bins: TreeSettings("raw_features", max(depths), bins) for bins in bin_counts
    }
    trees = fit_trees(records.filter("is_train"), configs)
    schema = "max_depth int, max_bins int, is_train boolean, actual double, prediction double"
    empty_df = create_local_df(spark, [], schema)
    predictions = [
        tree.predict_at_depths(records, depths).withColumn("max_bins", F.lit(bins))
        for bins, tree in trees.items()
    ]
    predictions = union_all(
        df.select(empty_df.columns) for df in [empty_df, *predictions]
    )

    split_metrics = regression_report(
        predictions, ["max_depth", "max_bins", "is_train"]
    )
    report = split_metrics.groupBy("max_depth", "max_bins").agg(
        F.expr("max(rmse) filter (where is_train) as train_rmse"),
        *[
            F.expr(f"max({c}) filter (where not is_train) as {c}")
            for c in ["n_test", *_ERROR_METRICS]
        ],
    )
    leaf_counts = [
        (d, bins, tree.count_leaves(d)) for bins, tree in trees.items() for d in depths
    ]
    report = fill_missing_settings(
        report, leaf_counts, "max_depth int, max_bins int, n_leaves int"
    )
    return report.select(
        "max_depth", "max_bins", "n_test", "n_leaves", "train_rmse", *_ERROR_METRICS
    )


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid(validate_rentals(read_table(spark, folder, "rental_hours")))


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    requests = scan_table(spark, folder, "rental_requests").select(
        "request_id", "raw_record"
    )
    return validate_requests(requests.distinct())


def _linear_predictions(rentals: RentalHoldout) -> DataFrame:
    model = rentals.fit_demand_model()
    test = rentals.test.filter(F.lit(model.is_trained))
    return model.linear.predict(test).withColumnRenamed("margin", "prediction")


def _stack_predictions(
    test: DataFrame, trees: Mapping[str, RegressionTree]
) -> DataFrame:
    """Score the trees and unpivot to one row per point and model, including linear if present."""
    for name, tree in trees.items():
        test = tree.predict(test, name)
    prediction_cols = [
        name for name in ["linear_one_hot", *trees] if name in test.columns
    ]
    return test.unpivot(["instant", "actual"], prediction_cols, "model", "prediction")
