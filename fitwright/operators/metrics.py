"""Evaluation metrics. Each report is one aggregation, with partial sums before the shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.errors import absolute_error, squared_error, squared_log_error
from fitwright.operators.frames import create_local_df

ERROR_SUMS_SCHEMA = "n_test bigint, n_invalid bigint, sum_squared double, sum_absolute double, sum_log double"


def binary_report(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    start_precision: float | None = None,
) -> DataFrame:
    """Compute confusion counts, accuracy and PR/ROC AUC of a 0/1 ``prediction`` against ``label``.

    Hard predictions give curves with a single interior point, so the areas follow from the
    counts. They are null unless both labels occur. The precision-recall curve starts at
    ``start_precision`` if that is given, and otherwise at the precision of its first point.
    """
    predicted_positive = F.col("prediction") == 1
    actual_positive = F.col("label") == 1
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_test"),
        F.count_if(predicted_positive & actual_positive).alias("tp"),
        F.count_if(predicted_positive & ~actual_positive).alias("fp"),
        F.count_if(~predicted_positive & actual_positive).alias("fn"),
        F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
    )
    n_test, tp, fp, fn, tn = map(F.col, ["n_test", "tp", "fp", "fn", "tn"])
    has_both_labels = (tp + fn > 0) & (fp + tn > 0)
    recall = tp / (tp + fn)
    base_rate = (tp + fn) / n_test
    precision = F.coalesce(F.try_divide(tp, tp + fp), base_rate)
    pr_start = F.coalesce(F.lit(start_precision), precision)
    pr_recall = F.when(tp + fp > 0, recall).otherwise(1.0)
    area_pr = (
        pr_recall * (pr_start + precision) + (1 - pr_recall) * (precision + base_rate)
    ) / 2
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, n_test),
            "area_pr": F.when(has_both_labels, area_pr),
            "area_roc": F.when(has_both_labels, (recall + tn / (fp + tn)) / 2),
        }
    )


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each observed pair of ``label`` and ``prediction`` as ``n_rows``."""
    return predictions.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("n_rows")
    )


def multiclass_report(
    confusion: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, and the MSE and RMSE of the class indices, from confusion counts."""
    label, prediction, n_rows = map(F.col, ["label", "prediction", "n_rows"])
    n_test = _sum_or_zero(n_rows)
    n_correct = _sum_or_zero(F.when(label == prediction, n_rows))
    mse = F.try_divide(F.sum(n_rows * squared_error(label, prediction)), n_test)
    return confusion.groupBy(*group_cols).agg(
        n_test.alias("n_test"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_test).alias("accuracy"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def error_sums() -> list[Column]:
    """Return aggregates over ``actual`` and ``prediction`` that are additive across batches.

    Rows with a null prediction are not counted.
    """
    actual = F.col("actual")
    prediction = F.col("prediction")
    return [
        F.count(prediction).alias("n_test"),
        F.count_if(prediction.isNotNull() & (F.least(actual, prediction) <= -1)).alias(
            "n_invalid"
        ),
        F.sum(squared_error(actual, prediction)).alias("sum_squared"),
        F.sum(absolute_error(actual, prediction)).alias("sum_absolute"),
        F.sum(squared_log_error(actual, prediction)).alias("sum_log"),
    ]


def error_metrics() -> list[Column]:
    """Return ``n_test``, ``mse``, ``rmse``, ``mae``, ``rmsle`` and ``n_invalid`` columns.

    They are derived from :func:`error_sums`. The log error is undefined for values of -1 or less.
    Skipping such rows would understate the error, so they are counted in ``n_invalid`` and make
    ``rmsle`` null.
    """
    n_test = F.col("n_test")
    n_invalid = F.col("n_invalid")
    mse = F.try_divide("sum_squared", n_test)
    return [
        n_test,
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.try_divide("sum_absolute", n_test).alias("mae"),
        F.when(n_invalid == 0, F.sqrt(F.try_divide("sum_log", n_test))).alias("rmsle"),
        n_invalid,
    ]


def regression_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`error_metrics` of ``prediction`` against ``actual``."""
    return (
        predictions.groupBy(*group_cols)
        .agg(*error_sums())
        .select(*group_cols, *error_metrics())
    )


def fill_missing_settings(
    report: DataFrame, settings: Iterable[tuple], schema: str
) -> DataFrame:
    """Return one row per setting, left-joined to the metrics in ``report`` on shared columns.

    A setting with no test rows still appears, with counts of 0 and null metrics.
    """
    settings_df = create_local_df(report.sparkSession, settings, schema)
    join_keys = [name for name in settings_df.columns if name in report.columns]
    count_cols = [
        name
        for name, dtype in report.dtypes
        if dtype == "bigint" and name not in join_keys
    ]
    return settings_df.join(report, join_keys, "left").fillna(0, count_cols)


def _sum_or_zero(value: Column) -> Column:
    return F.zeroifnull(F.sum(value))
