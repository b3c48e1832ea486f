"""Feature statistics and standardization."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitwright.functions.arrays import array_literal

SUMMARY_SCHEMA = (
    "feature int, n_points bigint, mean double, variance double, "
    "min_value double, max_value double, n_nonzero bigint"
)


def summarize_features(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample variance, range and non-zero count per ``features`` element."""
    values = points.select(
        *group_cols, F.posexplode("features").alias("feature", "value")
    )
    summary = values.groupBy(*group_cols, "feature").agg(
        F.count("*").alias("n_points"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("value") != 0).alias("n_nonzero"),
    )
    return _correct_constant_features(summary)


def merge_summaries(summaries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge the summaries of a few disjoint sets of points into a summary of their union.

    Variances are pooled around the combined mean, which avoids the catastrophic cancellation of
    a raw sum of squares.
    """
    n_points, mean = F.col("n_points"), F.col("mean")
    feature_window = Window.partitionBy(*group_cols, "feature")
    pooled_mean = F.sum(n_points * mean).over(feature_window) / F.sum(n_points).over(
        feature_window
    )
    squared_deviations = (n_points - 1) * F.col("variance") + n_points * F.pow(
        mean - F.col("common"), 2
    )
    merged = (
        summaries.withColumn("common", pooled_mean)
        .groupBy(*group_cols, "feature")
        .agg(
            F.sum(n_points).alias("n_points"),
            F.max("common").alias("mean"),
            F.try_divide(F.sum(squared_deviations), F.sum(n_points) - 1).alias(
                "variance"
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("n_nonzero").alias("n_nonzero"),
        )
    )
    return _correct_constant_features(merged)


@dataclass(frozen=True)
class Scaler:
    """Centres features and divides them by their sample standard deviation.

    A constant feature has a standard deviation of 0 and is always scaled to 0.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, points: DataFrame, width: int) -> Self:
        """Fit to ``features``, an array column of ``width`` elements."""
        return cls.from_summary(summarize_features(points).collect(), width)

    @classmethod
    def fit_without_each_fold(
        cls, points: DataFrame, width: int, n_folds: int
    ) -> list[Self]:
        """Fit one scaler per held-out ``fold`` on the remaining folds, in a single pass."""
        other_folds = F.array_remove(
            F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("fold")
        )
        fold_summaries = summarize_features(points, ["fold"]).withColumn(
            "fold", F.explode(other_folds)
        )
        rows = merge_summaries(fold_summaries, ["fold"]).collect()
        return [
            cls.from_summary((row for row in rows if row.fold == fold), width)
            for fold in range(n_folds)
        ]

    @classmethod
    def fit_indicators(cls, points: DataFrame, width: int) -> Self:
        """Fit to sparse binary features, given as the active indices in ``indicators``."""
        n_points = points.count()
        index_counts = (
            points.select(F.explode("indicators").alias("at"))
            .groupBy("at")
            .count()
            .toArrow()
        )
        counts = np.bincount(
            index_counts["at"].to_numpy(), index_counts["count"].to_numpy(), width
        )
        means = counts / max(n_points, 1)
        deviations = np.sqrt(means * (1 - means) * n_points / max(n_points - 1, 1))
        return cls(tuple(means.tolist()), tuple(deviations.tolist()))

    @classmethod
    def from_summary(cls, summary: Iterable[Row], width: int) -> Self:
        """Build a scaler from the rows returned by :func:`summarize_features`."""
        means, deviations = [0.0] * width, [0.0] * width
        for row in summary:
            means[row.feature], deviations[row.feature] = row.mean, math.sqrt(
                row.variance
            )
        return cls(tuple(means), tuple(deviations))

    @classmethod
    def muted(cls, width: int) -> Self:
        """Return a scaler that maps all features to 0, which excludes them from a model."""
        return cls.from_summary([], width)

    def followed_by(self, other: Self) -> Self:
        """Return a scaler that concatenates this scaler's features with those of ``other``."""
        return type(self)(self.means + other.means, self.deviations + other.deviations)

    def scale(self, feature_idx: Column, value: Column) -> Column:
        """Standardize ``value`` using the statistics of the feature at ``feature_idx``."""
        mean = array_literal(self.means, "array<double>")[feature_idx]
        deviation = array_literal(self.deviations, "array<double>")[feature_idx]
        return F.when(deviation > 0, (value - mean) / deviation).otherwise(0.0)


def _correct_constant_features(summary: DataFrame) -> DataFrame:
    """Set the exact mean and variance for constant features, removing floating-point error."""
    is_constant = F.col("min_value") == F.col("max_value")
    return summary.withColumns(
        {
            "mean": F.when(is_constant, F.col("min_value")).otherwise(F.col("mean")),
            "variance": F.when(is_constant, 0.0).otherwise(F.col("variance")),
        }
    )
