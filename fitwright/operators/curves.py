"""Precision-recall and ROC curves of continuous scores, and the areas under them."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.arrays import array_literal
from fitwright.operators.binning import bin_indices
from fitwright.operators.ranking import add_running_totals


def score_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``positives`` (``label`` 1) and ``negatives`` for each distinct ``score``."""
    is_positive = F.col("label") == 1
    return scored.groupBy(*group_cols, "score").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def threshold_curve(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute a PR and ROC point per row of :func:`score_counts`, ranked by descending score."""
    totals = add_running_totals(
        counts.withColumn("one", F.lit(1)),
        group_cols,
        F.desc("score"),
        ["one", "positives", "negatives"],
    )
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return totals.select(
        *group_cols,
        F.col("running_one").alias("rank"),
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, "total_positives").alias("recall"),
        F.try_divide(fp, "total_negatives").alias("false_positive_rate"),
    )


def curve_areas(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    bounded: bool = False,
    start_precision: float | None = None,
) -> DataFrame:
    """Compute ``n_thresholds``, ``area_pr`` and ``area_roc`` from :func:`score_counts`.

    Areas use the trapezoidal rule. The ROC curve starts at the origin, and the PR curve at
    recall 0 with the precision of the highest threshold; set ``start_precision`` to 1 to match
    Spark before 2.3. Both areas are null unless both labels are present. ``bounded`` assumes
    that each group has few distinct scores, which allows a simpler query plan.
    """
    totals = add_running_totals(
        counts, group_cols, F.desc("score"), ["positives", "negatives"], bounded
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    precision = tp / (tp + fp)
    prev_precision = F.try_divide(tp - positives, tp + fp - positives - negatives)
    prev_precision = F.coalesce(prev_precision, F.lit(start_precision), precision)
    pr_trapezoid = positives * (precision + prev_precision) / 2
    roc_trapezoid = negatives * (tp - positives / 2)
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    has_both_labels = (n_positive > 0) & (n_negative > 0)
    return totals.groupBy(*group_cols).agg(
        F.count("*").alias("n_thresholds"),
        F.when(has_both_labels, F.sum(pr_trapezoid) / n_positive).alias("area_pr"),
        F.when(has_both_labels, F.sum(roc_trapezoid) / n_positive / n_negative).alias(
            "area_roc"
        ),
    )


def feature_curve_areas(
    points: DataFrame, max_thresholds: int | None = None
) -> DataFrame:
    """Compute :func:`curve_areas` per ``feature``, using each ``features`` element as the score.

    If ``max_thresholds`` is set, scores are binned first so that the shuffle size does not grow
    with the data. The approximation error is then at most about ``5 / max_thresholds``.
    """
    if max_thresholds is not None:
        points = _bin_features(points, max_thresholds)
    counts = score_counts(_explode_feature_scores(points), ["feature"])
    return curve_areas(counts, ["feature"], bounded=max_thresholds is not None)


def _explode_feature_scores(points: DataFrame) -> DataFrame:
    return points.select("label", F.posexplode("features").alias("feature", "score"))


def _bin_features(points: DataFrame, max_bins: int) -> DataFrame:
    """Replace feature values with bin indices, using quantiles of the positive class as edges.

    Both areas are integrals over recall, which these edges divide evenly. Each quantile value
    gets its own bin, so a heavily tied score is never merged with adjacent scores. The quantiles
    come from a mergeable sketch of all positives.
    """
    if max_bins < 5:
        raise ValueError(f"At least 5 thresholds are needed, not {max_bins}.")
    n_quantiles = (max_bins - 1) // 2
    probs = array_literal(np.linspace(0, 1, n_quantiles).tolist(), "array<double>")
    quantiles = (
        _explode_feature_scores(points.filter("label = 1"))
        .groupBy("feature")
        .agg(F.percentile_approx("score", probs, 5 * max_bins))
    )
    edges = {
        feature: np.union1d(np.nextafter(values, -np.inf), values)
        for feature, values in quantiles.collect()
    }
    return points.select("label", bin_indices("features", edges).alias("features"))
