import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fitwright.operators import curves, metrics
from fitwright.operators.frames import create_local_df
from fitwright.plans import pages
from tests.support import collect_sorted_rows, settings


def make_predictions_df(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return create_local_df(spark, rows, "label double, prediction double")


def test_binary_report_matches_known_values(spark):
    report = metrics.binary_report(make_predictions_df(spark, 3, 2, 1, 4)).first()
    assert tuple(report) == pytest.approx(
        (10, 3, 2, 1, 4, 0.7, 0.575, 0.708333), abs=1e-6
    )


@pytest.mark.parametrize(
    "counts", [(0, 0, 2, 3), (2, 3, 0, 0), (0, 2, 3, 0), (2, 0, 1, 0)]
)
def test_auc_from_confusion_counts_matches_auc_from_curves(spark, counts):
    df = make_predictions_df(spark, *counts)
    curve_auc_df = curves.curve_areas(
        curves.score_counts(df.toDF("label", "score")), bounded=True
    )
    auc_cols = ["area_pr", "area_roc"]
    assert collect_sorted_rows(
        metrics.binary_report(df).select(auc_cols)
    ) == collect_sorted_rows(curve_auc_df.select(auc_cols))


def test_auc_across_range_partitions_matches_spark_evaluator(spark):
    label = (F.rand(1) < 0.3).cast("double").alias("label")
    scored_df = (
        spark.range(5000)
        .select(label)
        .withColumn("score", F.round(F.randn(2) + label, 2))
    )
    scored_df = scored_df.checkpoint()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = curves.curve_areas(curves.score_counts(scored_df)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for auc, metric in [
        (actual.area_pr, "areaUnderPR"),
        (actual.area_roc, "areaUnderROC"),
    ]:
        assert auc == pytest.approx(
            evaluator.setMetricName(metric).evaluate(scored_df), rel=1e-10
        )


@pytest.mark.parametrize(
    ("cells", "area"), [((3, 2, 1, 4), 0.725), ((0, 0, 1, 3), 0.625)]
)
def test_precision_curve_can_start_at_one(spark, cells, area):
    predictions_df = make_predictions_df(spark, *cells)
    counts_df = curves.score_counts(predictions_df.toDF("label", "score"))
    auc_df = curves.curve_areas(counts_df, bounded=True, start_precision=1.0)
    assert auc_df.first().area_pr == pytest.approx(area)
    assert metrics.binary_report(
        predictions_df, start_precision=1.0
    ).first().area_pr == pytest.approx(area)


def test_threshold_curve_matches_known_values(spark):
    scored_df = create_local_df(
        spark, [(1, 3), (1, 2), (0, 2), (0, -1)], "label int, score double"
    )
    assert collect_sorted_rows(
        curves.threshold_curve(curves.score_counts(scored_df))
    ) == [
        (1, 3, 1, 0, 1, 0.5, 0),
        (2, 2, 2, 1, 2 / 3, 1, 0.5),
        (3, -1, 2, 2, 0.5, 1, 1),
    ]


def assert_auc_close(binned_df, exact_df):
    for actual, expected in zip(
        collect_sorted_rows(binned_df), collect_sorted_rows(exact_df), strict=True
    ):
        assert actual[1] <= 1000
        assert actual[2:] == pytest.approx(expected[2:], abs=0.005)


def test_binned_auc_approximates_exact_auc_on_edge_case_scores(spark):
    rng = np.random.default_rng(3)
    labels = rng.random(30_000) < 0.1
    noise = rng.normal(size=30_000)
    tied_scores = np.where(rng.random(30_000) < 0.5, 1.0, noise + labels)
    outlier_scores = np.where(labels & (noise > 2), 50 + noise, noise)
    scores = np.column_stack(
        [noise + 2 * labels, noise - labels, tied_scores, outlier_scores, 0 * noise]
    )
    rows = zip(labels.astype(int).tolist(), scores.tolist(), strict=True)
    points_df = create_local_df(spark, rows, "label int, features array<double>")
    points_df = points_df.repartition(4).checkpoint()
    assert_auc_close(
        curves.feature_curve_areas(points_df, 1000),
        curves.feature_curve_areas(points_df),
    )
    single_class_auc_df = curves.feature_curve_areas(
        points_df.filter("label = 0"), 1000
    )
    assert {row[2:] for row in collect_sorted_rows(single_class_auc_df)} == {
        (None, None)
    }


def test_binned_auc_approximates_exact_auc_with_sampled_bin_edges(spark):
    labels_df = spark.range(400_000).selectExpr("int(rand(1) < 0.6) as label")
    points_df = labels_df.selectExpr(
        "label", "array(randn(2) + label) as features"
    ).checkpoint()
    assert_auc_close(
        curves.feature_curve_areas(points_df, 1000),
        curves.feature_curve_areas(points_df),
    )


def test_binned_auc_approximates_exact_auc_on_pages(spark, medium_tables):
    binned_df = pages.approx_curve_areas(spark, medium_tables)
    assert_auc_close(binned_df, pages.page_feature_curve_areas(spark, medium_tables))


def test_regression_report_matches_known_values(spark):
    def compute_report(rows):
        df = create_local_df(spark, rows, "actual double, prediction double")
        return metrics.regression_report(df).first()

    rows = [(3, 1), (0, 1), (7, 7)]
    assert tuple(compute_report(rows)) == pytest.approx(
        (3, 1.666667, 1.290994, 1, 0.565952, 0), abs=1e-6
    )
    assert compute_report([*rows, (1, -2), (-1, 1)])[-2:] == (None, 2)
    assert tuple(compute_report([])) == (0, None, None, None, None, 0)


def test_multiclass_report_matches_known_values(spark):
    df = create_local_df(
        spark, [(0, 0), (0, 0), (3, -1), (2, 2)], "label int, prediction int"
    )
    report_df = metrics.multiclass_report(metrics.confusion_counts(df))
    assert collect_sorted_rows(report_df) == [(4, 3, 0.75, 4, 2)]
