"""Check end-to-end reports against NumPy reference results computed from the cleaned rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitwright.functions.text import tokenize
from fitwright.plans import news, pages
from fitwright.sources.tables import scan_table
from tests.support import assert_same_rows, collect_sorted_rows


def hash_to_uniform(keys):
    return np.array(
        [
            int(hashlib.md5(f"123:{k}".encode()).hexdigest()[:8], 16) / 2**32
            for k in keys
        ]
    )


def compute_auc_metrics(scores, is_positive):
    thresholds = np.unique(scores)[::-1]
    tp, fp = (
        np.array([(mask & (scores >= t)).sum() for t in thresholds])
        for mask in (is_positive, ~is_positive)
    )
    recall = np.append(0, tp / tp[-1])
    precision = tp / (tp + fp)
    pr_auc = np.trapezoid(np.append(precision[0], precision), recall)
    return float(pr_auc), float(np.trapezoid(recall, np.append(0, fp / fp[-1])))


def standardize(x, x_fit):
    stds = x_fit.std(axis=0, ddof=1)
    has_variance = np.ptp(x_fit, axis=0) > 0
    return np.divide(x - x_fit.mean(axis=0), stds, np.zeros_like(x), where=has_variance)


def compute_logistic_metrics(x, y, train_mask, iterations=100, step_size=1.0):
    weights = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        errors = (
            1 / (1 + np.exp(np.minimum(-x[train_mask] @ weights, 700))) - y[train_mask]
        )
        update = step_size / t**0.5 * errors @ x[train_mask] / train_mask.sum()
        weights -= update
        if t > 1 and np.linalg.norm(update) < 0.001 * max(np.linalg.norm(weights), 1):
            break
    y_pred = x[~train_mask] @ weights > 0
    y_true = y[~train_mask] == 1
    return (
        len(y_true),
        float((y_pred == y_true).mean()),
        *compute_auc_metrics(y_pred, y_true),
    )


def predict_naive_bayes(articles, train_mask, idf_mask, width=10_000, smoothing=1.0):
    buckets, columns = np.unique(
        np.concatenate(articles.hashes) % width, return_inverse=True
    )
    tf = np.zeros((len(articles), len(buckets)))
    np.add.at(tf, (np.repeat(articles.index, articles.hashes.map(len)), columns), 1)
    x = tf * np.log((idf_mask.sum() + 1) / ((tf[idf_mask] > 0).sum(axis=0) + 1))
    classes, class_counts = np.unique(articles.label[train_mask], return_counts=True)
    sums = np.array(
        [x[train_mask & (articles.label == label)].sum(axis=0) for label in classes]
    )
    theta = np.log(
        (sums + smoothing) / (sums.sum(axis=1, keepdims=True) + width * smoothing)
    )
    scores = x[~train_mask] @ theta.T + np.log(class_counts + smoothing)
    return articles.label[~train_mask].to_numpy(), classes[scores.argmax(axis=1)]


@pytest.fixture(scope="module")
def points(spark, small_tables):
    lines_df = scan_table(spark, small_tables, "page_lines")
    cleaned_df = pages.page_labeled_points(spark, small_tables).select(
        "line_id", "label", "features"
    )
    points_pdf = cleaned_df.join(lines_df, "line_id").toPandas()
    keys = [line.strip().split("\t")[1].replace('"', "") for line in points_pdf.line]
    return (
        np.stack(points_pdf.features),
        points_pdf.label.to_numpy(),
        hash_to_uniform(keys),
    )


@pytest.fixture(scope="module")
def articles(spark, small_tables):
    lines = scan_table(spark, small_tables, "news_lines").collect()
    fields = [row.line.rstrip("\t").split("\t") for row in lines]
    category_codes = {"b": 0, "t": 1, "e": 2, "m": 3}
    rows = [(f[0], f[1], category_codes.get(f[4], -1)) for f in fields if len(f) >= 5]
    titles_df = spark.createDataFrame(rows, "key string, title string, label int")
    tokens = tokenize(titles_df.title)
    tokenized_df = titles_df.withColumns(
        {"tokens": tokens, "hashes": F.transform(tokens, lambda t: F.hash(t))}
    )
    return tokenized_df.toPandas().assign(draw=lambda pdf: hash_to_uniform(pdf.key))


def test_page_report(spark, small_tables, points):
    x, y, split_hash = points
    configs = [("standardized", 100, 1.0)]
    configs += [("iterations", n, 1.0) for n in (10, 50, 100, 200, 500, 800, 1000)]
    configs += [
        ("step_size", 100, step_size)
        for step_size in (0.001, 0.01, 0.1, 1.0, 10.0, 20.0)
    ]
    expected = [
        (
            *config,
            *compute_logistic_metrics(
                standardize(x, x), y, split_hash < 0.8, *config[1:]
            ),
        )
        for config in configs
    ]
    expected.append(
        ("raw", 100, 1.0, *compute_logistic_metrics(x, y, split_hash < 0.8))
    )
    assert_same_rows(
        collect_sorted_rows(pages.page_classification_job(spark, small_tables)),
        expected,
    )


def test_page_cross_validation(spark, small_tables, points):
    x, y, split_hash = points
    expected = []
    for fold in range(5):
        train_mask = np.floor(5 * split_hash) != fold
        expected.append(
            (
                fold,
                int(train_mask.sum()),
                *compute_logistic_metrics(standardize(x, x[train_mask]), y, train_mask),
            )
        )
    assert_same_rows(
        collect_sorted_rows(pages.page_cross_validation(spark, small_tables)), expected
    )


def test_news_report_with_legacy_auc(spark, small_tables, articles):
    expected = []
    for smoothing in (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0):
        train_mask = articles.draw < 0.8
        all_rows_mask = articles.draw < 1
        y_true, y_pred = predict_naive_bayes(
            articles, train_mask, all_rows_mask, smoothing=smoothing
        )
        n_correct = int((y_true == y_pred).sum())
        mse = float(((y_true - y_pred) ** 2).mean())
        metrics = (
            n_correct / len(y_true),
            mse,
            mse**0.5,
            compute_auc_metrics(y_true, y_pred > 0.5)[1],
        )
        expected.append((smoothing, len(y_true), n_correct, *metrics))
    assert_same_rows(
        collect_sorted_rows(news.news_classification_job(spark, small_tables)), expected
    )


def test_news_cross_validation(spark, small_tables, articles):
    expected = []
    for fold in range(5):
        train_mask = np.floor(5 * articles.draw) != fold
        y_true, y_pred = predict_naive_bayes(articles, train_mask, train_mask)
        n_correct = int((y_true == y_pred).sum())
        expected.append(
            (
                fold,
                int(train_mask.sum()),
                len(y_true),
                n_correct,
                n_correct / len(y_true),
            )
        )
    assert_same_rows(
        collect_sorted_rows(news.news_cross_validation(spark, small_tables)), expected
    )


def test_hash_width_sweep(spark, small_tables, articles):
    hash_by_token = dict(
        zip(
            np.concatenate(articles.tokens),
            np.concatenate(articles.hashes),
            strict=True,
        )
    )
    expected = []
    for width in (1000, 10_000, 100_000, 2**20):
        _, bucket_sizes = np.unique(
            np.array(list(hash_by_token.values())) % width, return_counts=True
        )
        y_true, y_pred = predict_naive_bayes(
            articles, articles.draw < 0.8, articles.draw < 1, width
        )
        n_correct = int((y_true == y_pred).sum())
        expected.append(
            (
                width,
                len(bucket_sizes),
                int((bucket_sizes > 1).sum()),
                len(y_true),
                n_correct,
                n_correct / len(y_true),
            )
        )
    assert_same_rows(
        collect_sorted_rows(news.news_sweep_hash_width(spark, small_tables)), expected
    )
