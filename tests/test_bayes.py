import math

import numpy as np
import pytest
from pyspark.ml import classification, feature
from pyspark.ml.linalg import Vectors

from fitwright.operators.bayes import NaiveBayes, TermStatistics
from fitwright.operators.frames import create_local_df
from fitwright.operators.tfidf import term_frequencies, tfidf
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SCHEMA = "id int, label int, is_train boolean, buckets array<int>"

_rng = np.random.default_rng(5)
ROWS = [
    (i, i % 3, i % 5 > 0, sorted(_rng.integers(i % 3, i % 3 + 6, i % 9).tolist()))
    for i in range(90)
]


@pytest.fixture(scope="module")
def documents(spark):
    return create_local_df(spark, ROWS, SCHEMA)


def test_term_frequencies_do_not_shuffle(spark):
    rows = [(1, [0, 0, 4, 7, 7, 7]), (2, []), (3, None), (4, [9])]
    terms_df = term_frequencies(
        create_local_df(spark, rows, "id int, buckets array<int>")
    )
    assert collect_sorted_rows(terms_df) == [(1, 0, 2), (1, 4, 1), (1, 7, 3), (4, 9, 1)]
    assert "Exchange" not in get_physical_plan(terms_df)


def test_tfidf_matches_known_values(spark, either_way):
    rows = [(1, 0, True, [0, 1, 1]), (2, 0, False, [0]), (3, 0, True, [0])]
    documents = create_local_df(spark, rows, SCHEMA)
    idf = TermStatistics.of(documents, 3).idf
    assert_same_rows(
        collect_sorted_rows(idf),
        [(0, 3, 0.0), (1, 1, math.log(2)), (2, 0, math.log(4))],
    )
    weights_df = tfidf(documents.where("id = 1"), idf, 3).select("bucket", "weight")
    assert_same_rows(collect_sorted_rows(weights_df), [(0, 0.0), (1, 2 * math.log(2))])


def test_model_and_predictions_match_spark_ml(spark, documents, either_way):
    tf_rows = [
        (*row[:3], Vectors.dense(np.bincount(row[3], minlength=10))) for row in ROWS
    ]
    tf_df = spark.createDataFrame(tf_rows, ["id", "label", "is_train", "tf"])
    tfidf_df = (
        feature.IDF(inputCol="tf", outputCol="features").fit(tf_df).transform(tf_df)
    )
    reference_model = classification.NaiveBayes(smoothing=0.3).fit(
        tfidf_df.where("is_train")
    )

    model = NaiveBayes(TermStatistics.of(documents, 10), smoothing=0.3)
    parameters = model.parameters().orderBy("label", "bucket").toPandas()
    assert list(parameters.log_probability) == pytest.approx(
        reference_model.theta.toArray().ravel()
    )
    assert list(parameters.log_prior[::10]) == pytest.approx(
        reference_model.pi.toArray()
    )
    expected = [
        (row.id, int(row.prediction), float(max(row.rawPrediction)))
        for row in reference_model.transform(tfidf_df).collect()
    ]
    assert_same_rows(
        collect_sorted_rows(
            model.predict(documents).select("id", "prediction", "score")
        ),
        expected,
    )


def test_predict_handles_ties_and_empty_or_null_documents(spark, either_way):
    schema = "label string, is_train boolean, buckets array<int>"
    labelled_rows = [("𠀥", True, [0]), ("￮", True, [1]), ("absent", False, [2])]
    model = NaiveBayes(
        TermStatistics.of(create_local_df(spark, labelled_rows, schema), 3)
    )
    buckets = [[0], [0, 1], [2], [], None]
    input_df = create_local_df(spark, enumerate(buckets), "id int, buckets array<int>")
    predictions = model.predict(input_df).orderBy("id").collect()
    assert [row.prediction for row in predictions] == ["𠀥", "￮", "￮", "￮", None]
    assert (predictions[3].score, predictions[4].score) == (
        pytest.approx(math.log(0.5)),
        None,
    )


def test_loaded_model_preserves_predictions_and_supports_incremental_training(
    spark, documents, tmp_path
):
    initial_df = documents.where("label < 2 and id < 50")
    incremental_df = documents.where("label = 2 or id >= 50")
    fitted_model = NaiveBayes(TermStatistics.of(initial_df, 10), smoothing=0.5)
    fitted_model.save(str(tmp_path))
    loaded_model = NaiveBayes.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_model.predict(documents)) == collect_sorted_rows(
        fitted_model.predict(documents)
    )

    updated_params_df = NaiveBayes(
        loaded_model.statistics.including(incremental_df)
    ).parameters()
    full_fit_params_df = NaiveBayes(TermStatistics.of(documents, 10)).parameters()
    assert_same_rows(
        collect_sorted_rows(updated_params_df), collect_sorted_rows(full_fit_params_df)
    )
