"""Check that every deterministic query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fitwright.plans import (
    analysis,
    analysis_sql,
    datasets,
    datasets_sql,
    news,
    news_sql,
    pages,
    pages_sql,
    rentals,
    rentals_sql,
    sentences,
    sentences_sql,
    vectors,
    vectors_sql,
)
from fitwright.streaming import news as news_streams
from fitwright.streaming import news_sql as news_streams_sql
from fitwright.streaming import pages as page_streams
from fitwright.streaming import rentals as rental_streams
from fitwright.streaming import rentals_sql as rental_streams_sql
from tests.odd_tables import (
    is_training_key,
    make_edge_case_tables,
    make_valid_tables,
    read_tables,
    write_tables,
)
from tests.support import assert_matches_sql, disable_broadcast

SQL_BY_QUERY = {
    pages.page_classification_job: pages_sql.CLASSIFICATION_REPORT,
    pages.page_read_records: pages_sql.RECORDS,
    pages.page_labeled_points: pages_sql.LABELED_POINTS,
    pages.page_rejected_lines: pages_sql.REJECTED_LINES,
    pages.page_feature_summary: pages_sql.FEATURE_SUMMARY,
    pages.page_standardized_features: pages_sql.STANDARDIZED_FEATURES,
    pages.page_logistic_weights: pages_sql.LOGISTIC_WEIGHTS,
    pages.page_svm_weights: pages_sql.SVM_WEIGHTS,
    pages.page_predictions: pages_sql.PREDICTIONS,
    pages.page_scoring: pages_sql.UNLABELLED_SCORES,
    pages.page_feature_curve_areas: pages_sql.FEATURE_CURVE_AREAS,
    pages.page_classifier_comparison: pages_sql.CLASSIFIER_COMPARISON,
    pages.page_threshold_curve: pages_sql.THRESHOLD_CURVE,
    pages.page_cross_validation: pages_sql.CROSS_VALIDATION,
    pages.page_sweep_penalty: pages_sql.PENALTY_SWEEP,
    pages.page_training_trace: pages_sql.TRAINING_TRACE,
    pages.page_added_topic_feature: pages_sql.ADDED_TOPIC_FEATURE,
    rentals.rental_scoring_job: rentals_sql.SCORED_REQUESTS,
    rentals.rental_read_records: rentals_sql.TYPED_RECORDS,
    rentals.rental_category_index: rentals_sql.CATEGORY_INDEX,
    rentals.rental_category_layout: rentals_sql.CATEGORY_LAYOUT,
    rentals.request_category_lookup: rentals_sql.REQUEST_CATEGORIES,
    rentals.rental_one_hot_features: rentals_sql.ONE_HOT_FEATURES,
    rentals.rental_raw_features: rentals_sql.RAW_FEATURES,
    rentals.rental_linear_weights: rentals_sql.LINEAR_WEIGHTS,
    rentals.rental_linear_predictions: rentals_sql.LINEAR_PREDICTIONS,
    rentals.rental_linear_errors: rentals_sql.LINEAR_ERRORS,
    rentals.rental_sweep_step_size: rentals_sql.STEP_SIZE_SWEEP,
    news.news_classification_job: news_sql.SMOOTHING_SWEEP,
    news.headline_labelling_job: news_sql.LABELLED_HEADLINES,
    news.news_read_titles: news_sql.TITLES,
    news.news_class_counts: news_sql.CLASS_COUNTS,
    news.news_category_codes: news_sql.CATEGORY_CODES,
    news.news_tokens: news_sql.TOKENS,
    news.news_hashed_tf: news_sql.HASHED_TF,
    news.news_idf_weights: news_sql.IDF_WEIGHTS,
    news.news_tfidf_features: news_sql.TFIDF_FEATURES,
    news.news_bayes_model: news_sql.BAYES_MODEL,
    news.news_bayes_predictions: news_sql.BAYES_PREDICTIONS,
    news.news_confusion_matrix: news_sql.CONFUSION_MATRIX,
    news.news_report_by_publisher: news_sql.REPORT_BY_PUBLISHER,
    news.news_cross_validation: news_sql.CROSS_VALIDATION,
    news.news_sweep_hash_width: news_sql.HASH_WIDTH_SWEEP,
    news.document_language_classifier: news_sql.DOCUMENT_LANGUAGES,
    news.clean_headlines: news_sql.CLEAN_HEADLINES,
    vectors.vector_nearest: vectors_sql.NEAREST_TO_FIRST,
    datasets.holdout_split: datasets_sql.HOLDOUT_SIDES,
    datasets.dataset_row_counts: datasets_sql.ROW_COUNTS,
    sentences.sentence_segmentation_job: sentences_sql.TAGGED_PATHS,
    sentences.segment_shortest_path: sentences_sql.SHORTEST_PATH,
    sentences.segment_n_shortest: sentences_sql.N_SHORTEST_PATHS,
    sentences.tag_places_and_orgs: sentences_sql.LISTED_NAMES,
    sentences.segment_word_counts: sentences_sql.WORD_COUNTS,
    sentences.segment_tfidf_features: sentences_sql.TFIDF_FEATURES,
    analysis.segment_word_pairs: analysis_sql.WORD_PAIRS,
    rental_streams.stream_rental_scoring: rental_streams_sql.REQUEST_SCORES,
    rental_streams.stream_rental_hourly_errors: rental_streams_sql.HOURLY_ERRORS,
    news_streams.stream_article_classes: news_streams_sql.ARTICLE_CLASSES,
    news_streams.stream_class_counts: news_streams_sql.HOURLY_CLASS_COUNTS,
    news_streams.stream_bayes_refresh: news_streams_sql.REFRESHED_MODEL,
    page_streams.stream_scaler_refresh: pages_sql.FEATURE_SUMMARY,
}

# These queries use a fallback path when a dictionary or model is too large to broadcast.
SIZE_SENSITIVE_QUERIES = [
    pages.page_added_topic_feature,
    rentals.rental_scoring_job,
    rentals.rental_linear_weights,
    rentals.request_category_lookup,
    news.news_category_codes,
    news.news_tfidf_features,
    news.news_bayes_predictions,
    news.news_cross_validation,
    news.headline_labelling_job,
    news.document_language_classifier,
    sentences.sentence_segmentation_job,
    news_streams.stream_class_counts,
]

# These queries must handle an empty training or test split.
HOLDOUT_SENSITIVE_QUERIES = [
    pages.page_classification_job,
    pages.page_classifier_comparison,
    pages.page_cross_validation,
    pages.page_training_trace,
    rentals.rental_linear_weights,
    rentals.rental_linear_errors,
    rentals.rental_sweep_step_size,
    news.news_classification_job,
    news.headline_labelling_job,
    news.news_bayes_model,
    news.news_bayes_predictions,
    news.news_cross_validation,
    news.news_sweep_hash_width,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def compare_queries_to_sql(spark, data_dir, queries):
    """Return a comparison future per query. Small jobs mostly wait, so run them concurrently."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in queries}


@pytest.fixture(scope="module")
def sample_with_odd_rows(small_tables, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sample"),
        make_edge_case_tables(read_tables(small_tables)),
    )


@pytest.fixture(scope="module", params=["sample_with_odd_rows", "empty_folder"])
def outcomes(request, spark):
    return compare_queries_to_sql(
        spark, request.getfixturevalue(request.param), SQL_BY_QUERY
    )


@pytest.fixture(
    scope="module", params=[True, False], ids=["training_only", "test_only"]
)
def one_sided_outcomes(request, spark, tmp_path_factory):
    keys = [key for key in range(60) if is_training_key(key) == request.param]
    data_dir = write_tables(
        tmp_path_factory.mktemp("one_sided"), make_valid_tables(keys)
    )
    return compare_queries_to_sql(spark, data_dir, HOLDOUT_SENSITIVE_QUERIES)


@pytest.fixture(scope="module")
def outcomes_without_broadcast(spark, odd_folder):
    with disable_broadcast(spark):
        return compare_queries_to_sql(spark, odd_folder, SIZE_SENSITIVE_QUERIES)


@parametrize_queries(SQL_BY_QUERY)
def test_result_matches_sql(outcomes, query):
    outcomes[query].result()


@parametrize_queries(HOLDOUT_SENSITIVE_QUERIES)
def test_result_matches_sql_with_empty_train_or_test_split(one_sided_outcomes, query):
    one_sided_outcomes[query].result()


@parametrize_queries(SIZE_SENSITIVE_QUERIES)
def test_result_matches_sql_with_broadcast_disabled(outcomes_without_broadcast, query):
    outcomes_without_broadcast[query].result()
