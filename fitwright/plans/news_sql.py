"""DuckDB reference queries for :mod:`fitwright.plans.news`."""

from fitwright.plans.common_sql import (
    curve_areas,
    draw,
    build_query,
    split_fields,
    token_hashes,
)


def _tokenize(text: str) -> str:
    cleaned = "replace(replace(lower(piece), ',', ''), '''', '')"
    return f"""list_transform({split_fields(text, "' '")}, lambda piece: {cleaned})"""


def _class_name(label: str) -> str:
    names = ["unknown", "business", "science and technology", "entertainment", "health"]
    return f"{names}[{label} + 2]"


ARTICLES = f"""
articles AS MATERIALIZED (
    SELECT line_id, publisher, f[1] AS article_key, f[2] AS title, nullif(f[6], '') AS story,
        coalesce(list_position(['b', 't', 'e', 'm'], f[5]), 0) - 1 AS label,
        {_tokenize("f[2]")} AS tokens, {draw("f[1]")} AS draw
    FROM (SELECT *, {split_fields("line", "chr(9)")} AS f FROM news_lines) WHERE len(f) >= 5
)"""

# Requires fits(fit, n_buckets, smoothing) and docs(fit, id, label, tokens, side), where side is
# 'train', 'test' (included in the IDF) or 'unseen' (excluded from the IDF).
_NAIVE_BAYES = f"""
occurrences AS (SELECT fit, id, label, side, unnest(tokens) AS token FROM docs),
{token_hashes("occurrences")},
hashed AS (
    SELECT *, ((hash % n_buckets + n_buckets) % n_buckets)::INTEGER AS bucket
    FROM occurrences JOIN hashes USING (token) JOIN fits USING (fit)
),
terms AS MATERIALIZED (
    SELECT fit, id, label, side, bucket, count(*)::INTEGER AS tf FROM hashed GROUP BY ALL
),
idfs AS MATERIALIZED (
    SELECT fit, bucket, coalesce(n, 0) AS doc_freq,
        ln((coalesce(n_docs, 0) + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT fit, unnest(range(n_buckets))::INTEGER AS bucket FROM fits)
    LEFT JOIN (SELECT fit, count(*) AS n_docs FROM docs WHERE side <> 'unseen' GROUP BY fit)
        USING (fit)
    LEFT JOIN (SELECT fit, bucket, count(*) AS n FROM terms WHERE side <> 'unseen' GROUP BY ALL)
        USING (fit, bucket)
),
weights AS MATERIALIZED (SELECT *, tf * idf AS weight FROM terms JOIN idfs USING (fit, bucket)),
classes AS (
    SELECT fit, label, n_buckets, smoothing, count(*) AS n_articles,
        ln((count(*) + smoothing) / sum(count(*) + smoothing) OVER (PARTITION BY fit)) AS log_prior
    FROM docs JOIN fits USING (fit) WHERE side = 'train' GROUP BY fit, label, n_buckets, smoothing
),
class_weights AS (
    SELECT fit, label, bucket, sum(weight) AS w FROM weights WHERE side = 'train' GROUP BY ALL
),
model AS (
    SELECT fit, label, bucket, n_articles, idf, log_prior,
        ln((coalesce(w, 0) + smoothing) / (coalesce(total, 0) + n_buckets * smoothing))
            AS log_probability
    FROM classes JOIN idfs USING (fit)
    LEFT JOIN (SELECT fit, label, sum(w) AS total FROM class_weights GROUP BY ALL)
        USING (fit, label)
    LEFT JOIN class_weights USING (fit, label, bucket)
),
evidence AS (
    SELECT fit, id, side, model.label AS prediction, sum(weight * log_probability) AS amount
    FROM weights JOIN model USING (fit, bucket) WHERE side <> 'train' GROUP BY ALL
),
predictions AS (
    SELECT fit, id, side, label, prediction, log_prior + coalesce(amount, 0) AS score
    FROM docs JOIN (SELECT fit, label AS prediction, log_prior FROM classes) USING (fit)
    LEFT JOIN evidence USING (fit, id, side, prediction)
    WHERE side <> 'train'
    QUALIFY row_number() OVER (PARTITION BY fit, id, side ORDER BY score DESC, prediction) = 1
)"""

_ONE_FIT = "fits AS (SELECT 0 AS fit, 10000 AS n_buckets, 1::DOUBLE AS smoothing)"
_HOLDOUT_DOCS = """
    SELECT fit, line_id AS id, label, tokens, if(draw < 0.8, 'train', 'test') AS side
    FROM fits, articles"""
_ACCURACY = """
    count(id) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_test, 0) AS accuracy"""
_SQUARED_ERRORS = "avg((label - prediction) ** 2) AS mse, sqrt(mse) AS rmse"


def _build_classifier_ctes(fits_cte: str = _ONE_FIT, docs: str = _HOLDOUT_DOCS) -> str:
    return f"{ARTICLES}, {fits_cte}, docs AS MATERIALIZED ({docs}), {_NAIVE_BAYES}"


_FEED_DOCS = f"""{_HOLDOUT_DOCS}
    UNION ALL
    SELECT DISTINCT 0, message_id, NULL, {_tokenize("title")}, 'unseen'
    FROM headline_feed WHERE title IS NOT NULL"""

HEADLINES = f"""{_build_classifier_ctes(docs=_FEED_DOCS)},
headlines AS (
    SELECT feed.*, prediction, {_class_name("prediction")} AS class_name
    FROM (SELECT DISTINCT * FROM headline_feed) AS feed
    LEFT JOIN (SELECT * FROM predictions WHERE side = 'unseen') ON id = message_id
)"""

CLASSIFIER = _build_classifier_ctes()

TITLES = build_query(ARTICLES, "SELECT article_key, title, label FROM articles")

TOKENS = build_query(ARTICLES, "SELECT line_id, tokens FROM articles")

CLASS_COUNTS = build_query(
    ARTICLES,
    f"""
SELECT label, {_class_name("label")} AS class_name, count(*) AS n_articles,
    count(*) FILTER (draw < 0.8) AS n_train, count(*) FILTER (draw >= 0.8) AS n_test,
    count(*) / sum(count(*)) OVER () AS share
FROM articles GROUP BY label""",
)

CATEGORY_CODES = build_query(
    ARTICLES,
    """
SELECT line_id,
    if(story <> '', dense_rank() OVER (ORDER BY story) - 1, NULL) AS story_idx,
    if(publisher <> '', dense_rank() OVER (ORDER BY nullif(publisher, '')) - 1, NULL)
        AS publisher_idx
FROM articles""",
)

HASHED_TF = build_query(CLASSIFIER, "SELECT id AS line_id, bucket, tf FROM terms")

IDF_WEIGHTS = build_query(CLASSIFIER, "SELECT bucket, doc_freq, idf FROM idfs")

TFIDF_FEATURES = build_query(
    CLASSIFIER, "SELECT id AS line_id, bucket, label, weight FROM weights"
)

BAYES_MODEL = build_query(
    CLASSIFIER,
    "SELECT label, bucket, n_articles, log_prior, log_probability FROM model",
)

BAYES_PREDICTIONS = build_query(
    CLASSIFIER,
    """
SELECT id AS line_id, label, prediction, score, label - prediction AS difference
FROM predictions""",
)

CONFUSION_MATRIX = build_query(
    CLASSIFIER,
    """
SELECT label, prediction, count(*) AS n_articles,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share_of_prediction
FROM predictions GROUP BY label, prediction""",
)

REPORT_BY_PUBLISHER = build_query(
    CLASSIFIER,
    f"""
SELECT publisher, {_ACCURACY}, {_SQUARED_ERRORS}
FROM predictions JOIN news_lines ON id = line_id GROUP BY publisher""",
)

SMOOTHING_SWEEP = build_query(
    _build_classifier_ctes("""fits AS (
        SELECT unnest([0.0001, 0.001, 0.01, 0.1, 1, 10])::DOUBLE AS fit, 10000 AS n_buckets,
            fit AS smoothing
    )"""),
    curve_areas(
        "areas", "SELECT fit, label, (prediction > 0.5)::INTEGER FROM predictions"
    ),
    f"""
SELECT fit AS smoothing, {_ACCURACY}, {_SQUARED_ERRORS}, any_value(area_roc) AS legacy_auc
FROM (SELECT DISTINCT fit FROM classes)
LEFT JOIN predictions USING (fit) LEFT JOIN areas USING (fit)
GROUP BY fit""",
)

HASH_WIDTH_SWEEP = build_query(
    _build_classifier_ctes("""fits AS (
        SELECT unnest([1000, 10000, 100000, 1048576]) AS fit, fit AS n_buckets, 1.0 AS smoothing
    )"""),
    f"""
SELECT fit AS n_buckets, coalesce(any_value(n_used), 0) AS n_used,
    coalesce(any_value(n_shared), 0) AS n_shared, {_ACCURACY}
FROM fits LEFT JOIN (SELECT fit, id FROM docs WHERE side = 'test') USING (fit)
LEFT JOIN predictions USING (fit, id) LEFT JOIN (
    SELECT fit, count(*) AS n_used, count(*) FILTER (n_tokens > 1) AS n_shared
    FROM (SELECT fit, count(DISTINCT token) AS n_tokens FROM hashed GROUP BY fit, bucket)
    GROUP BY fit
) USING (fit)
GROUP BY fit""",
)

CROSS_VALIDATION = build_query(
    _build_classifier_ctes(
        "fits AS (SELECT unnest(range(5))::INTEGER AS fit, 10000 AS n_buckets, 1.0 AS smoothing)",
        """
    SELECT fit, line_id AS id, label, tokens, if(floor(5 * draw) = fit, 'unseen', 'train') AS side
    FROM fits, articles""",
    ),
    f"""
SELECT fit AS fold, (SELECT count(*) FROM articles) - count(*) AS n_train, {_ACCURACY}
FROM predictions GROUP BY fit""",
)

LABELLED_HEADLINES = build_query(
    HEADLINES, "SELECT message_id, article_id, prediction, class_name FROM headlines"
)

CLEAN_HEADLINES = """
SELECT message_id, regexp_replace(title, '-$', '') AS clean_title FROM headline_feed"""

DOCUMENT_LANGUAGES = build_query(
    _ONE_FIT,
    f"""
docs AS MATERIALIZED (
    SELECT 0 AS fit, doc_id AS id, lang AS label, {_tokenize("text")} AS tokens,
        if({draw("doc_id")} < 0.8, 'train', 'test') AS side
    FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL
)""",
    _NAIVE_BAYES,
    "SELECT id AS doc_id, label AS lang, prediction AS predicted_lang FROM predictions",
)
