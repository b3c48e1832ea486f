"""DuckDB SQL equivalents of the queries in :mod:`fitwright.plans.pages`."""

from fitwright.plans.common_sql import (
    GRADIENT_DESCENT,
    curve_areas,
    draw,
    number,
    build_query,
)

PAGES = rf"""
page_fields AS (
    SELECT line_id, trimmed = '' AS is_blank, string_split(replace(trimmed, '"', ''), chr(9)) AS f
    FROM (
        SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
        FROM page_lines
    )
),
checked_pages AS (
    SELECT *, list_position(list_transform(x, lambda v: v IS NULL), true) AS first_bad,
        CASE
            WHEN is_blank THEN 'blank'
            WHEN len(f) <> 27 THEN 'field_count'
            WHEN list_count(x) < 22 THEN 'bad_feature'
            WHEN f[27] = '?' THEN 'unlabelled'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
        END AS reason
    FROM (
        SELECT *, f[2] AS page_key, f[4] AS topic, {number("f[27]")} AS label,
            list_transform(f[5:26], lambda v: if(v = '?', 0, {number("v")})) AS x
        FROM page_fields
    )
),
points AS MATERIALIZED (
    SELECT line_id, page_key, topic, label, x, {draw("page_key")} AS draw
    FROM checked_pages WHERE reason IS NULL
),
cells AS (
    SELECT line_id, label, (generate_subscripts(x, 1) - 1)::INTEGER AS feature, unnest(x) AS v
    FROM points
)"""

_SCALE = "list_transform(x, lambda v, j: if(sd[j] > 0, (v - mean[j]) / sd[j], 0))"

_HOLDOUT = """
examples AS (
    SELECT fit, line_id, label, x, draw < 0.8 AS is_train, true AS scales FROM fits, points
)"""

_FOLDS = """
examples AS (
    SELECT fit, line_id, label, x, floor(5 * draw) <> fit AS is_train, is_train AS scales
    FROM fits, points
)"""

_WITH_TOPICS = """
examples AS (
    SELECT fit, line_id, label, draw < 0.8 AS is_train, true AS scales,
        if(fit = 'numeric', x, x || list_transform(topics, lambda t: (t = topic)::DOUBLE)) AS x
    FROM fits, points, (SELECT list(DISTINCT topic ORDER BY topic) AS topics FROM points)
)"""

_FIT_AND_TEST = f"""
scalers AS (
    SELECT fit, list(mean ORDER BY j) AS mean, list(sd ORDER BY j) AS sd
    FROM (
        SELECT fit, j, avg(v) AS mean, if(min(v) = max(v), 0, stddev_samp(v)) AS sd
        FROM (SELECT fit, generate_subscripts(x, 1) AS j, unnest(x) AS v FROM examples WHERE scales)
        GROUP BY fit, j
    )
    GROUP BY fit
),
inputs AS MATERIALIZED (
    SELECT fit, line_id, label, is_train, if(standardized, {_SCALE}, x) AS x
    FROM examples JOIN scalers USING (fit) JOIN fits USING (fit)
),
training AS MATERIALIZED (SELECT fit, label, x FROM inputs WHERE is_train),
{GRADIENT_DESCENT},
predictions AS (
    SELECT fit, line_id, label, list_inner_product(w, x) AS margin,
        (margin > 0)::DOUBLE AS prediction
    FROM inputs JOIN fitted USING (fit) WHERE NOT is_train
),
{curve_areas("areas", "SELECT fit, prediction, label FROM predictions")},
figures AS (
    SELECT fit, iterations_run, w, coalesce(n, 0) AS n_test, accuracy, area_pr, area_roc
    FROM fitted LEFT JOIN areas USING (fit) LEFT JOIN (
        SELECT fit, count(*) AS n, avg((prediction = label)::DOUBLE) AS accuracy
        FROM predictions GROUP BY fit
    ) USING (fit)
)"""


def _build_experiment_query(
    configs_sql: str, *query_parts: str, examples: str = _HOLDOUT
) -> str:
    columns = "fit, loss, standardized, iterations, step_size, penalty"
    projection = (
        "* REPLACE (step_size::DOUBLE AS step_size, penalty::DOUBLE AS penalty)"
    )
    configs_cte = (
        f"fits AS (SELECT {projection} FROM ({configs_sql}) AS settings({columns}))"
    )
    return build_query(PAGES, configs_cte, examples, _FIT_AND_TEST, *query_parts)


def _scaling_variants(loss: str, penalty: float) -> str:
    return f"""VALUES ('raw', '{loss}', false, 100, 1, {penalty}),
        ('standardized', '{loss}', true, 100, 1, {penalty})"""


_LOGISTIC = "VALUES ('logistic', 'logistic', true, 100, 1, 0)"
_BOTH_MODELS = f"{_LOGISTIC}, ('svm', 'hinge', true, 100, 1, 0.01)"
_WEIGHTS = """
SELECT fit AS scaling, (generate_subscripts(w, 1) - 1)::INTEGER AS feature, unnest(w) AS weight,
    iterations_run
FROM fitted"""

RECORDS = build_query(
    PAGES,
    """
SELECT f[1] AS url, f[2] AS page_key, f[3] AS content, f[4] AS topic, f[5:26] AS feature_texts,
    f[27] AS label_text
FROM page_fields WHERE len(f) = 27""",
)

LABELED_POINTS = build_query(
    PAGES, "SELECT line_id, page_key, label, x AS features FROM points"
)

REJECTED_LINES = build_query(
    PAGES,
    """
SELECT line_id, reason, if(is_blank, 0, len(f))::INTEGER AS n_fields,
    if(len(f) = 27, coalesce(first_bad + 3, 26), NULL)::INTEGER AS bad_field
FROM checked_pages WHERE reason IS NOT NULL""",
)

FEATURE_SUMMARY = build_query(
    PAGES,
    """
SELECT feature, count(*) AS n_points, avg(v) AS mean,
    if(min(v) = max(v), 0, var_samp(v)) AS variance, min(v) AS min_value, max(v) AS max_value,
    count(*) FILTER (v <> 0) AS n_nonzero
FROM cells GROUP BY feature""",
)

STANDARDIZED_FEATURES = build_query(
    PAGES,
    """
SELECT line_id, feature, v AS raw_value, if(varies, (v - mean) / sd, 0) AS scaled_value
FROM cells JOIN (
    SELECT feature, avg(v) AS mean, stddev_samp(v) AS sd, min(v) < max(v) AS varies
    FROM cells GROUP BY feature
) USING (feature)""",
)

FEATURE_CURVE_AREAS = build_query(
    PAGES,
    curve_areas("areas", "SELECT feature, v, label FROM cells"),
    "SELECT fit AS feature, n_thresholds, area_pr, area_roc FROM areas",
)

LOGISTIC_WEIGHTS = _build_experiment_query(_scaling_variants("logistic", 0), _WEIGHTS)

SVM_WEIGHTS = _build_experiment_query(_scaling_variants("hinge", 0.01), _WEIGHTS)

PREDICTIONS = _build_experiment_query(
    _BOTH_MODELS,
    "SELECT fit AS model, line_id, label, margin, prediction FROM predictions",
)

CLASSIFIER_COMPARISON = _build_experiment_query(
    _BOTH_MODELS,
    curve_areas("by_margin", "SELECT fit, margin, label FROM predictions"),
    """
SELECT fit AS model, tp, fp, fn, tn, accuracy, figures.area_pr, figures.area_roc,
    by_margin.area_pr AS margin_area_pr, by_margin.area_roc AS margin_area_roc
FROM figures JOIN by_margin USING (fit) JOIN (
    SELECT fit,
        count(*) FILTER (prediction = 1 AND label = 1) AS tp,
        count(*) FILTER (prediction = 1 AND label = 0) AS fp,
        count(*) FILTER (prediction = 0 AND label = 1) AS fn,
        count(*) FILTER (prediction = 0 AND label = 0) AS tn
    FROM predictions GROUP BY fit
) USING (fit)""",
)

THRESHOLD_CURVE = _build_experiment_query(
    _LOGISTIC,
    """
SELECT row_number() OVER down AS rank, margin AS threshold,
    (sum(sum(label)) OVER down)::BIGINT AS tp, (sum(sum(1 - label)) OVER down)::BIGINT AS fp,
    tp / (tp + fp) AS precision, tp / nullif(sum(sum(label)) OVER (), 0) AS recall,
    fp / nullif(sum(sum(1 - label)) OVER (), 0) AS false_positive_rate
FROM predictions GROUP BY margin WINDOW down AS (ORDER BY margin DESC)""",
)

UNLABELLED_SCORES = _build_experiment_query(
    _LOGISTIC,
    f"""
SELECT line_id, page_key, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
FROM (
    SELECT line_id, page_key, list_inner_product(w, {_SCALE}) AS margin
    FROM checked_pages, fitted JOIN scalers USING (fit) WHERE reason = 'unlabelled'
)""",
)

CLASSIFICATION_REPORT = _build_experiment_query(
    """
SELECT {'experiment': e, 'iterations': n, 'step_size': s}, 'logistic', e <> 'raw', n, s, 0 FROM (
    SELECT unnest(['raw', 'standardized']) AS e, 100 AS n, 1::DOUBLE AS s
    UNION ALL SELECT 'iterations', unnest([10, 50, 100, 200, 500, 800, 1000]), 1
    UNION ALL SELECT 'step_size', 100, unnest([0.001, 0.01, 0.1, 1, 10, 20])
)""",
    "SELECT unnest(fit), n_test, accuracy, area_pr, area_roc FROM figures",
)

PENALTY_SWEEP = _build_experiment_query(
    """
SELECT p::DOUBLE, 'logistic', true, 100, 1, p FROM unnest([0, 0.001, 0.01, 0.1, 1, 10]) AS t(p)""",
    """
SELECT fit AS penalty, iterations_run, sqrt(list_inner_product(w, w)) AS weight_norm,
    accuracy, area_pr, area_roc
FROM figures""",
)

CROSS_VALIDATION = _build_experiment_query(
    "SELECT fold::INTEGER, 'logistic', true, 100, 1, 0 FROM range(5) AS t(fold)",
    """
SELECT fit AS fold, (SELECT count(*) FROM points) - n_test AS n_train, n_test,
    accuracy, area_pr, area_roc
FROM figures WHERE n_test > 0""",
    examples=_FOLDS,
)

ADDED_TOPIC_FEATURE = _build_experiment_query(
    "SELECT unnest(['numeric', 'numeric_and_topic']), 'logistic', true, 100, 1, 0",
    """
SELECT fit AS feature_set, len(w)::INTEGER AS n_features, accuracy, area_pr, area_roc
FROM figures""",
    examples=_WITH_TOPICS,
)

TRAINING_TRACE = _build_experiment_query(
    _scaling_variants("logistic", 0),
    """
SELECT fit AS scaling, iteration,
    avg(greatest(m, 0) + ln(1 + exp(-abs(m))) - label * m) FILTER (is_train) AS train_loss,
    avg(((m > 0)::DOUBLE = label)::DOUBLE) FILTER (NOT is_train) AS test_accuracy,
    change AS weight_change
FROM (SELECT *, list_inner_product(w, x) AS m FROM descent JOIN inputs USING (fit))
WHERE iteration > 0 GROUP BY fit, iteration, change""",
)
