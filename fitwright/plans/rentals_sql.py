"""DuckDB SQL reference queries for :mod:`fitwright.plans.rentals`."""

from fitwright.plans.common_sql import (
    GRADIENT_DESCENT,
    REGRESSION_ERRORS,
    draw,
    number,
    build_query,
    split_fields,
)

_CATEGORIES = "season, yr, mnth, hr, holiday, weekday, workingday, weathersit"
_NAMES = str(_CATEGORIES.split(", "))

RENTALS = f"""
checked_rentals AS (
    SELECT instant, {_CATEGORIES}, [{_CATEGORIES}] AS texts, {draw("instant")} < 0.8 AS is_train,
        list_transform([{_CATEGORIES}, "temp", atemp, hum, windspeed, cnt], lambda v: {number("v")})
            AS numbers
    FROM rental_hours
),
records AS MATERIALIZED (SELECT * FROM checked_rentals WHERE list_count(numbers) = 13),
dictionary AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS idx,
        (row_number() OVER (ORDER BY block, value) - 1)::INTEGER AS position
    FROM (
        SELECT DISTINCT generate_subscripts(texts, 1) AS block, unnest({_NAMES}) AS feature,
            unnest(texts) AS value
        FROM records
    )
),
vectors AS MATERIALIZED (
    SELECT instant, is_train, texts, numbers[13] AS label,
        list_transform(levels, lambda l: (texts[l.block] = l.value)::DOUBLE) || numbers[9:12] AS x
    FROM records, (
        SELECT list({{'block': block, 'value': value}} ORDER BY position) AS levels FROM dictionary
    )
)"""

_REQUESTS = f"""
requests AS (
    SELECT request_id, sent_at, {split_fields("raw_record", "','")} AS f
    FROM (SELECT DISTINCT * FROM rental_requests)
),
request_categories AS (
    SELECT request_id, feature, value, idx, position
    FROM (
        SELECT request_id, unnest({_NAMES}) AS feature, unnest(f[3:10]) AS value
        FROM requests WHERE len(f) = 17
    ) LEFT JOIN dictionary USING (feature, value)
)"""


def _least_squares(*step_sizes: float) -> str:
    return f"""{RENTALS},
fits AS (
    SELECT unnest({list(step_sizes)})::DOUBLE AS step_size, step_size AS fit, 'squared' AS loss,
        100 AS iterations, 0 AS penalty
),
training AS MATERIALIZED (SELECT fit, label, x FROM fits, vectors WHERE is_train),
{GRADIENT_DESCENT},
predictions AS (
    SELECT fit, instant, texts, label AS actual, list_inner_product(w, x) AS prediction
    FROM fitted, vectors WHERE NOT is_train
)"""


SCORED = f"""{_least_squares(0.01)}, {_REQUESTS},
scored AS (
    SELECT request_id, sent_at,
        CASE
            WHEN len(f) IS DISTINCT FROM 17 THEN 'malformed'
            WHEN list_count(numbers) < 5 THEN 'bad_number'
            WHEN list_count(positions) < 8 THEN 'unseen_category'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', numbers[5], NULL) AS actual,
        if(status = 'ok', coalesce(list_sum(
            list_transform(positions, lambda p: w[p + 1])
            || list_transform(numbers[1:4], lambda v, j: v * w[j - 5])
        ), 0), NULL) AS prediction
    FROM (
        SELECT *, list_transform(f[11:14] || [f[17]], lambda v: {number("v")}) AS numbers
        FROM requests
    )
    LEFT JOIN (
        SELECT request_id, list(position) AS positions FROM request_categories GROUP BY request_id
    ) USING (request_id)
    LEFT JOIN fitted ON true
)"""

TYPED_RECORDS = build_query(
    RENTALS,
    f"""
SELECT instant, {_CATEGORIES}, numbers[9] AS "temp", numbers[10] AS atemp, numbers[11] AS hum,
    numbers[12] AS windspeed, numbers[13] AS cnt
FROM records""",
)

CATEGORY_INDEX = build_query(RENTALS, "SELECT feature, value, idx FROM dictionary")

CATEGORY_LAYOUT = build_query(
    RENTALS,
    """
SELECT feature, count(*)::INTEGER AS n_values, min(position) AS first_position,
    (sum(count(*)) OVER ())::INTEGER AS category_width, category_width + 4 AS vector_width
FROM dictionary GROUP BY feature""",
)

REQUEST_CATEGORIES = build_query(
    RENTALS, _REQUESTS, "SELECT request_id, feature, value, idx FROM request_categories"
)

ONE_HOT_FEATURES = build_query(
    RENTALS, "SELECT instant, label, x AS features FROM vectors"
)

RAW_FEATURES = build_query(
    RENTALS,
    "SELECT instant, numbers[13] AS label, numbers[1:12] AS features FROM records",
)

LINEAR_WEIGHTS = build_query(
    _least_squares(0.01),
    """
SELECT position, feature, value, w[position + 1] AS weight, iterations_run
FROM fitted, (
    SELECT position, feature, value FROM dictionary
    UNION ALL
    SELECT (count(*) + unnest(range(4)))::INTEGER,
        unnest(['temp', 'atemp', 'hum', 'windspeed']), NULL
    FROM dictionary
)""",
)

LINEAR_PREDICTIONS = build_query(
    _least_squares(0.01),
    """
SELECT instant, actual, prediction, abs(actual - prediction) AS absolute_error,
    (actual - prediction) ** 2 AS squared_error,
    if(least(actual, prediction) > -1, (ln(actual + 1) - ln(prediction + 1)) ** 2, NULL)
        AS squared_log_error
FROM predictions""",
)

LINEAR_ERRORS = build_query(
    _least_squares(0.01),
    f"""
SELECT 'all' AS feature, 'all' AS value, {REGRESSION_ERRORS} FROM predictions
UNION ALL
SELECT feature, value, {REGRESSION_ERRORS}
FROM (SELECT *, unnest({_NAMES}) AS feature, unnest(texts) AS value FROM predictions)
GROUP BY feature, value""",
)

STEP_SIZE_SWEEP = build_query(
    _least_squares(0.001, 0.01, 0.1, 1),
    f"""
SELECT fit AS step_size, iterations_run, {REGRESSION_ERRORS}
FROM fitted LEFT JOIN predictions USING (fit) GROUP BY fit, iterations_run""",
)

SCORED_REQUESTS = build_query(
    SCORED,
    "SELECT request_id, status, actual, prediction, prediction AS loaded_prediction FROM scored",
)
