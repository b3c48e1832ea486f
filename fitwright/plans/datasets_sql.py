"""DuckDB reference queries for :mod:`fitwright.plans.datasets`."""

from fitwright.plans.common_sql import build_query
from fitwright.plans.news_sql import ARTICLES
from fitwright.plans.pages_sql import PAGES
from fitwright.plans.rentals_sql import RENTALS

_SPLITS = f"""{PAGES}, {RENTALS}, {ARTICLES},
sides AS (
    SELECT 'pages' AS dataset, line_id AS row_id, if(draw < 0.8, 'train', 'test') AS side
    FROM points
    UNION ALL SELECT 'rentals', instant, if(is_train, 'train', 'test') FROM records
    UNION ALL SELECT 'news', line_id, if(draw < 0.8, 'train', 'test') FROM articles
)"""

HOLDOUT_SIDES = build_query(_SPLITS, "SELECT * FROM sides")

ROW_COUNTS = build_query(
    _SPLITS,
    """
SELECT dataset, outcome, count(*) AS n_rows FROM (
    SELECT dataset, side AS outcome FROM sides
    UNION ALL SELECT 'pages', reason FROM checked_pages WHERE reason IS NOT NULL
    UNION ALL SELECT 'news', 'too_few_fields' FROM news_lines ANTI JOIN articles USING (line_id)
    UNION ALL
    SELECT 'rentals', 'bad_' || [
        'season', 'yr', 'mnth', 'hr', 'holiday', 'weekday', 'workingday', 'weathersit',
        'temp', 'atemp', 'hum', 'windspeed', 'cnt'
    ][list_position(list_transform(numbers, lambda v: v IS NULL), true)]
    FROM checked_rentals WHERE list_count(numbers) < 13
) GROUP BY ALL""",
)
