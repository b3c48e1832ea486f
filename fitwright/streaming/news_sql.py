"""DuckDB batch queries equivalent to the final tables of :mod:`fitwright.streaming.news`."""

from fitwright.plans.common_sql import build_query
from fitwright.plans.news_sql import CLASSIFIER, HEADLINES

ARTICLE_CLASSES = build_query(
    HEADLINES,
    """
SELECT article_id, message_id, prediction, class_name FROM headlines WHERE title IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY article_id ORDER BY edited_at DESC NULLS LAST, message_id DESC
)""",
)

HOURLY_CLASS_COUNTS = build_query(
    HEADLINES,
    """
SELECT edited_at::DATE AS edited_date, hour(edited_at)::INTEGER AS edited_hour, class_name,
    count(*) AS n_messages
FROM headlines WHERE title IS NOT NULL AND edited_at IS NOT NULL GROUP BY ALL""",
)

REFRESHED_MODEL = build_query(
    CLASSIFIER, "SELECT label, bucket, idf, log_prior, log_probability FROM model"
)
