"""DuckDB batch queries equivalent to the final tables of :mod:`fitwright.streaming.rentals`."""

from fitwright.plans.common_sql import REGRESSION_ERRORS, build_query
from fitwright.plans.rentals_sql import SCORED

REQUEST_SCORES = build_query(
    SCORED, "SELECT request_id, status, actual, prediction FROM scored"
)

HOURLY_ERRORS = build_query(
    SCORED,
    f"""
SELECT sent_date, sent_hour, n_requests, n_test AS n_scored, rmse, mae, rmsle, n_invalid FROM (
    SELECT sent_at::DATE AS sent_date, hour(sent_at)::INTEGER AS sent_hour,
        count(*) AS n_requests, {REGRESSION_ERRORS}
    FROM scored WHERE sent_at IS NOT NULL GROUP BY sent_date, sent_hour
)""",
)
