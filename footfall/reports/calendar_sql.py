"""DuckDB reference queries for the calendar reports."""

from footfall.reports.shared_sql import REQUESTS_CTE, log

TRAILING_WINDOW_SQL = f"""
WITH {log("date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'")}
SELECT event_id, event_name, device_id, ts, date FROM log
"""

PARSE_DATE_RANGES_SQL = f"""
WITH {REQUESTS_CTE}, shifts AS (
    SELECT *, -CAST(coalesce(go_back, 1) AS BIGINT) AS to_shift,
           DATE '0001-01-01' - requested_on AS lowest, DATE '9999-12-31' - requested_on AS highest
    FROM requests
)
SELECT range_id,
       CASE WHEN n_days IS NOT NULL THEN 'relative'
            WHEN first_day IS NOT NULL AND last_day IS NOT NULL THEN 'pair'
            WHEN first_day IS NOT NULL AND end_date IS NULL THEN 'single'
            ELSE 'invalid' END AS form,
       CASE WHEN n_days IS NULL THEN first_day
            WHEN to_shift - n_days BETWEEN lowest AND highest
            THEN requested_on + CAST(to_shift - n_days AS INT) END AS from_day,
       CASE WHEN n_days IS NULL THEN last_day
            WHEN to_shift BETWEEN lowest AND highest
            THEN requested_on + CAST(to_shift AS INT) END AS to_day
FROM shifts
"""

DAY_SPAN_SQL = f"""
WITH {REQUESTS_CTE}
SELECT range_id, coalesce(n_days, CAST(last_day - first_day AS INT)) AS span_days FROM requests
"""

DATE_SPINE_SQL = f"""
WITH {REQUESTS_CTE}, days AS (
    SELECT range_id, first_day, CAST(unnest(range(last_day - first_day + 1)) AS INT) AS day_index
    FROM requests
)
SELECT range_id, first_day + day_index AS date, day_index FROM days
"""
