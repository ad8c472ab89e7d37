"""DuckDB reference queries for the retention reports."""

from footfall.reports.shared_sql import (
    ASSIGNMENTS_CTE,
    ATTRIBUTABLE_FILTER,
    COHORT_HISTORY_FILTER,
    EDIT_FUNNEL,
    PERIOD_FILTER,
    cohort_days,
    log,
    units,
)

_EDITOR_OPEN_FILTER = "event_name = 'editor_open'"
_APP_OPEN_FILTER = "event_name = 'app_open'"
_FULL_HISTORY_FILTER = "date BETWEEN DATE '2023-06-01' AND DATE '2024-03-31'"
_COHORT_WEEK = "CAST((action_date - DATE '2024-01-01') // 7 AS INT)"
_RATE_COLUMNS = """count(*) AS eligible, count(*) FILTER (back) AS retained,
            count(*) FILTER (back) / count(*) AS rate"""

ACTIVE_DAYS_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, COHORT_HISTORY_FILTER, _EDITOR_OPEN_FILTER)}
SELECT DISTINCT device_id, date AS event_date FROM log WHERE date >= DATE '2024-01-01'
"""

FIRST_SEEN_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, COHORT_HISTORY_FILTER, _EDITOR_OPEN_FILTER)}
SELECT device_id, min(date) AS first_date FROM log GROUP BY device_id
"""

NEW_COHORT_SQL = f"WITH {cohort_days(_EDITOR_OPEN_FILTER)} SELECT * FROM cohort"

RETENTION_ROWS_SQL = (
    f"WITH {cohort_days(_EDITOR_OPEN_FILTER)} SELECT * FROM cohort_days"
)

RETENTION_FILTERED_SQL = f"""
WITH {cohort_days("event_name = 'edit_save' AND origin IN ('camera', 'gallery')")}
SELECT * FROM cohort_days
"""

RETAINED_DAYS_SQL = f"""
WITH {cohort_days(_EDITOR_OPEN_FILTER)}
SELECT device_id, action_date, action_name, list(retain_date ORDER BY retain_date) AS retain_days
FROM cohort_days WHERE retain_date > 0 GROUP BY 1, 2, 3
"""

RETENTION_DAILY_COUNTS_SQL = f"""
WITH {cohort_days(_APP_OPEN_FILTER)}
SELECT action_date, retain_date, action_name, count(DISTINCT device_id) AS retained_count
FROM cohort_days GROUP BY 1, 2, 3
"""

RETENTION_WEEKLY_COUNTS_SQL = f"""
WITH {cohort_days(_APP_OPEN_FILTER)}
SELECT 'week' || {_COHORT_WEEK} AS initial_week, 'week' || (retain_date // 7) AS retain_week,
       action_name, count(DISTINCT device_id) AS retained_count
FROM cohort_days GROUP BY 1, 2, 3
"""


def _pivot_columns_sql(offset_expr: str, prefix: str, num_columns: int) -> str:
    return ", ".join(
        f'nullif(count(DISTINCT device_id) FILTER ({offset_expr} = {n}), 0) AS "{prefix}{n}"'
        for n in range(num_columns)
    )


RETENTION_DAILY_MATRIX_SQL = f"""
WITH {cohort_days(_EDITOR_OPEN_FILTER)}
SELECT action_date, {_pivot_columns_sql("retain_date", "", 91)} FROM cohort_days GROUP BY 1
"""

RETENTION_WEEKLY_MATRIX_SQL = f"""
WITH {cohort_days(_EDITOR_OPEN_FILTER)}
SELECT 'week' || {_COHORT_WEEK} AS initial_week, {_pivot_columns_sql("retain_date // 7", "week", 13)}
FROM cohort_days GROUP BY 1
"""

RETENTION_BY_CHANNEL_SQL = f"""
WITH {cohort_days(_APP_OPEN_FILTER)}, checks AS (
    SELECT coalesce((
               SELECT channel FROM installs i
               WHERE app = 'main' AND i.device_id = c.device_id
                 AND CAST(i.ts AS DATE) <= c.action_date
               ORDER BY i.ts DESC, channel NULLS FIRST LIMIT 1), 'unknown') AS channel,
           day_offset,
           EXISTS (SELECT 1 FROM cohort_days d
                   WHERE d.device_id = c.device_id AND retain_date = day_offset) AS back
    FROM (SELECT *, unnest([1, 7, 30]) AS day_offset FROM cohort) c
    WHERE action_date + day_offset <= DATE '2024-03-31'
)
SELECT channel, day_offset, {_RATE_COLUMNS} FROM checks GROUP BY 1, 2
"""

RETENTION_BY_FEATURE_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, COHORT_HISTORY_FILTER, "event_name IS NOT NULL")}, cohort AS (
    SELECT device_id, event_name, min(date) AS first_date FROM log
    GROUP BY 1, 2 HAVING min(date) >= DATE '2024-01-01'
), checks AS (
    SELECT event_name, week_offset, EXISTS (
        SELECT 1 FROM log e WHERE e.device_id = c.device_id AND e.event_name = c.event_name
          AND (e.date - first_date) // 7 = week_offset) AS back
    FROM (SELECT *, CAST(unnest(range(13)) AS INT) AS week_offset FROM cohort) c
    WHERE first_date + 7 * week_offset + 6 <= DATE '2024-03-31'
)
SELECT event_name, week_offset, {_RATE_COLUMNS} FROM checks GROUP BY 1, 2
"""

RETENTION_BY_FUNNEL_DEPTH_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, COHORT_HISTORY_FILTER)}, {units(EDIT_FUNNEL)}, first_days AS (
    SELECT device_id, date AS first_date, depth FROM units
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY date, depth DESC) = 1
), checks AS (
    SELECT depth, week_offset, EXISTS (
        SELECT 1 FROM log e WHERE e.device_id = c.device_id AND {_EDITOR_OPEN_FILTER}
          AND (e.date - first_date) // 7 = week_offset) AS back
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS week_offset FROM first_days) c
    WHERE first_date >= DATE '2024-01-01' AND first_date + 7 * week_offset + 6 <= DATE '2024-03-31'
)
SELECT depth, week_offset, {_RATE_COLUMNS} FROM checks GROUP BY 1, 2
"""

EXPERIMENT_RETENTION_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, _FULL_HISTORY_FILTER)}, {ASSIGNMENTS_CTE}, checks AS (
    SELECT experiment_id, variant, day_offset, EXISTS (
        SELECT 1 FROM log e
        WHERE e.device_id = a.device_id AND {_APP_OPEN_FILTER} AND e.date = exp_date + day_offset) AS back
    FROM (SELECT *, CAST(unnest(range(1, 29)) AS INT) AS day_offset FROM assigned) a
    WHERE exp_date + day_offset <= DATE '2024-03-31'
)
SELECT experiment_id, variant, day_offset, {_RATE_COLUMNS} FROM checks GROUP BY 1, 2, 3
"""

RETENTION_SURVIVAL_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, _FULL_HISTORY_FILTER)}, lives AS (
    SELECT CAST(date_trunc('month', min(date)) AS DATE) AS cohort_month,
           CAST(max(date) - min(date) AS INT) AS lifetime_days,
           max(date) < DATE '2024-03-04' AS gone
    FROM log GROUP BY device_id
), ends AS (
    SELECT cohort_month, lifetime_days,
           (SELECT count(*) FROM lives o
            WHERE o.cohort_month = l.cohort_month AND o.lifetime_days >= l.lifetime_days)
               AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM lives l GROUP BY cohort_month, lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY cohort_month ORDER BY lifetime_days)
              AS survival
FROM ends
"""

RETENTION_CURVE_FORECAST_SQL = f"""
WITH {cohort_days(_APP_OPEN_FILTER)}, returns AS (
    SELECT {_COHORT_WEEK} AS cohort_week, retain_date, count(*) AS back
    FROM cohort_days WHERE retain_date > 0 GROUP BY 1, 2
), curve AS (
    SELECT cohort_week, ln(retain_date) AS x, ln(back / (
        SELECT count(*) FROM cohort
        WHERE {_COHORT_WEEK} = cohort_week AND action_date + retain_date <= DATE '2024-03-31')) AS y
    FROM returns
), fits AS (
    SELECT cohort_week, CAST(count(*) AS INT) AS points,
           exp(regr_intercept(y, x)) AS a, regr_slope(y, x) AS b
    FROM curve GROUP BY cohort_week HAVING count(*) >= 2
)
SELECT *, least(a * pow(30, b), 1) AS day_30, least(a * pow(90, b), 1) AS day_90,
       least(a * pow(180, b), 1) AS day_180
FROM fits
"""

COHORT_REVENUE_SQL = f"""
WITH {log(PERIOD_FILTER, "event_name = 'purchase'")}, devices AS (
    SELECT device_id, date AS installed,
           date - CAST((date - DATE '2023-07-01') % 7 AS INT) AS cohort_start
    FROM (SELECT device_id, CAST(min(ts) AS DATE) AS date FROM installs
          WHERE app = 'main' AND device_id IS NOT NULL GROUP BY device_id)
    WHERE {PERIOD_FILTER}
), purchases AS (
    SELECT DISTINCT event_id, cohort_start, (date - installed) // 7 AS week, price_cents
    FROM log JOIN devices USING (device_id) WHERE date >= installed
), grid AS (
    SELECT cohort_start, devices,
           CAST(unnest(range((DATE '2024-03-31' - cohort_start) // 7 + 1)) AS INT) AS week_offset
    FROM (SELECT cohort_start, count(*) AS devices FROM devices GROUP BY cohort_start)
)
SELECT cohort_start, week_offset, devices,
       CAST(coalesce(sum(price_cents) FILTER (week = week_offset), 0) AS BIGINT) AS revenue_cents,
       CAST(coalesce(sum(price_cents) FILTER (week <= week_offset), 0) AS BIGINT)
           AS cumulative_cents,
       cumulative_cents / devices AS cents_per_device
FROM grid LEFT JOIN purchases USING (cohort_start) GROUP BY 1, 2, 3
"""
