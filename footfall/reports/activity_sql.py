"""DuckDB reference queries for the activity reports."""

from footfall.reports.shared_sql import ATTRIBUTABLE_FILTER, REQUESTS_CTE, log

ACTIVE_DEVICES_ROLLING_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)},
days AS (SELECT DATE '2023-07-01' + CAST(n AS INT) AS date FROM range(275) t(n))
SELECT d.date, count(DISTINCT device_id) FILTER (e.date = d.date) AS active_1d,
       count(DISTINCT device_id) FILTER (e.date > d.date - 7) AS active_7d,
       count(DISTINCT device_id) AS active_28d, active_1d / nullif(active_28d, 0) AS stickiness
FROM days d LEFT JOIN (SELECT DISTINCT device_id, date FROM log) e
  ON e.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
"""

GROWTH_ACCOUNTING_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)},
weeks AS (SELECT DATE '2023-07-03' + CAST(7 * n AS INT) AS week_start FROM range(39) t(n)),
states AS (
    SELECT week_start, bool_or(date >= week_start) AS now, bool_or(date < week_start) AS ever,
           bool_or(date BETWEEN week_start - 7 AND week_start - 1) AS lately
    FROM weeks LEFT JOIN (SELECT DISTINCT device_id, date FROM log) ON date < week_start + 7
    GROUP BY week_start, device_id
)
SELECT week_start, count(*) FILTER (now) AS active_devices,
       count(*) FILTER (now AND NOT ever) AS new_devices,
       count(*) FILTER (now AND lately) AS retained,
       count(*) FILTER (now AND ever AND NOT lately) AS resurrected,
       count(*) FILTER (lately AND NOT now) AS churned
FROM states GROUP BY week_start
"""

RANGE_ACTIVE_DEVICES_SQL = f"""
WITH {REQUESTS_CTE}, daily AS (
    SELECT event_name, device_id, CAST(ts AS DATE) AS date, count(DISTINCT event_id) AS n
    FROM event_log GROUP BY ALL
)
SELECT range_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS events, count(DISTINCT device_id) AS devices
FROM requests r LEFT JOIN daily d
  ON d.event_name = r.event_name AND d.date BETWEEN first_day AND last_day
WHERE first_day IS NOT NULL AND last_day IS NOT NULL GROUP BY range_id
"""

FEATURE_ADOPTION_IMPACT_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)},
visits AS (
    SELECT device_id, date, row_number() OVER history = 1 AS is_first,
           count(*) OVER (history RANGE INTERVAL 14 DAYS PRECEDING) - 1 AS x,
           count(*) OVER (history RANGE BETWEEN CURRENT ROW AND INTERVAL 14 DAYS FOLLOWING) - 1 AS y
    FROM (SELECT DISTINCT device_id, date FROM log)
    WINDOW history AS (PARTITION BY device_id ORDER BY date)
),
cases AS (
    SELECT v.*, (SELECT min(date) FROM log e
                 WHERE e.device_id = v.device_id AND e.event_name = v.feature) AS first_use
    FROM (SELECT *, unnest(['sign_in', 'search', 'tool_apply', 'edit_save', 'edit_share']) feature
          FROM visits) v
),
adoptions AS (
    SELECT a.*, (SELECT avg(c.y) FROM cases c
                 WHERE c.feature = a.feature AND c.date = a.date AND c.x = a.x
                   AND c.is_first = a.is_first AND coalesce(c.date < c.first_use, true)) AS peers
    FROM cases a WHERE date = first_use AND date BETWEEN DATE '2023-07-01' AND DATE '2024-02-29'
)
SELECT feature, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS adopters,
       count(peers) AS matched, avg(y) FILTER (peers IS NOT NULL) AS observed_days,
       avg(peers) AS expected_days
FROM adoptions GROUP BY ALL
"""
