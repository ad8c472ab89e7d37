"""DuckDB reference queries that define the expected output of the funnel reports."""

from footfall.reports.shared_sql import (
    ATTRIBUTABLE_FILTER,
    EDIT_FUNNEL,
    FIRST_SESSIONS_SUBQUERY,
    NEW_OLD_EXPR,
    PERIOD_FILTER,
    PURCHASE_FUNNEL,
    SESSION_ACTION_FILTER,
    SHARE_FUNNEL,
    counts,
    flags,
    log,
    rates,
    units,
)

_UNIT_COLUMNS = (
    f"device_id, session_id, platform, country_code, date, {NEW_OLD_EXPR} AS new_old"
)

FUNNEL_SESSION_FLAGS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(SHARE_FUNNEL)} SELECT {_UNIT_COLUMNS}, {flags(SHARE_FUNNEL)} FROM units u
"""

FUNNEL_DEVICE_FLAGS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(SHARE_FUNNEL)} SELECT {_UNIT_COLUMNS}, {flags(SHARE_FUNNEL)} FROM {FIRST_SESSIONS_SUBQUERY} u
"""

FUNNEL_COUNTS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(SHARE_FUNNEL)}
SELECT date, {NEW_OLD_EXPR} AS new_old, {counts(SHARE_FUNNEL)} FROM units u GROUP BY 1, 2
"""

FUNNEL_RATES_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(SHARE_FUNNEL)}
SELECT date, {NEW_OLD_EXPR} AS new_old, {rates(SHARE_FUNNEL)} FROM units u GROUP BY 1, 2
"""

_FILTERED_UNITS_CTE = units(
    PURCHASE_FUNNEL,
    paywall_view="e.origin <> 'push'",
    checkout_start="e.account_id IS NOT NULL",
    purchase="e.price_cents >= 499",
)
FUNNEL_STEP_PREDICATES_SQL = f"""
WITH {log(PERIOD_FILTER)}, {_FILTERED_UNITS_CTE}
SELECT date, {NEW_OLD_EXPR} AS new_old, {counts(PURCHASE_FUNNEL)} FROM units u GROUP BY 1, 2
"""

FUNNEL_SINGLE_STEP_SQL = f"""
WITH {log(PERIOD_FILTER)}
SELECT device_id, session_id, platform, lower(country_code) AS country_code, date,
       {NEW_OLD_EXPR} AS new_old, CAST(device_id IS NOT NULL AS INT) AS edit_save
FROM log u WHERE event_name = 'edit_save' AND origin = 'camera'
"""

FUNNEL_BREAKDOWN_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(SHARE_FUNNEL)}
SELECT platform, country_code, {counts(SHARE_FUNNEL)} FROM {FIRST_SESSIONS_SUBQUERY} GROUP BY 1, 2
"""

FUNNEL_REGION_ROLLUP_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {units(EDIT_FUNNEL)}, located AS (
    SELECT *, coalesce((SELECT min(region_name) FROM countries c
                        WHERE lower(c.country_code) = u.country_code), 'unknown') AS region_name
    FROM units u
)
SELECT ['country', 'region', 'total'][1 + grouping(region_name) + grouping(country_code)]
           AS grouping_level,
       region_name, country_code, count(DISTINCT device_id) AS devices, {counts(EDIT_FUNNEL)}
FROM located GROUP BY ROLLUP (region_name, country_code)
"""

FUNNEL_STEP_TIMING_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {units(SHARE_FUNNEL)}, waits AS (
    SELECT platform, 2 AS step_no, epoch_us(t2) - epoch_us(t1) AS wait FROM units
    UNION ALL SELECT platform, 3, epoch_us(t3) - epoch_us(t2) FROM units
    UNION ALL SELECT platform, 4, epoch_us(t4) - epoch_us(t3) FROM units
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY platform, step_no ORDER BY wait) AS at_or_below,
           count(*) OVER (PARTITION BY platform, step_no) AS n
    FROM waits WHERE wait IS NOT NULL
)
SELECT platform, step_no, count(*) AS units, avg(wait) AS mean_us,
       min(wait) FILTER (at_or_below * 2 >= n) AS median_us,
       min(wait) FILTER (at_or_below * 10 >= n * 9) AS p90_us
FROM ranked GROUP BY 1, 2
"""

FUNNEL_TRAILING_TREND_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {units(EDIT_FUNNEL)},
days AS (SELECT DATE '2023-04-08' + CAST(n AS INT) AS date FROM range(366) t(n)),
series AS (
    SELECT d.date, count(*) FILTER (u.date = d.date) AS entered,
           count(*) FILTER (u.date = d.date AND depth = 3) AS converted,
           avg(CAST(depth = 3 AS INT)) FILTER (u.date = d.date) AS rate,
           avg(CAST(depth = 3 AS INT)) FILTER (u.date < d.date) AS baseline
    FROM days d LEFT JOIN units u ON u.date BETWEEN d.date - 28 AND d.date GROUP BY d.date
), scored AS (
    SELECT *, (rate - baseline) / nullif(sqrt(baseline * (1 - baseline) / nullif(entered, 0)), 0)
                  AS z_score
    FROM series
)
SELECT *, coalesce(z_score < -3, false) AS alert FROM scored
"""

FUNNEL_DROPOFF_NEXT_EVENT_SQL = f"""
WITH {log(SESSION_ACTION_FILTER)}, {units(SHARE_FUNNEL)}, stalled AS (
    SELECT depth AS last_step, (
        SELECT event_name FROM log e
        WHERE e.device_id = u.device_id AND e.session_id = u.session_id AND e.date = u.date
          AND e.ts > coalesce(u.t3, u.t2, u.t1)
        ORDER BY e.ts, e.event_id LIMIT 1) AS next_event
    FROM units u WHERE depth < 4
)
SELECT last_step, next_event, count(*) AS units,
       count(*) / sum(count(*)) OVER (PARTITION BY last_step) AS unit_share
FROM stalled GROUP BY 1, 2
"""

FUNNEL_TOP_PATHS_SQL = f"""
WITH {log(SESSION_ACTION_FILTER)}, run_starts AS (
    SELECT * FROM log
    WINDOW so_far AS (PARTITION BY device_id, session_id, date ORDER BY ts, event_id)
    QUALIFY bool_or(event_name = 'editor_open') OVER so_far
        AND event_name IS DISTINCT FROM lag(event_name) OVER so_far
), paths AS (
    SELECT array_to_string(list(event_name ORDER BY ts, event_id)[1:6], '>') AS event_path
    FROM run_starts GROUP BY device_id, session_id, date
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, event_path) AS INT) AS path_rank,
       event_path, count(*) AS units, count(*) / (SELECT count(*) FROM paths) AS unit_share
FROM paths GROUP BY event_path ORDER BY path_rank LIMIT 100
"""

FUNNEL_ACROSS_SESSIONS_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, checkouts AS (
    SELECT device_id, ts AS entered_at, (
        SELECT min(e.ts) FROM log e
        WHERE e.event_name = 'checkout_start' AND e.device_id = a.device_id
          AND e.ts BETWEEN a.ts AND a.ts + INTERVAL 168 HOUR) AS checkout_at
    FROM log a WHERE event_name = 'paywall_view'
), attempts AS (
    SELECT *, (
        SELECT min(e.ts) FROM log e
        WHERE e.event_name = 'purchase' AND e.device_id = a.device_id
          AND e.ts BETWEEN a.checkout_at AND a.entered_at + INTERVAL 168 HOUR) AS purchased_at
    FROM checkouts a
)
SELECT device_id,
       1 + CAST(checkout_at IS NOT NULL AS INT) + CAST(purchased_at IS NOT NULL AS INT) AS depth,
       entered_at, checkout_at, purchased_at
FROM attempts QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY depth DESC, entered_at) = 1
"""


def _first_event_within_24h_sql(event_name: str, start_ts_col: str) -> str:
    return f"""(SELECT min(e.ts) FROM event_log e
                WHERE e.event_name = '{event_name}' AND e.device_id = d.device_id
                  AND e.ts >= d.{start_ts_col} AND e.ts < d.t0 + INTERVAL 24 HOUR)"""


INSTALL_ACTIVATION_SQL = f"""
WITH devices AS (
    SELECT device_id, channel, ts AS t0 FROM installs WHERE app = 'main' AND {ATTRIBUTABLE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts, channel NULLS FIRST) = 1
),
step1 AS (SELECT *, {_first_event_within_24h_sql("app_open", "t0")} AS t1 FROM devices d),
step2 AS (SELECT *, {_first_event_within_24h_sql("editor_open", "t1")} AS t2 FROM step1 d),
step3 AS (SELECT *, {_first_event_within_24h_sql("edit_save", "t2")} AS t3 FROM step2 d)
SELECT CAST(t0 AS DATE) AS install_date, channel, count(*) AS installed,
       count(t1) AS app_open, count(t2) AS editor_open, count(t3) AS edit_save
FROM step3 GROUP BY 1, 2
"""
