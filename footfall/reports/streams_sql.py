"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from footfall.reports.shared_sql import (
    ATTRIBUTABLE_FILTER,
    EDIT_FUNNEL,
    NEW_OLD_EXPR,
    PARTICIPATION_SOURCE,
    SHARE_FUNNEL,
    cohort_days,
    counts,
    exposed,
    log,
    units,
)

STREAM_EVENT_VOLUME_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, event_name, count(*) AS events,
       CAST(coalesce(sum(price_cents), 0) AS BIGINT) AS revenue_cents
FROM (SELECT DISTINCT event_id, event_name, ts, received_ts, price_cents FROM event_log)
WHERE ts BETWEEN received_ts - INTERVAL 72 HOUR AND received_ts + INTERVAL 1 HOUR GROUP BY 1, 2
"""

STREAM_FUNNEL_COUNTS_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {units(SHARE_FUNNEL)}
SELECT date, platform, {counts(SHARE_FUNNEL)} FROM units GROUP BY 1, 2
"""

STREAM_EXPERIMENT_COUNTS_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {units(EDIT_FUNNEL)}, {exposed(PARTICIPATION_SOURCE, "exp_toolbar")}
SELECT date, variant, {counts(EDIT_FUNNEL)} FROM units JOIN exposed USING (device_id)
WHERE date >= exp_date GROUP BY 1, 2
"""

STREAM_RETENTION_COUNTS_SQL = f"""
WITH {cohort_days("event_name = 'edit_save'")}
SELECT action_date, retain_date, count(*) AS retained_count FROM cohort_days GROUP BY 1, 2
"""

STREAM_NEW_OLD_DEVICES_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, "event_name = 'app_open'")}
SELECT date, {NEW_OLD_EXPR} AS new_old, count(DISTINCT device_id) AS devices,
       count(session_id) AS sessions
FROM (SELECT DISTINCT device_id, session_id, date FROM log) u GROUP BY 1, 2
"""

STREAM_INACTIVITY_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT event_id, event_name, device_id, ts FROM event_log WHERE {ATTRIBUTABLE_FILTER})
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS number FROM gaps
)
SELECT device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_name = 'edit_save') AS saves
FROM numbered GROUP BY device_id, number
"""

STREAM_ABANDONED_CHECKOUTS_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}
SELECT DISTINCT event_id, device_id, session_id, ts AS checkout_at FROM log c
WHERE event_name = 'checkout_start' AND NOT EXISTS (
    SELECT 1 FROM log p WHERE p.event_name = 'purchase' AND p.device_id = c.device_id
      AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 30 MINUTE)
"""
