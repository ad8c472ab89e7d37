"""DuckDB reference queries for the event extracts and audits."""

from footfall.reports.shared_sql import NEW_OLD_EXPR, PERIOD_FILTER, log

EVENT_SCAN_SQL = f"""
WITH {log(PERIOD_FILTER)} SELECT * EXCLUDE (date) FROM log WHERE event_name = 'editor_open'
"""

EVENT_FILTER_SQL = f"""
WITH {log(PERIOD_FILTER)}
SELECT event_id, device_id, session_id, ts, platform, origin, props FROM log
WHERE event_name = 'tool_apply' AND lower(platform) IN ('android', 'ios') AND origin <> 'push'
  AND json_extract_string(CASE WHEN json_valid(props) THEN props END, '$.tool')
      IN ('crop', 'cutout')
"""

INSTALL_DATES_SQL = """
SELECT DISTINCT device_id, CAST(ts AS DATE) AS install_date FROM installs
WHERE app = 'main' AND device_id IS NOT NULL AND ts IS NOT NULL
"""

NEW_OLD_EVENTS_SQL = f"""
WITH {log(PERIOD_FILTER)} SELECT event_id, event_name, device_id, date, {NEW_OLD_EXPR} AS new_old FROM log u
"""

EVENT_QUALITY_AUDIT_SQL = """
WITH checked AS (
    SELECT *, CAST(received_ts AS DATE) AS received_date, EXISTS (
        SELECT 1 FROM event_log o
        WHERE o.event_id < e.event_id AND o.event_name = e.event_name
          AND o.device_id = e.device_id AND o.session_id = e.session_id AND o.ts = e.ts) AS resent
    FROM event_log e
)
SELECT received_date, platform, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (resent) AS resends,
       count(DISTINCT event_id) FILTER (device_id IS NULL) AS no_device,
       count(DISTINCT event_id) FILTER (session_id IS NULL) AS no_session,
       count(DISTINCT event_id) FILTER (ts IS NULL) AS no_time,
       count(DISTINCT event_id) FILTER (CAST(ts AS DATE) < received_date) AS late,
       count(DISTINCT event_id) FILTER (ts > received_ts) AS ahead
FROM checked GROUP BY received_date, platform
"""
