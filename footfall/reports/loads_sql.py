"""DuckDB reference queries that define the expected table contents after all incremental loads."""

from footfall.reports.shared_sql import (
    ATTRIBUTABLE_FILTER,
    NEW_OLD_EXPR,
    SHARE_FUNNEL,
    counts,
    log,
    units,
)

EVENT_STORE_LOAD_SQL = """
SELECT CASE WHEN coalesce(event_name, '') = '' THEN 'no_name'
            WHEN ts IS NULL THEN 'no_time'
            WHEN ts > received_ts + INTERVAL 24 HOUR OR ts < received_ts - INTERVAL 720 HOUR
            THEN 'bad_clock'
            ELSE 'stored' END AS status,
       CAST(ts AS DATE) AS date, event_name,
       count(DISTINCT event_id) AS events, count(DISTINCT device_id) AS devices
FROM event_log GROUP BY 1, 2, 3
"""

FUNNEL_INCREMENTAL_REFRESH_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {units(SHARE_FUNNEL)}
SELECT date, {NEW_OLD_EXPR} AS new_old, {counts(SHARE_FUNNEL)} FROM units u GROUP BY 1, 2
"""

FIRST_SEEN_UPSERT_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER, "event_name IS NOT NULL")}
SELECT device_id, event_name, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days
FROM log GROUP BY 1, 2
"""
