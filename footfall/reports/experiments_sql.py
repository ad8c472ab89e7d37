"""DuckDB reference queries that define the expected output of the experiment reports."""

from footfall.reports.shared_sql import (
    ASSIGNMENTS_CTE,
    ATTRIBUTABLE_FILTER,
    EDIT_FUNNEL,
    FIRST_SESSIONS_SUBQUERY,
    NEW_OLD_EXPR,
    PARTICIPATION_SOURCE,
    PERIOD_FILTER,
    PURCHASE_FUNNEL,
    EXPOSURES_CTE,
    TAGS_CTE,
    counts,
    exposed,
    flags,
    log,
    rates,
    units,
)

_FEED_FUNNEL = ("feed_view", "editor_open", "edit_save")
_SEARCH_FUNNEL = ("search", "editor_open")
_POST_EXPOSURE_JOIN = "JOIN exposed USING (device_id) WHERE date >= exp_date"
_UNIT_COLUMNS = (
    f"device_id, session_id, platform, date, {NEW_OLD_EXPR} AS new_old, variant"
)
_GROUP_COLUMNS = f"date, variant, {NEW_OLD_EXPR} AS new_old"
_REGISTERED_WINDOW_FILTER = (
    "date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)"
)

EXPOSURE_FROM_EVENTS_SQL = f"""
WITH {log(PERIOD_FILTER)}
SELECT device_id, experiment_id, variant, min(date) AS exp_date
FROM {PARTICIPATION_SOURCE} AND experiment_id = 'exp_toolbar' GROUP BY 1, 2, 3
"""

EXPOSURE_FROM_TAGS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {TAGS_CTE}
SELECT device_id, experiment_id, variant, min(date) AS exp_date FROM tags
WHERE event_name = 'feed_view' AND experiment_id = 'exp_feed_rank' GROUP BY 1, 2, 3
"""

MEMBERSHIP_FROM_EVENTS_SQL = f"""
WITH {log(PERIOD_FILTER)}
SELECT DISTINCT device_id, variant FROM {PARTICIPATION_SOURCE} AND experiment_id = 'exp_onboarding'
"""

MEMBERSHIP_FROM_TAGS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {TAGS_CTE}
SELECT DISTINCT device_id, variant FROM tags
WHERE event_name = 'editor_open' AND experiment_id LIKE 'exp_%'
"""

EXPOSED_EVENTS_SQL = f"""
WITH exposed AS ({EXPOSURE_FROM_EVENTS_SQL}), {log(PERIOD_FILTER, "event_name = 'editor_open'")}
SELECT event_id, device_id, session_id, date, exposed.variant, exp_date FROM log {_POST_EXPOSURE_JOIN}
"""

EXPERIMENT_SESSION_FLAGS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(EDIT_FUNNEL)}, {exposed(PARTICIPATION_SOURCE, "exp_toolbar")}
SELECT {_UNIT_COLUMNS}, {flags(EDIT_FUNNEL)} FROM units u {_POST_EXPOSURE_JOIN}
"""

EXPERIMENT_DEVICE_FLAGS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(EDIT_FUNNEL)}, {exposed(PARTICIPATION_SOURCE, "exp_toolbar")}
SELECT {_UNIT_COLUMNS}, {flags(EDIT_FUNNEL)} FROM {FIRST_SESSIONS_SUBQUERY} u {_POST_EXPOSURE_JOIN}
"""

EXPERIMENT_COUNTS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(PURCHASE_FUNNEL)}, {exposed(PARTICIPATION_SOURCE, "exp_paywall")}
SELECT {_GROUP_COLUMNS}, {counts(PURCHASE_FUNNEL)} FROM units u {_POST_EXPOSURE_JOIN} GROUP BY 1, 2, 3
"""

EXPERIMENT_RATES_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(EDIT_FUNNEL)}, {exposed(PARTICIPATION_SOURCE, "exp_toolbar")}
SELECT {_GROUP_COLUMNS}, {rates(EDIT_FUNNEL)} FROM units u {_POST_EXPOSURE_JOIN} GROUP BY 1, 2, 3
"""

EXPERIMENT_TAG_RATES_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(_FEED_FUNNEL)}, {TAGS_CTE},
     {exposed("tags WHERE event_name = 'feed_view'", "exp_feed_rank")}
SELECT {_GROUP_COLUMNS}, {rates(_FEED_FUNNEL)} FROM units u {_POST_EXPOSURE_JOIN} GROUP BY 1, 2, 3
"""

EXPERIMENT_MEMBERSHIP_COUNTS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(EDIT_FUNNEL)}, members AS (
    SELECT device_id, variant FROM {PARTICIPATION_SOURCE} AND experiment_id = 'exp_onboarding'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY variant NULLS FIRST) = 1
)
SELECT {_GROUP_COLUMNS}, {counts(EDIT_FUNNEL)} FROM units u JOIN members USING (device_id) GROUP BY 1, 2, 3
"""

EXPERIMENT_TAG_MEMBERSHIP_COUNTS_SQL = f"""
WITH {log(PERIOD_FILTER)}, {units(_SEARCH_FUNNEL)}, {TAGS_CTE}, members AS (
    SELECT device_id, variant FROM tags
    WHERE event_name = 'search' AND experiment_id LIKE 'exp_search%'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY variant NULLS FIRST) = 1
)
SELECT date, variant, {counts(_SEARCH_FUNNEL)} FROM units JOIN members USING (device_id) GROUP BY 1, 2
"""

EXPERIMENT_EVENT_COUNTS_SQL = f"""
WITH exposed AS ({EXPOSURE_FROM_EVENTS_SQL}), {log(PERIOD_FILTER, "event_name = 'tool_apply'")}
SELECT {_GROUP_COLUMNS}, count(*) AS tool_apply
FROM (SELECT device_id, date FROM log) u {_POST_EXPOSURE_JOIN} GROUP BY 1, 2, 3
"""

REGISTERED_EXPERIMENTS_REPORT_SQL = f"""
WITH RECURSIVE {log(ATTRIBUTABLE_FILTER)}, {EXPOSURES_CTE}, specs AS (
    SELECT * FROM experiment_specs
    WHERE len(step_events) >= 2 AND list_count(step_events) = len(step_events)
), exposed AS (
    SELECT experiment_id, device_id, variant, date AS exp_date, step_events, end_date
    FROM sightings JOIN specs USING (experiment_id)
    WHERE mode = exposure_mode AND (mode = 'E' OR event_name = step_events[1])
      AND {_REGISTERED_WINDOW_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, device_id ORDER BY date, variant NULLS FIRST) = 1
), steps AS (
    SELECT x.experiment_id, x.variant, step_events, device_id, session_id, date,
           1 AS step_no, min(ts) AS reached_at
    FROM exposed x JOIN log USING (device_id)
    WHERE event_name = step_events[1] AND date BETWEEN exp_date AND coalesce(end_date, date)
    GROUP BY ALL
    UNION ALL
    SELECT experiment_id, variant, step_events, device_id, session_id, date, step_no + 1, (
        SELECT min(e.ts) FROM log e
        WHERE e.event_name = s.step_events[s.step_no + 1] AND e.device_id = s.device_id
          AND e.session_id = s.session_id AND e.date = s.date AND e.ts >= s.reached_at)
    FROM steps s WHERE step_no < len(step_events)
)
SELECT experiment_id, variant, step_no, count(reached_at) AS units,
       count(reached_at) / count(*) AS rate
FROM steps GROUP BY 1, 2, 3
"""

EXPERIMENT_LIFT_TEST_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {ASSIGNMENTS_CTE}, outcomes AS (
    SELECT a.experiment_id, a.variant, EXISTS (
        SELECT 1 FROM log e
        WHERE e.device_id = a.device_id AND e.event_name = s.step_events[-1]
          AND e.date BETWEEN a.exp_date AND a.exp_date + 6) AS hit
    FROM assigned a JOIN experiment_specs s USING (experiment_id)
), arms AS (
    SELECT experiment_id, variant, count(*) AS devices, count(*) FILTER (hit) AS converted,
           count(*) FILTER (hit) / count(*) AS rate
    FROM outcomes GROUP BY 1, 2
), compared AS (
    SELECT a.*, a.rate / nullif(c.rate, 0) AS lift,
           (a.converted + c.converted) / (a.devices + c.devices) AS pooled,
           (a.rate - c.rate)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / a.devices + 1 / c.devices)), 0) AS z_score
    FROM arms a LEFT JOIN arms c
      ON c.experiment_id = a.experiment_id AND c.variant = 'control' AND a.variant <> 'control'
)
SELECT * EXCLUDE (pooled), abs(z_score) > 1.96 AS significant FROM compared
"""

EXPERIMENT_ADJUSTED_METRIC_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {ASSIGNMENTS_CTE}, devices AS (
    SELECT a.variant, count(DISTINCT date) FILTER (date - exp_date BETWEEN -14 AND -1) AS x,
           count(DISTINCT date) FILTER (date - exp_date BETWEEN 0 AND 13) AS y
    FROM assigned a LEFT JOIN log e ON e.device_id = a.device_id AND e.event_name = 'editor_open'
    WHERE a.experiment_id = 'exp_paywall' GROUP BY a.device_id, a.variant
), sloped AS (
    SELECT *, coalesce(covar_pop(x, y) OVER () / nullif(var_pop(x) OVER (), 0), 0) AS slope,
           x - avg(x) OVER () AS excess
    FROM devices
)
SELECT variant, count(*) AS devices, max(slope) AS theta,
       avg(y) AS raw_mean, avg(y - slope * excess) AS adjusted_mean,
       stddev_samp(y) / sqrt(count(*)) AS raw_error,
       stddev_samp(y - slope * excess) / sqrt(count(*)) AS adjusted_error
FROM sloped GROUP BY variant
"""

EXPERIMENT_SAMPLE_RATIO_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {EXPOSURES_CTE}, planned AS (
    SELECT experiment_id, exposure_mode AS mode, start_date, end_date, arm.variant AS variant,
           sum(arm.weight) AS weight
    FROM (SELECT *, unnest(arms) AS arm FROM experiment_specs)
    WHERE exposure_mode IN ('E', 'H') AND arm.variant IS NOT NULL AND arm.weight > 0 GROUP BY ALL
), assigned AS (
    SELECT experiment_id, variant, device_id
    FROM sightings JOIN planned USING (experiment_id, variant, mode) WHERE {_REGISTERED_WINDOW_FILTER}
    QUALIFY row_number() OVER (PARTITION BY experiment_id, device_id ORDER BY ts, variant) = 1
), sizes AS (
    SELECT experiment_id, variant, count(device_id) AS devices,
           sum(count(device_id)) OVER experiment * weight / sum(weight) OVER experiment AS expected
    FROM planned LEFT JOIN assigned USING (experiment_id, variant)
    GROUP BY experiment_id, variant, weight WINDOW experiment AS (PARTITION BY experiment_id)
)
SELECT *, sum(pow(devices - expected, 2) / nullif(expected, 0)) OVER (PARTITION BY experiment_id)
              AS chi_square
FROM sizes
"""

EXPERIMENT_EXPOSURE_AUDIT_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {EXPOSURES_CTE}, devices AS (
    SELECT experiment_id, string_agg(DISTINCT mode, '' ORDER BY mode) AS modes,
           min(date) FILTER (mode = 'H') < min(date) FILTER (mode = 'E') AS tag_first,
           count(DISTINCT variant) AS variants
    FROM sightings WHERE experiment_id IS NOT NULL GROUP BY experiment_id, device_id
)
SELECT experiment_id, count(*) FILTER (modes = 'E') AS event_only,
       count(*) FILTER (modes = 'H') AS tag_only, count(*) FILTER (modes = 'EH') AS both_sources,
       count(*) FILTER (tag_first) AS tagged_earlier,
       count(*) FILTER (variants > 1) AS multi_variant
FROM devices GROUP BY experiment_id
"""

EXPERIMENT_OVERLAP_SQL = f"""
WITH {log(ATTRIBUTABLE_FILTER)}, {TAGS_CTE}, carried AS (
    SELECT DISTINCT device_id, date, experiment_id, variant FROM tags WHERE variant IS NOT NULL
), cells AS (
    SELECT a.experiment_id AS experiment_a, a.variant AS variant_a,
           b.experiment_id AS experiment_b, b.variant AS variant_b,
           count(DISTINCT device_id) AS devices
    FROM carried a JOIN carried b USING (device_id, date)
    WHERE a.experiment_id < b.experiment_id GROUP BY ALL
)
SELECT *, sum(devices) OVER (PARTITION BY experiment_a, experiment_b, variant_a)
          * sum(devices) OVER (PARTITION BY experiment_a, experiment_b, variant_b)
          / sum(devices) OVER (PARTITION BY experiment_a, experiment_b) AS expected
FROM cells
"""

EXPERIMENT_POWER_PLAN_SQL = f"""
WITH RECURSIVE {log(ATTRIBUTABLE_FILTER, "date BETWEEN DATE '2024-02-05' AND DATE '2024-03-31'")},
specs AS (
    SELECT * FROM experiment_specs
    WHERE len(step_events) >= 2 AND list_count(step_events) = len(step_events)
),
shares AS (
    SELECT experiment_id, arm.variant AS variant,
           sum(arm.weight) / sum(sum(arm.weight)) OVER (PARTITION BY experiment_id) AS share
    FROM (SELECT experiment_id, unnest(arms) AS arm FROM specs)
    WHERE arm.variant IS NOT NULL AND arm.weight > 0 GROUP BY experiment_id, arm.variant
),
walks AS (
    SELECT s.experiment_id, device_id, session_id, date, ts, step_events[2:] AS remaining
    FROM specs s JOIN log ON event_name = step_events[1]
    UNION
    SELECT w.experiment_id, w.device_id, w.session_id, w.date, e.ts, remaining[2:]
    FROM walks w JOIN log e USING (device_id, session_id, date)
    WHERE e.event_name = remaining[1] AND e.ts >= w.ts
),
traffic AS (
    SELECT r.experiment_id, CAST(weeks AS INT) AS weeks, count(DISTINCT device_id) AS devices,
           count(DISTINCT device_id) FILTER (len(remaining) = 0) / nullif(devices, 0) AS rate
    FROM (SELECT experiment_id, unnest(range(1, 9)) AS weeks FROM specs) r
    LEFT JOIN walks w ON w.experiment_id = r.experiment_id AND DATE '2024-03-31' - date < 7 * weeks
    GROUP BY r.experiment_id, weeks
)
SELECT experiment_id, s.variant, weeks, devices, rate,
       2.8 * sqrt(rate * (1 - rate) * (1 / s.share + 1 / c.share) / devices) AS detectable_change
FROM traffic JOIN shares s USING (experiment_id) JOIN shares c USING (experiment_id)
WHERE s.variant <> 'control' AND c.variant = 'control'
"""
