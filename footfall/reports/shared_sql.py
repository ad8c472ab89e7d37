"""DuckDB SQL fragments shared by the reports' reference queries."""

PERIOD_FILTER = "date BETWEEN DATE '2023-07-01' AND DATE '2024-03-31'"
COHORT_HISTORY_FILTER = "date BETWEEN DATE '2023-07-05' AND DATE '2024-03-31'"
ATTRIBUTABLE_FILTER = "device_id IS NOT NULL AND ts IS NOT NULL"
SESSION_ACTION_FILTER = f"{ATTRIBUTABLE_FILTER} AND session_id IS NOT NULL AND event_name <> 'experiment_participate'"

EDIT_FUNNEL = ("editor_open", "tool_apply", "edit_save")
SHARE_FUNNEL = (*EDIT_FUNNEL, "edit_share")
PURCHASE_FUNNEL = ("paywall_view", "checkout_start", "purchase")

# Labels row ``u`` as 'new' if its device installed the app on that date, otherwise 'old'.
NEW_OLD_EXPR = """CASE WHEN EXISTS (
    SELECT 1 FROM installs i
    WHERE i.app = 'main' AND i.device_id = u.device_id AND CAST(i.ts AS DATE) = u.date
) THEN 'new' ELSE 'old' END"""

TAGS_CTE = """tags AS (
    SELECT device_id, ts, date, event_name, tag.name AS experiment_id, tag.variant AS variant
    FROM (SELECT device_id, ts, date, event_name, unnest(experiments) AS tag FROM log)
)"""

EXPOSURES_CTE = f"""{TAGS_CTE}, sightings AS (
    SELECT *, 'H' AS mode FROM tags
    UNION ALL
    SELECT device_id, ts, date, event_name, experiment_id, variant, 'E'
    FROM log WHERE event_name = 'experiment_participate'
)"""

ASSIGNMENTS_CTE = """assigned AS (
    SELECT device_id, experiment_id, variant, date AS exp_date FROM log
    WHERE event_name = 'experiment_participate'
      AND experiment_id IS NOT NULL AND variant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, experiment_id ORDER BY ts, variant) = 1
)"""


def log(*conditions: str) -> str:
    """Build the ``log`` CTE: events matching all conditions, with a derived ``date`` column."""
    return f"""log AS (
        SELECT * FROM (SELECT *, CAST(ts AS DATE) AS date FROM event_log)
        WHERE {" AND ".join(conditions)}
    )"""


def units(steps: tuple[str, ...], **predicates: str) -> str:
    """Build the ``units`` CTE from ``log``, with step times ``t1``, ``t2``, ... and ``depth``."""
    step_filters = [
        f"e.event_name = '{step}' AND {predicates.get(step, 'true')}" for step in steps
    ]
    ctes = [f"""step1 AS (
            SELECT device_id, session_id, date, platform, lower(e.country_code) AS country_code,
                   ts AS t1
            FROM log e WHERE {step_filters[0]}
            QUALIFY row_number() OVER (
                PARTITION BY device_id, session_id, date
                ORDER BY ts, platform NULLS FIRST, lower(e.country_code) NULLS FIRST) = 1
        )"""]
    for n, step_filter in enumerate(step_filters[1:], start=2):
        ctes.append(f"""step{n} AS (
                SELECT u.*, (
                    SELECT min(e.ts) FROM log e
                    WHERE {step_filter} AND e.device_id = u.device_id AND e.session_id = u.session_id
                      AND e.date = u.date AND e.ts >= u.t{n - 1}) AS t{n}
                FROM step{n - 1} u
            )""")
    steps_reached = " + ".join(
        f"CAST(t{n + 1} IS NOT NULL AS INT)" for n in range(len(steps))
    )
    depth_expr = f"CASE WHEN device_id IS NULL THEN 0 ELSE {steps_reached} END AS depth"
    return ", ".join(
        [*ctes, f"units AS (SELECT *, {depth_expr} FROM step{len(steps)})"]
    )


FIRST_SESSIONS_SUBQUERY = """(
    SELECT * FROM units
    QUALIFY row_number() OVER (
        PARTITION BY device_id, date ORDER BY t1, t2 NULLS FIRST, session_id NULLS FIRST) = 1
)"""


def exposed(source_sql: str, experiment_id: str) -> str:
    """Build the ``exposed`` CTE: first exposure date and variant per device in ``source_sql``."""
    return f"""exposed AS (
        SELECT device_id, variant, date AS exp_date FROM {source_sql}
          AND experiment_id = '{experiment_id}'
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY date, variant NULLS FIRST) = 1
    )"""


PARTICIPATION_SOURCE = "log WHERE event_name = 'experiment_participate'"


def cohort_days(action_filter: str) -> str:
    """Build the ``cohort`` (first-time devices) and ``cohort_days`` (their active days) CTEs."""
    return f"""{log(ATTRIBUTABLE_FILTER, COHORT_HISTORY_FILTER, action_filter)},
    cohort AS (
        SELECT device_id, min(date) AS action_date FROM log
        GROUP BY device_id HAVING min(date) >= DATE '2024-01-01'
    ),
    cohort_days AS (
        SELECT DISTINCT device_id, event_name AS action_name, action_date, date AS event_date,
               CAST(date - action_date AS INT) AS retain_date
        FROM cohort JOIN log USING (device_id)
    )"""


def parse_date_sql(column: str) -> str:
    """Build an expression that parses a request's string column as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                     AND {column} NOT LIKE '0000%' THEN TRY_CAST({column} AS DATE) END"""


REQUESTS_CTE = f"""requests AS (
    SELECT *, {parse_date_sql("start_date")} AS first_day, {parse_date_sql("end_date")} AS last_day
    FROM date_ranges
)"""


def flags(steps: tuple[str, ...]) -> str:
    """Build a 0/1 indicator column for each funnel step, based on ``depth``."""
    return ", ".join(
        f"CAST(depth > {n} AS INT) AS {step}" for n, step in enumerate(steps)
    )


def counts(steps: tuple[str, ...]) -> str:
    """Build aggregates that count the rows reaching each funnel step."""
    return ", ".join(
        f"count(*) FILTER (depth > {n}) AS {step}" for n, step in enumerate(steps)
    )


def rates(steps: tuple[str, ...]) -> str:
    """Build aggregates for each step's conversion rate relative to the first step."""
    return ", ".join(
        f"count(*) FILTER (depth > {n}) / nullif(count(*) FILTER (depth > 0), 0) AS {step}"
        for n, step in enumerate(steps)
    )
