"""Exact counts of active devices over rolling windows, weeks and arbitrary date ranges.

Distinct counts are not additive across days. These operators instead count active days by their
gap to the device's adjacent active day. Those counts are additive and their table size is bounded
by the date range, so the event log is shuffled once regardless of the number of windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    least,
    lit,
    struct,
    to_date,
    try_divide,
)

from footfall.functions.dates import DateLike, as_date, date_literal, days_before
from footfall.operators.calendar import (
    build_calendar,
    explode_date_offsets,
    parse_absolute_ranges,
)
from footfall.operators.events import in_window, compute_partial_event_counts
from footfall.operators.retention import collect_device_dates
from footfall.plans.joins import salted_join


def _explode_with_adjacent_dates(histories: DataFrame, *keys: str) -> DataFrame:
    """Explode the sorted ``dates`` array, adding the ``previous`` and ``following`` dates."""
    return histories.selectExpr(
        *keys,
        """inline(arrays_zip(concat(array(NULL), dates), dates, slice(dates, 2, size(dates))))
           AS (previous, date, following)""",
    ).filter("date IS NOT NULL")


def count_rolling_active_devices(
    events: DataFrame,
    start: DateLike,
    end: DateLike,
    windows: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count distinct devices in the trailing windows that end on each date.

    Returns ``date``, ``active_<n>d`` per window, and ``stickiness``: the ratio of the shortest
    window's count to the longest's.
    """
    min_window = min(windows)
    max_window = max(windows)
    histories = collect_device_dates(
        in_window(events, days_before(start, max_window - 1), end)
    )
    # An active day only covers dates before the device's next one, which avoids double counting.
    days_covered = least(datediff("following", "date"), lit(max_window)).alias("reach")
    daily_counts = (
        _explode_with_adjacent_dates(histories).groupBy("date", days_covered).count()
    )
    return (
        explode_date_offsets(daily_counts, 0, col("reach") - 1)
        .filter(col("date").between(date_literal(start), date_literal(end)))
        .unionByName(
            build_calendar(events.sparkSession, start, end), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(*(expr(f"sum(IF(age < {n}, count, 0)) AS active_{n}d") for n in windows))
        .withColumn(
            "stickiness", try_divide(f"active_{min_window}d", f"active_{max_window}d")
        )
    )


def compute_growth_accounting(
    events: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Count active, new, retained, resurrected and churned devices per week.

    Covers every Monday-to-Sunday week that begins from ``start`` through ``end``. An active
    device is new (never seen before), retained (seen the week before) or resurrected. A device
    counts as churned in its first inactive week.
    """
    start, end = as_date(start), as_date(end)
    first_week = start + dt.timedelta(days=-start.weekday() % 7)
    last_week = days_before(end, end.weekday())
    week_starts = expr("array_distinct(transform(dates, day -> trunc(day, 'week')))")
    histories = collect_device_dates(
        in_window(events, None, last_week + dt.timedelta(days=6))
    )
    active_weeks = _explode_with_adjacent_dates(
        histories.select(week_starts.alias("dates"))
    )
    transitions = active_weeks.selectExpr(
        """stack(2,
            date,     CASE WHEN previous IS NULL THEN 'new'
                           WHEN previous = date - 7 THEN 'retained'
                           ELSE 'resurrected' END,
            date + 7, IF(following = date + 7, NULL, 'churned')) AS (date, kind)"""
    ).filter(col("date").between(date_literal(first_week), date_literal(last_week)))
    week_spine = build_calendar(events.sparkSession, first_week, last_week, every=7)
    kind = col("kind")
    return (
        transitions.unionByName(week_spine, allowMissingColumns=True)
        .groupBy(col("date").alias("week_start"))
        .agg(
            count_if(kind != "churned").alias("active_devices"),
            count_if(kind == "new").alias("new_devices"),
            *(
                count_if(kind == k).alias(k)
                for k in ("retained", "resurrected", "churned")
            ),
        )
    )


def count_activity_by_range(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Add distinct ``events`` and ``devices`` counts for each parseable request's event and range.

    A device is counted once, on the active day in the range whose previous active day precedes the
    range. Two running sums find those days: one over ``previous`` up to each requested start, and
    one over the dates up to each requested end. This avoids joining requests to raw events.
    """
    range_key = ["event_name", "from_day", "to_day"]
    ranges = parse_absolute_ranges(requests)
    valid_ranges = ranges.filter("event_name IS NOT NULL AND from_day <= to_day")
    distinct_ranges = valid_ranges.select(range_key).distinct()

    valid_events = events.filter("event_name IS NOT NULL AND ts IS NOT NULL")
    event_counts = (
        compute_partial_event_counts(
            valid_events, ["event_name", to_date("ts").alias("date")]
        )
        .groupBy("event_name", "date")
        .agg(F.sum("events").alias("events"))
    )
    # A device is new to every range that starts after its previous active day; nulls sort first.
    device_counts = (
        _explode_with_adjacent_dates(
            collect_device_dates(valid_events, "event_name"), "event_name"
        )
        .groupBy("event_name", "date", date_add("previous", 1).alias("from_day"))
        .agg(count("*").alias("devices"))
    )
    range_start_window = Window.partitionBy("event_name", "date").orderBy("from_day")
    daily_counts = (
        _get_event_dates_by_range_start(distinct_ranges, event_counts)
        .unionByName(device_counts, allowMissingColumns=True)
        .withColumn("devices", F.sum("devices").over(range_start_window))
        .filter("events IS NOT NULL")
    )
    range_end_window = Window.partitionBy("event_name", "from_day").orderBy("date")
    range_totals = (
        daily_counts.unionByName(
            distinct_ranges.withColumn("date", col("to_day")), allowMissingColumns=True
        )
        .select(
            *range_key,
            *(
                F.sum(name).over(range_end_window).alias(name)
                for name in ("events", "devices")
            ),
        )
        .filter("to_day IS NOT NULL")
    )
    joined = salted_join(ranges, range_totals, range_key, "left").fillna(
        0, ["events", "devices"]
    )
    return joined.select(*requests.columns, "events", "devices")


def _get_event_dates_by_range_start(
    ranges: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Return daily event counts per event name and range start, up to the latest requested end."""
    daily_series = event_counts.groupBy("event_name").agg(
        collect_list(struct("date", "events")).alias("days")
    )
    range_starts = ranges.groupBy("event_name", "from_day").agg(
        F.max("to_day").alias("furthest")
    )
    return salted_join(
        range_starts, daily_series, ["event_name"], spread_by=["from_day"]
    ).selectExpr(
        "event_name",
        "from_day",
        "inline(filter(days, day -> day.date >= from_day AND day.date <= furthest))",
    )
