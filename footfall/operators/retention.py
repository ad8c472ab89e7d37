"""Cohort retention: group devices by the date of their first action and track when they repeat it.

A device joins the cohort of its first date with the action, provided that date is in the window
and the device was not seen in the preceding lookback period. The same action, including its
predicate, defines prior activity, cohort entry and return.

Reports are derived from one row per device holding its set of active dates. The set is bounded by
the number of days regardless of event volume, and it takes one scan and one shuffle to build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    datediff,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_date,
)

from footfall.functions.dates import (
    DateLike,
    as_date,
    date_literal,
    days_before,
    full_weeks_between,
)
from footfall.operators.events import (
    StepLike,
    as_step,
    filter_attributable_events,
    select_events,
)

LOOKBACK_DAYS = 180


def collect_device_dates(events: DataFrame, *keys: str) -> DataFrame:
    """Collect the distinct event ``dates`` per device and ``keys``, in ascending order."""
    dates = sort_array(collect_set(to_date("ts"))).alias("dates")
    return filter_attributable_events(events).groupBy("device_id", *keys).agg(dates)


def filter_first_seen_since(histories: DataFrame, start: DateLike) -> DataFrame:
    """Keep the histories whose ``dates`` begin on or after ``start``.

    Adds ``action_date``, the first date, and ``days``, each date's offset from it.
    """
    return (
        histories.withColumn("action_date", get("dates", 0))
        .filter(col("action_date") >= date_literal(start))
        .withColumn("days", expr("transform(dates, day -> datediff(day, action_date))"))
    )


def active_days(
    events: DataFrame, action: StepLike, start: DateLike, end: DateLike
) -> DataFrame:
    """Return the distinct ``device_id`` and ``event_date`` pairs for the action in the window."""
    action_events = filter_attributable_events(
        select_events(events, action, start, end)
    )
    return action_events.select(
        "device_id", to_date("ts").alias("event_date")
    ).distinct()


def first_seen(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each device's ``first_date`` with the action, from the lookback through ``end``."""
    history = filter_attributable_events(
        _select_events_with_lookback(events, action, start, end, lookback_days)
    )
    return history.groupBy("device_id").agg(to_date(F.min("ts")).alias("first_date"))


def build_new_cohort(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the devices whose first action falls in the window, with that ``action_date``."""
    return (
        first_seen(events, action, start, end, lookback_days)
        .withColumnRenamed("first_date", "action_date")
        .filter(col("action_date") >= date_literal(start))
    )


def build_cohort_histories(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return ``action_name``, ``action_date``, ``dates`` and ``days`` for each cohort device."""
    histories = collect_device_dates(
        _select_events_with_lookback(events, action, start, end, lookback_days)
    )
    return filter_first_seen_since(histories, start).withColumn(
        "action_name", lit(as_step(action).name)
    )


def _select_events_with_lookback(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    lookback_days: int,
) -> DataFrame:
    if lookback_days < 0:
        raise ValueError(f"the lookback cannot be negative, got {lookback_days}")
    return select_events(
        events, action, days_before(start, lookback_days), as_date(end)
    )


class Retention:
    """Retention reports for one action and window. Each method returns a lazy DataFrame."""

    def __init__(
        self,
        events: DataFrame,
        action: StepLike,
        start: DateLike,
        end: DateLike,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        self._start = as_date(start)
        self._end = as_date(end)
        self._cohort = build_cohort_histories(events, action, start, end, lookback_days)

    def rows(self) -> DataFrame:
        """Return one row per cohort device and ``event_date``, with day offset ``retain_date``."""
        return self._cohort.select(
            "device_id",
            "action_name",
            "action_date",
            explode("dates").alias("event_date"),
        ).withColumn("retain_date", datediff("event_date", "action_date"))

    def returned_days(self) -> DataFrame:
        """Return the retained devices, each with its sorted day offsets in ``retain_days``."""
        retain_days = array_remove("days", 0).alias("retain_days")
        retained_devices = self._cohort.filter(size("dates") > 1)
        return retained_devices.select(
            "device_id", "action_date", "action_name", retain_days
        )

    def daily_counts(self) -> DataFrame:
        """Count devices per cohort date and day offset. Day 0 is the cohort size."""
        grouped = self.rows().groupBy("action_date", "retain_date", "action_name")
        return grouped.agg(count("*").alias("retained_count"))

    def weekly_counts(self) -> DataFrame:
        """Count distinct devices per cohort and return week, labelled ``week0``, ``week1``, ...

        Cohort weeks count from the start of the window, return weeks from each device's own
        first date. Neither is a calendar week.
        """
        labels = {name: _week_label(name) for name in ("initial_week", "retain_week")}
        return self._weekly_cells().withColumns(labels)

    def daily_matrix(
        self, max_day: int | None = None, zero_fill: bool = False
    ) -> DataFrame:
        """Pivot counts to rows sorted by cohort date and a column per day offset up to ``max_day``.

        An empty cell is null. With ``zero_fill`` it is 0 unless it lies beyond the window, which
        distinguishes zero retention from periods not yet observed.
        """
        max_offset = (self._end - self._start).days if max_day is None else max_day
        max_observed = (
            datediff(date_literal(self._end), "action_date") if zero_fill else None
        )
        return _pivot_retention_counts(
            self.daily_counts(),
            "action_date",
            "retain_date",
            "",
            max_offset,
            max_observed,
        )

    def weekly_matrix(
        self, max_week: int | None = None, zero_fill: bool = False
    ) -> DataFrame:
        """Pivot to sorted cohort-week rows and return-week columns; see :meth:`daily_matrix`."""
        window_weeks = (self._end - self._start).days // 7
        max_offset = window_weeks if max_week is None else max_week
        max_observed = window_weeks - col("initial_week") if zero_fill else None
        counts = self._weekly_cells()
        matrix = _pivot_retention_counts(
            counts, "initial_week", "retain_week", "week", max_offset, max_observed
        )
        return matrix.withColumn("initial_week", _week_label("initial_week"))

    def _weekly_cells(self) -> DataFrame:
        device_weeks = self._cohort.select(
            full_weeks_between(date_literal(self._start), "action_date").alias(
                "initial_week"
            ),
            expr(
                "explode(array_distinct(transform(days, d -> int(d div 7)))) AS retain_week"
            ),
            "action_name",
        )
        return device_weeks.groupBy(*device_weeks.columns).agg(
            count("*").alias("retained_count")
        )


def _week_label(week_col: str) -> Column:
    return concat(lit("week"), col(week_col).cast("string"))


def _pivot_retention_counts(
    counts: DataFrame,
    cohort_col: str,
    offset_col: str,
    prefix: str,
    max_offset: int,
    max_observed: Column | None,
) -> DataFrame:
    """Pivot counts by offset. The window determines the columns, so no discovery job is needed."""
    offsets = range(max(max_offset, 0) + 1)
    counts_by_offset = map_from_entries(
        collect_list(struct(offset_col, "retained_count"))
    )
    cohorts = (
        counts.groupBy(cohort_col)
        .agg(counts_by_offset.alias("counts"))
        .orderBy(cohort_col)
    )
    if max_observed is None:
        return cohorts.selectExpr(
            cohort_col, *(f"counts[{n}] AS `{prefix}{n}`" for n in offsets)
        )
    return cohorts.withColumn("observed", max_observed).selectExpr(
        cohort_col,
        *(
            f"coalesce(counts[{n}], IF({n} <= observed, 0, NULL)) AS `{prefix}{n}`"
            for n in offsets
        ),
    )
