"""Session funnel analyses: regional rollups, step timing, conversion trends and drop-off.

These operators process all input events; filter them first with
:func:`footfall.operators.events.in_window`. Events without a device are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from footfall.functions.dates import DateLike, date_literal, days_before
from footfall.functions.stats import one_sample_z
from footfall.functions.text import quoted
from footfall.operators.calendar import build_calendar, explode_date_offsets
from footfall.operators.events import (
    StepLike,
    as_steps,
    filter_attributable_events,
    in_window,
)
from footfall.operators.funnels import (
    ENTRY_ATTRIBUTES,
    UNIT_KEYS,
    build_funnel_units,
    build_step_counts,
)
from footfall.operators.quantiles import compute_exact_percentiles
from footfall.operators.sequences import filter_session_actions, build_session_timelines
from footfall.plans.bounded import broadcast_if_small
from footfall.plans.joins import salted_join


def rollup_by_region(
    events: DataFrame, steps: Sequence[StepLike], countries: DataFrame
) -> DataFrame:
    """Roll up entering ``devices`` and step counts by country, by region and overall.

    ``grouping_level`` identifies the level. Codes are joined to ``countries`` case-insensitively.
    A duplicate code maps to its smallest region, and a code without a region maps to ``unknown``.
    """
    step_names = [step.name for step in as_steps(steps)]
    step_totals = [
        coalesce(F.sum(quoted(name)), lit(0)).alias(name) for name in step_names
    ]
    region_lookup = countries.groupBy(lower("country_code").alias("country_code")).agg(
        F.min("region_name").alias("region_name")
    )
    units = build_funnel_units(
        filter_attributable_events(events), steps, ENTRY_ATTRIBUTES
    )
    units_with_region = units.join(
        broadcast_if_small(region_lookup), "country_code", "left"
    )

    group_keys = ["grouping_level", "region_name", "country_code"]
    levels_expr = f"""stack(3, 'country', region_name, country_code,
                          'region',  region_name, NULL,
                          'total',   NULL,        NULL) AS ({", ".join(group_keys)})"""
    per_device = (
        units_with_region.fillna("unknown", "region_name")
        .selectExpr("device_id", "depth", levels_expr)
        .groupBy("device_id", *group_keys)
        .agg(*build_step_counts(steps))
    )
    # Emit the total row even when no unit entered the funnel.
    total_row = events.sparkSession.sql("SELECT 'total' AS grouping_level")
    return (
        per_device.unionByName(total_row, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(count("device_id").alias("devices"), *step_totals)
    )


def compute_step_timing(
    events: DataFrame, steps: Sequence[StepLike], by: Sequence[str] = ("platform",)
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile time between steps, in microseconds.

    ``by`` lists columns of the entry event. ``step_no`` is 1-based and identifies the step
    reached, so it starts at 2.
    """
    step_durations = expr(
        "zip_with(slice(times, 2, size(times)), times, (next, last) -> next - last)"
    )
    transitions = (
        build_funnel_units(filter_attributable_events(events), steps, by)
        .select(*by, posexplode(step_durations).alias("position", "wait"))
        .withColumn("step_no", col("position") + 2)
    )
    timing = compute_exact_percentiles(
        transitions, [*by, "step_no"], "wait", {"median_us": 50, "p90_us": 90}
    )
    return timing.withColumnsRenamed({"count": "units", "mean": "mean_us"})


def compute_conversion_trend(
    events: DataFrame,
    steps: Sequence[StepLike],
    start: DateLike,
    end: DateLike,
    baseline_days: int = 28,
    alert_below: float = -3.0,
) -> DataFrame:
    """Compare each date's end-to-end conversion with that of the preceding ``baseline_days``.

    ``alert`` flags dates whose ``z_score`` against the baseline is less than ``alert_below``.
    """
    history = filter_attributable_events(
        in_window(events, days_before(start, baseline_days), end)
    )
    daily_counts = (
        build_funnel_units(history, steps)
        .groupBy("date")
        .agg(
            count("*").alias("units"),
            count_if(col("depth") == len(steps)).alias("done"),
        )
    )
    series = (
        explode_date_offsets(daily_counts, 0, baseline_days)
        .filter(col("date").between(date_literal(start), date_literal(end)))
        .unionByName(
            build_calendar(events.sparkSession, start, end), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(
            expr("sum(IF(age = 0, units, 0)) AS entered"),
            expr("sum(IF(age = 0, done, 0)) AS converted"),
            expr(
                "try_divide(sum(IF(age = 0, done, 0)), sum(IF(age = 0, units, 0))) AS rate"
            ),
            expr(
                "try_divide(sum(IF(age > 0, done, 0)), sum(IF(age > 0, units, 0))) AS baseline"
            ),
        )
    )
    z_score = one_sample_z(col("rate"), col("baseline"), col("entered"))
    alert = coalesce(z_score < alert_below, lit(False))
    return series.withColumns({"z_score": z_score, "alert": alert})


def count_dropoff_next_events(
    events: DataFrame, steps: Sequence[StepLike]
) -> DataFrame:
    """Count dropped-off units by ``last_step`` and next event, with each event's share per step.

    ``next_event`` is the unit's earliest strictly later action, or null if there is none.
    """
    actions = filter_session_actions(events)
    units = build_funnel_units(actions, steps).select(
        *UNIT_KEYS,
        col("depth").alias("last_step"),
        array_max("times").alias("stalled_at"),
    )
    later_event = when(
        col("time") > col("stalled_at"), struct("time", "event_id", "label")
    )
    counts = (
        salted_join(build_session_timelines(actions), units, list(UNIT_KEYS))
        .filter(col("last_step") < len(steps))
        .groupBy(*UNIT_KEYS, "last_step")
        .agg(F.min(later_event)["label"].alias("next_event"))
        .groupBy("last_step", "next_event")
        .agg(count("*").alias("units"))
    )
    step_total = F.sum("units").over(Window.partitionBy("last_step"))
    return counts.withColumn("unit_share", col("units") / step_total)
