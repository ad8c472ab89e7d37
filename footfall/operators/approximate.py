"""Approximate metrics from fixed-size sketches and samples, for when exact ones cost too much."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    posexplode,
    rint,
    spark_partition_id,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    when,
    xxhash64,
)

from footfall.functions.arrays import ascending_sequence
from footfall.functions.dates import DateLike, as_date, date_literal, full_weeks_between
from footfall.functions.stats import hash_fraction
from footfall.operators.calendar import explode_date_offsets
from footfall.operators.events import (
    StepLike,
    filter_attributable_events,
    select_events,
)
from footfall.operators.funnels import build_funnel_units

# Every input task yields a sketch per group. They are merged in this many shards first, so that
# no single task has to merge them all.
_MERGE_SHARDS = 64


def _shard_id() -> Column:
    return (spark_partition_id() % _MERGE_SHARDS).alias("shard")


def _device_hash() -> Column:
    """Hash ``device_id`` so empty IDs are counted; Spark's sketches skip empty strings."""
    return xxhash64("device_id")


def build_daily_device_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the devices per ``event_name`` and ``date``.

    A sketch has ``2 ** precision`` registers: 16 KB and a 0.8% standard error by default.
    It is safe to store multiple sketches for the same day, as merging ignores duplicates.
    """
    return (
        filter_attributable_events(events)
        .filter("event_name IS NOT NULL")
        .select("event_name", to_date("ts").alias("date"), _shard_id(), "device_id")
        .groupBy("date", "event_name", "shard")
        .agg(hll_sketch_agg(_device_hash(), precision).alias("sketch"))
        .groupBy("event_name", "date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_devices(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct devices (``active_<n>d``) per trailing window for each sketched date."""

    def estimate_for_window(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return (
        explode_date_offsets(sketches, 0, max(windows) - 1)
        .groupBy("event_name", "date")
        .agg(F.min("age").alias("age"), *map(estimate_for_window, windows))
        .filter("age = 0")
        .drop("age")
    )


def estimate_weekly_returns(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    precision: int = 14,
) -> DataFrame:
    """For each ``base_week`` and later ``return_week``, estimate the devices active in both.

    Weeks are numbered from ``start``. Each is aggregated into one theta sketch, which unlike
    HyperLogLog supports intersection, so comparing weeks costs the same for any number of devices.
    """
    week = full_weeks_between(date_literal(start), to_date("ts")).alias("week")
    weekly_sketches = (
        filter_attributable_events(select_events(events, action, start, end))
        .select(week, _shard_id(), "device_id")
        .groupBy("week", "shard")
        .agg(theta_sketch_agg(_device_hash(), precision).alias("sketch"))
        .groupBy("week")
        .agg(theta_union_agg("sketch", precision).alias("sketch"))
    )
    # Replicate each sketch to every (base_week, return_week) pair that includes its week.
    last_week = (as_date(end) - as_date(start)).days // 7
    week_pairs = weekly_sketches.withColumn(
        "other", explode(ascending_sequence(0, last_week))
    ).selectExpr(
        "least(week, other) AS base_week",
        "greatest(week, other) AS return_week",
        "IF(week < other, theta_sketch_estimate(sketch), NULL) AS base_devices",
        "sketch",
    )
    return (
        week_pairs.groupBy("base_week", "return_week")
        .agg(
            count("*").alias("sides"),
            F.max("base_devices").alias("base_devices"),
            theta_sketch_estimate(theta_intersection_agg("sketch")).alias("returned"),
        )
        .filter("sides = 2")
        .withColumn("returned", least("returned", "base_devices"))
        .drop("sides")
    )


def estimate_conversion_times(
    events: DataFrame,
    steps: Sequence[StepLike],
    by: Sequence[str],
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles (``p<n>_us``) of funnel completion time in microseconds, per group.

    ``by`` names columns of the entry event, and ``units`` is the exact number of completions.
    """
    duration = array_max("times") - array_min("times")
    quantiles = percentile_approx(
        duration, [n / 100 for n in percents], math.ceil(1 / rank_error)
    )
    percentile_columns = [
        quantiles[i].alias(f"p{percent}_us") for i, percent in enumerate(percents)
    ]
    return (
        build_funnel_units(filter_attributable_events(events), steps, by)
        .filter(col("depth") == len(steps))
        .groupBy(*by)
        .agg(count("*").alias("units"), *percentile_columns)
    )


def find_heavy_hitter_devices(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find devices with an outsized share of each month's received rows, without a large shuffle.

    Every device with at least ``share`` of a month's rows is reported, and none with less than half
    of that. A frequent-items sketch bounds the ``estimated_rows`` error to a quarter of that share.
    """
    threshold = 0.75 * share
    # The sketch error is at most 3.5 / slots, and Spark allocates 4/3 slots per tracked item.
    max_items_tracked = math.ceil(3.5 * 0.75 / (share / 4))
    month = trunc(to_date("received_ts"), "month").alias("month_start")
    partial_sketch = expr(
        f"approx_top_k_accumulate(device_id, {max_items_tracked}) AS items"
    )
    merged_sketch = expr(f"approx_top_k_combine(items, {max_items_tracked}) AS items")
    monthly_sketches = (
        events.filter("device_id IS NOT NULL")
        .select(month, _shard_id(), "device_id")
        .groupBy("month_start", "shard")
        .agg(count("*").alias("month_rows"), partial_sketch)
        .groupBy("month_start")
        .agg(F.sum("month_rows").alias("month_rows"), merged_sketch)
    )
    # At most this many devices can each account for share / 2 of the rows.
    top_k = math.ceil(2 / share)
    return monthly_sketches.selectExpr(
        "month_start",
        f"inline(approx_top_k_estimate(items, {top_k})) AS (device_id, estimated_rows)",
        "month_rows",
    ).filter(col("estimated_rows") >= threshold * col("month_rows"))


def sampled_funnel(
    events: DataFrame,
    steps: Sequence[StepLike],
    fraction: float = 0.1,
    salt: str = "sample",
) -> DataFrame:
    """Estimate the devices reaching each step from a deterministic device-level sample.

    Whether a device is sampled depends only on its ID and the ``salt``.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, got {fraction}")
    sample = filter_attributable_events(events).filter(
        hash_fraction("device_id", salt) < fraction
    )
    device_depths = (
        build_funnel_units(sample, steps)
        .groupBy("device_id")
        .agg(F.max("depth").alias("depth"))
    )
    step_counts = array(*(count_if(col("depth") > n) for n in range(len(steps))))
    return (
        device_depths.agg(step_counts.alias("reached"))
        .select(posexplode("reached").alias("position", "sampled_devices"))
        .select(
            (col("position") + 1).alias("step_no"),
            "sampled_devices",
            rint(col("sampled_devices") / fraction)
            .cast("bigint")
            .alias("estimated_devices"),
        )
    )
