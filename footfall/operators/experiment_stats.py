"""Estimate experiment treatment effects, with the device as the randomization unit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    percentile,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from footfall.functions.stats import snap_to_zero, two_sample_z
from footfall.operators.events import (
    StepLike,
    filter_attributable_events,
    select_events,
)
from footfall.operators.exposure import (
    Experiment,
    join_after_exposure,
    get_variant_assignments,
    get_event_exposures,
    get_experiment_exposures,
)
from footfall.operators.funnels import build_funnel_units
from footfall.operators.retention import collect_device_dates
from footfall.plans.bounded import broadcast_if_small
from footfall.plans.joins import plain_join

CONTROL = "control"


def with_days_since_exposure(
    assignments: DataFrame, events: DataFrame, *keys: str
) -> DataFrame:
    """Add ``days``: the offsets from ``exp_date`` to each date on which the device has events."""
    day_offsets = expr(
        "transform(coalesce(dates, array()), day -> datediff(day, exp_date))"
    )
    joined = assignments.join(
        collect_device_dates(events, *keys), ["device_id", *keys], "left"
    )
    return joined.withColumn("days", day_offsets).drop("dates")


def _count_active_days_between(first_day: int, last_day: int) -> Column:
    return expr(f"size(filter(days, day -> day >= {first_day} AND day <= {last_day}))")


def run_lift_test(
    events: DataFrame,
    specs: DataFrame,
    days: int = 7,
    control: str = CONTROL,
    critical_z: float = 1.96,
) -> DataFrame:
    """Test each variant's conversion rate against the control, for every registered experiment.

    A device converts if it performs the experiment's last step within ``days`` calendar days,
    starting on its exposure date. ``lift`` is the ratio of the rates and ``z_score`` is the pooled
    two-sample statistic; both are null for the control itself and wherever they are undefined.
    """
    goals = specs.selectExpr(
        "experiment_id", "try_element_at(step_events, -1) AS event_name"
    )
    goals = broadcast_if_small(goals)
    assignments = get_variant_assignments(get_event_exposures(events)).join(
        goals, "experiment_id"
    )
    goal_events = events.join(goals, "event_name", "left_semi")
    arm_stats = (
        with_days_since_exposure(assignments, goal_events, "event_name")
        .groupBy("experiment_id", "variant")
        .agg(
            count("*").alias("devices"),
            count_if(_count_active_days_between(0, days - 1) > 0).alias("converted"),
        )
        .withColumn("rate", col("converted") / col("devices"))
    )

    def control_value(name: str) -> Column:
        is_control = col("variant") == control
        value = F.max(when(is_control, col(name))).over(
            Window.partitionBy("experiment_id")
        )
        return when(~is_control, value)

    control_cols = {
        f"base_{name}": control_value(name) for name in ("devices", "converted", "rate")
    }
    z_score = two_sample_z(
        col("converted"), col("devices"), col("base_converted"), col("base_devices")
    )
    return (
        arm_stats.withColumns(control_cols)
        .withColumns({"lift": try_divide("rate", "base_rate"), "z_score": z_score})
        .withColumn("significant", F.abs("z_score") > critical_z)
        .drop(*control_cols)
    )


def compute_cuped_metric(
    events: DataFrame, experiment: Experiment, action: StepLike, days: int = 14
) -> DataFrame:
    """Compute mean active days per variant, raw and CUPED-adjusted for pre-exposure activity.

    The metric ``y`` counts dates with the action in the ``days`` days starting at exposure, and
    the covariate ``x`` counts them in a pre-period of the same length. The adjusted value is
    ``y - theta * (x - mean(x))``, where ``theta`` is the regression slope of y on x over all
    devices. The error columns are standard errors of the means.
    """
    devices = with_days_since_exposure(
        get_variant_assignments(get_experiment_exposures(events, experiment)),
        select_events(events, action),
    )
    # Both counts are small integers, so their joint histogram is compact and loses no information.
    histogram = devices.groupBy(
        "experiment_id",
        "variant",
        _count_active_days_between(-days, -1).alias("x"),
        _count_active_days_between(0, days - 1).alias("raw"),
    ).agg(count("*").alias("n"))

    def weighted_mean(value: Column, *keys: str) -> Column:
        window = Window.partitionBy("experiment_id", *keys)
        return F.sum(col("n") * value).over(window) / F.sum("n").over(window)

    x = col("x")
    raw = col("raw")
    metrics = ("raw", "adjusted")
    histogram = (
        histogram.withColumn("x", x - weighted_mean(x))
        .withColumn(
            "theta",
            coalesce(
                try_divide(weighted_mean(x * raw), weighted_mean(x * x)), lit(0.0)
            ),
        )
        .withColumn("adjusted", raw - col("theta") * x)
        .withColumns(
            {f"{name}_mean": weighted_mean(col(name), "variant") for name in metrics}
        )
    )

    def standard_error(name: str) -> Column:
        variance = expr(
            f"try_divide(sum(n * pow({name} - {name}_mean, 2)), sum(n) - 1)"
        )
        return sqrt(variance / F.sum("n"))

    return histogram.groupBy("experiment_id", "variant").agg(
        F.sum("n").alias("devices"),
        *(
            snap_to_zero(F.max(name)).alias(name)
            for name in ("theta", "raw_mean", "adjusted_mean")
        ),
        *(
            snap_to_zero(standard_error(name)).alias(f"{name}_error")
            for name in metrics
        ),
    )


def compute_bootstrap_interval(
    events: DataFrame,
    experiment: Experiment,
    steps: Sequence[StepLike],
    confidence: float = 0.95,
    replicates: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Compute session conversion per variant with a device-level bootstrap confidence interval.

    Sessions of one device are not independent, so a binomial interval would be too narrow. The
    Poisson bootstrap resamples each device independently. Devices with the same session and
    conversion counts are resampled as one group, so the cost barely grows with data volume.
    """
    sessions = build_funnel_units(
        filter_attributable_events(events).filter("session_id IS NOT NULL"), steps
    )
    daily_counts = sessions.groupBy("device_id", "date").agg(
        count("*").alias("units"), count_if(col("depth") == len(steps)).alias("done")
    )
    profiles = (
        join_after_exposure(
            daily_counts,
            get_variant_assignments(get_experiment_exposures(events, experiment)),
            plain_join,
        )
        .groupBy("device_id", "variant")
        .agg(F.sum("units").alias("units"), F.sum("done").alias("done"))
        .groupBy("variant", "units", "done")
        .agg(count("*").alias("devices"))
    )
    rates = (
        _resample_profiles(profiles, replicates, seed)
        .groupBy("variant", "replicate")
        .agg(
            F.sum("devices").alias("devices"),
            F.sum("units").alias("units"),
            try_divide(F.sum("done"), F.sum("units")).alias("rate"),
        )
    )
    resampled_rate = when(col("replicate") > 0, col("rate"))
    tail_probability = (1 - confidence) / 2
    return rates.groupBy("variant").agg(
        *(
            min_by(name, "replicate").alias(name)
            for name in ("devices", "units", "rate")
        ),
        percentile(resampled_rate, tail_probability).alias("ci_low"),
        percentile(resampled_rate, 1 - tail_probability).alias("ci_high"),
    )


def _resample_profiles(profiles: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return partial sums of the resampled profiles per variant. Replicate 0 is the observed data.

    Each profile seeds its own RNG, so results are independent of partitioning and task retries.
    """
    schema = (
        "variant string, replicate bigint, devices bigint, units bigint, done bigint"
    )
    column_names = StructType.fromDDL(schema).names

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for variant, units, conversions, devices in zip(
                *batch.to_pydict().values()
            ):
                rng = np.random.default_rng(
                    [seed, zlib.crc32(variant.encode()), units, conversions]
                )
                weights = np.append(devices, rng.poisson(devices, replicates))
                totals[variant] = totals.get(variant, 0) + np.outer(
                    [1, units, conversions], weights
                )
        for variant, sums in totals.items():
            replicate_ids = np.arange(replicates + 1)
            yield pa.record_batch(
                [[variant] * len(replicate_ids), replicate_ids, *sums], column_names
            )

    return profiles.mapInArrow(resample_partition, schema)
