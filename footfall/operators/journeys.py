"""Device-level funnels that span sessions and days within a conversion window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, size, struct, to_date

from footfall.functions.dates import (
    MICROS_PER_DAY,
    epoch_micros,
    from_epoch_micros,
    to_micros,
)
from footfall.operators.events import StepLike, as_steps, filter_attributable_events
from footfall.operators.funnels import (
    validate_step_labels,
    build_step_counts,
    match_step_events,
)
from footfall.operators.installs import get_first_installs
from footfall.operators.matching import build_step_chains, first_chains
from footfall.plans.joins import salted_join


def _match_device_steps(events: DataFrame, steps: Sequence[StepLike]) -> DataFrame:
    return match_step_events(filter_attributable_events(events), steps).selectExpr(
        "device_id", "step", f"unix_date(date) * {MICROS_PER_DAY} + time AS time"
    )


def get_furthest_attempts(
    events: DataFrame, steps: Sequence[StepLike], conversion_window: dt.timedelta
) -> DataFrame:
    """Return each device's deepest funnel attempt, choosing the earliest on a tie.

    Every first-step event starts an attempt. Later steps count if they occur within
    ``conversion_window`` of that start (inclusive). Returns ``device_id``, ``depth`` and a column
    per step with the time it was reached, or null.
    """
    steps = as_steps(steps)
    validate_step_labels(steps, ["device_id", "depth"])
    times_in_window = expr(
        f"filter(times, reached -> reached - times[0] <= {to_micros(conversion_window)})"
    )
    furthest_attempts = (
        build_step_chains(_match_device_steps(events, steps), ["device_id"], len(steps))
        .withColumn("times", times_in_window)
        .groupBy("device_id")
        .agg(F.min(struct(-size("times"), "times"))["times"].alias("times"))
    )
    ts_type = events.schema["ts"].dataType
    step_time_cols = [
        from_epoch_micros(get("times", i), ts_type).alias(step.name)
        for i, step in enumerate(steps)
    ]
    return furthest_attempts.select(
        "device_id", size("times").alias("depth"), *step_time_cols
    )


def compute_activation_funnel(
    events: DataFrame,
    installs: DataFrame,
    steps: Sequence[StepLike],
    conversion_window: dt.timedelta,
) -> DataFrame:
    """Count devices reaching each step within ``conversion_window`` of their first install.

    The end of the window is exclusive. Returns the ``installed`` device count and a count per
    step for each ``install_date`` and ``channel``.
    """
    validate_step_labels(steps, ["install_date", "channel", "installed"])
    cohort_keys = ["install_date", "channel"]
    devices = get_first_installs(installs).select(
        "device_id",
        to_date("installed_at").alias("install_date"),
        "channel",
        epoch_micros("installed_at").alias("opens"),
    )
    matches = (
        salted_join(_match_device_steps(events, steps), devices, ["device_id"])
        .filter(f"time >= opens AND time < opens + {to_micros(conversion_window)}")
        .drop("opens")
    )
    depths = first_chains(matches, ["device_id", *cohort_keys], len(steps)).select(
        *cohort_keys, size("times").alias("depth")
    )
    return (
        devices.unionByName(depths, allowMissingColumns=True)
        .groupBy(*cohort_keys)
        .agg(count("device_id").alias("installed"), *build_step_counts(steps))
    )
