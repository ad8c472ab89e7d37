"""Power analysis for planned experiments, based on recent funnel traffic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, size, when

from footfall.functions.dates import (
    DateLike,
    as_date,
    date_literal,
    days_before,
    full_weeks_between,
)
from footfall.operators.events import as_steps
from footfall.operators.experiment_stats import CONTROL
from footfall.operators.saved_funnels import MAX_DEFINITIONS, FunnelSet, SavedFunnel
from footfall.plans.bounded import collect_bounded, create_local_dataframe

_COMPARISON_SCHEMA = "funnel int, experiment_id string, variant string, spread double"
_TRAFFIC_SCHEMA = "funnel int, weeks int, devices bigint, rate double"


def estimate_minimum_detectable_effects(
    events: DataFrame,
    specs: DataFrame,
    end: DateLike,
    max_weeks: int = 8,
    control: str = CONTROL,
    standard_errors: float = 2.8,
) -> DataFrame:
    """Estimate each variant's ``detectable_change`` in conversion for 1 to ``max_weeks`` weeks.

    For each duration, ``devices`` is the number that entered the experiment's funnel in that many
    ``weeks`` up to ``end``, and ``rate`` is the fraction that completed it within a session. An
    effect of 2.8 ``standard_errors`` is detected with 80% power at 5% significance. The rate and
    effect are null when there are no devices. Experiments are skipped unless they have a control
    and at least two steps, all named.

    A single scan covers all experiments and durations: a device counts in every lookback window
    that includes its latest funnel entry.
    """
    if max_weeks < 1:
        raise ValueError("a run takes at least one week")
    spark, end = events.sparkSession, as_date(end)
    funnel_ids, comparisons = {}, []
    for steps, *comparison in _iter_control_comparisons(
        collect_bounded(specs, MAX_DEFINITIONS), control
    ):
        comparisons.append((funnel_ids.setdefault(steps, len(funnel_ids)), *comparison))
    start = days_before(end, 7 * max_weeks - 1)
    funnels = [
        SavedFunnel(" > ".join(steps), as_steps(steps), start, end)
        for steps in funnel_ids
    ]
    if funnels:
        traffic = _compute_recent_traffic(events, funnels, end, max_weeks)
    else:
        traffic = create_local_dataframe(spark, [], _TRAFFIC_SCHEMA)

    detectable_change = standard_errors * expr(
        "sqrt(rate * (1 - rate) * spread / devices)"
    )
    return (
        create_local_dataframe(spark, comparisons, _COMPARISON_SCHEMA)
        .withColumn("weeks", explode(sequence(lit(1), lit(max_weeks))))
        .join(traffic, ["funnel", "weeks"], "left")
        .fillna(0, ["devices"])
        .withColumn("detectable_change", detectable_change)
        .select(
            "experiment_id", "variant", "weeks", "devices", "rate", "detectable_change"
        )
    )


def _iter_control_comparisons(specs: Iterable[Row], control: str) -> Iterator[tuple]:
    """Yield ``(steps, experiment_id, variant, spread)`` for each treatment variant.

    ``spread`` is the sum of the inverse traffic shares of the variant and the control.
    """
    for spec in specs:
        steps = tuple(spec.step_events or ())
        weights = Counter()
        for arm in filter(None, spec.arms or ()):
            if arm.variant is not None and (arm.weight or 0) > 0:
                weights[arm.variant] += arm.weight
        if len(steps) < 2 or None in steps or control not in weights:
            continue
        total_weight = sum(weights.values())
        control_weight = weights.pop(control)
        for variant, weight in weights.items():
            yield steps, spec.experiment_id, variant, total_weight / weight + total_weight / control_weight


def _compute_recent_traffic(
    events: DataFrame, funnels: list[SavedFunnel], end: DateLike, max_weeks: int
) -> DataFrame:
    funnel_set = FunnelSet(funnels)
    funnel_ids = explode(sequence(lit(0), lit(len(funnels) - 1)))
    units = funnel_set.with_depths(
        funnel_set.timelines(events).withColumn("funnel", funnel_ids)
    )
    lookback_weeks = (full_weeks_between("date", date_literal(end)) + 1).cast("int")
    devices = units.groupBy("funnel", "device_id").agg(
        F.min(when(col("depth") > 0, lookback_weeks)).alias("entered"),
        F.min(when(col("depth") == size("route"), lookback_weeks)).alias("completed"),
    )
    return (
        devices.withColumn("weeks", explode(sequence("entered", lit(max_weeks))))
        .groupBy("funnel", "weeks")
        .agg(
            count("*").alias("devices"),
            expr("count_if(completed <= weeks) / count(*)").alias("rate"),
        )
    )
