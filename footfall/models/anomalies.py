"""Detect daily conversion drops in funnel steps and find the segments that explain them.

A step's conversion rate is relative to the previous step. Each segment filters on up to two
dimensions and is compared with its own trailing baseline. A segment that always converts poorly
is therefore not flagged, and one with little history, such as a new app version, is compared with
the overall rate. The event log is scanned once; everything else runs on counts per day and segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    max_by,
    sqrt,
    struct,
    unix_date,
)

from footfall.functions.stats import likelihood_z
from footfall.operators.events import StepLike, as_steps, filter_attributable_events
from footfall.operators.funnels import build_funnel_units
from footfall.plans.lineage import materialize

DIMENSIONS = ("platform", "app_version", "country_code", "origin")

_STEP_DAY_KEY = ["date", "step_no"]
# Weight, in units, of the prior that shrinks a segment's baseline towards the overall baseline.
# Also the minimum history the whole funnel needs before a day is tested.
_PRIOR_UNITS = 20


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging a segment as anomalous.

    The drop from baseline must be significant at a family-wise error rate of ``false_alarm``
    across all tested days and steps. Because narrow segments are numerous, each filtered dimension
    requires another ``z_per_dimension`` standard errors. On a large log even tiny drops are
    significant, so lost conversions must also reach the fraction ``drop`` of the segment's
    expected conversions and the fraction ``impact`` of the whole day's.
    """

    false_alarm: float = 0.1
    z_per_dimension: float = 0.5
    drop: float = 0.1
    impact: float = 0.01

    def z(self, n_tests: int) -> float:
        """Return the Bonferroni-corrected critical z-score for ``n_tests`` tests."""
        return -NormalDist().inv_cdf(self.false_alarm / max(n_tests, 1))


def diagnose_drops(
    events: DataFrame,
    steps: Sequence[StepLike],
    dimensions: Sequence[str] = DIMENSIONS,
    baseline_days: int = 28,
    thresholds: Thresholds = Thresholds(),
    top_n: int = 3,
) -> DataFrame:
    """Return up to ``top_n`` segments for each date and step with an anomalous conversion drop.

    Segments are selected greedily, most significant first. A selected segment's units are excluded
    before the rest are retested, so one incident is not reported for several overlapping segments.

    A null dimension means "any", so all-null dimensions indicate an overall drop. ``lost`` is the
    segment's conversion shortfall; the ``day_`` columns describe the whole step on that date.
    """
    if len(steps) < 2:
        raise ValueError("conversion needs at least two steps")
    counts = materialize(_aggregate_conversions(events, steps, dimensions), "cells")
    segments = _with_baselines(
        _aggregate_segments(counts, dimensions), dimensions, baseline_days
    )
    n_tests = counts.select(_STEP_DAY_KEY).distinct().count()
    candidates = materialize(
        _find_anomalous_segments(segments, dimensions, thresholds, n_tests), "suspects"
    )

    results = []
    for rank in range(1, top_n + 1):
        best = max_by(struct(*candidates.columns), struct("strength", "segment")).alias(
            "best"
        )
        top_segments = candidates.groupBy(_STEP_DAY_KEY).agg(best).select("best.*")
        results.append(top_segments.withColumn("segment_rank", lit(rank)))
        if rank == top_n or candidates.isEmpty():
            break
        outside_segment = " OR ".join(
            f"segment.{name} != {name}" for name in dimensions
        )
        counts = counts.join(
            top_segments.select(*_STEP_DAY_KEY, "segment"), _STEP_DAY_KEY
        )
        counts = counts.filter(outside_segment).drop("segment")
        remaining = candidates.drop("units", "converted").join(
            _aggregate_segments(counts, dimensions), [*_STEP_DAY_KEY, "segment"]
        )
        candidates = materialize(
            _find_anomalous_segments(remaining, dimensions, thresholds, n_tests),
            "suspects",
        )

    step_names = lit([step.name for step in as_steps(steps)])
    return reduce(DataFrame.unionByName, results).select(
        *_STEP_DAY_KEY,
        element_at(step_names, col("step_no")).alias("step_name"),
        "segment_rank",
        "segment.*",
        "units",
        expr("converted / units AS rate"),
        "baseline",
        "lost",
        "z_score",
        "day_units",
        "day_rate",
        "day_baseline",
    )


def _aggregate_conversions(
    events: DataFrame, steps: Sequence[StepLike], dimensions: Sequence[str]
) -> DataFrame:
    """Count ``units`` at the previous step and those ``converted``, by date, step and dimensions."""
    normalized_dims = [
        expr(f"coalesce(nullif(lower(trim({d})), ''), 'unknown') AS {d}")
        for d in dimensions
    ]
    return (
        build_funnel_units(filter_attributable_events(events), steps, dimensions)
        .withColumn(
            "step_no", expr(f"explode(sequence(2, least(depth + 1, {len(steps)})))")
        )
        .groupBy(*_STEP_DAY_KEY, *normalized_dims)
        .agg(count("*").alias("units"), expr("count_if(depth >= step_no) AS converted"))
    )


def _aggregate_segments(counts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Roll up counts by ``segment``, a struct of dimension values in which null means "any"."""
    grouping_sets = [
        [*_STEP_DAY_KEY, *dims]
        for size in range(3)
        for dims in combinations(dimensions, size)
    ]
    return (
        counts.groupingSets(grouping_sets, *_STEP_DAY_KEY, *dimensions)
        .agg(F.sum("units").alias("units"), F.sum("converted").alias("converted"))
        .select(
            *_STEP_DAY_KEY, struct(*dimensions).alias("segment"), "units", "converted"
        )
    )


def _with_baselines(
    segments: DataFrame, dimensions: Sequence[str], days: int
) -> DataFrame:
    window = Window.partitionBy("step_no", "segment").orderBy(unix_date("date"))
    history = segments.withColumns(
        {
            f"past_{name}": coalesce(
                F.sum(name).over(window.rangeBetween(-days, -1)), lit(0)
            )
            for name in ("units", "converted")
        }
    )
    is_overall = " AND ".join(f"segment.{name} IS NULL" for name in dimensions)
    overall = history.filter(
        f"{is_overall} AND past_units >= {_PRIOR_UNITS}"
    ).selectExpr(
        *_STEP_DAY_KEY,
        "units AS day_units",
        "converted / units AS day_rate",
        "past_units AS day_past_units",
        "(past_converted + 0.5D) / (past_units + 1) AS day_baseline",
    )
    weight = col("past_units") + _PRIOR_UNITS
    baseline = (col("past_converted") + _PRIOR_UNITS * col("day_baseline")) / weight
    # Effective sample size of the weighted average of the segment and overall rates.
    effective_units = weight**2 / (
        col("past_units") + _PRIOR_UNITS**2 / col("day_past_units")
    )
    joined = history.join(overall, _STEP_DAY_KEY)
    return joined.withColumns({"baseline": baseline, "baseline_units": effective_units})


def _find_anomalous_segments(
    segments: DataFrame, dimensions: Sequence[str], thresholds: Thresholds, n_tests: int
) -> DataFrame:
    units = col("units")
    converted = col("converted")
    baseline = col("baseline")
    # The baseline is itself an estimate, which inflates the standard error when history is short.
    z_score = likelihood_z(converted, units, baseline) / sqrt(
        1 + units / col("baseline_units")
    )
    n_segment_dims = F.size(
        array_compact(array(*(f"segment.{name}" for name in dimensions)))
    )
    return (
        segments.withColumns({"lost": units * baseline - converted, "z_score": z_score})
        .filter(col("lost") >= thresholds.drop * units * baseline)
        .filter(
            col("lost") >= thresholds.impact * col("day_units") * col("day_baseline")
        )
        .withColumn(
            "strength", -col("z_score") - thresholds.z_per_dimension * n_segment_dims
        )
        .filter(col("strength") >= thresholds.z(n_tests))
    )
