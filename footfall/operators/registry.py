"""Compute the funnels of all registered experiments in a single batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, collect_list, expr, inline, struct

from footfall.operators.events import as_steps
from footfall.operators.exposure import (
    FROM_TAGS,
    MODES,
    PARTICIPATION_EVENT,
    get_all_exposures,
    get_first_exposures,
)
from footfall.operators.funnels import UNIT_KEYS
from footfall.operators.saved_funnels import (
    MAX_DEFINITIONS,
    BatchResult,
    FunnelSet,
    SavedFunnel,
)
from footfall.plans.bounded import collect_bounded, create_local_dataframe
from footfall.plans.joins import salted_join

logger = logging.getLogger(__name__)

IN_REGISTERED_WINDOW = """(start_date IS NULL OR date(ts) >= start_date)
                      AND (end_date IS NULL OR date(ts) <= end_date)"""

_REGISTRY_SCHEMA = """funnel int, experiment_id string, exposure_mode string, event_name string,
                      start_date date, end_date date, step_count int"""
_REPORT_SCHEMA = (
    "experiment_id string, variant string, step_no int, units bigint, rate double"
)


def run_registered_experiments(events: DataFrame, specs: DataFrame) -> BatchResult:
    """Compute ``units`` and ``rate`` per experiment, variant and step using shared scans.

    Each experiment has its own exposure mode, steps and window. Experiments with an unknown mode,
    an unnamed step or fewer than two steps are logged and skipped.
    """
    spark = events.sparkSession
    funnels, registry_rows, rejected = [], [], {}
    for spec in collect_bounded(specs, MAX_DEFINITIONS):
        try:
            funnel = _parse_spec(spec)
        except ValueError as error:
            rejected[spec.experiment_id] = str(error)
            logger.warning("Rejected the experiment %r: %s", spec.experiment_id, error)
        else:
            registry_rows.append(
                (len(funnels), *_build_registry_row(funnel, spec.exposure_mode))
            )
            funnels.append(funnel)
    if not funnels:
        return BatchResult(create_local_dataframe(spark, [], _REPORT_SCHEMA), rejected)

    funnel_set = FunnelSet(funnels)
    registry = broadcast(create_local_dataframe(spark, registry_rows, _REGISTRY_SCHEMA))
    exposures = (
        get_all_exposures(funnel_set.covered(events))
        .join(registry, ["experiment_id", "exposure_mode", "event_name"])
        .filter(IN_REGISTERED_WINDOW)
    )
    # Collect exposures into one row per device so each session is joined once for all experiments.
    device_exposures = (
        get_first_exposures(exposures, ["device_id", "funnel"])
        .groupBy("device_id")
        .agg(collect_list(struct("funnel", "variant", "exp_date")).alias("exposures"))
    )
    sessions = funnel_set.timelines(events)
    matches = funnel_set.marks(funnel_set.wanted(events))
    units = funnel_set.with_depths(
        salted_join(
            sessions,
            device_exposures,
            ["device_id"],
            spread_by=UNIT_KEYS,
            traffic=matches,
        )
        .select("session_id", "date", "marks", inline("exposures"))
        .filter("exp_date <= date")
    )
    report = (
        units.groupBy("funnel", "variant", "depth")
        .count()
        .join(registry, "funnel")
        .withColumn("step_no", expr("explode(sequence(1, step_count))"))
        .groupBy("experiment_id", "variant", "step_no")
        .agg(
            expr("sum(IF(depth >= step_no, count, 0)) AS units"),
            expr("sum(IF(depth >= 1, count, 0)) AS entered"),
        )
        .filter("entered > 0")
        .selectExpr(
            "experiment_id", "variant", "step_no", "units", "units / entered AS rate"
        )
    )
    return BatchResult(report, rejected)


def _parse_spec(spec: Row) -> SavedFunnel:
    if spec.exposure_mode not in MODES:
        raise ValueError(
            f"the exposure mode must be one of {MODES}, got {spec.exposure_mode!r}"
        )
    if len(spec.step_events or []) < 2:
        raise ValueError("an experiment's funnel needs at least two steps")
    steps = as_steps(spec.step_events)
    return SavedFunnel(spec.experiment_id, steps, spec.start_date, spec.end_date)


def _build_registry_row(funnel: SavedFunnel, mode: str) -> tuple:
    exposure_event = funnel.steps[0].event if mode == FROM_TAGS else PARTICIPATION_EVENT
    return (
        funnel.name,
        mode,
        exposure_event,
        funnel.start,
        funnel.end,
        len(funnel.steps),
    )
