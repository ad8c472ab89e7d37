"""Funnels over the devices of an A/B experiment, split by variant."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, to_date

from footfall.functions.dates import DateLike, date_literal
from footfall.functions.text import quoted
from footfall.operators.events import StepLike, filter_attributable_events, in_window
from footfall.operators.exposure import (
    Experiment,
    join_after_exposure,
    get_first_exposures,
    get_experiment_exposures,
)
from footfall.operators.funnels import (
    ENTRY_ATTRIBUTES,
    as_column_names,
    validate_step_labels,
    count_steps_by_device_day,
    funnel_flags,
    choose_flags_join,
    aggregate_steps,
)
from footfall.operators.installs import install_dates
from footfall.plans.joins import plain_join


def experiment_flags(
    events: DataFrame,
    experiment: Experiment,
    steps: Sequence[StepLike],
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    grain: str = "session",
    dated: bool = True,
    installs: DataFrame | None = None,
    attributes: Sequence[str] = ENTRY_ATTRIBUTES,
) -> DataFrame:
    """Return funnel flags for the experiment's devices, with their ``variant``.

    Only exposures inside the window count, and tags are read without the first step's predicate.
    Units count from the exposure date onward, or over the whole window with ``dated=False``.

    A device exposed to several variants is assigned the earliest by date, or the smallest on a tie
    or with ``dated=False``. A single-step funnel lists each event under every applicable variant.
    """
    events = filter_attributable_events(in_window(events, start, end))
    flags = funnel_flags(events, steps, start, end, grain=grain, attributes=attributes)
    device_variants = _get_device_variants(events, experiment, steps, dated).select(
        "device_id", "variant", "exp_date"
    )
    columns = [quoted(name) for name in flags.columns]
    if installs is not None:
        # Attach install dates to the variant lookup so the units are joined only once.
        device_installs = install_dates(in_window(installs, start, end))
        device_installs = device_installs.groupBy("device_id").agg(
            collect_set("install_date").alias("install_dates")
        )
        device_variants = device_variants.join(device_installs, "device_id", "left")
        columns.insert(
            -len(steps), "IF(array_contains(install_dates, date), 'new', 'old') new_old"
        )
    columns.insert(-len(steps), "variant")
    join = choose_flags_join(events, steps, grain)
    joined = join(flags.drop("variant"), device_variants, ["device_id"], "inner")
    return joined.filter("exp_date <= date").selectExpr(*columns)


def _get_device_variants(
    events: DataFrame, experiment: Experiment, steps: Sequence[StepLike], dated: bool
) -> DataFrame:
    """Return each device's ``variant`` and the ``exp_date`` from which to attribute its units."""
    validate_step_labels(steps, ["variant", "exp_date", "install_dates"])
    exposure_events = get_experiment_exposures(events, experiment.for_funnel(steps))
    if not dated:
        exposure_events = exposure_events.withColumn("ts", date_literal(dt.date.min))
    if len(steps) > 1:
        return get_first_exposures(exposure_events)
    return exposure_events.groupBy("device_id", "variant").agg(
        to_date(F.min("ts")).alias("exp_date")
    )


def experiment_report(
    events: DataFrame,
    experiment: Experiment,
    steps: Sequence[StepLike],
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    grain: str = "session",
    dated: bool = True,
    by: str | Sequence[str] = ("date", "variant", "new_old"),
    rates: bool = True,
    installs: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the experiment's funnel per group, as conversion from the first step or counts.

    ``by`` may include ``date``, ``variant``, ``new_old`` and any column of the entry event.
    """
    by = as_column_names(by)
    events = filter_attributable_events(in_window(events, start, end))
    non_variant_keys = [name for name in by if name != "variant"]
    daily_counts = count_steps_by_device_day(
        events, steps, start, end, grain, non_variant_keys, installs
    )
    exposed_counts = join_after_exposure(
        daily_counts, _get_device_variants(events, experiment, steps, dated), plain_join
    )
    return aggregate_steps(exposed_counts, steps, by, rates)
