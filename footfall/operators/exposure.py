"""Derive experiment exposures and variant assignments from the event log.

An *exposure* is a record showing that a device was in a variant. It comes from a
participation event (mode ``"E"``) or from a tag in an event's ``experiments`` array (mode ``"H"``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    posexplode,
    struct,
    to_date,
    when,
)

from footfall.functions.dates import DateLike
from footfall.operators.events import (
    StepLike,
    as_steps,
    filter_attributable_events,
    in_window,
)
from footfall.plans.joins import Join, salted_join

FROM_EVENTS = "E"
FROM_TAGS = "H"
MODES = (FROM_EVENTS, FROM_TAGS)
PARTICIPATION_EVENT = "experiment_participate"


@dataclass(frozen=True)
class Experiment:
    """Configuration for identifying an experiment's exposures in the event log.

    ``event`` names the event that records exposure. It defaults to the participation event in
    mode ``"E"``; in mode ``"H"``, to a funnel's first step, or to any event if there is no funnel.
    With ``like``, ``id`` is a SQL LIKE pattern that may match several experiments.
    """

    id: str
    mode: str = FROM_EVENTS
    event: str | None = None
    like: bool = False

    def __post_init__(self):
        if not self.id:
            raise ValueError("an experiment needs an id")
        if self.mode not in MODES:
            raise ValueError(
                f"the exposure mode must be one of {MODES}, got {self.mode!r}"
            )

    def for_funnel(self, steps: Sequence[StepLike]) -> Experiment:
        """Return this experiment, defaulting ``event`` to the funnel's first step in tag mode."""
        if self.mode == FROM_TAGS and self.event is None:
            return replace(self, event=as_steps(steps)[0].event)
        return self


def get_event_exposures(
    events: DataFrame, event: str = PARTICIPATION_EVENT
) -> DataFrame:
    """Return participation events with a non-null ``experiment_id``."""
    return events.filter(
        (col("event_name") == event) & col("experiment_id").isNotNull()
    )


def get_tag_exposures(events: DataFrame) -> DataFrame:
    """Explode events to one row per named tag, setting ``experiment_id`` and ``variant``."""
    return (
        events.withColumn("tag", explode("experiments"))
        .withColumns({"experiment_id": col("tag.name"), "variant": col("tag.variant")})
        .filter("experiment_id IS NOT NULL")
        .drop("tag")
    )


def get_all_exposures(events: DataFrame) -> DataFrame:
    """Return exposures of both modes in a single scan, labeled by ``exposure_mode``."""
    event_tag = struct(col("experiment_id").alias("name"), "variant")
    participation_tags = array(
        when(col("event_name") == PARTICIPATION_EVENT, event_tag)
    )
    all_tags = concat(participation_tags, coalesce("experiments", array()))
    mode = when(col("position") == 0, FROM_EVENTS).otherwise(FROM_TAGS)
    event_cols = ["device_id", "ts", "event_name"]
    return (
        events.select(*event_cols, posexplode(all_tags).alias("position", "tag"))
        .withColumns({"exposure_mode": mode, "experiment_id": col("tag.name")})
        .filter("experiment_id IS NOT NULL")
        .select(*event_cols, "exposure_mode", "experiment_id", "tag.variant")
    )


def get_experiment_exposures(events: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the exposures matching ``experiment``, keeping the source event columns."""
    if experiment.mode == FROM_EVENTS:
        exposure_events = get_event_exposures(
            events, experiment.event or PARTICIPATION_EVENT
        )
    elif experiment.event is None:
        exposure_events = get_tag_exposures(events)
    else:
        exposure_events = get_tag_exposures(
            events.filter(col("event_name") == experiment.event)
        )
    id_col = col("experiment_id")
    return exposure_events.filter(
        id_col.like(experiment.id) if experiment.like else id_col == experiment.id
    )


def exposures(
    events: DataFrame,
    experiment: Experiment,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return ``exp_date``, each device's first exposure date per variant within the window."""
    return (
        get_experiment_exposures(in_window(events, start, end), experiment)
        .groupBy("device_id", "experiment_id", "variant")
        .agg(to_date(F.min("ts")).alias("exp_date"))
    )


def members(
    events: DataFrame,
    experiment: Experiment,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return the distinct ``(device_id, variant)`` pairs with an exposure in the window."""
    exposure_events = get_experiment_exposures(
        in_window(events, start, end), experiment
    )
    return exposure_events.select("device_id", "variant").distinct()


def get_first_exposures(
    exposure_events: DataFrame, keys: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Return each key's earliest ``exp_date`` and the smallest ``variant`` on that date."""
    first_exposure = F.min(struct(to_date("ts").alias("exp_date"), "variant")).alias(
        "first"
    )
    return (
        filter_attributable_events(exposure_events)
        .groupBy(*keys)
        .agg(first_exposure)
        .select(*keys, "first.*")
    )


def get_variant_assignments(
    exposure_events: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return each device's first assigned variant per experiment, for statistical tests.

    Unlike :func:`get_first_exposures`, this orders by exact timestamp and skips exposures with a
    null variant. Returns the keys, ``exposed_at``, ``variant``, ``attributes`` and ``exp_date``.
    """
    first_exposure = F.min(
        struct(col("ts").alias("exposed_at"), "variant", *attributes)
    )
    return (
        filter_attributable_events(exposure_events)
        .filter("variant IS NOT NULL")
        .groupBy("device_id", "experiment_id")
        .agg(first_exposure.alias("first"))
        .selectExpr(
            "device_id",
            "experiment_id",
            "first.*",
            "date(first.exposed_at) AS exp_date",
        )
    )


def join_after_exposure(
    df: DataFrame, device_exposures: DataFrame, join: Join = salted_join
) -> DataFrame:
    """Join each row to its device's exposures with ``exp_date`` on or before the row's ``date``.

    The comparison is by date, so activity earlier on the day of exposure is included.
    The default ``join`` suits raw events; see :mod:`footfall.plans.joins` for other strategies.
    """
    device_exposures = device_exposures.select("device_id", "variant", "exp_date")
    return join(df.drop("variant"), device_exposures, ["device_id"], "inner").filter(
        "exp_date <= date"
    )
