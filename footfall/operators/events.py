"""Filter events by name, date window and predicate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    expr,
    shiftright,
)

from footfall.functions.dates import DateLike, date_literal
from footfall.functions.text import parse_predicate
from footfall.sources.event_store import DATE_PARTITION


@dataclass(frozen=True)
class Step:
    """An action defined by an exact event name and an optional SQL predicate on the event.

    ``label`` names the step's output column, which is needed when a funnel repeats an event.
    """

    event: str
    where: str | None = None
    label: str | None = None

    def __post_init__(self):
        if not isinstance(self.event, str):
            raise ValueError(f"a step needs an event name, got {self.event!r}")

    @property
    def name(self) -> str:
        """The step's output column name."""
        return self.label or self.event


StepLike = Step | str | tuple[str, str | None]


def as_step(step: StepLike) -> Step:
    """Normalize a step, an event name or an ``(event, predicate)`` pair to a :class:`Step`."""
    if isinstance(step, Step):
        return step
    return Step(*step) if isinstance(step, tuple | list) else Step(step)


def as_steps(steps: Sequence[StepLike]) -> list[Step]:
    """Normalize a non-empty sequence of funnel steps with :func:`as_step`."""
    if isinstance(steps, str) or not steps:
        raise ValueError("a funnel needs a list of at least one step")
    return [as_step(step) for step in steps]


def in_date_range(start: DateLike | None, end: DateLike | None) -> Column:
    """Build an inclusive date range predicate on ``ts``; ``None`` leaves a side unbounded.

    The bounds are compared with the raw timestamp to allow predicate pushdown.
    """
    ts = col("ts")
    condition = ts.isNotNull()
    if start is not None:
        condition &= ts >= date_literal(start)
    if end is not None:
        condition &= ts < date_add(date_literal(end), 1)
    return condition


def in_window(
    events: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Filter to events dated ``start`` through ``end``, pruning event store partitions."""
    condition = in_date_range(start, end)
    if DATE_PARTITION in events.columns:
        if start is not None:
            condition &= col(DATE_PARTITION) >= date_literal(start)
        if end is not None:
            condition &= col(DATE_PARTITION) <= date_literal(end)
    return events.filter(condition)


def select_events(
    events: DataFrame,
    action: StepLike,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return the events matching ``action`` in a date window, unchanged and with duplicates."""
    action = as_step(action)
    name_matches = col("event_name") == action.event
    return in_window(events, start, end).filter(
        name_matches & parse_predicate(action.where)
    )


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``device_id`` and ``ts``."""
    return events.filter("device_id IS NOT NULL AND ts IS NOT NULL")


def event_id_block() -> Column:
    """Return the index of the ``block`` of 64 consecutive ids that contains ``event_id``."""
    return shiftright("event_id", 6).alias("block")


def event_id_bitmask() -> Column:
    """Return the single-bit mask for ``event_id`` within its block."""
    return expr("shiftleft(1L, int(event_id & 63))")


def compute_partial_event_counts(
    events: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute partial counts of ``deliveries`` and distinct ``events``, to be summed per key.

    Ids are aggregated into one bitmap per block. Collectors assign ids sequentially, so for
    low-cardinality keys this shuffles far fewer rows than a distinct count. The result is exact
    for any ids.
    """
    distinct_count = bit_count(bit_or(event_id_bitmask())).alias("events")
    by_block = events.groupBy(event_id_block(), *keys)
    return by_block.agg(
        count("*").alias("deliveries"), distinct_count, *extra_aggs
    ).drop("block")
