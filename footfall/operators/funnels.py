"""Ordered funnels within one session and one calendar day.

A *unit* is a (date, device, session) combination with an event matching the first step. It enters
the funnel at the earliest such event. Each later step matches its earliest event at or after the
previous step, so equal timestamps count as in order, and a missed step ends the funnel. Events
without a session enter but never advance. Events without a device form units with a depth of 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lower,
    struct,
    to_date,
    when,
)

from footfall.functions.dates import DateLike, micros_since_midnight
from footfall.functions.text import parse_predicate, quoted
from footfall.operators.events import StepLike, as_steps, in_window
from footfall.operators.installs import tag_new_old
from footfall.operators.matching import first_chains
from footfall.plans.joins import Join, plain_join, salted_join

UNIT_KEYS = ("device_id", "session_id", "date")
ENTRY_ATTRIBUTES = ("platform", "country_code")
GRAINS = ("session", "device")

# (event name, predicate, step index assigned to matching events)
Rule = tuple[str, Column, int]


def _match_rules(rules: Sequence[Rule]) -> Column:
    """Build an array with one entry per rule for the event's name: its step index or null."""
    matches_by_event = defaultdict(list)
    for event, predicate, step_index in rules:
        matches_by_event[event].append(when(predicate, step_index))
    event_name = col("event_name")
    return coalesce(
        *(
            when(event_name == event, array(*matches))
            for event, matches in matches_by_event.items()
        )
    )


def match_events_to_rules(
    events: DataFrame, rules: Sequence[Rule], attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the unit keys, ``step``, ``time`` and ``attributes`` per event and matching rule.

    Country codes are lower-cased.
    """
    name_matches = col("event_name").isin(sorted({event for event, _, _ in rules}))
    candidates = events.filter(name_matches & col("ts").isNotNull()).select(
        "device_id",
        "session_id",
        to_date("ts").alias("date"),
        _match_rules(rules).alias("step"),
        micros_since_midnight("ts").alias("time"),
        *(
            lower(name).alias(name) if name == "country_code" else name
            for name in attributes
        ),
    )
    return candidates.withColumn("step", explode("step")).filter("step IS NOT NULL")


def match_step_events(
    events: DataFrame, steps: Sequence[StepLike], attributes: Sequence[str] = ()
) -> DataFrame:
    """Match events to funnel steps, keeping only the columns needed for sequence matching."""
    rules = [
        (step.event, parse_predicate(step.where), n)
        for n, step in enumerate(as_steps(steps))
    ]
    return match_events_to_rules(events, rules, attributes)


def build_units_from_matches(matches: DataFrame, step_count: int) -> DataFrame:
    """Build one row per unit, with its step ``times`` and ``depth`` (number of steps reached)."""
    valid_matches = matches.filter(
        "step = 0 OR (device_id IS NOT NULL AND session_id IS NOT NULL)"
    )
    depth = F.expr("IF(device_id IS NULL, 0, size(times))")
    return first_chains(valid_matches, UNIT_KEYS, step_count).withColumn("depth", depth)


def build_funnel_units(
    events: DataFrame, steps: Sequence[StepLike], attributes: Sequence[str] = ()
) -> DataFrame:
    """Build funnel units in a single scan of ``events``, regardless of the number of steps.

    ``attributes`` are columns to take from the entry event. Ties between entry events with the
    same timestamp are broken by the smallest attribute values, in the order given, nulls first.
    """
    return build_units_from_matches(
        match_step_events(events, steps, attributes), len(steps)
    )


def build_step_flags(steps: Sequence[StepLike]) -> list[Column]:
    """Build one flag column per step: 1 if ``depth`` reaches the step, otherwise 0."""
    return [
        F.expr(f"int(depth > {n})").alias(s.name) for n, s in enumerate(as_steps(steps))
    ]


def build_step_counts(steps: Sequence[StepLike]) -> list[Column]:
    """Build one aggregate per step, counting the rows whose ``depth`` reaches it."""
    return [
        F.expr(f"count_if(depth > {n})").alias(s.name)
        for n, s in enumerate(as_steps(steps))
    ]


def validate_step_labels(
    steps: Sequence[StepLike], other_columns: Iterable[str]
) -> None:
    """Raise ``ValueError`` if step column names collide with each other or ``other_columns``."""
    used_names = {name.lower() for name in other_columns}
    for step in as_steps(steps):
        if step.name.lower() in used_names:
            raise ValueError(
                f"the column name {step.name!r} is taken; give that step a label"
            )
        used_names.add(step.name.lower())


def choose_flags_join(events: DataFrame, steps: Sequence[StepLike], grain: str) -> Join:
    """Choose the strategy for joining funnel flags by device. Single-step flags are raw events.

    Skewed device keys are detected from the entry events, so sessions are matched only once.
    """
    if len(steps) == 1:
        return salted_join
    if grain == "device":
        return plain_join
    return partial(
        salted_join, spread_by=UNIT_KEYS, traffic=match_step_events(events, steps[:1])
    )


def funnel_flags(
    events: DataFrame,
    steps: Sequence[StepLike],
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    grain: str = "session",
    installs: DataFrame | None = None,
    attributes: Sequence[str] = ENTRY_ATTRIBUTES,
) -> DataFrame:
    """Flag the steps reached by each unit dated ``start`` through ``end``.

    With ``grain="device"``, only each device's first session to enter the funnel each day is kept.
    A single-step funnel needs no ordering, so it returns every matching event instead.

    Returns ``device_id``, ``session_id``, the entry event's ``attributes``, ``date``,
    ``new_old`` if ``installs`` is given, and a 0 or 1 for each step.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    columns = ["device_id", "session_id", *attributes, "date"]
    validate_step_labels(steps, [*columns, "new_old"])

    events = in_window(events, start, end)
    matches = match_step_events(events, steps, attributes)
    if len(steps) == 1:
        units = matches.withColumn("depth", F.expr("int(device_id IS NOT NULL)"))
    else:
        units = build_units_from_matches(matches, len(steps))
        if grain == "device":
            units = _get_first_daily_session(units, attributes)
    if installs is not None:
        join = choose_flags_join(events, steps, grain)
        units = tag_new_old(units, in_window(installs, start, end), join)
        columns.append("new_old")
    return units.select(*columns, *build_step_flags(steps))


def _get_first_daily_session(units: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the session with the earliest funnel entry per device and date.

    Ties are broken by the time of the second step (nulls first), then by session id.
    """
    sort_key = struct(
        get("times", 0), get("times", 1), "session_id", "depth", *attributes
    )
    first_sessions = units.groupBy("device_id", "date").agg(
        F.min(sort_key).alias("first")
    )
    session_cols = ("session_id", "depth", *attributes)
    return first_sessions.select(
        "device_id", "date", *(f"first.{name}" for name in session_cols)
    )


def aggregate_steps(
    df: DataFrame, steps: Sequence[StepLike], by: Sequence[str], rates: bool = False
) -> DataFrame:
    """Sum each step's flags or counts per group; with ``rates``, divide by the first step's sum."""
    step_names = [step.name for step in as_steps(steps)]
    agg_exprs = [f"coalesce(sum({quoted(name)}), 0)" for name in step_names]
    if rates:
        agg_exprs = [f"try_divide({count}, {agg_exprs[0]})" for count in agg_exprs]
    return df.groupBy(*by).agg(
        *(F.expr(expr).alias(name) for expr, name in zip(agg_exprs, step_names))
    )


def count_steps_by_device_day(
    events: DataFrame,
    steps: Sequence[StepLike],
    start: DateLike | None,
    end: DateLike | None,
    grain: str,
    by: Sequence[str],
    installs: DataFrame | None,
) -> DataFrame:
    """Compute step counts per ``device_id``, ``date`` and the ``by`` columns.

    Reports pre-aggregate to this grain before joining by device. This avoids skew by reducing
    high-volume devices to a few rows per day, and the installs join needs no extra shuffle.
    """
    if "new_old" in by and installs is None:
        raise ValueError("grouping by new_old needs installs")
    extra_keys = [name for name in by if name not in ("device_id", "date", "new_old")]
    flags = funnel_flags(
        events,
        steps,
        start,
        end,
        grain=grain,
        attributes=_get_entry_attributes(extra_keys),
    )
    daily_counts = aggregate_steps(flags, steps, ["device_id", "date", *extra_keys])
    if "new_old" not in by:
        return daily_counts
    return tag_new_old(daily_counts, in_window(installs, start, end), plain_join)


def _get_entry_attributes(by: Sequence[str]) -> list[str]:
    """Return the entry event columns to select, with the tie-breaking columns first."""
    return [
        *ENTRY_ATTRIBUTES,
        *(name for name in by if name not in (*UNIT_KEYS, *ENTRY_ATTRIBUTES)),
    ]


def as_column_names(by: str | Sequence[str]) -> list[str]:
    """Normalize a sequence or comma-separated string of grouping columns to a list."""
    return by.replace(",", " ").split() if isinstance(by, str) else list(by)


def funnel_report(
    events: DataFrame,
    steps: Sequence[StepLike],
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    grain: str = "session",
    by: str | Sequence[str] = ("date", "new_old"),
    rates: bool = False,
    installs: DataFrame | None = None,
) -> DataFrame:
    """Count the units reaching each step per group, or return conversion rates with ``rates``.

    ``by`` may include ``date``, ``new_old`` and any column of the entry event. An empty list
    gives the grand total.
    """
    by = as_column_names(by)
    if "new_old" in by:
        df = count_steps_by_device_day(events, steps, start, end, grain, by, installs)
    else:
        df = funnel_flags(
            events, steps, start, end, grain=grain, attributes=_get_entry_attributes(by)
        )
    return aggregate_steps(df, steps, by, rates)
