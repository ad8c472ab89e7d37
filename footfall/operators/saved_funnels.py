"""Batch execution of a table of saved funnel definitions in a single job."""

from __future__ import annotations

import datetime as dt
import logging
import re
import textwrap
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, least, to_date, when

from footfall.functions.text import parse_predicate
from footfall.operators.events import (
    Step,
    as_steps,
    filter_attributable_events,
    in_date_range,
    in_window,
)
from footfall.operators.funnels import UNIT_KEYS, match_events_to_rules
from footfall.operators.matching import (
    MICROS_PER_SECOND,
    MultiFunnelArrayExprs,
    time_slice,
)
from footfall.plans.bounded import collect_bounded, create_local_dataframe
from footfall.plans.lineage import materialize
from footfall.plans.skew import build_hot_key_filter

logger = logging.getLogger(__name__)

# Definitions are compiled into the query, so their table has to be small.
MAX_DEFINITIONS = 10_000
# Merging a day's one-second slices can collect this many events, so smaller timelines skip slicing.
WHOLE_TIMELINE_EVENTS = 24 * 60 * 60

_STEP_SCHEMA = "funnel_name string, step_no int, event_name string"
# Infrastructure failures, as opposed to predicate errors: the SQLSTATE classes for connection,
# resource, system and data source errors, and name patterns for errors without a SQLSTATE.
_OUTAGE_STATES = {"08", "53", "57", "58", "HY", "KD"}
_OUTAGE_NAMES = re.compile(
    "IOException|FileNotFound|FetchFailed|ExecutorLost|OutOfMemory|cancel"
)
_JOB_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class SavedFunnel:
    """A named funnel with its own inclusive date range; a ``None`` bound is open-ended."""

    name: str
    steps: Sequence[Step]
    start: dt.date | None = None
    end: dt.date | None = None


@dataclass(frozen=True)
class BatchResult:
    """The report for the successful funnels and the error message for each rejected funnel."""

    report: DataFrame
    rejected: dict[str, str]


@dataclass(frozen=True)
class _Action:
    """A step's match criteria. Steps with the same action share matched rows across funnels."""

    event: str
    predicate: str | None = None
    start: dt.date | None = None
    end: dt.date | None = None

    def holds(self) -> Column:
        return when(
            in_date_range(self.start, self.end), parse_predicate(self.predicate)
        )


def _action(step: Step, funnel: SavedFunnel) -> _Action:
    """Build a step's action. A predicate is scoped to the funnel's dates, as it may fail on others."""
    if step.where:
        return _Action(step.event, step.where, funnel.start, funnel.end)
    return _Action(step.event)


def _get_date_bounds(
    funnels: Sequence[SavedFunnel],
) -> tuple[dt.date | None, dt.date | None]:
    """Return the earliest start and latest end; a bound is ``None`` if any funnel leaves it open."""
    starts, ends = zip(*((funnel.start, funnel.end) for funnel in funnels))
    return None if None in starts else min(starts), None if None in ends else max(ends)


class FunnelSet:
    """Funnels evaluated with a shared scan and shuffles. The ``funnel`` column is a list index."""

    def __init__(self, funnels: Sequence[SavedFunnel]):
        self._funnels = funnels
        actions_by_funnel = [
            [_action(step, funnel) for step in funnel.steps] for funnel in funnels
        ]
        self._actions = list(dict.fromkeys(chain.from_iterable(actions_by_funnel)))
        action_ids = {
            action: action_id for action_id, action in enumerate(self._actions)
        }
        self._routes = [
            [action_ids[action] for action in actions] for actions in actions_by_funnel
        ]
        self._arrays = MultiFunnelArrayExprs(self._routes)

    def covered(self, events: DataFrame) -> DataFrame:
        """Filter to attributable events between the funnels' earliest start and latest end."""
        return filter_attributable_events(
            in_window(events, *_get_date_bounds(self._funnels))
        )

    def wanted(self, events: DataFrame) -> DataFrame:
        """Filter to events used by a step, within the date bounds of the funnels that use them."""
        funnels_by_event = defaultdict(list)
        for funnel in self._funnels:
            for step in funnel.steps:
                funnels_by_event[step.event].append(funnel)
        name_col = col("event_name")
        date_filters = [
            when(name_col == event, in_date_range(*_get_date_bounds(funnels)))
            for event, funnels in funnels_by_event.items()
        ]
        return events.filter(
            name_col.isin(sorted(funnels_by_event)) & coalesce(*date_filters)
        )

    def marks(self, events: DataFrame) -> DataFrame:
        """Return one row per event and distinct matching action."""
        rules = [
            (action.event, action.holds(), i) for i, action in enumerate(self._actions)
        ]
        return match_events_to_rules(self.covered(events), rules)

    def timelines(self, events: DataFrame) -> DataFrame:
        """Return one row per device, session and date, with the ``marks`` relevant to any funnel.

        Regular timelines are aggregated in a single shuffle. Hot keys, detected with an eager
        count, are pre-aggregated in one-second slices to reduce their size before merging.
        """
        events = self.wanted(events)
        dated_events = self.covered(events).withColumn("date", to_date("ts"))
        is_hot_key = build_hot_key_filter(
            dated_events, UNIT_KEYS, WHOLE_TIMELINE_EVENTS
        )

        matches = self.marks(events)
        regular = (
            matches.filter(~is_hot_key).groupBy(*UNIT_KEYS).agg(self._arrays.of_slice())
        )
        by_second = matches.filter(is_hot_key).groupBy(
            *UNIT_KEYS, time_slice(MICROS_PER_SECOND)
        )
        skewed = (
            by_second.agg(self._arrays.of_slice())
            .groupBy(*UNIT_KEYS)
            .agg(self._arrays.of_key())
        )
        return regular.unionByName(skewed)

    def with_routes(self, rows: DataFrame) -> DataFrame:
        """Filter rows to their ``funnel``'s date range and add its action IDs as ``route``."""

        def funnel_lookup_sql(values: list[str]) -> str:
            return f"array({', '.join(values)})[funnel]"

        starts = [f"DATE '{funnel.start or dt.date.min}'" for funnel in self._funnels]
        ends = [f"DATE '{funnel.end or dt.date.max}'" for funnel in self._funnels]
        routes = [f"array({', '.join(map(str, route))})" for route in self._routes]
        in_range = rows.filter(
            f"date BETWEEN {funnel_lookup_sql(starts)} AND {funnel_lookup_sql(ends)}"
        )
        return in_range.withColumn("route", expr(funnel_lookup_sql(routes)))

    def with_depths(self, timelines: DataFrame) -> DataFrame:
        """Add the ``depth`` each timeline reaches in its ``funnel``, or 0 if it never enters."""
        max_depth = expr("IF(session_id IS NULL, 1, size(route))")
        depth = least(self._arrays.depth("route"), max_depth)
        return self.with_routes(timelines).withColumn("depth", depth)


def run_saved_funnels(events: DataFrame, specs: DataFrame) -> BatchResult:
    """Count the ``units`` reaching each step of each funnel in ``specs``.

    A funnel is logged and skipped if it has no steps, an unnamed step, or a predicate that is not
    a valid filter on ``events``. The same applies if a predicate raises an error on any event.
    That can only be detected at runtime, so the report is materialized eagerly.
    """
    funnels, rejected = [], {}
    for spec in collect_bounded(specs, MAX_DEFINITIONS):
        try:
            funnels.append(_parse_spec(spec, events))
        except (ValueError, *_JOB_ERRORS) as error:
            if _is_infrastructure_error(error):
                raise
            rejected[spec.funnel_name] = _extract_error_message(error)

    report = _run_with_failure_isolation(events, funnels, rejected)
    for name, reason in rejected.items():
        logger.warning("Rejected the saved funnel %r: %s", name, reason)
    return BatchResult(report, rejected)


def _parse_spec(spec: Row, events: DataFrame) -> SavedFunnel:
    steps = as_steps(
        [step and (step.event_name, step.predicate) for step in spec.steps or []]
    )
    for step in steps:
        if step.where:
            # Spark analyzes filters eagerly. Applying the raw text catches unbalanced parentheses.
            events.filter(step.where).filter(parse_predicate(step.where))
    return SavedFunnel(spec.funnel_name, steps, spec.start_date, spec.end_date)


def _run_with_failure_isolation(
    events: DataFrame, funnels: Sequence[SavedFunnel], rejected: dict[str, str]
) -> DataFrame:
    """Run the funnels as a batch. On failure, reject those with failing predicates and retry."""
    try:
        return materialize(compute_step_totals(events, funnels), "saved-funnels")
    except _JOB_ERRORS as error:
        if _is_infrastructure_error(error) or not (
            failures := _find_failing_predicates(events, funnels)
        ):
            raise
    rejected.update(failures)
    return _run_with_failure_isolation(
        events, [f for f in funnels if f.name not in failures], rejected
    )


def _find_failing_predicates(
    events: DataFrame, funnels: Sequence[SavedFunnel]
) -> dict[str, str]:
    """Bisect with filter-only scans and return the error of each funnel that fails in isolation."""
    candidates = [
        funnel for funnel in funnels if any(step.where for step in funnel.steps)
    ]
    try:
        if candidates:
            FunnelSet(candidates).marks(events).count()
        return {}
    except _JOB_ERRORS as error:
        if _is_infrastructure_error(error):
            raise
        if len(candidates) == 1:
            return {candidates[0].name: _extract_error_message(error)}
    return _find_failing_predicates(events, candidates[::2]) | _find_failing_predicates(
        events, candidates[1::2]
    )


def _is_infrastructure_error(error: Exception) -> bool:
    # Search the message text because Spark wraps the errors of stages that fail concurrently.
    state_classes = set(re.findall(r"SQLSTATE: (\w\w)", str(error)))
    return bool(
        state_classes & _OUTAGE_STATES
        if state_classes
        else _OUTAGE_NAMES.search(str(error))
    )


def compute_step_totals(events: DataFrame, funnels: Sequence[SavedFunnel]) -> DataFrame:
    """Count ``units`` per ``funnel_name`` and step. Single-step funnels count events instead."""
    totals = create_local_dataframe(
        events.sparkSession, [], f"{_STEP_SCHEMA}, units bigint"
    )
    for is_multi_step in (True, False):
        if batch := [
            funnel for funnel in funnels if (len(funnel.steps) > 1) == is_multi_step
        ]:
            totals = totals.union(_aggregate_step_totals(events, batch, is_multi_step))
    return totals


def _aggregate_step_totals(
    events: DataFrame, funnels: Sequence[SavedFunnel], is_multi_step: bool
) -> DataFrame:
    funnel_set = FunnelSet(funnels)
    funnel_index = expr(f"explode(sequence(0, {len(funnels) - 1}))")
    if is_multi_step:
        units = funnel_set.with_depths(
            funnel_set.timelines(events).withColumn("funnel", funnel_index)
        )
    else:
        matches = funnel_set.with_routes(
            funnel_set.marks(events).withColumn("funnel", funnel_index)
        )
        units = matches.withColumn("depth", expr("int(step = route[0])"))
    step_rows = [
        (i, funnel.name, step_no, step.event)
        for i, funnel in enumerate(funnels)
        for step_no, step in enumerate(funnel.steps, start=1)
    ]
    return (
        create_local_dataframe(
            events.sparkSession, step_rows, f"funnel int, {_STEP_SCHEMA}"
        )
        .join(units.groupBy("funnel", "depth").count(), "funnel", "left")
        .groupBy("funnel_name", "step_no", "event_name")
        .agg(expr("sum(IF(depth >= step_no, count, 0)) AS units"))
    )


def _extract_error_message(error: Exception) -> str:
    """Extract the underlying Spark error message, which may be wrapped in job and stage errors."""
    match = re.search(r"\[[A-Z_.]+\] .*?(?=SQLSTATE)", str(error), re.DOTALL)
    return textwrap.shorten(match[0] if match else str(error), 500)
