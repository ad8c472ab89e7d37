"""Markov chain attribution of a goal event, within sessions and across device journeys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    stack,
    struct,
    to_json,
    try_divide,
    when,
)

from footfall.functions.dates import epoch_micros
from footfall.models.markov import compute_hitting_probabilities
from footfall.operators.events import filter_attributable_events
from footfall.operators.funnels import UNIT_KEYS
from footfall.operators.sequences import (
    count_label_trigrams,
    filter_session_actions,
    build_session_timelines,
    truncate_after_first_match,
    with_slices,
)
from footfall.plans.lineage import materialize

# States derived from the data are JSON arrays, so they cannot collide with these sentinels.
_START = "start"
_SUCCESS = "success"
_FAILURE = "failure"


def _encode_state(*parts: str) -> Column:
    return to_json(array(*parts))


def _get_state_part(state: str, position: int) -> Column:
    return from_json(state, "array<string>")[position]


def reach_probabilities(events: DataFrame, goal: str) -> DataFrame:
    """Compute the ``probability`` that a session reaches ``goal`` from each consecutive event pair.

    A state is an ``event_name`` and its ``previous_event``, which is null for a session's first
    event of the day. ``visits`` counts the state's occurrences up to the session's first goal event.
    """
    timelines = with_slices(
        build_session_timelines(filter_session_actions(events)), UNIT_KEYS
    )
    next_event = col("following")
    target = (
        when(next_event.isNull(), _FAILURE)
        .when(next_event == goal, _SUCCESS)
        .otherwise(_encode_state("label", "following"))
    )
    transitions = (
        count_label_trigrams(
            truncate_after_first_match(timelines, UNIT_KEYS, col("label") == goal),
            UNIT_KEYS,
        )
        .filter(col("label") != goal)
        .select(
            _encode_state("previous", "label").alias("source"),
            target.alias("target"),
            "count",
        )
    )
    transitions = materialize(transitions, "moves")
    hitting_probs = compute_hitting_probabilities(
        transitions, events.sparkSession.range(1).select(lit(_SUCCESS))
    )
    visits = transitions.groupBy(col("source").alias("state")).agg(
        F.sum("count").alias("visits")
    )
    return visits.join(hitting_probs, "state", "left").select(
        _get_state_part("state", 0).alias("previous_event"),
        _get_state_part("state", 1).alias("event_name"),
        "visits",
        coalesce("chance", lit(0.0)).alias("probability"),
    )


def removal_attribution(events: DataFrame, goal: str) -> DataFrame:
    """Attribute conversions (devices that reach ``goal``) to session origins by removal effect.

    A device's journey is its sequence of session origins, up to the first session with the goal
    event. An origin's ``removal_effect`` is the fraction of conversions lost if every journey
    through it failed, and conversions are ``credited`` in proportion to it (Anderl et al. 2016).
    """
    journeys = materialize(_build_journeys(events, goal), "journeys")
    transitions = materialize(_build_journey_transitions(journeys), "moves")
    origins = (
        transitions.filter(col("source") != _START)
        .groupBy(col("source").alias("state"))
        .agg(F.sum("count").alias("touches"))
    )
    success_state = events.sparkSession.range(1).select(lit(_SUCCESS))
    hitting_probs = compute_hitting_probabilities(
        transitions, origins.select("state").union(success_state)
    )
    entry_probs = hitting_probs.filter(col("state") == _START).select(
        col("goal").alias("state"), col("chance").alias("entered")
    )
    success_probs = hitting_probs.filter(col("goal") == _SUCCESS).select(
        "state", "chance"
    )

    # Removing an origin loses exactly the paths that pass through it and then convert.
    losses = origins.join(
        entry_probs.join(success_probs, "state"), "state", "left"
    ).selectExpr("state", "touches", "coalesce(entered * chance, 0) AS lost")
    conversion_prob = (
        success_probs.filter(col("state") == _START).select(F.max("chance")).scalar()
    )
    total_loss = losses.select(F.sum("lost")).scalar()
    conversions = (
        transitions.filter(col("target") == _SUCCESS).select(F.sum("count")).scalar()
    )
    return losses.select(
        _get_state_part("state", 0).alias("origin"),
        "touches",
        try_divide("lost", conversion_prob).alias("removal_effect"),
        (conversions * try_divide("lost", total_loss)).alias("credited"),
    )


def _build_journeys(events: DataFrame, goal: str) -> DataFrame:
    """Build a timeline of sessions per device, each labelled with ``origin`` and ``converts``."""
    sessions = (
        filter_attributable_events(events)
        .filter("session_id IS NOT NULL")
        .groupBy("device_id", "session_id")
        .agg(
            F.min(struct("ts", "event_id", "origin")).alias("first"),
            F.max(col("event_name").eqNullSafe(goal)).alias("converts"),
        )
        .select("device_id", "first.*", "converts")
    )
    label = expr(
        "struct(coalesce(lower(origin), 'unknown') AS origin, converts) AS label"
    )
    return sessions.select(
        "device_id", epoch_micros("ts").alias("time"), "event_id", label
    )


def _build_journey_transitions(journeys: DataFrame) -> DataFrame:
    """Count transitions out of each session, and from the start state into each first session."""
    keys = ["device_id"]
    touches = truncate_after_first_match(
        with_slices(journeys, keys), keys, col("label.converts")
    )
    current_state = _encode_state("label.origin")
    start_state = when(col("previous").isNull(), _START)
    next_state = (
        when(col("label.converts"), _SUCCESS)
        .when(col("following").isNull(), _FAILURE)
        .otherwise(_encode_state("following.origin"))
    )
    return (
        count_label_trigrams(touches, keys)
        .select(
            stack(lit(2), start_state, current_state, current_state, next_state).alias(
                "source", "target"
            ),
            "count",
        )
        .filter("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.sum("count").alias("count"))
    )
