"""Ordered timeline processing that avoids collecting a whole timeline in one task.

A timeline table has key columns, ``time`` in microseconds, ``event_id`` to break ties and a
non-null ``label``. As in :mod:`footfall.operators.matching`, timelines are split into short
slices, and each slice is reduced to a fixed-size summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    lag,
    lead,
    size,
    sort_array,
    struct,
    to_date,
)

from footfall.functions.arrays import count_at_most
from footfall.functions.dates import micros_since_midnight
from footfall.functions.stats import hash_fraction
from footfall.operators.events import filter_attributable_events
from footfall.operators.exposure import PARTICIPATION_EVENT
from footfall.operators.matching import time_slice
from footfall.plans.bounded import is_small
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize

# Average rows per sub-slice of an oversized slice, and the split points needed to justify a split.
TARGET_SLICE_ROWS = 50_000
_MIN_SPLIT_POINTS = 3


def filter_session_actions(events: DataFrame) -> DataFrame:
    """Filter to named, attributable events with a session, excluding experiment participation."""
    is_action = col("event_name") != PARTICIPATION_EVENT
    return filter_attributable_events(events).filter(
        col("session_id").isNotNull() & is_action
    )


def build_session_timelines(events: DataFrame) -> DataFrame:
    """Build timelines keyed by device, session and date, with the event name as the label."""
    return events.select(
        "device_id",
        "session_id",
        to_date("ts").alias("date"),
        micros_since_midnight("ts").alias("time"),
        "event_id",
        col("event_name").alias("label"),
    )


def with_slices(
    timelines: DataFrame, keys: Sequence[str], piece_rows: int = TARGET_SLICE_ROWS
) -> DataFrame:
    """Add a ``slice`` key in timeline order, with at most a few times ``piece_rows`` rows per slice.

    Timelines are sliced by time. Oversized slices (e.g. from a frozen clock) are split further at
    one in ``piece_rows`` events, sampled by event ID hash. Only these split points are
    materialized and joined back.
    """
    time_sliced = timelines.select("*", time_slice())
    slice_keys = [*keys, "slice"]
    split_points = (
        time_sliced.filter(hash_fraction("event_id", "slices") < 1 / piece_rows)
        .groupBy(slice_keys)
        .agg(sort_array(collect_set(struct("time", "event_id"))).alias("cuts"))
    )
    split_points = materialize(
        split_points.filter(size("cuts") >= _MIN_SPLIT_POINTS), "cuts"
    )
    key_sample = split_points.select(*slice_keys, explode("cuts"))
    split_points = broadcast(split_points) if is_small(key_sample) else split_points
    joined = salted_join(
        time_sliced,
        split_points,
        slice_keys,
        "left",
        spread_by=["event_id"],
        traffic=key_sample,
    )
    sub_slice = count_at_most(col("cuts"), struct("time", "event_id"))
    return joined.withColumn("slice", struct("slice", sub_slice.alias("piece"))).drop(
        "cuts"
    )


def collect_ordered_labels(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the ordered ``labels`` for each key and ``slice``, ignoring duplicate rows."""
    entries = sort_array(collect_set(struct("time", "event_id", "label")))
    return sliced.groupBy(*keys, "slice").agg(entries["label"].alias("labels"))


def truncate_after_first_match(
    timelines: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Drop the rows after each timeline's first match of ``condition``; keep all if none matches."""
    position = struct("time", "event_id")
    first_matches = (
        timelines.filter(condition).groupBy(*keys).agg(F.min(position).alias("goal_at"))
    )
    within_cutoff = col("goal_at").isNull() | (position <= col("goal_at"))
    joined = salted_join(
        timelines, first_matches, list(keys), "left", spread_by=["event_id"]
    )
    return joined.filter(within_cutoff).drop("goal_at")


def count_label_trigrams(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each (``previous``, ``label``, ``following``) trigram.

    Every row is counted once, with null neighbours at the ends of a timeline. Interior rows are
    resolved within their slice; only the first and last row of a slice need the adjacent slices.
    """
    slices = collect_ordered_labels(sliced, keys)
    shifted_labels = (F.slice("labels", start, size("labels")) for start in (1, 2, 3))
    trigrams = inline(arrays_zip(*shifted_labels)).alias(
        "previous", "label", "following"
    )
    interior_trigrams = slices.select(trigrams).filter("following IS NOT NULL")

    window = Window.partitionBy(*keys).orderBy("slice")
    boundaries = slices.selectExpr(
        *keys,
        "slice",
        "try_element_at(labels, 1) AS first",
        "try_element_at(labels, 2) AS second",
        "try_element_at(labels, -2) AS second_last",
        "try_element_at(labels, -1) AS last",
    ).withColumns(
        {"before": lag("last").over(window), "after": lead("first").over(window)}
    )
    boundary_trigrams = boundaries.selectExpr(
        """stack(2, before,      first,                          coalesce(second, after),
                    second_last, IF(second IS NULL, NULL, last), after)
           AS (previous, label, following)"""
    ).filter("label IS NOT NULL")
    return (
        interior_trigrams.union(boundary_trigrams)
        .groupBy("previous", "label", "following")
        .count()
    )
