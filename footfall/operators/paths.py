"""Session path analysis, for identifying candidate funnel steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    first,
    flatten,
    lit,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
)

from footfall.functions.arrays import collapse_runs
from footfall.operators.funnels import UNIT_KEYS
from footfall.operators.sequences import (
    collect_ordered_labels,
    filter_session_actions,
    build_session_timelines,
    with_slices,
)


def find_top_paths(
    events: DataFrame, entry_event: str, length: int = 6, top: int = 100
) -> DataFrame:
    """Return the ``top`` most common paths from a session's first ``entry_event`` of the day.

    A path is up to ``length`` event names joined by ``>``, with consecutive duplicates collapsed.
    Returns ``path_rank``, ``event_path``, ``units`` and ``unit_share`` of all entering units.
    """
    timelines = with_slices(
        build_session_timelines(filter_session_actions(events)), UNIT_KEYS
    )
    slices = _split_at_entry(collect_ordered_labels(timelines, UNIT_KEYS), entry_event)
    # A path either continues from an earlier slice or starts at this slice's first entry event.
    candidate_labels = concat(
        F.slice("lead_in", 1, length), F.slice("from_entry", 1, length)
    )
    sorted_slices = sort_array(
        collect_list(struct("slice", candidate_labels.alias("labels")))
    )
    units = slices.groupBy(*UNIT_KEYS).agg(
        flatten(sorted_slices["labels"]).alias("labels")
    )
    paths = _split_at_entry(
        units.filter(array_contains("labels", entry_event)), entry_event
    ).select(array_join(F.slice("from_entry", 1, length), ">").alias("event_path"))

    # The rollup's grand total sorts first, so the limit keeps it along with the top paths.
    sort_order = (desc("units"), asc_nulls_first("event_path"))
    path_counts = (
        paths.rollup("event_path").agg(count("*").alias("units")).orderBy(*sort_order)
    )
    rank_window = Window.orderBy(*sort_order)
    return (
        path_counts.limit(top + 1)
        .select(
            (row_number().over(rank_window) - 1).alias("path_rank"),
            "event_path",
            "units",
            (col("units") / first("units").over(rank_window)).alias("unit_share"),
        )
        .filter("path_rank > 0")
    )


def _split_at_entry(df: DataFrame, entry_event: str) -> DataFrame:
    """Collapse consecutive duplicate ``labels`` and split into ``lead_in`` and ``from_entry``."""
    run_count = size("runs")
    split_pos = coalesce(
        nullif(array_position("runs", entry_event), lit(0)).cast("int"), run_count + 1
    )
    return df.withColumn("runs", collapse_runs(col("labels"))).withColumns(
        {
            "lead_in": F.slice("runs", 1, split_pos - 1),
            "from_entry": F.slice("runs", split_pos, run_count),
        }
    )
