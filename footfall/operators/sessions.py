"""Sessionization by inactivity gap, and detection of actions without a timely follow-up.

Both use time buckets as wide as the gap. Only the min and max timestamp of each bucket are needed,
so a device's events are partially aggregated before any shuffle, regardless of their volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, pmod

from footfall.functions.dates import epoch_micros, to_micros
from footfall.plans.joins import salted_join


def gap_bucket(ts_col: str, gap: dt.timedelta) -> Column:
    """Return a timestamp's bucket start in microseconds. Times in a bucket are under ``gap`` apart."""
    ts_micros = epoch_micros(ts_col)
    return ts_micros - pmod(ts_micros, to_micros(gap))


def merge_spans_into_sessions(spans: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge each device's time spans that are at most ``gap`` apart into sessions.

    ``spans`` has ``device_id``, ``session_start`` and ``session_end``; start and end are equal for
    a single event. All other columns are treated as counts and summed.
    """
    count_cols = [
        c
        for c in spans.columns
        if c not in ("device_id", "session_start", "session_end")
    ]
    agg_exprs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    buckets = spans.groupBy("device_id", gap_bucket("session_start", gap)).agg(
        *agg_exprs
    )
    window = Window.partitionBy("device_id").orderBy("session_start")
    prev_max_end = F.max(epoch_micros("session_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "opens", epoch_micros("session_start") - prev_max_end > to_micros(gap)
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("device_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def find_actions_without_follow_up(
    actions: DataFrame, follow_ups: DataFrame, timeout: dt.timedelta
) -> DataFrame:
    """Return the ``actions`` with no follow-up on the same device in ``[ts, ts + timeout]``.

    Only the last follow-up in the action's bucket and the first in the next need to be checked.
    """
    width = to_micros(timeout)
    join_keys = ["device_id", "bucket"]

    def with_time_bucket(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"time": epoch_micros("ts"), "bucket": gap_bucket("ts", timeout)}
        )

    follow_up_bounds = (
        with_time_bucket(follow_ups)
        .selectExpr(
            "device_id", "time", f"explode(array(bucket, bucket - {width})) AS bucket"
        )
        .groupBy(join_keys)
        .agg(
            expr(f"max(IF(time < bucket + {width}, time, NULL)) AS last_inside"),
            expr(f"min(IF(time < bucket + {width}, NULL, time)) AS first_beyond"),
        )
    )
    return (
        salted_join(
            with_time_bucket(actions),
            follow_up_bounds,
            join_keys,
            "left",
            spread_by=actions.columns,
        )
        .filter(f"(last_inside >= time OR first_beyond <= time + {width}) IS NOT TRUE")
        .select(*actions.columns)
    )
