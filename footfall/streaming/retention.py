"""Streaming daily retention. A late event can reassign a device to a different cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    current_timestamp,
    explode,
    sort_array,
    struct,
)

from footfall.functions.dates import DateLike, as_date, days_before
from footfall.operators.events import (
    StepLike,
    as_step,
    filter_attributable_events,
    select_events,
)
from footfall.operators.retention import LOOKBACK_DAYS, filter_first_seen_since
from footfall.sources.job_store import Commit, JobStore, Table
from footfall.streaming.job import StreamingJob

# Streaming deduplication only happens after the shuffle, so salt the (device, date) key to limit
# skew from high-volume devices.
_NUM_SALT_BUCKETS = 64


class StreamingRetention(StreamingJob):
    """Compute ``retained_count`` per cohort (``action_date``) and day offset (``retain_date``).

    A device's cohort depends on all its active dates, so date pruning is not possible. History is
    kept in Spark's state store instead, bounded per device by the window and lookback. Each date
    is tagged with its batch timestamp, so the device's dates before and after a batch can both be
    derived.
    """

    output = Table(
        "report",
        "action_date date, retain_date int, retained_count bigint",
        sums=("retained_count",),
    )

    def __init__(
        self,
        store: JobStore,
        action: StepLike,
        start: DateLike,
        end: DateLike,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        super().__init__(
            store, as_step(action), as_date(start), as_date(end), lookback_days
        )
        self._action = action
        self._start = as_date(start)
        self._end = as_date(end)
        self._history_start = days_before(start, lookback_days)

    def prepare(self, events: DataFrame) -> DataFrame:
        history = filter_attributable_events(
            select_events(events, self._action, self._history_start, self._end)
        )
        salt = f"spark_partition_id() % {_NUM_SALT_BUCKETS}"
        # In a stream, current_timestamp() is constant within a batch and preserved on replay.
        return (
            history.selectExpr("device_id", "date(ts) AS date", f"{salt} AS salt")
            .dropDuplicates()
            .withColumn("batch", current_timestamp())
            .groupBy("device_id")
            .agg(sort_array(collect_set(struct("date", "batch"))).alias("seen"))
            .withColumn("this_batch", current_timestamp())
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        versions = batch_df.selectExpr(
            """stack(2, filter(seen, day -> day.batch != this_batch).date, -1, seen.date, 1)
               AS (dates, retained_count)"""
        ).withColumn("dates", array_distinct("dates"))
        deltas = filter_first_seen_since(versions, self._start).select(
            "action_date", explode("days").alias("retain_date"), "retained_count"
        )
        commit.append(self.output, deltas)
