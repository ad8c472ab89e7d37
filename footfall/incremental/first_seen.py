"""A persisted activity summary per device and event that avoids long lookbacks for cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from footfall.incremental.job import IncrementalJob
from footfall.operators.retention import collect_device_dates
from footfall.sources.job_store import Commit, Table

_KEY = ["device_id", "event_name"]


class FirstSeen(IncrementalJob):
    """Track ``first_date``, ``last_date`` and the number of ``active_days`` per device and event.

    Each row stores its distinct dates, so a date that appears in multiple loads is counted once.
    """

    output = Table(
        "first_seen",
        """device_id string, event_name string, first_date date, last_date date,
           active_days bigint, dates array<date>""",
        sums=("active_days",),
        bucketed_by="device_id",
    )

    def load(self, load_name: str, events: DataFrame) -> None:
        """Upsert the keys present in this load. Other rows are not rewritten."""
        self.apply(
            load_name,
            collect_device_dates(events.filter("event_name IS NOT NULL"), "event_name"),
        )

    def result(self) -> DataFrame:
        return super().result().drop("dates")

    def daily_events(self) -> DataFrame:
        """Return one event per device, event name and active date.

        This is sufficient to compute retention without reading the event log.
        """
        active_dates_df = super().result().select(*_KEY, explode("dates").alias("date"))
        return active_dates_df.select(
            *_KEY, col("date").cast("timestamp_ntz").alias("ts")
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        existing_df = self.store.read(self.output, keys=batch_df.select(_KEY))
        existing_dates_df = existing_df.select(*_KEY, col("dates").alias("known"))
        merged_df = batch_df.join(existing_dates_df, _KEY, "left").withColumn(
            "dates", expr("sort_array(array_union(dates, coalesce(known, array())))")
        )
        # Emit the old and new versions of each row together so the join runs only once.
        versions_df = merged_df.selectExpr(
            *_KEY, "stack(2, known, -1, dates, 1) AS (dates, sign)"
        )
        changes_df = versions_df.filter("dates IS NOT NULL").selectExpr(
            *_KEY,
            "array_min(dates) AS first_date",
            "array_max(dates) AS last_date",
            "sign * size(dates) AS active_days",
            "dates",
        )
        commit.append(self.output, changes_df)
