"""Streaming sessionization by inactivity gap, for when client session ids are unreliable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, to_date, when

from footfall.operators.calendar import explode_date_offsets
from footfall.operators.events import filter_attributable_events
from footfall.operators.sessions import gap_bucket, merge_spans_into_sessions
from footfall.sources.job_store import Commit, JobStore, Table
from footfall.streaming.copies import SeenEvents
from footfall.streaming.job import StreamingJob


class InactivitySessions(StreamingJob):
    """Group each device's events into sessions, splitting on inactivity longer than ``gap``.

    ``events`` counts a session's distinct events and ``saves`` counts those named ``save_event``.
    New events are merged with nearby stored sessions, so a late event can merge two sessions.
    """

    # Sessions are stored by start date. Those that extend beyond the following day get a null
    # date and are checked by every batch.
    output = Table(
        "sessions",
        """device_id string, session_start timestamp_ntz, session_end timestamp_ntz,
           events bigint, saves bigint, filed_on date""",
        sums=("events", "saves"),
        dated_by="filed_on",
    )

    def __init__(
        self,
        store: JobStore,
        save_event: str,
        gap: dt.timedelta = dt.timedelta(minutes=30),
    ):
        super().__init__(store, save_event, gap)
        self._save_event, self._gap = save_event, gap

    def result(self) -> DataFrame:
        return super().result().drop("filed_on")

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_attributable_events(events).select(
            "event_id",
            to_date("received_ts").alias("received_date"),
            "device_id",
            "ts",
            gap_bucket("ts", self._gap).alias("bucket"),
            col("event_name").eqNullSafe(self._save_event).alias("is_save"),
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        span_bounds = (
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
        )
        spans = (
            SeenEvents(self.store, commit, batch_df)
            .tally_new(batch_df, ["device_id", "bucket", "is_save"], *span_bounds)
            .withColumn("saves", expr("IF(is_save, events, 0)"))
            .drop("bucket", "is_save")
        )

        window_days = self._gap.days + 1
        dates = batch_df.selectExpr("date(ts) AS date").distinct()
        lookup_dates = explode_date_offsets(
            dates, -window_days - 1, window_days
        ).selectExpr("explode(array(date, NULL))")
        stored_sessions = self.store.read(
            self.output, dates=lookup_dates, keys=batch_df.select("device_id")
        )

        merged = merge_spans_into_sessions(
            stored_sessions.drop("filed_on").unionByName(spans), self._gap
        )
        ends_by_next_day = datediff("session_end", "session_start") <= 1
        partition_date = when(ends_by_next_day, to_date("session_start"))
        commit.replace(
            self.output, stored_sessions, merged.withColumn("filed_on", partition_date)
        )
