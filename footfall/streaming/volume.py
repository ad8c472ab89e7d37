"""Streaming hourly event counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_date, when

from footfall.sources.job_store import Commit, JobStore, Table
from footfall.sources.tables import EVENT_LOG
from footfall.streaming.copies import SeenEvents
from footfall.streaming.job import StreamingJob

_QUARANTINE_TABLE = Table("untimely", EVENT_LOG.schema)


class EventVolume(StreamingJob):
    """Count distinct ``events`` and sum ``revenue_cents`` per ``hour_start`` and ``event_name``.

    An event is quarantined instead of counted if its timestamp is null, more than ``max_behind``
    before its arrival time, or more than ``max_ahead`` after it. See :meth:`untimely`.
    """

    output = Table(
        "volume",
        "hour_start timestamp_ntz, event_name string, events bigint, revenue_cents bigint",
        sums=("events", "revenue_cents"),
    )

    def __init__(
        self,
        store: JobStore,
        max_behind: dt.timedelta = dt.timedelta(hours=72),
        max_ahead: dt.timedelta = dt.timedelta(hours=1),
    ):
        super().__init__(store, max_behind, max_ahead)
        self._max_behind = max_behind
        self._max_ahead = max_ahead

    def untimely(self) -> DataFrame:
        """Return the quarantined events, deduplicated and with all their original columns."""
        return self.store.read(_QUARANTINE_TABLE)

    def prepare(self, events: DataFrame) -> DataFrame:
        received_ts = col("received_ts")
        has_valid_ts = col("ts").between(
            received_ts - self._max_behind, received_ts + self._max_ahead
        )
        hour_start = expr(
            "CAST(date(ts) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(ts))"
        )
        return events.select(
            "event_id",
            to_date(received_ts).alias("received_date"),
            when(has_valid_ts, hour_start).alias("hour_start"),
            "event_name",
            "price_cents",
            when(has_valid_ts, None)
            .otherwise(struct(*events.columns))
            .alias("untimely"),
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            self._count(commit, batch_df)
        finally:
            batch_df.unpersist()

    def _count(self, commit: Commit, batch_df: DataFrame) -> None:
        seen = SeenEvents(self.store, commit, batch_df)
        has_valid_ts = col("hour_start").isNotNull()
        quarantined = batch_df.filter(~has_valid_ts).select("untimely.*")
        commit.append(
            _QUARANTINE_TABLE, seen.tally_new(quarantined, quarantined.columns)
        )

        counts = seen.tally_new(
            batch_df.filter(has_valid_ts), ["hour_start", "event_name", "price_cents"]
        )
        revenue = expr("events * coalesce(price_cents, 0)")
        commit.append(self.output, counts.withColumn("revenue_cents", revenue))
