"""Streaming detection of abandoned checkouts, for timely follow-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from footfall.operators.calendar import explode_date_offsets
from footfall.operators.events import filter_attributable_events
from footfall.operators.sessions import find_actions_without_follow_up
from footfall.sources.job_store import Commit, JobStore, Table
from footfall.streaming.job import StreamingJob

_EVENT_SCHEMA = (
    "event_id bigint, device_id string, session_id string, ts timestamp_ntz, date date"
)
_FACTS_TABLE = Table("facts", f"{_EVENT_SCHEMA}, is_purchase boolean", dated_by="date")


class AbandonedCheckouts(StreamingJob):
    """Track checkouts with no purchase from the same device in the following ``within`` interval.

    A checkout is added to the output in the batch it arrives in, unless a matching purchase has
    already been received. It is retracted if a matching purchase arrives later.
    """

    output = Table(
        "abandoned",
        f"{_EVENT_SCHEMA}, listed bigint",
        sums=("listed",),
        dated_by="date",
    )

    def __init__(
        self,
        store: JobStore,
        checkout_event: str,
        purchase_event: str,
        within: dt.timedelta = dt.timedelta(minutes=30),
    ):
        super().__init__(store, checkout_event, purchase_event, within)
        self._checkout = checkout_event
        self._purchase = purchase_event
        self._within = within

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .drop("date", "listed")
            .withColumnRenamed("ts", "checkout_at")
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        event_name = col("event_name")
        return (
            filter_attributable_events(events)
            .filter(event_name.isin(self._checkout, self._purchase))
            .withColumns(
                {"date": to_date("ts"), "is_purchase": event_name == self._purchase}
            )
            .select("event_id", "device_id", "session_id", "ts", "date", "is_purchase")
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        new_facts = commit.append(_FACTS_TABLE, batch_df)
        dates = new_facts.select("date").distinct()
        devices = new_facts.select("device_id")
        window_days = self._within.days + 1
        # Look back for checkouts that a new purchase retracts, and ahead for purchases that match
        # a new checkout.
        lookback = explode_date_offsets(dates, -window_days, 0)
        lookahead = explode_date_offsets(dates, 0, window_days)
        stored_abandoned = self.store.read(
            self.output, dates=lookback.select("date"), keys=devices
        )
        stored_facts = self.store.read(
            _FACTS_TABLE, dates=lookahead.select("date"), keys=devices
        )

        checkouts = new_facts.filter("NOT is_purchase").drop("is_purchase")
        candidates = checkouts.unionByName(stored_abandoned.drop("listed")).distinct()
        purchases = stored_facts.unionByName(new_facts).filter("is_purchase")
        abandoned = find_actions_without_follow_up(candidates, purchases, self._within)
        commit.replace(
            self.output, stored_abandoned, abandoned.withColumn("listed", lit(1))
        )
