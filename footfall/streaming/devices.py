"""Streaming daily counts of new and old devices, from the event and install streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from footfall.operators.events import (
    StepLike,
    as_step,
    filter_attributable_events,
    select_events,
)
from footfall.sources.job_store import Commit, JobStore, Table
from footfall.streaming.job import StreamingJob

_FACTS_TABLE = Table(
    "facts",
    "device_id string, date date, session_id string, is_install boolean",
    dated_by="date",
)


class NewOldDevices(StreamingJob):
    """Count ``devices`` that performed an action, and their ``sessions``, by ``date`` and ``new_old``.

    The two streams are unioned rather than joined, so neither blocks the other. A late-arriving
    install reclassifies its device from ``old`` to ``new`` for that date.
    """

    output = Table(
        "report",
        "date date, new_old string, devices bigint, sessions bigint",
        sums=("devices", "sessions"),
    )

    def __init__(self, store: JobStore, action: StepLike):
        super().__init__(store, as_step(action))
        self._action = action

    def prepare(self, events: DataFrame, installs: DataFrame) -> DataFrame:
        key_exprs = ("device_id", "date(ts) AS date")
        actions = filter_attributable_events(select_events(events, self._action))
        return actions.selectExpr(
            *key_exprs, "session_id", "false AS is_install"
        ).union(
            filter_attributable_events(installs).selectExpr(*key_exprs, "NULL", "true")
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        new_facts = commit.append(_FACTS_TABLE, batch_df)
        affected_keys = new_facts.select("device_id", "date")
        stored_facts = self.store.read(
            _FACTS_TABLE, dates=affected_keys.select("date"), keys=affected_keys
        )
        commit.replace(
            self.output,
            _count(stored_facts),
            _count(stored_facts.unionByName(new_facts)),
        )


def _count(facts: DataFrame) -> DataFrame:
    device_days = facts.groupBy("device_id", "date").agg(
        expr("IF(any(is_install), 'new', 'old') AS new_old"),
        expr("any(NOT is_install) AS active"),
        count_distinct("session_id").alias("sessions"),
    )
    return (
        device_days.filter("active")
        .groupBy("date", "new_old")
        .agg(count("*").alias("devices"), F.sum("sessions").alias("sessions"))
    )
