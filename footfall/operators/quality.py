"""Data quality checks for event log issues that distort funnels and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, struct, to_date

from footfall.operators.events import compute_partial_event_counts

_AUDIT_GROUP_KEYS = ("received_date", "platform")
_DEDUP_KEYS = ("ts", "device_id", "session_id", "event_name")
_QUALITY_CHECKS = {
    "no_device": "device_id IS NULL",
    "no_session": "session_id IS NULL",
    "no_time": "ts IS NULL",
    "late": "date(ts) < date(received_ts)",
    "ahead": "ts > received_ts",
}


def audit_event_quality(events: DataFrame) -> DataFrame:
    """Count ``deliveries``, distinct ``events`` and check failures per received date and platform.

    A resend duplicates the name, device, session and time of an event with a smaller id. Resends
    are counted as the events with non-null deduplication keys minus the originals. This takes only
    two aggregations and avoids sorting or joining arbitrarily large groups of duplicates.
    """
    events = events.withColumn("received_date", to_date("received_ts"))
    has_dedup_keys = expr(" AND ".join(f"{name} IS NOT NULL" for name in _DEDUP_KEYS))
    failure_flags = [
        expr(predicate).alias(check) for check, predicate in _QUALITY_CHECKS.items()
    ]
    partial_counts = compute_partial_event_counts(
        events, [*_AUDIT_GROUP_KEYS, has_dedup_keys.alias("complete"), *failure_flags]
    )
    originals = (
        events.filter(has_dedup_keys)
        .groupBy(*_DEDUP_KEYS)
        .agg(F.min(struct("event_id", *_AUDIT_GROUP_KEYS)).alias("first"))
        .select(
            *(f"first.{name}" for name in _AUDIT_GROUP_KEYS),
            lit(True).alias("original"),
        )
    )

    def count_events_where(condition: str) -> Column:
        return expr(f"sum(IF({condition}, events, 0))")

    return (
        partial_counts.unionByName(originals, allowMissingColumns=True)
        .groupBy(*_AUDIT_GROUP_KEYS)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("events").alias("events"),
            (count_events_where("complete") - count_if("original")).alias("resends"),
            *(count_events_where(check).alias(check) for check in _QUALITY_CHECKS),
        )
    )
