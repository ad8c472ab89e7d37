"""Event deduplication across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from footfall.operators.events import event_id_bitmask, event_id_block
from footfall.sources.job_store import Commit, JobStore, Table

# Bitmap with one bit per event. Duplicates share an arrival time, so a batch only needs to read
# its own received dates.
_SEEN_TABLE = Table(
    "seen", "received_date date, block bigint, bits bigint", dated_by="received_date"
)


class SeenEvents:
    """Event ids seen in previous batches. The constructor also records the current batch's ids."""

    def __init__(self, store: JobStore, commit: Commit, batch_df: DataFrame):
        bitmaps = batch_df.groupBy("received_date", event_id_block()).agg(
            bit_or(event_id_bitmask()).alias("bits")
        )
        new_bitmaps = commit.append(_SEEN_TABLE, bitmaps)
        stored_bitmaps = store.read(
            _SEEN_TABLE, dates=new_bitmaps.select("received_date")
        )
        self._blocks = stored_bitmaps.groupBy("block").agg(bit_or("bits").alias("seen"))

    def tally_new(
        self, events: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Return partial counts that sum to the distinct, previously unseen ``events`` per key."""
        bitmaps = events.groupBy(event_id_block(), *keys).agg(
            bit_or(event_id_bitmask()).alias("bits"), *extra_aggs
        )
        return (
            bitmaps.join(self._blocks, "block", "left")
            .withColumn("events", expr("bigint(bit_count(bits & ~coalesce(seen, 0)))"))
            .filter("events > 0")
            .drop("block", "bits", "seen")
        )
