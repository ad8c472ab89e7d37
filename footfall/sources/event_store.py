"""The event store: the cleaned event log as plain Parquet, partitioned by event date.

Every operator that takes a date window also filters on the store's partition column, so a report
over a week scans only that week's partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    every,
    first,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    to_date,
    when,
    xxhash64,
)

from footfall.plans.bounded import collect_bounded, create_local_dataframe
from footfall.plans.joins import get_shuffle_partitions
from footfall.plans.lineage import materialize
from footfall.sources.folders import list_folder, read_partitions
from footfall.sources.tables import EVENT_LOG

DATE_PARTITION = "event_date"
STORED = "stored"

_MAX_DURATION_DAYS = 100_000
# Large partitions are written in splits of about this many events.
ROWS_PER_SPLIT = 250_000
# Adjacent ids go to the same split. Their events tend to be similar, which helps compression.
_ID_BLOCK_BITS = 10


class EventStore:
    """Stores accepted events in ``<path>/events`` and rejected ones in ``<path>/quarantine``.

    An event is rejected if its name or timestamp is missing, or if its timestamp is more than
    ``max_ahead`` after or ``max_behind`` before its arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_ahead: dt.timedelta = dt.timedelta(days=1),
        max_behind: dt.timedelta = dt.timedelta(days=30),
    ):
        self._events = _PartitionedEventTable(
            spark, f"{path}/events", DATE_PARTITION, "date"
        )
        self._quarantine = _PartitionedEventTable(
            spark, f"{path}/quarantine", "status", "string"
        )
        self._max_ahead = max_ahead
        self._max_behind = max_behind

    def events(self) -> DataFrame:
        """Return the accepted events with all source columns plus ``event_date``."""
        return self._events.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected events with all source columns plus the reason in ``status``."""
        return self._quarantine.read()

    def load(self, raw_events: DataFrame) -> None:
        """Append events that are not already stored. Retrying or resuming a load is idempotent."""
        is_valid = col("status") == STORED
        event_date = when(is_valid, to_date("ts"))
        classified = raw_events.withColumn("status", self._status()).withColumn(
            DATE_PARTITION, event_date
        )
        partitions = classified.select(
            coalesce(col(DATE_PARTITION).cast("string"), "status")
        )
        # Both tables share one column-pruned scan, which is skipped while they are empty.
        get_partitions = cache(
            lambda: {
                row[0]
                for row in collect_bounded(partitions.distinct(), _MAX_DURATION_DAYS)
            }
        )
        accepted = self._events.read(get_partitions).withColumn("status", lit(STORED))
        rejected = self._quarantine.read(get_partitions)
        existing = accepted.unionByName(rejected, allowMissingColumns=True)
        events_plan, quarantine_plan = _build_write_plans(
            classified, existing, {DATE_PARTITION: is_valid, "status": ~is_valid}
        )
        self._events.add(
            classified.filter(is_valid).drop("status"), accepted, events_plan
        )
        self._quarantine.add(
            classified.filter(~is_valid).drop(DATE_PARTITION), rejected, quarantine_plan
        )

    def inventory(self) -> DataFrame:
        """Count stored events and distinct devices per ``status``, ``date`` and ``event_name``."""
        accepted = self.events().drop(DATE_PARTITION).withColumn("status", lit(STORED))
        return (
            accepted.unionByName(self.quarantine())
            .groupBy("status", to_date("ts").alias("date"), "event_name")
            .agg(
                F.count("*").alias("events"),
                count_distinct("device_id").alias("devices"),
            )
        )

    def _status(self) -> Column:
        event_name = col("event_name")
        ts = col("ts")
        received_ts = col("received_ts")
        is_ts_valid = ts.between(
            received_ts - self._max_behind, received_ts + self._max_ahead
        )
        return (
            when(event_name.isNull() | (event_name == ""), "no_name")
            .when(ts.isNull(), "no_time")
            .when(~is_ts_valid, "bad_clock")
            .otherwise(STORED)
        )


@dataclass(frozen=True)
class _WritePlan:
    """A load's write plan for one table.

    ``counts`` maps hashed partition values to incoming row counts, for partitions with new events.
    ``left_out`` contains the event ids to exclude from each partition.
    """

    counts: dict[int, int]
    left_out: DataFrame


@dataclass(frozen=True)
class _PartitionedEventTable:
    """A table of deduplicated events, partitioned by a low-cardinality column."""

    spark: SparkSession
    path: str
    column: str
    column_type: str

    def read(self, get_partitions: Callable[[], set[str]] | None = None) -> DataFrame:
        """Read all events, or only the partitions whose values ``get_partitions`` returns."""
        prefix = f"{self.column}="
        folders = [
            name
            for name in list_folder(self.spark, self.path)
            if name.startswith(prefix)
        ]
        if get_partitions is not None:
            folders = [
                name
                for name in folders
                if name.removeprefix(prefix) in get_partitions()
            ]
        schema = f"{EVENT_LOG.schema}, {self.column} {self.column_type}"
        return read_partitions(self.spark, self.path, folders, schema)

    def add(self, events: DataFrame, existing: DataFrame, intake: _WritePlan) -> None:
        """Append events that are not already stored. Duplicates can only be in the same partition."""
        writer = select_new_events(events, existing, self.column, intake=intake).write
        writer.partitionBy(self.column).mode("append").parquet(self.path)


def select_new_events(
    events: DataFrame,
    existing: DataFrame,
    partition_column: str,
    piece_rows: int = ROWS_PER_SPLIT,
    *,
    intake: _WritePlan | None = None,
) -> DataFrame:
    """Return the deduplicated events that are not in ``existing``, repartitioned for writing.

    Full rows are shuffled once, directly to their write task. Small partitions share a task, and
    large ones are divided by id into splits of about ``piece_rows`` rows. Deduplication happens in
    that task, where a marker row sorts first to suppress each excluded id. Partitions with no new
    events are not shuffled.

    If the ids were already compared with ``existing``, pass the resulting write plan as ``intake``.
    """
    spark = events.sparkSession
    partition_hash = xxhash64(partition_column)
    intake = (
        intake or _build_write_plans(events, existing, {partition_column: lit(True)})[0]
    )
    split_counts = [
        (key, count // piece_rows + 1) for key, count in intake.counts.items()
    ]
    num_tasks = sum(intake.counts.values()) // piece_rows + 1
    num_tasks = max(num_tasks, min(len(split_counts), get_shuffle_partitions(spark)))

    markers = intake.left_out.withColumn("is_event", lit(False))
    rows = events.withColumn("is_event", lit(True)).unionByName(
        markers, allowMissingColumns=True
    )
    split_counts = broadcast(
        create_local_dataframe(spark, split_counts, "folder_key bigint, pieces bigint")
    )
    split_id = pmod(xxhash64(shiftright("event_id", _ID_BLOCK_BITS)), "pieces")
    rows = rows.join(
        split_counts, partition_hash == split_counts["folder_key"]
    ).withColumn("piece", split_id)
    dedup_window = Window.partitionBy(partition_column, "piece", "event_id").orderBy(
        "is_event"
    )
    return (
        rows.repartition(num_tasks, partition_column, "piece")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1 AND is_event")
        .select(*events.columns)
    )


def _build_write_plans(
    events: DataFrame, existing: DataFrame, table_filters: dict[str, Column]
) -> list[_WritePlan]:
    """Build a write plan for each table in a single pass over the ids in ``events``.

    ``table_filters`` maps each table's partition column to a predicate over the partition columns
    that selects the table's rows.
    """
    counts_and_exclusions = _get_counts_and_excluded_ids(
        events, existing, table_filters
    )
    partition_hashes = [
        when(predicate, xxhash64(column)).alias(column)
        for column, predicate in table_filters.items()
    ]
    partition_stats = counts_and_exclusions.groupBy(*partition_hashes).agg(
        F.sum("count").alias("deliveries"), every("left_out").alias("unchanged")
    )
    changed_partitions = collect_bounded(
        partition_stats.filter("NOT unchanged"), _MAX_DURATION_DAYS
    )
    return [
        _WritePlan(
            counts={
                row[column]: row.deliveries
                for row in changed_partitions
                if row[column] is not None
            },
            left_out=counts_and_exclusions.filter(predicate & col("left_out")).select(
                "event_id", column
            ),
        )
        for column, predicate in table_filters.items()
    ]


def _get_counts_and_excluded_ids(
    events: DataFrame, existing: DataFrame, table_filters: dict[str, Column]
) -> DataFrame:
    """Return rows whose ``count`` sums to each partition's incoming row count, with excluded ids.

    An id is excluded (``left_out``) from a partition if it already exists in the table or is
    assigned to another partition of that table.
    """
    incoming_ids = events.select("event_id", *table_filters, lit(True).alias("is_new"))
    existing_ids = existing.select(
        "event_id", *(column for column in table_filters if column in existing.columns)
    )
    rows = incoming_ids.unionByName(
        existing_ids.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    table_index = coalesce(
        *(
            when(predicate, index)
            for index, predicate in enumerate(table_filters.values())
        )
    )
    dedup_window = Window.partitionBy("event_id", table_index).orderBy("is_new")
    location_columns = ["is_new", *table_filters]
    first_location = struct(
        *(first(column).over(dedup_window).alias(column) for column in location_columns)
    )
    rows = rows.withColumn(
        "left_out", first_location != struct(*location_columns)
    ).filter("is_new")

    rows = rows.selectExpr(
        *table_filters, "left_out", "IF(left_out, event_id, NULL) AS event_id"
    )
    # With existing ids, every incoming row may be excluded, and grouping would only waste memory.
    if existing.isEmpty():
        return materialize(rows.groupBy(*rows.columns).count(), "ids")
    return materialize(rows.withColumn("count", lit(1)), "ids")
