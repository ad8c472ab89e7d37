"""Parquet tables that persist an incremental job's state between runs.

A load updates several tables and may be retried or interrupted. To be atomic and idempotent, it
writes only new folders, then commits by creating a single marker file. Readers see only folders
with a commit marker, and a load that already has one is not reapplied::

    <path>/_commits/<load>/<attempt>
    <path>/<table>/commit=<number>.<load>.<attempt>.<level>/[<partition>/]part-*.parquet

Loads write at level 0. Once a level accumulates enough folders, they are compacted into one folder
at the next level, which supersedes all earlier folders at lower levels. Readers check only the
markers of the remaining folders and never list all markers. Nothing is overwritten or deleted, so
readers need no locks. Only one writer is supported at a time.

Partitions are ``bucket=<number>`` or ``period=<start date>``. Compacted data is partitioned by day.
A single load is partitioned by month, since its few late-arriving rows would otherwise each
produce a small file.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, trunc, xxhash64
from pyspark.sql.types import StructType

from footfall.functions.dates import is_in_epoch_days
from footfall.functions.text import quoted
from footfall.plans.bounded import is_small
from footfall.plans.joins import salted_join
from footfall.sources.folders import (
    create_marker,
    is_file,
    list_folder,
    read_partitions,
)

# Reserved partition column names, which a table's schema cannot use.
FOLDER_COLUMNS = ("commit", "period", "bucket")

_LAYOUT_VERSION = 3


@dataclass(frozen=True)
class Table:
    """The definition of a table in a job store.

    On read, rows are grouped by all columns except ``sums`` and summed, and groups whose sums are
    all zero are dropped. This lets a load replace rows by writing deltas. A table without ``sums``
    is append-only. ``dated_by`` partitions the table by a date column, so reads by date can prune
    partitions. ``bucketed_by`` does the same for reads by key, using a hash of that column.
    """

    name: str
    schema: str
    sums: tuple[str, ...] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None

    def bucket(self, buckets: int) -> Column:
        """Return a row's bucket id. The cast gives equal keys the same hash across input types."""
        key_type = StructType.fromDDL(self.schema)[self.bucketed_by].dataType
        return pmod(xxhash64(col(self.bucketed_by).cast(key_type)), lit(buckets)).cast(
            "int"
        )


class JobStore:
    """A job's tables under one root path, each compacted every ``compact_after`` folders.

    More ``buckets`` let a load prune more of the bucketed tables, at the cost of smaller files.
    The bucket count is fixed once a job has claimed the store.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = 32, buckets: int = 16
    ):
        if compact_after < 2:
            raise ValueError(
                f"compaction needs at least two folders, got {compact_after}"
            )
        if buckets < 1:
            raise ValueError(f"need at least one bucket, got {buckets}")
        self.spark = spark
        self.path = path
        self.buckets = buckets
        self._compact_after = compact_after

    def claim(self, definition: str) -> None:
        """Bind the store to a job definition, or raise if it is bound to a different one."""
        fingerprint = _fingerprint(f"{_LAYOUT_VERSION} {self.buckets} {definition}")
        existing_fingerprints = list_folder(self.spark, f"{self.path}/_definition")
        if not existing_fingerprints:
            create_marker(self.spark, f"{self.path}/_definition/{fingerprint}")
        elif existing_fingerprints != [fingerprint]:
            raise ValueError(
                f"{self.path} is of another job, other settings or an older layout"
            )

    def has(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        return bool(
            list_folder(self.spark, f"{self.path}/_commits/{_fingerprint(load_id)}")
        )

    @contextlib.contextmanager
    def commit(self, load_id: str) -> Iterator[Commit]:
        """Stage a load's writes and commit them atomically if the block exits without error."""
        commit = Commit(self, f"{_fingerprint(load_id)}.{uuid.uuid4().hex}")
        yield commit
        create_marker(self.spark, self._marker(commit.id))
        for table in commit.grown:
            self._compact(table, level=0)

    def read(
        self,
        table: Table,
        *,
        dates: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the committed rows, optionally filtered by ``dates`` or ``keys``.

        ``dates`` has a single date column. A null in it selects the rows with a null date.
        """
        folders = self._live_folders(table.name)
        rows = self.read_folders(table, folders, dates, keys)
        if keys is not None and folders:
            rows = _filter_by_keys(rows, keys)
        return _merge_deltas(rows, table) if len(folders) > 1 else rows

    def read_folders(
        self,
        table: Table,
        folders: list[str],
        dates: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given folders of a table, committed or not, without merging deltas.

        ``keys`` is used only for bucket pruning, so the result may include rows with other keys.
        """
        schema = f"{table.schema}, period date" if table.dated_by else table.schema
        schema = f"{schema}, bucket int" if table.bucketed_by else schema
        rows = read_partitions(self.spark, f"{self.path}/{table.name}", folders, schema)
        if dates is not None and folders:
            # Distinct dates are few enough to collect; literals prune partitions and row groups.
            # Use epoch days, since a bad client clock can produce dates outside Python's range.
            epoch_day_exprs = (
                "unix_date(date) AS day",
                "unix_date(trunc(date, 'month')) AS month",
            )
            requested_dates = (
                dates.toDF("date").distinct().selectExpr(*epoch_day_exprs).collect()
            )
            rows = rows.filter(
                is_in_epoch_days(
                    "period", {start for row in requested_dates for start in row}
                )
            )
            rows = rows.filter(
                is_in_epoch_days(table.dated_by, [row.day for row in requested_dates])
            )
        if keys is not None and folders and table.bucketed_by in keys.columns:
            requested_buckets = (
                keys.select(table.bucket(self.buckets)).distinct().collect()
            )
            rows = rows.filter(
                col("bucket").isin([bucket for (bucket,) in requested_buckets])
            )
        return rows.drop(*FOLDER_COLUMNS)

    def unused_folders(self) -> list[str]:
        """List folders left by compaction or failed loads, safe to delete while the job is idle."""
        return [
            f"{self.path}/{name}/{folder}"
            for name in list_folder(self.spark, self.path)
            for folder in sorted({*self._folders(name)} - {*self._live_folders(name)})
        ]

    def next_number(self, table: Table) -> int:
        """Return the table's next sequence number, accounting for uncommitted folders too."""
        sequence_numbers = (
            name.removeprefix("commit=").split(".")[0]
            for name in self._folders(table.name)
        )
        return max(map(int, sequence_numbers), default=0) + 1

    def _marker(self, commit_id: str) -> str:
        return f"{self.path}/_commits/{commit_id.replace('.', '/')}"

    def _folders(self, name: str) -> list[str]:
        entries = list_folder(self.spark, f"{self.path}/{name}")
        return [entry for entry in entries if entry.startswith("commit=")]

    def _live_folders(self, name: str) -> list[str]:
        live_folders, level = [], 0
        for folder in reversed(self._folders(name)):
            commit_id = ".".join(folder.split(".")[1:3])
            if _get_compaction_level(folder) >= level and is_file(
                self.spark, self._marker(commit_id)
            ):
                live_folders.append(folder)
                level = _get_compaction_level(folder)
        return live_folders[::-1]

    def _compact(self, table: Table, level: int) -> None:
        folders = [
            folder
            for folder in self._live_folders(table.name)
            if _get_compaction_level(folder) <= level
        ]
        if len(folders) >= self._compact_after:
            rows = _merge_deltas(self.read_folders(table, folders), table)
            with self.commit(f"compaction-{uuid.uuid4().hex}") as commit:
                commit.write(table, rows, level + 1)
            self._compact(table, level + 1)


class Commit:
    """The staged writes of a single load, at most one per table."""

    def __init__(self, store: JobStore, commit_id: str):
        self.id = commit_id
        self.grown: list[Table] = []
        self._store = store

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them read back from storage, so reuse avoids recomputation."""
        self.grown.append(table)
        rows = rows.to(StructType.fromDDL(table.schema))
        return self._store.read_folders(
            table, [self.write(table, _merge_deltas(rows, table))]
        )

    def replace(
        self, table: Table, old_rows: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Replace ``old_rows`` with ``new_rows`` in a table, writing only the delta."""
        if not table.sums:
            raise ValueError(f"the table {table.name} only grows")
        retractions = old_rows.withColumns(
            {name: -col(quoted(name)) for name in table.sums}
        )
        return self.append(table, new_rows.unionByName(retractions))

    def write(self, table: Table, rows: DataFrame, level: int = 0) -> str:
        """Write rows to this commit's folder in a table and return the folder name."""
        partition_columns = {}
        if table.dated_by:
            partition_columns["period"] = (
                col(table.dated_by) if level else trunc(table.dated_by, "month")
            )
        if table.bucketed_by:
            partition_columns["bucket"] = table.bucket(self._store.buckets)
        rows = rows.withColumns(partition_columns)
        if level or table.bucketed_by:
            # Avoid every task writing to every partition. Spark splits oversized partitions.
            rows = rows.hint("rebalance", *partition_columns)
        if table.dated_by:
            rows = rows.sortWithinPartitions(*partition_columns, table.dated_by)
        folder = f"commit={self._store.next_number(table):010d}.{self.id}.{level}"
        rows.write.partitionBy(*partition_columns).parquet(
            f"{self._store.path}/{table.name}/{folder}"
        )
        return folder


def _fingerprint(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys``, broadcasting small key sets to avoid a shuffle."""
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*keys.columns).alias("_key")
    rows = rows.select("*", join_key)
    lookup_keys = keys.select(join_key)
    if is_small(lookup_keys):
        return rows.join(broadcast(lookup_keys), "_key", "left_semi").drop("_key")
    return salted_join(
        rows, lookup_keys.distinct(), ["_key"], "left_semi", traffic=lookup_keys
    ).drop("_key")


def _get_compaction_level(folder: str) -> int:
    return int(folder.rpartition(".")[2])


def _merge_deltas(rows: DataFrame, table: Table) -> DataFrame:
    if not table.sums:
        return rows
    keys = [quoted(name) for name in rows.columns if name not in table.sums]
    totals = rows.groupBy(*keys).agg(
        *(F.sum(quoted(name)).alias(name) for name in table.sums)
    )
    nonzero_filter = " OR ".join(f"{quoted(name)} != 0" for name in table.sums)
    return totals.filter(nonzero_filter).select(*map(quoted, rows.columns))
