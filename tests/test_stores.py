"""Stored tables must stay correct after repeated, out-of-order or partially failed loads."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, to_date

from footfall import Retention, Step, app_installs, funnel_report
from footfall.incremental.daily_funnel import DailyFunnel
from footfall.incremental.device_sketches import DeviceSketches
from footfall.incremental.first_seen import FirstSeen
from footfall.plans.bounded import create_local_dataframe
from footfall.reports import loads
from footfall.reports.loads_sql import EVENT_STORE_LOAD_SQL
from footfall.sources import job_store
from footfall.sources.event_store import EventStore, select_new_events
from footfall.sources.job_store import JobStore, Table
from footfall.sources.tables import EVENT_LOG, INSTALLS
from tests.builders import (
    at,
    make_edge_case_tables,
    day,
    event,
    create_dataframe,
    install,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    read_report_sql,
)

STOCK_TABLE = Table(
    "stock", "item string, date date, count bigint", sums=("count",), dated_by="date"
)
BUCKETED_STOCK_TABLE = Table(
    "by_item", STOCK_TABLE.schema, sums=("count",), bucketed_by="item"
)
JANUARY = day("2024-01-05")
MARCH = day("2024-03-05")


@pytest.fixture
def store(spark, tmp_path):
    return JobStore(spark, str(tmp_path))


def stock(spark, *rows):
    return create_local_dataframe(spark, rows, STOCK_TABLE.schema)


def add_corrupt_file(directory):
    """Write an invalid Parquet file so that any scan of the directory fails."""
    (directory / "broken.parquet").write_text("not Parquet")


def test_load_is_not_visible_until_committed(spark, store):
    with pytest.raises(ConnectionError), store.commit("day 1/2") as commit:
        commit.append(STOCK_TABLE, stock(spark, ("pen", JANUARY, 1)))
        raise ConnectionError
    assert not store.has("day 1/2") and store.read(STOCK_TABLE).isEmpty()

    with store.commit("day 1/2") as commit:
        commit.append(STOCK_TABLE, stock(spark, ("pen", JANUARY, 1)))
    assert store.has("day 1/2") and len(store.unused_folders()) == 1
    assert_same_rows(store.read(STOCK_TABLE), [("pen", JANUARY, 1)])


def test_read_by_date_prunes_partitions(spark, store):
    rows = [("pen", JANUARY, 1), ("ink", MARCH, 2), ("cap", None, 3)]
    with store.commit("first") as commit:
        commit.append(STOCK_TABLE, stock(spark, *rows))
    filtered_df = store.read(
        STOCK_TABLE,
        dates=create_local_dataframe(spark, [(MARCH,), (None,)], "date date"),
    )
    assert_same_rows(filtered_df, rows[1:])
    assert (
        "2024-03-01" in get_executed_plan(filtered_df).partition("PartitionFilters")[2]
    )


def test_read_by_date_prunes_daily_partitions_after_compaction(spark, tmp_path):
    store = JobStore(spark, str(tmp_path), compact_after=2)
    next_day = day("2024-03-06")
    for name in ("first", "second", "not yet compacted"):
        with store.commit(name) as commit:
            commit.append(
                STOCK_TABLE,
                stock(spark, *(("pen", date, 1) for date in (MARCH, next_day, None))),
            )
    (partition_dir,) = tmp_path.glob(f"stock/*/period={next_day}")
    add_corrupt_file(partition_dir)
    filtered_df = store.read(
        STOCK_TABLE,
        dates=create_local_dataframe(spark, [(MARCH,), (None,)], "date date"),
    )
    assert_same_rows(filtered_df, [("pen", MARCH, 3), ("pen", None, 3)])


@pytest.mark.parametrize("item", ["item 7", None])
def test_read_by_key_prunes_other_buckets(spark, store, tmp_path, item):
    rows = [(name, MARCH, 1) for name in (None, *(f"item {n}" for n in range(60)))]
    with store.commit("first") as commit:
        commit.append(BUCKETED_STOCK_TABLE, stock(spark, *rows))
    assert_same_rows(store.read(BUCKETED_STOCK_TABLE), rows)
    bucket_dirs = list(tmp_path.glob("by_item/*/bucket=*"))
    other_bucket_dirs = [
        path
        for path in bucket_dirs
        if item not in pq.read_table(path)["item"].to_pylist()
    ]
    assert len(other_bucket_dirs) == len(bucket_dirs) - 1 > 10
    for path in other_bucket_dirs:
        add_corrupt_file(path)
    filtered_df = store.read(
        BUCKETED_STOCK_TABLE,
        keys=create_local_dataframe(spark, [(item,)], "item string"),
    )
    assert_same_rows(filtered_df, [(item, MARCH, 1)])
    assert store.read(
        BUCKETED_STOCK_TABLE, keys=create_local_dataframe(spark, [], "item string")
    ).isEmpty()


def test_store_rejects_changed_bucket_count(spark, store):
    FirstSeen(store)
    with pytest.raises(ValueError, match="other settings"):
        FirstSeen(JobStore(spark, store.path, buckets=store.buckets + 1))


def test_compaction_preserves_rows_and_marks_old_directories_unused(spark, tmp_path):
    store = JobStore(spark, str(tmp_path), compact_after=2)
    for n in range(1, 8):
        rows = [(f"v{n}", None, n), ("pen", MARCH, 1)]
        with store.commit(f"load {n}") as commit:
            commit.replace(STOCK_TABLE, store.read(STOCK_TABLE), stock(spark, *rows))
        assert_same_rows(store.read(STOCK_TABLE), rows)
    all_dirs = {str(path) for path in (tmp_path / STOCK_TABLE.name).iterdir()}
    input_files = store.read(STOCK_TABLE).inputFiles()
    active_dirs = {
        path for path in all_dirs if any(path in file for file in input_files)
    }
    # Seven loads compact into three directories, holding four loads, two and one.
    assert (
        len(active_dirs) == 3 and set(store.unused_folders()) == all_dirs - active_dirs
    )


@pytest.mark.parametrize("asked", [1, 200_000])
def test_key_filter_is_applied_before_aggregation(spark, store, with_settings, asked):
    for name in ("first", "second"):
        with store.commit(name) as commit:
            commit.append(
                STOCK_TABLE, stock(spark, ("pen", JANUARY, 1), ("ink", MARCH, 1))
            )
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pens_df = store.read(
            STOCK_TABLE, keys=spark.range(asked).selectExpr("'pen' AS item")
        )
        above_join, _, below_join = get_executed_plan(pens_df).partition("LeftSemi")
    assert "partial_sum" in above_join and "sum(" not in below_join
    assert_same_rows(pens_df, [("pen", JANUARY, 2)])


def test_marker_listing_does_not_grow_with_load_count(spark, store, monkeypatch):
    for load_number in range(50):
        with store.commit(f"load {load_number}") as commit:
            if load_number == 20:
                commit.append(STOCK_TABLE, stock(spark, ("pen", JANUARY, 1)))
    listed_entries = []
    list_folder = job_store.list_folder

    def list_folder_spy(*args):
        listed_entries.extend(list_folder(*args))
        return list_folder(*args)

    monkeypatch.setattr(job_store, "list_folder", list_folder_spy)
    assert store.has("load 7") and store.read(STOCK_TABLE).count() == 1
    assert len(listed_entries) == 2


@pytest.mark.parametrize(
    "job", [loads.funnel_incremental_refresh, loads.first_seen_upsert]
)
def test_rerun_ingests_new_and_late_rows_and_is_idempotent(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables(seed=5))
    store_dir = tmp_path / "s"
    job(spark, data_dir, str(store_dir))
    new_events = [
        event("editor_open", "newcomer", "2024-04-09 10:00"),
        event(
            "editor_open", "uploaded late", "2024-01-02", received_ts=at("2024-04-09")
        ),
        event("editor_open", "filed late", "2024-01-03 10:00"),
    ]
    write_tables(
        data_dir, event_log=new_events, installs=[install("newcomer", "2024-04-09")]
    )
    assert_matches_sql(
        job(spark, data_dir, str(store_dir)), data_dir, read_report_sql(job)
    )
    files_before = sorted(store_dir.rglob("*"))
    job(spark, data_dir, str(store_dir))
    assert sorted(store_dir.rglob("*")) == files_before


def test_event_store_shuffles_full_rows_twice(spark, sample_dir, with_settings):
    events_df = EVENT_LOG.read(spark, sample_dir).filter("event_name = 'purchase'")
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            select_new_events(events_df, spark.range(9).toDF("event_id"), "platform")
        )
    # The ID-only shuffle has already run, which leaves one shuffle for the full event rows.
    assert plan.count("- Exchange ") == 1


def test_single_shuffle_balances_skew_and_drops_duplicate_and_existing_events(spark):
    events_df = spark.range(40_000).selectExpr(
        "id AS event_id", "IF(id % 100 = 0, NULL, 'a') AS day"
    )
    duplicates_df = events_df.filter("event_id % 7 = 0")
    cross_partition_df = events_df.filter("event_id % 11 = 0").selectExpr(
        "event_id", "'b' AS day"
    )
    existing_ids_df = spark.range(500).toDF("event_id")
    new_events_df = select_new_events(
        events_df.union(duplicates_df).union(cross_partition_df),
        existing_ids_df,
        "day",
        piece_rows=4000,
    )
    assert get_executed_plan(new_events_df).count("- Exchange ") == 1
    rows = new_events_df.selectExpr(
        "event_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.event_id for row in rows) == list(range(500, 40_000))
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_daily_funnel_replaces_only_affected_dates(spark, store):
    job = DailyFunnel(store, ["view", "buy"])

    def load_batch(name, events=(), installs=()):
        job.load(
            name,
            create_dataframe(spark, EVENT_LOG, events),
            create_dataframe(spark, INSTALLS, installs),
        )

    first_batch = [
        event("view", "d", f"{JANUARY} 10:00"),
        event("view", "d", f"{MARCH} 10:00"),
    ]
    load_batch("first", first_batch)
    load_batch("late step", [event("buy", "d", f"{JANUARY} 10:05")])
    load_batch("late install", installs=[install("d", f"{JANUARY} 23:00")])
    expected = [(JANUARY, "new", 1, 1), (MARCH, "old", 1, 0)]
    assert_same_rows(job.result(), expected)
    _, *later_load_dirs = sorted(map(str, Path(store.path, "report").iterdir()))
    assert {row.date for row in spark.read.parquet(*later_load_dirs).collect()} == {
        JANUARY
    }

    load_batch("first", first_batch)
    load_batch("first, under another name", first_batch)
    assert_same_rows(job.result(), expected)


def test_store_rejects_mismatched_job_or_settings(store):
    DailyFunnel(store, ["view", "buy"])
    DailyFunnel(store, (Step("view"), ("buy", None)))
    with pytest.raises(ValueError, match="other settings"):
        DailyFunnel(store, ["view", Step("buy", "price_cents > 0")])
    with pytest.raises(ValueError, match="another job"):
        FirstSeen(store)


def test_first_seen_updates_to_earlier_date_and_counts_distinct_days(spark, store):
    job = FirstSeen(store)
    batches = [
        ("a", [MARCH]),
        ("b", [MARCH, JANUARY]),
        ("a", [MARCH]),
        ("c", [JANUARY]),
    ]
    for name, dates in batches:
        job.load(
            name,
            create_dataframe(
                spark, EVENT_LOG, [event("view", "d", str(date)) for date in dates]
            ),
        )
    assert_same_rows(job.result(), [("d", "view", JANUARY, MARCH, 2)])
    retention = Retention(job.daily_events(), "view", JANUARY, MARCH)
    assert_same_rows(retention.returned_days(), [("d", JANUARY, "view", [60])])


def test_late_rows_merge_into_stored_sketches(spark, store):
    job = DeviceSketches(store)
    for name, devices in [("on time", ["", "a"]), ("late", ["a", "b"])]:
        job.load(
            name,
            create_dataframe(
                spark, EVENT_LOG, [event("view", d, str(MARCH)) for d in devices]
            ),
        )
    assert_same_rows(job.active_devices([1]), [("view", MARCH, 3)])


def test_event_store_inserts_each_event_once(spark, awkward_dir, tmp_path):
    store = EventStore(spark, str(tmp_path))
    events_df = EVENT_LOG.read(spark, awkward_dir)
    store.load(events_df.filter("event_id < 2000"))
    store.load(events_df)
    files_before = sorted(tmp_path.rglob("*.parquet"))
    store.load(events_df)
    assert sorted(tmp_path.rglob("*.parquet")) == files_before
    assert_matches_sql(store.inventory(), awkward_dir, EVENT_STORE_LOAD_SQL)
    stored_df = (
        store.events().drop("event_date").union(store.quarantine().drop("status"))
    )
    assert_same_rows(stored_df, events_df.distinct())


def test_event_log_is_scanned_three_times_on_load_and_twice_on_rerun(spark, tmp_path):
    rows = [event("view", "d", str(JANUARY)), event("", "d", str(MARCH))]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    events_df = create_dataframe(spark, EVENT_LOG, rows).mapInArrow(
        count_rows, EVENT_LOG.schema
    )
    store = EventStore(spark, str(tmp_path))
    store.load(events_df)
    assert rows_read.value == 3 * len(rows)
    store.load(events_df)
    assert rows_read.value == (3 + 2) * len(rows)
    assert store.events().count() == store.quarantine().count() == 1


@pytest.mark.parametrize("held_before", [0, 1, 4])
def test_event_store_deduplicates_each_table_by_event_id(spark, tmp_path, held_before):
    # Synthetic rows that share an event_id but differ in other columns, or have a null event_id.
    rows = [
        event("view", "d", str(JANUARY), event_id=1),
        event(None, "d", str(JANUARY), event_id=2),
        event("view", None, str(JANUARY), event_id=None),
        event("", "d", str(MARCH), event_id=3),
        event("view", "d", str(MARCH), event_id=1),
        event("", "d", str(MARCH), event_id=1),
        event("view", "d", str(JANUARY), event_id=2),
        event("view", "d", None, event_id=3, received_ts=at(str(MARCH))),
        event("view", "d", str(MARCH), event_id=None),
        event("view", "d", str(MARCH), event_id=4, received_ts=None),
    ]
    store = EventStore(spark, str(tmp_path))
    store.load(create_dataframe(spark, EVENT_LOG, rows[:held_before]))
    store.load(create_dataframe(spark, EVENT_LOG, rows * 2))
    assert_same_rows(store.events().select("event_id"), [(1,), (2,), (4,), (None,)])
    assert_same_rows(store.quarantine().select("event_id"), [(1,), (2,), (3,)])
    assert store.events().filter(col("event_date") != to_date("ts")).isEmpty()


def test_reports_prune_event_store_partitions_outside_date_range(spark, tmp_path):
    rows = [
        event(name, "d", str(date))
        for date in (JANUARY, MARCH)
        for name in ("view", "buy")
    ]
    rows.append(
        event("view", "wrong clock", f"{MARCH} 10:00", received_ts=at("2024-01-01"))
    )
    store = EventStore(spark, str(tmp_path))
    store.load(create_dataframe(spark, EVENT_LOG, rows))
    add_corrupt_file(tmp_path / "events" / f"event_date={JANUARY}")
    installs_df = app_installs(create_dataframe(spark, INSTALLS, []), "main")
    report_df = funnel_report(
        store.events(), ["view", "buy"], "2024-03-01", installs=installs_df
    )
    assert_same_rows(report_df, [(MARCH, "old", 1, 1)])
