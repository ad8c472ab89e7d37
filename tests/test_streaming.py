"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

import itertools

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from footfall.plans.lineage import new_checkpoint_path
from footfall.reports import get_standard_reports
from footfall.reports.streams_sql import STREAM_INACTIVITY_SESSIONS_SQL
from footfall.sources import job_store
from footfall.sources.folders import list_folder
from footfall.sources.job_store import JobStore
from footfall.sources.tables import EVENT_LOG
from footfall.streaming.checkouts import AbandonedCheckouts
from footfall.streaming.retention import StreamingRetention
from footfall.streaming.sessions import InactivitySessions
from footfall.streaming.volume import EventVolume
from tests.builders import at, make_edge_case_tables, day, event, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, read_report_sql

STREAMING_JOBS = {
    name: job
    for name, job in get_standard_reports().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables(seed=3)
    store_dir = str(tmp_path / "store")
    for extreme_ts in ("0001-01-01 00:00", "9999-12-31 23:59"):
        tables["event_log"] += [
            event("checkout_start", "d1", extreme_ts) for _ in range(3)
        ]

    def ingest_batch(row_slice):
        batch_tables = {
            table: tables[table][row_slice] for table in ("event_log", "installs")
        }
        data_dir = write_tables(tmp_path / "data", **batch_tables)
        return STREAMING_JOBS[name](spark, data_dir, store_dir), data_dir

    def simulate_crash(*_):
        raise ConnectionError

    ingest_batch(slice(0, None, 3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job_store, "create_marker", simulate_crash)
        ingest_batch(slice(1, None, 3))
    # The last batch overlaps both earlier ones.
    assert_matches_sql(
        *ingest_batch(slice(0, None, 2)), read_report_sql(STREAMING_JOBS[name])
    )


@pytest.fixture
def store(spark, tmp_path):
    return JobStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a file to the event log and runs a job on the pending input."""

    def append_and_run(job, *events):
        data_dir = write_tables(tmp_path / "data", event_log=events)
        return job.run(EVENT_LOG.stream(spark, data_dir))

    return append_and_run


def test_replaying_committed_batch_is_idempotent(store, deliver, monkeypatch):
    job = StreamingRetention(store, "save", "2024-01-01", "2024-01-31")
    create_marker = job_store.create_marker

    def commit_then_crash(*args):
        create_marker(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job_store, "create_marker", commit_then_crash)
        deliver(
            job,
            event("save", "moves", "2024-01-05"),
            event("save", "leaves", "2024-01-05"),
        )
    late_events = [
        event("save", "moves", "2024-01-02"),
        event("save", "leaves", "2023-12-01"),
    ]
    assert_same_rows(
        deliver(job, *late_events),
        [(day("2024-01-02"), 0, 1), (day("2024-01-02"), 3, 1)],
    )


def test_stale_and_null_timestamp_events_are_quarantined_intact_without_duplicates(
    store, deliver
):
    job = EventVolume(store)
    stale_event = event(
        "buy", "d", "2024-01-01", received_ts=at("2024-02-01"), props="{}"
    )
    null_ts_event = event("buy", "d", None, received_ts=at("2024-02-01"))
    deliver(job, stale_event, stale_event)
    assert deliver(job, stale_event, null_ts_event).isEmpty()
    expected = [(stale_event["event_id"], "{}"), (null_ts_event["event_id"], None)]
    assert_same_rows(job.untimely().select("event_id", "props"), expected)


def test_micro_batch_does_not_leak_checkpoints_or_persisted_rdds(spark, store, deliver):
    checkpoint_dir = new_checkpoint_path(spark, "any").rpartition("/")[0]
    baseline = list_folder(spark, checkpoint_dir), len(
        spark.sparkContext._jsc.getPersistentRDDs()
    )
    deliver(EventVolume(store), event("buy", "d", "2024-01-01"))
    assert list_folder(spark, checkpoint_dir) == baseline[0]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= baseline[1]


def test_late_event_merges_sessions_even_if_one_spans_multiple_days(store, deliver):
    job = InactivitySessions(store, save_event="save")
    half_hours = itertools.product(range(26, 32), range(24), (0, 30))
    long_session_events = [
        event("tap", "rig", f"2024-01-{d} {h:02}:{m:02}") for d, h, m in half_hours
    ]
    assert (
        deliver(
            job, *long_session_events, event("save", "rig", "2024-02-01 00:30")
        ).count()
        == 2
    )
    assert_same_rows(
        deliver(job, event(None, "rig", "2024-02-01 00:00")),
        [
            (
                "rig",
                at("2024-01-26"),
                at("2024-02-01 00:30"),
                len(long_session_events) + 2,
                1,
            )
        ],
    )


def test_purchases_clear_abandoned_checkouts_across_midnight_in_any_arrival_order(
    store, deliver
):
    job = AbandonedCheckouts(store, "checkout", "buy")
    checkout_event = event("checkout", "checkout first", "2024-01-31 23:45")
    abandoned_df = deliver(
        job, checkout_event, event("buy", "purchase first", "2024-02-01 00:15")
    )
    assert [row.event_id for row in abandoned_df.collect()] == [
        checkout_event["event_id"]
    ]
    assert deliver(job, event("buy", "checkout first", "2024-02-01 00:15")).isEmpty()
    assert deliver(
        job, checkout_event, event("checkout", "purchase first", "2024-01-31 23:45")
    ).isEmpty()


def test_micro_batches_with_compaction_match_batch_result(spark, tmp_path):
    events = sorted(
        make_edge_case_tables(seed=4)["event_log"], key=lambda row: row["received_ts"]
    )
    for batch in itertools.batched(events, len(events) // 5 + 1):
        data_dir = write_tables(tmp_path / "data", event_log=batch)
    job = InactivitySessions(
        JobStore(spark, str(tmp_path / "store"), compact_after=2), "edit_save"
    )
    result_df = job.run(EVENT_LOG.stream(spark, data_dir, files_per_batch=1))
    assert job.store.has("batch-4") and job.store.unused_folders()
    assert_matches_sql(result_df, data_dir, STREAM_INACTIVITY_SESSIONS_SQL)


def test_rejects_store_with_missing_checkpoint(store, deliver):
    with store.commit("batch-0"):
        pass
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        deliver(EventVolume(store), event("buy", "d", "2024-01-01"))


def test_missing_table_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        EVENT_LOG.stream(spark, str(tmp_path))


def test_running_job_picks_up_new_files(spark, store, tmp_path):
    job = EventVolume(store)
    data_dir = write_tables(tmp_path / "data", event_log=[])
    query = job.start(EVENT_LOG.stream(spark, data_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_tables(data_dir, event_log=[event(None, "d", "2024-01-01 10:10")])
        query.processAllAvailable()
        assert_same_rows(job.result(), [(at("2024-01-01 10:00"), None, 1, 0)])
    finally:
        query.stop()
