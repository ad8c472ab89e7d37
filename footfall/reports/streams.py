"""Standard streaming jobs. Each processes all available input files and returns its result table.

With a ``store_dir``, a job resumes from its previous run. Without one, it starts from scratch in
a new directory under ``spark.checkpoint.dir``. If ``every`` is set to a trigger interval such as
``"5 minutes"``, the job keeps processing new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.installs import app_installs
from footfall.reports.inputs import open_store
from footfall.reports.settings import (
    APP,
    COHORT_START,
    EDIT_FUNNEL,
    END,
    SHARE_FUNNEL,
    TOOLBAR_EXPERIMENT,
)
from footfall.sources.tables import EVENT_LOG, INSTALLS
from footfall.streaming.checkouts import AbandonedCheckouts
from footfall.streaming.devices import NewOldDevices
from footfall.streaming.funnels import StreamingExperimentFunnel, StreamingFunnel
from footfall.streaming.retention import StreamingRetention
from footfall.streaming.sessions import InactivitySessions
from footfall.streaming.volume import EventVolume


def stream_event_volume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream hourly counts and revenue per event name, excluding late and future-dated events."""
    job = EventVolume(open_store(spark, store_dir, "event-volume"))
    return job.run(EVENT_LOG.stream(spark, data_dir), every=every)


def stream_funnel_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream daily editing funnel counts by platform."""
    job = StreamingFunnel(
        open_store(spark, store_dir, "live-funnel"), SHARE_FUNNEL, by=["platform"]
    )
    return job.run(EVENT_LOG.stream(spark, data_dir), every=every)


def stream_experiment_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream daily editing funnel counts by toolbar experiment variant."""
    store = open_store(spark, store_dir, "live-experiment")
    job = StreamingExperimentFunnel(store, TOOLBAR_EXPERIMENT, EDIT_FUNNEL)
    return job.run(EVENT_LOG.stream(spark, data_dir), every=every)


def stream_retention_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream daily retention counts for devices that save an edit for the first time."""
    store = open_store(spark, store_dir, "live-retention")
    job = StreamingRetention(store, "edit_save", COHORT_START, END)
    return job.run(EVENT_LOG.stream(spark, data_dir), every=every)


def stream_new_old_devices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream daily counts of new and returning devices that open the app."""
    job = NewOldDevices(open_store(spark, store_dir, "new-old-devices"), "app_open")
    installs = app_installs(INSTALLS.stream(spark, data_dir), APP)
    return job.run(EVENT_LOG.stream(spark, data_dir), installs, every=every)


def stream_inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize the stream with a 30-minute inactivity gap, counting events and saved edits."""
    job = InactivitySessions(
        open_store(spark, store_dir, "sessions"), save_event="edit_save"
    )
    return job.run(EVENT_LOG.stream(spark, data_dir), every=every)


def stream_abandoned_checkouts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream checkouts that are not followed by a purchase within 30 minutes."""
    store = open_store(spark, store_dir, "checkouts")
    job = AbandonedCheckouts(store, "checkout_start", "purchase")
    return job.run(EVENT_LOG.stream(spark, data_dir), every=every)
