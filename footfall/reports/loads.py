"""Standard jobs that incrementally load a stored table and return it.

With a ``store_dir``, a job resumes from its previous run and ingests any new rows.
Without one, it runs a full load into a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.incremental.arrivals import load_new_arrivals
from footfall.incremental.daily_funnel import DailyFunnel
from footfall.incremental.first_seen import FirstSeen
from footfall.plans.lineage import new_checkpoint_path
from footfall.reports.inputs import open_store, read_app_installs
from footfall.reports.settings import SHARE_FUNNEL
from footfall.sources.event_store import EventStore
from footfall.sources.tables import EVENT_LOG

# Arrival date boundaries between consecutive backfill batches.
BACKFILL_CUTS = ("2024-02-01", "2024-03-15")


def event_store_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the raw log into the event store and return counts of stored and quarantined events."""
    store = EventStore(spark, store_dir or new_checkpoint_path(spark, "event-store"))
    store.load(EVENT_LOG.read(spark, data_dir))
    return store.inventory()


def funnel_incremental_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the daily editing funnel table in arrival order, including late-arriving rows."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    job = DailyFunnel(open_store(spark, store_dir, "daily-funnel"), SHARE_FUNNEL)

    def load_batch(batch_name: str, arrival_filter: Column) -> None:
        job.load(
            batch_name, events.filter(arrival_filter), installs.filter(arrival_filter)
        )

    load_new_arrivals(job.store, [events, installs], load_batch, BACKFILL_CUTS)
    return job.result()


def first_seen_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill first-seen and last-seen dates per device and event, upserting in arrival order."""
    events = EVENT_LOG.read(spark, data_dir)
    job = FirstSeen(open_store(spark, store_dir, "first-seen"))

    def load_batch(batch_name: str, arrival_filter: Column) -> None:
        job.load(batch_name, events.filter(arrival_filter))

    load_new_arrivals(job.store, [events], load_batch, BACKFILL_CUTS)
    return job.result()
