"""Input and job store helpers shared by the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.installs import app_installs
from footfall.plans.lineage import new_checkpoint_path
from footfall.reports.settings import APP
from footfall.sources.job_store import JobStore
from footfall.sources.tables import INSTALLS


def read_app_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read installs for the app covered by the event log."""
    return app_installs(INSTALLS.read(spark, data_dir), APP)


def open_store(spark: SparkSession, store_dir: str | None, label: str) -> JobStore:
    """Open the job store at ``store_dir``, defaulting to a new path in the checkpoint directory."""
    return JobStore(spark, store_dir or new_checkpoint_path(spark, label))
