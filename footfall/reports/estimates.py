"""Standard approximate reports that trade a bounded error for speed."""

from pyspark.sql import DataFrame, SparkSession

from footfall.incremental.device_sketches import DeviceSketches
from footfall.operators import approximate
from footfall.reports.inputs import open_store
from footfall.reports.settings import EDIT_FUNNEL, END, SHARE_FUNNEL, START
from footfall.sources.tables import EVENT_LOG


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active devices per event from stored daily sketches."""
    sketches = DeviceSketches(open_store(spark, None, "device-sketches"))
    sketches.load("whole-log", EVENT_LOG.read(spark, data_dir))
    return sketches.active_devices()


def approx_weekly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each week's devices open the app in each subsequent week."""
    events = EVENT_LOG.read(spark, data_dir)
    return approximate.estimate_weekly_returns(events, "app_open", START, END)


def approx_conversion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from opening the editor to saving, per app version."""
    events = EVENT_LOG.read(spark, data_dir)
    return approximate.estimate_conversion_times(events, EDIT_FUNNEL, ["app_version"])


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter devices by event volume, such as shared IDs and test rigs."""
    return approximate.find_heavy_hitter_devices(EVENT_LOG.read(spark, data_dir))


def sampled_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices reaching each editing step from a 10% device sample."""
    return approximate.sampled_funnel(EVENT_LOG.read(spark, data_dir), SHARE_FUNNEL)
