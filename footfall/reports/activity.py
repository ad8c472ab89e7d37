"""Standard reports on device activity."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import activity
from footfall.operators.adoption import estimate_adoption_impact
from footfall.reports.settings import ADOPTION_END, END, FEATURES, START
from footfall.sources.tables import DATE_RANGES, EVENT_LOG


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active devices and stickiness for every calendar day."""
    return activity.count_rolling_active_devices(
        EVENT_LOG.read(spark, data_dir), START, END
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned devices per week."""
    return activity.compute_growth_accounting(
        EVENT_LOG.read(spark, data_dir), START, END
    )


def range_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct devices in each requested date range."""
    events = EVENT_LOG.read(spark, data_dir)
    date_ranges = DATE_RANGES.read(spark, data_dir)
    return activity.count_activity_by_range(events, date_ranges).select(
        "range_id", "events", "devices"
    )


def feature_adoption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active days after each feature's first use with matched devices yet to adopt it."""
    return estimate_adoption_impact(
        EVENT_LOG.read(spark, data_dir), FEATURES, START, ADOPTION_END
    )
