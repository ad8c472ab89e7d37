"""Standard reports on date windows and analyst-requested date ranges."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import calendar
from footfall.sources.tables import DATE_RANGES, EVENT_LOG


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in the trailing quarter ending the day before 1 April 2024."""
    recent_events = calendar.filter_trailing_window(
        EVENT_LOG.read(spark, data_dir), days=90, as_of="2024-04-01"
    )
    return recent_events.select("event_id", "event_name", "device_id", "ts", "date")


def parse_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's explicit or relative date range, flagging invalid ranges."""
    parsed = calendar.parse_date_ranges(DATE_RANGES.read(spark, data_dir))
    return parsed.select("range_id", "form", "from_day", "to_day")


def day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed length in days of each requested range."""
    return calendar.day_span(DATE_RANGES.read(spark, data_dir)).select(
        "range_id", "span_days"
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each explicit date range to one row per calendar day."""
    spine = calendar.build_date_spine(DATE_RANGES.read(spark, data_dir))
    return spine.select("range_id", "date", "day_index")
