"""DataFrame operators for date windows, date ranges and date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    to_date,
    to_json,
    when,
)

from footfall.functions.arrays import ascending_sequence
from footfall.functions.dates import (
    DateLike,
    as_date,
    date_from_epoch_days,
    date_literal,
    days_before,
    parse_date,
)
from footfall.operators.events import in_window

_SPINE_CHUNK_DAYS = 1024


def build_calendar(
    spark: SparkSession, start: DateLike, end: DateLike, every: int = 1
) -> DataFrame:
    """Build a ``date`` spine from ``start`` through ``end``, for filling gaps in a time series."""
    day_offsets = spark.range(
        0, (as_date(end) - as_date(start)).days + 1, every, numPartitions=1
    )
    return day_offsets.select(
        date_add(date_literal(start), col("id").cast("int")).alias("date")
    )


def explode_date_offsets(
    df: DataFrame, min_offset: int, max_offset: Column | int
) -> DataFrame:
    """Replicate each row with its ``date`` shifted by ``min_offset`` through ``max_offset`` days.

    The offset is stored in ``age``. Grouping the result by date gives a rolling aggregate
    without sorting the whole series in one task.
    """
    exploded = df.withColumn("age", explode(ascending_sequence(min_offset, max_offset)))
    return exploded.withColumn("date", date_add("date", "age"))


def get_trailing_window_bounds(
    spark: SparkSession, days: int, go_back: int = 1, as_of: DateLike | None = None
) -> tuple[dt.date, dt.date]:
    """Return the start and end dates of the window ending ``go_back`` days before ``as_of``.

    The start is ``days`` before the end. Both bounds are inclusive, so the window covers
    ``days + 1`` dates. ``as_of`` defaults to today in the session's time zone.
    """
    if as_of is None:
        as_of = spark.sql("SELECT current_date()").first()[0]
    end = days_before(as_of, go_back)
    return days_before(end, days), end


def filter_trailing_window(
    events: DataFrame, days: int, go_back: int = 1, as_of: DateLike | None = None
) -> DataFrame:
    """Filter events to the window from :func:`get_trailing_window_bounds` and add ``date``."""
    start, end = get_trailing_window_bounds(events.sparkSession, days, go_back, as_of)
    return in_window(events, start, end).withColumn("date", to_date("ts"))


def parse_date_ranges(
    requests: DataFrame, *, strict: bool = False, fmt: str | None = None
) -> DataFrame:
    """Parse date range requests, adding ``form``, ``from_day`` and ``to_day``.

    A request with ``n_days`` is ``relative``: it ends ``go_back`` days (1 by default) before
    ``requested_on``. Otherwise the ``start_date`` and ``end_date`` strings are classified as a
    ``pair``, a ``single`` day or ``invalid``. With ``strict``, a request that does not resolve
    to dates fails the job instead of producing nulls.
    """
    is_relative = col("n_days").isNotNull()
    end_epoch_day = expr("bigint(unix_date(requested_on)) - coalesce(go_back, 1)")
    start_epoch_day = end_epoch_day - col("n_days")
    from_day = when(is_relative, date_from_epoch_days(start_epoch_day)).otherwise(
        parse_date("start_date", fmt)
    )
    to_day = when(is_relative, date_from_epoch_days(end_epoch_day)).otherwise(
        parse_date("end_date", fmt)
    )
    has_start = col("from_day").isNotNull()
    has_end = col("to_day").isNotNull()
    form = (
        when(is_relative, "relative")
        .when(has_start & has_end, "pair")
        .when(has_start & col("end_date").isNull(), "single")
        .otherwise("invalid")
    )
    parsed = requests.withColumns({"from_day": from_day, "to_day": to_day}).withColumn(
        "form", form
    )
    if not strict:
        return parsed
    is_valid = (has_start & has_end) | (col("form") == "single")
    request_json = to_json(struct("start_date", "end_date", "n_days", "go_back"))
    assertion = assert_true(is_valid, concat(lit("invalid date: "), request_json))
    # Apply the assertion as a filter so it runs even if the parsed columns are pruned.
    return parsed.filter(assertion.isNull())


def day_span(requests: DataFrame, *, fmt: str | None = None) -> DataFrame:
    """Add ``span_days``: ``n_days`` if set, else the signed difference between the parsed dates."""
    absolute_span = datediff(parse_date("end_date", fmt), parse_date("start_date", fmt))
    return requests.withColumn("span_days", coalesce("n_days", absolute_span))


def parse_absolute_ranges(requests: DataFrame, *, fmt: str | None = None) -> DataFrame:
    """Parse the date strings into ``from_day`` and ``to_day``, dropping rows where either fails."""
    bounds = {
        "from_day": parse_date("start_date", fmt),
        "to_day": parse_date("end_date", fmt),
    }
    return requests.withColumns(bounds).filter(
        "from_day IS NOT NULL AND to_day IS NOT NULL"
    )


def build_date_spine(requests: DataFrame, *, fmt: str | None = None) -> DataFrame:
    """Explode each absolute range into one row per ``date``, with a zero-based ``day_index``.

    Both bounds are inclusive. Reversed and unparseable ranges produce no rows. Ranges are first
    split into bounded chunks and repartitioned, so a few that span centuries do not cause skew.
    """
    span = datediff("to_day", "from_day")
    chunks = parse_absolute_ranges(requests, fmt=fmt).withColumn(
        "piece", explode(ascending_sequence(0, span, _SPINE_CHUNK_DAYS))
    )
    chunk_end = least(col("piece") + (_SPINE_CHUNK_DAYS - 1), span)
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions)
        .withColumn("day_index", explode(sequence("piece", chunk_end)))
        .select(
            *requests.columns,
            date_add("from_day", "day_index").alias("date"),
            "day_index",
        )
    )
