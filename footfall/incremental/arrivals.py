"""Detect and load unprocessed rows from append-only input tables."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from footfall.functions.dates import DateLike, as_date, date_literal
from footfall.plans.bounded import collect_bounded, create_local_dataframe
from footfall.sources.job_store import JobStore, Table

_PROCESSED_ARRIVALS = Table("arrivals", "received_date date, deliveries bigint")
_MAX_DAYS = 100_000


def load_new_arrivals(
    store: JobStore,
    tables: Sequence[DataFrame],
    load_batch: Callable[[str, Column], None],
    split_dates: Sequence[DateLike] = (),
) -> None:
    """Call ``load_batch`` with a load name and a ``received_ts`` predicate for each new batch.

    The store tracks the processed row count per arrival date and reloads any date whose count has
    increased. The tables must therefore be append-only, and the job must ignore duplicate rows.
    ``split_dates`` sets the batch boundaries, in ascending order. Load names are derived from the
    dates and row counts, so a restarted run skips the loads it already completed.
    """
    arrival_date = to_date("received_ts")
    dates_df = reduce(
        DataFrame.union, (table.select(arrival_date.alias("date")) for table in tables)
    )
    changed_counts_df = (
        dates_df.groupBy("date").count().subtract(store.read(_PROCESSED_ARRIVALS))
    )
    pending_counts = sorted(map(tuple, collect_bounded(changed_counts_df, _MAX_DAYS)))
    boundaries = [as_date(split_date) for split_date in split_dates]
    for _, group in groupby(
        pending_counts, lambda date_count: bisect_right(boundaries, date_count[0])
    ):
        date_counts = list(group)
        # The lower bound lets the scan skip older files.
        pruning_filter = col("received_ts") >= date_literal(date_counts[0][0])
        load_batch(
            _build_load_name("arrivals", date_counts),
            pruning_filter & arrival_date.isin([date for date, _ in date_counts]),
        )
    if pending_counts:
        with store.commit(_build_load_name("caught up with", pending_counts)) as commit:
            commit.append(
                _PROCESSED_ARRIVALS,
                create_local_dataframe(
                    store.spark, pending_counts, _PROCESSED_ARRIVALS.schema
                ),
            )


def _build_load_name(prefix: str, date_counts: Sequence[tuple[dt.date, int]]) -> str:
    return " ".join(
        [prefix, *(f"{date}:{row_count}" for date, row_count in date_counts)]
    )
