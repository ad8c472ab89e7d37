"""Adoption impact estimates for features that were shipped without an experiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from footfall.functions.dates import DateLike, date_literal
from footfall.operators.events import filter_attributable_events


def estimate_adoption_impact(
    events: DataFrame,
    features: Sequence[str],
    start: DateLike,
    end: DateLike,
    window_days: int = 14,
) -> DataFrame:
    """Compare active days after adopting each feature with those of matched non-adopters.

    A visit is a day on which a device sent any event; an adoption is its first visit with the
    feature's event. Each adoption is matched to all visits by devices that have not yet adopted,
    on three covariates: date, active days in the previous ``window_days``, and new or returning
    status. Returns ``adopters`` and ``matched`` counts per feature and adoption month from
    ``start`` to ``end``. For matched adopters, ``observed_days`` is the mean number of visits in
    the next ``window_days``, and ``expected_days`` is the mean for their matches. The difference
    is causal only to the extent that these covariates explain which devices adopt.

    Visits with the same covariates are aggregated into one stratum, which avoids a pairwise join.
    """
    if not features:
        raise ValueError("need at least one feature")
    event_date = to_date("ts")
    first_uses = [
        struct(
            lit(feature).alias("feature"),
            F.min(when(col("event_name") == feature, event_date)).alias("adopted_on"),
        )
        for feature in dict.fromkeys(features)
    ]
    events_by_device = filter_attributable_events(events).groupBy("device_id")
    histories = events_by_device.agg(
        sort_array(collect_set(event_date)).alias("dates"),
        array(*first_uses).alias("first_uses"),
    )
    strata = (
        histories.select("first_uses", inline(_build_visit_features(window_days)))
        .filter(col("date").between(date_literal(start), date_literal(end)))
        .select("date", "is_first", "days_before", "days_after", inline("first_uses"))
        .groupBy("feature", "date", "is_first", "days_before")
        .agg(
            expr("count_if(date = adopted_on) AS adopters"),
            expr("sum(IF(date = adopted_on, days_after, 0)) AS observed"),
            expr("avg(IF(date >= adopted_on, NULL, days_after)) AS expected"),
        )
        .filter("adopters > 0")
        .withColumn("matched", expr("IF(expected IS NULL, 0, adopters)"))
    )
    return strata.groupBy("feature", trunc("date", "month").alias("month_start")).agg(
        expr("sum(adopters) AS adopters"),
        expr("sum(matched) AS matched"),
        expr(
            "try_divide(sum(IF(matched > 0, observed, 0)), sum(matched)) AS observed_days"
        ),
        expr("try_divide(sum(matched * expected), sum(matched)) AS expected_days"),
    )


def _build_visit_features(window_days: int) -> Column:
    """Build a struct of visit features for each element of the sorted ``dates`` array.

    At most ``window_days`` elements on each side can be in the window, so only those are scanned.
    """
    preceding_dates = (
        f"slice(dates, greatest(at - {window_days}, 0) + 1, least(at, {window_days}))"
    )
    following_dates = f"slice(dates, at + 2, {window_days})"
    return expr(
        f"""transform(dates, (visit, at) -> named_struct(
            'date', visit,
            'is_first', at = 0,
            'days_before', size(filter({preceding_dates}, other -> datediff(visit, other) <= {window_days})),
            'days_after', size(filter({following_dates}, other -> datediff(other, visit) <= {window_days}))))"""
    )
