"""Predict whether a device will return, based on its first day of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, to_date

from footfall.functions.dates import DateLike, date_literal
from footfall.models.logistic import Feature, fit_logistic
from footfall.operators.events import (
    filter_attributable_events,
    compute_partial_event_counts,
)
from footfall.operators.installs import with_latest_install
from footfall.plans.lineage import materialize

_FEATURES = (
    Feature("rint(8 * log2(events)) / 8", prior=0.3),
    Feature("signed_in", prior=0.2),
    Feature("installed_at >= first_date", prior=0.2),
    Feature("channel", prior=0.2, categorical=True),
)


def first_days(
    events: DataFrame, installs: DataFrame, milestones: Sequence[str], within_days: int
) -> DataFrame:
    """Return each device's features as of the end of ``first_date``, and the ``returned`` label."""
    flags = {"signed_in": col("account_id").isNotNull()}
    for i, name in enumerate(milestones):
        flags[f"milestone_{i}"] = col("event_name").eqNullSafe(name)
    partial_counts = compute_partial_event_counts(
        filter_attributable_events(events),
        ["device_id", to_date("ts").alias("first_date")],
        *(F.max(condition).alias(flag) for flag, condition in flags.items()),
    )
    daily_activity = partial_counts.groupBy("device_id", "first_date").agg(
        F.sum("events").alias("events"), *(F.max(flag).alias(flag) for flag in flags)
    )
    devices = daily_activity.groupBy("device_id").agg(
        F.min(struct(*daily_activity.columns[1:])).alias("day"),
        collect_set("first_date").alias("dates"),
    )
    labelled = devices.selectExpr(
        "device_id",
        "day.*",
        "day.first_date + 1 AS next_day",
        f"""int(exists(dates, later -> datediff(later, day.first_date) BETWEEN 1 AND {within_days}))
            AS returned""",
    )
    return with_latest_install(
        materialize(labelled, "first-days"), installs, before="next_day"
    )


def predict_return_propensity(
    events: DataFrame,
    installs: DataFrame,
    train_until: DateLike,
    start: DateLike,
    end: DateLike,
    milestones: Sequence[str] = (),
    within_days: int = 7,
) -> DataFrame:
    """Predict the probability (``score``) that devices new in the window return ``within_days``.

    The model is trained on devices first seen on or before ``train_until``. Its features are the
    first-day event count, the ``milestones`` events reached, sign-in status and how the device was
    acquired. The actual outcome is included as ``returned`` for evaluation.
    """
    devices = first_days(events, installs, milestones, within_days)
    features = [
        *_FEATURES,
        *(Feature(f"milestone_{i}", prior=0.2) for i in range(len(milestones))),
    ]
    first_date = col("first_date")
    training = devices.filter(first_date <= date_literal(train_until))
    model = fit_logistic(training, "returned", features)
    scored = model.score(
        devices.filter(first_date.between(date_literal(start), date_literal(end)))
    )
    return scored.select("device_id", "first_date", "returned", "score")
