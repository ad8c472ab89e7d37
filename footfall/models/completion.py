"""Predict at funnel entry whether a session will complete the funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from footfall.functions.dates import DateLike, date_literal
from footfall.models.logistic import Feature, fit_logistic
from footfall.operators.events import StepLike, filter_attributable_events
from footfall.operators.funnels import UNIT_KEYS, build_funnel_units
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize

_FEATURES = (
    Feature("origin", categorical=True),
    Feature("lower(platform)", prior=0.5, categorical=True),
    Feature("session_id IS NULL", prior=5.0),
    # The device's historical completion log-odds, smoothed towards zero for short histories.
    Feature(
        "rint(10 * ln((past_completed + 3) / (past_units - past_completed + 3))) / 10"
    ),
    Feature("floor(log2(1 + past_units))", prior=0.05),
)


def predict_funnel_completion(
    events: DataFrame, steps: Sequence[StepLike], start: DateLike
) -> DataFrame:
    """Predict the completion probability (``score``) of each funnel unit dated ``start`` or later.

    The model is trained on earlier units, using only the entry event and the device's history
    from previous days. The actual outcome is returned in ``completed`` for evaluation.
    """
    units = build_funnel_units(
        filter_attributable_events(events), steps, ["event_id", "origin", "platform"]
    )
    completed = expr(f"int(depth = {len(steps)}) AS completed")
    units = materialize(
        units.select(*UNIT_KEYS, "origin", "platform", completed), "units"
    )

    daily_counts = units.groupBy("device_id", "date").agg(
        count("*").alias("units"), F.sum("completed").alias("completed")
    )
    device_window = Window.partitionBy("device_id").orderBy("date")
    history_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    past_totals = (
        F.sum(name).over(history_window).alias(f"past_{name}")
        for name in ("units", "completed")
    )
    history = daily_counts.select("device_id", "date", *past_totals)
    examples = salted_join(
        units, history, ["device_id", "date"], spread_by=["session_id"]
    )

    is_training = col("date") < date_literal(start)
    model = fit_logistic(examples.filter(is_training), "completed", _FEATURES)
    scored = model.score(examples.filter(~is_training))
    return scored.select("date", "device_id", "session_id", "completed", "score")
