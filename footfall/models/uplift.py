"""Uplift modelling to target a variant's rollout at the devices that benefit from it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    expr,
    floor,
    lit,
    lower,
    sqrt,
    to_date,
    try_divide,
    when,
)

from footfall.functions.stats import hash_fraction
from footfall.models.logistic import Feature, fit_logistic
from footfall.operators.events import filter_attributable_events
from footfall.operators.experiment_stats import CONTROL
from footfall.operators.exposure import (
    Experiment,
    get_variant_assignments,
    get_experiment_exposures,
)
from footfall.operators.installs import with_latest_install
from footfall.plans.lineage import materialize

_COVARIATES = (
    Feature("log2(1 + active_days)", prior=0.5),
    Feature("log2(1 + goal_days)", prior=0.5),
    Feature("platform", prior=0.5, categorical=True),
    Feature("channel", prior=0.3, categorical=True),
)

# Candidate priors for treatment interactions, as a fraction of the covariate's main-effect prior.
# If both recommend the same devices, the first is used, which applies less shrinkage.
_INTERACTION_SCALES = (0.5, 0.2)
# Targeting must outperform a uniform rollout by this many standard errors.
_CRITICAL_Z = 2.0


def _build_interaction_feature(covariate: Feature, scale: float) -> Feature:
    control_value = "NULL" if covariate.categorical else "0"
    return Feature(
        f"IF(treated, {covariate.sql}, {control_value})",
        scale * covariate.prior,
        covariate.categorical,
    )


def build_uplift_dataset(
    events: DataFrame,
    installs: DataFrame,
    experiment: Experiment,
    goal: str,
    within_days: int = 7,
    history_days: int = 28,
) -> DataFrame:
    """Return one row per exposed device with its ``variant``, covariates and ``converted`` label.

    The covariates are ``platform``, acquisition ``channel``, and the ``active_days`` and
    ``goal_days`` in the ``history_days`` before the exposure date. A device converts if it sends
    the ``goal`` event at or after exposure, within ``within_days`` calendar days including the
    exposure date.
    """
    assignments = get_variant_assignments(
        get_experiment_exposures(events, experiment), ["platform"]
    )
    daily_activity = (
        filter_attributable_events(events)
        .groupBy("device_id", to_date("ts").alias("date"))
        .agg(F.max(when(col("event_name") == goal, col("ts"))).alias("last_goal"))
    )
    day_offset = datediff("date", "exp_date")
    last_goal = col("last_goal")
    in_lookback = day_offset.between(-history_days, -1)
    is_conversion = (last_goal >= col("exposed_at")) & (day_offset < within_days)
    devices = (
        daily_activity.join(assignments, "device_id")
        .groupBy(
            "device_id", "variant", "exposed_at", lower("platform").alias("platform")
        )
        .agg(
            count_if(in_lookback).alias("active_days"),
            count_if(in_lookback & last_goal.isNotNull()).alias("goal_days"),
            (count_if(is_conversion) > 0).cast("int").alias("converted"),
        )
    )
    return with_latest_install(
        materialize(devices, "exposed"), installs, before="exposed_at"
    )


def predict_uplift(
    devices: DataFrame, treatment: str, control: str = CONTROL, num_folds: int = 2
) -> DataFrame:
    """Predict each device's control and treatment conversion probabilities and their difference.

    ``devices`` comes from :func:`build_uplift_dataset`. Devices in other variants are scored but
    excluded from training. Predictions are out-of-fold: each device is scored by a model fitted
    on the other folds. Covariate-treatment interactions use the regularization strength whose
    recommendations give the largest held-out gain. If none shows a significant gain, all devices
    get a constant treatment effect on the log-odds, and therefore the same recommendation.
    """
    fold = floor(hash_fraction("device_id", "uplift") * num_folds)
    in_treatment = when(
        col("variant").isin(control, treatment), col("variant") == treatment
    )
    devices = materialize(
        devices.withColumns({"fold": fold, "in_treatment": in_treatment}), "traits"
    )
    main_effects = [*_COVARIATES, Feature("treated", prior=0.5)]
    candidate_scores = [
        _cross_fit(
            devices,
            [
                *main_effects,
                *(
                    _build_interaction_feature(covariate, scale)
                    for covariate in _COVARIATES
                ),
            ],
            num_folds,
        )
        for scale in _INTERACTION_SCALES
    ]
    gains = [_estimate_gain_lower_bound(scores) for scores in candidate_scores]
    if max(gains) > 0:
        scores = candidate_scores[gains.index(max(gains))].withColumn(
            "recommended", col("uplift") > 0
        )
    else:
        scores = _cross_fit(devices, main_effects, num_folds)
        scores = scores.withColumn(
            "recommended", scores.agg(avg("uplift")).scalar() > 0
        )
    device_columns = [
        "device_id",
        "variant",
        "platform",
        "channel",
        "active_days",
        "converted",
    ]
    return scores.select(
        *device_columns, "p_control", "p_treatment", "uplift", "recommended"
    )


def _cross_fit(
    devices: DataFrame, features: Sequence[Feature], num_folds: int
) -> DataFrame:
    training_data = devices.withColumnRenamed("in_treatment", "treated").filter(
        "treated IS NOT NULL"
    )
    scored_folds = []
    for fold in range(num_folds):
        model = fit_logistic(
            training_data.filter(col("fold") != fold), "converted", features
        )
        holdout = devices.filter(col("fold") == fold)
        for output_column, treated in (("p_control", False), ("p_treatment", True)):
            holdout = model.score(
                holdout.withColumn("treated", lit(treated)), output_column
            )
        scored_folds.append(
            holdout.selectExpr("*", "p_treatment - p_control AS uplift")
        )
    return materialize(reduce(DataFrame.union, scored_folds), "uplift")


def _estimate_gain_lower_bound(scores: DataFrame) -> float:
    """Estimate a lower bound on the conversions targeting adds over the best uniform rollout.

    The gain over treating no devices is the effect on the recommended ones. The gain over treating
    all devices is the negative effect avoided on the rest. Both must be significant.
    """
    outcomes = scores.filter("in_treatment IS NOT NULL").selectExpr(
        "*",
        "IF(in_treatment, converted, NULL) AS a",
        "IF(in_treatment, NULL, converted) AS b",
    )
    std_error = (
        "sqrt(try_divide(variance(a), count(a)) + try_divide(variance(b), count(b)))"
    )
    lower_bound = f"count(*) * (IF(max(uplift) > 0, 1, -1) * (avg(a) - avg(b)) - {_CRITICAL_Z} * {std_error})"
    bounds_by_group = dict(
        outcomes.groupBy(col("uplift") > 0).agg(expr(lower_bound)).collect()
    )
    return min(bounds_by_group.get(recommended) or 0.0 for recommended in (True, False))


def evaluate_uplift_by_band(
    scores: DataFrame, treatment: str, control: str = CONTROL, width: float = 0.02
) -> DataFrame:
    """Compare predicted and observed uplift, binning predictions into bands of ``width``.

    ``scores`` comes from :func:`predict_uplift`. Targeting is only worthwhile if ``observed``
    increases with ``band_start`` by more than its ``standard_error``.
    """

    def device_count(variant: str) -> Column:
        return count_if(col("variant") == variant)

    def conversion_rate(variant: str) -> Column:
        return avg(when(col("variant") == variant, col("converted")))

    def rate_variance(variant: str) -> Column:
        return try_divide(
            conversion_rate(variant) * (1 - conversion_rate(variant)),
            device_count(variant),
        )

    band_start = F.round(floor(col("uplift") / width) * width, 9).alias("band_start")
    return scores.groupBy(band_start).agg(
        device_count(control).alias("control_devices"),
        device_count(treatment).alias("treated_devices"),
        avg("uplift").alias("predicted"),
        (conversion_rate(treatment) - conversion_rate(control)).alias("observed"),
        sqrt(rate_variance(treatment) + rate_variance(control)).alias("standard_error"),
    )
