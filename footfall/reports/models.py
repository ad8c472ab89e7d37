"""Standard reports that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.anomalies import diagnose_drops
from footfall.models.attribution import reach_probabilities, removal_attribution
from footfall.models.completion import predict_funnel_completion
from footfall.models.propensity import predict_return_propensity
from footfall.models.segments import segment_devices_by_behaviour
from footfall.models.uplift import (
    build_uplift_dataset,
    evaluate_uplift_by_band,
    predict_uplift,
)
from footfall.reports.inputs import read_app_installs
from footfall.reports.settings import EDIT_FUNNEL, END, SHARE_FUNNEL, TOOLBAR_EXPERIMENT
from footfall.sources.tables import EVENT_LOG

ACTIVITIES = (
    "feed_view",
    "search",
    "tool_apply",
    "edit_save",
    "edit_share",
    "paywall_view",
)
SCORING_START = "2024-02-01"
# Latest cohort date whose 7-day label window ends before scoring starts.
LAST_TRAINING_COHORT = "2024-01-24"


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches a purchase from each consecutive event pair."""
    return reach_probabilities(EVENT_LOG.read(spark, data_dir), "purchase")


def origin_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first purchases to session origins by removal effect."""
    return removal_attribution(EVENT_LOG.read(spark, data_dir), "purchase")


def return_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent new device's 7-day return probability from its first-day features."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    milestones = ["edit_save", "edit_share"]
    return predict_return_propensity(
        events, installs, LAST_TRAINING_COHORT, SCORING_START, END, milestones
    )


def funnel_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent editing session's save probability from features known at editor open."""
    return predict_funnel_completion(
        EVENT_LOG.read(spark, data_dir), EDIT_FUNNEL, SCORING_START
    )


def device_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four segments by activity mix."""
    return segment_devices_by_behaviour(EVENT_LOG.read(spark, data_dir), ACTIVITIES)


def experiment_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the toolbar treatment's uplift in each device's 7-day save probability."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return predict_uplift(
        build_uplift_dataset(events, installs, TOOLBAR_EXPERIMENT, "edit_save"),
        "treatment",
    )


def experiment_uplift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the toolbar uplift model by comparing predicted and observed uplift."""
    return evaluate_uplift_by_band(
        experiment_uplift_model(spark, data_dir), "treatment"
    )


def funnel_anomaly_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous daily drops in editing step conversion and the segments that explain them."""
    return diagnose_drops(EVENT_LOG.read(spark, data_dir), SHARE_FUNNEL)
