"""Standard reports on the app's A/B experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from footfall.operators import experiment_health, experiment_stats
from footfall.operators.events import select_events
from footfall.operators.experiment_planning import estimate_minimum_detectable_effects
from footfall.operators.experiments import experiment_flags, experiment_report
from footfall.operators.exposure import (
    FROM_TAGS,
    Experiment,
    join_after_exposure,
    exposures,
    members,
)
from footfall.operators.registry import run_registered_experiments
from footfall.reports.inputs import read_app_installs
from footfall.reports.settings import (
    EDIT_FUNNEL,
    END,
    FEED_FUNNEL,
    FEED_RANK_EXPERIMENT,
    ONBOARDING_EXPERIMENT,
    PAYWALL_EXPERIMENT,
    PURCHASE_FUNNEL,
    START,
    TOOLBAR_EXPERIMENT,
)
from footfall.sources.tables import EVENT_LOG, EXPERIMENT_SPECS


def exposure_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first exposure date per device and toolbar variant, from participation events."""
    return exposures(EVENT_LOG.read(spark, data_dir), TOOLBAR_EXPERIMENT, START, END)


def exposure_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first exposure date per device and feed ranking variant, from feed view tags."""
    return exposures(
        EVENT_LOG.read(spark, data_dir),
        FEED_RANK_EXPERIMENT.for_funnel(FEED_FUNNEL),
        START,
        END,
    )


def membership_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices in each variant of the onboarding experiment."""
    return members(EVENT_LOG.read(spark, data_dir), ONBOARDING_EXPERIMENT, START, END)


def membership_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct device-variant pairs from ``editor_open`` tags matching ``exp_%``."""
    experiment = Experiment("exp_%", FROM_TAGS, event="editor_open", like=True)
    return members(EVENT_LOG.read(spark, data_dir), experiment, START, END)


def exposed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``editor_open`` events to each toolbar variant the device was exposed to by that date."""
    events = EVENT_LOG.read(spark, data_dir)
    editor_opens = select_events(events, "editor_open", START, END).withColumn(
        "date", to_date("ts")
    )
    exposed = join_after_exposure(
        editor_opens, exposures(events, TOOLBAR_EXPERIMENT, START, END)
    )
    return exposed.select(
        "event_id", "device_id", "session_id", "date", "variant", "exp_date"
    )


def experiment_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editing step flags and variant for each session in the toolbar experiment."""
    return _build_toolbar_flags(spark, data_dir, "session")


def experiment_device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return editing step flags for each device's first daily session in the toolbar experiment."""
    return _build_toolbar_flags(spark, data_dir, "device")


def _build_toolbar_flags(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    options = {"grain": grain, "installs": installs, "attributes": ["platform"]}
    return experiment_flags(
        events, TOOLBAR_EXPERIMENT, EDIT_FUNNEL, START, END, **options
    )


def experiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each purchase step by date, paywall variant and new/old device."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return experiment_report(
        events,
        PAYWALL_EXPERIMENT,
        PURCHASE_FUNNEL,
        START,
        END,
        rates=False,
        installs=installs,
    )


def experiment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute editing funnel conversion rates by date, toolbar variant and new/old device."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return experiment_report(
        events, TOOLBAR_EXPERIMENT, EDIT_FUNNEL, START, END, installs=installs
    )


def experiment_tag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed funnel conversion rates by ranking variant, using tag-based exposure."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return experiment_report(
        events, FEED_RANK_EXPERIMENT, FEED_FUNNEL, START, END, installs=installs
    )


def experiment_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute editing funnel counts by onboarding variant, including pre-exposure sessions."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return experiment_report(
        events,
        ONBOARDING_EXPERIMENT,
        EDIT_FUNNEL,
        START,
        END,
        dated=False,
        rates=False,
        installs=installs,
    )


def experiment_tag_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily search funnel counts by variant for devices tagged with a search experiment.

    Includes pre-exposure sessions.
    """
    search_experiment = Experiment("exp_search%", FROM_TAGS, like=True)
    events = EVENT_LOG.read(spark, data_dir)
    steps = ["search", "editor_open"]
    return experiment_report(
        events,
        search_experiment,
        steps,
        START,
        END,
        dated=False,
        by=["date", "variant"],
        rates=False,
    )


def experiment_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily ``tool_apply`` events by toolbar variant, using a single-step funnel."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return experiment_report(
        events,
        TOOLBAR_EXPERIMENT,
        ["tool_apply"],
        START,
        END,
        rates=False,
        installs=installs,
    )


def registered_experiments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered experiment's funnel by variant, logging and skipping invalid specs."""
    events = EVENT_LOG.read(spark, data_dir)
    specs = EXPERIMENT_SPECS.read(spark, data_dir)
    return run_registered_experiments(events, specs).report


def experiment_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-week conversion per variant, with lift and significance against control."""
    events = EVENT_LOG.read(spark, data_dir)
    specs = EXPERIMENT_SPECS.read(spark, data_dir)
    return experiment_stats.run_lift_test(events, specs)


def experiment_adjusted_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean editing days per paywall variant, CUPED-adjusted for pre-exposure activity."""
    events = EVENT_LOG.read(spark, data_dir)
    return experiment_stats.compute_cuped_metric(
        events, PAYWALL_EXPERIMENT, "editor_open"
    ).drop("experiment_id")


def experiment_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the editing session save rate per toolbar variant, with a 95% bootstrap interval."""
    events = EVENT_LOG.read(spark, data_dir)
    return experiment_stats.compute_bootstrap_interval(
        events, TOOLBAR_EXPERIMENT, ["editor_open", "edit_save"]
    )


def experiment_sample_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment's device counts for sample ratio mismatch against planned weights."""
    events = EVENT_LOG.read(spark, data_dir)
    specs = EXPERIMENT_SPECS.read(spark, data_dir)
    return experiment_health.check_sample_ratio(events, specs)


def experiment_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare device exposures from participation events and tags for each experiment."""
    return experiment_health.audit_exposures(EVENT_LOG.read(spark, data_dir))


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare variant overlap of concurrent experiments with that expected under independence."""
    return experiment_health.compute_variant_overlap(EVENT_LOG.read(spark, data_dir))


def experiment_power_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variant's minimum detectable effect on conversion for runs of 1 to 8 weeks."""
    events = EVENT_LOG.read(spark, data_dir)
    specs = EXPERIMENT_SPECS.read(spark, data_dir)
    return estimate_minimum_detectable_effects(events, specs, END)
