"""Standard reports on the editing and purchase funnels."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import funnel_insights
from footfall.operators.calendar import get_trailing_window_bounds
from footfall.operators.events import Step
from footfall.operators.funnels import funnel_flags, funnel_report
from footfall.operators.journeys import compute_activation_funnel, get_furthest_attempts
from footfall.operators.paths import find_top_paths
from footfall.operators.saved_funnels import run_saved_funnels
from footfall.reports.inputs import read_app_installs
from footfall.reports.settings import EDIT_FUNNEL, END, SHARE_FUNNEL, START
from footfall.sources.tables import COUNTRIES, EVENT_LOG, FUNNEL_SPECS


def funnel_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step flags per session and date for the funnel from editor open to share."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return funnel_flags(events, SHARE_FUNNEL, START, END, installs=installs)


def funnel_device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step flags for each device's first editing session of the day."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return funnel_flags(
        events, SHARE_FUNNEL, START, END, grain="device", installs=installs
    )


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each editing step by date and new/old device."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return funnel_report(events, SHARE_FUNNEL, START, END, installs=installs)


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates from editor open to each later step by date and new/old device."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return funnel_report(
        events, SHARE_FUNNEL, START, END, rates=True, installs=installs
    )


def funnel_step_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from a non-push paywall view to a signed-in, full-price purchase."""
    steps = [
        Step("paywall_view", "origin != 'push'"),
        Step("checkout_start", "account_id IS NOT NULL"),
        Step("purchase", "price_cents >= 499"),
    ]
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return funnel_report(events, steps, START, END, installs=installs)


def funnel_single_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``edit_save`` event with a camera origin, using a single-step funnel."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    steps = [Step("edit_save", "origin = 'camera'")]
    return funnel_flags(events, steps, START, END, installs=installs)


def funnel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device-days reaching each editing step by platform and country."""
    events = EVENT_LOG.read(spark, data_dir)
    group_cols = ["platform", "country_code"]
    return funnel_report(
        events, SHARE_FUNNEL, START, END, grain="device", by=group_cols
    )


def saved_funnels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units reaching each step of every saved funnel, logging and skipping invalid specs."""
    events = EVENT_LOG.read(spark, data_dir)
    specs = FUNNEL_SPECS.read(spark, data_dir)
    return run_saved_funnels(events, specs).report


def funnel_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up editing funnel counts by country, with region subtotals and a grand total."""
    events = EVENT_LOG.read(spark, data_dir)
    countries = COUNTRIES.read(spark, data_dir)
    return funnel_insights.rollup_by_region(events, EDIT_FUNNEL, countries)


def funnel_step_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive editing steps by platform."""
    return funnel_insights.compute_step_timing(
        EVENT_LOG.read(spark, data_dir), SHARE_FUNNEL
    )


def funnel_trailing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a year of daily editing conversion to a trailing 4-week baseline and flag drops."""
    start, end = get_trailing_window_bounds(spark, days=365, as_of="2024-04-08")
    events = EVENT_LOG.read(spark, data_dir)
    return funnel_insights.compute_conversion_trend(events, EDIT_FUNNEL, start, end)


def funnel_dropoff_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that drop off before sharing, by last step reached and next event."""
    return funnel_insights.count_dropoff_next_events(
        EVENT_LOG.read(spark, data_dir), SHARE_FUNNEL
    )


def funnel_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common event paths starting at ``editor_open``."""
    return find_top_paths(EVENT_LOG.read(spark, data_dir), "editor_open")


def funnel_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's furthest purchase funnel attempt within a 7-day conversion window."""
    steps = [
        Step("paywall_view", label="entered_at"),
        Step("checkout_start", label="checkout_at"),
        Step("purchase", label="purchased_at"),
    ]
    return get_furthest_attempts(
        EVENT_LOG.read(spark, data_dir), steps, dt.timedelta(days=7)
    )


def install_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices at each step of the 24-hour install-to-save funnel by install date and channel."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    steps = ["app_open", "editor_open", "edit_save"]
    return compute_activation_funnel(events, installs, steps, dt.timedelta(days=1))
