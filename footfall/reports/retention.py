"""Standard reports on new device retention."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cohorts, retention
from footfall.operators.events import Step, StepLike, select_events
from footfall.operators.identity import (
    replace_device_with_group_id,
    build_identity_groups,
)
from footfall.reports.inputs import read_app_installs
from footfall.reports.settings import (
    COHORT_START,
    EDIT_FUNNEL,
    END,
    LOG_START,
    PLACEHOLDER_DEVICES,
    START,
)
from footfall.sources.tables import EVENT_LOG


def _build_retention(
    spark: SparkSession, data_dir: str, action: StepLike
) -> retention.Retention:
    return retention.Retention(
        EVENT_LOG.read(spark, data_dir), action, COHORT_START, END
    )


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates in the cohort period on which each device opened the editor."""
    return retention.active_days(
        EVENT_LOG.read(spark, data_dir), "editor_open", COHORT_START, END
    )


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first ``editor_open`` date in the cohort period and lookback window."""
    return retention.first_seen(
        EVENT_LOG.read(spark, data_dir), "editor_open", COHORT_START, END
    )


def new_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that first opened the editor in the cohort period, with their cohort date."""
    return retention.build_new_cohort(
        EVENT_LOG.read(spark, data_dir), "editor_open", COHORT_START, END
    )


def retention_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort device's active editing dates, with offsets from its cohort date."""
    return _build_retention(spark, data_dir, "editor_open").rows()


def retention_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rows for ``edit_save`` events with a camera or gallery origin."""
    return _build_retention(
        spark, data_dir, Step("edit_save", "origin IN ('camera', 'gallery')")
    ).rows()


def retained_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which each retained cohort device returned to the editor."""
    return _build_retention(spark, data_dir, "editor_open").returned_days()


def retention_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices opening the app by cohort date and day offset, in long format."""
    return _build_retention(spark, data_dir, "app_open").daily_counts()


def retention_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices opening the app by cohort week and week offset, in long format."""
    return _build_retention(spark, data_dir, "app_open").weekly_counts()


def retention_daily_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot editor retention with cohort dates as rows and day offsets as columns."""
    return _build_retention(spark, data_dir, "editor_open").daily_matrix()


def retention_weekly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot editor retention with cohort weeks as rows and week offsets as columns."""
    return _build_retention(spark, data_dir, "editor_open").weekly_matrix()


def person_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by resolved identity, so a user on a new device counts as returning."""
    events = EVENT_LOG.read(spark, data_dir)
    identity_groups = build_identity_groups(events, PLACEHOLDER_DEVICES)
    app_opens = replace_device_with_group_id(
        select_events(events, "app_open"), identity_groups
    )
    return retention.Retention(app_opens, "app_open", COHORT_START, END).weekly_counts()


def retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1, 7 and 30 retention by acquisition channel."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return cohorts.compute_retention_by_channel(
        events, installs, "app_open", COHORT_START, END
    )


def retention_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly retention curve per event name to compare retention across features."""
    return cohorts.compute_retention_by_feature(
        EVENT_LOG.read(spark, data_dir), COHORT_START, END
    )


def retention_by_funnel_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly editor retention by first-day funnel depth."""
    events = EVENT_LOG.read(spark, data_dir)
    return cohorts.compute_retention_by_funnel_depth(
        events, EDIT_FUNNEL, COHORT_START, END
    )


def experiment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for the four weeks after exposure, by experiment and variant."""
    return cohorts.compute_retention_by_variant(
        EVENT_LOG.read(spark, data_dir), "app_open", LOG_START, END
    )


def retention_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for monthly cohorts, right-censoring recently active devices."""
    return cohorts.compute_survival_curves(
        EVENT_LOG.read(spark, data_dir), LOG_START, END
    )


def retention_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast day 30, 90 and 180 retention for each weekly cohort from a fitted decay curve."""
    events = EVENT_LOG.read(spark, data_dir)
    return cohorts.forecast_retention(events, "app_open", COHORT_START, END)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per installed device for weekly install cohorts."""
    events = EVENT_LOG.read(spark, data_dir)
    installs = read_app_installs(spark, data_dir)
    return cohorts.compute_cohort_revenue(events, installs, "purchase", START, END)
