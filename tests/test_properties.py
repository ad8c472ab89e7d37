"""Test invariants that must hold across operators for any event log."""

import pytest

from footfall import (
    Experiment,
    Retention,
    experiment_flags,
    experiment_report,
    funnel_report,
)
from footfall.operators.funnels import funnel_flags, aggregate_steps
from footfall.reports.settings import COHORT_START, END, SHARE_FUNNEL
from footfall.sources.tables import EVENT_LOG, INSTALLS
from tests.compare import assert_same_rows


@pytest.fixture
def events(spark, awkward_dir):
    return EVENT_LOG.read(spark, awkward_dir)


@pytest.fixture
def installs(spark, awkward_dir):
    return INSTALLS.read(spark, awkward_dir)


def test_counts_do_not_increase_across_steps_or_from_session_to_device_grain(events):
    session_counts, device_counts = (
        funnel_report(events, SHARE_FUNNEL, grain=grain, by=[]).first()
        for grain in ("session", "device")
    )
    assert list(session_counts) == sorted(session_counts, reverse=True)
    assert all(
        0 < devices <= sessions
        for devices, sessions in zip(device_counts, session_counts, strict=True)
    )


@pytest.mark.parametrize("grain", ["session", "device"])
def test_reports_match_aggregated_flags(events, installs, grain):
    group_cols = ["new_old", "country_code", "session_id"]
    options = {"grain": grain, "installs": installs}
    assert_same_rows(
        funnel_report(events, SHARE_FUNNEL, by=group_cols, **options),
        aggregate_steps(
            funnel_flags(events, SHARE_FUNNEL, **options), SHARE_FUNNEL, group_cols
        ),
    )
    experiment = Experiment("exp_%", "H", like=True)
    group_cols = ["variant", *group_cols]
    assert_same_rows(
        experiment_report(
            events, experiment, SHARE_FUNNEL, by=group_cols, rates=False, **options
        ),
        aggregate_steps(
            experiment_flags(events, experiment, SHARE_FUNNEL, **options),
            SHARE_FUNNEL,
            group_cols,
        ),
    )


def test_results_are_invariant_to_duplicates_and_row_order(events):
    duplicated_df = events.union(events).repartition(5)
    assert_same_rows(
        funnel_flags(duplicated_df, SHARE_FUNNEL), funnel_flags(events, SHARE_FUNNEL)
    )
    assert_same_rows(
        Retention(duplicated_df, "app_open", COHORT_START, END).rows(),
        Retention(events, "app_open", COHORT_START, END).rows(),
    )


def test_supports_numeric_device_ids(events, installs):
    def with_numeric_ids(df):
        return df.filter("device_id RLIKE '^d[0-9]+$'").withColumn(
            "device_id", df.device_id.substr(2, 9).cast("bigint")
        )

    string_id_events_df = events.filter("device_id RLIKE '^d[0-9]+$'")
    assert_same_rows(
        funnel_report(
            with_numeric_ids(events), SHARE_FUNNEL, installs=with_numeric_ids(installs)
        ),
        funnel_report(string_id_events_df, SHARE_FUNNEL, installs=installs),
    )
