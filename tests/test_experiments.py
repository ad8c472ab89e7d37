import numpy as np
import pytest

from footfall import Experiment, Step, experiment_flags, experiment_report
from footfall.reports.experiments import experiment_bootstrap_interval
from footfall.sources.tables import EVENT_LOG
from tests.brute_force import (
    complete,
    group_by,
    build_name_matchers,
    read_rows,
    match_funnel_chain,
    unit_of,
)
from tests.builders import day, event, create_dataframe, make_participation_event
from tests.compare import assert_same_rows

STEPS = ["view", "click"]
WINDOW = ("2024-01-02", "2024-01-04")


@pytest.fixture
def events(spark):
    rows = [
        make_participation_event("plain", "2024-01-02 09:00", "exp1", "A"),
        event("view", "plain", "2024-01-02 10:00"),
        event("click", "plain", "2024-01-02 10:01"),
        make_participation_event("joins later", "2024-01-03 09:00", "exp1", "B"),
        event("view", "joins later", "2024-01-02 10:00"),
        event("view", "joins later", "2024-01-03 10:00"),
        make_participation_event("joins that night", "2024-01-02 23:00", "exp1", "B"),
        event("view", "joins that night", "2024-01-02 10:00"),
        event("click", "joins that night", "2024-01-02 10:01"),
        make_participation_event("other experiment", "2024-01-02 09:00", "exp2", "A"),
        event("view", "other experiment", "2024-01-02 10:00"),
        make_participation_event(
            "joined before the window", "2024-01-01 09:00", "exp1", "A"
        ),
        event("view", "joined before the window", "2024-01-02 10:00"),
        make_participation_event("two variants", "2024-01-02 09:00", "exp1", "B"),
        make_participation_event("two variants", "2024-01-03 09:00", "exp1", "A"),
        event("view", "two variants", "2024-01-04 10:00"),
        make_participation_event("never enters", "2024-01-02 09:00", "exp1", "A"),
    ]
    return create_dataframe(spark, EVENT_LOG, rows)


def test_units_are_counted_from_exposure_date(events):
    flags = experiment_flags(events, Experiment("exp1"), STEPS, *WINDOW)
    assert_same_rows(
        flags.select("device_id", "date", "variant", *STEPS),
        [
            ("plain", day("2024-01-02"), "A", 1, 1),
            ("joins later", day("2024-01-03"), "B", 1, 0),
            ("joins that night", day("2024-01-02"), "B", 1, 1),
            ("two variants", day("2024-01-04"), "B", 1, 0),
        ],
    )


def test_report_returns_rates_by_default(events):
    report = experiment_report(
        events, Experiment("exp1"), STEPS, *WINDOW, by=["variant"]
    )
    assert_same_rows(report, [("A", 1.0, 1.0), ("B", 1.0, 1 / 3)])


def count_by_variant(events, experiment, steps, **options):
    options |= {"by": ["variant"], "rates": False}
    return experiment_report(events, experiment, steps, *WINDOW, **options)


def test_undated_assignment_uses_min_variant_for_entire_window(events):
    report = count_by_variant(events, Experiment("exp1"), STEPS, dated=False)
    assert_same_rows(report, [("A", 2, 1), ("B", 3, 1)])


@pytest.mark.parametrize(("dated", "in_b"), [(True, 3), (False, 4)])
def test_single_step_counts_event_under_every_assigned_variant(events, dated, in_b):
    report = count_by_variant(events, Experiment("exp1"), ["view"], dated=dated)
    assert_same_rows(report, [("A", 2), ("B", in_b)])


def test_tags_are_read_from_first_step_ignoring_its_predicate(spark):
    tags = [None, ("exp_1", "A")]
    rows = [
        event("view", "d1", "2024-01-02 09:00", origin="push", experiments=tags),
        event("view", "d1", "2024-01-03 09:00", origin="home"),
        event("view", "d2", "2024-01-02 09:00", origin="home"),
        event("click", "d2", "2024-01-02 09:01", experiments=tags),
        event(
            "view", "d3", "2024-01-02 09:00", origin="home", experiments=[("expo", "B")]
        ),
    ]
    events = create_dataframe(spark, EVENT_LOG, rows)
    steps = [Step("view", "origin = 'home'"), "click"]
    assert_same_rows(
        count_by_variant(events, Experiment("exp_1", "H"), steps), [("A", 1, 0)]
    )
    assert_same_rows(
        count_by_variant(
            events, Experiment("exp_%", "H", like=True), steps, dated=False
        ),
        [("A", 1, 0), ("B", 1, 0)],
    )


@pytest.mark.parametrize(("name", "mode"), [("", "E"), ("exp1", ""), ("exp1", "e")])
def test_experiment_requires_id_and_valid_mode(name, mode):
    with pytest.raises(ValueError):
        Experiment(name, mode)


def get_toolbar_device_metrics(data_dir):
    """Yield (variant, entered sessions, saved sessions) per device from its exposure date onward."""
    rows = complete(read_rows(EVENT_LOG, data_dir), "device_id", "ts")
    for device_rows in group_by(rows, lambda row: row["device_id"]).values():
        exposures = [
            (row["ts"], row["variant"])
            for row in complete(device_rows, "variant")
            if row["event_name"] == "experiment_participate"
            and row["experiment_id"] == "exp_toolbar"
        ]
        if exposures:
            exposure_ts, variant = min(exposures)
            exposed_rows = [
                row
                for row in complete(device_rows, "session_id")
                if row["ts"].date() >= exposure_ts.date()
            ]
            units = group_by(exposed_rows, unit_of).values()
            depths = [
                len(
                    match_funnel_chain(
                        unit, build_name_matchers("editor_open", "edit_save")
                    )
                )
                for unit in units
            ]
            if any(depths):
                yield variant, np.count_nonzero(depths), depths.count(2)


def test_bootstrap_interval_matches_device_level_resampling(
    spark, sample_dir, with_settings
):
    intervals = experiment_bootstrap_interval(spark, sample_dir).collect()
    metrics_by_variant = group_by(
        get_toolbar_device_metrics(sample_dir), lambda metrics: metrics[0]
    )
    assert {row.variant for row in intervals} == set(metrics_by_variant)
    for row in intervals:
        units, conversions = np.array(
            [metrics[1:] for metrics in metrics_by_variant[row.variant]]
        ).T
        assert (row.devices, row.units) == (len(units), units.sum())
        assert row.rate == pytest.approx(conversions.sum() / units.sum())
        resample_indices = np.random.default_rng(1).integers(
            len(units), size=(20_000, len(units))
        )
        rates = conversions[resample_indices].sum(axis=1) / units[resample_indices].sum(
            axis=1
        )
        assert np.mean(rates < row.ci_low) == pytest.approx(0.025, abs=0.01)
        assert np.mean(rates > row.ci_high) == pytest.approx(0.025, abs=0.01)

    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned = experiment_bootstrap_interval(spark, sample_dir).collect()
    assert sorted(repartitioned) == sorted(intervals)
