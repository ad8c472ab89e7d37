import pytest

from footfall import Retention, Step
from footfall.sources.tables import EVENT_LOG
from tests.builders import day, event, create_dataframe
from tests.compare import assert_same_rows, collect_rows

# The lookback period for this window starts on 2023-07-05.
WINDOW = ("2024-01-01", "2024-03-31")
DATES_BY_DEVICE = {
    "regular": ["2024-01-01", "2024-01-01", "2024-01-02", "2024-01-08"],
    "back after the window": ["2024-01-01", "2024-04-01"],
    "seen in the lookback": ["2023-07-05", "2024-01-02"],
    "seen before the lookback": ["2023-07-04", "2024-01-02", "2024-01-03"],
    "starts on a Sunday": ["2024-01-07", "2024-01-08"],
    "rare": ["2024-01-15", "2024-01-29", "2024-03-25"],
    "latecomer": ["2024-03-11"],
    None: ["2024-01-01"],
}


@pytest.fixture
def events(spark):
    rows = [
        event("open", device, date)
        for device, dates in DATES_BY_DEVICE.items()
        for date in dates
    ]
    return create_dataframe(spark, EVENT_LOG, rows)


@pytest.fixture
def retention(events):
    return Retention(events, "open", *WINDOW)


def test_returned_days(retention):
    assert_same_rows(
        retention.returned_days(),
        [
            ("regular", day("2024-01-01"), "open", [1, 7]),
            ("seen before the lookback", day("2024-01-02"), "open", [1]),
            ("starts on a Sunday", day("2024-01-07"), "open", [1]),
            ("rare", day("2024-01-15"), "open", [14, 70]),
        ],
    )


def test_every_cohort_device_has_day_zero_row(retention):
    cohort = set(DATES_BY_DEVICE) - {None, "seen in the lookback"}
    day_zero_df = retention.rows().filter("retain_date = 0")
    assert_same_rows(day_zero_df.select("device_id"), [(device,) for device in cohort])


def test_weekly_matrix_sorts_weeks_numerically(retention):
    matrix_df = retention.weekly_matrix()
    assert matrix_df.columns == ["initial_week", *(f"week{n}" for n in range(13))]
    cells = [
        {name: n for name, n in row.asDict().items() if n}
        for row in matrix_df.collect()
    ]
    assert cells == [
        {"initial_week": "week0", "week0": 4, "week1": 1},
        {"initial_week": "week2", "week0": 1, "week2": 1, "week10": 1},
        {"initial_week": "week10", "week0": 1},
    ]


def test_zero_fill_leaves_only_future_periods_null(events):
    retention = Retention(events, "open", "2024-01-01", "2024-01-04")
    assert collect_rows(retention.daily_matrix()) == [
        (day("2024-01-01"), 2, 1, None, None),
        (day("2024-01-02"), 1, 1, None, None),
    ]
    assert collect_rows(retention.daily_matrix(zero_fill=True)) == [
        (day("2024-01-01"), 2, 1, 0, 0),
        (day("2024-01-02"), 1, 1, 0, None),
    ]
    weekly_df = Retention(events, "open", *WINDOW).weekly_matrix(
        max_week=3, zero_fill=True
    )
    assert collect_rows(weekly_df)[-1] == ("week10", 1, 0, 0, None)


def test_step_predicate_also_filters_lookback_events(spark):
    rows = [
        event("save", "d", "2023-12-01", origin="home"),
        event("save", "d", "2024-01-05", origin="camera"),
        event("save", "d", "2024-01-06", origin="home"),
        event("save", "d", "2024-01-07", origin="camera"),
    ]
    retention = Retention(
        create_dataframe(spark, EVENT_LOG, rows),
        Step("save", "origin = 'camera'"),
        *WINDOW,
    )
    assert_same_rows(retention.returned_days(), [("d", day("2024-01-05"), "save", [2])])


def test_shorter_lookback_classifies_more_devices_as_new(events):
    retention_df = Retention(events, "open", *WINDOW, lookback_days=179).rows()
    assert retention_df.filter("device_id = 'seen in the lookback'").count() == 1


@pytest.mark.parametrize(
    "window", [("", "2024-03-31"), ("2024-13-01", "2024-03-31"), (None, None)]
)
def test_rejects_invalid_window_dates(events, window):
    with pytest.raises(ValueError, match="expected a date"):
        Retention(events, "open", *window)
