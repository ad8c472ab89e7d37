import datetime as dt

import pytest
from pyspark.sql.functions import concat_ws, expr

from footfall import Step, funnel_flags, funnel_report
from footfall.operators.journeys import get_furthest_attempts
from footfall.operators.paths import find_top_paths
from footfall.operators.quantiles import compute_exact_percentiles
from footfall.sources.tables import EVENT_LOG, INSTALLS
from tests.builders import at, day, event, create_dataframe, install
from tests.compare import assert_same_rows

STEPS = ["view", "click", "purchase"]
WINDOW = ("2024-01-01", "2024-01-02")

# Each case is (device ID, session ID, events as "name minute-of-day", expected step flags).
SESSION_CASES = [
    ("converts", "s1", "view 600, click 601, purchase 602", "111"),
    ("out of order", "s1", "click 599, view 600, purchase 602", "100"),
    ("all at once", "s1", "view 600, click 600, purchase 600", "111"),
    ("changes session", "s1", "view 600", "100"),
    ("changes session", "s2", "click 601", None),
    ("crosses midnight", "s1", "view 1439, click 1441", "100"),
    ("converts later", "s1", "view 540", "100"),
    ("converts later", "s2", "view 600, click 601, purchase 602", "111"),
    ("repeats", "s1", "view 600, view 601, click 602, purchase 603, click 604", "111"),
    ("no session", None, "view 600, click 601", "100"),
    ("tied sessions", "s1", "view 600, click 601", "110"),
    ("tied sessions", "s2", "view 600", "100"),
    (None, "s1", "view 600, click 601", "000"),
]


def make_session_events(device, session, event_spec):
    actions = (action.split() for action in event_spec.split(", "))
    return [
        event(
            name, device, at("2024-01-01") + dt.timedelta(minutes=int(minute)), session
        )
        for name, minute in actions
    ]


@pytest.fixture
def events(spark):
    return create_dataframe(
        spark,
        EVENT_LOG,
        [row for case in SESSION_CASES for row in make_session_events(*case[:3])],
    )


@pytest.fixture
def installs(spark):
    same_day_devices = ("converts", "repeats", "repeats", None)
    rows = [install(device, "2024-01-01 23:00") for device in same_day_devices]
    return create_dataframe(
        spark, INSTALLS, [*rows, install("all at once", "2023-12-31 23:00")]
    )


def concat_step_flags(flags):
    return flags.select("device_id", "session_id", concat_ws("", *STEPS))


def test_session_flags(events):
    expected = [
        (device, session, flags) for device, session, _, flags in SESSION_CASES if flags
    ]
    assert_same_rows(concat_step_flags(funnel_flags(events, STEPS, *WINDOW)), expected)


def test_device_grain_keeps_earliest_session_and_prefers_drop_off_on_tie(events):
    dropped = [("converts later", "s2"), ("tied sessions", "s1")]
    expected = [
        (d, s, flags)
        for d, s, _, flags in SESSION_CASES
        if flags and (d, s) not in dropped
    ]
    assert_same_rows(
        concat_step_flags(funnel_flags(events, STEPS, *WINDOW, grain="device")),
        expected,
    )


def test_counts_and_rates(events, installs):
    assert_same_rows(funnel_report(events, STEPS, by=[]), [(11, 5, 4)])
    assert_same_rows(funnel_report(events, STEPS, by=[], grain="device"), [(9, 3, 3)])
    assert_same_rows(
        funnel_report(events, STEPS, by=[], rates=True), [(1.0, 5 / 11, 4 / 11)]
    )
    assert_same_rows(
        funnel_report(events, STEPS, *WINDOW, installs=installs),
        [(day("2024-01-01"), "new", 2, 2, 2), (day("2024-01-01"), "old", 9, 3, 2)],
    )


def test_group_without_devices_has_null_rates(events):
    rates = funnel_report(events, STEPS, by=["device_id"], rates=True)
    assert_same_rows(rates.filter("device_id IS NULL"), [(None, None, None, None)])


def test_single_step_counts_events_without_installs_join_fanout(events, installs):
    report = funnel_report(events, ["view"], by=["new_old"], installs=installs)
    assert_same_rows(report, [("new", 3), ("old", 9)])


def test_one_event_can_match_consecutive_steps(spark):
    rows = [
        event("cart.add", "both", "2024-01-01 10:00", price_cents=900),
        event("cart.add", "cheap", "2024-01-01 10:00", price_cents=100),
    ]
    steps = ["cart.add", Step("cart.add", "price_cents > 500", label="dear `one`")]
    report = funnel_report(create_dataframe(spark, EVENT_LOG, rows), steps, by=[])
    assert report.columns == ["cart.add", "dear `one`"]
    assert_same_rows(report, [(2, 1)])


@pytest.mark.parametrize("by", [["country_code", "origin"], "country_code, origin"])
def test_grouping_keys_come_from_entry_event(spark, by):
    rows = [
        event(
            "view",
            "d",
            "2024-01-01 10:00",
            platform="web",
            country_code="XA",
            origin="home",
        ),
        event(
            "view",
            "d",
            "2024-01-01 10:00",
            platform="ios",
            country_code="XB",
            origin="push",
        ),
        event("view", "d", "2024-01-01 10:20", origin="camera"),
        event("click", "d", "2024-01-01 10:30", platform="web", origin="widget"),
    ]
    report = funnel_report(create_dataframe(spark, EVENT_LOG, rows), STEPS, by=by)
    assert_same_rows(report, [("xb", "push", 1, 1, 0)])


def test_ltz_timestamps_use_session_time_zone_for_day_boundary(spark, with_settings):
    rows = make_session_events("d", "s1", "view 890, click 895, purchase 905")
    with with_settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        utc_ts = expr("timestamp(string(ts) || 'Z')")
        report = funnel_report(
            create_dataframe(spark, EVENT_LOG, rows).withColumn("ts", utc_ts),
            STEPS,
            by=[],
        )
        assert_same_rows(report, [(1, 1, 0)])


@pytest.mark.parametrize(
    ("steps", "options", "complaint"),
    [
        ([], {"by": []}, "at least one step"),
        ("view", {"by": []}, "list of at least one step"),
        ([None], {"by": []}, "event name"),
        (["view", "View"], {"by": []}, "label"),
        (["view", "date"], {"by": []}, "label"),
        (STEPS, {"by": [], "grain": "device_id"}, "grain"),
        (STEPS, {}, "needs installs"),
    ],
)
def test_rejects_invalid_arguments(events, steps, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        funnel_report(events, steps, **options)


def test_later_attempt_converts_when_first_times_out(spark):
    rows = [
        *make_session_events("d", "s1", "view 0, view 30, view 40"),
        *make_session_events("d", "s2", "click 50, purchase 90"),
    ]
    furthest_attempts = get_furthest_attempts(
        create_dataframe(spark, EVENT_LOG, rows), STEPS, dt.timedelta(hours=1)
    )
    step_times = [
        at(f"2024-01-01 {time_of_day}") for time_of_day in ("00:30", "00:50", "01:30")
    ]
    assert_same_rows(furthest_attempts, [("d", 3, *step_times)])


def test_top_paths_collapse_consecutive_duplicates_and_compute_share_of_all_units(
    spark,
):
    event_specs = [
        "x 0, y 0, x 0, y 0, view 1, view 20, click 21, click 40, view 41, purchase 42",
        "view 0, click 0, view 0",
        "view 0, purchase 1",
        "view 0",
        "click 0",
    ]
    rows = [
        row
        for n, spec in enumerate(event_specs)
        for row in make_session_events(f"d{n}", "s", spec)
    ]
    paths = find_top_paths(
        create_dataframe(spark, EVENT_LOG, rows), "view", length=3, top=2
    )
    assert_same_rows(paths, [(1, "view>click>view", 2, 0.5), (2, "view", 1, 0.25)])


def test_percentiles_are_exact_across_buckets(spark):
    values = spark.range(-500, 500).selectExpr(
        "IF(id % 2 = 0, 'even', NULL) AS kind", "id"
    )
    percentiles = {"p1": 1, "p50": 50, "max": 100}
    result = compute_exact_percentiles(
        values, ["kind"], "id", percentiles, bucket_bits=4
    )
    assert_same_rows(
        result, [("even", 500, -1.0, -492, -2, 498), (None, 500, 0.0, -491, -1, 499)]
    )
