import datetime as dt

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from footfall import Step, select_events
from footfall.functions.dates import as_date, epoch_micros, from_epoch_micros
from footfall.operators.events import compute_partial_event_counts
from footfall.reports.events import event_filter
from footfall.sources.tables import EVENT_LOG
from tests.builders import event, create_dataframe, write_tables
from tests.compare import assert_same_rows, get_executed_plan


@pytest.fixture
def events(spark):
    rows = [
        event("view", "before", "2023-12-31 23:59:59.999999"),
        event("view", "first", "2024-01-01 00:00", origin="home"),
        event("view", "last", "2024-01-02 23:59:59.999999"),
        event("view", "after", "2024-01-03 00:00"),
        event("view", "undated", None),
        event("View", "other case", "2024-01-01 10:00"),
    ]
    return create_dataframe(spark, EVENT_LOG, rows)


@pytest.mark.parametrize(
    ("action", "start", "end", "devices"),
    [
        ("view", "2024-01-01", "2024-01-02", ["first", "last"]),
        (("view", ""), dt.date(2024, 1, 2), None, ["last", "after"]),
        (Step("view"), None, "2024-1-1", ["before", "first"]),
        (Step("view", "origin != 'push' -- null fails"), None, None, ["first"]),
        ("view", "2024-01-02", "2024-01-01", []),
        ("view", "2024-01-03", "9999-12-31", ["after"]),
    ],
)
def test_select_events(events, action, start, end, devices):
    assert [
        row.device_id for row in select_events(events, action, start, end).collect()
    ] == devices


def test_event_filter_keeps_only_well_formed_json_objects(
    spark, with_settings, tmp_path
):
    valid_props = [
        '{"tool":"crop"}',
        ' {"n": [1, {"a": null}], "tool": "cr\\u006fp"}\n',
    ]
    # Intentionally malformed.
    invalid_suffixes = [" junk", '{"too', ",", "]", ',"x"]', ',{"tool":"crop"}']
    invalid_props = [
        "{'tool':'crop'}",
        '{"tool":"crop"',
        '[{"tool":"crop"}]',
        '{"tool":"crop","n":NaN}',
    ]
    payloads = [
        *valid_props,
        *invalid_props,
        *(valid_props[0] + suffix for suffix in invalid_suffixes),
        "",
        None,
    ]
    common_fields = {"platform": "iOS", "origin": "home"}
    rows = [
        event("tool_apply", "d", "2024-01-01", props=payload, **common_fields)
        for payload in payloads
    ]
    result = event_filter(spark, write_tables(tmp_path, event_log=rows))
    assert [row.props for row in result.select("props").collect()] == valid_props
    with with_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_executed_plan(result).partition("PushedFilters")[2]
    assert (
        "EqualTo(event_name,tool_apply)" in pushed_filters
        and "LessThan(ts" in pushed_filters
    )


def test_rejects_incomplete_predicate(events):
    with pytest.raises(ParseException):
        select_events(events, Step("view", "origin = 'home' AND"))


@pytest.mark.parametrize(
    "value", ["", "2024-02-30", "20240101", "2024-01-01 ", "0000-01-01", None]
)
def test_as_date_rejects_invalid_dates(value):
    with pytest.raises(ValueError, match="expected a date"):
        as_date(value)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_ntz_timestamps_round_trip_in_any_session_time_zone(spark, with_settings, zone):
    # 02:30 on 2024-03-10 falls in New York's DST gap.
    timestamps = [dt.datetime.min, dt.datetime(2024, 3, 10, 2, 30), dt.datetime.max]
    expected = [
        ((ts - dt.datetime(1970, 1, 1)) // dt.timedelta.resolution, ts)
        for ts in timestamps
    ]
    with with_settings({"spark.sql.session.timeZone": zone}):
        events = create_dataframe(
            spark, EVENT_LOG, [event("view", "d", ts) for ts in timestamps]
        )
        round_tripped = from_epoch_micros(
            epoch_micros("ts"), events.schema["ts"].dataType
        )
        assert_same_rows(events.select(epoch_micros("ts"), round_tripped), expected)


def test_partial_event_counts_are_exact_for_duplicate_and_boundary_ids(spark):
    ids = [0, 0, 1, 63, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    partial_counts = compute_partial_event_counts(
        create_dataframe(spark, EVENT_LOG, [{"event_id": n} for n in ids]), []
    )
    assert_same_rows(
        partial_counts.agg(F.sum("deliveries"), F.sum("events")), [(11, 9)]
    )
