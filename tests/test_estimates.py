"""Test estimates against exact counts, on real tables and at sketch-saturating cardinalities."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest

from footfall.operators import approximate
from footfall.reports import estimates
from footfall.reports.settings import EDIT_FUNNEL, SHARE_FUNNEL
from footfall.sources.tables import EVENT_LOG
from tests.brute_force import (
    complete,
    group_by,
    build_name_matchers,
    read_rows,
    match_funnel_chain,
    unit_of,
)
from tests.builders import day


def group_device_ids(rows, key):
    return {
        k: {row["device_id"] for row in group_rows}
        for k, group_rows in group_by(rows, key).items()
    }


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture
def crowd(spark):
    """Events for three Mondays of 200,000 devices each; retention is 50% at week 1, 0% at week 2."""
    return spark.range(600_000).selectExpr(
        "'open' AS event_name",
        "string(id - id div 200000 * 100000) AS device_id",
        "CAST(DATE '2024-01-01' + int(id div 200000 * 7) AS TIMESTAMP_NTZ) AS ts",
    )


def test_active_devices(spark, data_dir):
    rows = complete(read_rows(EVENT_LOG, data_dir), "device_id", "event_name", "ts")
    daily_devices = group_device_ids(
        rows, lambda row: (row["event_name"], row["ts"].date())
    )
    result = estimates.approx_active_devices(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(daily_devices)
    for name, date, *counts in result:
        for window_days, count in zip((1, 7, 28), counts, strict=True):
            window = (
                daily_devices.get((name, date - dt.timedelta(lag)), ())
                for lag in range(window_days)
            )
            assert count == approx_count(len(set().union(*window)))


def test_sketches_stay_small_and_accurate_at_high_cardinality(crowd):
    sketches = approximate.build_daily_device_sketches(crowd)
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    last_day_row = (
        approximate.estimate_active_devices(sketches)
        .filter("date = '2024-01-15'")
        .first()
    )
    assert last_day_row[2:] == approx_count((200_000, 200_000, 400_000))


def test_weekly_return(spark, data_dir):
    start, end = day("2023-07-01"), day("2024-03-31")
    rows = complete(read_rows(EVENT_LOG, data_dir), "device_id", "ts")
    opens = [
        r
        for r in rows
        if r["event_name"] == "app_open" and start <= r["ts"].date() <= end
    ]
    weekly_devices = group_device_ids(
        opens, lambda row: (row["ts"].date() - start).days // 7
    )
    # A theta sketch is exact until it reaches capacity.
    assert sorted(estimates.approx_weekly_return(spark, data_dir).collect()) == [
        (
            base,
            later,
            len(weekly_devices[base]),
            len(weekly_devices[base] & weekly_devices[later]),
        )
        for base, later in combinations(sorted(weekly_devices), 2)
    ]


def test_weekly_return_at_high_cardinality(crowd):
    result = approximate.estimate_weekly_returns(
        crowd, "open", "2024-01-01", "2024-02-29"
    ).collect()
    assert [row.base_devices for row in result] == approx_count([200_000] * 3)
    return_counts = {row[:2]: row.returned for row in result}
    assert return_counts == approx_count({(0, 1): 100_000, (1, 2): 100_000, (0, 2): 0})


def test_conversion_time(spark, data_dir):
    rows = complete(read_rows(EVENT_LOG, data_dir), "device_id", "ts")
    completions = []
    for unit in group_by(rows, unit_of).values():
        if (
            len(times := match_funnel_chain(unit, build_name_matchers(*EDIT_FUNNEL)))
            == 3
        ):
            entry_events = [
                r
                for r in unit
                if (r["event_name"], r["ts"]) == ("editor_open", times[0])
            ]
            versions = [row["app_version"] for row in entry_events]
            micros = (times[2] - times[0]) // dt.timedelta.resolution
            completions.append((None if None in versions else min(versions), micros))
    by_version = group_by(completions, lambda completion: completion[0])
    result = estimates.approx_conversion_time(spark, data_dir).collect()
    assert {row.app_version: row.units for row in result} == Counter(
        v for v, _ in completions
    )
    for version, unit_count, *values in result:
        durations = [micros for _, micros in by_version[version]]
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert (
                sum(duration <= value for duration in durations)
                >= (quantile - 0.005) * unit_count
            )
            assert (
                sum(duration < value for duration in durations)
                <= (quantile + 0.005) * unit_count
            )


def assert_heavy_hitters(result, exact_counts):
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    reported = {(row.month_start, row.device_id): row for row in result}
    assert {
        key for key, n in exact_counts.items() if n >= 0.002 * monthly_totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row.month_rows == monthly_totals[row.month_start]
        assert (
            exact_counts[key]
            >= 0.001 * row.month_rows
            >= abs(row.estimated_rows - exact_counts[key])
        )


def test_heavy_hitter_devices(spark, data_dir):
    rows = [
        row for row in read_rows(EVENT_LOG, data_dir) if row["device_id"] is not None
    ]
    exact_counts = Counter(
        (row["received_ts"].date().replace(day=1), row["device_id"]) for row in rows
    )
    assert_heavy_hitters(
        estimates.approx_heavy_devices(spark, data_dir).collect(), exact_counts
    )


def test_heavy_hitter_devices_at_high_cardinality(spark):
    device_id_expr = """CASE WHEN id % 500 < 20 THEN 'just heavy ' || (id % 500)
                     WHEN id % 1001 < 20 THEN 'just light ' || (id % 1001)
                     ELSE string(id) END AS device_id"""
    events = spark.range(0, 500_000, 1, 100).selectExpr(
        device_id_expr, "DATE '2024-01-09' AS received_ts"
    )
    device_ids = events.toArrow()["device_id"].to_pylist()
    exact_counts = Counter((day("2024-01-01"), device_id) for device_id in device_ids)
    assert_heavy_hitters(
        approximate.find_heavy_hitter_devices(events).collect(), exact_counts
    )


def test_sampled_funnel(spark, data_dir):
    units = group_by(
        complete(read_rows(EVENT_LOG, data_dir), "device_id", "ts"), unit_of
    )
    depths = {
        unit: len(match_funnel_chain(rows, build_name_matchers(*SHARE_FUNNEL)))
        for unit, rows in units.items()
    }
    exact_counts = [
        len({unit[0] for unit, depth in depths.items() if depth > n}) for n in range(4)
    ]

    result = sorted(estimates.sampled_funnel(spark, data_dir).collect())
    for row, device_count in zip(result, exact_counts, strict=True):
        assert row.estimated_devices == 10 * row.sampled_devices
        assert row.estimated_devices == pytest.approx(
            device_count, abs=10 * math.sqrt(device_count) + 10
        )
    events = EVENT_LOG.read(spark, data_dir).repartition(3)
    assert sorted(approximate.sampled_funnel(events, SHARE_FUNNEL).collect()) == result
    unsampled = sorted(
        approximate.sampled_funnel(events, SHARE_FUNNEL, fraction=1).collect()
    )
    assert [row.sampled_devices for row in unsampled] == exact_counts
