"""Test experiment sizing and adoption impact against hand-computed results."""

from math import sqrt

from footfall.operators.adoption import estimate_adoption_impact
from footfall.operators.experiment_planning import estimate_minimum_detectable_effects
from footfall.plans.bounded import create_local_dataframe
from footfall.sources.tables import EVENT_LOG
from tests.builders import day, event, create_dataframe
from tests.compare import assert_same_rows

SPECS_SCHEMA = """experiment_id string, step_events array<string>,
           arms array<struct<variant: string, weight: int>>"""
EQUAL_WEIGHT_ARMS = [("control", 1), ("new", 1)]
INVALID_SPECS = [
    ("no control", ["view", "buy"], [("control", 0), ("new", 1)]),
    ("no arms", ["view", "buy"], None),
    ("one step", ["view"], EQUAL_WEIGHT_ARMS),
    ("unnamed step", ["view", None], EQUAL_WEIGHT_ARMS),
]


def test_longer_durations_include_earlier_entries_and_completions(spark):
    rows = [
        event("view", "bought last week", "2024-03-24 10:00"),
        event("buy", "bought last week", "2024-03-24 10:00"),
        event("view", "bought last week", "2024-03-25 10:00"),
        event("view", "no session", "2024-03-31 10:00", session=None),
        event("buy", "no session", "2024-03-31 10:01", session=None),
        event("view", "too early", "2024-03-17 23:59"),
        event("view", "too late", "2024-04-01 00:00"),
        event("buy", "never enters", "2024-03-30 10:00"),
    ]
    unequal_arms = [
        ("control", 1),
        ("control", 2),
        ("new", 1),
        ("off", -1),
        (None, 5),
        ("x", None),
        None,
    ]
    specs = [
        ("shop", ["view", "buy"], unequal_arms),
        ("quiet", ["rate", "buy"], EQUAL_WEIGHT_ARMS),
        *INVALID_SPECS,
    ]
    events_df = create_dataframe(spark, EVENT_LOG, rows)
    specs = create_local_dataframe(spark, specs, SPECS_SCHEMA)
    assert_same_rows(
        estimate_minimum_detectable_effects(
            events_df, specs, "2024-03-31", max_weeks=2
        ),
        [
            ("shop", "new", 1, 2, 0.0, 0.0),
            ("shop", "new", 2, 2, 0.5, 2.8 * sqrt(0.25 * (4 + 4 / 3) / 2)),
            ("quiet", "new", 1, 0, None, None),
            ("quiet", "new", 2, 0, None, None),
        ],
    )


def test_returns_no_estimates_when_all_specs_are_invalid(spark):
    events_df = create_dataframe(
        spark, EVENT_LOG, [event("view", "device", "2024-03-30 10:00")]
    )
    assert (
        estimate_minimum_detectable_effects(
            events_df,
            create_local_dataframe(spark, INVALID_SPECS, SPECS_SCHEMA),
            "2024-03-31",
        ).collect()
        == []
    )


def test_adopters_are_matched_with_similar_devices_yet_to_adopt(spark):
    rows = [
        event("search", "adopts at once", "2024-01-10 10:00"),
        event("search", "adopts at once", "2024-01-11 10:00"),
        event(None, "adopts at once", "2024-01-24 10:00"),
        event("open", "adopts at once", "2024-01-25 10:00"),
        event("open", "adopts later", "2024-01-10 10:00"),
        event("search", "adopts later", "2024-01-11 10:00"),
        event("open", "never adopts", "2024-01-10 10:00"),
        event("open", "not new", "2023-06-01 10:00"),
        event("open", "not new", "2024-01-10 10:00"),
        event("search", "alone", "2024-02-01 10:00"),
    ]
    assert_same_rows(
        estimate_adoption_impact(
            create_dataframe(spark, EVENT_LOG, rows),
            ["search"],
            "2024-01-01",
            "2024-02-29",
        ),
        [
            ("search", day("2024-01-01"), 2, 1, 2.0, 0.5),
            ("search", day("2024-02-01"), 1, 0, None, None),
        ],
    )
