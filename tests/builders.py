"""Test data builders. All ids, names and corrupt values are synthetic."""

import datetime as dt
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.plans.bounded import create_local_dataframe
from footfall.sources.tables import INPUT_TABLES

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DATE = pa.date32()
_INT = pa.int32()


def _list_of_structs(**fields):
    return pa.list_(pa.struct(fields))


_COLUMN_TYPES = {
    "event_log": {
        "event_id": pa.int64(),
        **dict.fromkeys(["event_name", "device_id", "session_id"], _TEXT),
        **dict.fromkeys(["ts", "received_ts"], _TIME),
        **dict.fromkeys(
            ["platform", "country_code", "experiment_id", "variant"], _TEXT
        ),
        "experiments": _list_of_structs(name=_TEXT, variant=_TEXT),
        "account_id": pa.int64(),
        **dict.fromkeys(["app_version", "origin"], _TEXT),
        "price_cents": _INT,
        "props": _TEXT,
    },
    "installs": {
        **dict.fromkeys(["device_id", "app"], _TEXT),
        **dict.fromkeys(["ts", "received_ts"], _TIME),
        **dict.fromkeys(["platform", "channel"], _TEXT),
    },
    "date_ranges": {
        "range_id": pa.int64(),
        **dict.fromkeys(["event_name", "start_date", "end_date"], _TEXT),
        **dict.fromkeys(["n_days", "go_back"], _INT),
        "requested_on": _DATE,
    },
    "countries": dict.fromkeys(["country_code", "country_name", "region_name"], _TEXT),
    "funnel_specs": {
        "funnel_name": _TEXT,
        "steps": _list_of_structs(event_name=_TEXT, predicate=_TEXT),
        **dict.fromkeys(["start_date", "end_date"], _DATE),
    },
    "experiment_specs": {
        **dict.fromkeys(["experiment_id", "exposure_mode"], _TEXT),
        **dict.fromkeys(["start_date", "end_date"], _DATE),
        "step_events": pa.list_(_TEXT),
        "arms": _list_of_structs(variant=_TEXT, weight=_INT),
    },
}
# Start above the ids in the edge-case tables, since rows with the same id count as duplicates.
_event_ids = itertools.count(1_000_000)


def at(value):
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def day(text):
    return dt.date.fromisoformat(text)


def event(name, device_id, ts, session="s1", **columns):
    """Build an event row with a unique id and ``received_ts`` defaulting to ``ts``."""
    row = {"event_id": next(_event_ids), "event_name": name, "device_id": device_id}
    return row | {"session_id": session, "ts": at(ts), "received_ts": at(ts)} | columns


def make_participation_event(device_id, ts, experiment_id, variant):
    return event(
        "experiment_participate",
        device_id,
        ts,
        experiment_id=experiment_id,
        variant=variant,
    )


def install(device_id, ts, **columns):
    return {
        "device_id": device_id,
        "app": "main",
        "ts": at(ts),
        "received_ts": at(ts),
    } | columns


def create_dataframe(spark, table, rows):
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    column_names = _COLUMN_TYPES[table.name]
    return create_local_dataframe(
        spark, [[row.get(name) for name in column_names] for row in rows], table.schema
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory."""
    for table in INPUT_TABLES:
        if table.name in tables:
            path = Path(table.path(data_dir))
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables[table.name], pa.schema(_COLUMN_TYPES[table.name])
            )
            pq.write_table(
                arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet"
            )
    return str(data_dir)


def tuples_to_dicts(table_name, *rows):
    """Convert tuples in the table's column order to dicts."""
    return [dict(zip(_COLUMN_TYPES[table_name], row, strict=True)) for row in rows]


_EVENT_NAMES = [
    *[
        "editor_open",
        "tool_apply",
        "edit_save",
        "paywall_view",
        "experiment_participate",
    ]
    * 3,
    *["app_open", "feed_view", "edit_share", "checkout_start"] * 2,
    *["purchase", "search", "Editor_Open", "edit_save ", "a>b", "", None],
]
_EXPERIMENTS = [
    *(
        f"exp_{name}"
        for name in ("toolbar", "paywall", "onboarding", "feed_rank", "search")
    ),
    *["export", None],
]
_VARIANTS = ["control", "control", "treatment", "treatment", "größer", "", None]
# Boundaries of the standard periods, a leap day, and two dates simulating clock skew.
_ANCHOR_DATES = """
    2023-06-01 2023-06-30 2023-07-04 2023-12-31 2024-01-01 2024-01-01 2024-01-09
    2024-01-31 2024-02-28 2024-03-03 2024-03-24 2024-03-31 1969-12-31 2033-01-01
""".split()
_MICROSECOND = dt.timedelta(microseconds=1)


def _make_edge_case_timestamp(choice, anchor):
    """Sample a timestamp from a coarse grid, so ties and exact 30-minute or 7-day gaps are common."""
    days = choice([0, 0, 0, 0, 1, 1, 2, 6, 7, 7, 8, 14, 28, 30])
    minutes = choice([0, 0, 0, 1, 4, 5, 30, 30, 60, 1410, 1439])
    return (
        at(anchor)
        + dt.timedelta(days, minutes=minutes)
        + choice([0, 0, 0, 1, -1]) * _MICROSECOND
    )


def _make_edge_case_event(choice, event_id, device_id, ts):
    def make_tag():
        return {"name": choice(_EXPERIMENTS), "variant": choice(_VARIANTS)}

    delay = dt.timedelta(hours=choice([0, 0, 0, 0, 72, 720, 2000, -1, -24]))
    return {
        "event_id": event_id,
        "event_name": choice(_EVENT_NAMES),
        "device_id": device_id,
        "session_id": choice(["s1", "s1", "s1", "s1", "s2", "", None]),
        "ts": choice([ts] * 40 + [None]),
        "received_ts": ts + delay + choice([0, 0, 1, -1]) * _MICROSECOND,
        "platform": choice(["android", "ios", "iOS", "web", None]),
        "country_code": choice(["XA", "xa", "Xb", "XC", " XA", "ZZ", "", None]),
        "experiment_id": choice(_EXPERIMENTS),
        "variant": choice(_VARIANTS),
        "experiments": choice(
            [
                None,
                [],
                [None],
                [make_tag()],
                [make_tag(), None, make_tag()],
                [make_tag()] * 2,
            ]
        ),
        "account_id": choice([None] * 8 + [choice(range(20_000))]),
        "app_version": choice(["8.1.0", "9.0.0", "", None]),
        "origin": choice(
            ["home", "camera", "gallery", "push", "PUSH", "start", "unknown", None]
        ),
        "price_cents": choice([None, 0, 498, 499, -499, 2**31 - 1]),
        "props": choice(
            ['{"tool":"crop"}', '{"tool":"crop","s', '{"x":{"tool":"crop"}}', "", None]
        ),
    }


def make_edge_case_tables(seed):
    """Generate small tables with ties, nulls, duplicates, boundary timestamps and one hot device."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = iter(rng.sample(range(-3000, 9000), 12_000))
    events, installs = [], []
    for device_id in [None, "", "d1 ", "D1", "é", *(f"d{n}" for n in range(90))]:
        anchor = choice(_ANCHOR_DATES)
        for _ in range(choice([1, 3, 10, 40, 120])):
            events.append(
                _make_edge_case_event(
                    choice,
                    next(ids),
                    device_id,
                    _make_edge_case_timestamp(choice, anchor),
                )
            )
        for _ in range(choice([0, 1, 2, 6])):
            ts = _make_edge_case_timestamp(choice, anchor)
            installs.append(
                install(device_id, choice([ts] * 9 + [None]))
                | {"received_ts": ts + dt.timedelta(choice([0, 60]))}
                | {"app": choice(["main"] * 5 + ["Main", None])}
                | {"channel": choice(["ads", "web", None])}
            )
    for _ in range(len(events) // 2):
        ts = at("2024-01-31 23:52") + dt.timedelta(seconds=choice(range(0, 720, 3)))
        events.append(_make_edge_case_event(choice, next(ids), "busy", ts))
    installs.append(install("busy", "2024-01-31 23:57"))
    resends = [row | {"event_id": next(ids), "platform": None} for row in events[::40]]
    events += resends + events[::25]
    rng.shuffle(events)
    return {
        "event_log": events,
        "installs": installs + installs[::7],
        "date_ranges": _make_edge_case_date_ranges(choice),
        **_make_edge_case_lookup_tables(),
    }


def _make_edge_case_date_ranges(choice):
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-03",
        "",
        None,
    ]
    date_strings = [
        *_ANCHOR_DATES[:-2] * 2,
        "2024-1-8",
        "2020-02-29",
        "２０２４-01-01",
        *invalid_dates,
    ]
    return tuples_to_dicts(
        "date_ranges",
        *(
            (
                range_id,
                choice(["editor_open", "editor_open", "purchase", "nothing", "", None]),
                choice(date_strings),
                choice(date_strings),
                choice([None] * 8 + [0, 7, -3, 2**31 - 1, -(2**31)]),
                choice([None, 0, 3, -2, 2**31 - 1, -(2**31)]),
                choice([day("2024-03-01"), dt.date.min, dt.date.max]),
            )
            for range_id in range(300)
        ),
    )


def _make_edge_case_lookup_tables():
    edit_steps = ["editor_open", "tool_apply", "edit_save"]
    january_1 = day("2024-01-01")
    arms = [
        ("control", 2),
        ("treatment", 1),
        ("control", 1),
        ("größer", 0),
        (None, 5),
        None,
    ]

    def make_steps(*names, **predicates):
        return [(name, predicates.get(name)) for name in names]

    return {
        "countries": tuples_to_dicts(
            "countries",
            ("XA", "A", "South"),
            ("xa", "A", "North"),
            ("XB", "B", None),
            ("XC", "C", "North"),
            (None, "Unassigned", "West"),
        ),
        "funnel_specs": tuples_to_dicts(
            "funnel_specs",
            ("plain", make_steps(*edit_steps), None, None),
            (
                "narrow",
                make_steps(*edit_steps, tool_apply="origin <> 'push'", edit_save=""),
                january_1,
                None,
            ),
            ("twice", make_steps(*edit_steps, *edit_steps), None, day("2024-01-31")),
            ("backwards", make_steps(*reversed(edit_steps), "editor_open"), None, None),
            (
                "single",
                make_steps("purchase", purchase="price_cents > 0"),
                january_1,
                None,
            ),
            ("other_single", make_steps("search"), None, None),
            (
                "never_sent",
                make_steps("editor_open", "video_trim", "edit_save"),
                None,
                None,
            ),
            ("reversed_dates", make_steps(*edit_steps), day("2024-02-01"), january_1),
            ("no_steps", None, None, None),
            ("null_step", [("app_open", None), None], None, None),
            (
                "bad_column",
                make_steps(*edit_steps, edit_save="date > '2024-01-01'"),
                None,
                None,
            ),
        ),
        "experiment_specs": tuples_to_dicts(
            "experiment_specs",
            (
                "exp_toolbar",
                "E",
                january_1,
                day("2024-03-03"),
                [*edit_steps, "edit_save"],
                arms,
            ),
            ("exp_feed_rank", "H", None, None, ["feed_view", "editor_open"], arms),
            ("exp_paywall", "e", None, None, ["paywall_view", "purchase"], arms),
            ("exp_onboarding", "E", None, None, ["app_open", None], None),
            ("export", "H", None, january_1, [], [("treatment", 3), ("unseen", 1)]),
            ("unlaunched", "E", day("2030-01-01"), None, edit_steps, arms),
        ),
    }
