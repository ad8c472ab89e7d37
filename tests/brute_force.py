"""Brute-force Python reference implementations used to verify the Spark results."""

from collections import defaultdict

import pyarrow.parquet as pq


def read_rows(table, data_dir, columns=None):
    return pq.read_table(table.path(data_dir), columns=columns).to_pylist()


def complete(rows, *columns):
    """Deduplicate rows by event id and drop those with a null in any of the given columns."""
    deduplicated = {row["event_id"]: row for row in rows}.values()
    return [
        row for row in deduplicated if all(row[name] is not None for name in columns)
    ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def unit_of(row):
    return row["device_id"], row["session_id"], row["ts"].date()


def sort_events(rows):
    return sorted(rows, key=lambda row: (row["ts"], row["event_id"]))


def chain(times_per_step):
    """Return each step's earliest time at or after the previous step's, until a step has no match."""
    matched_times = []
    for times in times_per_step:
        candidates = [
            time for time in times if not matched_times or time >= matched_times[-1]
        ]
        if not candidates:
            break
        matched_times.append(min(candidates))
    return matched_times


def match_funnel_chain(rows, matchers):
    """Return the matched step times for one funnel unit, given a predicate per step."""
    matched_times = chain(
        [[row["ts"] for row in rows if matches(row)] for matches in matchers]
    )
    return matched_times[:1] if rows[0]["session_id"] is None else matched_times


def build_name_matchers(*names):
    return [lambda row, name=name: row["event_name"] == name for name in names]
