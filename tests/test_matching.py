"""Matching on time-sliced timelines must agree with matching on full timelines."""

import os
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, size

from footfall.operators.matching import (
    SLICE_MICROS,
    MatchArrayExprs,
    MultiFunnelArrayExprs,
    build_step_chains,
    first_chains,
    time_slice,
)
from footfall.operators.sequences import (
    count_label_trigrams,
    collect_ordered_labels,
    with_slices,
)
from footfall.plans.bounded import create_local_dataframe
from tests.brute_force import chain, group_by
from tests.compare import assert_same_rows

MARKS_SCHEMA = "key int, step int, time bigint"


def make_random_marks(step_count):
    """Generate (key, step, time) marks for sparse to dense timelines with skewed step counts."""
    rng, marks = random.Random(step_count), []
    for key in range(300):
        weights = [rng.choice([1, 1, 5, 100]) for _ in range(step_count)]
        span = rng.choice([3, 50, 200])
        for step in rng.choices(range(step_count), weights, k=rng.choice([1, 6, 150])):
            marks.append((key, step, rng.randrange(-span, span) * SLICE_MICROS // 50))
    return marks


def get_times_by_step(marks, route):
    return [
        [time for _, step, time in marks if step == target_step]
        for target_step in route
    ]


def timelines(marks):
    return group_by(marks, lambda mark: mark[0]).items()


def expected_first_chains(marks, step_count):
    chains = [
        (key, chain(get_times_by_step(timeline, range(step_count))))
        for key, timeline in timelines(marks)
    ]
    return [(key, times) for key, times in chains if times]


@pytest.mark.parametrize("step_count", [1, 2, 3, 5, 70])
def test_first_chains_match_brute_force(spark, step_count):
    marks = make_random_marks(step_count)
    actual_df = first_chains(
        create_local_dataframe(spark, marks, MARKS_SCHEMA), ["key"], step_count
    )
    assert_same_rows(actual_df, expected_first_chains(marks, step_count))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    marks=st.lists(
        st.tuples(
            st.integers(0, 1),
            st.integers(0, 2),
            st.integers(SLICE_MICROS - 3, SLICE_MICROS + 3),
        ),
        min_size=20,
    ),
    partitions=st.integers(1, 5),
)
def test_first_chains_are_invariant_to_duplicates_and_partitioning(
    spark, marks, partitions
):
    duplicated_df = create_local_dataframe(
        spark, marks + marks[::2], MARKS_SCHEMA
    ).repartition(partitions)
    assert_same_rows(
        first_chains(duplicated_df, ["key"], 3), expected_first_chains(marks, 3)
    )


@pytest.mark.parametrize("step_count", [1, 3, 4])
def test_step_chains_match_brute_force(spark, step_count):
    marks = make_random_marks(step_count)
    expected = []
    for key, timeline in timelines(marks):
        start_times, *later_step_times = get_times_by_step(timeline, range(step_count))
        expected += [
            (key, chain([[start], *later_step_times])) for start in set(start_times)
        ]
    assert_same_rows(
        build_step_chains(
            create_local_dataframe(spark, marks, MARKS_SCHEMA), ["key"], step_count
        ),
        expected,
    )


def test_multiple_routes_match_against_shared_marks(spark):
    marks = make_random_marks(4)
    routes = [[0, 1, 2, 3], [3, 1, 0], [1, 1], [2, 0, 2, 0, 1]]
    exprs = MultiFunnelArrayExprs(routes)
    slices_df = (
        create_local_dataframe(spark, marks, MARKS_SCHEMA)
        .groupBy("key", time_slice())
        .agg(exprs.of_slice())
    )
    depths = [exprs.depth(f"array{tuple(route)}") for route in routes]
    actual_df = (
        slices_df.groupBy("key").agg(exprs.of_key()).select("key", array(*depths))
    )
    expected = [
        (key, [len(chain(get_times_by_step(timeline, route))) for route in routes])
        for key, timeline in timelines(marks)
    ]
    assert_same_rows(actual_df, expected)


def test_dense_slice_is_pruned_to_bounded_size(spark):
    marks_df = spark.range(200_000).selectExpr(
        "0 AS key", "int(id % 4) AS step", "id * 7919 AS time"
    )
    exprs = MatchArrayExprs(4)
    slices_df = marks_df.groupBy("key", time_slice()).agg(exprs.of_slice())
    sizes = slices_df.select(size("marks"), size(exprs.thinned())).collect()
    assert len(sizes) > 1
    assert all(before > 10_000 and after <= 1 + 2 + 3 + 4 for before, after in sizes)


DENSE_TIMELINE_SCRIPT = """
from footfall import build_session
from footfall.operators.matching import first_chains

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "4"})
marks = spark.range(0, 8_000_000, 1, 8).selectExpr("0 AS key", "int(id % 4) step", "id * 37 time")
print(first_chains(marks, ["key"], 4).first().times)
"""


def test_dense_timeline_fits_in_small_heap():
    small_heap_env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--driver-memory 512m pyspark-shell"
    }
    command = [sys.executable, "-c", DENSE_TIMELINE_SCRIPT]
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        command, cwd=repo_root, env=small_heap_env, text=True, timeout=600
    )
    assert "[0, 37, 74, 111]" in stdout


@pytest.mark.parametrize("frozen_rows", [0, 5000])
def test_trigrams_are_counted_across_bounded_slices(spark, frozen_rows):
    marks = make_random_marks(3) + [(7, n * n % 11 % 3, 0) for n in range(frozen_rows)]
    rows = [(key, time, n, "abc"[step]) for n, (key, step, time) in enumerate(marks)]
    expected = Counter()
    for _, timeline in timelines(rows):
        labels = [None, *(row[3] for row in sorted(timeline)), None]
        expected.update(zip(labels, labels[1:], labels[2:]))

    events_df = create_local_dataframe(
        spark, rows + rows[::9], "key int, time bigint, event_id int, label string"
    )
    sliced_df = with_slices(events_df, ["key"], piece_rows=50)
    assert (
        collect_ordered_labels(sliced_df, ["key"])
        .filter("size(labels) > 500")
        .isEmpty()
    )
    assert_same_rows(
        count_label_trigrams(sliced_df, ["key"]),
        [(*trigram, n) for trigram, n in expected.items()],
    )
