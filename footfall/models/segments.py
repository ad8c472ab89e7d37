"""Clustering devices by their mix of activities."""

from __future__ import annotations

import json
import warnings
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, inline, lit, min_by, when

from footfall.functions.text import quoted
from footfall.operators.events import compute_partial_event_counts
from footfall.plans.lineage import materialize

# The centres of several k-means runs, by the number of the run.
CentroidsByRun = dict[int, list[list[float]]]

_NUM_INITIALIZATIONS = 16
_ITERATIONS_PER_HALVING = 3
# A run has settled once a pass lowers its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3
# Values are summed as multiples of its inverse, so that their order cannot show.
_FIXED_POINT_SCALE = 10**8


def segment_devices_by_behaviour(
    events: DataFrame, activities: Sequence[str], segments: int = 4, seed: int = 0
) -> DataFrame:
    """Each device's fraction of every one of the ``activities``, and its k-means ``segment``."""
    name = col("event_name")
    done = events.filter(col("device_id").isNotNull() & name.isin(*activities))
    counts = (
        F.sum(when(name == each, col("events")).otherwise(0)) for each in activities
    )
    fractions = (
        (n / F.sum("events")).alias(each) for n, each in zip(counts, activities)
    )
    tallies = compute_partial_event_counts(done, ["device_id", "event_name"])
    mixes = materialize(tallies.groupBy("device_id").agg(*fractions), "mixes")
    columns = [quoted(each) for each in activities]
    centres = fit_centroids(mixes, columns, segments, seed)
    assigned = _with_nearest_centroid(mixes, columns, {0: centres.tolist()}, segments)
    return assigned.select(
        "device_id", *columns, col("nearest.position").alias("segment")
    )


def fit_centroids(
    points: DataFrame, columns: Sequence[str], k: int, seed: int, max_passes: int = 100
) -> np.ndarray:
    """At most ``k`` k-means centres of points with coordinates from 0 to 1.

    MLlib's k-means makes one start that depends on the partitioning. Here many k-means++ starts
    share each pass over all the points, and every few passes the costlier half drops out. Draws
    are hashes and sums are exact, so every cluster gives the same centres. A warning says so if
    the runs have not settled after ``max_passes``.
    """
    points = materialize(
        points.groupBy(*columns).agg(count("*").alias("copies")), "points"
    )
    runs, costs = _init_centroids(points, columns, k, seed), {}
    if not runs[0]:
        return np.zeros((1, len(columns)))
    for done in range(1, max_passes + 1):
        before, (runs, costs) = costs, _update_centroids(points, columns, runs, k)
        ranking = sorted(runs, key=lambda run: (costs[run], run))
        staying = max(_NUM_INITIALIZATIONS >> done // _ITERATIONS_PER_HALVING, 1)
        runs = {run: runs[run] for run in ranking[:staying]}
        if before and all(
            costs[run] >= (1 - _CONVERGENCE_TOLERANCE) * before[run] for run in runs
        ):
            break
    else:
        message = f"k-means has not settled after {max_passes} passes"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return np.array(runs[ranking[0]])


def _init_centroids(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> CentroidsByRun:
    """Draw each centre in proportion to the squared distance from those drawn before it.

    Every point waits an exponential time at that rate, and the first one to finish is drawn.
    """
    runs: CentroidsByRun = {run: [] for run in range(_NUM_INITIALIZATIONS)}
    point = ", ".join(columns)
    for drawn in range(k):
        luck = f"(shiftrightunsigned(xxhash64({seed}, run, {drawn}, {point}), 11) + 1) / {2**53}"
        rate = "copies * nearest.distance" if drawn else "copies"
        wait = expr(f"try_divide(-ln({luck}), {rate})")
        racing = _with_nearest_centroid(points, columns, runs, k).withColumn(
            "_wait", wait
        )
        winners = racing.groupBy("run").agg(
            *(min_by(name, "_wait") for name in columns)
        )
        for run, *centre in winners.collect():
            if None not in centre:
                runs[run].append(centre)
    return runs


def _update_centroids(
    points: DataFrame, columns: Sequence[str], runs: CentroidsByRun, k: int
) -> tuple[CentroidsByRun, dict[int, float]]:
    """One pass of Lloyd's algorithm: each run's new centres, and the cost of its old ones."""
    sums = [
        expr(f"sum(copies * bigint(rint({value} * {_FIXED_POINT_SCALE})))")
        for value in ("1", "nearest.distance", *columns)
    ]
    groups = (
        _with_nearest_centroid(points, columns, runs, k)
        .groupBy("run", "nearest.position")
        .agg(*sums)
    )
    moved = defaultdict(list)
    costs = defaultdict(float)
    for run, _, size, cost, *totals in sorted(groups.collect()):
        moved[run].append([total / size for total in totals])
        costs[run] += cost
    return moved, costs


def _with_nearest_centroid(
    points: DataFrame, columns: Sequence[str], runs: CentroidsByRun, k: int
) -> DataFrame:
    """Each point once per ``run``, with the ``nearest`` centre's squared distance and position."""

    def ranked(position: int) -> str:
        gaps = (
            f"({name} - get(centres, {position})[{n}])"
            for n, name in enumerate(columns)
        )
        distance = " + ".join(f"{gap} * {gap}" for gap in gaps)
        return f"struct(nvl({distance}, double('inf')) AS distance, {position} AS position)"

    # As one constant, the centres change from pass to pass without changing the generated code.
    listing = json.dumps(
        [{"run": run, "centres": centres} for run, centres in runs.items()]
    )
    table = from_json(
        lit(listing), "array<struct<run: int, centres: array<array<double>>>>"
    )
    nearest = expr(f"array_min(array({', '.join(map(ranked, range(k)))}))")
    return points.select("*", inline(table)).withColumn("nearest", nearest)
