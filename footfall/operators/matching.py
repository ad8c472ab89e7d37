"""Match ordered step sequences in timelines of any length.

The input is a table of step *matches*: key columns, a zero-based ``step`` and a ``time`` in
microseconds. A *chain* starts at a match of step 0 and advances to the earliest match of the next
step at or after the current one, until there is none.

Keys can be heavily skewed, so a full timeline is never collected in one task. It is split into
time slices distributed across the cluster, and each slice is pruned to the few matches a chain
could use. Only those are merged into longer slices, and finally by key. Duplicate matches are
removed before the first shuffle. Time resolution bounds the size of every array: the shortest
slice is one second, with at most a million distinct timestamps, and a day has 86,400 such slices.

For example, a slice with the steps ``1 1 0 0 2 1 1 2`` in time order is pruned to ``1 0 2 1 2``.
A chain from an earlier slice uses the first 1 and 2; one starting in this slice uses the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    last,
    sort_array,
    struct,
    when,
)

from footfall.functions.dates import MICROS_PER_DAY

MICROS_PER_SECOND = 1_000_000
SLICE_MICROS = 5 * 60 * MICROS_PER_SECOND

_EMPTY_MATCHES_SQL = "CAST(array() AS ARRAY<BIGINT>)"


def time_slice(slice_micros: int = SLICE_MICROS) -> Column:
    """Return the start of the ``slice`` that contains a row's ``time``."""
    return expr(f"time - pmod(time, {slice_micros}) AS slice")


class MatchArrayExprs:
    """Expressions over the column ``marks``, a sorted array of the matches of a slice or key.

    Each match is packed into a long that sorts by time, then step; longs aggregate faster than
    structs.
    """

    def __init__(self, step_count: int):
        self._step_count = step_count
        self._bits = (step_count - 1).bit_length()

    def step(self, match_sql: str) -> str:
        """Return SQL that extracts the step from a packed match."""
        return f"int({match_sql} & {2**self._bits - 1})"

    def time(self, match_sql: str) -> str:
        """Return SQL that extracts the time from a packed match."""
        return f"shiftright({match_sql}, {self._bits})"

    def of_slice(self) -> Column:
        """Aggregate a slice's rows into ``marks``, packed, deduplicated and sorted."""
        return expr(
            f"sort_array(collect_set(shiftleft(time, {self._bits}) + step)) AS marks"
        )

    def of_key(self) -> Column:
        """Prune the ``marks`` of a key's slices and aggregate them into one sorted array."""
        return sort_array(flatten(collect_list(self.thinned()))).alias("marks")

    def thinned(self) -> Column:
        """Prune a slice to the matches usable by a chain entering it at any step.

        Keeps each step's first match, and its first match after every kept match of the previous
        step: at most 1 + 2 + ... + n for n steps. Slices within that bound are left unchanged.
        """
        step_sql = self.step("mark")
        # Keeping a match adds its step to `served`, which skips further matches of that step
        # until a match of the previous step is kept.
        return expr(
            f"""IF(size(marks) <= {_triangular_number(self._step_count)}, marks, aggregate(
                marks,
                named_struct('kept', {_EMPTY_MATCHES_SQL}, 'served', CAST(array() AS ARRAY<INT>)),
                (scan, mark) -> IF(array_contains(scan.served, {step_sql}), scan, named_struct(
                    'kept', array_append(scan.kept, mark),
                    'served', array_append(array_remove(scan.served, {step_sql} + 1), {step_sql}))),
                scan -> scan.kept))"""
        )

    def has_start(self) -> Column:
        """Return whether the array contains a match of step 0."""
        return expr(f"exists(marks, mark -> {self.step('mark')} = 0)")

    def first_chain(self) -> Column:
        """Return the step times of the earliest chain."""
        return expr(f"""aggregate(marks, {_EMPTY_MATCHES_SQL}, (reached, mark) -> IF(
                {self.step("mark")} = size(reached),
                array_append(reached, {self.time("mark")}),
                reached))""")


class MultiFunnelArrayExprs(MatchArrayExprs):
    """Expressions over matches shared by several funnels, so each event is shuffled only once.

    Here ``step`` indexes the distinct actions, and a *route* lists one funnel's actions in order.
    """

    def __init__(self, routes: Sequence[Sequence[int]]):
        super().__init__(max(map(max, routes)) + 1)
        self._routes = sorted(set(map(tuple, routes)))

    def thinned(self) -> Column:
        """Prune a slice to the matches usable by a chain along any of the routes."""
        routes_sql = ", ".join(
            f"array({', '.join(map(str, route))})" for route in self._routes
        )
        max_matches = sum(_triangular_number(len(route)) for route in self._routes)
        # Search for each step from the slice start and from each usable match of the previous step.
        usable_per_step_sql = f"""aggregate(route, array({_EMPTY_MATCHES_SQL}), (usable, wanted) -> array_append(
            usable,
            array_distinct(transform(array_append(element_at(usable, -1), marks[0]),
                                     since -> {self._first_wanted("since")}))))"""
        return expr(
            f"""IF(size(marks) <= {max_matches}, marks, array_compact(array_distinct(
                flatten(transform(array({routes_sql}), route -> flatten({usable_per_step_sql}))))))"""
        )

    def depth(self, route_col: str) -> Column:
        """Count the steps the earliest chain reaches along the array column ``route_col``."""
        # `chain.mark` becomes null at the first unmatched step, the only one tried but not reached.
        return expr(f"""aggregate(
                {route_col},
                named_struct('mark', get(marks, 0), 'tried', 0),
                (chain, wanted) -> IF(chain.mark IS NULL, chain, named_struct(
                    'mark', {self._first_wanted("chain.mark")}, 'tried', chain.tried + 1)),
                chain -> chain.tried - int(chain.mark IS NULL))""")

    def _first_wanted(self, start_match_sql: str) -> str:
        time_predicate = f"{self.time('mark')} >= {self.time(start_match_sql)}"
        return f"get(filter(marks, mark -> {self.step('mark')} = wanted AND {time_predicate}), 0)"


def _truncate_to_second() -> Column:
    return time_slice(MICROS_PER_SECOND).alias("time")


def _triangular_number(n: int) -> int:
    return n * (n + 1) // 2


def first_chains(matches: DataFrame, keys: Sequence[str], step_count: int) -> DataFrame:
    """Return each key's earliest chain, with the time of each step reached in the array ``times``.

    Keys without a match of step 0 are dropped. Any other columns of ``matches`` take their values
    from the starting match; ties on time are broken by the smallest values.
    """
    exprs = MatchArrayExprs(step_count)
    passthrough_cols = [
        name for name in matches.columns if name not in (*keys, "step", "time")
    ]
    start_match = when(col("step") == 0, struct("time", *passthrough_cols))
    slices = matches.groupBy(*keys, _truncate_to_second()).agg(
        exprs.of_slice(), F.min(start_match).alias("start")
    )
    merge_aggs = (exprs.of_key(), F.min("start").alias("start"))
    if "date" not in keys:
        slices = slices.groupBy(*keys, time_slice(MICROS_PER_DAY)).agg(*merge_aggs)
    return (
        slices.groupBy(*keys)
        .agg(*merge_aggs)
        .filter(exprs.has_start())
        .select(
            *keys,
            exprs.first_chain().alias("times"),
            *(f"start.{name}" for name in passthrough_cols),
        )
    )


def build_step_chains(
    matches: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    """Return one row per distinct match of step 0, with its chain in the array ``times``.

    A first pass over the pruned timeline computes how chains continue past the end of each
    slice. A second pass uses these continuations to resolve each slice's chains independently.
    """
    exprs = MatchArrayExprs(step_count)
    per_second = (
        matches.groupBy(*keys, _truncate_to_second())
        .agg(exprs.of_slice())
        .select("*", time_slice())
    )
    slices = per_second.groupBy(*keys, "slice").agg(exprs.of_key())

    def explode_matches(df: DataFrame, packed_matches: Column) -> DataFrame:
        return df.withColumn("mark", explode(packed_matches)).selectExpr(
            *keys,
            "slice",
            f"{exprs.step('mark')} AS step",
            f"{exprs.time('mark')} AS time",
        )

    slice_ends = slices.filter(exprs.has_start()).selectExpr(
        *keys,
        "slice",
        "-1 AS step",
        f"slice + {SLICE_MICROS} AS time",
        *(
            f"CAST(NULL AS ARRAY<BIGINT>) AS onward_{step}"
            for step in range(1, step_count + 1)
        ),
    )
    pruned_timeline = slice_ends.unionByName(
        explode_matches(slices, exprs.thinned()), allowMissingColumns=True
    )
    continuations = _with_next_step_chains(pruned_timeline, keys, step_count).filter(
        "step = -1"
    )
    full_timeline = continuations.unionByName(
        explode_matches(per_second, col("marks")), allowMissingColumns=True
    )
    chains = _with_next_step_chains(full_timeline, [*keys, "slice"], step_count)
    return chains.filter("step = 0").select(
        *keys, _build_chain_from_step(0).alias("times")
    )


def _build_chain_from_step(step: int) -> Column:
    return expr(f"concat(array(time), coalesce(onward_{step + 1}, array()))")


def _with_next_step_chains(
    matches: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    """Set each ``onward_k`` to the chain from the first match of step k at or after the row."""
    lookahead_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("time"), desc("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for step in reversed(range(1, step_count)):
        candidate_chain = when(
            col("step") == step, _build_chain_from_step(step)
        ).otherwise(col(f"onward_{step}"))
        next_chain = last(candidate_chain, ignorenulls=True).over(lookahead_window)
        matches = matches.withColumn(f"onward_{step}", next_chain)
    return matches
