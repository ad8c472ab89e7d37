"""Markov chains estimated from observed transition counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
)

from footfall.plans.joins import get_shuffle_partitions
from footfall.plans.lineage import materialize

# Number of states per block. Each task holds a few square matrices of this dimension.
BLOCK_STATES = 512
# Convergence tolerance: remaining probability below this is lost in double precision.
_NEGLIGIBLE = 1e-18
_CELLS = "source long, target long, weight double"


def compute_hitting_probabilities(
    transitions: DataFrame, goals: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Return the nonzero probabilities (``chance``) of reaching each ``goal`` from each ``state``.

    ``transitions`` has one ``count`` per string ``source`` and ``target``, and must come from
    paths that all terminated. ``goals`` lists distinct states.

    Expected visits to the goals are computed by block Gauss-Jordan elimination, one block of states
    per iteration: a transition into the block is replaced by transitions to its eventual exit
    states. Spark shuffles the nonzero entries by tile, and their products never become rows.
    """
    # Self-loops do not affect hitting probabilities, so drop them.
    probability = col("count") / F.sum("count").over(Window.partitionBy("source"))
    edges = transitions.filter("source != target").select(
        "source", "target", probability.alias("weight")
    )
    endpoints = edges.select(explode(array("source", "target")).alias("state"))
    states = materialize(_index_states(endpoints.union(goals)), "states")

    def alias_states(name: str) -> DataFrame:
        return states.toDF(name, f"{name}_id")

    edges = edges.join(alias_states("source"), "source").join(
        alias_states("target"), "target"
    )
    # Visits to a goal accumulate in an extra matrix column, indexed by the bitwise NOT of its id.
    goal_entries = (
        goals.toDF("state").join(states, "state").selectExpr("id", "~id", "1D")
    )
    entries = edges.select("source_id", "target_id", "weight").union(goal_entries)
    entries = materialize(entries.toDF("source", "target", "weight"), "walks")
    for first in range(0, states.count(), block_states):
        entries = materialize(_eliminate_states(entries, first, block_states), "walks")

    # Expected visits to a goal = hitting probability * expected visits starting from the goal.
    visits = entries.selectExpr("source AS state_id", "~target AS goal_id", "weight")
    visits = visits.join(alias_states("state"), "state_id").join(
        alias_states("goal"), "goal_id"
    )
    visits_from_goal = visits.filter("state = goal").selectExpr(
        "goal", "weight AS from_goal"
    )
    return visits.join(visits_from_goal, "goal").selectExpr(
        "goal", "state", "least(weight / from_goal, 1D) AS chance"
    )


def _index_states(endpoints: DataFrame) -> DataFrame:
    """Assign each ``state`` a zero-based ``id``, in ascending degree order to reduce fill-in."""
    states = endpoints.groupBy("state").agg(count("*").alias("degree"))
    offset = F.sum("count").over(Window.orderBy("degree")) - col("count")
    offsets = states.groupBy("degree").count().select("degree", offset.alias("start"))
    rank = row_number().over(Window.partitionBy("degree").orderBy("state"))
    return states.join(offsets, "degree").select(
        "state", (col("start") + rank - 1).alias("id")
    )


def _eliminate_states(entries: DataFrame, first: int, size: int) -> DataFrame:
    """Eliminate ``size`` states starting at ``first`` by redirecting transitions to their exits."""

    def get_block_start(id_col: str) -> Column:
        return col(id_col) - pmod(id_col, size)

    def apply_by_tile(func: Callable, **operands: DataFrame) -> DataFrame:
        names = list(operands)
        tagged_dfs = (df.withColumn("part", lit(name)) for name, df in operands.items())
        # Tiles are compute-heavy for their size, so AQE must not coalesce these partitions.
        tiles = reduce(DataFrame.unionByName, tagged_dfs).repartition(
            n_partitions, "band", "strip"
        )
        return tiles.groupBy("band", "strip").applyInArrow(
            lambda tile: _apply_to_tile(func, names, tile, size), _CELLS
        )

    n_partitions = get_shuffle_partitions(entries.sparkSession)
    tiled = entries.withColumns(
        {"band": get_block_start("source"), "strip": get_block_start("target")}
    )
    from_block = col("band") == first
    to_block = col("strip") == first
    leaving = tiled.filter(from_block & ~to_block)
    entering = tiled.filter(~from_block & to_block)
    column_blocks = broadcast(leaving.select("strip").distinct())
    row_blocks = broadcast(entering.select("band").distinct())
    within = tiled.filter(from_block & to_block).drop("strip").crossJoin(column_blocks)
    exits = materialize(
        apply_by_tile(_compute_exit_probabilities, within=within, leaving=leaving),
        "exits",
    )
    updated_entries = apply_by_tile(
        _add_indirect_transitions,
        direct=tiled.filter(~from_block & ~to_block),
        entering=entering.drop("strip").crossJoin(column_blocks),
        exits=exits.withColumn("strip", get_block_start("target")).crossJoin(
            row_blocks
        ),
    )
    return exits.union(updated_entries)


def _apply_to_tile(
    func: Callable, operand_names: list[str], tile: pa.Table, size: int
) -> pa.Table:
    """Apply ``func`` to a tile's operands as dense matrices and return the nonzero entries."""
    matrices = {name: np.zeros((size, size)) for name in operand_names}
    for name, matrix in matrices.items():
        entries = tile.filter(pc.field("part") == name)
        source, target, weight = (
            entries[x].to_numpy() for x in ("source", "target", "weight")
        )
        np.add.at(matrix, (source % size, target % size), weight)
    result = func(**matrices)
    rows, columns = np.nonzero(result)
    row_offset = tile["band"][0].as_py()
    column_offset = tile["strip"][0].as_py()
    return pa.table(
        {
            "source": row_offset + rows,
            "target": column_offset + columns,
            "weight": result[rows, columns],
        }
    )


def _compute_exit_probabilities(within: np.ndarray, leaving: np.ndarray) -> np.ndarray:
    """Compute a block's exit probabilities by repeated squaring, which keeps zeros exact."""
    while within.max() > _NEGLIGIBLE:
        leaving = leaving + within @ leaving
        within = within @ within
    return leaving


def _add_indirect_transitions(
    direct: np.ndarray, entering: np.ndarray, exits: np.ndarray
) -> np.ndarray:
    return direct + entering @ exits
