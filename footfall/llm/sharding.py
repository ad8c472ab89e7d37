"""Equal-sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013): each document proposes a move to the shard with most of its
neighbours, and the highest-gain moves are accepted up to a quota per pair of shards. Implemented
entirely with the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
)

from footfall.llm.corpus import uniform
from footfall.plans.joins import (
    salted_join,
    prepare_salted_join,
    get_shuffle_partitions,
)
from footfall.plans.lineage import materialize


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, rounds: int = 10
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and ``slot`` so that few ``links`` cross shards.

    Shard row counts differ by at most one regardless of the links; a group larger than a shard is
    split. Slots are contiguous from 0, in pseudorandom order. ``links`` has two id columns, and
    duplicate links increase the edge weight. Propagation stops after ``rounds`` iterations or when
    no move is possible. Unlinked documents skip propagation and fill the remaining capacity.

    Only ``doc_id`` is read. Null ids are dropped, ids are deduplicated, and self-links and links to
    unknown ids are ignored. Ties are broken by a hash of the id, so the result does not depend on
    partitioning.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    symmetric_edges_sql = "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    edges = materialize(
        links.toDF("a", "b").filter("a != b").selectExpr(symmetric_edges_sql), "edges"
    )
    nodes = (
        docs.selectExpr("doc_id", "doc_id IS NOT NULL AS known", "false AS linked")
        .union(edges.selectExpr("doc_id", "false", "true"))
        .groupBy("doc_id")
        .agg(F.max("known").alias("known"), F.max("linked").alias("linked"))
    )
    nodes = materialize(nodes.filter("known"), "nodes")
    num_docs = nodes.count()
    capacity = num_docs // num_shards + (col("id") < num_docs % num_shards).cast("long")
    capacities = (
        docs.sparkSession.range(num_shards)
        .select("id", capacity)
        .toDF("shard", "capacity")
    )

    initial_assignments = _add_row_numbers(nodes.filter("linked"), 0).selectExpr(
        "doc_id", f"number % {num_shards} AS shard"
    )
    assignments = _propagate_labels(
        materialize(initial_assignments, "placed"), edges, capacities, rounds
    )

    free_slots = _list_free_slots(
        _remaining_capacity(assignments, capacities), num_docs, num_shards
    )
    unlinked = _add_row_numbers(nodes.filter("NOT linked"), 0).join(
        free_slots, "number"
    )
    all_assignments = materialize(
        assignments.union(unlinked.select("doc_id", "shard")), "placed"
    )
    return _add_row_numbers(all_assignments, -1, within=["shard"]).select(
        "doc_id", col("shard").cast("int"), col("number").alias("slot")
    )


def group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the lowest id in its group, forming a star instead of all pairs."""
    members = docs.select("doc_id", col(group_col).alias("group")).dropna()
    group_roots = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    linked = salted_join(
        members, group_roots.filter("n > 1"), ["group"], spread_by=["doc_id"]
    )
    return linked.filter("doc_id != first").select("doc_id", "first")


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacities: DataFrame, rounds: int
) -> DataFrame:
    join_edges = prepare_salted_join(edges, ["neighbour"], spread_by=["doc_id"])
    proposals, idle_rounds = None, 0
    for round_num in range(1, rounds + 1):
        if proposals is None:
            neighbour_shards = join_edges(
                assignments.toDF("neighbour", "target"), "inner"
            )
            proposals = materialize(
                _propose_moves(assignments, neighbour_shards), "wishes"
            )
        # Alternate between moves towards lower ids and all others, so neighbours do not just swap.
        active_moves = proposals.filter(col("to_lower_id") == (round_num % 2 == 1))
        quotas = materialize(
            _compute_move_quotas(
                active_moves, _remaining_capacity(assignments, capacities)
            ),
            "quotas",
        )
        if quotas.isEmpty():
            if (idle_rounds := idle_rounds + 1) == 2:
                break
            continue
        # Number each shard pair's moves from -quota, highest gain first, and accept the negatives.
        start_numbers = quotas.selectExpr("shard", "target", "-quota AS first")
        ranked_moves = _add_row_numbers(
            active_moves,
            round_num,
            within=["shard", "target"],
            by=["change"],
            firsts=start_numbers,
        )
        with_targets = assignments.join(
            ranked_moves.filter("number < 0").select("doc_id", "target"),
            "doc_id",
            "left",
        )
        assignments = materialize(
            with_targets.selectExpr("doc_id", "nvl(target, shard) AS shard"), "placed"
        )
        proposals, idle_rounds = None, 0
    return assignments


def _propose_moves(assignments: DataFrame, neighbour_shards: DataFrame) -> DataFrame:
    """Return moves to a ``target`` shard that reduce the edge cut, with the ``change`` in cuts."""
    link_counts = neighbour_shards.groupBy("doc_id", "target").agg(
        count("*").alias("links"), expr("max(neighbour < doc_id)").alias("to_lower_id")
    )
    local_links = expr("sum(IF(target = shard, links, 0))").alias("at_home")
    best_target = expr(
        "max(struct(links, xxhash64(doc_id, target), target, to_lower_id))"
    ).alias("best")
    return (
        link_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(local_links, best_target)
        .withColumn("change", col("at_home") - col("best.links"))
        .filter("change < 0")
        .select("doc_id", "shard", "best.target", "best.to_lower_id", "change")
    )


def _compute_move_quotas(proposals: DataFrame, free_capacity: DataFrame) -> DataFrame:
    """Compute each shard pair's move quota: swaps plus a share of the target's free capacity."""
    flows = proposals.groupBy("shard", "target").agg(count("*").alias("wanted"))
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    flows = flows.withColumn(
        "returning", F.sum("wanted").over(pair_window) - col("wanted")
    )
    num_swaps = least("wanted", "returning")
    surplus = col("wanted") - num_swaps
    capacity_left = col("room") - _exclusive_running_sum(
        surplus, Window.partitionBy("target").orderBy("shard")
    )
    quota = num_swaps + least(surplus, greatest(capacity_left, lit(0)))
    with_capacity = flows.join(free_capacity.toDF("target", "room"), "target")
    return with_capacity.select("shard", "target", quota.alias("quota")).filter(
        "quota > 0"
    )


def _remaining_capacity(assignments: DataFrame, capacities: DataFrame) -> DataFrame:
    deltas = capacities.union(assignments.select("shard", lit(-1)))
    return deltas.groupBy("shard").agg(F.sum("capacity").alias("room"))


def _list_free_slots(
    free_capacity: DataFrame, num_docs: int, num_shards: int
) -> DataFrame:
    """Return one row per free slot, with its ``shard`` and a contiguous ``number``."""
    free_capacity = free_capacity.withColumn(
        "before", _exclusive_running_sum(col("room"), Window.orderBy("shard"))
    )
    slots = free_capacity.sparkSession.range(num_docs)
    slots = slots.selectExpr(
        f"id % {num_shards} AS shard", f"id DIV {num_shards} AS seat"
    )
    free_slots = slots.join(broadcast(free_capacity), "shard").filter("seat < room")
    return free_slots.selectExpr("before + seat AS number", "shard")


def _add_row_numbers(
    df: DataFrame,
    seed: int,
    within: Sequence[str] = (),
    by: Sequence[str] = (),
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Add a contiguous ``number`` within groups, ordered by ``by`` and then by a hash of the id.

    Numbering starts at 0, or at the group's ``first`` in ``firsts``. To avoid sorting a whole group
    in one task, rows are bucketed by hash and a running sum of bucket counts gives each offset.
    """
    id_hash = uniform(seed, "doc_id")
    bucket_keys = [*within, *by, "lot"]
    df = df.withColumn("lot", floor(id_hash * get_shuffle_partitions(df.sparkSession)))
    offset = _exclusive_running_sum(
        col("count"), Window.partitionBy(*within).orderBy(*by, "lot")
    )
    bucket_offsets = (
        df.groupBy(*bucket_keys).count().select(*bucket_keys, offset.alias("before"))
    )
    if firsts is not None:
        bucket_offsets = bucket_offsets.join(firsts, list(within)).selectExpr(
            *bucket_keys, "first + before AS before"
        )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(id_hash, "doc_id"))
        - 1
    )
    numbered = df.join(bucket_offsets, bucket_keys).withColumn(
        "number", col("before") + index_in_bucket
    )
    return numbered.drop("lot", "before")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
