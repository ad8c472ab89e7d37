"""Cluster similar texts with MinHash LSH. Used for both documents and lines.

1. Exact duplicates collapse into one *variant*, so they add no further cost.
2. Each shared band key takes its lowest owner as the bucket's *leader*. Near-duplicates collide in
   many bands under the same leader, so a text is shuffled once per leader instead of once per band.
3. Each text in an oversized bucket is verified against one central text, its *pivot*. Texts that
   are similar enough form a pre-cluster (``circle``) and need no pairwise comparison.
4. Each bucket is split into blocks of bounded size. Each pair of blocks is a *tile*, and tiles are
   distributed across executors, so skewed buckets are split rather than truncated. Tiles within the
   bucket's largest pre-cluster are skipped, so a large group of near-duplicates takes linear work.
5. Each pair is compared exactly once, in the first band where it collides. Pairs are never
   materialized as rows: a tile returns a link count and a local root for each text.
6. Union-find merges the per-tile trees into connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.llm.minhash import BAND_MASK, Banding, jaccard
from footfall.llm.ragged import (
    Batches,
    Ragged,
    split_batches,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    rebatch_by_group,
)
from footfall.llm.shared_keys import Entries, find_shared_keys
from footfall.llm.union_find import local_roots, union_find
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize

BLOCK_BYTES = 1 << 19

# Per-row overhead added to each text's byte size, which also bounds the row count of a block.
_ROW_BYTES = 512
_PAIRS_PER_STEP = 1 << 13
_MAX_CACHED_TEXTS = 1 << 19
# A text is identified by two independent 64-bit hashes.
_TEXT_KEY = ["fingerprint", "check"]
_VARIANT_COLUMNS = ["copies", "place", "node", "check", "weight"]
_TILE_KEY = ["leader", "low", "high"]
_ALL_BANDS = -1


@dataclass(frozen=True)
class Matcher:
    """Defines the similarity criteria and how candidate pairs are generated and pruned.

    ``shingle`` returns a non-empty row of hashes per text. The shingles for ``chunk_bytes`` of text
    should fit in the CPU cache. The optional ``prune`` takes the signatures and two arrays of row
    indices, and returns the pairs that still need verification.
    """

    shingle: Callable[[pa.Array], Ragged]
    threshold: float
    banding: Banding
    chunk_bytes: int
    prune: (
        Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]] | None
    ) = None

    def band_entries(self, batches: Batches) -> Entries:
        """Yield the band keys of a partition's texts, skipping recently seen duplicates."""
        seen: set[int] = set()
        for chunk in split_batches(batches, "text", self.chunk_bytes):
            owners = chunk["fingerprint"].to_numpy()
            unseen = {
                owner: row
                for row, owner in enumerate(owners.tolist())
                if owner not in seen
            }
            if len(seen) > _MAX_CACHED_TEXTS:
                seen.clear()
            seen.update(unseen)
            if rows := list(unseen.values()):
                signatures = self.banding.signatures(
                    self.shingle(chunk["text"].take(rows))
                )
                keys = self.banding.keys(signatures)
                yield {
                    "key": keys.ravel(),
                    "owner": np.repeat(owners[rows], keys.shape[1]),
                }

    def link_tiles(self, batches: Batches) -> Batches:
        """Yield the root pre-cluster and matching row count for each linked text in a tile."""
        for tiles in rebatch_by_group(batches, _TILE_KEY, self.chunk_bytes):
            shingles = self.shingle(tiles["text"])
            offsets = run_offsets(*(tiles[name].to_numpy() for name in _TILE_KEY))
            tile = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            pairs = np.hstack(
                list(self._candidates(tiles, tile, self.banding.signatures(shingles)))
            )
            left, right = pairs[:, jaccard(shingles, tile, *pairs) >= self.threshold]

            preclusters = tiles["circle"].to_numpy()
            copies = tiles["copies"].to_numpy()
            n_links = np.zeros(len(tiles), np.int64)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = preclusters[local_roots(len(tiles), left, right)]
            trees = {
                "node": tiles["node"],
                "circle": preclusters,
                "root": roots,
                "links": n_links,
            }
            yield pa.record_batch(trees).filter(n_links > 0)

    def _candidates(
        self, tiles: pa.RecordBatch, tile: np.ndarray, signatures: np.ndarray
    ) -> Iterator[np.ndarray]:
        keys = self.banding.keys(signatures)
        bands = tiles["bands"].to_numpy()
        precluster = tiles["circle"].to_numpy()
        block = tiles["block"].to_numpy()
        low = tiles["low"].to_numpy()
        high = tiles["high"].to_numpy()
        # Rows are sorted by tile and block. Pair each row with the later rows of a single-block
        # tile, or with the second block of a two-block tile.
        side = 2 * tile + (block != low)
        starts = np.where(
            low == high, np.arange(len(tile)) + 1, np.searchsorted(side, side + 1)
        )
        pair_counts = np.searchsorted(tile, tile + 1) - starts
        for chunk in slice_by_weight(pair_counts, _PAIRS_PER_STEP):
            left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
            right = concat_ranges(starts[chunk], pair_counts[chunk])
            eligible = ((bands[left] & bands[right]) != 0) & (
                precluster[left] != precluster[right]
            )
            left, right = pairs = np.stack([left, right])[:, eligible]
            first_collision = (keys[left] == keys[right]).argmax(axis=1)
            pairs = pairs[:, ((bands[left] & bands[right]) >> first_collision) & 1 == 1]
            yield np.stack(self.prune(signatures, *pairs)) if self.prune else pairs


def find_similar_texts(
    texts: DataFrame,
    matcher: Matcher,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster ``texts``, which must have a unique, sortable ``place`` and a non-null ``text``.

    Returns each row that has an exact or near-duplicate, with its ``place`` and the ``first`` place
    in its connected component. ``count_links`` adds ``n_links``, the number of other rows that are
    identical or similar to it.

    Texts linked to the same pivot share a component regardless of their pairwise similarity. Link
    counts need a stricter pre-cluster threshold: Jaccard distance obeys the triangle inequality, so
    any two texts within half the maximum distance of a pivot are guaranteed to be linked.
    """
    texts = texts.select("place", "text", xxhash64("text").alias("fingerprint"))
    weight = (octet_length("text") + _ROW_BYTES).alias("weight")
    checksum = xxhash64(weight, "text").alias("check")
    metadata = materialize(
        texts.select("place", "fingerprint", checksum, weight), "outlines"
    )
    memberships = _assign_buckets(texts, matcher)
    variants = _find_variants(metadata, memberships)

    pivot_threshold = (1 + matcher.threshold) / 2 if count_links else matcher.threshold
    pivot_tiles = _assign_tiles(
        _assign_pivots(memberships, variants, block_bytes), block_bytes
    )
    pivot_links = _link_similar_texts(
        texts,
        materialize(pivot_tiles, "trials"),
        replace(matcher, threshold=pivot_threshold),
    )
    preclusters = pivot_links.groupBy("node").agg(F.min("root").alias("circle"))
    variants = materialize(variants.join(preclusters, "node", "left"), "circled")

    tiles = _assign_tiles(
        memberships.join(variants, "fingerprint"), block_bytes, traffic=memberships
    )
    trees = materialize(
        _link_similar_texts(texts, tiles.hint("shuffle_hash"), matcher), "trees"
    )
    clusters = _cluster_variants(variants, trees).hint("shuffle_hash")
    members = salted_join(metadata, clusters, _TEXT_KEY, spread_by=["place"])
    return members.select("place", "first", *(["n_links"] if count_links else []))


def _assign_buckets(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each (fingerprint, leader) pair with a bitmask of the ``bands`` where they collide."""
    collisions = find_shared_keys(
        texts.select("fingerprint", "text"), matcher.band_entries
    )
    collisions = materialize(collisions, "collisions")
    leaders = collisions.groupBy("key").agg(F.min("owner").alias("leader"))
    memberships = (
        salted_join(collisions, leaders, ["key"], spread_by=["owner"])
        .groupBy(col("owner").alias("fingerprint"), "leader")
        .agg(expr(f"bit_or(shiftleft(1L, int(key & {BAND_MASK})))").alias("bands"))
    )
    return materialize(memberships, "seats")


def _find_variants(metadata: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the distinct texts that have duplicates or candidates, each with a ``node`` id.

    On a fingerprint collision, the later text has a different ``check`` and stays unclustered.
    """
    variants = (
        metadata.select("fingerprint", struct("place", "check", "weight").alias("item"))
        .union(memberships.select("fingerprint", lit(None)))
        .groupBy("fingerprint")
        .agg(
            F.min("item").alias("item"),
            count("item").alias("copies"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .select("fingerprint", "item.*", "copies")
    )
    return materialize(
        variants.withColumn("node", monotonically_increasing_id()), "variants"
    )


def _assign_pivots(
    memberships: DataFrame, variants: DataFrame, block_bytes: int
) -> DataFrame:
    """Return memberships that pair each text in a multi-block bucket with only its pivot.

    The original text in a group of near-duplicates collides with more of them, in more bands, than
    any copy does. Each text's pivot is therefore the one with the most collisions in its buckets.
    """
    members = memberships.join(variants, "fingerprint")
    n_blocks = _blocks(F.sum("weight"), count("*"), block_bytes).alias("blocks")
    hot_buckets = members.groupBy("leader").agg(n_blocks).filter("blocks > 1")
    skewed = salted_join(
        members, hot_buckets, ["leader"], spread_by=["node"], traffic=memberships
    )
    collisions = F.sum(bit_count("bands") * col("blocks")).over(
        Window.partitionBy("node")
    )
    rank = struct(collisions.alias("collisions"), *_VARIANT_COLUMNS).alias("rank")
    skewed = materialize(skewed.select("leader", rank), "crowded")

    pivots = skewed.groupBy("leader").agg(F.max("rank").alias("pivot"))
    candidates = salted_join(skewed, pivots, ["leader"], spread_by=["rank.node"])
    assigned = materialize(
        candidates.groupBy("rank").agg(F.max("pivot").alias("pivot")), "pivots"
    )
    # Members share a placeholder pre-cluster id so they are not compared with each other.
    member_rows = assigned.selectExpr("rank.*", "pivot.node AS leader", "-1L AS circle")
    pivot_rows = assigned.selectExpr(
        "pivot.*", "pivot.node AS leader", "NULL AS circle"
    ).distinct()
    return member_rows.union(pivot_rows).withColumn(
        "bands", lit(_ALL_BANDS).cast("long")
    )


def _assign_tiles(
    members: DataFrame, block_bytes: int, traffic: DataFrame | None = None
) -> DataFrame:
    """Assign each variant, keyed by its first ``place``, to a ``block`` in each of its buckets.

    A bucket's largest pre-cluster fills the inner blocks, which are numbered after the outer ones.
    Each block is paired with those numbered below its ``reach``: outer blocks with all blocks, and
    inner blocks with outer blocks only.
    """
    precluster_sizes = members.groupBy("leader", "circle").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    buckets = precluster_sizes.groupBy("leader").agg(
        F.sum("weight").alias("weight"),
        F.sum("n").alias("n"),
        expr("max(struct(weight, n, circle)) FILTER (WHERE circle IS NOT NULL)").alias(
            "core"
        ),
    )
    core_weight = expr("nvl(core.weight, 0)")
    core_count = expr("nvl(core.n, 0)")
    layouts = buckets.select(
        "leader",
        col("core.circle").alias("core"),
        _blocks(core_weight, core_count, block_bytes).alias("inner"),
        _blocks(col("weight") - core_weight, col("n") - core_count, block_bytes).alias(
            "outer"
        ),
    ).filter(col("outer") > 0)

    inner = col("inner")
    outer = col("outer")
    in_core = col("circle") == col("core")
    block = when(in_core, outer + pmod("check", inner)).otherwise(pmod("check", outer))
    assignment = struct(
        "leader",
        "bands",
        coalesce("circle", "node").alias("circle"),
        block.cast("int").alias("block"),
        when(in_core, outer).otherwise(outer + inner).cast("int").alias("reach"),
    )
    return (
        salted_join(members, layouts, ["leader"], spread_by=["node"], traffic=traffic)
        .groupBy("place", "node", "copies")
        .agg(collect_list(assignment).alias("requests"))
    )


def _blocks(total_bytes: Column, n_texts: Column, block_bytes: int) -> Column:
    """Return the number of blocks needed, capped at one per two texts when texts are very long."""
    return least(ceil(total_bytes / block_bytes), ceil(n_texts / 2))


def _link_similar_texts(
    texts: DataFrame, wanted: DataFrame, matcher: Matcher
) -> DataFrame:
    """Shuffle texts to the tiles from :func:`_assign_tiles` and link similar texts in each tile."""
    tiles = (
        texts.select("place", "text")
        .join(wanted, "place")
        .select("node", "copies", "text", inline("requests"))
        .withColumn("other", explode(sequence(lit(0), col("reach") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("reach", "other")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "node")
    )
    return tiles.mapInArrow(
        matcher.link_tiles, "node long, circle long, root long, links long"
    )


def _cluster_variants(variants: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute ``first`` and ``n_links`` per variant, using one union-find node per pre-cluster."""
    variants = variants.withColumn("circle", coalesce("circle", "node"))
    roots = union_find(
        trees.filter("circle != root").select("circle", "root").distinct()
    )
    preclusters = (
        variants.groupBy("circle")
        .agg(F.min("place").alias("place"), F.sum("copies").alias("size"))
        .join(roots.toDF("circle", "root"), "circle", "left")
        .withColumn("root", coalesce("root", "circle"))
    )
    preclusters = materialize(preclusters, "circles")
    representatives = preclusters.groupBy("root").agg(F.min("place").alias("first"))
    preclusters = salted_join(
        preclusters, representatives, ["root"], spread_by=["circle"]
    )
    link_counts = trees.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        salted_join(variants, preclusters.drop("place"), ["circle"], spread_by=["node"])
        .join(link_counts, "node", "left")
        .selectExpr(*_TEXT_KEY, "first", "size - 1 + nvl(links, 0) AS n_links")
    )
