"""Find all candidate sources of a duplicated passage in earlier documents.

One edit cancels the score of several matched words, and a passage's running score never drops
below zero in either direction. A passage therefore starts and ends with a short exact match, a
*seed*, and has few edits in its first and last ``min_words``. This gives three lossless filters:

- A seed can start a passage only if enough of the following seeds occur in earlier documents. Such
  a seed is a *probe*. Passage ends are found the same way, by scanning the documents backwards.
- A source containing that seed must continue with nearly all of the probe's words, in order.
- If both have the same word before the seed, the passage starts earlier, at another probe.

A frequent seed is a hot key with many probes and sources. Those sources go into an inverted index
on the following words, so a probe is compared only with sources that contain a required word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    isnotnull,
    lit,
    shiftrightunsigned,
)

from footfall.llm.chaining import TOLERANCE
from footfall.llm.ragged import (
    Batches,
    Ragged,
    split_batches,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    rebatch_by_group,
)
from footfall.llm.shared_keys import find_duplicate_candidates
from footfall.llm.shingles import GOLDEN_RATIO_64, find_runs, mix64, hash_windows
from footfall.plans.joins import get_shuffle_partitions
from footfall.plans.lineage import materialize

_CHUNK_BYTES = 1 << 19
_FLUSH_BYTES = 8 << 20
_BUCKETS_PER_PARTITION = 8
_BUCKET_BYTES = 1 << 19
_PAIRS_PER_TILE = 1 << 18
_PAIRS_PER_TABLE = 1 << 12
_PROBES_PER_LOOKUP = 1 << 12
# Indexing a seed's sources pays off once its source and probe counts both exceed this.
_HOT_KEY_THRESHOLD = 32
# Shuffle the seeds in several passes to bound disk usage.
_PASSES = 3
# Bloom filter of probe keys. As it saturates, more sources are shuffled unnecessarily.
_BLOOM_FILTER_BITS = 26
_BLOOM_FILTER_SHIFTS = 38, 32, 26

_PACKET_SCHEMA = "slot int, records binary"
_LOCATION_DTYPE = np.dtype([("owner", "<i8"), ("position", "<i4")])
_SEED_DTYPE = np.dtype([("key", "<i8"), *_LOCATION_DTYPE.descr])
_NO_WORD = 0
_LOW_32_MASK = (1 << 32) - 1
_PROBE_COLUMNS = ["doc_id", "position", "step", "key", "record", "resumes"]
_CANDIDATE_COLUMNS = [
    "doc_id",
    "source_id",
    "position",
    "source_position",
    "reach",
    "step",
]


@dataclass(frozen=True)
class PassageConfig:
    """Match thresholds and search settings for duplicated passages. All lengths are in words.

    ``seed_words``, ``gap_cost`` and ``max_gap`` only affect the fast pass for simple copies.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit_run: int = 10
    seed_words: int = 7
    gap_cost: float = 0.05
    max_gap: int = 60

    def __post_init__(self):
        if not (
            0 < self.min_identity < 1 and 0 < 2 * self.seed_words <= self.min_words
        ):
            raise ValueError("need an identity between 0 and 1, and room for two seeds")

    @property
    def edit_cost(self) -> float:
        """Penalty for one edit, measured in matched words."""
        return self.min_identity / (1 - self.min_identity)

    @property
    def sure_words(self) -> int:
        """Length of the exact match guaranteed at both ends of every passage."""
        return min(math.ceil(self.edit_cost - TOLERANCE), self.min_words)

    @property
    def spare_words(self) -> int:
        """Maximum number of a passage's first ``min_words`` that can be missing from its source."""
        return int(self.min_words * (1 - self.min_identity) + TOLERANCE)

    def stretched(self, num_words: int) -> int:
        """Return the maximum number of words that can align with a passage's first ``num_words``."""
        return int(num_words / self.min_identity + TOLERANCE)


def choose_bucket_count(words_df: DataFrame) -> int:
    """Choose the number of shuffle buckets for a corpus.

    Every task sends a packet to every bucket, so the count is capped by the corpus size.
    """
    total_bytes = words_df.agg(F.sum(F.length("words"))).first()[0] or 0
    max_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(words_df.sparkSession)
    return min(total_bytes // _BUCKET_BYTES + 1, max_buckets)


def find_probes(
    words_df: DataFrame, removed_df: DataFrame, rule: PassageConfig, slots: int
) -> DataFrame:
    """Find seeds that can start (``step`` 1) or end (-1) a passage and are not yet fully removed.

    ``removed_df`` holds the ``passages`` found so far per ``doc_id``. A probe's ``position`` is its
    first word in the scan direction, and ``resumes`` is true if the preceding word is removed.
    """
    repeats = []
    for share in range(_PASSES):
        seeds = partial(_emit_seeds, k=rule.sure_words, share=share, slots=slots)
        seeds = _shuffle_packets(words_df.mapInArrow(seeds, _PACKET_SCHEMA))
        locations_df = _shuffle_packets(
            seeds.mapInArrow(
                partial(_emit_repeat_locations, slots=slots), _PACKET_SCHEMA
            )
        )
        repeats.append(
            materialize(
                locations_df.mapInArrow(_marks, "doc_id long, marks binary"), "marks"
            )
        )
    repeats = reduce(DataFrame.union, repeats).groupBy("doc_id")
    repeats = repeats.agg(collect_list("marks").alias("marks"))
    annotated_df = words_df.join(repeats, "doc_id").join(removed_df, "doc_id", "left")
    annotated_df = annotated_df.withColumn("passages", coalesce("passages", array()))
    schema = "doc_id long, position long, step long, key long, record binary, resumes boolean"
    return materialize(
        annotated_df.mapInArrow(partial(_emit_probes, rule=rule), schema), "probes"
    )


def find_candidate_sources(
    words_df: DataFrame,
    probes_df: DataFrame,
    rule: PassageConfig,
    slots: int,
    closest: bool,
) -> DataFrame:
    """Pair each probe with all earlier candidate sources, or only the best one if ``closest``."""
    candidate_dfs = []
    for step in (1, -1):
        step_probes_df = probes_df.filter(col("step") == step)
        bloom_filter = words_df.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(step_probes_df)
        )
        emit_sources = partial(
            _emit_source_contexts,
            rule=rule,
            step=step,
            wanted=bloom_filter,
            slots=slots,
            closest=closest,
        )
        probe_packets_df = step_probes_df.mapInArrow(
            partial(_pack_probes, rule=rule, slots=slots), _PACKET_SCHEMA
        )
        pairs_df = _shuffle_packets(
            words_df.mapInArrow(emit_sources, _PACKET_SCHEMA).union(probe_packets_df)
        ).mapInArrow(
            partial(_match_probes_to_sources, rule=rule, step=step, closest=closest),
            ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS),
        )
        candidate_dfs.append(materialize(pairs_df, "holders"))
        bloom_filter.unpersist()
    return reduce(DataFrame.union, candidate_dfs)


def find_unresolved_probes(
    probes_df: DataFrame, attempted_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Return probes outside the newly removed passages that were attempted or directly follow one."""

    def is_removed(position: Column) -> Column:
        in_passage = exists(
            "passages", lambda passage: position.between(passage.start, passage.end - 1)
        )
        return coalesce(in_passage, lit(False))

    join_keys = ["doc_id", "position", "step"]
    probes_df = probes_df.join(removed_df, "doc_id", "left").filter(
        ~is_removed(col("position"))
    )
    probes_df = probes_df.join(
        attempted_df.select(*join_keys, "source_id"), join_keys, "left"
    )
    follows_removed = is_removed(col("position") - col("step"))
    probes_df = probes_df.filter(follows_removed | isnotnull("source_id"))
    return probes_df.select(
        *join_keys, "key", "record", (follows_removed | col("resumes")).alias("resumes")
    )


def find_passage_starts(
    seed_mask: Ragged, rule: PassageConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the step, candidate start indices and maximum passage lengths for each direction.

    ``seed_mask`` flags the first word of each seed that also occurs in a candidate source.
    """
    k = rule.sure_words
    # Upper bound on the alignment score: without a seed, every k words need at least one edit.
    gains = np.where(seed_mask.values, 1024, -int(1024 * (rule.edit_cost - k + 1) / k))
    regions = _find_candidate_regions(
        seed_mask.with_values(gains), rule.min_words - k + 1
    )
    for step in (1, -1):
        starts, remaining = _find_viable_starts(
            _orient_rows(regions, step), gains, rule.min_words - k + 1
        )
        has_seed = seed_mask.values[starts]
        yield step, starts[has_seed] + (k - 1) * (step < 0), remaining[has_seed] + k - 1


def covered_word_mask(words: Ragged, passages: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by any of their document's passages."""
    doc_offsets = np.repeat(words.offsets[:-1], passages.value_lengths().to_numpy())
    deltas = np.zeros(len(words.values) + 1, np.int64)
    for boundary, delta in (("start", 1), ("end", -1)):
        np.add.at(
            deltas, doc_offsets + passages.flatten().field(boundary).to_numpy(), delta
        )
    return np.cumsum(deltas[:-1]) > 0


def _shuffle_packets(packets_df: DataFrame) -> DataFrame:
    return packets_df.repartition("slot").sortWithinPartitions("slot")


def _buffer_records(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays, flushing at ``_FLUSH_BYTES`` to avoid small packets."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _FLUSH_BYTES:
            yield np.concatenate(buffer).view(chunk.dtype)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer).view(chunk.dtype)


def _pack_records(
    records: np.ndarray, partition_keys: np.ndarray, slots: int
) -> pa.RecordBatch:
    bucket_ids = ((mix64(partition_keys) >> 32) * slots >> 32).astype(
        np.min_scalar_type(slots)
    )
    order = np.argsort(bucket_ids, kind="stable")
    packets = Ragged(records.take(order), run_offsets(bucket_ids[order]))
    bucket_ids = bucket_ids[order[packets.offsets[:-1]]].astype(np.int32)
    return pa.record_batch({"slot": bucket_ids, "records": packets.to_binary()})


def _unpack_records(batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
    for batch in rebatch_by_group(batches, ["slot"], _CHUNK_BYTES):
        yield Ragged.of_bytes(batch["records"], dtype).values


def _build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def _emit_seeds(batches: Batches, k: int, share: int, slots: int) -> Batches:
    """Emit this pass's k-mers. Known repeats get a bit-inverted position and are salted to avoid skew."""

    def generate_seeds() -> Iterator[np.ndarray]:
        for chunk in split_batches(batches, "words", _CHUNK_BYTES):
            kmers = hash_windows(Ragged.of_bytes(chunk["words"], "<u4"), k)
            indices = np.flatnonzero(kmers.values.astype(np.uint16) % _PASSES == share)
            row_idx = kmers.row_numbers()[indices]
            doc_ids = chunk["doc_id"].to_numpy()[row_idx]
            yield _build_records(
                _SEED_DTYPE,
                kmers.values[indices],
                doc_ids,
                indices - kmers.offsets[row_idx],
            )

    for seeds in _buffer_records(generate_seeds()):
        repeat_idx = _find_repeated_seeds(seeds)
        partition_keys = seeds["key"].copy()
        partition_keys[repeat_idx] += seeds["owner"][repeat_idx]
        seeds["position"][repeat_idx] ^= -1
        yield _pack_records(seeds, partition_keys, slots)


def _find_repeated_seeds(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds whose key also occurs in a document with a lower id."""
    keys = np.ascontiguousarray(seeds["key"])
    order = find_duplicate_candidates(keys)
    doc_ids = Ragged(seeds["owner"][order], run_offsets(keys[order]))
    min_doc_ids = np.minimum.reduceat(doc_ids.values, doc_ids.offsets[:-1])
    return order[doc_ids.values > np.repeat(min_doc_ids, doc_ids.lengths)]


def _emit_repeat_locations(batches: Batches, slots: int) -> Batches:
    def generate_locations() -> Iterator[np.ndarray]:
        for seeds in _unpack_records(batches, _SEED_DTYPE):
            is_repeat = seeds["position"] < 0
            is_repeat[_find_repeated_seeds(seeds)] = True
            position = seeds["position"][is_repeat]
            yield _build_records(
                _LOCATION_DTYPE,
                seeds["owner"][is_repeat],
                np.maximum(position, ~position),
            )

    for locations in _buffer_records(generate_locations()):
        yield _pack_records(locations, locations["owner"], slots)


def _marks(batches: Batches) -> Batches:
    for locations in _unpack_records(batches, _LOCATION_DTYPE):
        locations = locations.take(np.argsort(locations["owner"]))
        positions = Ragged(locations["position"], run_offsets(locations["owner"]))
        doc_ids = locations["owner"][positions.offsets[:-1]]
        yield pa.record_batch({"doc_id": doc_ids, "marks": positions.to_binary()})


def _emit_probes(batches: Batches, rule: PassageConfig) -> Batches:
    k = rule.sure_words
    for chunk in split_batches(batches, "words", _CHUNK_BYTES):
        words = Ragged.of_bytes(chunk["words"], "<u4")
        repeat_positions = Ragged.of_bytes(chunk["marks"].flatten(), "<i4")
        doc_offsets = np.repeat(
            words.offsets[:-1], chunk["marks"].value_lengths().to_numpy()
        )
        seed_mask = np.zeros(len(words.values), bool)
        seed_mask[
            np.repeat(doc_offsets, repeat_positions.lengths) + repeat_positions.values
        ] = True
        is_covered = covered_word_mask(words, chunk["passages"])
        covered_cumsum = np.append(0, np.cumsum(is_covered))
        for step, indices, max_lengths in find_passage_starts(
            words.with_values(seed_mask), rule
        ):
            start = indices - (k - 1) * (step < 0)
            has_uncovered = covered_cumsum[start + k] - covered_cumsum[start] < k
            indices = indices[has_uncovered]
            max_lengths = max_lengths[has_uncovered]
            if len(indices):
                probes = _build_contexts(
                    chunk, indices, _hash_kmers(words, k, step)[indices], rule, step
                )
                probes["reach"] = max_lengths
                columns = [
                    probes[name].astype(np.int64) for name in ("owner", "position")
                ]
                columns += [np.full(len(indices), step), probes["key"].copy()]
                columns.append(Ragged(probes, np.arange(len(indices) + 1)).to_binary())
                columns.append(is_covered.take(indices - step, mode="clip"))
                yield pa.record_batch(columns, _PROBE_COLUMNS)


def _orient_rows(rows: Ragged, step: int) -> Ragged:
    return Ragged.of_lengths(rows.values[::step], rows.lengths[::step])


def _running_maximum(rows: Ragged) -> np.ndarray:
    row_bias = rows.row_numbers() * (2 * np.abs(rows.values).max(initial=0) + 1)
    return np.maximum.accumulate(rows.values + row_bias) - row_bias


def _find_candidate_regions(gains: Ragged, min_length: int) -> Ragged:
    """Find runs of positions reachable from both directions without a negative score."""
    is_reachable = np.ones(len(gains.values), bool)
    for step in (1, -1):
        oriented = _orient_rows(gains, step)
        prefix_sums = np.cumsum(oriented.values)
        is_reachable &= (
            prefix_sums
            + _running_maximum(oriented.with_values(oriented.values - prefix_sums))
            >= 0
        )[::step]
    starts, lengths = find_runs(gains.with_values(is_reachable))
    is_long_enough = lengths >= min_length
    return Ragged.of_lengths(
        concat_ranges(starts.values[is_long_enough], lengths[is_long_enough]),
        lengths[is_long_enough],
    )


def _find_viable_starts(
    regions: Ragged, gains: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return viable start positions and the remaining region length at each.

    A start is viable if its score stays non-negative for ``min_length`` positions and peaks there
    or later.
    """
    prefix_sums = np.cumsum(gains[regions.values])
    suffix_max = _running_maximum(_orient_rows(regions.with_values(prefix_sums), -1))[
        ::-1
    ]
    remaining = np.repeat(regions.lengths, regions.lengths) - regions.positions()
    starts = np.flatnonzero(remaining >= min_length)
    is_non_negative = (
        _sliding_minimum(prefix_sums, min_length)[starts]
        >= prefix_sums[starts] - gains[regions.values[starts]]
    )
    starts = starts[
        is_non_negative & (suffix_max[starts + min_length - 1] == suffix_max[starts])
    ]
    return regions.values[starts], remaining[starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each forward window of ``width`` values, truncated at the array's end."""
    window_size = 1
    while window_size < width:
        shift = min(window_size, width - window_size)
        values = np.append(np.minimum(values[:-shift], values[shift:]), values[-shift:])
        window_size += shift
    return values


def _hash_kmers(words: Ragged, k: int, step: int) -> np.ndarray:
    """Hash the k-mer that starts at each word, in the scan direction."""
    padded = np.append(words.values[::step], np.zeros(k - 1, np.uint32))
    return hash_windows(Ragged.of_lengths(padded, [len(padded)]), k).values[::step]


def _context_dtype(rule: PassageConfig) -> np.dtype:
    """Return the dtype of a context: a seed, its preceding word and the word codes from the seed on.

    ``reach`` is the maximum passage length for a probe, and 0 for a source.
    ``run`` is the number of consecutive occurrences of the first word.
    """
    width = rule.stretched(rule.stretched(rule.min_words))
    fields = [
        ("reach", "<i4"),
        ("run", "<i4"),
        ("before", "<u4"),
        ("codes", "<u2", (width,)),
    ]
    return np.dtype(_SEED_DTYPE.descr + fields)


def _build_contexts(
    chunk: pa.RecordBatch,
    indices: np.ndarray,
    keys: np.ndarray,
    rule: PassageConfig,
    step: int,
) -> np.ndarray:
    """Build a :func:`_context_dtype` record for each index with enough words left for a passage."""
    words = Ragged.of_bytes(chunk["words"], "<u4")
    row_idx = np.searchsorted(words.offsets, indices, "right") - 1
    position = indices - words.offsets[row_idx]
    num_before, num_after = (position, words.lengths[row_idx] - 1 - position)[::step]
    prev_words = np.where(
        num_before > 0, words.values.take(indices - step, mode="clip"), _NO_WORD
    )
    dtype = _context_dtype(rule)
    (width,) = dtype["codes"].shape
    padded = np.pad(words.values[::step].astype(np.uint16), (0, width - 1))
    codes = np.lib.stride_tricks.sliding_window_view(padded, width)[::step][indices]
    run_bounds = run_offsets(words.values)
    doc_ids = chunk["doc_id"].to_numpy()[row_idx]
    next_run = np.searchsorted(run_bounds, indices, "right")
    run_lengths = np.minimum(
        (
            run_bounds[next_run] - indices
            if step > 0
            else indices + 1 - run_bounds[next_run - 1]
        ),
        num_after + 1,
    )
    records = _build_records(
        dtype, keys, doc_ids, position, 0, run_lengths, prev_words, codes
    )
    return records.compress(
        num_after + 1 >= rule.min_words * rule.min_identity - TOLERANCE
    )


def _build_bloom_filter(probes_df: DataFrame) -> np.ndarray:
    """Build a fixed-size blocked Bloom filter: each probe key sets a few bits of one 64-bit block."""
    index = shiftrightunsigned("key", 64 - _BLOOM_FILTER_BITS + 6).alias("index")
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    blocks = probes_df.groupBy(index).agg(expr(f"bit_or({bits}) AS bits")).toArrow()
    bloom_filter = np.zeros(1 << _BLOOM_FILTER_BITS - 6, np.int64)
    bloom_filter[blocks["index"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _emit_source_contexts(
    batches: Batches,
    rule: PassageConfig,
    step: int,
    wanted: Broadcast,
    slots: int,
    closest: bool,
) -> Batches:
    def generate_contexts() -> Iterator[np.ndarray]:
        for chunk in split_batches(batches, "words", _CHUNK_BYTES):
            keys = _hash_kmers(
                Ragged.of_bytes(chunk["words"], "<u4"), rule.sure_words, step
            )
            blocks = wanted.value[(keys >> 64 - _BLOOM_FILTER_BITS + 6).view(np.int64)]
            indices = np.flatnonzero(blocks != 0)
            for shift in _BLOOM_FILTER_SHIFTS:
                indices = indices[
                    blocks[indices] >> (keys[indices] >> shift & 63) & 1 != 0
                ]
            if len(indices):
                yield _build_contexts(chunk, indices, keys[indices], rule, step)

    for sources in _buffer_records(generate_contexts()):
        sources = _deduplicate_sources(sources) if closest else sources
        yield _pack_records(sources, sources["key"], slots)


def _deduplicate_sources(sources: np.ndarray) -> np.ndarray:
    """Keep the earliest source per seed context, since a later duplicate is never a better match."""
    context_hashes = (
        _fingerprints(sources, sources["codes"].shape[1]) * GOLDEN_RATIO_64
        + sources["before"]
    )
    order = np.lexsort([sources["position"], sources["owner"], context_hashes])
    return sources.take(order[run_offsets(context_hashes[order])[:-1]])


def _pack_probes(batches: Batches, rule: PassageConfig, slots: int) -> Batches:
    def decode_probes() -> Iterator[np.ndarray]:
        for batch in batches:
            probes = Ragged.of_bytes(
                batch["record"], _context_dtype(rule)
            ).values.copy()
            # Clear the preceding word: a passage that continues from removed text has no earlier probe.
            probes["before"][batch["resumes"].to_numpy(zero_copy_only=False)] = _NO_WORD
            yield probes

    for probes in _buffer_records(decode_probes()):
        yield _pack_records(probes, probes["key"], slots)


def _match_probes_to_sources(
    batches: Batches, rule: PassageConfig, step: int, closest: bool
) -> Batches:
    for records in _unpack_records(batches, _context_dtype(rule)):
        sources, probes = (
            records.compress((records["reach"] > 0) == is_probe) for is_probe in (0, 1)
        )
        sources = _deduplicate_sources(sources) if closest else sources
        sources = sources.take(
            np.lexsort([sources[name] for name in ("position", "owner", "key")])
        )
        for probe, source in _candidates(probes, sources, rule, closest):
            columns = [
                probe["owner"],
                source["owner"],
                probe["position"],
                source["position"],
            ]
            columns += [probe["reach"], np.full(len(probe), step)]
            yield pa.record_batch(
                [column.astype(np.int64) for column in columns], _CANDIDATE_COLUMNS
            )


def _candidates(
    probes: np.ndarray, sources: np.ndarray, rule: PassageConfig, closest: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if closest and len(sources):
        # Fast path: an exact prefix match is always the best source and can be looked up by hash.
        probe_hashes, source_hashes = (
            _fingerprints(records, rule.min_words) for records in (probes, sources)
        )
        unique_hashes, first_idx = np.unique(source_hashes, return_index=True)
        match_idx = first_idx.take(
            np.searchsorted(unique_hashes, probe_hashes), mode="clip"
        )
        is_exact_match = (source_hashes[match_idx] == probe_hashes) & (
            sources["owner"][match_idx] < probes["owner"]
        )
        yield probes.compress(is_exact_match), sources.take(match_idx[is_exact_match])
        probes = probes.compress(~is_exact_match)
    sources = sources.compress(np.isin(sources["key"], probes["key"]))
    codes = np.ascontiguousarray(sources["codes"].T)
    prefix_codes = codes[: rule.stretched(rule.min_words)].astype(np.uint8)
    for probe_idx, source_idx in _find_similar_pairs(probes, sources, rule):
        if closest:
            probe_idx, source_idx, num_missing = _filter_by_lcs(
                probes, prefix_codes, probe_idx, source_idx, rule
            )
            selected = np.lexsort([source_idx, num_missing, probe_idx])[
                run_offsets(probe_idx)[:-1]
            ]
        else:
            tiles = slice_by_weight(np.ones(len(probe_idx), np.int64), _PAIRS_PER_TABLE)
            tiles = (
                _is_alignable(probes, codes, probe_idx[tile], source_idx[tile], rule)
                for tile in tiles
            )
            selected = np.concatenate(list(tiles))
        yield probes.take(probe_idx[selected]), sources.take(source_idx[selected])


def _fingerprints(records: np.ndarray, width: int) -> np.ndarray:
    hashes = records["key"].astype(np.uint64)
    weights = mix64(np.arange(1, width + 1)) | 1
    return hashes + np.einsum("ij,j->i", records["codes"][:, :width], weights)


def _build_sketches(codes: np.ndarray) -> np.ndarray:
    """Build a 256-bit bitset of the low bytes in each row of codes, as a column of four uint64s."""
    sketches = np.empty((4, len(codes)), np.uint64)
    for chunk in slice_by_weight(np.full(len(codes), 256), _CHUNK_BYTES):
        present = np.zeros((len(codes[chunk]), 256), bool)
        present.ravel()[
            (codes[chunk] & 255) + 256 * np.arange(len(present))[:, None]
        ] = True
        sketches[:, chunk] = np.packbits(present, axis=1).view(np.uint64).T
    return sketches


def _find_similar_pairs(
    probes: np.ndarray, sources: np.ndarray, rule: PassageConfig
) -> Iterator[tuple]:
    """Yield tiles of index pairs where an earlier source has the probe's key and most of its words."""
    run_lengths = sources["run"].copy()
    codes = sources["codes"]
    absent_sketches = ~_build_sketches(codes)
    prefix_sketches = _build_sketches(probes["codes"][:, : rule.min_words])
    # A passage must match one of these tail words to reach the minimum length.
    tail_sketches = _build_sketches(
        probes["codes"][:, rule.min_words - 1 : rule.stretched(rule.min_words)]
    )
    # A run of one repeated word is consumed by an equally long run, so it cannot also match the tail.
    is_consumed = np.minimum(run_lengths, rule.min_words - 1)[:, None] > np.arange(
        codes.shape[1]
    )
    source_sketches = np.hstack(
        [~absent_sketches, _build_sketches(np.where(is_consumed, codes[:, -1:], codes))]
    )
    for probe_idx, source_idx in _generate_candidate_pairs(probes, sources, rule):
        num_missing = np.zeros(len(source_idx), np.uint16)
        for required, absent in zip(prefix_sketches, absent_sketches):
            num_missing += np.bitwise_count(required[probe_idx] & absent[source_idx])
        is_similar = num_missing <= rule.spare_words
        probe_idx, source_idx = probe_idx[is_similar], source_idx[is_similar]
        sketch_idx = source_idx + len(sources) * (
            run_lengths[source_idx] <= probes["run"][probe_idx]
        )
        tail_overlap = reduce(
            np.bitwise_or,
            (
                tail[probe_idx] & present[sketch_idx]
                for tail, present in zip(tail_sketches, source_sketches)
            ),
        )
        if tail_overlap.any():
            yield probe_idx[tail_overlap > 0], source_idx[tail_overlap > 0]


def _generate_candidate_pairs(
    probes: np.ndarray, sources: np.ndarray, rule: PassageConfig
) -> Iterator[tuple]:
    """Yield tiles of (probe, earlier source) index pairs to compare, ordered by probe."""
    order = np.lexsort([sources["before"], sources["key"]])
    keys = sources["key"][order]
    doc_ids = sources["owner"][order]
    key_start, key_end = (
        np.searchsorted(keys, probes["key"], side) for side in ("left", "right")
    )
    # Sources with the same preceding word as the probe are contiguous, so skip them as one range.
    source_groups = np.searchsorted(keys, keys) << 32 | sources["before"][order]
    probe_groups = key_start << 32 | probes["before"]
    skip_start, skip_end = (
        np.searchsorted(source_groups, probe_groups, side).clip(key_start, key_end)
        for side in ("left", "right")
    )
    bounds = np.column_stack(
        [
            key_start,
            skip_start,
            np.where(probes["before"] == _NO_WORD, skip_start, skip_end),
            key_end,
        ]
    )
    is_hot = _span_sizes(bounds) > _HOT_KEY_THRESHOLD
    is_hot &= np.bincount(key_start, is_hot)[key_start] > _HOT_KEY_THRESHOLD
    postings = _build_postings(
        sources["codes"], order, np.isin(keys, probes["key"][is_hot])
    )
    for start in range(0, len(probes), _PROBES_PER_LOOKUP):
        chunk_idx = np.arange(start, min(start + _PROBES_PER_LOOKUP, len(probes)))
        cold_idx = chunk_idx[~is_hot[chunk_idx]]
        hot_idx = chunk_idx[is_hot[chunk_idx]]
        row_idx, spans = _look_up(
            probes["codes"][hot_idx], bounds[hot_idx], postings, rule
        )
        span_probe_idx = np.append(cold_idx, hot_idx[row_idx])
        spans = np.vstack([bounds[cold_idx], spans])
        probe_order = np.argsort(span_probe_idx, kind="stable")
        span_probe_idx = span_probe_idx[probe_order]
        spans = spans[probe_order]
        sizes = Ragged(_span_sizes(spans), run_offsets(span_probe_idx))
        for tile in slice_by_weight(sizes.sums(), _PAIRS_PER_TILE):
            tile = slice(sizes.offsets[tile.start], sizes.offsets[tile.stop])
            starts = spans[tile, ::2].ravel()
            ends = spans[tile, 1::2].ravel()
            probe_idx = np.repeat(span_probe_idx[tile], sizes.values[tile])
            source_idx = postings[concat_ranges(starts, ends - starts)] & _LOW_32_MASK
            pairs = (probe_idx << 32 | source_idx)[
                doc_ids[source_idx] < probes["owner"][probe_idx]
            ]
            if len(hot_idx):
                pairs.sort(kind="stable")
                pairs = pairs[run_offsets(pairs)[:-1]]
            yield pairs >> 32, order[pairs & _LOW_32_MASK]


def _span_sizes(spans: np.ndarray) -> np.ndarray:
    """Return the total length of the two (start, end) ranges in each row."""
    return spans[:, 1] - spans[:, 0] + spans[:, 3] - spans[:, 2]


def _extract_terms(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the codes that start a run, and those codes as a posting's high 32 bits."""
    is_run_start = np.ones(codes.shape, bool)
    is_run_start[:, 1:] = codes[:, 1:] != codes[:, :-1]
    return is_run_start, codes[is_run_start].astype(np.int64) + 1 << 32


def _build_postings(
    codes: np.ndarray, order: np.ndarray, is_indexed: np.ndarray
) -> np.ndarray:
    """Build sorted postings: every position in ``order``, then the ``is_indexed`` ones by word."""
    positions = np.flatnonzero(is_indexed)
    postings = [np.arange(len(order))]
    for chunk in slice_by_weight(np.full(len(positions), codes.shape[1]), _CHUNK_BYTES):
        is_run_start, terms = _extract_terms(codes[order[positions[chunk]]])
        postings.append(terms | np.repeat(positions[chunk], is_run_start.sum(axis=1)))
    postings = np.concatenate(postings)
    postings.sort()
    return postings


def _look_up(
    codes: np.ndarray, bounds: np.ndarray, postings: np.ndarray, rule: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe indices and the ``postings`` spans that cover their candidates within ``bounds``.

    A source must contain one of any ``spare_words`` + 1 prefix words, so the rarest ones suffice
    (prefix filtering). It must also contain a tail word. Each probe uses whichever strategy reads
    the fewest postings: a full scan of its sources, the rarest prefix words, or the tail words.
    """
    is_run_start, terms = _extract_terms(codes[:, : rule.stretched(rule.min_words)])
    row_idx = np.nonzero(is_run_start)[0]
    term_idx = np.cumsum(is_run_start).reshape(is_run_start.shape) - 1
    spans = np.searchsorted(postings, terms[:, None] | bounds[row_idx])
    sizes = _span_sizes(spans)
    prefix_idx = term_idx[:, : rule.min_words]
    rarest_idx = (
        np.sort(sizes[prefix_idx] << 32 | prefix_idx)[:, : rule.spare_words + 1]
        & _LOW_32_MASK
    )
    strategy_masks = np.zeros((3, len(row_idx)), bool)
    strategy_masks[1, rarest_idx] = strategy_masks[
        2, term_idx[:, rule.min_words - 1 :]
    ] = True
    costs = [
        np.bincount(row_idx, sizes * selected, len(codes))
        for selected in strategy_masks[1:]
    ]
    best_strategy = np.argmin([_span_sizes(bounds), *costs], axis=0)
    full_scan_idx = np.flatnonzero(best_strategy == 0)
    selected = strategy_masks[best_strategy[row_idx], np.arange(len(row_idx))]
    return np.append(full_scan_idx, row_idx[selected]), np.vstack(
        [bounds[full_scan_idx], spans[selected]]
    )


def _filter_by_lcs(
    probes: np.ndarray,
    codes: np.ndarray,
    probe_idx: np.ndarray,
    source_idx: np.ndarray,
    rule: PassageConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pairs whose prefixes have a long enough common subsequence, with missing-word counts.

    Uses bit-parallel LCS (Hyyrö, 2004): each bit vector has one bit per word of the probe's prefix,
    and a match clears that bit.
    """
    length = min(rule.min_words, 64)
    probe_groups = Ragged(probe_idx, run_offsets(probe_idx))
    unique_probe_idx = probe_idx[probe_groups.offsets[:-1]]
    probe_codes = probes["codes"][unique_probe_idx, :length].astype(np.uint8)
    match_masks = np.zeros(256 * len(probe_codes), np.uint64)
    for bit, column in enumerate(probe_codes.T):
        match_masks[256 * np.arange(len(probe_codes)) + column] |= np.uint64(1 << bit)
    mask_offsets = 256 * probe_groups.row_numbers()
    bit_vectors = ~np.zeros(len(probe_idx), np.uint64)
    for num_words, column in enumerate(codes, 1):
        matches = bit_vectors & match_masks[mask_offsets + column[source_idx]]
        bit_vectors = (bit_vectors + matches) | (bit_vectors - matches)
        prefix_length = rule.stretched(num_words)
        if num_words % 4 == 0 and prefix_length <= length:
            num_matched = np.bitwise_count(~bit_vectors & (1 << prefix_length) - 1)
            valid = np.flatnonzero(
                num_matched >= math.ceil(num_words * rule.min_identity - TOLERANCE)
            )
            mask_offsets = mask_offsets[valid]
            source_idx = source_idx[valid]
            bit_vectors = bit_vectors[valid]
            if not len(valid):
                break
    num_missing = np.bitwise_count(bit_vectors & (1 << length) - 1)
    valid = num_missing <= int(length * (1 - rule.min_identity) + TOLERANCE)
    return (
        unique_probe_idx[mask_offsets[valid] // 256],
        source_idx[valid],
        num_missing[valid],
    )


def _is_alignable(
    probes: np.ndarray,
    codes: np.ndarray,
    probe_idx: np.ndarray,
    source_idx: np.ndarray,
    rule: PassageConfig,
) -> np.ndarray:
    """Flag pairs whose score stays non-negative until a seed ends a passage or the context ends.

    Uses banded dynamic programming. After each probe word, the tables hold the best score and the
    number of consecutive matches leading to it for each source prefix length from ``band_start`` on.
    """
    accepted = np.zeros(len(probe_idx), bool)
    active_idx = np.arange(len(probe_idx))
    band_start = 0
    scores, match_runs = np.zeros((1, len(probe_idx))), np.zeros(
        (1, len(probe_idx)), np.int32
    )
    for num_words in range(1, rule.stretched(rule.min_words) + 1):
        prev_scores = scores
        band_width = len(scores)
        word = probes["codes"][probe_idx[active_idx], num_words - 1]
        is_match = (
            codes[band_start : band_start + band_width].take(
                source_idx[active_idx], axis=1
            )
            == word
        )
        scores = np.full(
            (rule.stretched(num_words) + 1 - band_start, len(active_idx)), -np.inf
        )
        scores[1 : band_width + 1] = prev_scores + np.where(
            is_match, 1, -rule.edit_cost
        )
        scores[:band_width] = np.maximum(
            scores[:band_width], prev_scores - rule.edit_cost
        )
        gap_penalties = rule.edit_cost * np.arange(len(scores))[:, None]
        scores = np.maximum.accumulate(scores + gap_penalties) - gap_penalties
        match_runs, prev_match_runs = np.zeros(scores.shape, np.int32), match_runs
        match_runs[1 : band_width + 1] = (prev_match_runs + 1) * is_match
        is_viable = scores >= -TOLERANCE
        scores[~is_viable] = -np.inf
        if num_words >= rule.min_words:
            accepted[active_idx] = (is_viable & (match_runs >= rule.sure_words)).any(
                axis=0
            )
        is_active, band_shift = (
            is_viable.any(axis=0) & ~accepted[active_idx],
            int(num_words * rule.min_identity) - band_start,
        )
        scores, match_runs = (
            table[band_shift:].compress(is_active, axis=1)
            for table in (scores, match_runs)
        )
        active_idx = active_idx[is_active]
        band_start = band_start + band_shift
        if not len(active_idx):
            break
    accepted[active_idx] = True
    return accepted
