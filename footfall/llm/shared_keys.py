"""Find the keys shared by multiple owners in a dataset where most keys are unique.

Band keys and seeds outnumber documents by orders of magnitude, and nearly all have no match. One
row per key would dominate the job's cost, so keys are shuffled as packed arrays and only the shared
ones are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.ragged import Batches, Ragged, run_offsets, rebatch_by_group
from footfall.llm.shingles import mix64
from footfall.plans.joins import get_shuffle_partitions

Entries = Iterator[dict[str, np.ndarray]]

# Each task buffers enough entries to fill one packet per bucket, clamped to the flush limits.
_ENTRIES_PER_PACKET = 128
_FLUSH_LIMITS = 1 << 18, 1 << 22
_BYTES_PER_SORT = 1 << 19
# Tasks sort one hash bucket (``slot``) at a time to avoid holding a whole partition in memory.
_BUCKETS_PER_PARTITION = 8


def find_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[Batches], Entries],
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return the entries whose ``key`` has more than one distinct ``owner``.

    ``extract_entries`` converts a partition's batches into arrays named ``key`` (well-mixed 64-bit
    hashes), ``owner`` (longs) and each of ``extra_cols`` (ints). Hot keys are salted to avoid skew:
    once a task knows a key is shared, it routes one entry by key and salts the rest by owner.
    ``df`` must come from a stored table, so that a retried task reads rows in the same order.
    """
    fields = {"key": "<i8", "owner": "<i8"} | dict.fromkeys(extra_cols, "<i4")
    record_dtype = np.dtype([*fields.items(), ("shared", "?")])
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    flush_size = int(np.clip(_ENTRIES_PER_PACKET * n_buckets, *_FLUSH_LIMITS))

    def pack_entries(batches: Batches) -> Batches:
        for columns in _buffer_entries(extract_entries(batches), flush_size):
            is_shared, salt_indices = _find_shared(columns["key"], columns["owner"])
            shuffle_keys = columns["key"].view(np.uint64).copy()
            shuffle_keys[salt_indices] ^= mix64(columns["owner"][salt_indices])
            bucket_ids, order = _sort_with_indices(
                (shuffle_keys >> 32) * n_buckets >> 32
            )
            records = np.empty(len(order), record_dtype)
            for name, values in (columns | {"shared": is_shared}).items():
                records[name] = values[order]
            packets = Ragged(records, run_offsets(bucket_ids))
            bucket_ids = bucket_ids[packets.offsets[:-1]].astype(np.int32)
            yield pa.record_batch({"slot": bucket_ids, "records": packets.to_binary()})

    def unpack_shared(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, ["slot"], _BYTES_PER_SORT):
            records = Ragged.of_bytes(batch["records"], record_dtype).values
            is_shared, _ = _find_shared(
                records["key"], records["owner"], records["shared"]
            )
            yield pa.record_batch({name: records[name][is_shared] for name in fields})

    schema = ", ".join(
        ["key long", "owner long", *(f"{name} int" for name in extra_cols)]
    )
    packed = df.mapInArrow(pack_entries, "slot int, records binary")
    return (
        packed.repartition("slot")
        .sortWithinPartitions("slot")
        .mapInArrow(unpack_shared, schema)
    )


def find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate keys, sorted by key. May include false positives."""
    # Comparing prefixes rules out nearly all entries, so only the rest need a full comparison.
    prefixes, order = _sort_with_indices(keys.view(np.uint64) >> len(keys).bit_length())
    same_prefix = prefixes[1:] == prefixes[:-1]
    candidates = order[np.append(same_prefix, False) | np.append(False, same_prefix)]
    return candidates[np.argsort(keys[candidates], kind="stable")]


def _buffer_entries(entries: Entries, size: int) -> Entries:
    buffer, count = [], 0
    for columns in entries:
        buffer.append(columns)
        count += len(columns["key"])
        if count >= size:
            yield _concat_entries(buffer)
            buffer, count = [], 0
    if count:
        yield _concat_entries(buffer)


def _concat_entries(chunks: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _find_shared(
    keys: np.ndarray, owners: np.ndarray, known_shared: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the entries with shared keys, and their indices except the first per key."""
    is_shared = (
        np.zeros(len(keys), bool) if known_shared is None else known_shared.copy()
    )
    indices = find_duplicate_candidates(keys)
    runs = Ragged(indices, run_offsets(keys[indices]))
    is_repeat = runs.positions() > 0
    confirmed = is_shared[indices] | (
        is_repeat & (owners[indices] != np.roll(owners[indices], 1))
    )
    is_shared[indices] = np.repeat(runs.with_values(confirmed).sums() > 0, runs.lengths)
    return is_shared, indices[is_repeat & is_shared[indices]]


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and their original indices. Bit-packing them is faster than argsort."""
    index_bits = len(values).bit_length()
    packed = np.sort(values << index_bits | np.arange(len(values), dtype=np.uint64))
    return packed >> index_bits, (packed & (1 << index_bits) - 1).view(np.int64)
