"""Remove passages that are exact or near-duplicates of text in an earlier document.

This applies the approach of sequence aligners such as minimap2 (Li, 2018) to words:

1. *Seed.* Extract each document's minimizers, about a quarter of its k-mers. A seed shared by
   several documents is joined only to its first occurrence, so the anchor count is linear in the
   corpus size rather than quadratic in the number of copies of a passage.
2. *Chain.* Chain the anchors between a document and a source in order, with gap costs.
3. *Align.* Fetch only the words around each chain from both documents and align them.
4. *Search.* The fast pass above handles simple copies. It misses those with edits in their
   minimizers, and those whose seeds first occur in fragments of the passage. The remaining text is
   therefore seeded with every k-mer, with k small enough for ``min_identity``, and matched against
   all earlier documents containing the seed (see :mod:`footfall.llm.passage_search`). A seed is
   aligned with its closest source first, and with the others only if that does not remove it, so
   each copy of a frequent passage needs just one alignment.
"""

from __future__ import annotations

from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from footfall.llm.chaining import (
    Match,
    align,
    chains,
    longest_common_subsequence,
    extend,
    find_best_segments,
)
from footfall.llm.corpus import identified, select_texts
from footfall.llm.passage_search import (
    PassageConfig,
    covered_word_mask,
    find_candidate_sources,
    find_probes,
    find_passage_starts,
    choose_bucket_count,
    find_unresolved_probes,
)
from footfall.llm.ragged import (
    Batches,
    Ragged,
    split_batches,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from footfall.llm.shared_keys import Entries, find_shared_keys
from footfall.llm.shingles import find_runs, is_space, hash_windows, word_hashes
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize

_CHUNK_BYTES = 1 << 20
_PAIR_KEY = ["doc_id", "source_id"]
_SPAN_FIELDS = [*_PAIR_KEY, "start", "end", "source_start", "source_end"]
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_FIELDS)


def find_repeated_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find every passage that duplicates one in a document with a lower id.

    Returns ``doc_id`` with ``start`` and ``end``, ``source_id`` with ``source_start`` and
    ``source_end`` (zero-based word positions, end-exclusive), and the alignment's ``identity``.
    Passages may overlap. Nulls and duplicate ids are handled as in :func:`dedup_passages`.
    """
    return _find_passages(identified(select_texts(docs)), rule)


def dedup_passages(docs: DataFrame, rule: PassageConfig = PassageConfig()) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping first occurrences.

    Returns ``doc_id``, ``n_words``, ``n_removed_words``, the removed ``passages``, ``n_copied``
    (passages removed elsewhere that have this document as their source) and the remaining ``text``.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Repeats within a document
    are kept. Null text is treated as empty, and long texts are never truncated. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    docs = identified(select_texts(docs))
    matches = _find_passages(docs, rule)
    passage = struct("start", "end", "source_id", "identity")
    removed = matches.groupBy("doc_id").agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    copy_counts = matches.groupBy(col("source_id").alias("doc_id")).count()
    annotated = docs.join(removed, "doc_id", "left").join(copy_counts, "doc_id", "left")
    annotated = annotated.selectExpr(
        "doc_id",
        "nvl(passages, array()) AS passages",
        "nvl(count, 0) AS n_copied",
        "text",
    )
    schema = f"""doc_id long, n_words long, n_removed_words long,
        passages {removed.schema["passages"].dataType.simpleString()}, n_copied long, text string"""
    return annotated.mapInArrow(_remove_covered_words, schema)


def _find_passages(docs: DataFrame, rule: PassageConfig) -> DataFrame:
    words = materialize(
        docs.mapInArrow(_encode_words, "doc_id long, words binary"), "words"
    )
    plain_copies = _find_plain_copies(words, rule)
    n_buckets = choose_bucket_count(words)
    probes = find_probes(words, _group_by_document(plain_copies), rule, n_buckets)
    closest = find_candidate_sources(words, probes, rule, n_buckets, closest=True)
    matches = _extend_candidates(closest, words, rule, thorough=False)

    probes = materialize(
        find_unresolved_probes(probes, closest, _group_by_document(matches)), "probes"
    )
    if not probes.isEmpty():
        other_sources = find_candidate_sources(
            words, probes, rule, n_buckets, closest=False
        )
        matches = matches.union(
            _extend_candidates(other_sources, words, rule, thorough=True)
        )
    return plain_copies.union(materialize(_drop_nested_passages(matches), "searched"))


def _find_plain_copies(words: DataFrame, rule: PassageConfig) -> DataFrame:
    seeds = find_shared_keys(
        words, partial(_minimizers, k=rule.seed_words), ("position",)
    )
    seeds = materialize(seeds, "seeds")
    chain_schema = f"{_SPAN_SCHEMA}, matches array<array<long>>"
    chained = _find_anchors(seeds).mapInArrow(
        partial(_chain_anchors, rule=rule), chain_schema
    )
    aligned = _attach_excerpts(
        materialize(chained, "chains"), words, rule.max_gap
    ).mapInArrow(partial(_align_chains, rule=rule), f"{_SPAN_SCHEMA}, identity double")
    return materialize(aligned, "aligned")


def _extend_candidates(
    candidates: DataFrame, words: DataFrame, rule: PassageConfig, thorough: bool
) -> DataFrame:
    """Extend each (probe, source) candidate into a passage, following the probe's direction."""
    max_lengths = {"": col("reach"), "source_": ceil(col("reach") / rule.min_identity)}
    for side, max_len in max_lengths.items():
        pos = col(f"{side}position")
        is_forward = col("step") > 0
        start = when(is_forward, pos).otherwise(pos + 1 - max_len)
        candidates = candidates.withColumns(
            {f"{side}start": start, f"{side}end": start + max_len}
        )
    pairs = candidates.groupBy(*_PAIR_KEY).agg(
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
        collect_list(array("step", "position", "source_position", "reach")).alias(
            "probes"
        ),
    )
    excerpts = _attach_excerpts(materialize(pairs, "pairs"), words, 0).repartition(
        "doc_id"
    )
    extended = excerpts.sortWithinPartitions(*_PAIR_KEY).mapInArrow(
        partial(_extend_probes, rule=rule, thorough=thorough),
        f"{_SPAN_SCHEMA}, identity double",
    )
    return materialize(extended, "extended")


def _group_by_document(passages: DataFrame) -> DataFrame:
    spans = collect_list(struct("start", "end")).alias("passages")
    return passages.groupBy("doc_id").agg(spans)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the lowest ``source_id``."""
    order = (
        "start",
        desc("end"),
        "source_id",
        desc("identity"),
        "source_start",
        "source_end",
    )
    window = (
        Window.partitionBy("doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = passages.withColumn("reached", F.max("end").over(window))
    return passages.filter("reached IS NULL OR end > reached").drop("reached")


def _find_anchors(seeds: DataFrame) -> DataFrame:
    """Join seeds to first occurrences in earlier documents, sorted for :func:`_merge_anchors`."""
    earliest = seeds.groupBy("key").agg(
        F.min(struct("owner", "position")).alias("first")
    )
    return (
        salted_join(seeds, earliest, ["key"], spread_by=["owner"])
        .filter("owner != first.owner")
        .select("owner", "first.owner", "position", "first.position")
        .toDF(*_PAIR_KEY, "position", "source_position")
        .repartition(*_PAIR_KEY)
        .sortWithinPartitions(*_PAIR_KEY, "position")
    )


def _attach_excerpts(
    spans: DataFrame, words: DataFrame, context_words: int
) -> DataFrame:
    """Attach document and source excerpts to each span, to avoid shuffling long sources in full."""

    def build_excerpt(side: str) -> dict:
        start = greatest(col(f"{side}start") - context_words, lit(0))
        n_words = col(f"{side}end") + context_words - start
        excerpt = substr(
            col("words"), (4 * start + 1).cast("int"), (4 * n_words).cast("int")
        )
        return {f"{side}first": start, f"{side}excerpt": excerpt}

    sources = words.withColumnRenamed("doc_id", "source_id")
    spans = salted_join(spans, sources, ["source_id"], spread_by=["doc_id"])
    spans = spans.withColumns(build_excerpt("source_")).drop("words")
    return spans.join(words, "doc_id").withColumns(build_excerpt("")).drop("words")


def _minimizers(batches: Batches, k: int) -> Entries:
    """Yield the lowest-hash k-mer in each window of k k-mers, leaving no gaps between seeds."""
    for chunk in split_batches(batches, "words", _CHUNK_BYTES):
        kmers = hash_windows(Ragged.of_bytes(chunk["words"], "<u4"), k)
        starts = concat_ranges(kmers.offsets[:-1], np.maximum(kmers.lengths - k + 1, 0))
        if len(starts):
            min_offsets = _sliding_argmin(kmers.values, k)
            is_minimizer = np.zeros(len(kmers.values), bool)
            is_minimizer[starts + min_offsets[starts]] = True
            yield _seed_entries(chunk, kmers, is_minimizer)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of each window's first minimum, computed column-wise for speed."""
    columns = np.lib.stride_tricks.sliding_window_view(values, width).T
    minima = reduce(np.minimum, columns)
    pending = np.ones(len(minima), bool)
    offsets = np.zeros(len(minima), np.min_scalar_type(width))
    for column in columns[:-1]:
        pending &= column != minima
        offsets += pending
    return offsets


def _seed_entries(chunk: pa.RecordBatch, hashes: Ragged, is_seed: np.ndarray) -> dict:
    indices = np.flatnonzero(is_seed)
    counts = np.diff(np.searchsorted(indices, hashes.offsets))
    return {
        "key": hashes.values[indices].view(np.int64),
        "owner": np.repeat(chunk["doc_id"].to_numpy(), counts),
        "position": indices - np.repeat(hashes.offsets[:-1], counts),
    }


def _merge_anchors(anchors: pa.RecordBatch, k: int) -> np.ndarray:
    """Merge contiguous anchors on the same diagonal into ``(doc_id, source_id, *Match)`` rows.

    A match covers all the words in its seeds, except those overlapping the start of the next match.
    """
    doc, source, position, source_position = (
        column.to_numpy() for column in anchors.columns
    )
    segment_ids = np.cumsum(np.diff(position, prepend=0) > k)
    offsets = run_offsets(doc, source, position - source_position, segment_ids)
    first, last = offsets[:-1], offsets[1:] - 1
    match_cols = [column[first] for column in (doc, source, position, source_position)]
    lengths = position[last] - position[first] + k
    same_pair = (np.diff(match_cols[0]) == 0) & (np.diff(match_cols[1]) == 0)
    for start_delta in map(np.diff, match_cols[2:]):
        overlaps = same_pair & (start_delta > (position[last] - position[first])[:-1])
        lengths[:-1] = np.where(
            overlaps, np.minimum(lengths[:-1], start_delta), lengths[:-1]
        )
    return np.column_stack([*match_cols, lengths])


def _chain_anchors(batches: Batches, rule: PassageConfig) -> Batches:
    # A chain must span two seeds. Shorter ones are common phrases or are left to the search step.
    min_chain_words = 2 * rule.seed_words
    for anchors in rebatch_by_group(batches, _PAIR_KEY, _CHUNK_BYTES):
        runs = _merge_anchors(anchors, rule.seed_words)
        pairs = Ragged(runs, run_offsets(runs[:, 0], runs[:, 1]))
        rows = []
        for pair_idx in range(len(pairs)):
            ids = pairs[pair_idx][0, :2].tolist()
            matches = list(map(Match._make, pairs[pair_idx][:, 2:].tolist()))
            for chain in chains(matches, rule.gap_cost, rule.max_gap):
                first, last = chain[0], chain[-1]
                if last.end - first.start >= min_chain_words:
                    span = first.start, last.end, first.source_start, last.source_end
                    rows.append((*ids, *span, list(map(list, chain))))
        yield from _as_batch(rows, [*_SPAN_FIELDS, "matches"])


def _align_chains(batches: Batches, rule: PassageConfig) -> Batches:
    for chunk in split_batches(batches, "excerpt", _CHUNK_BYTES):
        rows = []
        for row in chunk.to_pylist():
            doc_offset, src_offset = row["first"], row["source_first"]
            excerpts = (
                np.frombuffer(row[f"{side}excerpt"], "<u4") for side in ("", "source_")
            )
            chain = [
                Match(i - doc_offset, j - src_offset, length)
                for i, j, length in row["matches"]
            ]
            path = align(*(excerpt.tolist() for excerpt in excerpts), chain)
            for first, last, identity in find_best_segments(
                path, rule.min_identity, rule.max_edit_run
            ):
                if last.end - first.start >= rule.min_words:
                    doc_span = doc_offset + first.start, doc_offset + last.end
                    src_span = (
                        src_offset + first.source_start,
                        src_offset + last.source_end,
                    )
                    rows.append(
                        (
                            row["doc_id"],
                            row["source_id"],
                            *doc_span,
                            *src_span,
                            identity,
                        )
                    )
        yield from _as_batch(rows, [*_SPAN_FIELDS, "identity"])


def _extend_probes(batches: Batches, rule: PassageConfig, thorough: bool) -> Batches:
    """Extend probes into passages. Unless ``thorough``, skip those starting in a known passage."""
    doc_id, spans, lookahead = (
        None,
        [],
        rule.stretched(rule.min_words) + rule.sure_words,
    )
    src_lookahead = rule.stretched(lookahead)
    for chunk in split_batches(batches, "excerpt", _CHUNK_BYTES):
        rows = []
        probes = _select_viable_probes(chunk, rule)
        nonempty = np.flatnonzero(probes.lengths)
        for index, row in zip(
            nonempty, chunk.drop_columns("probes").take(nonempty).to_pylist()
        ):
            if row["doc_id"] != doc_id:
                doc_id, spans = row["doc_id"], []
            words, source = (
                memoryview(row[f"{x}excerpt"]).cast("I") for x in ("", "source_")
            )
            for step, pos, src_pos, max_len in probes[index].tolist():
                low, high = _directed_span(pos, step, max_len if thorough else 1)
                if any(start <= low and high <= end for start, end in spans):
                    continue
                query = words[pos - row["first"] :: step][:max_len]
                ref = source[src_pos - row["source_first"] :: step]
                if not _can_extend(
                    query[:lookahead].tobytes(), ref[:src_lookahead].tobytes(), rule
                ):
                    continue
                length, src_length, identity = extend(
                    query, ref, rule.edit_cost, rule.max_edit_run
                )
                if length >= rule.min_words:
                    spans.append(_directed_span(pos, step, length))
                    src_span = _directed_span(src_pos, step, src_length)
                    rows.append(
                        (doc_id, row["source_id"], *spans[-1], *src_span, identity)
                    )
        yield from _as_batch(rows, [*_SPAN_FIELDS, "identity"])


@lru_cache(maxsize=4096)
def _can_extend(words: bytes, source: bytes, rule: PassageConfig) -> bool:
    """Return whether a valid passage could end within this prefix or extend beyond it."""
    query, ref = (memoryview(side).cast("I").tolist() for side in (words, source))
    mismatches = (i for i, (a, b) in enumerate(zip(query, ref)) if a != b)
    n_exact = next(mismatches, min(len(query), len(ref)))
    k = rule.sure_words
    if n_exact >= rule.min_words:
        return True
    end_seed_starts = range(max(n_exact, rule.min_words - k), len(query) - k + 1)
    if any(
        source.find(words[4 * i : 4 * (i + k)], 4 * n_exact) >= 0
        for i in end_seed_starts
    ):
        return True
    n_matched = n_exact + len(
        list(longest_common_subsequence(query[n_exact:], ref[n_exact:]))
    )
    return rule.stretched(n_matched) >= len(query)


def _select_viable_probes(chunk: pa.RecordBatch, rule: PassageConfig) -> Ragged:
    """Return each row's probes that are supported by seeds in its source, longest reach first."""
    excerpts = [
        Ragged.of_bytes(chunk[f"{side}excerpt"], "<u4") for side in ("", "source_")
    ]
    words = excerpts[0]
    seeds = [hash_windows(excerpt, rule.sure_words) for excerpt in excerpts]
    query, ref = (
        hashes.values.view(np.int64) + hashes.row_numbers() for hashes in seeds
    )
    is_hit = np.zeros(len(words.values), bool)
    is_hit[concat_ranges(words.offsets[:-1], seeds[0].lengths)] = pc.is_in(
        query, pa.array(ref)
    )
    probes = chunk["probes"].flatten().flatten().to_numpy().reshape(-1, 4).copy()
    row_ids = np.repeat(
        np.arange(len(chunk)), chunk["probes"].value_lengths().to_numpy()
    )
    positions = (words.offsets[:-1] - chunk["first"].to_numpy())[row_ids] + probes[:, 1]
    for step, starts, lengths in find_passage_starts(words.with_values(is_hit), rule):
        max_lengths = np.zeros(len(is_hit), np.int64)
        max_lengths[starts] = lengths
        same_step = probes[:, 0] == step
        probes[same_step, 3] = np.minimum(
            probes[same_step, 3], max_lengths[positions[same_step]]
        )
    order = np.lexsort([*probes.T[:3], -probes[:, 3], row_ids])
    order = order[probes[order, 3] > 0]
    return Ragged.of_lengths(
        probes[order], np.bincount(row_ids[order], minlength=len(chunk))
    )


def _directed_span(pos: int, step: int, length: int) -> tuple[int, int]:
    return (pos, pos + length) if step > 0 else (pos + 1 - length, pos + 1)


def _encode_words(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        words = word_hashes(chunk["text"])
        encoded = words.with_values(words.values.astype("<u4")).to_binary()
        yield pa.record_batch({"doc_id": chunk["doc_id"], "words": encoded})


def _remove_covered_words(batches: Batches) -> Batches:
    """Remove each word covered by a passage, along with its trailing whitespace."""
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        raw = Ragged.of_bytes(chunk["text"])
        starts, _ = find_runs(raw.with_values(~is_space(raw.values)))
        covered = covered_word_mask(starts, chunk["passages"])
        text_ends = np.repeat(raw.offsets[1:], starts.lengths)
        ends = np.minimum(np.append(starts.values, len(raw.values))[1:], text_ends)
        mask = np.ones(len(raw.values), bool)
        mask[concat_ranges(starts.values[covered], (ends - starts.values)[covered])] = (
            False
        )
        text = Ragged.of_lengths(
            raw.values[mask], raw.with_values(mask).sums()
        ).to_binary()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": starts.lengths,
                "n_removed_words": starts.with_values(covered).sums(),
                "passages": chunk["passages"],
                "n_copied": chunk["n_copied"],
                "text": text.cast(pa.string()),
            }
        )


def _as_batch(rows: list[tuple], column_names: list[str]) -> Batches:
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), column_names)
