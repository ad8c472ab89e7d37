"""A positional inverted index of a corpus, as a Spark table, with phrase and proximity search.

The index is partitioned by document, as in search engines: a *segment* is a few megabytes of text,
and a row holds one term's positions within one segment. This avoids a shuffle when building
postings, bounds posting list length even for frequent terms, and keeps each search group small.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from footfall.llm.corpus import identified, select_texts
from footfall.llm.ragged import (
    Batches,
    Ragged,
    split_batches,
    run_offsets,
    slice_by_weight,
)
from footfall.llm.shingles import find_runs
from footfall.plans.bounded import broadcast_if_small
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize

SEGMENT_BYTES = 8 << 20
PHRASES_PER_BLOCK = 200_000

# Terms are runs of digits, letters and non-ASCII characters, after lowercasing A-Z.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.arange(256) >= 128
_IS_TERM_BYTE[list((string.digits + string.ascii_lowercase).encode())] = True

# Real terms are never empty, so the empty term is reserved for a segment's document offsets.
_BOUNDARY_TERM = ""
_POSTINGS_SCHEMA = (
    "segment long, term string, count long, positions array<int>, doc_ids array<long>"
)
_MATCHES_SCHEMA = "doc_id long, item_id long, start long, end long, exact boolean"
_CANDIDATES_PER_STEP = 1 << 18
_POSITION_SENTINEL = 1 << 30


def extract_terms(text: Column) -> Column:
    """Tokenize text the same way as the index. Null text yields an empty array."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(_TERM_PATTERN), 0)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build postings for the full text of every document. Persist the result before searching it.

    Null and empty texts are indexed as documents without terms. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.
    """
    return identified(select_texts(docs)).mapInArrow(
        partial(_build_postings, size=segment_bytes), _POSTINGS_SCHEMA
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``n_words`` for each indexed ``doc_id``."""
    boundaries = index.filter(col("term") == _BOUNDARY_TERM)
    exploded = boundaries.select(
        "positions", posexplode("doc_ids").alias("at", "doc_id")
    )
    return exploded.selectExpr(
        "doc_id", "bigint(positions[at + 1] - positions[at]) AS n_words"
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_size: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Search the index for ``phrases``, given as rows of ``item_id`` (long) and ``terms`` (array).

    A proximity match has the terms in order with up to ``slop`` other words among them. Returns
    ``doc_id``, ``item_id``, ``start``, ``end`` (word positions, end exclusive) and whether the
    match is ``exact``. An item's overlapping matches are mostly merged into one row.

    Each phrase is routed only to the segments that contain its rarest term. Phrases are searched in
    blocks of about ``block_size``, so there is no limit on their number.
    """
    phrases = phrases.select(col("item_id").cast("long"), "terms").filter(
        "size(terms) > 0"
    )
    num_blocks = max(math.ceil(phrases.count() / block_size), 1)
    block = pmod(xxhash64("item_id", "terms"), lit(num_blocks))
    phrases = materialize(phrases.distinct().withColumn("block", block), "phrases")
    phrase_terms = phrases.withColumn("term", explode(array_distinct("terms")))
    query_terms = phrases.select(
        "block", explode(array_append("terms", _BOUNDARY_TERM)).alias("term")
    )
    postings = index.join(
        broadcast_if_small(materialize(query_terms.distinct(), "terms")), "term"
    )

    term_segments = materialize(
        postings.select("block", "term", "segment", "count"), "located"
    )
    frequencies = term_segments.groupBy("block", "term").agg(
        F.sum("count").alias("frequency")
    )
    # A term missing from the corpus has a null frequency, so it sorts first and matches no segment.
    rarest_terms = (
        salted_join(
            phrase_terms, frequencies, ["block", "term"], "left", spread_by=["terms"]
        )
        .groupBy("block", "item_id", "terms")
        .agg(F.min(struct("frequency", "term"))["term"].alias("term"))
    )
    rarest_terms = broadcast_if_small(materialize(rarest_terms, "rarest"))
    queries = term_segments.join(rarest_terms, ["block", "term"]).select(
        "segment", "block", "item_id", "terms"
    )

    def search_group(segment_postings: pa.Table, segment_queries: pa.Table) -> pa.Table:
        return _search_segment(segment_postings, segment_queries, slop)

    cogrouped = postings.groupBy("segment", "block").cogroup(
        queries.groupBy("segment", "block")
    )
    return cogrouped.applyInArrow(search_group, _MATCHES_SCHEMA)


def _build_postings(batches: Batches, size: int) -> Batches:
    for chunk in split_batches(batches, "text", size):
        text_bytes = Ragged.of_bytes(pc.ascii_lower(chunk["text"]))
        term_mask = _IS_TERM_BYTE[text_bytes.values]
        starts, lengths = find_runs(text_bytes.with_values(term_mask))
        words = (
            Ragged.of_lengths(text_bytes.values[term_mask], lengths)
            .to_binary()
            .dictionary_encode()
        )
        term_ids = words.indices.to_numpy()
        sorted_keys = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        )

        counts = np.append(len(starts.offsets), np.bincount(term_ids))
        positions = np.append(starts.offsets, sorted_keys).astype(np.int32)
        doc_ids = chunk["doc_id"].to_numpy()
        terms = pa.concat_arrays(
            [pa.array([_BOUNDARY_TERM]), words.dictionary.cast(pa.string())]
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(terms), doc_ids[0]),
                "term": terms,
                "count": counts,
                "positions": Ragged.of_lengths(positions, counts).to_lists(),
                "doc_ids": Ragged(
                    doc_ids, np.append(0, [len(doc_ids)] * len(terms))
                ).to_lists(),
            }
        )


def _search_segment(postings: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    terms = postings["term"].combine_chunks()
    posting_lists = Ragged.of_lists(postings["positions"].combine_chunks())
    boundary_row = terms.index(_BOUNDARY_TERM).as_py()
    boundaries = posting_lists[boundary_row]
    doc_ids = postings["doc_ids"][boundary_row].values.to_numpy()

    query_terms = queries["terms"].combine_chunks()
    term_ids = (
        pc.index_in(query_terms.flatten(), terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    phrases = Ragged.of_lengths(term_ids, query_terms.value_lengths().to_numpy())
    candidate_rows = np.flatnonzero(phrases.with_values(term_ids < 0).sums() == 0)
    phrases = phrases.take(candidate_rows)
    item_ids = (
        queries["item_id"]
        .combine_chunks()
        .take(candidate_rows)
        .dictionary_encode("encode")
    )

    matches = [np.empty((3, 0), np.int64)]
    for phrase_idx, start, end in _intersect_postings(posting_lists, phrases, slop):
        within_doc = end <= boundaries[np.searchsorted(boundaries, start, "right")]
        label = 2 * item_ids.indices.to_numpy()[phrase_idx] + (
            end - start == phrases.lengths[phrase_idx]
        )
        matches.append(_merge_overlaps(np.stack([label, start, end])[:, within_doc]))
    label, start, end = _merge_overlaps(np.hstack(matches))
    doc_idx = np.searchsorted(boundaries, start, "right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "item_id": item_ids.dictionary.take(label // 2),
            "start": start - boundaries[doc_idx],
            "end": end - boundaries[doc_idx],
            "exact": label % 2 == 1,
        }
    )


def _intersect_postings(
    posting_lists: Ragged, phrases: Ragged, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield phrase indices, starts and ends of matches. Phrase values index ``posting_lists``."""
    # Pack all posting lists into one sorted array between two sentinels to vectorise the search.
    keys = np.concatenate(
        [
            [-1 << 62],
            posting_lists.row_numbers() << 32 | posting_lists.values,
            [1 << 62],
        ]
    )
    rarest_first = np.lexsort(
        (posting_lists.lengths[phrases.values], phrases.row_numbers())
    )
    phrase_starts = phrases.offsets[:-1]
    lengths = phrases.lengths
    pivots = rarest_first[phrase_starts]
    max_length = lengths.max(initial=0)

    def seek_position(
        term_idx: np.ndarray, position: np.ndarray, step: int = 0
    ) -> np.ndarray:
        base = phrases.values[term_idx] << 32
        return (keys[np.searchsorted(keys, base + position) + step] - base).clip(
            -_POSITION_SENTINEL, 2 * _POSITION_SENTINEL
        )

    for chunk in slice_by_weight(
        posting_lists.lengths[phrases.values[pivots]], _CANDIDATES_PER_STEP
    ):
        occurrences = posting_lists.take(phrases.values[pivots[chunk]])
        phrase_idx = chunk.start + occurrences.row_numbers()
        pivot_pos = occurrences.values.astype(np.int64)
        for rank in range(1, max_length):
            term_idx = rarest_first[
                phrase_starts[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            offset = term_idx - pivots[phrase_idx]
            min_pos = pivot_pos + offset - slop * (offset < 0)
            in_range = seek_position(term_idx, min_pos) <= min_pos + slop
            phrase_idx = phrase_idx[in_range]
            pivot_pos = pivot_pos[in_range]

        # Every term is near its expected position. Scan outwards from the pivot to check the order.
        first_pos = pivot_pos.copy()
        last_pos = pivot_pos.copy()
        for step in range(1, max_length):
            left = pivots[phrase_idx] - step
            right = pivots[phrase_idx] + step
            has_term = left >= phrase_starts[phrase_idx]
            first_pos[has_term] = seek_position(
                left[has_term], first_pos[has_term], step=-1
            )
            has_term = right < phrase_starts[phrase_idx] + lengths[phrase_idx]
            last_pos[has_term] = seek_position(right[has_term], last_pos[has_term] + 1)
        within_slop = last_pos - first_pos < lengths[phrase_idx] + slop
        yield phrase_idx[within_slop], first_pos[within_slop], last_pos[within_slop] + 1


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each label, given as rows of labels, starts and ends."""
    label, start, end = spans[:, np.lexsort(spans[::-1])]
    max_end = np.maximum.accumulate(label << 32 | end)
    is_new_span = (label << 32 | start) >= np.append(0, max_end)[:-1]
    offsets = run_offsets(np.cumsum(is_new_span))
    return np.stack(
        [
            label[offsets[:-1]],
            start[offsets[:-1]],
            max_end[offsets[1:] - 1] & 0xFFFFFFFF,
        ]
    )
