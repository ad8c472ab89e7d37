"""Corpus-wide removal of duplicate and near-duplicate lines, such as menus, notices and footers."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    split,
    struct,
)

from footfall.llm.corpus import WORD_PATTERN, identified, select_texts
from footfall.llm.jaccard_join import BayesianPruning
from footfall.llm.minhash import BinnedBanding
from footfall.llm.ragged import Ragged
from footfall.llm.shingles import code_points, shingles
from footfall.llm.similarity import BLOCK_BYTES, Matcher, find_similar_texts

_MAX_BANDS = 24
_CHUNK_BYTES = 1 << 16


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    miss_rate: float = 1e-3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first per cluster by ``doc_id``, then line number.

    Lines are linked if their sets of ``shingle_chars``-character shingles have a Jaccard similarity
    of at least ``threshold``, ignoring case and surrounding whitespace; a shorter line is one
    shingle. MinHash banding generates candidates, with a false negative rate of about ``miss_rate``
    at the threshold. Candidates that are not pruned by signature are verified exactly, and
    union-find merges the links into clusters. Exact duplicates need no banding.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based) and the
    remaining ``text``. Blank lines are kept, null text is treated as empty, and a document with
    every line removed is returned with empty text. Lines are not truncated. Rows with a null id
    are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    docs = identified(select_texts(docs))
    lines = (
        docs.select("doc_id", posexplode(split("text", "\n")).alias("line", "text"))
        .filter((F.ascii("text") > ord(" ")) | col("text").rlike(WORD_PATTERN))
        .select(struct("doc_id", "line").alias("place"), "text")
    )
    matcher = Matcher(
        partial(_character_shingles, width=shingle_chars),
        threshold,
        BinnedBanding.for_recall(threshold, miss_rate, _MAX_BANDS),
        _CHUNK_BYTES,
        BayesianPruning(threshold, miss_rate**2),
    )
    duplicates = (
        find_similar_texts(lines, matcher, block_bytes)
        .filter("place != first")
        .groupBy("place.doc_id")
        .agg(sort_array(collect_list("place.line")).alias("removed_lines"))
    )
    annotated_docs = docs.join(
        duplicates.hint("shuffle_hash"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        r"split(text, '\n') AS lines",
        "nvl(removed_lines, array()) AS removed_lines",
    )
    kept_indices_sql = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    return annotated_docs.selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        rf"concat_ws('\n', transform({kept_indices_sql}, line -> lines[line])) AS text",
    )


def _character_shingles(lines: pa.Array, width: int) -> Ragged:
    return shingles(code_points(pc.utf8_lower(pc.ascii_trim_whitespace(lines))), width)
