"""Document self-join on Jaccard similarity of word n-grams, with Bayesian pruning.

High-recall LSH banding produces many candidate pairs far below the threshold. Following
BayesLSH-Lite (Satuluri and Parthasarathy, 2012), their MinHash values are compared in batches,
a pair is pruned once it is very unlikely to reach the threshold, and the rest are verified
exactly. There are no false positives, and the false negative rate is a few in a million at the
threshold itself and far lower above it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from footfall.llm.corpus import identified, exclude_documents, select_texts
from footfall.llm.minhash import Banding
from footfall.llm.ragged import Ragged
from footfall.llm.shingles import shingles, word_hashes
from footfall.llm.similarity import BLOCK_BYTES, Matcher, find_similar_texts

_MAX_BANDS = 48
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class BayesianPruning:
    """Prunes pairs whose posterior probability of reaching ``threshold`` is below ``tolerance``."""

    threshold: float
    tolerance: float
    step: int = 32

    def __call__(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int64)
        for start in range(0, signatures.shape[1], self.step):
            batch = signatures[:, start : start + self.step]
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            posteriors = chance_to_reach(self.threshold, start + batch.shape[1])
            keep_mask = posteriors[matches] >= self.tolerance
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


@cache
def chance_to_reach(threshold: float, compared: int) -> np.ndarray:
    """Return P(similarity >= threshold) for 0, 1, ... matches among ``compared`` MinHash values.

    With a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior. Its upper tail
    equals the binomial CDF at m for n + 1 trials with success probability ``threshold``.
    """
    trials, p_fail = compared + 1, 1 - threshold
    pmf = [
        math.comb(trials, m) * threshold**m * p_fail ** (trials - m)
        for m in range(trials)
    ]
    return np.cumsum(pmf)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    tolerance: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its cluster (``class_id``) and link count (``n_links``).

    Two documents are linked if their sets of ``ngram``-word shingles have a similarity of at least
    ``threshold``, which includes exact duplicates. A cluster is a connected component, identified
    by its lowest ``doc_id``. ``tolerance`` is both the maximum false negative rate of banding and
    the posterior cutoff for pruning.

    Words are split on ASCII whitespace, and A-Z are case-insensitive. A text shorter than ``ngram``
    words is one shingle, so null, empty and blank texts form one cluster. Texts are not truncated.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    docs = identified(select_texts(docs))
    matcher = word_matcher(threshold, ngram, tolerance)
    matches = find_similar_texts(
        docs.toDF("place", "text"), matcher, block_bytes, count_links=True
    )
    return docs.join(
        matches.withColumnRenamed("place", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("first", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **options
) -> DataFrame:
    """Keep the lowest-id document in each :func:`jaccard_join` cluster, with all its columns.

    Links are not counted here, which avoids most comparisons within a large cluster.
    """
    docs = identified(docs)
    matches = find_similar_texts(
        select_texts(docs).toDF("place", "text"), word_matcher(**options), block_bytes
    )
    return exclude_documents(
        docs, matches.filter("place != first").selectExpr("place AS doc_id")
    )


def word_matcher(
    threshold: float = 0.8, ngram: int = 5, tolerance: float = 1e-6
) -> Matcher:
    """Build the matcher (shingling, banding and pruning) used by :func:`jaccard_join`."""
    return Matcher(
        partial(_word_shingles, width=ngram),
        threshold,
        Banding.for_recall(threshold, tolerance, _MAX_BANDS),
        _CHUNK_BYTES,
        BayesianPruning(threshold, tolerance),
    )


def _word_shingles(column: pa.Array, width: int) -> Ragged:
    return shingles(word_hashes(column), width)
