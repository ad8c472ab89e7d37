"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    when,
)

from footfall.llm.corpus import identified, exclude_documents
from footfall.llm.positional_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)
from footfall.plans.lineage import materialize


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Measure benchmark overlap for each document in a materialized :func:`build_index` result.

    Each benchmark item is split into n-grams of ``window`` words; a shorter item forms one n-gram.
    A document word is a hit if it falls within an exact match of any n-gram. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the sorted matching ``item_ids``, ``contaminated`` (there are hits and
    they cover at least ``min_percent`` of the words), and ``n_near``, which also counts matches
    with up to ``slop`` inserted words to indicate near duplicates.

    Null and empty texts have no words in either input. Duplicate items are counted once. Items
    with a null ID still produce hits but are omitted from ``item_ids``. Other columns are ignored.
    """
    matches_df = find_phrases(index, _build_benchmark_windows(benchmark, window), slop)
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_newly_covered_words(condition: Column) -> Column:
        prev_max_end = F.max(when(condition, col("end"))).over(preceding_window)
        return when(
            condition, greatest(col("end") - greatest("start", prev_max_end), lit(0))
        )

    hits_df = (
        matches_df.withColumns(
            {
                "hit": count_newly_covered_words(col("exact")),
                "near": count_newly_covered_words(lit(True)),
            }
        )
        .groupBy("doc_id")
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            expr("sort_array(collect_set(IF(exact, item_id, NULL)))").alias("item_ids"),
        )
    )
    doc_stats_df = (
        document_lengths(index)
        .join(hits_df, "doc_id", "left")
        .fillna(0, ["n_hit", "n_near"])
    )
    return doc_stats_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "nvl(item_ids, array()) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated",
        "n_near",
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Build an index in the shared checkpoint directory and run :func:`measure_contamination`.

    Texts are never truncated. Rows with a null ID are dropped, and the rest are deduplicated by
    ID. An empty corpus produces no rows, and an empty benchmark produces no hits.
    """
    return measure_contamination(
        materialize(build_index(docs), "postings"), benchmark, **options
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    docs = identified(docs)
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    items_df = benchmark.select("item_id", extract_terms(col("text")).alias("words"))
    start_positions = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    exploded_df = items_df.withColumn("start", explode(start_positions))
    return exploded_df.select(
        "item_id", F.slice("words", col("start"), width).alias("terms")
    )
