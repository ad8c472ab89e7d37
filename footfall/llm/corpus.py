"""Corpus input tables and shared helpers for identifying, deduplicating and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    md5,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from footfall.plans.bounded import is_small
from footfall.plans.lineage import materialize
from footfall.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")

# Words are delimited by ASCII whitespace unless an operator specifies otherwise.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def identified(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, as required by cross-document operators.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is kept, with
    the other columns as tie-breakers. Only the ID column is scanned unless duplicates exist. If
    the duplicate IDs are few enough to broadcast, only their rows are shuffled and rewritten.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids_df.count():
        return docs
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated")
    if not is_small(duplicate_ids_df):
        return _deduplicate_by_id(docs)
    join_condition = docs["doc_id"] == duplicate_ids_df["doc_id"]
    duplicate_ids_df = broadcast(duplicate_ids_df)
    deduplicated_df = _deduplicate_by_id(
        docs.join(duplicate_ids_df, join_condition, "left_semi")
    )
    return docs.join(duplicate_ids_df, join_condition, "left_anti").union(
        deduplicated_df
    )


def keep_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``doc_id`` is in ``selected_df``, preserving all columns."""
    ids_df = selected_df.select(col("doc_id").alias("id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["id"], "left_semi")


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``rejected_df``, preserving all columns.

    Intended for filters that keep most rows. The IDs are materialized first so Spark knows their
    size. It broadcasts a small set to avoid shuffling the text, and shuffles for a large one.
    """
    ids_df = materialize(rejected_df.select(col("doc_id").alias("id")), "rejected")
    return docs.join(ids_df, docs["doc_id"] == ids_df["id"], "left_anti")


def digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest used as a grouping key for identical texts."""
    return unhex(md5(text))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    rows_df = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    return materialize(
        rows_df.groupBy("doc_id").agg(max_row).select("row.*"), "identified"
    )
