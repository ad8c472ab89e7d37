"""Reports that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length

from footfall.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    digest,
    identified,
    select_texts,
)
from footfall.llm.decontamination import find_contamination
from footfall.llm.jaccard_join import jaccard_join
from footfall.llm.line_dedup import dedup_lines
from footfall.llm.mixing import compute_mixture, profile_documents
from footfall.llm.pii import find_personal_data
from footfall.llm.pii_candidates import BASE_KINDS
from footfall.llm.quality_classifier import MIN_SCORE, score_quality
from footfall.llm.quality_rules import evaluate_quality
from footfall.llm.sharding import assign_shards, group_links
from footfall.llm.substring_dedup import dedup_passages
from footfall.llm.token_files import read_tokens, write_tokens
from footfall.plans.lineage import materialize, new_checkpoint_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report the round-trip result for each document."""
    return write_and_verify(
        DOCUMENTS.read(spark, data_dir), new_checkpoint_path(spark, "tokens")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate class and links at 0.8 Jaccard similarity on 5-grams."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return dedup_passages(DOCUMENTS.read(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with balanced row counts, co-locating exact duplicates."""
    doc_metadata = identified(select_texts(DOCUMENTS.read(spark, data_dir))).select(
        "doc_id",
        (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        digest("text").alias("digest"),
    )
    doc_metadata = materialize(doc_metadata, "outlines")
    assignments = assign_shards(
        doc_metadata, group_links(doc_metadata, "digest"), SHARDS
    )
    return doc_metadata.join(assignments, "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    scores = score_quality(
        DOCUMENTS.read(spark, data_dir), trusted_documents(spark, data_dir)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability and outcome.

    The sample targets half of all tokens, rebalanced by source, language and topic.
    """
    return compute_mixture(profile_documents(DOCUMENTS.read(spark, data_dir)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base span counts and digest, and all spans as ``kind:start:end``."""

    def format_spans_sql(column: str) -> str:
        return f"concat_ws(',', transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    pii_df = find_personal_data(DOCUMENTS.read(spark, data_dir))
    return pii_df.withColumn("base", expr("filter(spans, s -> s.base)")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in benchmark 13-grams and a digest of the matched items."""
    contamination_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS array<string>))), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics and the result of the quality rules' weighted vote."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "probability", "objections"]
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", *metric_columns, *result_columns
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled as good, excluding the 20% held out for evaluation."""
    return LABELS.read(spark, data_dir).filter((col("quality") == 1) & ~_is_held_out())


def write_and_verify(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    write_tokens(docs, output_dir)
    return read_tokens(docs.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
