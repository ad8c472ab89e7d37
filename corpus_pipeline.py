"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage reads the full output of the previous stage, which is checkpointed to Parquet, so losing
an executor recomputes at most part of one stage. All stages except the last preserve the input
schema, including extra columns. Null text is treated as empty, and empty input produces empty
output. The first stage evaluates each row independently; the others drop rows with a null
``doc_id`` and deduplicate by ``doc_id``.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall import build_session
from footfall.llm.corpus import BENCHMARK, DOCUMENTS
from footfall.llm.decontamination import decontaminate
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.mixing import sample_mixture
from footfall.llm.quality_classifier import drop_low_quality
from footfall.llm.reports import trusted_documents, write_and_verify
from footfall.plans.lineage import materialize, new_checkpoint_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the positive-unlabelled quality classifier."""
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def keep_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the distribution by source, language and topic."""
    return sample_mixture(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files and return a manifest of each document's location, length and checksum."""
    return write_and_verify(docs, token_dir or new_checkpoint_path(spark, "tokens"))


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", keep_mixture),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token manifest.

    Token files are written to the new directory ``token_dir``, or to the shared checkpoint
    directory by default.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, token_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("token_dir", help="new folder for the token files")
    args = parser.parse_args()
    manifest_df = run(build_session(), args.data_dir, args.token_dir)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
