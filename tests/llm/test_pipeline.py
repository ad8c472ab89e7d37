"""Test the output of each pipeline stage on edge-case rows and sample data."""

from itertools import accumulate

import pytest

import corpus_pipeline
from footfall.llm.token_files import read_tokens
from footfall.plans.bounded import create_local_dataframe
from footfall.plans.lineage import materialize
from tests.llm.corpora import (
    TextGenerator,
    documents,
    read_sample_table,
    with_edge_case_rows,
)


@pytest.mark.filterwarnings("ignore:the targets are still missed")
def test_stages_drop_expected_rows_and_preserve_columns(spark, tmp_path):
    generator = TextGenerator(12)
    clean_texts = [generator.prose(generator.random.randint(3, 9)) for _ in range(200)]
    # Deliberately corrupt these texts so they fail the quality filter.
    corrupted_texts = [generator.prose(4).replace(" ", "$$$ ") for _ in range(30)]
    question = generator.words(25)
    injected_texts = [
        clean_texts[0],
        generator.edited(clean_texts[1], 1),
        f"{generator.prose(4)} {question}.",
    ]
    docs_df = documents(
        spark, with_edge_case_rows([*clean_texts, *corrupted_texts, *injected_texts])
    )
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_local_dataframe(
        spark, [(1, question)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
    high_quality_ids, deduplicated_ids, decontaminated_ids, sampled_ids, _ = (
        set(ids) & set(range(233)) for ids in ids_by_stage
    )
    assert high_quality_ids == {*range(200), 230, 231, 232}
    assert deduplicated_ids == {*range(200), 232}
    assert decontaminated_ids == set(range(200))
    assert set() < sampled_ids < decontaminated_ids
    assert (
        sorted(ids_by_stage[4])
        == sorted(ids_by_stage[3])
        == sorted(set(ids_by_stage[3]))
    )


def test_stages_handle_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sample_dir).collect() == []


def test_runs_end_to_end_on_sample_data(spark, sample_dir, tmp_path):
    manifest = sorted(corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect())
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    low_quality_ids = {
        row["doc_id"]
        for row in read_sample_table(sample_dir, "labels")
        if row["quality"] == 0
    }
    assert (
        len({texts[row.doc_id] for row in manifest})
        == len(manifest)
        > 0.25 * len(texts)
    )
    assert sum(row.doc_id in low_quality_ids for row in manifest) <= 0.05 * len(
        low_quality_ids
    )
    assert [row.start for row in manifest] == [
        0,
        *accumulate(row.n_tokens for row in manifest),
    ][:-1]
    assert read_tokens(spark, str(tmp_path)).count() == len(manifest)
