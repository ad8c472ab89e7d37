"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from footfall.llm import reports
from footfall.llm.line_dedup import dedup_lines
from footfall.llm.minhash import BinnedBanding
from footfall.llm.ragged import Ragged
from footfall.llm.shingles import mix64
from tests.llm.corpora import (
    TextGenerator,
    get_texts_by_id,
    find_connected_components,
    documents,
    get_ngrams,
    read_sample_table,
    find_similar_pairs,
    with_edge_case_rows,
)


def brute_force(texts):
    shingle_sets = {
        (doc_id, line_number): get_ngrams(line.strip(" \t\r").lower(), 5)
        for doc_id, text in texts.items()
        for line_number, line in enumerate(text.split("\n"))
        if line.strip()
    }
    components = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, 0.8)
    )
    duplicates = {
        line_id
        for line_id, component_id in components.items()
        if line_id != component_id
    }
    for doc_id, text in texts.items():
        lines = text.split("\n")
        removed = [
            line_number
            for line_number in range(len(lines))
            if (doc_id, line_number) in duplicates
        ]
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, len(lines), len(removed), removed, deduplicated_text


def test_keeps_one_line_per_connected_component(spark, with_settings):
    generator = TextGenerator(3)
    boilerplate = generator.words(20)
    edit_chain = [generator.words(40)]
    for _ in range(39):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    texts = [
        f"Home\n{generator.prose(1)}\n\n{boilerplate} page {i}\n{edit_chain[i]}\n HOME \r"
        for i in generator.random.sample(range(40), 40)
    ]
    rows = with_edge_case_rows([*texts, texts[0], "Home", "Hom"])
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            map(tuple, dedup_lines(documents(spark, rows), block_bytes=8_000).collect())
        )
    assert actual == list(brute_force(get_texts_by_id(rows)))
    assert sum(boilerplate in text for *_, text in actual) == 1


@pytest.mark.parametrize("size", [9, 45, 270])
def test_lsh_recall_at_threshold_for_short_and_long_lines(size):
    starts = np.repeat(1_000 * np.arange(5_000), 2) + np.tile([0, size // 9], 5_000)
    hashes = mix64((starts[:, None] + np.arange(size)).ravel())
    banding = BinnedBanding.for_recall(0.8, 1e-3, 24)
    keys = banding.keys(
        banding.signatures(Ragged.of_lengths(hashes, np.full(10_000, size)))
    )
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() > 0.997
    assert not (keys[2::2] == keys[1:-1:2]).any()


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_report_removes_duplicates_and_keeps_most_distinct_lines(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    input_lines = [line for doc in docs for line in doc["text"].split("\n")]
    actual = reports.deduplicated_lines(spark, sample_dir).collect()
    output_lines = [
        line for row in actual for line in row.text.split("\n") if line.strip()
    ]
    assert len(output_lines) == len(set(output_lines)) > 0.9 * len(set(input_lines))
    assert sum(row.n_lines for row in actual) == len(input_lines)
