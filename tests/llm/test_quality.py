"""Test the quality classifier and quality rules against held-out labels and reference counts."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from footfall.llm import reports
from footfall.llm.label_model import LabelModel
from footfall.llm.quality_classifier import fit_quality_model, score_quality
from footfall.llm.quality_rules import evaluate_quality, compute_text_metrics
from footfall.llm.text_features import text_features
from tests.compare import get_executed_plan
from tests.llm.corpora import (
    TextGenerator,
    documents,
    read_sample_table,
    with_edge_case_rows,
)


def read_quality_labels(data_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_sample_table(data_dir, "labels")
    }


def make_mixed_quality_corpus(count, junk_every):
    """Generate prose, corrupting texts whose index modulo `junk_every` is 1 in one of three ways."""
    generator, texts = TextGenerator(6), []
    for i in range(count):
        text = generator.prose(generator.random.randint(3, 8))
        uppercase_text = text.upper().replace(" ", "!! ")
        corrupted_variants = (
            text.replace(" ", "### "),
            uppercase_text,
            text.replace(" ", " | "),
        )
        texts.append(
            generator.random.choice(corrupted_variants) if i % junk_every == 1 else text
        )
    return texts


def compute_reference_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_classifier_recall_on_held_out_labels(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = read_quality_labels(data_dir)
    rows = reports.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


@pytest.mark.parametrize(("junk_every", "prior"), [(2, 0.5), (10, 0.9), (1, 1.0)])
def test_learns_prior_and_classes_from_positive_labels_only(spark, junk_every, prior):
    docs_df = documents(spark, enumerate(make_mixed_quality_corpus(600, junk_every)))
    features_df = docs_df.select(
        "doc_id", text_features(col("text")).alias("features")
    ).checkpoint()
    model = fit_quality_model(
        features_df, docs_df.filter("doc_id % 4 = 0"), sample_rows=400
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    scores = features_df.select("doc_id", model.score(col("features"))).collect()
    assert (
        sum((score < 0.3) == (doc_id % junk_every == 1) for doc_id, score in scores)
        >= 595
    )


def test_classifier_scores_all_edge_case_rows(spark):
    rows = with_edge_case_rows(make_mixed_quality_corpus(60, 5))
    docs_df = documents(spark, rows)
    scores = score_quality(docs_df, docs_df.filter("doc_id % 5 = 0")).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[-1] == dict(scores)[-2]
    assert {
        row.score for row in score_quality(docs_df, docs_df.limit(0)).collect()
    } == {0.5}


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(docs_df, docs_df).collect()
        == evaluate_quality(docs_df).collect()
        == []
    )


def test_label_model_em_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55, 0.5])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = true_labels[:, None] * np.where(rng.random((50_000, 6)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.9
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.prior, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    model_accuracy = np.mean((model.posterior(votes) > 0.5) == (true_labels > 0))
    assert (
        model_accuracy > np.mean((votes.sum(axis=1) >= 0) == (true_labels > 0)) + 0.05
    )


def test_rule_counts_match_reference_on_edge_cases(spark):
    edge_case_texts = [
        "a a a a",
        "a b c x a b c",
        "a b\na b\n\n\na b \n \n ",
        "<🙂>\x0b$\x0c\x1c",
        "a b",
    ]
    rows = with_edge_case_rows([*edge_case_texts, *make_mixed_quality_corpus(40, 4)])
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = evaluate_quality(documents(spark, rows)).select(columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, *compute_reference_counts(text)) for i, text in rows
    )


def test_single_rule_violation_does_not_reject_high_quality_document(spark):
    repeated_lines_text = TextGenerator(8).prose(8).replace("\n", "\nOnce more.\n")
    docs_df = documents(
        spark, enumerate([*make_mixed_quality_corpus(300, 5), repeated_lines_text])
    )
    actual = sorted(evaluate_quality(docs_df).collect())
    assert [row.kept for row in actual] == [doc_id % 5 != 1 for doc_id in range(301)]
    assert actual[-1].objections == ["repeated_lines"]


def test_text_metrics_avoid_python_udfs_and_split_each_text_once(spark, sample_dir):
    plan = get_executed_plan(
        compute_text_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == plan.count("regexp_replace") == 1


def test_rules_match_reference_counts_and_labels_on_sample_data(
    spark, large_sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_table(large_sample_dir, "documents")
    }
    labels = read_quality_labels(large_sample_dir)
    rows = reports.quality_verdicts(spark, large_sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: compute_reference_counts(t) for i, t in texts.items()
    }
    assert not any(row.kept for row in rows if row.base_failed)
    for label in (0, 1):
        predictions = [
            row.kept
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.99 * len(predictions) > 0
