"""Test raking against a NumPy reference and target margins, and sampling against its probabilities."""

from collections import Counter

import numpy as np
import pytest

from footfall.llm import reports
from footfall.llm.mixing import MARGINS, compute_mixture, profile_documents
from tests.llm.corpora import get_texts_by_id, documents, with_edge_case_rows

WEIGHTS = {
    "source": {"crawl": 2, "books": 1, None: 1},
    "lang": {"en": 1, "fr": 1},
    "topic": {"a": 3, "b": 2},
}


@pytest.fixture(scope="module")
def profiles(spark):
    """Return document profiles with correlated margins, skewed towards one source."""
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'crawl' WHEN id % 10 < 8 THEN 'books' END AS source",
        "IF(pmod(hash(id, 1), 10) < IF(id % 10 < 6, 7, 4), 'en', 'fr') AS lang",
        "IF(pmod(hash(id, 2), 10) < IF(id % 10 < 8, 4, 6), 'a', 'b') AS topic",
        "pmod(hash(id), 200) AS n_tokens",
    )


def count_tokens_by(rows, margin, weight_col=None):
    totals = Counter()
    for row in rows:
        totals[row[margin]] += row.n_tokens * (row[weight_col] if weight_col else 1)
    return totals


def test_raking_satisfies_all_target_margins(profiles):
    rows = compute_mixture(profiles, 0.2, WEIGHTS).collect()
    tokens = np.array([row.n_tokens for row in rows])
    targets = [
        (
            np.array([row[margin] == value for row in rows]),
            weight / sum(weights.values()),
        )
        for margin, weights in WEIGHTS.items()
        for value, weight in weights.items()
    ]
    expected = np.ones(len(rows))
    budget = 0.2 * tokens.sum()
    for mask, share in targets * 50:
        expected[mask] *= share * budget / (expected * tokens)[mask].sum()
    assert [row.probability for row in rows] == pytest.approx(expected, rel=2e-3)
    sampled_tokens = tokens * [row.selected for row in rows]
    for mask, share in targets:
        assert sampled_tokens[mask].sum() == pytest.approx(share * budget, rel=0.1)


def test_fully_samples_undersized_category_and_excludes_unlisted_category(profiles):
    rows = compute_mixture(
        profiles, 0.5, {"source": {"crawl": 1, "books": 9}}, margins=["source"]
    ).collect()
    available = count_tokens_by(rows, "source")
    allocated = count_tokens_by(rows, "source", "probability")
    remaining_budget = 0.5 * available.total() - available["books"]
    assert dict(allocated) == pytest.approx(
        {"books": available["books"], "crawl": remaining_budget, None: 0}
    )


def test_warns_on_conflicting_targets(profiles):
    identical_margins_df = profiles.selectExpr(
        "doc_id", "lang", "lang AS topic", "n_tokens"
    )
    weights = {"lang": {"en": 3, "fr": 1}, "topic": {"en": 1, "fr": 3}}
    with pytest.warns(RuntimeWarning, match="still missed"):
        compute_mixture(
            identical_margins_df, 0.1, weights, margins=["lang", "topic"], max_sweeps=2
        )


def test_assigns_topics_and_handles_edge_cases(spark):
    rows = with_edge_case_rows(
        ["The Doctor saw a patient in court.", "tax law", "no keyword, 3 times"]
    )
    rows_by_id = {
        row.doc_id: row
        for row in compute_mixture(
            profile_documents(documents(spark, rows)), 1.0
        ).collect()
    }
    assert sorted(rows_by_id) == list(get_texts_by_id(rows))
    assert all(row.selected for row in rows_by_id.values())
    actual = [
        (rows_by_id[doc_id].topic, rows_by_id[doc_id].n_tokens)
        for doc_id in (0, 1, 2, -1)
    ]
    assert actual == [("health", 7), ("legal", 2), ("general", 4), ("general", 0)]


def test_handles_empty_input(spark):
    assert compute_mixture(profile_documents(documents(spark, []))).collect() == []


def test_report_applies_temperature_scaling_to_sample_data(spark, large_sample_dir):
    rows = reports.mixture(spark, large_sample_dir).collect()
    for margin in MARGINS:
        available, allocated = count_tokens_by(rows, margin), count_tokens_by(
            rows, margin, "probability"
        )
        scales = [
            allocated[v] / available[v] ** 0.7
            for v in available
            if allocated[v] < 0.99 * available[v]
        ]
        assert max(scales) == pytest.approx(min(scales), rel=0.005)
        assert allocated.total() == pytest.approx(0.5 * available.total(), rel=0.005)
