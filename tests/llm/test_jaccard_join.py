"""Test the Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from footfall.llm import reports
from footfall.llm.jaccard_join import (
    BayesianPruning,
    chance_to_reach,
    drop_near_duplicates,
    jaccard_join,
    word_matcher,
)
from footfall.llm.minhash import Banding
from footfall.llm.ragged import Ragged
from footfall.llm.shingles import mix64
from footfall.llm.similarity import find_similar_texts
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
        doc_id: get_ngrams(text.encode().lower().split(), 5)
        for doc_id, text in texts.items()
    }
    edges = find_similar_pairs(shingle_sets, 0.8)
    components = find_connected_components(texts, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [(doc_id, components[doc_id], degrees[doc_id]) for doc_id in texts]


def test_counts_each_edge_once_when_groups_are_tiled(spark, with_settings):
    generator = TextGenerator(2)
    frequent_text = generator.words(150)
    edit_chain = [generator.words(120)]
    threshold_words = generator.words(14).split()
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    texts = [
        generator.edited(frequent_text, generator.random.randint(0, 5))
        for _ in range(150)
    ]
    texts += [
        *edit_chain,
        *[frequent_text] * 40,
        frequent_text.replace(" ", " \n").replace("a", "A"),
    ]
    # The first two texts below share 8 of 10 shingles, which is exactly the threshold.
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        "two words",
        "Two  words",
        "two other words",
    ]
    rows = with_edge_case_rows(texts + [generator.prose(2) for _ in range(50)])
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = jaccard_join(documents(spark, rows), block_bytes=20_000).collect()
    assert sorted(map(tuple, actual)) == brute_force(get_texts_by_id(rows))


def test_overlapping_clusters_have_no_missed_edges_or_false_merges(spark):
    generator = TextGenerator(3)
    originals = [generator.words(200)]
    for edits in (2, 3, 4, 9):
        originals.append(generator.edited(originals[-1], edits))
    texts = [
        generator.edited(text, generator.random.randint(0, 5))
        for text in originals * 70
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    expected = brute_force(dict(enumerate(texts)))
    assert (
        sorted(map(tuple, jaccard_join(docs_df, block_bytes=15_000).collect()))
        == expected
    )
    deduplicated_rows = drop_near_duplicates(docs_df, block_bytes=15_000).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {component_id for _, component_id, _ in expected}
    )


# With four edits, the copies match the original but rarely match each other.
@pytest.mark.parametrize(("edits", "count_links"), [(1, True), (4, False)])
def test_large_near_duplicate_cluster_needs_one_comparison_per_text(
    spark, edits, count_links
):
    generator = TextGenerator(4)
    comparison_count = spark.sparkContext.accumulator(0)
    original = generator.words(200)
    texts = [*(generator.edited(original, edits) for _ in range(3_000)), original]

    def count_comparisons(signatures, left, right):
        comparison_count.add(len(left))
        return left, right

    items_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS place", "text"
    )
    result_df = find_similar_texts(
        items_df,
        replace(word_matcher(), prune=count_comparisons),
        count_links=count_links,
    )
    expected = (0, len(texts) - 1) if count_links else (0,)
    assert Counter(row[1:] for row in result_df.collect()) == {expected: len(texts)}
    assert comparison_count.value == len(set(texts))


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = get_texts_by_id(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    )
    actual = reports.near_duplicates(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts)


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("matches", [10, 24, 32])
def test_posterior_matches_numerical_integration(matches):
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**matches * (1 - similarity) ** (32 - matches)
    expected = density[similarity >= 0.8].sum() / density.sum()
    assert chance_to_reach(0.8, 32)[matches] == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(("shared", "surviving"), [(80, 1.0), (50, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    starts = np.repeat(1_000 * np.arange(2_000), 2) + np.tile([0, 90 - shared], 2_000)
    shingle_sets = Ragged.of_lengths(
        mix64((starts[:, None] + np.arange(90)).ravel()), np.full(4_000, 90)
    )
    signatures = Banding.for_recall(0.8, 1e-6, 48).signatures(shingle_sets)
    left = np.arange(0, 4_000, 2)
    agreement = (signatures[left] == signatures[left + 1]).mean()
    assert agreement == pytest.approx(shared / (180 - shared), abs=0.005)
    assert len(
        BayesianPruning(0.8, 1e-6)(signatures, left, left + 1)[0]
    ) == surviving * len(left)
