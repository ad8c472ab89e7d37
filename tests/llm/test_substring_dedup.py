"""Test chaining and alignment against quadratic references, and removal of injected duplicate passages."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import passage_search, reports
from footfall.llm.chaining import (
    Match,
    chain_scores,
    chains,
    longest_common_subsequence,
    extend,
)
from footfall.llm.passage_search import PassageConfig
from footfall.llm.ragged import Ragged
from footfall.llm.substring_dedup import _merge_anchors, dedup_passages
from tests.llm.corpora import (
    TextGenerator,
    get_texts_by_id,
    documents,
    read_sample_table,
    with_edge_case_rows,
)

STEPS = st.tuples(st.integers(0, 30), st.integers(0, 120), st.integers(1, 12))
WORDS = st.lists(st.integers(0, 3), max_size=25)


@settings(deadline=None)
@given(st.lists(STEPS, max_size=25))
def test_fenwick_chaining_matches_quadratic_recurrence(steps):
    matches, expected = [], []
    for gap, source_start, length in steps:
        match = Match((matches[-1].end if matches else 0) + gap, source_start, length)
        candidate_scores = [
            score
            - 0.25
            * (match.start - previous.end + match.source_start - previous.source_end)
            for previous, score in zip(matches, expected)
            if previous.source_end <= match.source_start
        ]
        matches.append(match)
        expected.append(length + max([0, *candidate_scores]))
    assert [score for score, _ in chain_scores(matches, 0.25)] == expected
    assert (
        sorted(match for chain in chains(matches, 0.25, 20) for match in chain)
        == matches
    )


@settings(deadline=None)
@given(WORDS, WORDS)
def test_longest_common_subsequence_matches_reference(left, right):
    lcs_lengths = defaultdict(int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs_lengths[i, j] = max(
                lcs_lengths[i - 1, j - 1] + (a == b),
                lcs_lengths[i - 1, j],
                lcs_lengths[i, j - 1],
            )
    pairs = list(longest_common_subsequence(left, right))
    assert all(left[i] == right[j] for i, j in pairs)
    assert len(pairs) == lcs_lengths[len(left) - 1, len(right) - 1]


def assert_long_duplicates_removed(texts, result_rows):
    """Assert that exactly the reported passages were removed and no two documents retain the same 50-word span."""
    assert sorted(row.doc_id for row in result_rows) == list(texts)
    doc_id_by_ngram = {}
    for row in result_rows:
        words = texts[row.doc_id].encode().split()
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert row.text.encode().split() == [
            w for pos, w in enumerate(words) if pos not in removed
        ]
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed))
        assert removed or row.text == texts[row.doc_id]
        assert all(
            passage.source_id < row.doc_id and passage.identity >= 0.8
            for passage in row.passages
        )
        for pos in range(len(words) - 49):
            if removed.isdisjoint(range(pos, pos + 50)):
                assert (
                    doc_id_by_ngram.setdefault(
                        b" ".join(words[pos : pos + 50]), row.doc_id
                    )
                    == row.doc_id
                )


@pytest.fixture(scope="module")
def planted(spark):
    generator = TextGenerator(4)
    long_text, min_length_text, short_text, fragmented_text, repeated_text = (
        generator.words(n) for n in (200, 50, 49, 50, 60)
    )

    def pad_passage(name, passage):
        padding = " ".join(f"{name}{i}" for i in range(30))
        return f"{padding} {passage} {padding.upper()}x"

    unique_words = [f"own{i}" for i in range(25)]
    passages = {
        "first": f"{long_text} a {min_length_text} b {short_text}",
        "exact": long_text,
        "fuzzy": generator.edited(long_text, 9),
        "bare": min_length_text,
        "short": short_text,
        "split": " ".join(
            [*long_text.split()[:90], *unique_words, *long_text.split()[90:]]
        ),
        "front": fragmented_text.rpartition(" ")[0],
        "back": fragmented_text.partition(" ")[2],
        "hidden": fragmented_text,
        "shadowed": fragmented_text,
        "looped": f"{repeated_text} {repeated_text}",
    }
    texts = [pad_passage(name, passage) for name, passage in passages.items()]
    rows = with_edge_case_rows([*texts, "la " * 400, "la " * 300])
    result_rows = dedup_passages(documents(spark, rows)).collect()
    assert_long_duplicates_removed(get_texts_by_id(rows), result_rows)
    return dict(zip(passages, sorted(row for row in result_rows if row.doc_id >= 0)))


@pytest.mark.parametrize(
    ("name", "spans"),
    [
        ("first", []),
        ("exact", [(30, 230)]),
        ("fuzzy", None),
        ("bare", [(30, 80)]),
        ("short", []),
        ("split", [(30, 120), (145, 255)]),
        ("hidden", []),
        ("shadowed", [(30, 80)]),
        ("looped", []),
    ],
)
def test_removes_expected_spans_for_injected_passages(planted, name, spans):
    row = planted[name]
    expected = [(30, row.n_words - 30)] if spans is None else spans
    assert [(passage.start, passage.end) for passage in row.passages] == expected


def test_reports_source_copy_count_and_match_identity(planted):
    assert planted["first"].n_copied == 5
    assert 0.9 < planted["fuzzy"].passages[0].identity < 1


def test_handles_empty_input(spark):
    assert dedup_passages(documents(spark, [])).collect() == []


def test_report_removes_duplicate_passages_from_sample_data(spark, sample_dir):
    texts = get_texts_by_id(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    )
    result_rows = reports.deduplicated_passages(spark, sample_dir).collect()
    assert_long_duplicates_removed(texts, result_rows)
    for row in result_rows:
        for passage in row.passages:
            source_words = set(texts[passage.source_id].lower().split())
            words = texts[row.doc_id].lower().split()[passage.start : passage.end]
            assert sum(word in source_words for word in words) >= 0.8 * len(words) >= 40


def make_numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def get_removed_word_positions(spark, passages):
    """Pad each passage with unique words, deduplicate, and return the positions removed from each passage."""
    texts = [
        " ".join(
            [
                *make_numbered_words(f"before{index}_", 30),
                *words,
                *make_numbered_words(f"after{index}_", 30),
            ]
        )
        for index, words in enumerate(passages)
    ]
    result_rows = sorted(dedup_passages(documents(spark, enumerate(texts))).collect())
    assert_long_duplicates_removed(dict(enumerate(texts)), result_rows)
    return [
        sorted(
            {
                pos - 30
                for passage in row.passages
                for pos in range(passage.start, passage.end)
            }
        )
        for row in result_rows
    ]


def test_fragments_in_earlier_documents_do_not_mask_near_duplicates(spark):
    # Synthetic text, with one word deliberately replaced in each copy.
    original = make_numbered_words("word", 80)
    fragments = [["x", *original[:40]], [*original[41:], "y"]] * 20
    copies = [[*original[:40], f"changed{i}", *original[41:]] for i in range(5)]
    assert (
        get_removed_word_positions(spark, [*fragments, original, *copies])
        == [[]] * 41 + [list(range(80))] * 5
    )


def test_skips_higher_overlap_candidate_that_fails_alignment(spark):
    # Synthetic text. The decoy contains every original word, but its middle section is reversed.
    original = make_numbered_words("word", 50)
    decoy = [*original[:5], *original[5:45][::-1], *original[45:]]
    copy = [*original[:25], "changed", *original[26:]]
    removed_positions = get_removed_word_positions(
        spark, [original[:25], original[26:], decoy, original, copy]
    )
    assert removed_positions == [[]] * 4 + [list(range(50))]


def test_detects_evenly_edited_copies_down_to_min_identity(spark):
    # Synthetic text with deliberate substitutions, deletions or insertions at regular intervals.
    sources, copies = [], []
    for edit_interval in range(5, 13):
        for replacement in (["changed"], []):
            for direction in (1, -1):
                words = make_numbered_words(
                    f"word{len(sources)}_", 14 * edit_interval - 1
                )
                parts = [
                    replacement if pos % edit_interval == 0 else [word]
                    for pos, word in enumerate(words, 1)
                ]
                source, copy = (words, [word for part in parts for word in part])[
                    ::direction
                ]
                sources.append(source)
                copies.append(copy)
    expected = [[]] * len(sources) + [list(range(len(copy))) for copy in copies]
    assert get_removed_word_positions(spark, [*sources, *copies]) == expected


def test_merged_anchors_cover_all_seed_words():
    anchors = {
        "doc": [2] * 3,
        "source": [1] * 3,
        "at": [0, 30, 35],
        "source_at": [0, 30, 36],
    }
    assert _merge_anchors(pa.record_batch(anchors), 7)[:, -1].tolist() == [7, 5, 7]


def get_first_seeds(texts, rule):
    """Return probe and source contexts for the first seed of each list of word codes."""
    words = Ragged.of_lengths(
        np.concatenate(texts).astype("<u4"), list(map(len, texts))
    )
    batch = pa.record_batch(
        {"doc_id": np.arange(len(texts)), "words": words.to_binary()}
    )
    starts = words.offsets[:-1]
    keys = passage_search._hash_kmers(words, rule.sure_words, 1)
    probes, sources = (
        passage_search._build_contexts(batch, starts, keys[starts], rule, 1)
        for _ in range(2)
    )
    probes["reach"] = words.lengths
    return probes, sources


def get_candidate_pairs(texts, rule):
    tiles = passage_search._candidates(
        *get_first_seeds(texts, rule), rule, closest=False
    )
    return {
        pair
        for probes, sources in tiles
        for pair in zip(probes["owner"], sources["owner"])
    }


def test_frequent_line_below_min_passage_length_yields_no_candidates():
    rng = np.random.default_rng(1)
    line = range(1, 46)
    stop_word = 99
    texts = [[*line, *rng.integers(100, 1 << 32, 50)] for _ in range(300)]
    for text in texts:
        text[52] = stop_word
    assert len(get_candidate_pairs(texts, PassageConfig())) == 0


def test_frequent_seed_avoids_all_pairs_comparison():
    rng = np.random.default_rng(2)
    config = PassageConfig()
    texts = [[*range(1, 21), *rng.integers(100, 1 << 32, 70)] for _ in range(2000)]
    tiles = passage_search._generate_candidate_pairs(
        *get_first_seeds(texts, config), config
    )
    assert sum(len(probes) for probes, _ in tiles) < 10 * len(texts)


@pytest.mark.parametrize(
    "rule", [PassageConfig(), PassageConfig(20, 0.7), PassageConfig(70, 0.9)]
)
def test_frequent_seed_candidates_include_all_matching_sources(rule):
    rng, texts = np.random.default_rng(3), []
    originals = rng.integers(100, 1 << 32, (12, 130)).tolist()
    for original in originals * 12:
        text, edit_rate = list(range(1, 11)), rng.uniform(0, 1 - rule.min_identity)
        for word in original:
            random_word = int(rng.integers(100, 1 << 32))
            text += (
                [[], [random_word], [word, random_word]][rng.integers(3)]
                if rng.random() < edit_rate
                else [word]
            )
        texts.append(text)
    expected_pairs = {
        (doc_id, source_id)
        for doc_id, text in enumerate(texts)
        for source_id, source in enumerate(texts[:doc_id])
        if extend(text, source, rule.edit_cost, rule.max_edit_run)[0] >= rule.min_words
    }
    assert len(expected_pairs) > 100 and expected_pairs <= get_candidate_pairs(
        texts, rule
    )


def test_small_corpus_bucket_count_is_independent_of_shuffle_partitions(
    spark, with_settings
):
    words_df = spark.range(2000).selectExpr("binary(repeat('word', 500)) AS words")
    bucket_counts = set()
    for num_partitions in ("4", "400"):
        with with_settings({"spark.sql.shuffle.partitions": num_partitions}):
            bucket_counts.add(passage_search.choose_bucket_count(words_df))
    assert bucket_counts == {8}
