"""Test positional index searches against a brute-force scan of every document."""

import hashlib
import random
import re
from collections import defaultdict

from footfall.llm import reports
from footfall.llm.decontamination import (
    measure_contamination,
    decontaminate,
    find_contamination,
)
from footfall.llm.positional_index import build_index, find_phrases
from footfall.plans.bounded import create_local_dataframe
from footfall.plans.lineage import materialize
from tests.compare import get_executed_plan
from tests.llm.corpora import (
    TextGenerator,
    get_texts_by_id,
    documents,
    get_ngrams,
    read_sample_table,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items, width=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in get_ngrams(terms(text), width) - {()}:
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = terms(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_detects_injected_passages_and_handles_edge_cases(spark):
    generator = TextGenerator(10)
    long_item = generator.words(40)
    single_window_item = generator.words(13)
    head = single_window_item.split()[:6]
    tail = single_window_item.split()[6:]
    items = [
        (1, long_item),
        (1, long_item),
        (10, single_window_item),
        (2, "Short, item!"),
    ]
    items += [(3, None), (4, "?"), (None, "日本語")]
    texts = [
        f"{generator.words(30)} {long_item.replace('a', 'A').replace(' ', ', ')}",
        f"{single_window_item} {'pad ' * 247}",
        f"{single_window_item} {'pad ' * 248}",
        "a short item, a SHORT_ITEM",
        " ".join(head),
        " ".join(tail),
        " ".join([*head, "slipped", "in", *tail]),
    ]
    rows = with_edge_case_rows(texts)
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )
    actual = sorted(
        find_contamination(documents(spark, rows).coalesce(2), benchmark_df).collect()
    )
    assert [row[:5] for row in actual] == list(
        brute_force(get_texts_by_id(rows), items)
    )
    injected_rows = [row for row in actual if 0 <= row.doc_id < len(texts)]
    assert [row.contaminated for row in injected_rows] == [
        True,
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert [row.n_near - row.n_hit for row in injected_rows] == [
        0,
        0,
        0,
        0,
        0,
        0,
        13 + 2,
    ]


def test_searches_frequent_terms_across_segments_and_blocks(spark):
    rng = random.Random(11)
    texts = {n: " ".join(rng.choices("abc", k=rng.randrange(40))) for n in range(80)}
    item_terms = (
        rng.choices("abcd", [5, 5, 5, 1], k=rng.randint(1, 8)) for _ in range(25)
    )
    items = list(enumerate(map(" ".join, item_terms)))
    index_df = materialize(
        build_index(documents(spark, texts.items()), segment_bytes=400), "postings"
    )
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    actual = sorted(measure_contamination(index_df, benchmark_df, window=5).collect())
    assert [row[:5] for row in actual] == list(brute_force(texts, items, 5))

    phrases_df = benchmark_df.selectExpr("item_id", "split(text, ' ') AS terms")
    proximity_matches = {
        row[:2]
        for row in find_phrases(index_df, phrases_df, slop=2, block_size=10).collect()
    }
    assert proximity_matches == {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        for window in get_ngrams(text.split(), len(item.split()) + 2)
        if re.search(item.replace(" ", ".*"), "".join(window))
    }


def test_handles_empty_inputs(spark):
    benchmark_df = create_local_dataframe(spark, [(1, "some words")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), benchmark_df.limit(0)
    )
    assert result_df.collect() == [(1, 2, 0, [], False, 0)]


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = get_texts_by_id(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    )
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_table(sample_dir, "benchmark")
    ]
    expected = []
    for *counts, item_ids, contaminated in brute_force(texts, items):
        serialized_ids = ",".join(sorted(map(str, item_ids))).encode()
        expected.append(
            (
                *counts,
                len(item_ids),
                hashlib.sha256(serialized_ids).hexdigest(),
                contaminated,
            )
        )
    actual = reports.benchmark_contamination(spark, sample_dir).collect()
    assert sorted(row[:6] for row in actual) == expected
    assert any(row.contaminated for row in actual)


def test_dropping_few_documents_does_not_shuffle_corpus(spark):
    generator = TextGenerator(21)
    question = generator.words(30)
    rows = with_edge_case_rows([question, *(generator.prose(2) for _ in range(20))])
    docs_df = documents(spark, rows)
    decontaminated_df = decontaminate(
        docs_df, create_local_dataframe(spark, [(1, question)], ITEMS_SCHEMA)
    )
    assert "- Exchange " not in get_executed_plan(decontaminated_df)
    assert decontaminated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == sorted(
        get_texts_by_id(rows).keys() - {0}
    )
