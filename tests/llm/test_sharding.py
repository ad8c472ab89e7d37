"""Test that shards stay balanced and label propagation cuts far fewer edges than random assignment."""

import random
import zlib
from collections import defaultdict

from footfall.llm import reports
from footfall.llm.sharding import assign_shards, group_links
from footfall.plans.bounded import create_local_dataframe
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    read_sample_table,
    with_edge_case_rows,
)


def validate_shard_assignments(assignments, doc_ids, num_shards):
    """Assert that shards are balanced with contiguous slots, and return each document's shard."""
    assert sorted(row.doc_id for row in assignments) == sorted(doc_ids)
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(doc_ids)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    return {row.doc_id: row.shard for row in assignments}


def test_colocates_communities_when_all_shards_are_at_capacity(spark):
    rng = random.Random(5)
    edges = [
        (node, node // 25 * 25 + rng.randrange(25))
        for node in range(400)
        for _ in range(5)
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (1, None), (2, 10**6)], "a long, b long"
    )
    assignments = assign_shards(
        spark.range(400).toDF("doc_id"), edges_df, 4, rounds=6
    ).collect()
    shard_by_id = validate_shard_assignments(assignments, range(400), 4)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.3 * len(edges)


def test_oversized_group_fills_one_shard_and_is_split(spark):
    rows = with_edge_case_rows(["hot"] * 60 + [f"text {i}" for i in range(110)])
    docs_df = documents(spark, rows)
    assignments = assign_shards(docs_df, group_links(docs_df, "text"), 5).collect()
    shard_by_id = validate_shard_assignments(assignments, get_texts_by_id(rows), 5)
    assert {
        doc_id for doc_id in shard_by_id if shard_by_id[doc_id] == shard_by_id[0]
    } < set(range(60))


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert assign_shards(docs_df, group_links(docs_df, "text"), 3).collect() == []


def test_report_balances_shards_and_colocates_duplicates_on_sample_data(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table(sample_dir, "documents")
    }
    assignments = reports.shards(spark, sample_dir).collect()
    shard_by_id = validate_shard_assignments(assignments, texts, 40)
    shards_by_text = defaultdict(set)
    for row in assignments:
        text = texts[row.doc_id]
        assert row[1:4] + row[6:] == (len(text) + 16, zlib.crc32(text), "rows", None)
        shards_by_text[text].add(shard_by_id[row.doc_id])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
