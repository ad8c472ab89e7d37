"""Test ragged arrays, hashing, shared keys and union-find against plain Python references."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from footfall.llm.corpus import identified
from footfall.llm.ragged import rebatch_by_group
from footfall.llm.shared_keys import find_shared_keys
from footfall.llm.shingles import shingles, word_hashes
from footfall.llm.union_find import union_find
from footfall.plans.bounded import create_local_dataframe
from tests.llm.corpora import (
    get_texts_by_id,
    find_connected_components,
    documents,
    get_ngrams,
    with_edge_case_rows,
)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé\x00 \n", max_size=40), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_word_ngrams_match(texts, width):
    hashed = shingles(word_hashes(pa.array(["skipped", *texts])[1:]), width)
    hash_sets = [set(hashed[row].tolist()) for row in range(len(texts))]
    ngram_sets = [get_ngrams(text.encode().lower().split(), width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, ngram_sets)
    )
    assert actual == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), max_size=60), st.integers(1, 20), st.integers(4, 200)
)
def test_rebatch_by_group_never_splits_a_group(keys, batch_rows, max_bytes):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(iter(batches), ["key"], max_bytes)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))


def test_id_dedup_keeps_one_row_per_id_and_all_columns(spark):
    rows = with_edge_case_rows([])
    docs = documents(spark, rows)
    deduplicated = identified(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id, row.text or "") for row in deduplicated.collect()) == [
        *get_texts_by_id(rows).items()
    ]


def test_id_dedup_with_few_duplicates_does_not_rewrite_unique_rows(spark):
    docs = spark.range(1_003).selectExpr("string(id) AS text", "id % 1000 AS doc_id")
    deduplicated = identified(docs)
    rewritten = (
        spark.read.schema("text string").parquet(*deduplicated.inputFiles()).dropna()
    )
    assert rewritten.count() == 3
    expected = get_texts_by_id((row.doc_id, row.text) for row in docs.collect())
    assert sorted((doc_id, text) for text, doc_id in deduplicated.collect()) == [
        *expected.items()
    ]


def test_id_dedup_handles_too_many_duplicates_to_broadcast(spark):
    docs = spark.range(300_000).selectExpr(
        "id DIV 2 AS doc_id", "string(id % 2) AS text"
    )
    assert dict(identified(docs).groupBy("text").count().collect()) == {"1": 150_000}


def test_finds_shared_keys_and_spreads_hot_key_across_partitions(spark, with_settings):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "xxhash64(IF(id % 3 = 0, -1, id * id % 100003)) AS key", "id % 50000 AS owner"
    )
    entries = list(map(tuple, df.collect()))
    owners = defaultdict(set)
    for key, owner in entries:
        owners[key].add(owner)

    def as_arrays(batches):
        return (
            {name: batch[name].to_numpy() for name in ("key", "owner")}
            for batch in batches
        )

    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = (
            find_shared_keys(df, as_arrays)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in actual) == sorted(
        e for e in entries if len(owners[e[0]]) > 1
    )
    hot_key = max(owners, key=lambda key: len(owners[key]))
    assert (
        max(Counter(row.task for row in actual if row.key == hot_key).values()) < 10_000
    )


def test_union_find_merges_chain_and_star_graphs_across_partitions(
    spark, with_settings
):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (n, 1_000) for n in range(1_001, 1_400)
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)]
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = dict(
            union_find(create_local_dataframe(spark, edges, "a long, b long")).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[root] for node, root in roots.items()} == expected
    assert len(set(roots.values())) == len(set(expected.values()))
