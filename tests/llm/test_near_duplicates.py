from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import flatten, transform

from clickledger.llm.clusters import find_connected_components
from clickledger.llm.hamming_index import HammingIndex
from clickledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from clickledger.operators import joins
from tests.brute_force import smallest_connected
from tests.costs import joins_per_plan, moved_rows
from tests.llm.brute_force import make_shingles
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)


def generate_near_duplicate_rows(rng):
    """Generate tight and loose clusters, an edit chain, partial overlaps and borderline pairs."""
    tight_base = generate_text(rng, 300)
    loose_base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = (
        [tight_base] * 20
        + [apply_random_edits(rng, tight_base, 2) for _ in range(60)]
        + chain
    )
    texts += [apply_random_edits(rng, loose_base, rng.randint(1, 4)) for _ in range(60)]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(60)]
    for prefix_length in (78, 79):
        words = generate_text(rng, 104).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += [
        "So IT is",
        "so\tit  is",
        "so it",
        "É b c d e",
        "é b c d e",
        "a a a a a",
        "a " * 9,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, tight_base), *generate_edge_case_rows(rng)]


@pytest.mark.parametrize("block_nodes", [1024, 8])
def test_groups_match_brute_force_across_block_sizes(spark, rng, block_nodes):
    rows = generate_near_duplicate_rows(rng)
    shingles = [make_shingles((row[1] or "").encode().lower().split()) for row in rows]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 4 * n >= 3 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    labels = smallest_connected(edges)
    ids_by_label = defaultdict(set)
    for row_index, row in enumerate(rows):
        ids_by_label[labels.get(row_index, row_index)].add(row[0])
    group_ids = [
        min(ids_by_label[labels.get(i, i)] - {None}, default=None)
        for i in range(len(rows))
    ]
    expected = [
        (row[0], len(s), group_id, row[0] == group_id)
        for row, s, group_id in zip(rows, shingles, group_ids)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), block_nodes=block_nodes)
    assert sort_rows(groups_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "hot_key_rows", [joins.HOT_KEY_ROWS, 20], ids=["plain", "salted"]
)
def test_index_is_not_broadcast(spark, rng, monkeypatch, hot_key_rows):
    """Only hot-key flags are broadcast, once for each of the four joins that may be salted."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    originals = [generate_text(rng, 200) for _ in range(4)]
    docs_df = documents(
        spark, [(n, apply_random_edits(rng, originals[n % 4], 1)) for n in range(200)]
    )
    with moved_rows(spark) as row_counts:
        groups = dict(
            near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
        )
    assert groups == {n: n % 4 for n in range(200)}
    assert row_counts["broadcast"] <= 4 * joins.BROADCAST_ROWS


def test_plans_do_not_recompute_upstream_joins(spark, rng):
    docs_df = documents(spark, generate_near_duplicate_rows(rng))
    with joins_per_plan(spark) as join_counts:
        near_duplicate_groups(docs_df).collect()
    assert max(join_counts) <= 2


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, rng):
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    expected_rows = [
        (2, text, "a"),
        (2, other_text, None),
        (5, "", "a"),
        (6, "", "a"),
        (None, None, None),
    ]
    duplicate_rows = [
        (2, text, "a"),
        (3, apply_random_edits(rng, text, 1), "b"),
        (None, text, "c"),
        (9, other_text, "d"),
    ]
    result_df = drop_near_duplicates(documents(spark, duplicate_rows + expected_rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        documents(spark, expected_rows).collect()
    )


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(4, 6, 8, 2), HammingIndex(8, 8, 2, 0)]
)
def test_pairs_within_max_distance_share_bucket_and_are_emitted_once(spark, index):
    """Mismatches are spread as evenly as possible across chunks, which is the worst case."""
    rng = np.random.default_rng(0)
    symbols = np.zeros((30, index.chunks, index.chunk_symbols), np.uint64)
    for row in symbols[1:]:
        for i, chunk in enumerate(rng.permutation(index.chunks)):
            row[
                chunk, rng.permutation(index.chunk_symbols)[: index.errors + bool(i)]
            ] = 1
    assert set(symbols[1:].sum(axis=(1, 2))) == {index.max_distance}
    packed = (
        symbols << np.arange(index.chunk_symbols, dtype=np.uint64) * index.bits
    ).sum(axis=2)
    table = pa.table({"node": range(30), "signature": packed.view(np.int64).tolist()})
    buckets = flatten(
        transform(
            "signature", lambda chunk, chunk_index: index.buckets(chunk_index, chunk)
        )
    )
    probes = dict(spark.createDataFrame(table).select("node", buckets).collect())

    unpacked = index.symbols(table["signature"].combine_chunks())
    pair_mask = np.ones((1, 1), bool)
    for node in range(1, 30):
        shared_buckets = set(probes[0]) & set(probes[node])
        pair = unpacked[:1], unpacked[[node]]
        assert (
            sum(
                index.close_pairs(bucket, *pair, pair_mask) for bucket in shared_buckets
            )
            == 1
        )


def test_components_are_merged_across_partitions(spark, rng, tmp_path):
    edges = [(n, n + 1) for n in range(300)] + [(5_000, n) for n in range(1_000, 1_200)]
    edges += [(-rng.randrange(1, 200), -rng.randrange(200, 400)) for _ in range(200)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), str(tmp_path), 100
    )
    labels = dict(components_df.collect())
    expected = smallest_connected(edges)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_collecting_components_does_not_recompute_joins(spark, tmp_path):
    chain_df = spark.createDataFrame([(n, n + 1) for n in range(200)], "a long, b long")
    components_df = find_connected_components(chain_df, str(tmp_path), 50)
    with joins_per_plan(spark) as join_counts:
        labels = components_df.collect()
    assert sorted(row.node for row in labels) == list(range(201))
    assert len({row.component for row in labels}) == 1
    assert max(join_counts) == 0


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
