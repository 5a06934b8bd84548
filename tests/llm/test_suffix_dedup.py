import hashlib
from itertools import compress

import pytest

from clickledger.llm.jobs import suffix_array_dedup
from clickledger.llm.passages import ShardingConfig
from clickledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import mark_duplicate_units, mask_to_spans
from tests.llm.corpora import documents, sort_rows, generate_duplicate_rows


def expected_rows(rows):
    texts = [(text or "").encode() for _, text, *_ in rows]
    return [
        (
            row[0],
            len(text),
            mask_to_spans(mask),
            bytes(compress(text, [not is_duplicate for is_duplicate in mask])),
        )
        for row, text, mask in zip(rows, texts, mark_duplicate_units(texts, 200))
    ]


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(shard_bytes=5_000, route_bytes=3_000)]
)
def test_dedup_matches_brute_force_across_sharding_configs(spark, rng, sharding):
    rows = generate_duplicate_rows(rng)
    cleaned = remove_repeated_bytes(documents(spark, rows), sharding=sharding).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in cleaned
    ]
    assert sort_rows(actual) == sort_rows(expected_rows(rows))


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_rows(
            list(sample_texts.items())
        )
    ]
    assert sort_rows(suffix_array_dedup(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_task_count_scales_with_input_size_up_to_limit():
    sharding = ShardingConfig(shard_bytes=100, task_shards=2)
    sizes = [0, 250, 1_200, 1_201, 12_000, 10**9]
    assert [sharding.tasks(size, cores=6, most=200) for size in sizes] == [
        1,
        3,
        6,
        12,
        60,
        200,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
