import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.disk_queue import SpillStorage, DiskQueue
from clickledger.llm.induced_sort import sort_suffixes_descending

phrase_strategy = st.lists(st.integers(1, 4), min_size=1, max_size=6)
repeated_phrases_strategy = st.lists(
    st.tuples(phrase_strategy, st.integers(1, 8)), max_size=8
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    repeated_phrases_strategy,
    st.sampled_from([1, 5, 200]),
    st.sampled_from([2, 16, 1_000]),
)
def test_suffix_order_and_lcp_match_naive_sort(folder, phrases, max_lcp, block_length):
    text = [symbol for phrase, repeats in phrases for symbol in phrase * repeats] + [0]
    blocks = sort_suffixes_descending(
        np.array(text, np.int16), max_lcp, SpillStorage(folder, 64, block_length)
    )
    actual = [pair for positions, lcp in blocks for pair in zip(positions, lcp)]

    order = sorted(range(len(text) - 1), key=lambda start: text[start:], reverse=True)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert actual == list(zip(order, np.minimum([0, *expected_lcp], max_lcp)))


def test_shard_exceeding_memory_budget_spills_to_disk(folder):
    storage = SpillStorage(folder, memory_bytes=64 << 10, block_length=1 << 13)
    text = storage.zeros(1_000_001, np.int16)
    text[:500_000] = text[500_000:-1] = np.random.default_rng(0).integers(
        1, 30, 500_000
    )
    tracemalloc.start()
    try:
        duplicate_count = sum(
            int((lcp == 50).sum())
            for _, lcp in sort_suffixes_descending(text, 50, storage)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert duplicate_count == 500_000 - 49
    assert peak_bytes < 8 * len(
        text
    ), "less than a plain suffix array of longs would take"
    assert os.listdir(folder) == []


def test_queue_preserves_insertion_order_for_equal_keys(folder):
    queue = DiskQueue(
        np.array([0, 3, 4, 10]), SpillStorage(folder, memory_bytes=0, block_length=2)
    )
    for batch_id in range(4):
        queue.push(np.array([[1, 2, 3, 7], [batch_id] * 4], np.int32))
    popped = []
    while queue:
        popped.append(queue.pop())
    queue.close()
    tuples = np.hstack([block.tuples for block in popped]).T.tolist()
    assert tuples == [[key, batch_id] for key in (1, 2, 3, 7) for batch_id in range(4)]
    assert [block.horizon for block in popped] == [3, 3, 4, 10]
