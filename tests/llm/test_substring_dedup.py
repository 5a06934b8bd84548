import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.automaton import SuffixAutomaton
from clickledger.llm.passages import ShardingConfig
from clickledger.llm.substring_dedup import remove_repeated_words
from clickledger.llm.texts import Texts, Words
from tests.llm.brute_force import mark_duplicate_units, mask_to_spans
from tests.llm.corpora import documents, sort_rows, generate_duplicate_rows

passages_strategy = st.lists(
    st.tuples(st.text("abc", max_size=15), st.booleans()), min_size=1, max_size=5
)


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(passages_strategy, st.integers(1, 5))
def test_suffix_automaton_finds_duplicate_spans_within_shard(shard, window_size):
    texts, has_duplicates = zip(*shard)
    words = Words(Texts.of(pa.array([" ".join(text) for text in texts])))
    spans = (
        SuffixAutomaton(words, np.array(has_duplicates))
        .repeated_spans(words, window_size)
        .merged()
    )
    masks = mark_duplicate_units(
        [*texts, *(text for text, is_duplicate in shard if is_duplicate)], window_size
    )
    expected = [
        (n, *span) for n in range(len(texts)) for span in mask_to_spans(masks[n])
    ]
    assert list(zip(*spans)) == expected


@pytest.mark.parametrize(
    "plan",
    [{}, {"sharding": ShardingConfig(5_000, 3_000), "broadcast_passages": 2}],
    ids=[
        "wide",
        "narrow",
    ],
)
def test_dedup_matches_brute_force_across_broadcast_configs(spark, rng, plan):
    rows = generate_duplicate_rows(rng)
    texts = [tuple((text or "").encode().split()) for _, text, _ in rows]
    expected = [
        (
            row[0],
            len(words),
            mask_to_spans(mask),
            b" ".join(w for w, m in zip(words, mask) if not m),
        )
        for row, words, mask in zip(rows, texts, mark_duplicate_units(texts, 35))
    ]
    cleaned = remove_repeated_words(
        documents(spark, rows), single_spaces=True, **plan
    ).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.spans)), r.text.encode())
        for r in cleaned
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_dedup_preserves_whitespace_and_is_case_sensitive(spark):
    docs = documents(spark, [(1, "Title\n\na b\tc end\n"), (2, "a b c"), (3, "A b c")])
    cleaned = remove_repeated_words(docs, min_words=3).select("doc_id", "text")
    assert sort_rows(cleaned.collect()) == [
        (1, "Title\n\n end\n"),
        (2, ""),
        (3, "A b c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
