from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, md5

from clickledger.llm.best_fit import BinIndex, build_conflict_bitmaps
from clickledger.llm.packing import pack_documents
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)

tag_strategy = st.none() | st.integers(0, 4)


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 16), tag_strategy, tag_strategy),
        min_size=1,
        max_size=60,
    )
)
def test_places_each_item_in_best_fit_bin_without_conflicts(items):
    sizes, sources, clusters = zip(*items)
    bins = BinIndex(16)
    bin_sizes = Counter()
    bin_tags = defaultdict(set)
    for (size, source, cluster), bitmap in zip(
        items, build_conflict_bitmaps(sources, clusters)
    ):
        tags = {
            tag
            for tag in (("source", source), ("cluster", cluster))
            if tag[1] is not None
        }
        candidates = [
            n for n in bin_sizes if bin_sizes[n] + size <= 16 and not bin_tags[n] & tags
        ]
        bin_id, offset = bins.place(size, bitmap)
        assert bin_id in candidates if candidates else bin_id not in bin_sizes
        assert (
            offset
            == bin_sizes[bin_id]
            == max((bin_sizes[n] for n in candidates), default=0)
        )
        bin_sizes[bin_id] += size
        bin_tags[bin_id] |= tags


def pack_and_collect(docs):
    return pack_documents(
        docs, length("text"), "source", md5("text"), 1_000, 100
    ).collect()


def test_packs_each_token_once_without_bin_conflicts(spark, rng):
    duplicate_text = generate_text(rng, 10)
    rows = [
        (n, generate_text(rng, rng.randrange(1, 300)), rng.choice("aaaaabcdefghijk"))
        for n in range(400)
    ]
    rows += [
        (500 + n, duplicate_text, None) for n in range(30)
    ] + generate_edge_case_rows(rng)
    pieces = pack_and_collect(documents(spark, rows))

    expected = [
        (doc_id, start // 1_000, start, min(len(text or "") - start, 1_000))
        for doc_id, text, _ in rows
        for start in range(0, len(text or " "), 1_000)
    ]
    actual = [
        (piece.doc_id, piece.piece, piece.token_start, piece.n_tokens)
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all((piece.bin_id is None) == (piece.n_tokens == 0) for piece in pieces)

    bins = defaultdict(list)
    for piece in sorted(
        (p for p in pieces if p.n_tokens), key=lambda piece: piece.bin_offset
    ):
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        *offsets, end = accumulate((piece.n_tokens for piece in bin_pieces), initial=0)
        assert [piece.bin_offset for piece in bin_pieces] == offsets and end <= 1_000
        for column in ("source", "cluster"):
            values = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(values) == len(set(values))
    shared_bins = [
        bin_pieces for bin_pieces in bins.values() if bin_pieces[0].n_tokens < 1_000
    ]
    assert sum(
        p.n_tokens for bin_pieces in shared_bins for p in bin_pieces
    ) > 0.9 * 1_000 * len(shared_bins)
    assert sort_rows(
        pack_and_collect(documents(spark, rows[::-1]).repartition(5))
    ) == sort_rows(pieces)


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    pieces = pack_and_collect(documents(spark, [(1, "again", "site")] * 1_000))
    assert len({piece.bin_id for piece in pieces}) == 1_000
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 150


def test_empty_input_returns_no_rows(spark):
    assert pack_and_collect(documents(spark, [])) == []
