import re

import pytest

from clickledger.llm.contamination import (
    ContainmentRule,
    drop_contaminated,
    flag_contamination,
)
from clickledger.operators import joins
from tests.llm.brute_force import make_shingles
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def shingle_text(text):
    return make_shingles(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_flags_match_brute_force(spark, rng, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # The benchmark items are synthetic.
    items = [
        (n, generate_text(rng, num_words))
        for n, num_words in enumerate([3, 5, 8, 12, 20, 21, 44, 68, 300])
    ]
    texts = [
        items[0][1],
        items[4][1].upper().replace(" ", ", "),
        " ".join(t for _, t in items),
    ]
    for _, item in items:
        words = item.split()
        texts += [
            f"{generate_text(rng, 30)} {apply_random_edits(rng, item, num_edits)}"
            for num_edits in (0, 1, 2, 3)
        ]
        threshold_length = 4 + -(-3 * (len(words) - 4) // 4)
        texts += [
            " ".join(words[:count])
            for count in (threshold_length - 1, threshold_length)
        ]
    texts.append(f"{generate_text(rng, 100_000)} {items[3][1]}")
    rows = [*enumerate(texts), *generate_edge_case_rows(rng)]
    items += [(20, None), (21, "..."), (22, items[4][1]), items[5]]

    expected = []
    for doc_id, text, *_ in rows:
        doc_shingles = shingle_text(text)
        item_shingles = [
            (n, shingle_text(item)) for n, item in items if shingle_text(item)
        ]
        scores = {
            n: containment
            for n, s in item_shingles
            if (containment := len(s & doc_shingles) / len(s)) >= 0.75
        }
        expected.append(
            (doc_id, bool(scores), sorted(scores), max(scores.values(), default=0.0))
        )
    flags_df = flag_contamination(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(flags_df.collect()) == sort_rows(expected)
    assert any(row[3] == 0.75 for row in expected)


def test_drop_contaminated_preserves_clean_rows(spark, rng):
    item = generate_text(rng, 20)
    clean_rows = generate_edge_case_rows(rng)
    contaminated_rows = [(9_005, item), (None, f"so {item}"), (1, item), (1, item)]
    result_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(None, item)]),
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows, empty_rows = [(1, "a b c d e f")], []
    assert (
        flag_contamination(
            documents(spark, empty_rows), benchmark(spark, rows)
        ).collect()
        == []
    )
    flags_df = flag_contamination(documents(spark, rows), benchmark(spark, empty_rows))
    assert sort_rows(flags_df.collect()) == [(1, False, [], 0.0)]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="Out of range"):
        ContainmentRule(percent=0)
