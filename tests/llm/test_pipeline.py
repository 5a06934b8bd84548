import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickledger.llm.jobs import read_table
from clickledger.workspace import materialize
from tests.costs import moved_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_corpus(data_dir, rows, labels, benchmark_items):
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name, dtype in {
        "n_chars": pa.int64(),
        "key": pa.string(),
        "row": pa.int64(),
    }.items():
        docs = docs.append_column(name, pa.nulls(len(docs), dtype))
    tables = {
        "documents": docs,
        "labels": pa.table([list(labels), list(labels.values())], schema=LABELS_SCHEMA),
        "benchmark": pa.table(
            [list(range(len(benchmark_items))), benchmark_items],
            schema=BENCHMARK_SCHEMA,
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, rng, tmp_path):
    # The insults, footer and benchmark item are synthetic test data.
    benchmark_item = generate_text(rng, 25)
    clean_texts = [generate_text(rng, 100) for _ in range(200)]
    texts = [f"{text}\nAll rights reserved." for text in clean_texts]
    texts += [
        f"{generate_text(rng, 30)} nincompoop {generate_text(rng, 30)} dunderhead"
        for _ in range(50)
    ]
    texts += [
        "All rights reserved.",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        f"{generate_text(rng, 90)} {benchmark_item}",
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)] + generate_edge_case_rows(
        rng
    )
    data_dir = write_corpus(
        tmp_path, rows, {n: int(n >= 200) for n in range(10, 240)}, [benchmark_item]
    )

    docs, expected_ids = read_table(spark, data_dir, "documents"), {
        row[0] for row in rows
    }
    removed_ids_by_stage = [set(range(200, 250)), {250}, {251, 252}, {253}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        expected_ids -= removed_ids
        assert (
            docs.schema == input_docs.schema
            and {row.doc_id for row in docs.collect()} == expected_ids
        ), name
    assert docs.filter("doc_id = 5").select("text", "n_chars").first() == (
        clean_texts[5],
        len(clean_texts[5]),
    )
    assert docs.filter("doc_id = 9004").count() == 1
    assert {
        piece.doc_id for piece in corpus_pipeline.pack(spark, docs, data_dir).collect()
    } == expected_ids


def test_near_dedup_broadcasts_only_duplicate_candidates(spark, rng):
    texts = [generate_text(rng, 200) for _ in range(100)]
    docs = materialize(
        documents(spark, enumerate([*texts, apply_random_edits(rng, texts[0], 1)]))
    )
    with moved_rows(spark) as row_counts:
        deduplicated_rows = corpus_pipeline.dedup_near_copies(spark, docs, "").collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == list(range(100))
    assert row_counts["broadcast"] == 2


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "just this", "web")]])
def test_pipeline_packs_all_documents_without_labels_or_benchmark(
    spark, tmp_path, rows
):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, {}, [])).collect()
    assert sorted(piece.doc_id for piece in pieces) == [row[0] for row in rows]
