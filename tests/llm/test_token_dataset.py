import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickledger.llm.jobs import token_sequences
from clickledger.llm.sequence_files import SequenceLayout, SequenceFile
from clickledger.llm.token_dataset import read_token_dataset, write_token_dataset
from clickledger.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)

EDGE_CASE_TEXTS = [
    'He said "it\'s"\u00a0fine\x1c…\u2003ΟΔΟΣ İ',
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "e \u0301 e\u0301 12,5\x85x",
    "",
    " \n",
]


def get_reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = resolve_tokenizer_path(name)
    encoder = Encoder(Path(path).read_text("utf-8"))
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(EDGE_CASE_TEXTS))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(path, EDGE_CASE_TEXTS)


def test_text_preprocessing_preserves_token_ids(tokenizer_path):
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    fragments = [
        *"aJIs.,'é1 \n\u030c\xa0",
        "The",
        "'ll",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]

    @settings(deadline=None, max_examples=500, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=40).map("".join), min_size=1
        )
    )
    def assert_ids_match_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match_reference()


def test_round_trip_returns_all_rows_in_doc_id_order(
    spark, configure, rng, tokenizer_path, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(200)) for _ in range(40)
    ]
    rows = [*generate_edge_case_rows(rng), *reversed(list(enumerate(texts)))]
    output_dir = f"{tmp_path}/token files"
    manifest = write_token_dataset(
        documents(spark, rows), output_dir, tokenizer_path, 1, SequenceLayout(16, 8)
    )
    Path(output_dir, "tokens-000000-of-a-lost-task.arrow").write_bytes(b"cut off")
    actual = read_token_dataset(spark, output_dir).orderBy("start").collect()

    ids = get_reference_token_ids(tokenizer_path, [row[1] or "" for row in rows])
    expected = [(row[0], [*doc_tokens, 1]) for row, doc_tokens in zip(rows, ids)]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (r[0] for r in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    token_stream, num_sequences = [], 0
    for entry in manifest.orderBy("first_token").collect():
        file = SequenceFile(f"{output_dir}/{entry.file}")
        assert (len(token_stream), num_sequences) == (
            entry.first_token,
            entry.first_sequence,
        )
        for sequence, mask in file:
            assert len(sequence) == len(mask) == 16
            token_stream += sequence[mask.to_numpy(zero_copy_only=False)].tolist()
        num_sequences += len(file)
    assert manifest.count() > 1 and token_stream == [
        token for row in actual for token in row.ids
    ]


def test_sequence_random_access_is_zero_copy(spark, rng, tokenizer_path, tmp_path):
    text = generate_text(rng, 5_000)
    docs = documents(spark, [(1, text)])
    entry = write_token_dataset(
        docs, str(tmp_path), tokenizer_path, 1, SequenceLayout(64, 10)
    ).first()
    file = SequenceFile(f"{tmp_path}/{entry.file}")
    allocated_bytes = pa.total_allocated_bytes()
    sequence, _ = file[123]
    assert (
        sequence.tolist()
        == get_reference_token_ids(tokenizer_path, [text])[0][123 * 64 : 124 * 64]
    )
    assert not sequence.flags.owndata and pa.total_allocated_bytes() <= allocated_bytes
    with pytest.raises(Exception, match="already exists"):
        write_token_dataset(docs, str(tmp_path), tokenizer_path, 1)


def test_job_matches_reference_tokenizer_on_sample(
    spark, sample_dir, sample_texts, tokenizer_path
):
    ids = [
        np.array([*doc_tokens, 1], "<u4")
        for doc_tokens in get_reference_token_ids(tokenizer_path, sample_texts.values())
    ]
    start_offsets = accumulate(map(len, ids), initial=0)
    expected = zip(sample_texts, start_offsets, map(len, ids), map(zlib.crc32, ids))
    assert sort_rows(token_sequences(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_empty_input_writes_empty_dataset(spark, tokenizer_path, tmp_path):
    assert write_token_dataset(
        documents(spark, []), str(tmp_path), tokenizer_path, 1
    ).isEmpty()
    assert read_token_dataset(spark, str(tmp_path)).collect() == []
