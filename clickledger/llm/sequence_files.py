"""Arrow files of fixed-length token sequences, for random access during training.

A file is an Arrow stream followed by a footer with its batch offsets. Every batch except the last
holds the same number of sequences, so a sequence can be located from its index, and reads from a
memory-mapped file are zero-copy. Both columns are fixed-size lists:

- ``input_ids``: the concatenated token ids, zero-padded after the file's last document;
- ``attention_mask``: one bit per token, false for padding.

A sidecar index file lists each document's ``doc_id``, ``start`` token offset and ``n_tokens``.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

from clickledger.llm.arrays import lengths_to_offsets

_INDEX_SUFFIX = ".documents"
_INDEX_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class SequenceLayout:
    sequence_length: int = 2048
    batch_sequences: int = 256

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.batch_sequences) < 1:
            raise ValueError(f"Out of range: {self}")


def write_sequences(
    uri: str,
    documents: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    dtype: np.dtype,
    layout: SequenceLayout,
) -> int:
    """Write batches of ``(doc_ids, lengths, token_ids)`` and return the total token count."""
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(dtype), layout.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
        }
    )

    def to_padded_batch(token_ids: np.ndarray) -> pa.RecordBatch:
        padding = (0, -len(token_ids) % layout.sequence_length)
        columns = np.pad(token_ids, padding), np.pad(
            np.ones(len(token_ids), bool), padding
        )
        arrays = [
            pa.FixedSizeListArray.from_arrays(c, layout.sequence_length)
            for c in columns
        ]
        return pa.record_batch(arrays, schema)

    batch_tokens = layout.sequence_length * layout.batch_sequences
    buffer, n_tokens = np.empty(0, dtype), 0
    with _open_writer(uri, schema) as sequence_writer, _open_writer(
        uri + _INDEX_SUFFIX, _INDEX_SCHEMA
    ) as index_writer:
        for doc_ids, lengths, token_ids in documents:
            starts = n_tokens + lengths_to_offsets(lengths)[:-1]
            index_writer.write(
                pa.record_batch([doc_ids, starts, lengths], _INDEX_SCHEMA)
            )
            buffer, n_tokens = np.concatenate([buffer, token_ids]), n_tokens + len(
                token_ids
            )
            while len(buffer) >= batch_tokens:
                sequence_writer.write(to_padded_batch(buffer[:batch_tokens]))
                buffer = buffer[batch_tokens:]
        if len(buffer):
            sequence_writer.write(to_padded_batch(buffer))
    return n_tokens


class SequenceFile:
    """Random-access reader. Local files are memory-mapped; remote files are read by batch."""

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self._reader = _reader(uri)
        self._number, self._batch = 0, self._reader.get_batch(0)
        self._batch_sequences = len(self._batch)
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(self._get_batch(last_index))

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(number, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(number)
        batch = self._get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[pa.RecordBatch]:
        index_reader = _reader(self._uri + _INDEX_SUFFIX)
        return map(index_reader.get_batch, range(index_reader.num_record_batches))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, which may cross sequence boundaries."""
        batch_tokens = self._batch_sequences * self.sequence_length
        first_index = start // batch_tokens
        last_index = (end - 1) // batch_tokens
        batches = map(self._get_batch, range(first_index, last_index + 1))
        token_ids = np.concatenate(
            [batch["input_ids"].values.to_numpy() for batch in batches]
        )
        return token_ids[
            start - first_index * batch_tokens : end - first_index * batch_tokens
        ]

    def _get_batch(self, number: int) -> pa.RecordBatch:
        if number != self._number:
            self._number, self._batch = number, self._reader.get_batch(number)
        return self._batch


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def _open_writer(uri: str, schema: pa.Schema) -> Iterator[pa.ipc.RecordBatchFileWriter]:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        yield writer


def _reader(uri: str) -> pa.ipc.RecordBatchFileReader:
    filesystem, path = _resolve_uri(uri)
    return pa.ipc.open_file(filesystem.open_input_file(path))
