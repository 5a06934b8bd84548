"""Flat array representations of text batches, their words and their spans."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickledger.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

WHITESPACE = b" \t\n\v\f\r"

SPANS_TYPE = "array<struct<start: long, end: long>>"


class Texts(NamedTuple):
    """A batch of texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class Bytes:
    """Texts as sequences of bytes."""

    def __init__(self, texts: Texts) -> None:
        self.offsets = texts.offsets
        self.codes = np.frombuffer(texts.data, np.uint8)

    def hashes(self) -> np.ndarray:
        return self.codes

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return start, end


class Words:
    """Texts as dictionary-encoded words. ``codes`` index into the batch-local ``vocabulary``."""

    def __init__(self, texts: Texts, separators: bytes = WHITESPACE) -> None:
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(texts.data.translate(word_byte_table), bool)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[texts.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

        words = Texts(
            texts.data.translate(None, separators),
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.to_arrow().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def distinct(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def distinct_hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct()), np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return self.distinct_hashes()[self.codes]

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[start], self.ends[end - 1]


class Spans(NamedTuple):
    """Half-open intervals in a batch, each relative to the start of the text at index ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Spans:
        """Build from a :data:`SPANS_TYPE` column, treating nulls as empty lists."""
        owner = lengths_to_segment_ids(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        spans = column.flatten()
        return cls(
            owner, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )

    @classmethod
    def located(cls, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spans:
        """Convert batch-relative bounds to text-relative spans."""
        owner = np.searchsorted(offsets, start, "right") - 1
        return cls(owner, start - offsets[owner], end - offsets[owner])

    def in_batch(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return batch-relative bounds. This is the inverse of :meth:`located`."""
        return self.start + offsets[self.owner], self.end + offsets[self.owner]

    def merged(self, *others: Spans) -> Spans:
        """Return the sorted union with ``others``, merging overlapping and adjacent spans."""
        owner, start, end = map(np.concatenate, zip(self, *others, strict=True))
        order = np.lexsort((start, owner))
        owner = owner[order]
        start = start[order]
        end = end[order]
        max_end = np.maximum.accumulate(owner << 32 | end)
        is_run_start = np.ones(len(owner), bool)
        is_run_start[1:] = (owner << 32 | start)[1:] > max_end[:-1]
        return Spans(
            owner[is_run_start],
            start[is_run_start],
            max_end[np.roll(is_run_start, -1)] & 0xFFFFFFFF,
        )

    def to_arrow(self, n_texts: int) -> pa.ListArray:
        """Return an Arrow array with one list of spans per text. The spans must be sorted."""
        offsets = np.searchsorted(self.owner, np.arange(n_texts + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)


def remove_byte_ranges(texts: Texts, start: np.ndarray, end: np.ndarray) -> Texts:
    """Remove byte ranges, which must be sorted, disjoint and each within a single text."""
    kept_ranges = zip(
        [0, *end.tolist()], [*start.tolist(), len(texts.data)], strict=True
    )
    offset_shifts = lengths_to_offsets(end - start)[
        np.searchsorted(start, texts.offsets)
    ]
    return Texts(
        b"".join(texts.data[a:b] for a, b in kept_ranges), texts.offsets - offset_shifts
    )
