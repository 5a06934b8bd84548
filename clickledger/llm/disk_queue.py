"""Arrays and a priority queue that spill to disk when they exceed a memory budget."""

from __future__ import annotations

import os
import tempfile
from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from clickledger.llm.arrays import stable_argsort


@dataclass(frozen=True)
class SpillStorage:
    """Spill location and per-structure memory budget. Spilling is disabled if ``folder`` is None.

    Spill files are anonymous and are deleted when their task ends, so a failed task leaks no files.
    ``block_length`` is the number of elements processed at a time.
    """

    folder: str | None
    memory_bytes: int = 8 << 20
    block_length: int = 1 << 15

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled random-access array, memory-mapped if it exceeds the budget."""
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class _SpilledBlock(NamedTuple):
    offset: int
    nbytes: int
    shape: tuple[int, ...]


class BlockStore:
    """Stores int32 blocks in memory or on disk. Each block must be retrieved at most once."""

    def __init__(self, storage: SpillStorage) -> None:
        self._disk = storage
        self._file = None
        self._held_bytes = 0

    def put(self, block: np.ndarray) -> np.ndarray | _SpilledBlock:
        if (
            self._disk.folder is None
            or self._held_bytes + block.nbytes <= self._disk.memory_bytes
        ):
            self._held_bytes += block.nbytes
            return block.copy()
        self._file = self._file or tempfile.TemporaryFile(dir=self._disk.folder)
        return _SpilledBlock(
            self._file.tell(), self._file.write(block.tobytes()), block.shape
        )

    def take(self, handle: np.ndarray | _SpilledBlock) -> np.ndarray:
        if isinstance(handle, np.ndarray):
            self._held_bytes -= handle.nbytes
            return handle
        self._file.flush()
        data = os.pread(self._file.fileno(), handle.nbytes, handle.offset)
        return np.frombuffer(data, np.int32).reshape(handle.shape)

    def close(self) -> None:
        if self._file:
            self._file.close()


class PopResult(NamedTuple):
    """Popped tuples, sorted by key. All keys still in the queue are at least ``horizon``."""

    tuples: np.ndarray
    horizon: int
    is_one_key: bool


class DiskQueue:
    """A monotone priority queue of integer tuples, with FIFO ordering for equal keys.

    A block has one column per tuple, with the keys in its first row. ``boundaries`` partitions the
    keys into ranges (bands). A multi-key band must fit in memory because it is popped whole; a
    single-key band can be any size. Keys must not be pushed below the most recently popped band.
    """

    def __init__(self, boundaries: np.ndarray, storage: SpillStorage) -> None:
        self._edges = boundaries
        self._bands = [deque() for _ in boundaries[1:]]
        self._current = 0
        self._length = 0
        self._block_length = storage.block_length
        self._store = BlockStore(storage)

    def __len__(self) -> int:
        return self._length

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue a block of tuples, which must already be sorted by key."""
        splits = np.searchsorted(tuples[0], self._edges)
        for band in np.flatnonzero(np.diff(splits)).tolist():
            self._bands[band].append(
                self._store.put(tuples[:, splits[band] : splits[band + 1]])
            )
        self._length += tuples.shape[1]

    def pop(self) -> PopResult:
        """Remove and return roughly one block of the tuples with the smallest keys."""
        while not self._bands[self._current]:
            self._current += 1
        band = self._bands[self._current]
        low, high = self._edges[self._current : self._current + 2].tolist()
        is_one_key = high - low == 1
        blocks, count = [], 0
        while band and not (is_one_key and count >= self._block_length):
            blocks.append(self._store.take(band.popleft()))
            count += blocks[-1].shape[1]
        self._length -= count
        tuples = np.concatenate(blocks, axis=1)
        if not is_one_key:
            tuples = tuples.take(stable_argsort(tuples[0]), axis=1)
        return PopResult(tuples, low if band else high, is_one_key)

    def close(self) -> None:
        self._store.close()
