"""b-bit MinHash signatures and multi-index hashing to find all pairs within a Hamming distance.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in
fewer than ``chunks * (errors + 1)`` symbols have a chunk with at most ``errors`` mismatches. Each
*probe* masks one combination of that many symbols in one chunk, so such a pair is guaranteed to
collide in at least one probe. See Li and König, "b-bit minwise hashing", WWW 2010, and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, shiftleft, xxhash64

from clickledger.llm.arrays import generate_odd_multipliers, mix64

_PROBE_BITS = 10
_BATCH_ROWS = 32


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index over signatures of ``chunks * chunk_symbols`` symbols, each ``bits`` bits wide.

    The defaults find every pair that differs in up to 31 of 64 symbols. Sets with a Jaccard
    similarity of 0.75 differ in 16 on average, and in more than 31 about once in 70,000 pairs.
    """

    chunks: int = 16
    chunk_symbols: int = 4
    bits: int = 16
    errors: int = 1

    def __post_init__(self) -> None:
        is_valid_width = 0 < self.bits <= 16 and self.chunk_symbols * self.bits <= 64
        if not (
            is_valid_width
            and 0 <= self.errors < self.chunk_symbols
            and self.probes <= 1 << _PROBE_BITS
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def probes(self) -> int:
        return self.chunks * len(self._compared)

    @cached_property
    def _compared(self) -> np.ndarray:
        """The unmasked symbol positions for each probe of a chunk."""
        positions = range(self.chunk_symbols)
        return np.array(list(combinations(positions, self.chunk_symbols - self.errors)))

    @cached_property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols, dtype=np.uint64) * np.uint64(self.bits)

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        """Compute a MinHash signature for each set, packed as one long per chunk.

        ``starts`` gives the offset of each set in ``hashes``.
        """
        permutations = generate_odd_multipliers(self.chunks * self.chunk_symbols)
        minima = np.stack(
            [np.minimum.reduceat(hashes * perm, starts) for perm in permutations], 1
        )
        symbols = mix64(minima) >> np.uint64(64 - self.bits)
        chunks = (symbols.reshape(-1, self.chunk_symbols) << self._shifts).sum(axis=1)
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * self.chunks
        return pa.ListArray.from_arrays(offsets, chunks.view(np.int64))

    def symbols(self, signatures: pa.ListArray) -> np.ndarray:
        """Unpack each signature into one row of symbols."""
        chunks = signatures.flatten().to_numpy().view(np.uint64)
        symbols = chunks[:, None] >> self._shifts & np.uint64((1 << self.bits) - 1)
        return symbols.astype(np.uint16).reshape(-1, self.chunks * self.chunk_symbols)

    def buckets(self, chunk_index: Column, chunk: Column) -> Column:
        """Return a bucket ID for each probe of a chunk, with the probe ID in its low bits."""
        buckets = []
        for mask_index, positions in enumerate(self._compared.tolist()):
            mask = sum(
                ((1 << self.bits) - 1) << position * self.bits for position in positions
            )
            masked_hash = xxhash64(
                chunk.bitwiseAND(int(np.uint64(mask).view(np.int64)))
            )
            probe_id = chunk_index * len(self._compared) + mask_index
            buckets.append(
                shiftleft(masked_hash, _PROBE_BITS).bitwiseOR(probe_id.cast("long"))
            )
        return array(*buckets)

    def close_pairs(
        self,
        bucket: int,
        left: np.ndarray,
        right: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidate pairs within ``max_distance`` that first collide in ``bucket``.

        Using only the first colliding probe deduplicates pairs across buckets.
        """
        is_close = np.zeros_like(candidate_mask)
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        for start in range(0, len(rows), _BATCH_ROWS):
            batch = rows[start : start + _BATCH_ROWS]
            matches = left[batch, None] == right
            distances = left.shape[1] - np.bitwise_count(np.packbits(matches, 2)).sum(
                2, np.int32
            )
            i, j = np.nonzero(candidate_mask[batch] & (distances <= self.max_distance))
            if len(i):
                by_chunk = matches[i, j].reshape(
                    len(i), self.chunks, self.chunk_symbols
                )
                collisions = (
                    by_chunk[:, :, self._compared]
                    .all(axis=3)
                    .reshape(len(i), self.probes)
                )
                is_close[batch[i], j] = collisions.argmax(axis=1) == bucket % (
                    1 << _PROBE_BITS
                )
        return is_close
