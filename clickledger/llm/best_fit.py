"""Best-fit bin packing for one shard. Items with overlapping conflict bitmaps cannot share a bin."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence

# _ITEM is set on every item but no bin, so every item conflicts with _NO_BINS (all bits set).
_ITEM = 1
_NO_BINS = -1


def build_conflict_bitmaps(*columns: Sequence[Hashable | None]) -> list[int]:
    """Build a bitmap per row, with one bit for each non-null column value shared with another row."""
    bitmaps, next_bit = [0] * len(columns[0]), _ITEM << 1
    for column in columns:
        bit_by_value = {}
        for value, count in Counter(column).most_common():
            if value is not None and count > 1:
                bit_by_value[value], next_bit = next_bit, next_bit << 1
        bitmaps = [
            bitmap | bit_by_value.get(v, 0)
            for bitmap, v in zip(bitmaps, column, strict=True)
        ]
    return bitmaps


class BinIndex:
    """Index of open bins by residual capacity, with a conflict bitmap for each bin's contents.

    A segment tree over residual capacities stores the bits common to all bins under each node. The
    successor search prunes nodes whose common bits conflict with the item, so a source present in
    nearly every bin costs no more to place than a rare one.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._common = [_NO_BINS] * (2 * self._leaves)
        self._by_residual: dict[int, list[int]] = defaultdict(list)
        self._bitmaps: list[int] = []

    def place(self, size: int, bitmap: int) -> tuple[int, int]:
        """Place an item in the best-fit compatible bin or a new one. Return the bin ID and offset."""
        bin_id, residual = self._take_tightest(size, bitmap | _ITEM)
        self._bitmaps[bin_id] |= bitmap
        if new_residual := residual - size:
            self._by_residual[new_residual].append(bin_id)
            self._note(
                new_residual,
                self._common[self._leaves + new_residual] & self._bitmaps[bin_id],
            )
        return bin_id, self._capacity - residual

    def _take_tightest(self, size: int, bitmap: int) -> tuple[int, int]:
        while (residual := self._successor(size, bitmap)) is not None:
            bin_ids = self._by_residual[residual]
            common_bits = _NO_BINS
            for idx in reversed(range(len(bin_ids))):
                if not self._bitmaps[bin_ids[idx]] & bitmap:
                    if len(bin_ids) == 1:
                        self._note(residual, _NO_BINS)
                    return bin_ids.pop(idx), residual
                common_bits &= self._bitmaps[bin_ids[idx]]
            self._note(residual, common_bits)
            size = residual + 1
        self._bitmaps.append(0)
        return len(self._bitmaps) - 1, self._capacity

    def _successor(self, size: int, bitmap: int) -> int | None:
        """Find the smallest residual capacity of at least ``size`` that may have a compatible bin."""
        node = self._leaves + size
        while True:
            if self._common[node] & bitmap:
                node += 1
                node //= node & -node
                if node == 1:
                    return None
            elif node < self._leaves:
                node *= 2
            else:
                return node - self._leaves

    def _note(self, residual: int, common_bits: int) -> None:
        node = self._leaves + residual
        while node and self._common[node] != common_bits:
            self._common[node] = common_bits
            common_bits &= self._common[node ^ 1]
            node //= 2
