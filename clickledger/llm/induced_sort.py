"""Build one shard's suffix array and longest common prefix (LCP) array by external induced sorting.

A suffix is S-type if it is smaller than the next suffix in the text, and L-type otherwise. An *LMS*
(leftmost S-type) position is an S-type position preceded by an L-type one. Once the LMS suffixes
are sorted, two passes over a priority queue induce the order of all other suffixes, along with each
suffix's LCP with its neighbour. LMS suffixes are sorted by ranking the LMS substrings and
recursively sorting the suffixes of the resulting reduced text, which is at most half as long.

This follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory"
(2013), but pops a block of tuples at a time so the work can be vectorized with NumPy. Queues and
sorted sequences spill to disk, and the text at each recursion level is memory-mapped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing

import numpy as np

from clickledger.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    range_minima,
    concat_ranges,
    stable_argsort,
)
from clickledger.llm.disk_queue import BlockStore, SpillStorage, DiskQueue, PopResult

# Blocks of sorted suffixes: their positions, and the LCP of each with the previous suffix.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]

# Fields of a queued tuple. KEY is twice the first symbol, plus one for a seed. ORIGIN is the index
# of the block that induced the tuple. BEFORE is the minimum LCP in that block since it last induced
# the same key, and AFTER is the minimum over the rest of the block. A seed's BEFORE is its own LCP.
_KEY, _POSITION, _ORIGIN, _BEFORE, _AFTER = range(5)

_KEY_LIMIT = 1 << 31
_SAMPLES_PER_BAND = 32


def sort_suffixes_descending(
    text: np.ndarray, max_lcp: int, storage: SpillStorage
) -> Suffixes:
    """Yield the suffixes of ``text`` in descending order, with LCPs capped at ``max_lcp``.

    The text must end with a unique 0 sentinel, whose suffix is omitted.
    """
    if len(text) >= _KEY_LIMIT or not 0 < max_lcp < np.iinfo(np.int16).max:
        raise ValueError(
            f"Cannot sort {len(text)} symbols with common prefixes of up to {max_lcp}"
        )
    seeds = _sort_lms_suffixes(
        text, _find_lms_positions(text, storage), max_lcp, storage
    )
    for tuples, lcp in _induce(text, seeds, max_lcp, storage):
        yield tuples[_POSITION], lcp


def _find_lms_positions(text: np.ndarray, storage: SpillStorage) -> np.ndarray:
    """Return all LMS positions in text order, ending with the sentinel."""
    lms_positions = storage.zeros(len(text) // 2 + 1, np.int32)
    count = 0
    run_ends = np.empty(0, np.int64)
    is_s_type = np.empty(0, bool)
    for start in range(0, len(text), storage.block_length):
        block = text[start : start + storage.block_length + 1]
        indices = np.flatnonzero(block[1:] != block[:-1])
        run_ends = np.concatenate([run_ends[-1:], start + indices])
        is_s_type = np.concatenate(
            [is_s_type[-1:], block[indices + 1] > block[indices]]
        )
        indices = run_ends[:-1][is_s_type[1:] & ~is_s_type[:-1]] + 1
        lms_positions[count : count + len(indices)] = indices
        count += len(indices)
    lms_positions[count] = len(text) - 1
    return lms_positions[: count + 1]


def _sort_lms_suffixes(
    text: np.ndarray, lms_positions: np.ndarray, max_lcp: int, storage: SpillStorage
) -> Suffixes:
    """Sort the LMS suffixes recursively and map reduced-text LCPs back to the original text."""
    prev_block = lms_positions[-1:]
    yield prev_block, np.zeros(1, np.int16)
    if len(lms_positions) == 1:
        return
    reduced_suffixes = sort_suffixes_descending(
        _rank_lms_substrings(text, lms_positions, storage), max_lcp, storage
    )
    for lms_indices, reduced_lcp in _reverse_suffixes(reduced_suffixes, storage):
        positions = lms_positions[lms_indices]
        prev_positions = np.concatenate([prev_block[-1:], positions[:-1]])
        base_lcp = np.minimum(
            lms_positions[lms_indices + reduced_lcp] - positions, max_lcp
        )
        yield positions, base_lcp + _common_prefix_lengths(
            text, prev_positions + base_lcp, positions + base_lcp, max_lcp - base_lcp
        )
        prev_block = positions


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, storage: SpillStorage
) -> np.ndarray:
    """Build the reduced text by assigning each LMS substring an order-preserving rank."""
    starts = range(0, len(lms_positions), storage.block_length)
    blocks = (lms_positions[start : start + storage.block_length] for start in starts)
    seeds = (
        (block[stable_argsort(text[block])], np.zeros_like(block)) for block in blocks
    )

    ranks = storage.zeros(len(lms_positions), np.int32)
    rank = len(lms_positions)
    last_position, last_length = 0, 0
    for tuples, _ in _induce(text, seeds, 0, storage):
        s_positions = tuples[_POSITION][tuples[_KEY] & 1 == 0]
        positions = s_positions[text[s_positions - 1] > text[s_positions]]
        if not len(positions):
            continue
        lms_indices = np.searchsorted(lms_positions, positions)
        lengths = lms_positions[lms_indices + 1] - positions + 1
        prev_positions = np.concatenate([[last_position], positions[:-1]])
        same_length = lengths == np.concatenate([[last_length], lengths[:-1]])
        is_new = (
            _common_prefix_lengths(
                text, prev_positions, positions, lengths * same_length
            )
            < lengths
        )
        ranks[lms_indices] = rank - np.cumsum(is_new)
        rank = ranks[lms_indices[-1]]
        last_position = positions[-1]
        last_length = lengths[-1]
    return ranks


def _induce(
    text: np.ndarray, lms_suffixes: Suffixes, max_lcp: int, storage: SpillStorage
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Induce L-type suffixes from LMS suffixes (ascending), then S-type from L-type (descending)."""

    def induce_l_type() -> Suffixes:
        for tuples, lcp in _InductionPass(text, 1, max_lcp, storage).run(lms_suffixes):
            is_induced = tuples[_KEY] & 1 == 0
            yield tuples[_POSITION][is_induced], lcp[is_induced]

    return _InductionPass(text, -1, max_lcp, storage).run(
        _reverse_suffixes(induce_l_type(), storage)
    )


def _reverse_suffixes(suffixes: Suffixes, storage: SpillStorage) -> Suffixes:
    with closing(BlockStore(storage)) as store:
        handles = [
            store.put(np.array(block, np.int32)) for block in suffixes if len(block[0])
        ]
        boundary_lcp = 0
        while handles:
            positions, lcp = store.take(handles.pop())
            yield positions[::-1], np.concatenate([[boundary_lcp], lcp[:0:-1]])
            boundary_lcp = lcp[0]


class _InductionPass:
    """One induced sorting pass in ``direction`` 1 or -1, where suffix ``i`` enqueues ``i - 1``.

    If ``max_lcp`` is 0, tuples omit the LCP fields.
    """

    def __init__(
        self, text: np.ndarray, direction: int, max_lcp: int, storage: SpillStorage
    ) -> None:
        self._text = text
        self._direction = direction
        self._cap = max_lcp
        self._disk = storage
        self._block_minima: list[int] = []
        self._last = self._tuples(np.array([-_KEY_LIMIT]), 0)

    def run(self, seeds: Suffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of tuples and their LCPs in this pass's sort order, including the seeds."""
        with closing(DiskQueue(self._band_edges(), self._disk)) as queue:
            for positions, lcp in seeds:
                queue.push(self._tuples(self._keys(positions) + 1, positions, lcp))
            while queue:
                block, children = self._completed(queue.pop())
                lcp, induced = self._advance(block, children)
                queue.push(induced)
                yield block, lcp

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return np.multiply(
            self._text.take(positions), 2 * self._direction, dtype=np.int32
        )

    def _tuples(
        self,
        keys: np.ndarray,
        positions: np.ndarray | int,
        lcp_before: np.ndarray | int = 0,
        lcp_after: np.ndarray | int = 0,
    ) -> np.ndarray:
        fields = (keys, positions, len(self._block_minima), lcp_before, lcp_after)
        tuples = np.empty((len(fields) if self._cap else _ORIGIN, len(keys)), np.int32)
        for row, values in zip(tuples, fields, strict=False):
            row[:] = values
        return tuples

    def _band_edges(self) -> np.ndarray:
        """Sample keys to pick bands of about one block. Frequent symbols get dedicated bands."""
        length = len(self._text)
        num_samples = _SAMPLES_PER_BAND * length // self._disk.block_length
        keys = np.sort(
            self._keys(np.random.default_rng(0).integers(length, size=num_samples))
        )
        distinct_keys, counts = np.unique(keys, return_counts=True)
        hot_keys = distinct_keys[counts >= _SAMPLES_PER_BAND // 2]
        quantiles = keys[_SAMPLES_PER_BAND::_SAMPLES_PER_BAND]
        key_limits = [-_KEY_LIMIT, _KEY_LIMIT - 1]
        boundaries = np.concatenate(
            [key_limits, quantiles, hot_keys, hot_keys + 1, hot_keys + 2]
        )
        return np.unique(boundaries).astype(np.int32)

    def _completed(self, popped: PopResult) -> tuple[np.ndarray, np.ndarray]:
        """Merge the popped tuples with the suffixes they transitively induce below ``horizon``.

        Also returns, for each tuple, the index in the block of the tuple it induces, or -1.
        """
        tuples = popped.tuples
        count = popped.tuples.shape[1]
        heads, lengths = self._chains(popped)
        if not len(heads):
            return tuples, np.full(count, -1)
        positions = -concat_ranges(1 - tuples[_POSITION][heads], lengths)
        tuples = np.hstack(
            [tuples, self._tuples(self._keys(positions), positions, self._cap)]
        )
        indices = np.arange(tuples.shape[1])
        parents = indices - (indices >= count)
        parents[count + lengths_to_offsets(lengths)[:-1]] = heads

        # For equal keys, popped tuples sort first and induced tuples follow in their parents' order.
        ranks = tuples[_KEY] * np.int64(count + 1) + np.minimum(indices, count)
        ancestors = parents
        while True:
            order = np.argsort(ranks, kind="stable")
            ranks[order] = np.cumsum(run_start_mask(ranks[order])) - 1
            if ranks[order[-1]] == len(ranks) - 1:
                break
            ranks = ranks * len(ranks) + ranks[ancestors]
            ancestors = ancestors[ancestors]
        children = np.full(len(ranks), -1)
        children[ranks[parents[count:]]] = ranks[count:]
        return tuples.take(order, axis=1), children

    def _chains(self, popped: PopResult) -> tuple[np.ndarray, np.ndarray]:
        """Return the head index and length of each induction chain below ``popped.horizon``."""
        keys, positions = popped.tuples[:_ORIGIN]
        next_keys = self._keys(positions - 1)
        heads = np.flatnonzero(
            (next_keys >= keys) & (next_keys < popped.horizon) & (positions > 0)
        )
        starts = limits = positions[heads]
        if popped.is_one_key:
            limits = np.minimum(
                limits, 1 + self._disk.block_length // max(len(heads), 1)
            )

        def can_extend_chain(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            current_positions = starts[rows] - offsets
            induced_keys = self._keys(current_positions - 1)
            return (induced_keys >= self._keys(current_positions)) & (
                induced_keys < popped.horizon
            )

        return heads, _run_lengths(can_extend_chain, limits)

    def _advance(
        self, block: np.ndarray, children: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's LCPs and the induced tuples that belong to later blocks."""
        next_keys = self._keys(block[_POSITION] - 1)
        sources = np.flatnonzero((next_keys >= block[_KEY]) & (block[_POSITION] > 0))
        sources = sources[stable_argsort(next_keys[sources])]
        next_keys = next_keys[sources]
        children = children[sources]
        in_block = np.flatnonzero(children >= 0)
        out_of_block = np.flatnonzero(children < 0)
        to_enqueue = (
            next_keys[out_of_block],
            block[_POSITION][sources[out_of_block]] - 1,
        )
        if not self._cap:
            return np.zeros(block.shape[1], np.int16), self._tuples(*to_enqueue)

        ends = sources + 1
        starts = np.where(run_start_mask(next_keys), 0, np.roll(ends, 1))
        lcp = self._carried_prefixes(block)
        while len(in_block):
            bounds = range_minima(lcp, starts[in_block], ends[in_block]) + 1
            is_tighter = bounds < lcp[children[in_block]]
            if not is_tighter.any():
                break
            lcp[children[in_block[is_tighter]]] = bounds[is_tighter]

        lcp_before = range_minima(lcp, starts[out_of_block], ends[out_of_block])
        tail_minima = np.minimum.accumulate(np.append(lcp, np.int16(self._cap))[::-1])[
            ::-1
        ]
        induced = self._tuples(*to_enqueue, lcp_before, tail_minima[ends[out_of_block]])
        self._block_minima.append(tail_minima[0])
        self._last = block[:, -1:]
        return lcp, induced

    def _carried_prefixes(self, block: np.ndarray) -> np.ndarray:
        """Compute LCPs from tuple fields. Suffixes induced within this block get only upper bounds.

        The LCP of two induced suffixes with the same first symbol is one more than the LCP of the
        suffixes that induced them, which is the range minimum of the LCPs between those two.
        """
        previous = np.hstack([self._last, block[:, :-1]])
        is_induced = block[_KEY] & 1 == 0
        same_key = block[_KEY] == previous[_KEY]
        base_lcp = block[_BEFORE].copy()

        cross_block = np.flatnonzero(
            same_key & is_induced & (block[_ORIGIN] != previous[_ORIGIN])
        )
        base_lcp[cross_block] = np.minimum(
            base_lcp[cross_block], previous[_AFTER][cross_block]
        )
        nonadjacent = cross_block[
            block[_ORIGIN][cross_block] > previous[_ORIGIN][cross_block] + 1
        ]
        minima = np.array(self._block_minima, np.int16)
        gap_minima = range_minima(
            minima, previous[_ORIGIN][nonadjacent] + 1, block[_ORIGIN][nonadjacent]
        )
        base_lcp[nonadjacent] = np.minimum(base_lcp[nonadjacent], gap_minima)
        lcp = (np.minimum(base_lcp + is_induced, self._cap) * same_key).astype(np.int16)

        # A symbol's first seed follows its last induced suffix, so compare those two directly.
        first_seeds = np.flatnonzero(~is_induced & (block[_KEY] == previous[_KEY] + 1))
        pairs = previous[_POSITION][first_seeds], block[_POSITION][first_seeds]
        lcp[first_seeds] = _common_prefix_lengths(self._text, *pairs, self._cap)
        return lcp


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of positions, capped at ``limits``."""

    def is_equal(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return text.take(left[rows] + offsets) == text.take(right[rows] + offsets)

    return _run_lengths(
        is_equal, np.minimum(limits, len(text) - np.maximum(left, right))
    )


def _run_lengths(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Count each row's consecutive offsets from 0 that satisfy ``predicate``, up to ``limits``.

    The stride grows as fewer rows remain active.
    """
    lengths = limits.astype(np.int64)
    rows, offset = np.flatnonzero(limits > 0), 0
    while len(rows):
        stride = max(1, min(offset, 4096 // len(rows)))
        max_offsets = limits[rows] - 1
        failures = ~predicate(
            rows, np.minimum(offset + np.arange(stride)[:, None], max_offsets)
        )
        has_failed = failures.any(axis=0)
        ended = np.flatnonzero(has_failed)
        lengths[rows[ended]] = offset + (
            failures[:, ended].argmax(axis=0) if stride > 1 else 0
        )
        offset += stride
        rows = rows[~has_failed & (max_offsets >= offset)]
    return lengths
