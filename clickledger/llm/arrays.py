"""Small numpy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of 32-bit keys, by way of the much faster plain sort."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``budget``. A heavier element stands alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with every bit made to depend on all the others."""
    increment, first, second = map(np.uint64, _SPLITMIX)
    values = values + increment
    for shift, multiplier in ((30, first), (27, second)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ values >> np.uint64(31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Fixed random-looking multipliers, each of which permutes the 64-bit integers."""
    return mix64(np.arange(count, dtype=np.uint64)) | np.uint64(3)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every window of ``width`` values by doubling. The two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window, the same in any task."""
    multipliers = iter(generate_odd_multipliers(width.bit_length()))

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * next(multipliers)
        combined += right
        return combined

    return mix64(reduce_windows(values.astype(np.uint64), width, combine))


def factorize_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A small number for every window of 32-bit codes, equal exactly where the windows are."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left << 32 | right, return_inverse=True)[1]

    return reduce_windows(codes.astype(np.int64), width, combine)


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The least of ``values[start:end]`` for many ranges, none of which may be empty."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    rows = levels * np.int64(len(values))
    return np.minimum(
        table.take(rows + starts), table.take(rows + ends - (1 << levels))
    )
