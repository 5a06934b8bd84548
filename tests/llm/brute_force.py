"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import groupby


def mark_duplicate_units(
    texts: Sequence[bytes | tuple], window: int
) -> list[list[bool]]:
    """Return a mask per text marking the bytes or tokens covered by a duplicated window."""
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                mask[start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def make_shingles(words: Sequence, width: int = 5) -> set[tuple]:
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}
