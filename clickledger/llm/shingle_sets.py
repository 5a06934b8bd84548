"""Executor-side near-duplicate detection: sketching, candidate generation and verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import xxhash

from clickledger.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    hash_windows,
    factorize_windows,
)
from clickledger.llm.hamming_index import HammingIndex
from clickledger.llm.tasks import Batches
from clickledger.llm.texts import Texts, Words

# A panel is a group of candidate pairs verified together. Limiting each side to about this many
# shingles bounds the amount of text that a task loads.
_PANEL_SHINGLES = 200_000
_BATCH_MEMBERS = 50_000

_PANEL_ASSIGNMENT_SCHEMA = pa.schema(
    [
        ("panel", pa.int64()),
        ("node", pa.int64()),
        ("component", pa.int64()),
        ("partners", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class SimilarityRule:
    """Links texts whose ``shingle_words``-gram sets have Jaccard similarity >= ``percent``%."""

    percent: int = 75
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(f"Out of range: {self}")

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the size, digest and signature of each text's shingle set.

        An empty set uses the row key as its digest.
        """
        words = _lower_case_words(batch)
        padded, starts, counts = self._padded(words, words.hashes())
        hashes = hash_windows(padded, self.shingle_words)[concat_ranges(starts, counts)]
        shingle_sets = _to_sorted_sets(hashes, counts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64) * (
            np.diff(words.offsets) > 0
        )
        rows = zip(shingle_sets, sizes, batch["key"].to_pylist(), strict=True)
        return pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(s) if size else key for s, size, key in rows
                ],
                "signature": self.index.signatures(
                    hashes, lengths_to_offsets(counts)[:-1]
                ),
            }
        )

    def screen(self, tiles: Batches) -> Batches:
        """Compare signatures within each tile and assign the candidate pairs to panels."""
        for batch in tiles:
            sizes = batch["members"].value_lengths().to_numpy()
            for row_slice in slice_by_weight(sizes, _BATCH_MEMBERS):
                if assignments := list(self._seats(batch[row_slice])):
                    yield pa.record_batch(
                        list(map(list, zip(*assignments, strict=True))),
                        _PANEL_ASSIGNMENT_SCHEMA,
                    )

    def confirm(self, assignments: pa.RecordBatch) -> pa.RecordBatch:
        """Verify the candidate pairs of complete panels using their full shingle sets.

        Returns only the edges needed to connect matching components (a spanning forest).
        Shingles are factorized rather than hashed, so the comparison is exact.
        """
        nodes, first_rows, node_indices = np.unique(
            assignments["node"].to_numpy(), True, True
        )
        words = _lower_case_words(assignments.take(first_rows))
        padded, starts, counts = self._padded(words, words.codes + 1)
        shingle_sets = _to_sorted_sets(
            factorize_windows(padded, self.shingle_words)[
                concat_ranges(starts, counts)
            ],
            counts,
        )
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = np.concatenate(shingle_sets)
        set_starts = lengths_to_offsets(sizes)

        components = assignments["component"].to_numpy()[first_rows]
        edges = []
        in_current_set = np.zeros(len(padded) + 1, bool)
        for current, candidate_nodes in zip(
            node_indices, assignments["partners"], strict=True
        ):
            candidates = np.searchsorted(nodes, candidate_nodes.values.to_numpy())
            candidates = candidates[components[candidates] != components[current]]
            if not len(candidates):
                continue
            in_current_set[shingle_sets[current]] = True
            hits = in_current_set[
                shingles[concat_ranges(set_starts[candidates], sizes[candidates])]
            ]
            in_current_set[shingle_sets[current]] = False
            n_shared = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match = 100 * n_shared >= self.percent * (
                sizes[current] + sizes[candidates] - n_shared
            )
            for matched_component in set(components[candidates[is_match]].tolist()):
                edges.append((components[current], matched_component))
                components[components == matched_component] = components[current]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch({"a": src, "b": dst})

    def _padded(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Zero-pad texts that are shorter than one shingle.

        Returns the padded values, and the start offset and shingle count of each text.
        """
        lengths = np.diff(words.offsets)
        padded_lengths = np.maximum(lengths, self.shingle_words)
        offsets = lengths_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], lengths)] = values
        return padded, offsets[:-1], padded_lengths - self.shingle_words + 1

    def _seats(self, tiles: pa.RecordBatch) -> Iterator[tuple]:
        members = tiles["members"].flatten()
        fields = ("block", "node", "component", "n_shingles")
        blocks, nodes, components, sizes = (
            members.field(name).to_numpy() for name in fields
        )
        symbols = self.index.symbols(members.field("signature"))
        bounds = pairwise(
            lengths_to_offsets(tiles["members"].value_lengths().to_numpy()).tolist()
        )
        tile_keys = zip(
            *(tiles[name].to_pylist() for name in ("bucket", "low", "high")),
            strict=True,
        )

        for (bucket, low, high), (start, end) in zip(tile_keys, bounds, strict=True):
            left, right = (
                start + np.flatnonzero(blocks[start:end] == b) for b in (low, high)
            )
            compare_mask = components[left, None] != components[right]
            if low == high:
                compare_mask &= left[:, None] < right
            is_candidate = self.index.close_pairs(
                bucket, symbols[left], symbols[right], compare_mask
            )
            if not is_candidate.any():
                continue
            side_slices = (
                slice_by_weight(sizes[side], _PANEL_SHINGLES) for side in (left, right)
            )
            for panel_index, (rows, columns) in enumerate(product(*side_slices)):
                panel_id = (
                    xxhash.xxh3_64_intdigest(np.array([bucket, low, high, panel_index]))
                    >> 1
                )
                pair_mask = is_candidate[rows, columns]
                right_members = right[columns]
                candidates_by_member = dict.fromkeys(
                    right_members[pair_mask.any(axis=0)].tolist(), nodes[:0]
                )
                for row in np.flatnonzero(pair_mask.any(axis=1)):
                    candidates_by_member[left[rows][row]] = nodes[
                        right_members[pair_mask[row]]
                    ]
                for member, candidate_nodes in candidates_by_member.items():
                    yield panel_id, nodes[member], components[member], candidate_nodes


def _lower_case_words(batch: pa.RecordBatch) -> Words:
    data, offsets = Texts.of(batch["text"])
    return Words(Texts(data.lower(), offsets))


def _to_sorted_sets(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_segments = (
        np.sort(values[start:end])
        for start, end in pairwise(lengths_to_offsets(counts).tolist())
    )
    return [segment[run_start_mask(segment)] for segment in sorted_segments]
