"""Word-level suffix automaton for a single reference shard (Blumer et al., 1985)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from clickledger.llm.arrays import concat_ranges
from clickledger.llm.texts import Spans, Words


class SuffixAutomaton:
    """Index of the word sequences in a shard's passages that tracks which occur at least twice.

    Every sequence in a passage flagged by ``has_duplicates`` counts as repeated.
    """

    def __init__(self, passages: Words, has_duplicates: np.ndarray) -> None:
        self._vocabulary = passages.vocabulary
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]

        codes = passages.codes.tolist()
        last = 0
        duplicate_states = []
        for passage_idx, (start, end) in enumerate(pairwise(passages.offsets.tolist())):
            # End each passage with a unique sentinel so matches cannot cross passage boundaries.
            states = self._extend(last, [*codes[start:end], -1 - passage_idx])
            last = states[-1]
            if has_duplicates[passage_idx]:
                duplicate_states += states
        # A suffix link target is repeated: it has the linking state's end positions plus its own.
        is_repeated = np.zeros(len(self._links), bool)
        is_repeated[self._links[1:] + duplicate_states + [0]] = True
        self._recurs = is_repeated.tobytes()

    def repeated_spans(self, texts: Words, min_words: int) -> Spans:
        """Find maximal spans of at least ``min_words`` words that are repeated in the shard."""
        vocab_mapping = (
            pc.index_in(texts.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        codes = vocab_mapping[texts.codes]
        # Out-of-vocabulary (OOV) words end any match, so only scan long enough in-vocabulary runs.
        oov_positions = np.flatnonzero(codes < 0)
        starts = np.sort(np.concatenate([texts.offsets[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([texts.offsets[1:], oov_positions]))
        meets_min_length = ends - starts >= min_words
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]

        statistics = []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            statistics += self.matching_statistics(codes[start:end].tolist())
        lengths = np.array(statistics, np.int64)
        is_maximal = (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        match_ends = concat_ranges(starts + 1, ends - starts)[is_maximal]
        return Spans.located(
            texts.offsets, match_ends - lengths[is_maximal], match_ends
        )

    def matching_statistics(self, codes: list[int]) -> list[int]:
        """Return, for each position, the length of the longest suffix repeated in the shard."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        is_repeated = self._recurs
        statistics, state, match_length = [], 0, 0
        for code in codes:
            while state and code not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(code, 0)
            match_length = match_length + 1 if state else 0
            statistics.append(
                match_length if is_repeated[state] else lengths[links[state]]
            )
        return statistics

    def _extend(self, last: int, codes: list[int]) -> list[int]:
        """Extend the automaton from state ``last`` and return the state reached after each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        states = []
        for code in codes:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            states.append(last)
            while state >= 0 and code not in transitions[state]:
                transitions[state][code] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = transitions[state][code]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][code] == target:
                    transitions[state][code] = clone
                    state = links[state]
        return states
