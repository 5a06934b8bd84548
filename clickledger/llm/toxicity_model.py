"""The toxicity classifier: its word and character inputs, its windows and its training.

Each word enters the network as a word vector and as a character vector pooled over its character
n-grams, so that inflected and unseen words are recognised too. Both have learned coordinates and
one counted coordinate, the naive Bayes log-count ratio (Wang and Manning, 2012), which lets a few
hundred labels suffice. A text is as toxic as the worst of its overlapping windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickledger.llm import gru
from clickledger.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_weight,
    hash_windows,
)
from clickledger.llm.tasks import BATCH_BYTES, text_lengths
from clickledger.llm.texts import Texts, Words

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_NGRAM_BYTES = 6

# A count ratio is shrunk by this many imaginary average documents, and ignored below the floor.
_PRIOR_DOCUMENTS = 4
_EVIDENCE_FLOOR = 1.0

_BATCH_WINDOWS = 256
_CHANNELS = ("word", "character")


@dataclass(frozen=True)
class Hyperparameters:
    """The shape of the network and the course of its training."""

    window_words: int = 128
    stride_words: int = 96
    hidden: int = 8
    embedding: int = 3
    embedded_features: int = 2048
    steps: int = 240
    texts_per_class: int = 12
    rate: float = 0.03
    embedding_rate: float = 0.002
    seed: int = 0


class _TokenizedBatch:
    """A batch of texts as words, with hashes of each distinct word and of its character n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        plain = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
        )
        self.words = Words(Texts.of(plain), _SEPARATORS)
        letters, offsets = Texts.of(self.words.vocabulary)
        lengths = np.diff(offsets)
        room = np.maximum(lengths + 2, _NGRAM_BYTES)
        starts = lengths_to_offsets(room)
        grams = room - _NGRAM_BYTES + 1
        framed = np.zeros(starts[-1], np.uint8)
        framed[concat_ranges(starts[:-1] + 1, lengths)] = np.frombuffer(
            letters, np.uint8
        )
        self.counts = {"word": np.ones_like(grams), "character": grams}
        self.hashes = {
            "word": self.words.distinct_hashes(),
            "character": hash_windows(framed, _NGRAM_BYTES)[
                concat_ranges(starts[:-1], grams)
            ],
        }

    def text_counts(self, channel: str) -> tuple[np.ndarray, np.ndarray]:
        """The channel's distinct features, and how many texts hold each."""
        features, numbers = np.unique(self.hashes[channel], return_inverse=True)
        owners, words = _distinct_pairs(
            lengths_to_segment_ids(np.diff(self.words.offsets)), self.words.codes
        )
        counts = self.counts[channel]
        held = numbers[concat_ranges(lengths_to_offsets(counts)[words], counts[words])]
        _, held = _distinct_pairs(np.repeat(owners, counts[words]), held)
        return features, np.bincount(held, minlength=len(features))


class _FeatureVocabulary:
    """The features of one channel that are frequent or telling. Entry 0 stands for all others.

    ``evidence`` has a row for training texts of either label, each without that text's own count,
    and a last row for unseen texts. The network thus learns how far the counts can be trusted.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, embedded: int) -> None:
        clean, toxic = counts
        share = (toxic.sum() + 1) / (counts.sum() + 2)

        def evidence(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
            toxic_lift = np.maximum(toxic, 0) / (_PRIOR_DOCUMENTS * share) + 1
            clean_lift = np.maximum(clean, 0) / (_PRIOR_DOCUMENTS * (1 - share)) + 1
            return np.maximum(np.log(toxic_lift / clean_lift) - _EVIDENCE_FLOOR, 0)

        rows = np.zeros(len(hashes), np.int32)
        frequent = np.argsort(-(clean + toxic), kind="stable")[:embedded]
        rows[frequent] = np.arange(len(frequent)) + 1
        known = (rows > 0) | (evidence(clean - 1, toxic) > 0)
        clean, toxic = clean[known], toxic[known]
        table = [
            evidence(clean - 1, toxic),
            evidence(clean, toxic - 1),
            evidence(clean, toxic),
        ]
        self._hashes = pa.array(hashes[known])
        self.rows = np.pad(rows[known], (1, 0))
        self.evidence = np.pad(np.array(table, np.float32), ((0, 0), (1, 0)))

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        return pc.index_in(hashes, self._hashes).fill_null(-1).to_numpy() + 1


class _WindowedBatch(NamedTuple):
    """A batch cut into windows, with one column of ``vectors`` per distinct word."""

    reading: _TokenizedBatch
    vectors: np.ndarray
    embedding_rows: dict[str, np.ndarray]
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def codes(self, chosen: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of the ``chosen`` windows by step, and which of them are not padding."""
        places = np.arange(steps)[:, None]
        mask = places < self.lengths[chosen]
        return self.reading.words.codes[self.starts[chosen] + places * mask], mask

    def inputs(self, codes: np.ndarray) -> np.ndarray:
        return self.vectors.take(codes, axis=1).transpose(1, 0, 2)


class ToxicityModel:
    """Trained on the ``clean`` and ``toxic`` texts of a corpus whose ``toxic_share`` is given.

    Its size is bounded by its training sample. It scores a text without words as 0, and, if either
    class had no words to learn from, every other text as ``toxic_share``.
    """

    def __init__(
        self,
        clean: pa.Array,
        toxic: pa.Array,
        toxic_share: float,
        settings: Hyperparameters,
    ) -> None:
        self._settings = settings
        self._toxic_share = toxic_share
        classes = [texts.filter(_has_words(texts)) for texts in (clean, toxic)]
        self._is_trained = all(map(len, classes))
        if not self._is_trained:
            return
        self._lexicons = {
            channel: _FeatureVocabulary(
                *_count_document_frequencies(classes, channel),
                settings.embedded_features,
            )
            for channel in _CHANNELS
        }
        shape = (settings.embedding, settings.embedded_features + 1)
        self._embeddings = {
            channel: np.zeros(shape, np.float32) for channel in _CHANNELS
        }
        random = np.random.default_rng(settings.seed)
        features = len(_CHANNELS) * (1 + settings.embedding)
        self._weights = gru.init_weights(features, settings.hidden, random)
        self._train(classes, random)

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability, from 0 to 1, that it is toxic."""
        if not self._is_trained:
            return _has_words(texts) * self._toxic_share
        windows = self._windows(texts)
        logits = np.full(len(texts), -np.inf)
        np.maximum.at(logits, windows.owners, self._logits(windows))
        return gru.sigmoid(logits)

    def _windows(self, texts: pa.Array, label: int = -1) -> _WindowedBatch:
        reading = _TokenizedBatch(texts)
        vectors = []
        embedding_rows = {}
        for channel, lexicon in self._lexicons.items():
            entries = lexicon.entries(reading.hashes[channel])
            counts = reading.counts[channel]
            firsts, embedding_rows[channel] = (
                lengths_to_offsets(counts)[:-1],
                lexicon.rows[entries],
            )
            embedded = self._embeddings[channel].take(embedding_rows[channel], axis=1)
            vectors.append(
                np.maximum.reduceat(lexicon.evidence[label][entries], firsts)
            )
            vectors.extend(np.add.reduceat(embedded, firsts, axis=1) / counts)

        width = self._settings.window_words
        stride = self._settings.stride_words
        offsets = reading.words.offsets
        sizes = np.diff(reading.words.offsets)
        spare = np.maximum(sizes - width, 0)
        counts = (sizes > 0) + (spare + stride - 1) // stride
        owners = lengths_to_segment_ids(counts)
        starts = offsets[owners] + np.minimum(
            concat_ranges(0, counts) * stride, spare[owners]
        )
        lengths = np.minimum(sizes, width)[owners]
        return _WindowedBatch(
            reading, np.float32(vectors), embedding_rows, owners, starts, lengths
        )

    def _logits(self, windows: _WindowedBatch) -> np.ndarray:
        logits = np.empty(len(windows.owners))
        by_length = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(by_length), _BATCH_WINDOWS):
            chosen = by_length[start : start + _BATCH_WINDOWS]
            codes, mask = windows.codes(chosen, windows.lengths[chosen[-1]])
            logits[chosen] = gru.forward(
                self._weights, windows.inputs(codes), mask
            ).logits
        return logits

    def _train(self, classes: list[pa.Array], random: np.random.Generator) -> None:
        settings = self._settings
        network = gru.Adam(self._weights)
        embeddings = gru.Adam(self._embeddings)
        for step in range(settings.steps):
            rows = [
                random.choice(len(texts), settings.texts_per_class) for texts in classes
            ]
            drawn = [
                self._windows(classes[label].take(rows[label]), label)
                for label in (0, 1)
            ]
            of_network, of_embeddings = self._gradients(drawn)
            cooling = min(1, 2 * (1 - step / settings.steps))
            network.step(of_network, settings.rate * cooling)
            embeddings.step(of_embeddings, settings.embedding_rate * cooling)
        # Batches were half toxic; this moves the scores to the corpus's own odds.
        self._weights["offset"] += np.log(self._toxic_share / (1 - self._toxic_share))

    def _gradients(
        self, by_label: list[_WindowedBatch]
    ) -> tuple[gru.Weights, gru.Weights]:
        """The gradients of the log loss, which flow through each text's worst window."""
        codes, masks, inputs, labels = [], [], [], []
        for label, windows in enumerate(by_label):
            order = np.lexsort((-self._logits(windows), windows.owners))
            worst = order[run_start_mask(windows.owners[order])]
            words, mask = windows.codes(worst, self._settings.window_words)
            codes.append(words)
            masks.append(mask)
            inputs.append(windows.inputs(words))
            labels += [label] * len(worst)
        run = gru.forward(
            self._weights, np.concatenate(inputs, 2), np.concatenate(masks, 1)
        )
        errors = (gru.sigmoid(run.logits) - np.float32(labels)) / len(labels)
        of_network, d_inputs = gru.backward(self._weights, run, errors)

        of_embeddings = {
            name: np.zeros_like(table) for name, table in self._embeddings.items()
        }
        for label, (windows, words) in enumerate(zip(by_label, codes, strict=True)):
            d_own = d_inputs[:, :, np.equal(labels, label)].transpose(1, 0, 2)
            d_vectors = _sum_by_bin(d_own, words, windows.vectors.shape[1])
            for channel, d_channel in zip(
                _CHANNELS, np.split(d_vectors, 2), strict=True
            ):
                counts, table = windows.reading.counts[channel], of_embeddings[channel]
                d_features = np.repeat(d_channel[1:] / counts, counts, axis=1)
                table += _sum_by_bin(
                    d_features, windows.embedding_rows[channel], table.shape[1]
                )
        return of_network, of_embeddings


def _tokenize_batches(texts: pa.Array) -> Iterator[_TokenizedBatch]:
    return (
        _TokenizedBatch(texts[part])
        for part in slice_by_weight(text_lengths(texts), BATCH_BYTES)
    )


def _has_words(texts: pa.Array) -> np.ndarray:
    sizes = [np.diff(reading.words.offsets) for reading in _tokenize_batches(texts)]
    return np.concatenate([*sizes, np.empty(0)]) > 0


def _count_document_frequencies(
    classes: Iterable[pa.Array], channel: str
) -> tuple[np.ndarray, np.ndarray]:
    """A channel's distinct features, and for each class how many of its texts hold them."""
    hashes = np.empty(0, np.uint64)
    counts = np.empty((2, 0), np.int32)
    for label, texts in enumerate(classes):
        for reading in _tokenize_batches(texts):
            found, held = reading.text_counts(channel)
            places = np.searchsorted(hashes, found)
            is_new = places == np.searchsorted(hashes, found, "right")
            hashes = np.insert(hashes, places[is_new], found[is_new])
            counts = np.insert(counts, places[is_new], 0, axis=1)
            counts[label, np.searchsorted(hashes, found)] += held
    return hashes, counts


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sum_by_bin(rows: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    return np.array([np.bincount(bins.ravel(), row.ravel(), length) for row in rows])
