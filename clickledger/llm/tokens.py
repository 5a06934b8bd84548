"""Text tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from clickledger.llm.arrays import slice_by_weight
from clickledger.llm.rows import sanitize_text
from clickledger.llm.tasks import BATCH_BYTES, ship_library, text_lengths
from clickledger.llm.texts import Texts, Words

# Limits for the per-worker cache of token ids by word, which uses about 130 MB when full.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32

# Encoding this text whole and word by word only agrees if the tokenizer discards all whitespace.
_PROBE_TEXT = " It's  a test,\tof 12 wörds'\r\n\n's .. ! \v\f e \u0301 x. The end.,  "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need access to the file."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def token_count(spark: SparkSession, tokenizer_path: str) -> Column:
    """Count the tokens in ``text``, without adding special tokens. Null is treated as empty."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(tokenizer_broadcast.value)
        chunks = slice_by_weight(text_lengths(texts), BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [np.diff(encoder.encode(texts[chunk])[1]) for chunk in chunks]
            )
        )

    return count_tokens(sanitize_text())


class Encoder:
    """Encodes texts as token ids, using the smallest dtype that fits the vocabulary.

    A tokenizer that discards whitespace encodes each word independently of its context. In that
    case only words missing from the worker's cache are tokenized, which is several times faster.
    If it is also case-insensitive and splits on punctuation, those variants share a cache entry.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "H" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._is_wordwise = self._encoded([_PROBE_TEXT]) == [
            b"".join(self._encoded(_PROBE_TEXT.split()))
        ]
        normalized_probe = _normalize_case_and_punctuation(
            Texts.of(pa.array([_PROBE_TEXT]))
        ).data.decode()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        preserves_added_tokens = not any(
            re.search(r"^[A-Za-z]|[\s.,]", token) for token in added_tokens
        )
        self._may_respell = preserves_added_tokens and self._encoded(
            [normalized_probe]
        ) == self._encoded([_PROBE_TEXT])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of ``texts`` and each text's offsets into it."""
        if self._is_wordwise:
            text_buffer = Texts.of(texts)
            words = Words(
                _normalize_case_and_punctuation(text_buffer)
                if self._may_respell
                else text_buffer
            )
            token_ids = Texts.of(self._of_words(words.distinct()).take(words.codes))
            offsets = token_ids.offsets[words.offsets]
        else:
            token_ids = Texts.of(
                pa.array(self._encoded(texts.to_pylist()), pa.large_binary())
            )
            offsets = token_ids.offsets
        return np.frombuffer(token_ids.data, self.dtype), offsets // self.dtype.itemsize

    def _of_words(self, words: list[bytes]) -> pa.Array:
        token_ids = list(map(self._known.get, words))
        miss_indices = [i for i, word_ids in enumerate(token_ids) if word_ids is None]
        encoded_misses = self._encoded([words[i].decode() for i in miss_indices])
        for i, word_ids in zip(miss_indices, encoded_misses, strict=True):
            token_ids[i] = word_ids
        cacheable = (
            (words[i], token_ids[i])
            for i in miss_indices
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES
        )
        self._known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self._known)))
        return pa.array(token_ids, pa.large_binary())

    def _encoded(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    return Encoder(definition)


def _normalize_case_and_punctuation(texts: Texts) -> Texts:
    """Lowercase initial capitals and split off periods and commas, if next to a lowercase letter."""
    data = np.frombuffer(texts.data, np.uint8).copy()
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    data[np.flatnonzero(is_whitespace[:-2] & is_upper[1:-1] & is_lower[2:]) + 1] += ord(
        "a"
    ) - ord("A")
    punct_positions = np.flatnonzero(is_lower[:-1] & is_punct[1:]) + 1
    offsets = texts.offsets + np.searchsorted(punct_positions, texts.offsets)
    return Texts(np.insert(data, punct_positions, ord(" ")).tobytes(), offsets)
