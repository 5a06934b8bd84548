"""Word-level exact substring deduplication using suffix automata.

The corpus's own candidate passages form the reference set, which is sharded with one automaton per
shard. Text is streamed through an automaton to compute matching statistics, and maximal matches
are removed.

Automata for the most duplicated passages are broadcast and matched against every document. The
full reference set grows with the corpus and cannot be broadcast, so each remaining automaton stays
in the task that built it and processes only the passages that can match it.
"""

from __future__ import annotations

import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, octet_length

from clickledger.llm.automaton import SuffixAutomaton
from clickledger.llm.passages import Passages, ShardingConfig, WindowConfig
from clickledger.llm.rows import to_keyed_bytes
from clickledger.llm.tasks import map_texts, materialize_and_free_shuffle
from clickledger.llm.texts import SPANS_TYPE, Spans, Texts, Words, remove_byte_ranges
from clickledger.workspace import materialize, scratch_folder

MIN_WORDS = 35

# Keep shards small: an automaton uses about 60x the memory of its text.
DEFAULT_SHARDING = ShardingConfig(shard_bytes=256 << 10, route_bytes=2 << 20)

# These limits on passage count and size cap the broadcast at 1 MiB of text.
BROADCAST_PASSAGES = 1024
_BROADCAST_PASSAGE_BYTES = 1024


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    single_spaces: bool = False,
    sharding: ShardingConfig = DEFAULT_SHARDING,
    broadcast_passages: int = BROADCAST_PASSAGES,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that is repeated in the corpus.

    Returns one row per input row with ``doc_id``, ``n_words``, the maximal removed ``spans`` as
    word offsets and the remaining ``text``. Whitespace is preserved unless ``single_spaces`` is
    set, which joins the words with single spaces.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including overlapping ones within a text, and matches never cross document boundaries.
    Null text is treated as empty. Each row is a separate document, so a repeated row counts as a
    duplicate; null and duplicate ids are passed through. ``sharding`` and ``broadcast_passages``
    do not affect the result.
    """
    texts_df = to_keyed_bytes(docs)
    with scratch_folder(docs.sparkSession, "substrings") as scratch_dir:
        single_copy_df = texts_df.select(
            "key", "text", lit(1).cast("long").alias("copies")
        )
        passages = Passages(
            single_copy_df, WindowConfig(Words, min_words), sharding, scratch_dir
        )
        top_passages_df = materialize(
            _select_most_duplicated(passages.distinct, broadcast_passages), scratch_dir
        )
        automata = _broadcast_automata(top_passages_df, sharding.shard_bytes)
        spans_df = materialize_and_free_shuffle(
            passages.repeated_spans(
                partial(_find_shard_repeats, min_words), top_passages_df
            )
        )
    remove_repeats = partial(
        _match_and_remove_repeats, automata, min_words, single_spaces
    )
    schema = f"doc_id long, n_words long, spans {SPANS_TYPE}, text binary"
    cleaned_df = map_texts(
        texts_df.join(spans_df, "key", "left"), remove_repeats, schema
    )
    return cleaned_df.withColumn("text", col("text").cast("string"))


def _select_most_duplicated(passages: DataFrame, limit: int) -> DataFrame:
    """Select the passages to broadcast, in one partition to minimize the number of automata."""
    is_short = octet_length("text") <= _BROADCAST_PASSAGE_BYTES
    duplicated_df = passages.filter((col("copies") > 1) & is_short).select(
        "passage", "copies"
    )
    top_passages_df = duplicated_df.orderBy(desc("copies"), "passage").limit(limit)
    return passages.join(
        broadcast(top_passages_df), "passage", "left_semi"
    ).repartition(1)


def _broadcast_automata(passages: DataFrame, shard_bytes: int) -> Broadcast:
    def build_automaton(shard: pa.RecordBatch) -> pa.RecordBatch:
        automaton = SuffixAutomaton(
            Words(Texts.of(shard["text"])), shard["copies"].to_numpy() > 1
        )
        return pa.record_batch({"automaton": [pickle.dumps(automaton)]})

    rows = map_texts(
        passages, build_automaton, "automaton binary", shard_bytes
    ).collect()
    return passages.sparkSession.sparkContext.broadcast(
        [pickle.loads(row[0]) for row in rows]
    )


def _find_shard_repeats(
    min_words: int, passages: Texts, has_copies: np.ndarray
) -> Spans:
    words = Words(passages)
    return SuffixAutomaton(words, has_copies).repeated_spans(words, min_words)


def _match_and_remove_repeats(
    automata: Broadcast, min_words: int, single_spaces: bool, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    words = Words(texts)
    matches = [
        automaton.repeated_spans(words, min_words) for automaton in automata.value
    ]
    spans = Spans.of(batch["spans"]).merged(*matches)
    cleaned = remove_byte_ranges(
        texts, *words.byte_range(*spans.in_batch(words.offsets))
    ).to_arrow()
    if single_spaces:
        cleaned = pa.array(
            [b" ".join(text.split()) for text in cleaned.to_pylist()], pa.binary()
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "spans": spans.to_arrow(len(batch)),
            "text": cleaned,
        }
    )
