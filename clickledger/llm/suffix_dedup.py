"""Byte-level exact substring deduplication using suffix arrays.

Suffixes that share a long prefix are adjacent in a suffix array (Lee et al., "Deduplicating
training data makes language models better", ACL 2022). Spark partitions the corpus into shards by
content, and each task sorts its shards' suffixes using external induced sorting.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickledger.llm.disk_queue import SpillStorage
from clickledger.llm.induced_sort import sort_suffixes_descending
from clickledger.llm.passages import Passages, ShardingConfig, WindowConfig
from clickledger.llm.rows import to_keyed_bytes
from clickledger.llm.tasks import map_texts, materialize_and_free_shuffle
from clickledger.llm.texts import SPANS_TYPE, Bytes, Spans, Texts, remove_byte_ranges
from clickledger.sources.files import SharedPath
from clickledger.workspace import scratch_folder

MIN_BYTES = 200
DEFAULT_SHARDING = ShardingConfig()

# Sentinel 0 terminates a shard and 1 terminates a passage; byte values are offset by 2.
_PASSAGE_END, _FIRST_BYTE = 1, 2


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = DEFAULT_SHARDING,
    disk: SpillStorage | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that is repeated in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and
    the ``kept`` bytes, which may contain partial UTF-8 characters. All occurrences are removed,
    including overlapping ones within a text, and matches never cross document boundaries. Null
    text is treated as empty. Each row is a separate document, so a repeated row counts as a
    duplicate; null and duplicate ids are passed through.

    The sorter spills to the shared folder. If that is not a mounted file system, specify a spill
    folder in ``disk``; otherwise shards are sorted in memory, bounded by ``sharding``.
    """
    spark = docs.sparkSession
    texts_df = to_keyed_bytes(docs)
    with scratch_folder(spark, "suffixes") as scratch_dir:
        single_copy_df = texts_df.select(
            "key", "text", lit(1).cast("long").alias("copies")
        )
        passages = Passages(
            single_copy_df, WindowConfig(Bytes, min_bytes), sharding, scratch_dir
        )
        find_repeats = partial(
            repeats_in_shard,
            min_bytes,
            disk or SpillStorage(_resolve_mount_path(spark, scratch_dir)),
        )
        spans_df = materialize_and_free_shuffle(passages.repeated_spans(find_repeats))
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return map_texts(texts_df.join(spans_df, "key", "left"), _remove_spans, schema)


def repeats_in_shard(
    min_bytes: int, disk: SpillStorage, passages: Texts, has_copies: np.ndarray
) -> Spans:
    """Return the spans covered by ``min_bytes``-byte windows that are repeated in the shard."""
    starts = passages.offsets + np.arange(len(passages.offsets))
    symbols = disk.zeros(starts[-1] + 1, np.int16)
    raw_bytes = np.frombuffer(passages.data, np.uint8)
    for i, (start, end) in enumerate(pairwise(passages.offsets.tolist())):
        symbols[start + i : end + i] = raw_bytes[start:end]
    symbols[:-1] += _FIRST_BYTE
    symbols[starts[1:] - 1] = _PASSAGE_END

    is_repeat_start = disk.zeros(len(symbols), bool)
    prev_position = 0
    for positions, lcp in sort_suffixes_descending(symbols, min_bytes, disk):
        hits = np.flatnonzero(lcp >= min_bytes)
        is_repeat_start[positions[hits]] = True
        is_repeat_start[np.append(prev_position, positions)[hits]] = True
        prev_position = positions[-1]

    for start, end, is_duplicated in zip(
        starts[:-1], starts[1:], has_copies, strict=True
    ):
        is_repeat_start[start:end] |= is_duplicated
        is_repeat_start[max(start, end - min_bytes) : end] = False
    run_bounds = np.flatnonzero(np.diff(is_repeat_start, prepend=False))
    return Spans.located(starts, run_bounds[::2], run_bounds[1::2] + min_bytes - 1)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    spans = Spans.of(batch["spans"]).merged()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": spans.to_arrow(len(batch)),
            "kept": remove_byte_ranges(
                texts, *spans.in_batch(texts.offsets)
            ).to_arrow(),
        }
    )


def _resolve_mount_path(spark: SparkSession, folder: str) -> str | None:
    """Return the local path where tasks can access a shared folder, or None if not mounted."""
    path = SharedPath(spark, folder)
    is_mounted = urlparse(path.filesystem.getUri().toString()).scheme == "file"
    return path.absolute_path() if is_mounted else None
