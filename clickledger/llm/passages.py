"""Partition a corpus into small shards so that all occurrences of any window are co-located.

A per-shard index, whether a suffix array or an automaton, finds only the repeats inside that
shard. The corpus is therefore partitioned by content, not by document:

1. A window's *anchor* is the minimum hash of its shorter n-grams. Equal windows have equal anchors,
   and adjacent windows usually share one (Schleimer et al., "Winnowing", SIGMOD 2003).
2. Windows whose anchor occurs once are pruned. Other anchors get a partition key (*route*). Rare
   anchors are keyed by the first document containing them, so that a long repeat is not split up.
3. Consecutive windows with the same route form a *passage*. Passages are deduplicated with a count
   of their ``copies``, so a text with a billion copies is indexed once.
4. A route that is still skewed, such as a common phrase in many contexts, is repartitioned with
   longer n-grams. In the base case a window is its own anchor, and its copies are deduplicated.

Anchors affect only partitioning. The index decides whether a window repeats, using the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    floor,
    inline,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from clickledger.llm.arrays import run_start_mask, reduce_windows, hash_windows
from clickledger.llm.tasks import map_groups, map_texts, materialize_and_free_shuffle
from clickledger.llm.texts import SPANS_TYPE, Bytes, Spans, Texts, Words
from clickledger.operators.joins import broadcast_if_small, join_salted
from clickledger.workspace import materialize, scratch_folder

# Given a shard's passages and whether each is duplicated, returns the spans of repeated windows.
ShardSearch = Callable[[Texts, np.ndarray], Spans]

# Anchors with up to this many occurrences share a route per text segment of this many units.
_RARE_OCCURRENCES = 32
_STRETCH_UNITS = 1 << 14

_SLACK_RATIO = 0.6
_SLACK_DIVISOR = 8

# Keeps the working arrays in the CPU cache, regardless of text length.
_BATCH_WINDOWS = 1 << 15


@dataclass(frozen=True)
class ShardingConfig:
    """Shards are flushed at ``shard_bytes``, and routes over ``route_bytes`` are repartitioned.

    A task indexes about ``task_shards`` shards. None of these settings affects the result.
    """

    shard_bytes: int = 2 << 20
    route_bytes: int = 8 << 20
    task_shards: int = 2

    def tasks(self, text_bytes: int, cores: int, most: int) -> int:
        """Return the number of indexing tasks, in full waves over ``cores`` and capped at ``most``.

        Adaptive execution would size them like any other task, though a byte takes far longer to
        index than to join, so an executor failure would lose minutes of work.
        """
        n_shards = max(math.ceil(text_bytes / self.shard_bytes), 1)
        return min(
            n_shards, cores * math.ceil(n_shards / (cores * self.task_shards)), most
        )


@dataclass(frozen=True)
class WindowConfig:
    """A sliding window over ``length`` consecutive ``units`` of a text."""

    units: type[Bytes] | type[Words]
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"A window cannot be {self.length} long")


class Passages:
    """The passages of ``texts`` (``key``, ``text``, ``copies``) that may contain a repeated window.

    ``slack`` is the window length minus the length of the n-grams used for anchors. Intermediate
    tables are written under ``scratch_dir``, which must exist for as long as any result is in use.
    """

    def __init__(
        self,
        texts: DataFrame,
        windows: WindowConfig,
        sharding: ShardingConfig,
        scratch_dir: str,
        slack: int | None = None,
    ) -> None:
        self._windows = windows
        self._sharding = sharding
        self._scratch = scratch_dir
        self._slack = int(_SLACK_RATIO * windows.length) if slack is None else slack
        routed = texts.join(self._routed_stretches(texts), "key")
        schema = "key binary, start long, copies long, route long, passage binary, text binary"
        self._places = materialize_and_free_shuffle(
            map_texts(routed, partial(_extract_passages, windows), schema), scratch_dir
        )
        deduplicated = self._places.groupBy("route", "passage", "text").agg(
            F.sum("copies").alias("copies"), count("*").alias("count")
        )
        self.distinct = materialize(deduplicated, scratch_dir)

    def repeated_spans(
        self, search: ShardSearch, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return ``key`` and unsorted, overlapping ``spans`` for each text with a repeated window.

        Occurrences of any ``passage`` in ``excluded`` are left for the caller to handle.
        """
        matches = materialize(self._search(search), self._scratch)
        if excluded is not None:
            matches = matches.join(excluded.select("passage"), "passage", "left_anti")
        occurrences = self._places.select("key", "passage", col("start").alias("shift"))
        joined = join_salted(
            occurrences, matches, "passage", counts=self.distinct.drop("text")
        )
        span = struct(
            *[(col(name) + col("shift")).alias(name) for name in ("start", "end")]
        )
        spans = joined.select("key", "shift", inline("spans"))
        return spans.groupBy("key").agg(collect_set(span).alias("spans"))

    def _routed_stretches(self, texts: DataFrame) -> DataFrame:
        """Return per ``key`` the window runs (``stretches``) whose anchor repeats, with routes."""
        with scratch_folder(texts.sparkSession, "anchors") as scratch_dir:
            find_anchors = partial(_find_anchors, self._windows, self._slack)
            schema = "key binary, anchor long, start int, end int, count long"
            anchors = materialize(map_texts(texts, find_anchors, schema), scratch_dir)
            segment_hash = xxhash64("key", floor(col("start") / _STRETCH_UNITS))
            is_rare = col("count") <= _RARE_OCCURRENCES
            route = when(is_rare, col("home")).otherwise(col("anchor")).alias("route")
            totals = anchors.groupBy("anchor").agg(
                F.sum("count").alias("count"), F.min(segment_hash).alias("home")
            )
            routes = materialize_and_free_shuffle(
                totals.filter("count > 1").select("anchor", "count", route), scratch_dir
            )
            routed = join_salted(anchors, routes.drop("count"), "anchor", counts=routes)
            runs = collect_set(struct("start", "end", "route")).alias("stretches")
            return materialize_and_free_shuffle(
                routed.groupBy("key").agg(runs), self._scratch
            )

    def _search(self, search: ShardSearch) -> DataFrame:
        """Find the repeated ``spans`` within each distinct ``passage``."""

        def search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
            spans = search(
                Texts.of(shard["text"]), shard["copies"].to_numpy() > 1
            ).merged()
            return shard.select(["passage"]).append_column(
                "spans", spans.to_arrow(len(shard))
            )

        def search_passages(passages: DataFrame) -> DataFrame:
            spark = passages.sparkSession
            sharding = self._sharding
            max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            n_tasks = sharding.tasks(
                unskewed_bytes or 0, spark.sparkContext.defaultParallelism, max_tasks
            )
            schema = f"passage binary, spans {SPANS_TYPE}"
            results = map_groups(
                passages, "route", search_shard, schema, sharding.shard_bytes, n_tasks
            )
            return results.filter(array_size("spans") > 0)

        size = octet_length("text")
        is_skewed = col("is_heavy")
        exceeds_limit = F.sum(size) - F.max(size) > self._sharding.route_bytes
        route_sizes = self.distinct.groupBy("route").agg(
            F.sum(size).alias("bytes"),
            (exceeds_limit & lit(self._slack > 0)).alias("is_heavy"),
        )
        totals = count_if(is_skewed), F.sum(when(~is_skewed, col("bytes")))
        n_skewed_routes, unskewed_bytes = route_sizes.agg(*totals).first()
        if not n_skewed_routes:
            return search_passages(self.distinct)
        skewed_routes = materialize(
            route_sizes.filter(is_skewed).select("route"), self._scratch
        )
        skewed_routes = broadcast_if_small(skewed_routes, n_skewed_routes)
        skewed_passages = self.distinct.join(skewed_routes, "route", "left_semi")
        texts = skewed_passages.select(col("passage").alias("key"), "text", "copies")
        slack = self._slack // _SLACK_DIVISOR
        repartitioned = Passages(
            texts, self._windows, self._sharding, self._scratch, slack
        )
        unskewed_spans = search_passages(
            self.distinct.join(skewed_routes, "route", "left_anti")
        )
        return unskewed_spans.union(repartitioned.repeated_spans(search))


def _find_anchors(
    windows: WindowConfig, slack: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row for each run of windows with the same anchor."""
    units = windows.units(Texts.of(batch["text"]))
    hashes = units.hashes()
    window_ends = np.maximum(units.offsets[1:] - windows.length + 1, units.offsets[:-1])
    is_run_start, matches_evicted = np.zeros((2, len(hashes) + 1), bool)
    is_run_start[units.offsets] = is_run_start[window_ends] = True

    n_windows = max(len(hashes) - windows.length + 1, 0)
    run_anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_windows, _BATCH_WINDOWS):
        chunk = hashes[start : start + _BATCH_WINDOWS + windows.length]
        ngram_hashes = hash_windows(chunk, windows.length - slack)
        anchors = reduce_windows(ngram_hashes, slack + 1, np.minimum)
        next_windows = slice(start + 1, start + len(anchors))
        is_run_start[next_windows] |= anchors[1:] != anchors[:-1]
        matches_evicted[next_windows] = anchors[1:] == ngram_hashes[: len(anchors) - 1]
        run_anchors.append(
            anchors[np.flatnonzero(is_run_start[start:n_windows][:_BATCH_WINDOWS])]
        )

    bounds = np.append(np.flatnonzero(is_run_start[:n_windows]), n_windows)
    # If a run continues after its anchor n-gram leaves the window, that n-gram occurs twice, so the
    # run itself may contain a repeat.
    has_repeat = (
        np.diff(
            np.searchsorted(np.flatnonzero(matches_evicted & ~is_run_start), bounds)
        )
        > 0
    )
    runs = Spans.located(units.offsets, bounds[:-1], bounds[1:])
    columns = {
        "key": batch["key"].take(runs.owner),
        "anchor": np.concatenate(run_anchors).view(np.int64),
        "start": runs.start.astype(np.int32),
        "end": runs.end.astype(np.int32),
        "count": batch["copies"].to_numpy()[runs.owner] + has_repeat,
    }
    return pa.record_batch(columns).filter(bounds[:-1] < window_ends[runs.owner])


def _extract_passages(windows: WindowConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent runs that share a route, and extract their passages from the texts."""
    runs = Spans.of(batch["stretches"])
    order = np.lexsort((runs.start, runs.owner))
    row_index, start, end = (values[order].astype(np.int64) for values in runs)
    routes = batch["stretches"].flatten().field("route").to_numpy()[order]
    is_start = (
        run_start_mask(row_index) | run_start_mask(routes) | (start != np.roll(end, 1))
    )
    passages = Spans(
        row_index[is_start],
        start[is_start],
        end[np.roll(is_start, -1)] + windows.length - 1,
    )

    texts = Texts.of(batch["text"])
    units = windows.units(texts)
    byte_starts, byte_ends = units.byte_range(*passages.in_batch(units.offsets))
    contents = [texts.data[a:b] for a, b in zip(byte_starts, byte_ends, strict=True)]
    return pa.record_batch(
        {
            "key": batch["key"].take(passages.owner),
            "start": passages.start,
            "copies": batch["copies"].take(passages.owner),
            "route": routes[is_start],
            "passage": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
            "text": pa.array(contents, pa.binary()),
        }
    )
