"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", ICML 2024). No sequence gets two pieces from the same source or duplicate
cluster, so the model can neither copy from a neighbour nor see a single site for a whole step.

Documents are hash-partitioned into shards of bounded size. Each shard thus follows the corpus's
distribution of lengths and sources, however skewed, and is packed independently, longest first.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickledger.llm.arrays import lengths_to_segment_ids, concat_ranges
from clickledger.llm.best_fit import BinIndex, build_conflict_bitmaps
from clickledger.llm.tasks import ship_library
from clickledger.workspace import materialize

CAPACITY = 2048
SHARD_DOCUMENTS = 16_384

_ITEM_COLUMNS = ["doc_id", "source", "cluster", "length"]
_PIECES_SCHEMA = (
    "doc_id long, source string, cluster string, piece long, token_start long, n_tokens long, "
    "bin_id long, bin_offset long"
)


def pack_documents(
    docs: DataFrame,
    length: Column | str,
    source: Column | str,
    cluster: Column | str,
    capacity: int = CAPACITY,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Return one row per document ``piece``, with its assigned ``bin_id`` and ``bin_offset``.

    A piece covers ``n_tokens`` from ``token_start`` of its document. ``doc_id``, ``source`` and
    ``cluster`` are passed through, the last two as strings. A null source or cluster conflicts with
    nothing. A document whose length is null or not positive has one empty piece without a bin. Rows
    with null or duplicate ids are packed too. Ties are broken by id, so partitioning has no effect.
    """
    if capacity < 1 or shard_documents < 1:
        raise ValueError("capacity and shard_documents must be positive")
    selected = docs.select("doc_id", source, cluster, length).toDF(*_ITEM_COLUMNS)
    typed = selected.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster").cast("string"),
        greatest(col("length").cast("long"), lit(0)).alias("length"),
    )
    item_counts = materialize(typed.groupBy(*_ITEM_COLUMNS).count())
    n_shards = math.ceil(
        (item_counts.agg(F.sum("count")).first()[0] or 1) / shard_documents
    )
    shard = pmod(xxhash64(*_ITEM_COLUMNS, "copy"), lit(n_shards)).alias("shard")
    sharded = _explode_copies(item_counts, shard_documents).select(
        *_ITEM_COLUMNS, shard
    )

    def pack_shard(items: pa.Table) -> pa.Table:
        return _pack_shard(items, capacity)

    ship_library(docs.sparkSession)
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def _explode_copies(df: DataFrame, chunk_size: int) -> DataFrame:
    """Repeat each row ``count`` times with a ``copy`` index, so duplicates can hash differently."""
    last_index = col("count") - 1
    chunks = df.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    copy_indices = sequence("first", least(col("first") + chunk_size - 1, last_index))
    return chunks.withColumn("copy", explode(copy_indices))


def _pack_shard(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by([(name, "ascending") for name in _ITEM_COLUMNS])
    lengths = items["length"].to_numpy()
    n_pieces = np.maximum(-(-lengths // capacity), 1)
    pieces = items.take(lengths_to_segment_ids(n_pieces))
    piece_indices = concat_ranges(0, n_pieces)
    sizes = np.minimum(pieces["length"].to_numpy() - piece_indices * capacity, capacity)
    bitmaps = build_conflict_bitmaps(
        items["source"].to_pylist(), items["cluster"].to_pylist()
    )

    assign_bin = BinIndex(capacity).place
    item_indices = lengths_to_segment_ids(n_pieces).tolist()
    assignments = np.zeros((len(sizes), 2), np.int64)
    for row in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)].tolist():
        assignments[row] = assign_bin(int(sizes[row]), bitmaps[item_indices[row]])
    null_if_empty = partial(pa.array, mask=sizes == 0)
    return pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "source", "cluster")},
            "piece": piece_indices,
            "token_start": piece_indices * capacity,
            "n_tokens": sizes,
            "bin_id": null_if_empty(
                pieces["shard"].to_numpy() << 32 | assignments[:, 0]
            ),
            "bin_offset": null_if_empty(assignments[:, 1].copy()),
        }
    )
