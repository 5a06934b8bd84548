"""Exact top-k search by inner product, implemented as a Voronoi kNN join.

Queries and data are assigned to their nearest pivot. Per-cell summaries bound the distance to any
query's neighbours, and each group of query cells receives only the data within that bound
(Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce", VLDB 2012). A group
is searched in tiles of bounded size, so a skewed cell is spread over many tasks.

Pivots affect only performance. On unclustered data the bounds prune little and the join approaches
a block nested loop join of all queries with all rows, but the result is exact either way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from clickledger.llm import voronoi
from clickledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from clickledger.llm.tasks import Batches, map_batches
from clickledger.workspace import materialize

_SAMPLES_PER_PIVOT = 16
_BATCH_ROWS = 128

# Below this squared norm, inner products fit a long; below the next, a double holds them exactly.
_MAX_SQUARED_NORM = 2.0**62
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the join. None of them affects the result.

    ``max_pivots`` bounds everything that is collected or broadcast: 16 sampled rows and ``k + 1``
    distances per pivot, and at most one route for each pair of pivots.
    """

    max_pivots: int = 512
    tile_queries: int = 1024
    tile_rows: int = 16_384


DEFAULT_TILING = TilingConfig()


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_neighbours(
    queries: DataFrame, data: DataFrame, k: int, tiling: TilingConfig = DEFAULT_TILING
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and an integer ``vector``. A query never matches its own id, ties go
    to the smaller id, and with fewer than ``k`` candidates all are returned. A row is excluded if
    its id, its vector or a component is null, or if its scores could overflow. Shorter vectors are
    zero-padded, and rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    # Among identical vectors, only the k + 1 smallest ids can appear in any result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    data = (
        _get_valid_vectors(data)
        .withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
    )
    queries = materialize(_get_valid_vectors(queries))
    data = materialize(data.drop("place"))
    (n_queries, query_dim, _), (n_rows, data_dim, radius) = _compute_vector_stats(
        queries
    ), _compute_vector_stats(data)
    if not n_queries or not n_rows:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    dim = max(query_dim, data_dim)
    n_pivots = min(tiling.max_pivots, math.isqrt(n_rows))
    sample = _to_matrix(
        _sample_vectors(data, n_rows, _SAMPLES_PER_PIVOT * n_pivots), dim
    )
    pivots = voronoi.choose_pivots(
        voronoi.lift_to_sphere(sample, radius, False), n_pivots
    )
    queries = _assign_cells(queries, pivots, radius, True)
    data = _assign_cells(data, pivots, radius, False)
    summaries = _summarize_cells(queries, len(pivots)), _summarize_cells(
        data, len(pivots)
    )
    cells = voronoi.CellIndex(
        pivots,
        radius,
        *summaries,
        _collect_smallest_distances(data, len(pivots), k + 1),
    )

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_data, k, dim)

    query_routes, data_routes = _build_routes(spark, cells, tiling)
    candidates = data.join(broadcast(data_routes), "cell").filter(
        "distance >= admission"
    )
    salted_queries = _salt_and_replicate(
        queries.join(broadcast(query_routes), "cell"), "query", "data"
    )
    tile_keys = ["group", "query_slice", "data_slice"]
    tiles = salted_queries.groupBy(*tile_keys).cogroup(
        _salt_and_replicate(candidates, "data", "query").groupBy(*tile_keys)
    )
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & (_squared_norm() < _MAX_SQUARED_NORM)
    )
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the row count, the maximum vector dimension and the maximum norm."""
    return df.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(_squared_norm()))
    ).first()


def _sample_vectors(data: DataFrame, n_rows: int, sample_size: int) -> pa.ListArray:
    """Sample up to ``sample_size`` vectors deterministically by id hash."""
    id_hash = pmod(xxhash64("vec_id"), lit(n_rows))
    rows = (
        data.filter(id_hash < 4 * sample_size)
        .orderBy(id_hash, "vec_id")
        .take(sample_size)
    )
    return pa.array([row.vector for row in rows], pa.list_(pa.int64()))


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, radius: float, are_queries: bool
) -> DataFrame:
    """Add the ``cell`` of the nearest pivot and the ``distance`` to it."""

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], pivots.shape[1] - 1)
            distances = voronoi.pairwise_distances(
                voronoi.lift_to_sphere(vectors, radius, are_queries), pivots
            )
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    schema = "vec_id long, vector array<long>, cell long, distance double"
    return materialize(map_batches(df, assign, schema))


def _summarize_cells(df: DataFrame, n_cells: int) -> voronoi.CellSummary:
    summary = voronoi.CellSummary(np.zeros(n_cells, np.int64), np.zeros(n_cells))
    for cell, count, max_distance in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        summary.counts[cell], summary.reaches[cell] = count, max_distance
    return summary


def _collect_smallest_distances(
    data: DataFrame, n_cells: int, n_per_cell: int
) -> np.ndarray:
    rank_col = (
        row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("place")
    )
    nearest = data.select("cell", rank_col, "distance").filter(
        col("place") <= n_per_cell
    )
    distances = np.full((n_cells, n_per_cell), np.inf)
    for cell, rank, distance in nearest.collect():
        distances[cell, rank - 1] = distance
    return distances


def _build_routes(
    spark: SparkSession, cells: voronoi.CellIndex, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Map each query cell to its group, and each data cell to the groups it is replicated to."""
    query_routes, data_routes = [], []
    for group_id, group in enumerate(cells.query_groups(tiling.tile_queries)):
        lower_bounds = cells.admission_distances(group)
        candidate_cells = np.flatnonzero(
            (cells.data.counts > 0) & (cells.data.reaches >= lower_bounds)
        )
        query_slices = math.ceil(
            cells.queries.counts[group].sum() / tiling.tile_queries
        )
        data_slices = math.ceil(
            cells.data.counts[candidate_cells].sum() / tiling.tile_rows
        )
        target = (group_id, query_slices, data_slices)
        query_routes += [(cell, *target) for cell in group.tolist()]
        data_routes += [
            (cell, *target, float(lower_bounds[cell]))
            for cell in candidate_cells.tolist()
        ]
    schema = "cell long, group long, query_slices long, data_slices long"
    return (
        spark.createDataFrame(query_routes, schema),
        spark.createDataFrame(data_routes, f"{schema}, admission double"),
    )


def _salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to one slice of ``side`` and replicate it to every slice of ``other_side``."""
    return df.select(
        "vec_id",
        "vector",
        "group",
        pmod(xxhash64("vec_id"), col(f"{side}_slices")).alias(f"{side}_slice"),
        explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
            f"{other_side}_slice"
        ),
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_tile(queries: pa.Table, data: pa.Table, k: int, dim: int) -> pa.Table:
    """Return the top ``k`` rows for each query within one tile."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        query_matrix, data_matrix = (
            _to_matrix(t["vector"].combine_chunks(), dim) for t in (queries, data)
        )
        score_bound = (
            np.linalg.norm(query_matrix, axis=1).max()
            * np.linalg.norm(data_matrix, axis=1).max()
        )
        if score_bound < _EXACT_DOUBLE_LIMIT:
            query_matrix = query_matrix.astype(np.float64)
            data_matrix = data_matrix.astype(np.float64)
        for start in range(0, len(query_matrix), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            results.append(
                _select_top_k(
                    query_ids[batch], data_ids, query_matrix[batch] @ data_matrix.T, k
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_top_k(
    query_ids: np.ndarray, data_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    cutoff_index = max(len(data_ids) - k - 1, 0)
    cutoffs = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    rows, columns = np.nonzero((scores >= cutoffs) & (query_ids[:, None] != data_ids))
    values = scores[rows, columns].astype(np.int64)
    order = np.lexsort((data_ids[columns], -values, rows))
    counts = np.bincount(rows, minlength=len(query_ids))
    top_k = order[concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))]
    return np.array([query_ids[rows[top_k]], data_ids[columns[top_k]], values[top_k]])
