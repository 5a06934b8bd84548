import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickledger.llm import voronoi
from clickledger.llm.nearest import TilingConfig, quantize, top_k_neighbours
from tests.llm.corpora import sort_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["cell", "distance", "rank", "group", "place"], lit("x"))
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1_000, 1_000, (8, 6))
    return centroids[rng.integers(8, size=count)] + rng.integers(-20, 20, (count, 6))


def brute_force_knn(queries, data, k):
    expected = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, v)), n) for n, v in data if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sort_rows(expected)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(max_pivots=12, tile_queries=8, tile_rows=50)],
)
def test_neighbours_match_brute_force_across_tiling_configs(spark, tiling):
    points = generate_clustered_vectors(600).tolist()
    points += [points[0]] * 300 + [[0] * 6, [], [900, -900], [3 * x for x in points[1]]]
    data = list(enumerate(points))
    queries = data[::9] + data[-3:]
    invalid_rows = [
        (None, points[0]),
        (2_000, None),
        (2_001, [1, None]),
        (2_002, [2**40] * 6),
    ]
    duplicate_id_rows = [data[9], (18, [9_000] * 6)]
    input_dfs = (
        vectors(spark, rows + invalid_rows + duplicate_id_rows)
        for rows in (queries, data)
    )
    assert sort_rows(
        top_k_neighbours(*input_dfs, 5, tiling).collect()
    ) == brute_force_knn(queries, data, 5)


def test_scores_are_exact_beyond_double_precision_and_large_k_returns_all_neighbours(
    spark,
):
    data = [(n, [2**30 + 1, n]) for n in range(4)]
    neighbours_df = top_k_neighbours(vectors(spark, data), vectors(spark, data), 20)
    assert sort_rows(neighbours_df.collect()) == brute_force_knn(data, data, 20)


def test_distance_bounds_prevent_replicating_distant_clusters():
    points = generate_clustered_vectors(2_000)
    radius = np.linalg.norm(points, axis=1).max()
    data = voronoi.lift_to_sphere(points, radius, True)
    pivots = voronoi.choose_pivots(data[:400], 16)
    distances = voronoi.pairwise_distances(data, pivots)
    cell_distances = [
        np.sort(distances.min(axis=1)[distances.argmin(axis=1) == n])
        for n in range(len(pivots))
    ]
    summary = voronoi.CellSummary(
        np.array([len(d) for d in cell_distances]),
        np.array([d[-1] for d in cell_distances]),
    )
    cells = voronoi.CellIndex(
        pivots, radius, summary, summary, np.array([d[:5] for d in cell_distances])
    )
    for group in cells.query_groups(1):
        assert (
            summary.counts[summary.reaches >= cells.admission_distances(group)].sum()
            < 400
        )


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    values = [0.5, -0.01, None, math.nan, math.inf, -1e30]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize("embedding", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1, 2])])
    empty_df = vectors(spark, [])
    for input_dfs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_neighbours(*input_dfs, 3).collect() == []
