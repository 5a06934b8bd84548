"""Find the connected components of an edge list by partition-local graph contraction.

Each task runs union-find on a bounded subset of the edges. Each node is then merged into the root
with the smallest priority value that any task found for it, and the remaining edges between merged
nodes form the next, much smaller graph. Priorities are re-randomized at each step, so even a long
chain converges in a logarithmic number of steps.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from clickledger.llm.arrays import mix64
from clickledger.llm.tasks import Batches, map_batches, materialize_and_free_shuffle
from clickledger.operators.joins import join_aggregate, force_shuffle_join
from clickledger.workspace import materialize

EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame,
    scratch_dir: str,
    edges_per_task: int = EDGES_PER_TASK,
    step: int = 0,
) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative node as ``component``.

    The result is materialized as one table under ``scratch_dir``, so its query plan does not grow
    with the number of steps.
    """
    graph = materialize_and_free_shuffle(edges, scratch_dir)
    num_tasks = math.ceil(graph.count() / edges_per_task)
    if not num_tasks:
        return graph.toDF("node", "component").limit(0)
    schema = "node long, root long, priority long"
    roots = map_batches(
        graph.repartition(num_tasks), partial(_find_local_roots, step), schema
    )
    best_roots = roots.groupBy("node").agg(
        min_by("root", "priority").alias("component")
    )
    components = materialize(best_roots.coalesce(num_tasks), scratch_dir)
    if num_tasks == 1:
        return components  # One task processed every edge, so no cross-component edges remain.

    new_a, new_b = (
        force_shuffle_join(components.toDF(side, f"new_{side}")) for side in ("a", "b")
    )
    relabeled = graph.join(new_a, "a").join(new_b, "b")
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    next_edges = (
        relabeled.select(*endpoints).filter("a != b").distinct().coalesce(num_tasks)
    )
    next_components = find_connected_components(
        next_edges, scratch_dir, edges_per_task, step + 1
    )
    return materialize(relabel_components(components, next_components), scratch_dir)


def relabel_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each node's ``component`` through ``merges``, leaving unmatched labels unchanged."""
    mapping = force_shuffle_join(merges.toDF("component", "merged"))
    joined = join_aggregate(components, mapping, "component", "left")
    return joined.select("node", coalesce("merged", "component").alias("component"))


def _find_local_roots(step: int, batches: Batches) -> Batches:
    edges = [
        np.array([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    endpoints = np.hstack(edges).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step)).view(np.int64)
    priorities, first_indices, ranks = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(priorities))
    pairs = ranks.reshape(2, -1)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )
