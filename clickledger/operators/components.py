"""Connected components by iterative graph contraction.

Each node merges into the lowest-priority node among itself and its neighbours, and the remaining
edges between merged nodes form the next, smaller graph. With random priorities the graph shrinks
by a constant factor per step, so even a long chain needs only logarithmically many steps
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from clickledger.operators.joins import join_salted, join_aggregate
from clickledger.workspace import materialize, scratch_folder

# Reuse each seed for two steps, as a star graph needs two with the same priorities to collapse.
_STEPS_PER_SEED = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    Edges (``a``, ``b``) are undirected, and nodes with only self-loops are omitted. Each step is
    materialized to shared storage. To avoid skew, a high-degree node's edges only pass through
    aggregations and salted joins, and are never collected in one place.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        graph = materialize(_normalize_edges(edges), scratch_dir)
        steps = []
        while not graph.isEmpty():
            merges = materialize(
                _select_merge_targets(graph, len(steps) // _STEPS_PER_SEED), scratch_dir
            )
            steps.append(merges.drop("count"))
            graph = materialize(_contract_graph(graph, merges), scratch_dir)
        if not steps:
            return edges.select("a", "b").toDF("node", "component").limit(0)
        return materialize(reduce(_compose_merges, reversed(steps)))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter("a != b").select(*endpoints).distinct()


def _select_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    def priority(name: str) -> Column:
        """Hash the node id. Seed 0 uses the raw id, which suits edges pointing to a minimum id."""
        return xxhash64(lit(seed), name) if seed else col(name)

    min_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    target = min_by("offer", priority("offer")).alias("component")
    return candidates.groupBy("node").agg(target, count("*").alias("count"))


def _contract_graph(graph: DataFrame, merges: DataFrame) -> DataFrame:
    remapped = graph
    for endpoint in ("a", "b"):
        targets = merges.toDF(endpoint, f"new_{endpoint}", "count")
        remapped = join_salted(
            remapped, targets.drop("count"), endpoint, counts=targets
        )
    return _normalize_edges(remapped.select("new_a", "new_b").toDF("a", "b"))


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an earlier step to the final components of their merge targets."""
    joined = join_aggregate(
        earlier, later.toDF("component", "final"), "component", "left"
    )
    return joined.select("node", coalesce("final", "component").alias("component"))
