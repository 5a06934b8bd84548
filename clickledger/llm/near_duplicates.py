"""Group near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

Documents with identical shingle sets collapse into one *node*. Nodes that share an index bucket are
candidates. A bucket may hold a large part of the corpus, so it is never expanded into all pairs:

1. Each node is compared with the bucket leader it collides with most often. This linear step
   connects almost every group of near duplicates, however large.
2. A bucket that still holds several components is split into blocks, and pairs of blocks (*tiles*)
   are filtered by Hamming distance. Its largest component is never tiled against itself.

Both steps verify candidates against the full shingle sets, in bounded groups keyed by ``panel``,
and return a spanning forest.

Every table here grows with the corpus, so none is broadcast unless a count shows it is small. Each
step reads the materialized output of the previous one. Spark replans a query after each shuffle, so
planning memory rises steeply with the number of joins in a single plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickledger.llm.clusters import find_connected_components, relabel_components
from clickledger.llm.rows import to_keyed_bytes, to_keyed_rows
from clickledger.llm.shingle_sets import SimilarityRule
from clickledger.llm.tasks import (
    BATCH_BYTES,
    map_batches,
    map_groups,
    map_texts,
    materialize_and_free_shuffle,
)
from clickledger.operators.joins import (
    broadcast_or_shuffle,
    join_salted,
    join_aggregate,
    force_shuffle_join,
)
from clickledger.workspace import materialize, scratch_folder

DEFAULT_SIMILARITY = SimilarityRule()
BLOCK_NODES = 1024

# Minimum fraction of a node's probes that a leader must share to be a candidate in the first step.
_LEADER_SHARE = 1 / 8


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityRule = DEFAULT_SIMILARITY,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A component is identified by its smallest id, and the rows with that id are kept. Text is split
    into words on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle has one
    shingle of all its words; a null or blank text has none and matches nothing. Rows that share an
    id are evaluated on their own texts. A component's id is null only if all its ids are null.
    ``block_nodes`` bounds the tile size and does not affect the result.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    grouped = _assign_components(docs, similarity, block_nodes)
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityRule = DEFAULT_SIMILARITY,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one row per component, with its smallest id, even if rows are duplicated."""
    canonical_keys = (
        _assign_components(docs, similarity, block_nodes)
        .filter("key = keeper")
        .select("key")
        .distinct()
    )
    rows = to_keyed_rows(docs).dropDuplicates(["key"])
    return rows.join(force_shuffle_join(canonical_keys), "key", "left_semi").select(
        "row.*"
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityRule, block_nodes: int
) -> DataFrame:
    """Return each row's ``key``, sketch, ``component_id`` and canonical row key (``keeper``)."""
    texts = to_keyed_bytes(docs)
    schema = (
        "key binary, doc_id long, n_shingles long, digest binary, signature array<long>"
    )
    sketches = materialize(
        map_texts(texts, similarity.sketch, schema, BATCH_BYTES // 4)
    )
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        canonical = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
        ).alias("first")
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(canonical, count("*").alias("count"))
            .withColumn("node", monotonically_increasing_id()),
            scratch_dir,
        )
        components = _Linker(texts, nodes, similarity, scratch_dir).components(
            block_nodes
        )
        assigned = materialize(
            _placed(nodes.select("node", "digest", "first"), components), scratch_dir
        )
        canonical_docs = assigned.groupBy("component").agg(
            F.min("first").alias("first")
        )
        with_canonical = join_aggregate(
            assigned.drop("first"), force_shuffle_join(canonical_docs), "component"
        )
        groups = materialize_and_free_shuffle(with_canonical.select("digest", "first"))
        rows = join_salted(
            sketches, groups, "digest", "left", counts=nodes, may_broadcast=False
        )
    return rows.withColumns(
        {
            "component_id": coalesce("first.doc_id", "doc_id"),
            "keeper": coalesce("first.key", "key"),
        }
    )


class _Linker:
    """Links near-duplicate nodes by comparing the texts of those that share a bucket."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityRule,
        scratch_dir: str,
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch_dir
        chunks = nodes.select("node", posexplode("signature").alias("number", "chunk"))
        buckets = similarity.index.buckets(col("number"), col("chunk"))
        probes = chunks.select("node", explode(buckets).alias("bucket"))
        bucket_stats = probes.groupBy("bucket").agg(
            count("*").alias("count"), F.min("node").alias("leader")
        )
        shared_buckets = materialize_and_free_shuffle(
            bucket_stats.filter("count > 1"), scratch_dir
        )
        members = join_salted(
            probes, shared_buckets, "bucket", counts=shared_buckets, may_broadcast=False
        )
        self._members = materialize_and_free_shuffle(members, scratch_dir)

        colliding_ids = self._members.select("node").distinct()
        colliding_nodes = nodes.join(
            force_shuffle_join(colliding_ids), "node", "left_semi"
        )
        candidates = colliding_nodes.select(
            "node", "n_shingles", "signature", "first.key"
        )
        self._suspects = materialize(candidates, scratch_dir)
        candidate_keys = broadcast_or_shuffle(self._suspects.select("node", "key"))
        self._texts = materialize_and_free_shuffle(
            texts.join(candidate_keys, "key").select("node", "text").distinct(),
            scratch_dir,
        )

    def components(self, block_nodes: int) -> DataFrame:
        """Return the ``component`` of each ``node`` that is linked to another."""
        leader_components = find_connected_components(
            self._confirmed(self._leader_seats()), self._scratch
        )
        candidates = materialize(
            _placed(self._suspects.drop("key"), leader_components), self._scratch
        )
        candidate_groups = map_batches(
            self._tiles(candidates, block_nodes),
            self._similarity.screen,
            "panel long, node long, component long, partners array<long>",
        )
        merges = find_connected_components(
            self._confirmed(candidate_groups), self._scratch
        )
        return materialize(relabel_components(candidates, merges), self._scratch)

    def _leader_seats(self) -> DataFrame:
        """Build a candidate pair from each node and the leader it shares the most buckets with."""
        collisions = (
            self._members.filter("node != leader").groupBy("node", "leader").count()
        )
        candidates = collisions.filter(
            col("count") >= _LEADER_SHARE * self._similarity.index.probes
        )
        top_leader = F.max(struct("count", "leader"))["leader"].alias("leader")
        pairs = candidates.groupBy(col("node").alias("panel")).agg(top_leader)

        def build_member(node_col: str, partners: Column) -> Column:
            id_cols = col(node_col).alias("node"), col(node_col).alias("component")
            return struct(*id_cols, partners.cast("array<long>").alias("partners"))

        pair_members = array(
            build_member("panel", array("leader")), build_member("leader", array())
        )
        return pairs.select("panel", inline(pair_members))

    def _tiles(self, candidates: DataFrame, block_nodes: int) -> DataFrame:
        """Return ``members`` of blocks ``low`` and ``high`` for each multi-component ``bucket``."""
        members = self._members.select("bucket", "node")
        candidates = force_shuffle_join(candidates)
        component_sizes = (
            members.join(candidates, "node").groupBy("bucket", "component").count()
        )
        largest = F.max(struct("count", "component"))
        layout = component_sizes.groupBy("bucket").agg(
            largest["component"].alias("largest"),
            ceil(largest["count"] / block_nodes).alias("inner_blocks"),
            ceil((F.sum("count") - largest["count"]) / block_nodes).alias(
                "outer_blocks"
            ),
        )
        unresolved_buckets = materialize_and_free_shuffle(
            layout.filter("outer_blocks > 0"), self._scratch
        )

        # Nodes outside the largest component fill the first (outer) blocks, which are paired with
        # every block. The largest component's (inner) blocks are paired only with outer blocks.
        n_inner = col("inner_blocks")
        n_outer = col("outer_blocks")
        block = col("block")
        node_hash = xxhash64("node")
        is_in_largest = col("component") == col("largest")
        block_id = when(is_in_largest, n_outer + pmod(node_hash, n_inner)).otherwise(
            pmod(node_hash, n_outer)
        )
        n_paired_blocks = when(block < n_outer, n_outer + n_inner).otherwise(n_outer)
        member = struct("block", "node", "component", "n_shingles", "signature")
        return (
            members.join(force_shuffle_join(unresolved_buckets), "bucket")
            .join(candidates, "node")
            .withColumn("block", block_id)
            .repartition("bucket", "block")
            .groupBy("bucket", "block", n_paired_blocks.alias("met"))
            .agg(collect_list(member).alias("members"))
            .withColumn("other", explode(sequence(lit(0), col("met") - 1)))
            .groupBy(
                "bucket",
                least("block", "other").alias("low"),
                greatest("block", "other").alias("high"),
            )
            .agg(flatten(collect_list("members")).alias("members"))
        )

    def _confirmed(self, candidate_groups: DataFrame) -> DataFrame:
        candidate_groups = materialize_and_free_shuffle(candidate_groups, self._scratch)
        with_texts = join_salted(
            candidate_groups, self._texts, "node", may_broadcast=False
        )
        return map_groups(
            with_texts, "panel", self._similarity.confirm, "a long, b long", BATCH_BYTES
        )


def _placed(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node forms its own component."""
    joined = nodes.join(force_shuffle_join(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
