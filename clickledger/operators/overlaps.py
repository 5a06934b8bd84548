"""Exact membership overlap and similarity, without enumerating all pairs in large groups.

Examples are users who share chats and jobs that share applicants. The pair count is quadratic in
group size, so only groups up to a fixed size are self-joined, which keeps that work linear in the
input. Members with an identical set of large groups form a *cohort* and are processed together.
Neighbours are then counted with bitmaps, and similarity candidates are pruned with an upper bound
that keeps the result exact. No membership is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickledger.functions.digests import multiset_digest
from clickledger.operators.joins import join_aggregate
from clickledger.operators.ranking import top_per_group
from clickledger.operators.running import with_row_numbers
from clickledger.workspace import materialize, scratch_folder

# Groups above this size are processed by cohort. Affects performance only, never the result.
PAIRING_LIMIT = 128

# Minimum number of shared groups for two members to be considered similar.
MIN_SHARED = 2

# In a large group, a member is first compared within its block, then against each slice.
_BLOCK_MEMBERS = 16
_SLICE_MEMBERS = 4096


def neighbour_counts(memberships: DataFrame, limit: int = PAIRING_LIMIT) -> DataFrame:
    """Count the distinct ``neighbours`` that share a group with each ``member``.

    ``memberships`` holds distinct rows of ``member`` and ``group``, with the group's ``size``.
    Members without neighbours are omitted.
    """
    pairs = _count_small_group_pairs(memberships, limit)
    large_groups = memberships.filter(col("size") > limit)
    unit_count = lit(1).alias("neighbours")
    with scratch_folder(memberships.sparkSession, "cohorts") as scratch_dir:
        if large_groups.isEmpty():
            counts = pairs.select("member", unit_count)
        else:
            cohorts = _Cohorts(large_groups, scratch_dir)
            small_only_pairs = cohorts.with_shared_large(pairs).filter(
                "shared_large = 0"
            )
            counts = small_only_pairs.select("member", unit_count).union(
                cohorts.neighbour_counts()
            )
        return materialize(
            counts.groupBy("member").agg(F.sum("neighbours").alias("neighbours"))
        )


def most_similar(
    memberships: DataFrame, k: int, limit: int = PAIRING_LIMIT
) -> DataFrame:
    """Return each member's top ``k`` neighbours by the Jaccard similarity of their groups.

    Takes the same input as :func:`neighbour_counts` and returns ``member``, ``rank``, ``other``,
    ``shared`` and ``similarity``. Ties go to the smaller ``other``.
    """
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    pairs = _count_small_group_pairs(memberships, limit)
    large_groups = memberships.filter(col("size") > limit)
    with scratch_folder(memberships.sparkSession, "cohorts") as scratch_dir:
        if not large_groups.isEmpty():
            cohorts = _Cohorts(large_groups, scratch_dir)
            total_shared = (col("shared") + col("shared_large")).alias("shared")
            direct_pairs = cohorts.with_shared_large(pairs).select(
                "member", "other", total_shared
            )
            candidates = direct_pairs.union(cohorts.most_similar(degrees, k))
            pairs = candidates.groupBy("member", "other").agg(
                F.max("shared").alias("shared")
            )
        return materialize(_top_k_similar(pairs, degrees, k))


def _count_small_group_pairs(memberships: DataFrame, limit: int) -> DataFrame:
    """Count the ``shared`` small groups per (``member``, ``other``) pair, in both directions."""
    small_groups = memberships.filter(col("size").between(2, limit)).select(
        "group", "member"
    )
    return (
        small_groups.join(small_groups.toDF("group", "other"), "group")
        .filter("member < other")
        .groupBy("member", "other")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "stack(2, member, other, other, member) AS (member, other)", "shared"
        )
    )


def _top_k_similar(pairs: DataFrame, degrees: DataFrame, k: int) -> DataFrame:
    eligible = join_aggregate(
        pairs.filter(col("shared") >= MIN_SHARED), degrees, "member"
    )
    with_degrees = join_aggregate(
        eligible, degrees.toDF("other", "other_degree"), "other"
    )
    scored = with_degrees.withColumn("similarity", _similarity(col("shared")))
    top_k = top_per_group(scored, ["member"], [desc("similarity"), "other"], k, "rank")
    return top_k.select("member", "rank", "other", "shared", "similarity")


def _similarity(shared_count: Column) -> Column:
    return shared_count / (col("degree") + col("other_degree") - shared_count)


class _Cohorts:
    """Computes overlaps in large groups by cohort. A cohort's *anchor* is its largest group."""

    def __init__(self, large_groups: DataFrame, scratch_dir: str) -> None:
        self._scratch = scratch_dir
        members = large_groups.groupBy("member").agg(
            multiset_digest(col("group")).alias("cohort"),
            max_by("group", struct("size", "group")).alias("anchor"),
            count("*").alias("groups"),
            expr("bit_or(shiftleft(1L, hash(`group`) & 63))").alias("mask"),
        )
        self._members = with_row_numbers(
            members, ["anchor", "cohort", "member"], scratch_dir
        )
        cohort_groups = large_groups.join(self._members, "member").select(
            "cohort", "anchor", "group", "size"
        )
        self._seats = materialize(cohort_groups.distinct(), scratch_dir)

    def with_shared_large(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared_large``, the shared large group count, probing from the side with fewer."""
        cohorts = self._members.select("member", struct("groups", "cohort"))
        sorted_cohorts = sort_array(array("mine", "theirs"))
        cohort_pairs = (
            pairs.join(cohorts.toDF("member", "mine"), "member", "left")
            .join(cohorts.toDF("other", "theirs"), "other", "left")
            .withColumns(
                {
                    "narrow": sorted_cohorts[0]["cohort"],
                    "wide": sorted_cohorts[1]["cohort"],
                }
            )
        )
        cohort_groups = self._seats.select("cohort", "group")
        shared_counts = (
            cohort_pairs.select("narrow", "wide")
            .distinct()
            .join(cohort_groups.toDF("narrow", "group"), "narrow")
            .join(cohort_groups.toDF("wide", "group"), ["wide", "group"], "left_semi")
            .groupBy("narrow", "wide")
            .count()
        )
        with_counts = join_aggregate(
            cohort_pairs, shared_counts, ["narrow", "wide"], "left"
        )
        return with_counts.select(
            *pairs.columns, zeroifnull("count").alias("shared_large")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count each member's neighbours in its anchor, plus those added by its other groups.

        Each group's members are stored as bitmaps bucketed by member number, then ORed per cohort.
        The anchor's bitmaps are read only for buckets that occur in the non-anchor groups.
        """
        bitmaps = materialize(
            self._members.join(self._seats, "cohort")
            .groupBy("group", bitmap_bucket_number(col("number") + 1).alias("range"))
            .agg(
                bitmap_construct_agg(bitmap_bit_position(col("number") + 1)).alias(
                    "bits"
                )
            ),
            self._scratch,
        )
        non_anchor_bitmaps = self._seats.filter("`group` != anchor").join(
            bitmaps, "group"
        )
        buckets = non_anchor_bitmaps.select("cohort", "range", "anchor").distinct()
        anchor_bitmaps = buckets.withColumn("group", col("anchor")).join(
            bitmaps, ["group", "range"]
        )
        anchor_count = F.max(when(col("group") == col("anchor"), bitmap_count("bits")))
        extra_counts = (
            non_anchor_bitmaps.drop("size")
            .unionByName(anchor_bitmaps)
            .groupBy("cohort", "range")
            .agg(
                (bitmap_count(bitmap_or_agg("bits")) - zeroifnull(anchor_count)).alias(
                    "size"
                )
            )
        )
        anchor_sizes = self._seats.filter("`group` = anchor").select("cohort", "size")
        partial_counts = anchor_sizes.union(extra_counts.drop("range"))
        totals = partial_counts.groupBy("cohort").agg(F.sum("size").alias("all"))
        return join_aggregate(self._members, totals, "cohort").select(
            "member", col("all") - 1
        )

    def most_similar(self, degrees: DataFrame, k: int) -> DataFrame:
        """Return ``member``, ``other`` and ``shared`` for the top ``k`` by large groups alone.

        Members with the same cohort and degree are interchangeable, so only the first is queried.
        It retrieves ``k + 1`` matches because it also matches itself. Comparisons within its block
        set the similarity threshold used for pruning.
        """
        members = self._members.drop("number").join(degrees, "member")
        representatives = top_per_group(
            members, ["cohort", "degree"], ["member"], k + 1, "place"
        )
        size_window = Window.partitionBy("cohort").orderBy(desc("size"), desc("group"))
        ranked_groups = self._seats.drop("anchor").withColumn(
            "larger", row_number().over(size_window)
        )
        blocking_order = ["group", "mask", "degree", "member"]
        memberships = with_row_numbers(
            representatives.join(ranked_groups, "cohort"), blocking_order, self._scratch
        )
        queries = memberships.filter(
            (col("place") == 1) & (col("larger") >= MIN_SHARED)
        )

        def get_top_matches(pairs: DataFrame) -> DataFrame:
            with_counts = self.with_shared_large(
                materialize(pairs.distinct(), self._scratch)
            )
            return _top_k_similar(
                with_counts.withColumnRenamed("shared_large", "shared"), degrees, k + 1
            )

        block = expr(f"number div {_BLOCK_MEMBERS} AS block")
        block_pairs = queries.select(block, "member").join(
            memberships.select(block, _alias_as_other("member")), "block"
        )
        cutoff_matches = get_top_matches(block_pairs.drop("block")).filter(
            col("rank") == k + 1
        )
        thresholds = cutoff_matches.select("member", "similarity", "other").toDF(
            "member", "bar", "rival"
        )
        matches = get_top_matches(
            _find_candidate_pairs(
                queries.join(thresholds, "member", "left"), memberships
            )
        )

        query_keys = representatives.filter("place = 1").select(
            "member", "cohort", "degree"
        )
        cohort_matches = matches.join(query_keys, "member").drop("member")
        member_matches = join_aggregate(
            members, cohort_matches, ["cohort", "degree"]
        ).filter("member != other")
        return member_matches.select("member", "other", "shared")


def _alias_as_other(name: str) -> Column:
    return col(name).alias("other" if name == "member" else f"other_{name}")


def _find_candidate_pairs(queries: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the (``member``, ``other``) pairs whose similarity could meet the threshold.

    The threshold is column ``bar``, with ties broken against ``rival``. A pair is found through its
    smallest shared group, so its overlap is bounded by that group's size rank (``larger``) and by
    the 64-bit masks. The bounds are part of the join condition, so pruned pairs are never emitted.
    """
    num_slices = ceil(col("size") / _SLICE_MEMBERS)
    threshold = zeroifnull("bar")
    probes = queries.filter(col("larger") / col("degree") >= threshold)
    candidates = memberships.filter(col("larger") >= MIN_SHARED).select(
        "group",
        pmod(xxhash64("member"), num_slices).alias("slice"),
        *map(_alias_as_other, ("member", "degree", "larger", "groups", "mask")),
    )
    hash_collisions = [
        col(f"{prefix}groups") - bit_count(f"{prefix}mask") for prefix in ("", "other_")
    ]
    mask_bound = bit_count(col("mask").bitwiseAND(col("other_mask"))) + least(
        *hash_collisions
    )
    max_shared = least("larger", "other_larger", mask_bound)
    passes_tiebreak = (_similarity(max_shared) == threshold) & (
        col("other") <= col("rival")
    )
    return (
        probes.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
        .join(candidates, ["group", "slice"])
        .filter(
            (max_shared >= MIN_SHARED)
            & ((_similarity(max_shared) > threshold) | passes_tiebreak)
        )
        .select("member", "other")
    )
