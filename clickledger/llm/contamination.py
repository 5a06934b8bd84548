"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so matches are scored by
containment: the fraction of the item's shingles that appear in the document.

1. Items are partitioned by size, in powers of two. Each item gets a bottom-k MinHash sketch whose
   length is tuned to its partition's upper bound.
2. A document probes only the partitions whose items it is large enough to contain. The fraction of
   sketch hashes it matches estimates containment. A sketch is longer than the number of missing
   shingles allowed for a match, so thresholding the estimate produces no false negatives.
3. Candidates are verified by exact shingle comparison.

Uses only built-in Spark functions. See Zhu et al., "LSH Ensemble", VLDB 2016, and Koslicki and
Zabeti, "Improving MinHash via the containment index", 2019.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from clickledger.llm.rows import to_keyed_rows, row_key
from clickledger.operators.joins import broadcast_if_small, join_aggregate
from clickledger.workspace import materialize, scratch_folder

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit rows in the shingle prefilter bitmap, regardless of benchmark size.
_PREFILTER_ROWS = 1 << 20


@dataclass(frozen=True)
class ContainmentRule:
    """Match documents with at least ``percent`` of an item's distinct ``shingle_words``-grams.

    ``spare_hashes`` lengthens the sketches, which prunes candidates without changing the results.
    """

    percent: int = 75
    shingle_words: int = 5
    spare_hashes: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.spare_hashes < 0
        ):
            raise ValueError(f"Out of range: {self}")

    def may_miss(self, size: Column) -> Column:
        """Return the maximum number of missing shingles allowed for an item of the given size."""
        return floor(size * (100 - self.percent) / 100).cast("int")


DEFAULT_CONTAINMENT = ContainmentRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = DEFAULT_CONTAINMENT
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and max ``containment`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized into lowercase runs
    of letters and digits. A text shorter than one shingle becomes a single shingle, so such an item
    only matches a document with exactly those words. Null and empty texts match nothing, and clean
    documents have containment 0. Null and duplicate IDs are passed through; each row is evaluated
    on its own text.
    """
    matches = _find_matches(docs, benchmark, rule)
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_aggregate(
        docs.select(row_key(), "doc_id"), matches_by_doc, "key", "left"
    ).select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).cast("array<long>").alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = DEFAULT_CONTAINMENT
) -> DataFrame:
    """Return ``docs`` without the rows flagged by :func:`flag_contamination`."""
    contaminated_keys = broadcast_if_small(
        _find_matches(docs, benchmark, rule).select("key")
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``containment`` for each matching document-item pair."""
    texts = docs.select(row_key(), "text")
    items = benchmark.select(
        unhex(md5("text")).alias("item"), "item_id", "text"
    ).distinct()
    with scratch_folder(docs.sparkSession, "contamination") as scratch_dir:
        item_shingles = _explode_shingles(
            items.select("item", "text"), "item", rule
        ).filter("shingle != ''")
        shingles = materialize(
            item_shingles.select("item", "shingle", "hash").distinct(), scratch_dir
        )
        sketches = materialize(_build_sketches(shingles, rule), scratch_dir)
        candidates = materialize(_find_candidates(texts, sketches, rule), scratch_dir)

        candidate_docs = texts.join(
            broadcast_if_small(candidates.select("key")), "key", "left_semi"
        )
        doc_shingles = _prefilter_by_hash(
            _explode_shingles(candidate_docs, "key", rule), shingles
        ).select("key", "shingle")
        verified = (
            join_aggregate(candidates, shingles.drop("hash"), "item")
            .join(doc_shingles.distinct(), ["key", "shingle"], "left_semi")
            .groupBy("key", "item", "size")
            .count()
            .filter(col("size") - col("count") <= rule.may_miss(col("size")))
        )
        matches = join_aggregate(verified, items.drop("text"), "item")
        containment = (col("count") / col("size")).alias("containment")
        return materialize(matches.select("key", "item_id", containment))


def _explode_shingles(
    texts: DataFrame, key_col: str, rule: ContainmentRule
) -> DataFrame:
    """Return one row per ``shingle``, with its ``hash`` and the text's shingle count (``places``).

    The hash is computed directly from the words, so the shingle string is only built if selected.
    """
    tokens = regexp_extract_all(lower("text"), lit(_WORD), 0)
    # Exploding a single struct makes Spark evaluate the key and the tokens only once per text.
    tokenized = texts.select(inline(array(struct(key_col, tokens.alias("words")))))
    num_shingles = greatest(array_size("words") - rule.shingle_words + 1, lit(1))
    words = [
        get("words", col("place") + offset) for offset in range(rule.shingle_words)
    ]
    return tokenized.withColumn(
        "place", explode(sequence(lit(0), num_shingles - 1))
    ).select(
        key_col,
        concat_ws(" ", *words).alias("shingle"),
        xxhash64(*words).alias("hash"),
        num_shingles.alias("places"),
    )


def _build_sketches(shingles: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the item's candidate thresholds."""
    size = col("size")
    upper_bound = F.pow(2, ceil(log2(size))).cast("long")
    lower_bound = floor(upper_bound / 2) + 1
    sketch = F.slice("hashes", 1, rule.may_miss(upper_bound) + 1 + rule.spare_hashes)
    hash_sets = shingles.groupBy("item").agg(
        count("*").alias("size"), sort_array(collect_set("hash")).alias("hashes")
    )
    return hash_sets.select(
        "item",
        "size",
        (lower_bound - rule.may_miss(lower_bound)).alias("min_places"),
        (array_size(sketch) - rule.may_miss(size)).alias("min_hits"),
        explode(sketch).alias("hash"),
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    return (
        _prefilter_by_hash(_explode_shingles(texts, "key", rule), sketches)
        .join(broadcast_if_small(sketches), "hash")
        .filter("places >= min_places")
        .groupBy("key", "item", "size", "min_hits")
        .agg(array_size(collect_set("hash")).alias("hits"))
        .filter("hits >= min_hits")
        .select("key", "item", "size")
    )


def _prefilter_by_hash(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drop most rows whose ``hash`` is not in ``lookup``, before any shuffle of ``df``.

    The broadcast bitmap allows false positives but no false negatives.
    """
    slot = pmod(shiftright("hash", 6), lit(_PREFILTER_ROWS)).alias("slot")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = lookup.groupBy(slot).agg(bit_or(bit_mask).alias("bits"))
    joined = df.withColumn("slot", slot).join(broadcast(bitmap), "slot")
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).drop("slot", "bits")
