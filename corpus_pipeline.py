"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage is materialized to the shared directory and read back by the next, so losing an executor
reruns only its tasks in the current stage. All stages except the last preserve their input columns.
See the underlying operators for how null, empty, very long and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from clickledger.llm.boilerplate import strip_boilerplate
from clickledger.llm.contamination import drop_contaminated
from clickledger.llm.jobs import fit_on_training_folds, pack_corpus, read_table
from clickledger.llm.near_duplicates import drop_near_duplicates
from clickledger.llm.tasks import materialize_and_free_shuffle
from clickledger.llm.toxicity import drop_toxic
from clickledger.session import build_session
from clickledger.workspace import scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``, keeping those with no words."""
    return drop_toxic(docs, fit_on_training_folds(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, drop boilerplate-only documents and recompute ``n_chars``."""
    return strip_boilerplate(docs).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences. An empty document contributes only its EOS token."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_and_free_shuffle(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
