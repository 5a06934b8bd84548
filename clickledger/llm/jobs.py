"""Jobs that run the corpus operators on a data directory with production settings.

Where an operator returns texts or ids, the job returns their counts and digests, which are small
enough to store and to compare between runs.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    sha2,
    transform,
)

from clickledger.llm.boilerplate import remove_boilerplate
from clickledger.llm.contamination import flag_contamination
from clickledger.llm.near_duplicates import near_duplicate_groups
from clickledger.llm.nearest import quantize, top_k_neighbours
from clickledger.llm.packing import pack_documents
from clickledger.llm.personal_data import DETECTORS, find_personal_data
from clickledger.llm.substring_dedup import remove_repeated_words
from clickledger.llm.suffix_dedup import remove_repeated_bytes
from clickledger.llm.token_dataset import map_token_dataset, write_token_dataset
from clickledger.llm.tokens import token_count, resolve_tokenizer_path
from clickledger.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from clickledger.llm.toxicity_model import ToxicityModel
from clickledger.workspace import make_unique_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

FOLDS = 5

VECTOR_SCALE = 64
NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in the packed training sequences."""
    return pack_corpus(read_table(spark, data_dir, "documents"))


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack texts with their end tokens. Same-source or identical texts never share a sequence."""
    length = token_count(docs.sparkSession, resolve_tokenizer_path(TOKENIZER)) + 1
    return pack_documents(docs, length, "source", md5("text"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated byte strings and return each document's removal counts and output digest."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of ``held_out`` documents are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_on_training_folds(docs, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fit_on_training_folds(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated word n-grams and return each document's removal count and output digest."""
    cleaned = remove_repeated_words(
        read_table(spark, data_dir, "documents"), single_spaces=True
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return array_size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in DETECTORS],
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (array_size("spans") - array_size(plain_spans))
        .cast("long")
        .alias("n_disguised"),
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token sequences, and read back each document's offset and checksum."""
    output_dir = make_unique_path(spark, "token-sequences")
    docs = read_table(spark, data_dir, "documents")
    write_token_dataset(docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_token_dataset(spark, output_dir, _with_checksums, schema)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding among all embeddings."""
    vector = quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items that each document contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def _is_held_out() -> Column:
    """Hold out one fold by id hash. Rows with a null id cannot have a label and are held out too."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def _total_span_length() -> Column:
    return aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _with_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    checksums = [
        zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in documents["ids"]
    ]
    return documents.drop_columns("ids").append_column(
        "ids_crc32", pa.array(checksums, pa.int64())
    )
