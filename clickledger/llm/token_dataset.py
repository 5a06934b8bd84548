"""Write a corpus as token sequences in Arrow files, and read it back.

Each task tokenizes one range of document ids and writes one uniquely named file. The *manifest*, a
Parquet table in the same folder, lists the files from successful task attempts. A failed or
retried task can therefore leave an orphaned file, but cannot change the dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from clickledger.llm.arrays import lengths_to_offsets
from clickledger.llm.rows import sanitize_text
from clickledger.llm.sequence_files import SequenceLayout, SequenceFile, write_sequences
from clickledger.llm.tasks import (
    Batches,
    BatchFunction,
    map_batches,
    split_text_batches,
)
from clickledger.llm.tokens import Encoder, encoder_for, broadcast_tokenizer
from clickledger.sources.files import SharedPath

DEFAULT_LAYOUT = SequenceLayout()

_MANIFEST = "manifest"


def write_token_dataset(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write each text's token ids followed by ``eos_token_id``, in ascending ``doc_id`` order.

    Returns the manifest: one row per ``file`` with ``n_tokens``, ``n_sequences``, and the global
    offsets ``first_token`` and ``first_sequence``. ``folder`` must not already contain a dataset.
    Null or empty text produces only the EOS token. Every row is written: null ids sort last, and
    rows with the same id are ordered by text hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder, tokenizer_broadcast = _qualify_path(spark, folder), broadcast_tokenizer(
        spark, tokenizer_path
    )

    def write_partition(batches: Batches) -> Batches:
        text_batches = split_text_batches(batches)
        if (first_batch := next(text_batches, None)) is None:
            return
        encoder = encoder_for(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
        documents = (
            _encoded(batch, encoder, eos_token_id)
            for batch in chain([first_batch], text_batches)
        )
        n_tokens = write_sequences(
            f"{folder}/{filename}", documents, encoder.dtype, layout
        )
        yield pa.record_batch(
            {"number": [partition_id], "file": [filename], "n_tokens": [n_tokens]}
        )

    # Use the input partition id as the last sort key to avoid skew from a heavily duplicated row.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "reader"]
    texts_df = docs.select(docs["doc_id"].cast("long"), sanitize_text()).withColumns(
        {"text_hash": xxhash64("text"), "reader": spark_partition_id()}
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    files_df = map_batches(
        sorted_df, write_partition, "number long, file string, n_tokens long"
    )

    preceding_window = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_sequences = ceil(col("n_tokens") / layout.sequence_length)
    manifest_df = files_df.select(
        "file",
        "n_tokens",
        n_sequences.alias("n_sequences"),
        zeroifnull(F.sum("n_tokens").over(preceding_window)).alias("first_token"),
        zeroifnull(F.sum(n_sequences).over(preceding_window)).alias("first_sequence"),
    )
    manifest_df.write.parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_token_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids array<int>"
    return map_token_dataset(spark, folder, lambda batch: batch, schema)


def map_token_dataset(
    spark: SparkSession, folder: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of :func:`read_token_dataset` rows in the task that reads them."""
    folder = _qualify_path(spark, folder)

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            sequence_file = SequenceFile(f"{folder}/{entry['file']}")
            yield from map(func, _read_documents(sequence_file, entry["first_token"]))

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        read_manifest(spark, folder).repartition(num_partitions), read_files, schema
    )


def _encoded(
    batch: pa.RecordBatch, encoder: Encoder, eos_token_id: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    token_ids, offsets = encoder.encode(batch["text"])
    return (
        batch["doc_id"],
        np.diff(offsets) + 1,
        np.insert(token_ids, offsets[1:], eos_token_id),
    )


def _read_documents(
    sequence_file: SequenceFile, first_token: int
) -> Iterator[pa.RecordBatch]:
    for index_batch in sequence_file.documents():
        starts = index_batch["start"].to_numpy()
        lengths = index_batch["n_tokens"].to_numpy()
        token_ids = sequence_file.tokens(starts[0], starts[-1] + lengths[-1]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": index_batch["doc_id"],
                "start": first_token + starts,
                "n_tokens": lengths,
                "ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths).astype(np.int32), token_ids
                ),
            }
        )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI, so that Python tasks and Spark resolve the same location."""
    path = SharedPath(spark, folder)
    return path.filesystem.makeQualified(path.handle).toString()
