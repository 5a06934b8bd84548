"""Generators for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "count",
    "host",
    "lines",
    "spans",
    "hash",
    "node",
    "score",
    "length",
    "a.b",
]

DocumentRow = tuple[int | None, str | None, str | None]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).select(
        "*", *[lit(n).alias(n) for n in CONFLICTING_COLUMN_NAMES]
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random, mostly unique words, some containing two-byte UTF-8 characters."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoéü", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random) -> list[DocumentRow]:
    """Generate nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9_004, generate_text(rng, 60), "odd")
    return [
        (9_000, None, "odd"),
        (9_001, "", "odd"),
        (9_002, " \t\r\n ", None),
        (9_003, generate_text(rng, 200_000), "odd"),
        duplicate_row,
        duplicate_row,
        (9_005, generate_text(rng, 50), None),
        (9_005, generate_text(rng, 50), "odd"),
        (None, generate_text(rng, 50), "odd"),
        (None, None, None),
        (-(2**62), "one\0 😀 two", "odd"),
    ]


def generate_duplicate_rows(rng: random.Random) -> list[DocumentRow]:
    """Generate exact duplicates, near duplicates, shared passages and within-document repeats."""
    original = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    repeated_span = generate_text(rng, 45)
    texts = [original] * 40 + [apply_random_edits(rng, original, 4) for _ in range(5)]
    texts += [
        f"{generate_text(rng, rng.randrange(50))} {passage}\n{generate_text(rng, 40)}"
        for _ in range(50)
    ]
    texts += [
        f"{repeated_span} {generate_text(rng, 80)} {repeated_span}",
        "la " * 500,
        "x" * 201,
        "y" * 200,
    ]
    for length in (34, 35, 36):
        shared = generate_text(rng, length)
        texts += [
            f"{generate_text(rng, 9)} {shared}",
            shared.replace(" ", "\t\n") + " " + generate_text(rng, 9),
        ]
    for length in (199, 200, 201):
        shared = "".join(rng.choices("pqrstuvw", k=length))
        texts += [f"<{shared}>", f"[{shared}]"]
    halves = generate_text(rng, 25), generate_text(rng, 25)
    texts += [halves[0], " " + halves[1], " ".join(halves)]
    return [
        (doc_id, text, "web") for doc_id, text in enumerate(texts)
    ] + generate_edge_case_rows(rng)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, even if they contain nulls or lists."""
    return sorted(map(tuple, rows), key=repr)
