"""Synthetic test documents and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


VERY_LONG_TEXT = generate_text(1, 450_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "?!"),
    (5, "one"),
    (6, "Ünïcödé 漢字 😀\x00 line\u2028break"),
    (7, "a row that comes twice"),
    (7, "a row that comes twice"),
    (8, "one id with two texts"),
    (8, "and here is the other text"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, VERY_LONG_TEXT),
]

# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = "language toxicity fingerprint row words size block document start part position score _apart a.b Capture".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        n_partitions
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
