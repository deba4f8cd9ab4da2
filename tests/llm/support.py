"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally and that may also appear in their input.
CONFLICTING_COLUMNS = (
    "score verdict rank row kept count digest origin part parts anchor anchors spans text_hash "
    "class_id set_id size signature item_id label length piece offset start level"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "!!! 123",
    "a",
    "\0nul\0",
    "ÉTÉ été 🙂 中文",
    "x" * 70_000,
]


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=count)
    ]


def make_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_corpus(
    spark: SparkSession, texts: list, id_column: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) pairs or texts with their index as id."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, f"{id_column} BIGINT, text STRING").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
