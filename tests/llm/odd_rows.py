"""Small tables of documents with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns whose names the operators use themselves, to see that they don't clash.
EXTRA = "id string, size int, n int, words string, content string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` of id and text with extra columns beside them."""
    return spark.createDataFrame(
        [(i, text, "x", 1, 2, "y", "z") for i, text in rows], f"doc_id long, text string, {EXTRA}"
    ).repartition(3)


def prose(seed: int, words: int) -> str:
    """Invented words that don't repeat."""
    return " ".join(f"w{seed}x{i}" for i in range(words))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, very long, accented and repeated texts, and a row without an id."""
    long = " ".join(f"long{i % 5000}" for i in range(60_000))
    return documents(spark, [
        (1, None), (2, ""), (3, " \n\t "), (4, "Ünï çödé 文字 🙂"), (5, "one two three"), (6, long), (7, prose(7, 300)),
        (8, prose(7, 300)), (None, "text without an id"), (9, "a" * 50_000), (10, "<|endoftext|> end"), (11, "...!!!"),
    ])
