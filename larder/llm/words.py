"""Word hashes of whole texts as Spark expressions, shared by the searches for known passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words in order, without case and punctuation; null text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def by_position(df: DataFrame, words_col: str, span: int) -> DataFrame:
    """One row for each place where ``span`` words begin, numbered from 0 in ``at``; the array stays at hand.

    The rows live only inside the running task, so a filter or join behind
    this call sees them without their arrays being copied.
    """
    # The outer form, or else Spark adds a filter on the array's size below and computes the array twice.
    places = df.select("*", F.posexplode_outer(words_col).alias("at", "_word")).drop("_word")
    return places.where(F.col("at") + span <= F.size(words_col))


def hash_at(words: Column, at: Column, offsets: range | list[int]) -> Column:
    """Joint hash of the words at ``at`` plus each of ``offsets``."""
    return F.xxhash64(*[F.get(words, at + o) for o in offsets])
