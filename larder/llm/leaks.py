"""Finding benchmark items that leaked into training documents, word substitutions included.

A spaced seed is a mask over consecutive words that ignores some of them. Two
passages that differ in a word still share the hash under every mask that
ignores its place. Such hits align a document with an item; the words around
each hit then decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import by_position, hash_at, word_hashes
from larder.sources.files import read_table

# 1: the word counts, 0: any word.
MASKS = ("1101101", "1011101", "1110011")
SPAN = max(map(len, MASKS))
# For items shorter than a window. Whatever quarter of their words is replaced, one of these finds them.
SHORT_MASKS = ("111", "1101")
# A leak has at least this share of equal words in some stretch of WINDOW aligned words.
WINDOW = 13
SIMILARITY = 0.75
# Seeds of a benchmark are broadcast up to this number (about 100 MB), and joined by a shuffle beyond it.
BROADCAST_SEEDS = 2_000_000


def _seeds(words: str, masks: Sequence[str], span: int = 1) -> Column:
    """Hashes of the words at ``at`` under every mask, null where it doesn't fit; ``span`` words are known to follow."""
    def seed(mask: str) -> Column:
        hashed = F.xxhash64(F.lit(mask), hash_at(F.col(words), F.col("at"), [o for o, bit in enumerate(mask) if bit == "1"]))
        return hashed if len(mask) <= span else F.when(F.col("at") + len(mask) <= F.size(words), hashed)

    return F.array(*map(seed, masks))


def _masks(size: int) -> Sequence[str]:
    """The masks for items of ``size`` words; the shortest items count only word for word."""
    return MASKS if size >= WINDOW else SHORT_MASKS if size >= SPAN else ("1" * size,)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item with a common passage.

    Returns ``id_col, item_col, matched_words, window_words, first_word``: the
    best stretch of aligned words, and the place in the document, counted from
    0, from which the first one was searched. Items of fewer than 13 words must match over
    their whole length, and those of fewer than 7 word for word. Texts without words, null ones too, never match.
    Case and punctuation don't count. Repeated rows give one pair.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct().withColumn("item_hash", F.xxhash64("item", "item_words"))
    # At most one size for each number of words up to that of a window.
    sizes = [r[0] for r in items.select(F.least(F.size("item_words"), F.lit(WINDOW))).distinct().collect()]
    masks = sorted({mask for size in sizes for mask in _masks(size)}) or MASKS
    kinds = [(size, _seeds("item_words", _masks(size))) for size in sizes]
    own = F.coalesce(*[F.when(F.least(F.size("item_words"), F.lit(WINDOW)) == size, seeds) for size, seeds in kinds], F.array().cast("array<bigint>"))
    seeds = by_position(items, "item_words", 1).select(F.explode(own).alias("seed"), "item_hash", F.col("at").alias("item_at"))
    seeds = seeds.where("seed is not null")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    span = min(map(len, masks))
    places = by_position(texts, "words", span).select("id", "words", "at", F.explode_outer(_seeds("words", masks, span)).alias("seed"))
    hits = places.join(seeds, "seed")
    # Both passages from as many words before the hit as either has, at most WINDOW - 1, to as many behind it.
    back = F.least("at", "item_at", F.lit(WINDOW - 1))
    hits = hits.select(
        "id", "item_hash", (F.col("at") - back).alias("begin"), (F.col("item_at") - back).alias("item_begin"),
        F.slice("words", F.col("at") - back + 1, back + SPAN + WINDOW - 1).alias("passage"),
    ).dropDuplicates(["id", "item_hash", "begin", "item_begin"])

    hits = hits.join(items, "item_hash")
    item_passage = F.slice("item_words", F.col("item_begin") + 1, F.greatest(F.size("passage"), F.lit(1)))
    hits = hits.withColumn("window", F.least(F.size("item_words"), F.lit(WINDOW)))
    equal = F.zip_with("passage", item_passage, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    hits = hits.withColumn("equal", equal)
    starts = F.sequence(F.lit(1), F.greatest(F.size("equal") - F.col("window") + 1, F.lit(1)))
    matched = F.array_max(F.transform(starts, lambda s: F.aggregate(
        F.slice("equal", s, F.col("window")), F.lit(0), lambda total, x: total + x)))
    hits = hits.withColumn("matched", matched).where(
        F.col("matched") >= F.when(F.size("item_words") < SPAN, F.col("window")).otherwise(SIMILARITY * F.col("window")))
    best = F.max(F.struct("matched", "window"))
    return hits.groupBy("id", "item").agg(best.alias("best"), F.min("begin").alias("first_word")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("best.matched").alias("matched_words"),
        F.col("best.window").alias("window_words"), "first_word",
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    leaked = find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("leaked_id")).distinct()
    return docs.join(leaked, docs[id_col].eqNullSafe(leaked["leaked_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
