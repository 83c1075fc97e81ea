"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stages before it kept. ``run`` writes what a stage returns to Parquet in
the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import exact_dedup, leaks, packing, quality, similar_texts
from larder.llm.lineage import Passing, written
from larder.sources.files import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(docs, model) >= quality.ACCEPTED_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.without_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with similar texts."""
    return similar_texts.without_near_copies(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", keep_distinct),
    ("near_copies", keep_dissimilar),
    ("benchmark_leaks", keep_clean_of_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    with Passing(spark) as passing:
        for _, stage in STAGES[:-1]:
            docs = passing.written(stage(spark, docs, tables_dir))
        return written(STAGES[-1][1](spark, docs, tables_dir))
