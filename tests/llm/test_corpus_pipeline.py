"""The stages from documents to sequences on odd rows, empty tables and clashing column names."""

from __future__ import annotations

import os

import pytest
from odd_rows import odd_documents, prose
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.exact_dedup import without_copies
from larder.llm.leaks import without_leaks
from larder.llm.similar_texts import without_near_copies


@pytest.fixture
def tables(spark, tmp_path):
    """Labels and a benchmark that fit the odd documents."""
    labels = [(i, int(i != 11), 0) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(7, 20)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_every_stage_keeps_columns_and_takes_odd_rows_and_empty_tables(spark, tables):
    docs = odd_documents(spark).withColumn("dropped_id", F.lit(1)).withColumn("leaked_id", F.lit(1)).withColumn("_score", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), tables).collect() == []
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_clashing_names_change_no_result(spark, tables):
    docs = odd_documents(spark)
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    clashing = docs.withColumn("dropped_id", F.col("doc_id") + 1).withColumn("leaked_id", F.col("doc_id") + 1)
    for stay in (without_copies, without_near_copies, lambda d: without_leaks(d, benchmark)):
        assert {r["doc_id"] for r in stay(clashing).collect()} == {r["doc_id"] for r in stay(docs).collect()}


def test_whole_run_packs_documents_once(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    packed = corpus_pipeline.run(spark, tables)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert pieces.where("n <> tokens").count() == 0
    assert 0 < pieces.count() < spark.read.parquet(f"{tables}/documents.parquet").count()
