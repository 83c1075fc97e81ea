"""Nutrient distributions per category, from small saved summaries that later years join.

A summary is a quantile sketch of one measure, category and creation year. Each
year has a folder of its own, so a new year is added without reading listings or
summaries of earlier ones, and any span of years is answered by merging sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.records import creation_year
from larder.functions.text import is_present
from larder.plans.catalog import read_products, typed_products
from larder.plans.outliers import MEASURES
from larder.sources.files import job_output_dir, read_parquet

# Size of a sketch; at 1,000 its quantiles are about 0.3% of the ranks off, merged ones too.
SKETCH_SIZE = 1_000
PROBABILITIES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SUMMARY = "categories string, measure string, value_count bigint, sketch binary, year int"


def save_summaries(raw: DataFrame, path: str) -> str:
    """Summarise the listings of ``raw`` into ``path``; years that it has replace saved ones, others stay."""
    typed = typed_products(raw).where(is_present("categories")).withColumn("year", creation_year("created_datetime"))
    values = typed.select("categories", "year", *MEASURES).unpivot(["categories", "year"], MEASURES, "measure", "value")
    summaries = values.where("value is not null").groupBy("categories", "measure", "year").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    (summaries.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))
    return path


def distributions(spark: SparkSession, path: str, years: Sequence[int] | None = None, min_count: int = 50) -> DataFrame:
    """``(categories, measure, value_count, p05 ... p95)`` of all saved years, or of ``years``, with at least ``min_count`` values."""
    saved = read_parquet(spark, path, SUMMARY)
    if years is not None:
        saved = saved.where(F.col("year").isin(list(years)))
    merged = saved.groupBy("categories", "measure").agg(
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.where(F.col("value_count") >= min_count).select("categories", "measure", "value_count", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PROBABILITIES.items()])


def nutrient_distributions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quantiles of each nutrient per category over all years, from the saved summaries alone."""
    path = job_output_dir(spark, "nutrient_distributions", output_dir)
    return distributions(spark, save_summaries(read_products(spark, tables_dir), path))
