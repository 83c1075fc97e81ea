"""The cleaning job: raw listings to a complete, deduplicated nutrition table.

Steps: keep the ten nutrition columns that exist, drop rows without a name or
a category, type the measures, keep one row per (product_name, categories),
save the result as Parquet, and from there write one CSV file with a header. Row
counts per stage and rows per category are reported alongside.

Plan shape: one scan with pushed ``IsNotNull`` filters and one shuffle on the two
keys (partially aggregated in every map task) make the Parquet copy. All else
comes from that copy, which also holds how many listings each row stands for;
only the number of raw rows is asked of the input once more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import is_present
from larder.operators.cleaning import dedupe, drop_incomplete, high_sodium, low_score
from larder.operators.columns import keep_columns
from larder.operators.reports import stage_table, top_k, value_counts
from larder.plans import sql_text as sql
from larder.plans.catalog import NUTRITION_COLUMNS, NUTRITION_KEYS, read_products, typed_products
from larder.sources.files import job_output_dir, read_csv, read_parquet, record_report, write_csv, write_parquet


CLEANING_STAGES = [("raw", "raw"), ("complete", "complete"), ("deduplicated", "deduplicated")]
# Column of the saved rows: how many complete listings each stands for.
LISTINGS = "listing_count"


def clean_rows(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """The cleaned nutrition rows, as a lazy plan; ``count_as`` adds how many listings each stands for.

    Complete means product_name and categories are non-null; blank text
    counts as present. Keys compare exactly. The survivor of each pair is the
    first under the typed values of the other columns, so every report built
    on this plan sees the same rows.
    """
    kept = keep_columns(raw, NUTRITION_COLUMNS, skip_missing=True)
    complete = drop_incomplete(kept, NUTRITION_KEYS)
    return dedupe(typed_products(complete), NUTRITION_KEYS, count_as=count_as)


def cleaning_stage_counts(raw: DataFrame) -> DataFrame:
    """``(step, stage, row_count)`` for raw, complete and deduplicated rows.

    One scan: rows are counted per key pair (partially, before the shuffle),
    then the per-pair counts are summed.
    """
    name, cats = (F.col(k) for k in NUTRITION_KEYS)
    per_pair = raw.groupBy(name, cats).agg(F.count(F.lit(1)).alias("n"))
    complete = is_present("product_name") & is_present("categories")
    totals = per_pair.agg(
        F.sum("n").alias("raw"),
        F.sum(F.when(complete, F.col("n"))).alias("complete"),
        F.count_if(complete).alias("deduplicated"),
    )
    return stage_table(totals, CLEANING_STAGES)


def most_frequent_first() -> list:
    """Order of a ``(value, count)`` report: highest count first."""
    return [F.col("count").desc()]


def category_counts(cleaned: DataFrame, sort: bool = True) -> DataFrame:
    """``(categories, count)`` over the cleaned rows, most frequent first when ``sort``."""
    return value_counts(cleaned, "categories", sort=sort)


@dataclass(frozen=True)
class CleaningRun:
    """What one run of the cleaning job produced; ``saved`` is the path that later jobs start from."""

    path: str
    saved: str
    cleaned: DataFrame
    handoff: DataFrame
    stage_counts: DataFrame
    category_counts: DataFrame


def run_cleaning(spark: SparkSession, raw: DataFrame, path: str, single_file: bool = True) -> CleaningRun:
    """Clean ``raw`` into the job folder ``path``, replacing earlier output.

    ``path/cleaned`` receives the cleaned rows as Parquet in many parts, read
    back as ``cleaned``, and ``path/nutrition`` the same as CSV with a header (one
    part file by default; pass ``single_file=False`` for large outputs), read
    back with declared types as ``handoff``. ``path/stage_counts`` and ``path/category_counts`` record the row count
    after each stage and the cleaned rows per category, as JSON Lines.
    """
    saved = write_parquet(clean_rows(raw, count_as=LISTINGS), f"{path}/cleaned")
    rows = open_cleaned(spark, saved)
    # One task writes the single file. It reads the compact Parquet copy itself, which is far less than all rows from a shuffle.
    write_csv(rows.coalesce(1) if single_file else rows, f"{path}/nutrition")
    handoff = read_csv(spark, f"{path}/nutrition", rows.schema)
    totals = read_parquet(spark, saved).agg(
        F.lit(raw.count()).alias("raw"), F.sum(LISTINGS).alias("complete"), F.count(F.lit(1)).alias("deduplicated"))
    counts = record_report(spark, stage_table(totals, CLEANING_STAGES), f"{path}/stage_counts", [F.col("step")])
    categories = record_report(spark, category_counts(rows, sort=False), f"{path}/category_counts",
                               most_frequent_first())
    return CleaningRun(path, saved, rows, handoff, counts, categories)


def open_cleaned(spark: SparkSession, saved: str) -> DataFrame:
    """The cleaned rows that an earlier run of the cleaning job saved."""
    return read_parquet(spark, saved).drop(LISTINGS)


def clean_nutrition(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the cleaning job on the product table; return the written rows."""
    path = job_output_dir(spark, "clean_nutrition", output_dir)
    return run_cleaning(spark, read_products(spark, tables_dir), path).cleaned


def clean_csv_handoff(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned table as the analysis job receives it: one CSV read back."""
    path = job_output_dir(spark, "clean_csv_handoff", output_dir)
    return run_cleaning(spark, read_products(spark, tables_dir), path).handoff


def clean_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return cleaning_stage_counts(read_products(spark, tables_dir))


def clean_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products per category, most frequent first."""
    return category_counts(clean_rows(read_products(spark, tables_dir)))


def top_clean_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most cleaned products."""
    counts = category_counts(clean_rows(read_products(spark, tables_dir)))
    return top_k(counts, [F.col("count").desc(), F.col("categories").asc_nulls_first()], k)


def low_score_products(spark: SparkSession, tables_dir: str, at_most: int = 3) -> DataFrame:
    """Cleaned products with a nutrition score of at most ``at_most``."""
    return low_score(clean_rows(read_products(spark, tables_dir)), at_most)


def high_sodium_products(spark: SparkSession, tables_dir: str, above: float = 1.0) -> DataFrame:
    """Cleaned products with more than ``above`` sodium per 100 g, as stored."""
    return high_sodium(clean_rows(read_products(spark, tables_dir)), above)


# DuckDB SQL over the product table stating what the cleaning reports return.
CLEANED_ROWS_SQL = f"WITH {sql.cleaned_rows_cte()}\nSELECT * FROM cleaned"

CLEANING_STAGE_COUNTS_SQL = """
SELECT CAST(1 AS INTEGER) AS step, 'raw' AS stage, count(*) AS row_count FROM food_products
UNION ALL
SELECT 2, 'complete', count(*) FROM food_products WHERE product_name IS NOT NULL AND categories IS NOT NULL
UNION ALL
SELECT 3, 'deduplicated', count(*) FROM (
  SELECT DISTINCT product_name, categories FROM food_products
  WHERE product_name IS NOT NULL AND categories IS NOT NULL
)"""

CLEAN_CATEGORY_COUNTS_SQL = f"""WITH {sql.cleaned_rows_cte()}
SELECT categories, count(*) AS count FROM cleaned GROUP BY categories ORDER BY count DESC"""

TOP_CLEAN_CATEGORIES_SQL = f"""WITH {sql.cleaned_rows_cte()}
SELECT categories, count(*) AS count FROM cleaned GROUP BY categories
ORDER BY count DESC, categories ASC NULLS FIRST LIMIT 10"""

LOW_SCORE_PRODUCTS_SQL = f"WITH {sql.cleaned_rows_cte()}\nSELECT * FROM cleaned WHERE nutriscore_score <= 3"

HIGH_SODIUM_PRODUCTS_SQL = f"WITH {sql.cleaned_rows_cte()}\nSELECT * FROM cleaned WHERE sodium_100g > 1.0"
