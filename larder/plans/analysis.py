"""The analysis job: reports on the cleaned nutrition table.

Three reports share one input: the most caloric product of each category,
the number of products per brand, and nutrient means per well-populated
category. Each is a single aggregate, reduced inside every map task before
its shuffle, so a category or brand holding a large share of the rows costs
no more than any other. Sorting and top-k come last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import calories
from larder.functions.records import creation_year
from larder.operators.columns import keep_columns, normalize_names
from larder.operators.reports import brand_counts, category_stats, top_k, top_per_group
from larder.plans import sql_text as sql
from larder.plans.catalog import read_products, typed_products
from larder.plans.cleaning import clean_rows, open_cleaned, run_cleaning
from larder.plans.extract import one_per_barcode
from larder.sources.files import job_output_dir, read_parquet, write_parquet

MIN_CATEGORY_SIZE = 50


def with_calories(df: DataFrame) -> DataFrame:
    """Append ``calories`` per 100 g from sugars, proteins and fat."""
    return df.withColumn("calories", calories("sugars_100g", "proteins_100g", "fat_100g"))


def most_caloric(cleaned: DataFrame) -> DataFrame:
    """``(categories, product_name, calories)``: the top product per category.

    Rows without calories are ignored; one row per remaining category. On a
    calorie tie the greatest name is kept.
    """
    ranked = top_per_group(with_calories(cleaned), by="categories", order_by="calories", keep=["product_name"])
    return ranked.select("categories", "product_name", "calories")


@dataclass(frozen=True)
class NutritionReports:
    """The three reports of the analysis job."""

    most_caloric: DataFrame
    brands: DataFrame
    category_stats: DataFrame


def nutrition_reports_of(cleaned: DataFrame, min_count: int = MIN_CATEGORY_SIZE, sort: bool = True) -> NutritionReports:
    """All three reports over one cleaned table; brands and categories are ordered when ``sort``."""
    return NutritionReports(
        most_caloric=most_caloric(cleaned),
        brands=brand_counts(cleaned, sort=sort),
        category_stats=category_stats(cleaned, min_count=min_count, sort=sort),
    )


def run_analysis(spark: SparkSession, saved: str, path: str) -> NutritionReports:
    """The three reports on the cleaned table saved at ``saved``, without cleaning again.

    They are written as Parquet below ``path``, in ``most_caloric``, ``brands`` and
    ``category_stats``, replacing earlier output, and returned as read back.
    """
    made = nutrition_reports_of(open_cleaned(spark, saved), sort=False)
    return NutritionReports(**{
        name: read_parquet(spark, write_parquet(report, f"{path}/{name}")) for name, report in vars(made).items()})


def reports_as_one_table(reports: NutritionReports) -> DataFrame:
    """The three reports stacked in one table, tagged by a ``report`` column."""
    parts = [
        reports.most_caloric.withColumn("report", F.lit("most_caloric_per_category")),
        reports.brands.withColumn("report", F.lit("brand_product_counts")),
        reports.category_stats.withColumn("report", F.lit("category_nutrient_stats")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.select(
        "report", "categories", "product_name", "calories", "brands",
        "avg_sodium", "avg_sugars", "avg_fat", "avg_proteins", "product_count",
    )


def nutrition_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run cleaning, read its CSV hand-off, and return the three reports stacked, in no order.

    The hand-off has many part files, so that many tasks write and read it.
    """
    path = job_output_dir(spark, "nutrition_reports", output_dir)
    handoff = run_cleaning(spark, read_products(spark, tables_dir), path, single_file=False).handoff
    return reports_as_one_table(nutrition_reports_of(handoff, sort=False))


def most_caloric_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the most calories per 100 g in each cleaned category."""
    return most_caloric(clean_rows(read_products(spark, tables_dir)))


def brand_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products per brand, most first."""
    return brand_counts(clean_rows(read_products(spark, tables_dir)))


def top_brands(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with the most cleaned products."""
    counts = brand_counts(clean_rows(read_products(spark, tables_dir)))
    return top_k(counts, [F.col("product_count").desc(), F.col("brands").asc()], k)


def category_nutrient_stats(spark: SparkSession, tables_dir: str, min_count: int = MIN_CATEGORY_SIZE) -> DataFrame:
    """Nutrient means of categories with at least ``min_count`` cleaned products."""
    return category_stats(clean_rows(read_products(spark, tables_dir)), min_count=min_count)


def category_nutrient_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nutrient means and product count of every cleaned category."""
    return category_stats(clean_rows(read_products(spark, tables_dir)), min_count=1)


def top_sodium_categories(spark: SparkSession, tables_dir: str, k: int = 10,
                          min_count: int = MIN_CATEGORY_SIZE) -> DataFrame:
    """The ``k`` well-populated categories with the highest mean sodium."""
    stats = category_stats(clean_rows(read_products(spark, tables_dir)), min_count=min_count, sort=False)
    return top_k(stats, [F.col("avg_sodium").desc_nulls_last(), F.col("categories").asc_nulls_first()], k)


def product_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calories per 100 g of every raw listing, repeated rows included."""
    raw = typed_products(read_products(spark, tables_dir))
    return with_calories(raw).select("code", "product_name", "categories", "calories")


# DuckDB SQL over the product table stating what the analysis reports return.
_CALORIES = "4.0 * (sugars_100g + proteins_100g) + 9.0 * fat_100g"

MOST_CALORIC_PER_CATEGORY_SQL = f"""WITH {sql.cleaned_rows_cte()},
with_calories AS (SELECT categories, product_name, {_CALORIES} AS calories FROM cleaned),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY categories ORDER BY calories DESC, product_name DESC) AS rn
  FROM with_calories WHERE calories IS NOT NULL
)
SELECT categories, product_name, calories FROM ranked WHERE rn = 1"""

BRAND_PRODUCT_COUNTS_SQL = f"""WITH {sql.cleaned_rows_cte()}
SELECT brands, count(*) AS product_count FROM cleaned WHERE brands IS NOT NULL
GROUP BY brands ORDER BY product_count DESC"""

TOP_BRANDS_SQL = f"""WITH {sql.cleaned_rows_cte()}
SELECT brands, count(*) AS product_count FROM cleaned WHERE brands IS NOT NULL
GROUP BY brands ORDER BY product_count DESC, brands ASC LIMIT 10"""

_STATS_SELECT = """SELECT categories, avg(sodium_100g) AS avg_sodium, avg(sugars_100g) AS avg_sugars,
       avg(fat_100g) AS avg_fat, avg(proteins_100g) AS avg_proteins, count(*) AS product_count
FROM cleaned GROUP BY categories"""

CATEGORY_NUTRIENT_STATS_SQL = f"""WITH {sql.cleaned_rows_cte()}
{_STATS_SELECT} HAVING count(*) >= 50 ORDER BY avg_sodium DESC NULLS LAST"""

CATEGORY_NUTRIENT_MEANS_SQL = f"""WITH {sql.cleaned_rows_cte()}
{_STATS_SELECT} ORDER BY avg_sodium DESC NULLS LAST"""

TOP_SODIUM_CATEGORIES_SQL = f"""WITH {sql.cleaned_rows_cte()}
{_STATS_SELECT} HAVING count(*) >= 50 ORDER BY avg_sodium DESC NULLS LAST, categories ASC LIMIT 10"""

PRODUCT_CALORIES_SQL = f"""SELECT code, product_name, categories,
  4.0 * ({sql.decimal('sugars_100g')} + {sql.decimal('proteins_100g')}) + 9.0 * {sql.decimal('fat_100g')} AS calories
FROM food_products"""

NUTRITION_REPORTS_SQL = f"""WITH {sql.cleaned_rows_cte()},
with_calories AS (SELECT categories, product_name, {_CALORIES} AS calories FROM cleaned),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY categories ORDER BY calories DESC, product_name DESC) AS rn
  FROM with_calories WHERE calories IS NOT NULL
),
stats AS ({_STATS_SELECT} HAVING count(*) >= 50)
SELECT 'most_caloric_per_category' AS report, categories, product_name, calories, CAST(NULL AS VARCHAR) AS brands,
       CAST(NULL AS DOUBLE) AS avg_sodium, CAST(NULL AS DOUBLE) AS avg_sugars, CAST(NULL AS DOUBLE) AS avg_fat,
       CAST(NULL AS DOUBLE) AS avg_proteins, CAST(NULL AS BIGINT) AS product_count
FROM ranked WHERE rn = 1
UNION ALL
SELECT 'brand_product_counts', NULL, NULL, NULL, brands, NULL, NULL, NULL, NULL, count(*)
FROM cleaned WHERE brands IS NOT NULL GROUP BY brands
UNION ALL
SELECT 'category_nutrient_stats', categories, NULL, NULL, NULL, avg_sodium, avg_sugars, avg_fat, avg_proteins,
       product_count
FROM stats"""


# Brand trend: one listing per barcode, counted per brand and creation year.
TREND_INPUT = ["code", "product_name", "brands", "categories", "created_datetime"]


def brand_trend(raw: DataFrame) -> DataFrame:
    """``(brands, year, product_count)``: listings per brand and UTC creation year.

    Listings need a name, a category and a brand; each barcode counts once
    (null barcodes form one group), its survivor chosen by name, brand,
    category and creation time. ``year`` is null when the creation time is.
    Sorted by brand, then year. Both aggregates are partial per map task, so
    a brand with a large share of the listings costs no more than others.
    """
    tidy = keep_columns(normalize_names(raw), TREND_INPUT)
    survivors = one_per_barcode(typed_products(tidy))
    yearly = survivors.withColumn("year", creation_year("created_datetime"))
    counts = yearly.groupBy("brands", "year").agg(F.count(F.lit(1)).alias("product_count"))
    return counts.orderBy(F.col("brands").asc(), F.col("year").asc_nulls_first())


def brand_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per brand and creation year, one per barcode."""
    return brand_trend(read_products(spark, tables_dir))


BRAND_TREND_BY_YEAR_SQL = f"""WITH {sql.extract_survivors_cte(columns=TREND_INPUT)}
SELECT brands, {sql.utc_year('created_datetime')} AS year, count(*) AS product_count
FROM survivors GROUP BY ALL ORDER BY brands, year NULLS FIRST"""
