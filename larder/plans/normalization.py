"""The normalisation job: cleaned rows with parsed nutrients, sodium in grams.

Steps: report category frequencies of the raw rows, clean as the cleaning job
does (keeping each survivor's nutrient JSON), report cleaned category counts
on a side branch, parse the JSON into sodium, sugars, fat and proteins,
convert ``sodium_100g`` from milligrams to grams under a new name, drop the
JSON and tag columns, and write multi-part CSV.

The JSON is parsed by Spark's own reader with strict options, before the
deduplication: the (name, category) shuffle then carries four doubles
instead of the JSON text, and the survivor is chosen by the typed and parsed
values, which fix every output value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import column
from larder.functions.nutrition import NUTRIENT_FIELDS, checked_nutrients, nutrient_elements, rescale
from larder.operators.cleaning import dedupe, drop_incomplete
from larder.operators.columns import drop_columns, flatten_struct, keep_columns, rename_columns
from larder.operators.reports import top_k, value_counts
from larder.plans import sql_text as sql
from larder.plans.catalog import NUTRITION_COLUMNS, NUTRITION_KEYS, read_products, typed_products
from larder.plans.cleaning import category_counts, most_frequent_first
from larder.sources.files import job_output_dir, read_csv, record_report, write_csv

NORMALIZED_COLUMNS = [
    "product_name", "categories", "packaging", "brands", "nutriscore_score", "nutriscore_grade",
    "sodium_g_per_100g", "sugars_100g", "fat_100g", "proteins_100g",
    "sodium", "sugars", "fat", "proteins",
]


def with_nutrients(df: DataFrame, json_col: str = "nutriments") -> DataFrame:
    """Append ``sodium``, ``sugars``, ``fat`` and ``proteins`` parsed from JSON text."""
    parsed = df.withColumn("__elements", nutrient_elements(json_col))
    # A generator keeps later filters above it, where they use the parsed fields instead of parsing again.
    fields = F.inline(F.array(checked_nutrients("__elements")))
    return parsed.select(*[column(c) for c in df.columns], fields)


def normalized_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(normalized, cleaned)`` as lazy plans.

    ``cleaned`` holds the cleaned rows with their parsed nutrients; survivors
    are chosen as in the cleaning job, the parsed nutrients breaking any
    remaining ties.
    """
    wanted = NUTRITION_COLUMNS + ["nutriments"]
    kept = keep_columns(raw, wanted, skip_missing=True)
    typed = typed_products(drop_incomplete(kept, NUTRITION_KEYS))
    if "nutriments" in typed.columns:
        parsed = with_nutrients(typed).drop("nutriments")
    else:
        parsed = typed.select("*", *[F.lit(None).cast("double").alias(n) for n in NUTRIENT_FIELDS])
    order = [c for c in NUTRITION_COLUMNS if c not in NUTRITION_KEYS] + NUTRIENT_FIELDS
    cleaned = dedupe(parsed, NUTRITION_KEYS, order_by=order)
    converted = cleaned.withColumn("sodium_100g", rescale("sodium_100g", 1000.0))
    renamed = rename_columns(converted, {"sodium_100g": "sodium_g_per_100g"})
    trimmed = drop_columns(renamed, ["categories_tags", "nutriments"])
    return keep_columns(trimmed, NORMALIZED_COLUMNS, skip_missing=True), cleaned


@dataclass(frozen=True)
class NormalizationRun:
    """What one run of the normalisation job produced."""

    path: str
    normalized: DataFrame
    raw_category_counts: DataFrame
    clean_category_counts: DataFrame


def run_normalization(spark: SparkSession, raw: DataFrame, path: str) -> NormalizationRun:
    """Normalise ``raw`` into the job folder ``path``, replacing earlier output.

    ``path/raw_category_counts`` records category frequencies before any
    cleaning, ``path/clean_category_counts`` the cleaned rows per category
    (a side branch of the same plan), and ``path/normalized`` receives the
    normalised rows as multi-part CSV with a header.
    """
    raw_counts = record_report(spark, value_counts(raw, "categories", sort=False), f"{path}/raw_category_counts",
                               most_frequent_first())
    rows, cleaned = normalized_rows(raw)
    clean_counts = record_report(spark, category_counts(cleaned, sort=False), f"{path}/clean_category_counts",
                                 most_frequent_first())
    write_csv(rows, f"{path}/normalized")
    written = read_csv(spark, f"{path}/normalized", rows.schema)
    return NormalizationRun(path, written, raw_counts, clean_counts)


def normalize_nutrients(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the normalisation job on the product table; return the written rows."""
    path = job_output_dir(spark, "normalize_nutrients", output_dir)
    return run_normalization(spark, read_products(spark, tables_dir), path).normalized


def parsed_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nutrients parsed from the JSON of every raw listing, repeated rows kept."""
    raw = read_products(spark, tables_dir).select("code", "nutriments")
    return with_nutrients(raw)


def raw_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw categories value, null included, most frequent first."""
    return value_counts(read_products(spark, tables_dir), "categories")


def top_raw_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw categories values."""
    counts = value_counts(read_products(spark, tables_dir), "categories")
    return top_k(counts, [F.col("count").desc(), F.col("categories").asc_nulls_first()], k)


# DuckDB SQL over the product table stating what the normalisation reports return.
_NUTRIENTS_SELECT = ", ".join(
    f"{sql.json_number('nutriments', n)} AS {n}" for n in NUTRIENT_FIELDS
)

NORMALIZE_NUTRIENTS_SQL = f"""WITH typed AS (
  SELECT {sql.TYPED_NUTRITION_SELECT}, {_NUTRIENTS_SELECT} FROM food_products
  WHERE product_name IS NOT NULL AND categories IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_name, categories
                               ORDER BY {sql.NUTRITION_ORDER}, {sql.first_row_order(NUTRIENT_FIELDS)}) AS rn
  FROM typed
)
SELECT product_name, categories, packaging, brands, nutriscore_score, nutriscore_grade,
       sodium_100g / 1000.0 AS sodium_g_per_100g, sugars_100g, fat_100g, proteins_100g,
       sodium, sugars, fat, proteins
FROM ranked WHERE rn = 1"""

PARSED_NUTRIENTS_SQL = f"SELECT code, nutriments, {_NUTRIENTS_SELECT} FROM food_products"

RAW_CATEGORY_COUNTS_SQL = "SELECT categories, count(*) AS count FROM food_products GROUP BY categories ORDER BY count DESC"

TOP_RAW_CATEGORIES_SQL = """SELECT categories, count(*) AS count FROM food_products GROUP BY categories
ORDER BY count DESC, categories ASC NULLS FIRST LIMIT 10"""
